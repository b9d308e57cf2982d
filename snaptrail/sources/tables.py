"""Readers for the stored Parquet tables a deployment keeps in one folder.

Each table is ``<folder>/<name>.parquet``. Readers only scan; Catalyst pushes column selections
and filters into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.operators.history import import_history
from snaptrail.spec import CRIME, TableSpec

SNAPSHOTS = "crime_snapshots"
SNAPSHOT_LINES = "snapshot_lines"
HISTORY = "crime_history"
CODES = "offense_codes"
CODE_FEED = "offense_code_feed"
CODE_LINES = "code_list_lines"
LEDGER = "load_attempts"
MASTER = "observation_index"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged_snapshots(spark: SparkSession, folder: str, spec: TableSpec = CRIME) -> DataFrame:
    """Parsed snapshot lines: payload, ``line_num``, ``source_filename`` and ``file_date``."""
    return read_table(spark, folder, SNAPSHOTS).select(
        *spec.columns, "line_num", "source_filename", "file_date"
    )


def stored_history(spark: SparkSession, folder: str, spec: TableSpec = CRIME) -> DataFrame:
    """The stored versions, numbered per key by start time."""
    return import_history(read_table(spark, folder, HISTORY), spec)


def load_files(snapshots: DataFrame) -> list[tuple[dt.date, str]]:
    """(file_date, source_filename) of every staged file, oldest first.

    One row per file, so the list is as long as the archive has days, not as long as it has
    rows.
    """
    rows = snapshots.select("file_date", "source_filename").distinct().collect()
    return sorted((r[0], r[1]) for r in rows)


def load_dates(snapshots: DataFrame) -> list[dt.date]:
    return sorted({d for d, _ in load_files(snapshots)})


def first_date(snapshots: DataFrame) -> dt.date:
    return snapshots.agg(F.min("file_date")).first()[0]
