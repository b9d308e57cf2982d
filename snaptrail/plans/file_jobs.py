"""Jobs on landed raw CSV snapshot files: inventory, validation, quarantine, parsing and loading."""

from __future__ import annotations

import uuid
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.operators.history import published_columns
from snaptrail.plans.history_jobs import _catch_up
from snaptrail.plans.loads import Loader
from snaptrail.session import new_run_dir
from snaptrail.sources import csv_lines, tables
from snaptrail.sources.files import read_landed_lines
from snaptrail.spec import CRIME, TableSpec
from snaptrail.storage import (
    ENCODING_ERROR,
    FORMAT_ERROR,
    LEDGER_SCHEMA,
    SUCCESS,
    append_ledger,
    read_ledger,
    write_table,
)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.SNAPSHOT_LINES)


def landed_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files with the date in their name, record count and header check."""
    return csv_lines.inventory(_lines(spark, folder), CRIME)


def raw_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file and rule, the number of records breaking it, zeros included."""
    return csv_lines.file_violations(_lines(spark, folder), CRIME)


def bad_record_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every record breaking a rule, with the rule and column, stored as a table."""
    bad = csv_lines.record_violations(csv_lines.records(_lines(spark, folder)), CRIME)
    path = f"{new_run_dir(spark, 'quarantine')}/quarantine"
    write_table(bad, path)
    return spark.read.parquet(path).select("file_name", "line_no", "rule", "column", "line")


def valid_records(lines: DataFrame) -> DataFrame:
    """Records of the files that break no rule.

    The broken files' names, one row per file, go to every task: dealt out by file name, each file would
    go to a single one.
    """
    broken = (
        csv_lines.record_violations(csv_lines.records(lines), CRIME).select("file_name").distinct()
    )
    return csv_lines.records(lines).join(F.broadcast(broken), "file_name", "left_anti")


def raw_file_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed snapshot rows of the landed files that pass validation."""
    return csv_lines.parse(valid_records(_lines(spark, folder)), CRIME)


def _landed_files(lines: DataFrame):
    """(file_date, file_name) of every landed file, oldest first; one row per file."""
    names = lines.select("file_name").distinct()
    rows = names.select(csv_lines.file_date_of(F.col("file_name")), "file_name").collect()
    return sorted((r[0], r[1]) for r in rows)


def load_valid_files(loader: Loader, lines: DataFrame, files: list, spec: TableSpec) -> None:
    """Applies the valid ones of a date's raw files as one load and logs the others.

    Lines are decoded once: parsed records are stored with what validation says about each.
    """
    path = f"{loader.root}/parsed/{files[0][0].isoformat()}-{uuid.uuid4().hex[:8]}"
    write_table(csv_lines.parse_and_check(csv_lines.records(lines), spec), path)
    rows = loader.spark.read.parquet(path)
    found = rows.groupBy("source_filename").agg(F.collect_set("_status")).collect()
    said = {name: statuses for name, statuses in found}
    worst_first = (ENCODING_ERROR, FORMAT_ERROR, SUCCESS)
    status = {
        name: next((s for s in worst_first if s in said.get(name, [])), SUCCESS) for _, name in files
    }
    valid = [name for _, name in files if status[name] == SUCCESS]
    for day, name in files:
        if name not in valid:
            loader.log_once(name, day, status[name])
    if valid:
        good = rows.where(F.col("source_filename").isin(valid)).drop("_status")
        loader.apply_or_log(good, files[0][0], *valid)


def load_raw_files(loader: Loader, lines: DataFrame) -> Loader:
    """Validates each date's landed files, oldest first, and applies the valid ones to ``loader``.

    A file breaking any rule leaves the history untouched and is logged with its failure
    status; valid ones are parsed and applied as the load of the date in their name. Files that
    are loaded already are passed over, and one older than the latest load is logged as such,
    so the folder can be loaded again whenever files were added.
    """
    waiting = [(day, name) for day, name in _landed_files(lines) if not loader.has_loaded(day, name)]
    for _, of_date in groupby(waiting, lambda f: f[0]):
        files = list(of_date)
        own = lines.where(F.col("file_name").isin([name for _, name in files]))
        load_valid_files(loader, own, files, CRIME)
    return loader


def load_csv_folder(loader: Loader, spark: SparkSession, landing: str) -> Loader:
    """Validates and applies every CSV snapshot file landed in ``landing``, oldest first."""
    return load_raw_files(loader, read_landed_lines(spark, landing))


def daily_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """The caught-up history after loading the landed raw files that pass validation."""
    loader = _catch_up(spark, folder, "null_blind")
    load_raw_files(loader, _lines(spark, folder))
    return loader.history.select(*published_columns(CRIME))


def load_ledger_append(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows for landed files whose date has no successful load yet, one per attempt.

    They are appended to the run's copy of the stored ledger.
    """
    lines = _lines(spark, folder)
    ledger = tables.read_table(spark, folder, tables.LEDGER).select(*LEDGER_SCHEMA.names)
    done = ledger.where(F.col("etl_status") == SUCCESS).select("file_date").distinct()
    pending = csv_lines.file_statuses(lines, CRIME).join(done, "file_date", "left_anti")
    path = f"{new_run_dir(spark, 'ledger')}/ledger"
    write_table(ledger, path)
    for r in sorted(pending.collect(), key=lambda r: (r["file_date"], r["file_name"])):
        append_ledger(spark, path, r["file_name"], r["file_date"], r["etl_status"])
    return read_ledger(spark, path).exceptAll(ledger)


LANDED_FILE_INVENTORY_SQL = f"""
SELECT file_name,
       CAST(regexp_extract(file_name, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS file_date,
       COUNT(*) FILTER (WHERE line_no <> 1) AS data_lines,
       COALESCE(BOOL_OR(line_no = 1 AND line = '{csv_lines.header_text(CRIME)}'), false)
         AS header_ok
FROM snapshot_lines GROUP BY file_name
"""
