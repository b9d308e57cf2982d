"""Loading downloaded code lists, day by day, into the offence-code dimension.

The dimension is overwritten in place: it has one row per code, as last supplied. A dated table of
replaced rows keeps what was overwritten, so that a record's change of class can be traced to the
code list that caused it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.operators import dimension
from snaptrail.session import new_run_dir
from snaptrail.sources import csv_lines, tables
from snaptrail.spec import CODES
from snaptrail.storage import write_table

CHANGES_SCHEMA = (
    "file_date date, iucr string, "
    + ", ".join(f"{side}_{c} {t}" for side in ("old", "new") for c, t in CODES.payload if c != CODES.key)
    + ", class_changed boolean"
)


def valid_code_files(lines: DataFrame) -> list[tuple[dt.date, str]]:
    """(date, name) of the files that may replace rows of the dimension, oldest first.

    A file is refused whole if one of its records has another number of fields, an undecodable byte,
    an unreadable flag or an over-long value, or if a code is missing or repeated.
    """
    records = csv_lines.records(lines)
    broken = csv_lines.record_violations(records, CODES).where("rule != 'null_key'")
    codes = csv_lines.parse(records, CODES).groupBy("source_filename", CODES.key).agg(
        F.count("*").alias("_rows")
    )
    unclear = codes.where((F.col("_rows") > 1) | F.col(CODES.key).isNull())
    bad = broken.select("file_name").unionAll(unclear.select("source_filename")).distinct()
    files = lines.select("file_name").distinct().join(bad, "file_name", "left_anti")
    dated = files.select(csv_lines.file_date_of(F.col("file_name")), "file_name")
    return sorted(tuple(r) for r in dated.collect())


@dataclass
class CodeList:
    """The code dimension kept under ``root``: replaced by each valid list, with dated changes."""

    spark: SparkSession
    root: str
    codes: DataFrame
    loaded: list[tuple[dt.date, str]] = field(default_factory=list)

    def load(self, lines: DataFrame, through: dt.date | None = None) -> "CodeList":
        """Applies the valid files dated up to ``through`` that aren't applied yet."""
        waiting = lines.where(~F.col("file_name").isin([name for _, name in self.loaded]))
        if through is not None:
            waiting = waiting.where(csv_lines.file_date_of(F.col("file_name")) <= F.lit(through))
        for day, name in valid_code_files(waiting):
            self._replace(lines.where(F.col("file_name") == name), day, name)
        return self

    def _replace(self, lines: DataFrame, day: dt.date, name: str) -> None:
        incoming = csv_lines.parse(csv_lines.records(lines), CODES).select(*CODES.columns)
        changes = dimension.replaced_rows(self.codes, incoming)
        write_table(
            changes.select(F.lit(day).alias("file_date"), "*"), f"{self.root}/changes/{name}"
        )
        path = f"{self.root}/codes/{name}"
        write_table(dimension.upsert(self.codes, incoming, CODES.key), path)
        self.codes = self.spark.read.schema(CODES.schema()).parquet(path)
        self.loaded.append((day, name))

    def changes(self) -> DataFrame:
        """Each replaced row beside the one that took its place."""
        paths = [f"{self.root}/changes/{name}" for _, name in self.loaded]
        reader = self.spark.read.schema(CHANGES_SCHEMA)
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], CHANGES_SCHEMA)


def stored_code_list(spark: SparkSession, folder: str) -> CodeList:
    codes = tables.read_table(spark, folder, tables.CODES).select(*CODES.columns)
    return CodeList(spark, new_run_dir(spark, "code_list"), codes)


def code_list_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """The code dimension after the downloaded lists, one row per code."""
    lines = tables.read_table(spark, folder, tables.CODE_LINES)
    return stored_code_list(spark, folder).load(lines).codes


def code_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the code dimension that the downloaded lists replaced, and by what."""
    lines = tables.read_table(spark, folder, tables.CODE_LINES)
    return stored_code_list(spark, folder).load(lines).changes()
