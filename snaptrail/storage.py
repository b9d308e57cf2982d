"""Writing and reading the tables a load maintains.

Parquet files are immutable and Spark refuses to overwrite a table it is reading, so every load
writes its history to a new folder and later steps read from there; rereading also keeps query
plans short across many loads. The history is partitioned by ``current_flag`` (open versions
are a small, separately prunable partition) and sorted by key inside each file, which no extra
shuffle is spent on. The ledger is append-only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.spec import TableSpec

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("filename", T.StringType(), True),
        T.StructField("date_added", T.TimestampNTZType(), True),
        T.StructField("etl_status", T.StringType(), True),
        T.StructField("file_date", T.DateType(), True),
    ]
)

SUCCESS = "success"
FORMAT_ERROR = "failed - data format error"
DATABASE_ERROR = "failed - database error"
ENCODING_ERROR = "failed - encoding error"
OUT_OF_ORDER = "failed - out of order"
CUT_OFF = "failed - cut-off file"


def write_history(history: DataFrame, path: str, spec: TableSpec) -> None:
    (
        history.sortWithinPartitions(spec.key, "version_no")
        .write.mode("errorifexists")
        .partitionBy("current_flag")
        .parquet(path)
    )


def read_history(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    schema = spec.history_schema()
    return spark.read.schema(schema).parquet(path).select(
        *[F.col(c).cast(schema[c].dataType) for c in spec.history_columns()]
    )


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def ledger_row(
    spark: SparkSession, filename: str, file_date: dt.date, status: str
) -> DataFrame:
    """The ledger record of one load attempt, stamped when the attempt ended."""
    ended = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return spark.createDataFrame([(filename, ended, status, file_date)], LEDGER_SCHEMA)


def append_ledger_rows(spark: SparkSession, path: str, attempts) -> None:
    """Appends one ledger record per (filename, file_date, status) in one write."""
    ended = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(name, ended, status, day) for name, day, status in attempts]
    if rows:
        spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def append_ledger(
    spark: SparkSession, path: str, filename: str, file_date: dt.date, status: str
) -> None:
    ledger_row(spark, filename, file_date, status).coalesce(1).write.mode("append").parquet(path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)
