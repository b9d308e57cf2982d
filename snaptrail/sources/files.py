"""Landed snapshot files read straight from a folder of CSV text files.

Spark's text reader splits large files, so a line's position must be rebuilt without sending
a file through one task. A split starts at a byte offset (``_metadata.file_block_start``) and
holds at most as many lines as bytes, so ``offset + index of the line within its split + 1``
rises strictly through the file and gives the header line number 1. The index within a split
is the row's ``monotonically_increasing_id`` minus the smallest one of its split.

Both places are stored with the lines when they are first read. Later stages take them from there,
so the order doesn't depend on how a file is split when it is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.session import new_run_dir
from snaptrail.storage import write_table

CSV_FILES = "*.csv"
PLACED_SCHEMA = "file_name string, _block long, _row long, line string"


def read_landed_lines(spark: SparkSession, folder: str, pattern: str = CSV_FILES) -> DataFrame:
    """Lines ``(file_name, line_no, line)`` of every file in ``folder`` matching ``pattern``.

    ``line_no`` is not dense but orders the lines of a file, and the first line is 1. The lines are
    copied to the run's folder in one scan and read from there.
    """
    path = f"{new_run_dir(spark, 'landed_lines')}/lines"
    write_table(
        spark.read.option("pathGlobFilter", pattern)
        .option("lineSep", "\n")
        .text(folder)
        .select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
            F.regexp_replace("value", "\r$", "").alias("line"),
        ),
        path,
    )
    raw = spark.read.schema(PLACED_SCHEMA).parquet(path)
    firsts = raw.groupBy("file_name", "_block").agg(F.min("_row").alias("_first"))
    return raw.join(firsts, ["file_name", "_block"]).select(
        "file_name",
        (F.col("_block") + F.col("_row") - F.col("_first") + 1).alias("line_no"),
        "line",
    )
