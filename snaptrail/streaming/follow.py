"""Following a landing folder with Structured Streaming and keeping the history current.

A snapshot lands as one or more Parquet files, which need not appear together. Applied half-landed,
it would look as if all other records had been deleted. So a manifest states, for each file name and
part, how many rows there are, and a snapshot is applied only when all of them have landed.

One stream follows the landed files and the manifest. Each micro-batch adds what has arrived to a
table of arrivals, with the path and row count of every file, and compares that with the manifest. A
complete snapshot is read from just its own files and applied through a ``Loader``, dates in order. An
incomplete one changes nothing and doesn't hold up later dates.

The stream's checkpoint records which files were handed over, and the loader's tables which snapshots
were applied or refused, so a restart neither skips nor re-applies one. Should a batch run again, its
arrivals count once.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.plans.file_jobs import load_valid_files
from snaptrail.plans.loads import Loader
from snaptrail.sources import csv_lines
from snaptrail.spec import TableSpec
from snaptrail.storage import DATABASE_ERROR

#: How many rows each part of a snapshot has. Snapshots that land whole have part 0.
MANIFEST_SCHEMA = "file_name string, part int, row_count long"
ARRIVALS_SCHEMA = "file_name string, part int, path string, row_count long"


def _settled(loader: Loader) -> set[str]:
    """Files that were applied or refused; those that broke off are tried again."""
    try:
        rows = loader.ledger().where(F.col("etl_status") != DATABASE_ERROR)
        return {r[0] for r in rows.select("filename").distinct().collect()}
    except AnalysisException:  # there is no ledger yet
        return set()


def complete_snapshots(manifest: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``file_name``, ``file_date`` and ``paths`` of the snapshots whose parts have all landed."""
    landed = (
        arrivals.distinct()
        .groupBy("file_name", "part")
        .agg(F.sum("row_count").alias("_landed"), F.collect_set("path").alias("_paths"))
    )
    return (
        manifest.distinct()
        .join(landed, ["file_name", "part"], "left")
        .groupBy("file_name")
        .agg(
            F.bool_and(F.col("row_count") == F.coalesce("_landed", F.lit(0))).alias("_whole"),
            F.array_distinct(F.flatten(F.collect_list("_paths"))).alias("paths"),
        )
        .where("_whole")
        .select("file_name", csv_lines.file_date_of(F.col("file_name")).alias("file_date"), "paths")
    )


def _follow(
    spark: SparkSession,
    landing: str,
    manifest: str,
    loader: Loader,
    checkpoint: str,
    schema,
    name: str,
    load: Callable[[DataFrame, list], None],
    files_per_batch: int | None,
) -> Loader:
    """Hands the complete snapshots of each date to ``load``: their rows, and (date, name) pairs."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    part = F.col("part") if "part" in schema.names else F.lit(0)
    landed = reader.schema(schema).parquet(landing).select(
        F.col(name).alias("file_name"), part.cast("int").alias("part"), "_metadata.file_path"
    )
    stated = reader.schema(MANIFEST_SCHEMA).parquet(manifest)
    stated = stated.select("file_name", "part", F.lit(None).cast("string").alias("file_path"))
    arrivals = f"{loader.root}/arrivals"

    def batch(df: DataFrame, epoch_id: int) -> None:
        (
            df.where("file_path is not null")
            .groupBy("file_name", "part", F.col("file_path").alias("path"))
            .agg(F.count("*").alias("row_count"))
            .coalesce(1)
            .write.mode("append")
            .parquet(arrivals)
        )
        whole = complete_snapshots(
            spark.read.schema(MANIFEST_SCHEMA).parquet(manifest),
            spark.read.schema(ARRIVALS_SCHEMA).parquet(arrivals),
        )
        settled = _settled(loader)
        found = [tuple(r) for r in whole.select("file_date", "file_name", "paths").collect()]
        waiting = sorted(f for f in found if f[1] not in settled)
        for _, of_date in groupby(waiting, lambda f: f[0]):
            snapshots = list(of_date)
            files = [(day, file) for day, file, _ in snapshots]
            paths = sorted({path for _, _, own in snapshots for path in own})
            rows = spark.read.schema(schema).parquet(*paths)
            load(rows.where(F.col(name).isin([file for _, file in files])), files)

    query = (
        landed.unionByName(stated)
        .writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return loader


def follow_snapshots(
    spark: SparkSession,
    landing: str,
    manifest: str,
    loader: Loader,
    checkpoint: str,
    schema,
    files_per_batch: int | None = None,
) -> Loader:
    """Applies every snapshot that has landed whole in ``landing`` and is not yet applied.

    Files hold parsed snapshot rows (payload, ``line_num``, ``source_filename``, ``file_date`` and,
    for snapshots in parts, ``part``); ``manifest`` is a folder of rows of ``MANIFEST_SCHEMA``. Runs
    until the files present have been processed, then returns.
    """

    def load(rows: DataFrame, files: list) -> None:
        loader.apply_or_log(rows, files[0][0], *[name for _, name in files])

    return _follow(
        spark, landing, manifest, loader, checkpoint, schema, "source_filename", load, files_per_batch
    )


def follow_raw_lines(
    spark: SparkSession,
    landing: str,
    manifest: str,
    loader: Loader,
    checkpoint: str,
    spec: TableSpec,
    schema,
    files_per_batch: int | None = None,
) -> Loader:
    """Validates, parses and applies every raw file that has landed whole in ``landing``.

    Files hold ``(file_name, line_no, line)`` rows. A file failing validation changes nothing and
    is logged with its failure status.
    """

    def load(lines: DataFrame, files: list) -> None:
        load_valid_files(loader, lines, files, spec)

    return _follow(
        spark, landing, manifest, loader, checkpoint, schema, "file_name", load, files_per_batch
    )
