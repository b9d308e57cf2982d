"""Jobs that build or read the versioned history of the incident register.

Each job takes a Spark session and the folder holding the stored tables and returns a
DataFrame. Jobs that must keep tables write them under a fresh run folder below the session's
shared checkpoint folder (``snaptrail.session``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaptrail.functions.compare import NULL_BLIND, NULL_SAFE
from snaptrail.operators import reports
from snaptrail.operators.history import (
    as_of,
    published_columns,
    current_versions,
    day_grain,
    empty_history,
    number_rows,
    placed,
    replay,
)
from snaptrail.operators.deltas import DeletionRule
from snaptrail.operators.dimension import with_class
from snaptrail.operators.master import (
    append_observations,
    close_observations,
    identity_audit,
    rebuild_observations,
)
from snaptrail.plans.loads import (
    backfill,
    catch_up,
    load_batch,
    refresh_changed_records,
    replay_stored,
)
from snaptrail.session import new_run_dir
from snaptrail.sources import tables
from snaptrail.spec import CRIME
from snaptrail.storage import read_history, write_history, write_table

# Instant at which history_as_of reconstructs the register.
AS_OF_INSTANT = dt.datetime(2026, 3, 4, 12, 0, 0)


def staged_replay(spark: SparkSession, folder: str, compare: str = NULL_BLIND, spec=CRIME):
    """(history, change log) of the staged files applied to the stored history, in one pass."""
    history = tables.stored_history(spark, folder, spec)
    snapshots = tables.staged_snapshots(spark, folder, spec)
    return replay(history, snapshots, spec, tables.load_dates(snapshots), compare)


def staged_history(spark: SparkSession, folder: str, compare: str = NULL_BLIND) -> DataFrame:
    """The stored history after the staged files, from a change log that is written once."""
    snapshots = tables.staged_snapshots(spark, folder)
    return replay_stored(
        spark,
        tables.stored_history(spark, folder),
        snapshots,
        CRIME,
        tables.load_dates(snapshots),
        f"{new_run_dir(spark, 'staged_history')}/changes",
        compare,
    )


def history_init(spark: SparkSession, folder: str) -> DataFrame:
    """The first history: one open version per key of the first staged file."""
    snapshots = tables.staged_snapshots(spark, folder)
    first = tables.first_date(snapshots)
    root = new_run_dir(spark, "history_init")
    history = replay_stored(
        spark, empty_history(spark, CRIME), snapshots, CRIME, [first], f"{root}/changes"
    )
    path = f"{root}/history"
    write_history(history, path, CRIME)
    return read_history(spark, path, CRIME).select(*published_columns(CRIME))


def _catch_up(spark: SparkSession, folder: str, compare: str, deletions: DeletionRule | None = None):
    snapshots = tables.staged_snapshots(spark, folder)
    return catch_up(
        spark,
        tables.stored_history(spark, folder),
        snapshots,
        tables.load_files(snapshots),
        CRIME,
        new_run_dir(spark, "catch_up"),
        compare,
        deletions,
    )


def history_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history after loading the staged files one at a time, oldest first."""
    return _catch_up(spark, folder, NULL_BLIND).history.select(*published_columns(CRIME))


def deletion_tracking_load(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history after the staged files, with flags on just the records that are gone.

    A file that lacks more than a twentieth of the live records counts as cut off and is refused. A
    flag names the first day of absence and ends when the record returns.
    """
    loader = _catch_up(spark, folder, NULL_BLIND, DeletionRule(most_missing=0.05))
    return loader.history.select(*published_columns(CRIME))


def vanished_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records gone from the source after the staged files: since when, and their offence class.

    Records with a code that the dimension lacks are listed too.
    """
    history = deletion_tracking_load(spark, folder)
    versions = history.groupBy("id").agg(F.count("*").alias("versions"))
    gone = history.where("current_flag and deleted_flag").join(versions, "id")
    codes = tables.read_table(spark, folder, tables.CODES)
    return with_class(gone, codes).select(
        "id",
        F.to_date("deleted_on").alias("gone_since"),
        "versions",
        "case_number",
        "primary_type",
        "description",
        "iucr",
        "index_class",
    )


def row_identity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged load, whether the row ids of its versions are set, unique and larger than earlier
    ones, and whether the master index rows for its new records link to the right versions."""
    loader = _catch_up(spark, folder, NULL_BLIND)
    history, before = loader.history, tables.stored_history(spark, folder)
    added = history.join(before, ["id", "version_no"], "left_anti")
    return identity_audit(before, history, added, sorted(loads["file_date"] for loads in loader.loads), CRIME)


def history_catch_up_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """As ``history_catch_up``, counting a change to or from NULL as a change."""
    return staged_history(spark, folder, NULL_SAFE).select(*published_columns(CRIME))


def history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """A history rebuilt from the staged files alone, starting from an empty history."""
    snapshots = tables.staged_snapshots(spark, folder)
    history = backfill(
        spark,
        snapshots,
        tables.load_files(snapshots),
        CRIME,
        new_run_dir(spark, "backfill"),
    )
    return history.select(*published_columns(CRIME))


def differing_rows(left: DataFrame, right: DataFrame, only_left: str, only_right: str) -> DataFrame:
    """Rows that one table has more often than the other, as many times, with the ``side`` that has them.

    Both tables are dealt out once; NULL equals NULL.
    """
    both = left.withColumn("_more", F.lit(1)).unionByName(right.withColumn("_more", F.lit(-1)))
    more = F.col("_more")
    side = F.when(more > 0, only_left).otherwise(only_right)
    return (
        both.groupBy(*left.columns)
        .agg(F.sum("_more").alias("_more"))
        .where(more != 0)
        .select(*left.columns, F.explode(F.array_repeat(side, F.abs(more).cast("int"))).alias("side"))
    )


def backfill_equals_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Per start day, the versions of a backfill and of a step-by-step load, and those that differ.

    Both start from an empty history. Rows without an equal in the other one are stored.
    """
    sides = ("only_backfill", "only_catch_up")
    snapshots = tables.staged_snapshots(spark, folder)
    root = new_run_dir(spark, "backfill_check")
    loader = catch_up(
        spark, empty_history(spark, CRIME), snapshots, tables.load_files(snapshots), CRIME, root
    )
    stepwise = loader.history.select(*published_columns(CRIME))
    at_once = history_backfill(spark, folder)
    write_table(differing_rows(at_once, stepwise, *sides), f"{root}/differences")

    def tagged(rows: DataFrame, side) -> DataFrame:
        return rows.select(F.to_date("start_date").alias("start_day"), side.alias("side"))

    rows = (
        tagged(at_once, F.lit("backfill_rows"))
        .unionAll(tagged(stepwise, F.lit("catch_up_rows")))
        .unionAll(tagged(spark.read.parquet(f"{root}/differences"), F.col("side")))
    )
    return rows.groupBy("start_day").agg(
        *[
            F.count_if(F.col("side") == side).alias(side)
            for side in ("backfill_rows", "catch_up_rows", *sides)
        ]
    )


def backfill_change_list(spark: SparkSession, folder: str) -> DataFrame:
    """The change list of a history rebuilt from the staged files."""
    snapshots = tables.staged_snapshots(spark, folder)
    root = new_run_dir(spark, "backfill_change_list")
    history = backfill(spark, snapshots, tables.load_files(snapshots), CRIME, root)
    refresh_changed_records(history, f"{root}/changed_records", CRIME)
    changed = spark.read.parquet(f"{root}/changed_records")
    return reports.change_list(changed, CRIME)


def changed_records_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputes the stored table of all versions of records with several versions."""
    stored = tables.read_table(spark, folder, tables.HISTORY)
    root = new_run_dir(spark, "changed_records")
    write_table(reports.multi_version_rows(stored, CRIME), f"{root}/changed_records", "overwrite")
    return spark.read.parquet(f"{root}/changed_records").select(*stored.columns)


def current_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's open version after the staged loads, soft-deleted ones included."""
    return current_versions(staged_history(spark, folder)).select(
        *CRIME.columns, "version_no", "start_date", "deleted_flag", "deleted_on"
    )


def history_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's state at a past instant, reconstructed from the versioned history."""
    return as_of(staged_history(spark, folder), AS_OF_INSTANT).select("version_no", *CRIME.columns)


def day_grain_history(spark: SparkSession, folder: str) -> DataFrame:
    """The caught-up history with whole-day validity ranges."""
    return day_grain(staged_history(spark, folder), CRIME)


def closed_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Versions that the staged loads close because a newer version replaced them."""
    _, steps = staged_replay(spark, folder)
    return steps.where("is_changed").select(
        "id",
        F.col("prev.version_no").alias("version_no"),
        F.col("prev.start_date").alias("start_date"),
        F.col("file_date").cast("timestamp_ntz").alias("end_date"),
        F.col("row.source_filename").alias("closing_file"),
    )


def arrest_flips(spark: SparkSession, folder: str) -> DataFrame:
    """Per record, how often its arrest status flipped between consecutive versions."""
    history = staged_history(spark, folder)
    prev = F.lag("arrest").over(Window.partitionBy("id").orderBy("version_no"))
    pairs = history.select("id", F.col("arrest").alias("_to"), prev.alias("_from")).where(
        F.col("_to").isNotNull() & F.col("_from").isNotNull()
    )
    return (
        pairs.groupBy("id")
        .agg(
            F.count_if(~F.col("_from") & F.col("_to")).alias("to_true"),
            F.count_if(F.col("_from") & ~F.col("_to")).alias("to_false"),
        )
        .where((F.col("to_true") + F.col("to_false")) > 0)
    )


def master_index_append(spark: SparkSession, folder: str) -> DataFrame:
    """Master index rows for the records first seen during the staged loads.

    The staged files are loaded in one pass so that every new version gets a row id; each
    first version of a new key becomes an index row linked to that id, numbered after the
    index's highest ``observation_id``, and appended to the run's copy of the index.
    """
    snapshots = tables.staged_snapshots(spark, folder)
    root = new_run_dir(spark, "master_append")
    history, steps = load_batch(
        spark, tables.stored_history(spark, folder), snapshots, tables.load_dates(snapshots),
        CRIME, root,
    )
    master = tables.read_table(spark, folder, tables.MASTER)
    staged_rows = f"{root}/new_observations"
    write_table(placed(append_observations(history, steps, CRIME)), staged_rows)
    top = master.agg(F.max("observation_id")).first()[0]
    rows, _ = number_rows(spark.read.parquet(staged_rows), (top or 0) + 1, "observation_id")
    index = f"{root}/{tables.MASTER}"
    write_table(master, index)
    write_table(rows.select(*master.columns), index, mode="append")
    return spark.read.parquet(staged_rows).select(
        "id",
        "start_date",
        "end_date",
        "current_flag",
        "location",
        "latitude",
        "longitude",
        "obs_date",
        "obs_ts",
        "dataset_name",
    )


def master_index_close(spark: SparkSession, folder: str) -> DataFrame:
    """The master index with rows of versions closed by the staged loads closed too."""
    stored = tables.stored_history(spark, folder)
    history = staged_history(spark, folder)
    master = tables.read_table(spark, folder, tables.MASTER)
    updated = close_observations(master, stored, history, CRIME)
    path = f"{new_run_dir(spark, 'master_close')}/master"
    write_table(updated, path)
    return spark.read.parquet(path).select(*master.columns)


def master_index_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """The master index with its incident rows made anew from the stored history."""
    master = tables.read_table(spark, folder, tables.MASTER)
    path = f"{new_run_dir(spark, 'master_rebuild')}/{tables.MASTER}"
    write_table(rebuild_observations(master, tables.stored_history(spark, folder), CRIME), path)
    return spark.read.parquet(path)


# Every stored version of the keys with two or more versions.
CHANGED_RECORDS_SQL = """
SELECT * FROM crime_history
WHERE id IN (SELECT id FROM crime_history GROUP BY id HAVING COUNT(*) > 1)
"""
