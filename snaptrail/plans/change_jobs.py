"""Jobs that describe what each staged load changed, from the loads' change log.

The staged files are evaluated against the stored history in one pass (``staged_replay``); the
result is the same as loading them one at a time, and every job here is a filter or a grouped
count over that change log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.functions.compare import NULL_BLIND
from snaptrail.operators import changes
from snaptrail.operators.history import replay
from snaptrail.plans.history_jobs import staged_replay
from snaptrail.session import new_run_dir
from snaptrail.sources import tables
from snaptrail.spec import CRIME
from snaptrail.storage import write_table


def _steps(spark: SparkSession, folder: str, spec=CRIME) -> DataFrame:
    return staged_replay(spark, folder, NULL_BLIND, spec)[1]


def new_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged load, the keys the history has never held."""
    return changes.keys_where(_steps(spark, folder), "is_new", CRIME)


def changed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged load, the keys whose incoming row differs from their open version."""
    return changes.keys_where(_steps(spark, folder), "is_changed", CRIME)


def missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged load, the stored keys that the file no longer contains."""
    return changes.keys_where(_steps(spark, folder), "is_missing", CRIME)


def changed_keys_all_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Changed keys per load when every payload column is tracked."""
    steps = _steps(spark, folder, CRIME.all_columns_tracked())
    return changes.keys_where(steps, "is_changed", CRIME)


def returned_records(spark: SparkSession, folder: str) -> DataFrame:
    """Keys back in a file after being missing, and whether they came back changed."""
    return (
        _steps(spark, folder)
        .where("is_returned")
        .select("file_date", "id", F.col("is_changed").alias("changed"))
    )


def changed_fields_per_load(spark: SparkSession, folder: str) -> DataFrame:
    """For each change found at a load, the tracked fields that changed, old and new values."""
    return changes.changed_fields(_steps(spark, folder), CRIME)


def field_change_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per tracked field, how often it changed across the staged loads."""
    return changes.field_change_counts(_steps(spark, folder), CRIME)


def ignored_carried_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Per load, records whose edits touch only carried fields, which the history drops."""
    return changes.carried_only_edits(_steps(spark, folder), CRIME)


def changes_by_primary_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per load and incoming primary type, how many records got a new version."""
    return (
        _steps(spark, folder)
        .where("is_changed")
        .groupBy("file_date", F.col("row.primary_type").alias("primary_type"))
        .agg(F.count(F.lit(1)).alias("changes"))
    )


def change_events(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed of the staged loads, appended to an event table, one partition per load."""
    events = changes.events(_steps(spark, folder), CRIME)
    path = f"{new_run_dir(spark, 'change_events')}/events"
    write_table(events, path, mode="append", partition_by=["file_date"])
    return spark.read.parquet(path).select("file_date", "id", "event")


def load_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per load: the file's rows and keys and how many keys were new, changed and missing."""
    snapshots = tables.staged_snapshots(spark, folder)
    return changes.load_summary(snapshots, _steps(spark, folder), CRIME)


def deletion_rate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per load, the share of known records that the file lacks."""
    return changes.deletion_rates(load_change_summary(spark, folder))


def absence_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of consecutive staged files from which a known record is missing."""
    snapshots = tables.staged_snapshots(spark, folder)
    dates = tables.load_dates(snapshots)
    history = tables.stored_history(spark, folder)
    _, steps = replay(history, snapshots, CRIME, dates)
    return changes.absence_runs(steps, dates, CRIME)


def class_counts_per_load(spark: SparkSession, folder: str) -> DataFrame:
    """After each load, the number of live records per offence class."""
    snapshots = tables.staged_snapshots(spark, folder)
    dates = tables.load_dates(snapshots)
    history = tables.stored_history(spark, folder)
    _, steps = replay(history, snapshots, CRIME, dates)
    codes = tables.read_table(spark, folder, tables.CODES)
    return changes.live_class_counts(history, steps, dates, codes, CRIME)
