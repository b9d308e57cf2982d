"""Jobs around the daily load: the whole run, its feed for a serving database, and its corrections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaptrail.functions.compare import NULL_BLIND
from snaptrail.operators.history import published_columns
from snaptrail.plans.code_jobs import stored_code_list
from snaptrail.plans.file_jobs import load_raw_files
from snaptrail.plans.history_jobs import _catch_up, staged_replay
from snaptrail.plans.loads import Loader, apply_in_order
from snaptrail.plans.report_jobs import class_changes
from snaptrail.session import new_run_dir
from snaptrail.sources import csv_lines, tables
from snaptrail.spec import CRIME
from snaptrail.storage import write_table

#: The snapshot that ``snapshot_withdrawal`` takes back: its file was cut off.
WITHDRAWN_DATE = dt.date(2026, 3, 6)


def changed_records_sync(spark: SparkSession, folder: str) -> DataFrame:
    """What each staged load adds to the changed records or alters there, for a serving database.

    Applied load by load to the changed records of the stored history, the rows give the full table.
    """
    loader = _catch_up(spark, folder, NULL_BLIND)
    path = f"{loader.root}/sync"
    for load in loader.loads:
        day = load["file_date"]
        rows = loader.before(day + dt.timedelta(days=1)).latest_alterations()
        columns = ["action", *published_columns(CRIME)]
        write_table(rows.select(F.lit(day).alias("file_date"), *columns), path, mode="append")
    return spark.read.parquet(path)


def withdraw(loader: Loader, day: dt.date, snapshots: DataFrame, root: str) -> Loader:
    """A loader under ``root`` whose history never saw the snapshot of ``day``.

    Loads before that date are taken over with the tables they wrote; only later ones are applied
    again. A date that was never loaded changes nothing.
    """
    if not loader.has_loaded(day):
        return loader
    corrected = loader.before(day, root)
    later = [(load["file_date"], name) for load in loader.loads for name in load["filenames"]]
    apply_in_order(corrected, snapshots, [f for f in later if f[0] > day])
    return corrected


def snapshot_withdrawal(spark: SparkSession, folder: str, day: dt.date = WITHDRAWN_DATE) -> DataFrame:
    """The history after the staged files, with the snapshot of ``day`` taken back afterwards."""
    loader = _catch_up(spark, folder, NULL_BLIND)
    snapshots = tables.staged_snapshots(spark, folder)
    corrected = withdraw(loader, day, snapshots, new_run_dir(spark, "withdrawal"))
    return corrected.history.select(*published_columns(CRIME))


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Every day's job in turn: refresh the code list, load the snapshot; then the class changes.

    Staged snapshots come first, then the landed raw files. A refused code list or snapshot leaves
    the dimension or the history as it was and doesn't stop the other.
    """
    codes = stored_code_list(spark, folder)
    code_lines = tables.read_table(spark, folder, tables.CODE_LINES)
    snapshots = tables.staged_snapshots(spark, folder)
    lines = tables.read_table(spark, folder, tables.SNAPSHOT_LINES)
    landed = lines.select("file_name").distinct().withColumn("day", csv_lines.file_date_of(F.col("file_name")))
    loader = Loader(spark, new_run_dir(spark, "daily_run"), CRIME, tables.stored_history(spark, folder))
    for day, name in tables.load_files(snapshots):
        codes.load(code_lines, through=day)
        apply_in_order(loader, snapshots, [(day, name)])
    for day, name in sorted((r["day"], r["file_name"]) for r in landed.collect()):
        codes.load(code_lines, through=day)
        load_raw_files(loader, lines.where(F.col("file_name") == name))
    return class_changes(loader.changed_records(), codes.codes)


def incremental_pull_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged file, the changes that a download of only recently updated rows would miss.

    Such a download takes the rows updated after everything that is there already. Missing records
    never show up in it.
    """
    snapshots = tables.staged_snapshots(spark, folder)
    steps = staged_replay(spark, folder)[1]
    stored = tables.stored_history(spark, folder).agg(F.max("updated_on").alias("_stored"))
    earlier = Window.orderBy("file_date").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    since = (
        snapshots.groupBy("file_date")
        .agg(F.max("updated_on").alias("_latest"))
        .select(
            "file_date",
            F.greatest(F.max("_latest").over(earlier), F.lit(stored.first()["_stored"])).alias("_since"),
        )
    )

    def pulled(updated_on):
        return updated_on.isNotNull() & (F.col("_since").isNull() | (updated_on > F.col("_since")))

    rows = snapshots.join(since, "file_date").groupBy("file_date").agg(
        F.count("*").alias("total_rows"), F.count_if(pulled(F.col("updated_on"))).alias("pulled_rows")
    )
    missed = ~pulled(F.col("row.updated_on"))
    changes = steps.join(since, "file_date").groupBy("file_date").agg(
        F.count_if("is_new").alias("new_keys"),
        F.count_if(F.col("is_new") & missed).alias("missed_new"),
        F.count_if("is_changed").alias("changed_keys"),
        F.count_if(F.col("is_changed") & missed).alias("missed_changed"),
        F.count_if("is_missing").alias("missing_keys"),
    )
    counts = ["new_keys", "missed_new", "changed_keys", "missed_changed", "missing_keys"]
    return rows.join(changes, "file_date", "left").select(
        "file_date", "total_rows", "pulled_rows", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts]
    )
