"""The cross-dataset master index of observations: validity, place and time of each record.

Rows point at a dataset's history row through (``dataset_name``, ``dataset_row_id``). Only the
rows of the dataset being loaded are ever touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptrail.spec import TableSpec


def append_observations(history: DataFrame, steps: DataFrame, spec: TableSpec) -> DataFrame:
    """Index rows for keys first seen in the loads of ``steps``: their version 1 in ``history``.

    Replacement versions are not indexed. ``obs_date`` is the day of ``orig_date``, ``obs_ts``
    is NULL and ``dataset_row_id`` links to the version's ``row_id``.
    """
    new_keys = steps.where("is_new").select(spec.key)
    first = history.where(F.col("version_no") == 1).join(new_keys, spec.key, "left_semi")
    return observations(first, spec, spec.key)


def observations(versions: DataFrame, spec: TableSpec, *more: str) -> DataFrame:
    """The index row of each version, without a number, after the columns ``more``."""
    return versions.select(
        *more,
        "start_date",
        "end_date",
        "current_flag",
        "location",
        "latitude",
        "longitude",
        F.to_date("orig_date").alias("obs_date"),
        F.lit(None).cast("timestamp_ntz").alias("obs_ts"),
        F.lit(spec.dataset_name).alias("dataset_name"),
        F.col("row_id").alias("dataset_row_id"),
    )


def close_observations(
    master: DataFrame, before: DataFrame, after: DataFrame, spec: TableSpec
) -> DataFrame:
    """Closes index rows whose history version was open in ``before`` and closed in ``after``.

    Such rows take the version's new ``end_date`` and ``current_flag`` false, even if they were
    already closed; rows of other datasets are returned unchanged.
    """
    was_open = before.where("current_flag").select(spec.key, "version_no", "row_id")
    closed = (
        after.where(~F.col("current_flag"))
        .select(spec.key, "version_no", F.col("end_date").alias("_closed_at"))
        .join(was_open, [spec.key, "version_no"])
        .where(F.col("row_id").isNotNull())
        .select(
            F.lit(spec.dataset_name).alias("_dataset"),
            F.col("row_id").alias("_row_id"),
            "_closed_at",
        )
    )
    joined = master.join(
        closed,
        (master["dataset_name"] == closed["_dataset"])
        & (master["dataset_row_id"] == closed["_row_id"]),
        "left",
    )
    hit = F.col("_closed_at").isNotNull()
    return joined.select(
        *[
            F.when(hit, F.col("_closed_at")).otherwise(F.col(c)).alias(c)
            if c == "end_date"
            else F.when(hit, F.lit(False)).otherwise(F.col(c)).alias(c)
            if c == "current_flag"
            else F.col(c)
            for c in master.columns
        ]
    )


def rebuild_observations(master: DataFrame, history: DataFrame, spec: TableSpec) -> DataFrame:
    """The index with this dataset's rows made from ``history``, replacement versions included.

    A version keeps the smallest number that the old index has for it; others get new numbers, larger
    than all. Rows of this dataset that link to no version are left out, and those of other datasets
    stay as they are. Rebuilding from the stored result changes nothing.
    """
    own = F.col("dataset_name").eqNullSafe(F.lit(spec.dataset_name))
    known = master.where(own).groupBy("dataset_row_id").agg(F.min("observation_id").alias("_known"))
    top = master.agg(F.coalesce(F.max("observation_id"), F.lit(0)).alias("_top"))
    new_id = F.lit(top.first()["_top"]) + 1 + F.monotonically_increasing_id()
    rebuilt = (
        observations(history, spec)
        .join(known, "dataset_row_id", "left")
        .withColumn("observation_id", F.coalesce("_known", new_id))
    )
    return master.where(~own).unionByName(rebuilt.select(*master.columns))


def identity_audit(
    before: DataFrame, history: DataFrame, added: DataFrame, dates: list, spec: TableSpec
) -> DataFrame:
    """Per load date, faults in the row ids of the versions ``added`` to ``before``.

    ``late_ids`` counts ids that aren't larger than all from before that load, and ``broken_links``
    the index rows for new keys that don't link to the key's first version.
    """
    day = F.to_date("start_date")
    days = before.sparkSession.createDataFrame([(d,) for d in dates], "file_date date")
    of_load = added.groupBy(day.alias("file_date")).agg(
        F.count("*").alias("versions_added"),
        F.min("row_id").alias("lowest_row_id"),
        F.max("row_id").alias("highest_row_id"),
        F.count_if(F.col("row_id").isNull()).alias("null_ids"),
    )
    # One row per load: the largest id that was there before it.
    stored = F.lit(before.agg(F.max("row_id")).first()[0])
    earlier = Window.orderBy("file_date").rowsBetween(Window.unboundedPreceding, -1)
    loads = days.join(of_load, "file_date", "left").withColumn(
        "_held", F.greatest(F.max("highest_row_id").over(earlier), stored)
    )
    shared = history.groupBy("row_id").agg(F.count("*").alias("_n")).where("_n > 1 and row_id is not null")
    ids = (
        added.select(day.alias("file_date"), "row_id")
        .join(loads.select("file_date", "_held"), "file_date")
        .join(shared, "row_id", "left")
        .groupBy("file_date")
        .agg(
            F.count_if(F.col("_n").isNotNull()).alias("repeated_ids"),
            F.count_if(F.col("row_id") <= F.col("_held")).alias("late_ids"),
        )
    )
    new = added.withColumn("is_new", F.col("version_no") == 1)
    first = history.where("version_no = 1").select(spec.key, F.col("row_id").alias("_first"))
    links = (
        append_observations(history, new, spec)
        .join(first, spec.key, "left")
        .groupBy(day.alias("file_date"))
        .agg(
            F.count("*").alias("links_added"),
            F.count_if(~F.col("dataset_row_id").eqNullSafe(F.col("_first"))).alias("broken_links"),
        )
    )
    counts = ["null_ids", "repeated_ids", "late_ids", "links_added", "broken_links"]
    return (
        loads.join(ids, "file_date", "left")
        .join(links, "file_date", "left")
        .select(
            "file_date",
            F.coalesce("versions_added", F.lit(0)).alias("versions_added"),
            "lowest_row_id",
            "highest_row_id",
            *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        )
    )
