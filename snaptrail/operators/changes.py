"""Per-load views of a change log (see ``snaptrail.operators.history.load_steps``).

A change log row describes one key at one load: new, changed, missing, returned, or carrying
an edit to carried columns only, with the open version before the load (``prev``) and the
incoming line (``row``). Everything here is a filter, an explode or a grouped count over it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptrail.functions.compare import NULL_SAFE, column_differs, differing_columns
from snaptrail.functions.text import value_text
from snaptrail.spec import TableSpec

EVENTS = (("is_new", "new"), ("is_changed", "changed"), ("is_missing", "missing"),
          ("is_returned", "returned"))


def keys_where(steps: DataFrame, flag: str, spec: TableSpec) -> DataFrame:
    return steps.where(F.col(flag)).select("file_date", spec.key)


def events(steps: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per (file_date, key, event) for new, changed, missing and returned keys."""
    tagged = F.array_compact(
        F.array(*[F.when(F.col(flag), F.lit(name)) for flag, name in EVENTS])
    )
    return steps.select("file_date", spec.key, F.explode(tagged).alias("event"))


def changed_fields(steps: DataFrame, spec: TableSpec) -> DataFrame:
    """Per changed key and load, each tracked field whose old and new values are both non-NULL
    and unequal, with both values as text."""
    types = {c: spec.spark_type(c) for c in spec.tracked}
    pairs = F.array(
        *[
            F.when(
                column_differs(F.col(f"prev.{c}"), F.col(f"row.{c}")),
                F.struct(
                    F.lit(c).alias("field"),
                    value_text(F.col(f"prev.{c}"), types[c]).alias("old_value"),
                    value_text(F.col(f"row.{c}"), types[c]).alias("new_value"),
                ),
            )
            for c in spec.tracked
        ]
    )
    return (
        steps.where("is_changed")
        .select("file_date", spec.key, F.explode(F.array_compact(pairs)).alias("_f"))
        .select("file_date", spec.key, "_f.*")
    )


def field_change_counts(steps: DataFrame, spec: TableSpec) -> DataFrame:
    """Per tracked field, zeros included, how many (load, key) changes touched it."""
    counts = steps.where("is_changed").agg(
        *[
            F.count_if(column_differs(F.col(f"prev.{c}"), F.col(f"row.{c}"))).alias(c)
            for c in spec.tracked
        ]
    )
    return counts.unpivot([], list(spec.tracked), "field", "changes").select(
        "field", F.col("changes").cast("bigint")
    )


def carried_only_edits(steps: DataFrame, spec: TableSpec) -> DataFrame:
    """Per load, keys whose incoming line differs from the open version in carried columns
    only (NULL-safely); the history drops such edits. ``fields`` lists those columns."""
    return steps.where("carried_edit").select(
        "file_date",
        spec.key,
        differing_columns(F.col("prev"), F.col("row"), spec.carried, NULL_SAFE).alias("fields"),
    )


def load_summary(snapshots: DataFrame, steps: DataFrame, spec: TableSpec) -> DataFrame:
    """Per load date: raw rows, distinct keys, and new, changed and missing key counts."""
    sizes = snapshots.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_distinct(spec.key).alias("distinct_ids")
    )
    counts = steps.groupBy("file_date").agg(
        F.count_if("is_new").alias("new_keys"),
        F.count_if("is_changed").alias("changed_keys"),
        F.count_if("is_missing").alias("missing_keys"),
    )
    return sizes.join(counts, "file_date", "left").select(
        "file_date",
        "raw_rows",
        "distinct_ids",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("new_keys", "changed_keys", "missing_keys")],
    )


def deletion_rates(summary: DataFrame) -> DataFrame:
    """Per load, known keys, those missing from the file, and their fraction.

    Known keys before a load are the file's keys that are not new plus the missing ones.
    """
    known = F.col("distinct_ids") - F.col("new_keys") + F.col("missing_keys")
    return summary.select(
        "file_date",
        known.cast("bigint").alias("known_keys"),
        F.col("missing_keys"),
        F.when(known > 0, F.col("missing_keys") / known).alias("missing_fraction"),
    )


def absence_runs(steps: DataFrame, dates: list[dt.date], spec: TableSpec) -> DataFrame:
    """Maximal runs of consecutive loads from which a known key is missing.

    Loads are numbered by position in ``dates``; missing loads of one key whose position minus
    their rank within the key is equal form one run. A run that ends before the last load is
    followed by a load that holds the key again.
    """
    ordinal = F.element_at(
        F.create_map(*[x for i, d in enumerate(dates) for x in (F.lit(d), F.lit(i))]),
        F.col("file_date"),
    )
    missing = steps.where("is_missing").select(spec.key, "file_date", ordinal.alias("_pos"))
    run = F.col("_pos") - F.row_number().over(Window.partitionBy(spec.key).orderBy("_pos"))
    return (
        missing.withColumn("_run", run)
        .groupBy(spec.key, "_run")
        .agg(
            F.min("file_date").alias("first_missing"),
            F.max("file_date").alias("last_missing"),
            F.count(F.lit(1)).alias("files"),
            F.max("_pos").alias("_last"),
        )
        .select(
            spec.key,
            "first_missing",
            "last_missing",
            "files",
            (F.col("_last") < len(dates) - 1).alias("returned"),
        )
    )


def live_class_counts(
    before: DataFrame,
    steps: DataFrame,
    dates: list[dt.date],
    codes: DataFrame,
    spec: TableSpec,
) -> DataFrame:
    """After each load, the number of open, unflagged versions per offence class.

    Counts start from the open, unflagged versions of ``before`` and move by each load's
    deltas: a new key adds its class, a changed key moves from its old class (if it was live)
    to its new one, and a missing key leaves its class when it is first flagged. No version is
    expanded over dates: only the per-class base counts and the per-(date, class) deltas are,
    each to the dates at or after it, and one grouped sum adds them up.
    """
    from snaptrail.operators.dimension import with_class

    base = (
        with_class(before.where(F.col("current_flag") & ~F.col("deleted_flag")), codes, "_class")
        .groupBy("_class")
        .agg(F.count(F.lit(1)).alias("_base"))
    )
    live_prev = F.col("prev").isNotNull() & ~F.col("prev.deleted_flag")
    moves = F.array(
        F.when(F.col("is_new") | F.col("is_changed"),
               F.struct(F.col("row.iucr").alias("iucr"), F.lit(1).alias("delta"))),
        F.when((F.col("is_changed") | F.col("is_missing")) & live_prev,
               F.struct(F.col("prev.iucr").alias("iucr"), F.lit(-1).alias("delta"))),
    )
    deltas = (
        steps.where(F.col("is_new") | F.col("is_changed") | F.col("is_missing"))
        .select("file_date", F.explode(F.array_compact(moves)).alias("_m"))
        .select("file_date", "_m.*")
    )
    deltas = (
        with_class(deltas, codes, "_class")
        .groupBy("file_date", "_class")
        .agg(F.sum("delta").alias("_delta"))
    )
    all_dates = F.array(*[F.lit(d) for d in dates])
    from_base = base.select(
        F.explode(all_dates).alias("file_date"), "_class", F.col("_base").alias("_n")
    )
    from_deltas = deltas.select(
        F.explode(F.filter(all_dates, lambda d: d >= F.col("file_date"))).alias("file_date"),
        "_class",
        F.col("_delta").alias("_n"),
    )
    counted = (
        from_base.unionByName(from_deltas)
        .groupBy("file_date", "_class")
        .agg(F.sum("_n").alias("records"))
    )
    return counted.where(F.col("records") > 0).select(
        "file_date", F.col("_class").alias("index_class"), F.col("records").cast("bigint")
    )
