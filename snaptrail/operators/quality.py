"""Integrity rules for snapshots and histories, reported as counts per rule and column.

Spark enforces neither keys nor text lengths on Parquet, so these jobs stand in for the
constraints a database would check on insert. Every rule is reported, zeros included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptrail.spec import TableSpec


def long_counts(wide: DataFrame, pairs, keys=()) -> DataFrame:
    """Turns one column per (rule, column) pair into rows ``(*keys, rule, column, violations)``.

    ``pairs`` lists (rule, column, source column name); ``column`` may be None.
    """
    return wide.select(
        *keys,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(rule).alias("rule"),
                        F.lit(column).cast("string").alias("column"),
                        F.coalesce(F.col(f"`{name}`"), F.lit(0)).cast("bigint").alias("violations"),
                    )
                    for rule, column, name in pairs
                ]
            )
        ).alias("_v"),
    ).select(*keys, "_v.*")


def snapshot_violations(
    snapshots: DataFrame, spec: TableSpec, file_col: str = "source_filename"
) -> DataFrame:
    """Per file: NULL keys, keys on more than one line, and over-long values per text column."""
    key = F.col(spec.key)
    limits = spec.text_limits
    per_key = snapshots.groupBy(file_col, spec.key).agg(
        F.count(F.lit(1)).alias("_lines"),
        *[F.count_if(F.length(c) > n).alias(f"length:{c}") for c, n in limits.items()],
    )
    per_file = per_key.groupBy(file_col).agg(
        F.sum(F.when(key.isNull(), F.col("_lines")).otherwise(0)).alias("null_key"),
        F.count_if(key.isNotNull() & (F.col("_lines") > 1)).alias("repeated_key"),
        *[F.sum(F.col(f"`length:{c}`")).alias(f"length:{c}") for c in limits],
    )
    pairs = [("null_key", spec.key, "null_key"), ("repeated_key", spec.key, "repeated_key")]
    pairs += [("length", c, f"length:{c}") for c in limits]
    return long_counts(per_file, pairs, [file_col])


def history_violations(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Rule counts over a stored history.

    null_key: rows without a key. repeated_version: rows beyond the first per (key,
    start_date). repeated_row_id: rows beyond the first per row_id. open_count: keys without
    exactly one open row. bad_interval: open rows with an end, closed rows without one, or rows
    ending before they start. overlap and gap: consecutive versions (by start) where the later
    starts before, or after, the earlier ends. lineage: later versions with a rank or source
    file, or first versions without one.
    """
    key = spec.key
    by_key = Window.partitionBy(key)
    ordered = by_key.orderBy("start_date", "row_id")
    rn = F.row_number().over(ordered)
    x = history.select(
        key,
        "start_date",
        "end_date",
        "current_flag",
        "dup_ver",
        "source_filename",
        rn.alias("_rn"),
        F.lag("end_date").over(ordered).alias("_prev_end"),
        F.count_if("current_flag").over(by_key).alias("_opens"),
        F.row_number()
        .over(Window.partitionBy(key, "start_date").orderBy("row_id"))
        .alias("_dup"),
    )
    later = F.col("_rn") > 1
    bad_interval = (
        (F.col("current_flag") & F.col("end_date").isNotNull())
        | (~F.col("current_flag") & F.col("end_date").isNull())
        | (F.col("end_date") < F.col("start_date"))
    )
    lineage = (later & (F.col("dup_ver").isNotNull() | F.col("source_filename").isNotNull())) | (
        ~later & (F.col("dup_ver").isNull() | F.col("source_filename").isNull())
    )
    per_key_rules = x.agg(
        F.count_if(F.col(key).isNull()).alias("null_key"),
        F.count_if(F.col("_dup") > 1).alias("repeated_version"),
        F.count_if(F.col(key).isNotNull() & (F.col("_rn") == 1) & (F.col("_opens") != 1)).alias(
            "open_count"
        ),
        F.count_if(F.coalesce(bad_interval, F.lit(False))).alias("bad_interval"),
        F.count_if(later & (F.col("start_date") < F.col("_prev_end"))).alias("overlap"),
        F.count_if(later & (F.col("start_date") > F.col("_prev_end"))).alias("gap"),
        F.count_if(lineage).alias("lineage"),
    )
    repeated_ids = (
        history.groupBy("row_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.sum(F.col("_n") - 1).alias("repeated_row_id"))
    )
    first = long_counts(
        per_key_rules,
        [(r, None, r) for r in ("null_key", "repeated_version", "open_count", "bad_interval",
                                "overlap", "gap", "lineage")],
    )
    second = long_counts(repeated_ids, [("repeated_row_id", None, "repeated_row_id")])
    return first.unionByName(second).select("rule", "violations")
