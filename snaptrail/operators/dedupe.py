"""Duplicate handling inside one snapshot file: the last line of a key is its state.

A key may occur on many lines of one file, and one hot key can hold a large share of all lines.
``keep_last`` is therefore an aggregation (partial aggregation combines a hot key's lines on
the map side before the shuffle), and ``duplicate_rank`` ranks lines inside bounded line-number
buckets so that no single task has to sort all lines of a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptrail.spec import TableSpec

# Lines per rank bucket: bounds the rows that one window partition sorts.
RANK_BUCKET_LINES = 1 << 20


def keep_last(
    snapshots: DataFrame,
    spec: TableSpec,
    file_col: str = "file_date",
    order_col: str = "line_num",
) -> DataFrame:
    """One row per (file, key): the key's line with the largest ``order_col``, unchanged."""
    others = [c for c in snapshots.columns if c not in (file_col, spec.key, order_col)]
    packed = F.max(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_last")
    return (
        snapshots.groupBy(file_col, spec.key)
        .agg(packed)
        .select(
            *[
                F.col(f"_last.{c}").alias(c) if c not in (file_col, spec.key) else F.col(c)
                for c in snapshots.columns
            ]
        )
    )


def duplicate_rank(
    snapshots: DataFrame,
    spec: TableSpec,
    file_col: str = "source_filename",
    order_col: str = "line_num",
    bucket_lines: int = RANK_BUCKET_LINES,
) -> DataFrame:
    """Adds ``dup_ver``: a line's rank within its (file, key), 1 for the last line.

    Lines are ranked inside buckets of ``bucket_lines`` consecutive line numbers, and each
    bucket's rank offset is the number of the key's lines in later buckets. The offset table has
    one row per (file, key, bucket), so it stays small even for a hot key.
    """
    group = [file_col, spec.key]
    with_bucket = snapshots.withColumn("_bucket", F.floor(F.col(order_col) / bucket_lines))
    local = with_bucket.withColumn(
        "_local",
        F.row_number().over(
            Window.partitionBy(*group, "_bucket").orderBy(F.col(order_col).desc())
        ),
    )
    offsets = (
        with_bucket.groupBy(*group, "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(
                    Window.partitionBy(*group)
                    .orderBy(F.col("_bucket").desc())
                    .rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .drop("_n")
    )
    return (
        local.join(offsets, [*group, "_bucket"])
        .withColumn("dup_ver", (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_bucket", "_local", "_offset")
    )
