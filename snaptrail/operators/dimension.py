"""The offence-code dimension: padded code matching, class lookup and the Type 1 refresh.

Versions store codes such as ``0112`` while the dimension may hold ``112``. A version matches a
dimension row when its code equals the row's code, or equals that code left-padded with ``0``
to four characters (``lpad`` also cuts longer codes to four). Written as an OR condition this
would plan as a nested-loop join; instead each dimension row is expanded to its (at most two)
match keys and joined on equality, so the join is a hash join. Spark ships the dimension to every
executor when its measured size allows.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptrail.spec import CODES, TableSpec

CODE_WIDTH = 4
UNMATCHED_CLASS = "-"


def match_keys(codes: DataFrame, code_col: str = "iucr") -> DataFrame:
    """One row per dimension row and distinct match key (the raw and the padded code)."""
    code = F.col(code_col)
    return codes.withColumn(
        "_match", F.explode(F.array_distinct(F.array(code, F.lpad(code, CODE_WIDTH, "0"))))
    )


def code_join(versions: DataFrame, codes: DataFrame, code_col: str = "iucr") -> DataFrame:
    """Inner join of versions to dimension rows by padded code; double matches give two rows.

    Adds ``dim_iucr`` and ``index_code`` (the dimension's class, possibly NULL).
    """
    keys = match_keys(codes, "iucr").select(
        F.col("_match"), F.col("iucr").alias("dim_iucr"), F.col("index_code")
    )
    return versions.join(keys, versions[code_col] == keys["_match"]).drop("_match")


def index_label(index_code: Column) -> Column:
    return F.when(index_code == "I", F.lit("Index")).otherwise(F.lit("Non-Index"))


def index_flag(index_code: Column) -> Column:
    return F.when(index_code == "I", F.lit("Yes")).otherwise(F.lit("No"))


def class_lookup(codes: DataFrame) -> DataFrame:
    """One row per match key: the class it resolves to, an exact code match winning."""
    best = F.min(
        F.struct(
            (F.col("_match") != F.col("iucr")).alias("padded"),
            F.col("iucr").alias("dim_iucr"),
            F.col("index_code"),
        )
    )
    return (
        match_keys(codes)
        .groupBy("_match")
        .agg(best.alias("_best"))
        .select(
            F.col("_match").alias("_lk_match"),
            F.col("_best.index_code").alias("_lk_class"),
            F.lit(True).alias("_lk_hit"),
        )
    )


def with_class(
    versions: DataFrame, codes: DataFrame, out: str = "index_class", code_col: str = "iucr"
) -> DataFrame:
    """Adds each version's class: the matched row's ``index_code`` (NULL stays NULL), ``-``
    when no dimension row matches."""
    lookup = class_lookup(codes)
    joined = versions.join(lookup, versions[code_col] == lookup["_lk_match"], "left")
    return joined.withColumn(
        out, F.when(F.col("_lk_hit"), F.col("_lk_class")).otherwise(F.lit(UNMATCHED_CLASS))
    ).drop("_lk_match", "_lk_class", "_lk_hit")


def feed_violations(feed: DataFrame, spec: TableSpec = CODES) -> DataFrame:
    """Rule counts for a downloaded code list: NULL, repeated and over-long codes and texts."""
    key = F.col(spec.key)
    per_code = feed.groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[
            F.count_if(F.length(F.col(c)) > n).alias(f"length:{c}")
            for c, n in spec.text_limits.items()
        ],
    )
    counts = per_code.agg(
        F.sum(F.when(key.isNull(), F.col("_rows")).otherwise(0)).alias("null_code"),
        F.count_if(key.isNotNull() & (F.col("_rows") > 1)).alias("repeated_code"),
        *[F.sum(F.col(f"`length:{c}`")).alias(f"length:{c}") for c in spec.text_limits],
    )
    pairs = [("null_code", spec.key, "null_code"), ("repeated_code", spec.key, "repeated_code")]
    pairs += [("length", c, f"length:{c}") for c in spec.text_limits]
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(rule).alias("rule"),
                        F.lit(column).alias("column"),
                        F.coalesce(F.col(f"`{name}`"), F.lit(0))
                        .cast("bigint")
                        .alias("violations"),
                    )
                    for rule, column, name in pairs
                ]
            )
        ).alias("_v")
    ).select("_v.*")


def upsert(stored: DataFrame, incoming: DataFrame, key: str = "iucr") -> DataFrame:
    """Type 1 upsert: incoming rows win in all columns; stored rows not supplied are kept."""
    kept = stored.join(incoming.select(key), key, "left_anti")
    return incoming.unionByName(kept)


def replaced_rows(stored: DataFrame, incoming: DataFrame, spec: TableSpec = CODES) -> DataFrame:
    """Stored rows whose successor in ``incoming`` differs, each beside it; NULL is a value.

    The class of a code has changed when ``index_code`` differs.
    """
    old, new = stored.alias("old"), incoming.alias("new")
    differs = [~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in spec.non_key]
    return (
        old.join(new, F.col(f"old.{spec.key}") == F.col(f"new.{spec.key}"))
        .where(reduce(or_, differs))
        .select(
            F.col(f"old.{spec.key}").alias(spec.key),
            *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("old", "new") for c in spec.non_key],
            (~F.col("old.index_code").eqNullSafe(F.col("new.index_code"))).alias("class_changed"),
        )
    )
