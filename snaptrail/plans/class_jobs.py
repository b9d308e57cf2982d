"""Why and where offences move between the classes of the code dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.functions.compare import NULL_BLIND
from snaptrail.operators.dimension import with_class
from snaptrail.plans.code_jobs import stored_code_list
from snaptrail.plans.history_jobs import _catch_up, staged_history
from snaptrail.sources import tables
from snaptrail.storage import write_table


def moved_classes(
    before: DataFrame, after: DataFrame, old_codes: DataFrame, new_codes: DataFrame
) -> DataFrame:
    """Records whose class differs between two histories, each with the code dimension of its day.

    ``record_edited`` says that the record's codes differ in class in the old dimension, and
    ``code_list_edited`` that the new code's class differs between the dimensions. NULL is a class of
    its own. Only records with an open version in both histories are compared.
    """
    old = before.where("current_flag").select("id", F.col("iucr").alias("old_iucr"))
    new = after.where("current_flag").select("id", F.col("iucr").alias("new_iucr"))
    pairs = with_class(old.join(new, "id"), old_codes, "old_class", "old_iucr")
    pairs = with_class(pairs, old_codes, "_then", "new_iucr")
    pairs = with_class(pairs, new_codes, "new_class", "new_iucr")
    differ = lambda a, b: ~F.col(a).eqNullSafe(F.col(b))
    return pairs.where(differ("old_class", "new_class")).select(
        "id",
        "old_iucr",
        "new_iucr",
        "old_class",
        "new_class",
        differ("old_class", "_then").alias("record_edited"),
        differ("_then", "new_class").alias("code_list_edited"),
    )


def class_change_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged load, the records that moved between classes, and whether the record was edited or
    the code list was.

    The code lists dated up to a load apply to it.
    """
    loader = _catch_up(spark, folder, NULL_BLIND)
    codes = stored_code_list(spark, folder)
    lines = tables.read_table(spark, folder, tables.CODE_LINES)
    path = f"{loader.root}/class_changes"
    for load in loader.loads:
        day = load["file_date"]
        old_codes = codes.codes
        new_codes = codes.load(lines, through=day).codes
        before, after = loader.before(day), loader.before(day + dt.timedelta(days=1))
        moved = moved_classes(before.history, after.history, old_codes, new_codes)
        write_table(moved.select(F.lit(day).alias("file_date"), "*"), path, mode="append")
    return spark.read.parquet(path)


def class_shift_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Per district and year of first publication, how many records went from index to non-index
    crime by now, or the other way.

    Moves that were taken back don't count, and neither do records of unknown or other classes.
    """
    codes = tables.read_table(spark, folder, tables.CODES)
    history = with_class(
        staged_history(spark, folder).where("version_no = 1 or current_flag"), codes, "class"
    ).where(F.col("class").isin("I", "N"))
    first = history.where("version_no = 1").select("id", "district", "year", F.col("class").alias("first"))
    now = history.where("current_flag").select("id", F.col("class").alias("now"))
    return (
        first.join(now, "id")
        .groupBy("district", "year")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("first") == "I").alias("first_index"),
            F.count_if((F.col("first") == "I") & (F.col("now") == "N")).alias("downgraded"),
            F.count_if((F.col("first") == "N") & (F.col("now") == "I")).alias("upgraded"),
        )
        .withColumn("downgraded_share", F.try_divide("downgraded", "first_index"))
    )
