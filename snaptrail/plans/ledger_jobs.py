"""Jobs on the load ledger, the offence-code dimension and the stored history's integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaptrail.functions.text import long_date_text
from snaptrail.operators import dimension, quality
from snaptrail.session import new_run_dir
from snaptrail.sources import tables
from snaptrail.spec import CODES, CRIME
from snaptrail.storage import SUCCESS

NO_DATA = "No data"


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.LEDGER)


def load_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """First and last snapshot date the ledger has seen, failed attempts included."""
    span = _ledger(spark, folder).agg(
        F.min("file_date").alias("_first"), F.max("file_date").alias("_last")
    )
    return span.select(
        F.coalesce(long_date_text(F.col("_first")), F.lit(NO_DATA)).alias("first_load"),
        F.coalesce(long_date_text(F.col("_last")), F.lit(NO_DATA)).alias("last_load"),
    )


def load_attempt_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot date: attempts, failures, the final status, whether any attempt succeeded."""
    ledger = _ledger(spark, folder)
    latest = F.row_number().over(
        Window.partitionBy("file_date").orderBy(F.col("date_added").desc(), F.col("etl_status"))
    )
    last = ledger.withColumn("_r", latest).where("_r = 1").select(
        "file_date", F.col("etl_status").alias("last_status")
    )
    counts = ledger.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("etl_status") != SUCCESS).alias("failures"),
        F.bool_or(F.col("etl_status") == SUCCESS).alias("succeeded"),
    )
    return counts.join(last, "file_date").select(
        "file_date", "attempts", "failures", "last_status", "succeeded"
    )


def load_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days in the ledger's span without a successful load, and whether one was attempted."""
    ledger = _ledger(spark, folder)
    days = ledger.agg(F.min("file_date").alias("_a"), F.max("file_date").alias("_b")).select(
        F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 DAY"))).alias("file_date")
    )
    per_day = ledger.groupBy("file_date").agg(
        F.bool_or(F.col("etl_status") == SUCCESS).alias("_ok")
    )
    return (
        days.join(per_day, "file_date", "left")
        .where(~F.coalesce(F.col("_ok"), F.lit(False)))
        .select("file_date", F.col("_ok").isNotNull().alias("attempted"))
    )


def code_feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts for the downloaded code list; the feed is valid when all are zero."""
    return dimension.feed_violations(tables.read_table(spark, folder, tables.CODE_FEED), CODES)


def refreshed_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code dimension after the validated feed is upserted; unchanged if the feed fails."""
    stored = tables.read_table(spark, folder, tables.CODES)
    feed = tables.read_table(spark, folder, tables.CODE_FEED).select(*stored.columns)
    bad = dimension.feed_violations(feed, CODES).agg(F.sum("violations")).first()[0]
    return stored if bad else dimension.upsert(stored, feed, CODES.key)


def code_dimension_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Validates the new code list, upserts it and stores the result as the new dimension."""
    path = f"{new_run_dir(spark, 'codes')}/offense_codes"
    refreshed_codes(spark, folder).write.parquet(path)
    return spark.read.parquet(path)


def history_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Integrity rule counts over the stored history."""
    return quality.history_violations(tables.read_table(spark, folder, tables.HISTORY), CRIME)


def staged_snapshot_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged file: NULL keys, repeated keys and over-long text, per rule and column."""
    return quality.snapshot_violations(tables.staged_snapshots(spark, folder), CRIME)


LOAD_COVERAGE_SQL = """
SELECT COALESCE(strftime(MIN(file_date), '%B %-d, %Y'), 'No data') AS first_load,
       COALESCE(strftime(MAX(file_date), '%B %-d, %Y'), 'No data') AS last_load
FROM load_attempts
"""

LOAD_ATTEMPT_SUMMARY_SQL = """
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY file_date ORDER BY date_added DESC, etl_status)
            AS rn
  FROM load_attempts)
SELECT file_date, COUNT(*) AS attempts,
       COUNT(*) FILTER (WHERE etl_status <> 'success') AS failures,
       MAX(CASE WHEN rn = 1 THEN etl_status END) AS last_status,
       BOOL_OR(etl_status = 'success') AS succeeded
FROM ranked GROUP BY file_date
"""

LOAD_GAPS_SQL = """
WITH span AS (SELECT MIN(file_date) AS a, MAX(file_date) AS b FROM load_attempts),
days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS file_date
         FROM span),
per_day AS (SELECT file_date AS d, BOOL_OR(etl_status = 'success') AS ok
            FROM load_attempts GROUP BY file_date)
SELECT days.file_date, per_day.d IS NOT NULL AS attempted
FROM days LEFT JOIN per_day ON days.file_date = per_day.d
WHERE NOT COALESCE(per_day.ok, false)
"""

_FEED_LIMITS = CODES.text_limits

CODE_FEED_VALIDATION_SQL = " UNION ALL ".join(
    [
        "SELECT 'null_code' AS rule, 'iucr' AS \"column\", "
        "COUNT(*) FILTER (WHERE iucr IS NULL) AS violations FROM offense_code_feed",
        "SELECT 'repeated_code', 'iucr', COUNT(*) FROM (SELECT iucr FROM offense_code_feed "
        "WHERE iucr IS NOT NULL GROUP BY iucr HAVING COUNT(*) > 1)",
    ]
    + [
        f"SELECT 'length', '{c}', COUNT(*) FILTER (WHERE length({c}) > {n}) "
        "FROM offense_code_feed"
        for c, n in _FEED_LIMITS.items()
    ]
)

_FEED_TOO_LONG = " OR ".join(f"length({c}) > {n}" for c, n in _FEED_LIMITS.items())

CODE_DIMENSION_REFRESH_SQL = f"""
WITH bad AS (
  SELECT (SELECT COUNT(*) FROM offense_code_feed WHERE iucr IS NULL OR {_FEED_TOO_LONG})
       + (SELECT COUNT(*) FROM (SELECT iucr FROM offense_code_feed WHERE iucr IS NOT NULL
                                GROUP BY iucr HAVING COUNT(*) > 1)) AS n)
SELECT * FROM offense_codes WHERE (SELECT n FROM bad) > 0
UNION ALL
SELECT iucr, primary_description, secondary_description, index_code, active
FROM offense_code_feed WHERE (SELECT n FROM bad) = 0
UNION ALL
SELECT * FROM offense_codes
WHERE (SELECT n FROM bad) = 0
  AND iucr NOT IN (SELECT iucr FROM offense_code_feed WHERE iucr IS NOT NULL)
"""

STAGED_SNAPSHOT_VALIDATION_SQL = " UNION ALL ".join(
    [
        "SELECT source_filename, 'null_key' AS rule, 'id' AS \"column\", "
        "COUNT(*) FILTER (WHERE id IS NULL) AS violations "
        "FROM crime_snapshots GROUP BY source_filename",
        "SELECT f.source_filename, 'repeated_key', 'id', COUNT(k.id) "
        "FROM (SELECT DISTINCT source_filename FROM crime_snapshots) f "
        "LEFT JOIN (SELECT source_filename, id FROM crime_snapshots WHERE id IS NOT NULL "
        "GROUP BY source_filename, id HAVING COUNT(*) > 1) k "
        "ON f.source_filename = k.source_filename GROUP BY f.source_filename",
    ]
    + [
        f"SELECT source_filename, 'length', '{c}', COUNT(*) FILTER (WHERE length({c}) > {n}) "
        "FROM crime_snapshots GROUP BY source_filename"
        for c, n in CRIME.text_limits.items()
    ]
)
