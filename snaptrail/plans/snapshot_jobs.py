"""Jobs on the staged snapshot files: ranking, deduplicating and describing repeated keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.operators.dedupe import duplicate_rank as rank_lines
from snaptrail.operators.dedupe import keep_last
from snaptrail.sources import tables
from snaptrail.spec import CRIME


def duplicate_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's rank within its file and key, the last line ranking first."""
    snapshots = tables.staged_snapshots(spark, folder).select("source_filename", "line_num", "id")
    return rank_lines(snapshots, CRIME).select("source_filename", "line_num", "id", "dup_ver")


def dedupe_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged file reduced to one row per key: the key's last line, unchanged."""
    return keep_last(tables.staged_snapshots(spark, folder), CRIME)


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys on more than one line of a file: line count, winning line, tracked disagreement.

    Lines disagree when some tracked column takes more than one value over them, NULL
    counting as a value of its own.
    """
    snapshots = tables.staged_snapshots(spark, folder)
    n = F.count(F.lit(1))
    conflicts = [
        (F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < n)) for c in CRIME.tracked
    ]
    any_conflict = conflicts[0]
    for c in conflicts[1:]:
        any_conflict = any_conflict | c
    return (
        snapshots.groupBy("source_filename", "id")
        .agg(
            n.alias("lines"),
            F.max("line_num").alias("kept_line_num"),
            F.coalesce(any_conflict, F.lit(False)).alias("tracked_conflict"),
        )
        .where(F.col("lines") > 1)
    )


DEDUPE_KEEP_LAST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY file_date, id ORDER BY line_num DESC) AS rn
  FROM crime_snapshots)
WHERE rn = 1
"""

DUPLICATE_RANK_SQL = """
SELECT source_filename, line_num, id,
       CAST(ROW_NUMBER() OVER (PARTITION BY source_filename, id ORDER BY line_num DESC)
            AS INTEGER) AS dup_ver
FROM crime_snapshots
"""

DUPLICATE_LINE_REPORT_SQL = f"""
SELECT source_filename, id, COUNT(*) AS lines, MAX(line_num) AS kept_line_num,
       {" OR ".join(
           f"(COUNT(DISTINCT {c}) + MAX(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1)"
           for c in CRIME.tracked)} AS tracked_conflict
FROM crime_snapshots GROUP BY source_filename, id HAVING COUNT(*) > 1
"""
