"""Jobs that compare staged snapshots with each other: corrected incidents and restated counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaptrail.operators.dedupe import keep_last
from snaptrail.sources import tables
from snaptrail.spec import CRIME

COUNTS = ("opening", "added", "moved_in", "removed", "moved_out", "closing")


def _states(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Each record's last line in each staged file, reduced to ``columns``."""
    lines = tables.staged_snapshots(spark, folder)
    return keep_last(lines.select("file_date", "id", "line_num", *columns), CRIME)


def retroactive_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose date or place differs from the last file that held them.

    ``moved`` is the straight-line distance between the two places. A value that appears or
    disappears is no correction.
    """
    facts = ["orig_date", "x_coordinate", "y_coordinate"]
    by_id = Window.partitionBy("id").orderBy("file_date")
    earlier = F.lag(F.struct("file_date", *facts)).over(by_id)
    compared = _states(spark, folder, *facts).withColumn("_old", earlier)
    differs = [F.col(c) != F.col(f"_old.{c}") for c in facts]
    across, up = (F.col(c).cast("double") - F.col(f"_old.{c}") for c in facts[1:])
    return compared.where(differs[0] | differs[1] | differs[2]).select(
        "file_date",
        "id",
        F.col("_old.file_date").alias("previous_file_date"),
        F.col("_old.orig_date").alias("old_orig_date"),
        F.col("orig_date").alias("new_orig_date"),
        F.coalesce(F.year("orig_date") != F.year("_old.orig_date"), F.lit(False)).alias(
            "year_changed"
        ),
        F.sqrt(across * across + up * up).alias("moved"),
    )


def yearly_count_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How each file restates the counts per year and offence category of the file before it.

    A record's state in one file closes that file's cell and opens the next file's, so each state
    counts twice and files are never joined with each other.
    """
    states = _states(spark, folder, "year", "fbi_code")
    in_order = Window.orderBy("file_date")  # one row per file
    files = states.select("file_date").distinct().select(
        "file_date",
        F.lag("file_date").over(in_order).alias("_before"),
        F.lead("file_date").over(in_order).alias("_after"),
    )
    by_id = Window.partitionBy("id").orderBy("file_date")
    state = F.struct("file_date", "year", "fbi_code")
    seen = (
        states.withColumns({"_last": F.lag(state).over(by_id), "_next": F.lead(state).over(by_id)})
        .join(files, "file_date")
    )

    def counted(day: str, other: str, total: str, alone: str, moved: str) -> Column:
        """The state's part in the counts of the file at ``day``, given its state in the other."""
        held = F.coalesce(F.col(f"{other}.file_date") == F.col(f"_{day}"), F.lit(False))
        same = F.col("year").eqNullSafe(F.col(f"{other}.year")) & F.col("fbi_code").eqNullSafe(
            F.col(f"{other}.fbi_code")
        )
        flags = {total: F.lit(True), alone: ~held, moved: held & ~same}
        shown = F.col("_after") if day == "after" else F.col("file_date")
        return F.when(
            F.col(f"_{day}").isNotNull(),
            F.struct(
                shown.alias("file_date"),
                *[flags.get(c, F.lit(False)).cast("bigint").alias(c) for c in COUNTS],
            ),
        )

    parts = F.array(
        counted("before", "_last", "closing", "added", "moved_in"),
        counted("after", "_next", "opening", "removed", "moved_out"),
    )
    return (
        seen.select("year", "fbi_code", F.explode(F.array_compact(parts)).alias("_part"))
        .groupBy("_part.file_date", "year", "fbi_code")
        .agg(*[F.sum(f"_part.{c}").alias(c) for c in COUNTS])
    )


_LAST_LINES = """
SELECT * FROM crime_snapshots
QUALIFY ROW_NUMBER() OVER (PARTITION BY file_date, id ORDER BY line_num DESC) = 1
"""

RETROACTIVE_CORRECTIONS_SQL = f"""
WITH last AS ({_LAST_LINES}),
pairs AS (
  SELECT n.file_date, n.id, o.file_date AS previous_file_date, o.orig_date AS old_orig_date,
         n.orig_date AS new_orig_date, n.x_coordinate AS x, n.y_coordinate AS y,
         o.x_coordinate AS old_x, o.y_coordinate AS old_y
  FROM last n JOIN last o ON o.id = n.id AND o.file_date = (
    SELECT MAX(p.file_date) FROM last p WHERE p.id = n.id AND p.file_date < n.file_date))
SELECT file_date, id, previous_file_date, old_orig_date, new_orig_date,
       COALESCE(year(old_orig_date) <> year(new_orig_date), false) AS year_changed,
       sqrt(CAST(x - old_x AS DOUBLE) ** 2 + CAST(y - old_y AS DOUBLE) ** 2) AS moved
FROM pairs WHERE old_orig_date <> new_orig_date OR x <> old_x OR y <> old_y
"""

YEARLY_COUNT_RESTATEMENT_SQL = f"""
WITH last AS ({_LAST_LINES}),
files AS (SELECT file_date, LAG(file_date) OVER (ORDER BY file_date) AS before
          FROM (SELECT DISTINCT file_date FROM crime_snapshots)),
new_rows AS (SELECT l.* FROM last l JOIN files f USING (file_date) WHERE f.before IS NOT NULL),
old_rows AS (SELECT l.* REPLACE (f.file_date AS file_date)
             FROM last l JOIN files f ON l.file_date = f.before),
pairs AS (
  SELECT COALESCE(n.file_date, o.file_date) AS file_date, n.id AS new_id, o.id AS old_id,
         n.year AS new_year, o.year AS old_year, n.fbi_code AS new_code, o.fbi_code AS old_code,
         n.year IS DISTINCT FROM o.year OR n.fbi_code IS DISTINCT FROM o.fbi_code AS differs
  FROM new_rows n FULL JOIN old_rows o ON n.file_date = o.file_date AND n.id = o.id),
cells AS (
  SELECT file_date, new_year AS year, new_code AS fbi_code, 0 AS opening,
         old_id IS NULL AS added, old_id IS NOT NULL AND differs AS moved_in,
         false AS removed, false AS moved_out, 1 AS closing
  FROM pairs WHERE new_id IS NOT NULL
  UNION ALL
  SELECT file_date, old_year, old_code, 1, false, false,
         new_id IS NULL, new_id IS NOT NULL AND differs, 0
  FROM pairs WHERE old_id IS NOT NULL)
SELECT file_date, year, fbi_code, SUM(opening)::BIGINT AS opening,
       COUNT(*) FILTER (WHERE added) AS added, COUNT(*) FILTER (WHERE moved_in) AS moved_in,
       COUNT(*) FILTER (WHERE removed) AS removed, COUNT(*) FILTER (WHERE moved_out) AS moved_out,
       SUM(closing)::BIGINT AS closing
FROM cells GROUP BY file_date, year, fbi_code
"""
