"""Reports on the stored history: edited records, their fields, deletions and class moves.

Every report covers all keys; paging jobs take a page of a totally ordered report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.functions.text import timestamp_text
from snaptrail.operators import dimension, paging, reports
from snaptrail.plans.ledger_jobs import CODE_DIMENSION_REFRESH_SQL, refreshed_codes
from snaptrail.session import new_run_dir
from snaptrail.sources import tables
from snaptrail.spec import CRIME

VERSION_PAGE_NO = 3
KEY_PAGE_LIMIT = 500


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.HISTORY)


def _codes(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.CODES)


def _described() -> F.Column:
    """``primary_type - description``; NULL when either part is NULL."""
    return F.concat(F.col("primary_type"), F.lit(" - "), F.col("description"))


def version_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored records with more than one version, with their number of versions."""
    return reports.version_counts(_history(spark, folder), CRIME)


def change_list(spark: SparkSession, folder: str) -> DataFrame:
    """Per record with several versions: largest values, version count, differing fields."""
    return reports.change_list(_history(spark, folder), CRIME)


def grouped_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per record with several versions, one array of values per column, aligned by version."""
    return reports.grouped_changes(_history(spark, folder), CRIME, order=("start_date", "row_id"))


def grouped_changes_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON document per record with several versions, plus the total version count."""
    grouped = reports.grouped_changes(
        _history(spark, folder), CRIME, order=("start_date", "row_id")
    )
    members = []
    for f in grouped.schema.fields:
        if f.name == "id":
            continue
        elem = f.dataType.elementType
        if isinstance(elem, (T.TimestampNTZType, T.TimestampType)):
            members.append(F.transform(f.name, lambda x: timestamp_text(x, "T")).alias(f.name))
        else:
            members.append(F.col(f.name))
    docs = grouped.select(
        "id",
        F.struct(*members).alias("document"),
        F.size("row_id").cast("bigint").alias("versions"),
    )
    path = f"{new_run_dir(spark, 'grouped_json')}/documents"
    docs.write.json(path, ignoreNullFields=False)
    schema = "id bigint, document string, versions bigint"
    written = spark.read.schema(schema).json(path)
    total = written.agg(F.sum("versions")).first()[0] or 0
    return written.select("id", "document", F.lit(total).cast("bigint").alias("total_versions"))


def _numbered_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The version rows of records with several versions, numbered by start time."""
    rows = reports.multi_version_rows(_history(spark, folder), CRIME)
    by_start = Window.partitionBy("id").orderBy("start_date", "row_id")
    numbered = rows.withColumn("version_no", F.row_number().over(by_start).cast("bigint"))
    return numbered.select("id", "version_no", *[c for c in CRIME.non_key if c != "location"])


def version_page(spark: SparkSession, folder: str) -> DataFrame:
    """Page 3 (rows 201-300) of the version rows of records with several versions."""
    offset = paging.page_offset(VERSION_PAGE_NO)
    rows = _numbered_versions(spark, folder)
    return paging.page(rows, ["id", "version_no"], paging.PAGE_ROWS, offset)


def last_version_page(spark: SparkSession, folder: str) -> DataFrame:
    """The last page of the same list, read without the pages before it."""
    path = f"{new_run_dir(spark, 'version_pages')}/rows"
    rows = _numbered_versions(spark, folder)
    return paging.SortedPages(rows, ["id", "version_no"], path).last_page()


def key_page(spark: SparkSession, folder: str) -> DataFrame:
    """The first 500 records with several versions, by key, with their version counts."""
    counts = reports.version_counts(_history(spark, folder), CRIME)
    return counts.orderBy("id").limit(KEY_PAGE_LIMIT)


def edited_page(
    history: DataFrame, sort: str, descending: bool, limit: int, offset: int
) -> DataFrame:
    """A page of the records with several versions, by a column of their latest version.

    ``position`` is a record's place in the whole list. Missing values come last, ties by key.
    """
    shown = list(dict.fromkeys([sort, "case_number"]))
    latest = F.max_by(F.struct(*shown), F.struct("start_date", "row_id"))
    listed = (
        history.groupBy("id")
        .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("versions"))
        .where("versions > 1")
        .select("id", "_latest.*", "versions")
    )
    order = [F.desc_nulls_last(sort) if descending else F.asc_nulls_last(sort), F.col("id")]
    place = F.row_number().over(Window.orderBy(*order)) + offset  # over the page's rows only
    return paging.page(listed, order, limit, offset).select(
        place.cast("bigint").alias("position"), "id", *shown, "versions"
    )


def recently_edited_page(spark: SparkSession, folder: str) -> DataFrame:
    """Places 21 to 520 of the records with several versions, most recently edited first."""
    return edited_page(_history(spark, folder), "updated_on", True, KEY_PAGE_LIMIT, 20)


def page_count(spark: SparkSession, folder: str) -> DataFrame:
    """Version rows of records with several versions, and the 100-row pages they fill."""
    counts = reports.version_counts(_history(spark, folder), CRIME)
    total = F.coalesce(F.sum("versions"), F.lit(0))
    return counts.agg(
        total.cast("bigint").alias("total_rows"),
        F.ceil(total / F.lit(paging.PAGE_ROWS)).cast("bigint").alias("pages"),
    )


def versions_with_code_class(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored version joined to its offence-code class by padded code."""
    joined = dimension.code_join(_history(spark, folder), _codes(spark, folder))
    return joined.select(
        "row_id",
        "id",
        "iucr",
        "dim_iucr",
        "index_code",
        dimension.index_label(F.col("index_code")).alias("index_label"),
    )


def code_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per code used in the history: its versions and how many dimension rows it matches."""
    used = _history(spark, folder).groupBy("iucr").agg(F.count(F.lit(1)).alias("versions"))
    matches = (
        dimension.match_keys(_codes(spark, folder))
        .groupBy("_match")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return used.join(matches, used["iucr"] == matches["_match"], "left").select(
        "iucr",
        "versions",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("dimension_matches"),
    )


def _position(order_first: str | None) -> F.Column:
    order = ([F.col(order_first).asc_nulls_last()] if order_first else []) + [
        F.col("start_date"),
        F.col("dim_iucr"),
        F.col("row_id"),
    ]
    return F.row_number().over(Window.partitionBy("id").orderBy(*order)).cast("int")


def record_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Each field of each code-matched version of records with several versions, as text,
    with whether the field changed over the record's matched versions."""
    rows = reports.multi_version_rows(_history(spark, folder), CRIME)
    joined = dimension.code_join(rows, _codes(spark, folder)).withColumn(
        "position", _position("updated_on")
    ).withColumn("index_crime", dimension.index_flag(F.col("index_code")))
    fields = [c for c in CRIME.columns if c != "location"] + ["index_crime"]
    return reports.field_matrix(joined, CRIME, fields).select(
        "id", "position", "field", "value", "changed"
    )


def _deleted(rows: DataFrame, codes: DataFrame) -> DataFrame:
    joined = dimension.code_join(rows.where("deleted_flag"), codes)
    return joined.select(
        "id",
        _position(None).alias("position"),
        "iucr",
        _described().alias("description"),
        "fbi_code",
        "index_code",
        "orig_date",
        "deleted_on",
    )


def deleted_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged versions, with code class, of records with several versions."""
    rows = reports.multi_version_rows(_history(spark, folder), CRIME)
    return _deleted(rows, _codes(spark, folder))


def deleted_report_all_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged versions, with code class, of every record, never-edited ones included."""
    return _deleted(_history(spark, folder), _codes(spark, folder))


def class_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records with several versions whose class moved between index and non-index."""
    rows = reports.multi_version_rows(_history(spark, folder), CRIME)
    return class_changes(rows, _codes(spark, folder))


def class_changes(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Those of the records in ``rows``, all versions of each, that have several classes."""
    joined = dimension.code_join(rows, codes)
    per_id = Window.partitionBy("id")
    classes = F.size(F.collect_set(F.struct("index_code")).over(per_id))
    indexed = F.max(F.col("index_code").isin("I", "N").cast("int")).over(per_id) == 1
    kept = (
        joined.withColumn("_keep", (classes > 1) & indexed)
        .where("_keep")
    )
    return kept.select(
        "id",
        _position("updated_on").alias("position"),
        "iucr",
        _described().alias("description"),
        "fbi_code",
        "index_code",
        "updated_on",
    )


def class_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How stored records moved between classes from one version to the next."""
    classed = dimension.with_class(_history(spark, folder), _codes(spark, folder), "_class")
    prev = F.lag("_class").over(Window.partitionBy("id").orderBy("start_date", "row_id"))
    first = F.row_number().over(Window.partitionBy("id").orderBy("start_date", "row_id")) == 1
    pairs = classed.select(
        prev.alias("from_class"), F.col("_class").alias("to_class"), first.alias("_first")
    ).where(~F.col("_first") & ~F.col("from_class").eqNullSafe(F.col("to_class")))
    return pairs.groupBy("from_class", "to_class").agg(
        F.count(F.lit(1)).alias("transitions")
    )


def reclassified_by_code_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Current records whose class changes when the refreshed code list replaces the old."""
    current = _history(spark, folder).where("current_flag").select("id", "iucr")
    codes = _codes(spark, folder)
    old = dimension.with_class(current, codes, "old_class")
    both = dimension.with_class(old, refreshed_codes(spark, folder), "new_class")
    return both.where(~F.col("old_class").eqNullSafe(F.col("new_class"))).select(
        "id", "iucr", "old_class", "new_class"
    )


# The code join in SQL: a dimension code matches as it is or left-padded/cut to four chars.
_PADDED = "CASE WHEN length(c.iucr) >= 4 THEN left(c.iucr, 4) ELSE lpad(c.iucr, 4, '0') END"

VERSION_COUNTS_SQL = """
SELECT id, COUNT(*) AS versions FROM crime_history GROUP BY id HAVING COUNT(*) > 1
"""

KEY_PAGE_SQL = """
SELECT id, COUNT(*) AS versions FROM crime_history GROUP BY id HAVING COUNT(*) > 1
ORDER BY id LIMIT 500
"""

RECENTLY_EDITED_PAGE_SQL = """
WITH latest AS (
  SELECT id, updated_on, case_number, COUNT(*) OVER (PARTITION BY id) AS versions
  FROM crime_history
  QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY start_date DESC, row_id DESC) = 1),
listed AS (
  SELECT ROW_NUMBER() OVER (ORDER BY updated_on DESC NULLS LAST, id) AS position, *
  FROM latest WHERE versions > 1)
SELECT * FROM listed WHERE position BETWEEN 21 AND 520
"""

PAGE_COUNT_SQL = """
SELECT COUNT(*) AS total_rows, CAST(CEIL(COUNT(*) / 100.0) AS BIGINT) AS pages
FROM crime_history
WHERE id IN (SELECT id FROM crime_history GROUP BY id HAVING COUNT(*) > 1)
"""

_DIFF_COLUMNS = [c for c in CRIME.non_key if c != "location"]

CHANGE_LIST_SQL = f"""
SELECT id, MAX(case_number) AS case_number, MAX(orig_date) AS orig_date, MAX(block) AS block,
       MAX(primary_type) AS primary_type, MAX(description) AS description,
       MAX(location_description) AS location_description, BOOL_OR(arrest) AS arrest,
       MAX(updated_on) AS updated_on, COUNT(*) AS change_count,
       list_filter([{", ".join(
           f"CASE WHEN COUNT(DISTINCT {c}) + MAX(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 "
           f"THEN '{c}' END" for c in _DIFF_COLUMNS)}], lambda x: x IS NOT NULL) AS diff_fields,
       COUNT(DISTINCT iucr) + MAX(CASE WHEN iucr IS NULL THEN 1 ELSE 0 END) > 1 AS code_changed
FROM crime_history GROUP BY id HAVING COUNT(*) > 1
"""

VERSIONS_WITH_CODE_CLASS_SQL = f"""
SELECT v.row_id, v.id, v.iucr, c.iucr AS dim_iucr, c.index_code,
       CASE WHEN c.index_code = 'I' THEN 'Index' ELSE 'Non-Index' END AS index_label
FROM crime_history v JOIN offense_codes c ON v.iucr = c.iucr OR v.iucr = {_PADDED}
"""

CODE_MATCH_AUDIT_SQL = f"""
WITH used AS (SELECT iucr, COUNT(*) AS versions FROM crime_history GROUP BY iucr)
SELECT v.iucr, v.versions, COUNT(c.iucr) AS dimension_matches
FROM used v LEFT JOIN offense_codes c ON v.iucr = c.iucr OR v.iucr = {_PADDED}
GROUP BY v.iucr, v.versions
"""

_DELETED_BODY = f"""
SELECT v.id,
       CAST(ROW_NUMBER() OVER (PARTITION BY v.id ORDER BY v.start_date, c.iucr) AS INTEGER)
         AS position,
       v.iucr, v.primary_type || ' - ' || v.description AS description, v.fbi_code,
       c.index_code, v.orig_date, v.deleted_on
FROM crime_history v JOIN offense_codes c ON v.iucr = c.iucr OR v.iucr = {_PADDED}
WHERE v.deleted_flag
"""

DELETED_REPORT_ALL_SCOPE_SQL = _DELETED_BODY

DELETED_REPORT_SQL = _DELETED_BODY + """
  AND v.id IN (SELECT id FROM crime_history GROUP BY id HAVING COUNT(*) > 1)
"""

_NUMBERED_VERSIONS_SQL = f"""
SELECT id, ROW_NUMBER() OVER (PARTITION BY id ORDER BY start_date, row_id) AS version_no,
       {", ".join(_DIFF_COLUMNS)}
FROM crime_history
WHERE id IN (SELECT id FROM crime_history GROUP BY id HAVING COUNT(*) > 1)
"""

VERSION_PAGE_SQL = f"{_NUMBERED_VERSIONS_SQL} ORDER BY id, version_no LIMIT 100 OFFSET 200"

LAST_VERSION_PAGE_SQL = f"""
WITH listed AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY id, version_no) AS place, COUNT(*) OVER () AS total
  FROM ({_NUMBERED_VERSIONS_SQL}))
SELECT * EXCLUDE (place, total) FROM listed WHERE (place - 1) // 100 = (total - 1) // 100
"""


def _classes_sql(codes: str) -> str:
    """SQL for the class of every code in the history: an exact match wins, '-' without any."""
    return f"""
SELECT u.iucr, CASE WHEN COUNT(v.iucr) = 0 THEN '-'
                    ELSE FIRST(v.index_code ORDER BY v.exact DESC, v.code) END AS class
FROM (SELECT DISTINCT iucr FROM crime_history) u LEFT JOIN (
  SELECT c.iucr AS iucr, c.iucr AS code, c.index_code, TRUE AS exact FROM {codes} c
  UNION ALL
  SELECT {_PADDED}, c.iucr, c.index_code, FALSE FROM {codes} c) v ON u.iucr = v.iucr
GROUP BY u.iucr
"""


CLASS_TRANSITION_COUNTS_SQL = f"""
WITH classes AS ({_classes_sql("offense_codes")}),
steps AS (
  SELECT c.class AS to_class, LAG(c.class) OVER versions AS from_class,
         ROW_NUMBER() OVER versions AS version_no
  FROM crime_history h JOIN classes c ON h.iucr IS NOT DISTINCT FROM c.iucr
  WINDOW versions AS (PARTITION BY h.id ORDER BY h.start_date, h.row_id))
SELECT from_class, to_class, COUNT(*) AS transitions FROM steps
WHERE version_no > 1 AND from_class IS DISTINCT FROM to_class GROUP BY ALL
"""

RECLASSIFIED_BY_CODE_REFRESH_SQL = f"""
WITH refreshed AS ({CODE_DIMENSION_REFRESH_SQL}),
old AS ({_classes_sql("offense_codes")}),
new AS ({_classes_sql("refreshed")})
SELECT h.id, h.iucr, old.class AS old_class, new.class AS new_class
FROM crime_history h
JOIN old ON h.iucr IS NOT DISTINCT FROM old.iucr
JOIN new ON h.iucr IS NOT DISTINCT FROM new.iucr
WHERE h.current_flag AND old.class IS DISTINCT FROM new.class
"""
