"""Ready-made pages of the list reports, so that a web server only looks pages up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.functions.text import value_text
from snaptrail.operators import dimension, reports
from snaptrail.operators.history import number_rows, placed
from snaptrail.operators.paging import PAGE_ROWS
from snaptrail.plans import report_jobs
from snaptrail.session import new_run_dir
from snaptrail.storage import write_table

# The names under which readers see the columns of a record.
LABELS = {
    "id": "Record ID",
    "case_number": "Case Number",
    "orig_date": "Report Date",
    "block": "Block",
    "iucr": "IUCR Code",
    "primary_type": "Primary Classification",
    "description": "Secondary Classification",
    "location_description": "Location Description",
    "arrest": "Arrest",
    "domestic": "Domestic",
    "beat": "Beat",
    "district": "District",
    "ward": "Ward",
    "community_area": "Community Area",
    "fbi_code": "FBI Code",
    "x_coordinate": "X Coordinate",
    "y_coordinate": "Y Coordinate",
    "year": "Year",
    "updated_on": "Last Update",
    "latitude": "Latitude",
    "longitude": "Longitude",
}

CODE_LABELS = {"iucr": "IUCR code", "fbi_class": "FBI Code", "description": "Description"}
DELETED_LABELS = CODE_LABELS | {"orig_date": "Reported On", "deleted_on": "Deleted On"}
CLASS_CHANGE_LABELS = CODE_LABELS | {"updated_on": "Updated On"}

PAGE_SCHEMA = (
    "report string, page bigint, "
    "lines array<struct<id: bigint, line: int, cells: array<struct<label: string, value: string>>>>"
)


def labelled_lines(report: str, rows: DataFrame, line: Column, labels: dict[str, str]) -> DataFrame:
    """``report``, ``id``, ``line`` and ``cells``: the columns in ``labels`` as labelled texts."""
    keyed = rows.withColumns({"_id": F.col("id"), "_line": line.cast("int")})
    shown = reports.display_projection(keyed, {"_id": "_id", "_line": "_line"} | labels)
    cells = [
        F.struct(
            F.lit(label).alias("label"),
            value_text(F.col(f"`{label}`"), shown.schema[label].dataType).alias("value"),
        )
        for label in labels.values()
    ]
    return shown.select(
        F.lit(report).alias("report"),
        F.col("_id").alias("id"),
        F.col("_line").alias("line"),
        F.array(*cells).alias("cells"),
    )


def page_numbers(ids: DataFrame, path: str, size: int = PAGE_ROWS) -> DataFrame:
    """``report``, ``id`` and ``page``: every ``size`` ids of a report, ascending, fill a page.

    The distinct ids are sorted into ranges and written to ``path`` once; counts of the ranges give
    each id's place, so no task sees all ids of a report.
    """
    write_table(placed(ids.select("report", "id").distinct().orderBy("report", "id")), path)
    numbered, _ = number_rows(ids.sparkSession.read.parquet(path), 0, "_place_no")
    first = numbered.groupBy("report").agg(F.min("_place_no").alias("_first"))
    page = F.floor((F.col("_place_no") - F.col("_first")) / size) + 1
    return numbered.join(first, "report").select("report", "id", page.cast("bigint").alias("page"))


def published_report_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of the edited, deleted and reclassified records, cell by cell.

    Writes one JSON document per report and page, with 100 records each, and reads them back. A
    page holds all lines of its records.
    """
    names = F.create_map(*[F.lit(x) for pair in LABELS.items() for x in pair])
    edited = report_jobs.change_list(spark, folder).withColumn(
        "diff_fields", F.array_join(F.transform("diff_fields", lambda c: names[c]), ", ")
    )
    edited_labels = {c: label for c, label in LABELS.items() if c in edited.columns}
    edited_labels |= {"change_count": "Change Count", "diff_fields": "Changed fields"}
    fbi_class = F.concat("fbi_code", F.lit(" ("), dimension.index_label(F.col("index_code")), F.lit(")"))
    deleted = report_jobs.deleted_report(spark, folder).withColumn("fbi_class", fbi_class)
    moved = report_jobs.class_change_report(spark, folder).withColumn("fbi_class", fbi_class)
    root = new_run_dir(spark, "report_pages")
    lines = reduce(
        DataFrame.unionByName,
        [
            labelled_lines("change_list", edited, F.lit(1), edited_labels),
            labelled_lines("deleted", deleted, F.col("position"), DELETED_LABELS),
            labelled_lines("index_code_changes", moved, F.col("position"), CLASS_CHANGE_LABELS),
        ],
    )
    write_table(lines, f"{root}/lines")
    lines = spark.read.parquet(f"{root}/lines")
    pages = (
        lines.join(page_numbers(lines, f"{root}/ids"), ["report", "id"])
        .groupBy("report", "page")
        .agg(F.sort_array(F.collect_list(F.struct("id", "line", "cells"))).alias("lines"))
    )
    pages.write.json(f"{root}/pages", ignoreNullFields=False)
    written = spark.read.schema(PAGE_SCHEMA).json(f"{root}/pages")
    return written.select("report", "page", F.inline("lines")).select(
        "report", "page", "id", "line", F.inline("cells")
    )
