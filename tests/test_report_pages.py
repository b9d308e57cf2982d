"""Published pages against the reports they show, and the closed rows of the master index."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from snaptrail.operators.paging import SortedPages
from snaptrail.plans import history_jobs, page_jobs, report_jobs
from snaptrail.sources import tables
from tests.test_history import COLUMNS, modelled


def text(value):
    if isinstance(value, bool):
        return str(value).lower()
    return value if value is None else str(value)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_pages_show_every_line_of_the_reports(spark, scale, request):
    folder = request.getfixturevalue(scale)
    want = defaultdict(dict)
    for r in report_jobs.change_list(spark, folder).collect():
        labels = page_jobs.LABELS
        cells = {labels[c]: text(r[c]) for c in ["id", "case_number", "orig_date", "block", "primary_type",
                 "description", "location_description", "arrest", "updated_on"]}
        cells["Change Count"] = str(r.change_count)
        cells["Changed fields"] = ", ".join(labels[c] for c in r.diff_fields)
        want["change_list"][r.id, 1] = cells
    for name, job in [("deleted", report_jobs.deleted_report), ("index_code_changes", report_jobs.class_change_report)]:
        for r in job(spark, folder).collect():
            kind = "Index" if r.index_code == "I" else "Non-Index"
            cells = {
                "IUCR code": r.iucr,
                "FBI Code": r.fbi_code and f"{r.fbi_code} ({kind})",
                "Description": r.description,
            }
            if name == "deleted":
                cells |= {"Reported On": text(r.orig_date), "Deleted On": text(r.deleted_on)}
            else:
                cells["Updated On"] = text(r.updated_on)
            want[name][r.id, r.position] = cells

    got, pages = defaultdict(lambda: defaultdict(dict)), defaultdict(dict)
    for r in page_jobs.published_report_pages(spark, folder).collect():
        assert r.label not in got[r.report][r.id, r.line]
        got[r.report][r.id, r.line][r.label] = r.value
        assert pages[r.report].setdefault(r.id, r.page) == r.page
    assert got == want
    for ids in pages.values():
        assert [ids[k] for k in sorted(ids)] == [1 + n // 100 for n in range(len(ids))]


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_master_rows_close_with_their_versions(spark, scale, request):
    folder = request.getfixturevalue(scale)
    number, end = COLUMNS.index("version_no"), COLUMNS.index("end_date")
    after = {(v[0], v[number]): v for v in modelled(spark, folder)[0]}
    closed = {}
    for r in tables.stored_history(spark, folder).collect():
        if r.current_flag and after[r.id, r.version_no][end] is not None:
            closed[r.row_id] = after[r.id, r.version_no][end]
    master = tables.read_table(spark, folder, tables.MASTER)
    want = {}
    for r in master.collect():
        row = r.asDict()
        if row["dataset_name"] == "crime_incidents" and row["dataset_row_id"] in closed:
            row |= {"end_date": closed[row["dataset_row_id"]], "current_flag": False}
        want[row["observation_id"]] = row
    got = [r.asDict() for r in history_jobs.master_index_close(spark, folder).collect()]
    assert closed and len(got) == len(want)
    assert {r["observation_id"]: r for r in got} == want


def test_any_page_is_read_alone(spark, tmp_path):
    rows = spark.range(0, 1003, 1, 7).select((1002 - F.col("id")).alias("id"))
    merge_small = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge_small, "false")  # so that these few rows make several ranges
    try:
        pages = SortedPages(rows, ["id"], str(tmp_path / "pages"))
    finally:
        spark.conf.unset(merge_small)
    assert len(pages.ranges) > 1 and pages.total == 1003
    for number in range(1, 13):
        got = sorted(r.id for r in pages.page(number).collect())
        assert got == list(range(1003))[100 * (number - 1) : 100 * number]
    assert sorted(r.id for r in pages.last_page().collect()) == [1000, 1001, 1002]
    empty = SortedPages(rows.where("id < 0"), ["id"], str(tmp_path / "none"))
    assert empty.last_page().count() == 0
