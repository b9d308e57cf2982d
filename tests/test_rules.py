"""The load rule and the reports on small inputs built here; every value is made up."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.functions.compare import NULL_SAFE
from snaptrail.operators import paging, reports
from snaptrail.operators.dedupe import duplicate_rank, keep_last
from snaptrail.operators.history import empty_history, replay
from snaptrail.plans import report_jobs
from snaptrail.spec import CRIME, VERSION_COLUMNS

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def snap(spark, rows):
    """rows: (file_date, id, line_num, {column: value}); other payload columns are NULL."""
    data = []
    for day, key, line, values in rows:
        rec = {c: None for c in CRIME.columns}
        rec.update(values)
        rec["id"] = key
        data.append(
            tuple(rec[c] for c in CRIME.columns) + (line, f"crime-{day.isoformat()}.csv", day)
        )
    schema = (
        CRIME.schema()
        .add("line_num", T.LongType())
        .add("source_filename", T.StringType())
        .add("file_date", T.DateType())
    )
    return spark.createDataFrame(data, schema)


def run(spark, rows, dates=None, compare="null_blind", history=None):
    snapshots = snap(spark, rows)
    dates = dates or sorted({r[0] for r in rows})
    history = history if history is not None else empty_history(spark, CRIME)
    new, steps = replay(history, snapshots, CRIME, dates, compare)
    return new, steps


def versions(history, key):
    return [r.asDict() for r in history.where(F.col("id") == key).orderBy("version_no").collect()]


def test_last_duplicate_line_ranks_first(spark):
    s = snap(spark, [(D1, 123, n, {"case_number": f"C{n}"}) for n in (1, 2, 3)])
    ranks = {r.line_num: r.dup_ver for r in duplicate_rank(s, CRIME).collect()}
    assert ranks == {3: 1, 2: 2, 1: 3}
    kept = keep_last(s, CRIME).collect()
    assert [(r.line_num, r.case_number) for r in kept] == [(3, "C3")]


def test_rank_buckets_give_the_same_ranks(spark):
    s = snap(spark, [(D1, 7, n, {}) for n in range(1, 40)] + [(D1, 8, 100, {})])
    bucketed = duplicate_rank(s, CRIME, bucket_lines=4).collect()
    small = {(r.id, r.line_num): r.dup_ver for r in bucketed}
    whole = {(r.id, r.line_num): r.dup_ver for r in duplicate_rank(s, CRIME).collect()}
    assert small == whole
    assert whole[(7, 39)] == 1 and whole[(7, 1)] == 39 and whole[(8, 100)] == 1


@pytest.mark.parametrize(
    "column, old, new, changed",
    [
        ("arrest", False, True, True),
        ("fbi_code", "07", "11", True),
        ("fbi_code", "06", "06", False),
        ("description", "Theft", "THEFT", True),
        ("description", "Theft", "Theft ", True),
        ("beat", "0111", "0112", False),
    ],
)
def test_change_test(spark, column, old, new, changed):
    _, steps = run(spark, [(D1, 731, 1, {column: old}), (D2, 731, 1, {column: new})])
    got = [r.file_date for r in steps.where("is_changed").collect()]
    assert got == ([D2] if changed else [])


def test_null_is_no_change_unless_null_safe(spark):
    rows = [(D1, 1, 1, {"iucr": "0110"}), (D2, 1, 1, {}), (D3, 1, 1, {"iucr": "0110"})]
    blind, _ = run(spark, rows)
    assert [v["iucr"] for v in versions(blind, 1)] == ["0110"]
    safe, _ = run(spark, rows, compare=NULL_SAFE)
    assert [v["iucr"] for v in versions(safe, 1)] == ["0110", None, "0110"]


def test_value_null_other_value_is_compared_with_the_stored_version(spark):
    rows = [(D1, 1, 1, {"iucr": "A"}), (D2, 1, 1, {}), (D3, 1, 1, {"iucr": "B"})]
    h, _ = run(spark, rows)
    assert [v["iucr"] for v in versions(h, 1)] == ["A", "B"]


def test_versions_touch_and_number_in_order(spark):
    rows = [(D1, 1, 1, {"iucr": "A"}), (D2, 1, 1, {"iucr": "B"}), (D3, 1, 1, {"iucr": "A"})]
    vs = versions(run(spark, rows)[0], 1)
    assert [v["version_no"] for v in vs] == [1, 2, 3]
    assert [v["end_date"] for v in vs[:2]] == [vs[1]["start_date"], vs[2]["start_date"]]
    assert [v["current_flag"] for v in vs] == [False, False, True]
    assert (vs[0]["dup_ver"], vs[0]["source_filename"]) == (1, "crime-2024-01-01.csv")
    assert (vs[1]["dup_ver"], vs[1]["source_filename"]) == (None, None)


def test_carried_only_edit_is_dropped(spark):
    rows = [(D1, 1, 1, {"iucr": "A", "block": "X"}), (D2, 1, 1, {"iucr": "A", "block": "Y"})]
    h, steps = run(spark, rows)
    assert [v["block"] for v in versions(h, 1)] == ["X"]
    assert [r.carried_edit for r in steps.where("file_date = '2024-01-02'").collect()] == [True]


def test_absent_twice_stays_open_with_latest_absence(spark):
    rows = [(D1, 1, 1, {}), (D1, 2, 2, {}), (D2, 2, 1, {}), (D3, 2, 1, {})]
    vs = versions(run(spark, rows, dates=[D1, D2, D3])[0], 1)
    assert len(vs) == 1 and vs[0]["current_flag"] and vs[0]["deleted_flag"]
    assert vs[0]["deleted_on"] == dt.datetime(2024, 1, 3)


def test_return_unchanged_stays_flagged_and_changed_gets_clean_version(spark):
    rows = [
        (D1, 1, 1, {"iucr": "A"}), (D1, 2, 2, {"iucr": "A"}), (D1, 3, 3, {}),
        (D2, 3, 1, {}),
        (D3, 1, 1, {"iucr": "A"}), (D3, 2, 2, {"iucr": "B"}), (D3, 3, 3, {}),
    ]
    h, steps = run(spark, rows)
    one, two = versions(h, 1), versions(h, 2)
    assert len(one) == 1 and one[0]["deleted_flag"]
    assert [(v["iucr"], v["deleted_flag"]) for v in two] == [("A", True), ("B", False)]
    returned = sorted((r.id, r.is_changed) for r in steps.where("is_returned").collect())
    assert returned == [(1, False), (2, True)]


def test_large_keys_keep_their_type(spark):
    key = 2**31 + 5
    h, _ = run(spark, [(D1, key, 1, {"iucr": "A"}), (D2, key, 1, {"iucr": "B"})])
    assert [v["version_no"] for v in versions(h, key)] == [1, 2]


def test_empty_file_flags_every_key(spark):
    h, steps = run(spark, [(D1, 1, 1, {}), (D1, 2, 2, {})], dates=[D1, D2])
    assert sorted(r.id for r in steps.where("is_missing").collect()) == [1, 2]
    assert h.where("deleted_flag").count() == 2


def test_hot_key_keeps_its_last_line(spark):
    rows = [(D1, 9, n, {"iucr": f"{n % 7}"}) for n in range(1, 500)]
    rows += [(D2, 9, n, {"iucr": f"{n % 5}"}) for n in range(1, 300)]
    h, _ = run(spark, rows)
    assert [v["iucr"] for v in versions(h, 9)] == [f"{499 % 7}", f"{299 % 5}"]


def test_one_pass_equals_one_date_at_a_time(spark):
    rows = [
        (D1, 1, 1, {"iucr": "A"}), (D1, 2, 2, {"iucr": "A"}),
        (D2, 1, 1, {"iucr": "B"}), (D2, 3, 5, {}),
        (D3, 1, 1, {"iucr": "B"}), (D3, 2, 1, {"iucr": "C"}), (D3, 3, 4, {"iucr": "Z"}),
    ]
    once, _ = run(spark, rows)
    history = empty_history(spark, CRIME)
    s = snap(spark, rows)
    for d in (D1, D2, D3):
        history, _ = replay(history, s.where(F.col("file_date") == d), CRIME, [d])
        history = spark.createDataFrame(history.collect(), CRIME.history_schema())
    cols = CRIME.columns + [c for c, _ in VERSION_COLUMNS]
    assert sorted(once.select(cols).collect()) == sorted(history.select(cols).collect())


def test_tied_lines_of_two_files_give_one_version_on_any_path(spark):
    tied = snap(spark, [(D1, 1, 5, {"iucr": "A"}), (D1, 2, 6, {"iucr": "C"})]).unionAll(
        snap(spark, [(D1, 1, 5, {"iucr": "B"})]).withColumn("source_filename", F.lit("z.csv"))
    )
    for dates in ([D1], [D1, D2]):
        history, _ = replay(empty_history(spark, CRIME), tied, CRIME, dates)
        assert [(v["version_no"], v["iucr"]) for v in versions(history, 1)] == [(1, "B")]


def test_pages_neither_repeat_nor_lose_rows(spark):
    df = spark.range(0, 1037).withColumnRenamed("id", "k")
    seen = []
    for p in range(1, 13):
        seen += [r.k for r in paging.page(df, ["k"], 100, paging.page_offset(p)).collect()]
    assert seen == list(range(1037))
    assert paging.page(df, ["k"], 1030).count() == 1030
    assert paging.page_count(df).first().asDict() == {"total_rows": 1037, "pages": 11}


def _stored_tables(spark, history_rows, codes):
    """Writes a tiny stored history and code dimension to a new folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base = dt.datetime(2024, 1, 1)
    data = []
    for i, (key, iucr) in enumerate(history_rows):
        rec = {c: None for c in CRIME.columns}
        rec.update(id=key, iucr=iucr, primary_type="THEFT", description="OVER")
        start = base + dt.timedelta(days=i)
        data.append(
            (i + 1, start, None, False, True, start, None, None)
            + tuple(rec[c] for c in CRIME.columns)
        )
    schema = (
        "row_id bigint, start_date timestamp_ntz, end_date timestamp_ntz, current_flag boolean, "
        "deleted_flag boolean, deleted_on timestamp_ntz, dup_ver int, source_filename string, "
        + ", ".join(f"{c} {t}" for c, t in CRIME.payload)
    )
    spark.createDataFrame(data, schema).write.parquet(os.path.join(folder, "crime_history.parquet"))
    spark.createDataFrame(
        codes, "iucr string, primary_description string, secondary_description string, "
        "index_code string, active boolean"
    ).write.parquet(os.path.join(folder, "offense_codes.parquet"))
    return folder


def test_class_change_needs_two_classes_one_indexed(spark):
    codes = [("1", "a", "a", "I", True), ("2", "b", "b", "N", True),
             ("3", "c", "c", None, True), ("4", "d", "d", "X", True)]
    history = [(10, "0001"), (10, "0002"), (11, "0001"), (11, "0003"),
               (12, "0001"), (12, "0001"), (13, "0004"), (13, "0003")]
    folder = _stored_tables(spark, history, codes)
    got = sorted({r.id for r in report_jobs.class_change_report(spark, folder).collect()})
    assert got == [10, 11]


def test_padded_codes_match_twice_and_unknown_codes_vanish(spark):
    codes = [("110", "a", "a", "I", True), ("0110", "b", "b", "N", True)]
    folder = _stored_tables(spark, [(1, "0110"), (1, "0999")], codes)
    joined = report_jobs.versions_with_code_class(spark, folder).collect()
    assert sorted(r.dim_iucr for r in joined) == ["0110", "110"]
    audit = {r.iucr: r.dimension_matches for r in report_jobs.code_match_audit(spark, folder).collect()}
    assert audit == {"0110": 2, "0999": 0}


def test_display_labels_and_field_matrix(spark):
    codes = [("1", "a", "a", "I", True)]
    folder = _stored_tables(spark, [(20, "0001"), (20, "0002"), (21, "0001")], codes)
    history = spark.read.parquet(os.path.join(folder, "crime_history.parquet"))
    labelled = reports.display_projection(history, {"iucr": "Code", "id": "Record"})
    assert labelled.columns == ["Code", "Record"]
    matrix = {
        (r.id, r.field): (r["values"], r.changed)
        for r in reports.field_version_matrix(
            history, CRIME, ["iucr", "block"], order=("start_date", "row_id")
        ).collect()
    }
    assert matrix[(20, "iucr")] == (["0001", "0002"], True)
    assert matrix[(20, "block")] == ([None, None], False)
    assert matrix[(21, "iucr")] == (["0001"], False)
