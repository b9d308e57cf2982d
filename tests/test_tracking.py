"""Tracked deletions, kept tables, the dated code list and the rebuilt index, against plain Python."""

import csv
import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from snaptrail.operators.deltas import DeletionRule
from snaptrail.operators.history import empty_history, published_columns
from snaptrail.operators.master import identity_audit, rebuild_observations
from snaptrail.plans import change_jobs, code_jobs, history_jobs
from snaptrail.plans.loads import Loader, apply_in_order
from snaptrail.session import new_run_dir
from snaptrail.sources import tables
from snaptrail.spec import CODES, CRIME
from tests import model
from tests.test_history import COLUMNS, modelled, rows
from tests.test_rules import snap

D = [dt.date(2024, 3, k) for k in range(1, 9)]


def tracked(spark, folder):
    history = [r.asDict() for r in tables.stored_history(spark, folder).collect()]
    lines = [r.asDict() for r in tables.staged_snapshots(spark, folder).collect()]
    return model.track_deletions(history, lines, CRIME.columns, CRIME.tracked)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_tracked_deletions_match_model(spark, scale, request):
    folder = request.getfixturevalue(scale)
    versions, refused = tracked(spark, folder)
    loaded = history_jobs.deletion_tracking_load(spark, folder)
    assert rows(loaded) == sorted(
        (tuple(v[c] for c in COLUMNS) for v in versions), key=lambda t: (t[0], t[COLUMNS.index("version_no")])
    )

    counts = Counter(v["id"] for v in versions)
    gone = {v["id"]: v for v in versions if v["current_flag"] and v["deleted_flag"]}
    got = history_jobs.vanished_records(spark, folder).collect()
    assert len(got) == len(gone) > 0
    codes = {r.iucr: r.index_code for r in tables.read_table(spark, folder, tables.CODES).collect()}
    padded = {c.rjust(4, "0")[:4]: c for c in codes}
    for r in got:
        v = gone[r.id]
        match = v["iucr"] if v["iucr"] in codes else padded.get(v["iucr"])
        assert r.index_class == (codes[match] if match else "-")
        since = v["deleted_on"] and v["deleted_on"].date()
        assert (r.gone_since, r.versions, r.iucr) == (since, counts[r.id], v["iucr"])


def test_refused_file_is_logged_and_changes_nothing(spark):
    many = [(day, k, k, {"iucr": "A"}) for day in D[:4] for k in range(1, 41)]
    # Day 2 lacks one record of forty, day 3 lacks ten, and on day 4 all are back.
    lines = [r for r in many if not (r[0] == D[1] and r[1] == 7) and not (r[0] == D[2] and r[1] <= 10)]
    s = snap(spark, lines)
    loader = Loader(
        spark, new_run_dir(spark, "tracked"), CRIME, empty_history(spark, CRIME), deletions=DeletionRule()
    )
    flagged = []
    for day in D[:4]:
        apply_in_order(loader, s, [(day, f"crime-{day}.csv")])
        flagged.append({r.id: r.deleted_on.date() for r in loader.history.collect() if r.deleted_flag})
    assert flagged == [{}, {7: D[1]}, {7: D[1]}, {}]
    ledger = {r.file_date: r.etl_status for r in loader.ledger().collect()}
    assert [ledger[day] for day in D[:4]] == ["success", "success", "failed - cut-off file", "success"]


@pytest.mark.parametrize("deletions", [None, DeletionRule(most_missing=1.0)])
def test_merging_events_into_a_new_base_changes_nothing(spark, deletions):
    """Records come, change, vanish and return; the base is renewed after every second load."""
    present = {1: range(8), 2: (0, 1, 5, 6), 3: (2, 3), 4: (0, 4, 7), 5: (1, 3, 5, 7), 6: (7,)}
    lines = [
        (D[day], key, key, {"iucr": "AB"[(day // 3 + key) % 2]}) for key, days in present.items() for day in days
    ]
    s = snap(spark, lines)
    files = [(day, f"crime-{day}.csv") for day in D]
    root = new_run_dir(spark, "compact")
    loader = Loader(spark, root, CRIME, empty_history(spark, CRIME), deletions=deletions, compact_after=2)
    own = [r.asDict() for r in s.collect()]
    for k, file in enumerate(files, 1):
        apply_in_order(loader, s, [file])
        upto = [r for r in own if r["file_date"] <= file[0]]
        plain = model.track_deletions if deletions else model.catch_up
        more = {"most_missing": 1.0} if deletions else {}
        versions, _ = plain([], upto, CRIME.columns, CRIME.tracked, **more)
        if k in (3, 5, 8):
            assert rows(loader.history) == sorted(
                (tuple(v[c] for c in COLUMNS) for v in versions),
                key=lambda t: (t[0], t[COLUMNS.index("version_no")]),
            )
    assert len({load["base"] for load in loader.loads}) == 4
    edited = [r for r in rows(loader.history) if Counter(t[0] for t in rows(loader.history))[r[0]] > 1]
    assert rows(loader.changed_records()) == edited and edited


def test_loads_write_what_changed(spark, small):
    """No load writes more rows than keys that are new, changed, newly missing or back."""
    loader = history_jobs._catch_up(spark, small, "null_blind")
    _, events = modelled(spark, small)
    written = Counter(r.event_date for r in loader._stored().events.select("event_date").collect())
    for k, load in enumerate(loader.loads):
        day = load["file_date"]
        names = {key: e["events"] for (d, key), e in events.items() if d == day}
        before = {key for (d, key), e in events.items() if k and d == loader.loads[k - 1]["file_date"] and "missing" in e["events"]}
        changed = {key for key, e in names.items() if e & {"new", "changed"} or ("missing" in e) != (key in before)}
        assert written[day] <= len(changed)
    stored = loader.changed_records()
    edited = loader.history.where("version_no = 2").select("id")
    assert rows(stored) == rows(loader.history.join(edited, "id", "left_semi"))


def plain_code_list(spark, folder):
    """The dimension after the valid files, and every replaced row."""
    codes = {r.iucr: tuple(r)[1:] for r in tables.read_table(spark, folder, tables.CODES).select(*CODES.columns).collect()}
    files, replaced = defaultdict(list), []
    for r in tables.read_table(spark, folder, tables.CODE_LINES).collect():
        if r.line_no > 1:
            files[r.file_name].append(r.line)
    for name in sorted(files):
        parsed = [next(csv.reader([line], quoting=csv.QUOTE_NOTNULL)) for line in files[name]]
        keys = [p[0] for p in parsed]
        limits = [(0, 5), (1, 50), (2, 100), (3, 1)]
        if (
            any(len(p) != 5 or (p[4] or "true").lower() not in ("true", "false") for p in parsed)
            or any("�" in line for line in files[name])
            or len(set(keys)) < len(keys)
            or None in keys
            or any(len(p[k] or "") > n for p in parsed for k, n in limits)
        ):
            continue
        for key, *rest in parsed:
            flag = rest.pop()
            new = (*rest, flag and flag.lower() == "true")
            if codes.get(key, new) != new:
                day = dt.date.fromisoformat(name[6:16])
                replaced.append((day, key, *codes[key], *new, codes[key][2] != new[2]))
            codes[key] = new
    return codes, replaced


def test_code_lists_match_plain_version(spark, odd):
    codes, replaced = plain_code_list(spark, odd)
    got = code_jobs.code_list_csv_load(spark, odd).collect()
    assert {r.iucr: tuple(r)[1:] for r in got} == codes and len(got) == len(codes)
    changes = [tuple(r) for r in code_jobs.code_dimension_history(spark, odd).collect()]
    assert sorted(changes, key=str) == sorted(replaced, key=str)
    assert any(c[-1] for c in changes) and not all(c[-1] for c in changes)


# Made up for this test: each file after the first breaks one rule.
CODE_FILES = {
    "codes-2024-01-01.csv": ["10,A,b,I,true", '20,"x, y","",N,FALSE'],
    "codes-2024-01-02.csv": ["10,A,b,I"],
    "codes-2024-01-03.csv": ["10,A,b,I,true", "10,A,c,I,true"],
    "codes-2024-01-04.csv": [",A,b,I,true"],
    "codes-2024-01-05.csv": ["10,A,b,II,true"],
    "codes-2024-01-06.csv": ["10,A,b�,I,true"],
    "codes-2024-01-07.csv": ["10,A,b,I,yes"],
    "codes-2024-01-08.csv": ["10,A ,b,N,"],
}


def test_code_files_are_refused_whole(spark):
    lines = [(name, k, line) for name, own in CODE_FILES.items() for k, line in enumerate(["header", *own], 1)]
    lines = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    assert [day.day for day, _ in code_jobs.valid_code_files(lines)] == [1, 8]
    empty = spark.createDataFrame([], CODES.schema())
    loaded = code_jobs.CodeList(spark, new_run_dir(spark, "codes"), empty).load(lines)
    assert sorted(map(tuple, loaded.codes.collect())) == [("10", "A ", "b", "N", None), ("20", "x, y", "", "N", False)]
    assert [tuple(r) for r in loaded.changes().collect()] == [
        (dt.date(2024, 1, 8), "10", "A", "b", "I", True, "A ", "b", "N", None, True)
    ]


def test_master_index_is_rebuilt_from_history(spark, odd):
    master = tables.read_table(spark, odd, tables.MASTER)
    history = tables.stored_history(spark, odd)
    rebuilt = history_jobs.master_index_rebuild(spark, odd)
    own = F.col("dataset_name") == "crime_incidents"
    assert rebuilt.where(~own).exceptAll(master.where(~own)).count() == 0
    assert rebuilt.where(~own).count() == master.where(~own).count()
    known = defaultdict(list)
    for r in master.where(own).collect():
        known[r.dataset_row_id].append(r.observation_id)
    top = master.agg(F.max("observation_id")).first()[0]
    versions = {r.row_id: r for r in history.collect()}
    rows_ = rebuilt.where(own).collect()
    assert sorted(r.dataset_row_id for r in rows_) == sorted(versions)
    for r in rows_:
        v = versions[r.dataset_row_id]
        assert (r.start_date, r.end_date, r.current_flag) == (v.start_date, v.end_date, v.current_flag)
        assert (r.obs_date, r.obs_ts) == (v.orig_date and v.orig_date.date(), None)
        ids = known.get(r.dataset_row_id)
        assert r.observation_id == min(ids) if ids else r.observation_id > top
    assert len({r.observation_id for r in rows_}) == len(rows_)
    again = rebuild_observations(rebuilt, history, CRIME)
    assert again.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(again).count() == 0


def test_row_identity_audit(spark, small):
    summary = {r.file_date: r for r in change_jobs.load_change_summary(spark, small).collect()}
    top = tables.stored_history(spark, small).agg(F.max("row_id")).first()[0]
    audit = sorted(history_jobs.row_identity_audit(spark, small).collect())
    assert [r.file_date for r in audit] == sorted(summary)
    for r in audit:
        assert r.versions_added == summary[r.file_date].new_keys + summary[r.file_date].changed_keys
        assert r.links_added == summary[r.file_date].new_keys
        assert (r.null_ids, r.repeated_ids, r.late_ids, r.broken_links) == (0, 0, 0, 0)
        if r.versions_added:
            assert r.lowest_row_id > top
            top = r.highest_row_id


def test_row_identity_audit_finds_faults(spark):
    """The ids are made up: a repeated one, a missing one and one that comes too late."""
    s = snap(spark, [(D[0], k, k, {"iucr": "A"}) for k in range(1, 5)] + [(D[1], k, k, {"iucr": "B"}) for k in range(1, 5)])
    loader = Loader(spark, new_run_dir(spark, "audit"), CRIME, empty_history(spark, CRIME))
    apply_in_order(loader, s, tables.load_files(s))
    row_id = F.when(F.col("version_no") == 1, F.col("id") + 10).otherwise(
        F.element_at(F.array(F.lit(11), F.lit(None), F.lit(5), F.lit(20)), F.col("id").cast("int"))
    )
    history = loader.history.withColumn("row_id", row_id.cast("long"))
    before = history.where("version_no = 1")
    added = history.where("version_no = 2")
    [found] = identity_audit(before, history, added, [D[1]], CRIME).collect()
    assert (found.versions_added, found.null_ids, found.repeated_ids, found.late_ids) == (4, 1, 1, 2)


def test_columns_of_tracked_history(spark, small):
    assert history_jobs.deletion_tracking_load(spark, small).columns == published_columns(CRIME)
