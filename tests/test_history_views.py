"""Views of the caught-up history, checked against the row-by-row model of the load rule."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from snaptrail.plans import change_jobs, history_jobs
from snaptrail.sources import tables
from snaptrail.spec import CRIME
from tests import model


@pytest.fixture(scope="module")
def modelled(spark, odd):
    history = [r.asDict() for r in tables.stored_history(spark, odd).collect()]
    snaps = [r.asDict() for r in tables.staged_snapshots(spark, odd).collect()]
    return model.catch_up(history, snaps, CRIME.columns, CRIME.tracked)


def by_key(versions):
    found = defaultdict(list)
    for v in sorted(versions, key=lambda v: v["version_no"]):
        found[v["id"]].append(v)
    return found


def changes(events):
    return [(d, k, e["old"], e["new"]) for (d, k), e in events.items() if "changed" in e["events"]]


def test_current_records(spark, odd, modelled):
    want = Counter(
        (v["id"], v["version_no"], v["iucr"], v["block"], v["deleted_flag"], v["deleted_on"])
        for v in modelled[0] if v["current_flag"]
    )
    rows = history_jobs.current_records(spark, odd).collect()
    got = Counter((r.id, r.version_no, r.iucr, r.block, r.deleted_flag, r.deleted_on) for r in rows)
    assert got == want


def test_history_as_of(spark, odd, modelled):
    at = history_jobs.AS_OF_INSTANT
    want = Counter(
        (v["id"], v["version_no"], v["iucr"]) for v in modelled[0]
        if v["start_date"] <= at and (v["end_date"] is None or v["end_date"] > at)
    )
    rows = history_jobs.history_as_of(spark, odd).collect()
    assert Counter((r.id, r.version_no, r.iucr) for r in rows) == want


def test_day_grain(spark, odd, modelled):
    want = Counter()
    for key, versions in by_key(modelled[0]).items():
        for v, later in zip(versions, versions[1:] + [None]):
            until = later and later["start_date"].date() - dt.timedelta(days=1)
            want[(key, v["version_no"], v["start_date"].date(), until)] += 1
    rows = history_jobs.day_grain_history(spark, odd).collect()
    assert Counter((r.id, r.version_no, r.valid_from, r.valid_to) for r in rows) == want


def test_closed_versions(spark, odd, modelled):
    want = sorted(
        (k, old["version_no"], old["start_date"], model.midnight(d), new["source_filename"])
        for d, k, old, new in changes(modelled[1])
    )
    assert sorted(tuple(r) for r in history_jobs.closed_versions(spark, odd).collect()) == want


def test_arrest_flips(spark, odd, modelled):
    want = {}
    for key, versions in by_key(modelled[0]).items():
        pairs = Counter((a["arrest"], b["arrest"]) for a, b in zip(versions, versions[1:]))
        flips = (pairs[(False, True)], pairs[(True, False)])
        if any(flips):
            want[key] = flips
    rows = history_jobs.arrest_flips(spark, odd).collect()
    assert {r.id: (r.to_true, r.to_false) for r in rows} == want


def test_change_counts(spark, odd, modelled):
    fields = {c: 0 for c in CRIME.tracked}
    for _, _, old, new in changes(modelled[1]):
        for c in CRIME.tracked:
            fields[c] += model.differs(old[c], new[c], False)
    got = {r.field: r.changes for r in change_jobs.field_change_frequency(spark, odd).collect()}
    assert got == fields
    types = Counter((d, new["primary_type"]) for d, _, _, new in changes(modelled[1]))
    rows = change_jobs.changes_by_primary_type(spark, odd).collect()
    assert {(r.file_date, r.primary_type): r.changes for r in rows} == types


def test_change_events(spark, odd, modelled):
    want = sorted((d, k, name) for (d, k), e in modelled[1].items() for name in e["events"])
    assert sorted(tuple(r) for r in change_jobs.change_events(spark, odd).collect()) == want


def test_first_history_and_new_index_rows(spark, odd, modelled):
    snaps = [r.asDict() for r in tables.staged_snapshots(spark, odd).collect()]
    first = min(s["file_date"] for s in snaps)
    lines = model.last_lines([s for s in snaps if s["file_date"] == first])
    rows = history_jobs.history_init(spark, odd).collect()
    assert sorted((r.id, r.version_no, r.start_date) for r in rows) == sorted(
        (k, 1, model.midnight(first)) for k in lines
    )
    assert {r.id: r.iucr for r in rows} == {k: line["iucr"] for k, line in lines.items()}

    new = {k for (_, k), e in modelled[1].items() if "new" in e["events"]}
    want = sorted(
        (v["id"], v["start_date"], v["current_flag"]) for v in modelled[0]
        if v["id"] in new and v["version_no"] == 1
    )
    rows = history_jobs.master_index_append(spark, odd).collect()
    assert sorted((r.id, r.start_date, r.current_flag) for r in rows) == want


def test_backfill_equals_catch_up(spark, odd):
    rows = history_jobs.backfill_equals_catch_up(spark, odd).collect()
    assert rows and all(r.backfill_rows == r.catch_up_rows > 0 for r in rows)
    assert not any(r.only_backfill or r.only_catch_up for r in rows)
