"""Per-load views and reports, checked against plain Python over the collected tables."""

import datetime as dt
import json
from collections import defaultdict

import pytest

from snaptrail.operators.history import published_columns
from snaptrail.plans import change_jobs, file_jobs, ledger_jobs, report_jobs
from snaptrail.sources import tables
from snaptrail.spec import CRIME
from tests import model


def pad(code):
    return code[:4] if len(code) >= 4 else code.rjust(4, "0")


def matches(iucr, codes):
    if iucr is None:
        return []
    return sorted((c for c in codes if c["iucr"] == iucr or pad(c["iucr"]) == iucr),
                  key=lambda c: c["iucr"])


def version_class(iucr, codes):
    found = matches(iucr, codes)
    exact = [c for c in found if c["iucr"] == iucr]
    if exact:
        return exact[0]["index_code"]
    return found[0]["index_code"] if found else "-"


def collected(spark, folder, name):
    return [r.asDict() for r in tables.read_table(spark, folder, name).collect()]


def staged(spark, folder):
    history = [r.asDict() for r in tables.stored_history(spark, folder).collect()]
    snaps = [r.asDict() for r in tables.staged_snapshots(spark, folder).collect()]
    return history, snaps


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_live_class_counts_after_each_load(spark, request, scale):
    folder = request.getfixturevalue(scale)
    history, snaps = staged(spark, folder)
    codes = collected(spark, folder, "offense_codes")
    dates = sorted({s["file_date"] for s in snaps})
    want = {}
    for i, d in enumerate(dates):
        upto = [s for s in snaps if s["file_date"] <= d]
        versions, _ = model.catch_up(history, upto, CRIME.columns, CRIME.tracked)
        counts = defaultdict(int)
        for v in versions:
            if v["current_flag"] and not v["deleted_flag"]:
                counts[version_class(v["iucr"], codes)] += 1
        want.update({(d, k): n for k, n in counts.items()})
    got = {
        (r.file_date, r.index_class): r.records
        for r in change_jobs.class_counts_per_load(spark, folder).collect()
    }
    assert got == want


def test_load_summary_and_deletion_rates(spark, small):
    history, snaps = staged(spark, small)
    _, events = model.catch_up(history, snaps, CRIME.columns, CRIME.tracked)
    dates = sorted({s["file_date"] for s in snaps})
    known = {v["id"] for v in history}
    rates = {r.file_date: r for r in change_jobs.deletion_rate_check(spark, small).collect()}
    summary = {r.file_date: r for r in change_jobs.load_change_summary(spark, small).collect()}
    for d in dates:
        ids = {s["id"] for s in snaps if s["file_date"] == d}

        def count(name, d=d):
            return sum(1 for (dd, _), e in events.items() if dd == d and name in e["events"])

        assert summary[d].raw_rows == sum(1 for s in snaps if s["file_date"] == d)
        assert summary[d].distinct_ids == len(ids)
        assert (summary[d].new_keys, summary[d].changed_keys, summary[d].missing_keys) == (
            count("new"), count("changed"), count("missing"))
        assert rates[d].known_keys == len(known)
        assert rates[d].missing_keys == len(known - ids)
        known |= ids


def test_absence_spans(spark, odd):
    history, snaps = staged(spark, odd)
    _, events = model.catch_up(history, snaps, CRIME.columns, CRIME.tracked)
    dates = sorted({s["file_date"] for s in snaps})
    missing = defaultdict(list)
    for (d, k), e in events.items():
        if "missing" in e["events"]:
            missing[k].append(dates.index(d))
    want = set()
    for k, positions in missing.items():
        positions.sort()
        start = prev = positions[0]
        for p in positions[1:] + [None]:
            if p is not None and p == prev + 1:
                prev = p
                continue
            want.add((k, dates[start], dates[prev], prev - start + 1, prev < len(dates) - 1))
            if p is not None:
                start = prev = p
    got = {tuple(r) for r in change_jobs.absence_spans(spark, odd).collect()}
    assert got == want


def _multi(history):
    by_key = defaultdict(list)
    for v in history:
        by_key[v["id"]].append(v)
    return {k: sorted(vs, key=lambda v: (v["start_date"], v["row_id"]))
            for k, vs in by_key.items() if len(vs) > 1}


GROUPED = ["row_id", "deleted_flag", "deleted_on"] + [
    c for c in CRIME.non_key if c not in ("start_date", "end_date", "current_flag")
]


def test_grouped_changes_and_json(spark, odd):
    multi = _multi(collected(spark, odd, "crime_history"))
    got = {r.id: r.asDict() for r in report_jobs.grouped_changes(spark, odd).collect()}
    assert set(got) == set(multi)
    for k, vs in multi.items():
        for c in GROUPED:
            assert got[k][c] == [v[c] for v in vs], (k, c)
    docs = report_jobs.grouped_changes_json_export(spark, odd).collect()
    total = sum(len(vs) for vs in multi.values())
    for r in docs:
        doc = json.loads(r.document)
        assert set(doc) == set(GROUPED)
        assert doc["row_id"] == [v["row_id"] for v in multi[r.id]]
        assert doc["arrest"] == [v["arrest"] for v in multi[r.id]]
        stamps = [v["updated_on"] for v in multi[r.id]]
        assert doc["updated_on"] == [
            None if s is None else s.isoformat() for s in stamps
        ]
        assert r.total_versions == total


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    return str(v)


def test_record_detail(spark, odd):
    codes = collected(spark, odd, "offense_codes")
    multi = _multi(collected(spark, odd, "crime_history"))
    fields = [c for c in CRIME.columns if c != "location"]
    want = set()
    for k, vs in multi.items():
        joined = [(v, c) for v in vs for c in matches(v["iucr"], codes)]
        joined.sort(key=lambda p: (p[0]["updated_on"] is None, p[0]["updated_on"] or dt.datetime.min,
                                   p[0]["start_date"], p[1]["iucr"]))
        rows = []
        for pos, (v, c) in enumerate(joined, 1):
            vals = {f: text(v[f]) for f in fields}
            vals["index_crime"] = "Yes" if c["index_code"] == "I" else "No"
            rows.append((pos, vals))
        for f in fields + ["index_crime"]:
            changed = len({vals[f] for _, vals in rows}) > 1
            for pos, vals in rows:
                want.add((k, pos, f, vals[f], changed))
    got = {tuple(r) for r in report_jobs.record_detail(spark, odd).collect()}
    assert got == want


def test_history_validation(spark, odd):
    rows = collected(spark, odd, "crime_history")
    by_key = defaultdict(list)
    for v in rows:
        by_key[v["id"]].append(v)
    want = defaultdict(int)
    want["null_key"] = sum(1 for v in rows if v["id"] is None)
    seen, ids = defaultdict(int), defaultdict(int)
    for v in rows:
        seen[(v["id"], v["start_date"])] += 1
        ids[v["row_id"]] += 1
    want["repeated_version"] = sum(n - 1 for n in seen.values())
    want["repeated_row_id"] = sum(n - 1 for n in ids.values())
    for k, vs in by_key.items():
        if k is not None and sum(1 for v in vs if v["current_flag"]) != 1:
            want["open_count"] += 1
        vs.sort(key=lambda v: (v["start_date"], v["row_id"]))
        for i, v in enumerate(vs):
            if (v["current_flag"] and v["end_date"] is not None) or (
                not v["current_flag"] and v["end_date"] is None
            ) or (v["end_date"] is not None and v["end_date"] < v["start_date"]):
                want["bad_interval"] += 1
            lineage_set = v["dup_ver"] is not None or v["source_filename"] is not None
            lineage_missing = v["dup_ver"] is None or v["source_filename"] is None
            if (i > 0 and lineage_set) or (i == 0 and lineage_missing):
                want["lineage"] += 1
            if i > 0 and vs[i - 1]["end_date"] is not None:
                if v["start_date"] < vs[i - 1]["end_date"]:
                    want["overlap"] += 1
                if v["start_date"] > vs[i - 1]["end_date"]:
                    want["gap"] += 1
    got = {r.rule: r.violations for r in ledger_jobs.history_validation(spark, odd).collect()}
    assert got == {r: want[r] for r in got}
    assert len(got) == 8


def test_daily_csv_load_applies_only_valid_files(spark, small):
    history, snaps = staged(spark, small)
    parsed = [r.asDict() for r in file_jobs.raw_file_parse(spark, small).collect()]
    assert {p["source_filename"] for p in parsed} == {"crime-2026-03-09.csv", "crime-2026-03-11.csv"}
    versions, _ = model.catch_up(history, snaps + parsed, CRIME.columns, CRIME.tracked)
    cols = published_columns(CRIME)

    def key(t):
        return (t[0], t[cols.index("version_no")])

    want = sorted((tuple(v[c] for c in cols) for v in versions), key=key)
    got = sorted((tuple(r) for r in file_jobs.daily_csv_load(spark, small).select(cols).collect()),
                 key=key)
    assert got == want
