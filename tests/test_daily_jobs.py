"""The daily run, its feed, corrections and class reports, against plain Python."""

from collections import Counter, defaultdict

import pytest

from snaptrail.plans import class_jobs, daily_jobs
from snaptrail.plans.code_jobs import stored_code_list
from snaptrail.plans.loads import catch_up
from snaptrail.session import new_run_dir
from snaptrail.sources import tables
from snaptrail.spec import CRIME
from tests import model
from tests.test_history import COLUMNS, modelled, rows
from tests.test_tracking import plain_code_list


def states(spark, folder):
    """The modelled history before the first load and after each one, and the load dates."""
    history = [r.asDict() for r in tables.stored_history(spark, folder).collect()]
    lines = [r.asDict() for r in tables.staged_snapshots(spark, folder).collect()]
    days = sorted({r["file_date"] for r in lines})
    found = [history]
    for day in days:
        own = [r for r in lines if r["file_date"] == day]
        found.append(model.catch_up(found[-1], own, CRIME.columns, CRIME.tracked)[0])
    return days, found


@pytest.fixture(scope="module")
def days_and_states(spark, small):
    return states(spark, small)


def classes(codes):
    """The class of a code: an exact match wins, then the smallest; '-' without one."""

    def of(code):
        found = [(c != code, c) for c in codes if code is not None and code in (c, c.rjust(4, "0")[:4])]
        return codes[min(found)[1]] if found else "-"

    return of


def test_sync_rows_lead_from_table_to_table(spark, small, days_and_states):
    days, found = days_and_states

    def changed(versions):
        count = Counter(v["id"] for v in versions)
        return {
            (v["id"], v["version_no"]): tuple(v[c] for c in COLUMNS) for v in versions if count[v["id"]] > 1
        }

    got = defaultdict(dict)
    for r in daily_jobs.changed_records_sync(spark, small).collect():
        got[r.file_date][r.id, r.version_no] = (r.action, tuple(r[c] for c in COLUMNS))
    for day, before, after in zip(days, found, found[1:]):
        old, new = changed(before), changed(after)
        want = {k: ("update" if k in old else "insert", v) for k, v in new.items() if old.get(k) != v}
        assert got[day] == want


def test_withdrawn_snapshot_leaves_no_trace(spark, small):
    snapshots = tables.staged_snapshots(spark, small)
    files = [f for f in tables.load_files(snapshots) if f[0] != daily_jobs.WITHDRAWN_DATE]
    history = tables.stored_history(spark, small)
    others = catch_up(spark, history, snapshots, files, CRIME, new_run_dir(spark, "others"))
    assert rows(daily_jobs.snapshot_withdrawal(spark, small)) == rows(others.history)
    assert daily_jobs.withdraw(others, daily_jobs.WITHDRAWN_DATE, snapshots, "unused") is others


def test_pull_check_counts_what_is_missed(spark, small):
    _, events = modelled(spark, small)
    lines = [r.asDict() for r in tables.staged_snapshots(spark, small).collect()]
    since = max(r.updated_on for r in tables.stored_history(spark, small).collect() if r.updated_on)
    got = {r.file_date: tuple(r)[1:] for r in daily_jobs.incremental_pull_check(spark, small).collect()}
    for day in sorted(got):
        own = [r for r in lines if r["file_date"] == day]
        pulled = lambda r: r["updated_on"] is not None and r["updated_on"] > since
        last = model.last_lines(own)
        kinds = {name: [k for (d, k), e in events.items() if d == day and name in e["events"]] for name in ("new", "changed", "missing")}
        missed = {name: sum(not pulled(last[k]) for k in kinds[name]) for name in ("new", "changed")}
        assert got[day] == (
            len(own), sum(map(pulled, own)), len(kinds["new"]), missed["new"], len(kinds["changed"]),
            missed["changed"], len(kinds["missing"]),
        )
        since = max([since, *[r["updated_on"] for r in own if r["updated_on"]]])


def test_class_changes_and_their_causes(spark, small, days_and_states):
    days, found = days_and_states
    final, replaced = plain_code_list(spark, small)
    stored = {r.iucr: r.index_code for r in tables.read_table(spark, small, tables.CODES).collect()}
    lines = tables.read_table(spark, small, tables.CODE_LINES)
    dimensions, codes = [stored], stored_code_list(spark, small)
    for day in days:
        dimensions.append({r.iucr: r.index_code for r in codes.load(lines, through=day).codes.collect()})
    assert set(stored) <= set(dimensions[-1]) <= set(final) and replaced
    want = set()
    for k, day in enumerate(days):
        old, new = ({v["id"]: v["iucr"] for v in found[j] if v["current_flag"]} for j in (k, k + 1))
        then, now = classes(dimensions[k]), classes(dimensions[k + 1])
        for key in old.keys() & new.keys():
            a, b, c = then(old[key]), then(new[key]), now(new[key])
            if a != c:
                want.add((day, key, old[key], new[key], a, c, a != b, b != c))
    got = [tuple(r) for r in class_jobs.class_change_causes(spark, small).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want
    assert all(r[6] or r[7] for r in got)


def test_class_shift_by_district(spark, small, days_and_states):
    stored = {r.iucr: r.index_code for r in tables.read_table(spark, small, tables.CODES).collect()}
    of, first, now = classes(stored), {}, {}
    for v in days_and_states[1][-1]:
        if v["version_no"] == 1:
            first[v["id"]] = v
        if v["current_flag"]:
            now[v["id"]] = of(v["iucr"])
    want = defaultdict(Counter)
    for key, v in first.items():
        a, b = of(v["iucr"]), now.get(key)
        if {a, b} <= {"I", "N"}:
            want[v["district"], v["year"]].update(
                records=1, first_index=a == "I", downgraded=a + b == "IN", upgraded=a + b == "NI"
            )
    got = {(r.district, r.year): r for r in class_jobs.class_shift_by_district(spark, small).collect()}
    assert set(got) == set(want)
    for key, n in want.items():
        r = got[key]
        assert (r.records, r.first_index, r.downgraded, r.upgraded) == (
            n["records"], n["first_index"], n["downgraded"], n["upgraded"]
        )
        assert r.downgraded_share == (n["downgraded"] / n["first_index"] if n["first_index"] else None)


def test_daily_run_reports_classes_of_the_last_day(spark, small):
    """Every version of the reported records has the class that its code has in the last dimension."""
    final = {code: row[2] for code, row in plain_code_list(spark, small)[0].items()}
    got = daily_jobs.daily_run(spark, small).collect()
    assert got
    of_record = defaultdict(set)
    for r in got:
        assert r.index_code in {final[c] for c in final if r.iucr in (c, c.rjust(4, "0")[:4])}
        of_record[r.id].add(r.index_code)
    assert all(len(c) > 1 and c & {"I", "N"} for c in of_record.values())
