"""The load rule on the stored tables, checked against the row-by-row model."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snaptrail.functions.compare import NULL_SAFE
from snaptrail.operators.history import published_columns, replay
from snaptrail.plans import change_jobs, history_jobs
from snaptrail.plans.loads import backfill
from snaptrail.session import new_run_dir
from snaptrail.sources import tables
from snaptrail.spec import CRIME
from tests import model

COLUMNS = published_columns(CRIME)


def rows(df):
    return sorted(
        (tuple(r[c] for c in COLUMNS) for r in df.select(*COLUMNS).collect()),
        key=lambda t: (t[0], t[COLUMNS.index("version_no")]),
    )


def modelled(spark, folder, null_safe=False, tracked=CRIME.tracked, from_empty=False):
    history = [] if from_empty else [
        r.asDict() for r in tables.stored_history(spark, folder).collect()
    ]
    snaps = [r.asDict() for r in tables.staged_snapshots(spark, folder).collect()]
    versions, events = model.catch_up(history, snaps, CRIME.columns, tracked, null_safe)
    table = sorted(
        (tuple(v[c] for c in COLUMNS) for v in versions),
        key=lambda t: (t[0], t[COLUMNS.index("version_no")]),
    )
    return table, events


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_catch_up_matches_model(spark, scale, request):
    folder = request.getfixturevalue(scale)
    expected, _ = modelled(spark, folder)
    assert rows(history_jobs.history_catch_up(spark, folder)) == expected


def test_null_safe_matches_model(spark, small):
    expected, _ = modelled(spark, small, null_safe=True)
    assert rows(history_jobs.history_catch_up_null_safe(spark, small)) == expected


def test_backfill_matches_model_and_batching(spark, odd):
    expected, _ = modelled(spark, odd, from_empty=True)
    snapshots = tables.staged_snapshots(spark, odd)
    files = tables.load_files(snapshots)
    one_pass = backfill(spark, snapshots, files, CRIME, new_run_dir(spark, "t"), chunk_dates=16)
    in_threes = backfill(spark, snapshots, files, CRIME, new_run_dir(spark, "t"), chunk_dates=3)
    assert rows(one_pass) == expected
    assert rows(in_threes) == expected


def test_reapplying_last_file_changes_nothing(spark, small):
    snapshots = tables.staged_snapshots(spark, small)
    history = history_jobs.history_backfill(spark, small)
    last = max(tables.load_dates(snapshots))
    again, steps = replay(
        history.withColumn("row_id", F.lit(None).cast("bigint")),
        snapshots.where(F.col("file_date") == last),
        CRIME,
        [last],
    )
    assert steps.where("is_new or is_changed").count() == 0
    assert rows(again) == rows(history)


def _event_keys(events, name):
    return sorted((d, k) for (d, k), e in events.items() if name in e["events"])


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_per_load_keys_match_model(spark, scale, request):
    folder = request.getfixturevalue(scale)
    _, events = modelled(spark, folder)
    for job, name in [
        (change_jobs.new_keys, "new"),
        (change_jobs.changed_keys, "changed"),
        (change_jobs.missing_keys, "missing"),
    ]:
        got = sorted(tuple(r) for r in job(spark, folder).select("file_date", "id").collect())
        assert got == _event_keys(events, name), name
    returned = sorted(
        (r.file_date, r.id, r.changed) for r in change_jobs.returned_records(spark, folder).collect()
    )
    assert returned == sorted(
        (d, k, "changed" in e["events"]) for (d, k), e in events.items() if "returned" in e["events"]
    )


def test_carried_only_edits_match_model(spark, odd):
    _, events = modelled(spark, odd)
    got = sorted(
        (r.file_date, r.id, tuple(r.fields))
        for r in change_jobs.ignored_carried_edits(spark, odd).collect()
    )
    assert got == sorted((d, k, tuple(e["carried"])) for (d, k), e in events.items() if "carried" in e)


def test_all_columns_tracked_matches_model(spark, small):
    _, events = modelled(spark, small, tracked=CRIME.non_key)
    got = sorted(
        tuple(r) for r in change_jobs.changed_keys_all_columns(spark, small).collect()
    )
    assert got == _event_keys(events, "changed")


def test_changed_fields_match_model(spark, small):
    _, events = modelled(spark, small)
    got = {
        (r.file_date, r.id, r.field) for r in change_jobs.changed_fields_per_load(spark, small).collect()
    }
    want = set()
    for (d, k), e in events.items():
        if "changed" in e["events"]:
            for c in CRIME.tracked:
                if model.differs(e["old"][c], e["new"][c], False):
                    want.add((d, k, c))
    assert got == want


def test_many_dates_in_one_pass(spark, small):
    """The staged files over and over, as if 104 days had been loaded."""
    day = F.date_add("file_date", F.col("_round") * 100)
    rounds = spark.range(13).select(F.col("id").cast("int").alias("_round"))
    snapshots = tables.staged_snapshots(spark, small).join(F.broadcast(rounds))
    snapshots = snapshots.withColumn("file_date", day).drop("_round")
    dates = tables.load_dates(snapshots)
    stored = tables.stored_history(spark, small)
    history, steps = replay(stored, snapshots, CRIME, dates)
    expected, _ = model.catch_up(
        [r.asDict() for r in stored.collect()],
        [r.asDict() for r in snapshots.collect()],
        CRIME.columns,
        CRIME.tracked,
    )
    at = COLUMNS.index("version_no")
    assert len(dates) == 104
    assert rows(history) == sorted((tuple(v[c] for c in COLUMNS) for v in expected), key=lambda t: (t[0], t[at]))

    def size(days):
        plan = replay(stored, snapshots, CRIME, days)[1]._jdf.queryExecution().optimizedPlan()
        return plan.toString().count("\n")

    assert size(dates) == size(dates[:2])
