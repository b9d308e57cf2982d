"""The daily loader: commit table, resume, repeated and older dates. Rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snaptrail.operators.history import empty_history, number_rows, placed, published_columns
from snaptrail.plans import loads
from snaptrail.plans.loads import Loader, LoadRejected, backfill, catch_up
from snaptrail.session import new_run_dir
from snaptrail.sources import tables
from snaptrail.spec import CRIME
from snaptrail.streaming.follow import MANIFEST_SCHEMA, follow_snapshots
from tests.test_rules import snap

D1, D2, D3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)


def test_loader_commits_resumes_and_guards_dates(spark):
    rows = [
        (D1, 1, 1, {"iucr": "A"}), (D1, 2, 2, {"iucr": "A"}),
        (D2, 1, 1, {"iucr": "B"}),
        (D3, 1, 1, {"iucr": "B"}), (D3, 2, 1, {"iucr": "A"}),
    ]
    s = snap(spark, rows)
    root = new_run_dir(spark, "loader_test")
    loader = Loader(spark, root, CRIME, empty_history(spark, CRIME))
    assert loader.apply(s.where(F.col("file_date") == D1), D1, "crime-2024-03-01.csv")
    assert loader.apply(s.where(F.col("file_date") == D2), D2, "crime-2024-03-02.csv")

    again = Loader.resume(spark, root, CRIME, empty_history(spark, CRIME))
    assert again.loaded_through == D2
    assert sorted(again.history.collect()) == sorted(loader.history.collect())
    assert not again.apply(s.where(F.col("file_date") == D2), D2, "crime-2024-03-02.csv")
    assert not again.apply(s.where(F.col("file_date") == D1), D1, "crime-2024-03-01.csv")
    with pytest.raises(LoadRejected):
        again.apply(s, dt.date(2024, 2, 1), "crime-2024-02-01.csv")
    assert again.apply(s.where(F.col("file_date") == D3), D3, "crime-2024-03-03.csv")

    history = {(r.id, r.version_no): r for r in again.history.collect()}
    assert [history[(1, v)].iucr for v in (1, 2)] == ["A", "B"]
    assert history[(2, 1)].deleted_on == dt.datetime(2024, 3, 2)
    ids = [r.row_id for r in again.history.collect()]
    assert None not in ids and len(set(ids)) == len(ids)
    ledger = sorted((r.file_date, r.etl_status) for r in again.ledger().collect())
    assert ledger == [(D1, "success"), (D2, "success"), (D3, "success")]
    changed = again.changed_records().collect()
    assert sorted(changed) == sorted(r for r in again.history.collect() if r.id == 1)


def test_row_ids_do_not_depend_on_how_a_table_is_split(spark):
    path = new_run_dir(spark, "numbered")
    placed(spark.range(0, 5000, numPartitions=3)).write.parquet(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        rows, used = number_rows(spark.read.parquet(path), 10)
        ids = sorted(r["_row_id"] for r in rows.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert used == 5000 and ids == list(range(10, 5010))


def stream_once(spark, root, schema, files_per_batch=None):
    loader = Loader.resume(spark, f"{root}/store", CRIME, empty_history(spark, CRIME))
    return follow_snapshots(
        spark, f"{root}/landing", f"{root}/manifest", loader, f"{root}/checkpoint", schema, files_per_batch
    )


def state_manifest(spark, root, counts):
    rows = [(f"crime-{day}.csv", part, n) for day, part, n in counts]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).write.mode("append").parquet(f"{root}/manifest")


def test_stream_applies_a_snapshot_of_several_files_whole(spark):
    rows = [(D1, k, k, {"iucr": "A"}) for k in range(1, 7)]
    s = snap(spark, rows)
    root = new_run_dir(spark, "split_stream")
    s.repartition(3).write.parquet(f"{root}/landing")
    state_manifest(spark, root, [(D1, 0, 6)])
    for _ in range(2):  # the second run finds nothing new
        loader = stream_once(spark, root, s.schema, 1)
    history = loader.history.collect()
    assert sorted(r.id for r in history) == list(range(1, 7))
    assert not any(r.deleted_flag for r in history)
    assert [r.etl_status for r in loader.ledger().collect()] == ["success"]


def test_stream_waits_for_parts_that_land_later(spark):
    s = snap(spark, [(day, k, k, {"iucr": "A"}) for day in (D1, D2, D3) for k in range(1, 7)])
    root = new_run_dir(spark, "parts_stream")

    def land(day, condition):
        s.where((F.col("file_date") == day) & condition).write.mode("append").parquet(f"{root}/landing")

    land(D1, F.lit(True))
    land(D2, F.col("id") <= 3)
    state_manifest(spark, root, [(D1, 0, 6), (D2, 0, 6), (D3, 0, 6)])
    loader = stream_once(spark, root, s.schema)
    assert loader.loaded_through == D1
    assert not any(r.deleted_flag for r in loader.history.collect())

    land(D2, F.col("id") > 3)
    loader = stream_once(spark, root, s.schema)
    assert loader.loaded_through == D2
    assert [r.deleted_flag for r in loader.history.collect()] == [False] * 6
    assert sorted(r.file_date for r in loader.ledger().collect()) == [D1, D2]


def test_files_of_one_date_are_one_load(spark):
    rows = [(D1, 1, 1, {"iucr": "A"}), (D1, 2, 2, {"iucr": "A"}), (D2, 1, 1, {"iucr": "A"}), (D2, 2, 2, {"iucr": "B"})]
    s = snap(spark, rows).withColumn(
        "source_filename", F.concat("source_filename", F.when(F.col("id") == 2, "-b").otherwise(""))
    )
    files = tables.load_files(s)
    loader = catch_up(spark, empty_history(spark, CRIME), s, files, CRIME, new_run_dir(spark, "two"))
    whole = backfill(spark, s, files, CRIME, new_run_dir(spark, "two"))
    columns = published_columns(CRIME)
    stepwise = loader.history.select(*columns)
    assert stepwise.count() == 3
    assert sorted(map(str, stepwise.collect())) == sorted(map(str, whole.select(*columns).collect()))
    assert len(loader.ledger().collect()) == 4

    # A further file of a loaded date is refused, and the ledger says so once.
    for _ in range(2):
        loader.apply_or_log(s.where(F.col("file_date") == D2), D2, "crime-late.csv")
    late = loader.ledger().where("filename = 'crime-late.csv'").collect()
    assert [r.etl_status for r in late] == ["failed - out of order"]


def test_load_that_breaks_off_leaves_everything_as_it_was(spark, monkeypatch):
    s = snap(spark, [(D1, 1, 1, {"iucr": "A"}), (D2, 1, 1, {"iucr": "B"}), (D3, 1, 1, {"iucr": "C"})])
    loader = Loader(spark, new_run_dir(spark, "broken"), CRIME, empty_history(spark, CRIME))
    for day in (D1, D2):
        loader.apply(s.where(F.col("file_date") == day), day, f"crime-{day}.csv")
    before = sorted(loader.history.collect()), sorted(loader.changed_records().collect())

    def fail(*args):
        raise OSError("made up for this test")

    with monkeypatch.context() as patch:
        patch.setattr(loads, "entering", fail)
        with pytest.raises(OSError):
            loader.apply(s.where(F.col("file_date") == D3), D3, "crime-3.csv")
    again = Loader.resume(spark, loader.root, CRIME, empty_history(spark, CRIME))
    assert (sorted(again.history.collect()), sorted(again.changed_records().collect())) == before
    assert "failed - database error" in {r.etl_status for r in again.ledger().collect()}
    assert again.apply(s.where(F.col("file_date") == D3), D3, "crime-3.csv")
    assert again.history.count() == 3
