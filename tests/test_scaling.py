"""Steps that must stay spread over tasks or read their input once. All rows are made up."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from snaptrail.operators.deltas import compared
from snaptrail.operators.history import empty_history
from snaptrail.plans.file_jobs import load_raw_files, valid_records
from snaptrail.plans.history_jobs import differing_rows
from snaptrail.plans.loads import Loader
from snaptrail.session import new_run_dir
from snaptrail.sources import csv_lines
from snaptrail.spec import CRIME
from tests.test_csv_lines import lines_frame, raw
from tests.test_rules import snap

D1, D2, D3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)


@pytest.fixture
def large_tables(spark):
    """Plans as for tables too large to broadcast."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k in conf:
        spark.conf.unset(k)


def loaded(spark, rows, **options):
    lines = snap(spark, rows)
    loader = Loader(spark, new_run_dir(spark, "scaling"), CRIME, empty_history(spark, CRIME), **options)
    for day in sorted({r[0] for r in rows}):
        before = loader.before(day)
        loader.apply(lines.where(F.col("file_date") == day), day, f"crime-{day}.csv")
        yield before, loader


def test_lines_of_one_valid_file_stay_in_many_tasks(spark, large_tables):
    lines = lines_frame(spark, [raw(id=str(i)) for i in range(1, 41)]).repartition(4)
    rows = valid_records(lines).select(F.spark_partition_id().alias("task"))
    assert rows.count() == 40 and rows.distinct().count() > 1


def test_a_load_deals_out_its_tables_by_key_alone(spark, large_tables):
    rows = [(D1, 1, 1, {"iucr": "A"}), (D1, 2, 1, {"iucr": "B"}), (D1, 3, 2, {"iucr": "A"})]
    *_, (_, loader) = loaded(spark, rows)
    pairs = compared(loader._stored(), snap(spark, [(D2, 1, 1, {"iucr": "C"})]), CRIME, D2, None)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    dealt_by = re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    assert dealt_by and not [keys for keys in dealt_by if "," in keys]


@pytest.mark.parametrize("compact_after", [1, 32])
def test_alterations_lead_from_one_state_of_the_changed_records_to_the_next(spark, compact_after):
    rows = [
        (D1, 1, 1, {"iucr": "A"}), (D1, 2, 2, {"iucr": "A"}), (D1, 3, 3, {"iucr": "A"}),
        (D2, 1, 1, {"iucr": "B"}), (D2, 2, 2, {"iucr": "B"}),
        (D3, 1, 1, {"iucr": "C"}), (D3, 2, 3, {"iucr": "B"}),
    ]
    for before, loader in loaded(spark, rows, compact_after=compact_after):
        old = {(r.id, r.version_no): r for r in before.changed_records().collect()}
        new = {(r.id, r.version_no): r for r in loader.changed_records().collect()}
        want = {k: ("update" if k in old else "insert", *r) for k, r in new.items() if old.get(k) != r}
        assert {(r.id, r.version_no): tuple(r) for r in loader.latest_alterations().collect()} == want


def test_raw_records_are_decoded_once_and_loaded_from_what_was_stored(spark):
    good = lines_frame(spark, [raw(id="1"), raw(id="2")], "crime-2024-03-01.csv")
    bad = lines_frame(spark, [raw(id="x"), raw(id="3", block="�")], "crime-2024-03-02.csv")
    empty = lines_frame(spark, [], "crime-2024-03-03.csv")
    loader = Loader(spark, new_run_dir(spark, "scaling"), CRIME, empty_history(spark, CRIME))
    load_raw_files(loader, good.union(bad).union(empty))
    status = {r.file_date: r.etl_status for r in loader.ledger().collect()}
    assert status == {D1: "success", D2: "failed - encoding error", D3: "success"}
    stored = spark.read.parquet(f"{loader.root}/parsed/*")
    assert stored.count() == 4 and loader.history.count() == 2


def test_rules_are_listed_for_broken_records_only(spark):
    found = csv_lines.record_violations(csv_lines.records(lines_frame(spark, [raw(id="1")])), CRIME)
    assert "explode(CASE WHEN" in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() == 0


def test_differing_rows_count_repeats_and_nulls(spark):
    left = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "a")], "id int, v string")
    right = spark.createDataFrame([(1, None), (2, "a"), (2, "b")], "id int, v string")
    rows = differing_rows(left, right, "left", "right")
    assert sorted(map(tuple, rows.collect()), key=str) == [(1, None, "left")] * 2 + [(2, "b", "right")]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1
