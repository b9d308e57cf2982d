"""Raw CSV lines: exact round trip of rendered rows, and each rule on broken records.

All records here are made up for the test, including the corrupted ones.
"""

import datetime as dt

import pytest
from pyspark.sql import types as T

from snaptrail.sources import csv_lines
from snaptrail.spec import CRIME

NAME = "crime-2024-02-03.csv"


def field(value, type_name):
    if value is None:
        return ""
    if type_name == "boolean":
        return "true" if value else "false"
    if type_name == "timestamp_ntz":
        return value.strftime("%Y-%m-%d %H:%M:%S")
    text = str(value)
    if text == "" or any(ch in text for ch in ',"') or text != text.strip():
        return '"' + text.replace('"', '""') + '"'
    return text


def render(row):
    return ",".join(field(row.get(c), t) for c, t in CRIME.payload)


def raw(**fields):
    """A record from raw field texts by column name; other fields are empty."""
    return ",".join(fields.get(c, "") for c in CRIME.columns)


def lines_frame(spark, texts, name=NAME):
    data = [(name, 1, csv_lines.header_text(CRIME))]
    data += [(name, 10 * (i + 1), t) for i, t in enumerate(texts)]
    schema = T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    )
    return spark.createDataFrame(data, schema)


ROWS = [
    {"id": 1, "case_number": "JA100", "orig_date": dt.datetime(2023, 5, 1, 13, 2, 3),
     "block": '012XX W "A" ST, REAR', "iucr": "0110", "arrest": True, "domestic": False,
     "ward": -3, "latitude": 41.5, "longitude": -87.25, "location": "(41.5, -87.25)"},
    {"id": 2**40, "case_number": "", "description": " edge blanks ", "year": 2023,
     "updated_on": dt.datetime(2024, 1, 1, 0, 0, 0)},
    {"id": 3},
]


def test_round_trip_is_exact(spark):
    lines = lines_frame(spark, [render(r) for r in ROWS])
    assert csv_lines.file_violations(lines, CRIME).where("violations > 0").count() == 0
    parsed = csv_lines.parse(csv_lines.records(lines), CRIME).orderBy("line_num").collect()
    for row, got in zip(ROWS, parsed):
        for c in CRIME.columns:
            assert got[c] == row.get(c), c
    assert [r.line_num for r in parsed] == [10, 20, 30]
    assert {r.file_date for r in parsed} == {dt.date(2024, 2, 3)}


@pytest.mark.parametrize(
    "text, rule, column",
    [
        ("1,2,3", "field_count", None),
        ('9,"open quote,x' + "," * 20, "field_count", None),
        (render({"id": 5, "ward": 7}).replace(",7,", ",7a,"), "type", "ward"),
        (render({"id": 5, "arrest": True}).replace("true", "yes"), "type", "arrest"),
        (raw(id="5", orig_date="2024-02-30 00:00:00"), "type", "orig_date"),
        (raw(id="5", updated_on="2024-02-03T00:00:00"), "type", "updated_on"),
        (raw(id="5", latitude="4.1.2"), "type", "latitude"),
        (raw(id="x5"), "type", "id"),
        (render({"id": 5, "x_coordinate": 1}).replace(",1,", ",99999999999,"), "type",
         "x_coordinate"),
        (render({"id": 5, "case_number": "X" * 11}), "length", "case_number"),
        (render({"id": 5, "block": "caf�"}), "encoding", None),
        (render({"case_number": "K1"}), "null_key", "id"),
    ],
)
def test_each_rule(spark, text, rule, column):
    lines = lines_frame(spark, [render({"id": 100}), text])
    bad = csv_lines.record_violations(csv_lines.records(lines), CRIME).collect()
    assert [(r.rule, r.column, r.line_no) for r in bad] == [(rule, column, 20)]
    counts = {
        (r.rule, r.column): r.violations for r in csv_lines.file_violations(lines, CRIME).collect()
    }
    assert len(counts) == len(csv_lines.rule_pairs(CRIME))
    assert counts[(rule, column)] == 1 and sum(counts.values()) == 1


def test_statuses_and_inventory(spark):
    good = lines_frame(spark, [render({"id": 1})], "crime-2024-02-01.csv")
    enc = lines_frame(spark, [render({"id": 1, "block": "�"})], "crime-2024-02-02.csv")
    fmt = lines_frame(spark, ["1,2"], "crime-2024-02-03.csv")
    lines = good.unionByName(enc).unionByName(fmt)
    status = {r.file_name: r.etl_status for r in csv_lines.file_statuses(lines, CRIME).collect()}
    assert status == {
        "crime-2024-02-01.csv": "success",
        "crime-2024-02-02.csv": "failed - encoding error",
        "crime-2024-02-03.csv": "failed - data format error",
    }
    inv = {r.file_name: (r.data_lines, r.header_ok) for r in csv_lines.inventory(lines, CRIME).collect()}
    assert inv["crime-2024-02-01.csv"] == (1, True)
