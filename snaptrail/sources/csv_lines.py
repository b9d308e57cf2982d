"""Raw snapshot files: comma-separated text lines, validated and parsed with built-in functions.

A landed file arrives as lines ``(file_name, line_no, line)``; line 1 is the header. Fields bind
by position to the payload columns. An empty unquoted field is NULL, a quoted empty field
``""`` is the empty string, quotes around a field are removed and doubled inner quotes undone;
text is kept exactly. Everything runs as JVM expressions on the executors: a line is split by
one regular expression whose quantifiers are possessive, so no backtracking or deep recursion
happens on long quoted fields, and a line that does not fit the grammar is a field-count
violation.

Rules (each counted per record):

* ``field_count``: not exactly one field per payload column (or not valid CSV); such a record
  is checked by no other rule;
* ``null_key``: the key field is empty;
* ``encoding``: the line holds U+FFFD, the mark of an undecodable byte;
* ``type``: a non-empty value of a non-text column does not parse (integers as signed digits
  within range, doubles as decimals, booleans true/false in any case, timestamps
  ``yyyy-MM-dd HH:mm:ss``);
* ``length``: a text value is longer than its column allows.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptrail.spec import TableSpec

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
LINE_GRAMMAR = rf"^{_FIELD}(?:,{_FIELD})*+$"
FIELD_PATTERN = rf",({_FIELD})"
REPLACEMENT_CHAR = "\ufffd"
DATE_IN_NAME = r"(\d{4}-\d{2}-\d{2})"
TIMESTAMP_FORMAT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
INTEGER = r"^[+-]?\d+$"
DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
HEADER_LINE = 1


def file_date_of(name: Column) -> Column:
    """The ``YYYY-MM-DD`` date written in a file name."""
    return F.to_date(F.regexp_extract(name, DATE_IN_NAME, 1))


def header_text(spec: TableSpec) -> str:
    return ",".join(spec.columns)


def split_fields(line: Column) -> Column:
    """The decoded fields of a CSV line: NULL for empty unquoted fields, quotes undone.

    A comma is put in front of the line so that every field match consumes its leading comma;
    a zero-length match (an empty first field) would make the matcher skip a character.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
        ).when(f != "", f),
    )


def typed_value(v: Column, type_name: str) -> Column:
    """A field's value in its column's type; NULL when it does not parse."""
    if type_name == "string":
        return v
    if type_name in ("bigint", "int"):
        return F.when(v.rlike(INTEGER), v.try_cast(type_name))
    if type_name == "double":
        return F.when(v.rlike(DECIMAL), v.try_cast("double"))
    if type_name == "boolean":
        low = F.lower(v)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if type_name == "timestamp_ntz":
        return F.when(v.rlike(TIMESTAMP_FORMAT), v.try_cast(type_name))
    raise ValueError(f"no parser for {type_name}")


def records(lines: DataFrame) -> DataFrame:
    """Data lines (all but the header) with their decoded fields and grammar check."""
    return lines.where(F.col("line_no") != HEADER_LINE).select(
        "file_name",
        "line_no",
        "line",
        F.col("line").rlike(LINE_GRAMMAR).alias("_well_formed"),
        split_fields(F.col("line")).alias("_fields"),
    )


def rule_pairs(spec: TableSpec) -> list[tuple[str, str | None]]:
    """Every (rule, column) pair a file is checked against, in report order."""
    pairs = [("field_count", None), ("null_key", spec.key), ("encoding", None)]
    pairs += [("type", c) for c, t in spec.payload if t != "string"]
    pairs += [("length", c) for c in spec.text_limits]
    return pairs


def _rule_tests(spec: TableSpec) -> tuple[Column, list[tuple[str, str | None, Column]]]:
    """Whether a record has the right fields, and for such a record what breaks each other rule."""
    fields = F.col("_fields")
    count_ok = F.col("_well_formed") & (F.size(fields) == len(spec.payload))
    value = {c: fields[i] for i, c in enumerate(spec.columns)}
    tests: list[tuple[str, str | None, Column]] = [
        ("null_key", spec.key, value[spec.key].isNull() | (value[spec.key] == "")),
        ("encoding", None, F.col("line").contains(REPLACEMENT_CHAR)),
    ]
    for c, t in spec.payload:
        if t == "string":
            continue
        v = value[c]
        non_empty = v.isNotNull() & (v != "")
        tests.append(("type", c, non_empty & typed_value(v, t).isNull()))
    for c, n in spec.text_limits.items():
        tests.append(("length", c, F.coalesce(F.length(value[c]) > n, F.lit(False))))
    return count_ok, tests


def _is_broken(spec: TableSpec) -> Column:
    """Whether a record breaks any rule."""
    count_ok, tests = _rule_tests(spec)
    return F.coalesce(~count_ok | reduce(or_, [test for _, _, test in tests]), F.lit(False))


def record_violations(recs: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per record and (rule, column) it breaks: file_name, line_no, rule, column, line.

    Rules are listed for broken records only, as building the list takes longer than the tests.
    """
    count_ok, tests = _rule_tests(spec)
    broken = F.array(
        *[
            F.when(
                count_ok & test,
                F.struct(F.lit(rule).alias("rule"), F.lit(col).cast("string").alias("column")),
            )
            for rule, col, test in tests
        ],
        F.when(
            ~count_ok,
            F.struct(
                F.lit("field_count").alias("rule"), F.lit(None).cast("string").alias("column")
            ),
        ),
    )
    return recs.select(
        "file_name",
        "line_no",
        "line",
        F.explode(F.when(_is_broken(spec), F.array_compact(broken))).alias("_v"),
    ).select("file_name", "line_no", "_v.rule", "_v.column", "line")


def file_violations(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Per file and (rule, column) pair, zeros included, the number of breaking records."""
    found = (
        record_violations(records(lines), spec)
        .groupBy("file_name", "rule", "column")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    pairs = F.array(
        *[
            F.struct(F.lit(r).alias("rule"), F.lit(c).cast("string").alias("column"))
            for r, c in rule_pairs(spec)
        ]
    )
    grid = (
        lines.select("file_name")
        .distinct()
        .select("file_name", F.explode(pairs).alias("_p"))
        .select("file_name", "_p.rule", "_p.column")
    )
    on = (
        (grid["file_name"] == found["file_name"])
        & (grid["rule"] == found["rule"])
        & grid["column"].eqNullSafe(found["column"])
    )
    return grid.join(found, on, "left").select(
        grid["file_name"],
        grid["rule"],
        grid["column"],
        F.coalesce(found["_n"], F.lit(0)).cast("bigint").alias("violations"),
    )


def _parsed_columns(spec: TableSpec) -> list[Column]:
    fields = F.col("_fields")
    return [
        *[typed_value(fields[i], t).alias(c) for i, (c, t) in enumerate(spec.payload)],
        F.col("line_no").alias("line_num"),
        F.col("file_name").alias("source_filename"),
        file_date_of(F.col("file_name")).alias("file_date"),
    ]


def parse(recs: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed snapshot rows: payload, ``line_num``, ``source_filename`` and ``file_date``."""
    return recs.select(*_parsed_columns(spec))


def parse_and_check(recs: DataFrame, spec: TableSpec) -> DataFrame:
    """As ``parse``, with ``_status``: the ledger status that the record by itself gives its file."""
    from snaptrail.storage import ENCODING_ERROR, FORMAT_ERROR, SUCCESS

    status = (
        F.when(F.col("line").contains(REPLACEMENT_CHAR), ENCODING_ERROR)
        .when(_is_broken(spec), FORMAT_ERROR)
        .otherwise(SUCCESS)
    )
    return recs.select(*_parsed_columns(spec), status.alias("_status"))


def inventory(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Per file: the date in its name, its data line count, and whether its header is right."""
    header_ok = (F.col("line_no") == HEADER_LINE) & (F.col("line") == header_text(spec))
    return lines.groupBy("file_name").agg(
        F.count_if(F.col("line_no") != HEADER_LINE).alias("data_lines"),
        F.bool_or(header_ok).alias("header_ok"),
    ).select(
        "file_name",
        file_date_of(F.col("file_name")).alias("file_date"),
        F.col("data_lines").cast("bigint"),
        F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
    )


def file_statuses(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Per file, the ledger status a load attempt of it ends with.

    ``failed - encoding error`` if a data line holds U+FFFD, else ``failed - data format
    error`` if any other rule is broken, else ``success``.
    """
    from snaptrail.storage import ENCODING_ERROR, FORMAT_ERROR, SUCCESS

    per_file = (
        record_violations(records(lines), spec)
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("_broken"))
    )
    encoded = lines.groupBy("file_name").agg(
        F.bool_or(
            (F.col("line_no") != HEADER_LINE) & F.col("line").contains(REPLACEMENT_CHAR)
        ).alias("_bad_bytes")
    )
    joined = encoded.join(per_file, "file_name", "left")
    return joined.select(
        "file_name",
        file_date_of(F.col("file_name")).alias("file_date"),
        F.when(F.col("_bad_bytes"), F.lit(ENCODING_ERROR))
        .when(F.coalesce(F.col("_broken"), F.lit(0)) > 0, F.lit(FORMAT_ERROR))
        .otherwise(F.lit(SUCCESS))
        .alias("etl_status"),
    )
