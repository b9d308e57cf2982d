"""Type 2 history maintenance: applying dated full snapshots to a versioned history.

The load rule, per key and load date D (loads applied by ascending D):

* the file's last line for the key is its incoming state;
* a key the history has never held gets version 1, open from D;
* a key whose open version differs in a tracked column gets that version closed at D and a new
  open version holding the whole incoming row (carried-only edits are dropped);
* every version of a known key absent from the file is flagged deleted with ``deleted_on`` D;
  flags are never cleared and deletion closes nothing.

``load_steps`` evaluates the rule for any number of dates in one pass: the lines are
reduced to one per key and date (with map-side combining), collected by key, joined with each stored
key's open version, and each key's dates are folded in order with ``aggregate``. The result is
a change log with one row per key and date on which something happened. ``history_from_steps``
turns the old history and a change log into the new history. Applying one date at a time or
many dates at once gives the same history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaptrail.functions.compare import NULL_BLIND, NULL_SAFE, changed
from snaptrail.spec import VERSION_COLUMNS, TableSpec

STEP_FLAGS = ("present", "is_new", "is_changed", "is_missing", "is_returned", "carried_edit")


def day_start(d: Column) -> Column:
    """Midnight of a date, as a timestamp without time zone."""
    return d.cast("timestamp_ntz")


def empty_history(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return spark.createDataFrame([], spec.history_schema())


def import_history(stored: DataFrame, spec: TableSpec) -> DataFrame:
    """Brings a stored history into the package's layout, numbering versions by start time.

    ``version_no`` counts 1, 2, … per key by ``start_date``; a stored ``row_id`` is kept.
    """
    if "version_no" not in stored.columns:
        order = [F.col("start_date")] + ([F.col("row_id")] if "row_id" in stored.columns else [])
        stored = stored.withColumn(
            "version_no",
            F.row_number().over(Window.partitionBy(spec.key).orderBy(*order)).cast("bigint"),
        )
    if "row_id" not in stored.columns:
        stored = stored.withColumn("row_id", F.lit(None).cast("bigint"))
    return stored.select(
        *[F.col(c).cast(spec.history_schema()[c].dataType) for c in spec.history_columns()]
    )


def let(value: Column, body) -> Column:
    """Evaluates ``value`` once and passes it to ``body``, inside higher-order functions.

    Lambda bodies are interpreted and a column referenced twice is computed twice; binding it
    to a lambda variable of a one-element ``transform`` computes it once.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _latest_per_date(snapshots: DataFrame, spec: TableSpec, dates: Sequence[dt.date]) -> DataFrame:
    """One row per key with ``_lines``: its last line on each of ``dates`` on which it has one.

    Lines are reduced by key and date first, with map-side combining, so a key's array has at most
    one element per date. The plan is the same for any number of dates.
    """
    row = F.struct(
        F.col("line_num"), F.col("source_filename"), *[F.col(c) for c in spec.non_key]
    )
    return (
        snapshots.where(F.col("file_date").isin(list(dates)))
        .groupBy(spec.key, "file_date")
        .agg(F.max(row).alias("row"))
        .groupBy(spec.key)
        .agg(F.collect_list(F.struct("file_date", "row")).alias("_lines"))
    )


def last_lines(snapshots: DataFrame, spec: TableSpec, day: dt.date) -> DataFrame:
    """One row per key with its last line of one date, ``_r0``.

    Lines are reduced on the map side, so a hot key costs one row per task and every other line is
    shuffled once. The result is dealt out by key, as a join with the stored keys needs it. For dates
    with several files, the file decides between equal line numbers.
    """
    row = F.struct("line_num", "source_filename", *spec.non_key)
    of_date = (F.col("file_date") == F.lit(day)) & F.col(spec.key).isNotNull()
    return snapshots.where(of_date).groupBy(spec.key).agg(F.max(row).alias("_r0"))


def _stored_state(history: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per stored key: its open version, its highest version number, its flags.

    Version numbers and flags are aggregated over narrow rows; the payload is read from open
    versions only and joined by key. Should a key have several open versions, its latest counts.
    """
    open_version = F.struct(
        F.col("start_date"),
        F.col("version_no"),
        F.col("deleted_flag"),
        *[F.col(c) for c in spec.non_key],
    )
    opened = history.where(F.col("current_flag")).select(spec.key, open_version.alias("_open"))
    keys = history.groupBy(spec.key).agg(
        F.max("version_no").alias("_vno"),
        F.max(F.when(F.col("current_flag"), F.col("version_no"))).alias("_open_vno"),
        F.bool_and("deleted_flag").alias("_flagged"),
    )
    latest = F.col("_open").isNull() | (F.col("_open.version_no") == F.col("_open_vno"))
    return keys.join(opened, spec.key, "left").where(latest).drop("_open_vno")


def load_steps(
    history: DataFrame,
    snapshots: DataFrame,
    spec: TableSpec,
    dates: Sequence[dt.date],
    compare: str = NULL_BLIND,
) -> DataFrame:
    """The change log of applying the snapshots of ``dates`` (ascending) to ``history``.

    One row per key and date on which the key is new, changed, missing, returned (present after
    being missing at the previous load, or flagged deleted in ``history`` for the first date) or
    carries an edit to carried columns only. Columns: key, ``file_date``, the flags of
    ``STEP_FLAGS``, ``version_no`` (the key's open version number after the step), ``prev``
    (struct of the open version before the step: ``start_date``, ``version_no``,
    ``deleted_flag`` and payload) and
    ``row`` (struct of the incoming line: ``line_num``, ``source_filename`` and payload).
    """
    dates = sorted(set(dates))
    if not dates:
        raise ValueError("no load dates")
    key = spec.key
    latest = (
        last_lines(snapshots, spec, dates[0])
        if len(dates) == 1
        else _latest_per_date(snapshots, spec, dates)
    )
    joined = latest.join(_stored_state(history, spec), key, "full_outer")
    def step(known, opn, vno, was_missing, file_date, row, tests):
        present = row.isNotNull()
        has_open = known & opn.isNotNull()
        is_new = present & ~known
        is_changed = present & has_open & tests["tracked"]
        is_missing = ~present & known
        is_returned = present & was_missing
        carried_edit = present & has_open & ~tests["tracked"] & tests["carried"]
        new_vno = vno + F.when(is_new | is_changed, F.lit(1)).otherwise(F.lit(0))
        return F.struct(
            file_date.alias("file_date"),
            present.alias("present"),
            is_new.alias("is_new"),
            is_changed.alias("is_changed"),
            is_missing.alias("is_missing"),
            is_returned.alias("is_returned"),
            carried_edit.alias("carried_edit"),
            new_vno.alias("version_no"),
            opn.alias("prev"),
            row.alias("row"),
        )

    def tests(opn, row):
        """The two column comparisons of a step, evaluated once and bound by ``let``."""
        return F.struct(
            changed(opn, row, spec.tracked, compare).alias("tracked"),
            changed(opn, row, spec.carried, NULL_SAFE).alias("carried"),
        )

    known0 = F.col("_vno").isNotNull()
    vno0 = F.coalesce(F.col("_vno"), F.lit(0).cast("bigint"))
    was_missing0 = known0 & F.coalesce(F.col("_flagged"), F.lit(False))

    def advance(acc, x, s):
        opened = s["is_new"] | s["is_changed"]
        row = x["row"]
        new_open = (
            F.when(
                opened,
                F.struct(
                    day_start(x["file_date"]).alias("start_date"),
                    s["version_no"].alias("version_no"),
                    F.lit(False).alias("deleted_flag"),
                    *[row[c].alias(c) for c in spec.non_key],
                ),
            )
            .when(
                s["is_missing"] & acc["open"].isNotNull(),
                acc["open"].withField("deleted_flag", F.lit(True)),
            )
            .otherwise(acc["open"])
        )
        keep = (
            s["is_new"] | s["is_changed"] | s["is_missing"] | s["is_returned"] | s["carried_edit"]
        )
        return F.struct(
            (acc["known"] | s["present"]).alias("known"),
            new_open.alias("open"),
            s["version_no"].alias("vno"),
            s["is_missing"].alias("was_missing"),
            F.when(keep, F.concat(acc["steps"], F.array(s))).otherwise(acc["steps"]).alias(
                "steps"
            ),
        )

    def merge(acc, x):
        return let(
            tests(acc["open"], x["row"]),
            lambda t: let(
                step(
                    acc["known"], acc["open"], acc["vno"], acc["was_missing"],
                    x["file_date"], x["row"], t,
                ),
                lambda s: advance(acc, x, s),
            ),
        )

    if len(dates) == 1:
        # A single load needs no fold: the step is plain column expressions, which run
        # under whole-stage code generation instead of an interpreted lambda.
        one = step(
            known0,
            F.col("_open"),
            vno0,
            was_missing0,
            F.lit(dates[0]),
            F.col("_r0"),
            tests(F.col("_open"), F.col("_r0")),
        )
        flags = joined.select(key, one.alias("_s")).select(key, "_s.*")
        return flags.where(
            F.col("is_new")
            | F.col("is_changed")
            | F.col("is_missing")
            | F.col("is_returned")
            | F.col("carried_edit")
        )

    lines_type = latest.schema["_lines"].dataType
    no_row = F.lit(None).cast(lines_type.elementType["row"].dataType)
    lines = F.coalesce("_lines", F.array().cast(lines_type))
    absent = F.transform(
        F.array_except(F.lit(dates), F.transform(lines, lambda x: x["file_date"])),
        lambda d: F.struct(d.alias("file_date"), no_row.alias("row")),
    )
    no_tests = F.struct(F.lit(False).alias("tracked"), F.lit(False).alias("carried"))
    zero_step = step(
        known0, F.col("_open"), vno0, F.lit(False), F.lit(dates[0]), no_row, no_tests
    )
    init = F.struct(
        known0.alias("known"),
        F.col("_open").alias("open"),
        vno0.alias("vno"),
        was_missing0.alias("was_missing"),
        F.filter(F.array(zero_step), lambda s: F.lit(False)).alias("steps"),
    )
    by_date = F.sort_array(F.concat(lines, absent))
    folded = joined.select(key, F.aggregate(by_date, init, merge)["steps"].alias("_steps"))
    return folded.select(key, F.inline("_steps"))


def history_from_steps(history: DataFrame, steps: DataFrame, spec: TableSpec) -> DataFrame:
    """The history after the loads described by ``steps`` (a change log of ``load_steps``).

    Stored rows change only as the load rule says: the open version of a changed key is closed
    at the key's first change, and every version of a key missing at some load gets the flag
    and the date of its latest absence. Each new or changed key adds one version per such date,
    ending where the key's next version starts.
    """
    key = spec.key
    summary = (
        steps.groupBy(key)
        .agg(
            F.min(F.when(F.col("is_changed"), F.col("file_date"))).alias("_first_change"),
            F.max(F.when(F.col("is_missing"), F.col("file_date"))).alias("_last_absent"),
        )
        .where(F.col("_first_change").isNotNull() | F.col("_last_absent").isNotNull())
    )
    closes = F.col("current_flag") & F.col("_first_change").isNotNull()
    absent = F.col("_last_absent").isNotNull()
    old = history.join(summary, key, "left").select(
        *spec.columns,
        "version_no",
        "start_date",
        F.when(closes, day_start(F.col("_first_change")))
        .otherwise(F.col("end_date"))
        .alias("end_date"),
        (F.col("current_flag") & ~closes).alias("current_flag"),
        (F.col("deleted_flag") | absent).alias("deleted_flag"),
        F.when(absent, day_start(F.col("_last_absent")))
        .otherwise(F.col("deleted_on"))
        .alias("deleted_on"),
        "dup_ver",
        "source_filename",
        "row_id",
    )

    by_key = Window.partitionBy(key)
    opened = (
        steps.withColumn(
            "_last_absent", F.max(F.when(F.col("is_missing"), F.col("file_date"))).over(by_key)
        )
        .where(F.col("is_new") | F.col("is_changed"))
        .withColumn("_next", F.lead("file_date").over(by_key.orderBy("version_no")))
    )
    flagged = F.col("_last_absent") > F.col("file_date")
    new = opened.select(
        key,
        *[F.col(f"row.{c}").alias(c) for c in spec.non_key],
        F.col("version_no"),
        day_start(F.col("file_date")).alias("start_date"),
        day_start(F.col("_next")).alias("end_date"),
        F.col("_next").isNull().alias("current_flag"),
        F.coalesce(flagged, F.lit(False)).alias("deleted_flag"),
        F.when(flagged, day_start(F.col("_last_absent"))).alias("deleted_on"),
        F.when(F.col("is_new"), F.lit(1)).cast("int").alias("dup_ver"),
        F.when(F.col("is_new"), F.col("row.source_filename")).alias("source_filename"),
        (F.col("_row_id") if "_row_id" in steps.columns else F.lit(None)).alias("row_id"),
    )
    schema = spec.history_schema()
    return old.unionByName(new).select(
        *[F.col(c).cast(schema[c].dataType) for c in spec.history_columns()]
    )


def placed(df: DataFrame) -> DataFrame:
    """Adds the task that writes each row and the row's place there, to be stored with it."""
    return df.withColumns(
        {"_task": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    )


def number_rows(df: DataFrame, start: int, out: str = "_row_id") -> tuple[DataFrame, int]:
    """Adds unique bigint ids ``start``, ``start + 1``, … to a table written with ``placed``.

    Ids follow from the stored places, so they don't depend on how the table is split when it is
    read. Returns the frame without the places, and the number of ids used.
    """
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy("_task")
        .agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select("_task", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    )
    row_id = F.lit(start) + F.col("_before") + F.col("_place") - F.col("_first")
    numbered = df.join(starts, "_task").withColumn(out, row_id.cast("bigint"))
    return numbered.drop("_task", "_place", "_first", "_before"), df.count()


def replay(
    history: DataFrame,
    snapshots: DataFrame,
    spec: TableSpec,
    dates: Sequence[dt.date],
    compare: str = NULL_BLIND,
) -> tuple[DataFrame, DataFrame]:
    """(new history, change log) of applying the snapshots of ``dates`` to ``history``."""
    steps = load_steps(history, snapshots, spec, dates, compare)
    return history_from_steps(history, steps, spec), steps


def published_columns(spec: TableSpec) -> list[str]:
    """The history columns that jobs return: payload and version columns, without ``row_id``."""
    return spec.columns + [c for c, _ in VERSION_COLUMNS]


def current_versions(history: DataFrame) -> DataFrame:
    """Open versions; soft-deleted keys stay open because deletion closes nothing."""
    return history.where(F.col("current_flag"))


def deleted_versions(history: DataFrame) -> DataFrame:
    return history.where(F.col("deleted_flag"))


def as_of(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """The version of each key valid at ``instant``: started at or before it, not yet ended."""
    t = F.lit(instant.isoformat(sep=" ")).cast("timestamp_ntz")
    return history.where(
        (F.col("start_date") <= t) & (F.col("end_date").isNull() | (F.col("end_date") > t))
    )


def day_grain(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Whole-day validity: a version runs from its start day to the day before its successor."""
    nxt = F.lead("start_date").over(Window.partitionBy(spec.key).orderBy("version_no"))
    return history.select(
        spec.key,
        "version_no",
        F.to_date("start_date").alias("valid_from"),
        F.date_sub(F.to_date(nxt), 1).alias("valid_to"),
        "current_flag",
        "deleted_flag",
    )


__all__ = [
    "NULL_BLIND",
    "NULL_SAFE",
    "STEP_FLAGS",
    "as_of",
    "published_columns",
    "current_versions",
    "day_grain",
    "deleted_versions",
    "empty_history",
    "history_from_steps",
    "import_history",
    "last_lines",
    "load_steps",
    "number_rows",
    "placed",
    "replay",
]
