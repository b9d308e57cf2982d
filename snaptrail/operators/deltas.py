"""A history kept as stored versions and small tables of events, one per load.

Parquet files are immutable, so closing a version or flagging a deletion in place would rewrite the
whole history. A load writes only what it changes instead, one event per key: a version that it
opens (and the one that this closes), a key that has gone missing, or one that is back. A key that
stays missing, or comes unchanged, writes nothing. ``merged`` applies the events to the versions
when a history is read.

Two deletion rules exist. By default flags are never cleared and ``deleted_on`` is the latest load
that missed the key. Tracked deletions (``DeletionRule``) end when the key returns, ``deleted_on`` is
the first load that missed it, and a file that lacks too many live keys is refused.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.functions.compare import changed
from snaptrail.operators.history import day_start, last_lines
from snaptrail.spec import TableSpec


@dataclass(frozen=True)
class DeletionRule:
    """Flags that show which keys are really gone.

    A file lacking more than ``most_missing`` of the live keys counts as cut off. Every version
    names the file that brought it.
    """

    most_missing: float = 0.05


@dataclass(frozen=True)
class Stored:
    """What a history is read from: its base, the date up to which that was loaded (None if it was
    taken over from elsewhere), the events since, and the date of the latest load."""

    base: DataFrame
    base_date: dt.date | None
    events: DataFrame
    loaded_through: dt.date | None


def event_schema(spec: TableSpec) -> T.StructType:
    """``opens`` and ``closes`` are version numbers; ``last_absent`` is the last load that missed a
    key which is back. Other columns describe the opened version."""
    fields = [
        T.StructField(spec.key, spec.spark_type(spec.key)),
        T.StructField("event_date", T.DateType()),
        T.StructField("opens", T.LongType()),
        T.StructField("closes", T.LongType()),
        T.StructField("gone", T.BooleanType()),
        T.StructField("back", T.BooleanType()),
        T.StructField("last_absent", T.DateType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("dup_ver", T.IntegerType()),
        T.StructField("source_filename", T.StringType()),
    ]
    return T.StructType(fields + [T.StructField(c, spec.spark_type(c)) for c in spec.non_key])


def no_events(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """An empty table of events that the planner knows to be empty."""
    return spark.createDataFrame([], event_schema(spec)).where(F.lit(False))


def opened_versions(events: DataFrame, spec: TableSpec) -> DataFrame:
    """The versions that loads opened, as they were then."""
    schema = spec.history_schema()
    values = {
        "version_no": F.col("opens"),
        "start_date": day_start(F.col("event_date")),
        "end_date": F.lit(None),
        "current_flag": F.lit(True),
        "deleted_flag": F.lit(False),
        "deleted_on": F.lit(None),
    }
    return events.where("opens is not null").select(
        *[values.get(c, F.col(c)).cast(schema[c].dataType).alias(c) for c in spec.history_columns()],
        F.col("event_date").alias("_opened_on"),
    )


def all_versions(stored: Stored, spec: TableSpec) -> DataFrame:
    """The base and all opened versions, without what later events did to them."""
    base = stored.base.select(*spec.history_columns(), F.lit(None).cast("date").alias("_opened_on"))
    return base.unionByName(opened_versions(stored.events, spec))


def _absences(events: DataFrame, key: str) -> DataFrame:
    """Per key with events, the dates on which it last went missing and last came back."""
    return events.groupBy(key).agg(
        F.max(F.when(F.col("gone"), F.col("event_date"))).alias("_gone_on"),
        F.max(F.when(F.col("back"), F.col("event_date"))).alias("_back_on"),
        F.max("last_absent").alias("_last_absent"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("closes").isNotNull(), F.struct("closes", "event_date")))
        ).alias("_closed"),
    )


def _is_gone(otherwise):
    """Whether a key is missing since its latest event about that; without any, ``otherwise``."""
    return (
        F.when(F.col("_gone_on").isNull() & F.col("_back_on").isNull(), otherwise)
        .when(F.col("_back_on").isNull(), True)
        .otherwise(F.coalesce(F.col("_gone_on") > F.col("_back_on"), F.lit(False)))
    )


def _missed_by_base(stored: Stored):
    """Whether the latest load in the base missed a key, given its latest ``deleted_on``."""
    day = F.lit(stored.base_date).cast("date")
    return F.coalesce(F.to_date("deleted_on") == day, F.lit(False))


#: What later loads may do to a stored version.
FATE = ("end_date", "current_flag", "deleted_flag", "deleted_on")


def _with_fate(versions: DataFrame, stored: Stored, spec: TableSpec, rule: DeletionRule | None, name: str):
    """Adds struct ``name``: the columns of ``FATE`` as the events have left them."""
    absences = _absences(stored.events, spec.key)
    joined = versions.join(absences, spec.key, "left")
    closed = F.try_element_at("_closed", F.col("version_no"))
    if rule is None:
        gone = _is_gone(_missed_by_base(stored))
        absent = F.when(gone, F.lit(stored.loaded_through).cast("date")).otherwise(F.col("_last_absent"))
        hit = absent.isNotNull() & (F.col("_opened_on").isNull() | (absent > F.col("_opened_on")))
        flag = F.col("deleted_flag") | hit
        on = F.when(hit, day_start(absent)).otherwise(F.col("deleted_on"))
    else:
        gone = _is_gone(F.lit(None).cast("boolean"))
        kept = F.col("deleted_flag") & F.col("_back_on").isNull()
        flag = F.coalesce(gone, F.col("deleted_flag"))
        on = F.when(gone & ~kept, day_start(F.col("_gone_on"))).when(flag, F.col("deleted_on"))
    fate = F.struct(
        F.when(closed.isNotNull(), day_start(closed)).otherwise(F.col("end_date")).alias("end_date"),
        (F.col("current_flag") & closed.isNull()).alias("current_flag"),
        flag.alias("deleted_flag"),
        on.alias("deleted_on"),
    )
    return joined.select(*versions.columns, fate.alias(name))


def _as_left(versions: DataFrame, name: str, spec: TableSpec) -> DataFrame:
    """History rows with the fate that struct ``name`` holds."""
    return versions.select(
        *[F.col(f"{name}.{c}" if c in FATE else c).alias(c) for c in spec.history_columns()]
    )


def merged(
    versions: DataFrame, stored: Stored, spec: TableSpec, rule: DeletionRule | None = None
) -> DataFrame:
    """``versions`` (rows of ``all_versions``) as the events have left them."""
    return _as_left(_with_fate(versions, stored, spec, rule, "_now"), "_now", spec)


def altered(
    versions: DataFrame, before: Stored, after: Stored, spec: TableSpec, rule: DeletionRule | None = None
) -> DataFrame:
    """Those ``versions`` that the events since ``before`` altered, as ``after`` has them.

    Loads never touch a version's payload, so its fate tells, and rows need no comparison with a copy.
    """
    then = _with_fate(versions, before, spec, rule, "_then")
    both = _with_fate(then, after, spec, rule, "_now")
    return _as_left(both.where(~F.col("_then").eqNullSafe(F.col("_now"))), "_now", spec)


def key_states(stored: Stored, spec: TableSpec, rule: DeletionRule | None = None) -> DataFrame:
    """One row per stored key: ``_vno``, its highest version number, ``_open``, the number and
    tracked columns of its open version, whether it is ``_gone``, whether any version is
    ``_flagged`` as deleted, and whether it is ``_live``: its open version isn't."""
    key = spec.key
    versions = all_versions(stored, spec)
    keys = versions.groupBy(key).agg(
        F.max("version_no").alias("_vno"),
        F.max(F.when(F.col("current_flag"), F.col("version_no"))).alias("_open_no"),
        F.max("deleted_on").alias("deleted_on"),
        F.bool_and("deleted_flag").alias("_all_flagged"),
        F.bool_or("deleted_flag").alias("_any_flagged"),
    )
    opened = versions.where("current_flag").select(
        key,
        F.struct("version_no", "deleted_flag", *spec.tracked).alias("_open"),
    )
    in_base = _missed_by_base(stored) if rule is None else F.col("_all_flagged")
    gone = _is_gone(in_base)
    stale = F.col("_back_on").isNull()  # flags of the base still hold
    latest = F.col("_open").isNull() | (F.col("_open.version_no") == F.col("_open_no"))
    return (
        keys.join(_absences(stored.events, key).drop("_closed"), key, "left")
        .join(opened, key, "left")  # by key alone, so that no side is dealt out twice
        .where(latest)
        .select(
            key,
            "_vno",
            "_open",
            gone.alias("_gone"),
            (gone | (stale & F.col("_any_flagged"))).alias("_flagged"),
            (F.col("_open").isNotNull() & ~gone & ~(stale & F.col("_open.deleted_flag"))).alias("_live"),
        )
    )


def compared(
    stored: Stored, snapshot: DataFrame, spec: TableSpec, day: dt.date, rule: DeletionRule | None
) -> DataFrame:
    """Each key's stored state beside ``_row``, its last line in the snapshot of ``day``."""
    lines = last_lines(snapshot, spec, day).withColumnRenamed("_r0", "_row")
    return lines.join(key_states(stored, spec, rule), spec.key, "full_outer")


def load_events(
    pairs: DataFrame,
    spec: TableSpec,
    day: dt.date,
    previous: dt.date | None,
    compare: str,
    next_row_id: int,
    rule: DeletionRule | None = None,
) -> DataFrame:
    """The events of loading the snapshot of ``day``, from its ``compared`` keys.

    ``previous`` is the date of the load before. New versions get row ids from ``next_row_id`` on.
    """
    row, stored = F.col("_row"), F.col("_open")
    present, known = row.isNotNull(), F.col("_vno").isNotNull()
    is_new = present & ~known
    is_changed = present & known & stored.isNotNull() & changed(stored, row, spec.tracked, compare)
    opens = is_new | is_changed
    gone = known & ~present & ~F.col("_gone")
    back = known & present & F.col("_gone" if rule is None else "_flagged")
    named = is_new if rule is None else opens
    values = {
        "event_date": F.lit(day),
        "opens": F.when(opens, F.coalesce("_vno", F.lit(0)) + 1),
        "closes": F.when(is_changed, stored["version_no"]),
        "gone": gone,
        "back": back,
        "last_absent": F.when(back, F.lit(previous)),
        "row_id": F.when(opens, F.lit(next_row_id) + F.monotonically_increasing_id()),
        "dup_ver": F.when(named, F.lit(1)),
        "source_filename": F.when(named, row["source_filename"]),
    } | {c: F.when(opens, row[c]) for c in spec.non_key}
    return pairs.where(opens | gone | back).select(
        spec.key,
        *[values[f.name].cast(f.dataType).alias(f.name) for f in event_schema(spec).fields[1:]],
    )
