"""Load jobs: apply snapshot files to a stored history, one load at a time or as a backfill.

A daily load (``Loader.apply``) compares the date's lines with each stored key's open version and
writes what it changes: one table of events, and the rows that enter the table of changed records.
What it writes thus follows the number of changes, not the size of the history
(``snaptrail.operators.deltas``). One commit row then names both, so a load that fails half-way
leaves the history, the changed records and the row ids as they were. After ``compact_after`` loads
the events are merged into a new base.

A backfill (``backfill``) evaluates many dates in one pass per chunk of dates and writes the
history only between chunks; it gives the same history as loading the files one by one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field, replace
from itertools import groupby

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.functions.compare import NULL_BLIND
from snaptrail.operators.deltas import (
    DeletionRule,
    Stored,
    all_versions,
    altered,
    compared,
    event_schema,
    load_events,
    merged,
    no_events,
)
from snaptrail.operators.history import (
    empty_history,
    history_from_steps,
    load_steps,
    number_rows,
    placed,
)
from snaptrail.spec import TableSpec
from snaptrail.storage import (
    CUT_OFF,
    DATABASE_ERROR,
    OUT_OF_ORDER,
    SUCCESS,
    append_ledger,
    append_ledger_rows,
    read_history,
    read_ledger,
    write_history,
    write_table,
)

# Dates evaluated together by a backfill before the history is written and reread.
BACKFILL_CHUNK_DATES = 16

# Loads kept as events before they are merged into a new base.
COMPACT_AFTER = 32


class LoadRejected(Exception):
    """A snapshot that may not be applied; ``status`` is what the ledger says about it."""

    status = OUT_OF_ORDER


class SnapshotCutOff(LoadRejected):
    """A snapshot that lacks too many of the live keys."""

    status = CUT_OFF


LOADS_SCHEMA = T.StructType(
    [
        T.StructField("load_no", T.IntegerType(), False),
        T.StructField("file_date", T.DateType(), False),
        T.StructField("filenames", T.ArrayType(T.StringType()), False),
        T.StructField("base", T.StringType(), False),
        T.StructField("base_date", T.DateType(), True),
        T.StructField("events", T.StringType(), False),
        T.StructField("changed_records", T.StringType(), False),
        T.StructField("next_row_id", T.LongType(), False),
    ]
)


@dataclass
class Loader:
    """Applies snapshots in date order to a history kept under ``root``.

    Each applied load appends one row to the ``loads`` table naming the tables it wrote; that row
    is the load's commit point, and ``Loader.resume`` rebuilds the loader from it after a restart.
    Tables of a load that failed before its commit are never read. ``initial`` is the history
    before the first load. With ``deletions`` flags follow the ``DeletionRule``.
    """

    spark: SparkSession
    root: str
    spec: TableSpec
    initial: DataFrame
    compare: str = NULL_BLIND
    deletions: DeletionRule | None = None
    compact_after: int = COMPACT_AFTER
    loads: list = field(default_factory=list)

    @classmethod
    def resume(
        cls,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        initial: DataFrame,
        compare: str = NULL_BLIND,
        deletions: DeletionRule | None = None,
    ) -> "Loader":
        """The loader as its last committed load left it, or a new one over ``initial``."""
        loader = cls(spark, root, spec, initial, compare, deletions)
        try:
            rows = spark.read.schema(LOADS_SCHEMA).parquet(loader.loads_path).collect()
        except AnalysisException:
            return loader
        loader.loads = sorted(rows, key=lambda r: r["load_no"])
        if rows:
            loader._repair_ledger()
        return loader

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/ledger"

    @property
    def loads_path(self) -> str:
        return f"{self.root}/loads"

    @property
    def loaded_through(self) -> dt.date | None:
        return self.loads[-1]["file_date"] if self.loads else None

    def _since_base(self) -> list:
        return [load for load in self.loads if load["base"] == self.loads[-1]["base"]]

    def _stored(self) -> Stored:
        if not self.loads:
            events = no_events(self.spark, self.spec)
            return Stored(self.initial, None, events, None)
        last = self.loads[-1]
        paths = [load["events"] for load in self._since_base()]
        return Stored(
            read_history(self.spark, last["base"], self.spec),
            last["base_date"],
            self.spark.read.schema(event_schema(self.spec)).parquet(*paths),
            last["file_date"],
        )

    @property
    def history(self) -> DataFrame:
        """All versions as the latest load left them."""
        if not self.loads:
            return self.initial
        stored = self._stored()
        return merged(all_versions(stored, self.spec), stored, self.spec, self.deletions)

    def before(self, day: dt.date, root: str | None = None) -> "Loader":
        """The loader as it was before the load of ``day``, to look back or to go on from there.

        Under another ``root`` the earlier loads are committed anew, with the tables they wrote.
        """
        earlier = [load for load in self.loads if load["file_date"] < day]
        if root and earlier:
            rows = self.spark.createDataFrame(earlier, LOADS_SCHEMA)
            rows.coalesce(1).write.parquet(f"{root}/loads")
        return replace(self, root=root or self.root, loads=earlier)

    def changed_records(self) -> DataFrame:
        """All versions of the keys with several versions, from the table that loads keep of them."""
        if not self.loads:
            edited = self.initial.where("version_no = 2").select(self.spec.key)
            return self.initial.join(edited, self.spec.key, "left_semi")
        rows = self._changed_rows(self._since_base())
        return merged(rows, self._stored(), self.spec, self.deletions)

    def _changed_rows(self, loads: list) -> DataFrame:
        """The changed records of the latest base and those that ``loads`` added, as they were then."""
        paths = {f"{self.loads[-1]['base']}-changed", *(load["changed_records"] for load in loads)}
        return self._read_changed(*sorted(paths))

    def _read_changed(self, *paths: str) -> DataFrame:
        schema = T.StructType([*self.spec.history_schema().fields]).add("_opened_on", "date")
        return self.spark.read.schema(schema).parquet(*paths)

    def latest_alterations(self) -> DataFrame:
        """What the latest load did to the changed records, with an ``action`` for each row.

        That is ``insert`` for rows that it added and ``update`` for those that it altered.
        """
        *earlier, last = self._since_base()
        after = self._stored()
        events = [load["events"] for load in earlier]
        before = Stored(
            after.base,
            after.base_date,
            self.spark.read.schema(event_schema(self.spec)).parquet(*events)
            if events
            else no_events(self.spark, self.spec),
            earlier[-1]["file_date"] if earlier else after.base_date,
        )
        new = merged(self._read_changed(last["changed_records"]), after, self.spec, self.deletions)
        old = altered(self._changed_rows(earlier), before, after, self.spec, self.deletions)
        return new.select(F.lit("insert").alias("action"), "*").unionByName(
            old.select(F.lit("update").alias("action"), "*")
        )

    def ledger(self) -> DataFrame:
        return read_ledger(self.spark, self.ledger_path)

    def log(self, filename: str, file_date: dt.date, status: str) -> None:
        append_ledger(self.spark, self.ledger_path, filename, file_date, status)

    def _repair_ledger(self) -> None:
        """Appends the success rows of a committed load whose ledger append was cut short."""
        for name in self.loads[-1]["filenames"]:
            self.log_once(name, self.loaded_through, SUCCESS)

    def has_loaded(self, file_date: dt.date, filename: str | None = None) -> bool:
        """Whether the date, or that file of it, is part of the history."""
        return any(
            load["file_date"] == file_date and (filename is None or filename in load["filenames"])
            for load in self.loads
        )

    def log_once(self, filename: str, file_date: dt.date, status: str) -> None:
        """Logs the outcome of a file, unless the ledger already says so."""
        try:
            said = self.ledger().where(
                (F.col("filename") == filename) & (F.col("etl_status") == status)
            )
            if said.limit(1).count():
                return
        except AnalysisException:  # there is no ledger yet
            pass
        self.log(filename, file_date, status)

    def apply(self, snapshot: DataFrame, file_date: dt.date, *filenames: str) -> bool:
        """Applies the lines of a date's files as one load; False if they are already loaded.

        Raises ``LoadRejected`` for an older date, for further files of a loaded date, and under a
        ``DeletionRule`` for a file that is cut off. Any other failure is logged before it is raised
        again.
        """
        if all(self.has_loaded(file_date, name) for name in filenames):
            return False
        if self.loaded_through is not None and file_date <= self.loaded_through:
            raise LoadRejected(f"{filenames}: {self.loaded_through} is loaded already")
        try:
            self._load(snapshot, file_date, filenames)
        except LoadRejected:
            raise
        except Exception:
            for name in filenames:
                self.log(name, file_date, DATABASE_ERROR)
            raise
        append_ledger_rows(
            self.spark, self.ledger_path, [(name, file_date, SUCCESS) for name in filenames]
        )
        return True

    def apply_or_log(self, snapshot: DataFrame, file_date: dt.date, *filenames: str) -> None:
        """As ``apply``, with rejected files logged once."""
        try:
            self.apply(snapshot, file_date, *filenames)
        except LoadRejected as rejected:
            for name in filenames:
                if not self.has_loaded(file_date, name):
                    self.log_once(name, file_date, rejected.status)

    def _new_base(self) -> tuple[str, dt.date | None, int]:
        """Writes the history, and its changed records, as a base for later loads."""
        path = f"{self.root}/history/{len(self.loads):05d}-{uuid.uuid4().hex[:8]}"
        write_history(self.history, path, self.spec)
        base = read_history(self.spark, path, self.spec)
        changed = base.join(base.where("version_no = 2").select(self.spec.key), self.spec.key, "left_semi")
        write_table(changed.withColumn("_opened_on", F.lit(None).cast("date")), f"{path}-changed")
        top = base.agg(F.max("row_id")).first()[0]
        return path, self.loaded_through, (top or 0) + 1

    def _load(self, snapshot: DataFrame, file_date: dt.date, filenames) -> None:
        spec, previous = self.spec, self.loaded_through
        if not self.loads or len(self._since_base()) >= self.compact_after:
            base, base_date, next_row_id = self._new_base()
            events = no_events(self.spark, spec)
            stored = Stored(read_history(self.spark, base, spec), base_date, events, previous)
        else:
            last, stored = self.loads[-1], self._stored()
            base, base_date, next_row_id = last["base"], last["base_date"], last["next_row_id"]
        name = f"{len(self.loads) + 1:05d}-{file_date.isoformat()}-{uuid.uuid4().hex[:8]}"
        events_path, changed_path = f"{self.root}/events/{name}", f"{self.root}/changed_records/{name}"

        live, opened = Observation(), Observation()
        pairs = compared(stored, snapshot, spec, file_date, self.deletions).observe(
            live,
            F.count_if("_live").alias("keys"),
            F.count_if(F.col("_live") & F.col("_row").isNull()).alias("missing"),
        )
        events = load_events(
            pairs, spec, file_date, previous, self.compare, next_row_id, self.deletions
        )
        write_table(events.observe(opened, F.max("row_id").alias("top")), events_path)
        if self.deletions and live.get["missing"] > self.deletions.most_missing * live.get["keys"]:
            raise SnapshotCutOff(f"{filenames}: {live.get['missing']} of {live.get['keys']} are missing")

        new = self.spark.read.schema(event_schema(spec)).parquet(events_path)
        after = Stored(stored.base, base_date, stored.events.unionByName(new), file_date)
        write_table(entering(all_versions(after, spec), file_date, spec), changed_path)
        top = opened.get["top"]
        row = (
            len(self.loads) + 1, file_date, sorted(filenames), base, base_date, events_path,
            changed_path, next_row_id if top is None else top + 1,
        )
        commit = self.spark.createDataFrame([row], LOADS_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(self.loads_path)
        self.loads.append(commit.first())


def entering(versions: DataFrame, day: dt.date, spec: TableSpec) -> DataFrame:
    """Versions that the load of ``day`` brings into the table of changed records.

    These are the versions it opened, and the first ones of keys that had no other before.
    """
    opened = (F.col("_opened_on") == F.lit(day)) & (F.col("version_no") > 1)
    second = versions.where(opened & (F.col("version_no") == 2)).select(spec.key)
    first = versions.where("version_no = 1").join(second, spec.key, "left_semi")
    return versions.where(opened).unionByName(first)


def refresh_changed_records(history: DataFrame, path: str, spec: TableSpec) -> None:
    """Fully recomputes the stored table of all versions of keys with several versions.

    Versions count from 1, so these are the keys with a version 2: a filter that reaches the scan.
    """
    edited = history.where("version_no = 2").select(spec.key)
    write_table(history.join(edited, spec.key, "left_semi"), path, mode="overwrite")


def replay_stored(
    spark: SparkSession,
    history: DataFrame,
    snapshots: DataFrame,
    spec: TableSpec,
    dates,
    path: str,
    compare: str = NULL_BLIND,
) -> DataFrame:
    """The history after the snapshots of ``dates``.

    The change log is written to ``path`` and reread, because the history needs it twice.
    """
    write_table(load_steps(history, snapshots, spec, dates, compare), path)
    return history_from_steps(history, spark.read.parquet(path), spec)


def catch_up(
    spark: SparkSession,
    history: DataFrame,
    snapshots: DataFrame,
    files: list[tuple[dt.date, str]],
    spec: TableSpec,
    root: str,
    compare: str = NULL_BLIND,
    deletions: DeletionRule | None = None,
) -> Loader:
    """Applies ``files`` ((file_date, name), any order) one date at a time, oldest first."""
    loader = Loader(spark, root, spec, history, compare, deletions)
    apply_in_order(loader, snapshots, files)
    return loader


def apply_in_order(loader: Loader, snapshots: DataFrame, files: list[tuple[dt.date, str]]) -> None:
    """Applies each date's files as one load, oldest first; rejected ones are logged."""
    for file_date, of_date in groupby(sorted(files), lambda f: f[0]):
        names = [name for _, name in of_date]
        own = snapshots.where(
            (F.col("file_date") == F.lit(file_date)) & F.col("source_filename").isin(names)
        )
        loader.apply_or_log(own, file_date, *names)


def backfill(
    spark: SparkSession,
    snapshots: DataFrame,
    files: list[tuple[dt.date, str]],
    spec: TableSpec,
    root: str,
    compare: str = NULL_BLIND,
    history: DataFrame | None = None,
    chunk_dates: int = BACKFILL_CHUNK_DATES,
) -> DataFrame:
    """Rebuilds a history from snapshot files alone, as if each day had been loaded in turn.

    Dates are evaluated ``chunk_dates`` at a time; each chunk's history is written and reread
    before the next chunk, which bounds both the per-key fold and the plan size. One ledger row
    is appended per file date.
    """
    history = history if history is not None else empty_history(spark, spec)
    dates = sorted({d for d, _ in files})
    for i in range(0, len(dates), chunk_dates):
        chunk = dates[i : i + chunk_dates]
        name = f"{i // chunk_dates + 1:05d}-{chunk[-1].isoformat()}"
        changes = f"{root}/changes/{name}"
        path = f"{root}/history/{name}"
        after = replay_stored(spark, history, snapshots, spec, chunk, changes, compare)
        write_history(after, path, spec)
        history = read_history(spark, path, spec)
    append_ledger_rows(
        spark, f"{root}/ledger", [(name, day, SUCCESS) for day, name in sorted(files)]
    )
    return history


def load_batch(
    spark: SparkSession,
    history: DataFrame,
    snapshots: DataFrame,
    dates,
    spec: TableSpec,
    root: str,
    compare: str = NULL_BLIND,
) -> tuple[DataFrame, DataFrame]:
    """Applies the snapshots of ``dates`` in one pass and keeps what a daily load keeps.

    The change log of all dates is written once and reread, new versions are given row ids
    from it, and the resulting history is written. Returns (history, change log), both read
    back from their folders.
    """
    steps_path = f"{root}/changes"
    write_table(placed(load_steps(history, snapshots, spec, sorted(dates), compare)), steps_path)
    top = history.agg(F.max("row_id")).first()[0]
    steps, _ = number_rows(spark.read.parquet(steps_path), (top or 0) + 1)
    path = f"{root}/history"
    write_history(history_from_steps(history, steps, spec), path, spec)
    changes = spark.read.parquet(steps_path).drop("_task", "_place")
    return read_history(spark, path, spec), changes
