"""Packs tokenised documents into as few sequences of fixed length as possible.

Best fit in bulk-synchronous rounds, from the longest documents to the shortest. In a round all
documents of one length meet the gaps that earlier rounds left in the sequences. Gaps are sorted; a
sweep starts at the successor of the length, the tightest gap that holds it, and goes on to wider
ones. Where several documents want the same gap, their ranks decide. Then the gaps are updated.

Documents of one length are alike, and so are equal gaps in neighbouring sequences. The sweeps
therefore handle counted runs of both, whose number depends on ``length`` and not on the documents.
Every document then finds its own place from its rank, in the task that holds it.
"""

from __future__ import annotations

import base64
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptrail.llm.common import stored


@lru_cache(maxsize=2)
def byte_encoding(ranks: str, pattern: str) -> tiktoken.Encoding:
    """The tokenizer of a file of base64 tokens, one with its rank a line; no string is special."""
    with open(ranks, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    known = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(ranks, pat_str=pattern, mergeable_ranks=known, special_tokens={})


def pieces_of(
    docs: DataFrame, ranks: str, pattern: str, length: int, end_id: int, key: str, text: str
) -> DataFrame:
    """The documents' pieces with ``ids``, the ``task`` that made them and their ``nth`` place
    among the task's pieces of the same length."""
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(ranks, pattern)
        task = TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = []
                for k, text in enumerate(part[1].to_pylist()):
                    ids = encoding.encode_to_numpy(text or "").astype("<u4").tobytes() + end
                    total = len(ids) // 4
                    starts = [0, *range(total % length or length, total, length)]
                    for piece, (a, b) in enumerate(zip(starts, [*starts[1:], total])):
                        found.append((k, piece, a, b - a, ids[4 * a : 4 * b], seen[b - a]))
                        seen[b - a] += 1
                own, piece, start, size, ids, nth = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [
                        part[0].take(pa.array(own)),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(size, pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array([task] * len(own), pa.int32()),
                        pa.array(nth, pa.int64()),
                    ],
                    names=["key", "piece", "start", "length", "ids", "task", "nth"],
                )

    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids binary, task int, nth long"
    return rows.mapInArrow(run, schema)


def best_fit(counts: dict[int, int], length: int) -> np.ndarray:
    """Where documents go, given how many there are of each length up to ``length``.

    Each row is a run of documents of one length: that length, the rank of the run's first
    document, its first sequence, how many documents each sequence takes, and their first offset.
    """
    runs = []
    gaps: list[int] = []  # distinct and sorted
    open_: dict[int, list[tuple[int, int]]] = {}  # gap: first sequence and number of each run
    sequences = 0

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in open_:
                insort(gaps, gap)
            open_.setdefault(gap, []).append((first, number))

    for size in sorted(counts, reverse=True):
        rank, total = 0, counts[size]
        while rank < total:
            successor = bisect_left(gaps, size)
            if successor < len(gaps):
                gap = gaps[successor]
                first, number = open_[gap].pop()
                if not open_[gap]:
                    del open_[gap], gaps[successor]
            else:
                gap, first = length, sequences
                number = -(-(total - rank) // (length // size))
                sequences += number
            each = gap // size
            placed = min(total - rank, number * each)
            full, more = divmod(placed, each)
            runs.append((size, rank, first, each, length - gap))
            leave(gap - each * size, first, full)
            leave(gap - more * size, first + full, min(more, 1))
            used = full + min(more, 1)
            leave(gap, first + used, number - used)
            rank += placed
    return np.array(runs, np.int64).reshape(-1, 5)


def pack_best_fit(
    docs: DataFrame,
    ranks: str,
    pattern: str,
    length: int = 1024,
    end_id: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per piece of a document: key, ``piece``, ``start``, ``length``, ``ids``,
    ``sequence_id`` and ``offset``.

    ``ids`` are little-endian unsigned 32-bit numbers. Each document ends with ``end_id``, so an
    empty or missing text has one token. Only documents longer than ``length`` are cut; all their
    pieces but the first are full. Pieces of a sequence follow without gaps. Repeated rows and rows
    without a key are packed each, and other columns are left out. ``ranks`` is a file that every
    executor can read, and ``pattern`` splits texts into what is tokenised by itself.
    """
    pieces = stored(pieces_of(docs, ranks, pattern, length, end_id, key, text), "pieces")
    of_task = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    of_task = stored(of_task, "piece-counts")
    totals = of_task.groupBy("length").agg(F.sum("pieces").alias("n")).collect()
    runs = best_fit({r["length"]: r["n"] for r in totals}, length)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    order = runs[:, 0] << 48 | runs[:, 1]

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(size: pa.Array, rank: pa.Array) -> pa.Array:
        size, rank = size.to_numpy(), rank.to_numpy()
        run = runs[np.searchsorted(order, size << 48 | rank, "right") - 1]
        sequence, nth = np.divmod(rank - run[:, 1], run[:, 3])
        columns = [pa.array(run[:, 2] + sequence), pa.array(run[:, 4] + nth * size)]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before")
    return (
        pieces.join(of_task.select("length", "task", before), ["length", "task"])
        .withColumn("place", place("length", F.col("before") + F.col("nth")))
        .select(F.col("key").alias(key), "piece", "start", "length", "ids", "place.*")
    )
