"""Packs tokenised documents into sequences of fixed length, in the order they are stored.

A stream of documents may be cut after a document, after a sentence or, at a higher price, inside
a long sentence. Dynamic programming finds the cuts with the least padding plus penalties; a
monotone queue holds the useful starts of the next sequence, so each place is looked at once.
Every task packs its own rows, without a shuffle.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SENTENCE_PENALTY = 8.0
INSIDE_PENALTY = 24.0
INSIDE_STEP = 64
STREAM_TOKENS = 1 << 19
KNOWN_WORDS = 2_000_000
WORDS_AT_ONCE = 1000


class WordTokenizer:
    """Token ids of whole texts, for tokenizers that treat each word between blanks by itself.

    Words that were seen before are looked up. ``KNOWN_WORDS`` bounds only the memory for them.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, bytes] = {}

    def learn(self, words: list[bytes]) -> None:
        """Tokenises words as one text; where a token starts tells its word."""
        texts = [w.decode() for w in words]
        found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        starts = np.cumsum([0] + [len(t) + 1 for t in texts])
        first = np.fromiter((a for a, _ in found.offsets), np.int64, len(found.ids))
        edges = np.searchsorted(first, starts).tolist()
        ids = np.array(found.ids, "<u4").tobytes()
        self.known.update((w, ids[4 * a : 4 * b]) for w, a, b in zip(words, edges, edges[1:]))

    def encode(self, text: str) -> tuple[bytes, np.ndarray]:
        """The ids as little-endian 32-bit numbers, and the token counts at sentence ends."""
        words = text.encode().split()
        ids = list(map(self.known.get, words))
        if None in ids:
            if len(self.known) + len(words) > KNOWN_WORDS:
                self.known = {}
            new = [w for w in set(words) if w not in self.known]
            for k in range(0, len(new), WORDS_AT_ONCE):
                self.learn(new[k : k + WORDS_AT_ONCE])
            ids = [self.known[w] for w in words]
        counts = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))) // 4
        ends = [k for k, w in enumerate(words) if w[-1] in b".!?"]
        return b"".join(ids), counts[ends]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, so that tasks share the words it knows."""
    return WordTokenizer(path)


@dataclass
class Stretch:
    """What is left to pack of a document: ids from ``start`` on, and where they may be cut."""

    key: object
    ids: bytes
    total: int
    start: int
    places: np.ndarray
    penalties: np.ndarray

    def rest(self, start: int) -> Stretch:
        later = self.places > start
        return Stretch(
            self.key, self.ids, self.total, start, self.places[later], self.penalties[later]
        )


def stretch(key: object, ids: bytes, sentence_ends: np.ndarray) -> Stretch:
    """A whole document that may be cut at its end, at sentence ends, and inside long sentences."""
    total = len(ids) // 4
    steps = np.arange(INSIDE_STEP, total, INSIDE_STEP)
    places = np.unique(np.concatenate([steps, sentence_ends, [total]]).astype(np.int64))
    penalties = np.where(np.isin(places, sentence_ends), SENTENCE_PENALTY, INSIDE_PENALTY)
    penalties[-1] = 0
    return Stretch(key, ids, total, 0, places, penalties)


def best_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """The rising places at which to end sequences of at most ``length``; the last always is one.

    Neighbouring places are at most ``length`` apart.
    """
    places, penalties = places.tolist(), penalties.tolist()
    came_from = [0] * len(places)
    queue = deque([(0.0, 0, -1)])  # cost so far plus place, place, index; both rise
    for k, place in enumerate(places):
        while place - queue[0][1] > length:
            queue.popleft()
        came_from[k] = queue[0][2]
        cost = queue[0][0] + length + penalties[k]  # less this place, which the queue adds again
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, place, k))
    cuts, k = [], len(places) - 1
    while k >= 0:
        cuts.append(places[k])
        k = came_from[k]
    return cuts[::-1]


def pack(documents: Iterator[Stretch], length: int) -> Iterator[list[tuple]]:
    """Blocks of pieces ``(key, start, ids, total, sequence, offset)`` of consecutive documents.

    The last sequence of a block stays open for the documents that follow.
    """
    waiting: list[Stretch] = []
    size = sequence = 0

    def cut(last: bool) -> list[tuple]:
        nonlocal waiting, size, sequence
        base = np.cumsum([0] + [s.total - s.start for s in waiting])
        ends = best_cuts(
            np.concatenate([s.places - s.start + b for s, b in zip(waiting, base)]),
            np.concatenate([s.penalties for s in waiting]),
            length,
        )
        closed = ends if last else ends[:-1]
        pieces, k, at, begin = [], 0, 0, 0
        for end in closed:
            while at < end:
                own = waiting[k]
                stop = min(end, int(base[k + 1]))
                start = own.start + at - int(base[k])
                ids = own.ids[4 * start : 4 * (start + stop - at)]
                pieces.append((own.key, start, ids, own.total, sequence, at - begin))
                at = stop
                k += at == base[k + 1]
            sequence, begin = sequence + 1, end
        rest = [waiting[k].rest(waiting[k].start + at - int(base[k]))] if k < len(waiting) else []
        waiting = rest + waiting[k + 1 :]
        size = int(base[-1]) - at
        return pieces

    for document in documents:
        waiting.append(document)
        size += document.total
        if size >= STREAM_TOKENS:
            yield cut(last=False)
    if waiting:
        yield cut(last=True)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    length: int = 2048,
    end_id: int = 1,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per piece of a document: key, ``start``, ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id`` and ``offset``.

    ``ids`` are little-endian unsigned 32-bit numbers. Each document ends with ``end_id``, so an
    empty or missing text has one token. Pieces of a sequence follow without gaps; what a
    sequence lacks to ``length`` is padding. Repeated rows are packed each, and other columns are
    left out. ``tokenizer`` is a file that every executor can read.
    """
    end = np.array([end_id], "<u4").tobytes()
    names = ["key", "start", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        first = TaskContext.get().partitionId() << 32

        def documents() -> Iterator[Stretch]:
            for batch in batches:
                for name, value in zip(*batch.columns):
                    ids, ends = words.encode(value.as_py() or "")
                    yield stretch(name.as_py(), ids + end, ends)

        for pieces in pack(documents(), length):
            if pieces:
                columns = [list(c) for c in zip(*pieces)]
                columns[4] = [first + k for k in columns[4]]
                kinds = [kind, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], names=names
                )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    spark_kind = rows.schema["key"].dataType.simpleString()
    kind = pa.string() if spark_kind == "string" else pa.int64()
    schema = f"key {'string' if spark_kind == 'string' else 'long'}, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(run, schema).select(
        F.col("key").cast(spark_kind).alias(key),
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        "ids",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
