"""Byte-level BPE: DuckDB queries inside each task encode texts to token ids and back.

A text is split by a pattern that keeps to words between blanks, and each match is encoded alone. Encoding is a recursive query:
rows hold a token and its position in a match; each step joins neighbouring tokens with the merge
table and contracts the pair of lowest rank, the leftmost if several, until no match has such a pair.
Only matches that a task has not met before go through it. An ordered aggregation decodes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.llm.common import Recent

KNOWN_STRINGS = 250_000
BYTES_AT_ONCE = 100_000
STEPS = 64

#: Matches never reach from one of these parts of a text into the next.
PARTS = regex.compile(r" ?\S+|\s+(?!\S)|\s+")

ENCODE_SQL = f"""
WITH RECURSIVE state(step, word, pos, token) AS (
    SELECT 0, word, pos, token FROM tokens
  UNION ALL
    (WITH pairs AS (
        SELECT step, word, pos, token,
               CASE WHEN lead(word) OVER places = word THEN token << 16 | lead(token) OVER places END AS pair,
               CASE WHEN lag(word) OVER places = word THEN lag(pos) OVER places END AS before
        FROM state WINDOW places AS (ORDER BY word, pos)
     ), best AS (
        SELECT word, min(rank << 32 | pos) AS best FROM pairs JOIN merges USING (pair) GROUP BY word
     )
     SELECT step + 1, word, pos, CASE WHEN pos = best & 4294967295 THEN best >> 32 ELSE token END
     FROM pairs JOIN best USING (word)
     WHERE step < {STEPS} AND before IS DISTINCT FROM (best & 4294967295))
)
SELECT word, step, list(token ORDER BY pos) AS ids
FROM state SEMI JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) AS last
ON state.word = last.word AND state.step = last.step
GROUP BY word, step
"""

DECODE_SQL = """
SELECT row, unhex(string_agg(token, '')) AS raw
FROM (SELECT row, token FROM ids JOIN vocabulary ON vocabulary.rank = ids.id ORDER BY pos)
GROUP BY row
"""


class BytePairCodec:
    """Encodes and decodes with the ranks in a file of base64 tokens, one with its rank a line.

    Strings that were met lately are looked up.
    """

    def __init__(self, ranks: str, pattern: str):
        with open(ranks, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)])
        merges = [
            (self.ranks[token[:k]] << 16 | self.ranks[token[k:]], rank)
            for token, rank in self.ranks.items()
            for k in range(1, len(token))
            if token[:k] in self.ranks and token[k:] in self.ranks
        ]
        tables = {
            "merges": {
                "pair": pa.array([pair for pair, _ in merges], pa.int64()),
                "rank": pa.array([rank for _, rank in merges], pa.int64()),
            },
            "vocabulary": {
                "token": [token.hex().upper() for token in self.ranks],
                "rank": pa.array(self.ranks.values(), pa.int32()),
            },
        }
        self.pattern = regex.compile(pattern)
        self.db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        for name, columns in tables.items():
            self.db.register("file", pa.table(columns))
            self.db.execute(f"CREATE TABLE {name} AS FROM file")
            self.db.unregister("file")
        self.recent = Recent(KNOWN_STRINGS)

    def learn(self, matches: list[str]) -> None:
        """Encodes each match, a few at once, as the recursion keeps the tokens of all its steps."""
        found = [(m, m.encode()) for m in matches]
        for match, raw in found:
            if raw in self.ranks:
                self.recent.known[match] = self.ranks[raw].to_bytes(4, "little")
        found = [(match, raw) for match, raw in found if raw not in self.ranks]
        groups = np.cumsum([len(raw) for _, raw in found]) // BYTES_AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(found)]
        for a, b in zip(edges, edges[1:]):
            tokens = [self.bytes[np.frombuffer(raw, np.uint8)] for _, raw in found[a:b]]
            words = np.arange(a, b)
            while len(words):  # words that need more steps go on from where they are
                words, tokens = self._contract(words, tokens, found)

    def _contract(self, words: np.ndarray, tokens: list[np.ndarray], found: list) -> tuple:
        """Merges pairs, at most ``STEPS`` in each word; returns the words that aren't done."""
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        columns = {
            "word": np.repeat(words, sizes),
            "pos": np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes),
            "token": np.concatenate(tokens).astype(np.int64),
        }
        self.db.register("tokens", pa.table(columns))
        result = self.db.sql(ENCODE_SQL).to_arrow_table().combine_chunks()
        self.db.unregister("tokens")
        ids = result["ids"].combine_chunks()
        starts, flat = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<i4")
        words, tokens = [], []
        rows = zip(result["word"].to_pylist(), result["step"].to_pylist(), starts, starts[1:])
        for word, step, a, b in rows:
            if step < STEPS:
                self.recent.known[found[word][0]] = flat[a:b].tobytes()
            else:
                words.append(word)
                tokens.append(flat[a:b])
        return np.array(words, np.int64), tokens

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit numbers."""
        self.recent.renew()
        # Most texts have single blanks between words and split there, which is fast.
        split = [PARTS.findall(x) if "\0" in x else x.replace(" ", "\0 ").split("\0") for x in texts]
        parts = self.recent.missing(set().union(*split))
        blank = {x for x in parts if x[:1] == " " and not x[1:2].strip()}
        if blank:
            split = [x if blank.isdisjoint(x) else PARTS.findall(text) for text, x in zip(texts, split)]
            parts = self.recent.missing(set().union(*split))
        new = {x: self.pattern.findall(x) for x in parts}
        self.learn(list(self.recent.missing({m for found in new.values() for m in found})))
        known = self.recent.known
        known.update((x, b"".join([known[m] for m in found])) for x, found in new.items())
        return [b"".join([known[x] for x in found]) for found in split]

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """The bytes of each list of ids."""
        flat = ids.flatten()
        table = pa.table(
            {
                "row": pa.array(np.repeat(np.arange(len(ids)), _lengths(ids)), pa.int32()),
                "pos": pa.array(np.arange(len(flat)), pa.int64()),
                "id": flat,
            }
        )
        self.db.register("ids", table)
        found = dict(self.db.execute(DECODE_SQL).fetchall())
        self.db.unregister("ids")
        return [found.get(k, b"") for k in range(len(ids))]


def _lengths(lists: pa.ListArray) -> np.ndarray:
    return np.array(pc.fill_null(pc.list_value_length(lists), 0))


@lru_cache(maxsize=2)
def codec(ranks: str, pattern: str) -> BytePairCodec:
    """One codec per worker process, so that tasks share the strings it knows."""
    return BytePairCodec(ranks, pattern)


def _slices(batch: pa.RecordBatch, sizes: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``most`` units, to bound the memory of each query."""
    groups = np.cumsum(sizes) // most
    edges = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(sizes)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def encode(
    docs: DataFrame, ranks: str, pattern: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The key and the token ``ids`` of each whole text; an empty or missing text has none.

    No string is special. Repeated rows are encoded each, and other columns are left out.
    ``ranks`` is a file that every executor can read. Time grows with the square of a single
    match's length, as each step merges one pair; memory doesn't.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks, pattern)
        for batch in batches:
            sizes = np.array(pc.fill_null(pc.binary_length(batch.column(1)), 0))
            for part in _slices(batch, sizes, 2 << 20):
                ids = own.encode([x or "" for x in part.column(1).to_pylist()])
                offsets = np.cumsum([0] + [len(x) // 4 for x in ids]).astype(np.int32)
                flat = np.frombuffer(b"".join(ids), "<i4")
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], names=["key", "ids"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode(tokens: DataFrame, ranks: str, pattern: str, ids: str = "ids") -> DataFrame:
    """Adds ``decoded``, the bytes that each row's ids stand for."""

    names = tokens.columns
    at = names.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks, pattern)
        for batch in batches:
            for part in _slices(batch, _lengths(batch.column(at)), 1 << 20):
                raw = pa.array(own.decode(part.column(at)), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, raw], names=[*names, "decoded"]
                )

    schema = T.StructType([*tokens.schema.fields]).add("decoded", "binary")
    return tokens.mapInArrow(run, schema)
