"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to whole numbers. In a block of rows, slice ``b`` of an attribute is a
bitmap with bit ``b`` of that attribute for every row. A query's scores are sums of attributes
times its weights, and sums of slices need only bitwise operations, 64 rows to a word. The top
rows follow from the most significant slice of the sum downward. Rows that tie at the boundary
are told apart by their keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
BLOCK_QUERIES = 512


def add(total: np.ndarray, term: np.ndarray, shift: int = 0) -> None:
    """Adds the number in ``term``, times two to the ``shift``, to ``total``; slice 0 is lowest."""
    carry = None
    for k in range(shift, len(total)):
        own = total[k]
        if k - shift < len(term):
            more = term[k - shift]
            either = own ^ more
            new = own & more
            if carry is not None:
                new |= either & carry
                either = either ^ carry
        elif carry is None:
            return
        else:
            either, new = own ^ carry, own & carry
        total[k], carry = either, new


def slices(values: np.ndarray, depth: int) -> np.ndarray:
    """``depth`` bitmaps over whole numbers from 0, one bit per value."""
    words = -(-len(values) // 64)
    bits = np.zeros((depth, words * 64), np.uint8)
    bits[:, : len(values)] = (values[None, :] >> np.arange(depth)[:, None]) & 1
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)


def top_rows(total: np.ndarray, valid: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per query, bitmaps of the rows surely among the top ``k`` and of those that tie for the rest."""
    sure, open_ = np.zeros_like(total[0]), valid.copy()
    for one in total[::-1]:
        high = open_ & one
        fits = np.bitwise_count(sure | high).sum(1, dtype=np.int64)[:, None] <= k
        sure = np.where(fits, sure | high, sure)
        open_ = np.where(fits, open_ & ~one, high)
    return sure, open_


def search_block(
    keys: np.ndarray, rows: np.ndarray, query_keys: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, row and score of each query's ``k`` best rows in the block, its own key's left out."""
    order = np.argsort(keys, kind="stable")
    keys, rows = keys[order], rows[order]
    low = rows.min(0)
    depth = max(int((rows.max(0) - low).max()).bit_length(), 1)
    most = np.abs(queries).sum(1).max() * ((1 << depth) - 1)
    total = np.zeros((max(int(most).bit_length(), 1), len(queries), -(-len(keys) // 64)), np.uint64)
    for column in range(rows.shape[1]):
        # A negative weight times a number is its size times the complement, less a constant.
        own = slices(rows[:, column] - low[column], depth)
        weights, place = np.unique(queries[:, column], return_inverse=True)
        products = np.zeros((depth + int(np.abs(weights).max()).bit_length(), len(weights), own.shape[1]), np.uint64)
        for w, weight in enumerate(weights.tolist()):
            for bit in range(abs(weight).bit_length()):
                if abs(weight) >> bit & 1:
                    add(products[:, w], ~own if weight < 0 else own, bit)
        add(total, products[:, place])
    valid = np.broadcast_to(slices(np.ones(len(keys), np.int64), 1), total.shape[1:]).copy()
    own_rows = keys[None, :] == query_keys[:, None]
    valid &= ~np.packbits(
        np.pad(own_rows, ((0, 0), (0, -len(keys) % 64))), axis=1, bitorder="little"
    ).view(np.uint64)
    found = []
    for q, (sure, ties) in enumerate(zip(*top_rows(total, valid, k))):
        best, rest = (
            np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little")) for x in (sure, ties)
        )
        best = np.concatenate([best, rest[: k - len(best)]])  # rows are in the order of their keys
        found.append((np.full(len(best), query_keys[q]), keys[best], rows[best] @ queries[q]))
    return tuple(np.concatenate(x) for x in zip(*found))


def quantised(vector: Column, scale: int) -> Column:
    """The vector in whole numbers, rounded down; NULL if it or a component is missing or infinite."""
    whole = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def search(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    scale: int = 64,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best other rows.

    Scores are inner products of the quantised vectors; ties go to the smaller key. Vectors with
    missing or infinite components take no part, and a shorter vector counts as if followed by
    zeros. Rows and queries are dealt into blocks of bounded size, and each pair of blocks is a
    task of its own. Rows that repeat a query's key are not among its results. A key that several
    rows ask for is one query, with the smallest of their vectors.
    """
    rows = vectors.select(
        F.col(key).cast("long").alias("key"),
        quantised(F.col(vector), scale).alias("vector"),
        is_query.alias("asks"),
        F.monotonically_increasing_id().alias("place"),
    ).where("vector is not null and key is not null")
    size, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks, query_blocks = -(-size // BLOCK_ROWS) or 1, -(-asked // BLOCK_QUERIES) or 1
    dealt = lambda count: F.pmod(F.xxhash64("place"), F.lit(count)).cast("int")
    block = lambda count, other: F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(other)
    candidates = rows.select(
        "key", "vector", dealt(row_blocks).alias("r"), block(query_blocks, "q")
    )
    asking = rows.where("asks").groupBy("key").agg(F.min("vector").alias("vector"), F.min("place").alias("place"))
    queries = asking.select(
        "key", "vector", dealt(query_blocks).alias("q"), block(row_blocks, "r")
    )

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(left) or not len(right):
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (left, right))
        found = search_block(
            left["key"].to_numpy(), _matrix(left["vector"], width),
            right["key"].to_numpy(), _matrix(right["vector"], width), k,
        )
        return pa.table(dict(zip(names, found)))

    best = (
        candidates.groupBy("r", "q")
        .cogroup(queries.groupBy("r", "q"))
        .applyInArrow(run, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = lists.combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy()
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width)[None, :] < sizes[:, None]] = lists.flatten().to_numpy()
    return out
