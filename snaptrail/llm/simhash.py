"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A fingerprint has 64 bits; documents link when theirs differ in few. The join walks a binary
trie of the fingerprints in pairs of nodes, counts the bits in which the two paths differ, and
drops a pair once the count exceeds the budget.

To spread the walk over tasks, the 64 bits are cut into blocks. Fingerprints that differ in at
most ``d`` bits agree on all but ``d`` blocks, so for each choice of ``d`` blocks the others
name a trie, and only its last levels, the chosen blocks, may differ. With six blocks and two
bits a trie has 22 such levels at most, which bounds its size whatever the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrail.llm.common import stored
from snaptrail.llm.components import connected_components

SEED = 42
BLOCKS = 6
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, words: int) -> int:
    """A bit is set if it is set in over half the hashes of the text's shingles of ``words`` words.

    Letters A-Z count as lower case; words end at ASCII blanks. A text with fewer words is one
    shingle, and one without words has fingerprint 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = [b" ".join(found[k : k + words]) for k in range(max(len(found) - words + 1, 1))]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", len(shingles))
    set_bits = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        rows = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += rows.sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the signed 64-bit ``fingerprint`` of every whole text."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py(), words) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))],
                names=["key", "fingerprint"],
            )

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(hash_texts, "key long, fingerprint long")


def _arranged(distance: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Orders of the blocks (shift, width), each with the number of bits that must be equal."""
    blocks = max(BLOCKS, distance + 1)
    edges = [64 * k // blocks for k in range(blocks + 1)]
    spans = [(a, b - a) for a, b in zip(edges, edges[1:])]
    orders = []
    for free in combinations(range(blocks), distance):
        fixed = [s for k, s in enumerate(spans) if k not in free]
        orders.append((fixed + [spans[k] for k in free], sum(w for _, w in fixed)))
    return orders


def arrange(values: np.ndarray, order: list[tuple[int, int]]) -> np.ndarray:
    """The fingerprints with their blocks put in ``order``, first block highest."""
    out = np.zeros(len(values), np.uint64)
    for shift, width in order:
        block = (values >> np.uint64(shift)) & np.uint64((1 << width) - 1)
        out = (out << np.uint64(width)) | block
    return out


def trie_links(values: np.ndarray, fixed: int, budget: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Pairs of places in ``values``, distinct and sorted, that share their first ``fixed`` bits
    and differ in at most ``budget`` others.

    A node is a range of ``values``; pairs of nodes go down one bit at a time.
    """
    prefix = values >> np.uint64(64 - fixed) if fixed else np.zeros(len(values), np.uint64)
    starts = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]]))
    ends = np.append(starts[1:], len(values))
    many = ends - starts > 1
    root = np.column_stack([starts[many], ends[many], starts[many], ends[many]])
    stack = [(fixed, root, np.zeros(len(root), np.int8))]
    while stack:
        depth, pairs, errors = stack.pop()
        if len(pairs) > PAIRS_AT_ONCE:
            half = len(pairs) // 2
            stack += [(depth, pairs[:half], errors[:half]), (depth, pairs[half:], errors[half:])]
            continue
        if depth == 64:
            yield pairs[:, 0], pairs[:, 2]
            continue
        bit = np.uint64(63 - depth)
        left, right = _split(values, pairs[:, :2], bit), _split(values, pairs[:, 2:], bit)
        same = pairs[:, 0] == pairs[:, 2]
        below, cost = [], []
        for i in (0, 1):
            for j in (0, 1):
                node = np.column_stack([left[i], right[j]])
                spent = errors + np.int8(i != j)
                keep = (node[:, 0] < node[:, 1]) & (node[:, 2] < node[:, 3]) & (spent <= budget)
                keep &= ~(same & ((i > j) | ((i == j) & (node[:, 1] - node[:, 0] < 2))))
                below.append(node[keep])
                cost.append(spent[keep])
        if any(map(len, below)):
            stack.append((depth + 1, np.concatenate(below), np.concatenate(cost)))


def _split(values: np.ndarray, nodes: np.ndarray, bit: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """The two children of each node: the ranges with the bit unset and set."""
    low, high = nodes[:, 0].copy(), nodes[:, 1].copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        is_set = (values[np.minimum(middle, len(values) - 1)] >> bit) & np.uint64(1) == 1
        high = np.where(open_ & is_set, middle, high)
        low = np.where(open_ & ~is_set, middle + 1, low)
    return np.column_stack([nodes[:, 0], low]), np.column_stack([low, nodes[:, 1]])


def _join(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Joins the groups of each pair of places; a group's root is its lowest place."""
    while True:
        x, y = roots[a], roots[b]
        if (x == y).all():
            return roots
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots[roots] != roots).any():
            roots = roots[roots]


def near_links(classes: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between nodes whose fingerprints differ in at most ``distance`` bits.

    ``classes`` has one row per ``fingerprint``, with its ``node``. Within a trie each node is
    linked to one of its group only, so there are no more links than rows.
    """
    orders = _arranged(distance)
    masks = []
    for order, fixed in orders:
        free = order[next(k for k in range(len(order)) if sum(w for _, w in order[:k]) == fixed) :]
        masks.append(~sum(((1 << w) - 1) << s for s, w in free) & ((1 << 64) - 1))
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = [
        F.struct(F.lit(k).alias("order"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("trie"))
        for k, m in enumerate(signed)
    ]

    def join_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((0, 4), np.int64)
        for batch in batches:
            new = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            kept = np.concatenate([kept, new])
            if len(kept):  # the last trie may go on in the next batch
                last = (kept[:, :2] != kept[-1, :2]).any(1)
                cut = int(np.flatnonzero(last)[-1]) + 1 if last.any() else 0
                yield from walk(kept[:cut])
                kept = kept[cut:]
        yield from walk(kept)

    def walk(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        for k in np.unique(rows[:, 0]):
            own = rows[rows[:, 0] == k]
            values = arrange(own[:, 2].astype(np.uint64), orders[k][0])
            sort = np.argsort(values)
            nodes, roots = own[sort, 3], np.arange(len(own))
            for a, b in trie_links(values[sort], orders[k][1], distance):
                roots = _join(roots, a, b)
            linked = np.flatnonzero(roots != np.arange(len(own)))
            if len(linked):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[roots[linked]]), pa.array(nodes[linked])], names=["a", "b"]
                )

    return (
        classes.select(F.explode(F.array(*keys)).alias("key"), "fingerprint", "node")
        .select(F.col("key.order").cast("long").alias("order"), "key.trie", "fingerprint", "node")
        .repartition("order", "trie")
        .sortWithinPartitions("order", "trie")
        .mapInArrow(join_tries, "a long, b long")
    )


def _components(classes: DataFrame, distance: int) -> DataFrame:
    """``fingerprint`` and ``component_id``, the smallest node reachable over links."""
    links = near_links(classes.where("node is not null"), distance)
    joined = connected_components(links)
    return classes.join(joined, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )


def near_duplicates(
    docs: DataFrame, words: int = 3, distance: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest key reachable over links. Documents without words link like
    any other. Equal fingerprints are joined as one. Rows without a key get their fingerprint's
    component; other columns are left out. Keys are whole numbers.
    """
    found = stored(fingerprints(docs, words, key, text), "fingerprints")
    components = _components(found.groupBy("fingerprint").agg(F.min("key").alias("node")), distance)
    return found.join(components, "fingerprint").select(
        F.col("key").alias(key),
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def keep_one(
    docs: DataFrame, words: int = 3, distance: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest key, if any has a key.

    Rows are told apart by their own numbers, so keys may be missing, or repeated by like or
    unlike texts. The numbers are stored with the rows, as counting again could change them.
    """

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        found = [fingerprint(x.as_py(), words) for x in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    rows = stored(
        docs.select(
            F.struct("*").alias("doc"),
            F.monotonically_increasing_id().alias("place"),
            hashed(F.col(text)).alias("fingerprint"),
        ),
        "numbered-documents",
    )
    own_key = F.col("doc").getField(key)
    first = F.min(F.struct(own_key.isNull(), own_key, "place")).alias("first")
    classes = stored(
        rows.groupBy("fingerprint").agg(first, F.min("place").alias("node")), "fingerprints"
    )
    kept = (
        classes.join(_components(classes.select("fingerprint", "node"), distance), "fingerprint")
        .groupBy("component_id")
        .agg(F.min("first").alias("first"))
        .select("first.place")
    )
    return rows.join(kept, "place", "left_semi").select("doc.*")
