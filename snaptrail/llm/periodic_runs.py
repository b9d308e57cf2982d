"""Finds stretches of text that repeat themselves, and folds each into its first period.

A run is a stretch of words that repeats with some period at least ``PERIODS`` times over and that
cannot be extended. Texts are compressed by Re-Pair: the most frequent pair of neighbours becomes a
new symbol, again and again, and what is left is joined pairwise. Every run lies across the
boundary between the two halves of some symbol, so each symbol's boundary is searched once, however
often the symbol occurs. What is found there is carried to all places where the symbol stands, and
overlapping finds of one period are merged.

Inside a run each pair of neighbours occurs at least thrice. Texts are first cut at pairs that are
rarer, which leaves little to compress of ordinary prose.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIODS = 4
SHORTEST = 6
SLOTS = 1 << 20
BYTES_AT_ONCE = 4 << 20

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def stretches(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """First and last place of each stretch that may hold runs.

    ``words`` are hashes, and pairs are counted in slots; a clash only keeps more than necessary.
    """
    part = texts[:-1]
    at = np.flatnonzero(part == texts[1:])
    part = part[at].astype(np.uint64)
    words = words.astype(np.uint64)
    for salt in count(1):
        mixed = words[at] * np.uint64(0x9E3779B97F4A7C15) + words[at + 1] + part * np.uint64(2 * salt + 1)
        slot = ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(44)
        slot = slot.astype(np.int64)
        often = np.bincount(slot, minlength=SLOTS)[slot] >= PERIODS - 1
        kept, own = at[often], part[often]
        first = np.ones(len(kept), bool)
        first[1:] = (np.diff(kept) != 1) | (own[1:] != own[:-1])
        starts = np.flatnonzero(first)
        sizes = np.diff(np.append(starts, len(kept)))
        long = sizes >= SHORTEST - 1
        stay = np.repeat(long, sizes)
        if stay.sum() == len(at):
            return np.column_stack([at[starts], at[starts] + sizes])
        part = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)[stay]
        at = kept[stay]


def chosen_pairs(pairs: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """The places of pairs to replace now: no two overlap, and none overlaps a more frequent one.

    Frequency 0 marks what is no pair. Pairs of one frequency go by their number, and a symbol in
    a row is paired from the left.
    """
    rank = np.where(frequency > 0, frequency * (pairs.max() + 1) + pairs, -1)
    starts = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))
    value = rank[starts]
    around = np.concatenate([[-1], value, [-1]])
    best = (value >= 0) & (value > around[:-2]) & (value > around[2:])
    sizes = np.diff(np.append(starts, len(rank)))
    nth = np.arange(len(rank)) - np.repeat(starts, sizes)
    return np.flatnonzero(np.repeat(best, sizes) & (nth % 2 == 0))


def re_pair(words: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Compresses each part of ``words`` to a single symbol.

    Returns one row per new symbol (its halves, a place where it stands, the sizes of its left half
    and of the whole), the symbol and place of each part, and the number of the first new symbol.
    """
    first_new = int(words.max()) + 1
    symbols, places = words.astype(np.int64), np.arange(len(words))
    sizes = np.ones(first_new, np.int64)
    rules = []
    while True:
        joint = parts[1:] == parts[:-1]
        if not joint.any():
            break
        pair = np.where(joint, symbols[:-1] * len(sizes) + symbols[1:], -1)
        _, names, times = np.unique(pair, return_inverse=True, return_counts=True)
        frequency = np.where(joint, times[names], 0)
        if frequency.max() > 1:
            at = chosen_pairs(names, np.where(frequency > 1, frequency, 0))
        else:  # nothing repeats: join neighbours from the left of each part
            starts = np.flatnonzero(np.append(True, ~joint))
            nth = np.arange(len(parts)) - np.repeat(starts, np.diff(np.append(starts, len(parts))))
            at = np.flatnonzero(joint & (nth[:-1] % 2 == 0))
        _, example, new = np.unique(names[at], return_index=True, return_inverse=True)
        shown = at[example]
        left, right = symbols[shown], symbols[shown + 1]
        whole = sizes[left] + sizes[right]
        rules.append(np.column_stack([left, right, places[shown], sizes[left], whole]))
        symbols[at] = len(sizes) + new
        sizes = np.concatenate([sizes, whole])
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols, places, parts = symbols[stay], places[stay], parts[stay]
    table = np.concatenate(rules) if rules else np.zeros((0, 5), np.int64)
    return table, np.column_stack([symbols, places]), first_new


def _agreeing(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading items are equal."""
    at, step = 0, 16
    while at < len(one):
        differ = one[at : at + step] != other[at : at + step]
        k = int(differ.argmax())
        if differ[k]:
            return at + k
        at, step = at + step, step * 8
    return len(one)


def crossing_runs(words: np.ndarray, middle: int) -> list[tuple[int, int, int]]:
    """Start, end and smallest period of the runs in ``words`` that hold both words at ``middle``.

    Such a run has two periods on one side of the middle at least.
    """
    before, after = words[middle - 1], words[middle]
    most = len(words) // PERIODS
    right = min(most, (len(words) - middle) // 2)
    left = min(most, middle // 2)
    ahead = words[middle : middle + right + 1]
    back = words[middle - left - 1 if middle > left else 0 : middle + 1][::-1]
    right = np.flatnonzero((ahead[1:] == after) & (ahead[:-1] == before)) + 1
    left = np.flatnonzero((back[2:] == before) & (back[1:-1] == after)) + 1
    found: list[tuple[int, int, int]] = []
    for period, at in sorted([(q, middle) for q in right.tolist()] + [(q, middle - q) for q in left.tolist()]):
        # Two periods of a known run, when this one is a multiple, belong to that run.
        if any(
            period % q == 0 and (end - middle if at == middle else middle - start) >= 2 * period
            for start, end, q in found
        ):
            continue
        end = at + period + _agreeing(words[at : len(words) - period], words[at + period :])
        start = at - _agreeing(words[:at][::-1], words[period : at + period][::-1])
        if end - start >= max(SHORTEST, PERIODS * period):
            if not any((start, end) == run[:2] for run in found):
                found.append((start, end, period))
    return found


def all_runs(words: np.ndarray, parts: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, end and period of every run in ``words``; none reaches from one part into another."""
    rules, tops, first_new = re_pair(words, parts)
    own = {}
    inside = np.zeros(first_new + len(rules), bool)
    for k, (left, right, place, middle, size) in enumerate(rules.tolist(), first_new):
        if size >= SHORTEST:
            found = crossing_runs(words[place : place + size], middle)
            if found:
                own[k] = found
            inside[k] = bool(found) or inside[left] or inside[right]
    places: dict[int, list] = defaultdict(list)
    for symbol, place in tops.tolist():
        if inside[symbol]:
            places[symbol].append(np.array([place]))
    finds = []
    for k in np.flatnonzero(inside)[::-1].tolist():
        at = np.concatenate(places.pop(k))
        left, right, _, middle, _ = rules[k - first_new].tolist()
        if inside[left]:
            places[left].append(at)
        if inside[right]:
            places[right].append(at + middle)
        for start, end, period in own.get(k, ()):
            finds.append(np.column_stack([at + start, at + end, np.full(len(at), period)]))
    return merged(np.concatenate(finds)) if finds else []


def merged(finds: np.ndarray) -> list[tuple[int, int, int]]:
    """Finds of one period that share a whole period are parts of one run."""
    runs: list[list[int]] = []
    for start, end, period in finds[np.lexsort((finds[:, 0], finds[:, 2]))].tolist():
        if runs and runs[-1][2] == period and start + period <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end, period])
    return sorted((start, end, period) for start, end, period in runs)


def runs_of_texts(texts: list[list[bytes]]) -> dict[int, list[tuple[int, int, int]]]:
    """For each text, given as its words, that has runs: start, length and period of each."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(lengths) - lengths
    words = [w for text in texts for w in text]
    if len(words) < SHORTEST:
        return {}
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    spans = stretches(hashes, np.repeat(np.arange(len(texts)), lengths))
    if not len(spans):
        return {}
    sizes = spans[:, 1] - spans[:, 0] + 1
    edges = np.cumsum(sizes) - sizes
    known: dict[bytes, int] = {}
    left = [w for a, b in spans.tolist() for w in words[a : b + 1]]
    ids = np.array([known.setdefault(w, len(known)) for w in left])
    result = defaultdict(list)
    for start, end, period in all_runs(ids, np.repeat(np.arange(len(spans)), sizes)):
        span = np.searchsorted(edges, start, "right") - 1
        at = start - edges[span] + spans[span, 0]
        text = int(np.searchsorted(starts, at, "right")) - 1
        result[text].append((int(at - starts[text]), end - start, period))
    return result


def fold(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text with one blank between words, less what repeats a run's first period."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[k] for k in np.flatnonzero(keep).tolist()]
    return b" ".join(words)


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, ``runs`` (``start``, ``length`` and ``period`` in words, in order) and ``folded`` text.

    Words end at ASCII blanks. A run has at least six words and four periods. ``folded`` keeps the
    first period of each run. Empty and missing texts have no runs and an empty ``folded``;
    repeated rows are treated alike, and other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array(pc.fill_null(pc.binary_length(batch[1]), 0))
            groups = np.cumsum(sizes) // BYTES_AT_ONCE
            edges = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(sizes)]
            for a, b in zip(edges, edges[1:]):
                part = batch.slice(a, b - a)
                texts = [(x or b"").split() for x in part[1].to_pylist()]
                found = runs_of_texts(texts)
                runs = [
                    [dict(zip(("start", "length", "period"), r)) for r in sorted(found.get(k, ()))]
                    for k in range(len(texts))
                ]
                folded = [fold(words, found.get(k, [])) for k, words in enumerate(texts)]
                yield pa.RecordBatch.from_arrays(
                    [part[0], pa.array(runs, RUNS), pa.array(folded, pa.binary())],
                    names=["key", "runs", "folded"],
                )

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(
        run, f"key {kind}, runs array<struct<start: long, length: long, period: long>>, folded binary"
    )
    return found.select(F.col("key").alias(key), "runs", F.col("folded").cast("string").alias("folded"))
