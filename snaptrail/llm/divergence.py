"""Audits how far the vocabulary of each source departs from other sources of its language.

Terms that enough documents of a language use are kept, and sorted into ranges. Each range becomes a
minimal acyclic transducer: an automaton that shares the terms' prefixes and suffixes and gives each
term its place in alphabetical order, its ordinal. The texts are then read again and their terms
streamed through the transducers, which count them per source. Ordinals stand for the terms from
there on, also where equal values are ranked; only reported ones are turned back into terms.

No task holds more than one range of terms, for at most two blocks of sources. Shares are in parts
per billion, in whole numbers throughout.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptrail.llm.common import stored

TERMS_IN_RANGE = 8192
SOURCES_IN_BLOCK = 32
COUNTED_AT_ONCE = 1_000_000

#: Letters A-Z become a-z, other bytes of ASCII end a term, and the rest stays.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)


def terms_of(text: bytes | None) -> list[bytes]:
    """The runs of letters and other non-ASCII characters in a text."""
    return (text or b"").translate(TERM_BYTES).split()


class Transducer:
    """Ordinals of sorted, distinct terms, from an automaton without equivalent states."""

    def __init__(self, terms: Iterable[bytes]):
        states: dict[tuple, int] = {}  # whether a term ends here, then each byte and next state
        below: list[int] = []  # terms that can be completed from each state
        path: list[list] = [[False]]  # states of the last term, which may still get edges

        def finish(depth: int) -> None:
            while len(path) > depth + 1:
                done = tuple(path.pop())
                state = states.setdefault(done, len(states))
                if state == len(below):
                    below.append(done[0] + sum(below[t] for t in done[2::2]))
                path[-1].append(state)

        last = b""
        for term in terms:
            same = 0
            while same < len(last) and last[same] == term[same]:
                same += 1
            finish(same)
            for byte in term[same:]:
                path[-1].append(byte)
                path.append([False])
            path[-1][0] = True
            last = term
        finish(0)
        self.start = states.setdefault(tuple(path[0]), len(states))
        edges = []
        for state, (ends, *out) in enumerate(states):
            passed = int(ends)
            for byte, target in zip(out[::2], out[1::2]):
                edges.append((state << 8 | byte, target, passed))
                passed += below[target]
        self.keys, self.targets, self.passed = np.array(edges, np.int64).reshape(-1, 3).T.copy()
        self.ends = np.array([s[0] for s in states], bool)

    def ordinals(self, terms: list[bytes]) -> np.ndarray:
        """The ordinal of each term, or -1. All terms take their next step together."""
        sizes = np.fromiter(map(len, terms), np.int64, len(terms))
        starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(terms), np.uint8)
        result = np.full(len(terms), -1)
        active, state = np.arange(len(terms)), np.full(len(terms), self.start)
        total = np.zeros(len(terms), np.int64)
        step = 0
        while len(active):
            over = sizes[active] == step
            good = over & self.ends[state]
            result[active[good]] = total[good]
            active, state, total = active[~over], state[~over], total[~over]
            if not len(self.keys):
                break
            key = state << 8 | data[starts[active] + step]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[edge] == key
            edge, active = edge[hit], active[hit]
            state, total = self.targets[edge], total[hit] + self.passed[edge]
            step += 1
        return result


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """One more than the parts per billion that ``counts + 1`` are of ``total``, rounded down.

    Long division by thousands keeps products small enough for any ``total`` below 9 * 10^15.
    """
    whole, rest = np.divmod(counts + 1, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return whole + 1


def _grouped(docs: DataFrame, lang: str, source: str) -> list:
    return [F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"))]


def kept_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """``lang``, ``term``, its ``range`` and its ``ordinal`` there, for terms of enough documents.

    Ranges follow each other in the order of languages and terms.
    """

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, terms in found.items():
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * len(terms), pa.string()),
                        pa.array(list(terms), pa.binary()),
                        pa.array(list(terms.values()), pa.int64()),
                    ],
                    names=["lang", "term", "docs"],
                )
            found.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                found[lang].update(set(terms_of(text)))
                if len(found[lang]) > COUNTED_AT_ONCE:
                    yield from counted()
        yield from counted()

    terms = stored(
        docs.select("lang", "text")
        .mapInArrow(count_documents, "lang string, term binary, docs long")
        .groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"))
        .where(F.col("docs") >= least_docs)
        .select("lang", "term"),
        "terms",
    )
    ranges = terms.count() // TERMS_IN_RANGE + 1
    nth = F.row_number().over(Window.partitionBy("lang", "range").orderBy("term"))
    return stored(
        terms.repartitionByRange(ranges, "lang", "term")
        .withColumn("range", F.spark_partition_id())
        .withColumn("ordinal", nth - 1),
        "kept-terms",
    )


def recount(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """How often each source uses the terms of each range: ``ordinals`` and ``counts``, 64-bit
    numbers, and their ``total``. A row without a source has the counts of the whole language."""
    firsts: dict[str, list] = defaultdict(list)  # as many as there are ranges
    rows = kept.where("ordinal = 0").collect()
    for row in sorted(rows, key=lambda r: (r["lang"], r["range"])):
        firsts[row["lang"]].append((bytes(row["term"]), row["range"]))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, Counter] = defaultdict(Counter)

        def dealt() -> Iterator[pa.RecordBatch]:
            for (lang, source), counter in found.items():
                terms = sorted(counter)
                counts = np.fromiter(map(counter.get, terms), np.int64, len(terms))
                edges = [bisect_left(terms, first) for first, _ in firsts[lang]] + [len(terms)]
                parts = [
                    (lang, source, k, b" ".join(terms[a:b]), counts[a:b].tobytes())
                    for (_, k), a, b in zip(firsts[lang], edges, edges[1:])
                    if a < b
                ]
                if parts:
                    columns = [pa.array(c) for c in zip(*parts)]
                    columns[2] = columns[2].cast(pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        columns, names=["lang", "source", "range", "terms", "counts"]
                    )
            found.clear()

        waiting = 0
        for batch in batches:
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
                if lang in firsts:
                    counter = found[lang, source]
                    waiting -= len(counter)
                    counter.update(terms_of(text))
                    waiting += len(counter)
                    if waiting > COUNTED_AT_ONCE:
                        yield from dealt()
                        waiting = 0
        yield from dealt()

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        for (lang, k), of_range in groupby(rows, lambda r: (r[0], r[2])):
            parts = groupby(of_range, lambda r: r[1])
            terms = [row[3] for row in next(parts)[1]]
            transducer, everywhere = Transducer(terms), np.zeros(len(terms), np.int64)
            for source, texts in parts:
                here = np.zeros(len(terms), np.int64)
                for _, _, _, said, counts, _ in texts:
                    at = transducer.ordinals(said.split(b" "))
                    here[at[at >= 0]] += np.frombuffer(counts, np.int64)[at >= 0]
                everywhere += here
                yield counted(lang, source, k, here)
            yield counted(lang, None, k, everywhere)

    def counted(lang: str, source: str | None, k: int, counts: np.ndarray) -> pa.RecordBatch:
        at = np.flatnonzero(counts)
        values = [lang, source, k, at.tobytes(), counts[at].tobytes(), int(counts.sum())]
        kinds = [pa.string(), pa.string(), pa.int32(), pa.binary(), pa.binary(), pa.int64()]
        names = ["lang", "source", "range", "ordinals", "counts", "total"]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds)], names=names)

    said = docs.select("lang", "source", "text").mapInArrow(
        deal, "lang string, source string, range int, terms binary, counts binary"
    )
    vocabulary = kept.select(
        "lang", F.lit(None).cast("string").alias("source"), "range",
        F.col("term").alias("terms"), F.lit(None).cast("binary").alias("counts"), "ordinal",
    )
    # Within a range the vocabulary comes first, in order, and then the sources' texts.
    return stored(
        vocabulary.unionByName(said.withColumn("ordinal", F.lit(None).cast("int")))
        .repartition("lang", "range")
        .sortWithinPartitions("lang", "range", "source", "ordinal")
        .mapInArrow(
            stream,
            "lang string, source string, range int, ordinals binary, counts binary, total long",
        ),
        "term-counts",
    )


def _compare(rows: list[tuple], top: int) -> Iterator[tuple]:
    """Departures within one range of terms and one pair of blocks of sources.

    Rows of ``source``, ``block``, number of terms, total, ``ordinals`` and ``counts``; the whole
    language, if it is there, has no source. Yields source, other source or None, ordinal, value.
    """
    share, counts = [], []
    for _, _, size, total, ordinals, found in rows:
        own = np.zeros(size, np.int64)
        if ordinals:
            own[np.frombuffer(ordinals, np.int64)] = np.frombuffer(found, np.int64)
        counts.append(own)
        share.append(shares(own, max(total, 1)))
    first = int(rows[0][0] is None)
    sources, blocks = [r[0] for r in rows], [r[1] for r in rows]
    if first:
        for k in range(1, len(rows)):
            at = np.flatnonzero((counts[k] > 0) & (share[k] > share[0]))
            value = (share[k][at] - share[0][at]) ** 2 // share[0][at]
            for j in np.lexsort((at, -value))[:top].tolist():
                yield sources[k], None, int(at[j]), int(value[j])
    within = len(set(blocks[first:])) == 1 and first
    for k in range(first, len(rows)):
        for j in range(first, len(rows)):
            if k != j and (within or blocks[k] != blocks[j]):
                value = ((share[k] - share[j]) ** 2 // share[j]).sum()
                yield sources[k], sources[j], None, int(value)


def audit(
    docs: DataFrame,
    least_docs: int = 3,
    top: int = 200,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` of each departure.

    A term's share p in a group is one more than the parts per billion that its count plus one is of
    all counts plus ones. The departure of p from q is (p - q)^2 / q, rounded down. Part ``pair``
    sums it over all kept terms, for each other source of the language. Part ``term`` has the ``top``
    terms that a source uses more than its language does. Ranks go by value, then by item.

    Missing texts, languages and sources count as empty ones. A source without terms is compared like
    any other, and where no term is kept all values are 0. Repeated rows count each time, and other
    columns are left out.
    """
    docs = docs.select(*_grouped(docs, lang, source), F.col(text).cast("binary").alias("text"))
    kept = kept_terms(docs, least_docs)
    counts = recount(docs, kept)

    ranges = kept.groupBy("lang", "range").agg(F.count("*").alias("terms"))
    vocabulary = ranges.groupBy("lang").agg(F.sum("terms").alias("vocabulary"))
    groups = docs.select("lang", "source").distinct()
    blocks = groups.groupBy("lang").agg(
        F.ceil(F.count("*") / SOURCES_IN_BLOCK).cast("int").alias("blocks")
    )
    whole = blocks.select("lang", F.lit(None).cast("string").alias("source"))
    totals = counts.groupBy("lang", "source").agg(F.sum("total").alias("total"))
    same_source = lambda a, b: (a["lang"] == b["lang"]) & a["source"].eqNullSafe(b["source"])
    groups = groups.unionAll(whole)
    sized = groups.join(totals, same_source(groups, totals), "left").select(
        groups["lang"], groups["source"], F.coalesce("total", F.lit(0)).alias("total")
    )
    sized = (
        sized.join(vocabulary, "lang", "left")
        .join(blocks, "lang")
        .withColumn("total", F.col("total") + F.coalesce("vocabulary", F.lit(0)))
        .withColumn("block", F.pmod(F.xxhash64("source"), "blocks").cast("int"))
    )
    # A block meets itself and each other one; the whole language meets each block once.
    tiles = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda k: F.when(F.col("source").isNull(), F.struct(k.alias("a"), k.alias("b"))).otherwise(
            F.struct(F.least(k, "block").alias("a"), F.greatest(k, "block").alias("b"))
        ),
    )
    grid = (
        sized.withColumn("tiles", tiles)
        .join(ranges, "lang", "left")
        .withColumn("range", F.coalesce("range", F.lit(-1)))
    )
    same = same_source(grid, counts) & (grid["range"] == counts["range"])
    found = (
        grid.join(counts, same, "left")
        .select(
            grid["lang"], grid["range"], F.explode("tiles").alias("tile"), grid["source"], "block",
            F.coalesce("terms", F.lit(0)).alias("terms"), grid["total"], "ordinals", "counts",
        )
        .repartition("lang", "range", "tile")
        .sortWithinPartitions("lang", "range", "tile", "source")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        for (of, k, _), tile in groupby(rows, lambda r: (r[0], r[1], tuple(r[2].values()))):
            result = list(_compare([row[3:] for row in tile], top))
            if result:
                own, other, ordinal, value = zip(*result)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([of] * len(own), pa.string()),
                        pa.array([k] * len(own), pa.int32()),
                        pa.array(own, pa.string()),
                        pa.array(other, pa.string()),
                        pa.array(ordinal, pa.int32()),
                        pa.array(value, pa.int64()),
                    ],
                    names=["lang", "range", "source", "other", "ordinal", "value"],
                )

    found = stored(
        found.mapInArrow(
            compare,
            "lang string, range int, source string, other string, ordinal int, value long",
        ),
        "departures",
    )
    of_group = Window.partitionBy("lang", "source")
    pairs = (
        found.where("ordinal is null")
        .groupBy("lang", "source", F.col("other").alias("item"))
        .agg(F.sum("value").alias("value"))
        .withColumn("rank", F.row_number().over(of_group.orderBy(F.desc("value"), "item")))
    )
    by_ordinal = F.row_number().over(of_group.orderBy(F.desc("value"), "range", "ordinal"))
    terms = (
        found.where("ordinal is not null")
        .withColumn("rank", by_ordinal)
        .where(F.col("rank") <= top)
        .join(kept, ["lang", "range", "ordinal"])
        .withColumn("item", F.col("term").cast("string"))
    )
    columns = ["item", "value", "rank"]
    return pairs.select("lang", "source", F.lit("pair").alias("part"), *columns).unionAll(
        terms.select("lang", "source", F.lit("term").alias("part"), *columns)
    )
