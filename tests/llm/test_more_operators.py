"""Source divergence, best-fit packing and periodic runs against plain versions of them."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snaptrail.llm import best_fit, divergence, jobs, periodic_runs
from snaptrail.llm.common import table

SCHEMA = "doc_id long, text string, lang string, source string, term string, length int, key string"

# Made up for these tests: missing, empty, repeated, very long and deliberately odd texts.
TEXTS = [
    None,
    "",
    " \n ",
    "the cat sat on the mat. The CAT sat",
    "the cat sat on the mat. The CAT sat",
    "Äpfel und Birnen, naïve 日本語 x1y2",
    "no no no no no no no, yes",
    "a b c " * 5 + "a b",
    "word " * 3000,
    " ".join(f"w{k % 997}" for k in range(6000)),
    "two  blanks \t and a tab\x1cmark <|endoftext|> it's",
]


@pytest.fixture(scope="module")
def docs(spark):
    langs, sources = ["en", "en", None, "de"], ["web", None, "books", "web", "news"]
    rows = [
        (k, TEXTS[k % len(TEXTS)], langs[k % 4], sources[k % 5], "t", 1, "k")
        for k in range(4 * len(TEXTS))
    ]
    rows.append((900, "", "xx", "alone", "t", 1, "k"))
    rows += [(901, None, "yy", s, "t", 1, "k") for s in ("b", "a", "a")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_audit(rows, least=3, top=200):
    """Every group and term compared one by one."""
    docs = defaultdict(Counter)
    found = defaultdict(Counter)
    for text, lang, source in rows:
        lang, source, text = lang or "", source or "", text or ""
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        docs[lang].update(set(terms))
        found[lang, source].update(terms)
    out = set()
    for lang, used in docs.items():
        kept = sorted((t for t, n in used.items() if n >= least), key=str.encode)
        groups = {s: c for (of, s), c in found.items() if of == lang}
        whole = Counter()
        for c in groups.values():
            whole.update(c)

        def share(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        shares, q = {s: share(c) for s, c in groups.items()}, share(whole)
        for s, p in shares.items():
            others = [
                (-sum((p[t] - r[t]) ** 2 // r[t] for t in kept), o.encode(), o)
                for o, r in shares.items()
                if o != s
            ]
            own = [
                (-((p[t] - q[t]) ** 2 // q[t]), t.encode(), t)
                for t in kept
                if groups[s][t] and p[t] > q[t]
            ]
            for part, items in (("pair", sorted(others)), ("term", sorted(own)[:top])):
                out |= {(lang, s, part, i, -v, k) for k, (v, _, i) in enumerate(items, 1)}
    return out


def test_divergence_equals_plain_version(spark, docs, nothing, small, monkeypatch):
    rows = [(r.text, r.lang, r.source) for r in docs.collect()]
    got = [tuple(r) for r in divergence.audit(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_audit(rows)
    assert divergence.audit(nothing).count() == 0

    # Many ranges and blocks, and counts that are passed on before a task ends.
    monkeypatch.setattr(divergence, "TERMS_IN_RANGE", 300)
    monkeypatch.setattr(divergence, "SOURCES_IN_BLOCK", 3)
    monkeypatch.setattr(divergence, "COUNTED_AT_ONCE", 5000)
    stored = table(spark, small, "documents")
    rows = [(r.text, r.lang, r.source) for r in stored.collect()]
    got = [tuple(r) for r in divergence.audit(stored, top=20).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_audit(rows, top=20)


def test_transducer_numbers_terms_in_order():
    terms = sorted({"ab", "abc", "b", "bab", "babc", "é", "日", "abcabc"}, key=str.encode)
    found = divergence.Transducer(t.encode() for t in terms)
    asked = [t.encode() for t in terms] + [b"a", b"ba", b"abcabcabc", b"z", "日本".encode()]
    assert found.ordinals(asked).tolist() == [*range(len(terms)), -1, -1, -1, -1, -1]
    assert divergence.Transducer([]).ordinals([b"a"]).tolist() == [-1]
    # Shared endings share states: ten words of one shape need no more states than one of them.
    alike = divergence.Transducer(b"%dend" % k for k in range(10))
    assert len(alike.ends) == 5


def test_shares_are_exact_for_huge_counts():
    counts = [0, 1, 10**12, 5 * 10**14]
    total = sum(counts) + len(counts)
    want = [1 + 10**9 * (c + 1) // total for c in counts]
    assert divergence.shares(np.array(counts), total).tolist() == want


def test_best_fit_packing(spark, docs, nothing, small):
    file = jobs.tokenizer_file(jobs.ENGLISH_RANKS)
    plain = Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    both = docs.select("doc_id", "text").unionAll(table(spark, small, "documents").selectExpr("doc_id + 1000", "text"))
    texts = defaultdict(list)
    for r in both.collect():
        ids = plain.encode(r.text or "", add_special_tokens=False).ids + [2]
        texts[r.doc_id].append(ids)
    by_doc, sequences = defaultdict(list), defaultdict(list)
    for r in best_fit.pack_best_fit(both, file, jobs.SPLIT_PATTERN).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        by_doc[r.doc_id].append((r.piece, r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for key, copies in texts.items():
        want = []
        for ids in copies:
            starts = [0, *range(len(ids) % 1024 or 1024, len(ids), 1024)]
            want += [(k, a, ids[a:b]) for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
        assert sorted(by_doc[key]) == sorted(want)
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024
    total = sum(n for pieces in sequences.values() for _, n in pieces)
    assert len(sequences) <= 1.03 * total / 1024 + 1
    assert best_fit.pack_best_fit(nothing, file, jobs.SPLIT_PATTERN).count() == 0


def test_best_fit_equals_one_document_at_a_time():
    """As many sequences as when each document in turn takes the tightest gap."""
    chance = random.Random(5)
    for most in (5, 100, 1024):
        sizes = sorted((chance.randint(1, most) for _ in range(3000)), reverse=True)
        gaps = []
        for size in sizes:
            fitting = [g for g in gaps if g >= size]
            gap = min(fitting, default=1024)
            if fitting:
                gaps.remove(gap)
            gaps.append(gap - size)
        runs = best_fit.best_fit(Counter(sizes), 1024)
        filled = Counter()
        for size, n in Counter(sizes).items():
            own = runs[runs[:, 0] == size]
            for rank in range(n):
                _, start, first, each, _ = own[own[:, 1] <= rank][-1]
                filled[first + (rank - start) // each] += size
        assert sorted(1024 - v for v in filled.values()) == sorted(gaps)


def plain_runs(words):
    """Every period tried at every place."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted((a, b - a, q) for (a, b), q in found.items())


def test_runs_equal_plain_version():
    chance = random.Random(7)
    for _ in range(1500):
        texts = []
        for _ in range(chance.randint(1, 4)):
            kinds = chance.choice([1, 2, 3, 5, 30])
            pick = lambda n: [b"%d" % chance.randrange(kinds) for _ in range(n)]
            words = pick(chance.randint(0, 30))
            for _ in range(chance.randint(0, 2)):
                words += (pick(chance.randint(1, 9)) * 9)[: chance.randint(1, 60)]
            texts.append(words)
        found = periodic_runs.runs_of_texts(texts)
        for k, words in enumerate(texts):
            assert sorted(found.get(k, [])) == plain_runs(words)


def test_found_runs_and_folded_texts(docs, nothing):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in periodic_runs.find_runs(docs).collect():
        words = re.findall("[^\x20\x09-\x0d]+", texts[r.doc_id])
        runs = [tuple(x) for x in r.runs]
        if len(words) < 200:
            assert runs == plain_runs(words)
        gone = {i for a, n, q in runs for i in range(a + q, a + n)}
        assert r.folded == " ".join(w for i, w in enumerate(words) if i not in gone)
    whole = periodic_runs.find_runs(docs).where(F.col("doc_id").isin(8, 9)).orderBy("doc_id").collect()
    assert [[tuple(x) for x in r.runs] for r in whole] == [[(0, 3000, 1)], [(0, 6000, 997)]]
    assert whole[0].folded == "word"
    assert periodic_runs.find_runs(nothing).count() == 0
    digests = jobs.run_digests(docs).where("doc_id = 7").first()
    assert (digests.n_runs, digests.start, digests.length, digests.period) == (1, 0, 17, 3)
    assert digests.exponent_milli == 5666
