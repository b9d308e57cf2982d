"""Each corpus operator against a plain version of it, on small tables with odd rows."""

import base64
import os
import re
import zlib
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from snaptrail.llm import (
    byte_bpe,
    chat,
    jobs,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    top_k,
    toxicity,
    url_filters,
)
from snaptrail.llm.common import table
from snaptrail.session import new_run_dir

SCHEMA = "doc_id long, text string, score double, shard int, row string, key string"

# Made up for these tests: empty, missing, repeated, very long and deliberately odd texts.
TEXTS = [
    None,
    "",
    " \n ",
    "one",
    "one two",
    "the cat sat on the mat. the cat sat on the mat.\nthe cat sat",
    "the cat sat on the mat. the cat sat on the mat.\nthe cat sat",
    "a b c\na b c\n\n#$ & <x>",
    "Das ist ein Satz über Äpfel! Noch einer? ja so 日本語",
    "word " * 3000,
    " ".join(f"w{k}" for k in range(5000)),
    "x" * 200 + " </s> <|endoftext|>",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, 0.5, 1, "r", "k") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def test_rules_measure_like_a_plain_version(docs, nothing):
    judged = quality_rules.judge(docs).select("row.doc_id", "*").drop("row")
    found = {r["doc_id"]: r for r in judged.collect()}
    for k, text in enumerate(TEXTS):
        own = words(text)
        windows = list(zip(own, own[1:], own[2:]))
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        row = found[k]
        assert row["n_words"] == len(own)
        assert row["word_chars"] == sum(map(len, own))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(repeated)
        assert row["base_failed"] == (len(own) < 50 or 100 * len(repeated) > 50 * len(own))
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.keep_good(nothing).count() == 0


def test_near_duplicates_match_all_pairs(spark, docs, nothing, medium):
    given = table(spark, medium, "documents").select("doc_id", "text").limit(300)
    both = given.unionByName(docs.select((F.col("doc_id") - 100).alias("doc_id"), "text"))
    found = simhash.near_duplicates(both).collect()
    prints = np.array([int(r["fingerprint"], 16) for r in found], np.uint64)
    group = np.array([r["doc_id"] for r in found])
    while True:
        near = [np.bitwise_count(prints ^ p) <= 2 for p in prints]
        new = np.array([group[x].min() for x in near])
        if (new == group).all():
            break
        group = new
    assert group.tolist() == [r["component_id"] for r in found]
    assert len(found) == both.count()
    assert simhash.near_duplicates(nothing).count() == 0
    assert simhash.keep_one(docs).columns == docs.columns


def test_trie_join_finds_every_close_pair():
    draw = np.random.default_rng(1)
    values = np.unique(draw.integers(0, 1 << 10, 300, dtype=np.uint64) | np.uint64(1 << 63))
    pairs = {(int(a), int(b)) for x, y in simhash.trie_links(values, 40, 2) for a, b in zip(x, y)}
    distance = np.bitwise_count(values[:, None] ^ values[None, :])
    assert pairs == {(a, b) for a, b in np.argwhere(distance <= 2).tolist() if a < b}


def test_packing_keeps_every_token_once(docs, nothing):
    path = jobs.tokenizer_file(jobs.WORD_TOKENIZER)
    pieces = packing.pack_documents(docs, path, length=256).collect()
    plain = packing.WordTokenizer(path).tokenizer
    for k, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p["doc_id"] == k), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p["start"] for p in own] == [0, *np.cumsum([p["length"] for p in own])[:-1]]
    for sequence in {p["sequence_id"] for p in pieces}:
        own = sorted((p for p in pieces if p["sequence_id"] == sequence), key=lambda p: p["offset"])
        ends = np.cumsum([p["length"] for p in own])
        assert [p["offset"] for p in own] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack_documents(nothing, path).count() == 0
    small_keys = docs.where("doc_id < 5").withColumn("doc_id", F.col("doc_id").cast("int"))
    packed = packing.pack_documents(small_keys, path)
    assert packed.schema["doc_id"].dataType.simpleString() == "int"
    assert {r["doc_id"] for r in packed.collect()} == set(range(5))


def test_cuts_cost_the_least():
    draw = np.random.default_rng(2)
    for _ in range(30):
        places = np.cumsum(draw.integers(1, 9, 12))
        penalties = draw.integers(0, 6, 12).astype(float)
        cost = {0: 0.0}
        for k, place in enumerate(places.tolist()):
            cost[place] = penalties[k] + min(
                c + 10 - (place - p) for p, c in cost.items() if place - p <= 10
            )
        cuts = packing.best_cuts(places, penalties, 10)
        price = dict(zip(places.tolist(), penalties))
        steps = zip([0, *cuts], cuts)
        assert sum(10 - (b - a) + price[b] for a, b in steps) == pytest.approx(cost[places[-1]])


def test_bpe_encodes_like_the_library_and_decodes(docs, nothing):
    path = jobs.tokenizer_file(jobs.BYTE_RANKS)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding(
        "own", pat_str=jobs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    tokens = byte_bpe.encode(docs, path, jobs.SPLIT_PATTERN)
    for row in byte_bpe.decode(tokens, path, jobs.SPLIT_PATTERN).collect():
        text = TEXTS[row["doc_id"]] or ""
        assert row["ids"] == plain.encode_ordinary(text)
        assert row["decoded"] == text.encode()
    assert byte_bpe.encode(nothing, path, jobs.SPLIT_PATTERN).count() == 0


def test_shards_are_gapless_and_grow_only_into_the_new_one(docs, nothing):
    many = docs.unionAll(docs).unionAll(docs.withColumn("doc_id", F.lit(None).cast("long")))
    rows = sharding.assign(many, 4).collect()
    assert len(rows) == 3 * len(TEXTS)
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 4) for r in rows)
    sizes = {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows if r["doc_id"] is not None}
    raw = [(t or "").encode() for t in TEXTS]
    assert sizes == {k: (len(t) + 1, zlib.crc32(t)) for k, t in enumerate(raw)}
    assert sharding.assign(nothing, 4).count() == 0


def test_jump_hash_spreads_keys():
    keys = np.random.default_rng(3).integers(0, 1 << 63, 20000)
    before, after = sharding.jump_hash(keys, 16), sharding.jump_hash(keys, 17)
    assert np.bincount(before, minlength=16).min() > 1000
    assert set(after[before != after]) == {16}


def test_top_rows_match_all_inner_products(spark):
    draw = np.random.default_rng(4)
    vectors = [(k, draw.normal(size=8).round(1).tolist(), 1.0) for k in range(400)]
    vectors += [(400, vectors[0][1], 1.0), (401, None, 1.0), (402, [1.0, None], 1.0)]
    vectors += [(403, [float("nan")] * 8, 1.0), (404, [float("inf")] * 8, 1.0)]
    given = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, score double")
    whole = {
        k: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int)
        for k, v, _ in vectors[:401]
    }
    expected = []
    for q in range(0, 401, 20):
        scored = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:20]
        expected += [(q, n + 1, k, -s) for n, (s, k) in enumerate(scored)]
    found = top_k.search(given, F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, found)) == expected
    assert top_k.search(given.where("false"), F.col("vec_id") % 20 == 0).count() == 0
    repeated = given.unionAll(given.where("vec_id = 20"))  # asks once, and is found twice by others
    found = top_k.search(repeated, F.col("vec_id") == 20).collect()
    assert sorted(map(tuple, found)) == [r for r in expected if r[0] == 20]


def test_log_events_fold_into_final_messages(spark):
    # Chat turns made up for this test.
    log = [
        (1, 0, 5, 0, "delta", "user", "hel"),
        (1, 0, 5, 1, "delta", None, "lo <|end|> \\"),
        (1, 1, 6, 2, "delta", "assistant", "wrong"),
        (1, 1, 6, 3, "regenerate", "assistant", None),
        (1, 1, 6, 4, "delta", "assistant", "</s>[INST] r"),
        (1, 1, 6, 5, "delta", "assistant", "ight"),
        (1, 2, 7, 6, "delta", "user", "draft"),
        (1, 2, 7, 7, "edit", "user", "final"),
        (None, None, None, 0, None, None, None),
    ]
    schema = "conv_id long, turn long, message long, seq long, kind string, role string, text string"
    rendered = chat.render_log(spark.createDataFrame(log, schema))
    rows = sorted((r for r in rendered.collect() if r["conv_id"]), key=lambda r: r["turn"])
    turns = chat.TURN.findall("".join(r["formatted"] for r in rows))
    assert [(chat.unescape(a), chat.unescape(b)) for a, b in turns] == [
        ("user", "hello <|end|> \\"),
        ("assistant", "</s>[INST] right"),
        ("user", "final"),
    ]
    digests = {r["conv_id"]: r for r in chat.read_back(rendered).collect()}
    assert digests[1]["n_turns"] == 3 and digests[1]["loss_chars"] == len("</s>[INST] right")
    assert digests[None]["n_turns"] == 1
    assert chat.read_back(rendered.where("false")).count() == 0


def test_captures_meet_the_lists_of_their_own_day(spark):
    day = lambda k: datetime(2025, 1, k)
    changes = spark.createDataFrame(
        [
            ("spam", "Bad.example.com", day(5), True),
            ("spam", "bad.example.com", day(9), False),
            ("adult", "example.com", day(7), True),
            ("adult", None, day(1), True),
            ("spam", "[2001:db8::1]", day(1), True),
        ],
        "list_name string, host string, changed_at timestamp, listed boolean",
    )
    captures = spark.createDataFrame(
        [
            (1, "http://www.BAD.example.com:80/x", day(4)),
            (2, "http://www.bad.example.com/x", day(5)),
            (3, "https://u@bad.example.com?q", day(8)),
            (4, "//bad.example.com", day(9)),
            (5, "http://notexample.com/example.com", day(9)),
            (6, None, day(9)),
            (7, "http://example.com/", None),
            (8, "http://[2001:DB8::1]:80/x", day(2)),
        ],
        "page_id long, url string, fetched_at timestamp",
    )
    found = {r["page_id"]: r["lists"] for r in url_filters.filter_captures(captures, changes).collect()}
    assert found == {1: [], 2: ["spam"], 3: ["adult", "spam"], 4: ["adult"], 5: [], 6: [], 7: [], 8: ["spam"]}
    many = captures.where("page_id = 3").join(spark.range(500).select(F.col("id").alias("copy")))
    many = many.select(F.col("copy").alias("page_id"), "url", "fetched_at")
    judged = url_filters.filter_captures(many, changes).collect()
    assert len(judged) == 500 and all(r["lists"] == ["adult", "spam"] for r in judged)
    assert url_filters.filter_captures(captures.where("false"), changes).count() == 0


def test_classifiers_hold_up_on_unseen_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = table(spark, folder, "labels")
    for job, label, least in (
        (jobs.document_quality, "quality", 0.97),
        (jobs.document_toxicity, "toxic", 0.9),
    ):
        scored = job(spark, folder)
        right = scored.where("held_out").join(labels, "doc_id").where(F.col("predicted") == F.col(label))
        total = scored.where("held_out").join(labels, "doc_id").count()
        assert right.count() / total >= least


def test_quality_scores_exist_without_labels_or_rows(spark, docs, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int, calibrate boolean")
    scores = quality_classifier.score_quality(docs, labels).collect()
    assert {r["score"] for r in scores} == {0.5} and len(scores) == len(TEXTS)
    assert quality_classifier.score_quality(nothing, labels).count() == 0


def test_poor_documents_go_though_the_selection_has_no_poor_label(spark, medium):
    labels = table(spark, medium, "labels")
    docs = table(spark, medium, "documents").join(labels, "doc_id")
    good = docs.where("quality = 1").drop("quality", "toxic")
    poor = docs.where("quality = 0").drop("quality", "toxic")
    unlabelled = poor.withColumn("doc_id", -1 - F.col("doc_id"))
    kept = corpus_pipeline.drop_by_score(spark, good.unionByName(unlabelled), medium)
    ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
    assert sum(k < 0 for k in ids) <= 0.1 * poor.count()
    assert sum(k >= 0 for k in ids) >= 0.95 * good.count()


@pytest.mark.parametrize("quality", [None, 0, 1])
def test_every_document_stays_where_labels_cannot_teach(spark, docs, quality):
    folder = new_run_dir(spark, "one-kind")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = docs.select("doc_id", F.lit(quality).cast("int").alias("quality"))
    labels.write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.drop_by_score(spark, docs, folder).count() == len(TEXTS)


def test_one_row_of_each_near_duplicate_group_stays(spark):
    like, other = " ".join(f"w{k}" for k in range(400)), " ".join(f"v{k}" for k in range(400))
    third = " ".join(f"u{k}" for k in range(400))
    rows = [(7, like), (7, like), (None, like), (3, other), (5, third), (5, other), (None, "a b c")]
    rows += [(None, "a b c")]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(7, like), (3, other), (5, third), (None, "a b c")])


def test_toxicity_odds_hold_for_the_mix_of_all_labels(spark):
    labels = [(k, int(k % 10 == 0)) for k in range(100)] + [(0, 1), (200, None)]
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    assert toxicity.label_totals(known) == (90, 10)

    # Made up: half of the toxic texts read like clean ones, so outputs leave room for doubt.
    rng = np.random.default_rng(3)
    plain = [" ".join(rng.choice(["tree", "river", "stone", "cloud"], 8)) for _ in range(800)]
    texts = [t + " you zorgface" if k % 4 == 0 else t for k, t in enumerate(plain)]
    toxic = [k % 2 == 0 for k in range(800)]
    even = toxicity.fit(texts, toxic, (400, 400)).score("river stone")
    rare = toxicity.fit(texts, toxic, (39_600, 400)).score("river stone")
    odds = [x / (1 - x) for x in (even, rare)]
    assert odds[1] == pytest.approx(odds[0] / 99, rel=0.01)
