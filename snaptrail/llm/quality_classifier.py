"""Quality scores from a few statistics of each text.

Random Fourier features turn the statistics into coordinates in which a linear function is a
Gaussian-kernel one. Ridge regression on those needs only sums over documents, which every
partition adds up by itself. An isotonic curve then turns raw values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrail.llm.common import stored

FEATURES = 128
WIDTH = 3.0
RIDGE = 1e-3
CELLS = 1000

LETTERS = np.array([chr(k).isalpha() or k > 127 for k in range(256)])
CAPITALS = np.isin(np.arange(256), np.arange(65, 91))
MARKS = np.isin(np.arange(256), list(b"#*$%&|<>=~^_{}[]\\@+"))
STOPS = np.isin(np.arange(256), list(b".,;:"))
CALLS = np.isin(np.arange(256), list(b"!?"))


def text_statistics(text: str | None) -> list[float]:
    """Length, word length, kinds of characters, and how much the wording repeats itself."""
    text = text or ""
    raw = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    words = text.split()
    n = max(len(words), 1)
    lines = [x for x in text.split("\n") if x]
    return [
        float(np.log1p(len(words))),
        float(np.log1p(len(text) / n)),
        raw[LETTERS].sum() / max(raw.sum(), 1),
        raw[CAPITALS].sum() / max(raw.sum(), 1),
        min(raw[MARKS].sum() / n, 3.0),
        min(raw[CALLS].sum() / n, 3.0),
        min(raw[STOPS].sum() / n, 3.0),
        len(set(words)) / n,
        len(set(zip(words, words[1:], words[2:]))) / max(n - 2, 1),
        len(set(lines)) / max(len(lines), 1),
    ]


def document_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``features`` of each whole text; an empty or missing text has its own."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_statistics(x.as_py()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.float64()))],
                names=["key", "features"],
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(measure, f"key {kind}, features array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass(frozen=True)
class QualityModel:
    """Scales and directions of the Fourier features, their weights, and the final curve."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    values: np.ndarray
    chances: np.ndarray

    def expand(self, inputs: np.ndarray) -> np.ndarray:
        waves = np.cos((inputs - self.centre) / self.scale @ self.directions + self.phases)
        return np.column_stack([waves * np.sqrt(2 / len(self.phases)), np.ones(len(inputs))])

    def raw(self, inputs: np.ndarray) -> np.ndarray:
        return self.expand(inputs) @ self.weights

    def score(self, inputs: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(inputs), self.values, self.chances)


def isotonic(values: np.ndarray, hits: np.ndarray, counts: np.ndarray):
    """The rising curve nearest to the shares of hits: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for value, hit, count in zip(values, hits, counts):
        pools.append([value * count, hit, count])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    total = np.array(pools)
    return total[:, 0] / total[:, 2], total[:, 1] / total[:, 2]


def fit(examples: DataFrame, seed: int = 7) -> QualityModel:
    """Learns from rows of ``features``, ``label`` (0 or 1) and ``calibrate``.

    Rows with ``calibrate`` set only shape the final curve. Every row counts; what reaches the
    driver is one matrix of fixed size and ``CELLS`` counts. Without any label all texts score 0.5.
    """
    size = len(text_statistics(""))
    spread = examples.select(
        F.count("*"),
        *[F.avg(F.col("features")[k]) for k in range(size)],
        *[F.stddev_pop(F.col("features")[k]) for k in range(size)],
    ).first()
    draw = np.random.default_rng(seed)
    base = QualityModel(
        np.array([x or 0.0 for x in spread[1 : size + 1]]),
        np.array([max(x or 0.0, 1e-3) for x in spread[size + 1 :]]),
        draw.normal(size=(size, FEATURES)) / WIDTH,
        draw.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1),
        np.array([0.0, 1.0]),
        np.array([0.5, 0.5]),
    )
    if not spread[0]:
        return base

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            waves = base.expand(_matrix(batch.column(0)))
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            total += waves.T @ np.column_stack([waves, labels])
        if total.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())],
                names=["cell", "total"],
            )

    rows = examples.select("features", F.col("label").cast("double").alias("label"), "calibrate")
    learned = rows.where("not calibrate").drop("calibrate")
    sums = learned.mapInArrow(add_up, "cell int, total double").groupBy("cell").agg(F.sum("total"))
    normal = np.zeros((FEATURES + 1, FEATURES + 2))
    for cell, total in sums.collect():
        normal.ravel()[cell] = total
    ridge = RIDGE * max(normal[-1, -2], 1.0) * np.eye(FEATURES + 1) / FEATURES
    model = QualityModel(
        **{**vars(base), "weights": np.linalg.solve(normal[:, :-1] + ridge, normal[:, -1])}
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = model.raw(_matrix(batch.column(0)))
            cells = np.clip((raw + 0.5) * CELLS / 2, 0, CELLS - 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells), batch.column(1)], names=["cell", "label"]
            )

    kept_back = rows.where("calibrate").drop("calibrate")
    counts = (
        kept_back.mapInArrow(place, "cell int, label double")
        .groupBy("cell")
        .agg(F.sum("label"), F.count("*"))
        .collect()
    )
    if not counts:
        return QualityModel(**{**vars(model), "chances": np.array([0.0, 1.0])})
    cells, hits, sizes = np.array(sorted(map(tuple, counts)), float).T
    values, chances = isotonic((cells + 0.5) * 2 / CELLS - 0.5, hits, sizes)
    return QualityModel(**{**vars(model), "values": values, "chances": chances})


def score_statistics(statistics: DataFrame, model: QualityModel) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(_matrix(batch.column(1))) if len(batch) else []
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64())], names=["key", "score"]
            )

    kind = statistics.schema["key"].dataType.simpleString()
    return statistics.select("key", "features").mapInArrow(score, f"key {kind}, score double")


def score_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The key and the chance, 0 to 1, that each whole text is of good quality.

    ``labels`` holds the key, ``quality`` (0, 1 or missing) and ``calibrate``. Texts are read
    once; repeated rows are scored each, and other columns of ``docs`` are left out.
    """
    statistics = stored(document_statistics(docs, key, text), "text-statistics")
    known = labels.where("quality is not null").select(
        F.col(key).alias("key"), F.col("quality").alias("label"), "calibrate"
    )
    model = fit(statistics.join(known, "key"))
    return score_statistics(statistics, model).withColumnRenamed("key", key)


def learn(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text"
) -> QualityModel | None:
    """Fits a model on every labelled text of ``docs``; nothing without both good and poor ones.

    ``labels`` is as in ``score_quality``. If the rows to learn from or those to calibrate with
    lack one kind, all of them are learned from and the raw values stay as they are.
    """
    known = labels.where("quality is not null").select(
        F.col(key).alias("key"), F.col("quality").cast("int").alias("label"), "calibrate"
    )
    examples = stored(document_statistics(docs, key, text).join(known, "key"), "labelled-statistics")
    kinds = examples.select("label", "calibrate").distinct().collect()
    if len({r["label"] for r in kinds}) < 2:
        return None
    if len(kinds) < 4:
        examples = examples.withColumn("calibrate", F.lit(False))
    return fit(examples)


def keep_good(docs: DataFrame, model: QualityModel, least: float, text: str = "text") -> DataFrame:
    """The rows whose whole text scores at least ``least``, each judged by itself."""

    @F.arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        found = np.array([text_statistics(x.as_py()) for x in texts])
        return pa.array(model.score(found) >= least if len(found) else [], pa.bool_())

    return docs.where(good(F.col(text)))
