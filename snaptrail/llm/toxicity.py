"""Toxicity scores from a support vector machine over a subsequence string kernel.

Two strings are alike when they share subsequences of four symbols. Between neighbouring
symbols one other symbol may stand, at a discount, so ``i.d.i.o.t`` still resembles ``idiot``
and a stem is recognised under any ending. The kernel compares a sentence with a bounded set of
landmark words (Nyström approximation); a linear machine on those similarities separates
insulting sentences from others.

Because the kernel is a sum over shared subsequences, the trained machine folds into one table
with a weight per subsequence. Scoring a text is then a lookup for each of its positions: every
byte of every text is read, at a cost that doesn't depend on the number of landmarks.

Labels belong to documents. The sentence that speaks most for a toxic document stands for it in
training, chosen anew after each fit.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GAP_WEIGHT = 0.6
LANDMARKS = 400
WINDOW = 12
ROUNDS = 3
FEATURES = 1 << 20


def _symbols() -> np.ndarray:
    """One of 32 symbols per UTF-8 byte: a letter, part of a non-ASCII letter, or anything else."""
    table = np.zeros(256, np.int32)
    for k in range(26):
        table[ord("a") + k] = table[ord("A") + k] = k + 1
    table[128:192] = 28 + np.arange(64) % 4
    table[192:] = 27
    return table


SYMBOLS = _symbols()
ENDS = np.isin(np.arange(256), list(b".!?"))
BLANKS = np.isin(np.arange(256), list(b" \t\n\r"))


def subsequences(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """For each way to leave gaps: their number, and the subsequence starting at each byte."""
    n = len(text)
    symbols = np.zeros(n + 8, np.int32)
    symbols[:n] = SYMBOLS[np.frombuffer(text, np.uint8)]
    pairs = [(symbols[:-2] << 5) | symbols[1:-1], (symbols[:-2] << 5) | symbols[2:]]
    for first in (0, 1):
        head = pairs[first][:n] << 10
        for middle in (0, 1):
            start = 2 + first + middle
            for last in (0, 1):
                yield first + middle + last, head | pairs[last][start : start + n]


def weigh(text: bytes, weights: np.ndarray) -> np.ndarray:
    """What the subsequences starting at each byte add to the machine's output."""
    total = np.zeros(len(text))
    for gaps, codes in subsequences(text):
        total += GAP_WEIGHT**gaps * weights[codes]
    return total


def sentence_outputs(text: bytes, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each sentence its highest output over any ``WINDOW`` bytes, and all such outputs.

    A sentence ends with a full stop before a blank, or with a line break. What is mild in each
    place doesn't add up over a long sentence.
    """
    raw = np.frombuffer(text + b" ", np.uint8)
    cut = (raw[:-1] == 10) | (ENDS[raw[:-1]] & BLANKS[raw[1:]])
    starts = np.concatenate([[0], np.flatnonzero(cut[:-1]) + 1])
    running = np.concatenate([[0], np.cumsum(weigh(text, weights)), np.zeros(WINDOW - 1)])
    running[len(text) + 1 :] = running[len(text)]
    windows = running[WINDOW:] - running[:-WINDOW]
    return np.maximum.reduceat(windows, starts), windows


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per subsequence, and the line that turns the highest output into log odds."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, text: str | None) -> float:
        raw = (text or "").encode()
        top = sentence_outputs(raw, self.weights)[0].max() if raw else 0.0
        return float(1 / (1 + np.exp(-np.clip(self.slope * top + self.offset, -30, 30))))


def _features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct subsequences of a string and their kernel weights."""
    found = list(subsequences(text))
    codes, place = np.unique(np.concatenate([c for _, c in found]), return_inverse=True)
    worth = np.repeat([GAP_WEIGHT**gaps for gaps, _ in found], len(text))
    keep = codes & (31 << 15) != 0  # a subsequence starts with a letter
    return codes[keep], np.bincount(place, worth)[keep]


def _telling_windows(text: bytes, weights: np.ndarray, sentences: int) -> list[bytes]:
    """The windows that speak most for toxicity in the ``sentences`` likeliest sentences."""
    tops, windows = sentence_outputs(text, weights)
    spots = [int(np.flatnonzero(windows == x)[0]) for x in np.sort(tops)[::-1][:sentences]]
    return [text[k : k + WINDOW + 3] for k in dict.fromkeys(spots)]


def _telling_word(window: bytes, weights: np.ndarray) -> bytes:
    return max(window.lower().split(), key=lambda w: weigh(w, weights).sum(), default=b"")


def _disguised(window: bytes, word: bytes) -> bytes:
    """The window with one character put inside its telling word."""
    at = window.lower().find(word) + (len(word) + 1) // 2
    return window[:at] + b"*" + window[at:]


def _similarities(strings: list[bytes], row: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Kernel values of each string with each landmark; ``row`` finds a subsequence's row."""
    out = np.zeros((len(strings), landmarks.shape[1]))
    for k, text in enumerate(strings):
        codes, worth = _features(text)
        known = row[codes] >= 0
        out[k] = worth[known] @ landmarks[row[codes[known]]]
    return out


def _separate(inputs: np.ndarray, sides: np.ndarray, ridge: float = 12.0) -> np.ndarray:
    """A linear machine with squared hinge loss, fitted by Newton steps; the last entry is
    its offset. Both sides weigh the same."""
    inputs = np.column_stack([inputs, np.ones(len(inputs))])
    share = np.where(sides > 0, (sides < 0).sum() / max((sides > 0).sum(), 1), 1.0)
    penalty = ridge * np.eye(inputs.shape[1])
    penalty[-1, -1] = 1e-6
    solution = np.zeros(inputs.shape[1])
    for _ in range(20):
        inside = sides * (inputs @ solution) < 1
        part = inputs[inside] * share[inside, None]
        new = np.linalg.solve(part.T @ inputs[inside] + penalty, part.T @ sides[inside])
        if np.allclose(new, solution, atol=1e-6):
            break
        solution = new
    return solution


def _logistic(outputs: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log odds, with labels drawn in a little from 0 and 1."""
    target = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    inputs = np.column_stack([outputs, np.ones(len(outputs))])
    line = np.zeros(2)
    for _ in range(50):
        odds = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        bend = inputs.T @ (inputs * (odds * (1 - odds))[:, None]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, inputs.T @ (target - odds) - 1e-3 * line)
        line += np.clip(step, -5, 5)
    return float(max(line[0], 1e-6)), float(line[1])


def fit(
    texts: list[str | None], toxic: list[bool], totals: tuple[int, int] | None = None
) -> ToxicityModel:
    """Trains on labelled documents. Without both kinds of label every text scores the same.

    ``totals`` counts the clean and the toxic documents that the given ones were picked from. The
    log odds hold for that mix, whatever share of each kind was picked.
    """
    raw = [(t or "").encode() for t in texts]
    toxic = np.array([bool(x) and len(t) > 0 for x, t in zip(toxic, raw)], bool)
    if not toxic.any() or toxic.all():
        return ToxicityModel(np.zeros(FEATURES), 1.0, 3.0 if toxic.any() else -3.0)

    # Every fourth document of each kind is kept back to turn outputs into log odds.
    place = np.where(toxic, np.cumsum(toxic), np.cumsum(~toxic))
    kept_back = place % 4 == 0
    if toxic.sum() < 4 or (~toxic).sum() < 4:
        kept_back[:] = False
    learned = [(t, bad) for t, bad, later in zip(raw, toxic, kept_back) if not later]

    # Where to start: subsequences that clearly more toxic documents hold than others.
    seen = np.zeros((2, FEATURES))
    for text, bad in learned:
        seen[int(bad), np.unique(next(subsequences(text))[1])] += 1
    sizes = np.array([sum(not bad for _, bad in learned), sum(bad for _, bad in learned)])
    usual_share = (seen.sum(0) + 0.5) / (sizes.sum() + 1)
    spread = np.sqrt(usual_share * (1 - usual_share) * (1 / sizes).sum())
    surprise = (seen[1] / sizes[1] - seen[0] / sizes[0]) / spread
    weights = np.where(surprise > 3, surprise, 0.0)
    weights[: 1 << 15] = 0

    clean = [t for t, bad in learned if not bad and t]
    for _ in range(ROUNDS):
        insults = [_telling_windows(t, weights, 1)[0] for t, bad in learned if bad]
        insults += [_disguised(s, _telling_word(s, weights)) for s in insults]
        others = [w for t in clean for w in _telling_windows(t, weights, 3)]
        telling = Counter(_telling_word(s, weights) for s in insults)
        usual = Counter(w for s in others for w in set(s.lower().split()))
        landmarks = [w for w, _ in telling.most_common(LANDMARKS // 2) if w]
        landmarks += [w for w, _ in usual.most_common(LANDMARKS // 2) if w not in telling]

        parts = [_features(w) for w in landmarks]
        codes = np.unique(np.concatenate([c for c, _ in parts]))
        row = np.full(FEATURES, -1, np.int32)
        row[codes] = np.arange(len(codes))
        table = np.zeros((len(codes), len(landmarks)))
        for k, (own, worth) in enumerate(parts):
            table[row[own], k] = worth
        table /= np.maximum(np.linalg.norm(table, axis=0), 1e-9)
        values, vectors = np.linalg.eigh(table.T @ table)
        solid = values > 1e-6 * values.max()
        root = vectors[:, solid] / np.sqrt(values[solid])

        inputs = _similarities(insults + others, row, table) @ root
        sides = np.repeat([1.0, -1.0], [len(insults), len(others)])
        weights = np.zeros(FEATURES)
        weights[codes] = table @ (root @ _separate(inputs, sides)[:-1])

    tops = np.array([sentence_outputs(t, weights)[0].max() if t else 0.0 for t in raw])
    judged = kept_back if kept_back.any() else ~kept_back
    slope, offset = _logistic(tops[judged], toxic[judged])
    if totals and min(totals) > 0:
        offset += np.log(totals[1] / totals[0] * (~toxic[judged]).sum() / toxic[judged].sum())
    return ToxicityModel(weights, slope, float(offset))


def label_totals(labels: DataFrame, key: str = "doc_id") -> tuple[int, int]:
    """How many documents are labelled clean and toxic; repeated labels count once."""
    known = labels.select(key, F.col("toxic").cast("boolean").alias("toxic")).distinct()
    found = dict(map(tuple, known.groupBy("toxic").count().collect()))
    return found.get(False, 0), found.get(True, 0)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, per_class: int, longest: int, key="doc_id", text="text"
) -> DataFrame:
    """At most ``per_class`` toxic and as many clean documents to learn from, picked by a hash of
    the key; those over ``longest`` characters are passed over. Rows without a label are left out.

    Labels are picked before texts are read, so only the sample's texts leave their tasks.
    """
    known = labels.select(F.col(key).alias("id"), F.col("toxic").cast("boolean").alias("toxic"))
    picked = [
        known.where(F.col("toxic") == bad).distinct().orderBy(F.xxhash64("id"), "id").limit(per_class)
        for bad in (True, False)
    ]
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    found = texts.join(F.broadcast(picked[0].unionByName(picked[1])), "id")
    return found.where(F.length("text") <= longest).limit(2 * per_class)


def score_texts(docs: DataFrame, model: ToxicityModel, key="doc_id", text="text") -> DataFrame:
    """The key and the toxicity, 0 to 1, of each whole text.

    An empty or missing text scores like one without insults. Repeated rows are scored each;
    other columns of ``docs`` are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        ToxicityModel(model.weights.astype(np.float32), model.slope, model.offset)
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(x.as_py()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64())], names=["key", "score"]
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(score, f"key {kind}, score double").withColumnRenamed("key", key)
