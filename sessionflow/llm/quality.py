"""Quality of texts from weak labels.

No text is labelled by hand.  ``LABELLERS`` look at one property each and call a text good, bad, or abstain.
They overlap and err, so expectation-maximisation estimates how often each is right, and from that the
probability that a text is good given all its votes.  These probabilities train a logistic scorer on
hashed features, which also judges texts on which the labellers are silent.

Both are fitted on a sample of at most about ``sample`` texts; the scorer then reads every text whole.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sessionflow.llm.buffers import text_bytes, windows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 1 << 10
STEPS = 20
#: words over which repetition is measured at a time, and the fewest from which it says anything
STRETCH = 1000
FEWEST = 10
#: what the bytes of a text count as
UPPER, LOWER, DIGIT, BLANK, STOP, SIGN, HIGH = range(7)
#: property: (good below, bad above)
LABELLERS = {
    "capitals among letters": (0.15, 0.5),
    "signs among characters": (0.02, 0.05),
    "words that repeat the one before": (0.02, 0.3),
    "words per sentence": (40.0, 150.0),
    "repeated words among words of over three letters": (0.5, 0.8),
    "words of over three letters": (0.75, 0.93),
}
PROPERTIES = [*LABELLERS]


def byte_kinds() -> np.ndarray:
    kinds = np.full(256, SIGN, np.uint8)
    kinds[128:] = HIGH
    for kind, characters in ((UPPER, range(65, 91)), (LOWER, range(97, 123)), (DIGIT, range(48, 58)), (BLANK, (*range(9, 14), 32)), (STOP, b".,;:?'-")):
        kinds[list(characters)] = kind
    return kinds


def properties(column: pa.Array) -> np.ndarray:
    """The property that each labeller looks at, texts x labellers."""
    data, offsets = text_bytes(column)
    kinds, counts = byte_kinds(), np.zeros((len(column), 7))
    sentences = np.zeros(len(column))
    for first, end, texts, starts in windows(offsets):
        part = data[first:end]
        kind = kinds[part]
        for k in range(7):
            counts[texts, k] += np.add.reduceat(kind == k, starts, dtype=np.int64)
        sentences[texts] += np.add.reduceat(part == 46, starts, dtype=np.int64)
    out = np.zeros((len(column), len(LABELLERS)))
    letters = counts[:, UPPER] + counts[:, LOWER] + counts[:, HIGH] / 2
    out[:, 0] = counts[:, UPPER] / np.maximum(letters, 1)
    out[:, 1] = counts[:, SIGN] / np.maximum(counts.sum(1), 1)
    for k, text in enumerate(column):
        words = (text.as_py() or "").split()
        long = [w for w in words if len(w) > 3]
        short = sum(len(w) < 4 and w.isalnum() for w in words)
        # of a few words, the share of long ones says nothing
        share = len(long) / (len(long) + short) if len(long) + short >= 20 else np.nan
        out[k, 2:] = sum(map(eq, words, words[1:])) / max(1, len(words)), len(words) / (1 + sentences[k]), repetition(long), share
    return out


def repetition(words: list[str]) -> float:
    """Share of repeated words, averaged over stretches of about ``STRETCH`` words, as it grows with the length of clean texts too.

    Passages that come again beyond a stretch show as repeated runs of four words, which stay rare in clean texts of any length.
    NaN, on which no one votes, for fewer than ``FEWEST`` words.
    """
    if len(words) < FEWEST:
        return np.nan
    pieces = max(1, round(len(words) / STRETCH))
    ends = [k * len(words) // pieces for k in range(pieces + 1)]
    near = sum(1 - len(set(words[a:b])) / (b - a) for a, b in zip(ends, ends[1:])) / pieces
    if pieces == 1:
        return near
    return max(near, 1 - len(set(zip(words, words[1:], words[2:], words[3:]))) / (len(words) - 3))


def votes(values: np.ndarray) -> np.ndarray:
    """1 good, -1 bad, 0 no opinion, 2 nothing to look at."""
    good, bad = np.array([*LABELLERS.values()]).T
    return np.where(np.isnan(values), 2, np.where(values < good, 1, np.where(values > bad, -1, 0)))


def posteriors(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability of good for each pattern of votes, by expectation-maximisation.

    A labeller's accuracy is how often it votes what on good and on bad texts, silence included, as most labellers
    know one fault and say little of texts without it.  Where it has nothing to look at, it does not count.  It starts from the texts on which no labeller votes bad.
    """
    good = np.where((patterns < 0).any(1), 0.1, 0.9)
    for _ in range(STEPS):
        odds = np.log((counts * good).sum() + 1) - np.log((counts * (1 - good)).sum() + 1)
        for vote in (-1, 0, 1):
            same = patterns == vote
            for_good, for_bad = (((counts * p)[:, None] * same).sum(0) + 1 for p in (good, 1 - good))
            odds = odds + (same * (np.log(for_good / ((counts * good).sum() + 3)) - np.log(for_bad / ((counts * (1 - good)).sum() + 3)))).sum(1)
        good = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return good


def bucket(name: str) -> int:
    return xxhash.xxh32_intdigest(name) % BUCKETS


def hashed_features(values: np.ndarray) -> np.ndarray:
    """Buckets of the features of each text: every property by its range, and pairs of these.  NaN is a range of its own."""
    good, bad = np.array([*LABELLERS.values()]).T
    level = np.nan_to_num(np.clip(np.floor(4 * (values - good) / (bad - good)), -2, 5), nan=6).astype(int)
    names = {}

    def hashed(k: int, a: int, m: int = -1, b: int = 0) -> int:
        key = k, a, m, b
        if key not in names:
            names[key] = bucket(f"{k}:{a}|{m}:{b}")
        return names[key]

    single = [[hashed(k, a) for a in level[:, k].tolist()] for k in range(len(PROPERTIES))]
    pairs = [[hashed(k, a, m, b) for a, b in zip(level[:, k].tolist(), level[:, m].tolist())] for k in range(len(PROPERTIES)) for m in range(k)]
    return np.array(single + pairs, np.int64).T.reshape(len(values), -1)


def fit_scorer(features: np.ndarray, good: np.ndarray, rounds: int = 300, rate: float = 0.5, decay: float = 1e-4) -> np.ndarray:
    """Weights of the buckets, and last the constant, by gradient descent on the logistic loss against probabilities."""
    weights = np.zeros(BUCKETS + 1)
    for _ in range(rounds):
        off = scores(weights, features) - good
        gradient = np.bincount(features.ravel(), np.repeat(off, features.shape[1]), BUCKETS) / len(good)
        weights[:-1] -= rate * (gradient + decay * weights[:-1])
        weights[-1] -= rate * off.mean()
    return weights


def scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[features].sum(1) + weights[-1], -500, 500)))


def train(docs: DataFrame, id_column: str, text_column: str, sample: int) -> np.ndarray:
    """Weights of the scorer from the texts whose id has the smallest hashes."""
    share = min(1.0, sample / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 20)) < share * (1 << 20)).select(text_column)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(list(properties(batch.column(0))), pa.list_(pa.float64()))], ["values"])

    rows = chosen.mapInArrow(measure, "values array<double>").toPandas()["values"]
    if not len(rows):
        return np.zeros(BUCKETS + 1)
    values = np.stack(rows.to_list())
    patterns, which, counts = np.unique(votes(values), axis=0, return_inverse=True, return_counts=True)
    return fit_scorer(hashed_features(values), posteriors(patterns, counts)[which.ravel()])


def score_quality(docs: DataFrame, sample: int = 20_000, id_column: str = "doc_id", text_column: str = "text", score_column: str = "quality") -> DataFrame:
    """The input rows with ``score_column`` added, the probability that the text is good.

    A null text counts as empty.  An input column of that name is replaced.
    """
    weights = docs.sparkSession.sparkContext.broadcast(train(docs, id_column, text_column, sample))
    docs = docs.drop(score_column)
    place = docs.columns.index(text_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = scores(weights.value, hashed_features(properties(batch.column(place))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*batch.schema.names, score_column])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(score_column, DoubleType())]))
