"""Grading of texts by ordinal regression: one score for each text, and thresholds in order between the grades.

The score adds up weights of the text's hashed words and byte triples. The chance of a grade above k is the logistic function
of the score less the k-th threshold, so all grades share the weights.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import map_rows, texts
from .words import LOWER, distinct, mixed, spans, to_bytes, word_hashes

FEATURE_BITS = 18
#: At most about so many rated documents are used to fit the weights.
SAMPLE = 8_000


def features(text: bytes | None) -> np.ndarray:
    """Places of the text's distinct words and byte triples among the weights."""
    data = to_bytes(text)
    lower = LOWER[data]
    wide = data.astype(np.uint64)
    triples = distinct((wide[:-2] << np.uint64(16)) | (wide[1:-1] << np.uint64(8)) | wide[2:])
    keys = np.concatenate([distinct(word_hashes(lower, *spans(lower))), mixed(triples, 1)])
    return distinct(keys >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


class Grader:
    """Fitted weights and thresholds."""

    def __init__(self, grades: int):
        self.weights = np.zeros(1 << FEATURE_BITS)
        self.thresholds = np.linspace(-1, 1, grades - 1)

    def above(self, scores: np.ndarray) -> np.ndarray:
        """For each score, the chances of a grade above each but the last."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -500, 500)))

    def scores(self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.append(self.weights[ids], 0), starts) * (sizes > 0) / np.sqrt(np.maximum(sizes, 1))

    def fit(self, rated: list[tuple[int, np.ndarray]], rounds: int = 12, rate: float = 0.5, seed: int = 1) -> Grader:
        """Stochastic ascent of the likelihood, with steps that shrink for often used weights."""
        rng = np.random.default_rng(seed)
        used, moved = np.full(len(self.weights), 1e-6), np.full(len(self.thresholds), 1e-6)
        for _ in range(rounds):
            order = rng.permutation(len(rated))
            for at in range(0, len(order), 256):
                batch = [rated[i] for i in order[at : at + 256]]
                grade = np.array([g for g, _ in batch])
                sizes = np.array([len(x) for _, x in batch])
                ids, starts = np.concatenate([x for _, x in batch]), np.cumsum(sizes) - sizes
                above = self.above(self.scores(ids, starts, sizes))
                below = np.hstack([np.zeros((len(batch), 1)), 1 - above, np.ones((len(batch), 1))])
                rows = np.arange(len(batch))
                low, high = below[rows, grade], below[rows, grade + 1]
                steps = np.bincount(ids, np.repeat((low + high - 1) / np.sqrt(np.maximum(sizes, 1)), sizes), len(self.weights)) / len(batch)
                used += steps**2
                self.weights += rate * steps / np.sqrt(used)
                slope = np.zeros((len(batch), below.shape[1]))
                slope[rows, grade + 1] += high * (1 - high) / np.maximum(high - low, 1e-9)
                slope[rows, grade] -= low * (1 - low) / np.maximum(high - low, 1e-9)
                push = slope[:, 1:-1].mean(axis=0)
                moved += push**2
                self.thresholds = np.maximum.accumulate(self.thresholds + 0.1 * push / np.sqrt(moved))
        return self


def grade(docs: DataFrame, ratings: DataFrame, grades: int, least: float = 0.5, sample: int = SAMPLE) -> DataFrame:
    """Each document's expected grade and chance of the highest one, after fitting on rated documents.

    `ratings` holds doc_id and grade, from 0 to grades - 1; rows with nulls are not used, and of more than `sample` rated
    documents about so many, chosen by a hash of their ids. A null text counts as empty. Returns one row per row of `docs`:
    doc_id, expected_grade, tail (the chances of at least each grade from 1), selected (that of the highest is `least` or
    more).
    """
    ratings = ratings.select("doc_id", "grade").dropna()
    share = min(1.0, sample / max(1, ratings.count()))
    chosen = ratings.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).limit(2 * sample)
    rated = texts(docs).join(F.broadcast(chosen), "doc_id").select("grade", "text")
    rows = map_rows(rated, lambda grade, text: [(grade, features(text).tobytes())], "grade int, features binary").collect()
    rows = sorted((r[0], bytes(r[1])) for r in rows)
    model = docs.sparkSession.sparkContext.broadcast(Grader(grades).fit([(g, np.frombuffer(x, dtype=np.int32)) for g, x in rows]))

    def judge(doc_id: int, text: bytes | None):
        ids = features(text)
        tail = model.value.above(model.value.scores(ids, np.zeros(1, dtype=np.int64), np.array([len(ids)])))[0]
        yield doc_id, float(tail.sum()), tail.tolist(), bool(tail[-1] >= least)

    return map_rows(texts(docs), judge, "doc_id long, expected_grade double, tail array<double>, selected boolean")
