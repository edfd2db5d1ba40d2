"""Text quality on a graded scale: a cumulative-link model over hashed words and word shapes.

One weight vector scores a text, and ordered thresholds cut the score into grades:
``P(grade > k) = sigmoid(score - threshold[k])``. All grades share the weights, so a rare grade
learns from its neighbours.
"""

from __future__ import annotations

import operator
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.work import held_out

BUCKETS = 1024
SAMPLE_ROWS = 8_000
CACHED = 400_000
_RUNS = ((re.compile(r"[^\W\d_]+"), "A"), (re.compile(r"\d+"), "0"))


class TextFeatures:
    """Shares of hashed words and of word shapes, of repeats of the word before, and the length."""

    def __init__(self) -> None:
        self._known: dict[str, tuple[int, int]] = {}

    def _buckets(self, word: str) -> tuple[int, int]:
        shape = word
        for run, mark in _RUNS:
            shape = run.sub(mark, shape)
        half = BUCKETS // 2 - 2
        return zlib.crc32(word.lower().encode()) % half, half + zlib.crc32(shape.encode()) % half

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        out = np.zeros(BUCKETS, np.float32)
        if not words:
            return out
        if len(self._known) > CACHED:
            self._known.clear()
        counts = Counter(words)
        for word in [w for w in counts if w not in self._known]:
            self._known[word] = self._buckets(word)
        pairs = np.array([self._known[w] for w in counts])
        share = np.fromiter(counts.values(), float, len(counts)) / len(words)
        out += np.bincount(pairs.ravel(), np.repeat(share, 2), BUCKETS)
        out[-2] = sum(map(operator.eq, words, islice(words, 1, None))) / len(words)
        out[-1] = np.log1p(len(words)) / 10
        return np.sqrt(out)


@dataclass(frozen=True)
class CumulativeLink:
    """Shared weights and rising thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: np.ndarray) -> np.ndarray:
        """P(grade > k) for each threshold k."""
        return 1 / (1 + np.exp(self.thresholds - (features @ self.weights)[:, None]))

    @classmethod
    def fit(cls, features: np.ndarray, grades: np.ndarray, levels: int, steps: int = 400, shrink: float = 1e-4) -> CumulativeLink:
        """Likelihood ascent with adaptive steps; thresholds stay ordered because their distances are exponentials."""
        above = np.array([(grades > k).mean() for k in range(levels - 1)]).clip(1e-3, 1 - 1e-3)
        cuts = -np.log(above / (1 - above))
        theta = np.concatenate([np.zeros(features.shape[1]), cuts[:1], np.log(np.diff(cuts).clip(1e-2))])
        mean, square = np.zeros_like(theta), np.zeros_like(theta)
        dim = features.shape[1]
        for t in range(1, steps + 1):
            gaps = np.exp(theta[dim + 1:])
            thresholds = theta[dim] + np.concatenate([[0], np.cumsum(gaps)])
            p = np.column_stack([np.ones(len(features)), cls(theta[:dim], thresholds).tails(features), np.zeros(len(features))])
            likely = (p[np.arange(len(p)), grades] - p[np.arange(len(p)), grades + 1]).clip(1e-9)
            slope = p * (1 - p)
            at = np.arange(len(p))
            upper, lower = slope[at, grades] / likely, slope[at, grades + 1] / likely
            by_score = (upper - lower) / len(p)
            by_cut = np.array([lower[grades == k].sum() - upper[grades == k + 1].sum() for k in range(levels - 1)]) / len(p)
            gradient = np.concatenate([by_score @ features - shrink * theta[:dim], [by_cut.sum()],
                                       [by_cut[k + 1:].sum() * gaps[k] for k in range(levels - 2)]])
            mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
            theta = theta + 0.1 * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
        return cls(theta[:dim], theta[dim] + np.concatenate([[0], np.cumsum(np.exp(theta[dim + 1:]))]))


def sampled(labels: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` of the labelled ids, the same ones on every run; all of them if there are fewer."""
    share = rows / max(1, labels.count())
    return labels.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) < share * (1 << 20))


def fit_quality(docs: DataFrame, ratings: DataFrame, levels: int, sample_rows: int = SAMPLE_ROWS) -> CumulativeLink | None:
    """Fit on about ``sample_rows`` of ``ratings`` (doc_id, grade from 0 to ``levels - 1``), all outside the
    held-out fold. None if no rated document is left."""
    rated = sampled(ratings.where(~held_out(F.col("doc_id")) & F.col("grade").isNotNull()), sample_rows)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compute = TextFeatures()
        for batch in batches:
            yield pd.DataFrame({"grade": batch["grade"], "features": [compute(t).tobytes() for t in batch["text"]]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(rated.select("doc_id", "grade")), "doc_id")
            .select("text", F.col("grade").cast("int")).mapInPandas(features, "grade int, features binary").collect())
    if not rows:
        return None
    matrix = np.frombuffer(b"".join(r["features"] for r in rows), np.float32).reshape(len(rows), BUCKETS)
    return CumulativeLink.fit(matrix, np.array([r["grade"] for r in rows]), levels)


def grade_texts(docs: DataFrame, model: CumulativeLink | None) -> DataFrame:
    """Expected grade and tail probabilities of each of ``docs`` (doc_id, text).

    Returns doc_id, expected_grade and tails, where ``tails[k]`` is the probability of a grade above
    k. Null text counts as empty, and an empty text gets what the thresholds alone say. Without a
    model both are null.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compute = TextFeatures()
        for batch in batches:
            if model is None:
                yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "expected_grade": None, "tails": None})
            elif len(batch):
                tails = np.concatenate([model.tails(np.stack([compute(t) for t in batch["text"][i:i + 512]]))
                                        for i in range(0, len(batch), 512)])
                yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "expected_grade": tails.sum(axis=1), "tails": list(tails)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        score, "doc_id long, expected_grade double, tails array<double>")
