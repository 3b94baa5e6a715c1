"""Sparse logistic regression over hashed text features, trained by FTRL-proximal.

FTRL-proximal (follow the regularised leader) keeps a step size per coordinate
and an L1 term that holds rarely useful weights at exactly zero.  The model is
therefore a short list of weights, which any number of tasks can score with as a
sparse dot product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.llm.frames import small_batches

#: From a text to its feature slots and their values.
Features = Callable[[str], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Ftrl:
    """Settings of the trainer.  ``rows_per_class`` bounds the labelled rows it learns from."""

    slots: int = 1 << 20
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 1e-4
    epochs: int = 5
    rows_per_class: int = 4000


def slots_of(hashes: np.ndarray, slots: int) -> np.ndarray:
    """Feature slots of 64-bit hashes; slot 0 is the bias and never taken."""
    mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(20)) % np.uint64(slots - 1)).astype(np.int64) + 1


def _weights(z: np.ndarray, n: np.ndarray, how: Ftrl) -> np.ndarray:
    shrunk = np.sign(z) * np.maximum(np.abs(z) - how.l1, 0)
    return -shrunk / ((how.beta + np.sqrt(n)) / how.alpha + how.l2)


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, how: Ftrl) -> np.ndarray:
    """Weights by slot.  Both classes count alike, however many rows each has."""
    z, n = np.zeros(how.slots), np.zeros(how.slots)
    share = max(labels.mean(), 1e-9)
    cost = np.where(labels == 1, 0.5 / share, 0.5 / max(1 - share, 1e-9))
    order = np.random.default_rng(0)
    for _ in range(how.epochs):
        for i in order.permutation(len(rows)):
            slots, values = rows[i]
            w = _weights(z[slots], n[slots], how)
            p = 1 / (1 + np.exp(-np.clip(w @ values, -30, 30)))
            g = cost[i] * (p - labels[i]) * values
            grown = n[slots] + g * g
            z[slots] += g - (np.sqrt(grown) - np.sqrt(n[slots])) / how.alpha * w
            n[slots] = grown
    return _weights(z, n, how)


def train(docs: DataFrame, labels: DataFrame, features: Callable[[], Features], how: Ftrl = Ftrl()) -> np.ndarray:
    """Fit on rows of ``labels`` (``key``, ``label`` 0 or 1) and the texts of ``docs`` (``key``, ``text``).

    Learns from at most ``how.rows_per_class`` rows of each label, those with
    the lowest hash of their key; this bound is what lets one task hold the
    features.  Rows with a NULL key or label are left out.  Without rows of
    both labels, all weights are zero and every score is 0.5.
    """
    picked = [labels.where(F.col("label") == label).orderBy(F.xxhash64("key"), "key").limit(how.rows_per_class)
              for label in (0, 1)]
    sample = docs.join(F.broadcast(picked[0].union(picked[1])), "key").select("key", "label", "text")

    def hashed(batches):
        of = features()
        for batch in batches:
            made = [of(t or "") for t in batch["text"]]
            yield pd.DataFrame({"key": batch["key"].astype(str), "label": batch["label"].astype("int32"),
                                "slots": [m[0].astype(np.int32) for m in made],
                                "amounts": [m[1].astype(np.float32) for m in made]})

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key", kind="stable")
        y = rows["label"].to_numpy(float)
        if not 0 < y.mean() < 1:
            return pd.DataFrame({"slot": [], "weight": []})
        w = fit(list(zip(rows["slots"], rows["amounts"])), y, how)
        kept = np.flatnonzero(w)
        return pd.DataFrame({"slot": kept, "weight": w[kept]})

    found = (small_batches(sample).mapInPandas(hashed, "key string, label int, slots array<int>, amounts array<float>")
             .groupBy().applyInPandas(learn, "slot int, weight double").toPandas())
    weights = np.zeros(how.slots)
    weights[found["slot"].to_numpy(np.int64)] = found["weight"]
    return weights


def score(text: Column, weights: np.ndarray, features: Callable[[], Features], df: DataFrame) -> Column:
    """Probability of label 1 for each whole text; NULL scores as an empty text."""
    kept = np.flatnonzero(weights)
    shared = small_batches(df).sparkSession.sparkContext.broadcast((len(weights), kept, weights[kept]))

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        size, slots, values = shared.value
        w, of = np.zeros(size), features()
        w[slots] = values
        for texts in batches:
            sums = [w[s] @ v for s, v in (of(t or "") for t in texts)]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30))))

    return scored(text)


class WordHashes(dict):
    """64-bit hash by word, worked out when first asked for; starts over when it has grown large."""

    def __init__(self, make: Callable[[str], int], most: int = 100_000):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = self.make(word)
        return value

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def pair(first: np.ndarray, second: np.ndarray, salt: int) -> np.ndarray:
    """Hashes of pairs in order; ``salt`` keeps kinds of pairs apart."""
    return (first * np.uint64(0xBF58476D1CE4E5B9) ^ (second >> np.uint64(7))) * np.uint64(2 * salt + 1) + second
