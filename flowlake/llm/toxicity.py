"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm import linear_text
from flowlake.llm.frames import packed
from flowlake.llm.linear_text import Features, Ftrl, WordHashes, pair, slots_of
from flowlake.sources.files import read_table

#: The high L1 term drops what only a few documents support.
SETTINGS = Ftrl(alpha=1.0, l1=15.0)
#: Documents that score this or more are toxic.
THRESHOLD = 0.7
_MARKS = ".,;:!?\"'()[]{}*_-"


def features() -> Features:
    """Presence of each lower-case word, each pair of neighbours and each pair with one word between.

    A word also counts by its first four and five letters, so that its
    inflected and compound forms share what is learned.
    """
    def hashed(seed: int) -> WordHashes:
        return WordHashes(lambda w: xxhash.xxh64_intdigest(w.encode("utf-8", "replace"), seed=seed))

    words, four, five = hashed(0), hashed(4), hashed(5)

    def of(text: str) -> tuple[np.ndarray, np.ndarray]:
        split = [w.strip(_MARKS) for w in text.lower().split()]
        h = words.of(split)
        stems = four.of([w[:4] for w in split]), five.of([w[:5] for w in split])
        grams = np.concatenate([h, *stems, pair(h[:-1], h[1:], 1), pair(h[:-2], h[2:], 2)])
        slots = np.sort(np.append(0, slots_of(grams, SETTINGS.slots)).astype(np.int32))  # 0 is below all others
        slots = slots[np.diff(slots, prepend=-1) != 0]
        return slots, np.ones(len(slots))

    return of


def held_out(key: Column) -> Column:
    """True for the third of the keys that no classifier here learns from."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def train_on_labels(docs: DataFrame, labels: DataFrame, label: str, make=features,
                    settings: Ftrl = SETTINGS) -> np.ndarray:
    """Weights from the labelled documents that are not held out."""
    known = labels.select(F.col("doc_id").alias("key"), F.col(label).alias("label")).where(~held_out(F.col("key")))
    return linear_text.train(docs.select(F.col("doc_id").alias("key"), "text"), known, make, settings)


def score_toxicity(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """``doc`` (the input row as a struct) and ``score``, from 0 to 1, of its whole text."""
    return packed(docs, score=linear_text.score(F.col(text), weights, features, docs))


def drop_toxic(docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, unchanged."""
    return score_toxicity(docs, weights).where(F.col("score") < threshold).select("doc.*")


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; ``predicted`` is 1 from the threshold up."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    weights = train_on_labels(docs, read_table(spark, tables_dir, "labels"), "toxic")
    scored = score_toxicity(docs, weights).select("doc.doc_id", "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
