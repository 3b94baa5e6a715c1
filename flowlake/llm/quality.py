"""Quality scores: hashed word n-gram logistic regression, scored as sparse dot products."""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm import linear_text
from flowlake.llm.frames import packed
from flowlake.llm.linear_text import Features, Ftrl, WordHashes, pair, slots_of
from flowlake.llm.toxicity import held_out, train_on_labels
from flowlake.sources.files import read_table

SETTINGS = Ftrl(alpha=1.0, l1=0.01)
#: Documents that score this or more are of good quality.
THRESHOLD = 0.5


def _shape(word: str) -> str:
    """The word with runs of capitals, small letters and digits shortened to one sign each."""
    plain = "".join("A" if c.isupper() else "a" if c.isalpha() else "9" if c.isdigit() else c for c in word)
    return re.sub(r"(.)\1+", r"\1", plain)


def features() -> Features:
    """N-grams of words and of word shapes, by how often they occur.

    Single words and pairs, shapes and their pairs and triples, and repeats of a
    word right away or again right after.  Values are logarithms of counts, scaled
    to a length of one, so long and short texts weigh alike.
    """
    words = WordHashes(lambda w: xxhash.xxh64_intdigest(w.encode("utf-8", "replace")))
    shapes = WordHashes(lambda w: xxhash.xxh64_intdigest(_shape(w).encode("utf-8", "replace"), seed=1))

    def of(text: str) -> tuple[np.ndarray, np.ndarray]:
        split = text.split()
        h, s = words.of(split), shapes.of(split)
        two = pair(s[:-1], s[1:], 3)
        again = h[:-1] == h[1:]
        thrice = again[:-1] & again[1:]
        grams = np.concatenate([h, pair(h[:-1], h[1:], 5), s, two, pair(two[:-1], s[2:], 4),
                                np.full(again.sum(), 11, np.uint64), np.full(thrice.sum(), 13, np.uint64)])
        slots, counts = np.unique(slots_of(grams, SETTINGS.slots), return_counts=True)
        values = np.log1p(counts)
        return np.append(0, slots), np.append(1.0, values * (4 / max(np.linalg.norm(values), 1e-9)))

    return of


def score_quality(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """``doc`` (the input row as a struct) and ``score``, from 0 to 1, of its whole text."""
    return packed(docs, score=linear_text.score(F.col(text), weights, features, docs))


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; ``predicted`` is 1 from the threshold up."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    weights = train_on_labels(docs, read_table(spark, tables_dir, "labels"), "quality", features, SETTINGS)
    scored = score_quality(docs, weights).select("doc.doc_id", "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
