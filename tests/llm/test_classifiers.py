"""Both text classifiers and their trainer, on made-up texts."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlake.llm import linear_text, quality, toxicity

SCHEMA = "doc_id long, text string, score string, key string"
#: Invented stand-ins for hurtful phrases.
RUDE = ("you grobnik", "utter zlotch", "rude flumbert")


def _plain_fit(rows, labels, how):
    """The textbook update, one coordinate at a time."""
    z, n = [0.0] * how.slots, [0.0] * how.slots

    def weight(i):
        if abs(z[i]) <= how.l1:
            return 0.0
        return -(z[i] - math.copysign(how.l1, z[i])) / ((how.beta + math.sqrt(n[i])) / how.alpha + how.l2)

    share, order = sum(labels) / len(labels), np.random.default_rng(0)
    for _ in range(how.epochs):
        for r in order.permutation(len(rows)):
            at, values = rows[r]
            w = [weight(i) for i in at]
            p = 1 / (1 + math.exp(-sum(a * b for a, b in zip(w, values))))
            for i, old, value in zip(at, w, values):
                g = (0.5 / share if labels[r] else 0.5 / (1 - share)) * (p - labels[r]) * value
                z[i] += g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / how.alpha * old
                n[i] += g * g
    return [weight(i) for i in range(how.slots)]


def test_trainer_equals_a_plain_loop():
    rng = np.random.default_rng(3)
    how = linear_text.Ftrl(slots=40, l1=0.3, epochs=3)
    rows = [(np.unique(rng.integers(0, 40, 8)), None) for _ in range(60)]
    rows = [(s, rng.random(len(s))) for s, _ in rows]
    labels = np.array([float(s[0] < 4) for s, _ in rows])
    got = linear_text.fit(rows, labels, how)
    assert np.allclose(got, _plain_fit(rows, labels, how)) and 0 < np.count_nonzero(got) < 40


def _rows(kind: str, n: int = 900):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(200)]
    rows, labels = [], []
    for i in range(n):
        text, label = rng.choices(words, k=rng.randrange(5, 60)), i % 2
        if kind == "toxic" and label:
            text.insert(rng.randrange(len(text)), rng.choice(RUDE))
        if kind == "quality" and not label:
            text = [w for w in text for _ in range(1 + (rng.random() < 0.5))]
        rows.append((i, " ".join(text), "x", "y"))
        labels.append((i, label))
    return rows, labels


@pytest.mark.parametrize("kind", ["toxic", "quality"])
def test_held_out_texts_and_odd_ones(spark, kind):
    rows, labels = _rows(kind)
    odd = [(5000, None, "x", "y"), (5001, "", "x", "y"), (5002, rows[1][1] * 3000, "x", "y"), (None, "a b", "x", "y")]
    docs = spark.createDataFrame(rows + odd + rows[:1], SCHEMA)
    known = spark.createDataFrame(labels + [(None, 1), (5000, None)], f"doc_id long, {kind} int")
    if kind == "toxic":
        weights, score = toxicity.train_on_labels(docs, known, kind), toxicity.score_toxicity
    else:
        weights, score = toxicity.train_on_labels(docs, known, kind, quality.features, quality.SETTINGS), quality.score_quality
    got = score(docs, weights).select("doc.doc_id", toxicity.held_out(F.col("doc.doc_id")).alias("held_out"), "score").collect()
    assert len(got) == len(rows) + len(odd) + 1 and all(0 <= r.score <= 1 for r in got)
    scores = {}
    for r in got:
        assert scores.setdefault(r.doc_id, r.score) == r.score
    assert scores[5000] == scores[5001]
    apart = [(r.score >= 0.5) == (r.doc_id % 2 == 1) for r in got if r.held_out and r.doc_id < 5000]
    assert len(apart) > 200 and sum(apart) >= 0.95 * len(apart)


def test_held_out_labels_change_nothing(spark):
    rows, labels = _rows("toxic", 200)
    docs = spark.createDataFrame(rows, SCHEMA)
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    turned = known.withColumn("toxic", F.when(toxicity.held_out(F.col("doc_id")), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    settings = linear_text.Ftrl(l1=1.0)
    first, second = (toxicity.train_on_labels(docs, k, "toxic", settings=settings) for k in (known, turned))
    assert np.count_nonzero(first) and np.array_equal(first, second)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    weights = toxicity.train_on_labels(docs, spark.createDataFrame([], "doc_id long, toxic int"), "toxic")
    assert not weights.any() and toxicity.score_toxicity(docs, weights).count() == 0
    one = spark.createDataFrame([(1, "a", "x", "y")], SCHEMA)
    assert [r.score for r in quality.score_quality(one, weights).collect()] == [0.5]
