"""How likely an athlete is a medalist, learned from height and weight.

The model is a logistic regression with a small penalty on its two slopes.  It
is convex, so Newton's method finds the one best fit in a few steps.  Each step
is one aggregate over the features, whose result is nine numbers.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.plans.athletes import BIO, RESULTS, athlete_features, load
from flowlake.session import checkpoint_root, new_run_dir

#: Weight of the squared slopes beside the mean loss.
PENALTY = 0.005
#: The fit ends when no coefficient moves by more.
TOLERANCE = 1e-10
MAX_STEPS = 100
MEASURES = ("avg_height", "avg_weight")
MODEL_SCHEMA = ("intercept double, height_slope double, weight_slope double, "
                "height_mean double, height_scale double, weight_mean double, weight_scale double")


def _scaled(model: dict[str, float]) -> list[Column]:
    """Both measures less their mean, in standard deviations; 0 for all where nothing varies."""
    return [(F.col(c) - model[f"{n}_mean"]) / model[f"{n}_scale"] if model[f"{n}_scale"] else F.lit(0.0)
            for c, n in zip(MEASURES, ("height", "weight"))]


def _probability(score: Column) -> Column:
    return 1 / (1 + F.exp(-score))


def _step(rows: DataFrame, at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The penalised mean loss at ``at``, its slope, and its curvature."""
    inputs = (F.lit(1.0), F.col("h"), F.col("w"))
    score = sum(float(a) * x for a, x in zip(at, inputs))
    p = _probability(F.col("score"))
    wrong_way = F.when(F.col("is_medalist") == 1, -F.col("score")).otherwise(F.col("score"))
    loss = F.greatest(wrong_way, F.lit(0.0)) + F.log1p(F.exp(-F.abs("score")))
    pairs = [(i, j) for i in range(3) for j in range(i, 3)]
    sums = rows.withColumn("score", score).agg(
        F.avg(loss), *[F.avg((p - F.col("is_medalist")) * x) for x in inputs],
        *[F.avg(p * (1 - p) * inputs[i] * inputs[j]) for i, j in pairs]).first()
    slopes = np.array([0.0, 1.0, 1.0])
    curve = np.zeros((3, 3))
    for (i, j), value in zip(pairs, sums[4:]):
        curve[i, j] = curve[j, i] = value
    return (sums[0] + PENALTY * float(at[1:] @ at[1:]), np.array(sums[1:4]) + 2 * PENALTY * at * slopes,
            curve + 2 * PENALTY * np.diag(slopes))


def fit(features: DataFrame) -> dict[str, float]:
    """The best model of ``is_medalist``; with one outcome alone, the intercept is infinite."""
    checkpoint_root(features.sparkSession)
    rows = features.select("is_medalist", *MEASURES).checkpoint()
    share, *stats = rows.agg(F.avg("is_medalist"), *[f(c) for c in MEASURES for f in (F.avg, F.stddev_samp)]).first()
    names = ("height_mean", "height_scale", "weight_mean", "weight_scale")
    model = {n: v or 0.0 for n, v in zip(names, stats)} | {"height_slope": 0.0, "weight_slope": 0.0}
    if share in (None, 0.0, 1.0):
        return model | {"intercept": math.inf if share else -math.inf}
    h, w = _scaled(model)
    scaled = rows.select("is_medalist", h.alias("h"), w.alias("w")).checkpoint()
    at = np.array([math.log(share / (1 - share)), 0.0, 0.0])
    loss, slope, curve = _step(scaled, at)
    for _ in range(MAX_STEPS):
        move = np.linalg.solve(curve, slope)
        while True:
            there = _step(scaled, at - move)
            if there[0] <= loss or np.abs(move).max() <= TOLERANCE:
                break
            move /= 2  # a full step can overshoot far from the best fit
        at, (loss, slope, curve) = at - move, there
        if np.abs(move).max() <= TOLERANCE:
            break
    return model | dict(zip(("intercept", "height_slope", "weight_slope"), at.tolist()))


def save_model(spark: SparkSession, model: dict[str, float], path: str) -> None:
    names = [field.split()[0] for field in MODEL_SCHEMA.split(", ")]
    spark.createDataFrame([tuple(model[n] for n in names)], MODEL_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> dict[str, float]:
    return spark.read.parquet(path).first().asDict()


def score(features: DataFrame, model: dict[str, float]) -> DataFrame:
    """``(athlete_id, country_noc, is_medalist, probability)`` of feature rows, seen in training or not."""
    h, w = _scaled(model)
    value = F.lit(model["intercept"]) + model["height_slope"] * h + model["weight_slope"] * w
    return features.select("athlete_id", "country_noc", "is_medalist", _probability(value).alias("probability"))


def run_athlete_medalist_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn the model from all athletes, save it, and score them with the saved copy."""
    out_dir = out_dir or new_run_dir(spark, "medalist-model")
    features = athlete_features(load(spark, tables_dir, RESULTS), load(spark, tables_dir, BIO))
    save_model(spark, fit(features), f"{out_dir}/model")
    return score(features, load_model(spark, f"{out_dir}/model"))
