"""The medalist model against a plain descent, and its edge cases."""

from __future__ import annotations

import numpy as np
import pytest

from flowlake.plans import medalist_model
from tests.conftest import tables_dir

SCHEMA = "athlete_id long, country_noc string, avg_height double, avg_weight double, is_medalist int"


def test_no_other_model_fits_better(spark):
    rng = np.random.default_rng(4)
    h, w = rng.normal(180, 10, 400), rng.normal(75, 12, 400)
    y = (rng.random(400) < 1 / (1 + np.exp(2 - (h - 180) / 5))).astype(int)
    rows = [(i, None if i % 7 == 0 else "AAA", float(a), float(b), int(m)) for i, (a, b, m) in enumerate(zip(h, w, y))]
    features = spark.createDataFrame(rows, SCHEMA)
    got = medalist_model.score(features, medalist_model.fit(features)).orderBy("athlete_id").toPandas()["probability"].to_numpy()

    x = np.column_stack([np.ones(400), (h - h.mean()) / h.std(ddof=1), (w - w.mean()) / w.std(ddof=1)])
    at = np.zeros(3)
    for _ in range(20_000):
        p = 1 / (1 + np.exp(-x @ at))
        at -= 0.5 * (x.T @ (p - y) / 400 + 0.01 * at * [0, 1, 1])
    assert np.allclose(got, 1 / (1 + np.exp(-x @ at)), rtol=1e-6)


def test_one_outcome_or_equal_measures(spark):
    def scores(rows):
        features = spark.createDataFrame(rows, SCHEMA)
        return [r.probability for r in medalist_model.score(features, medalist_model.fit(features)).orderBy("athlete_id").collect()]

    assert scores([(1, "A", 180.0, 70.0, 1), (2, "A", 170.0, 70.0, 1)]) == [1.0, 1.0]
    assert scores([(1, "A", 180.0, 70.0, 0)]) == [0.0]
    assert scores([(i, "A", 180.0, 70.0, int(i == 0)) for i in range(4)]) == pytest.approx([0.25] * 4)
    assert scores([]) == []


def test_saved_model_scores_all_athletes(spark, scratch):
    scored = medalist_model.run_athlete_medalist_model(spark, tables_dir("sf0.01"), scratch).toPandas()
    assert len(scored) > 500 and abs(scored["probability"].mean() - scored["is_medalist"].mean()) < 1e-9
    assert medalist_model.load_model(spark, f"{scratch}/model")["height_scale"] > 0
