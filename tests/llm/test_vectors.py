"""Vector links and vector search against all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from flowlake.llm import near_vectors, vector_search


def _rows():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 12))
    rows = [(i, (centres[i % 40] + rng.normal(size=12) * 0.06 * (i % 5)).astype(np.float32).tolist(), i % 3 or None if i % 50 == 0 else i % 40 % 3)
            for i in range(900)]
    rows += [(1000 + i, rows[7][1], 1) for i in range(30)]
    nan = float("nan")
    rows += [(2000, None, 1), (2001, [0.0] * 12, 1), (2002, [nan] + [1.0] * 11, 1), (2003, [None] + [1.0] * 11, 1), (2004, [], 1)]
    return rows


def _good(v):
    return bool(v) and all(x is not None and np.isfinite(x) for x in v)


def test_links_equal_all_pairs(spark):
    rows = _rows()
    n = len(rows)
    fit = [_good(v) and any(v) and label is not None for _, v, label in rows]
    x = np.array([np.array(v, float) / np.linalg.norm(v) if ok else np.zeros(12) for (_, v, _), ok in zip(rows, fit)])
    label = np.array([-1 if r[2] is None else r[2] for r in rows])
    links = (x @ x.T >= 0.98) & (label[:, None] == label[None, :]) & ~np.eye(n, dtype=bool)
    group = np.arange(n)
    for _ in range(n):
        new = np.minimum(group, np.where(links, group[None, :], n).min(axis=1))
        if (new == group).all():
            break
        group = new
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, node int")
    got = {r.key: r for r in near_vectors.near_vectors(df.repartition(5)).collect()}
    assert len(got) == n
    for i, r in enumerate(rows):
        want = (int(links[i].sum()), rows[group[i]][0], bool(group[i] == i))
        assert (got[r[0]].n_links, got[r[0]].component_id, got[r[0]].kept) == want, r[0]
    assert near_vectors.near_vectors(df.limit(0)).count() == 0


def test_search_equals_all_scores(spark):
    rows = [(i, np.floor(np.array(v) * 1024).astype(int).tolist()) for i, v, _ in _rows() if _good(v)]
    df = spark.createDataFrame(rows, "key long, vector array<long>").repartition(5)
    got = {}
    for r in vector_search.top_inner_products(df.where("key % 100 = 0"), df).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.key, r.score))
    asked = [r for r in rows if r[0] % 100 == 0]
    assert len(got) == len(asked)
    for key, q in asked:
        scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in rows if i != key)[:10]
        assert got[key] == [(i, -s) for s, i in scores]
    few = df.where("key < 3")
    assert vector_search.top_inner_products(few, few).count() == 6
    assert vector_search.top_inner_products(few.where(F.lit(False)), few).count() == 0
