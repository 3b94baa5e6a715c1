"""Repeated passages against a look-up of every window, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from flowlake.llm import repeats


def _texts():
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(n) for n in (70, 85, 100, 130, 400)]
    texts = [None, "", "short", "x" * 399, "y" * 400, "z" * 401, "ab" * 700]
    for _ in range(90):
        parts = [prose(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            p = rng.choice(shared)
            cut = rng.randrange(60)
            parts += [p[cut:len(p) - rng.randrange(60)], prose(rng.randrange(30))]
        texts.append(" ".join(parts))
    base = prose(500)
    for _ in range(25):  # copies that each differ in a few places
        copy = list(base)
        for _ in range(6):
            copy[rng.randrange(len(copy))] = "#"
        texts.append("".join(copy))
    return texts + texts[20:30] + [texts[40]] * 20


@pytest.mark.parametrize("run_bytes, length", [(2000, 400), (repeats.RUN_BYTES, 400), (repeats.RUN_BYTES, 241)])
def test_spans_equal_every_window(spark, monkeypatch, run_bytes, length):
    monkeypatch.setattr(repeats, "RUN_BYTES", run_bytes)
    monkeypatch.setattr(repeats, "SUFFIXES_PER_TASK", 100)
    texts = _texts()
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, row string, start int").repartition(4)
    got = {r.doc_id: r for r in repeats.without_repeats(docs, length=length).select("doc.doc_id", "spans", "kept").collect()}
    assert len(got) == len(texts)
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if seen[d[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        assert bytes(got[i].kept) == bytes(c for c, g in zip(d, gone) if not g), i
        assert len(got[i].spans) == sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)), i


def test_a_common_line_in_new_surroundings_is_no_anchor():
    rng, seen = random.Random(2), Counter()
    line = "".join(rng.choice("abcdef ") for _ in range(200))
    for _ in range(300):
        new = ["".join(rng.choice("abcdef ") for _ in range(500)) for _ in range(2)]
        seen.update(repeats.anchors(line.join(new).encode(), repeats.Windows())[0].tolist())
    assert max(seen.values()) == 1


def test_texts_stay_readable_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "é" * 300 + "a"), (2, "é" * 300 + "b"), (3, None)], "doc_id long, text string")
    assert [tuple(r) for r in repeats.drop_repeats(docs).orderBy("doc_id").collect()] == [(1, "a"), (2, "b"), (3, None)]
    assert repeats.drop_repeats(docs.limit(0)).count() == 0


def test_texts_are_shuffled_once(spark):
    """The search for repeats and the cutting read the same shuffled rows."""
    docs = spark.createDataFrame([(i, f"{i} " * 200 + "again " * 90) for i in range(40)], "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cut = repeats.drop_repeats(docs)
        assert len(cut.collect()) == 40
        assert "ReusedExchange" in cut._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_texts_are_cut_in_one_python_step(spark):
    """Cutting and decoding a text take one Python process per task, not two."""
    docs = spark.createDataFrame([(i, "again " * 90) for i in range(3)], "doc_id long, text string")
    plan = repeats.drop_repeats(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1, plan
