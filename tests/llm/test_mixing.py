"""Source mixing against a plain water-filling loop on small made-up documents."""

from __future__ import annotations

import re

from flowlake.llm import mixing

SCHEMA = "doc_id long, source string, text string, size string, target int"


def _targets(sizes: dict) -> dict:
    """Share out by weight; freeze sources above their limit; share the rest again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s])
    names += [None] if None in sizes else []
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, free, out = sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 3 * sizes[s]}
        if not over:
            return out | {s: level * weight[s] for s in free}
        for s in over:
            out[s] = 3 * sizes[s]
            left -= out[s]
        free -= over
    return out


def _rows():
    rows = []
    for i in range(4000):
        source = ("big", "Big", "é", None, "tiny")[min(i % 7, 4) if i % 400 == 0 or i % 7 < 4 else 0]
        rows.append((i, source, "word \t" * (1 + i % 9) if i % 11 else ("" if i % 2 else None), "x", i))
    return rows


def test_targets_and_copies(spark):
    rows = _rows()
    plan = mixing.mixing_plan(spark.createDataFrame(rows, SCHEMA)).select(
        "doc.doc_id", "doc.source", "size", "source_size", "target", "copies").collect()
    assert len(plan) == len(rows)
    words = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[2] or "")) for r in rows}
    sizes: dict = {}
    for r in rows:
        sizes[r[1]] = sizes.get(r[1], 0) + words[r[0]]
    want, taken = _targets(sizes), {}
    for r in plan:
        assert r.size == words[r.doc_id] and r.source_size == sizes[r.source] and 0 <= r.copies <= 3
        assert abs(r.target - want[r.source]) < 1e-6 * max(1, want[r.source])
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
    for s, target in want.items():
        assert abs(taken[s] - target) <= 0.1 * target + 60


def test_mix_repeats_whole_rows_and_reruns_agree(spark):
    docs = spark.createDataFrame(_rows()[:500], SCHEMA)
    copies = {r.doc_id: r.copies for r in mixing.mixing_plan(docs).select("doc.doc_id", "copies").collect()}
    mixed = mixing.mix_sources(docs)
    assert mixed.schema == docs.schema
    first = sorted(tuple(str(x) for x in r) for r in mixed.collect())
    assert first == sorted(tuple(str(x) for x in r) for r in mixing.mix_sources(docs.repartition(5)).collect())
    assert len(first) == sum(copies.values())


def test_rows_without_ids_draw_apart(spark):
    rows = [(None, "a" if i % 4 else "b", f"text {i} " * 10, "", i) for i in range(2000)]
    plan = mixing.mixing_plan(spark.createDataFrame(rows, SCHEMA)).collect()
    for source in "ab":
        own = [r for r in plan if r.doc.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 0.1 * own[0].target


def test_no_documents_and_no_words(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    blank = spark.createDataFrame([(1, "a", "", "", 0), (2, None, None, "", 0)], SCHEMA)
    assert [(r.target, r.copies) for r in mixing.mixing_plan(blank).collect()] == [(0.0, 0), (0.0, 0)]
