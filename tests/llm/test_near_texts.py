"""Near-duplicate texts against all pairs of sets, on made-up documents."""

from __future__ import annotations

import random
import re

import numpy as np

from flowlake.llm import near_texts


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(5, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


def _documents():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "ß x"]
    texts = [None, "", " \t\n", "one", "ONE", "one two three", "One  two\nthree", "É a b c d", "é a b c d"]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([6, 40, 150, 900]))]
        for _ in range(rng.choice([1, 4, 25])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 35)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    for n in range(10, 26):
        for _ in range(3):
            base = [rng.choice(vocabulary) for _ in range(n)]
            texts += [" ".join(base), " ".join(base + rng.choices(vocabulary, k=(n - 4) // 4))]
    texts += texts[9:30] + [texts[-1]] * 40
    rng.shuffle(texts)
    return texts


def test_groups_equal_all_pairs(spark):
    texts = _documents()
    sets = [_set(t) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            both = len(x & sets[j])
            if x and both and 100 * both >= 75 * len(x | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)],
                                 "doc_id long, text string, band string, n int").repartition(4)
    got = {r.key: r for r in near_texts.near_duplicates(docs).collect()}
    assert len(got) == len(texts)
    for i, s in enumerate(sets):
        assert (got[i].n_shingles, got[i].component_id, got[i].kept) == (len(s), root(i), root(i) == i), texts[i]
    left = near_texts.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [i for i in range(len(texts)) if root(i) == i]


def test_sketches_of_short_texts_differ_as_their_sets_do():
    rng = np.random.default_rng(1)
    for few, many in ((13, 16), (19, 25)):
        unlike = []
        for _ in range(100):
            shingles = rng.integers(0, 1 << 63, many, dtype=np.uint64)
            unlike.append(np.mean(near_texts.sketch(shingles[:few]) != near_texts.sketch(shingles)))
        assert abs(np.mean(unlike) - (1 - few / many)) < 0.02


def test_no_documents_and_null_keys(spark):
    assert near_texts.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (None, None)], "doc_id long, text string")
    assert sorted((r.key or 0, r.component_id or 0, r.kept) for r in near_texts.near_duplicates(docs).collect()) == [
        (0, 0, True), (0, 4, False), (4, 4, True)]


def test_near_copies_of_a_text_without_a_key(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(None, text), (4, text + " more")], "doc_id long, text string")
    assert sorted((r.key or 0, r.component_id, r.kept) for r in near_texts.near_duplicates(docs).collect()) == [
        (0, 4, False), (4, 4, True)]


def test_links_over_several_blocks_join_the_same_groups(spark):
    texts = sorted({t for t in _documents() if _set(t)})
    rows = near_texts.sketched(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    sets = spark.createDataFrame([(r.key, texts[r.key], r.bits, 1, r.key % 3, 3) for r in rows],
                                 "set_id long, text string, bits array<long>, family long, block long, blocks long")
    parent = {r.key: r.key for r in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for r in near_texts.links_of(sets).collect():
        x, y = _set(texts[r.a]), _set(texts[r.b])
        assert 100 * len(x & y) >= 75 * len(x | y)
        parent[root(r.a)] = root(r.b)
    shingles = [_set(t) for t in texts]
    for i, x in enumerate(shingles):
        for j in range(i):
            both = len(x & shingles[j])
            if both and 100 * both >= 75 * (len(x) + len(shingles[j]) - both):
                assert root(i) == root(j), (texts[i], texts[j])
