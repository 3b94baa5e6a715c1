"""The corpus stages, one after the other, on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from flowlake.llm import byte_pairs


def test_stages_take_effect(spark, scratch):
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    passage = prose(80)
    texts = [prose(60) for _ in range(300)]
    texts[:40] = [t + " horrid" * 3 for t in texts[:40]]
    texts[50] = texts[60]
    texts[70] += passage
    texts[80] += passage
    texts += [None, ""]
    docs = spark.createDataFrame([(i, t, "en", ("a", "b", None)[i % 3], len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, int(i < 40)) for i in range(300)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    out = corpus_pipeline.run(spark, scratch)
    assert out.columns == [*docs.columns, "ids", "exact"]
    rows = {r.doc_id: r for r in byte_pairs.decode_ids(out, byte_pairs.read_ranks()).collect()}
    assert not set(range(40)) & set(rows) and 60 not in rows and len(rows) > 100
    for i, r in rows.items():
        assert r.exact and bytes(r.decoded).decode() == (r.text or "")
        assert r.text == (texts[i] if i not in (70, 80) else texts[i][:-len(passage)].rstrip()) or i in (70, 80)
        assert passage not in (r.text or "")


def test_repeated_rows_stay_once_and_whole(spark, scratch):
    texts = [" ".join(f"{name}{i}" for i in range(120)) for name in ("same", "none", "other")]
    docs = spark.createDataFrame([(1, texts[0])] * 3 + [(None, texts[1])] * 2 + [(None, texts[1] + " more"), (1, texts[2])],
                                 "doc_id long, text string")
    once = corpus_pipeline.keep_one_near_duplicate(spark, docs, scratch)
    left = corpus_pipeline.cut_repeated_passages(spark, once, scratch)
    found = sorted((r.doc_id or 0, r.text.removesuffix(" more")) for r in left.collect())
    assert found == sorted([(1, texts[0]), (0, texts[1]), (1, texts[2])])


def test_tokens_replace_columns_of_their_names(spark, scratch):
    docs = spark.createDataFrame([("a b", "mine", 1), (None, "mine", 2)], "text string, IDS string, n int")
    out = corpus_pipeline.encode_tokens(spark, docs, scratch)
    assert out.columns == ["text", "n", "ids", "exact"] and all(r.exact for r in out.collect())
