"""Token ids against the tiktoken library, and the exact way back to bytes."""

from __future__ import annotations

import random
import sys

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import functions as F

from flowlake.llm import byte_pairs

PLAIN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made up for the test: odd spacing, scripts, contractions, runs and a special token's spelling.
TEXTS = [None, "", " ", "a", "It's  we'll\t\tgo\n\n  now ", "ééé ñandú 東京都に行く 12345 ½²", "<|endoftext|> x",
         "a" * 5001, " " * 3001 + "x", "=-" * 999, "\x1c\x1f\x85\xa0  　y", "🙂👩‍👩‍👧 é \x00",
         "naïve re-use 'S 's'tis", "word " * 20000]


def test_ids_equal_tiktoken_and_decode_exactly(spark):
    ranks = byte_pairs.read_ranks()
    known = tiktoken.Encoding("plain", pat_str=PLAIN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, ids string, decoded int").repartition(3)
    encoded = byte_pairs.encode_documents(docs, ranks)
    rows = byte_pairs.decode_ids(encoded, ranks).select("doc.doc_id", "doc.decoded", "ids", F.col("decoded").alias("bytes")).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == known.encode_ordinary(text), repr(text[:40])
        assert bytes(r.bytes) == text.encode()


def test_every_character_splits_alike():
    ranks = byte_pairs.read_ranks()
    known = tiktoken.Encoding("plain", pat_str=PLAIN, mergeable_ranks=ranks, special_tokens={})
    words = byte_pairs.FoldedWords(ranks)
    split = regex.compile(byte_pairs.PATTERN).findall
    wrong = []
    for c in map(chr, range(sys.maxunicode + 1)):
        if not 0xD800 <= ord(c) < 0xE000:
            text = f"a{c}1 {c}b"
            ids = np.frombuffer(b"".join(map(words.__getitem__, split(text))), "<u4").tolist()
            if ids != known.encode_ordinary(text):
                wrong.append(hex(ord(c)))
    assert not wrong, (len(wrong), wrong[:20])


def test_new_words_fold_side_by_side():
    """Made-up words, none seen before, need few passes in all and not some for each word."""
    ranks, draw = byte_pairs.read_ranks(), random.Random(5)
    known = tiktoken.Encoding("plain", pat_str=PLAIN, mergeable_ranks=ranks, special_tokens={})
    texts = [draw.choice(" \n").join("".join(draw.choices("abcdeinorstéñ東'.,9 \t", k=draw.randint(1, 30))) for _ in range(40))
             for _ in range(500)]
    encoder, passes = byte_pairs.Encoder(ranks, byte_pairs.Merges(ranks)), []
    look_up = encoder.merges._next
    encoder.merges._next = lambda *pieces: passes.append(1) or look_up(*pieces)
    for _ in range(2):
        ids = encoder.encode(texts)
        assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [known.encode_ordinary(t) for t in texts]
    assert len(passes) < 500


def test_few_texts_are_split_at_a_time():
    """A batch of any size takes the memory of one portion, or of its longest text."""
    most = byte_pairs.PORTION_BYTES
    texts = [None, "", *["é" * 5000] * 200, "a" * (3 * most), None, "b", *["c" * 999] * 2000]
    parts = list(byte_pairs.portions(pa.array(texts)))
    assert [t for part in parts for t in part] == [t or "" for t in texts]
    assert all(sum(len(t.encode()) for t in part[1:]) <= most for part in parts) and len(parts) < 12
    assert list(byte_pairs.portions(pa.array([], pa.string()))) == [[]]


def test_encoding_and_decoding_share_a_process(spark):
    """A task that does both holds one Python process, not one for each."""
    ranks = byte_pairs.read_ranks()
    docs = spark.createDataFrame([(1, "a b", "x")], "doc_id long, text string, lang string")
    both = byte_pairs.decode_ids(byte_pairs.encode_documents(docs, ranks), ranks).select("doc.*", "ids", "decoded")
    plan = both._jdf.queryExecution().executedPlan().toString()
    assert plan.count("EvalPython") + plan.count("MapIn") == 1, plan


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.encode_documents(docs, byte_pairs.read_ranks()).count() == 0
