"""Prepare a training corpus from a table of documents, stage by stage.

Each stage takes the documents that the one before it kept.  All but the last
return the columns of ``documents``; the last adds token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm import byte_pairs, mixing, near_texts, repeats, toxicity
from flowlake.session import new_run_dir
from flowlake.sources.files import read_table

#: Passages of this many bytes, some 40 words, are cut where they occur again.
PASSAGE_BYTES = 240


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a classifier, trained on the labelled ones, finds toxic."""
    weights = toxicity.train_on_labels(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), "toxic")
    return toxicity.drop_toxic(docs, weights)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_texts.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out long passages that occur in several places."""
    return repeats.drop_repeats(docs, length=PASSAGE_BYTES)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to its target share of words."""
    return mixing.mix_sources(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``ids``, the packed token ids of each text, and ``exact``, whether they decode to its very bytes.

    Columns of these names in ``docs`` are replaced.
    """
    ranks = byte_pairs.read_ranks()
    encoded = byte_pairs.encode_documents(docs.drop("ids", "exact"), ranks)
    text = F.coalesce("doc.text", F.lit("")).cast("binary")
    return byte_pairs.decode_ids(encoded, ranks).select("doc.*", "ids", (F.col("decoded") == text).alias("exact"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_near_duplicate),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and read again by the next stage."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
