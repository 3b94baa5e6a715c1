"""Mix document sources to target weights by repeating or thinning their documents.

Each source gets a target number of words.  Its documents are then emitted
``floor(rate)`` times, where ``rate`` is target over present words, and once
more with a probability equal to the fraction that is left.  The draw comes
from a hash of the document's id and text, so a rerun takes the same copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlake.llm.frames import broadcast_measured, checkpointed, packed
from flowlake.sources.files import read_table

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Weights that sources take in turn, in the code point order of their names.
WEIGHTS = (5, 2, 1)
#: A source contributes at most this many times its own words.
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Words in ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source, from rows of ``source`` and ``size``.

    The sources share the sum of all sizes by weight.  A target stops at
    ``max_repeats`` times its source's own size, and what is cut off is shared
    out again by weight among the others until no target is above its limit:
    every target is the smaller of its limit and ``level * weight`` for one
    common level.  Walking the sources by limit per weight, the level is the
    largest of (words left to share) / (weight left to share them).

    One row per source: ``source`` (NULL is a source of its own, ordered
    last), ``source_size``, ``target``.  The two orderings run over one row
    per source, not over documents.
    """
    everything = Window.partitionBy()
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    by_limit = everything.orderBy("limit_per_weight", F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = (totals.withColumn("weight", F.get(cycle, place))
                .withColumn("limit", F.col("source_size") * max_repeats)
                .withColumn("limit_per_weight", F.col("limit") / F.col("weight")))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    shared = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    level = weighted.withColumn("level", shared / F.sum("weight").over(onward))
    return (level.withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def mixing_plan(docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                seed: int = 0, source: str = "source", text: str = "text",
                key: str = "doc_id") -> DataFrame:
    """How often each document goes into the mix.

    Returns ``doc`` (the input row as a struct), ``size`` (its words),
    ``source_size`` and ``target`` of its source, and ``copies``.  Documents
    without words count as size 0 and follow the rate of their source; a
    source without any words has rate 0.  Rows that share both key and text share a draw.
    """
    sized = packed(docs, source=F.col(source), key=F.col(key), digest=F.xxhash64(text), size=word_count(F.col(text)))
    targets = broadcast_measured(
        checkpointed(source_targets(sized.select("source", "size"), weights, max_repeats)), ("source",))
    targets = targets.withColumnRenamed("source", "target_source")
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("key"), F.col("digest")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    copies = F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)
    return (sized.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
            .select("doc", "size", "source_size", "target", copies.alias("copies")))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every input row, unchanged, as often as the plan says.

    Takes the options of :func:`mixing_plan`.  An empty table gives an empty mix.
    """
    return (mixing_plan(docs, **options)
            .select(F.explode(F.array_repeat("doc", F.col("copies").cast("int"))).alias("doc"))
            .select("doc.*"))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the table: its size, its source's size and target, and the words the mix takes."""
    plan = mixing_plan(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return plan.select("doc.doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"))
