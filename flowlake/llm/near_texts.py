"""Near-duplicate texts: fast similarity sketches, banding, and a check on the full shingle sets.

A document's set holds its distinct runs of five words.  The sketch throws all
shingles into bins in rounds, each with a new hash, and keeps per bin the
smallest value of the first round that reached it; after that, every bin still
empty takes the smallest of one more hash.  So every coordinate fills, also for
tiny sets, at about the cost of one or two hashes per shingle.  Documents whose
sketches agree in a whole band belong to one family.  A family is dealt to
blocks, and every two blocks are compared in one task: sets whose sketches are
near enough, and which no link joins yet, by their full shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlake.llm.components import components
from flowlake.llm.frames import broadcast_measured, checkpointed, packed, small_batches
from flowlake.llm.linear_text import WordHashes
from flowlake.sources.files import read_table

WORDS_PER_SHINGLE = 5
#: Sets are linked when 100 * intersection is at least this many times their union.
PERCENT = 75
#: 32 bands of 4 coordinates: two sets at the limit share a band with all but 5 in a million chances.
BANDS, ROWS = 32, 4
BINS = 512
#: One bit of each bin estimates how alike two sets are.  At the limit, 64 of the 512 bits
#: differ on average; more than 105 do in less than one pair of ten million.
MOST_UNLIKE_BITS = 105

_STEP = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str, words: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; all words make one where there are fewer than five.

    Only A to Z are lower-cased, and only ASCII white space separates words.
    """
    h = words.of(text.encode("utf-8", "surrogatepass").lower().split())
    n = min(len(h), WORDS_PER_SHINGLE)
    if not n:
        return h
    out = np.full(len(h) - n + 1, n, np.uint64)
    for k in range(n):
        out = _mix(out * _STEP + h[k:len(h) - n + 1 + k])
    return np.unique(out)


def sketch(shingles: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One value per bin, from the first round in which a shingle fell into it."""
    out = np.full(bins, _NONE)
    round_bits = np.uint64((2 * bins - 1).bit_length())  # the last fill counts on from the rounds, one for each bin
    low = np.uint64(64) - round_bits
    block = max(1, 1024 // len(shingles))
    for first in range(0, bins, block):
        rounds = np.arange(first, min(first + block, bins), dtype=np.uint64)[:, None]
        x = _mix(shingles + _STEP * (rounds + np.uint64(1)))
        np.minimum.at(out, (x % np.uint64(bins)).astype(np.int64).ravel(),
                      (rounds << low | x >> round_bits).ravel())
        if (out != _NONE).all():
            return out
    left = np.flatnonzero(out == _NONE).astype(np.uint64)[:, None] + np.uint64(bins)
    last = _mix(shingles + _STEP * (left + np.uint64(1))).min(axis=1)
    out[out == _NONE] = left[:, 0] << low | last >> round_bits
    return out


def _word_hashes() -> WordHashes:
    return WordHashes(xxhash.xxh64_intdigest)


def _source(key: str, text: str) -> Column:
    """Names a row by its key and text; never NULL, and equal only for equal copies."""
    return F.xxhash64(key, text)


def sketched(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, ``n_shingles``, ``set_id`` (equal for equal sets), ``bands``, a hash for each band, and ``bits``.

    ``bits`` holds one bit of each bin.  Rows without words have an empty set
    and NULL in the last three.
    """
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("n_shingles", T.LongType()),
                           T.StructField("set_id", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType())),
                           T.StructField("bits", T.ArrayType(T.LongType()))])

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_hashes()
        salts = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            sizes, ids, bands, bits = [], [], [], []
            for value in batch.column("text"):
                shingles = shingle_set(value.as_py() or "", words)
                sizes.append(len(shingles))
                if not len(shingles):
                    ids.append(None)
                    bands.append(None)
                    bits.append(None)
                    continue
                ids.append(xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63))
                values = _mix(sketch(shingles))
                bits.append(np.packbits((values & np.uint64(1)).astype(bool)).view(np.int64))
                folded = salts
                for row in values[:BANDS * ROWS].reshape(BANDS, ROWS).T:
                    folded = _mix(folded * _STEP + row)
                bands.append(folded.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                ["key", "n_shingles", "set_id", "bands", "bits"])

    return small_batches(docs).select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(make, schema)


#: Sets that may be alike are dealt to blocks of about this many shingles; a task holds two blocks at a time.
BLOCK_SHINGLES = 400_000


class _Cell:
    """The sets of one or two blocks, compared where a link would join two groups."""

    def __init__(self):
        self.ids, self.sets, self.bits, self.blocks = [], [], [], []

    def add(self, set_id: int, block: int, bits: list[int], shingles: np.ndarray) -> None:
        self.ids.append(set_id)
        self.sets.append(shingles)
        self.bits.append(bits)
        self.blocks.append(block)

    def links(self) -> Iterator[tuple[int, int]]:
        """Pairs of linked sets that are enough to join all groups of the cell."""
        sizes, bits, blocks = np.array([len(s) for s in self.sets]), np.array(self.bits, np.int64).view(np.uint64), np.array(self.blocks)
        groups, across = np.arange(len(sizes)), blocks[0] != blocks[-1]
        for i in range(len(sizes) - 1):
            rest = slice(i + 1, None)
            maybe = ((groups[rest] != groups[i]) & (100 * np.minimum(sizes[rest], sizes[i]) >= PERCENT * np.maximum(sizes[rest], sizes[i]))
                     & (np.bitwise_count(bits[rest] ^ bits[i]).sum(axis=1) <= MOST_UNLIKE_BITS))
            if across:
                maybe &= blocks[rest] != blocks[i]
            others = np.flatnonzero(maybe) + i + 1
            if not len(others):
                continue
            own, theirs = self.sets[i], np.concatenate([self.sets[j] for j in others])
            same = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
            both = np.add.reduceat(same.astype(np.int64), np.append(0, np.cumsum(sizes[others])[:-1]))
            for j in others[100 * both >= PERCENT * (sizes[i] + sizes[others] - both)]:
                if groups[j] != groups[i]:
                    groups[groups == groups[j]] = groups[i]
                    yield self.ids[i], self.ids[j]


def links_of(sets: DataFrame) -> DataFrame:
    """``a`` and ``b``: linked sets, enough to join every set to its group.

    ``sets`` has ``set_id``, ``text``, ``bits``, ``family``, which is equal for all
    sets that may be alike, ``block``, a part of the family, and ``blocks``, their
    number.  Every two blocks of a family meet in one task, which reads each text
    once and keeps one such cell at a time.
    """
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    met = sets.select("*", other).select(
        "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "set_id", "bits", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, now, cell = _word_hashes(), None, _Cell()

        def found() -> pa.RecordBatch:
            pairs = list(cell.links()) if cell.ids else []
            return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])

        for batch in batches:
            ready = []
            for family, low, high, block, set_id, bits, text in zip(*(column.to_pylist() for column in batch.columns)):
                if (family, low, high) != now:
                    ready.append(found())
                    now, cell = (family, low, high), _Cell()
                cell.add(set_id, block, bits, shingle_set(text, words))
            yield from (r for r in ready if r.num_rows)
        yield found()

    cells = ("family", "low", "high")
    return small_batches(met).repartition(*cells).sortWithinPartitions(*cells, "block").mapInArrow(compare, "a long, b long")


def _judged(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The columns of ``near_duplicates`` and ``source``, which names the key and text of a row."""
    named = docs.select(F.struct(F.col(key).alias("key"), _source(key, text).alias("source")).alias("id"),
                        F.col(text).alias("text"))
    rows = checkpointed(sketched(named, "id").select("key.*", "n_shingles", "set_id", "bands", "bits")
                        .withColumn("row", F.monotonically_increasing_id()))
    sets = rows.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.any_value("n_shingles").alias("n_shingles"), F.min("source").alias("source"),
        F.any_value("bands").alias("bands"), F.any_value("bits").alias("bits"))
    banded = sets.select("set_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("set_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    families = components(banded.join(shared, "band").select("set_id", "first"), "set_id", "first")
    members = sets.drop("bands").join(families.select(F.col("node").alias("set_id"), F.col("component").alias("family")), "set_id")
    sizes = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    placed = checkpointed(members.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks"))))
    wanted = broadcast_measured(placed.select("set_id", "source"))
    texts = (docs.select(_source(key, text).alias("source"), F.col(text).alias("text"))
             .join(wanted, "source").select("set_id", "text").dropDuplicates(["set_id"]))
    links = links_of(texts.join(placed, "set_id").select("set_id", "text", "bits", "family", "block", "blocks"))
    groups = components(links, "a", "b")
    named = (rows.join(groups.select(F.col("node").alias("set_id"), "component"), "set_id", "left")
             .withColumn("group", F.coalesce("component", "set_id")))
    smallest = named.where("group IS NOT NULL").groupBy("group").agg(
        F.min(F.struct(F.isnull("key").alias("no_key"), "key", "row")).alias("smallest"))
    return (named.join(smallest, "group", "left")
            .select("key", "source", "n_shingles", F.coalesce("smallest.key", "key").alias("component_id"),
                    F.coalesce(F.col("row") == F.col("smallest.row"), F.lit(True)).alias("kept")))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` (smallest key reachable by links) and ``kept``, per row of ``docs``.

    Rows with equal sets are one node of the graph, so a text copied any number
    of times costs one comparison.  Exactly one row of each group is kept, also
    where rows share a key or have none; a NULL key counts as the largest.  Rows
    without words are linked with nothing and kept.
    """
    return _judged(docs, key, text).drop("source")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, but of each group of near-duplicates only one, with the smallest key.

    Rows are told apart by key and text.  Where the one that stays occurs
    several times, any one of its copies stays.
    """
    gone = checkpointed(_judged(docs, key, text).groupBy("key", "source")
                        .agg(F.bool_or("kept").alias("once"), F.bool_and("kept").alias("all")).where("NOT all"))
    rows = packed(docs, row_key=F.col(key), row_source=_source(key, text))
    same = F.col("row_key").eqNullSafe(F.col("key")) & (F.col("row_source") == F.col("source"))
    left = rows.join(broadcast_measured(gone), same, "left_anti").select("doc.*")
    copied = gone.where("once")
    if copied.isEmpty():
        return left
    return left.union(rows.join(broadcast_measured(copied), same).dropDuplicates(["row_key", "row_source"]).select("doc.*"))


def run_near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the size of its shingle set, its group of near-duplicates, and whether it stays."""
    found = near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.withColumnRenamed("key", "doc_id")
