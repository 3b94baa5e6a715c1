"""Exact search for the highest inner products, with candidates ruled out by pivots.

The distances from every vector to a few pivots are worked out once.  By the
triangle inequality, the largest difference between a query's and a candidate's
distance to one pivot is a lower bound on their distance, and so gives an upper
bound on their inner product.  Candidates are scored in the order of that bound,
until the next bound is below the worst score kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlake.llm.frames import checkpointed
from flowlake.llm.vectors import matrix, usable
from flowlake.sources.files import read_table

PIVOTS = 32
CANDIDATES, QUERIES, CHUNK = 4096, 256, 256


def _blocks(vectors: DataFrame, pivots: np.ndarray, rows: int) -> DataFrame:
    """Blocks of at most ``rows`` vectors: keys, components and distances to the pivots, packed."""
    width = pivots.shape[1]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, count = TaskContext.get().partitionId(), 0
        for batch in batches:
            for i in range(0, batch.num_rows, rows):
                part = batch.slice(i, rows)
                x = matrix(part.column("vector"), width)
                far = np.sqrt(((x[:, None, :] - pivots[None]) ** 2).sum(axis=2))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([task << 32 | count]), pa.array([part.column("key").to_numpy().tobytes()], pa.binary()),
                     pa.array([x.tobytes()], pa.binary()), pa.array([far.tobytes()], pa.binary())],
                    ["block", "ids", "x", "far"])
                count += 1

    return vectors.mapInArrow(pack, "block long, ids binary, x binary, far binary")


def _best(q, q_far, q_id, ids, x, far, squares, k):
    """Positions and scores of at least the ``k`` best candidates of one query, ties included."""
    apart = np.abs(far - q_far).max(axis=1)
    bound = (q @ q + squares - apart ** 2) / 2
    bound += 1e-9 * (q @ q + squares) + 1e-6  # above any rounding of the distances
    bound[ids == q_id] = -np.inf
    order = np.argsort(-bound)
    order = order[:np.count_nonzero(np.isfinite(bound))]
    kept, scores = order[:0], np.empty(0)
    for i in range(0, len(order), CHUNK):
        if len(scores) >= k and bound[order[i]] < np.partition(scores, -k)[-k]:
            break
        more = order[i:i + CHUNK]
        kept, scores = np.append(kept, more), np.append(scores, x[more] @ q)
        best = np.lexsort((ids[kept], -scores))[:k]
        kept, scores = kept[best], scores[best]
    return kept, scores


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``key`` and ``score`` of each query's ``k`` highest inner products.

    Both tables have ``key`` (long) and ``vector``, whose components are whole
    numbers, so that scores are exact (up to 2**53).  Ties go to the smaller
    key; a query's own key is no candidate.  Rows without a key take no part.
    Queries and candidates meet in blocks, and each pair of blocks returns at
    most ``k`` rows a query.
    """
    queries, candidates = (t.where("key IS NOT NULL AND vector IS NOT NULL") for t in (queries, candidates))
    width = candidates.agg(F.max(F.size("vector"))).first()[0] or 1
    width = max(width, queries.agg(F.max(F.size("vector"))).first()[0] or 1)
    chosen = candidates.orderBy(F.xxhash64("key")).limit(PIVOTS).select("vector").collect()
    pivots = np.zeros((max(1, len(chosen)), width))
    for i, (v,) in enumerate(chosen):
        pivots[i, :len(v)] = v
    asked = checkpointed(_blocks(queries, pivots, QUERIES))
    there = checkpointed(_blocks(candidates, pivots, CANDIDATES))
    meet = asked.select(F.struct("*").alias("q")).crossJoin(there.select("block")).repartition("block", "q.block")
    sides = meet.join(there, "block").select("q.*", *[F.col(n).alias(f"c_{n}") for n in ("ids", "x", "far")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                q_ids, ids = (np.frombuffer(batch.column(n)[r].as_py(), np.int64) for n in ("ids", "c_ids"))
                q, x = (np.frombuffer(batch.column(n)[r].as_py()).reshape(-1, width) for n in ("x", "c_x"))
                q_far, far = (np.frombuffer(batch.column(n)[r].as_py()).reshape(-1, len(pivots)) for n in ("far", "c_far"))
                squares = (x * x).sum(axis=1)
                for i, q_id in enumerate(q_ids):
                    at, scores = _best(q[i], q_far[i], q_id, ids, x, far, squares, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), q_id)), pa.array(ids[at]), pa.array(scores.astype(np.int64))],
                        ["query_id", "key", "score"])

    found = sides.mapInArrow(search, "query_id long, key long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "key", "score")


def run_vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest rows, by inner product of vectors scaled to whole numbers, of every hundredth vector."""
    table = read_table(spark, tables_dir, "embeddings").where(usable(F.col("embedding")))
    scaled = table.select(F.col("vec_id").cast("long").alias("key"),
                          F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return top_inner_products(scaled.where("key % 100 = 0"), scaled).withColumnRenamed("key", "vec_id")
