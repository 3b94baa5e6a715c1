"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors at a cosine of at least ``c`` lie within ``epsilon = sqrt(2 - 2c)``.
The vectors are turned onto their leading principal directions, laid on a grid
of that width, and sorted by grid cell.  The sorted sequence is cut into blocks.
Blocks that are farther apart than epsilon in any leading direction cannot hold
a link and are skipped; the others are joined by halving both sides again and
again with the same test, down to pieces that are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlake.llm.components import components
from flowlake.llm.frames import checkpointed
from flowlake.llm.vectors import matrix, usable
from flowlake.sources.files import read_table

COSINE = 0.98
#: Leading principal directions that the grid uses.
DIRECTIONS = 6
BLOCK, PIECE = 512, 64


def principal_directions(vectors: DataFrame, width: int, directions: int = DIRECTIONS) -> np.ndarray:
    """Leading eigenvectors of the second moments of all unit vectors, one per column."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = _unit(matrix(batch.column("vector"), width))
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(width * width), pa.int32()), pa.array(total.ravel())],
                                         ["slot", "value"])

    sums = vectors.select("vector").mapInArrow(moments, "slot int, value double").groupBy("slot").agg(F.sum("value"))
    total = np.zeros(width * width)
    for slot, value in sums.collect():  # width * width numbers, however many vectors there are
        total[slot] = value
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1][:, :directions]


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _join(x, y, p, q, epsilon, cosine, out, i=0, j=0):
    """Fill ``out`` with the links between ``x`` and ``y``; ``p`` and ``q`` are their grid coordinates."""
    gap = np.maximum(p.min(axis=0) - q.max(axis=0), q.min(axis=0) - p.max(axis=0))
    if gap.max() > epsilon:
        return
    if len(x) <= PIECE and len(y) <= PIECE:
        out[i:i + len(x), j:j + len(y)] = x @ y.T >= cosine
    elif len(x) >= len(y):
        h = len(x) // 2
        _join(x[:h], y, p[:h], q, epsilon, cosine, out, i, j)
        _join(x[h:], y, p[h:], q, epsilon, cosine, out, i + h, j)
    else:
        h = len(y) // 2
        _join(x, y[:h], p, q[:h], epsilon, cosine, out, i, j)
        _join(x, y[h:], p, q[h:], epsilon, cosine, out, i, j + h)


def _groups(links: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column, the smallest id it reaches through ``links``."""
    top = np.iinfo(np.int64).max
    while True:
        b2 = np.minimum(b, np.where(links, a[:, None], top).min(axis=0))
        a2 = np.minimum(a, np.where(links, b2[None, :], top).min(axis=1))
        if (a2 == a).all() and (b2 == b).all():
            return a, b
        a, b = a2, b2


def near_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 cosine: float = COSINE) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for every row; only rows of one label are compared.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest key reachable.  Rows without a label, and vectors that are NULL,
    zero, or hold NULL or non-finite components, have no links.  Equal vectors
    of a label are compared once, as one node with a count.  A pair of blocks
    returns counts and one edge per node, never all its links.
    """
    named = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    fit = usable(F.col("vector")) & F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0)
    named = named.withColumn("node", F.when(fit, F.xxhash64("label", "vector")))
    nodes = checkpointed(named.where("node IS NOT NULL").groupBy("node").agg(
        F.any_value("label").alias("label"), F.any_value("vector").alias("vector"), F.count("*").alias("copies")))
    width = nodes.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return named.select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"),
                            F.lit(True).alias("kept"))
    epsilon = float(np.sqrt(2 - 2 * cosine)) + 1e-6
    turn = principal_directions(nodes, width)
    used = turn.shape[1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor(_unit(matrix(batch.column("vector"), width)) @ turn / epsilon).astype(np.int32)
            yield batch.append_column("cells", pa.array(list(cells), pa.list_(pa.int32())))

    placed = nodes.mapInArrow(place, T.StructType([*nodes.schema.fields, T.StructField("cells", T.ArrayType(T.IntegerType()))]))
    order = ["label", *[F.col("cells")[i] for i in range(used)], "node"]
    ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, count = TaskContext.get().partitionId(), 0
        for batch in batches:
            for kind, same in batch.groupby("label", sort=False):
                for i in range(0, len(same), BLOCK):
                    part = same.iloc[i:i + BLOCK]
                    x = np.zeros((len(part), width))
                    for k, v in enumerate(part["vector"]):
                        x[k, :len(v)] = v
                    first = np.floor(_unit(x) @ turn[:, 0] / epsilon).astype(int)
                    yield pd.DataFrame({"block": [task << 32 | count], "label": [kind], "low": [first.min()],
                                        "high": [first.max()], "ids": [part["node"].to_numpy(np.int64).tobytes()],
                                        "copies": [part["copies"].to_numpy(np.int64).tobytes()],
                                        "x": [_unit(x).tobytes()]})
                    count += 1

    label_type = nodes.schema["label"].dataType.simpleString()
    blocks = checkpointed(ordered.mapInPandas(cut, f"block long, label {label_type}, low int, high int, "
                                                   "ids binary, copies binary, x binary"))
    # Only blocks that share or neighbour a cell of the first direction meet.
    reach = blocks.select("block", "label", F.explode(F.sequence("low", "high")).alias("cell"))
    wide = blocks.select(F.col("block").alias("other"), "label", F.explode(F.sequence(F.col("low") - 1, F.col("high") + 1)).alias("cell"))
    pairs = reach.join(wide, ["label", "cell"]).where("block <= other").select("block", "other").distinct()
    sides = (pairs.join(blocks.select("block", "ids", "copies", "x"), "block")
             .join(blocks.select(F.col("block").alias("other"), F.col("ids").alias("ids2"),
                                 F.col("copies").alias("copies2"), F.col("x").alias("x2")), "other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                get = {n: batch.column(n)[r].as_py() for n in batch.schema.names}
                a, b = np.frombuffer(get["ids"], np.int64), np.frombuffer(get["ids2"], np.int64)
                m, n = np.frombuffer(get["copies"], np.int64), np.frombuffer(get["copies2"], np.int64)
                x, y = np.frombuffer(get["x"]).reshape(-1, width), np.frombuffer(get["x2"]).reshape(-1, width)
                links = np.zeros((len(a), len(b)), bool)
                _join(x, y, x @ turn, y @ turn, epsilon, cosine, links)
                itself = get["block"] == get["other"]
                if itself:
                    np.fill_diagonal(links, False)
                ga, gb = _groups(links, a, b)
                node, group, count = a, ga, links @ n
                if not itself:
                    node, group, count = np.append(a, b), np.append(ga, gb), np.append(count, m @ links)
                some = count > 0
                yield pa.RecordBatch.from_arrays([pa.array(v[some]) for v in (node, group, count)],
                                                 ["node", "group", "count"])

    found = checkpointed(sides.mapInArrow(compare, "node long, group long, count long"))
    counts = found.groupBy("node").agg(F.sum("count").alias("others"))
    joined = components(found.select("node", "group"), "node", "group")
    per_node = (nodes.select("node", "copies").join(counts, "node", "left").join(joined, "node", "left")
                .select("node", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "node").alias("component")))
    linked = named.select("key", "node").join(per_node, "node", "left")
    smallest = linked.where("component IS NOT NULL").groupBy("component").agg(F.min("key").alias("smallest"))
    component = F.coalesce("smallest", "key")
    return linked.join(smallest, "component", "left").select(
        "key", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("key").eqNullSafe(component).alias("kept"))


def run_near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector of the table: its links, its group, and whether it stays."""
    return near_vectors(read_table(spark, tables_dir, "embeddings")).withColumnRenamed("key", "vec_id")
