"""Small DataFrame helpers that the operators of this package share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.session import checkpoint_root

#: A derived table may be broadcast when its measured size is below this many bytes.
BROADCAST_BYTES = 32 * 1024 * 1024
#: Bytes of rows that Spark hands to a Python task at a time.
BATCH_BYTES = 4 * 1024 * 1024


def small_batches(df: DataFrame) -> DataFrame:
    """``df``, in a session that hands Python tasks few bytes at a time, however long its texts are.

    Spark reads this setting when the plan runs, so it stays set for the session.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept on the shared checkpoint storage.

    Later steps read it from there, also after executors are lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_measured(df: DataFrame, text_columns: tuple[str, ...] = (),
                       limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint if all its rows together are small, else unchanged.

    The size is measured on the whole table: 64 bytes a row and the bytes of
    its text columns.  Pass a table that is cheap to read twice.
    """
    row = F.lit(64)
    for name in text_columns:
        row = row + F.coalesce(F.octet_length(name), F.lit(0))
    size = df.agg(F.sum(row.cast("long"))).first()[0] or 0
    return F.broadcast(df) if size <= limit else df


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """The columns given, computed on ``df``, and ``doc``, a struct of the whole input row."""
    return df.select(F.struct("*").alias("doc"), *[c.alias(n) for n, c in columns.items()])


def place_of(column: str, df: DataFrame) -> int:
    """Place of ``column`` among the columns of ``df``, also if it is spelled in another case."""
    names = df.columns if column in df.columns else [name.lower() for name in df.columns]
    return names.index(column if column in names else column.lower())


def empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)
