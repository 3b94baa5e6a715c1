"""Event-time windows: sliding or tumbling averages, with or without a watermark.

The same transform works on a batch DataFrame and on a stream.  On a stream
with a watermark and append output, each window is emitted once, when the
watermark passes its end; readings older than the watermark are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_averages(df: DataFrame, time: str, measures: dict[str, str], size: str,
                    slide: str | None = None, keys: Sequence[str] = (),
                    count_name: str | None = "readings") -> DataFrame:
    """Means of ``measures`` (output name -> column) per window and optional keys.

    Windows are ``[start, start + size)`` with starts on multiples of
    ``slide`` since the epoch (``slide`` defaults to ``size``: tumbling).
    Means skip NULL; ``count_name`` counts the rows of each window.  Spark
    aggregates partially on every partition before the shuffle, so a window
    or key holding a large share of the rows costs no more than any other.
    """
    w = F.window(time, size, slide or size)
    aggs: list[Column] = [F.avg(col).alias(name) for name, col in measures.items()]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = df.groupBy(*keys, w.alias("window")).agg(*aggs)
    return out.select(*keys, F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"),
                      *[F.col(n) for n in measures], *([F.col(count_name)] if count_name else []))


def with_watermark(stream: DataFrame, time: str, delay: str) -> DataFrame:
    """Declare how late rows may arrive; state older than that is dropped."""
    return stream.withWatermark(time, delay)
