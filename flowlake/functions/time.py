"""Processing-time stamps and recency tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ts_lit(value: datetime) -> Column:
    """A timestamp literal; a naive datetime is taken as UTC wall time."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value).cast("timestamp")


def stamp(df: DataFrame, name: str, as_of: datetime | None = None) -> DataFrame:
    """Add the processing time: ``as_of`` when given, else the query's time.

    ``current_timestamp`` is evaluated once per query (or micro-batch), so
    every row of one run carries the same value.
    """
    value = ts_lit(as_of) if as_of is not None else F.current_timestamp()
    return df.withColumn(name, value)


def is_recent(column: Column | str, max_age: timedelta, as_of: datetime) -> Column:
    """``column >= as_of - max_age``: inclusive, and future times pass."""
    c = F.col(column) if isinstance(column, str) else column
    return c >= ts_lit(as_of - max_age)
