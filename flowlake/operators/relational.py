"""Relational building blocks: filters, joins, grouped sums, shares and top-k.

Most are one or two DataFrame calls; they exist to fix the semantics the
jobs rely on (inclusive bounds, exact money, NULL-safe keys, deterministic
tie-breaks) in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlake.functions.numbers import round_half_up


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Runs ``limit(max_rows + 1).count()``, which stops reading as soon as the
    bound is exceeded, so the check is cheap even on a large input.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def filter_between(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Inclusive range; NULL is dropped."""
    return df.where(F.col(column).between(lo, hi))


def filter_in(df: DataFrame, column: str, values: Sequence[str],
              ignore_case: bool = False) -> DataFrame:
    """Exact membership, or membership ignoring case (spaces still count)."""
    c = F.col(column)
    if ignore_case:
        return df.where(F.lower(c).isin([v.lower() for v in values]))
    return df.where(c.isin(list(values)))


def filter_outside(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Values strictly below ``lo`` or above ``hi``; the bounds are normal."""
    c = F.col(column)
    return df.where((c < lo) | (c > hi))


def null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition matching NULL to NULL on every key."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Inner equi-join of a fact table to each ``(dimension, key)``; orphans drop.

    The strategy is left to Spark: a dimension under the broadcast threshold
    (or found small at run time by adaptive execution) is broadcast, a large
    one is joined by sort-merge with skewed partitions split.
    """
    out = fact
    for dim, key in dims:
        out = out.join(dim, key, "inner")
    return out


def join_prefer(left: DataFrame, right: DataFrame, key: str, prefer: str,
                left_cols: Sequence[str], right_cols: Sequence[str]) -> DataFrame:
    """Inner join on ``key``; the shared column ``prefer`` comes from the left side."""
    lf, rt = left.alias("l"), right.alias("r")
    cols = [F.col(f"l.{c}") for c in left_cols]
    if prefer not in left_cols:
        cols.append(F.col(f"l.{prefer}"))
    cols += [F.col(f"r.{c}") for c in right_cols if c not in (key, prefer)]
    return lf.join(rt, F.col(f"l.{key}") == F.col(f"r.{key}"), "inner").select(*cols)


def group_sum_exact(df: DataFrame, keys: Sequence[str], value: Column,
                    name: str, scale: int = 2) -> DataFrame:
    """Exact decimal sum per key, rounded half away from zero after summing."""
    return df.groupBy(*keys).agg(round_half_up(F.sum(value), scale).alias(name))


def group_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key; NULL is its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def conditional_count(predicate: Column) -> Column:
    """Aggregate: rows satisfying ``predicate``; 0 for a group without any."""
    return F.count_if(predicate)


def share_of_total(agg: DataFrame, value: str, name: str, scale: int = 2) -> DataFrame:
    """Add ``name = round(value / sum(value) * 100, scale)``; NULL when the total is 0.

    The total is a one-row global aggregate joined back by broadcast, so the
    grouped rows stay distributed.  Values are exact decimals throughout.
    """
    dec = T.DecimalType(20, scale)
    total = agg.agg(F.sum(F.col(value).cast(dec)).alias("__total"))
    part = F.col(value).cast(dec) * F.lit(100)
    return (agg.join(F.broadcast(total), how="cross")
            .withColumn(name, F.round(F.try_divide(part, F.col("__total")), scale).cast("double"))
            .drop("__total"))


def with_place(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "place") -> DataFrame:
    """Add the place of each row within its group: equals share one, and the next place counts them all."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*group).orderBy(*order)))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a bounded top-k, not a full sort)."""
    return df.orderBy(*order).limit(k)


def preview_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``min(n, row count)`` rows, for inspection."""
    return df.limit(n)
