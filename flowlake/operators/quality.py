"""Data-quality operators: missing-value profiles, distinct counts, dedupe, attrition.

Each profile is a single aggregate over the table (one scan, partial
aggregation on every partition), reshaped into one row per column with
``unpivot``; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlake.functions.numbers import is_missing


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with NULL in any column, or NaN in any float or double column.

    Every column counts, even one no later step uses; empty text is present.
    """
    return df.dropna(how="any")


def _unpivot_one_row(agg: DataFrame, ids: list[str], names: list[str],
                     value_name: str) -> DataFrame:
    return agg.unpivot(ids, names, "column_name", value_name)


def missing_profile(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """``(column_name, missing, total_rows)``: NULLs (and NaNs in float columns).

    With ``table_name`` a leading ``table_name`` column is added.
    """
    aggs = [F.count_if(is_missing(F.col(f"`{f.name}`"), f.dataType)).alias(f.name)
            for f in df.schema.fields]
    one = df.agg(*aggs, F.count(F.lit(1)).alias("total_rows"))
    out = _unpivot_one_row(one, ["total_rows"], df.columns, "missing")
    out = out.select("column_name", "missing", "total_rows")
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def count_distinct_with_null(column: Column | str) -> Column:
    """Aggregate: exact distinct values, NULL counting as one more value."""
    c = F.col(f"`{column}`") if isinstance(column, str) else column
    return F.count_distinct(c) + F.coalesce(F.max(c.isNull().cast("long")), F.lit(0))


def distinct_counts(df: DataFrame) -> DataFrame:
    """``(column_name, distinct_count)``: exact distinct values, NULL counting as one.

    Spark plans the per-column distinct aggregates as one expand-and-aggregate
    job with partial aggregation, so hot values collapse before the shuffle.
    """
    one = df.agg(*[count_distinct_with_null(name).alias(name) for name in df.columns])
    return one.unpivot([], df.columns, "column_name", "distinct_count").select(
        "column_name", F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"))


# Types the HLL sketch hashes directly; other columns are hashed by their text form.
_SKETCH_NUMBERS = (T.IntegerType, T.LongType)


def approx_distinct_counts(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``(column_name, approx_distinct)``: HyperLogLog estimate of non-NULL values.

    One pass with one DataSketches HLL sketch per column (``2**lg_config_k``
    buckets, about 0.8% relative error at the default, exact for small
    counts).  A sketch is a compact binary buffer, so partial sketches merge
    cheaply in the single final task however large the input is.  The sketch
    skips empty text, so text gets a fixed one-character prefix first and an
    empty value still counts.
    """
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if not isinstance(f.dataType, _SKETCH_NUMBERS):
            c = F.concat(F.lit("v"), c.cast("string"))
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)).alias(f.name))
    one = df.agg(*aggs)
    return one.unpivot([], df.columns, "column_name", "approx_distinct").select(
        "column_name", F.col("approx_distinct").cast("long"))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column (NULL equal to NULL)."""
    return df.dropDuplicates()


@dataclass
class Attrition:
    """Rows read, kept and removed by a filtering or deduplicating step."""

    rows_read: int
    rows_kept: int

    @property
    def rows_removed(self) -> int:
        return self.rows_read - self.rows_kept


def write_with_attrition(source: DataFrame, step: Callable[[DataFrame], DataFrame],
                         write: Callable[[DataFrame], None]) -> Attrition:
    """Apply ``step`` to ``source``, write the result, and count both sides.

    The counts are gathered by ``observe`` during the single write job, so
    the input is read once.  Spark may leave out the count of an empty input,
    so the input is tested for that, but only when no row was kept.  ``write``
    stores the rows as they come, without another shuffle.
    """
    before, after = Observation("rows_read"), Observation("rows_kept")
    counted_in = source.observe(before, F.count(F.lit(1)).alias("n"))
    write(step(counted_in).observe(after, F.count(F.lit(1)).alias("n")))
    kept = int(after.get["n"])
    if kept == 0 and source.isEmpty():
        return Attrition(0, 0)
    return Attrition(int(before.get["n"]), kept)


def quarantine(rows: DataFrame, tests: dict[str, Column], columns: Sequence[str], path: str) -> tuple[int, dict[str, int]]:
    """Write the rows that fail a test to ``path``; returns the number of rows, and of failures by test.

    A row fails where its test is true; one that fails several tests counts in
    each and is written once, with their names in ``failed_checks``.  Counts
    are gathered during the write, so the input is read once.
    """
    failed = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in tests.items()]))
    named = rows.select(*columns, failed.alias("failed_checks"))
    seen = Observation("checks")
    counts = [F.count_if(F.array_contains("failed_checks", name)).alias(name) for name in tests]
    empty = rows.isEmpty()
    watched = named if empty else named.observe(seen, F.count(F.lit(1)).alias("rows"), *counts)
    watched.where(F.size("failed_checks") > 0).write.mode("overwrite").parquet(path)
    if empty:
        return 0, dict.fromkeys(tests, 0)
    return int(seen.get["rows"]), {name: int(seen.get[name]) for name in tests}


def attrition_frame(spark, rows: list[tuple[str, Attrition]],
                    label: str = "table_name") -> DataFrame:
    """A small report of named attrition counts."""
    schema = T.StructType([
        T.StructField(label, T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_kept", T.LongType()),
        T.StructField("rows_removed", T.LongType()),
    ])
    return spark.createDataFrame(
        [(name, a.rows_read, a.rows_kept, a.rows_removed) for name, a in rows], schema)


@contextmanager
def cached(df: DataFrame):
    """Materialise ``df`` once for several actions, then release it."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
