"""Size checks, and joins that leave broadcasting to Spark's own measure of bytes."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowlake.operators.relational import has_at_most
from flowlake.plans.athletes import bio_join


def test_has_at_most_at_and_around_the_bound(spark):
    df = spark.range(10)
    assert has_at_most(df, 10)
    assert has_at_most(df, 11)
    assert not has_at_most(df, 9)
    assert has_at_most(spark.range(0), 0)


def test_wide_biographies_carry_no_broadcast_hint(spark):
    results = spark.range(200).select(F.col("id").alias("athlete_id"), *[
        F.lit("x").alias(c) for c in ("sport", "event", "medal", "country_noc")])
    # 200 rows of 200,000 bytes each: few rows, but above Spark's limit for a broadcast.
    wide = spark.range(200).select(F.col("id").alias("athlete_id"), F.repeat(F.lit("y"), 200_000 + F.col("id").cast("int"))
                                   .alias("sex"), F.lit("180").alias("height"), F.lit("80").alias("weight"))
    joined = bio_join(results, wide)
    assert joined.select(F.sum(F.length("sex"))).first()[0] == 200 * 200_000 + 199 * 100
    assert "broadcast" not in joined._jdf.queryExecution().analyzed().toString().lower()
