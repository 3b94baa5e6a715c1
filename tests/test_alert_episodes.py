"""Alert episodes against DuckDB, and episodes that cross the borders of blocks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowlake.plans import alert_episodes
from tests.conftest import assert_same, duck, tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    d = tables_dir(folder)
    assert_same(alert_episodes.run_sensor_alert_episodes(spark, d), duck(alert_episodes.SENSOR_ALERT_EPISODES_SQL, d))


def test_an_episode_over_many_blocks_is_one_row(spark):
    # One busy sensor: hot from the 100th to the 700th second, and again at the end.
    hot = F.col("id").between(100, 699) | (F.col("id") >= 990)
    reads = spark.range(1000).select(
        F.col("id").alias("msg_offset"), F.lit(7).cast("long").alias("sensor_id"), F.timestamp_seconds("id").alias("event_time"),
        F.when(hot, 50 + F.col("id") / 1000).otherwise(30.0).alias("temperature"), F.lit(None).cast("double").alias("humidity"))
    got = alert_episodes.alert_episodes(reads, block_rows=90).orderBy("first_offset").collect()
    assert [(r.kind, r.first_offset, r.readings, r.lowest, r.highest, r.recovered) for r in got] == [
        ("temperature", 100, 600, 50.1, 50.699, True), ("temperature", 990, 10, 50.99, 50.999, False)]
