"""Join consecutive out-of-range readings of a sensor into episodes.

Readings are cut into blocks of about equal size, in the order of sensor and
time, so that a busy sensor is spread over many tasks.  All readings of an
episode have equally many normal ones before them.  Within a block these are
counted row by row; what earlier blocks hold is added afterwards, and so the
pieces of an episode that crosses a border find each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlake.operators.order import BLOCK_ROWS, ordered_blocks
from flowlake.plans.sensors import MESSAGES, READING_THRESHOLDS, READINGS_SQL, readings
from flowlake.session import use_utc
from flowlake.sources.files import read_table


def measured(reads: DataFrame) -> DataFrame:
    """``(sensor_id, kind, event_time, msg_offset, value, normal)``: each metric that a reading has."""
    metrics = [F.struct(F.lit(t.kind).alias("kind"), F.col(t.column).alias("value"),
                        F.col(t.column).between(t.low, t.high).alias("normal")) for t in READING_THRESHOLDS]
    return reads.select("sensor_id", "event_time", "msg_offset", F.inline(F.array(*metrics))).where("value IS NOT NULL")


def alert_episodes(reads: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per unbroken run of readings outside the normal band, of one sensor and metric.

    Readings are taken in order of event time, ties by offset.  ``recovered``
    tells whether a normal reading follows the episode.
    """
    series = ("kind", "sensor_id")
    order = ("event_time", "msg_offset")
    rows = ordered_blocks(measured(reads), [*series, *order], block_rows)
    so_far = Window.partitionBy("__block", *series).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    first = F.struct("event_time", "msg_offset")
    extremes = (F.min("first").alias("first"), F.max("ended_at").alias("ended_at"), F.sum("readings").alias("readings"),
                F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
    pieces = (rows.withColumn("normals", F.count_if("normal").over(so_far)).where("NOT normal")
              .groupBy("__block", *series, "normals").agg(
                  F.min(first).alias("first"), F.max("event_time").alias("ended_at"), F.count(F.lit(1)).alias("readings"),
                  F.min("value").alias("lowest"), F.max("value").alias("highest")))
    every = Window.partitionBy(*series)
    earlier = every.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("__block", *series).agg(F.count_if("normal").alias("n")).select(
        "__block", *series, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(every).alias("all"))
    return (pieces.join(blocks, ["__block", *series]).withColumn("normals", F.col("before") + F.col("normals"))
            .groupBy(*series, "normals", "all").agg(*extremes)
            .select("kind", F.col("first.msg_offset").alias("first_offset"), "sensor_id",
                    F.col("first.event_time").alias("started_at"), "ended_at", "readings", "lowest", "highest",
                    (F.col("normals") < F.col("all")).alias("recovered")))


def run_sensor_alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert episodes of all sensors."""
    use_utc(spark)
    return alert_episodes(readings(read_table(spark, tables_dir, MESSAGES)))


# ---------------------------------------------------------------- reference SQL

SENSOR_ALERT_EPISODES_SQL = READINGS_SQL + """
, measured AS (
  SELECT 'temperature' AS kind, sensor_id, event_time, msg_offset, temperature AS value,
         temperature BETWEEN 25 AND 40 AS normal FROM readings WHERE temperature IS NOT NULL
  UNION ALL
  SELECT 'humidity', sensor_id, event_time, msg_offset, humidity, humidity BETWEEN 20 AND 80
  FROM readings WHERE humidity IS NOT NULL),
counted AS (
  SELECT *, count(*) FILTER (WHERE normal) OVER (PARTITION BY kind, sensor_id ORDER BY event_time, msg_offset
                                                 ROWS UNBOUNDED PRECEDING) AS before,
         count(*) FILTER (WHERE normal) OVER (PARTITION BY kind, sensor_id) AS normals
  FROM measured)
SELECT kind, arg_min(msg_offset, (event_time, msg_offset)) AS first_offset, sensor_id, min(event_time) AS started_at,
       max(event_time) AS ended_at, count(*) AS readings, min(value) AS lowest, max(value) AS highest,
       before < normals AS recovered
FROM counted WHERE NOT normal GROUP BY kind, sensor_id, before, normals
"""
