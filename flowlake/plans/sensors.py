"""Sensor jobs: decode readings, per-reading alerts, rule matches and windowed alerts.

Input: ``sensor_messages(msg_offset, msg_key, payload, published_at)``, the
readings as delivered by a message topic, and ``alert_rules``, a small table
of inclusive bounds (``-999`` for an absent bound) with a code and message.

A payload is a reading when it is a JSON object with an integer
``sensor_id`` (or, without one, ``id``) and an ISO timestamp without zone
(fraction optional), taken as UTC.  Temperature and humidity are the JSON
numbers, NULL when missing, null or not numeric.  Everything else is a bad
message and goes to a quarantine table.  Redelivered payloads are separate
readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlake.functions.messages import json_decode, json_encode
from flowlake.functions.text import iso_text, number_text
from flowlake.operators.order import ordered_blocks
from flowlake.operators.rules import Threshold, match_rules, route_thresholds
from flowlake.session import new_run_dir, use_utc
from flowlake.sources import fs
from flowlake.sources.files import csv_scan_inferred, read_table
from flowlake.sources.topics import ParquetTopics
from flowlake.streaming.fanout import fan_out
from flowlake.streaming.runner import run_to_completion, start
from flowlake.streaming.windows import window_averages, with_watermark

MESSAGES, RULES = "sensor_messages", "alert_rules"

READING_FIELDS = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
])
EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"

# Per-reading alert bands: values strictly outside alert; the message
# templates receive the value as text.
READING_THRESHOLDS = (
    Threshold("temperature", "temperature", 25.0, 40.0, "Temperature out of range: %s°C"),
    Threshold("humidity", "humidity", 20.0, 80.0, "Humidity out of range: %s%%"),
)
ALERT_TOPICS = {"temperature": "temperature_alerts", "humidity": "humidity_alerts"}
WINDOW_ALERT_TOPIC = "window_alerts"
# Topics of the job that runs as two streams.
AVERAGES_TOPIC, CHAINED_ALERT_TOPIC = "sensor_aggregated", "alert_topic"
WINDOW_MESSAGE_SCHEMA = ("window struct<start: timestamp, end: timestamp>, t_avg double, h_avg double, code int, "
                         "message string, timestamp timestamp")

# Sliding windows of the alerting job, and its lateness allowance.
WINDOW_SIZE, WINDOW_SLIDE, WATERMARK_DELAY = "60 seconds", "30 seconds", "10 seconds"
AVERAGES = {"t_avg": "temperature", "h_avg": "humidity"}


# ---------------------------------------------------------------- decoding

def decode_messages(messages: DataFrame, keep_payload: bool = False) -> DataFrame:
    """``(msg_offset, status, sensor_id, event_time, temperature, humidity)``.

    ``status`` is ``ok`` for readings and ``bad`` otherwise, with the other
    fields NULL for bad messages.  A payload with text after its object is bad,
    and ``id`` counts only where the object has no ``sensor_id``.
    """
    kept = ["msg_offset", *(["payload", "published_at"] if keep_payload else [])]
    parsed = messages.select("msg_offset", "payload", *(["published_at"] if keep_payload else []),
                             json_decode("payload", READING_FIELDS).alias("j"))
    values = F.json_array_length(F.concat(F.lit("["), "payload", F.lit("]")))
    named = F.coalesce(F.array_contains(F.json_object_keys("payload"), "sensor_id"), F.lit(False))
    sid = F.when(values == 1, F.coalesce(F.col("j.sensor_id"), F.when(~named, F.col("j.id"))))
    ts = F.try_to_timestamp(F.col("j.timestamp"), F.lit(EVENT_TIME_PATTERN))
    # Filters on generated columns stay above the generator, so they do not parse the payload again.
    fields = parsed.select(*kept, F.inline(F.array(F.struct(
        sid.alias("sensor_id"), ts.alias("event_time"), "j.temperature", "j.humidity"))))
    ok = F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()
    return fields.select(*kept, F.when(ok, F.lit("ok")).otherwise(F.lit("bad")).alias("status"),
                         *[F.when(ok, F.col(c)).alias(c) for c in ("sensor_id", "event_time", "temperature", "humidity")])


def readings(messages: DataFrame) -> DataFrame:
    """Only the readings: ``(msg_offset, sensor_id, event_time, temperature, humidity)``."""
    return (decode_messages(messages).where(F.col("status") == "ok")
            .select("msg_offset", "sensor_id", "event_time", "temperature", "humidity"))


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, MESSAGES)


def _materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_message_decode(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode every message; bad ones are written with their payload to ``quarantine``."""
    out_dir = out_dir or new_run_dir(spark, "sensor-decode")
    decoded = _materialize(spark, decode_messages(_messages(spark, tables_dir), keep_payload=True),
                           f"{out_dir}/decoded")
    (decoded.where(F.col("status") == "bad").select("msg_offset", "payload", "published_at")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    return decoded.drop("payload", "published_at")


# ---------------------------------------------------------------- per-reading alerts

def reading_alerts(reads: DataFrame) -> DataFrame:
    """``(msg_offset, sensor_id, event_time, kind, value, message)``: 0-2 per reading."""
    return route_thresholds(reads, READING_THRESHOLDS, ["msg_offset", "sensor_id", "event_time"])


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Alerts as topic messages: ``(topic, key, value)``, keyed by sensor id."""
    value = F.when(F.col("kind") == "temperature", json_encode({
        "msg_offset": "msg_offset", "sensor_id": "sensor_id", "timestamp": iso_text(F.col("event_time")),
        "temperature": "value", "message": "message"})).otherwise(json_encode({
            "msg_offset": "msg_offset", "sensor_id": "sensor_id",
            "timestamp": iso_text(F.col("event_time")), "humidity": "value", "message": "message"}))
    topic = F.when(F.col("kind") == "temperature", F.lit(ALERT_TOPICS["temperature"])).otherwise(
        F.lit(ALERT_TOPICS["humidity"]))
    return alerts.select(topic.alias("topic"), F.col("sensor_id").cast("string").alias("key"),
                         value.alias("value"))


def publish_alerts(alerts: DataFrame, topics: ParquetTopics, batch_id: str | int = 0) -> None:
    """Route each alert to the topic of its kind."""
    msgs = alert_messages(alerts)
    for topic in ALERT_TOPICS.values():
        topics.publish(msgs.where(F.col("topic") == topic), topic, batch_id)


def run_reading_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-reading alerts, written once and routed to one topic per kind as JSON."""
    out_dir = out_dir or new_run_dir(spark, "sensor-alerts")
    alerts = _materialize(spark, reading_alerts(readings(_messages(spark, tables_dir))),
                          f"{out_dir}/alerts")
    publish_alerts(alerts, ParquetTopics(spark, f"{out_dir}/topics"))
    return alerts


ALERT_FEED_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("message", T.StringType()),
])


def alert_feed(messages: DataFrame) -> DataFrame:
    """Merge decoded alert messages of both topics into labelled feed lines.

    Works on a batch or a stream of ``(topic, key, value)`` rows.
    """
    j = json_decode("value", ALERT_FEED_SCHEMA)
    d = messages.select("topic", j.alias("j"))
    is_temp = F.col("topic") == ALERT_TOPICS["temperature"]
    value = F.when(is_temp, F.col("j.temperature")).otherwise(F.col("j.humidity"))
    unit = F.when(is_temp, F.lit("°C")).otherwise(F.lit("%"))
    line = F.concat(F.lit("Sensor "), F.col("j.sensor_id").cast("string"), F.lit(" at "),
                    F.col("j.timestamp"), F.lit(": "), number_text(value), unit)
    return d.select("topic", F.col("j.msg_offset").alias("msg_offset"),
                    F.col("j.sensor_id").alias("sensor_id"),
                    F.try_to_timestamp(F.col("j.timestamp"), F.lit(EVENT_TIME_PATTERN)).alias("event_time"),
                    value.alias("value"), line.alias("line"))


def run_alert_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish per-reading alerts, then read both topics as one stream into a feed."""
    out_dir = out_dir or new_run_dir(spark, "sensor-feed")
    topics = ParquetTopics(spark, f"{out_dir}/topics")
    alerts = _materialize(spark, reading_alerts(readings(_messages(spark, tables_dir))),
                          f"{out_dir}/alerts")
    publish_alerts(alerts, topics)
    feed = alert_feed(topics.read_stream(list(ALERT_TOPICS.values())))
    q = start(feed.writeStream.format("parquet").option("path", f"{out_dir}/feed")
              .outputMode("append"), f"{out_dir}/checkpoints/feed", available_now=True)
    run_to_completion([q])
    return spark.read.parquet(f"{out_dir}/feed")


# ---------------------------------------------------------------- rules

RULE_COLUMNS = ["humidity_min", "humidity_max", "temperature_min", "temperature_max", "code", "message"]


def rule_matches(reads: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per (reading, matching rule) with the rule's code and message."""
    m = match_rules(reads.select("msg_offset", "sensor_id", "event_time", "temperature", "humidity"),
                    rules.select(*RULE_COLUMNS))
    return m.select("msg_offset", "sensor_id", "event_time", "temperature", "humidity",
                    "code", "message")


def run_rule_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_matches(readings(_messages(spark, tables_dir)), read_table(spark, tables_dir, RULES))


# ---------------------------------------------------------------- windows

def run_window_averages_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-minute windows sliding by 30 seconds over all sensors."""
    return window_averages(readings(_messages(spark, tables_dir)), "event_time", AVERAGES,
                           WINDOW_SIZE, WINDOW_SLIDE)


def run_window_averages_by_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_averages(readings(_messages(spark, tables_dir)), "event_time", AVERAGES,
                           WINDOW_SIZE, WINDOW_SLIDE, keys=["sensor_id"])


def run_hourly_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_averages(readings(_messages(spark, tables_dir)), "event_time", AVERAGES, "1 hour")


def message_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                   file_glob: str | None = f"{MESSAGES}.parquet") -> DataFrame:
    """Messages landed as Parquet files in ``folder``, read as a stream.

    ``file_glob`` picks the message files among others in the folder (the
    default is the one-file table of a tables folder); ``None`` takes every
    file.  The schema is read once from the files, so the stream needs no
    inference.  ``max_files_per_trigger`` bounds each micro-batch.
    """
    use_utc(spark)
    if file_glob and fs.is_dir(spark, f"{folder}/{file_glob}"):  # a table of many files
        folder, file_glob = f"{folder}/{file_glob}", None
    probe = spark.read
    if file_glob:
        probe = probe.option("pathGlobFilter", file_glob)
    schema = probe.parquet(folder).schema
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def streaming_window_averages(stream: DataFrame) -> DataFrame:
    """Watermarked sliding-window means of a message stream, for append output."""
    reads = with_watermark(readings(stream), "event_time", WATERMARK_DELAY)
    return window_averages(reads, "event_time", AVERAGES, WINDOW_SIZE, WINDOW_SLIDE)


def run_window_averages_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Closed windows of the message stream, each emitted once, into a Parquet sink."""
    out_dir = out_dir or new_run_dir(spark, "sensor-windows")
    windows = streaming_window_averages(message_stream(spark, tables_dir))
    q = start(windows.writeStream.format("parquet").option("path", f"{out_dir}/windows")
              .outputMode("append"), f"{out_dir}/checkpoints/windows", available_now=True)
    run_to_completion([q])
    return spark.read.parquet(f"{out_dir}/windows")


def window_alerts(windows: DataFrame, rules: DataFrame) -> DataFrame:
    """Windows matched to rules, with the time when their averages were made: their own ``timestamp``, or now."""
    made = F.col("timestamp") if "timestamp" in windows.columns else F.current_timestamp()
    m = match_rules(windows.withColumnsRenamed({"t_avg": "temperature", "h_avg": "humidity"}),
                    rules.select(*RULE_COLUMNS))
    return m.select("window_start", "window_end", F.col("temperature").alias("t_avg"),
                    F.col("humidity").alias("h_avg"), "code", "message", made.alias("timestamp"))


def window_messages(windows: DataFrame) -> DataFrame:
    """Averages or alerts as JSON messages ``{window{start, end}, t_avg, h_avg, code, message, timestamp}``."""
    rest = [c for c in ("t_avg", "h_avg", "code", "message", "timestamp") if c in windows.columns]
    return windows.select(F.lit(None).cast("string").alias("key"), json_encode({
        "window": F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end")),
        **{c: c for c in rest}}).alias("value"))


def decode_window_messages(messages: DataFrame) -> DataFrame:
    """``(topic, window_start, window_end, t_avg, h_avg, code, message, timestamp)``; averages have no code."""
    j = messages.select("topic", json_decode("value", WINDOW_MESSAGE_SCHEMA).alias("j"))
    return j.select("topic", F.col("j.window.start").alias("window_start"), F.col("j.window.end").alias("window_end"),
                    *[f"j.{c}" for c in ("t_avg", "h_avg", "code", "message", "timestamp")])


def start_window_alerts(stream: DataFrame, rules: DataFrame, out_dir: str,
                        available_now: bool = True, processing_time: str | None = None):
    """Start the windowed alert stream: alert rows and topic messages per batch.

    Each micro-batch is written to ``alerts/batch=<id>`` and published as
    batch ``<id>`` of the alert topic, both replacing an earlier attempt of
    the same batch, so a retried batch leaves no duplicates.
    """
    alerts = window_alerts(streaming_window_averages(stream), rules)
    topics = ParquetTopics(stream.sparkSession, f"{out_dir}/topics")

    def to_table(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/alerts/batch={batch_id}")

    def to_topic(batch: DataFrame, batch_id: int) -> None:
        topics.publish(window_messages(batch), WINDOW_ALERT_TOPIC, batch_id)

    writer = alerts.writeStream.outputMode("append").foreachBatch(fan_out([to_table, to_topic]))
    return start(writer, f"{out_dir}/checkpoints/window_alerts", available_now=available_now,
                 processing_time=processing_time)


def start_window_averages(stream: DataFrame, topics: ParquetTopics, checkpoint: str, **trigger):
    """Start the stream that publishes the averages of each closed window once."""
    windows = streaming_window_averages(stream).withColumn("timestamp", F.current_timestamp())
    return start(topics.stream_sink(window_messages(windows), AVERAGES_TOPIC).outputMode("append"), checkpoint, **trigger)


def start_average_alerts(rules: DataFrame, topics: ParquetTopics, checkpoint: str, **trigger):
    """Start the stream that reads published averages and publishes an alert for each rule they match."""
    windows = decode_window_messages(topics.read_stream([AVERAGES_TOPIC])).drop("topic", "code", "message")
    return start(topics.stream_sink(window_messages(window_alerts(windows, rules)), CHAINED_ALERT_TOPIC), checkpoint, **trigger)


def run_window_alert_chain(spark: SparkSession, messages_folder: str, rules_csv: str, out_dir: str | None = None,
                           file_glob: str | None = f"{MESSAGES}.parquet") -> DataFrame:
    """Windowed alerts by two streams that meet in a topic; returns the messages on both topics.

    Each stream has a checkpoint of its own under ``out_dir``.  Run again, both
    go on where they stopped.
    """
    out_dir = out_dir or new_run_dir(spark, "window-alert-chain")
    topics = ParquetTopics(spark, f"{out_dir}/topics")
    messages = message_stream(spark, messages_folder, file_glob=file_glob)
    run_to_completion([start_window_averages(messages, topics, f"{out_dir}/checkpoints/averages", available_now=True)])
    rules = read_rules_csv(spark, rules_csv)
    run_to_completion([start_average_alerts(rules, topics, f"{out_dir}/checkpoints/alerts", available_now=True)])
    return decode_window_messages(topics.read([AVERAGES_TOPIC, CHAINED_ALERT_TOPIC]))


def read_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """The alert rule table from CSV with a header; bounds and codes infer as integers."""
    return csv_scan_inferred(spark, path, multiline=False)


def run_window_alerts(spark: SparkSession, messages_folder: str, rules_csv: str,
                      out_dir: str | None = None, max_files_per_trigger: int | None = None,
                      file_glob: str | None = f"{MESSAGES}.parquet") -> DataFrame:
    """Windowed alerts over the message files present, from the run's checkpoint on.

    Running again with the same ``out_dir`` resumes from the checkpoint: only
    files that arrived since are read, and no window is emitted twice.
    """
    out_dir = out_dir or new_run_dir(spark, "sensor-window-alerts")
    stream = message_stream(spark, messages_folder, max_files_per_trigger, file_glob)
    q = start_window_alerts(stream, read_rules_csv(spark, rules_csv), out_dir)
    run_to_completion([q])
    return read_window_alerts(spark, out_dir)


def read_window_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    cols = ["window_start", "window_end", "t_avg", "h_avg", "code", "message", "timestamp"]
    path = f"{out_dir}/alerts"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, t_avg double, "
                                         "h_avg double, code int, message string, timestamp timestamp")
    return spark.read.parquet(path).select(*cols)


# ---------------------------------------------------------------- late data

def offset_blocks(reads: DataFrame, block_rows: int) -> DataFrame:
    """``reads`` that have an offset, in blocks that ascend with it."""
    return ordered_blocks(reads.where(F.col("msg_offset").isNotNull()), ["msg_offset"], block_rows)


# Readings per block of the two-level running maximum in late_readings.
_LATE_BLOCK_ROWS = 1 << 20


def late_readings(reads: DataFrame, delay_seconds: float = 10.0, block_rows: int = _LATE_BLOCK_ROWS) -> DataFrame:
    """Readings more than ``delay_seconds`` behind the latest earlier event time.

    "Earlier" is by ``msg_offset``.  The running maximum is computed in two
    levels so no single task sees the whole table: readings are cut by offset
    into blocks of about ``block_rows`` rows, each block's maximum is
    prefix-maximised over the (few) blocks, and rows get their running maximum
    inside their own block.  The readings and their blocks are checkpointed, so
    messages are decoded once.
    """
    r = offset_blocks(reads, block_rows)
    block_max = r.groupBy("__block").agg(F.max("event_time").alias("__bmax"))
    before = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    prior = block_max.select("__block", F.max("__bmax").over(before).alias("__prior"))
    inside = Window.partitionBy("__block").orderBy("msg_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    seen = F.greatest(F.max("event_time").over(inside), F.col("__prior"))
    lag = (F.unix_micros(F.col("__seen")) - F.unix_micros(F.col("event_time"))) / F.lit(1e6)
    out = (r.join(prior, "__block")
           .withColumn("__seen", seen)
           .withColumn("lag_seconds", lag)
           .where(F.col("lag_seconds") > F.lit(float(delay_seconds))))
    return out.select("msg_offset", "sensor_id", "event_time", "lag_seconds")


def run_late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_readings(readings(_messages(spark, tables_dir)))


# ---------------------------------------------------------------- alert reports

def alert_counts_hourly(alerts: DataFrame) -> DataFrame:
    return (alerts.groupBy(F.date_trunc("hour", "event_time").alias("hour_start"), "kind")
            .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("sensor_id").alias("sensors")))


def top_alerting(alerts: DataFrame, k: int = 10) -> DataFrame:
    counts = alerts.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("alerts"))
    return counts.orderBy(F.col("alerts").desc(), F.col("sensor_id").asc()).limit(k)


def daily_sensors_approx(reads: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (reads.groupBy(F.to_date("event_time").alias("day"))
            .agg(F.approx_count_distinct("sensor_id", rsd).alias("approx_sensors")))


def run_alert_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_counts_hourly(reading_alerts(readings(_messages(spark, tables_dir))))


def run_top_alerting(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_alerting(reading_alerts(readings(_messages(spark, tables_dir))))


def run_daily_sensors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_sensors_approx(readings(_messages(spark, tables_dir)))


# ---------------------------------------------------------------- reference SQL

READINGS_SQL = r"""
WITH m AS (
  SELECT msg_offset,
         CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j
  FROM sensor_messages),
f AS (
  SELECT msg_offset,
         CASE WHEN json_type(j, '$.sensor_id') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'$.sensor_id' AS BIGINT)
              WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'$.id' AS BIGINT) END AS sid,
         CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR'
                   AND regexp_full_match(j->>'$.timestamp', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN TRY_CAST(j->>'$.timestamp' AS TIMESTAMP) END AS ts,
         CASE WHEN json_type(j, '$.temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(j->>'$.temperature' AS DOUBLE) END AS temperature,
         CASE WHEN json_type(j, '$.humidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(j->>'$.humidity' AS DOUBLE) END AS humidity
  FROM m),
decoded AS (
  SELECT msg_offset, CASE WHEN sid IS NOT NULL AND ts IS NOT NULL THEN 'ok' ELSE 'bad' END AS status,
         CASE WHEN sid IS NOT NULL AND ts IS NOT NULL THEN sid END AS sensor_id,
         CASE WHEN sid IS NOT NULL AND ts IS NOT NULL THEN ts END AS event_time,
         CASE WHEN sid IS NOT NULL AND ts IS NOT NULL THEN temperature END AS temperature,
         CASE WHEN sid IS NOT NULL AND ts IS NOT NULL THEN humidity END AS humidity
  FROM f),
readings AS (SELECT msg_offset, sensor_id, event_time, temperature, humidity FROM decoded WHERE status = 'ok')
"""

MESSAGE_DECODE_SQL = READINGS_SQL + """
SELECT msg_offset, status, sensor_id, event_time, temperature, humidity FROM decoded
"""

_ALERTS_SQL = READINGS_SQL + """
, alerts AS (
  SELECT msg_offset, sensor_id, event_time, 'temperature' AS kind, temperature AS value
  FROM readings WHERE temperature < 25 OR temperature > 40
  UNION ALL
  SELECT msg_offset, sensor_id, event_time, 'humidity', humidity
  FROM readings WHERE humidity < 20 OR humidity > 80)
"""

READING_ALERTS_SQL = _ALERTS_SQL + """
SELECT msg_offset, sensor_id, event_time, kind, value,
       CASE WHEN kind = 'temperature' THEN 'Temperature out of range: ' || CAST(value AS VARCHAR) || '°C'
            ELSE 'Humidity out of range: ' || CAST(value AS VARCHAR) || '%' END AS message
FROM alerts
"""

ALERT_FEED_SQL = _ALERTS_SQL + """
SELECT CASE WHEN kind = 'temperature' THEN 'temperature_alerts' ELSE 'humidity_alerts' END AS topic,
       msg_offset, sensor_id, event_time, value,
       'Sensor ' || sensor_id || ' at '
         || CASE WHEN epoch_us(event_time) % 1000000 = 0 THEN strftime(event_time, '%Y-%m-%dT%H:%M:%S')
                 ELSE strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f') END
         || ': ' || CAST(value AS VARCHAR)
         || CASE WHEN kind = 'temperature' THEN '°C' ELSE '%' END AS line
FROM alerts
"""

ALERT_COUNTS_HOURLY_SQL = _ALERTS_SQL + """
SELECT date_trunc('hour', event_time) AS hour_start, kind, count(*) AS alerts,
       count(DISTINCT sensor_id) AS sensors
FROM alerts GROUP BY 1, 2
"""

TOP_ALERTING_SQL = _ALERTS_SQL + """
SELECT sensor_id, count(*) AS alerts FROM alerts GROUP BY sensor_id
ORDER BY alerts DESC, sensor_id ASC LIMIT 10
"""

RULE_MATCHES_SQL = READINGS_SQL + """
SELECT r.msg_offset, r.sensor_id, r.event_time, r.temperature, r.humidity, a.code, a.message
FROM readings r JOIN alert_rules a
  ON (a.humidity_min = -999 OR r.humidity >= a.humidity_min)
 AND (a.humidity_max = -999 OR r.humidity <= a.humidity_max)
 AND (a.temperature_min = -999 OR r.temperature >= a.temperature_min)
 AND (a.temperature_max = -999 OR r.temperature <= a.temperature_max)
"""

_WINDOWS_SQL = READINGS_SQL + """
, windows AS (
  SELECT time_bucket(INTERVAL 30 SECOND, event_time) - k * INTERVAL 30 SECOND AS window_start,
         temperature, humidity
  FROM readings, (VALUES (0), (1)) AS t(k))
"""

WINDOW_AVERAGES_BATCH_SQL = _WINDOWS_SQL + """
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end,
       avg(temperature) AS t_avg, avg(humidity) AS h_avg, count(*) AS readings
FROM windows GROUP BY window_start
"""

WINDOW_AVERAGES_STREAM_SQL = _WINDOWS_SQL + """
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end,
       avg(temperature) AS t_avg, avg(humidity) AS h_avg, count(*) AS readings
FROM windows GROUP BY window_start
HAVING window_start + INTERVAL 60 SECOND
       <= (SELECT max(event_time) FROM readings) - INTERVAL 10 SECOND
"""

WINDOW_AVERAGES_BY_SENSOR_SQL = READINGS_SQL + """
, windows AS (
  SELECT sensor_id, time_bucket(INTERVAL 30 SECOND, event_time) - k * INTERVAL 30 SECOND AS window_start,
         temperature, humidity
  FROM readings, (VALUES (0), (1)) AS t(k))
SELECT sensor_id, window_start, window_start + INTERVAL 60 SECOND AS window_end,
       avg(temperature) AS t_avg, avg(humidity) AS h_avg, count(*) AS readings
FROM windows GROUP BY sensor_id, window_start
"""

HOURLY_AVERAGES_SQL = READINGS_SQL + """
SELECT date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       avg(temperature) AS t_avg, avg(humidity) AS h_avg, count(*) AS readings
FROM readings GROUP BY 1, 2
"""

LATE_READINGS_SQL = READINGS_SQL + """
, seen AS (
  SELECT msg_offset, sensor_id, event_time,
         max(event_time) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM readings)
SELECT msg_offset, sensor_id, event_time,
       (epoch_us(prior) - epoch_us(event_time)) / 1e6 AS lag_seconds
FROM seen WHERE event_time < prior - INTERVAL 10 SECOND
"""

WINDOW_ALERTS_SQL = _WINDOWS_SQL + """
, closed AS (
  SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end,
         avg(temperature) AS t_avg, avg(humidity) AS h_avg
  FROM windows GROUP BY window_start
  HAVING window_start + INTERVAL 60 SECOND
         <= (SELECT max(event_time) FROM readings) - INTERVAL 10 SECOND)
SELECT w.window_start, w.window_end, w.t_avg, w.h_avg, a.code, a.message
FROM closed w JOIN alert_rules a
  ON (a.humidity_min = -999 OR w.h_avg >= a.humidity_min)
 AND (a.humidity_max = -999 OR w.h_avg <= a.humidity_max)
 AND (a.temperature_min = -999 OR w.t_avg >= a.temperature_min)
 AND (a.temperature_max = -999 OR w.t_avg <= a.temperature_max)
"""

WINDOW_ALERT_CHAIN_SQL = _WINDOWS_SQL + """
, closed AS (
  SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, avg(temperature) AS t_avg, avg(humidity) AS h_avg
  FROM windows GROUP BY window_start
  HAVING window_start + INTERVAL 60 SECOND <= (SELECT max(event_time) FROM readings) - INTERVAL 10 SECOND)
SELECT 'sensor_aggregated' AS topic, *, NULL AS code, NULL AS message FROM closed
UNION ALL
SELECT 'alert_topic', w.*, a.code, a.message
FROM closed w JOIN alert_rules a
  ON (a.humidity_min = -999 OR w.h_avg >= a.humidity_min)
 AND (a.humidity_max = -999 OR w.h_avg <= a.humidity_max)
 AND (a.temperature_min = -999 OR w.t_avg >= a.temperature_min)
 AND (a.temperature_max = -999 OR w.t_avg <= a.temperature_max)
"""
