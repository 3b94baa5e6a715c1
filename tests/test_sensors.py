"""Sensor jobs against DuckDB, plus hand-built messages with odd payloads."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from flowlake.plans import sensors
from tests.conftest import assert_same, duck, tables_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql,ordered", [
    (sensors.run_rule_matches, sensors.RULE_MATCHES_SQL, False),
    (sensors.run_window_averages_batch, sensors.WINDOW_AVERAGES_BATCH_SQL, False),
    (sensors.run_window_averages_by_sensor, sensors.WINDOW_AVERAGES_BY_SENSOR_SQL, False),
    (sensors.run_hourly_averages, sensors.HOURLY_AVERAGES_SQL, False),
    (sensors.run_late_readings, sensors.LATE_READINGS_SQL, False),
    (sensors.run_alert_counts_hourly, sensors.ALERT_COUNTS_HOURLY_SQL, False),
    (sensors.run_top_alerting, sensors.TOP_ALERTING_SQL, True),
])
def test_matches_sql(spark, folder, job, sql, ordered):
    d = tables_dir(folder)
    assert_same(job(spark, d), duck(sql, d), ordered=ordered)


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_and_quarantine(spark, scratch, folder):
    d = tables_dir(folder)
    out = f"{scratch}/decode"
    decoded = sensors.run_message_decode(spark, d, out)
    assert_same(decoded, duck(sensors.MESSAGE_DECODE_SQL, d))
    bad = spark.read.parquet(f"{out}/quarantine")
    assert bad.count() == decoded.where("status = 'bad'").count()
    assert set(bad.columns) == {"msg_offset", "payload", "published_at"}


def test_readings_parse_each_payload_once(spark, scratch):
    """Made-up messages: only the first is a reading."""
    spark.createDataFrame([(1, '{"sensor_id": 7, "timestamp": "2026-03-02T00:00:16"}'), (2, '{"sensor_id": null, "id": 7}')],
                          "msg_offset long, payload string").write.parquet(f"{scratch}/messages")
    reads = sensors.readings(spark.read.parquet(f"{scratch}/messages"))
    assert [r.msg_offset for r in reads.collect()] == [1]
    assert reads._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_alert_feed(spark, scratch):
    d = tables_dir("sf0.01")
    assert_same(sensors.run_alert_feed(spark, d, f"{scratch}/feed"), duck(sensors.ALERT_FEED_SQL, d))


def test_window_averages_stream(spark, scratch):
    d = tables_dir("sf0.01")
    got = sensors.run_window_averages_stream(spark, d, f"{scratch}/w")
    assert_same(got, duck(sensors.WINDOW_AVERAGES_STREAM_SQL, d))


def test_daily_sensors_approx_close_to_exact(spark):
    d = tables_dir("sf0.01")
    exact = dict(duck(sensors.READINGS_SQL + """
        SELECT CAST(event_time AS DATE), count(DISTINCT sensor_id) FROM readings GROUP BY 1""", d))
    got = {r.day: r.approx_sensors for r in sensors.run_daily_sensors_approx(spark, d).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def _messages(spark, rows):
    return spark.createDataFrame(
        rows, "msg_offset long, msg_key string, payload string, published_at timestamp")


def test_decode_odd_payloads(spark):
    t = datetime(2026, 3, 2, 10, 0, 0)
    # Made-up payloads for the test: both layouts, dirt and a non-reading.
    msgs = _messages(spark, [
        (1, None, '{"sensor_id": 4821, "timestamp": "2026-03-02T10:15:30.123456", '
                  '"temperature": 31.25, "humidity": 55.1}', t),
        (2, "12", '{"id": 12, "temperature": 41, "humidity": null, "timestamp": "2026-03-02T10:15:30"}', t),
        (3, None, '{"sensor_id": 5, "timestamp": "2026-03-02T10:15:31", "temperature": "31.2C"}', t),
        (4, None, '{"sensor_id": 6, "timestamp": "2026-03-02T10:1', t),
        (5, None, '', t),
        (6, None, None, t),
        (7, None, '{"temperature": 30, "timestamp": "2026-03-02T10:15:30"}', t),
    ])
    got = {r.msg_offset: r for r in sensors.decode_messages(msgs).collect()}
    assert [got[i].status for i in range(1, 8)] == ["ok", "ok", "ok", "bad", "bad", "bad", "bad"]
    assert got[1].event_time == datetime(2026, 3, 2, 10, 15, 30, 123456)
    assert (got[2].sensor_id, got[2].temperature, got[2].humidity) == (12, 41.0, None)
    assert got[3].temperature is None
    alerts = sensors.reading_alerts(sensors.readings(msgs)).collect()
    assert [(a.msg_offset, a.kind, a.message) for a in alerts] == [
        (2, "temperature", "Temperature out of range: 41.0°C")]


def test_late_readings_by_offset(spark):
    base = datetime(2026, 3, 2, 10, 0, 0)
    rows = []
    # Offsets 1..4 carry event times 0 s, 100 s, 89 s, 95 s; 89 s is 11 s behind.
    for off, sec in [(1, 0), (2, 100), (3, 89), (4, 95), (5, 90)]:
        rows.append((off, None, f'{{"sensor_id": 1, "timestamp": "2026-03-02T10:{sec // 60:02d}:'
                                f'{sec % 60:02d}", "temperature": 30, "humidity": 50}}', base))
    late = sensors.late_readings(sensors.readings(_messages(spark, rows))).collect()
    assert [(r.msg_offset, r.lag_seconds) for r in late] == [(3, 11.0)]


def test_late_readings_in_even_blocks_despite_a_far_offset(spark):
    # Event times rise by a second with each offset, but every hundredth reading is a minute late.
    reads = spark.range(1000).select(
        F.when(F.col("id") == 999, 10 ** 12).otherwise(F.col("id")).alias("msg_offset"), F.lit(1).cast("long").alias("sensor_id"),
        F.timestamp_seconds(F.col("id") - F.when(F.col("id") % 100 == 99, 60).otherwise(0)).alias("event_time"))
    sizes = [r["count"] for r in sensors.offset_blocks(reads, 100).groupBy("__block").count().collect()]
    assert len(sizes) >= 10 and max(sizes) < 200
    late = sensors.late_readings(reads, block_rows=100).collect()
    assert sorted((r.msg_offset, r.lag_seconds) for r in late) == [(i, 59.0) for i in range(99, 999, 100)] + [(10 ** 12, 59.0)]


def _rules_csv(spark, d, scratch):
    spark.read.parquet(f"{d}/alert_rules.parquet").coalesce(1).write.option("header", "true").csv(f"{scratch}/rules")
    return f"{scratch}/rules"


@pytest.mark.parametrize("folder", FOLDERS)
def test_window_alerts_match_sql(spark, scratch, folder):
    d = tables_dir(folder)
    got = sensors.run_window_alerts(spark, d, _rules_csv(spark, d, scratch), f"{scratch}/job")
    assert_same(got.drop("timestamp"), duck(sensors.WINDOW_ALERTS_SQL, d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_chained_streams_match_sql_and_repeat_nothing(spark, scratch, folder):
    d = tables_dir(folder)
    rules, expected = _rules_csv(spark, d, scratch), duck(sensors.WINDOW_ALERT_CHAIN_SQL, d)
    for _ in range(2):  # a second run finds no new messages
        got = sensors.run_window_alert_chain(spark, d, rules, f"{scratch}/job")
        assert_same(got.drop("timestamp"), expected)
    made = got.groupBy("window_start").agg(F.count_distinct("timestamp").alias("n"), F.count("timestamp").alias("all"), F.count("*").alias("rows"))
    assert made.where("n != 1 OR all != rows").isEmpty()


def test_chained_streams_go_on_with_new_files(spark, scratch):
    # Every second one sensor sends a reading; the files arrive one by one, and both streams stop after each.
    rules = spark.createDataFrame([(-999, -999, 40, -999, 7, "hot")], "humidity_min int, humidity_max int, temperature_min int, "
                                  "temperature_max int, code int, message string")
    rules.coalesce(1).write.option("header", "true").csv(f"{scratch}/rules")
    for part in range(3):
        reads = spark.range(part * 100, part * 100 + 100)
        time = F.date_format(F.timestamp_seconds(F.col("id") + 1_772_400_000), "yyyy-MM-dd'T'HH:mm:ss")
        value = F.to_json(F.struct(F.lit(1).alias("sensor_id"), time.alias("timestamp"), (F.col("id") / 5.0).alias("temperature")))
        reads.select(F.col("id").alias("msg_offset"), F.lit(None).cast("string").alias("msg_key"), value.alias("payload"),
                     F.timestamp_seconds("id").alias("published_at")).write.mode("append").parquet(f"{scratch}/inbox")
        got = sensors.run_window_alert_chain(spark, f"{scratch}/inbox", f"{scratch}/rules", f"{scratch}/job", file_glob=None)
    start = datetime.fromtimestamp(1_772_400_000)
    rows = sorted(((r.window_start - start).total_seconds(), r.topic, r.t_avg, r.code) for r in got.collect())
    # A window of 60 readings from second s on has the mean (s + 29.5) / 5; it closes 10 seconds after its end.
    means = {s: sum(range(max(s, 0), s + 60)) / len(range(max(s, 0), s + 60)) / 5 for s in range(-30, 211, 30)}
    assert [r[0] for r in rows if r[1] == sensors.AVERAGES_TOPIC] == list(means)
    assert all(abs(mean - means[s]) < 1e-9 for s, _, mean, _ in rows)
    assert [(s, code) for s, topic, _, code in rows if topic == sensors.CHAINED_ALERT_TOPIC] == [(s, 7) for s, m in means.items() if m >= 40]
