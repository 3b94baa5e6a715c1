"""Rule matching gives the same rows for small and large rule tables, in batches and streams."""

from __future__ import annotations

from flowlake.operators.rules import match_rules

RULES = "code int, humidity_min int, humidity_max int, temperature_min int, temperature_max int"
READINGS = "id long, humidity double, temperature double"


def _tables(spark):
    rules = [(1, -999, -999, -999, -999), (2, 40, -999, -999, -999), (3, -999, 40, 20, -999), (4, 7, 93, -999, 30),
             (5, 40, 40, -999, -999), (6, 60, 50, -999, -999), (7, -8, -1, -999, -999), (8, -999, -999, 25, 25)]
    values = [None, -1e12, -8.0, -7.5, -1.0, -0.5, 0.0, 6.99, 7.0, 39.99, 40.0, 40.01, 93.0, 93.5, 1e12, float("nan")]
    readings = [(i * 3 + j, h, t) for i, h in enumerate(values) for j, t in enumerate((None, 25.0, 31.0))]
    return spark.createDataFrame(readings, READINGS), spark.createDataFrame(rules, RULES)


def _pairs(df):
    return sorted((r["id"], r["code"]) for r in df.select("id", "code").collect())


def test_large_rule_tables_match_like_small_ones(spark):
    readings, rules = _tables(spark)
    small = _pairs(match_rules(readings, rules))
    assert {code for _, code in small} == {1, 2, 3, 4, 5, 7, 8}
    assert _pairs(match_rules(readings, rules, max_broadcast_rules=0)) == small


def test_large_rule_tables_match_streams(spark, scratch):
    readings, rules = _tables(spark)
    readings.write.parquet(f"{scratch}/readings")
    stream = spark.readStream.schema(READINGS).parquet(f"{scratch}/readings")
    query = (match_rules(stream, rules, max_broadcast_rules=0).writeStream.format("parquet")
             .option("checkpointLocation", f"{scratch}/state").trigger(availableNow=True).start(f"{scratch}/matches"))
    query.awaitTermination()
    assert _pairs(spark.read.parquet(f"{scratch}/matches")) == _pairs(match_rules(readings, rules))
