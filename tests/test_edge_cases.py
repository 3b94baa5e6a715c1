"""Inputs that once broke a job: busy keys, tables of many files, empty tables, odd messages and numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.functions.text import number_text
from flowlake.operators.quality import write_with_attrition
from flowlake.plans.sensors import decode_messages
from flowlake.sources.files import table_stream


def test_numbers_have_no_exponent(spark):
    values = [41.0, 19.99, 0.0004, 12345678.9, -2.5e-7, None]
    got = spark.createDataFrame([(v,) for v in values], "v double").select(number_text(F.col("v"))).collect()
    assert [r[0] for r in got] == ["41.0", "19.99", "0.0004", "12345678.9", "-0.00000025", None]


def test_only_single_json_objects_are_readings(spark):
    rest = '"timestamp": "2026-03-02T10:15:30", "temperature": 1.5, "humidity": 2.5'
    payloads = ['{"sensor_id": 5, %s}' % rest, '{"id": 6, %s}' % rest, '{"sensor_id": 5, %s} trailing' % rest,
                ('{"sensor_id": 5, %s}' % rest).replace('"', "'"), '{"sensor_id": "x", "id": 5, %s}' % rest, "", None]
    df = spark.createDataFrame(list(enumerate(payloads)), "msg_offset long, payload string")
    assert [r.sensor_id for r in decode_messages(df).orderBy("msg_offset").collect()] == [5, 6, None, None, None, None, None]


def test_a_table_of_many_files_streams(spark, scratch):
    spark.range(100).repartition(4).write.parquet(f"{scratch}/numbers.parquet")
    query = (table_stream(spark, scratch, "numbers").writeStream.format("memory").queryName("numbers_seen")
             .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("numbers_seen").count() == 100


def test_attrition_of_an_empty_table(spark, scratch):
    counted = write_with_attrition(spark.range(0), lambda d: d.dropDuplicates(), lambda d: d.write.parquet(f"{scratch}/none"))
    assert (counted.rows_read, counted.rows_kept) == (0, 0)


def test_attrition_of_an_empty_file_and_of_rows_that_all_fail(spark, scratch):
    """Spark plans away what reads an empty input, and with it the count."""
    spark.range(3).select(F.lit(None).cast("long").alias("v")).write.parquet(f"{scratch}/nulls")
    spark.range(0).write.parquet(f"{scratch}/empty")
    for name, step, read in (("empty", DataFrame.dropDuplicates, 0), ("nulls", DataFrame.dropna, 3)):
        counted = write_with_attrition(spark.read.parquet(f"{scratch}/{name}"), step, lambda d, n=name: d.write.parquet(f"{scratch}/{n}-kept"))
        assert (counted.rows_read, counted.rows_kept) == (read, 0)
        assert spark.read.parquet(f"{scratch}/{name}-kept").isEmpty()


def test_attrition_takes_one_job(spark, scratch):
    spark.sparkContext.setJobGroup("attrition", "rows written and counted")
    counted = write_with_attrition(spark.range(10), lambda d: d.where("id > 3"), lambda d: d.write.parquet(f"{scratch}/some"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (counted.rows_read, counted.rows_kept) == (10, 6)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("attrition")) < 2
