"""Athlete jobs: biography preparation, event-result reports, the result publisher
and the athlete feature pipeline (batch and streaming).

Inputs: ``athlete_bio`` (biographies as scraped, text measures, repeated
ids) and ``athlete_event_results`` (one row per athlete per event entry).

The prepared biography dimension keeps the rows whose height and weight
parse as numbers above 0; it is joined to the results by ``athlete_id``.
Every matching pair of rows counts, so a repeated biography row doubles
its athlete's result rows.  The feature jobs aggregate each side by the
join key before joining, which keeps the join input small and absorbs hot
athletes in partial aggregation, and gives the same sums and means as
aggregating the joined pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlake.functions.messages import json_decode, json_encode, to_message
from flowlake.functions.numbers import filter_positive, parse_digits, parse_number
from flowlake.functions.text import clean_text, message_key
from flowlake.functions.time import stamp
from flowlake.operators.quality import (
    approx_distinct_counts,
    attrition_frame,
    dedupe_rows,
    distinct_counts,
    missing_profile,
    write_with_attrition,
)
from flowlake.operators.relational import filter_in
from flowlake.session import new_run_dir, resolve_as_of, use_utc
from flowlake.sources import jdbc
from flowlake.sources.files import (
    csv_export,
    csv_scan_typed,
    jsonl_export,
    parquet_overwrite,
    read_table,
    table_stream,
)
from flowlake.sources.incremental import incremental_publish, keyset_page
from flowlake.sources.tables import CursorState, KeyedTable
from flowlake.sources.topics import ParquetTopics
from flowlake.streaming.fanout import console_sink, fan_out
from flowlake.streaming.runner import run_to_completion, start

BIO, RESULTS = "athlete_bio", "athlete_event_results"

# Medal values that count as a medal won: exact text, case and spaces count.
MEDALS = ("Gold", "Silver", "Bronze")
# Age given to every prepared biography (the source holds birth text only).
FEATURE_AGE = 25
# Rows per page of the result publisher.
PAGE_SIZE = 100_000
# Micro-batches in which a published topic is taken into the feature table, at most.
FEATURE_BATCHES = 8
# Topic of published results and topic of feature changes.
RESULTS_TOPIC, FEATURES_TOPIC = "athlete_event_results", "athlete_features"

# Fields of a published result message, in order.
MESSAGE_FIELDS = ("athlete_id", "sport", "event", "medal", "country_noc")
RESULT_MESSAGE_SCHEMA = T.StructType([
    T.StructField("athlete_id", T.LongType()),
    T.StructField("sport", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("medal", T.StringType()),
    T.StructField("country_noc", T.StringType()),
])
FEATURE_KEYS = ("athlete_id", "country_noc")
FEATURE_COLUMNS = ("athlete_id", "country_noc", "total_medals", "avg_age", "avg_height",
                   "avg_weight", "is_medalist")

# Declared schema of the exported biography CSV, bound by position.
BIO_CSV_SCHEMA = T.StructType(
    [T.StructField("athlete_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ("name", "sex", "born", "height", "weight",
                                                  "country", "country_noc", "description",
                                                  "special_notes")]
    + [T.StructField("height_num", T.DoubleType()), T.StructField("weight_num", T.DoubleType())]
)


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


# ---------------------------------------------------------------- biographies

def parse_measures(bio: DataFrame) -> DataFrame:
    """``(athlete_id, height, weight, height_num, weight_num, weight_whole)``.

    ``*_num`` accept any plain decimal or exponent number (and ``NaN``);
    ``weight_whole`` accepts digits only.
    """
    return bio.select("athlete_id", "height", "weight",
                      parse_number("height").alias("height_num"),
                      parse_number("weight").alias("weight_num"),
                      parse_digits("weight").alias("weight_whole"))


def prepare_bios(bio: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """All biography columns plus ``height_num``, ``weight_num`` and ``processed_ts``.

    Only rows with both measures above 0 (not NULL, not NaN) stay; repeated
    rows stay too.
    """
    parsed = bio.withColumns({"height_num": parse_number("height"),
                              "weight_num": parse_number("weight")})
    return stamp(filter_positive(parsed, ["height_num", "weight_num"]), "processed_ts", as_of)


def run_bio_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_profile(load(spark, tables_dir, BIO))


def run_bio_clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_text(load(spark, tables_dir, BIO))


def run_bio_measure_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_measures(load(spark, tables_dir, BIO))


def export_bios(spark: SparkSession, bio: DataFrame, out_dir: str,
                as_of: datetime | None = None) -> DataFrame:
    """Prepare the dimension once, then export it as CSV and JSON lines.

    Writes ``prepared`` (Parquet, the copy the exports and later jobs read),
    ``csv``, ``jsonl`` and an ``attrition`` report of rows read, kept and
    removed.  Returns the prepared rows.
    """
    as_of = resolve_as_of(as_of)
    prepared_path = f"{out_dir}/prepared"
    counts = write_with_attrition(bio, lambda d: prepare_bios(d, as_of),
                                  lambda d: parquet_overwrite(d, prepared_path))
    prepared = spark.read.parquet(prepared_path)
    csv_export(prepared, f"{out_dir}/csv")
    jsonl_export(prepared, f"{out_dir}/jsonl")
    parquet_overwrite(attrition_frame(spark, [(BIO, counts)]).coalesce(1), f"{out_dir}/attrition")
    return prepared


def run_bio_prepare_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           as_of: datetime | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "bio-export")
    return export_bios(spark, load(spark, tables_dir, BIO), out_dir, as_of)


def read_bio_csv(spark: SparkSession, path: str) -> DataFrame:
    """The exported biography CSV with the declared schema; ``processed_ts`` is ignored."""
    return csv_scan_typed(spark, path, BIO_CSV_SCHEMA)


def run_bio_csv_typed_read(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           as_of: datetime | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "bio-csv")
    export_bios(spark, load(spark, tables_dir, BIO), out_dir, as_of)
    return read_bio_csv(spark, f"{out_dir}/csv")


# ---------------------------------------------------------------- result reports

def medal_won(medal: Column | str = "medal") -> Column:
    c = F.col(medal) if isinstance(medal, str) else medal
    return c.isin(list(MEDALS))


def run_results_dedupe_attrition(spark: SparkSession, tables_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Write the distinct result rows as a table; report rows read, kept and removed."""
    out_dir = out_dir or new_run_dir(spark, "results-dedupe")
    counts = write_with_attrition(load(spark, tables_dir, RESULTS), dedupe_rows,
                                  lambda d: parquet_overwrite(d, f"{out_dir}/distinct"))
    return attrition_frame(spark, [(RESULTS, counts)]).drop("table_name")


def run_results_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_counts(load(spark, tables_dir, RESULTS))


def run_results_distinct_counts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_counts(load(spark, tables_dir, RESULTS))


def bio_join(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Results with the biography's sex, height and weight; the result's country wins.

    The biography side is reduced to four columns.  Adaptive execution
    broadcasts it if its bytes are few, and otherwise splits skewed athletes.
    """
    b = bio.select("athlete_id", "sex", "height", "weight")
    r = results.select("athlete_id", "sport", "event", "medal", "country_noc")
    return r.join(b, "athlete_id", "inner")


def run_results_bio_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bio_join(load(spark, tables_dir, RESULTS), load(spark, tables_dir, BIO))


def run_results_medal_filter(spark: SparkSession, tables_dir: str,
                             medals: Sequence[str] = MEDALS) -> DataFrame:
    return filter_in(load(spark, tables_dir, RESULTS), "medal", medals)


def high_water_mark(results: DataFrame, key: str = "athlete_id") -> DataFrame:
    return results.agg(F.max(key).alias(f"max_{key}"), F.count(F.lit(1)).alias("rows"))


def run_results_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return high_water_mark(load(spark, tables_dir, RESULTS))


def medal_counts(results: DataFrame) -> DataFrame:
    """``(athlete_id, country_noc, entries, medals)``; NULL keys are groups."""
    return results.groupBy("athlete_id", "country_noc").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(medal_won()).alias("medals"))


def run_results_medal_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return medal_counts(load(spark, tables_dir, RESULTS))


# ---------------------------------------------------------------- result messages

def result_messages(results: DataFrame) -> DataFrame:
    """``(msg_key, msg_value)``: key is the athlete id as text, value five JSON fields."""
    return to_message(results, F.col("athlete_id"), list(MESSAGE_FIELDS)).select(
        F.col("key").alias("msg_key"), F.col("value").alias("msg_value"))


def decode_results(messages: DataFrame, value: str = "value") -> DataFrame:
    """Result messages back to the five typed fields; absent fields are NULL."""
    return messages.select(json_decode(value, RESULT_MESSAGE_SCHEMA).alias("r")).select("r.*")


def run_results_message_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return result_messages(load(spark, tables_dir, RESULTS))


def publish_results(results: DataFrame, topics: ParquetTopics, batch_id: str | int) -> None:
    msgs = result_messages(results)
    topics.publish(msgs.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value")),
                   RESULTS_TOPIC, batch_id)


def run_results_topic_decode(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Publish every result as a message, then decode the topic back into rows."""
    out_dir = out_dir or new_run_dir(spark, "results-topic")
    topics = ParquetTopics(spark, f"{out_dir}/topics")
    publish_results(load(spark, tables_dir, RESULTS), topics, "all")
    return decode_results(topics.read([RESULTS_TOPIC]))


# ---------------------------------------------------------------- paging and publishing

def run_results_keyset_page(spark: SparkSession, tables_dir: str, after: int | None = None,
                            size: int = PAGE_SIZE) -> DataFrame:
    """The page of results after the cursor ``after`` (None: from the start)."""
    page, _ = keyset_page(load(spark, tables_dir, RESULTS), "athlete_id", after, size)
    return page


def publish_pages(spark: SparkSession, results: DataFrame, out_dir: str, size: int = PAGE_SIZE,
                  max_pages: int | None = None, state: CursorState | None = None) -> int:
    """Publish results page by page from the cursor saved under ``out_dir``.

    A page is published as batch ``page=<n>`` of the results topic, and only
    then is the cursor saved.  Calling again after a stop resumes from the saved
    cursor; a page that is due again is left as it was published, so a running
    stream counts it once.  Once the table is exhausted nothing more is published.
    """
    topics = ParquetTopics(spark, f"{out_dir}/topics")

    def last_key(page_no: int) -> int | None:
        page = topics.read([RESULTS_TOPIC]).where(F.col("batch") == f"page={page_no}")
        return page.agg(F.max(F.col("key").cast("long"))).first()[0]

    return incremental_publish(results, "athlete_id", size, state or CursorState(spark, f"{out_dir}/cursor"),
                               lambda page, n: publish_results(page, topics, f"page={n}"),
                               new_run_dir(spark, "results-staged"), last_key, max_pages)


def published_pages(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(page_no, msg_key, msg_value)`` of everything published under ``out_dir``."""
    msgs = ParquetTopics(spark, f"{out_dir}/topics").read([RESULTS_TOPIC])
    return msgs.select(F.regexp_extract("batch", r"^page=(\d+)$", 1).cast("int").alias("page_no"),
                       F.col("key").alias("msg_key"), F.col("value").alias("msg_value"))


def run_results_incremental_publish(spark: SparkSession, tables_dir: str,
                                    out_dir: str | None = None, size: int = PAGE_SIZE) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "results-publish")
    publish_pages(spark, load(spark, tables_dir, RESULTS), out_dir, size)
    return published_pages(spark, out_dir)


def read_results_database(spark: SparkSession, url: str, table: str,
                          properties: dict[str, str] | None = None,
                          num_partitions: int = 8) -> DataFrame:
    """The results table of a database, read in ``num_partitions`` athlete-id ranges."""
    return jdbc.jdbc_scan(spark, url, table, "athlete_id", num_partitions, properties)


# ---------------------------------------------------------------- features

def prepared_dimension(bio: DataFrame, age: int = FEATURE_AGE) -> DataFrame:
    """Prepared biographies reduced to one row per athlete.

    ``bio_rows`` counts the athlete's prepared rows (each pairs with every
    result row of the athlete); the sums let the feature means be taken over
    the joined pairs without building them.
    """
    prepared = prepare_bios(bio).withColumn("age", F.lit(age))
    return prepared.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("bio_rows"),
        F.sum("age").cast("double").alias("sum_age"),
        F.sum("height_num").alias("sum_height"),
        F.sum("weight_num").alias("sum_weight"))


def _feature_columns(total_medals: Column, pairs: Column, sum_age: Column, sum_height: Column,
                     sum_weight: Column) -> list[Column]:
    return [
        F.col("athlete_id"), F.col("country_noc"),
        total_medals.cast("long").alias("total_medals"),
        (sum_age / pairs).alias("avg_age"),
        (sum_height / pairs).alias("avg_height"),
        (sum_weight / pairs).alias("avg_weight"),
        F.when(total_medals > 0, F.lit(1)).otherwise(F.lit(0)).alias("is_medalist"),
    ]


def athlete_features(results: DataFrame, bio: DataFrame, age: int = FEATURE_AGE) -> DataFrame:
    """Per ``(athlete_id, country_noc)`` of the results joined to prepared biographies.

    ``total_medals`` counts joined pairs whose medal is won; the means are
    over joined pairs.  Results are counted per key first, so the join sees
    one row per key and per athlete.
    """
    per_key = results.groupBy("athlete_id", "country_noc").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(medal_won()).alias("medal_rows"))
    dim = prepared_dimension(bio, age)
    j = per_key.join(dim, "athlete_id", "inner")
    return j.select(*_feature_columns(
        F.col("medal_rows") * F.col("bio_rows"), F.col("rows") * F.col("bio_rows"),
        F.col("rows") * F.col("sum_age"), F.col("rows") * F.col("sum_height"),
        F.col("rows") * F.col("sum_weight")))


def run_athlete_features_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return athlete_features(load(spark, tables_dir, RESULTS), load(spark, tables_dir, BIO))


def feature_messages(features: DataFrame, time_column: str | None = None) -> DataFrame:
    """``(msg_key, msg_value)``: key ``<athlete_id>_<country_noc>``, camel-case JSON value.

    ``processedTime`` is ``time_column`` when given, else the batch time.
    """
    when = F.col(time_column) if time_column else F.current_timestamp()
    value = json_encode({"athleteId": "athlete_id", "totalMedals": "total_medals",
                         "avgAge": "avg_age", "avgHeight": "avg_height",
                         "avgWeight": "avg_weight", "processedTime": when})
    return features.select(message_key("athlete_id", "country_noc").alias("msg_key"),
                           value.alias("msg_value"))


def run_athlete_feature_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_messages(run_athlete_features_batch(spark, tables_dir))


def feature_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """The feature table under ``out_dir``, one row per athlete and country."""
    return KeyedTable(spark, f"{out_dir}/features", FEATURE_KEYS)


def run_athlete_feature_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               split_edition: int = 40) -> DataFrame:
    """Features of editions before ``split_edition`` merged with those from it on.

    The merge is applied twice to show that a replay changes nothing; the
    result is the table as it then stands.
    """
    out_dir = out_dir or new_run_dir(spark, "feature-upsert")
    results, bio = load(spark, tables_dir, RESULTS), load(spark, tables_dir, BIO)
    table = feature_table(spark, out_dir)
    table.upsert(athlete_features(results.where(F.col("edition_id") < split_edition), bio))
    updates = athlete_features(results.where(F.col("edition_id") >= split_edition), bio)
    parquet_overwrite(updates, f"{out_dir}/updates")
    staged = spark.read.parquet(f"{out_dir}/updates")
    table.upsert(staged)
    table.upsert(staged)
    return table.read()


# ---------------------------------------------------------------- streaming features

def enrich_stream(results: DataFrame, bio: DataFrame, age: int = FEATURE_AGE) -> DataFrame:
    """Stream-static join of results to prepared biographies; no state is kept.

    Spark broadcasts the biographies if their files are small, so that no
    micro-batch shuffles them.
    """
    prepared = prepare_bios(bio).select(
        "athlete_id", "sex", "height_num", "weight_num", F.lit(age).alias("age"))
    r = results.select(*MESSAGE_FIELDS)
    return r.join(prepared, "athlete_id", "inner").select(
        *MESSAGE_FIELDS, "sex", "height_num", "weight_num", "age")


def run_results_stream_enrich(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "results-enrich")
    stream = table_stream(spark, tables_dir, RESULTS)
    enriched = enrich_stream(stream, load(spark, tables_dir, BIO))
    q = start(enriched.writeStream.format("parquet").option("path", f"{out_dir}/enriched")
              .outputMode("append"), f"{out_dir}/checkpoints/enrich", available_now=True)
    run_to_completion([q])
    return spark.read.parquet(f"{out_dir}/enriched")


def running_features(decoded: DataFrame, bio: DataFrame, age: int = FEATURE_AGE,
                     dimension_dir: str | None = None) -> DataFrame:
    """Cumulative features per key over a stream of decoded result rows.

    Each result row joins the one-row-per-athlete dimension (stateless);
    the streaming aggregate keeps five sums per key, so the state is a few
    numbers per key and the means are exact whatever the batch boundaries.
    With update output every batch emits the keys it changed.

    With ``dimension_dir`` the dimension is written there once and read
    back, so micro-batches read a ready table instead of grouping the
    biographies again, and broadcast it if its files are small.
    """
    dim = prepared_dimension(bio, age)
    if dimension_dir:
        parquet_overwrite(dim, dimension_dir)
        dim = decoded.sparkSession.read.parquet(dimension_dir)
    j = decoded.select("athlete_id", "country_noc", "medal").join(dim, "athlete_id", "inner")
    agg = j.groupBy("athlete_id", "country_noc").agg(
        F.sum(F.when(medal_won(), F.col("bio_rows")).otherwise(F.lit(0))).alias("t_medals"),
        F.sum("bio_rows").alias("t_pairs"), F.sum("sum_age").alias("t_age"),
        F.sum("sum_height").alias("t_height"), F.sum("sum_weight").alias("t_weight"))
    return agg.select(*_feature_columns(F.col("t_medals"), F.col("t_pairs"), F.col("t_age"),
                                        F.col("t_height"), F.col("t_weight")),
                      F.current_timestamp().alias("processed_at"))


def feature_sinks(spark: SparkSession, out_dir: str, jdbc_target: dict | None = None,
                  show: bool = True) -> list:
    """Per-batch sinks: the feature topic, the keyed feature table and the console.

    ``jdbc_target`` (``url``, ``table``, ``staging``, optional ``properties``,
    ``column_types``, ``text_key_type``) adds a database upsert of the
    changed rows.  Feature rows come from an inner join on ``athlete_id``,
    so that key is never NULL and is matched by plain equality.
    """
    topics = ParquetTopics(spark, f"{out_dir}/topics")
    table = feature_table(spark, out_dir)

    def to_topic(batch: DataFrame, batch_id: int) -> None:
        msgs = feature_messages(batch, "processed_at")
        topics.publish(msgs.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value")),
                       FEATURES_TOPIC, batch_id)

    def to_table(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch)

    sinks = [to_topic, to_table]
    if jdbc_target:
        def to_database(batch: DataFrame, batch_id: int) -> None:
            jdbc.jdbc_upsert(spark, batch, jdbc_target["url"], jdbc_target["table"],
                             list(FEATURE_KEYS), jdbc_target["staging"],
                             jdbc_target.get("properties"), jdbc_target.get("column_types"),
                             jdbc_target.get("text_key_type"), null_free_keys=["athlete_id"])
        sinks.append(to_database)
    if show:
        sinks.append(console_sink())
    return sinks


def start_feature_stream(spark: SparkSession, bio: DataFrame, source_dir: str, out_dir: str,
                         sinks: list, max_files_per_trigger: int | None = None,
                         available_now: bool = True, processing_time: str | None = None):
    """Start the feature stream over the result topic under ``source_dir``."""
    topics = ParquetTopics(spark, f"{source_dir}/topics")
    decoded = decode_results(topics.read_stream([RESULTS_TOPIC], max_files_per_trigger))
    features = running_features(decoded, bio, dimension_dir=f"{out_dir}/dimension")
    writer = features.writeStream.outputMode("update").foreachBatch(fan_out(sinks))
    return start(writer, f"{out_dir}/checkpoints/features", available_now=available_now,
                 processing_time=processing_time)


def read_features(spark: SparkSession, out_dir: str) -> DataFrame:
    table = feature_table(spark, out_dir).read()
    if table is None:
        return spark.createDataFrame([], "athlete_id long, country_noc string, total_medals long, "
                                         "avg_age double, avg_height double, avg_weight double, "
                                         "is_medalist int, processed_at timestamp")
    return table


def run_athlete_feature_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               page_size: int = PAGE_SIZE, show: bool = True) -> DataFrame:
    """Publish the results page by page, stream them into features, return the table."""
    out_dir = out_dir or new_run_dir(spark, "feature-stream")
    publish_pages(spark, load(spark, tables_dir, RESULTS), f"{out_dir}/source", page_size)
    return update_features(spark, load(spark, tables_dir, BIO), out_dir, show)


def update_features(spark: SparkSession, bio: DataFrame, out_dir: str, show: bool = True) -> DataFrame:
    """Take the pages published since the last call into the feature table, and return it.

    Every micro-batch joins all biographies, so a long topic is read in larger
    micro-batches and not in more than ``FEATURE_BATCHES`` of them.
    """
    files = len(ParquetTopics(spark, f"{out_dir}/source/topics").read([RESULTS_TOPIC]).inputFiles())
    q = start_feature_stream(spark, bio, f"{out_dir}/source", out_dir, feature_sinks(spark, out_dir, show=show),
                             max_files_per_trigger=max(8, -(-files // FEATURE_BATCHES)))
    run_to_completion([q])
    return read_features(spark, out_dir)


def run_feature_job(spark: SparkSession, results: DataFrame, bio: DataFrame, out_dir: str, page_size: int = PAGE_SIZE,
                    state: CursorState | None = None, show: bool = True) -> DataFrame:
    """The whole feature job: export the prepared biographies, publish the results, keep the features.

    Both sides resume where they stopped when the job is run again with the same
    ``out_dir``, and neither loses or repeats a result.
    """
    export_bios(spark, bio, f"{out_dir}/biographies")
    publish_pages(spark, results, f"{out_dir}/source", page_size, state=state)
    return update_features(spark, bio, out_dir, show)


# ---------------------------------------------------------------- reference SQL

_PREPARED_SQL = r"""
WITH bio AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(height, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?|NaN')
         THEN TRY_CAST(trim(height, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
    END AS height_num,
    CASE WHEN regexp_full_match(trim(weight, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?|NaN')
         THEN TRY_CAST(trim(weight, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
    END AS weight_num,
    CASE WHEN regexp_full_match(weight, '[0-9]+') THEN TRY_CAST(weight AS DOUBLE) END AS weight_whole
  FROM athlete_bio),
prepared AS (
  SELECT * EXCLUDE (weight_whole) FROM bio
  WHERE height_num > 0 AND weight_num > 0 AND NOT isnan(height_num) AND NOT isnan(weight_num))
"""

BIO_MEASURE_PARSE_SQL = _PREPARED_SQL + """
SELECT athlete_id, height, weight, height_num, weight_num, weight_whole FROM bio
"""

BIO_PREPARED_SQL = _PREPARED_SQL + """
SELECT athlete_id, name, sex, born, height, weight, country, country_noc, description,
       special_notes, height_num, weight_num FROM prepared
"""

# CSV cannot tell empty text from NULL, so empty text reads back as NULL.
BIO_CSV_TYPED_READ_SQL = _PREPARED_SQL + """
SELECT athlete_id, """ + ", ".join(
    f"nullif({c}, '') AS {c}" for c in ("name", "sex", "born", "height", "weight", "country",
                                        "country_noc", "description", "special_notes")
) + """, height_num, weight_num FROM prepared
"""

BIO_MISSING_PROFILE_SQL = """
SELECT column_name, missing, total_rows FROM (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE athlete_id IS NULL) AS athlete_id,
         count(*) FILTER (WHERE name IS NULL) AS name,
         count(*) FILTER (WHERE sex IS NULL) AS sex,
         count(*) FILTER (WHERE born IS NULL) AS born,
         count(*) FILTER (WHERE height IS NULL) AS height,
         count(*) FILTER (WHERE weight IS NULL) AS weight,
         count(*) FILTER (WHERE country IS NULL) AS country,
         count(*) FILTER (WHERE country_noc IS NULL) AS country_noc,
         count(*) FILTER (WHERE description IS NULL) AS description,
         count(*) FILTER (WHERE special_notes IS NULL) AS special_notes
  FROM athlete_bio) UNPIVOT (missing FOR column_name IN
    (athlete_id, name, sex, born, height, weight, country, country_noc, description, special_notes))
"""

_CLEAN = ("regexp_replace(regexp_replace({c}, '[^A-Za-z0-9_ \\t\\n\\x0B\\f\\r.,''\"-]', '', 'g'), "
          "'[ \\t\\n\\x0B\\f\\r]+', ' ', 'g')")

BIO_CLEAN_TEXT_SQL = "SELECT athlete_id, " + ", ".join(
    _CLEAN.format(c=c) + f" AS {c}" for c in ("name", "sex", "born", "height", "weight", "country",
                                              "country_noc", "description", "special_notes")
) + " FROM athlete_bio"

RESULTS_DEDUPE_ATTRITION_SQL = """
SELECT rows_read, rows_kept, rows_read - rows_kept AS rows_removed FROM (
  SELECT (SELECT count(*) FROM athlete_event_results) AS rows_read,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM athlete_event_results)) AS rows_kept)
"""

_RESULT_COLUMNS = ("athlete_id", "edition", "edition_id", "country_noc", "sport", "event",
                   "result_id", "athlete", "pos", "medal", "is_team_sport")

RESULTS_DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)"
    f" AS distinct_count FROM athlete_event_results" for c in _RESULT_COLUMNS)

RESULTS_BIO_JOIN_SQL = """
SELECT r.athlete_id, r.sport, r.event, r.medal, r.country_noc, b.sex, b.height, b.weight
FROM athlete_event_results r JOIN athlete_bio b ON r.athlete_id = b.athlete_id
"""

RESULTS_MEDAL_FILTER_SQL = """
SELECT * FROM athlete_event_results WHERE medal IN ('Gold', 'Silver', 'Bronze')
"""

RESULTS_HIGH_WATER_MARK_SQL = """
SELECT max(athlete_id) AS max_athlete_id, count(*) AS rows FROM athlete_event_results
"""

RESULTS_MEDAL_COUNTS_SQL = """
SELECT athlete_id, country_noc, count(*) AS entries,
       count(*) FILTER (WHERE medal IN ('Gold', 'Silver', 'Bronze')) AS medals
FROM athlete_event_results GROUP BY athlete_id, country_noc
"""

RESULTS_TOPIC_DECODE_SQL = """
SELECT athlete_id, sport, event, medal, country_noc FROM athlete_event_results
"""

RESULTS_KEYSET_FIRST_PAGE_SQL = """
WITH c AS (SELECT * FROM athlete_event_results WHERE athlete_id IS NOT NULL),
bound AS (
  SELECT coalesce((SELECT athlete_id FROM c ORDER BY athlete_id LIMIT 1 OFFSET 99999),
                  (SELECT max(athlete_id) FROM c)) AS last)
SELECT c.* FROM c, bound WHERE c.athlete_id <= bound.last
"""

RESULTS_DATABASE_READ_SQL = "SELECT * FROM athlete_event_results"

RESULTS_STREAM_ENRICH_SQL = _PREPARED_SQL + """
SELECT r.athlete_id, r.sport, r.event, r.medal, r.country_noc, p.sex, p.height_num, p.weight_num,
       25 AS age
FROM athlete_event_results r JOIN prepared p ON r.athlete_id = p.athlete_id
"""

ATHLETE_FEATURES_BATCH_SQL = _PREPARED_SQL + """
SELECT r.athlete_id, r.country_noc,
       count(*) FILTER (WHERE r.medal IN ('Gold', 'Silver', 'Bronze')) AS total_medals,
       avg(25) AS avg_age, avg(p.height_num) AS avg_height, avg(p.weight_num) AS avg_weight,
       CASE WHEN count(*) FILTER (WHERE r.medal IN ('Gold', 'Silver', 'Bronze')) > 0
            THEN 1 ELSE 0 END AS is_medalist
FROM athlete_event_results r JOIN prepared p ON r.athlete_id = p.athlete_id
GROUP BY r.athlete_id, r.country_noc
"""

ATHLETE_FEATURE_UPSERT_SQL = _PREPARED_SQL + """
, pairs AS (
  SELECT r.athlete_id, r.country_noc, r.medal, r.edition_id, p.height_num, p.weight_num
  FROM athlete_event_results r JOIN prepared p ON r.athlete_id = p.athlete_id),
feat AS (
  SELECT edition_id >= 40 AS late, athlete_id, country_noc,
         count(*) FILTER (WHERE medal IN ('Gold', 'Silver', 'Bronze')) AS total_medals,
         avg(25) AS avg_age, avg(height_num) AS avg_height, avg(weight_num) AS avg_weight,
         CASE WHEN count(*) FILTER (WHERE medal IN ('Gold', 'Silver', 'Bronze')) > 0
              THEN 1 ELSE 0 END AS is_medalist
  FROM pairs GROUP BY edition_id >= 40, athlete_id, country_noc)
SELECT athlete_id, country_noc, total_medals, avg_age, avg_height, avg_weight, is_medalist
FROM feat WHERE late
UNION ALL
SELECT t.athlete_id, t.country_noc, t.total_medals, t.avg_age, t.avg_height, t.avg_weight, t.is_medalist
FROM feat t WHERE NOT t.late AND NOT EXISTS (
  SELECT 1 FROM feat u WHERE u.late AND u.athlete_id IS NOT DISTINCT FROM t.athlete_id
    AND u.country_noc IS NOT DISTINCT FROM t.country_noc)
"""
