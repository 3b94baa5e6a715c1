"""Athlete jobs against DuckDB, round trips of the exports and topics, and
hand-built biographies with odd measures."""

from __future__ import annotations

import json
import os
from datetime import datetime
from string import ascii_letters, digits

import pytest
from pyspark.sql import functions as F

from flowlake.plans import athletes
from tests.conftest import assert_same, duck, norm_rows, tables_dir

FOLDERS = ["sf0.01", "odd"]
AS_OF = datetime(2026, 1, 5, 10, 0, 0)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", [
    (athletes.run_bio_missing_profile, athletes.BIO_MISSING_PROFILE_SQL),
    (athletes.run_bio_clean_text, athletes.BIO_CLEAN_TEXT_SQL),
    (athletes.run_bio_measure_parse, athletes.BIO_MEASURE_PARSE_SQL),
    (athletes.run_results_distinct_counts, athletes.RESULTS_DISTINCT_COUNTS_SQL),
    (athletes.run_results_bio_join, athletes.RESULTS_BIO_JOIN_SQL),
    (athletes.run_results_medal_filter, athletes.RESULTS_MEDAL_FILTER_SQL),
    (athletes.run_results_high_water_mark, athletes.RESULTS_HIGH_WATER_MARK_SQL),
    (athletes.run_results_medal_counts, athletes.RESULTS_MEDAL_COUNTS_SQL),
    (athletes.run_athlete_features_batch, athletes.ATHLETE_FEATURES_BATCH_SQL),
])
def test_matches_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    assert_same(job(spark, d), duck(sql, d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_dedupe_attrition_and_table(spark, scratch, folder):
    d = tables_dir(folder)
    got = athletes.run_results_dedupe_attrition(spark, d, scratch)
    assert_same(got, duck(athletes.RESULTS_DEDUPE_ATTRITION_SQL, d))
    written = spark.read.parquet(f"{scratch}/distinct")
    assert_same(written, duck("SELECT DISTINCT * FROM athlete_event_results", d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_prepare_export_round_trips(spark, scratch, folder):
    d = tables_dir(folder)
    prepared = athletes.run_bio_prepare_export(spark, d, scratch, as_of=AS_OF)
    expected = duck(athletes.BIO_PREPARED_SQL, d)
    assert_same(prepared.drop("processed_ts"), expected)
    assert prepared.where(F.col("processed_ts") != F.lit(AS_OF)).count() == 0
    back = athletes.read_bio_csv(spark, f"{scratch}/csv")
    # Empty text may come back from CSV as NULL; compare with that folded.
    fold = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
            for c, t in back.dtypes]
    exp_folded = [tuple(None if v == "" else v for v in r) for r in expected]
    assert_same(back.select(*fold), exp_folded)
    lines = spark.read.schema(prepared.schema).json(f"{scratch}/jsonl")
    assert_same(lines, [tuple(r) for r in prepared.collect()])
    report = spark.read.parquet(f"{scratch}/attrition").first()
    n = duck("SELECT count(*) FROM athlete_bio", d)[0][0]
    assert (report.rows_read, report.rows_kept, report.rows_removed) == (
        n, len(expected), n - len(expected))


def test_csv_typed_read_job(spark):
    d = tables_dir("sf0.01")
    got = athletes.run_bio_csv_typed_read(spark, d, as_of=AS_OF)
    assert got.columns == [f.name for f in athletes.BIO_CSV_SCHEMA.fields]
    assert got.count() == len(duck(athletes.BIO_PREPARED_SQL, d))


def test_measure_parse_odd_text(spark):
    # Made-up measures for the test: the accepted and refused spellings.
    texts = ["70", "72.5", "1e2", "-5", " 180 ", "NaN", "60-70", "70, 72", "6 ft", "", None,
             "0", ".5", "5.", "+5", "1E-2", "\t90\n"]
    bio = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)],
                                "athlete_id long, height string, weight string")
    got = {r.athlete_id: r for r in athletes.parse_measures(bio).collect()}
    num = {i: got[i].height_num for i in got}
    assert num[0] == 70.0 and num[1] == 72.5 and num[2] == 100.0 and num[3] == -5.0
    assert num[4] == 180.0 and num[5] != num[5]
    assert all(num[i] is None for i in (6, 7, 8, 9, 10, 14))
    assert num[11] == 0.0 and num[12] == 0.5 and num[13] == 5.0 and num[15] == 0.01
    assert num[16] == 90.0
    whole = {i: got[i].weight_whole for i in got}
    assert whole[0] == 70.0 and whole[11] == 0.0
    assert all(whole[i] is None for i in (1, 2, 3, 4, 5, 9, 10, 16))
    kept = athletes.prepare_bios(bio, AS_OF).select("athlete_id").collect()
    assert sorted(r.athlete_id for r in kept) == [0, 1, 2, 4, 12, 13, 15, 16]


def test_clean_text_laws(spark):
    # Made-up names for the test, with non-ASCII letters and white space runs.
    bio = spark.createDataFrame(
        [(1, "Zoë  O'Neil\t\t-Smith", "Пётр"), (2, None, 'a "b"\n\n c;#'), (3, "", "x.y,z_1")],
        "athlete_id long, name string, description string")
    once = athletes.clean_text(bio)
    rows = {r.athlete_id: r for r in once.collect()}
    assert rows[1].name == "Zo O'Neil -Smith" and rows[1].description == ""
    assert rows[2].name is None and rows[2].description == 'a "b" c'
    assert rows[3].name == "" and rows[3].description == "x.y,z_1"
    assert_same(athletes.clean_text(once), [tuple(r) for r in once.collect()])


def test_clean_text_of_every_character(spark):
    """Each character alone between letters, also beyond 16 bits; the class lists what it keeps, without slow ranges."""
    codes = [*range(0xD800), *range(0x1F600, 0x1F610)]
    once = athletes.clean_text(spark.createDataFrame([(c, f"x{chr(c)}y") for c in codes], "code long, name string"))
    kept = {**{ord(c): c for c in ascii_letters + digits + "_.,-'\""}, **{ord(c): " " for c in " \t\n\x0b\f\r"}}
    assert {r.code: r.name for r in once.collect()} == {c: f"x{kept.get(c, '')}y" for c in codes}
    assert "A-Z" not in once._jdf.queryExecution().toString()


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_counts_approx_within_five_percent(spark, folder):
    d = tables_dir(folder)
    cols = [c for c, in duck("SELECT column_name FROM (DESCRIBE athlete_event_results)", d)]
    exact = {c: duck(f"SELECT count(DISTINCT {c}) FROM athlete_event_results", d)[0][0] for c in cols}
    got = {r.column_name: r.approx_distinct
           for r in athletes.run_results_distinct_counts_approx(spark, d).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n, c


@pytest.mark.parametrize("folder", FOLDERS)
def test_message_encode_and_topic_decode(spark, scratch, folder):
    d = tables_dir(folder)
    msgs = athletes.run_results_message_encode(spark, d).collect()
    src = duck("SELECT athlete_id, sport, event, medal, country_noc FROM athlete_event_results", d)
    assert len(msgs) == len(src)
    parsed = []
    for m in msgs:
        v = json.loads(m.msg_value)
        assert None not in v.values()
        row = tuple(v.get(f) for f in athletes.MESSAGE_FIELDS)
        assert m.msg_key == (None if row[0] is None else str(row[0]))
        parsed.append(row)
    assert norm_rows(parsed) == norm_rows(src)
    decoded = athletes.run_results_topic_decode(spark, d, scratch)
    assert_same(decoded, duck(athletes.RESULTS_TOPIC_DECODE_SQL, d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_keyset_pages(spark, folder):
    d = tables_dir(folder)
    size = 500
    first = athletes.run_results_keyset_page(spark, d, None, size)
    sql = f"""
        WITH c AS (SELECT * FROM athlete_event_results WHERE athlete_id IS NOT NULL
                   AND ($after IS NULL OR athlete_id > $after)),
        bound AS (SELECT coalesce((SELECT athlete_id FROM c ORDER BY athlete_id
                                   LIMIT 1 OFFSET {size - 1}),
                                  (SELECT max(athlete_id) FROM c)) AS last)
        SELECT c.* FROM c, bound WHERE c.athlete_id <= bound.last"""
    assert_same(first, duck(sql.replace("$after", "NULL"), d))
    last = first.agg(F.max("athlete_id")).first()[0]
    second = athletes.run_results_keyset_page(spark, d, last, size)
    assert_same(second, duck(sql.replace("$after", str(last)), d))


def test_keyset_first_page_default_size(spark):
    d = tables_dir("sf0.01")
    assert_same(athletes.run_results_keyset_page(spark, d),
                duck(athletes.RESULTS_KEYSET_FIRST_PAGE_SQL, d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_incremental_publish_resumes(spark, scratch, folder):
    d = tables_dir(folder)
    results = athletes.load(spark, d, athletes.RESULTS)
    size = 700
    assert athletes.publish_pages(spark, results, scratch, size, max_pages=2) == 2
    athletes.publish_pages(spark, results, scratch, size)
    again = athletes.publish_pages(spark, results, scratch, size)
    assert again == 0
    got = athletes.published_pages(spark, scratch)
    pages = [r.page_no for r in got.select("page_no").distinct().collect()]
    assert sorted(pages) == list(range(1, len(pages) + 1))
    fresh = f"{scratch}/fresh"
    athletes.publish_pages(spark, results, fresh, size)
    assert_same(got, [tuple(r) for r in athletes.published_pages(spark, fresh).collect()])
    keys = duck("SELECT CAST(athlete_id AS VARCHAR) FROM athlete_event_results "
                "WHERE athlete_id IS NOT NULL", d)
    assert_same(got.select("msg_key"), keys)
    # No athlete's rows are split across two pages.
    split = got.groupBy("msg_key").agg(F.countDistinct("page_no").alias("n")).where("n > 1")
    assert split.count() == 0


def test_feature_upsert(spark, scratch):
    d = tables_dir("sf0.01")
    got = athletes.run_athlete_feature_upsert(spark, d, scratch)
    assert_same(got, duck(athletes.ATHLETE_FEATURE_UPSERT_SQL, d))
    assert got.groupBy(*athletes.FEATURE_KEYS).count().where("count > 1").count() == 0


def test_feature_messages(spark):
    d = tables_dir("sf0.01")
    msgs = athletes.run_athlete_feature_messages(spark, d).collect()
    feats = duck(athletes.ATHLETE_FEATURES_BATCH_SQL, d)
    assert len(msgs) == len(feats)
    by_key = {}
    for a, c, medals, age, h, w, _ in feats:
        key = None if a is None or c is None else f"{a}_{c}"
        by_key.setdefault(key, []).append((a, medals, age, h, w))
    for m in msgs:
        v = json.loads(m.msg_value)
        assert "processedTime" in v
        row = (v.get("athleteId"), v.get("totalMedals"), v.get("avgAge"), v.get("avgHeight"),
               v.get("avgWeight"))
        assert norm_rows([row])[0] in norm_rows(by_key[m.msg_key])


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_enrich(spark, scratch, folder):
    d = tables_dir(folder)
    got = athletes.run_results_stream_enrich(spark, d, scratch)
    assert_same(got.select(*[c for c in got.columns]), duck(athletes.RESULTS_STREAM_ENRICH_SQL, d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_feature_stream_equals_batch(spark, scratch, folder):
    d = tables_dir(folder)
    got = athletes.run_athlete_feature_stream(spark, d, scratch, page_size=400)
    assert got.where(F.col("processed_at").isNull()).count() == 0
    assert_same(got.drop("processed_at"), duck(athletes.ATHLETE_FEATURES_BATCH_SQL, d))
    topic = athletes.ParquetTopics(spark, f"{scratch}/topics").read([athletes.FEATURES_TOPIC])
    assert topic.count() >= got.count()


def test_feature_stream_resumes_without_double_counting(spark, scratch):
    d = tables_dir("sf0.01")
    results = athletes.load(spark, d, athletes.RESULTS)
    bio = athletes.load(spark, d, athletes.BIO)
    source = f"{scratch}/source"
    athletes.publish_pages(spark, results, source, 500, max_pages=3)
    sinks = athletes.feature_sinks(spark, scratch, show=False)
    athletes.run_to_completion([athletes.start_feature_stream(spark, bio, source, scratch, sinks, 1)])
    athletes.publish_pages(spark, results, source, 500)
    athletes.run_to_completion([athletes.start_feature_stream(spark, bio, source, scratch, sinks, 2)])
    got = athletes.read_features(spark, scratch).drop("processed_at")
    assert_same(got, duck(athletes.ATHLETE_FEATURES_BATCH_SQL, d))


def test_features_hand_built(spark):
    # Made-up athletes for the test: a repeated biography row, a NULL country,
    # a medal spelled in lower case and an athlete without a biography.
    bio = spark.createDataFrame(
        [(1, "M", "180", "80"), (1, "M", "180", "80"), (2, "F", "170", "x"), (3, "F", "160", "50")],
        "athlete_id long, sex string, height string, weight string")
    results = spark.createDataFrame(
        [(1, "A", "Gold"), (1, "A", "gold"), (1, None, "Bronze"), (2, "B", "Gold"), (3, "C", None),
         (4, "D", "Gold"), (None, "E", "Gold")],
        "athlete_id long, country_noc string, medal string")
    got = athletes.athlete_features(results, bio).collect()
    rows = sorted((tuple(r) for r in got), key=lambda r: (r[0], r[1] or ""))
    assert rows == [(1, None, 2, 25.0, 180.0, 80.0, 1), (1, "A", 2, 25.0, 180.0, 80.0, 1),
                    (3, "C", 0, 25.0, 160.0, 50.0, 0)]


class _Lost(RuntimeError):
    pass


class _LostCursor(athletes.CursorState):
    """A cursor whose saving fails, as when the publisher is lost after a page."""

    def save(self, cursor, page_no):
        if page_no == 2:
            raise _Lost
        super().save(cursor, page_no)


def test_a_page_that_is_due_again_counts_once(spark, scratch):
    d = tables_dir("sf0.01")
    results, bio = athletes.load(spark, d, athletes.RESULTS), athletes.load(spark, d, athletes.BIO)
    with pytest.raises(_Lost):
        athletes.run_feature_job(spark, results, bio, scratch, 6000, _LostCursor(spark, f"{scratch}/source/cursor"), show=False)
    assert athletes.update_features(spark, bio, scratch, show=False).count() > 0
    # Rows that arrive meanwhile, with keys that the page covers, don't change it.
    got = athletes.run_feature_job(spark, results, bio, scratch, 6000, show=False)
    assert_same(got.drop("processed_at"), duck(athletes.ATHLETE_FEATURES_BATCH_SQL, d))
    pages = athletes.published_pages(spark, f"{scratch}/source").groupBy("page_no").count()
    assert pages.count() >= 3


def test_publishing_an_empty_table_gives_an_empty_topic(spark, scratch):
    results = athletes.load(spark, tables_dir("odd"), athletes.RESULTS).limit(0)
    assert athletes.publish_pages(spark, results, scratch) == 0
    assert athletes.published_pages(spark, scratch).count() == 0


def test_a_long_topic_is_read_in_few_micro_batches(spark, scratch):
    results = spark.range(2000).selectExpr("id % 50 AS athlete_id", "'s' AS sport", "'e' AS event", "'Gold' AS medal", "'AAA' AS country_noc")
    bio = spark.range(50).selectExpr("id AS athlete_id", "'F' AS sex", "'170' AS height", "'60' AS weight")
    athletes.publish_results(results.repartition(100), athletes.ParquetTopics(spark, f"{scratch}/source/topics"), "page=1")
    features = athletes.update_features(spark, bio, scratch, show=False)
    assert [tuple(r) for r in features.groupBy("total_medals").count().collect()] == [(40, 50)]
    assert sum(n.isdigit() for n in os.listdir(f"{scratch}/checkpoints/features/commits")) <= athletes.FEATURE_BATCHES
