"""Medal log: snapshots appended to a new or existing log, the freshness check at
its boundaries, and the latest row with ties, against the given log and hand-built ones."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from flowlake.plans import medals
from tests.conftest import assert_same, duck, tables_dir

AS_OF = datetime(2026, 3, 8, 12, 0, 0)
RESULTS_SCHEMA = "athlete_id long, medal string"


def _results(spark):
    return spark.createDataFrame(
        [(1, "Gold"), (2, "gold"), (2, "gold"), (3, "Gold "), (4, None), (5, "Silver"), (6, "")],
        RESULTS_SCHEMA)


def test_snapshot_creates_log_then_appends(spark, scratch):
    log = f"{scratch}/medal_log"
    first = medals.take_snapshot(spark, _results(spark), log, "Gold", AS_OF)
    assert [tuple(r) for r in first.collect()] == [(1, "Gold", 3, AS_OF)]
    later = AS_OF + timedelta(minutes=1)
    second = medals.take_snapshot(spark, _results(spark), log, "Bronze", later)
    assert [tuple(r) for r in second.collect()] == [(2, "Bronze", 0, later)]
    assert_same(spark.read.parquet(log), [(1, "Gold", 3, AS_OF), (2, "Bronze", 0, later)])
    with pytest.raises(ValueError):
        medals.take_snapshot(spark, _results(spark), log, "Platinum", AS_OF)


def test_snapshot_continues_an_existing_log(spark, scratch):
    d = tables_dir("odd")
    log = f"{scratch}/log"
    spark.read.parquet(f"{d}/medal_log.parquet").write.parquet(log)
    results = spark.read.parquet(f"{d}/athlete_event_results.parquet")
    got = medals.take_snapshot(spark, results, log, "Silver", AS_OF)
    top, count = duck("SELECT (SELECT max(id) FROM medal_log), (SELECT count(*) FROM "
                      "athlete_event_results WHERE lower(medal) = 'silver')", d)[0]
    assert [tuple(r) for r in got.collect()] == [(top + 1, "Silver", count, AS_OF)]
    assert spark.read.parquet(log).count() == duck("SELECT count(*) FROM medal_log", d)[0][0] + 1


def _log(spark, rows):
    return spark.createDataFrame(rows, "id long, medal_type string, count int, created_at timestamp")


def test_freshness_boundaries(spark):
    edge = AS_OF - medals.MAX_AGE
    cases = [
        ([(1, "Gold", 3, edge)], True),
        ([(1, "Gold", 3, edge - timedelta(microseconds=1))], False),
        ([(1, "Gold", 3, AS_OF + timedelta(hours=1))], True),
        ([(1, "Gold", 3, edge - timedelta(hours=1)), (2, "Gold", 4, AS_OF)], True),
    ]
    for rows, fresh in cases:
        got = medals.freshness(_log(spark, rows), AS_OF).collect()
        assert [tuple(r) for r in got] == [(fresh, max(r[3] for r in rows))]
    assert [tuple(r) for r in medals.freshness(_log(spark, []), AS_OF).collect()] == [(False, None)]


def test_latest_breaks_ties_by_smallest_id(spark):
    t = datetime(2026, 3, 1)
    rows = [(5, "Gold", 1, t), (3, "Silver", 2, t), (9, "Bronze", 3, t - timedelta(seconds=1))]
    assert [tuple(r) for r in medals.latest_snapshot(_log(spark, rows)).collect()] == \
        [(3, "Silver", 2, t)]
    assert medals.latest_snapshot(_log(spark, [])).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_log_matches_sql(spark, folder):
    d = tables_dir(folder)
    assert_same(medals.run_medal_log_latest(spark, d), duck(medals.MEDAL_LOG_LATEST_SQL, d))
    assert_same(medals.run_medal_log_freshness(spark, d),
                duck(medals.MEDAL_LOG_FRESHNESS_NOW_SQL, d))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_medal_table_matches_sql(spark, folder):
    d = tables_dir(folder)
    assert_same(medals.run_country_medal_standings(spark, d), duck(medals.COUNTRY_MEDAL_STANDINGS_SQL, d))


def test_teams_win_once_and_equals_share_a_place(spark):
    def row(athlete, country, medal, team=False, event="a"):
        return athlete, "2000", country, "s", event, 1, medal, team
    rows = [row(1, "AAA", "Gold", True), row(2, "AAA", "Gold", True), row(1, "AAA", "Gold", True), row(3, "BBB", "Gold"),
            row(3, "BBB", "Gold"), row(4, "CCC", "Silver"), row(5, "CCC", "Silver", None), row(6, "DDD", "silver"),
            row(7, None, "Gold"), row(None, "EEE", "Bronze"), row(None, "EEE", "Bronze", True), row(8, "FFF", "Silver")]
    results = spark.createDataFrame(rows, "athlete_id long, edition string, country_noc string, sport string, event string, "
                                          "result_id long, medal string, is_team_sport boolean")
    assert sorted(tuple(r)[1:] for r in medals.medal_table(results).collect()) == [
        ("AAA", 1, 0, 0, 1, 1), ("BBB", 1, 0, 0, 1, 1), ("CCC", 0, 2, 0, 2, 3), ("EEE", 0, 0, 2, 2, 5), ("FFF", 0, 1, 0, 1, 4)]
