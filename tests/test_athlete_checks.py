"""Checks of the athlete tables against DuckDB, and the quarantine of hand-built rows."""

from __future__ import annotations

import pytest

from flowlake.plans import athlete_checks
from tests.conftest import assert_same, duck, tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_match_sql(spark, scratch, folder):
    d = tables_dir(folder)
    report = athlete_checks.run_athlete_quality_checks(spark, d, f"{scratch}/out")
    assert_same(report, duck(athlete_checks.ATHLETE_QUALITY_CHECKS_SQL, d))


def test_a_row_that_fails_two_checks_counts_in_both_and_is_kept_once(spark, scratch):
    results = spark.createDataFrame([(1, "AAA", "Gold"), (9, "AAA", "gold"), (None, "AAA", None), (1, "BBB", "Tin"), (2, "BBB", "")],
                                    "athlete_id long, country_noc string, medal string")
    bio = spark.createDataFrame([(1, "AAA", "180", "70"), (1, None, "180", "0"), (2, None, "NaN", "70"), (3, "CCC", "1", "1")],
                                "athlete_id long, country_noc string, height string, weight string")
    report = athlete_checks.check_tables(results, bio, scratch)
    assert {r.check_name: (r.rows_checked, r.rows_failed) for r in report.collect()} == {
        "result_no_athlete": (5, 1), "result_no_biography": (5, 1), "result_unknown_medal": (5, 2), "result_other_country": (5, 1),
        "bio_repeated_athlete": (4, 2), "bio_unusable_measure": (4, 2)}
    kept = spark.read.parquet(f"{scratch}/athlete_event_results")
    assert kept.columns == [*results.columns, "failed_checks"]
    assert {(r.athlete_id, r.medal): r.failed_checks for r in kept.collect()} == {
        (9, "gold"): ["result_no_biography", "result_unknown_medal"], (None, None): ["result_no_athlete"],
        (1, "Tin"): ["result_unknown_medal", "result_other_country"]}
    assert spark.read.parquet(f"{scratch}/athlete_bio").count() == 3


def test_empty_tables_fail_nothing(spark, scratch):
    results = spark.createDataFrame([], "athlete_id long, country_noc string, medal string")
    bio = spark.createDataFrame([], "athlete_id long, country_noc string, height string, weight string")
    assert {tuple(r)[1:] for r in athlete_checks.check_tables(results, bio, scratch).collect()} == {(0, 0)}
