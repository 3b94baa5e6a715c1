"""Checks of the athlete tables before the lake and feature jobs use them.

Each table is read once: every row gets the list of checks it fails, failing
rows go to a quarantine table with that list, and the counts are gathered on
the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.functions.numbers import is_positive, parse_number
from flowlake.operators.quality import quarantine
from flowlake.plans.athletes import BIO, BIO_MEASURE_PARSE_SQL, MEDALS, RESULTS, load
from flowlake.session import new_run_dir

RESULT_CHECKS = ("result_no_athlete", "result_no_biography", "result_unknown_medal", "result_other_country")
BIO_CHECKS = ("bio_repeated_athlete", "bio_unusable_measure")


def _known_athletes(bio: DataFrame) -> DataFrame:
    """One row per athlete: their biographies and the countries these name."""
    return bio.where(F.col("athlete_id").isNotNull()).groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("__biographies"), F.collect_set("country_noc").alias("__countries"))


def checked_results(results: DataFrame, bio: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """The results with what is known of their athlete, and the condition under which each check fails."""
    athlete, country, countries = F.col("athlete_id"), F.col("country_noc"), F.col("__countries")
    tests = (athlete.isNull(), athlete.isNotNull() & F.col("__biographies").isNull(),
             F.col("medal").isNotNull() & ~F.col("medal").isin("", *MEDALS),
             country.isNotNull() & (F.size(countries) > 0) & ~F.array_contains(countries, country))
    return results.join(_known_athletes(bio), "athlete_id", "left"), dict(zip(RESULT_CHECKS, tests))


def checked_bios(bio: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """The biographies with the number of each athlete's, and the condition under which each check fails."""
    tests = (F.col("__biographies") > 1, ~(is_positive(parse_number("height")) & is_positive(parse_number("weight"))))
    return bio.join(_known_athletes(bio).drop("__countries"), "athlete_id", "left"), dict(zip(BIO_CHECKS, tests))


def check_tables(results: DataFrame, bio: DataFrame, out_dir: str) -> DataFrame:
    """``(check_name, rows_checked, rows_failed)``, also for checks that nothing fails.

    Writes the failing rows of each table to ``<out_dir>/<table>``, with the
    names of the checks they fail in ``failed_checks``.
    """
    report = []
    for table, (rows, tests), columns in ((RESULTS, checked_results(results, bio), results.columns),
                                          (BIO, checked_bios(bio), bio.columns)):
        checked, failed = quarantine(rows, tests, columns, f"{out_dir}/{table}")
        report += [(name, checked, failed[name]) for name in tests]
    return bio.sparkSession.createDataFrame(report, "check_name string, rows_checked long, rows_failed long")


def run_athlete_quality_checks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count the rows that fail each check and set them aside."""
    out_dir = out_dir or new_run_dir(spark, "athlete-checks")
    return check_tables(load(spark, tables_dir, RESULTS), load(spark, tables_dir, BIO), out_dir)


# ---------------------------------------------------------------- reference SQL

ATHLETE_QUALITY_CHECKS_SQL = f"""
WITH parsed AS ({BIO_MEASURE_PARSE_SQL}),
r AS (
  SELECT *, EXISTS (SELECT 1 FROM athlete_bio b WHERE b.athlete_id = r.athlete_id) AS known,
         EXISTS (SELECT 1 FROM athlete_bio b WHERE b.athlete_id = r.athlete_id AND b.country_noc IS NOT NULL) AS placed,
         EXISTS (SELECT 1 FROM athlete_bio b WHERE b.athlete_id = r.athlete_id AND b.country_noc = r.country_noc) AS same
  FROM athlete_event_results r)
SELECT 'result_no_athlete' AS check_name, count(*) AS rows_checked, count(*) FILTER (WHERE athlete_id IS NULL) AS rows_failed FROM r
UNION ALL SELECT 'result_no_biography', count(*), count(*) FILTER (WHERE athlete_id IS NOT NULL AND NOT known) FROM r
UNION ALL SELECT 'result_unknown_medal', count(*), count(*) FILTER (WHERE medal NOT IN ('', 'Gold', 'Silver', 'Bronze')) FROM r
UNION ALL SELECT 'result_other_country', count(*), count(*) FILTER (WHERE country_noc IS NOT NULL AND placed AND NOT same) FROM r
UNION ALL SELECT 'bio_repeated_athlete', (SELECT count(*) FROM athlete_bio), coalesce(sum(n) FILTER (WHERE n > 1), 0)
          FROM (SELECT count(*) AS n FROM athlete_bio GROUP BY athlete_id)
UNION ALL SELECT 'bio_unusable_measure', count(*), count(*) FILTER (WHERE NOT coalesce(
            height_num > 0 AND NOT isnan(height_num) AND weight_num > 0 AND NOT isnan(weight_num), false)) FROM parsed
"""
