"""Medal log: periodic snapshots of how many results carry a medal, and checks on them.

The log is an append-only Parquet table ``(id, medal_type, count, created_at)``.
A snapshot counts the event results whose medal equals the given one
ignoring case (spaces still count) and appends exactly one row, also when
the count is 0.  The freshness check answers whether a snapshot was taken
recently; the latest query returns the newest snapshot row.

The medal table ranks the countries of each edition by the medals they won.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.functions.time import is_recent, ts_lit
from flowlake.operators.relational import filter_in, with_place
from flowlake.session import resolve_as_of, use_utc
from flowlake.sources.files import read_table
from flowlake.sources.tables import append_log, ensure_parquet_table

RESULTS, LOG = "athlete_event_results", "medal_log"
LOG_SCHEMA = "id bigint, medal_type string, count bigint, created_at timestamp"
# Medals a snapshot may be taken of.
MEDAL_TYPES = ("Gold", "Silver", "Bronze")
# A log is fresh when it holds a row at most this old.
MAX_AGE = timedelta(seconds=30)


def medal_count(results: DataFrame, medal: str) -> DataFrame:
    """One row ``(count)``: results whose medal equals ``medal`` ignoring case.

    A global count: every partition counts its rows and one small final
    aggregate adds them up.
    """
    hit = F.lower(F.col("medal")) == F.lit(medal.lower())
    return results.agg(F.count_if(hit).cast("long").alias("count"))


def take_snapshot(spark: SparkSession, results: DataFrame, log_path: str, medal: str,
                  as_of: datetime | None = None) -> DataFrame:
    """Append ``(id, medal, count, as_of)`` to the log at ``log_path`` and return it.

    The log is created when absent.  ``id`` is the largest id plus 1 (1 for
    an empty log); earlier rows are never rewritten.  One writer at a time.
    """
    if medal not in MEDAL_TYPES:
        raise ValueError(f"medal must be one of {MEDAL_TYPES}, got {medal!r}")
    use_utc(spark)
    as_of = resolve_as_of(as_of)
    ensure_parquet_table(spark, log_path, LOG_SCHEMA)
    row = medal_count(results, medal).select(
        F.lit(medal).alias("medal_type"), "count", ts_lit(as_of).alias("created_at"))
    appended = append_log(spark, log_path, row)
    return appended.select(F.col("id").cast("long"), "medal_type",
                           F.col("count").cast("long"), "created_at")


def freshness(log: DataFrame, as_of: datetime, max_age: timedelta = MAX_AGE) -> DataFrame:
    """One row ``(fresh, latest)``: whether some row has ``created_at >= as_of - max_age``.

    The newest time decides, so one aggregate answers it; an empty log is
    not fresh and has no latest time.
    """
    latest = log.agg(F.max("created_at").alias("latest"))
    return latest.select(F.coalesce(is_recent("latest", max_age, as_of), F.lit(False)).alias("fresh"),
                         "latest")


def latest_snapshot(log: DataFrame) -> DataFrame:
    """The row with the largest ``created_at``, ties to the smallest id; none for an empty log."""
    return log.orderBy(F.desc_nulls_last("created_at"), F.asc_nulls_last("id")).limit(1)


def run_medal_log_freshness(spark: SparkSession, tables_dir: str,
                            as_of: datetime | None = None) -> DataFrame:
    use_utc(spark)
    return freshness(read_table(spark, tables_dir, LOG), resolve_as_of(as_of))


def run_medal_log_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return latest_snapshot(read_table(spark, tables_dir, LOG))


def medal_table(results: DataFrame) -> DataFrame:
    """``(edition, country_noc, gold, silver, bronze, total, place)`` of countries with a medal.

    A team's rows for one result are one medal, whoever they name; other rows
    are one medal for each athlete.  So repeated rows add nothing.  Countries
    are placed by gold, then silver, then bronze, and equals share a place.
    """
    team = F.coalesce("is_team_sport", F.lit(False))
    won = filter_in(results, "medal", MEDAL_TYPES).where(F.col("country_noc").isNotNull()).select(
        "edition", "country_noc", "sport", "event", "result_id", "medal", team.alias("team"),
        F.when(~team, F.col("athlete_id")).alias("winner")).distinct()
    counts = [F.count_if(F.col("medal") == m).alias(m.lower()) for m in MEDAL_TYPES]
    table = won.groupBy("edition", "country_noc").agg(*counts, F.count(F.lit(1)).alias("total"))
    return with_place(table, ["edition"], [F.col(m.lower()).desc() for m in MEDAL_TYPES])


def run_country_medal_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The medal table of every edition."""
    return medal_table(read_table(spark, tables_dir, RESULTS))


# ---------------------------------------------------------------- reference SQL

COUNTRY_MEDAL_STANDINGS_SQL = """
WITH won AS (
  SELECT DISTINCT edition, country_noc, sport, event, result_id, medal, coalesce(is_team_sport, false) AS team,
         CASE WHEN NOT coalesce(is_team_sport, false) THEN athlete_id END AS winner
  FROM athlete_event_results WHERE medal IN ('Gold', 'Silver', 'Bronze') AND country_noc IS NOT NULL),
counts AS (
  SELECT edition, country_noc, count(*) FILTER (WHERE medal = 'Gold') AS gold,
         count(*) FILTER (WHERE medal = 'Silver') AS silver, count(*) FILTER (WHERE medal = 'Bronze') AS bronze,
         count(*) AS total
  FROM won GROUP BY edition, country_noc)
SELECT *, 1 + (SELECT count(*) FROM counts o WHERE o.edition = c.edition
                 AND (o.gold, o.silver, o.bronze) > (c.gold, c.silver, c.bronze)) AS place
FROM counts c
"""

MEDAL_LOG_LATEST_SQL = """
SELECT * FROM medal_log ORDER BY created_at DESC, id ASC LIMIT 1
"""

# The check at the current time.
MEDAL_LOG_FRESHNESS_NOW_SQL = """
SELECT coalesce(max(created_at) >= CAST(now() AS TIMESTAMP) - INTERVAL 30 SECOND, false) AS fresh,
       max(created_at) AS latest
FROM medal_log
"""
