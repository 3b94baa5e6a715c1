"""Unit activity job: how often each emergency unit is called, and which are busy.

Input: ``unit_calls(call_number, unit_id, final_priority, call_type, received_at)``.
A NULL unit or priority is a group of its own; repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.operators.quality import cached
from flowlake.operators.relational import group_count
from flowlake.session import new_run_dir
from flowlake.sources.files import parquet_overwrite, read_table

CALLS = "unit_calls"
# Busy means more than this many calls below this priority.
PRIORITY_BELOW, MORE_THAN = 3, 2


def unit_counts(calls: DataFrame, priority_below: int = PRIORITY_BELOW) -> DataFrame:
    """``(unit_id, count)`` over calls with ``final_priority < priority_below``."""
    urgent = calls.where(F.col("final_priority") < priority_below)
    return group_count(urgent, ["unit_id"], "count")


def busy_units(counts: DataFrame, more_than: int = MORE_THAN) -> DataFrame:
    return counts.where(F.col("count") > more_than)


def priority_counts(calls: DataFrame) -> DataFrame:
    """``(unit_id, final_priority, calls)`` for every pair present."""
    return group_count(calls, ["unit_id", "final_priority"], "calls")


def run_busy_units(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-unit counts computed once, then saved in full and filtered to busy units.

    The counts are cached for the two uses; the busy units are checkpointed
    to shared storage, so the returned DataFrame outlives the cache.
    """
    out_dir = out_dir or new_run_dir(spark, "units")
    counts = unit_counts(read_table(spark, tables_dir, CALLS))
    with cached(counts):
        parquet_overwrite(counts, f"{out_dir}/unit_counts")
        busy = busy_units(counts).checkpoint(eager=True)
    return busy


def run_priority_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return priority_counts(read_table(spark, tables_dir, CALLS))


BUSY_UNITS_SQL = """
SELECT unit_id, count(*) AS count FROM unit_calls WHERE final_priority < 3
GROUP BY unit_id HAVING count(*) > 2
"""

PRIORITY_COUNTS_SQL = """
SELECT unit_id, final_priority, count(*) AS calls FROM unit_calls GROUP BY unit_id, final_priority
"""
