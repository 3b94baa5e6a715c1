"""Unit activity job against DuckDB, plus a hand-built call log."""

from __future__ import annotations

import pytest

from flowlake.plans import units
from tests.conftest import assert_same, duck, tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, scratch, folder):
    d = tables_dir(folder)
    assert_same(units.run_busy_units(spark, d, f"{scratch}/u"), duck(units.BUSY_UNITS_SQL, d))
    assert_same(units.run_priority_counts(spark, d), duck(units.PRIORITY_COUNTS_SQL, d))


def test_counts_add_up_and_nulls_group(spark, scratch):
    calls = spark.createDataFrame(
        [(1, "E1", 1), (1, "E1", 1), (2, "E1", 2), (3, None, 1), (4, None, 2), (5, None, 2),
         (6, "E2", None), (7, "E2", 3), (8, "E2", 1), (9, "E2", 1)],
        "call_number long, unit_id string, final_priority int")
    busy = {r.unit_id: r["count"] for r in units.busy_units(units.unit_counts(calls)).collect()}
    # E1 has three urgent calls (a repeated row counts twice), NULL unit three, E2 two.
    assert busy == {"E1": 3, None: 3}
    pc = units.priority_counts(calls).collect()
    assert sum(r.calls for r in pc) == calls.count()
    assert {(r.unit_id, r.final_priority): r.calls for r in pc}[("E2", None)] == 1
