"""Retail job against DuckDB, plus hand-built edge cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from flowlake.plans import retail
from tests.conftest import assert_same, duck, tables_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql,ordered", [
    (retail.run_sales_lines, retail.SALES_LINES_SQL, False),
    (retail.run_category_revenue, retail.CATEGORY_REVENUE_SQL, True),
    (retail.run_cohort_revenue, retail.COHORT_REVENUE_SQL, False),
    (retail.run_cohort_share, retail.COHORT_SHARE_SQL, False),
    (retail.run_cohort_top_categories, retail.COHORT_TOP_CATEGORIES_SQL, True),
    (retail.run_customer_retention, retail.CUSTOMER_RETENTION_SQL, False),
    (retail.run_missing_profile, retail.MISSING_PROFILE_SQL, False),
    (retail.run_clean_inputs, retail.CLEAN_INPUTS_SQL, False),
])
def test_matches_sql(spark, folder, job, sql, ordered):
    d = tables_dir(folder)
    assert_same(job(spark, d), duck(sql, d), ordered=ordered)


def _tables(spark):
    users = spark.createDataFrame(
        [(1, "a", 18, "x"), (2, "b", 25, ""), (3, "c", 26, "z"), (4, None, 20, "w"),
         (5, "e", None, "v"), (6, "f", 17, "u")],
        "user_id long, name string, age int, email string")
    products = spark.createDataFrame(
        [(10, "p", "Home", 1.005), (11, "q", "home", 2.5), (12, "r", None, 3.0),
         (13, "s", "Toys", float("nan")), (14, "t", "Toys", 10.0)],
        "product_id long, product_name string, category string, price double")
    purchases = spark.createDataFrame(
        [(100, 1, 10, "2025-01-01", 1), (100, 1, 10, "2025-01-01", 1),  # a repeated row
         (101, 2, 11, "2025-01-02", 2), (102, 3, 14, "2025-01-03", 1),
         (103, 4, 10, "2025-01-04", 1), (104, 1, 13, "2025-01-05", 1),
         (105, 1, 12, "2025-01-05", 1), (106, 9, 10, "2025-01-05", 1),
         (107, 2, 10, None, 1), (108, 6, 14, "2025-01-06", 3)],
        "purchase_id long, user_id long, product_id long, date string, quantity int"
    ).withColumn("date", F.to_date("date"))
    return users, products, purchases


def test_edge_cases(spark):
    users, products, purchases = _tables(spark)
    lines = retail.sales_lines(users, products, purchases)
    # Kept: the repeated purchase 100 twice, 101, 102 and 108; the rest have a
    # gap on some side or no match.
    assert sorted(r.purchase_id for r in lines.collect()) == [100, 100, 101, 102, 108]
    rev = {r.category: r.total_sum for r in retail.category_revenue(lines).collect()}
    # 2 * 1.005 = 2.01 exactly; Home and home stay apart.
    assert rev == {"Home": 2.01, "home": 5.0, "Toys": 40.0}
    young = {r.category: r.sum_young for r in retail.cohort_revenue(lines).collect()}
    # Ages 18 and 25 are in, 26 and 17 out.
    assert young == {"Home": 2.01, "home": 5.0}
    share = {r.category: r.share_percent for r in retail.cohort_share(lines).collect()}
    assert share == {"Home": 28.67, "home": 71.33}
    top = [r.category for r in retail.cohort_top_categories(lines, k=1).collect()]
    assert top == ["home"]


def test_share_of_zero_total_is_null(spark):
    users, products, purchases = _tables(spark)
    lines = retail.sales_lines(users, products, purchases.withColumn("quantity", F.lit(0)))
    rows = retail.cohort_share(lines).collect()
    assert rows and all(r.share_percent is None for r in rows)


def test_missing_profile_counts_nan(spark):
    _, products, _ = _tables(spark)
    prof = {r.column_name: (r.missing, r.total_rows)
            for r in retail.missing_report({"p": products}).collect()}
    assert prof["price"] == (1, 5) and prof["category"] == (1, 5)
    assert all(m <= t for m, t in prof.values())


def test_report_export_writes_four_reports(spark, scratch):
    d = tables_dir("sf0.001")
    out = f"{scratch}/report"
    first = {r.report_name: r.rows_written for r in retail.run_report_export(spark, d, out).collect()}
    again = {r.report_name: r.rows_written for r in retail.run_report_export(spark, d, out).collect()}
    assert first == again
    assert set(first) == {"total_by_category", "sum_young_by_category", "share_young",
                          "top3_categories"}
    back = spark.read.option("header", "true").csv(f"{out}/top3_categories")
    assert back.count() == first["top3_categories"] <= 3
    assert first["total_by_category"] == retail.run_category_revenue(spark, d).count()
    assert not math.isnan(sum(r.rows_written for r in retail.run_report_export(spark, d, out).collect()))


def test_retention_counts_each_customer_once_a_month(spark):
    rows = [(1, "2025-01-31", 1, 0.005), (1, "2025-02-01", 2, 1.0), (1, "2025-02-28", 1, 1.0), (2, "2025-01-01", 0, 9.0),
            (3, "2025-02-02", 1, 2.0), (3, "2025-12-01", 1, 2.0), (1, "2025-02-28", 1, 1.0)]
    bought = spark.createDataFrame(rows, "user_id long, date string, quantity int, price double").withColumn("date", F.to_date("date"))
    got = [(str(r[0]), *r[1:]) for r in retail.customer_retention(bought).orderBy("first_month", "months_after").collect()]
    assert got == [("2025-01-01", 0, 2, 100.0, 0.01), ("2025-01-01", 1, 1, 50.0, 4.0),
                   ("2025-02-01", 0, 1, 100.0, 2.0), ("2025-02-01", 10, 1, 100.0, 2.0)]
