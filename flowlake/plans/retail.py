"""Retail job: gap profile, cleaning, sales lines, category revenue, cohort shares.

Inputs are three tables: ``shop_users(user_id, name, age, email)``,
``shop_products(product_id, product_name, category, price)`` and
``shop_purchases(purchase_id, user_id, product_id, date, quantity)``.

A row with NULL in any column (or NaN in a float column) is incomplete and
dropped before joining.  Purchases are inner-joined to users and products,
so purchases without a match disappear.  Money is summed as exact decimals
and rounded half away from zero only after summing; a category's share is
taken of the sum of the already rounded category sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlake.functions.numbers import exact_line_total, line_total, percent, round_half_up
from flowlake.operators.quality import (
    attrition_frame,
    drop_incomplete,
    missing_profile,
    write_with_attrition,
)
from flowlake.operators.relational import group_sum_exact, share_of_total, star_join, top_k
from flowlake.session import new_run_dir
from flowlake.sources.files import csv_export, parquet_overwrite, read_table

USERS, PRODUCTS, PURCHASES = "shop_users", "shop_products", "shop_purchases"
TABLES = (USERS, PRODUCTS, PURCHASES)

# Cohort bounds (inclusive) and the size of the top list.
COHORT_LO, COHORT_HI, TOP_K = 18, 25, 3


def load(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in TABLES}


# ---------------------------------------------------------------- transforms

def matched_purchases(users: DataFrame, products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Complete purchases with the age of their user and the category and price of their product."""
    u = drop_incomplete(users).select("user_id", "age")
    p = drop_incomplete(products).select("product_id", "category", "price")
    return star_join(drop_incomplete(purchases), [(u, "user_id"), (p, "product_id")])


def sales_lines(users: DataFrame, products: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per complete purchase matched to a complete user and product.

    Columns: purchase_id, user_id, age, product_id, category, quantity,
    price, line_total (unrounded quantity * price).
    """
    return matched_purchases(users, products, purchases).select(
        "purchase_id", "user_id", "age", "product_id", "category",
        "quantity", "price", line_total("quantity", "price").alias("line_total"))


def category_revenue(lines: DataFrame) -> DataFrame:
    """``(category, total_sum)``, largest first, ties by category."""
    rev = group_sum_exact(lines, ["category"], exact_line_total("quantity", "price"), "total_sum")
    return rev.orderBy(F.col("total_sum").desc(), F.col("category").asc())


def cohort_revenue(lines: DataFrame, lo: int = COHORT_LO, hi: int = COHORT_HI) -> DataFrame:
    """``(category, sum_young)`` over lines of users aged ``lo`` to ``hi`` inclusive."""
    young = lines.where(F.col("age").between(lo, hi))
    return group_sum_exact(young, ["category"], exact_line_total("quantity", "price"), "sum_young")


def cohort_share(lines: DataFrame, lo: int = COHORT_LO, hi: int = COHORT_HI) -> DataFrame:
    """``(category, sum_young, share_percent)``: each category's share of the cohort."""
    return share_of_total(cohort_revenue(lines, lo, hi), "sum_young", "share_percent")


def cohort_top_categories(lines: DataFrame, lo: int = COHORT_LO, hi: int = COHORT_HI,
                          k: int = TOP_K) -> DataFrame:
    """The ``k`` categories with the largest cohort share, ties by category."""
    return top_k(cohort_share(lines, lo, hi),
                 [F.col("share_percent").desc(), F.col("category").asc()], k)


def customer_retention(purchases: DataFrame) -> DataFrame:
    """``(first_month, months_after, customers, share_percent, revenue)`` of matched purchases.

    Purchases are added up by user and month first, so that a user's first
    month is found among as many rows as they bought in months.
    """
    monthly = purchases.groupBy("user_id", F.trunc("date", "month").alias("month")).agg(
        F.sum(exact_line_total("quantity", "price")).alias("spent"))
    first = F.min("month").over(Window.partitionBy("user_id"))
    after = F.months_between("month", "first_month").cast("int")
    cohorts = monthly.withColumn("first_month", first).groupBy("first_month", after.alias("months_after")).agg(
        F.count(F.lit(1)).alias("customers"), round_half_up(F.sum("spent")).alias("revenue"))
    at_first = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(Window.partitionBy("first_month"))
    share = percent(F.col("customers").cast("decimal(20,0)"), at_first.cast("decimal(20,0)"))
    return cohorts.select("first_month", "months_after", "customers", share.alias("share_percent"), "revenue")


def missing_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, missing, total_rows)`` over all tables."""
    out = None
    for name, df in tables.items():
        prof = missing_profile(df, name)
        out = prof if out is None else out.unionByName(prof)
    return out


# ---------------------------------------------------------------- jobs

def run_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of each retail table, before cleaning."""
    return missing_report(load(spark, tables_dir))


def clean_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the complete rows of each table to ``out_dir/<name>``; report attrition."""
    report = []
    for name, df in tables.items():
        a = write_with_attrition(df, drop_incomplete,
                                 lambda d, n=name: parquet_overwrite(d, f"{out_dir}/{n}"))
        report.append((name, a))
    return attrition_frame(spark, report)


def run_clean_inputs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop incomplete rows per table, write the cleaned tables, report counts."""
    out_dir = out_dir or new_run_dir(spark, "retail-clean")
    return clean_tables(spark, load(spark, tables_dir), out_dir)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load(spark, tables_dir)
    return sales_lines(t[USERS], t[PRODUCTS], t[PURCHASES])


def run_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _lines(spark, tables_dir)


def run_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_revenue(_lines(spark, tables_dir))


def run_cohort_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_revenue(_lines(spark, tables_dir))


def run_cohort_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_share(_lines(spark, tables_dir))


def run_cohort_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_top_categories(_lines(spark, tables_dir))


def run_customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each first month buy again in later months, and what they spend."""
    t = load(spark, tables_dir)
    return customer_retention(matched_purchases(t[USERS], t[PRODUCTS], t[PURCHASES]))


def run_report_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole retail job; returns ``(report_name, rows_written)`` per CSV report.

    Profiles gaps before and after cleaning, writes the cleaned tables once
    and computes the four reports from them, each written as one CSV file
    with a header (reports have one row per category, so one file each).
    Reruns into the same ``out_dir`` replace the reports.
    """
    from pyspark.sql import Observation

    out_dir = out_dir or new_run_dir(spark, "retail-report")
    raw = load(spark, tables_dir)
    csv_export(missing_report(raw), f"{out_dir}/profile_before", single_file=True)
    clean_tables(spark, raw, f"{out_dir}/clean")
    clean = {n: spark.read.parquet(f"{out_dir}/clean/{n}") for n in TABLES}
    csv_export(missing_report(clean), f"{out_dir}/profile_after", single_file=True)
    lines = sales_lines(clean[USERS], clean[PRODUCTS], clean[PURCHASES])
    reports = {
        "total_by_category": category_revenue(lines),
        "sum_young_by_category": cohort_revenue(lines),
        "share_young": cohort_share(lines),
        "top3_categories": cohort_top_categories(lines),
    }
    rows = []
    for name, df in reports.items():
        obs = Observation(name)
        csv_export(df.observe(obs, F.count(F.lit(1)).alias("n")), f"{out_dir}/{name}",
                   single_file=True)
        rows.append((name, int(obs.get["n"])))
    return spark.createDataFrame(rows, "report_name string, rows_written long")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named like the tables; tests compare the jobs
# with them.

_LINES_SQL = """
WITH u AS (SELECT * FROM shop_users WHERE user_id IS NOT NULL AND name IS NOT NULL
             AND age IS NOT NULL AND email IS NOT NULL),
     p AS (SELECT * FROM shop_products WHERE product_id IS NOT NULL AND product_name IS NOT NULL
             AND category IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)),
     b AS (SELECT * FROM shop_purchases WHERE purchase_id IS NOT NULL AND user_id IS NOT NULL
             AND product_id IS NOT NULL AND date IS NOT NULL AND quantity IS NOT NULL),
     lines AS (
       SELECT b.purchase_id, b.user_id, u.age, b.product_id, p.category, b.quantity, p.price,
              b.quantity * p.price AS line_total,
              b.quantity * CAST(p.price AS DECIMAL(38, 6)) AS exact_total, b.date
       FROM b JOIN u ON b.user_id = u.user_id JOIN p ON b.product_id = p.product_id)
"""

SALES_LINES_SQL = _LINES_SQL + """
SELECT purchase_id, user_id, age, product_id, category, quantity, price, line_total FROM lines
"""

CATEGORY_REVENUE_SQL = _LINES_SQL + """
SELECT category, CAST(round(sum(exact_total), 2) AS DOUBLE) AS total_sum
FROM lines GROUP BY category ORDER BY total_sum DESC, category ASC
"""

_COHORT_SQL = _LINES_SQL + """
, young AS (
  SELECT category, round(sum(exact_total), 2) AS s
  FROM lines WHERE age BETWEEN 18 AND 25 GROUP BY category),
cents AS (
  SELECT category, s, CAST(s * 100 AS HUGEINT) AS c, sum(CAST(s * 100 AS HUGEINT)) OVER () AS t
  FROM young),
share AS (
  SELECT category, CAST(s AS DOUBLE) AS sum_young,
         CASE WHEN t = 0 THEN NULL
              ELSE CAST(((c * 20000 + t) // (2 * t)) AS DOUBLE) / 100 END AS share_percent
  FROM cents)
"""

COHORT_REVENUE_SQL = _COHORT_SQL + "SELECT category, sum_young FROM share"

COHORT_SHARE_SQL = _COHORT_SQL + "SELECT category, sum_young, share_percent FROM share"

COHORT_TOP_CATEGORIES_SQL = _COHORT_SQL + """
SELECT category, sum_young, share_percent FROM share
ORDER BY share_percent DESC, category ASC LIMIT 3
"""

CUSTOMER_RETENTION_SQL = _LINES_SQL + """
, months AS (SELECT user_id, date_trunc('month', date) AS month, exact_total FROM lines),
firsts AS (SELECT user_id, min(month) AS first_month FROM months GROUP BY user_id),
cohorts AS (
  SELECT first_month, CAST(date_diff('month', first_month, month) AS INT) AS months_after,
         count(DISTINCT user_id) AS customers, CAST(round(sum(exact_total), 2) AS DOUBLE) AS revenue
  FROM months JOIN firsts USING (user_id) GROUP BY ALL)
SELECT CAST(c.first_month AS DATE) AS first_month, c.months_after, c.customers,
       ((c.customers * 20000 + z.customers) // (2 * z.customers)) / 100 AS share_percent, c.revenue
FROM cohorts c JOIN cohorts z ON z.first_month = c.first_month AND z.months_after = 0
"""

MISSING_PROFILE_SQL = """
SELECT 'shop_users' AS table_name, column_name, missing, total_rows FROM (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE user_id IS NULL) AS user_id,
         count(*) FILTER (WHERE name IS NULL) AS name,
         count(*) FILTER (WHERE age IS NULL) AS age,
         count(*) FILTER (WHERE email IS NULL) AS email
  FROM shop_users) UNPIVOT (missing FOR column_name IN (user_id, name, age, email))
UNION ALL
SELECT 'shop_products', column_name, missing, total_rows FROM (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE product_id IS NULL) AS product_id,
         count(*) FILTER (WHERE product_name IS NULL) AS product_name,
         count(*) FILTER (WHERE category IS NULL) AS category,
         count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS price
  FROM shop_products) UNPIVOT (missing FOR column_name IN (product_id, product_name, category, price))
UNION ALL
SELECT 'shop_purchases', column_name, missing, total_rows FROM (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE purchase_id IS NULL) AS purchase_id,
         count(*) FILTER (WHERE user_id IS NULL) AS user_id,
         count(*) FILTER (WHERE product_id IS NULL) AS product_id,
         count(*) FILTER (WHERE date IS NULL) AS date,
         count(*) FILTER (WHERE quantity IS NULL) AS quantity
  FROM shop_purchases) UNPIVOT (missing FOR column_name IN (purchase_id, user_id, product_id, date, quantity))
"""

CLEAN_INPUTS_SQL = """
SELECT 'shop_users' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE user_id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL
                        AND email IS NOT NULL) AS rows_kept,
       rows_read - rows_kept AS rows_removed FROM shop_users
UNION ALL
SELECT 'shop_products', count(*),
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_name IS NOT NULL
                        AND category IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)),
       count(*) - count(*) FILTER (WHERE product_id IS NOT NULL AND product_name IS NOT NULL
                        AND category IS NOT NULL AND price IS NOT NULL AND NOT isnan(price))
FROM shop_products
UNION ALL
SELECT 'shop_purchases', count(*),
       count(*) FILTER (WHERE purchase_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
                        AND date IS NOT NULL AND quantity IS NOT NULL),
       count(*) - count(*) FILTER (WHERE purchase_id IS NOT NULL AND user_id IS NOT NULL
                        AND product_id IS NOT NULL AND date IS NOT NULL AND quantity IS NOT NULL)
FROM shop_purchases
"""
