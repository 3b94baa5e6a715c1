"""The athlete lake: landed CSV to bronze, silver and gold Parquet, with an audit.

Layout under one lake root (a folder on shared storage):

- ``landing/<table>.csv``: the landed CSV, a file or a folder of part files.
- ``bronze/<table>``: the landed rows as Parquet, types inferred from the text.
- ``silver/<table>``: text cleaned, then rows equal in every column removed.
- ``gold/athlete_gold``: mean weight and height per sport, medal, sex and country.
- ``reports/<name>``: small reports of the run (row counts, attrition, gold summaries).

Every layer is overwritten, never appended, so a rerun with the same inputs
and ``as_of`` leaves the same tables.  Each stage reads only what the stage
before it wrote and fails when that input is missing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlake.functions.numbers import is_positive, parse_digits, parse_number
from flowlake.functions.text import clean_text, label_missing
from flowlake.functions.time import stamp
from flowlake.operators.quality import (
    attrition_frame,
    count_distinct_with_null,
    dedupe_rows,
    write_with_attrition,
)
from flowlake.operators.relational import preview_rows, top_k
from flowlake.session import resolve_as_of, use_utc
from flowlake.sources import fs
from flowlake.sources.files import (
    csv_scan_inferred,
    csv_scan_typed,
    parquet_overwrite,
    parquet_scan,
)

BIO, RESULTS, GOLD = "athlete_bio", "athlete_event_results", "athlete_gold"
LAKE_TABLES = (BIO, RESULTS)
# Tables of each layer, in audit order.
LAYOUT: Mapping[str, Sequence[str]] = {"bronze": LAKE_TABLES, "silver": LAKE_TABLES,
                                       "gold": (GOLD,)}
GOLD_KEYS = ("sport", "medal", "sex", "country_noc")
# Number of sports in the top-sports report, and rows in a table preview.
TOP_SPORTS, PREVIEW_ROWS = 5, 20

AUDIT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("column_count", T.IntegerType()),
    T.StructField("schema", T.StringType()),
])


def landing_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/landing/{table}.csv"


def layer_path(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


def report_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/reports/{name}"


def _read_layer(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    path = layer_path(root, layer, table)
    if not fs.exists(spark, path):
        raise FileNotFoundError(f"{layer} table {table} is missing: {path}")
    return parquet_scan(spark, path)


def _write_report(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    parquet_overwrite(df.coalesce(1), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- landing to bronze

def read_landed(spark: SparkSession, path: str,
                schema: T.StructType | str | None = None) -> DataFrame:
    """A landed CSV with a header and inferred types; empty text becomes NULL.

    CSV cannot tell an empty field from a missing one, so both read as NULL.
    Inferred 32-bit integers are widened to 64-bit ids.  The file may hold
    quoted fields with commas, doubled quotes and newlines.

    Inference parses the whole file once before the copy.  A declared
    ``schema`` (columns in file order) skips that pass, which matters when
    the landing is large; a field that does not parse as its declared type
    reads as NULL.
    """
    if schema is None:
        df = csv_scan_inferred(spark, path, multiline=True, widen_integers=True)
    else:
        if not fs.exists(spark, path):
            raise FileNotFoundError(f"landed file is missing: {path}")
        df = csv_scan_typed(spark, path, schema, multiline=True)
    return df.select(*[
        F.nullif(F.col(f"`{f.name}`"), F.lit("")).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def landing_to_bronze(spark: SparkSession, root: str,
                      tables: Sequence[str] = LAKE_TABLES,
                      schemas: Mapping[str, T.StructType | str] | None = None) -> DataFrame:
    """Write each landed CSV as a bronze Parquet table; ``(table_name, rows_written)``.

    A missing landed file raises before anything of that table is written.
    The row count is observed during the write itself, so each file is
    parsed once for inference and once for the copy; a table named in
    ``schemas`` is read with that declared schema and parsed once.
    """
    use_utc(spark)
    schemas = schemas or {}
    rows = []
    for table in tables:
        landed = read_landed(spark, landing_path(root, table), schemas.get(table))
        counts = write_with_attrition(
            landed, lambda d: d, lambda d, t=table: parquet_overwrite(d, layer_path(root, "bronze", t)))
        rows.append((table, counts.rows_kept))
    frame = spark.createDataFrame(rows, "table_name string, rows_written bigint")
    return _write_report(spark, frame, report_path(root, "bronze_rows"))


# ---------------------------------------------------------------- bronze to silver

def clean_and_dedupe(df: DataFrame) -> DataFrame:
    """Clean every text column, then drop rows equal in every column.

    Cleaning comes first, so rows that differ only in removed characters
    merge.  The deduplication is one shuffle on all columns; repeated rows
    collapse in the partial aggregate before it, so a value repeated across
    a large share of the table does not load one task.
    """
    return dedupe_rows(clean_text(df))


def bronze_to_silver(spark: SparkSession, root: str,
                     tables: Sequence[str] = LAKE_TABLES) -> DataFrame:
    """Write the silver tables; returns ``(table_name, rows_read, rows_kept, rows_removed)``."""
    use_utc(spark)
    rows = []
    for table in tables:
        bronze = _read_layer(spark, root, "bronze", table)
        counts = write_with_attrition(
            bronze, clean_and_dedupe,
            lambda d, t=table: parquet_overwrite(d, layer_path(root, "silver", t)))
        rows.append((table, counts))
    return _write_report(spark, attrition_frame(spark, rows), report_path(root, "silver_attrition"))


# ---------------------------------------------------------------- silver to gold

def gold_measures(results: DataFrame, bio: DataFrame, as_of: datetime) -> DataFrame:
    """Mean weight and height per sport, medal, sex and the result's country.

    Every (result, biography) pair with the same ``athlete_id`` counts, and
    only pairs whose biography has both measures valid (weight all digits,
    height a plain number; both above 0) take part.  NULL and empty keys are
    groups of their own.

    Each side is aggregated by the join key first: results to one row per
    athlete, sport, medal and country, biographies to sums per athlete and
    sex.  The join then sees few rows per athlete however many results one
    athlete has, and the means over pairs follow from products of counts
    and sums.
    """
    measures = bio.select("athlete_id", "sex",
                          parse_digits("weight").alias("weight_clean"),
                          parse_number("height").alias("height_clean"))
    valid = measures.where(is_positive("weight_clean") & is_positive("height_clean"))
    dim = valid.groupBy("athlete_id", "sex").agg(
        F.count(F.lit(1)).alias("bio_rows"),
        F.sum("weight_clean").alias("sum_weight"),
        F.sum("height_clean").alias("sum_height"))
    facts = results.groupBy("athlete_id", "sport", "medal", "country_noc").agg(
        F.count(F.lit(1)).alias("result_rows"))
    pairs = facts.join(dim, "athlete_id", "inner")
    n = F.col("result_rows")
    gold = pairs.groupBy(*GOLD_KEYS).agg(
        (F.sum(n * F.col("sum_weight")) / F.sum(n * F.col("bio_rows"))).alias("avg_weight"),
        (F.sum(n * F.col("sum_height")) / F.sum(n * F.col("bio_rows"))).alias("avg_height"))
    return stamp(gold, "timestamp", as_of)


def gold_order(df: DataFrame) -> DataFrame:
    return df.orderBy(*[F.asc_nulls_first(k) for k in GOLD_KEYS])


def silver_to_gold(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """Write the gold table from the silver tables and return it, in key order."""
    use_utc(spark)
    as_of = resolve_as_of(as_of)
    results = _read_layer(spark, root, "silver", RESULTS)
    bio = _read_layer(spark, root, "silver", BIO)
    path = layer_path(root, "gold", GOLD)
    parquet_overwrite(gold_order(gold_measures(results, bio, as_of)), path)
    return gold_order(spark.read.parquet(path))


# ---------------------------------------------------------------- gold reports

def gold_summary(gold: DataFrame) -> DataFrame:
    """One row: gold rows and distinct sports, countries and sexes (NULL counts as one)."""
    return gold.agg(
        F.count(F.lit(1)).alias("gold_rows"),
        count_distinct_with_null("sport").alias("distinct_sports"),
        count_distinct_with_null("country_noc").alias("distinct_countries"),
        count_distinct_with_null("sex").alias("distinct_sexes"))


def medal_distribution(gold: DataFrame) -> DataFrame:
    """Gold groups per stored medal value, then NULL and empty shown as ``No Medal``.

    Ordered by the stored value, NULL first, so the two ``No Medal`` rows
    (NULL and empty) stay apart.
    """
    counts = gold.groupBy("medal").agg(F.count(F.lit(1)).alias("groups"))
    return counts.orderBy(F.asc_nulls_first("medal")).select(
        label_missing("medal").alias("medal"), "groups")


def top_sports(gold: DataFrame, k: int = TOP_SPORTS) -> DataFrame:
    """The ``k`` sports with the most gold rows; ties by sport, NULL first."""
    counts = gold.groupBy("sport").agg(F.count(F.lit(1)).alias("rows_in_gold"))
    return top_k(counts, [F.desc("rows_in_gold"), F.asc_nulls_first("sport")], k)


def gold_reports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Write the three gold reports under ``reports/`` and return them read back."""
    gold = _read_layer(spark, root, "gold", GOLD)
    out = {}
    for name, df in (("gold_summary", gold_summary(gold)),
                     ("gold_medal_distribution", medal_distribution(gold)),
                     ("gold_top_sports", top_sports(gold))):
        out[name] = _write_report(spark, df, report_path(root, name))
    return out


# ---------------------------------------------------------------- audit and the full run

def _audit_one(spark: SparkSession, root: str, layer: str, table: str) -> tuple:
    try:
        df = parquet_scan(spark, layer_path(root, layer, table))
        row_count = df.count()
        return (layer, table, "ok", int(row_count), len(df.columns), df.schema.simpleString())
    except (PySparkException, Py4JJavaError, OSError) as err:
        return (layer, table, "error", None, None, type(err).__name__)


def lake_audit(spark: SparkSession, root: str,
               layout: Mapping[str, Sequence[str]] = LAYOUT) -> DataFrame:
    """Row count, column count and schema of every table of every layer.

    Each table is read and counted on its own, so an unreadable table is
    reported with status ``error`` and does not stop the others.  The
    counts read no column data.
    """
    rows = [_audit_one(spark, root, layer, t) for layer, tables in layout.items() for t in tables]
    return _write_report(spark, spark.createDataFrame(rows, AUDIT_SCHEMA), report_path(root, "audit"))


def lake_pipeline(spark: SparkSession, root: str, as_of: datetime | None = None,
                  tables: Sequence[str] = LAKE_TABLES) -> DataFrame:
    """Landing, bronze, silver, gold, the gold reports and the audit, in order.

    A stage that fails stops the later ones.  Returns the audit.
    """
    as_of = resolve_as_of(as_of)
    landing_to_bronze(spark, root, tables)
    bronze_to_silver(spark, root, tables)
    silver_to_gold(spark, root, as_of)
    gold_reports(spark, root)
    return lake_audit(spark, root)


def preview_table(spark: SparkSession, path: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Any ``min(n, rows)`` rows of a Parquet table, for a look at its contents."""
    return preview_rows(parquet_scan(spark, path), n)


def run_lake_table_preview(spark: SparkSession, tables_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """A few rows of the event results table of a tables folder."""
    use_utc(spark)
    return preview_table(spark, f"{tables_dir.rstrip('/')}/{RESULTS}.parquet", n)
