"""File sources and sinks: Parquet tables, landed CSV, CSV and JSON-lines exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlake.sources import fs

# CSV dialect shared by every CSV writer and reader here: a header, comma
# separator, double quotes, quotes inside a field doubled, and fields that
# may span lines; timestamps keep their microseconds.  Leading and trailing
# white space is kept (Spark's CSV writer trims it by default).
CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"',
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Rows of one CSV file of a large table.  Fields may span lines, so one task
# reads a whole file, however large it is.
CSV_FILE_ROWS = 100_000


def table_path(tables_dir: str, name: str) -> str:
    """Path of a one-file Parquet table ``<name>.parquet`` in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table; filters and column choices reach the scan."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return parquet_scan(spark, table_path(tables_dir, name))


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of a tables folder, of one file or many, read as a stream (new files only on restart)."""
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_dir(spark, table_path(tables_dir, name)):
        return reader.parquet(table_path(tables_dir, name))
    reader = reader.option("pathGlobFilter", f"{name}.parquet")
    return reader.parquet(tables_dir.rstrip("/"))


def parquet_overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a table, so reruns never accumulate rows."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _widen_integers(df: DataFrame) -> DataFrame:
    return df.select(*[
        F.col(f"`{f.name}`").cast("long").alias(f.name)
        if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType)) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def csv_scan_inferred(spark: SparkSession, path: str, multiline: bool = True,
                      widen_integers: bool = False, require: bool = True) -> DataFrame:
    """CSV with a header and types inferred from the text.

    Inference costs an extra pass over the file; pass a schema to
    :func:`csv_scan_typed` to avoid it on large inputs.  ``multiline``
    allows quoted fields with newlines (each file is then read by one task,
    so land large tables as many files).  ``widen_integers`` turns inferred
    32-bit integers into 64-bit ids.  A missing path raises.
    """
    if require and not fs.exists(spark, path):
        raise FileNotFoundError(f"landed file is missing: {path}")
    df = (spark.read.options(**CSV_OPTIONS)
          .option("inferSchema", "true")
          .option("multiLine", str(multiline).lower())
          .csv(path))
    return _widen_integers(df) if widen_integers else df


def csv_scan_typed(spark: SparkSession, path: str, schema: T.StructType | str,
                   sep: str = ",", multiline: bool = True) -> DataFrame:
    """CSV read with a declared schema bound by position; extra trailing columns drop."""
    return (spark.read.options(**{**CSV_OPTIONS, "sep": sep})
            .option("multiLine", str(multiline).lower())
            .option("enforceSchema", "true")
            .schema(schema)
            .csv(path))


def csv_export(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV with a header, replacing earlier output.

    ``single_file`` coalesces to one partition and is meant for small
    reports only; large tables get files of at most ``CSV_FILE_ROWS`` rows.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=0 if single_file else CSV_FILE_ROWS).csv(path)


def jsonl_export(df: DataFrame, path: str) -> None:
    """Write one JSON object per line, keeping NULL fields as ``null``."""
    (df.write.mode("overwrite")
     .option("ignoreNullFields", "false")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .json(path))
