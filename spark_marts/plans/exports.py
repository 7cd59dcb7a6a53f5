"""Exports: dated Parquet snapshots with a checksum manifest, and bulk-load CSV files.

A snapshot writes every source table as zstd Parquet under
``<root>/<table>/YYYY/MM/DD``; rewriting a day replaces that day's folder
whole, so no stale part file survives. The manifest is computed from the
written files themselves (row counts by reading them back grouped by file,
sizes and SHA-256 from Spark's binary file source), so it describes exactly
what landed. The CSV export writes the forms a database bulk loader expects.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_run_dir
from ..sources.tables import RAW_TABLES, read_table

# Rows per part file, so each file (and each checksum task) stays a bounded size.
ROWS_PER_FILE = 1_000_000


def day_folder(root: str, table: str, day: dt.date) -> str:
    return f"{root.rstrip('/')}/{table}/{day:%Y/%m/%d}"


def snapshot_table(df: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write one table's snapshot, replacing the folder for that day."""
    (df.write.mode("overwrite").option("compression", "zstd")
     .option("maxRecordsPerFile", rows_per_file).parquet(folder))


def file_manifest(spark: SparkSession, table: str, folder: str, column_count: int) -> DataFrame:
    """One row per Parquet part file in ``folder``: rows, columns, bytes and SHA-256 of the bytes."""
    rows = (spark.read.parquet(folder).select(F.input_file_name().alias("path"))
            .groupBy("path").agg(F.count(F.lit(1)).alias("row_count")))
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder)
             .select("path", F.col("length").alias("byte_size"), F.sha2("content", 256).alias("sha256")))
    name = F.regexp_extract(F.col("path"), r"([^/]+)$", 1)
    return (files.join(rows.withColumn("filename", name).drop("path"), name == F.col("filename"), "left")
            .select(F.lit(table).alias("table"), "filename",
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                    F.lit(column_count).cast("int").alias("column_count"),
                    F.col("byte_size").cast("bigint").alias("byte_size"), "sha256"))


def daily_snapshot(spark: SparkSession, source_root: str, target_root: str, day: dt.date,
                   tables: Sequence[str] = RAW_TABLES, run_id: str | None = None,
                   rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Snapshot ``tables`` for ``day`` and return the manifest, also written beside them as JSON."""
    run_id = run_id or uuid.uuid4().hex
    parts = []
    for table in tables:
        df = read_table(spark, source_root, table)
        folder = day_folder(target_root, table, day)
        snapshot_table(df, folder, rows_per_file)
        parts.append(file_manifest(spark, table, folder, len(df.columns)))
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    (manifest.withColumn("snapshot_date", F.lit(day.isoformat())).withColumn("run_id", F.lit(run_id))
     .repartition(1).write.mode("overwrite").json(f"{target_root.rstrip('/')}/_manifests/{day:%Y/%m/%d}"))
    return spark.read.json(f"{target_root.rstrip('/')}/_manifests/{day:%Y/%m/%d}",
                           schema="table string, filename string, row_count bigint, column_count int, "
                                  "byte_size bigint, sha256 string")


# ------------------------------------------------------------------ CSV


def bulk_csv_columns(df: DataFrame) -> DataFrame:
    """Columns in bulk-load form: nested values as JSON text, booleans as 't' or 'f'."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        elif isinstance(f.dataType, T.BooleanType):
            c = F.when(c, F.lit("t")).when(~c, F.lit("f"))
        elif isinstance(f.dataType, T.TimestampType):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_bulk_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as header CSV where NULL is an empty bare field and '' is a quoted empty field."""
    (bulk_csv_columns(df).write.mode("overwrite").option("header", True)
     .option("nullValue", "").option("emptyValue", '""').option("quoteAll", False)
     .option("escape", '"').csv(path))
    return path


# ------------------------------------------------------------------ jobs

SNAPSHOT_DAY = dt.date(2026, 9, 1)


def daily_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_snapshot(spark, root, new_run_dir(spark, "snapshots"), SNAPSHOT_DAY)


def export_bulk_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """The exported shop orders as CSV text lines."""
    path = export_bulk_csv(read_table(spark, root, "shop_orders"), new_run_dir(spark, "orders-csv"))
    return spark.read.text(path)
