"""Reading landed export files: typed header CSV and day-partitioned gzipped JSON lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.contacts import infer_strict_types

_TRUE_WORDS = ("true", "t", "yes", "y", "1")


def _typed(col: Column, type_name: str) -> Column:
    s = F.trim(col)
    if type_name == "boolean":
        return F.when(s == "", None).otherwise(F.lower(s).isin(*_TRUE_WORDS))
    if type_name == "date":
        return s.try_cast("date")
    if type_name in ("timestamp", "bigint", "double"):
        return s.try_cast(type_name)
    return col


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV typed from all of its rows; a row with the wrong number of fields fails the read.

    The file is read as text columns first; one aggregation over all rows
    chooses each column's type (see ``infer_strict_types``); the columns are
    then cast. Quoted fields may span lines.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("mode", "FAILFAST").option("enforceSchema", False).csv(path))
    types = {r["column_name"]: r["inferred_type"] for r in infer_strict_types(raw).collect()}
    return raw.select(*[_typed(F.col(f"`{c}`"), types[c]).alias(c) for c in raw.columns])


def write_daily_jsonl(df: DataFrame, day_col: str, folder: str) -> None:
    """Land rows as gzipped JSON lines, one folder per day (``day=YYYY-MM-DD``)."""
    (df.withColumn("day", F.to_date(F.col(day_col))).repartition("day")
     .write.mode("append").option("compression", "gzip").partitionBy("day").json(folder))


def read_daily_jsonl(spark: SparkSession, folder: str, schema: T.StructType,
                     after: dt.date | None = None) -> DataFrame:
    """Rows of the days after ``after`` (all days when None); older day folders are never opened.

    The day is a partition column, so the filter prunes folders before any
    file is listed for reading.
    """
    full = T.StructType(schema.fields + [T.StructField("day", T.DateType())])
    df = spark.read.schema(full).json(folder)
    return df if after is None else df.where(F.col("day") > F.lit(after))


def last_day_held(df: DataFrame, day_col: str = "day") -> dt.date | None:
    return df.agg(F.max(day_col)).first()[0]
