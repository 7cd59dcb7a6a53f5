"""Tables that several steps of one job read again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import new_run_dir

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and return it as read back.

    Later steps read the files instead of computing the rows again, also after an
    executor is lost, and the planner knows the table's true size: it broadcasts
    only what is small enough. Each call takes a new folder.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(df: DataFrame, size: str = "16m") -> DataFrame:
    """``df``, with the batches that Python workers get limited by bytes, so that long texts don't pile up."""
    df.sparkSession.conf.set(BATCH_BYTES, size)
    return df
