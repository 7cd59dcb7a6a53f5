"""Writing finished tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import new_run_dir


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, replacing whatever table was there.

    The plan must not read ``path`` itself: Spark clears the folder before the
    new files land. Returns the path.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def rebuilt_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as the newest version of the table ``name`` below the shared area, and return it as read back.

    Each version has a folder of its own, so jobs that still read the one before aren't disturbed.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
