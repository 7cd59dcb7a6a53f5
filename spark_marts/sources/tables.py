"""Loading the warehouse's raw tables from a folder of Parquet files.

Each table lives at ``<root>/<name>.parquet``. Reads are lazy: Catalyst prunes
columns and pushes filters into the Parquet scan for whatever the job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "heartbeats", "email_addresses", "programs", "program_claims", "logged_time",
    "orgs", "bank_transactions", "pending_charges", "disbursements",
    "audience_export", "base_records", "shop_orders",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).heartbeats`` reads on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
