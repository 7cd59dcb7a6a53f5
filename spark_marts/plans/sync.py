"""Sync jobs: keep warehouse copies of the raw tables in step with their sources.

A copy is compared with its source by key (inserts, updates, deletes) or by
whole-row content, brought into line incrementally or by a full reload,
fingerprinted so unchanged rows keep their change stamps, cleaned of
repeated keys and aligned to a drifted schema. Every writing step puts the
new state in a fresh folder below the shared ``spark.checkpoint.dir`` (or a
path the caller gives) and returns what it did.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import sync as S
from ..session import new_run_dir
from ..sources.sinks import rebuilt_table, replace_table
from ..sources.tables import read_table


def row_fingerprint(df: DataFrame, key: str = "id") -> DataFrame:
    """Key and 16-byte fingerprint of every column, in table order."""
    return df.select(F.col(key), S.row_hash(df).alias("row_hash"))


def repair_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key with the number of extra stored copies (``repeats``)."""
    return S.drop_repeated_keys(df, keys)


def diff_table(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, dict[str, int]]:
    """Keys labelled by change with the table's change percentage, and counts per change type."""
    diff = S.diff_by_key(source, target, keys)
    pct = F.lit(diff.change_pct).cast("decimal(9,2)")
    return diff.rows.withColumn("change_pct", pct), dict(diff.counts)


def sync_copy(source: DataFrame, target: DataFrame, keys: Sequence[str], path: str,
              full_reload_pct: float = 80.0) -> dict[str, object]:
    """Write the copy brought into line with ``source`` to ``path``; report mode and counts."""
    diff = S.diff_by_key(source, target, keys)
    new_state, mode = S.apply_diff(source, target, keys, diff, full_reload_pct)
    replace_table(new_state, path)
    return {"mode": mode, "inserted": diff.counts.get("insert", 0),
            "updated": diff.counts.get("update", 0), "deleted": diff.counts.get("delete", 0),
            "change_pct": diff.change_pct}


def schema_change_report(spark: SparkSession, source: T.StructType, copy: T.StructType) -> DataFrame:
    """One row per column change between a source schema and its copy's."""
    schema = "column_name string, change string, old_type string, new_type string"
    return spark.createDataFrame(S.schema_changes(source, copy), schema)


def latest_versions(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                    order_col: str, path: str) -> str:
    """Write the upserted table (batch's latest row per key wins) to a new ``path``."""
    return replace_table(S.upsert_latest(target, batch, keys, order_col), path)


# ------------------------------------------------------------- lake sync

# Key of each raw table in the lake copy; tables whose key may repeat are compared by content.
LAKE_KEYS: dict[str, list[str] | None] = {
    "heartbeats": None,
    "email_addresses": ["id"],
    "programs": ["program_id"],
    "program_claims": None,
    "logged_time": ["entry_id"],
    "orgs": ["id"],
    "bank_transactions": ["id"],
    "pending_charges": ["id"],
    "disbursements": ["id"],
    "audience_export": ["email"],
    "base_records": None,
    "shop_orders": ["id"],
}

LAKE_REPORT_SCHEMA = ("table string, mode string, schema_changes int, inserted bigint, updated bigint, "
                      "deleted bigint, change_pct double")


def lake_copy(spark: SparkSession, lake_root: str, table: str) -> DataFrame | None:
    """The newest version of a table in the lake, or None when the lake has none."""
    path = f"{lake_root.rstrip('/')}/{table}"
    try:
        versions = spark.read.parquet(path)
    except AnalysisException:
        return None
    # Versions may differ in schema, so the newest one is read from its own folder.
    newest = versions.select(F.col("run").cast("string").alias("run")).agg(F.max("run")).first()[0]
    return spark.read.parquet(f"{path}/run={newest}")


def sync_table_to_lake(spark: SparkSession, source: DataFrame, lake_root: str, table: str,
                       keys: Sequence[str] | None, run_id: str, full_reload_pct: float = 80.0) -> tuple:
    """Bring one lake table into line with ``source``; write it as version ``run_id``; return its report row.

    The stored copy is first aligned to the source schema (a retyped column
    comes back NULL, so its rows read as updates). Keyed tables are diffed by
    key and applied incrementally or reloaded in full; keyless tables keep
    the copy's rows still present in the source and add the new ones.
    """
    copy = lake_copy(spark, lake_root, table)
    out = f"{lake_root.rstrip('/')}/{table}/run={run_id}"
    if copy is None:
        replace_table(source, out)
        n = spark.read.schema(source.schema).parquet(out).count()
        return (table, "full", len(source.columns), n, 0, 0, 100.0)
    changes = S.schema_changes(source.schema, copy.schema)
    aligned = S.align_to_schema(copy, source.schema)
    if keys:
        diff = S.diff_by_key(source, aligned, keys)
        state, mode = S.apply_diff(source, aligned, keys, diff, full_reload_pct)
        replace_table(state, out)
        c = diff.counts
        return (table, mode, len(changes), c.get("insert", 0), c.get("update", 0), c.get("delete", 0),
                float(diff.change_pct))
    delta = rebuilt_table(S.diff_by_content(source, aligned), "lake-content-diff")
    counts = {r["change"]: r["n"] for r in delta.groupBy("change").agg(F.count(F.lit(1)).alias("n")).collect()}
    ins, dele = counts.get("insert", 0), counts.get("delete", 0)
    gone = delta.where(F.col("change") == "delete").drop("change")
    new = delta.where(F.col("change") == "insert").drop("change")
    kept = aligned
    if dele:
        prints = S.listed(S.with_row_hash(gone, "_h").select("_h"), dele)
        kept = S.with_row_hash(aligned, "_h").join(prints, "_h", "left_anti").drop("_h")
    replace_table(kept.unionByName(new), out)
    total = max(source.count(), 1)
    return (table, "incremental", len(changes), ins, 0, dele, round(100.0 * (ins + dele) / total, 2))


def lake_sync(spark: SparkSession, sources: dict[str, DataFrame], lake_root: str,
              keys: dict[str, list[str] | None] = LAKE_KEYS, run_id: str | None = None) -> DataFrame:
    """Sync every source table into the lake as a new version; one report row per table."""
    run_id = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    rows = [sync_table_to_lake(spark, df, lake_root, name, keys.get(name), run_id) for name, df in sources.items()]
    return spark.createDataFrame(rows, LAKE_REPORT_SCHEMA)


# ------------------------------------------------------------------ jobs


def row_fingerprint_job(spark: SparkSession, root: str) -> DataFrame:
    return row_fingerprint(read_table(spark, root, "bank_transactions"))


def repair_duplicate_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the heartbeats with one row per id, and report for each id how many repeats were dropped."""
    repaired = rebuilt_table(repair_duplicate_keys(read_table(spark, root, "heartbeats"), ["id"]), "heartbeats")
    return repaired.select("id", "user_id", "time", "created_at", "repeats")


# ---------------------------------------------------------------- changes per day

def day_fingerprints(df: DataFrame, day: str = "date", key: str = "id") -> DataFrame:
    """(``day``, ``key``, ``prints``): sorted fingerprints of the rows with that day and key, normally one."""
    hashed = df.select(F.col(day).alias("day"), F.col(key), S.row_hash(df).alias("h"))
    return hashed.groupBy("day", key).agg(F.sort_array(F.collect_list("h")).alias("prints"))


def fingerprint_changes(current: DataFrame, previous: DataFrame, key: str = "id") -> DataFrame:
    """Keys per day that were inserted, updated or deleted between two results of ``day_fingerprints``.

    A row that moved to another day is deleted on its old day and inserted on the new one, so a copy kept by day
    has only the listed days to rewrite.
    """
    new, old = current.alias("new"), previous.alias("old")
    same = F.col("new.day").eqNullSafe(F.col("old.day")) & (F.col(f"new.{key}") == F.col(f"old.{key}"))
    change = F.when(F.col("old.prints").isNull(), "insert").when(F.col("new.prints").isNull(), "delete").when(F.col("new.prints") != F.col("old.prints"), "update")
    return (new.join(old, same, "full").select(F.coalesce("new.day", "old.day").alias("day"), F.coalesce(f"new.{key}", f"old.{key}").alias(key), change.alias("change"))
            .where("change IS NOT NULL"))


def ledger_fingerprint_changes_job(spark: SparkSession, root: str, previous: DataFrame, path: str | None = None) -> DataFrame:
    """Changes of the ledger since the fingerprints ``previous``; the current ones are kept at ``path`` for the next run."""
    kept = replace_table(day_fingerprints(read_table(spark, root, "bank_transactions")), path or new_run_dir(spark, "ledger-fingerprints"))
    return fingerprint_changes(spark.read.parquet(kept), previous)
