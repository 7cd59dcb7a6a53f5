"""What is stored about people who asked for their data to be exported or deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalize_email
from ..operators.windows import best_row
from ..sources.tables import read_table
from .documents import PRIVACY_REQUESTS_TABLE, field

#: Tables with a column that holds a person's address.
ADDRESS_COLUMNS = {"email_addresses": "email", "audience_export": "email", "card_grants": "email", "program_claims": "user_email", "logged_time": "user_email"}
CLOSED = ("done", "closed")


def _person(address: Column) -> Column:
    return F.nullif(normalize_email(address), F.lit(""))


def open_requests(records: DataFrame) -> DataFrame:
    """Open privacy requests in their latest version, with the person they are about."""
    rows = records.where(F.col("table_id") == PRIVACY_REQUESTS_TABLE)
    latest = best_row(rows, ["base_id", "record_id"], [F.col("synced_at").desc(), F.col("fields").desc()]).withColumn("doc", F.try_parse_json("fields"))
    status = F.lower(F.trim(field(F.col("doc"), "Status", "string")))
    return (latest.where(~F.coalesce(status.isin(*CLOSED), F.lit(False)))
            .select("base_id", "record_id", _person(field(F.col("doc"), "Email", "string")).alias("person")).where("person IS NOT NULL"))


def request_inventory(records: DataFrame, heartbeats: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows about the person of each open request, per table: (``base_id``, ``record_id``, ``table_name``, ``row_count``).

    ``tables`` has those of ``ADDRESS_COLUMNS``. Rows are counted per address before they meet the requests, so a person with very many rows costs no more than others.
    """
    counts = [tables[name].groupBy(_person(F.col(column)).alias("person")).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "person", "row_count")
              for name, column in ADDRESS_COLUMNS.items()]
    accounts = tables["email_addresses"].select("user_id", _person(F.col("email")).alias("person")).distinct()
    beats = heartbeats.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).join(accounts, "user_id").groupBy("person").agg(F.sum("n").alias("row_count"))
    doc = records.select(F.try_parse_json("fields").alias("doc"))
    named = doc.select(F.explode(F.array_distinct(F.array(*(_person(field(F.col("doc"), f, "string")) for f in ("Email", "Reporter"))))).alias("person"))
    stored = named.groupBy("person").agg(F.count(F.lit(1)).alias("row_count"))
    for name, rows in (("heartbeats", beats), ("base_records", stored)):
        counts.append(rows.select(F.lit(name).alias("table_name"), "person", "row_count"))
    found = counts[0]
    for more in counts[1:]:
        found = found.unionByName(more)
    return open_requests(records).join(found, "person").select("base_id", "record_id", "table_name", "row_count")


def request_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    return request_inventory(read_table(spark, root, "base_records"), read_table(spark, root, "heartbeats"), {t: read_table(spark, root, t) for t in ADDRESS_COLUMNS})
