"""Spend of program trees and personal budgets as JSON documents for a website, and the way back to tables.

Each program or budget is one document with its totals, orgs and transactions nested in it. A long list goes on
in further pages of the same form, so that no document, and no task that builds one, grows with a program's ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .ledger import org_tree_roots
from .spend import budget_entries, enriched_ledger_job, personal_budget_orgs, spend_of_folder

PAGE_ROWS = 1000
# Equal days or depths of one owner are ranked in this many shares, so that a day with very many rows isn't one task's work.
SHARES = 32

# The lists of a document, and their items. A list is in the order of its first field.
LISTS = {
    "totals": "bucket string, category string, transactions bigint, spend_cents bigint",
    "orgs": "depth int, org_id bigint, slug string, name string",
    "transactions": "date date, entry string, source_id bigint, org_id bigint, bucket string, category string, is_true_spend boolean, "
                    "spend_cents bigint, txn_code string, memo string, counterparty string, counterparty_org_id bigint",
}
INDEX = "kind string, root_id bigint, slug string, name string, transactions bigint, true_spend_cents bigint, pages bigint"


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _position(name: str) -> Column:
    """The whole number by which a list's rows are dealt to pages; rows without one come first."""
    known = {"orgs": F.col("depth"), "transactions": F.unix_date("date")}.get(name, F.lit(0))
    return F.coalesce(known.cast("int"), F.lit(-2**31))


def _paged(rows: DataFrame, name: str, size: int) -> DataFrame:
    """Each row as an ``item`` of list ``name`` on one of its owner's pages: (``root_id``, ``page``, ``item``)."""
    keys = ["root_id", "_at", "_share"]
    placed = (rows.select("root_id", _position(name).alias("_at"), F.struct(*_names(LISTS[name])).alias("item"))
              .withColumn("_share", F.pmod(F.xxhash64("item"), F.lit(SHARES))))
    counts = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select(*keys, (F.sum("_n").over(Window.partitionBy("root_id").orderBy("_at", "_share")) - F.col("_n")).alias("_before"))
    rank = F.col("_before") + F.row_number().over(Window.partitionBy(*keys).orderBy("item")) - 1
    return placed.join(before, keys).select("root_id", F.floor(rank / size).alias("page"), "item")


def spend_tables(spend: DataFrame, trees: DataFrame, orgs: DataFrame) -> dict[str, DataFrame]:
    """What to publish of each root in ``trees``: the lists of its document, and ``heads`` with one row per root."""
    named = orgs.select(F.col("id").alias("org_id"), "slug", "name")
    totals = spend.groupBy("root_id", "bucket", "category").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("spend_cents").alias("spend_cents"), F.sum(F.when(F.col("is_true_spend"), F.col("spend_cents")).otherwise(0)).alias("_true"))
    sums = totals.groupBy("root_id").agg(F.sum("transactions").alias("transactions"), F.sum("_true").alias("true_spend_cents"))
    sizes = trees.groupBy("root_id").agg(F.count(F.lit(1)).alias("orgs"))
    heads = trees.where("depth = 0").select("root_id", "org_id").join(named, "org_id").drop("org_id").join(sizes, "root_id").join(sums, "root_id", "left")
    return {"heads": heads.fillna(0, ["transactions", "true_spend_cents"]), "totals": totals.drop("_true"), "orgs": trees.join(named, "org_id"), "transactions": spend}


def publish_spend_documents(owners: dict[str, dict[str, DataFrame]], size: int = PAGE_ROWS) -> DataFrame:
    """One JSON document per program or budget, and an index of them all: (``kind``, ``root_id``, ``page``, ``body``).

    ``owners`` has the ``spend_tables`` of each kind of owner. Only lists of more than ``size`` items need further pages.
    """
    documents, entries = [], []
    for kind, tables in owners.items():
        items = [_paged(tables[name], name, size).select("root_id", "page", F.col("item").alias(name)) for name in LISTS]
        both = items[0].unionByName(items[1], allowMissingColumns=True).unionByName(items[2], allowMissingColumns=True)
        lists = both.groupBy("root_id", "page").agg(*[F.sort_array(F.collect_list(name)).alias(name) for name in LISTS])
        heads = tables["heads"]
        documents.append(lists.join(heads.select("root_id", "slug", "name"), "root_id").select(
            F.lit(kind).alias("kind"), "root_id", "page", F.to_json(F.struct("slug", "name", *LISTS)).alias("body")))
        pages = F.ceil(F.greatest("transactions", "orgs") / size)
        entries.append(heads.withColumn("kind", F.lit(kind)).withColumn("pages", pages).select(*_names(INDEX)))
    index = entries[0]
    for more in entries[1:]:
        index = index.unionByName(more)
    # The index is dealt to pages by hash: it has no order to keep.
    pages = index.agg(F.ceil(F.count(F.lit(1)) / size).alias("_pages"))  # one row
    dealt = index.select(F.struct(*_names(INDEX)).alias("item")).crossJoin(F.broadcast(pages)).groupBy(F.pmod(F.xxhash64("item"), "_pages").alias("page"))
    out = dealt.agg(F.sort_array(F.collect_list("item")).alias("index")).select(
        F.lit("index").alias("kind"), F.lit(None).cast("bigint").alias("root_id"), "page", F.to_json(F.struct("index")).alias("body"))
    for more in documents:
        out = out.unionByName(more)
    return out


def documents_to_tables(documents: DataFrame) -> dict[str, DataFrame]:
    """The tables that the documents were made from, row for row: ``index``, and each list with its owner's ``kind`` and ``root_id``."""
    def items(schema: str) -> str:
        return f"array<struct<{', '.join(field.replace(' ', ': ', 1) for field in schema.split(', '))}>>"

    index = documents.where("kind = 'index'").select(F.inline(F.from_json("body", f"index {items(INDEX)}")["index"]))
    owned = documents.where("kind <> 'index'")
    return {"index": index} | {name: owned.select("kind", "root_id", F.inline(F.from_json("body", f"{name} {items(schema)}")[name])) for name, schema in LISTS.items()}


# ---------------------------------------------------------------- jobs over a folder of raw tables

def publish_spend_documents_job(spark: SparkSession, root: str) -> DataFrame:
    orgs = read_table(spark, root, "orgs")
    trees = org_tree_roots(orgs)
    budgets = budget_entries(enriched_ledger_job(spark, root), orgs)
    own_trees = personal_budget_orgs(orgs).select(F.col("org_id").alias("root_id"), "org_id", F.lit(0).alias("depth"))
    return publish_spend_documents({"program": spend_tables(spend_of_folder(spark, root, trees), trees, orgs),
                                    "budget": spend_tables(budgets, own_trees, orgs)})


def documents_to_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """All tables in one, told apart by ``table_name``; columns that a table lacks are null."""
    tables = [rows.withColumn("table_name", F.lit(name)) for name, rows in documents_to_tables(publish_spend_documents_job(spark, root)).items()]
    out = tables[0]
    for more in tables[1:]:
        out = out.unionByName(more, allowMissingColumns=True)
    return out
