"""Shop orders: flatten nested orders, find open work and SKU fulfilment figures.

Orders carry their item lines and shipments as arrays. Lines and shipments
are exploded next to their parent key, so every figure is a join on the
order id plus an aggregation; nothing is gathered per order or per SKU in
one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.windows import exact_median, global_position
from ..sources.tables import read_table

PAGE_SIZE = 100
NEWEST_OPEN = 40
# Labour per shipment: a fixed part plus a part per item line.
LABOUR_BASE = 1.80
LABOUR_PER_LINE = 0.20
HOME_COUNTRY = "US"


def is_open() -> F.Column:
    return (F.col("completed") == F.lit(False)) & (F.col("cancelled") == F.lit(False))


def order_lines(orders: DataFrame) -> DataFrame:
    """One row per item line with its 0-based position; empty or NULL lists give none."""
    return (orders.select(F.col("id").alias("order_id"), "order_number",
                          F.posexplode("items").alias("position", "line"))
            .select("order_id", "order_number", F.col("position").cast("int").alias("position"),
                    F.col("line.sku").alias("sku"), F.col("line.quantity").alias("quantity")))


def flatten_orders(orders: DataFrame) -> DataFrame:
    """One row per shipment with the order's columns; an order without shipments keeps one row."""
    exploded = orders.select("id", "order_number", "created_at", "completed", "cancelled", "items",
                             F.posexplode_outer("shipments").alias("shipment_position", "s"))
    return exploded.select("id", "order_number", "created_at", "completed", "cancelled", "items",
                           F.col("shipment_position").cast("int").alias("shipment_position"),
                           F.col("s.tracking_number").alias("shipment_tracking_number"),
                           F.col("s.country").alias("shipment_country"),
                           F.col("s.shipped_date").alias("shipment_shipped_date"),
                           F.col("s.shipping_handling").alias("shipment_shipping_handling"))


def open_order_pages(orders: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Pages (of ``page_size`` orders in id order) holding open orders, with how many."""
    ranked = global_position(orders.select("id", "completed", "cancelled"), "id")
    return (ranked.where(is_open())
            .groupBy(F.ceil(F.col("position") / F.lit(page_size)).cast("bigint").alias("page"))
            .agg(F.count(F.lit(1)).alias("open_orders")))


def newest_open_candidates(orders: DataFrame, limit: int = NEWEST_OPEN) -> DataFrame:
    return (orders.where(is_open()).select("id", "order_number", "created_at")
            .orderBy(F.col("created_at").desc(), F.col("id").desc()).limit(limit))


def sku_fulfillment_stats(orders: DataFrame) -> DataFrame:
    """Per SKU: open quantity, and shipment counts and median cost at home and elsewhere."""
    lines = orders.select("id", "completed", "cancelled", F.explode("items").alias("line")).select(
        "id", "completed", "cancelled", F.col("line.sku").alias("sku"), F.col("line.quantity").alias("quantity"))
    lines = lines.where(F.col("sku").isNotNull())
    open_qty = lines.groupBy("sku").agg(
        F.coalesce(F.sum(F.when(is_open(), F.col("quantity"))), F.lit(0)).cast("bigint").alias("open_quantity"))

    n_lines = F.when(F.col("items").isNull(), F.lit(0)).otherwise(F.size("items"))
    shipments = (orders.where(F.col("completed") == F.lit(True))
                 .select("id", n_lines.alias("n_lines"), F.explode("shipments").alias("s"))
                 .where(F.col("s.shipping_handling").isNotNull() & F.col("s.country").isNotNull())
                 .select("id", F.when(F.col("s.country") == HOME_COUNTRY, "us").otherwise("other").alias("region"),
                         (F.col("s.shipping_handling") + F.lit(LABOUR_BASE)
                          + F.lit(LABOUR_PER_LINE) * F.col("n_lines")).alias("cost")))
    per_sku = shipments.join(lines.where(F.col("completed") == F.lit(True)).select("id", "sku"), "id")
    counts = per_sku.groupBy("sku").agg(
        F.count(F.when(F.col("region") == "us", 1)).alias("us_shipments"),
        F.count(F.when(F.col("region") == "other", 1)).alias("other_shipments"))
    medians = (exact_median(per_sku, ["sku", "region"], "cost")
               .groupBy("sku").agg(F.max(F.when(F.col("region") == "us", F.col("median"))).alias("us_median_cost"),
                                   F.max(F.when(F.col("region") == "other", F.col("median")))
                                   .alias("other_median_cost")))
    return (open_qty.join(counts, "sku", "left").join(medians, "sku", "left")
            .select("sku", "open_quantity",
                    F.coalesce("us_shipments", F.lit(0)).cast("bigint").alias("us_shipments"),
                    F.coalesce("other_shipments", F.lit(0)).cast("bigint").alias("other_shipments"),
                    "us_median_cost", "other_median_cost"))


def inventory_position(orders: DataFrame, stock: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per SKU: stock on hand, what open orders hold, what is left, what is inbound, and shipment figures.

    ``stock`` has one row per (sku, bin) with an ``on_hand`` count;
    ``purchases`` has one row per purchase line with ``sku``, ``quantity``
    and ``received``. Lines not yet received are inbound. Each input is
    reduced to one row per SKU before the full outer joins, so a SKU held
    in many bins or bought many times never fans out; a SKU missing from a
    side counts zero there. ``available`` is on hand less open-order
    quantity and may go below zero when orders outrun stock.
    """
    on_hand = (stock.where(F.col("sku").isNotNull()).groupBy("sku")
               .agg(F.sum(F.coalesce("on_hand", F.lit(0))).cast("bigint").alias("on_hand")))
    inbound = (purchases.where(F.col("sku").isNotNull()).groupBy("sku")
               .agg(F.sum(F.when(~F.coalesce("received", F.lit(False)), F.coalesce("quantity", F.lit(0))))
                    .alias("inbound_quantity")))
    stats = sku_fulfillment_stats(orders)
    zero = F.lit(0).cast("bigint")
    return (on_hand.join(stats, "sku", "full").join(inbound, "sku", "full")
            .select("sku",
                    F.coalesce("on_hand", zero).alias("on_hand"),
                    F.coalesce("open_quantity", zero).alias("open_quantity"),
                    (F.coalesce("on_hand", zero) - F.coalesce("open_quantity", zero)).alias("available"),
                    F.coalesce("inbound_quantity", zero).cast("bigint").alias("inbound_quantity"),
                    F.coalesce("us_shipments", zero).alias("us_shipments"),
                    F.coalesce("other_shipments", zero).alias("other_shipments"),
                    "us_median_cost", "other_median_cost"))


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_orders")


def order_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return order_lines(_orders(spark, root))


def flatten_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return flatten_orders(_orders(spark, root))


def open_order_pages_job(spark: SparkSession, root: str) -> DataFrame:
    return open_order_pages(_orders(spark, root))


def newest_open_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    return newest_open_candidates(_orders(spark, root))


def sku_fulfillment_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return sku_fulfillment_stats(_orders(spark, root))
