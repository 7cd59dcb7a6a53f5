"""Independent SQL statements of the shop-order jobs, for DuckDB over the raw tables."""

ORDER_LINES_SQL = """
SELECT id AS order_id, order_number, CAST(i - 1 AS INTEGER) AS position,
       items[i].sku AS sku, items[i].quantity AS quantity
FROM shop_orders, range(1, CAST(coalesce(len(items), 0) AS BIGINT) + 1) r(i)
"""

FLATTEN_ORDERS_SQL = """
SELECT id, order_number, created_at, completed, cancelled, items, CAST(i - 1 AS INTEGER) AS shipment_position,
       shipments[i].tracking_number AS shipment_tracking_number, shipments[i].country AS shipment_country,
       shipments[i].shipped_date AS shipment_shipped_date, shipments[i].shipping_handling AS shipment_shipping_handling
FROM shop_orders, range(1, CAST(coalesce(len(shipments), 0) AS BIGINT) + 1) r(i)
UNION ALL
SELECT id, order_number, created_at, completed, cancelled, items, NULL, NULL, NULL, NULL, NULL
FROM shop_orders WHERE shipments IS NULL OR len(shipments) = 0
"""

OPEN_ORDER_PAGES_SQL = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY id) AS position FROM shop_orders)
SELECT CAST(ceil(position / 100) AS BIGINT) AS page, count(*) AS open_orders
FROM r WHERE completed = false AND cancelled = false GROUP BY 1
"""

NEWEST_OPEN_CANDIDATES_SQL = """
SELECT id, order_number, created_at FROM shop_orders
WHERE completed = false AND cancelled = false
ORDER BY created_at DESC, id DESC LIMIT 40
"""

SKU_FULFILLMENT_STATS_SQL = """
WITH lines AS (
  SELECT id, completed, cancelled, u.item.sku AS sku, u.item.quantity AS quantity
  FROM (SELECT id, completed, cancelled, unnest(items) AS item FROM shop_orders) u
  WHERE u.item.sku IS NOT NULL
), ships AS (
  SELECT id, s.country AS country, s.shipping_handling + 1.80 + 0.20 * coalesce(len(items), 0) AS cost
  FROM (SELECT id, items, unnest(shipments) AS s FROM shop_orders WHERE completed = true)
  WHERE s.shipping_handling IS NOT NULL AND s.country IS NOT NULL
), per AS (
  SELECT l.sku, s.country = 'US' AS us, s.cost FROM ships s JOIN lines l ON l.id = s.id
), q AS (
  SELECT sku, CAST(coalesce(sum(quantity) FILTER (WHERE completed = false AND cancelled = false), 0) AS BIGINT)
         AS open_quantity FROM lines GROUP BY sku
)
SELECT q.sku, q.open_quantity,
       CAST(count(*) FILTER (WHERE per.us) AS BIGINT) AS us_shipments,
       CAST(count(*) FILTER (WHERE NOT per.us) AS BIGINT) AS other_shipments,
       quantile_cont(per.cost, 0.5) FILTER (WHERE per.us) AS us_median_cost,
       quantile_cont(per.cost, 0.5) FILTER (WHERE NOT per.us) AS other_median_cost
FROM q LEFT JOIN per ON per.sku = q.sku
GROUP BY q.sku, q.open_quantity
"""
