"""Stock position per SKU: on hand less open orders, inbound purchases, shipment figures."""

import datetime as dt

from spark_marts.plans.orders import inventory_position

ORDER_SCHEMA = ("id bigint, completed boolean, cancelled boolean, items array<struct<sku:string,quantity:int>>, "
                "shipments array<struct<tracking_number:string,country:string,shipped_date:date,"
                "shipping_handling:double>>")


def _ship(country, cost):
    return ("T", country, dt.date(2026, 6, 1), cost)


def test_position_sums_bins_and_keeps_skus_from_every_side(spark):
    orders = spark.createDataFrame([
        (1, False, False, [("A", 3), ("B", 1)], None),        # open
        (2, False, False, [("A", 2), (None, 5)], None),       # open, one line without a SKU
        (3, True, False, [("A", 1)], [_ship("US", 4.0), _ship("CA", 9.0)]),
        (4, True, False, [("A", 1)], [_ship("US", 6.0)]),
        (5, False, True, [("B", 7)], None),                   # cancelled: not open
        (6, False, False, [], None),
        (7, False, False, None, None),
    ], ORDER_SCHEMA)
    stock = spark.createDataFrame([("A", "x", 4), ("A", "y", 2), ("C", "x", 9), (None, "x", 5), ("D", "x", None)],
                                  "sku string, bin string, on_hand bigint")
    purchases = spark.createDataFrame([("A", 10, False), ("A", 5, True), ("E", 3, None), ("B", None, False)],
                                      "sku string, quantity int, received boolean")
    got = {r["sku"]: r.asDict() for r in inventory_position(orders, stock, purchases).collect()}
    assert set(got) == {"A", "B", "C", "D", "E"}
    a = got["A"]
    assert (a["on_hand"], a["open_quantity"], a["available"], a["inbound_quantity"]) == (6, 5, 1, 10)
    assert (a["us_shipments"], a["other_shipments"]) == (2, 1)
    # cost = postage + 1.80 labour + 0.20 per line (one line on each order)
    assert abs(a["us_median_cost"] - 7.0) < 1e-9 and abs(a["other_median_cost"] - 11.0) < 1e-9
    b = got["B"]
    assert (b["on_hand"], b["open_quantity"], b["available"], b["inbound_quantity"]) == (0, 1, -1, 0)
    assert got["C"]["available"] == 9 and got["C"]["us_median_cost"] is None
    assert got["D"]["on_hand"] == 0
    assert got["E"]["inbound_quantity"] == 3
