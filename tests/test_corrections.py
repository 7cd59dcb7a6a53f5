"""Rules that small or regular data would not show: deep trees, rare hosts, pledges and look-alike rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spark_marts.functions import text
from spark_marts.operators.sync import surrogate_key
from spark_marts.plans import activity, ledger


def test_a_chain_of_a_hundred_orgs_hangs_from_its_program(spark):
    orgs = spark.createDataFrame([(i, i - 1 if i else None, "project" if i else "program", None) for i in range(100)],
                                 "id long, parent_id long, category string, deleted_at timestamp")
    assert {r["org_id"]: (r["root_id"], r["depth"]) for r in ledger.org_tree_roots(orgs).collect()} == {i: (0, i) for i in range(100)}


def test_small_days_are_counted_exactly_within_one(spark):
    beats = spark.range(40_000).selectExpr(
        "id", "id * 31 AS user_id", "1780000000D + floor(id / 100) * 86400 AS time", "'coding' AS category", "'p' AS project", "'py' AS language", "'ed' AS editor", "'a' AS entity")
    assert activity.approx_daily_active_users(beats).where("abs(active_users_estimate - 100) > 1").count() == 0


def test_only_the_code_host_itself_gives_a_repository_key(spark):
    urls = spark.createDataFrame([("https://github.example.com/A/b.git",), ("https://www.github.example.com/a/b",)], "u string")
    assert [r[0] for r in urls.select(text.repo_key("u")).collect()] == ["a/b", None]


def test_spaces_of_all_kinds_collapse(spark):
    df = spark.createDataFrame([("a\u00a0\u2003 b\u00a0",)], "t string")
    assert df.select(text.scrub_controls("t")).first()[0] == "a b"


def test_rows_that_join_to_the_same_text_get_different_ids(spark):
    rows = spark.createDataFrame([("a:b", "c"), ("a", "b:c"), (None, "x"), ("", "x")], "p string, q string")
    assert rows.select(F.count_distinct(surrogate_key(["p", "q"]))).first()[0] == 4


def test_a_pledge_does_not_hide_its_ledger_row(spark):
    day = dt.date(2026, 6, 1)
    txns = spark.createDataFrame([(1, 7, None, day, 500, "TXN-1-1", "m", "card"), (2, 7, None, day, 300, "TXN-1-2", "m", "card")],
                                 "id long, event_id long, subledger_id long, date date, amount_cents long, txn_code string, memo string, source_type string")
    gifts = spark.createDataFrame([("TXN-1-1", 500, None, day), ("TXN-1-2", 300, day, day)], "txn_code string, amount_cents long, received_on date, pledged_on date")
    row = ledger.monthly_finances(txns, gifts).first()
    assert (row["revenue_other"], row["revenue_gifts"], row["revenue_awaiting_receipt"], row["net_cents"]) == (500, 300, 500, 800)
