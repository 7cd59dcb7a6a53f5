"""Monthly people, privacy requests, row-count rules and strict dates, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

from spark_marts.functions.time import parse_loose_date
from spark_marts.plans import activity, privacy


def at(month, day=10, hour=12):
    return dt.datetime(2026, month, day, hour)


def test_monthly_people_split_into_new_kept_and_returned(spark):
    hourly = spark.createDataFrame([("a@x.org", at(1)), ("b@x.org", at(1)), ("A+tag@x.org", at(2)), (None, at(2)), ("b@x.org", at(4)), ("a@x.org", dt.datetime(2026, 5, 1, 2))], "first_email string, activity_time timestamp")
    logged = spark.createDataFrame([(" C@x.org", at(2), 1.0), ("a@x.org", at(3), 0.0), ("", at(3), 2.0)], "user_email string, activity_hour timestamp, raw_hours_logged double")
    got = {(r["source"], r["month"].month): tuple(r)[2:] for r in activity.monthly_active_people(hourly, logged).collect()}
    # 2 am UTC on 1 May is still April in New York.
    assert got == {("editor", 1): (2, 2, 0, 0, 0), ("editor", 2): (1, 0, 1, 0, 1), ("editor", 3): (0, 0, 0, 0, 1), ("editor", 4): (2, 0, 0, 2, 0), ("logged", 2): (1, 1, 0, 0, 0),
                   ("all", 1): (2, 2, 0, 0, 0), ("all", 2): (2, 1, 1, 0, 1), ("all", 3): (0, 0, 0, 0, 2), ("all", 4): (2, 0, 0, 2, 0)}


def test_inventory_counts_all_rows_of_open_requests(spark):
    def record(i, status, email, synced=1, table=privacy.PRIVACY_REQUESTS_TABLE, name="Email"):
        return ("b", table, i, json.dumps({"Status": status, name: email}), at(1), at(synced))
    records = spark.createDataFrame([record("r1", "Open", "A+x@x.org"), record("r1", "New", "a@x.org", 2), record("r2", " DONE ", "a@x.org"), record("r3", None, "b@x.org"), record("r4", "Open", 5),
                                     record("c1", "", "a@X.org", 1, "other", "Reporter")], "base_id string, table_id string, record_id string, fields string, created_time timestamp, synced_at timestamp")
    beats = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (3, 8), (4, 9)], "id long, user_id long")
    rows = {name: spark.createDataFrame([(7, "a@x.org"), (7, "a+b@x.org"), (8, "A@x.org"), (9, None)], f"user_id long, {column} string") for name, column in privacy.ADDRESS_COLUMNS.items()}
    rows["card_grants"] = rows["card_grants"].where("false")
    got = {(r["record_id"], r["table_name"]): r["row_count"] for r in privacy.request_inventory(records, beats, rows).collect()}
    assert got == {("r1", t): 3 for t in privacy.ADDRESS_COLUMNS if t != "card_grants"} | {("r1", "heartbeats"): 4, ("r1", "base_records"): 4, ("r3", "base_records"): 1}
