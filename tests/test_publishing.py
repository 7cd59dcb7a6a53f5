"""Spend documents and back, changes per day, refresh tiers and the member directory."""

from __future__ import annotations

import datetime as dt
import json

from spark_marts.plans import people, sync
from spark_marts.plans.ledger import org_tree_roots


def test_changes_are_listed_on_the_days_they_touch(spark):
    day, next_day = dt.date(2026, 6, 1), dt.date(2026, 6, 2)
    schema = "id long, date date, memo string"
    old = spark.createDataFrame([(1, day, "a"), (2, day, "b"), (3, day, "c"), (4, day, None), (6, None, "x")], schema)
    new = spark.createDataFrame([(1, day, "a"), (2, day, "B"), (3, next_day, "c"), (5, day, "e"), (6, None, "x")], schema)
    found = sync.fingerprint_changes(sync.day_fingerprints(new), sync.day_fingerprints(old)).collect()
    assert {tuple(r) for r in found} == {(day, 2, "update"), (day, 3, "delete"), (next_day, 3, "insert"), (day, 4, "delete"), (day, 5, "insert")}


def test_directory_shows_the_newest_entry_and_the_first_date(spark):
    schema = "email string, user_id string, user_group string, subscribed string, created_at string, updated_at string, signed_up_at string, workshop_attended_at string"
    contacts = spark.createDataFrame([("old@x", "usr_7", "Member", "true", "2026-05-03", "2026-05-04", None, None), ("new@x", "usr_7", "Robot", "", "2026-05-05", "2026-06-01", "junk", "2026-05-02"),
                                      ("z@x", "", "Member", "true", "2026-05-03", "2026-05-04", None, None)], schema)
    accounts = spark.createDataFrame([(7, dt.datetime(2026, 5, 1))], "user_id long, created_at timestamp")
    assert [tuple(r) for r in people.member_directory(contacts, accounts).collect()] == [("usr_7", "new@x", "unknown", False, dt.datetime(2026, 5, 1))]
