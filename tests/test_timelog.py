"""Credited hours, headcount shares and dashboard rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spark_marts.plans import timelog

SCHEMA = "method string, source_id string, program_name string, person string, project_name string, alias string, repository string, activity_hour timestamp, raw_hours double"


def at(day, hour=15):
    return dt.datetime(2026, 6, day, hour, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def entries(spark):
    return spark.createDataFrame([
        ("hourly_log", "long", "A", "p", None, None, None, at(1), 30.0), ("hourly_log", "rest", "A", "p", None, None, None, at(1, 16), 24.0),  # 48 h in one day
        ("hourly_log", "repo1", "A", "q", None, None, "r", at(1), 4.0), ("hourly_log", "repo2", "B", "q", None, None, "r", at(1), 2.0),
        ("hourly_log", "later", "C", "q", None, None, "r", at(2), 3.0),
        ("editor", "e1", "A", "s", None, "x", None, at(1), 1.0), ("editor", "e2", "B", "s", None, "x", None, at(1), 1.0), ("editor", "e3", "B", "s", None, "x", None, at(1, 17), 1.0),
        ("daily_total", "total", "A", "q", None, None, "r", at(3), 1.5), ("presence", "zero", "B", "t", None, None, None, at(3), 0.0),
        ("hourly_log", "nobody", "A", None, None, None, None, at(3), 40.0)], SCHEMA)


def test_hours_are_capped_and_split(entries):
    found = {r["source_id"]: (r["split"], r["credited_hours"]) for r in timelog.credited_hours(entries).collect()}
    assert found == {"long": (1, 12), "rest": (1, 12), "repo1": (2, 2), "repo2": (2, 1), "later": (1, 3), "e1": (2, .5), "e2": (2, .5), "e3": (1, 1),
                     "total": (1, 1.5), "zero": (1, 0), "nobody": (1, 24)}


def test_a_repository_is_shared_by_all_programs_that_ever_named_it(spark):
    # All people, links and hours are made up for the test.
    hourly = spark.createDataFrame([(1, "q@x.org", "game", at(1), 1.0), (1, "q@x.org", "game", at(9), 1.0), (2, "s@x.org", "site", at(1), 0.5)],
                                   "editor_user_id long, first_email string, project_name string, activity_time timestamp, coding_hours double")
    url, other = "https://github.com/q/game", "https://github.com/s/site"
    claims = spark.createDataFrame([("A", "q@x.org", "game", "game", url, at(1)), ("B", "q@x.org", "unused", "game", url, None), ("C", "q@x.org", "game", "game", None, at(5)),
                                    ("A", "s@x.org", "site", "site", other, None), ("B", "s@x.org", "site", "site", None, None)],
                                   "program_name string, user_email string, editor_alias string, project_name string, code_url string, claim_start_ts timestamp")
    programs = spark.createDataFrame([("A", at(1, 0)), ("B", at(3)), ("C", None)], "program_name string, start_at timestamp")
    logged = spark.createDataFrame([(1, "hourly_log", None, "D", "Q@x.org", "game", url, at(20), 30.0), (2, "hourly_log", None, "D", None, "game", url, at(20), 2.0),
                                    (3, "presence", "commit_day", "E", "q@x.org", "game", url, at(20), 0.0)],
                                   "entry_id long, logging_method string, source_detail string, program_name string, user_email string, project_name string, code_url string, "
                                   "activity_hour timestamp, raw_hours_logged double")
    found = {(r["program_name"], r["person"], r["activity_hour"].day): (r["split"], r["credited_hours"]) for r in timelog.all_time_split_log(hourly, claims, programs, logged).collect()}
    # The game was handed in to A, B (without hours), D and E (without hours). B had not begun when the site was worked on, yet has its share.
    assert found == {("A", "q@x.org", 1): (4, .25), ("A", "q@x.org", 9): (4, .25), ("C", "q@x.org", 9): (2, .5), ("D", "q@x.org", 20): (4, 7.5), ("D", None, 20): (1, 2),
                     ("A", "s@x.org", 1): (2, .25)}


def test_shares_add_up_to_people_and_open_days_are_left_out(entries):
    log = timelog.credited_time_log(entries, as_of="2026-06-03")
    assert {r["activity_date"].day for r in log.collect()} == {1, 2}
    sums = {(r["activity_date"].day, r["program_name"]): round(r["n"], 6) for r in log.groupBy("activity_date", "program_name").agg(F.sum("dau").alias("n")).collect()}
    assert sums == {(1, "A"): 3, (1, "B"): 2, (2, "C"): 1}
    assert {r["activity_date"].day: round(r["n"], 6) for r in log.groupBy("activity_date").agg(F.sum("dau_deduped").alias("n")).collect()} == {1: 3, 2: 1}


def test_dashboard_counts_people_once_a_day(spark, entries):
    logged = spark.createDataFrame([("A", at(1)), ("B", at(3))], "program_name string, updated_at timestamp")
    rows = timelog.activity_dashboard(timelog.credited_time_log(entries), logged, as_of="2026-06-09").collect()
    found = {(r["activity_date"].day, r["program_name"]): r for r in rows}
    day = found[1, None]
    assert (day["active_users"], day["program_users"], day["active_programs"], day["hours"], day["days_before_latest"]) == (3, 5, 2, 29.0, 2)
    assert (found[1, "A"]["method_label"], found[1, "A"]["source_health"], found[1, "B"]["source_health"]) == ("Editor time + Custom time", "stale", "lagging")
    assert found[3, None]["is_latest"] and found[3, "B"]["active_users"] == 1


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_log_of_the_tables_counts_each_person_once_a_day(spark, folder, request):
    log = timelog.summer_time_log_job(spark, request.getfixturevalue(folder))
    days = log.groupBy("activity_date").agg(F.sum("dau_deduped").alias("shares"), F.count_distinct("person").alias("people"))
    assert log.count() > 0 and days.where("abs(coalesce(shares, 0) - people) > 0.000001").count() == 0
