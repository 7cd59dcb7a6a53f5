"""Identity bridge, first touch, journey stages and referral scores, on made-up people."""

from __future__ import annotations

import datetime as dt

from spark_marts.plans import people

START = dt.datetime(2026, 6, 1)
EVENTS = "email string, event_at timestamp, event string, source string"


def later(**gap):
    return START + dt.timedelta(**gap)


def test_list_ids_lead_to_the_smallest_email_or_a_stable_key(spark):
    contacts = spark.createDataFrame([("usr_000000000007",), ("usr_000000000007",), ("usr_000000000008",), ("odd",), ("",), (None,)], "user_id string")
    emails = spark.createDataFrame([(7, "B@x.org"), (7, "a+news@x.org")], "user_id long, email string")
    assert {tuple(r) for r in people.bridge_identity(contacts, emails).collect()} == {
        ("usr_000000000007", 7, "a@x.org", True), ("usr_000000000008", None, "mailing_list:usr_000000000008", False), ("odd", None, "mailing_list:odd", False)}


def test_first_touch_prefers_telling_events_close_to_the_first(spark):
    events = spark.createDataFrame([
        ("a", START, "accountCreated", "editor_accounts"), ("a", later(days=29), "claimed:X", "claims:form"), ("a", later(days=31), "signedUp", "mailing_list"),
        ("b", START, "claimed:X", "claims:form"), ("b", later(hours=23), "signedUp", "mailing_list"), ("b", later(hours=24), "workshopAttended", "mailing_list"),
        ("c", START, "lastEmailOpened", "mailing_list"), ("c", START, "other", "unheard"),
        ("d", START, "claimed:Y", "claims:form"), ("d", START, "claimed:X", "claims:form")], EVENTS)
    found = {r["email"]: (r["first_event"], r["reason"]) for r in people.first_touch(events).collect()}
    assert found == {"a": ("claimed:X", "source_priority_within_30_days"), "b": ("signedUp", "source_priority_within_1_day"), "c": ("lastEmailOpened", "first_event"), "d": ("claimed:X", "first_event")}


def test_a_shared_repository_is_one_project_in_all(spark):
    claims = spark.createDataFrame([("a@x", "https://h/r"), ("A@x", "https://h/r.git"), ("b@x", "https://h/r"), ("b@x", "https://h/s"), ("c@x", ""), (None, "https://h/r")], "user_email string, code_url string")
    assert {tuple(r) for r in people.project_weights(claims).collect()} == {("a@x", 0.5), ("b@x", 1.5)}


def test_stages_need_all_main_stages_before_them(spark):
    stages = (("one", "f1", True), ("aside", "f2", False), ("two", "f3", True), ("three", "f4", True))
    facts = spark.createDataFrame([("all", True, True, True, True), ("no_aside", True, False, True, True), ("gap", True, True, False, True), ("none", False, True, True, True)],
                                  "email string, f1 boolean, f2 boolean, f3 boolean, f4 boolean")
    found = {}
    for r in people.funnel_stages(facts, stages).collect():
        found.setdefault(r["email"], []).append(r["stage"])
    assert found == {"all": ["one", "aside", "two", "three"], "no_aside": ["one", "two", "three"], "gap": ["one", "aside"]}


def test_referrals_count_capped_hours_of_people_a_program_brought(spark):
    programs = spark.createDataFrame([("p1", "Sun Dial", None), ("p2", "Moth", "MM"), ("p3", "Empty", None)], "program_id string, program_name string, referral_override string")
    contacts = spark.createDataFrame([
        ("a@x", "sundialSignup", "2026-05-01"), ("a@x", "mothSignup", "2026-05-02"),  # only the earliest counts
        ("b@x", "SUNDIAL", "2026-05-01"), ("b+y@x", "mm-poster", "2026-05-01"),         # equally early: both
        ("c@x", "sundialSignup", "2026-05-01"), ("d@x", None, "2026-05-01"), ("e@x", "website", "2026-05-01")], "email string, source string, created_at string")
    claimed = spark.createDataFrame([("Sun Dial", "a@x", START, 25.0), ("Moth", "a@x", START, 9.0), ("Sun Dial", "b@x", START, 3.0), ("Moth", "b@x", dt.datetime(2026, 4, 1), 5.0)],
                                    "program_name string, user_email string, activity_time timestamp, coding_hours double")
    assert {(r["program_id"], r["people"], r["score"]) for r in people.referral_score(programs, contacts, claimed).collect()} == {("p1", 3, 1.3), ("p2", 1, 0.0), ("p3", 0, 0.0)}


def test_profiles_and_stages_of_odd_tables_have_one_row_each(spark, odd_dir):
    profiles = people.first_touch_profiles_job(spark, odd_dir)
    assert profiles.count() == profiles.select("email").distinct().count() > 0
    stages = people.funnel_stages_job(spark, odd_dir)
    assert stages.count() == stages.select("email", "stage").distinct().count() > 0
