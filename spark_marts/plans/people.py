"""Who people are and how they came: identity bridge, first touch, journey stages and referrals.

People are told apart by their normalised email.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import text as T
from ..functions import time as TM
from ..operators.windows import best_row
from ..sources.tables import read_table
from .activity import claimed_activity_hours, coding_beats, consolidate_claims, hourly_project_activity
from .contacts import fuzz_point, referral_keys, unified_events

# How much an event says about where a person came from; the smallest number wins. Sources, then single events that differ from their source.
SOURCE_PRIORITIES = {"mailing_list": 10, "claims": 20, "editor_accounts": 40}
EVENT_PRIORITIES = {("mailing_list", "lastEmailOpened"): 90, ("mailing_list", "workshopAttended"): 5}
DEFAULT_PRIORITY = 100

# An account's creation says little by itself, so what follows within this many days may explain it; other events have one day.
ACCOUNT_SOURCE, ACCOUNT_DAYS = "editor_accounts", 30

REFERRALS_SINCE = "2026-05-01"
MAX_REFERRAL_HOURS = 10
QUARTER_HOUR = 0.25


# ---------------------------------------------------------------- identity

def bridge_identity(contacts: DataFrame, email_addresses: DataFrame) -> DataFrame:
    """Each mailing-list user id with its editor account and one stable person key.

    'usr_000000004242' is editor account 4242, whose person is its smallest normalised email. Without such an
    account the key is the user id under its source's name, so the person stays the same in every run.
    """
    emails = (email_addresses.select(F.col("user_id").alias("account_id"), T.normalize_email("email").alias("email")).where(F.trim("email") != "")
              .groupBy("account_id").agg(F.min("email").alias("email")))
    ids = contacts.select(F.col("user_id").alias("list_id")).where(F.trim("user_id") != "").distinct()
    return (ids.withColumn("account_id", _account_id(F.col("list_id"))).join(emails, "account_id", "left")
            .select("list_id", F.when(F.col("email").isNotNull(), F.col("account_id")).alias("account_id"),
                    F.coalesce("email", F.concat(F.lit("mailing_list:"), F.col("list_id"))).alias("person"), F.col("email").isNotNull().alias("is_matched")))


def _account_id(list_id: Column) -> Column:
    return F.regexp_extract(list_id, r"^usr_(\d+)$", 1).try_cast("bigint")


def event_priority(source: Column, event: Column) -> tuple[Column, Column]:
    """Priority of an event and what set it: 'event', 'source' or 'default'. A source's name ends at its first colon."""
    name = F.substring_index(source, ":", 1)
    priority, reason = F.lit(DEFAULT_PRIORITY), F.lit("default")
    for known, value in SOURCE_PRIORITIES.items():
        priority, reason = F.when(name == known, value).otherwise(priority), F.when(name == known, "source").otherwise(reason)
    for (known, single), value in EVENT_PRIORITIES.items():
        fits = (name == known) & (event == single)
        priority, reason = F.when(fits, value).otherwise(priority), F.when(fits, "event").otherwise(reason)
    return priority, reason


def event_priorities(events: DataFrame) -> DataFrame:
    """Every kind of event seen, how often, and its priority."""
    priority, reason = event_priority(F.col("source"), F.col("event"))
    return events.groupBy("source", "event").count().select("source", "event", F.col("count").alias("events"), priority.alias("priority"), reason.alias("set_by"))


def first_touch(events: DataFrame) -> DataFrame:
    """Per person the event that best says where they came from, and why it was chosen.

    Candidates are the person's first event and all within a day of it, or within 30 days if it only created an account. The best
    priority wins, then the earliest. One shuffle by person does for all steps.
    """
    priority, reason = event_priority(F.col("source"), F.col("event"))
    first = F.min(F.struct("event_at", "source", "event")).over(Window.partitionBy("email"))
    from_account = F.col("first.source") == ACCOUNT_SOURCE
    until = F.when(from_account, F.timestamp_add("DAY", F.lit(ACCOUNT_DAYS), F.col("first.event_at"))).otherwise(F.timestamp_add("DAY", F.lit(1), F.col("first.event_at")))
    near = events.withColumn("first", first).where(F.col("event_at") < until)
    best = near.groupBy("email").agg(F.min(F.struct(priority.alias("priority"), "event_at", "source", "event", reason.alias("set_by"))).alias("b"), F.first("first").alias("first"))
    is_first = (F.col("b.event_at") == F.col("first.event_at")) & (F.col("b.source") == F.col("first.source")) & (F.col("b.event") == F.col("first.event"))
    why = F.when(is_first, "first_event").otherwise(F.concat("b.set_by", F.lit("_priority_within_"), F.when(from_account, f"{ACCOUNT_DAYS}_days").otherwise("1_day")))
    return best.select("email", F.col("b.event").alias("first_event"), F.col("b.source").alias("first_source"), F.col("b.event_at").alias("first_event_at"), why.alias("reason"))


def project_weights(claims: DataFrame) -> DataFrame:
    """Projects per person; a repository that several people claim is shared equally among them."""
    owned = claims.select(T.normalize_email("user_email").alias("email"), T.overlap_key("code_url").alias("repository")).where("email IS NOT NULL AND repository IS NOT NULL").distinct()
    people = owned.groupBy("repository").count()
    return owned.join(people, "repository").groupBy("email").agg(F.sum(1 / F.col("count")).alias("weighted_projects"))


def first_touch_profiles(events: DataFrame, contacts: DataFrame, claims: DataFrame) -> DataFrame:
    """One row per person seen anywhere: newest profile, first touch with its reason, weighted projects and a blurred location."""
    known = contacts.withColumn("_email", T.normalize_email("email")).where(F.trim("_email") != "")
    profiles = best_row(known, ["_email"], [F.col("updated_at").desc_nulls_last(), F.col("email")])
    latitude, longitude = fuzz_point(F.col("latitude"), F.col("longitude"), F.col("_email"))
    profiles = profiles.select(F.col("_email").alias("email"), "first_name", "last_name", F.col("address_country").alias("country"), (F.lower(F.trim("subscribed")) == "true").alias("subscribed"),
                               latitude.alias("fuzzed_latitude"), longitude.alias("fuzzed_longitude"))
    return (profiles.join(first_touch(events), "email", "full").join(project_weights(claims), "email", "left")
            .withColumn("reason", F.coalesce("reason", F.lit("no_event"))).fillna(0.0, ["weighted_projects"]))


# ---------------------------------------------------------------- journey

# Stages in order: name, fact column, and whether later stages need it.
STAGES = (
    ("listed", "listed", True), ("subscribed", "subscribed", False), ("signed_up", "signed_up", True), ("known_before_sign_up", "known_before", False),
    ("claimed_project", "claimed", True), ("gave_repository", "gave_repository", False), ("linked_editor", "linked_editor", True), ("sent_heartbeat", "sent_heartbeat", True),
    ("coded_on_claimed_project", "coded_on_claim", True), ("grant_after_sign_up", "grant_after", False), ("logged_quarter_hour", "logged_time", True),
    ("wrote_journal", "wrote_journal", False), ("shipped", "shipped", True), ("ship_approved", "ship_approved", True), ("in_project_database", "in_database", True),
)


def person_facts(contacts: DataFrame, claims: DataFrame, logged_time: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """One row of yes-or-no facts per mailing-list person; each source is reduced to people before it is joined."""
    def moment(name: str) -> Column:
        return F.min(TM.parse_iso_temporal(F.col(name)))

    people = contacts.withColumn("email", T.normalize_email("email")).where(F.trim("email") != "")
    signed, grant = moment("signed_up_at"), moment("hardware_grant_approved_at")
    listed = people.groupBy("email").agg(
        F.lit(True).alias("listed"), F.max(F.lower(F.trim("subscribed")) == "true").alias("subscribed"), signed.isNotNull().alias("signed_up"), (moment("created_at") < signed).alias("known_before"),
        # A grant within an hour of signing up was there before.
        (grant > F.timestamp_add("HOUR", F.lit(1), signed)).alias("grant_after"), moment("summer_ship_approved_at").isNotNull().alias("ship_approved"))
    claimed = claims.withColumn("email", T.normalize_email("user_email")).where("email IS NOT NULL").groupBy("email").agg(
        F.lit(True).alias("claimed"), F.max(F.trim("code_url") != "").alias("gave_repository"), F.max(F.col("source_system") == "ship_form").alias("shipped"),
        F.max(F.col("source_system") == "project_db").alias("in_database"))
    linked = consolidate_claims(claims).where("user_email IS NOT NULL").select(F.col("user_email").alias("email"), F.col("editor_alias").alias("alias")).distinct()
    logged = logged_time.withColumn("email", T.normalize_email("user_email")).where("email IS NOT NULL").groupBy("email").agg(
        (F.sum("raw_hours_logged") >= QUARTER_HOUR).alias("logged_time"), F.max(F.col("source_detail") == "journal").alias("wrote_journal"))
    accounts = people.select("email", _account_id(F.col("user_id")).alias("user_id")).where("user_id IS NOT NULL").distinct()
    coded = coding_beats(heartbeats).select("user_id", T.alias_key("project").alias("alias")).distinct().join(accounts, "user_id")
    on_claim = linked.withColumn("_hit", F.lit(True))
    beats = coded.join(on_claim, ["email", "alias"], "left").groupBy("email").agg(F.lit(True).alias("sent_heartbeat"), F.max(F.coalesce("_hit", F.lit(False))).alias("coded_on_claim"))
    aliases = linked.groupBy("email").agg(F.lit(True).alias("linked_editor"))
    facts = listed
    for part in (claimed, aliases, logged, beats):
        facts = facts.join(part, "email", "left")
    return facts.fillna(False)


def funnel_stages(facts: DataFrame, stages: Sequence[tuple[str, str, bool]] = STAGES) -> DataFrame:
    """One row per person and stage reached. A stage needs all main stages before it; the order of events in time isn't looked at."""
    gate, reached = F.lit(True), []
    for order, (name, fact, main) in enumerate(stages, 1):
        here = gate & F.col(fact)
        reached.append(F.when(here, F.struct(F.lit(order).alias("stage_order"), F.lit(name).alias("stage"), F.lit(main).alias("is_main"))))
        gate = here if main else gate
    return facts.select("email", F.inline(F.filter(F.array(*reached), lambda s: s.isNotNull())))


# ---------------------------------------------------------------- referrals

def referral_score(programs: DataFrame, contacts: DataFrame, claimed: DataFrame, since: str = REFERRALS_SINCE) -> DataFrame:
    """Per program, people it brought, and their hours in it: at most 10 a person, in tens.

    A program brought those whose earliest mailing-list entries (all, if several are equally early) have a sign-up source that starts with one of its keys.
    ``claimed`` has the credited hours of ``claimed_activity_hours``.
    """
    entries = contacts.select(T.normalize_email("email").alias("email"), F.lower("source").alias("source"), TM.parse_iso_temporal(F.col("created_at")).alias("at")).where("email IS NOT NULL AND at IS NOT NULL")
    earliest = entries.withColumn("_first", F.min("at").over(Window.partitionBy("email"))).where("at = _first AND source IS NOT NULL").select("email", "source").distinct()
    keys = programs.select("program_id", "program_name", F.explode(referral_keys(F.col("program_name"), F.col("referral_override"))).alias("key"))
    # Each source offers its beginnings of the lengths in use, which are few, so that keys are found by equality.
    lengths = keys.select(F.length("key").alias("n")).distinct().agg(F.collect_list("n").alias("lengths"))
    starts = earliest.crossJoin(F.broadcast(lengths)).select("email", F.explode(F.transform(F.filter("lengths", lambda n: n <= F.length("source")), lambda n: F.substring(F.col("source"), F.lit(1), n))).alias("key"))
    brought = starts.join(keys, "key").select("program_id", "program_name", "email").distinct()
    hours = claimed.where(F.col("activity_time") >= F.lit(since).cast("timestamp")).groupBy("program_name", F.col("user_email").alias("email")).agg(F.sum("coding_hours").cast("double").alias("hours"))
    scores = brought.join(hours, ["program_name", "email"], "left").groupBy("program_id").agg(
        F.count(F.lit(1)).alias("people"), F.sum(F.least(F.coalesce("hours", F.lit(0.0)), F.lit(float(MAX_REFERRAL_HOURS)))).alias("_hours"))
    return programs.select("program_id", "program_name").join(scores, "program_id", "left").select(
        "program_id", "program_name", F.coalesce("people", F.lit(0)).alias("people"), F.round(F.coalesce("_hours", F.lit(0.0)) / MAX_REFERRAL_HOURS, 2).alias("score"))


# ---------------------------------------------------------------- directory

ROLES = {"Member": "member", "Teacher": "educator", "Parent": "guardian"}
COUNTRIES = {"AU": "Australia", "BR": "Brazil", "CA": "Canada", "DE": "Germany", "FR": "France", "GB": "United Kingdom",
             "IN": "India", "JP": "Japan", "NG": "Nigeria", "PH": "Philippines", "US": "United States"}


def decoded(code: Column, labels: dict[str, str], default: str) -> Column:
    """The label of a code, or ``default`` for unknown, blank and null codes."""
    return F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for pair in labels.items() for x in pair]), F.trim(code)), F.lit(default))


def decode_dimensions(contacts: DataFrame) -> DataFrame:
    """Contacts with readable role and country in place of the export's codes."""
    return contacts.select("email", F.col("user_id").alias("list_id"), decoded(F.col("user_group"), ROLES, "unknown").alias("role"),
                           decoded(F.upper("address_country"), COUNTRIES, "elsewhere or unknown").alias("country"))


def member_directory(contacts: DataFrame, email_addresses: DataFrame) -> DataFrame:
    """One row per mailing-list user id: newest email, role and subscription, and when the person was first seen.

    First seen is the earliest of joining the list, signing up, attending a workshop and creating an editor account.
    """
    dates = [TM.parse_iso_temporal(F.col(c)) for c in ("created_at", "signed_up_at", "workshop_attended_at")]
    rows = contacts.where(F.trim("user_id") != "").select(F.col("user_id").alias("list_id"), F.struct(
        TM.parse_iso_temporal(F.col("updated_at")).alias("at"), "email", decoded(F.col("user_group"), ROLES, "unknown").alias("role"),
        F.coalesce(F.lower(F.trim("subscribed")) == "true", F.lit(False)).alias("subscribed")).alias("newest"), F.least(*dates).alias("seen"))
    members = rows.groupBy("list_id").agg(F.max("newest").alias("newest"), F.min("seen").alias("seen")).withColumn("account_id", _account_id(F.col("list_id")))
    accounts = email_addresses.groupBy(F.col("user_id").alias("account_id")).agg(F.min("created_at").alias("opened"))
    return members.join(accounts, "account_id", "left").select("list_id", "newest.email", "newest.role", "newest.subscribed", F.least("seen", "opened").alias("first_seen_at"))


# ---------------------------------------------------------------- jobs over a folder of raw tables

def decode_dimensions_job(spark: SparkSession, root: str) -> DataFrame:
    return decode_dimensions(read_table(spark, root, "audience_export"))


def member_directory_job(spark: SparkSession, root: str) -> DataFrame:
    return member_directory(read_table(spark, root, "audience_export"), read_table(spark, root, "email_addresses"))


def _events(spark: SparkSession, root: str) -> DataFrame:
    return unified_events(*[read_table(spark, root, t) for t in ("audience_export", "email_addresses", "program_claims")])


def bridge_identity_job(spark: SparkSession, root: str) -> DataFrame:
    return bridge_identity(read_table(spark, root, "audience_export"), read_table(spark, root, "email_addresses"))


def event_priorities_job(spark: SparkSession, root: str) -> DataFrame:
    return event_priorities(_events(spark, root))


def first_touch_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    return first_touch_profiles(_events(spark, root), read_table(spark, root, "audience_export"), read_table(spark, root, "program_claims"))


def funnel_stages_job(spark: SparkSession, root: str) -> DataFrame:
    return funnel_stages(person_facts(*[read_table(spark, root, t) for t in ("audience_export", "program_claims", "logged_time", "heartbeats")]))


def referral_score_job(spark: SparkSession, root: str) -> DataFrame:
    programs = read_table(spark, root, "programs")
    hourly = hourly_project_activity(read_table(spark, root, "heartbeats"), read_table(spark, root, "email_addresses"))
    return referral_score(programs, read_table(spark, root, "audience_export"), claimed_activity_hours(hourly, read_table(spark, root, "program_claims"), programs))
