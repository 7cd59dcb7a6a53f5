"""Activity: coding time from editor heartbeats, credit to programs, active users.

Heartbeats are editor pings. A beat's *gap* is the time since the same user's
previous beat, capped (120 s by default); gaps summed per user, project and
local hour give coding hours. Programs log time themselves as well; those
rows are capped, spread, split between programs sharing a repository and
weighted so that weights add up to distinct daily active people.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as T
from ..functions import time as TM
from ..operators.windows import capped_gaps
from ..sources.sinks import rebuilt_table

DEFAULT_TIMEOUT = 120.0


# ---------------------------------------------------------------- heartbeats

def coding_beats(heartbeats: DataFrame) -> DataFrame:
    """Valid coding beats: category exactly 'coding' and an epoch inside year 0..9999."""
    return (heartbeats
            .select("id", "user_id", "time", "category", "project", "language", "editor", "entity")
            .where((F.col("category") == "coding") & TM.epoch_valid("time"))
            .withColumn("seconds", TM.epoch_seconds("time"))
            .withColumn("ts", TM.epoch_instant("time")))


def normalize_heartbeat_epochs(heartbeats: DataFrame) -> DataFrame:
    """One row per distinct beat id with its epoch unit and instant (NULL when impossible)."""
    return (heartbeats.select("id", "time").dropDuplicates(["id"])
            .select("id", F.col("time").alias("time_raw"),
                    TM.epoch_unit("time").alias("unit"),
                    TM.epoch_instant("time").alias("ts")))


def beat_gaps(heartbeats: DataFrame, timeout: float = DEFAULT_TIMEOUT,
              bucket_seconds: int = 3600) -> DataFrame:
    """Valid coding beats, one per id, each with its capped gap (all beat columns kept)."""
    return capped_gaps(coding_beats(heartbeats), timeout=timeout, bucket_seconds=bucket_seconds)


def heartbeat_gaps(heartbeats: DataFrame, timeout: float = DEFAULT_TIMEOUT,
                   bucket_seconds: int = 3600) -> DataFrame:
    """Per valid coding beat: seconds since the user's previous beat, capped at ``timeout``."""
    return (beat_gaps(heartbeats, timeout, bucket_seconds)
            .select("id", "user_id", "ts", "project", "gap_seconds"))


def first_emails(email_addresses: DataFrame) -> DataFrame:
    """One row per editor user: the lower-cased address with the smallest email id."""
    return (email_addresses.groupBy("user_id")
            .agg(F.lower(F.min_by("email", "id")).alias("first_email"),
                 F.count(F.lit(1)).alias("email_count")))


def _sorted_list(col: str) -> F.Column:
    """Distinct non-NULL values sorted by code point, joined with ', '; NULL when none."""
    values = F.sort_array(F.collect_set(col))
    return F.when(F.size(values) > 0, F.array_join(values, ", "))


def _hours(seconds_sum, cap_one: bool) -> F.Column:
    hours = seconds_sum / F.lit(3600)
    if cap_one:
        hours = F.least(hours, F.lit(1))
    return F.round(hours, 2).cast("decimal(18,2)")


def hourly_project_activity(heartbeats: DataFrame, email_addresses: DataFrame,
                            zone: str = TM.REPORT_ZONE, timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    """Coding hours per user, project and local hour, at most 1.00, with value lists.

    The hour is the instant its local hour (in ``zone``) begins. Only groups
    whose gaps sum above 0 are kept. Languages, file base names and editors are
    distinct, sorted by code point and joined with ', '.
    """
    gaps = beat_gaps(heartbeats, timeout)
    hourly = (gaps
              .withColumn("activity_time", TM.local_hour_start("ts", zone))
              .withColumn("file", F.substring_index("entity", "/", -1))
              .groupBy("user_id", "project", "activity_time")
              .agg(F.sum(F.col("gap_seconds").cast("decimal(20,6)")).alias("_secs"),
                   _sorted_list("language").alias("languages_used"),
                   _sorted_list("file").alias("files_edited"),
                   _sorted_list("editor").alias("editors_used"))
              .where(F.col("_secs") > 0))
    return (hourly.join(first_emails(email_addresses).drop("email_count"), "user_id", "left")
            .select(F.col("user_id").alias("editor_user_id"), "first_email",
                    F.col("project").alias("project_name"), "activity_time",
                    _hours(F.col("_secs"), True).alias("coding_hours"),
                    "languages_used", "files_edited", "editors_used"))


def daily_coding_activity(heartbeats: DataFrame, email_addresses: DataFrame,
                          zone: str = TM.REPORT_ZONE, timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    """Coding hours and languages per user and local day; no cap; zero-hour days stay."""
    gaps = beat_gaps(heartbeats, timeout)
    daily = (gaps.withColumn("activity_date", TM.local_date("ts", zone))
             .groupBy("user_id", "activity_date")
             .agg(F.sum(F.col("gap_seconds").cast("decimal(20,6)")).alias("_secs"),
                  F.array_join(F.sort_array(F.collect_set("language")), ", ").alias("languages_used")))
    return (daily.join(first_emails(email_addresses).drop("email_count"), "user_id", "left")
            .select(F.col("user_id").alias("editor_user_id"), "activity_date",
                    _hours(F.col("_secs"), False).alias("coding_hours"),
                    "languages_used", "first_email"))


def approx_daily_active_users(heartbeats: DataFrame, zone: str = TM.REPORT_ZONE,
                              lg_k: int = 14) -> DataFrame:
    """Approximate distinct active editor users per local day (HyperLogLog sketch).

    Each day is one aggregation group with a fixed-size sketch, so a day's size
    never matters; repeated rows and the heaviest user count once by nature of
    the sketch. A sketch keeps 2 to the power ``lg_k`` registers: at 14 the
    relative standard error is about 0.7%, and small days come out exact.
    """
    beats = coding_beats(heartbeats)
    return (beats.groupBy(TM.local_date("ts", zone).alias("activity_date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("active_users_estimate")))


# ---------------------------------------------------------------- claims

def consolidate_claims(claims: DataFrame, junk_aliases=T.JUNK_ALIASES) -> DataFrame:
    """One claim per (program, normalised email, alias) across all claim sources.

    Earliest non-NULL start; least non-blank URL; least project name among rows
    with such a URL, else least overall. Junk aliases are dropped.
    """
    c = (claims
         .select("program_name", T.normalize_email("user_email").alias("user_email"),
                 T.alias_key("editor_alias").alias("editor_alias"),
                 "project_name", "code_url", "claim_start_ts")
         .where(F.col("editor_alias").isNotNull() & ~F.col("editor_alias").isin(*junk_aliases)))
    has_url = F.length(F.trim("code_url")) > 0
    return (c.groupBy("program_name", "user_email", "editor_alias")
            .agg(F.coalesce(F.min(F.when(has_url, F.col("project_name"))), F.min("project_name")).alias("project_name"),
                 F.min(F.when(has_url, F.col("code_url"))).alias("code_url"),
                 F.min("claim_start_ts").alias("claim_start_ts")))


def program_windows(programs: DataFrame) -> DataFrame:
    """(program_name, start_at, end_at_exclusive) of each program."""
    return programs.select("program_name", "start_at", "end_at_exclusive")


def activity_since_claims(hourly: DataFrame, claimed: DataFrame) -> DataFrame:
    """Hourly activity with each of ``claimed`` (from ``consolidate_claims``) whose project it is and whose first hour it isn't before.

    Every matching claim gives a row; this is an interval join, not a nearest match.
    """
    activity = (hourly.where(F.col("first_email").isNotNull())
                .withColumn("user_email", T.normalize_email("first_email"))
                .withColumn("alias", T.alias_key("project_name")))
    begun = claimed.withColumn("claim_hour", F.date_trunc("hour", "claim_start_ts")).withColumnRenamed("editor_alias", "alias").drop("project_name", "claim_start_ts")
    return (activity.join(begun, ["user_email", "alias"])
            .where(F.col("claim_hour").isNull() | (F.col("activity_time") >= F.col("claim_hour"))))


def claimed_activity(hourly: DataFrame, claims: DataFrame, programs: DataFrame) -> DataFrame:
    """Hourly activity with every claim that covers it inside the program's window: adds ``program_name``, ``user_email``, ``alias`` and ``code_url``."""
    claimed = consolidate_claims(claims).join(program_windows(programs), "program_name")
    t = F.col("activity_time")
    return activity_since_claims(hourly, claimed).where(
        (t >= F.col("start_at")) & (F.col("end_at_exclusive").isNull() | (t < F.col("end_at_exclusive"))))


def claimed_activity_hours(hourly: DataFrame, claims: DataFrame, programs: DataFrame) -> DataFrame:
    """Hourly activity credited to every program whose claim covers it, inside the program window."""
    return claimed_activity(hourly, claims, programs).select("program_name", "user_email", "editor_user_id", "project_name", "activity_time", "coding_hours")


# ---------------------------------------------------------------- logged time

def _logged(logged_time: DataFrame) -> DataFrame:
    return logged_time.withColumn("person", T.normalize_email("user_email"))


def cap_logged_hours(logged_time: DataFrame, cap: float = 24.0) -> DataFrame:
    """Hourly-log entries capped at 24 h, each program-person-UTC-day scaled down to 24 h."""
    rows = (_logged(logged_time)
            .where((F.col("logging_method") == "hourly_log") & (F.col("raw_hours_logged") > 0)
                   & F.col("person").isNotNull())
            .withColumn("_day", TM.utc_date("activity_hour")))
    capped = F.least(F.col("raw_hours_logged"), F.lit(cap).cast("decimal(18,6)"))
    w = Window.partitionBy("program_name", "person", "_day")
    rows = rows.withColumn("_capped", capped).withColumn("_total", F.sum("_capped").over(w))
    credited = F.when(F.col("_total") > cap, F.col("_capped") * F.lit(int(cap)) / F.col("_total")) \
        .otherwise(F.col("_capped"))
    return rows.select("entry_id", "program_name", F.col("person").alias("user_email"), "activity_hour",
                       F.round(credited, 4).cast("decimal(18,4)").alias("credited_hours"))


def spread_daily_totals(logged_time: DataFrame) -> DataFrame:
    """A daily total becomes 24 equal hourly rows of its UTC date, rounded to 6 places."""
    rows = (_logged(logged_time)
            .where((F.col("logging_method") == "daily_total") & (F.col("raw_hours_logged") > 0)))
    day_start = F.to_timestamp(TM.utc_date("activity_hour"))
    return (rows.withColumn("_h", F.explode(F.sequence(F.lit(0), F.lit(23))))
            .select("entry_id",
                    F.timestamp_add("HOUR", F.col("_h"), day_start).alias("activity_hour"),
                    "program_name", F.col("person").alias("user_email"),
                    F.round(F.col("raw_hours_logged") / F.lit(24), 6).cast("decimal(18,6)").alias("hours")))


def headcount_shares(rows: DataFrame) -> DataFrame:
    """Add ``dau`` and ``dau_deduped`` to rows with ``person``, ``activity_date``, ``program_name`` and hours ``_hrs``; no person is null."""
    # The (person, day) window goes first: the (person, day, program) window then
    # reuses its partitioning, so the table is shuffled once.
    pd_ = Window.partitionBy("person", "activity_date")
    ppd = Window.partitionBy("person", "activity_date", "program_name")
    # Spark column names are case-insensitive, so the helper names differ in letters.
    rows = (rows.withColumn("_person_hrs", F.sum("_hrs").over(pd_))
            .withColumn("_programs", F.size(F.collect_set("program_name").over(pd_)))
            .withColumn("_program_hrs", F.sum("_hrs").over(ppd))
            .withColumn("_rows", F.count(F.lit(1)).over(ppd)))
    dau = (F.when(F.col("_program_hrs") > 0, F.col("_hrs") / F.col("_program_hrs"))
           .otherwise(1.0 / F.col("_rows")))
    dedup = (F.when(F.col("_person_hrs") > 0, F.col("_hrs") / F.col("_person_hrs"))
             .otherwise((1.0 / F.col("_programs")) / F.col("_rows")))
    return rows.withColumn("dau", dau).withColumn("dau_deduped", dedup).drop("_person_hrs", "_programs", "_program_hrs", "_rows")


def fractional_headcount(logged_time: DataFrame, zone: str = TM.REPORT_ZONE) -> DataFrame:
    """Each logged row's share of a daily active person, within a program and across programs.

    ``dau`` sums to distinct people per program-day and ``dau_deduped`` to
    distinct people per day. Rows without hours share a person equally. Rows
    without a person have no share, and pass by the windows.
    """
    every = (_logged(logged_time)
            .where(F.col("raw_hours_logged").isNotNull() & (F.col("raw_hours_logged") >= 0))
            .withColumn("activity_date", TM.local_date("activity_hour", zone))
            .withColumn("_hrs", F.col("raw_hours_logged").cast("double")))
    known = F.col("person").isNotNull()
    no_share = F.lit(None).cast("double")
    nobody = every.where(~known).select("entry_id", "program_name", F.col("person").alias("user_email"), "activity_date",
                                        no_share.alias("dau"), no_share.alias("dau_deduped"))
    rows = headcount_shares(every.where(known))
    return rows.select("entry_id", "program_name", F.col("person").alias("user_email"), "activity_date", "dau", "dau_deduped").unionByName(nobody)


def daily_active_users(logged_time: DataFrame, zone: str = TM.REPORT_ZONE) -> DataFrame:
    """Exact distinct active people per (local day, program), and per day over all programs.

    Rows are first reduced to distinct (day, program, person), which is also the
    map-side combine for the distinct count; the all-programs row comes from a
    grouping set over the same reduced rows.
    """
    people = (_logged(logged_time)
              .where((F.col("raw_hours_logged") > 0) & F.col("person").isNotNull())
              .select(TM.local_date("activity_hour", zone).alias("activity_date"), "program_name", "person")
              .distinct())
    return (people.groupingSets([["activity_date", "program_name"], ["activity_date"]],
                                "activity_date", "program_name")
            .agg(F.count_distinct("person").alias("active_users"))
            .select("activity_date", "program_name", "active_users"))


def split_logged_credit(logged_time: DataFrame) -> DataFrame:
    """Divide logged hours among programs sharing a person's repository that UTC day."""
    rows = (_logged(logged_time)
            .where((F.col("raw_hours_logged") > 0) & F.col("user_email").isNotNull())
            .withColumn("_repo", T.overlap_key("code_url"))
            .withColumn("_day", TM.utc_date("activity_hour")))
    w = Window.partitionBy("person", "_repo", "_day")
    shared = F.sort_array(F.collect_set("program_name").over(w))
    programs = F.when(F.col("_repo").isNull(), F.array("program_name")).otherwise(shared)
    rows = rows.withColumn("programs", programs).withColumn("factor", F.size("programs").cast("int"))
    return rows.select("entry_id", "program_name", "factor", "programs",
                       F.round(F.col("raw_hours_logged") / F.col("factor"), 4)
                       .cast("decimal(18,4)").alias("credited_hours"))


def program_hour_shares(logged_time: DataFrame) -> DataFrame:
    """Each program's share of all program-logged hours per UTC day."""
    per = (logged_time.where(F.col("raw_hours_logged") > 0)
           .groupBy(TM.utc_date("activity_hour").alias("activity_date"), "program_name")
           .agg(F.sum("raw_hours_logged").cast("decimal(18,6)").alias("hours")))
    total = F.sum("hours").over(Window.partitionBy("activity_date"))
    return per.withColumn("share", F.when(total == 0, None)
                          .otherwise(F.col("hours").cast("double") / total.cast("double")))


def normalize_emails(email_addresses: DataFrame) -> DataFrame:
    """Each stored address with its person key (see ``text.normalize_email``)."""
    return email_addresses.select("id", "user_id", "email",
                                  T.normalize_email("email").alias("email_normalized"))


def repo_keys(claims: DataFrame, host: str = "github.example.com") -> DataFrame:
    """Distinct claimed repository URLs with their overlap key, owner/repo key and root check."""
    urls = claims.select("code_url").where(F.col("code_url").isNotNull()).distinct()
    return urls.select("code_url", T.overlap_key("code_url", blank_is_null=False).alias("overlap_key"),
                       T.repo_key("code_url", host).alias("repo_key"),
                       T.is_repo_root("code_url", host).alias("is_repo_root"))


def monthly_active_people(hourly: DataFrame, logged_time: DataFrame, zone: str = TM.REPORT_ZONE) -> DataFrame:
    """People active per local month, by source and in 'all': new, kept from the month before, returned after a gap, and lost since then.

    ``hourly`` comes from ``hourly_project_activity`` (source 'editor'); 'logged' are hours that programs log. Each source has a row for every month from its first to its last.
    """
    def people(rows: DataFrame, source: str, address: str, at: str) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), F.nullif(T.normalize_email(address), F.lit("")).alias("person"), F.trunc(TM.local_date(at, zone), "month").alias("month"))

    each = people(hourly, "editor", "first_email", "activity_time").union(
        people(logged_time.where("raw_hours_logged > 0"), "logged", "user_email", "activity_hour")).where("person IS NOT NULL").distinct()
    active = each.union(each.select(F.lit("all").alias("source"), "person", "month").distinct())
    own = Window.partitionBy("source", "person").orderBy("month")
    seen = active.select("source", "month", F.lag("month").over(own).alias("before"), F.lead("month").over(own).alias("after"))
    kept = F.col("before") == F.add_months("month", -1)
    counts = seen.groupBy("source", "month").agg(F.count(F.lit(1)).alias("active_people"), F.count_if(F.col("before").isNull()).alias("new_people"),
                                                 F.count_if(kept).alias("kept_people"), F.count_if(~kept).alias("returned_people"))
    following = F.add_months("month", 1)
    lost = seen.where(F.col("after").isNull() | (F.col("after") != following)).groupBy("source", following.alias("month")).agg(F.count(F.lit(1)).alias("lost_people"))
    months = counts.groupBy("source").agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.join(counts, ["source", "month"], "left").join(lost, ["source", "month"], "left").na.fill(0)


# ---------------------------------------------------------------- jobs over a folder of raw tables

def _read(spark, root, name):
    from ..sources.tables import read_table
    return read_table(spark, root, name)


def hourly_project_activity_job(spark, root: str) -> DataFrame:
    return hourly_project_activity(_read(spark, root, "heartbeats"), _read(spark, root, "email_addresses"))


def daily_coding_activity_job(spark, root: str) -> DataFrame:
    return daily_coding_activity(_read(spark, root, "heartbeats"), _read(spark, root, "email_addresses"))


def heartbeat_gaps_job(spark, root: str) -> DataFrame:
    return heartbeat_gaps(_read(spark, root, "heartbeats"))


def normalize_heartbeat_epochs_job(spark, root: str) -> DataFrame:
    return normalize_heartbeat_epochs(_read(spark, root, "heartbeats"))


def approx_daily_active_users_job(spark, root: str) -> DataFrame:
    return approx_daily_active_users(_read(spark, root, "heartbeats"))


def first_email_per_user_job(spark, root: str) -> DataFrame:
    return first_emails(_read(spark, root, "email_addresses"))


def normalize_emails_job(spark, root: str) -> DataFrame:
    return normalize_emails(_read(spark, root, "email_addresses"))


def consolidate_claims_job(spark, root: str) -> DataFrame:
    return consolidate_claims(_read(spark, root, "program_claims"))


def repo_keys_job(spark, root: str) -> DataFrame:
    return repo_keys(_read(spark, root, "program_claims"))


def claimed_activity_hours_job(spark, root: str) -> DataFrame:
    hourly = hourly_project_activity_job(spark, root)
    return claimed_activity_hours(hourly, _read(spark, root, "program_claims"), _read(spark, root, "programs"))


def cap_logged_hours_job(spark, root: str) -> DataFrame:
    return cap_logged_hours(_read(spark, root, "logged_time"))


def spread_daily_totals_job(spark, root: str) -> DataFrame:
    return spread_daily_totals(_read(spark, root, "logged_time"))


def fractional_headcount_job(spark, root: str) -> DataFrame:
    return fractional_headcount(_read(spark, root, "logged_time"))


def daily_active_users_job(spark, root: str) -> DataFrame:
    return daily_active_users(_read(spark, root, "logged_time"))


def split_logged_credit_job(spark, root: str) -> DataFrame:
    return split_logged_credit(_read(spark, root, "logged_time"))


def program_hour_shares_job(spark, root: str) -> DataFrame:
    return program_hour_shares(_read(spark, root, "logged_time"))


def hourly_activity_table_job(spark, root: str) -> DataFrame:
    """Rebuild the hourly activity table."""
    return rebuilt_table(hourly_project_activity_job(spark, root), "hourly_project_activity")


def daily_activity_table_job(spark, root: str) -> DataFrame:
    """Rebuild the daily activity table."""
    return rebuilt_table(daily_coding_activity_job(spark, root), "daily_coding_activity")


def monthly_active_people_job(spark, root: str) -> DataFrame:
    return monthly_active_people(hourly_project_activity_job(spark, root), _read(spark, root, "logged_time"))
