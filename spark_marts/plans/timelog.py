"""One credited log of everyone's hours in all programs, and the activity dashboard built on it.

Hours come from editor activity that a program claim covers, from hourly logs,
from daily totals and from presence marks. The log says how many hours of each
row count, and which share of a daily active person the row stands for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import text as T
from ..functions import time as TM
from ..sources.tables import read_table
from .activity import activity_since_claims, claimed_activity, consolidate_claims, headcount_shares, hourly_project_activity

AS_OF = "2026-09-01"
MAX_DAILY_HOURS = 24
# Details of logs where a row without hours still shows that someone was active.
COUNTED_WITHOUT_HOURS = ("commit_day", "hardware_build")
CHART_DAYS = 45
# A program's logs are lagging, then stale, when not updated for this many hours.
LAGGING_HOURS, STALE_HOURS = 48, 168

METHOD_LABELS = {"editor": "Editor time", "hourly_log": "Custom time", "daily_total": "Daily totals", "presence": "Presence"}


def time_entries(claimed: DataFrame, logged_time: DataFrame) -> DataFrame:
    """Claimed editor hours and logged time in one shape; a daily total is spread over the 24 hours of its UTC date."""
    claimed = claimed.select(
        F.lit("editor").alias("method"), F.concat_ws(":", "editor_user_id", "alias").alias("source_id"), "program_name", F.col("user_email").alias("person"),
        "project_name", "alias", T.overlap_key("code_url").alias("repository"), F.col("activity_time").alias("activity_hour"), F.col("coding_hours").cast("double").alias("raw_hours"))
    hours = F.col("raw_hours_logged").cast("double")
    daily = F.coalesce((F.col("logging_method") == "daily_total") & (hours > 0), F.lit(False))
    start = F.when(daily, F.to_timestamp(TM.utc_date("activity_hour"))).otherwise(F.col("activity_hour"))
    logged = (logged_time.where((hours > 0) | ((hours == 0) & F.col("source_detail").isin(*COUNTED_WITHOUT_HOURS)))
              .select(F.col("logging_method").alias("method"), F.col("entry_id").cast("string").alias("source_id"), "program_name", T.normalize_email("user_email").alias("person"),
                      "project_name", F.lit(None).cast("string").alias("alias"), T.overlap_key("code_url").alias("repository"), start.alias("_start"),
                      F.when(daily, hours / 24).otherwise(hours).alias("raw_hours"),
                      F.explode(F.sequence(F.lit(0), F.when(daily, F.lit(23)).otherwise(F.lit(0)))).alias("_h"))
              .withColumn("activity_hour", F.timestamp_add("HOUR", F.col("_h"), F.col("_start"))).drop("_h", "_start"))
    return claimed.unionByName(logged)


def credited_hours(entries: DataFrame) -> DataFrame:
    """Add ``split`` and ``credited_hours`` to ``time_entries``.

    Editor and hourly rows of one person, program and UTC day are scaled down to 24 hours. They are then divided by ``split``, the number of
    programs that get credit for the same work: the same repository on that day, or the same editor project in the same hour. Daily totals and presence marks count in full, and so do rows without a person, at most 24 hours each.
    """
    shared = F.col("method").isin("editor", "hourly_log") & F.col("person").isNotNull()
    raw = F.least(F.col("raw_hours"), F.lit(float(MAX_DAILY_HOURS)))
    others = entries.where(~shared).withColumn("split", F.lit(1)).withColumn("credited_hours", raw)
    # Every window of a day holds person and day, so the rows are shuffled once for all of them.
    rows = entries.where(shared).withColumn("_day", TM.utc_date("activity_hour")).repartition("person", "_day")
    total = F.sum(raw).over(Window.partitionBy("person", "_day", "program_name"))

    def programs(*keys: str) -> Column:
        return F.size(F.collect_set("program_name").over(Window.partitionBy("person", *keys)))

    rows = (rows.withColumn("_capped", raw * F.least(F.lit(1.0), F.lit(float(MAX_DAILY_HOURS)) / F.greatest(total, F.lit(1.0))))
            .withColumn("_by_alias", F.when(F.col("alias").isNotNull(), programs("_day", "alias", "activity_hour")))
            .withColumn("_by_repository", F.when(F.col("repository").isNotNull(), programs("_day", "repository"))))
    split = F.greatest(F.lit(1), "_by_alias", "_by_repository")
    return rows.withColumn("split", split).withColumn("credited_hours", F.col("_capped") / F.col("split")).select(*others.columns).unionByName(others)


def credited_time_log(entries: DataFrame, as_of: str = AS_OF, zone: str = TM.REPORT_ZONE) -> DataFrame:
    """The credited log of all complete local days before ``as_of``, with each row's share of an active person.

    ``dau`` sums to the distinct people of a program and day, ``dau_deduped`` to those of a day. Rows without a person have neither.
    """
    rows = credited_hours(entries).withColumn("activity_date", TM.local_date("activity_hour", zone)).withColumn("_hrs", F.col("credited_hours"))
    known = F.col("person").isNotNull()
    none = F.lit(None).cast("double")
    log = headcount_shares(rows.where(known)).unionByName(rows.where(~known).withColumn("dau", none).withColumn("dau_deduped", none))
    return log.where(F.col("activity_date") < F.to_date(F.lit(as_of))).drop("_hrs", "alias")


def all_time_split_log(hourly: DataFrame, claims: DataFrame, programs: DataFrame, logged_time: DataFrame) -> DataFrame:
    """All hours since each program's start, divided among the programs that one repository was ever handed in to.

    A person's repository is shared by every program that a claim or a logged entry of theirs names with it, on any day and even
    without hours. Editor hours are also shared by the programs that claim the same project in that hour; the larger number, ``split``,
    divides the row. Hours before a program's start still count as shared, but aren't listed. No daily cap applies.
    """
    kept = consolidate_claims(claims)
    rows = time_entries(activity_since_claims(hourly, kept), logged_time).where("raw_hours > 0")
    repository = T.overlap_key("code_url").alias("repository")
    named = kept.select("program_name", F.col("user_email").alias("person"), repository).unionByName(
        logged_time.select("program_name", T.normalize_email("user_email").alias("person"), repository))
    shared = (named.where("person IS NOT NULL AND repository IS NOT NULL").groupBy("person", "repository")
              .agg(F.count_distinct("program_name").cast("int").alias("_by_repository")))
    editor = F.col("method") == "editor"
    by_alias = F.size(F.collect_set("program_name").over(Window.partitionBy("person", "alias", "activity_hour")))
    rows = rows.where(editor).withColumn("_by_alias", by_alias).unionByName(rows.where(~editor).withColumn("_by_alias", F.lit(1)))
    # Rows that can't share a repository pass by the join, where they would all have the same key.
    can_share = F.col("person").isNotNull() & F.col("repository").isNotNull()
    split = rows.where(can_share).join(shared, ["person", "repository"], "left").unionByName(rows.where(~can_share), allowMissingColumns=True)
    starts = programs.groupBy("program_name").agg(F.min("start_at").alias("_start"))
    return (split.withColumn("split", F.greatest("_by_alias", "_by_repository")).withColumn("credited_hours", F.col("raw_hours") / F.col("split"))
            .join(starts, "program_name", "left").where("_start IS NULL OR activity_hour >= _start").drop("_start", "_by_alias", "_by_repository", "alias"))


def activity_dashboard(log: DataFrame, logged_time: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Active people, hours, methods, source health and chart flags per program and day, and per day over all programs (``program_name`` null).

    ``active_users`` of a day counts each person once; ``program_users`` adds up what the programs report.
    """
    per_program = log.groupBy("activity_date", "program_name").agg(
        F.round(F.coalesce(F.sum("dau"), F.lit(0.0))).cast("bigint").alias("active_users"), F.sum("dau_deduped").alias("_people"),
        F.sum("credited_hours").alias("hours"), F.sort_array(F.collect_set("method")).alias("_methods"))
    age = (F.unix_seconds(F.lit(as_of).cast("timestamp")) - F.unix_seconds(F.max("updated_at"))) / 3600
    health = logged_time.groupBy("program_name").agg(
        F.max("updated_at").alias("last_update"), F.when(age > STALE_HOURS, "stale").when(age > LAGGING_HOURS, "lagging").otherwise("fresh").alias("source_health"))
    labels = F.create_map(*[F.lit(x) for pair in METHOD_LABELS.items() for x in pair])
    programs = per_program.join(health, "program_name", "left").select(
        "activity_date", "program_name", "active_users", F.col("active_users").alias("program_users"), F.lit(1).cast("bigint").alias("active_programs"), "hours",
        F.array_join(F.transform("_methods", lambda m: F.coalesce(F.try_element_at(labels, m), m)), " + ").alias("method_label"), "source_health", "last_update")
    days = per_program.groupBy("activity_date").agg(
        F.round(F.coalesce(F.sum("_people"), F.lit(0.0))).cast("bigint").alias("active_users"), F.sum("active_users").alias("program_users"),
        F.count(F.when(F.col("active_users") > 0, 1)).alias("active_programs"), F.sum("hours").alias("hours"))
    both = programs.unionByName(days, allowMissingColumns=True)
    latest = log.agg(F.max("activity_date").alias("latest_date"))  # one row
    before = F.datediff("latest_date", "activity_date")
    return (both.crossJoin(F.broadcast(latest)).withColumn("hours", F.round("hours", 2))
            .withColumn("hours_per_user", F.when(F.col("active_users") > 0, F.round(F.col("hours") / F.col("active_users"), 2)))
            .withColumn("days_before_latest", before).withColumn("is_latest", before == 0).withColumn("in_chart", before <= CHART_DAYS))


# ---------------------------------------------------------------- jobs over a folder of raw tables

def _inputs(spark: SparkSession, root: str) -> list[DataFrame]:
    hourly = hourly_project_activity(read_table(spark, root, "heartbeats"), read_table(spark, root, "email_addresses"))
    return [hourly, *[read_table(spark, root, t) for t in ("program_claims", "programs", "logged_time")]]


def summer_time_log_job(spark: SparkSession, root: str) -> DataFrame:
    hourly, claims, programs, logged_time = _inputs(spark, root)
    return credited_time_log(time_entries(claimed_activity(hourly, claims, programs), logged_time))


def all_time_split_log_job(spark: SparkSession, root: str) -> DataFrame:
    return all_time_split_log(*_inputs(spark, root))


def activity_dashboard_job(spark: SparkSession, root: str) -> DataFrame:
    return activity_dashboard(summer_time_log_job(spark, root), read_table(spark, root, "logged_time"))
