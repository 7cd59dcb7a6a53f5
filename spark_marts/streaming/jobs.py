"""Streaming jobs: land, mirror and aggregate tables that arrive as a stream of files.

A source is a folder of Parquet files read in arrival (file modification)
order, ``files_per_trigger`` files per micro-batch. Each job writes to an
output folder and records its progress in a checkpoint folder; starting it
again with the same folders resumes exactly where it stopped.

Rows may arrive any time after their event, so no job drops what comes behind
a watermark. Each batch is compared with the partitions that it touches, and
only those are appended to or, where earlier output must be revised, rewritten
(a late heartbeat changes the gap of the user's next beat, a newer record
replaces an older one). The writes are idempotent: replaying a batch after a failure
writes the same partitions with the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from ..functions import time as TM
from ..operators.lineage import cut_lineage
from ..operators.sync import latest_per_key, row_hash
from ..plans.activity import DEFAULT_TIMEOUT, coding_beats

# Epoch seconds later than any beat's: the source has ended.
END_OF_SOURCE = 2**40

# ------------------------------------------------------------------ plumbing


def read_stream(spark: SparkSession, folder: str, schema: T.StructType,
                files_per_trigger: int = 1) -> DataFrame:
    """A streaming DataFrame over the Parquet files landing in ``folder``, oldest file first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def run_until_drained(writer: DataStreamWriter) -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def _values(df: DataFrame, col: str) -> list:
    """Distinct values of a low-cardinality column (days, buckets) for partition pruning."""
    return [r[0] for r in df.select(col).distinct().collect()]


# ------------------------------------------------------------- landing rows


def land_unique(stream: DataFrame, key: str, event_col: str, out: str, checkpoint: str) -> DataStreamWriter:
    """Append each distinct ``key`` once to ``out``, however late its first row or a copy arrives.

    Copies of a row share its ``event_col`` value, so they fall on one
    ``landed_day``, by which ``out`` is partitioned. A batch is compared only
    with the ids landed on its own days. A replayed batch finds what it had
    written and adds the rest.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates([key]).withColumn("landed_day", F.to_date(event_col))
        if table_exists(spark, out):
            days = fresh.select("landed_day").distinct()
            landed = spark.read.parquet(out).select("landed_day", key).join(days, "landed_day", "left_semi")
            fresh = cut_lineage(fresh.join(landed.select(key), key, "left_anti"), "landing")
        fresh.write.mode("append").partitionBy("landed_day").parquet(out)

    return stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)


def insert_new(stream: DataFrame, key: str, order_col: str, out: str, checkpoint: str) -> DataStreamWriter:
    """Append only rows whose ``key`` the landed table does not hold yet; first arrival wins.

    Inside a batch the earliest ``order_col`` wins (ties by row fingerprint,
    so reruns agree); against the landed table a left anti join on the key
    alone drops known keys, so replays and overlapping re-reads add nothing.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        w = Window.partitionBy(key).orderBy(F.col(order_col).asc(), F.col("_h").asc())
        first = (batch.withColumn("_h", row_hash(batch))
                 .withColumn("_n", F.row_number().over(w))
                 .where(F.col("_n") == 1).drop("_h", "_n"))
        if table_exists(spark, out):
            first = first.join(spark.read.parquet(out).select(key), key, "left_anti")
        first.write.mode("append").parquet(out)

    return stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)


def mirror_latest(stream: DataFrame, keys: Sequence[str], order_col: str, out: str, checkpoint: str,
                  buckets: int = 64) -> DataStreamWriter:
    """Keep one row per key in ``out``: the greatest ``order_col`` seen so far.

    The mirror is partitioned into ``buckets`` by a hash of the key. Each
    batch is reduced to its latest row per key, merged only with the buckets
    it touches, and those buckets are rewritten. The merge keeps the greatest
    ``order_col`` (ties by fingerprint), so repeats and replays change nothing.
    """
    keys = list(keys)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = latest_per_key(batch, keys, order_col).withColumn(
            "_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
        latest = cut_lineage(latest, "mirror-batch")
        if table_exists(spark, out):
            touched = _values(latest, "_bucket")
            current = spark.read.parquet(out).where(F.col("_bucket").isin(touched))
            merged = latest_per_key(current.unionByName(latest), keys, order_col)
            latest = cut_lineage(merged, "mirror-merge")
        _overwrite_partitions(latest, out, ["_bucket"])

    return stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)


# ---------------------------------------------------------- active users


def daily_active_users(stream: DataFrame, out: str, state: str, checkpoint: str,
                       zone: str = TM.REPORT_ZONE) -> DataStreamWriter:
    """Distinct users per local day, each day written once the next day has begun.

    A valid coding beat counts for its local day unless a beat of a later
    day arrived before it (``created_at``); a day is complete once a later
    day's first beat has arrived, and the newest day is never complete. The
    decision only needs, per day, the first arrival of any of its beats: a
    beat of day d counts if it arrived no later than the earliest first
    arrival of any later day. That per-day table is tiny (one row per day)
    and lives in ``state`` together with the counted (day, user) pairs of
    each batch. Output partitions are written with dynamic overwrite, so a
    replayed batch rewrites the same days with the same counts.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        beats = cut_lineage(_day_beats(batch, zone), "dau-batch")
        days_path, pairs_path = f"{state}/days", f"{state}/pairs"
        previous = None
        if table_exists(spark, days_path):
            prior = spark.read.parquet(days_path).where(F.col("batch") < batch_id)
            last = prior.agg(F.max("batch")).first()[0]
            if last is not None:
                previous = prior.where(F.col("batch") == last).drop("batch")
        firsts = beats.groupBy("activity_date").agg(F.min("arrived").alias("first_arrival"))
        if previous is not None:
            firsts = (previous.unionByName(firsts).groupBy("activity_date")
                      .agg(F.min("first_arrival").alias("first_arrival")))
        later = Window.orderBy(F.col("activity_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
        days = cut_lineage(firsts.withColumn("cutoff", F.min("first_arrival").over(later)), "dau-days")
        (days.select("activity_date", "first_arrival", F.lit(batch_id).alias("batch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(days_path))

        counted = (beats.join(F.broadcast(days.select("activity_date", "cutoff")), "activity_date")
                   .where(F.col("cutoff").isNull() | (F.col("arrived") <= F.col("cutoff")))
                   .select("activity_date", "user_id").distinct()
                   .withColumn("batch", F.lit(batch_id)))
        _overwrite_partitions(counted, pairs_path, ["batch"])

        newest = days.agg(F.max("activity_date")).first()[0]
        before = previous.agg(F.max("activity_date")).first()[0] if previous is not None else None
        done = F.col("activity_date") < F.lit(newest)
        if before is not None:
            done = done & (F.col("activity_date") >= F.lit(before))
        complete = (spark.read.parquet(pairs_path).where((F.col("batch") <= batch_id) & done)
                    .groupBy("activity_date")
                    .agg(F.count_distinct("user_id").cast("bigint").alias("active_users")))
        _overwrite_partitions(complete.withColumn("day", F.col("activity_date")), out, ["day"])

    return stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)


def _day_beats(batch: DataFrame, zone: str) -> DataFrame:
    """Valid coding beats of a batch with their local day and arrival instant."""
    valid = batch.where((F.col("category") == "coding") & TM.epoch_valid("time"))
    return valid.select("user_id", TM.local_date(TM.epoch_instant("time"), zone).alias("activity_date"),
                        F.col("created_at").alias("arrived"))


# ------------------------------------------------------------ capped gaps


def capped_gaps(stream: DataFrame, out: str, state: str, checkpoint: str,
                timeout: float = DEFAULT_TIMEOUT, hourly_out: str | None = None,
                zone: str = TM.REPORT_ZONE) -> DataStreamWriter:
    """Per valid coding beat, the capped gap since the user's previous beat, kept exact under late data.

    ``out`` holds one row per beat id, partitioned by the UTC day of the
    beat. ``state`` holds, per user and day, the day's last beat second. A
    batch's beats affect the days they fall on and, for each user, the next
    day on which that user has beats (its first gap may shrink). Those days
    are recomputed also if all beats have landed before: a batch that failed
    between two writes is thereby finished when it is replayed. Only those days are recomputed, from the landed beats of
    those days plus each user's carried last beat of the previous active day,
    and their partitions rewritten. A beat arriving years late touches two
    days, not the table. ``hourly_out``, when given, receives the hourly
    coding totals of the same days, rewritten the same way.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = (coding_beats(batch).select("id", "user_id", "seconds", "ts", "project")
               .dropDuplicates(["id"]).withColumn("beat_day", TM.utc_date("ts")))
        new = cut_lineage(new, "gaps-batch")
        if new.isEmpty():
            return
        new_user_days = new.select("user_id", "beat_day").distinct()
        have_out, summary_path = table_exists(spark, out), f"{state}/user_days"
        if have_out:
            landed_ids = spark.read.parquet(out).join(
                new_user_days.select("beat_day").distinct(), "beat_day", "left_semi").select("id")
            new = cut_lineage(new.join(landed_ids, "id", "left_anti"), "gaps-new")
        summary = (spark.read.parquet(summary_path) if table_exists(spark, summary_path)
                   else spark.createDataFrame([], "user_id bigint, last_seconds double, beat_day date"))
        nxt = (new_user_days.alias("n")
               .join(summary.alias("s"), (F.col("n.user_id") == F.col("s.user_id"))
                     & (F.col("s.beat_day") > F.col("n.beat_day")))
               .groupBy("n.user_id", "n.beat_day").agg(F.min("s.beat_day").alias("next_day")))
        days = cut_lineage(new_user_days.select("beat_day").union(nxt.select("next_day")).distinct(), "gaps-touched")

        cols = ["id", "user_id", "seconds", "ts", "project", "beat_day"]
        beats = new
        if have_out:
            beats = spark.read.parquet(out).join(days, "beat_day", "left_semi").select(*cols).unionByName(new)
        beats = cut_lineage(beats, "gaps-days")
        fresh = beats.groupBy("user_id", "beat_day").agg(F.max("seconds").alias("last_seconds"))
        users = beats.select("user_id").distinct()
        per_user_days = (summary.join(days, "beat_day", "left_anti").join(users, "user_id", "left_semi")
                         .unionByName(fresh))
        wu = Window.partitionBy("user_id").orderBy("beat_day")
        carry = per_user_days.withColumn("carry", F.lag("last_seconds").over(wu)).select(
            "user_id", "beat_day", "carry")
        w = Window.partitionBy("user_id", "beat_day").orderBy(F.col("seconds").asc(), F.col("id").asc())
        prev = F.coalesce(F.lag("seconds").over(w), F.col("carry"))
        gaps = (beats.join(carry, ["user_id", "beat_day"], "left")
                .withColumn("gap_seconds", F.when(prev.isNull(), F.lit(0.0))
                            .otherwise(F.least(F.greatest(F.col("seconds") - prev, F.lit(0.0)),
                                               F.lit(float(timeout)))))
                .select(*cols, "gap_seconds"))
        gaps = cut_lineage(gaps, "gaps-out")

        _overwrite_partitions(fresh, summary_path, ["beat_day"])
        _overwrite_partitions(gaps, out, ["beat_day"])
        if hourly_out is not None:
            _overwrite_partitions(_hourly_totals(gaps, zone, "beat_day"), hourly_out, ["beat_day"])

    return stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)


def _hourly_totals(gaps: DataFrame, zone: str, *kept: str) -> DataFrame:
    return (gaps.withColumn("activity_time", TM.local_hour_start("ts", zone))
            .groupBy("user_id", "project", "activity_time", *kept)
            .agg(F.sum(F.col("gap_seconds").cast("decimal(20,6)")).alias("_secs"))
            .where(F.col("_secs") > 0)
            .select(F.col("user_id").alias("editor_user_id"), F.col("project").alias("project_name"),
                    "activity_time",
                    F.round(F.least(F.col("_secs") / F.lit(3600), F.lit(1)), 2)
                    .cast("decimal(18,2)").alias("coding_hours"), *kept))


def append_final_hours(spark: SparkSession, gaps: str, out: str, until: int = END_OF_SOURCE,
                       zone: str = TM.REPORT_ZONE) -> None:
    """Append the coding totals of hours that no later beat can change, each hour once.

    ``gaps`` is the output of ``capped_gaps``. ``until`` (epoch seconds) is the source's promise that all beats before that
    instant have arrived; the default says that the source has ended. Hours that end later wait for a later call. ``out`` is
    partitioned by ``until``, so a call that failed is simply repeated.
    """
    def day(seconds: int) -> Column:
        return F.date_from_unix_date(F.lit(seconds // 86400))

    end = F.unix_seconds(TM.local_hour_start("ts", zone)) + 3600
    beats = spark.read.parquet(gaps).where((F.col("beat_day") <= day(until)) & (end <= until))
    if table_exists(spark, out):
        before = spark.read.parquet(out).where(F.col("until") < until).agg(F.max("until")).first()[0]
        if before is not None:
            beats = beats.where((F.col("beat_day") >= day(before - 3600)) & (end > before))
    _overwrite_partitions(_hourly_totals(beats, zone).withColumn("until", F.lit(until).cast("bigint")), out, ["until"])
