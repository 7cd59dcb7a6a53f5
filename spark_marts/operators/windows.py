"""Window operators: capped gaps, best row per key, caps, shares and headcounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .lineage import cut_lineage


def capped_gaps(beats: DataFrame, user: str = "user_id", seconds: str = "seconds",
                beat_id: str = "id", timeout: float = 120.0,
                bucket_seconds: int = 3600, out: str = "gap_seconds") -> DataFrame:
    """Seconds since the same user's previous beat, capped at ``timeout``; first beat 0.

    Beats are ordered per user by (seconds, id). Rows repeating an id are copies
    of one beat and are kept once. The gap belongs to the later beat, whatever
    its project, so a long pause earns the cap.

    To keep a very heavy user from landing in one task, the ordering window is
    keyed on (user, time bucket). The first beat of a bucket takes its
    predecessor from a per-(user, bucket) summary, which is tiny next to the
    beats, so the result is exactly the per-user lag.
    """
    bucketed = beats.withColumn("_bucket", F.floor(F.col(seconds) / F.lit(bucket_seconds)))
    w = Window.partitionBy(user, "_bucket").orderBy(F.col(seconds).asc(), F.col(beat_id).asc())
    with_prev = (bucketed
                 .withColumn("_prev_id", F.lag(beat_id).over(w))
                 .withColumn("_prev_s", F.lag(seconds).over(w))
                 .where(F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col(beat_id))))

    summary = bucketed.groupBy(user, "_bucket").agg(F.max(seconds).alias("_last_s"))
    wb = Window.partitionBy(user).orderBy("_bucket")
    carried = (summary.withColumn("_carry_s", F.lag("_last_s").over(wb))
               .select(user, "_bucket", "_carry_s"))

    prev = F.coalesce(F.col("_prev_s"), F.col("_carry_s"))
    return (with_prev.join(carried, [user, "_bucket"], "left")
            .withColumn(out, F.when(prev.isNull(), F.lit(0.0))
                        .otherwise(F.least(F.greatest(F.col(seconds) - prev, F.lit(0.0)),
                                           F.lit(float(timeout)))))
            .drop("_bucket", "_prev_id", "_prev_s", "_carry_s"))


def best_row(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (which should end in a unique tie-break)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def global_position(df: DataFrame, order_col: str, out: str = "position", partitions: int | None = None) -> DataFrame:
    """1-based rank of each row by a unique ``order_col`` over the whole table, without a one-task window.

    Rows are range-partitioned on ``order_col``; each partition numbers its
    rows, and adds the row count of all earlier partitions, taken from a
    per-partition count table (one row per partition, broadcast). The ranges
    come from a sample, so the partitioned rows are materialised once: counts
    and ranks must see the same ranges.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = cut_lineage(df.repartitionByRange(n, order_col).withColumn("_part", F.spark_partition_id()), "ranges")
    local = F.row_number().over(Window.partitionBy("_part").orderBy(order_col))
    numbered = ranged.withColumn("_local", local)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0))).select("_part", "_offset")
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per key, the mean of the two middle values for an even count.

    Rows are first counted per (key, value), so a key with billions of rows
    but few distinct values costs as much as its distinct values; the
    cumulative counts then locate the middle value(s). NULL values are ignored.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value)
    cum = counted.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    total = cum.withColumn("_total", F.sum("_c").over(Window.partitionBy(*keys)))
    lo = F.floor((F.col("_total") - 1) / 2)
    hi = F.floor(F.col("_total") / 2)
    return (total.groupBy(*keys)
            .agg(F.min(F.when(F.col("_cum") > lo, F.col(value))).alias("_lo"),
                 F.min(F.when(F.col("_cum") > hi, F.col(value))).alias("_hi"))
            .select(*keys, ((F.col("_lo") + F.col("_hi")) / 2).cast("double").alias(out)))
