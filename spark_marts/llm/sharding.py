"""A reproducible global shuffle of a table into shards, computed from row numbers.

Every row gets a global row number from its own values, so neither the number of
partitions nor their order matters. A keyed permutation of 0 .. n-1 sends the row
number to the row's place in the shuffle, and the place gives shard and slot by
division. Any row can thus be located by arithmetic, without a stored order.

The permutation is a Feistel network over the two digits of a number in a grid that
is slightly larger than n. Where a result falls outside 0 .. n-1 it is permuted again
(cycle walking), which leads back inside and keeps the mapping one-to-one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6
BUCKETS = 4096


def _network(x: Column, rows: int, cols: int, seed: int) -> Column:
    """One pass of the permutation of 0 .. rows*cols-1."""
    def turn(at: Column, k: Column) -> Column:
        # Even rounds move the first digit by a hash of the second, odd rounds the second by a hash of the first.
        first, second = at["first"], at["second"]
        even = k.bitwiseAND(F.lit(1)) == 0
        moved = F.pmod(F.xxhash64(F.when(even, second).otherwise(first), k, F.lit(seed)), F.when(even, F.lit(rows)).otherwise(F.lit(cols)))
        return F.struct(F.when(even, (first + moved) % rows).otherwise(first).alias("first"),
                        F.when(even, second).otherwise((second + moved) % cols).alias("second"))

    start = F.struct(F.floor(x / F.lit(cols)).alias("first"), (x % cols).alias("second"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda at: at["first"] * cols + at["second"])


def permuted(number: Column, n: int, seed: int = 0) -> Column:
    """The place of row ``number`` (0 .. n-1) in a permutation of 0 .. n-1 that ``seed`` chooses."""
    cols = max(1, math.isqrt(n))
    rows = max(1, -(-n // cols))
    outside = rows * cols - n  # under the square root of n
    once = _network(number.cast("long"), rows, cols, seed)
    if not outside:
        return once
    # A walk meets each number outside once at most. For large n a walk of 64 steps has a chance below 1e-100.
    steps = F.sequence(F.lit(1), F.lit(min(outside, 64)))
    return F.aggregate(steps, once, lambda at, _: F.when(at < n, at).otherwise(_network(at, rows, cols, seed)))


def numbered(df: DataFrame, key: list[Column], out: str, buckets: int = BUCKETS) -> DataFrame:
    """Add ``out``: row numbers 0 .. n-1 over the whole table that depend on the values of ``key`` alone.

    Rows are numbered inside hash buckets, each of which starts where the one before it
    ends; the bucket sizes are one small table of ``buckets`` rows at most. Rows that are
    equal in the whole key take neighbouring numbers.
    """
    row = F.struct("*").alias("row")
    held = df.select(row, F.pmod(F.xxhash64(*key), F.lit(buckets)).alias("bucket"), F.struct(*key).alias("key"))
    sizes = held.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    starts = sizes.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("start"))
    inside = F.row_number().over(Window.partitionBy("bucket").orderBy("key")) - 1
    return (held.withColumn("inside", inside).join(F.broadcast(starts), "bucket")
            .select("row.*", (F.col("start") + F.col("inside")).alias(out)))


def shuffle_into_shards(df: DataFrame, key: list[Column], shards: int, seed: int = 0) -> DataFrame:
    """Deal all rows of ``df`` to ``shards`` shards in a reproducible random order.

    Adds ``shard`` (int, from 0) and ``slot`` (long, gapless from 0 in each shard); columns of
    the same names are replaced. Shards differ by one row at most. The same rows, key, seed and number of
    shards give the same result on any cluster. ``key`` should tell rows apart: rows that are equal in it may
    swap places between runs. Nulls are ordinary key values, and an empty table stays empty.
    """
    rest = df.drop(*[c for c in df.columns if c.lower() in ("shard", "slot")])
    n = rest.count()
    place = permuted(F.col("place"), max(n, 1), seed)
    held = numbered(rest.select(F.struct("*").alias("row"), *[k.alias(f"k{i}") for i, k in enumerate(key)]),
                    [F.col(f"k{i}") for i in range(len(key))], "place").withColumn("place", place)
    return held.select("row.*", (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).alias("slot"))
