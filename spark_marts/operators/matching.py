"""Pairing rows of two tables one to one, nearest dates first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .lineage import cut_lineage


def match_nearest(left: DataFrame, right: DataFrame, keys: Sequence[str], days: int | None = None) -> DataFrame:
    """Pair rows with equal ``keys`` whose dates lie at most ``days`` apart, using no row twice.

    Both tables have ``id``, ``date`` and the keys; rows with a null in any of them pair with nothing. Pairs are taken in order of days apart, left id, right id,
    each only while both its rows are free. Returns (``left_id``, ``right_id``, ``days_apart``).

    Rows of one day pair by rank. Among the rest, each round takes all pairs that are the first choice of both their rows, which gives the
    same pairs as going through them in order. Rows that more others of their own day outrank than there are partners in reach can never pair, so a key with very many
    rows on one side yields few candidates.
    """
    keys = list(keys)
    left, right = (df.select("id", "date", *keys).dropna() for df in (left, right))
    here = Window.partitionBy(*keys, "date").orderBy("id")
    left, right = (df.withColumn("n", F.row_number().over(here)) for df in (left, right))
    found = cut_lineage(left.withColumnRenamed("id", "left_id").join(right.withColumnRenamed("id", "right_id"), [*keys, "date", "n"])
                        .select("left_id", "right_id", F.lit(0).alias("days_apart")), "same-day")
    pairs = _candidates(*(df.drop("n").join(found.select(F.col(f"{side}_id").alias("id")), "id", "left_anti") for df, side in ((left, "left"), (right, "right"))), keys, days)

    best_left = F.min(F.struct("days_apart", "right_id")).over(Window.partitionBy("left_id"))["right_id"]
    best_right = F.min(F.struct("days_apart", "left_id")).over(Window.partitionBy("right_id"))["left_id"]
    while True:
        chosen = (best_left == F.col("right_id")) & (best_right == F.col("left_id"))
        marked = cut_lineage(pairs.withColumn("taken", chosen), "pairs")
        if marked.isEmpty():
            return found
        taken = marked.where("taken").select("left_id", "right_id", "days_apart")
        found = found.unionByName(taken)
        pairs = marked.drop("taken").join(taken.select("left_id"), "left_id", "left_anti").join(taken.select("right_id"), "right_id", "left_anti")


def _candidates(left: DataFrame, right: DataFrame, keys: list[str], days: int | None) -> DataFrame:
    """Pairs on different days that can still come about: (``left_id``, ``right_id``, ``days_apart``)."""
    cells = [df.groupBy(*keys, "date").agg(F.count(F.lit(1)).alias("n")) for df in (left, right)]
    a = cells[0].withColumnRenamed("n", "n_left")
    b = cells[1].withColumnsRenamed({"date": "other", "n": "n_right"})
    if days is not None:
        a = a.withColumn("other", F.explode(F.sequence(F.date_sub("date", days), F.date_add("date", days))))
    near = cut_lineage(a.join(b, keys + (["other"] if days is not None else [])).where("date != other"), "near-days")

    here = Window.partitionBy(*keys, "date").orderBy("id")
    within_left = near.groupBy(*keys, "date").agg(F.sum("n_right").alias("reach"))
    within_right = near.groupBy(*keys, F.col("other").alias("date")).agg(F.sum("n_left").alias("reach"))
    left, right = (df.withColumn("n", F.row_number().over(here)).join(reach, [*keys, "date"]).where("n <= reach").drop("n", "reach")
                   for df, reach in ((left, within_left), (right, within_right)))
    return (left.withColumnRenamed("id", "left_id").join(near.select(*keys, "date", "other"), [*keys, "date"])
            .join(right.withColumnsRenamed({"id": "right_id", "date": "other"}), [*keys, "other"])
            .select("left_id", "right_id", F.abs(F.datediff("date", "other")).alias("days_apart")))
