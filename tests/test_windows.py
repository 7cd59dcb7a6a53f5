"""Ranking and median operators against plain Python, including a very hot key."""

from __future__ import annotations

import random
import statistics

from spark_marts.operators.windows import exact_median, global_position


def test_global_position_is_the_rank(spark):
    ids = random.Random(7).sample(range(10_000), 500)
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = {r["id"]: r["position"] for r in global_position(df, "id", partitions=7).collect()}
    assert got == {v: k + 1 for k, v in enumerate(sorted(ids))}


def test_global_position_over_files_whose_rows_are_only_sampled(spark, tmp_path):
    n = 300_000
    spark.range(n).selectExpr("id * 7919 % 1000003 AS id").repartition(9).write.parquet(f"{tmp_path}/ids")
    ranked = global_position(spark.read.parquet(f"{tmp_path}/ids"), "id", partitions=16)
    follows = "position = 1 + lag(position) OVER (ORDER BY id)"
    assert ranked.selectExpr("id", "position", f"coalesce({follows}, position = 1) AS good").where("good").count() == n


def test_exact_median_matches_statistics(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(3000)]
    rows += [("one", 4.0), ("two", 1.0), ("two", 2.0), ("nulls", None), ("mixed", None), ("mixed", 3.5)]
    rows += [("even", 1.0), ("even", 1.0), ("even", 5.0), ("even", 9.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["median"] for r in exact_median(df, ["k"], "v").collect()}
    groups: dict[str, list[float]] = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert got == {k: statistics.median(vs) for k, vs in groups.items()}
