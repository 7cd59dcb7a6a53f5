from __future__ import annotations

from collections import Counter

import pytest
from corpus_rows import empty, odd_documents, words
from pyspark.sql import functions as F

from spark_marts.llm import mixing, sharding


@pytest.mark.parametrize("n", [1, 2, 3, 7, 10, 99, 1000, 4097])
def test_permutation_is_one_to_one_and_depends_on_the_seed(spark, n):
    rows = spark.range(n).select(sharding.permuted(F.col("id"), n, 1).alias("a"), sharding.permuted(F.col("id"), n, 2).alias("b")).collect()
    assert sorted(r["a"] for r in rows) == sorted(r["b"] for r in rows) == list(range(n))
    if n > 90:
        assert [r["a"] for r in rows] != [r["b"] for r in rows]
        assert sum(a["a"] < b["a"] for a, b in zip(rows, rows[1:], strict=False)) / n == pytest.approx(0.5, abs=0.15)


def test_shards_are_even_gapless_and_reproducible(spark):
    df = odd_documents(spark, "shard")
    key = [F.col("doc_id"), F.xxhash64("text")]
    got = sharding.shuffle_into_shards(df, key, 7)
    again = sharding.shuffle_into_shards(df.repartition(5, "source"), key, 7)
    assert got.columns == [*df.columns[:-1], "shard", "slot"]
    slots: dict[int, list[int]] = {}
    for r in got.collect():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert Counter(map(str, got.drop("text").collect())) == Counter(map(str, again.drop("text").collect()))
    assert sharding.shuffle_into_shards(empty(df), key, 7).count() == 0


def shared(sizes: dict, most: float = 3) -> dict:
    """Targets by sharing again and again what exceeds the limits."""
    names = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {x: (1, 2, 3)[i % 3] for i, x in enumerate(names)}
    limited: dict = {}
    while True:
        free = [x for x in names if x not in limited]
        rest = sum(sizes.values()) - sum(limited.values())
        target = {x: rest * weight[x] / sum(weight[y] for y in free) for x in free}
        over = [x for x in free if target[x] > most * sizes[x]]
        if not over:
            return target | limited
        limited |= {x: most * sizes[x] for x in over}


@pytest.mark.parametrize("sizes", [{"a": 100}, {"a": 10, "b": 1000, "c": 20, None: 5}, {"a": 0, "b": 7}, {"A": 1, "a": 1, "é": 90, "z": 3, "zz": 500}, {"a": 0}])
def test_targets_share_all_words_up_to_the_limits(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(df).collect()}
    assert got == pytest.approx(shared(sizes))


def test_copies_come_near_the_targets(spark):
    df = spark.range(6000).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', int(5 + pmod(id * 7919, 90)))").alias("text"),
                                  F.expr("elt(1 + int(log2(1 + pmod(id, 15))), 'a', 'b', 'c', 'd')").alias("source"))
    rows = mixing.document_copies(df).collect()
    for source in "abcd":
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(own[0]["target"], abs=200)
        assert {r["copies"] for r in own} <= {int(x := own[0]["target"] / own[0]["source_size"]), int(x) + 1}


def test_odd_rows_in_the_mix(spark):
    df = odd_documents(spark, "size")
    rows = mixing.document_copies(df).collect()
    assert len(rows) == df.count()
    assert {r["doc_id"]: r["size"] for r in rows} == {r["doc_id"]: len(words(r["text"])) for r in df.collect()}
    assert all(0 <= r["copies"] <= 3 for r in rows)
    assert rows == mixing.document_copies(df.repartition(3)).collect() or sorted(map(str, rows)) == sorted(map(str, mixing.document_copies(df.repartition(3)).collect()))
    assert mixing.document_copies(empty(df)).count() == 0
