"""Substring matching against brute force, loosely written lists and relabelled maps."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from spark_marts.functions.lists import loose_items, relabel_map
from spark_marts.operators.patterns import containing


def test_contained_patterns_equal_brute_force(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("abAé\n", k=rng.randrange(0, 14))) for _ in range(300)] + [None, "", "a.b*c", "aXb", "😀😀x", "ab" * 5000]
    patterns = ["".join(rng.choices("abAé\n", k=rng.randrange(1, 6))) for _ in range(60)] + [None, "", "a.b", "😀x", "😀", "b*c", "zzzz"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = containing(rows, "text", spark.createDataFrame([(p,) for p in patterns], "term string"), "term")
    expected = sorted((i, p) for i, t in enumerate(texts) for p in {p for p in patterns if p} if t and p in t)
    assert sorted((r["id"], r["term"]) for r in found.collect()) == expected
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_no_patterns_match_nothing(spark):
    rows = spark.createDataFrame([(1, "abc")], "id long, text string")
    assert containing(rows, "text", spark.createDataFrame([], "term string"), "term").count() == 0


@pytest.mark.parametrize(("text", "items"), [
    (None, None), ("", []), ("  ", []), ("[]", []), ("{}", []), ('["a", "b,c", null, 3]', ["a", "b,c", None, "3"]), ('"a,b"', ["a,b"]), ("7", ["7"]),
    ("a, b,,c ", ["a", "b", "c"]), ('{a,"b,c"}', ["a", "b,c"]), (r'{"say \"hi\"", "", NULL,"NULL"}', ['say "hi"', "", None, "NULL"]), ('{"back\\\\slash",x}', ["back\\slash", "x"]),
    ('{"a": 1}', ['{"a": 1}']), ("[broken", ["[broken"]), ('{"' + "x" * 100_000 + '",y}', ["x" * 100_000, "y"])])
def test_loose_lists(spark, text, items):
    rows = spark.createDataFrame([(text,)], "t string")
    assert rows.select(loose_items(F.col("t"))).first()[0] == items


def test_maps_get_labels(spark):
    rows = spark.createDataFrame([({"f1": "a", "f2": None, "f3": "c", "own": "d"},), ({},), (None,)], "fields map<string,string>")
    labels = F.create_map(*map(F.lit, ["f1", "Name", "f2", "Age", "f3", "Name"]))
    assert [r[0] for r in rows.select(relabel_map(F.col("fields"), labels)).collect()] == [{"Name": "a", "Age": None, "own": "d"}, {}, None]
