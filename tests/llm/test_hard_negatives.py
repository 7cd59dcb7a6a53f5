from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from spark_marts.llm import hard_negatives as h

ROWS = "vec_id long, embedding array<float>, label int, score string"


def mined(df):
    return h.hard_negatives(df, F.col("vec_id"), F.col("embedding"), F.col("label"), F.col("vec_id") % 5 == 0)


def by_brute_force(rows):
    good = {i: (v, y) for i, v, y, _ in rows if y is not None and v and all(x is not None and math.isfinite(x) for x in v) and len(v) == 4}
    whole = {i: ([math.floor(256 * x) for x in v], y) for i, (v, y) in good.items()}
    out = set()
    for a, (u, y) in whole.items():
        if a % 5:
            continue
        scored = sorted((-sum(p * q for p, q in zip(u, v, strict=True)), i, z) for i, (v, z) in whole.items() if i != a)
        for p, i, _ in [s for s in scored if s[2] == y][:5]:
            hard = [s for s in scored if s[2] != y and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            out |= {(a, i, r, j, -p, -n) for r, (n, j, _) in enumerate(hard, 1)}
    return out


@pytest.fixture(params=[(16_384, 16_384, 256), (50, 20, 4)], ids=["one block", "many blocks"])
def sizes(request, monkeypatch):
    for name, value in zip(("ROWS_IN_BLOCK", "ANCHORS_IN_BLOCK", "ANCHORS_IN_CLUSTER"), request.param, strict=True):
        monkeypatch.setattr(h, name, value)
    monkeypatch.setattr(h, "FIRST_STEP", 8)


def test_equal_to_brute_force(spark, sizes):
    rng = random.Random(3)
    rows = [(i, [float(f"{rng.gauss(i % 3, 1):.1f}") / 4 for _ in range(4)], rng.randrange(3), "x") for i in range(300)]
    rows += [(300 + i, rows[5][1], i % 3, "x") for i in range(60)]  # many equal vectors
    rows += [(400, None, 1, ""), (405, [1.0, None, 0.0, 0.0], 1, ""), (410, [float("nan")] * 4, 1, ""), (415, [float("inf"), 0.0, 0.0, 0.0], 2, ""),
             (420, [0.5] * 4, None, ""), (425, [], 1, ""), (430, [0.5] * 5, 1, ""), (435, [0.0] * 4, 1, "")]
    df = spark.createDataFrame(rows, ROWS)
    got = [tuple(r) for r in mined(df.union(df.where("vec_id < 20"))).collect()]
    assert len(got) == len(set(got))
    assert set(got) == by_brute_force(rows)


def test_the_walk_ends_early_among_separate_directions():
    import numpy as np
    rng = np.random.default_rng(1)
    rows = np.concatenate([rng.normal([900, 0, 0], 5, (400, 3)), rng.normal([0, 900, 0], 5, (20_000, 3))]).round()
    seen = []

    def allowed(i, j):
        seen.append(len(j))
        return np.ones((len(i), len(j)), bool)
    members = rows[:10]
    best = h.walk(members, members.mean(0) / np.linalg.norm(members.mean(0)), rows, allowed, np.full((10, 1), -np.inf), np.full((10, 1), np.inf), np.arange(len(rows)), 3)
    assert sum(seen) < 1000
    assert np.allclose(np.sort(best.score.reshape(10, 3)), np.sort(members @ rows.T)[:, -3:])


def test_empty_table_and_no_anchor(spark):
    df = spark.createDataFrame([(1, [1.0], 1, ""), (2, [1.0], 1, "")], ROWS)
    assert mined(df).count() == mined(df.where("false")).count() == 0
