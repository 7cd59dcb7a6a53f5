from __future__ import annotations

import random

import numpy as np
import pytest
from corpus_rows import DOCUMENTS, LOWER, empty, odd_documents, words
from pyspark.sql import functions as F

from spark_marts.llm import shingle_join as sj


def joined(df, **more):
    return {(r["id"], r["n_shingles"], r["component_id"]) for r in sj.similar_documents(df, F.col("doc_id"), F.col("text"), **more).collect()}


def by_brute_force(rows, size=4, percent=85):
    sets = []
    for i, text in rows:
        w = words((text or "").translate(LOWER))
        sets.append((i, {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()))
    group = {i: i for i, _ in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i
    for i, a in sets:
        for j, b in sets:
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = top(i), top(j)
                group[max(x, y)] = min(x, y)
    return {(i, len(a), top(i)) for i, a in sets}


def texts(seed):
    """Made-up texts: chains of ever further edits, many near copies, sets just at and past the threshold, and short ones."""
    rng, out = random.Random(seed), []
    for length in (3, 4, 7, 12, 20, 45, 46, 130, 700):
        base = [f"w{rng.randrange(10_000)}" for _ in range(length)]
        for _ in range(12):
            out.append(" ".join(base))
            for _ in range(max(1, length // 60)):
                base[rng.randrange(length)] = f"v{rng.randrange(10_000)}"
    same = [f"x{i}" for i in range(100)]
    out += [" ".join([*same[:k], f"y{k}", *same[k:]]) for k in range(0, 100, 2)]
    out += [" ".join(same[:n]) for n in (103 - 15, 85, 86, 87, 88, 89)] + [" ".join(same).upper()]
    return out


@pytest.mark.parametrize(("seed", "tile"), [(1, 512), (2, 4)])
def test_equal_to_brute_force(spark, monkeypatch, seed, tile):
    monkeypatch.setattr(sj, "TILE", tile)
    monkeypatch.setattr(sj, "COMPARED", 2 * tile)
    rows = list(enumerate(texts(seed)))
    random.Random(seed).shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert joined(df) == by_brute_force(rows)


def test_forest_takes_the_shortest_links_between_groups():
    far = np.full((5, 5), sj.FAR)
    for i, j, d in ((0, 1, -1), (1, 2, 7), (0, 2, 3), (2, 3, 5), (0, 3, 9)):
        far[i, j] = far[j, i] = d
    assert {tuple(sorted(x)) for x in sj.forest(far)} == {(0, 2), (2, 3)}


def test_bounds_hold_for_random_sets():
    rng = np.random.default_rng(5)
    for _ in range(400):
        n = int(rng.integers(6, 900))
        both, more = rng.integers(0, 2**64, n, np.uint64), rng.integers(0, 2**64, int(rng.integers(0, n // 5 + 1)), np.uint64)
        k = int(rng.integers(0, len(more) + 1))
        a, b = (np.unique(np.concatenate([both, x])) for x in (more[:k], more[k:]))
        assert sj.sketch_distance(sj.sketch(a), sj.sketch(b)) <= len(more)
        if 100 * n >= 85 * (n + len(more)) and len(more):
            assert sj.possible(len(a), len(b), sj.sketch(a), sj.sketch(b), 85)
            assert np.intersect1d(sj.pieces(a, 85), sj.pieces(b, 85)).size


def test_odd_rows(spark):
    df = odd_documents(spark, "key")
    got = joined(df)
    assert {(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 50_000, 4)} <= got
    assert sum(r[0] is None for r in got) == 1
    assert sj.similar_documents(df, F.col("doc_id"), F.col("text")).count() == df.count()
    assert joined(empty(df)) == set()
    repeated = spark.createDataFrame([(1, "a b c d e f g", "en", "a", 0), (1, "other words under the same id", "en", "a", 0), (2, "a b c d e f g", "en", "a", 0)], DOCUMENTS)
    assert joined(repeated) == {(1, 4, 1), (1, 3, 1), (2, 4, 1)}
