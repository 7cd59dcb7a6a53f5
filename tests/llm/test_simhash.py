from __future__ import annotations

import random

import numpy as np
import xxhash
from corpus_rows import DOCUMENTS, LOWER, empty, odd_documents, sentence, words
from pyspark.sql import functions as F

from spark_marts.llm import simhash
from spark_marts.llm.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    w = words((text or "").translate(LOWER))
    shingles = [" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(pairs: set[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    first = {n: n for n in nodes}
    while True:
        before = dict(first)
        for a, b in pairs:
            first[a] = first[b] = min(first[a], first[b])
        if first == before:
            return first


def run(df, **more):
    return simhash.near_duplicates(df, F.col("doc_id"), F.col("text"), **more)


def test_fingerprints_and_groups_match_comparing_all_pairs(spark):
    rng = random.Random(3)
    texts = [sentence(i, 400) for i in range(40)]
    for i in range(60):  # near-copies: one word changed
        w = texts[i % 40].split()
        w[rng.randrange(len(w))] = "changed"
        texts.append(" ".join(w))
    rows = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts)], DOCUMENTS)
    got = {r["id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in run(rows).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    near = {(i, j) for i in range(100) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2}
    assert near
    assert got == {i: (prints[i], c) for i, c in groups(near, list(range(100))).items()}


def test_odd_rows(spark):
    df = odd_documents(spark, "fingerprint")
    got = run(df).collect()
    assert len(got) == df.count()
    by_id = {r["id"]: r for r in got}
    assert {by_id[i]["component_id"] for i in (1, 2, 3)} == {1}
    assert by_id[1]["fingerprint"] == 0
    assert sum(r["id"] == 5 for r in got) == 2
    assert by_id[4]["fingerprint"] % (1 << 64) == plain_fingerprint(df.where("doc_id = 4").first()["text"])
    assert run(empty(df)).count() == 0


def test_links_across_tiles_find_every_pair(spark):
    rng = np.random.default_rng(1)
    centre = int(rng.integers(1 << 62))
    near = {centre ^ (1 << a) ^ (1 << b) for a in range(40) for b in range(a)}  # all share bands
    values = sorted(near | {int(x) for x in rng.integers(1 << 62, size=300)})
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    got = {tuple(r) for r in simhash.links(df, tile=64).collect()}
    assert got == {(a, b) for i, a in enumerate(values) for b in values[i + 1:] if (a ^ b).bit_count() <= 2}


def test_components_of_chains_stars_and_loops(spark):
    pairs = {(i, i + 1) for i in range(100, 160)} | {(7, i) for i in range(200, 260)} | {(3, 3), (5, 9), (9, 5), (9, 300)}
    got = dict(connected_components(spark.createDataFrame(sorted(pairs), "a long, b long")).collect())
    want = groups(pairs, sorted({x for p in pairs for x in p}))
    assert got == {k: v for k, v in want.items() if k != 3}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
