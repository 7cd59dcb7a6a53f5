from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from corpus_rows import empty, odd_documents
from pyspark.sql import functions as F

from spark_marts.llm import alignment as al


@pytest.fixture(scope="module")
def pair():
    return al.tokenizer_pair()


def by_brute_force(pair, texts):
    """Each token with its byte range, all pairs of ranges compared."""
    links, groups, sizes = [], [], []
    for text in texts:
        whole = " " + (text or "")
        a, b = (pair.patient.encode(whole, add_special_tokens=False).ids, pair.right.encode(text)) if text else ([], [])
        if b"".join(pair.left_bytes[i] for i in a) != whole.encode() or b"".join(pair.right_bytes[i] for i in b) != whole.encode():
            a, b = [], []
        spans = []
        for ids, data in ((a, pair.left_bytes), (b, pair.right_bytes)):
            at, found = 0, []
            for i in ids:
                found.append((i, at, at + len(data[i])))
                at += len(data[i])
            spans.append(found)
        links.append([(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e])
        shared = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        parts = [[",".join(str(i) for i, _, e in side if low < e <= high) for side in spans] for low, high in zip([0, *shared], shared, strict=False)]
        groups.append(";".join("|".join(p) for p in parts))
        sizes.append((len(a), len(b), len(parts)))
    counts = Counter(x for found in links for x in found)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return [(*s, len(x), sum(counts[p] == best[p[1]] for p in x), sum(counts[p] for p in x), hashlib.sha256(g.encode()).hexdigest() if x else "")
            for s, x, g in zip(sizes, links, groups, strict=True)], counts


TEXTS = ["The quick brown fox; the quickest!", "", None, "  two  spaces\n\n\tand tabs \n x ", " ", "a ", "naïve café — 東京 🦊🦊", "<|endoftext|> <s> [INST]", "a ▁ b",
         "a\x00b\x1c c", "it's don't   x y", "The quick brown fox; the quickest!", "antidisestablishmentarianism " * 20, "1234567890 3.14159", "\n"]


@pytest.mark.parametrize("frequent", [al.FREQUENT, 10, 0])
def test_equal_to_brute_force(spark, pair, frequent):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    rows, counts = al.alignment(df, F.col("doc_id"), F.col("text"), pair, frequent)
    wanted, pairs = by_brute_force(pair, TEXTS)
    assert {r[0]: tuple(r)[1:] for r in rows.collect()} == dict(enumerate(wanted))
    assert {(r["a"], r["b"]): r["n"] for r in counts.collect()} == dict(pairs)


def test_odd_rows(spark, pair, monkeypatch):
    monkeypatch.setattr(al, "KNOWN", 1000)
    df = odd_documents(spark, "row")
    rows = al.alignment(df, F.col("doc_id"), F.col("text"), pair)[0].collect()
    assert len(rows) == df.count()
    assert {r["groups_sha256"] for r in rows if r["id"] in (1, 2)} == {""}
    assert all(r["n_links"] >= max(r["n_a"], r["n_b"]) >= r["n_groups"] > 0 for r in rows if r["id"] not in (1, 2))
    assert al.alignment(empty(df), F.col("doc_id"), F.col("text"), pair)[0].count() == 0


@pytest.mark.parametrize("text", [" " * 2_000_000, "a" * 1_000_000])
def test_very_long_words_and_white_space(pair, text):
    [found] = pair.align(pair.units(text))
    assert found[2] > 200_000
