from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from corpus_rows import DOCUMENTS, LOWER, empty, odd_documents, words
from pyspark.sql import functions as F

from spark_marts.llm import ngram_scores as g


def scores(df, **more):
    return g.scores(df, F.col("doc_id"), F.col("text"), F.col("doc_id") % 5 == 2, **more)


def plain(train: list[list[str]], texts: list[list[str]], smoothing: float, order: int) -> list[float]:
    """Every run of training, each smoothed by the next shorter one, by recursion from the longest context."""
    counts = Counter(w for t in train for w in t)
    tokens, distinct = sum(counts.values()), len(counts)
    runs = Counter(tuple(["\n", *t][i:i + n]) for t in train for n in range(2, order + 1) for i in range(len(t) + 2 - n))

    def chance(context: tuple, word: str) -> float:
        if not context:
            return (counts[word] + 1) / (tokens + distinct + 1)
        total = counts[context[0]] if len(context) == 1 else runs[context]
        if not total:
            return chance(context[1:], word)
        lent = smoothing * total ** g.GROWTH
        return (runs[(*context, word)] + lent * chance(context[1:], word)) / (total + lent)

    return [sum(math.log10(chance(tuple(["\n", *t][max(0, i + 2 - order):i + 1]), w)) for i, w in enumerate(t)) for t in texts]


@pytest.mark.parametrize(("smoothing", "order", "stretch"), [(g.SMOOTHING, 3, 1000), (5.0, 4, 1000), (4.0, 2, 7)])
def test_scores_match_the_recursive_model(spark, monkeypatch, smoothing, order, stretch):
    monkeypatch.setattr(g, "STRETCH", stretch)
    rng = random.Random(4)
    texts = []
    for i in range(200):
        w = ["start"]
        for _ in range(rng.randrange(30)):
            w.append(rng.choice([f"{w[-1][:1]}{rng.randrange(3)}", rng.choice("ABCDE") + str(rng.randrange(4)), f"rare{rng.randrange(300)}"]))
        texts.append(" ".join(w))
    df = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts)], DOCUMENTS)
    got = {r["key"]: r for r in scores(df, smoothing=smoothing, order=order).collect()}
    split = [[*words(t.translate(LOWER)), "\n"] for t in texts]
    train = [w for i, w in enumerate(split) if i % 5 != 2]
    counts = Counter(w for t in train for w in t)
    total = sum(counts.values()) + len(counts) + 1
    for i, want in enumerate(plain(train, split, smoothing, order)):
        assert got[i]["n_tokens"] == len(split[i])
        assert got[i]["n_known"] == sum(counts[w] > 0 for w in split[i])
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / total) for w in split[i]))
        assert got[i]["score"] == pytest.approx(want)
    held_out = [r for r in got.values() if r["held_out"]]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_odd_rows(spark):
    df = odd_documents(spark, "key")
    rows = scores(df).collect()
    assert len(rows) == df.count()
    assert all(r["n_tokens"] == 1 for r in rows if r["key"] in (1, 2, 3))
    assert all(r["score"] < 0 for r in rows)
    assert scores(empty(df)).count() == 0
    only_held_out = scores(df.where("doc_id = 12")).first()
    assert (only_held_out["score"], only_held_out["train_tokens"], only_held_out["n_known"]) == (0, 0, 0)


def test_rare_runs_keep_their_context_in_a_large_corpus(spark):
    """Pairs that occur twice among over 2 million tokens, in texts of several blocks."""
    filler = " ".join(["common"] * 60_000)
    texts = [filler if i % 5 != 2 else "red fox" for i in range(50)] + ["red fox", "blue owl"] * 2
    df = spark.createDataFrame([(i * 5 if i >= 50 else i, t, "en", "a", 0) for i, t in enumerate(texts)], DOCUMENTS).coalesce(1)
    got = {r["key"]: r for r in scores(df).collect()}
    assert got[2]["train_tokens"] > 2_000_000
    assert got[2]["score"] > got[2]["base_score"] + 4
