from __future__ import annotations

import random
import re
from collections import Counter

from corpus_rows import DOCUMENTS, empty, odd_documents, sentence, words
from pyspark.sql import functions as F

from spark_marts.llm import quality


def plain(text: str | None) -> dict[str, int]:
    w, text = words(text), text or ""
    runs = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    often = Counter(runs)
    lines = [x for x in text.split("\n") if words(x)]
    return {"n_words": len(w), "word_chars": sum(map(len, w)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_distinct_words": len(set(w)),
            "n_repeat_words": len({k for i, run in enumerate(runs) if often[run] > 1 for k in range(i, i + 5)})}


def measured(df):
    return quality.measures(df, [F.col("doc_id")], F.col("text"))


def test_measures_match_counting_by_hand(spark):
    rng = random.Random(2)
    texts = [rng.choice(" \t\n\x0b").join(rng.choices(["a", "bb", "c#", "|", "É", "\nx", "y\n\n"], k=rng.randrange(60))) for _ in range(150)]
    rows = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts)], DOCUMENTS).union(odd_documents(spark).where("doc_id < 5"))
    texts_of = [r["text"] for r in rows.select("text").collect()]
    for row, text in zip(measured(rows).collect(), texts_of, strict=True):
        want = plain(text)
        assert {k: row[k] for k in want} == want, text


def test_defects_are_learnt_without_labels(spark):
    def text(i: int) -> str:
        good = "\n".join(sentence(i * 10 + k, 12) for k in range(4))
        return (good, good, good, good, good, good, re.sub(r"\b ", "### ", good), good.upper().replace(" ", "!! "), (good.split()[0] + " ") * 60)[i % 9]
    rows = spark.createDataFrame([(i, text(i), "en", "a", 0) for i in range(900)], DOCUMENTS)
    got = {r["doc_id"]: r["accepted"] for r in quality.judged(measured(rows)).collect()}
    assert sum(got[i] == (i % 9 < 6) for i in got) / len(got) > 0.98


def test_odd_rows(spark):
    df = odd_documents(spark, "n_words").drop("n_words")
    rows = quality.judged(measured(df)).withColumn("failed", quality.too_poor()).collect()
    assert len(rows) == df.count()
    assert all(r["failed"] for r in rows if r["doc_id"] in (1, 2, 3, 7))
    assert {r["accepted"] for r in rows} <= {True, False}
    assert quality.judged(measured(empty(df))).count() == 0


def test_fit_without_rows_keeps_the_first_guess():
    assert quality.fit([], 3).good == quality.START[0]
