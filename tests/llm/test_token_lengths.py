from __future__ import annotations

import pytest
from corpus_rows import DOCUMENTS, empty, odd_documents, sentence

from spark_marts.llm import token_lengths as t


def test_totals_for_every_limit(spark):
    lengths = [0, 0, 3, 3, 3, 10, 1030, 5000, 5000, 5001]
    histogram = spark.createDataFrame([(x, lengths.count(x)) for x in set(lengths)], "length long, n_docs long")
    limits = (1, 4, 1024, 6000)
    rows = {r["limit"]: r for r in t.context_totals(histogram, limits).collect()}
    assert set(rows) == set(lengths) | set(limits)
    for limit, row in rows.items():
        kept = sum(min(x, limit) for x in lengths)
        assert (row["n_docs"], row["docs_over"], row["tokens_kept"], row["tokens_cut"], row["tokens_total"]) == (
            lengths.count(limit), sum(x > limit for x in lengths), kept, sum(lengths) - kept, sum(lengths))
        assert row["share_within"] == pytest.approx(sum(x <= limit for x in lengths) / len(lengths))


def test_histogram_counts_encoded_documents(spark):
    file = t.vocabulary_file()
    tokens = t.encoding(file)
    texts = [sentence(i, 5 + i % 4) for i in range(50)] + ["<|endoftext|>", "", None]
    df = spark.createDataFrame([(i, x, "en", "a", 0) for i, x in enumerate(texts)], DOCUMENTS)
    want: dict[int, int] = {}
    for x in texts:
        n = len(tokens.encode_ordinary(x)) if x else 0
        want[n] = want.get(n, 0) + 1
    assert dict(t.length_histogram(df, file).collect()) == want


def test_odd_rows(spark):
    df = odd_documents(spark, "length")
    histogram = t.length_histogram(df, t.vocabulary_file())
    assert sum(r["n_docs"] for r in histogram.collect()) == df.count()
    none = t.context_totals(t.length_histogram(empty(df), t.vocabulary_file()), (8,)).collect()
    assert [(r["limit"], r["tokens_total"], r["share_within"]) for r in none] == [(8, 0, None)]
