from __future__ import annotations

import random
import re

from corpus_rows import DOCUMENTS, LOWER, empty, odd_documents
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spark_marts.llm import decontamination as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text: str | None, items: list[tuple[str, str]], window: int) -> tuple[int, set[int], set[str]]:
    """Number of words, leaked positions and items, by looking at every window of every item."""
    w = WORD.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for name, item in items:
        own = WORD.findall(item.translate(LOWER))
        size = min(window, len(own))
        runs = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(w) - size + 1):
            if tuple(w[i:i + size]) in runs:
                hit |= set(range(i, i + size))
                found.add(name)
    return len(w), hit, found


letters = st.lists(st.sampled_from("a b c".split()), max_size=25).map(" ".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(letters, max_size=5), letters, st.integers(1, 6))
def test_automaton_matches_every_window(items, text, window):
    named = [(str(i), t) for i, t in enumerate(items)]
    n, spans, found = d.Automaton([(k, t.encode()) for k, t in named], window).leaks(text.encode())
    count, hit, names = plain(text, named, window)
    assert (n, found) == (count, names)
    assert [i for a, b in spans for i in range(a, b)] == sorted(hit)


def test_leaks_in_blocks_of_items_are_the_same(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(30)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice((3, 13, 40))))) for i in range(40)]
    texts = []
    for i in range(60):
        own = rng.choices(vocabulary, k=50)
        part = items[rng.randrange(40)][1].split()
        own[10:10] = part[: rng.choice((2, 13, 40))]
        texts.append((i, "-".join(own).upper() if i % 2 else " ".join(own), "en", "a", 0))
    documents = spark.createDataFrame(texts, DOCUMENTS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 1500):
        got = d.find_leaks(documents, benchmark, [F.col("doc_id")], F.col("text"), F.col("item_id"), F.col("text"), block_bytes=size).collect()
        for r in got:
            n, hit, names = plain(texts[r["key0"]][1], [(str(i), t) for i, t in items], 13)
            assert (r["n_words"], r["items"]) == (n, sorted(names))
            assert [i for s in r["spans"] for i in range(s["start"], s["end"])] == sorted(hit)


def test_odd_rows_and_cutting(spark):
    df = odd_documents(spark, "items")
    item = df.where("doc_id = 10").first()["text"]
    benchmark = spark.createDataFrame([(1, item), (None, item), (3, None), (4, ""), (5, "ÀB")], "item_id long, text string")
    leaks = d.document_leaks(df, benchmark)
    got = {r["doc_id"]: r for r in leaks.collect()}
    assert leaks.count() == df.count()
    assert (got[10]["items"], got[10]["n_words"]) == (["", "1"], 30)
    assert got[7]["items"] == ["5"]
    assert got[1]["n_words"] == got[3]["n_words"] == 0
    assert d.document_leaks(empty(df), benchmark).count() == 0
    assert d.document_leaks(df, empty(benchmark)).where("size(items) > 0").count() == 0
    cleaned = {r["doc_id"]: r["text"] for r in d.without_spans(leaks).collect()}
    assert cleaned[10] == "."
    assert cleaned[11] == df.where("doc_id = 11").first()["text"]
    assert d.cut(b"one two, three four", [(1, 3)]) == b"one  four"
