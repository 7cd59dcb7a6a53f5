"""Finding and removing test items that leaked into training documents.

The items' words go into one generalised suffix automaton, which recognises every run
of words of every item. A document streams through it once; at each word the automaton
knows the longest run ending there that some item holds too. A run of ``window`` words,
or a whole item that is shorter, is a leak.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import small_batches, written
from .words import utf8, word_blocks

WINDOW = 13
#: Text of test items per automaton.
BLOCK_BYTES = 1 << 20
#: 0-9, a-z and bytes of non-ASCII characters stay, A-Z are lower-cased, all others part words.
LETTERS = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


class Automaton:
    """Generalised suffix automaton over word sequences; a state stands for runs that occur at the same places."""

    def __init__(self, items: Iterable[tuple[str, bytes]], window: int = WINDOW):
        self.window = window
        self.arcs: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        by_words: dict[tuple[bytes, ...], list[str]] = {}
        for item, text in items:
            if words := tuple(text.translate(LETTERS).split()):
                by_words.setdefault(words, []).append(item)
        self.items = list(by_words.values())
        holds: dict[int, set[int]] = {}
        ends = []
        for k, words in enumerate(by_words):
            last = 0
            for word in words:
                last = self._add(last, word)
                ends.append((last, k))
        short: dict[int, list[tuple[int, int]]] = {}
        for k, words in enumerate(by_words):
            if len(words) < window:
                short.setdefault(self._at(words), []).append((len(words), k))
        self.ending = self._short_ends(short)
        for state, k in ends:  # the items of a state are those of all states that lead to it over links
            while state > 0 and k not in holds.setdefault(state, set()):
                holds[state].add(k)
                state = self.link[state]
        self.holds = holds

    def _add(self, last: int, word: bytes) -> int:
        """Add the next word of an item after state ``last``; the state of the item so far."""
        arcs, link, length = self.arcs, self.link, self.length
        if (there := arcs[last].get(word)) is not None:
            return there if length[there] == length[last] + 1 else self._split(last, word, there)
        new = self._state({}, length[last] + 1)
        while last != -1 and word not in arcs[last]:
            arcs[last][word] = new
            last = link[last]
        if last == -1:
            link[new] = 0
        else:
            there = arcs[last][word]
            link[new] = there if length[there] == length[last] + 1 else self._split(last, word, there)
        return new

    def _state(self, arcs: dict[bytes, int], length: int) -> int:
        self.arcs.append(arcs)
        self.link.append(0)
        self.length.append(length)
        return len(self.arcs) - 1

    def _split(self, last: int, word: bytes, there: int) -> int:
        """Part the runs of state ``there`` that end a shorter context from the longer ones."""
        half = self._state(dict(self.arcs[there]), self.length[last] + 1)
        self.link[half], self.link[there] = self.link[there], half
        while last != -1 and self.arcs[last].get(word) == there:
            self.arcs[last][word] = half
            last = self.link[last]
        return half

    def _at(self, words: tuple[bytes, ...]) -> int:
        state = 0
        for word in words:
            state = self.arcs[state][word]
        return state

    def _short_ends(self, short: dict[int, list[tuple[int, int]]]) -> dict[int, list[tuple[int, int]]]:
        """For each state, the short items (length, item) that end wherever its runs end."""
        ending: dict[int, list[tuple[int, int]]] = {}
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__) if short else ():
            if both := ending.get(self.link[state], []) + short.get(state, []):
                ending[state] = both
        return ending

    def leaks(self, text: bytes | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """A text's number of words, its leaked spans of words [start, end) in order, and the items they come from."""
        arcs, link, length, window, ending = self.arcs, self.link, self.length, self.window, self.ending
        at = state = run = 0
        spans: list[tuple[int, int]] = []
        matched: set[int] = set()
        found: set[int] = set()
        for words in word_blocks((text or b"").translate(LETTERS)):
            for word in words:
                at += 1
                following = arcs[state].get(word)
                while following is None and state:
                    state = link[state]
                    run = length[state]
                    following = arcs[state].get(word)
                if following is None:
                    continue
                state, run = following, run + 1
                start = at
                if run >= window:
                    matched.add(state)
                    start = at - run
                if state in ending:
                    for size, k in ending[state]:
                        if size <= run:
                            found.add(k)
                            start = min(start, at - size)
                if start < at:
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, at))
        for state in matched:  # up to the state that holds the last ``window`` words
            while length[link[state]] >= window:
                state = link[state]
            found |= self.holds[state]
        return at, spans, {name for k in found for name in self.items[k]}


def cut(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the given spans of words and what stands between the words of a span."""
    kept, done, at, k = [], 0, 0, 0
    for word in re.finditer(rb"[0-9A-Za-z\x80-\xff]+", text):
        if k == len(spans):
            break
        if at == spans[k][0]:
            kept.append(text[done:word.start()])
        at += 1
        if at == spans[k][1]:
            done, k = word.end(), k + 1
    return b"".join(kept) + text[done:]


def find_leaks(documents: DataFrame, items: DataFrame, key: list[Column], text: Column, item_id: Column, item_text: Column,
               window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The benchmark words in each document: ``key0`` .., ``text``, ``n_words``, ``spans`` and ``items``.

    ``spans`` lists the leaked runs of words as [start, end), in order and apart; ``items`` the ids of the
    items with a leaked window, as sorted strings. Null and empty texts have no words, and an item without words
    never matches. Items of equal text are all reported. A row per document row comes back, repeated ones included.

    The items are matched in blocks of about ``block_bytes`` bytes, each against all documents, so that
    an automaton's size is bounded for a benchmark of any size.
    """
    told = items.select(F.coalesce(item_id.cast("string"), F.lit("")).alias("item"), F.coalesce(item_text.cast("string"), F.lit("")).alias("text")).distinct()
    size = told.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    names = [f"key{i}" for i in range(len(key))]
    no_spans, no_items = F.array().cast("array<struct<start:long,end:long>>"), F.array().cast("array<string>")
    rows = small_batches(documents).select(*[k.alias(n) for k, n in zip(key, names, strict=True)], text.cast("string").alias("text"),
                                           F.lit(0).cast("long").alias("n_words"), no_spans.alias("spans"), no_items.alias("items"))
    for block in range(blocks):
        chosen = told.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        if block:
            rows = written(rows, "leaks")
        rows = rows.mapInArrow(_matcher([(r["item"], r["text"].encode()) for r in chosen], window), rows.schema)
    return rows


def _matcher(items: list[tuple[str, bytes]], window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function over batches of documents that adds what the given items find to ``n_words``, ``spans`` and ``items``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(items, window)
        for batch in batches:
            rest = batch.num_columns - 3
            counts, spans, names = [], [], []
            for data, before, known in zip(utf8(batch.column("text")), batch.column("spans").to_pylist(), batch.column("items").to_pylist(), strict=True):
                n, new, found = automaton.leaks(data)
                counts.append(n)
                spans.append([{"start": a, "end": b} for a, b in (joined([(x["start"], x["end"]) for x in before] + new) if before else new)])
                names.append(sorted(found.union(known)))
            kinds = [batch.schema.field(i).type for i in range(rest, rest + 3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:rest], *map(pa.array, (counts, spans, names), kinds)], schema=batch.schema)
    return run


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap made one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and merged[-1][1] >= start:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def hit_words(spans: Column) -> Column:
    """Number of words that ``spans`` cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])


def contaminated(n_hit: Column, n_words: Column, percent: int = 5) -> Column:
    """Whether the leaked words are at least ``percent`` of a document's words, and any at all."""
    return (n_hit > 0) & (n_hit * 100 >= n_words * percent)


def without_spans(leaks: DataFrame, least: int = WINDOW) -> DataFrame:
    """Rows of ``find_leaks`` with leaked spans of ``least`` words or more cut out of ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            spans = [[(x["start"], x["end"]) for x in row if x["end"] - x["start"] >= least] for row in batch.column("spans").to_pylist()]
            texts = [t if t is None or not s else cut(t, s) for t, s in zip(utf8(batch.column(at)), spans, strict=True)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, pa.binary()).cast(batch.schema.field(at).type))
    return leaks.mapInArrow(run, leaks.schema)


def document_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``find_leaks`` for tables with ``doc_id`` and ``text``, and ``item_id`` and ``text``."""
    return find_leaks(documents, benchmark, [F.col("doc_id")], F.col("text"), F.col("item_id"), F.col("text")).withColumnRenamed("key0", "doc_id")
