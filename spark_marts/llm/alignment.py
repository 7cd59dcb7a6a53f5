"""Aligning the tokens that two tokenizers cut the same texts into.

Where tokens of both end at the same byte, the text falls into groups. A link is a pair of tokens, one of each
tokenizer, that share bytes. How often the whole corpus links two token ids tells which id of one vocabulary stands for an id of the other,
as needed to carry embeddings or scores from one model to another.

Most groups hold one token on each side with the same bytes. These need no pairs at all: a map from each id to the other vocabulary's id with the same bytes is
worked out once, and a task counts such groups in one vector as long as the vocabulary. Only the pairs of other groups are shuffled.
To score a document's links, these vectors and a bounded number of the most frequent other pairs go to every task. Documents with rarer pairs
look those up by a join, whose keys are rare by definition.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import small_batches, written
from .token_lengths import SPLIT_PATTERN

#: Pairs that every task holds, at most.
FREQUENT = 1 << 18
#: Units whose alignment a task remembers, and the longest of these.
KNOWN, LONG_UNIT = 500_000, 1_000
AFTER_SPACE = re.compile(r"\s ")
UNIT = re.compile(r" ((?:[^ ]|(?<=\s) )*)")
SPACE = "▁"

#: Groups as text and their number, tokens of each vocabulary, ids of ``a`` in one-to-one groups of equal bytes, all other linked pairs as ``a * size of b + b``.
Unit = tuple[str, int, int, int, tuple[int, ...], tuple[int, ...]] | None


@dataclass
class Pair:
    """Two tokenizers, from the contents of a byte-level BPE file (``a``) and of a SentencePiece model (``b``)."""
    a: bytes
    b: bytes

    def __getstate__(self) -> dict:
        return {"a": self.a, "b": self.b}

    @cached_property
    def ids(self) -> dict[bytes, int]:
        """Ids of ``a`` by their bytes, without special tokens. Byte-level files write each byte as a character: printable ones as themselves, the others from U+0100 on."""
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        content = json.loads(self.a)
        special = {t["id"] for t in content["added_tokens"]}
        return {bytes(byte[c] for c in entry): i for entry, i in content["model"]["vocab"].items() if i not in special}

    @cached_property
    def left(self) -> tiktoken.Encoding:
        """In these files an id is also the rank of the merge that makes it."""
        return tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ids, special_tokens={})

    @cached_property
    def patient(self) -> tokenizers.Tokenizer:
        """The same tokenizer, slower, but steady on words and white space of a million characters."""
        found = tokenizers.Tokenizer.from_str(self.a.decode())
        found.encode_special_tokens = True
        return found

    @cached_property
    def right(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.b)

    @cached_property
    def left_bytes(self) -> list[bytes]:
        found = [b""] * (1 + max(self.ids.values()))
        for entry, i in self.ids.items():
            found[i] = entry
        return found

    @cached_property
    def right_bytes(self) -> list[bytes]:
        model = self.right
        return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(model.get_piece_size())]

    @cached_property
    def same(self) -> list[int]:
        """For each id of ``a``, the id of ``b`` with the same bytes, or -1. Whole pieces come before single bytes."""
        ids = {}
        for i, b in enumerate(self.right_bytes):
            if not (self.right.is_control(i) or self.right.is_unknown(i)) and (b not in ids or self.right.is_byte(ids[b])):
                ids[b] = i
        return [ids.get(b, -1) for b in self.left_bytes]

    @cached_property
    def one_to_one(self) -> list[str]:
        return [f"{a}|{b}" for a, b in enumerate(self.same)]

    def units(self, text: str) -> list[str]:
        """The text, cut at each space that follows a character other than white space. With a space before each unit, no token of either vocabulary goes past such a place."""
        return text.split(" ") if not AFTER_SPACE.search(text) and text[0] != " " else UNIT.findall(" " + text)

    def align(self, units: list[str]) -> Iterator[Unit]:
        """How both vocabularies cut each unit; None if one doesn't give back just its bytes."""
        size, left, right, same, groups_of = len(self.right_bytes), self.left_bytes, self.right_bytes, self.same, self.one_to_one
        space = [self.right.piece_to_id(SPACE)]
        for unit, b in zip(units, self.right.encode(units, num_threads=1), strict=True):
            spaced = " " + unit
            a, b, whole = self.left.encode_ordinary(spaced) if len(unit) < LONG_UNIT else self.patient.encode(spaced, add_special_tokens=False).ids, b or space, spaced.encode()
            p, q = [left[i] for i in a], [right[i] for i in b]
            if b"".join(p) != whole or b"".join(q) != whole:
                yield None
                continue
            groups, alike, pairs, i, j, first_i, first_j = [], [], [], 0, 0, 0, 0
            gap = len(p[0]) - len(q[0])  # how far the current token of a ends after that of b
            while True:
                if gap:
                    pairs.append(a[i] * size + b[j])
                    if gap < 0:
                        i += 1
                        gap += len(p[i])
                    else:
                        j += 1
                        gap -= len(q[j])
                    continue
                if i == first_i and j == first_j and same[a[i]] == b[j]:
                    alike.append(a[i])
                    groups.append(groups_of[a[i]])
                else:
                    pairs.append(a[i] * size + b[j])
                    groups.append(",".join([str(x) for x in a[first_i:i + 1]]) + "|" + ",".join([str(x) for x in b[first_j:j + 1]]))
                first_i = i = i + 1
                first_j = j = j + 1
                if i == len(a):
                    break
                gap = len(p[i]) - len(q[j])
            yield ";".join(groups), len(groups), len(a), len(b), tuple(alike), tuple(pairs)


def tokenizer_pair(folder: str | None = None, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model") -> Pair:
    """The two tokenizer files in ``folder``, by default the one that TOKENIZER_DIR names."""
    contents = []
    for name in (a, b):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            contents.append(file.read())
    return Pair(*contents)


def aligned(documents: DataFrame, key: Column, text: Column, pair: Pair) -> DataFrame:
    """One row per document, with its one-to-one ids (``same``) and its other pairs with their numbers (``pairs``, ``times``) as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, known = TaskContext.get().partitionId() << 32, {}
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                units = pair.units(text) if text else []
                new = [u for u in set(units) if u not in known]
                if len(known) + len(new) > KNOWN:
                    known, new = {}, list(set(units))
                here = dict(zip(new, pair.align(new), strict=True))
                found = [known.get(u) or here[u] for u in units] if known else [here[u] for u in units]
                known |= {u: x for u, x in here.items() if x and len(u) < 100}
                if not found or None in found:
                    rows.append((number, 0, 0, 0, 0, "", b"", b"", b""))
                else:
                    groups, n_groups, n_a, n_b, same, other = zip(*found, strict=True)
                    same = np.fromiter(chain.from_iterable(same), np.int32)
                    other = np.fromiter(chain.from_iterable(other), np.int64)
                    codes, times = np.unique(other, return_counts=True)
                    rows.append((number, sum(n_a), sum(n_b), sum(n_groups), len(same) + len(other), hashlib.sha256(";".join(groups).encode()).hexdigest(),
                                 same.tobytes(), codes.tobytes(), times.astype(np.int32).tobytes()))
                number += 1
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", *names])

    names = ["row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "same", "pairs", "times"]
    types = [pa.int64()] * 5 + [pa.string()] + [pa.binary()] * 3
    rows = small_batches(documents, "4m").select(key.alias("id"), text.cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, same binary, pairs binary, times binary")


def pair_counts(rows: DataFrame, pair: Pair) -> DataFrame:
    """How many links of all documents hold each pair of ids: (``pair``, ``b``, ``n``)."""
    size = len(pair.right_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same, to = np.zeros(len(pair.left_bytes), np.int64), np.array(pair.same)
        for batch in batches:
            same += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=len(same))
            codes, place = np.unique(np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int64), return_inverse=True)
            times = np.bincount(place, np.frombuffer(b"".join(batch.column(2).to_pylist()), np.int32), minlength=len(codes)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(times)], names=["pair", "n"])
        met = np.flatnonzero(same)
        yield pa.RecordBatch.from_arrays([pa.array(met * size + to[met]), pa.array(same[met])], names=["pair", "n"])

    counted = rows.select("same", "pairs", "times").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return counted.select("pair", (F.col("pair") % size).alias("b"), "n")


def alignment(documents: DataFrame, key: Column, text: Column, pair: Pair, frequent: int = FREQUENT) -> tuple[DataFrame, DataFrame]:
    """How the tokens of each document align, and how often each pair of ids is linked in all of them.

    The first table has one row per document: ``id``; ``n_a`` and ``n_b`` tokens; ``n_groups``; ``n_links``; ``n_best``, the links whose pair is the most frequent one of its
    ``b`` id in the corpus, ties included; ``count_sum``, the sum of the corpus-wide counts over its links; ``groups_sha256``. The second has (``a``, ``b``, ``n``, ``best``).

    A text is encoded with a space before it; strings that look like special tokens are ordinary text. Null and empty texts, and those that a tokenizer can't
    give back byte by byte, have no tokens: zeros and an empty hash. Each row counts for itself, repeated rows and null ids included. Other columns are ignored.
    """
    rows = written(aligned(documents, key, text, pair), "aligned")
    counts = written(pair_counts(rows, pair), "pair-counts")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))  # at most one row for each id of the second vocabulary
    counts = written(counts.join(F.broadcast(most), "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "pair-ranks")
    scored = written(_looked_up(rows, pair, _one_to_one(counts, pair), _most_frequent(counts, frequent)), "link-scores")

    asked = scored.where(F.size("rare") > 0).select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", F.col("r.rare").alias("pair"), F.col("r.times").alias("times"))
    rare = asked.join(counts, "pair").groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum"))
    both = [(F.col(c) + F.coalesce(more, F.lit(0))).alias(c) for c, more in (("n_best", "more_best"), ("count_sum", "more_sum"))]
    per_document = scored.join(rare, "row", "left").select("id", "n_a", "n_b", "n_groups", "n_links", *both, "groups_sha256")
    size = len(pair.right_bytes)
    return per_document, counts.select(F.floor(F.col("pair") / size).cast("int").alias("a"), (F.col("pair") % size).cast("int").alias("b"), "n", "best")


def _one_to_one(counts: DataFrame, pair: Pair) -> pa.Table:
    """Counts of the pairs with equal bytes, at most one for each id of the first vocabulary."""
    size = len(pair.right_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same = np.array(pair.same)
        for batch in batches:
            codes = batch.column(0).to_numpy()
            yield batch.filter(pa.array(same[codes // size] == codes % size))
    return counts.select("pair", "n", "best").mapInArrow(run, "pair long, n long, best boolean").toArrow()


def _most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """All pairs that occur at least 2^k times, for the smallest k with at most ``limit`` such pairs."""
    power = F.floor(F.log2("n")).cast("int")
    room, least = limit, None
    for row in sorted(counts.groupBy(power.alias("power")).count().collect(), key=lambda r: -r["power"]):
        room -= row["count"]
        if room < 0:
            break
        least = row["power"]
    return counts.where(F.lit(False) if least is None else power >= least).select("pair", "n", "best").toArrow()


def _looked_up(rows: DataFrame, pair: Pair, one_to_one: pa.Table, frequent: pa.Table) -> DataFrame:
    """Sums over the links that every task knows the counts of; the pairs that are left, with their numbers, in ``rare`` and ``times``."""
    size = len(pair.right_bytes)
    n, best = np.zeros(len(pair.left_bytes), np.int64), np.zeros(len(pair.left_bytes), bool)
    at = one_to_one["pair"].to_numpy() // size
    n[at], best[at] = one_to_one["n"].to_numpy(), one_to_one["best"].to_numpy()
    frequent = frequent.sort_by("pair")
    # A last entry that no pair equals keeps every place inside the arrays.
    codes, code_n, code_best = (np.append(frequent[c].to_numpy(), end) for c, end in (("pair", np.iinfo(np.int64).max), ("n", 0), ("best", False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, rare = [], []
            for same, pairs, times in zip(*(batch.column(c).to_pylist() for c in ("same", "pairs", "times")), strict=True):
                same, pairs, times = np.frombuffer(same, np.int32), np.frombuffer(pairs, np.int64), np.frombuffer(times, np.int32).astype(np.int64)
                place = np.searchsorted(codes, pairs)
                known = codes[place] == pairs
                place, often = place[known], times[known]
                sums.append((int(best[same].sum() + often[code_best[place]].sum()), int(n[same].sum() + (often * code_n[place]).sum())))
                rare.append((pairs[~known], times[~known]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array([x[i] for x in sums], pa.int64()) for i in (0, 1)),
                                              *(pa.array([x[i] for x in rare], pa.list_(pa.int64())) for i in (0, 1))], names=[*kept, "n_best", "count_sum", "rare", "times"])

    kept = ["id", "row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    kind = rows.schema["id"].dataType.simpleString()
    return small_batches(rows).mapInArrow(run, f"id {kind}, row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long, rare array<long>, times array<long>")
