"""Language-model scores of documents from a weighted backoff automaton.

The model is learnt from the corpus itself and holds every word run (n-gram) of the training documents, however
large the corpus is. Its states are runs that a next word can follow. An arc for a word carries that word's smoothed log-probability;
where a state has no arc for a word, its failure arc leads to the next shorter run at the cost of a backoff weight.
One walk from left to right carries the state through each text and adds up what its arcs cost.

No task could hold all of the automaton. So texts are dealt into blocks, and each block is scored by the part that
its own runs touch. Blocks send their runs, as 64-bit hashes with counts, to where the same runs of all blocks
are summed, and get back what the other blocks counted. Smoothing needs no more than the counts of a run and of its context, so one such exchange is enough.
Words have 64-bit hashes. Those of longer runs grow with the corpus, so that about one run in 100,000 shares its hash with another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import small_batches, written
from .words import utf8, word_blocks

ORDER = 3
#: A context that occurs n times takes the next shorter one for as much as SMOOTHING * n ** GROWTH occurrences. The more often
#: a context occurs, the more different words follow it; on held-out texts this does as well as counting those words for each context.
SMOOTHING, GROWTH = 3.0, 0.8
#: Ends each text, and stands before its first word. No word holds white space. Its number is 0 in each block.
END = b"\n"
#: Tokens of a block, unless a single text has more, and tokens of the corpus for each part that runs are dealt to.
BLOCK_TOKENS = 1_000_000
PART_TOKENS = 500_000
#: Tokens that each of a block's walks takes.
STRETCH = 1000
#: Bits that the hash of a run has beyond those that number all runs of its length.
SPARE_BITS = 17
MIX = np.uint64(0x9E3779B97F4A7C15)
SENT = "level int, part long, block long, hashes binary, counts binary"
SUMS = "level int, part long, block long, others binary, fresh long"


@dataclass(frozen=True)
class Runs:
    """The different runs of one length in a block.

    ``context`` is a run without its last word and ``suffix`` the run without its first, both as places among the runs one word shorter; ``last`` is the
    number of its last word. ``at`` has the place of the run that ends at each token, -1 where the text is too short for one.
    """
    hashes: np.ndarray
    context: np.ndarray
    suffix: np.ndarray
    last: np.ndarray
    at: np.ndarray


def blocks(rows: DataFrame) -> DataFrame:
    """Texts (``key``, ``held_out``, ``text``) as blocks of numbered words. A-Z are lower-cased.

    ``codes`` has the numbers of all texts, each closed by 0; ``words`` the hash of each number's word.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, sizes, codes, tokens, made = {END: 0}, [], [], [], 0, 0

        def block() -> pa.RecordBatch:
            flat = np.concatenate(codes)
            words = np.array([xxhash.xxh64_intdigest(w) for w in number], np.uint64)
            out = np.concatenate([h.column(1).to_numpy(zero_copy_only=False) for h in held])
            keys = pa.concat_arrays([h.column(0) for h in held])
            ends = pa.array([0, len(keys)], pa.int32())
            return pa.RecordBatch.from_arrays([
                pa.array([TaskContext.get().partitionId() << 32 | made], pa.int64()), pa.ListArray.from_arrays(ends, keys), pa.ListArray.from_arrays(ends, pa.array(out)),
                pa.ListArray.from_arrays(ends, pa.array(sizes, pa.int64())), pa.array([_packed(flat)], pa.binary()),
                pa.array([words.tobytes()], pa.binary()), pa.array([int(np.array(sizes)[~out].sum())], pa.int64())],
                names=["block", "keys", "held_out", "sizes", "codes", "words", "train_tokens"])

        for batch in batches:
            start = 0
            for i, text in enumerate(utf8(batch.column(2)), 1):
                size = 1
                for words in word_blocks((text or b"").lower()):
                    codes.append(np.array([number.setdefault(w, len(number)) for w in words], np.int32))
                    size += len(words)
                codes.append(np.zeros(1, np.int32))
                sizes.append(size)
                tokens += size
                if tokens >= BLOCK_TOKENS or i == batch.num_rows:
                    held.append(batch.slice(start, i - start))
                    start = i
                if tokens >= BLOCK_TOKENS:
                    yield block()
                    number, held, sizes, codes, tokens, made = {END: 0}, [], [], [], 0, made + 1
        if sizes:
            yield block()
    kind = rows.schema["key"].dataType.simpleString()
    return rows.select("key", "held_out", "text").mapInArrow(
        run, f"block long, keys array<{kind}>, held_out array<boolean>, sizes array<long>, codes binary, words binary, train_tokens long")


def block_runs(code: np.ndarray, word: np.ndarray, order: int, bits: int = 64) -> list[Runs]:
    """Runs of 1 to ``order`` words; those of two or more have hashes of ``bits`` bits. A run may start with the end of the text before, but never goes past it."""
    unused, full = np.uint64(64 - bits), word
    none = np.zeros(len(word), np.int64)
    levels = [Runs(word, none, none, np.arange(len(word)), code)]
    for length in range(2, order + 1):
        before = np.concatenate([[0 if length == 2 else -1], levels[-1].at[:-1]])
        if length > 2:
            before[1:][code[:-1] == 0] = -1
        fits = before >= 0
        pairs, first, place = np.unique(before[fits] * len(word) + code[fits], return_index=True, return_inverse=True)
        context, last = np.divmod(pairs, len(word))
        at = np.full(len(code), -1)
        at[fits] = place
        full = full[context] * MIX + word[last]
        levels.append(Runs(full >> unused << unused, context, levels[-1].at[fits][first], last, at))
    return levels


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers with their first bytes first, then their second ones, and so on, compressed. Small or like numbers take little room so."""
    return zstandard.ZstdCompressor(level=1).compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes())


def _unpacked(packed: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def shorter_weight(seen: np.ndarray, smoothing: float) -> np.ndarray:
    """Share that the next shorter context has in the chances of words after contexts that occur ``seen`` times; 1 for new ones."""
    return smoothing / (smoothing + seen ** (1 - GROWTH))


def trained(runs: Runs, train: np.ndarray) -> np.ndarray:
    """How often each run ends at a token of ``train``."""
    return np.bincount(runs.at[train & (runs.at >= 0)], minlength=len(runs.hashes))


def _sent(block: int, level: int, hashes: np.ndarray, counts: np.ndarray, parts: int) -> pa.RecordBatch:
    """Rows of ``SENT``, in the order of the hashes; each hash is kept as its distance from the one before."""
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]
    part = (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
    cuts = list(zip(starts, [*starts[1:], len(part)], strict=True))
    return pa.RecordBatch.from_arrays([
        pa.array([level] * len(cuts), pa.int32()), pa.array(part[starts].astype(np.int64)), pa.array([block] * len(cuts), pa.int64()),
        pa.array([_packed(np.diff(hashes[a:b], prepend=np.uint64(0))) for a, b in cuts], pa.binary()),
        pa.array([_packed(counts[a:b]) for a, b in cuts], pa.binary())], names=["level", "part", "block", "hashes", "counts"])


def summed(sent: DataFrame) -> DataFrame:
    """For each block, what all others counted for the hashes it sent. ``fresh`` adds up to the number of different hashes that were counted at all."""
    def run(group: pa.Table) -> pa.Table:
        lists = [np.cumsum(_unpacked(x, np.uint64), dtype=np.uint64) for x in group["hashes"].to_pylist()]
        counts = np.concatenate([_unpacked(x) for x in group["counts"].to_pylist()])
        different, place = np.unique(np.concatenate(lists), return_inverse=True)
        sums = np.zeros(len(different), np.int64)
        np.add.at(sums, place, counts)
        others = np.split(sums[place] - counts, np.cumsum([len(x) for x in lists])[:-1])
        return pa.table({"level": group["level"], "part": group["part"], "block": group["block"], "others": pa.array([_packed(x) for x in others], pa.binary()),
                         "fresh": pa.array([int((sums > 0).sum()), *[0] * (len(lists) - 1)], pa.int64())})
    return sent.groupBy("level", "part").applyInArrow(run, SUMS)


def _received(sums: pa.Table, level: int, hashes: np.ndarray) -> np.ndarray:
    """What other blocks counted, in the order of ``hashes``, which are those that the block sent."""
    rows = sorted((r for r in sums.select(["level", "part", "others"]).to_pylist() if r["level"] == level), key=lambda r: r["part"])
    others = np.zeros(len(hashes), np.int64)
    others[np.argsort(hashes)] = np.concatenate([_unpacked(r["others"]) for r in rows])
    return others


@dataclass(frozen=True)
class Automaton:
    """The part of the model that a block's texts touch.

    States are numbered by length and place; the last one is the empty run. ``backoff`` and ``failure`` have the cost and the goal of each state's
    failure arc. ``arcs`` has a number for the state and word of each other arc, in order, ``weights`` and ``goals`` its log-probability and goal.
    """
    code: np.ndarray
    n_words: int
    order: int
    backoff: np.ndarray
    failure: np.ndarray
    arcs: np.ndarray
    weights: np.ndarray
    goals: np.ndarray

    @classmethod
    def built(cls, levels: list[Runs], counts: list[np.ndarray], words: np.ndarray, smoothing: float) -> Automaton:
        """``words`` has the probability of each word by itself, ``counts`` how often each run occurs in training. Runs that training lacks have no arc."""
        n_words, first = len(words), np.cumsum([0, *(len(c) for c in counts[:-1])])
        empty, chance = first[-1], words
        failure, arcs, weights, goals = [np.full(n_words, empty)], [], [], []
        for k, runs in enumerate(levels[1:], 1):
            seen, own = counts[k - 1][runs.context], counts[k]
            shorter = shorter_weight(seen, smoothing)
            chance = (1 - shorter) * own / np.maximum(seen, 1) + shorter * chance[runs.suffix]
            suffix, known = first[k - 1] + runs.suffix, own > 0
            if k < len(levels) - 1:
                failure.append(suffix)
            goal = np.where(runs.last == 0, 0, first[k] + np.arange(len(own)) if k < len(levels) - 1 else suffix)
            arcs.append(((first[k - 1] + runs.context) * n_words + runs.last)[known])
            weights.append(np.log10(chance[known]))
            goals.append(goal[known])
        alone = np.arange(n_words)
        return cls(levels[0].at, n_words, len(levels), np.log10(shorter_weight(np.concatenate(counts[:-1]), smoothing)), np.concatenate(failure),
                   np.concatenate([*arcs, empty * n_words + alone]), np.concatenate([*weights, np.log10(words)]), np.concatenate([*goals, np.where(counts[0] > 0, alone, empty)]))

    def walk(self) -> np.ndarray:
        """Log10 probability of each token of the block.

        Many walks go on side by side, each through its own stretch of tokens. A state tells the last ``order - 1`` words at most,
        so a walk that begins that many words before its stretch enters it in the same state as one that began with the text.
        """
        ahead = self.order - 1
        walks = -(-len(self.code) // STRETCH)
        codes = np.concatenate([np.zeros(ahead, np.int64), self.code, np.zeros(walks * STRETCH - len(self.code), np.int64)])
        at, state = np.arange(walks) * STRETCH, np.full(walks, len(self.backoff))
        found = np.zeros((STRETCH + ahead, walks))
        for step, total in enumerate(found):
            word, left = codes[at + step], np.arange(walks)
            while len(left):
                wanted = state[left] * self.n_words + word[left]
                arc = np.searchsorted(self.arcs, wanted)
                there = self.arcs[arc] == wanted
                through, arc, left = left[there], arc[there], left[~there]
                total[through] += self.weights[arc]
                state[through] = self.goals[arc]
                total[left] += self.backoff[state[left]]
                state[left] = self.failure[state[left]]
        return found[ahead:].T.ravel()[:len(self.code)]


def scores(documents: DataFrame, key: Column, text: Column, held_out: Column, order: int = ORDER, smoothing: float = SMOOTHING) -> DataFrame:
    """Log10 probability of every text under a model of the texts that aren't held out.

    Columns: ``key``; ``held_out``; ``n_tokens``, the words and one end; ``n_known``, those that occur in training; ``train_tokens``;
    ``base_score``, by smoothed word counts alone; ``score``, by the automaton of runs of up to ``order`` words (2 or more). Each row is scored for itself,
    repeated rows and null keys included. Null and empty texts have the end only. A null ``held_out`` counts as false. Without training texts every score is 0.
    """
    rows = small_batches(documents).select(key.alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"), text.cast("string").alias("text"))
    texts = written(blocks(rows), "text-blocks")
    tokens, everything = texts.agg(F.coalesce(F.sum("train_tokens"), F.lit(0)), F.coalesce(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0))).first()
    parts, bits = 1 + everything // PART_TOKENS, min(64, everything.bit_length() + SPARE_BITS)

    def counted(lengths: range) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    train = ~np.repeat(np.array(row["held_out"], bool), row["sizes"])
                    levels = block_runs(_unpacked(row["codes"], np.int32).astype(np.int64), np.frombuffer(row["words"], np.uint64), lengths[-1], bits)
                    for length in lengths:
                        runs = levels[length - 1]
                        yield _sent(row["block"], length - 1, runs.hashes, trained(runs, train), parts)
        return summed(texts.select("block", "held_out", "sizes", "codes", "words").mapInArrow(run, SENT))

    words = written(counted(range(1, 2)), "word-counts")
    distinct = words.agg(F.coalesce(F.sum("fresh"), F.lit(0))).first()[0]

    def score(block: pa.Table, sums: pa.Table) -> pa.Table:
        row = block.select(["held_out", "sizes", "codes", "words"]).to_pylist()[0]
        levels = block_runs(_unpacked(row["codes"], np.int32).astype(np.int64), np.frombuffer(row["words"], np.uint64), order, bits)
        train = ~np.repeat(np.array(row["held_out"], bool), row["sizes"])
        counts = [trained(runs, train) + _received(sums, level, runs.hashes) for level, runs in enumerate(levels)]
        chance = (counts[0] + 1) / (tokens + distinct + 1)
        starts = np.cumsum([0, *row["sizes"][:-1]])
        known, base = (np.add.reduceat(x[levels[0].at], starts) for x in ((counts[0] > 0).astype(np.int64), np.log10(chance)))
        return pa.table({"key": block["keys"].combine_chunks().flatten(), "held_out": pa.array(row["held_out"], pa.bool_()), "n_tokens": pa.array(row["sizes"], pa.int64()),
                         "n_known": pa.array(known), "train_tokens": pa.array([tokens] * len(known), pa.int64()), "base_score": pa.array(base),
                         "score": pa.array(np.add.reduceat(Automaton.built(levels, counts, chance, smoothing).walk(), starts))})

    kind = rows.schema["key"].dataType.simpleString()
    return texts.drop("train_tokens").groupBy("block").cogroup(words.union(counted(range(2, order + 1))).groupBy("block")).applyInArrow(
        score, f"key {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
