"""Documents whose sets of word shingles are alike: an exact self-join by Jaccard similarity.

A parity sketch of a set flips one bit for each element. An element that only one of two sets holds changes one bit of their
difference at most, so the number of differing bits never exceeds the size of the sets' symmetric difference. Two sets of known sizes that
are alike enough differ in at most ``d`` elements, which bounds the difference of their sketches.

Candidates come from equality joins. Within a band of set sizes, sketches are cut into ``d + 1`` pieces; two sets that differ in ``d`` elements have
one piece at least in common. Each piece is 64 bits wide and holds the exclusive-or of its elements' hashes. Pairs that share a piece are checked by sizes and
sketches, and those left by the shingles of both texts.

Groups of near copies share most pieces, so the sets of a piece are first compared with one of them only. Once groups are known,
other pairs matter only where they would join two groups. Sketches in tiles of bounded size give the shortest such pairs, which join nearly
all that belongs together. Then every pair that could still join two groups is checked, so no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import small_batches, written
from .words import utf8, word_blocks

SHINGLE = 4
PERCENT = 85
TILE = 512
#: Members of a group that are compared with its first text in one task.
COMPARED = 1000
MIX = np.uint64(0x9E3779B97F4A7C15)
MOST_BITS = 1 << 16
FAR = 1 << 40


def mixed(x: np.ndarray) -> np.ndarray:
    """Each bit of the result depends on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: bytes | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles. A-Z are lower-cased; fewer words make one shingle, none make none."""
    found, tail = [], np.zeros(0, np.uint64)
    for words in word_blocks((text or b"").lower()):
        tail = np.concatenate([tail, np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))])
        if len(tail) >= size:
            runs = tail[:len(tail) - size + 1].copy()
            for i in range(1, size):
                runs = runs * MIX + tail[i:len(tail) - size + 1 + i]
            found.append(np.unique(mixed(runs)))
            tail = tail[len(tail) - size + 1:]
    if not found and len(tail):
        found.append(np.array([xxhash.xxh64_intdigest(tail.tobytes())], np.uint64))
    return found[0] if len(found) == 1 else np.unique(np.concatenate(found)) if found else tail


def sketch(hashes: np.ndarray) -> bytes:
    """One bit for each stretch of hash values, set if an odd number of elements fall into it; four to eight bits an element."""
    power = min(MOST_BITS, max(64, 1 << (4 * len(hashes) - 1).bit_length())).bit_length() - 1
    return np.packbits(np.bincount((hashes >> np.uint64(64 - power)).astype(np.int64), minlength=1 << power) & 1).tobytes()


def _folded(bits: bytes, length: int) -> bytes:
    """The sketch that the same set has with fewer bits."""
    while len(bits) > length:
        pairs = np.unpackbits(np.frombuffer(bits, np.uint8))
        bits = np.packbits(pairs[::2] ^ pairs[1::2]).tobytes()
    return bits


def sketch_distance(a: bytes, b: bytes) -> int:
    """Number of differing bits; the longer sketch is folded to the length of the shorter one."""
    length = min(len(a), len(b))
    return (int.from_bytes(_folded(a, length)) ^ int.from_bytes(_folded(b, length))).bit_count()


def most_different(sizes: int, percent: int) -> int:
    """Elements that only one of two sets holds, at most, if they are alike enough and have ``sizes`` elements together."""
    return (100 - percent) * sizes // (100 + percent)


def possible(n: int, m: int, a: bytes, b: bytes, percent: int) -> bool:
    return 100 * min(n, m) >= percent * max(n, m) and sketch_distance(a, b) <= most_different(n + m, percent)


def size_bands(size: int, percent: int) -> list[tuple[int, int]]:
    """Bands that sets of this size are compared in, and the number of pieces in each.

    Band ``k`` holds the pairs whose smaller set has a size from its start up to the next one. The larger set is then in band ``k`` or ``k + 1``.
    """
    start, k, found = 1, 0, []
    while start <= size:
        after = max(start + 1, 100 * (start - 1) // percent + 1)
        found.append((k, most_different(after - 1 + 100 * (after - 1) // percent, percent) + 1))
        start, k = after, k + 1
    # With a single piece, only equal sets match.
    return [x for x in found[-2:] if x[1] > 1]


def pieces(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of all sketch pieces, each with its band and place."""
    out = []
    for band, n in size_bands(len(hashes), percent):
        place = ((hashes & np.uint64(0xFFFFFFFF)) * np.uint64(n)) >> np.uint64(32)
        values = np.zeros(n, np.uint64)
        np.bitwise_xor.at(values, place.astype(np.int64), hashes)
        out.append(mixed((values + np.uint64(band)) * MIX + np.arange(n, dtype=np.uint64)))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _sets(rows: DataFrame, size: int) -> DataFrame:
    """(``id``, ``n``, ``key``, ``sketch``) of each document; equal sets have equal keys, empty ones none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t, size) for t in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(h) for h in found], pa.int64()), pa.array([_key(h) for h in found], pa.int64()),
                pa.array([sketch(h) if len(h) else None for h in found], pa.binary())], names=["id", "n", "key", "sketch"])
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n long, key long, sketch binary")


def _key(hashes: np.ndarray) -> int | None:
    return xxhash.xxh64_intdigest(hashes.tobytes()) - (1 << 63) if len(hashes) else None


def _shared_pieces(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Sets that share a piece: (``piece``, ``key``, ``first``), where ``first`` is the smallest key with that piece and has no row of its own."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = set()
        for batch in batches:
            keys, found, n = [], [], 0
            for text in utf8(batch.column(0)):
                hashes = shingles(text, size)
                key = _key(hashes)
                if key is None or key in done:
                    continue
                done = done if len(done) < 1 << 20 else set()
                done.add(key)
                found.append(pieces(hashes, percent))
                keys.append(np.full(len(found[-1]), key))
                n += len(found[-1])
                if n >= 1 << 20:
                    yield pair(found, keys)
                    keys, found, n = [], [], 0
            if n:
                yield pair(found, keys)

    def pair(found: list[np.ndarray], keys: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(keys))], names=["piece", "key"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, before, first = None, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            piece, key = (c.to_numpy() for c in batch.columns)
            starts = np.concatenate([[piece[0] != last or last is None], piece[1:] != piece[:-1]])
            again = np.concatenate([[not starts[0] and key[0] == before], ~starts[1:] & (key[1:] == key[:-1])])
            place = np.maximum.accumulate(np.where(starts, np.arange(len(piece)), -1))
            firsts = np.where(place >= 0, key[place], key[0] if first is None else first)
            kept = ~starts & ~again & (key != firsts)
            last, before, first = piece[-1], key[-1], firsts[-1]
            yield pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (piece, key, firsts)], names=["piece", "key", "first"])

    cuts = rows.select("text").mapInArrow(cut, "piece long, key long")
    return cuts.repartition("piece").sortWithinPartitions("piece", "key").mapInArrow(runs, "piece long, key long, first long")


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (``a``, ``b``) that sizes and sketches allow."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, m, a, b = (batch.column(i).to_pylist() for i in range(2, 6))
            kept = pa.array([possible(*x, percent) for x in zip(n, m, a, b, strict=True)], pa.bool_())
            yield batch.select(["a", "b"]).filter(kept)
    left, right = (sets.select(F.col("key").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b")
    return joined.mapInArrow(run, "a long, b long")


def _alike(pairs: DataFrame, sets: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs (``a``, ``b``) whose texts are alike. Texts are brought to their ``b``, which is read first; many texts of one ``b`` go to several tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, other = None, None
        for batch in batches:
            found = []
            for b, a, text in zip(*(batch.column(i).to_pylist() for i in (0, 1)), utf8(batch.column(2)), strict=True):
                hashes = shingles(text, size)
                if _key(hashes) != a:  # another text under the same id
                    continue
                if a == b:
                    held, other = b, hashes
                elif held == b:
                    shared = len(np.intersect1d(hashes, other, assume_unique=True))
                    if 100 * shared >= percent * (len(hashes) + len(other) - shared):
                        found.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    parts = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / COMPARED).alias("parts"))
    own = parts.select("b", F.col("b").alias("key"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    members = pairs.join(parts, "b").select("b", F.col("a").alias("key"), F.pmod(F.xxhash64("a"), "parts").alias("part"))
    asked = own.union(members).join(sets.select("key", "id"), "key").groupBy("id").agg(F.collect_list(F.struct("b", "key", "part")).alias("asked"))
    texts = rows.join(asked, rows["id"].eqNullSafe(asked["id"])).select("text", F.explode("asked").alias("x")).select("x.*", "text")
    dealt = texts.repartition("b", "part").sortWithinPartitions("b", "part", F.col("key") != F.col("b"))
    return dealt.select("b", "key", "text").mapInArrow(run, "a long, b long").distinct()


def _distances(left: list[dict], right: list[dict], percent: int) -> np.ndarray:
    """Differing sketch bits of each pair, or a negative number for pairs in the same group; ``FAR`` where sizes or sketches rule a link out."""
    length = min(len(m["sketch"]) for m in left + right)
    a, b = (np.stack([np.frombuffer(_folded(m["sketch"], length), np.uint64) for m in side]) for side in (left, right))
    n, m = (np.array([x["n"] for x in side]) for side in (left, right))
    rows = max(1, (1 << 22) // b.size)
    far = np.concatenate([np.bitwise_count(a[i:i + rows, None] ^ b[None]).sum(axis=2, dtype=np.int64) for i in range(0, len(a), rows)])
    fits = (100 * np.minimum.outer(n, m) >= percent * np.maximum.outer(n, m)) & (far <= (100 - percent) * np.add.outer(n, m) // (100 + percent))
    same = np.equal.outer([x["group"] for x in left], [x["group"] for x in right])
    return np.where(same, -1, np.where(fits, far, FAR))


def forest(far: np.ndarray) -> Iterator[tuple[int, int]]:
    """Shortest links that join all groups which can be joined, by their places in a square table of distances."""
    near, link, left = np.full(len(far), FAR), np.zeros(len(far), np.int64), np.ones(len(far), bool)
    for _ in range(len(far)):
        at = int(np.argmin(np.where(left, near, FAR + 1)))
        if 0 <= near[at] < FAR:
            yield int(link[at]), at
        left[at] = False
        closer = far[at] < near
        near[closer], link[closer] = far[at][closer], at


def _between_groups(shared: DataFrame, groups: DataFrame, sets: DataFrame, percent: int, shortest: bool) -> DataFrame:
    """Pairs (``a``, ``b``) of different groups that share a piece, if sizes and sketches allow them: all, or only the ``shortest`` ones that join groups."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for i, j, members in zip(*(batch.column(c).to_pylist() for c in ("i", "j", "members")), strict=True):
                members.sort(key=lambda m: m["key"])
                left, right = ([m for m in members if m["part"] == part] for part in (i, j))
                if not left or not right:
                    continue
                far = _distances(left, right, percent)
                places = forest(far) if shortest else zip(*(x.tolist() for x in np.nonzero((far >= 0) & (far < FAR))), strict=True)
                found |= {(min(p, q), max(p, q)) for p, q in ((left[x]["key"], right[y]["key"]) for x, y in places)}
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    def grouped(rows: DataFrame, column: str) -> DataFrame:
        near = groups.select(F.col("node").alias(column), F.col("component").alias(f"{column}_group"))
        return rows.join(near, column, "left").withColumn(f"{column}_group", F.coalesce(f"{column}_group", column))

    named = grouped(grouped(shared, "first"), "key")
    split = named.groupBy("piece").agg(F.count(F.lit(1)).alias("size"), F.min(F.least("key_group", "first_group")).alias("low"), F.max(F.greatest("key_group", "first_group")).alias("high"))
    split = split.where("size > 1 AND low != high").select("piece", F.ceil(F.col("size") / TILE).alias("parts"))
    members = named.join(split, "piece").select("piece", "parts", "key", F.col("key_group").alias("group"))
    members = members.withColumn("part", F.pmod(F.xxhash64("key"), "parts")).join(sets.select("key", "n", "sketch"), "key")
    tiled = members.withColumn("other", F.col("part") if shortest else F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    tiles = tiled.groupBy("piece", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")).agg(
        F.collect_list(F.struct("part", "key", "group", "n", "sketch")).alias("members"))
    return small_batches(tiles).select("i", "j", "members").mapInArrow(run, "a long, b long").distinct()


def similar_documents(documents: DataFrame, key: Column, text: Column, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Each document's group of documents that are alike: (``id``, ``n_shingles``, ``component_id``).

    Two documents are linked if the distinct shingles they share are at least ``percent`` in a hundred of those that either has. ``component_id`` is the smallest id
    reachable over links, the document's own included. Null, empty and white-space texts have no shingles and are linked with nothing. Repeated rows
    share a group. A null id is a ``component_id`` only where a group has no other. Other columns are ignored. ``key`` may be of any type that can be compared.
    """
    rows = small_batches(documents, "8m").select(key.alias("id"), text.cast("string").alias("text"))
    found = written(_sets(rows, shingle), "sets")
    sets = written(found.where("n > 0").groupBy("key").agg(F.min("id").alias("id"), F.any_value("n").alias("n"), F.any_value("sketch").alias("sketch")), "distinct-sets")
    shared = written(_shared_pieces(rows, shingle, percent), "shared-pieces")
    pairs = written(_possible(shared.select(F.col("key").alias("a"), F.col("first").alias("b")).distinct(), sets, percent), "pairs")
    links = written(_alike(pairs, sets, rows, shingle, percent), "links")
    groups = written(connected_components(links), "groups")
    for shortest in (True, False):
        more = written(_between_groups(shared, groups, sets, percent, shortest).join(pairs, ["a", "b"], "left_anti"), "pairs")
        if not more.take(1):
            continue
        pairs, links = pairs.union(more), links.union(written(_alike(more, sets, rows, shingle, percent), "links"))
        groups = written(connected_components(links), "groups")

    named = sets.join(groups, sets["key"] == groups["node"], "left").select("key", "id", F.coalesce("component", "key").alias("component"))
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = written(named.join(least, "component").select("key", "component_id"), "named")
    empty = found.where("n = 0").select("id", F.col("n").alias("n_shingles"), F.col("id").alias("component_id"))
    return found.where("n > 0").join(named, "key").select("id", F.col("n").alias("n_shingles"), "component_id").union(empty)
