"""Near-duplicate documents by 64-bit SimHash fingerprints.

A document's fingerprint summarises its word shingles. Two fingerprints are linked
if they differ in at most ``distance`` bits, and documents reachable over links
form one group.

All fingerprints within the distance are found. If two fingerprints differ in at
most ``d`` bits and are cut into ``d + 1`` bands, then at least one band is equal in
both, so only fingerprints that share a band need to be compared. The fingerprints
of a band are laid out in tiles by the number of bits set. Each pair of tiles is
compared with exclusive-or and bit counts, unless their bit counts lie further
apart than the distance. Tiles have a fixed size: a band value that very many
fingerprints share becomes many small tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .storage import small_batches, written
from .words import utf8, word_blocks

SEED = 42
BITS = 64
TILE = 4096


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles: a bit is set if over half of their hashes set it.

    A-Z are lower-cased. A text of fewer words is one shingle; a text without words has fingerprint 0.
    """
    ones, total, tail = np.zeros(BITS, np.int64), 0, []
    for words in word_blocks((text or b"").lower()):
        tail += words
        if len(tail) < shingle:
            continue
        parts = zip(*(tail[i:] for i in range(shingle)), strict=False)
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(p), SEED) for p in parts), np.uint64)
        ones += _bit_sums(hashes)
        total += len(hashes)
        tail = tail[len(tail) - shingle + 1:]
    if not total and tail:
        ones, total = _bit_sums(np.array([xxhash.xxh64_intdigest(b" ".join(tail), SEED)], np.uint64)), 1
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def _bit_sums(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes set each bit, the highest bit first."""
    return np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)


def fingerprints(documents: DataFrame, key: Column, text: Column, shingle: int = 3) -> DataFrame:
    """One row (``id``, ``fingerprint`` as a signed 64-bit integer) for each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in utf8(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fingerprint"])

    chosen = small_batches(documents).select(key.alias("id"), text.cast("string").alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"id {kind}, fingerprint long")


def close_pairs(left: np.ndarray, right: np.ndarray, distance: int, rows: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of two arrays of fingerprints that differ in at most ``distance`` bits."""
    for start in range(0, len(left), rows):
        i, j = np.nonzero(np.bitwise_count(left[start:start + rows, None] ^ right[None, :]) <= distance)
        yield i + start, j


def links(distinct: DataFrame, distance: int = 2, tile: int = TILE) -> DataFrame:
    """Rows (a, b), a < b, that connect every two ``fingerprint`` values at most ``distance`` bits apart.

    ``distinct`` holds each fingerprint once.
    """
    bands, width = distance + 1, BITS // (distance + 1)
    value = F.col("fingerprint")
    shifted = [F.shiftrightunsigned(value, width * k) for k in range(bands)]
    keys = [x if k == bands - 1 else x.bitwiseAND(F.lit((1 << width) - 1)) for k, x in enumerate(shifted)]
    banded = distinct.select(value, F.bit_count(value).alias("ones"), F.posexplode(F.array(*keys)).alias("band", "key"))
    counts = banded.groupBy("band", "key", "ones").agg(F.count(F.lit(1)).alias("n"))
    by_key = Window.partitionBy("band", "key")
    before = counts.withColumn("before", F.sum("n").over(by_key.orderBy("ones")) - F.col("n")).withColumn("all", F.sum("n").over(by_key)).where("all > 1")

    # A tile is a run of neighbouring bit counts; a bit count with many fingerprints is dealt to several tiles by hash.
    parts = F.ceil(F.col("n") / tile)
    placed = (banded.join(before, ["band", "key", "ones"])
              .withColumn("part", F.pmod(F.xxhash64("fingerprint"), parts))
              .withColumn("tile", F.struct(F.when(F.col("n") <= tile, F.floor(F.col("before") / tile)).otherwise(F.lit(-1)).alias("run"),
                                           F.when(F.col("n") <= tile, F.lit(-1)).otherwise(F.col("ones")).alias("at"), "part")))
    tiles = written(placed.groupBy("band", "key", "tile").agg(
        F.min("ones").alias("low"), F.max("ones").alias("high"), F.first("all").alias("all"), F.collect_list("fingerprint").alias("members")), "tiles")

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _found(((m, m) for m in map(_array, batch.column("members"))), distance)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _found(zip(map(_array, batch.column("left")), map(_array, batch.column("right")), strict=True), distance)

    several = tiles.where(F.col("all") > F.size("members"))
    a, b = several.alias("a"), several.alias("b")
    near = ((F.col("a.band") == F.col("b.band")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.tile") < F.col("b.tile"))
            & (F.col("a.low") <= F.col("b.high") + distance) & (F.col("b.low") <= F.col("a.high") + distance))
    between = a.join(b, near).select(F.col("a.members").alias("left"), F.col("b.members").alias("right"))
    within = tiles.where(F.size("members") > 1).select("members")
    return within.mapInArrow(inside, "a long, b long").union(between.mapInArrow(across, "a long, b long")).distinct()


def _array(members: pa.ListScalar) -> np.ndarray:
    return members.values.to_numpy(zero_copy_only=False).view(np.uint64)


def _found(pairs: Iterator[tuple[np.ndarray, np.ndarray]], distance: int) -> Iterator[pa.RecordBatch]:
    """Links of pairs of tiles, the smaller value first, in batches of bounded size."""
    kept, n = [], 0
    for left, right in pairs:
        for i, j in close_pairs(left, right, distance):
            x, y = left[i].view(np.int64), right[j].view(np.int64)
            kept.append(np.stack([np.minimum(x, y), np.maximum(x, y)])[:, x != y])
            n += kept[-1].shape[1]
            if n >= 1 << 18:
                yield _pairs(kept)
                kept, n = [], 0
    if n:
        yield _pairs(kept)


def _pairs(kept: list[np.ndarray]) -> pa.RecordBatch:
    both = np.unique(np.concatenate(kept, axis=1), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], names=["a", "b"])


def near_duplicates(documents: DataFrame, key: Column, text: Column, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Each document's fingerprint and group: (``id``, ``fingerprint``, ``component_id``).

    ``id`` is the document's ``key``, of any type that can be compared; ``component_id`` is the smallest id that is reachable over links, the document's own
    included. Documents with equal fingerprints are always in one group, so null, empty and
    white-space texts (fingerprint 0) form one, and repeated rows share one. A null id is
    never a ``component_id`` unless the whole group has none. Other columns are ignored.
    """
    rows = written(fingerprints(documents, key, text, shingle), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
    joined = connected_components(links(distinct, distance))
    grouped = distinct.join(joined, distinct["fingerprint"] == joined["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    first = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = written(grouped.join(first, "component").select("fingerprint", "component_id"), "groups")
    return rows.join(named, "fingerprint").select("id", "fingerprint", "component_id")
