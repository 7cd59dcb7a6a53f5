"""Hard negatives for contrastive training: close rows of another label, but not as close as the positives.

An anchor's positives are its best-scoring other rows of the same label. Its hard negatives for a positive are the
best-scoring rows of other labels whose score lies in a window below that of the positive. Both are searches for the
largest inner products among all rows, and both are exact.

Anchors are clustered by direction. For a cluster whose members lie within an angle ``w`` of its centre, no member ``u``
scores a row ``v`` at angle ``a`` from the centre above ``|u| |v| cos(max(0, a - w))``. So the rows are sorted by this
bound once for the whole cluster, and every member walks the same list until the bound falls below what it has found.

Rows and anchors are packed into blocks of bounded size, and each pair of blocks is one unit of work. So no task holds more
than two blocks, and a lost unit is done again alone. The rows travel once for each block of anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import small_batches, written

SCALE = 256
ROWS_IN_BLOCK = 16_384
ANCHORS_IN_BLOCK = 16_384
ANCHORS_IN_CLUSTER = 256
MOST_CLUSTERS = 256
#: Anchors that the cluster centres are fitted to, at most. The centres affect speed only, never results.
FITTED = 8_192
FIRST_STEP = 256


@dataclass
class Best:
    """The ``k`` best rows found so far for each slot: higher scores first, ties by smaller id."""
    slots: int
    k: int

    def __post_init__(self) -> None:
        self.slot, self.score, self.id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        self.least = np.full(self.slots, -np.inf)

    def add(self, slot: np.ndarray, score: np.ndarray, id: np.ndarray) -> None:
        slot, score, id = (np.concatenate(x) for x in ((self.slot, slot), (self.score, score), (self.id, id)))
        order = np.lexsort((id, -score, slot))
        slot, score, id = slot[order], score[order], id[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        kept = rank < self.k
        self.slot, self.score, self.id = slot[kept], score[kept], id[kept]
        full = rank == self.k - 1
        self.least[slot[full]] = score[full]


def walk(members: np.ndarray, centre: np.ndarray, rows: np.ndarray, allowed, lows: np.ndarray, highs: np.ndarray, ids: np.ndarray, k: int) -> Best:
    """For each member and each of its windows, the ``k`` best rows whose 100-fold score lies in the window.

    ``lows`` and ``highs`` have a line per member; ``allowed(members, rows)`` says which pairs count, by their places.
    """
    windows = lows.shape[1]
    best = Best(len(members) * windows, k)
    reach, length = np.linalg.norm(members, axis=1), np.linalg.norm(rows, axis=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        inner, outer = (np.arccos(np.clip(np.nan_to_num((x @ centre) / n, nan=1.0), -1, 1)) for x, n in ((members, reach), (rows, length)))
    bound = length * np.cos(np.maximum(0, outer - inner.max() - 1e-6)) + 1e-9 * length
    order = np.argsort(-bound, kind="stable")
    at, step, active = 0, FIRST_STEP, np.arange(len(members))
    while at < len(order) and len(active):
        chosen = order[at:at + step]
        scores = members[active] @ rows[chosen].T
        fits = allowed(active, chosen)
        for w in range(windows):
            slot = active * windows + w
            near = fits & (scores >= best.least[slot][:, None]) & (100 * scores >= lows[active, w][:, None]) & (100 * scores <= highs[active, w][:, None])
            i, j = np.nonzero(near)
            best.add(slot[i], scores[i, j], ids[chosen[j]])
        at, step = at + step, min(2 * step, 4096)
        if at < len(order):
            needed = np.maximum(best.least.reshape(-1, windows), lows / 100).min(axis=1)
            active = active[reach[active] * bound[order[at]] + 1e-3 >= needed[active]]
    return best


def centres(sample: np.ndarray, clusters: int, rounds: int = 5) -> np.ndarray:
    """Directions that ``sample`` gathers around, as unit vectors."""
    units = sample / np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1e-12)
    found = units[:clusters].copy()
    for _ in range(rounds):
        nearest = np.argmax(units @ found.T, axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, units)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), found)
    return found


def whole(column: pa.Array, dims: int) -> np.ndarray:
    """Vectors as rows of whole numbers: each component times 256, rounded down."""
    return np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(-1, dims)


def _clustered(anchors: DataFrame, found: np.ndarray) -> DataFrame:
    dims = found.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = np.argmax(whole(batch.column(2), dims) @ found.T, axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest, pa.int32())], names=["id", "label", "vector", "cluster"])
    return anchors.select("id", "label", "vector").mapInArrow(run, "id long, label long, vector array<double>, cluster int")


def _blocks_of(counts: dict[int, int]) -> list[tuple[int, int, int]]:
    """(cluster, first block, number of blocks): small clusters share a block, large ones are dealt to several."""
    out, block, filled = [], 0, 0
    for cluster, n in sorted(counts.items()):
        if filled and filled + n > ANCHORS_IN_BLOCK:
            block, filled = block + 1, 0
        parts = -(-n // ANCHORS_IN_BLOCK)
        out.append((cluster, block, parts))
        block, filled = (block + parts, 0) if parts > 1 else (block, filled + n)
    return out


def _packed(rows: DataFrame, columns: list[str], dims: int) -> DataFrame:
    """One row per ``block``, with its columns as bytes, in the order of ``cluster``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, []

        def pack() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            parts = [whole(table["vector"].combine_chunks(), dims) if c == "vector" else np.array(table[c].to_pylist()) for c in columns]
            return pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), *(pa.array([x.tobytes()], pa.binary()) for x in parts)], names=["block", *columns])

        for batch in batches:
            numbers = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1), len(numbers)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                if end == start:
                    continue
                if held and numbers[start] != block:
                    yield pack()
                    held = []
                block = int(numbers[start])
                held.append(batch.slice(start, end - start))
        if held:
            yield pack()
    dealt = rows.select("block", *columns).repartition("block").sortWithinPartitions("block", *(["cluster"] if "cluster" in columns else []))
    return small_batches(dealt).mapInArrow(run, "block long, " + ", ".join(f"{c} binary" for c in columns))


def _searched(anchors: DataFrame, n_anchors: int, rows: DataFrame, n_rows: int, dims: int, found: np.ndarray, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows of each anchor and window, one row (``anchor``, ``slot``, ``id``, ``score``) each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in batch.to_pylist():
                id, label = np.frombuffer(cell["id"], np.int64), np.frombuffer(cell["label"], np.int64)
                vector = np.frombuffer(cell["vector"]).reshape(-1, dims)
                a_id, a_label, cluster = (np.frombuffer(cell[c], np.int64) for c in ("a_id", "a_label", "a_cluster"))
                a_vector = np.frombuffer(cell["a_vector"]).reshape(-1, dims)
                lows, highs = (np.frombuffer(cell[c]).reshape(len(a_id), -1) for c in ("a_lows", "a_highs"))
                for number in np.unique(cluster):
                    m = np.flatnonzero(cluster == number)

                    def allowed(i: np.ndarray, j: np.ndarray, m: np.ndarray = m) -> np.ndarray:
                        alike = a_label[m[i]][:, None] == label[j]
                        return (alike if same else ~alike) & (a_id[m[i]][:, None] != id[j])
                    best = walk(a_vector[m], found[number], vector, allowed, lows[m], highs[m], id, k)
                    windows = lows.shape[1]
                    yield pa.RecordBatch.from_arrays([pa.array(a_id[m][best.slot // windows]), pa.array((best.slot % windows).astype(np.int32)), pa.array(best.id),
                                                      pa.array(best.score.astype(np.int64))], names=["anchor", "slot", "id", "score"])

    names = ["id", "label", "vector", "cluster", "lows", "highs"]
    left = _packed(anchors, names, dims).select(F.col("block").alias("a_block"), *(F.col(c).alias(f"a_{c}") for c in names),
                                                F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_rows - 1).cast("long"))).alias("block"))
    right = rows.withColumn("a_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_anchors - 1).cast("long"))))
    cells = left.join(right, ["a_block", "block"]).drop("a_block", "block")
    hits = small_batches(cells).mapInArrow(run, "anchor long, slot int, id long, score long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.col("score").desc(), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, key: Column, vector: Column, label: Column, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """Hard negatives of each anchor and positive: (``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``).

    A score is the inner product of two vectors whose components are multiplied by 256 and rounded down; it is exact below
    2^53. The ``positives`` best rows of an anchor's label are its positives. Among rows of other labels, the ``negatives`` best whose score
    is ``low`` to ``high`` percent of the positive's are returned. Ties go to the smaller key.

    Rows without key or label, and vectors that are null, hold a null or non-finite component or have another length than most, take no part. Of rows with
    the same key, the one with the smallest label and vector counts. Fewer rows are returned where there are fewer. ``key`` and ``label`` are whole numbers.
    An empty table gives an empty one. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(key.cast("long").alias("id"), label.cast("long").alias("label"), vector.cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable & (F.size("vector") > 0))
    rows = written(rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("r")).select("id", "r.*"), "vectors")
    lengths = rows.groupBy(F.size("vector").alias("dims")).agg(F.count(F.lit(1)).alias("n"), F.count_if("anchor").alias("anchors"))
    usual = lengths.orderBy(F.desc("n"), "dims").first()
    if usual is None or not usual["anchors"]:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    dims, rows = usual["dims"], rows.where(F.size("vector") == usual["dims"])

    anchors = rows.where("anchor")
    sample = anchors.orderBy(F.xxhash64("id"), "id").limit(FITTED).select("vector").toArrow()
    found = centres(whole(sample["vector"].combine_chunks(), dims), max(1, min(MOST_CLUSTERS, usual["anchors"] // ANCHORS_IN_CLUSTER)))
    anchors = written(_clustered(anchors, found), "anchors")
    places = _blocks_of({r["cluster"]: r["count"] for r in anchors.groupBy("cluster").count().collect()})
    first, parts = (F.element_at(F.create_map(*(F.lit(x) for p in places for x in (p[0], p[i]))), F.col("cluster")) for i in (1, 2))
    anchors = anchors.withColumn("block", first + F.pmod(F.xxhash64("id"), parts)).withColumn("cluster", F.col("cluster").cast("long"))
    n_anchors, n_rows = max(p[1] + p[2] for p in places), -(-usual["n"] // ROWS_IN_BLOCK)
    blocks = written(_packed(rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_rows))), ["id", "label", "vector"], dims), "vector-blocks")

    anyone = anchors.withColumn("lows", F.array(F.lit(float("-inf")))).withColumn("highs", F.array(F.lit(float("inf"))))
    close = written(_searched(anyone, n_anchors, blocks, n_rows, dims, found, True, positives).select("anchor", F.col("rank").alias("slot"), "id", "score"), "positives")

    # Slots without a positive get an empty window.
    slots = close.groupBy("anchor").agg(*(F.max(F.when(F.col("slot") == s + 1, F.col("score"))).cast("double").alias(f"s{s}") for s in range(positives)))
    asked = anchors.join(slots, anchors["id"] == slots["anchor"]).select(
        anchors["*"], F.array(*(F.coalesce(F.col(f"s{s}") * low, F.lit(float("inf"))) for s in range(positives))).alias("lows"),
        F.array(*(F.coalesce(F.col(f"s{s}") * high, F.lit(float("-inf"))) for s in range(positives))).alias("highs"))
    far = _searched(asked, n_anchors, blocks, n_rows, dims, found, False, negatives)
    far = far.select("anchor", (F.col("slot") + 1).alias("slot"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return close.join(far, ["anchor", "slot"]).select(F.col("anchor").alias("anchor_id"), F.col("id").alias("positive_id"), "rank", "negative_id",
                                                      F.col("score").alias("positive_score"), "negative_score")
