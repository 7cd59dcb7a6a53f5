"""Mixing the sources of a corpus to target weights by systematic sampling.

Each source gets a target number of words. All its documents have the same expected
number of copies, target divided by the source's words. Going through the source in a
fixed order, the expected copies are summed up from one random offset, and a document
is taken once for each whole number that the sum crosses. The order is by size, so
that short and long documents are taken in proportion and a source's words come near
its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import written
from .words import count_words

OFFSETS = 1 << 20
BUCKETS = 256


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3) -> DataFrame:
    """Target words per source: (``source``, ``source_size``, ``target``).

    ``sizes`` has a row (``source``, ``source_size``) per source. Sources in code point
    order, null last, take the ``weights`` in turn and share the sum of all sizes. No target
    exceeds ``most`` times its source's size: what is above goes to the other sources by
    weight, until none is above. A source without words gets 0.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)) \
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
    # In order of limit per weight, the sources at their limit come first. The rest share what these leave.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - (F.sum("limit").over(by_limit) - F.col("limit")))
             / (F.sum("weight").over(everything) - (F.sum("weight").over(by_limit) - F.col("weight"))))
    free = F.col("level") * F.col("weight") <= F.col("limit")
    placed = weighed.withColumn("level", level).withColumn("place", F.row_number().over(by_limit))
    common = F.min_by("level", F.when(free, F.col("place"))).over(everything)
    return placed.select("source", "source_size",
                         F.when(common.isNull(), F.col("limit")).otherwise(F.least(common * F.col("weight"), F.col("limit"))).alias("target"))


def copies(documents: DataFrame, order: list[Column], source: Column, size: Column,
           weights: Sequence[float] = (1, 2, 3), most: float = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each row of ``documents``: ``row`` (all its columns), ``size``, ``source_size``, ``target``, ``copies``.

    A document is taken at most ``most`` times, rounded up. The result depends on the rows and the seed alone: ``order``
    gives the values that tell rows of one source and size apart. Nulls are ordinary values of source and order;
    rows that are equal in all of these are interchangeable.

    A source may hold any share of the rows. It is cut into groups of similar size, each group by hash, and
    rows are numbered inside those; a small table of group sizes gives each group's start. Rows are moved once:
    numbering and join use the same columns, none of them null, so that the join finds the rows in place.
    """
    placed = documents.select(
        F.struct("*").alias("row"), F.struct(*order).alias("order"), source.alias("source"), size.alias("size"),
        F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("source_key"),
        F.pmod(F.xxhash64(*order, F.lit(seed)), F.lit(BUCKETS)).alias("bucket")).withColumn("class", F.floor(F.log2(F.col("size") + 1) * 8))
    group = ["source_key", "class", "bucket"]
    counts = written(placed.groupBy("source", *group).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words")), "groups")
    targets = source_targets(counts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    start = F.sum("n").over(Window.partitionBy("source").orderBy("class", "bucket")) - F.col("n")
    starts, targets = counts.withColumn("start", start).alias("s"), targets.alias("t")
    known = written(starts.join(targets, F.col("s.source").eqNullSafe(F.col("t.source"))).select(*group, "start", "source_size", "target"), "starts")

    ranked = placed.withColumn("inside", F.row_number().over(Window.partitionBy(*group).orderBy("size", "order")))
    joined = ranked.join(known, group).withColumn("rank", F.col("start") + F.col("inside"))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(OFFSETS)) / OFFSETS
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    taken = F.floor(offset + rate * F.col("rank")) - F.floor(offset + rate * (F.col("rank") - 1))
    return joined.select("row", "size", "source_size", "target", taken.cast("int").alias("copies"))


def document_copies(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3, seed: int = 0) -> DataFrame:
    """``copies`` per ``doc_id`` for a table that has also ``text`` and ``source``, measured in words; null texts have 0."""
    sized = written(documents.select("doc_id", "source", count_words(F.col("text")).alias("size")), "sizes")
    return copies(sized, [F.col("doc_id")], F.col("source"), F.col("size"), weights, most, seed).select("row.doc_id", "row.source", "size", "source_size", "target", "copies")
