"""Which rows of a table contain which of many short texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 3


def _pieces(text: Column, width: int = PIECE) -> Column:
    """All distinct runs of ``width`` characters in a text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{width}}}))"), F.lit(1)))


def containing(rows: DataFrame, text: str, patterns: DataFrame, pattern: str) -> DataFrame:
    """Each row of ``rows`` once per distinct ``pattern`` that its ``text`` contains (case-sensitive), with that pattern as a further column.

    Null and empty patterns and null texts match nothing; repeated rows each match. No pair is formed only to be rejected on all but a
    shared piece: each pattern is looked up by whichever of its three-character pieces the fewest rows contain, and then compared
    in full. Patterns of one or two characters are their own piece.
    """
    if pattern in rows.columns:
        raise ValueError(f"rows already have a column {pattern}")
    wanted = patterns.select(pattern).where(F.length(pattern) > 0).distinct()
    size = F.length(pattern)
    cut = wanted.select(pattern, F.explode(F.when(size < PIECE, F.array(pattern)).otherwise(_pieces(F.col(pattern)))).alias("_piece"))
    widths = [r[0] for r in wanted.select(F.least(size, F.lit(PIECE))).distinct().collect()]  # at most three numbers
    held = F.flatten(F.array(*[_pieces(F.col(text), n) for n in widths])) if widths else F.array().cast("array<string>")
    known = cut.select("_piece").distinct()
    seen = rows.select(F.explode(held).alias("_piece")).groupBy("_piece").agg(F.count(F.lit(1)).alias("_rows")).join(known, "_piece", "left_semi")
    rarest = cut.join(seen, "_piece").groupBy(pattern).agg(F.min_by("_piece", F.struct("_rows", "_piece")).alias("_piece"))
    return rows.withColumn("_piece", F.explode(held)).join(rarest, "_piece").where(F.contains(F.col(text), F.col(pattern))).drop("_piece")
