"""Splitting texts into words: as UTF-8 bytes in Python tasks, or as Spark columns.

A word is a run of characters other than the six ASCII white-space characters.
``bytes.split`` and ``bytes.lower`` have just this meaning: they know ASCII only.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACES = b" \t\n\r\x0b\x0c"
BLOCK = 1 << 20


def word_blocks(data: bytes, block: int = BLOCK) -> Iterator[list[bytes]]:
    """The words of ``data`` in order, in lists cut from about ``block`` bytes each.

    Only one list is held at a time, so a text of any length needs little memory
    beyond itself. A word is never cut.
    """
    start, size = 0, len(data)
    while start < size:
        end = min(start + block, size)
        while end < size and data[end] not in SPACES:
            end += 1
        if words := data[start:end].split():
            yield words
        start = end


def utf8(column: pa.Array) -> list[bytes | None]:
    """An Arrow text column as UTF-8 bytes, without decoding it."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def count_words(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
