"""Small made-up documents with odd rows, shared by the tests of the corpus operators."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sentence(seed: int, n: int = 30) -> str:
    """``n`` words that hardly repeat between seeds."""
    numbers = " ".join(f"{(seed * 7919 + i * i * 31) % 9973}{seed % 97}" for i in range(n))
    return numbers.translate(str.maketrans("0123456789", "aeioulmnrt")).capitalize() + "."


def odd_documents(spark: SparkSession, extra: str = "") -> DataFrame:
    """Null, empty and white-space texts, a very long one, repeated rows, a missing id, non-ASCII words and no source.

    ``extra`` names a further column that an operator may use itself.
    """
    long_text = " ".join(f"long{i % 50000}" for i in range(200_000))
    rows = [(1, None, "en", "a", 0), (2, "", "en", "a", 0), (3, " \t\n\x0b ", None, None, 5), (4, long_text, "en", "b", None),
            (5, sentence(5), "en", "a", 9), (5, sentence(5), "en", "a", 9), (None, sentence(6), "en", "b", 9), (7, "ÀB cD\u00a0e\u2003f É", "fr", "é", 3),
            *[(i, sentence(i), "en", "ab"[i % 2], 9) for i in range(10, 40)]]
    df = spark.createDataFrame(rows, DOCUMENTS)
    return df.selectExpr("*", f"lang AS `{extra}`") if extra else df


def empty(df: DataFrame) -> DataFrame:
    return df.where("false")
