"""Exact token counts of a corpus for every context limit.

Documents are encoded once and counted by length. Sums from the long end of this histogram then
answer, for any limit, how many documents and tokens exceed it, how many tokens are left when
documents are cut at the limit, and which length a given share of the documents stays within.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import small_batches

#: How the byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that is too long for the tokenizer's own splitting, which fails beyond some 700,000 characters.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
BUCKET = 1024
LIMITS = (512, 1024, 2048, 4096, 8192, 16384, 32768, 65536, 131072)


def encoding(rank_file: bytes) -> tiktoken.Encoding:
    """Tokenizer for the contents of a rank file: a base64 token and its rank in each line."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def vocabulary_file(path: str | None = None) -> bytes:
    """The rank file at ``path``, by default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def token_count(tokens: tiktoken.Encoding, text: str) -> int:
    """Number of tokens of a text, with white space of any length.

    The split pattern makes one piece of all white space but its last character, or of all of it at the text's end. Long ones are cut out just so.
    """
    count = start = 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        count += len(tokens.encode_ordinary(text[start:space.start()])) + len(tokens._encode_single_piece(text[space.start():end]))
        start = end
    return count + len(tokens.encode_ordinary(text[start:]))


def length_histogram(documents: DataFrame, rank_file: bytes, text: str = "text") -> DataFrame:
    """Documents by encoded length: (``length``, ``n_docs``). Null and empty texts have length 0.

    Each task sends one count per length, so a frequent length costs no more than a rare one. Strings that look like
    special tokens are ordinary text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, lengths = encoding(rank_file), Counter()
        for batch in batches:
            lengths.update(token_count(tokens, t) if t else 0 for t in batch.column(0).to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(list(lengths), pa.int64()), pa.array(list(lengths.values()), pa.int64())], names=["length", "n_docs"])

    counted = small_batches(documents).select(F.col(text).cast("string")).mapInArrow(run, "length long, n_docs long")
    return counted.groupBy("length").agg(F.sum("n_docs").alias("n_docs"))


def context_totals(histogram: DataFrame, limits: Sequence[int] = LIMITS) -> DataFrame:
    """What each context limit means for the corpus: a row for each length that occurs and for each of ``limits``.

    ``n_docs`` documents have just this length, ``docs_over`` a greater one. ``tokens_kept`` remain when every document is cut
    at the limit, ``tokens_cut`` go, ``tokens_total`` is their sum. ``share_within`` is the share of documents that fit, so the smallest
    ``limit`` with a share of at least q is the q-quantile of the lengths. An empty corpus has zeros, and a null share.

    ``histogram`` is read twice: pass a written table. Sums run within buckets of lengths and over the buckets, never over all documents.
    """
    asked = histogram.sparkSession.createDataFrame([(int(x), 0) for x in limits], "length long, n_docs long")
    rows = histogram.select("length", "n_docs").union(asked).groupBy("length").agg(F.sum("n_docs").alias("n_docs"))
    rows = rows.withColumn("tokens", F.col("length") * F.col("n_docs")).withColumn("bucket", F.floor(F.col("length") / BUCKET))
    longer = Window.orderBy(F.col("bucket").desc())
    sums = rows.groupBy("bucket").agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("tokens"))
    above = sums.select("bucket", (F.sum("docs").over(longer) - F.col("docs")).alias("docs_above"), (F.sum("tokens").over(longer) - F.col("tokens")).alias("tokens_above"),
                        F.sum("docs").over(Window.partitionBy()).alias("docs_all"), F.sum("tokens").over(Window.partitionBy()).alias("tokens_total"))
    inside = Window.partitionBy("bucket").orderBy(F.col("length").desc())
    summed = rows.join(above, "bucket").select(
        F.col("length").alias("limit"), "n_docs", "docs_all", "tokens_total",
        (F.sum("n_docs").over(inside) - F.col("n_docs") + F.col("docs_above")).alias("docs_over"),
        (F.sum("tokens").over(inside) - F.col("tokens") + F.col("tokens_above")).alias("tokens_over"))
    kept = F.col("tokens_total") - F.col("tokens_over") + F.col("docs_over") * F.col("limit")
    return summed.select("limit", "n_docs", "docs_over", kept.alias("tokens_kept"), (F.col("tokens_total") - kept).alias("tokens_cut"), "tokens_total",
                         F.when(F.col("docs_all") > 0, 1 - F.col("docs_over") / F.col("docs_all")).alias("share_within"))
