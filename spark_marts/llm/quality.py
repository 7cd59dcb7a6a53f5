"""Document quality from rules that vote, weighed by how reliable each rule turns out to be.

A rule votes for or against a document, or abstains where its measure says little. No labels are needed:
expectation-maximisation over all documents estimates how often each rule is right, from how
the rules agree, and gives each document a probability of being good.

Documents with the same votes are alike to the model, so it is fitted on one count per
pattern of votes: at most 3 to the power of the number of rules, however many documents there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE_PATTERN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])[\p{L}\p{M}'’-]+[.,;:!?]?(?![^\x20\x09-\x0D])"


def using(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often ``then`` uses it."""
    return F.element_at(F.transform(F.array(value), then), 1)


def word_array(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE_PATTERN), lambda w: w != "")


def repeated_window_words(words: Column, window: int = 5) -> Column:
    """How many of ``words`` stand in a run of ``window`` words that occurs twice or more in them."""
    def covered(hashes: Column) -> Column:
        # Sorted by hash, equal runs are neighbours; their positions, in order, each cover up to ``window`` new words.
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = using(placed, lambda p: F.filter(
            F.transform(p, lambda x, k: F.when(
                (F.get(p, k - 1)["h"] == x["h"]) | (F.get(p, k + 1)["h"] == x["h"]), x["i"])), lambda i: i.isNotNull()))
        return F.aggregate(F.array_sort(twice), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                           lambda at, i: F.struct((at["n"] + i + window - F.greatest(i, at["end"])).alias("n"), (i + window).alias("end")),
                           lambda at: at["n"])

    def runs(w: Column) -> Column:
        starts = F.when(F.size(w) >= window, F.sequence(F.lit(0), F.size(w) - window)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))

    return using(words, lambda w: using(runs(w), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return using(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def measures(documents: DataFrame, key: list[Column], text: Column) -> DataFrame:
    """What the rules look at, per document: the key columns, and counts over the whole text (all 0 for null).

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``; ``n_dup_lines``; ``n_repeat_words``; ``n_distinct_words``;
    ``n_plain_words``, words of letters with at most one mark after them; ``n_lines``, lines with a word; ``n_ended_lines``, those
    that end in . ! or ?; ``n_capitals``.
    """
    known = F.coalesce(text.cast("string"), F.lit(""))
    words = F.regexp_replace(known, SPACE_PATTERN, "")
    facts = using(word_array(known), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"), repeated_window_words(w).alias("n_repeat_words")))
    return documents.select(
        *key, facts.alias("facts"), F.length(words).cast("long").alias("word_chars"),
        (F.length(known) - F.length(F.translate(known, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        repeated_lines(known).alias("n_dup_lines"),
        F.regexp_count(known, F.lit(r"(?m)[^\x20\x09-\x0D][\x20\x09\x0B-\x0D]*$")).cast("long").alias("n_lines"),
        F.regexp_count(known, F.lit(r"(?m)[.!?][\x20\x09\x0B-\x0D]*$")).cast("long").alias("n_ended_lines"),
        F.regexp_count(known, F.lit(PLAIN_WORD)).cast("long").alias("n_plain_words"),
        F.regexp_count(known, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    ).select("*", "facts.*").drop("facts")


@dataclass(frozen=True)
class Rule:
    """Votes for a document where ``good`` holds, against it where ``bad`` does, else abstains."""
    name: str
    good: Column
    bad: Column


def share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def default_rules() -> list[Rule]:
    """Votes on the columns of ``measures``. Between its two limits a rule abstains."""
    length, capitals = share("word_chars", "n_words"), share("n_capitals", "word_chars")
    symbols, plain = share("n_symbols", "n_words"), share("n_plain_words", "n_words")
    repeats, distinct = share("n_repeat_words", "n_words"), share("n_distinct_words", "n_words")
    lines, ends = share("n_dup_lines", "n_lines"), share("n_ended_lines", "n_lines")
    return [
        Rule("word_length", length.between(3.5, 7.5), (length < 2.5) | (length > 10)),
        Rule("symbols", symbols < 0.02, symbols > 0.1),
        Rule("plain_words", plain > 0.85, plain < 0.7),
        Rule("repeated_words", repeats < 0.05, repeats > 0.2),
        Rule("distinct_words", distinct > 0.3, distinct < 0.1),
        Rule("repeated_lines", lines < 0.05, lines > 0.4),
        Rule("capitals", capitals < 0.1, capitals > 0.3),
        Rule("sentences", ends > 0.7, ends < 0.3),
    ]


@dataclass(frozen=True)
class Model:
    """``good``: share of good documents; per rule, how often it votes for a good and for a bad document, if it votes."""
    good: float
    for_good: tuple[float, ...]
    for_bad: tuple[float, ...]


#: First guess: most documents are good; a good one rarely has a defect, a bad one has some of the defects but not most.
START = (0.8, 0.98, 0.6)


def fit(patterns: Sequence[tuple[Sequence[int], int]], rules: int, rounds: int = 100, start: tuple[float, float, float] = START, strength: float = 10.0) -> Model:
    """Expectation-maximisation over (votes of all ``rules``, number of documents); a vote is 1, -1 or 0 for an abstention.

    ``start`` guesses the share of good documents and how often a rule that votes does so for a good and for a bad one. It
    counts as much as ``strength`` documents, which tells the good class from the bad one and settles the result where there are few documents.
    """
    good, for_good, for_bad = start
    model = Model(good, (for_good,) * rules, (for_bad,) * rules)
    for _ in range(rounds):
        weighed = [(votes, n, n * posterior(model, votes)) for votes, n in patterns]
        model = Model((sum(g for _, _, g in weighed) + strength * good) / (sum(n for _, n, _ in weighed) + strength),
                      tuple(_rate([(v[r], g) for v, _, g in weighed], for_good, strength) for r in range(rules)),
                      tuple(_rate([(v[r], n - g) for v, n, g in weighed], for_bad, strength) for r in range(rules)))
    return model


def _rate(cast: list[tuple[int, float]], guess: float, strength: float) -> float:
    """Share of votes for among weighted votes, with ``guess`` as ``strength`` more."""
    return (strength * guess + sum(w for v, w in cast if v > 0)) / (strength + sum(w for v, w in cast if v))


def log_odds(model: Model) -> tuple[float, list[tuple[float, float]]]:
    """Log-odds of a good document without votes, and what each rule's vote for and against adds."""
    return math.log(model.good / (1 - model.good)), [
        (math.log(g / b), math.log((1 - g) / (1 - b))) for g, b in zip(model.for_good, model.for_bad, strict=True)]


def posterior(model: Model, votes: Sequence[int]) -> float:
    start, weights = log_odds(model)
    return 1 / (1 + math.exp(-start - sum(w[v < 0] for v, w in zip(votes, weights, strict=True) if v)))


def judged(measured: DataFrame, rules: Sequence[Rule] | None = None, least: float = 0.5) -> DataFrame:
    """Add ``probability`` of being good and ``accepted`` (``probability`` of at least ``least``) to rows of ``measures``.

    Columns of these names are replaced. Every row gets a verdict, also for a null or empty text; repeated rows count
    once each. An empty table stays empty. ``measured`` is read twice: pass a written table.
    """
    rules = default_rules() if rules is None else list(rules)
    votes = [F.when(r.good, 1).when(r.bad, -1).otherwise(0) for r in rules]
    counted = measured.groupBy(*[v.alias(f"v{i}") for i, v in enumerate(votes)]).count().collect()
    start, weights = log_odds(fit([(tuple(r)[:-1], r["count"]) for r in counted], len(rules)))
    odds = F.lit(start)
    for vote, (up, down) in zip(votes, weights, strict=True):
        odds = odds + F.when(vote > 0, F.lit(up)).when(vote < 0, F.lit(down)).otherwise(F.lit(0.0))
    return measured.withColumn("probability", 1 / (1 + F.exp(-odds))).withColumn("accepted", F.col("probability") >= least)


def too_poor(least_words: int = 10, most_percent: int = 20) -> Column:
    """Base rule over columns of ``measures``: too few words, or too many in repeated runs."""
    return (F.col("n_words") < least_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * most_percent)
