"""URL filter: site rules first, then a character model of accepted and rejected URLs.

The model compares how likely a URL's characters are among accepted and among rejected
URLs. Each character's chance depends on up to ``ORDER - 1`` characters before it: the chance in the longest context
is smoothed by that in the next shorter one, and so on. The mean log-ratio per character is compared with a
threshold that is calibrated on labelled URLs the model has not seen.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .quality import using
from .storage import written

ORDER = 5
#: Weight, in occurrences, of the next shorter context.
SMOOTHING = 2.0
START, STOP = "\x02", "\x03"
#: Host words of gambling, adult, pharmacy, spam and tracking sites. They give the model its first rejected URLs.
REJECTED_WORDS = ("ads", "adult", "bet", "bets", "casino", "escort", "pills", "poker", "porn", "sex", "slots", "spam", "track", "viagra", "xxx")


def url_host(url: Column) -> Column:
    """Between the first :// and the next / ? # or the end, with A-Z lower-cased; empty without ://."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ? # or the end; empty without ://."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` that fits, as a struct (``rule``, ``verdict``), else null.

    A rule is a site and what becomes of it, such as ("example.com/en/", "allow"). It fits its host and all
    subdomains where the path starts with the rule's path. Meant for a list of up to some hundred rules.
    """
    def fits(rule: str) -> Column:
        site, slash, rest = rule.partition("/")
        return ((host == site) | host.endswith("." + site)) & path.startswith(slash + rest)
    ordered = sorted(rules, key=lambda r: (-len(r[0]), r[0]))
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    return reduce(lambda otherwise, r: F.when(fits(r[0]), F.struct(F.lit(r[0]).alias("rule"), F.lit(r[1]).alias("verdict"))).otherwise(otherwise), reversed(ordered), none)


def seeded(url: Column, words: Sequence[str] = REJECTED_WORDS) -> Column:
    """First labels: whether a URL is accepted, that is, no word of its host is one of ``words``."""
    return ~F.arrays_overlap(F.split(url_host(url), "[^a-z0-9]+"), F.array(*map(F.lit, words)))


def _grams(url: Column) -> Column:
    """Each character of a URL after its first ://, and the end, with the characters before it."""
    text = F.lower(F.regexp_replace(url, r"(?s)^.*?://", ""))
    padded = F.split(F.concat(F.lit(START * (ORDER - 1)), text, F.lit(STOP)), "")
    return using(padded, lambda all_: F.transform(F.sequence(F.lit(1), F.size(all_) - (ORDER - 1)), lambda i: F.array_join(F.slice(all_, i, ORDER), "")))


def character_ratios(urls: DataFrame) -> DataFrame:
    """Log-ratio of each run of ``ORDER`` characters in ``urls``: (``gram``, ``ratio``).

    ``urls`` has ``url``, ``n`` and ``accepted``: true, false, or null for URLs that are not learnt from.
    """
    n = F.col("n")
    grams = written(urls.select("n", "accepted", F.explode(_grams(F.col("url"))).alias("gram")).groupBy("gram").agg(
        F.sum(F.when(F.col("accepted"), n).otherwise(0)).alias("yes"), F.sum(F.when(~F.col("accepted"), n).otherwise(0)).alias("no")), "grams")
    sides = ("yes", "no")
    chance = {s: F.lit(1 / 256) for s in sides}
    rows = grams.select("gram")
    for length in range(1, ORDER + 1):
        ends = grams.groupBy(F.substring("gram", ORDER - length + 1, length).alias("end")).agg(*[F.sum(s).alias(s) for s in sides])
        context = F.substring("end", 1, length - 1)
        contexts = ends.groupBy(context.alias("context")).agg(*[F.sum(s).alias(f"all_{s}") for s in sides])
        known = ends.withColumn("context", context).join(contexts, "context").drop("context")
        rows = rows.withColumn("end", F.substring("gram", ORDER - length + 1, length)).join(known, "end")
        kept = [((F.col(s) + SMOOTHING * chance[s]) / (F.col(f"all_{s}") + SMOOTHING)).alias(f"chance_{s}") for s in sides]
        rows, chance = rows.select("gram", *kept), {s: F.col(f"chance_{s}") for s in sides}
    return written(rows.select("gram", F.log(chance["yes"] / chance["no"]).alias("ratio")), "ratios")


def url_scores(urls: DataFrame, ratios: DataFrame) -> DataFrame:
    """Mean log-ratio per character of each ``url``: (``id``, ``score``). Only the short ``id`` goes along with each character."""
    return (urls.select("id", F.explode(_grams(F.col("url"))).alias("gram")).join(ratios, "gram")
            .groupBy("id").agg(F.avg("ratio").alias("score")))


def threshold(scored: DataFrame) -> float:
    """The score from which on a URL is accepted: the best mean of the two classes' hit rates among labelled ``scored`` rows.

    It needs the counts of labels per hundredth of a score only. Where one class is missing, all URLs fall in the other.
    """
    rows = scored.where("accepted is not null").groupBy(F.round("score", 2).alias("score")).agg(
        F.sum(F.when(F.col("accepted"), F.col("n")).otherwise(0)).alias("yes"), F.sum(F.when(F.col("accepted"), 0).otherwise(F.col("n"))).alias("no")).orderBy("score").collect()
    yes, no = sum(r["yes"] for r in rows), sum(r["no"] for r in rows)
    if not no:
        return float("-inf")
    best, cut, good, bad = 0.0, float("inf"), yes, 0
    for k, row in enumerate(rows):  # cut between this row and the one before
        rate = good / max(yes, 1) + bad / no
        if rate > best:
            best, cut = rate, (row["score"] + rows[k - 1]["score"]) / 2 if k else row["score"] - 0.005
        good, bad = good - row["yes"], bad + row["no"]
    return cut if best >= 1 or not yes else float("inf")


def judge_urls(pages: DataFrame, url: str, accepted: Column, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Verdict for the URL of each row: adds ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block).

    ``accepted`` labels URLs that are known to be good (true) or bad (false); null leaves a URL out of the learning. It should depend on
    the URL alone. A fifth of the distinct URLs, by hash, is kept from learning for the threshold. The longest fitting rule decides,
    else the score. A null URL has no characters that speak against it: its score is null and it is allowed. Columns of these names are
    replaced. Each URL is scored once, however many rows share it.
    """
    rest = pages.drop(*[c for c in pages.columns if c.lower() in ("host", "path", "rule", "score", "verdict")])
    urls = written(rest.where(F.col(url).isNotNull()).select(F.col(url).alias("url"), accepted.alias("accepted")).groupBy("url").agg(
        F.count(F.lit(1)).alias("n"), F.first("accepted").alias("accepted")).withColumn("id", F.monotonically_increasing_id()), "urls")
    seen = F.pmod(F.xxhash64("url"), F.lit(5)) != 0
    ratios = character_ratios(urls.withColumn("accepted", F.when(seen, F.col("accepted"))))
    scored = written(urls.join(url_scores(urls, ratios), "id"), "scores")
    least = threshold(scored.where(~seen))
    return (rest.join(scored.select(F.col("url").alias(url), "score"), url, "left")
            .withColumn("host", url_host(F.col(url))).withColumn("path", url_path(F.col(url)))
            .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumn("verdict", F.coalesce("rule.verdict", F.when(F.col("score") < least, "block").otherwise("allow")))
            .withColumn("rule", F.col("rule.rule")))
