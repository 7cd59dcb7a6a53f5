"""One very long or deeply nested row must not stop a job."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spark_marts.llm import templates, token_lengths, url_model


@pytest.fixture(scope="module")
def tokens():
    return token_lengths.encoding(token_lengths.vocabulary_file())


@pytest.mark.parametrize("text", ["a" + " " * 10_001 + "b c", "a" + " \n" * 6_000 + "\nb", " " * 12_000, "x " + "\t" * 12_000 + "   (", "q" + "\u3000" * 10_000 + "\x1c b"])
def test_cutting_out_white_space_keeps_the_count(tokens, text):
    assert token_lengths.token_count(tokens, text) == len(tokens.encode_ordinary(text))


def test_two_million_spaces(tokens):
    assert token_lengths.token_count(tokens, "a" + " " * 2_000_000 + "b") > 1


def test_a_url_of_a_million_characters(spark):
    urls = spark.createDataFrame([(f"https://site{i}.example/p/{i}",) for i in range(20)] + [("https://casino.example/x",)] * 2, "url string")
    long = spark.range(1).select(F.concat(F.lit("https://long.example/"), F.repeat(F.lit("\u00e9"), 1_000_000)).alias("url"))
    found = url_model.judge_urls(urls.union(long), "url", url_model.seeded(F.col("url")), ())
    assert found.count() == 23
    assert found.where("score IS NULL").count() == 0


def test_unclosed_tags():
    assert templates.article("<div>" * 200_000 + "text") == "text"
    assert templates.article("<b>" * 50_000 + "<p>x</i>" * 50_000).count("x") == 50_000


@pytest.mark.parametrize("name", ["comment-list", "comments-area", "related-posts", "ad-slot", "share-buttons"])
def test_parts_around_an_article_are_left_out(name):
    assert templates.article(f"<article class='has-sidebar'><p>yes</p><div class='{name}'>no</div></article>") == "yes"


def test_comments_marked_as_articles():
    assert templates.article("<article><p>yes</p><article class='comment'>no</article></article>") == "yes"
    assert templates.article("<main><article class='post'><p>yes</p></article><article class='comment'>no</article></main>") == "yes"
