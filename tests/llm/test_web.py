"""Archives, article texts and URL verdicts, on made-up pages."""

from __future__ import annotations

import base64
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from spark_marts.llm import templates, url_model, warc

PAGES = "page_id long, url string, html string, record_type string"


def digest(data: str | None) -> str:
    return base64.b32encode(hashlib.sha1((data or "").encode()).digest()).decode()


@pytest.mark.parametrize("least", [0, 4])
def test_archives_return_every_payload(spark, least):
    big = "é<p>\r\n\r\nWARC/1.1\r\n" * 150_000
    payloads = {7: "same", 3: "same", 9: "same", 1: None, 2: "", 4: "é", 5: "é", 6: big, 8: " "}
    df = spark.createDataFrame([(i, f"http://a.example/{i} x", p, None) for i, p in payloads.items()], PAGES)
    chunks = warc.archived(df, F.col("page_id"), F.col("url"), F.col("html"), least, with_data=True).collect()
    by_id: dict[int, list] = {}
    for c in sorted(chunks, key=lambda c: c["chunk_no"]):
        by_id.setdefault(int(c["record_id"]), []).append(c)
    assert set(by_id) == set(payloads)
    for i, rows in by_id.items():
        data = (payloads[i] or "").encode()
        same = min(k for k, p in payloads.items() if (p or "") == (payloads[i] or ""))
        revisit = same != i and len(data) >= least
        assert (rows[0]["record_type"], rows[0]["refers_to"]) == (("revisit", str(same)) if revisit else ("response", None))
        assert (rows[0]["payload_bytes"], rows[0]["payload_digest"]) == (len(data), digest(payloads[i]))
        if not revisit:
            assert b"".join(r["data"] for r in rows) == data
            assert rows[-1]["digest"] == digest(payloads[i])
            assert all(r["digest"] == base64.b32encode(hashlib.sha1(data[:(k + 1) << 20]).digest()).decode() for k, r in enumerate(rows))
    assert len(by_id[6]) == -(-len(big.encode()) // warc.CHUNK)
    assert warc.archived(df.where("false"), F.col("page_id"), F.col("url"), F.col("html")).count() == 0


def test_reads_plain_archives_with_other_records():
    body = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nhello"
    file = (b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: 5\r\n\r\na: b\n\r\n\r\n"
            b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:2>\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "
            + str(len(body)).encode() + b"\r\n\r\n" + body + b"\r\n\r\n")
    rows = list(warc.record_chunks(io.BytesIO(file), 3))
    assert [(r["record_id"], r["chunk_no"], r["data"]) for r in rows] == [
        ("urn:uuid:1", 0, b"a: "), ("urn:uuid:1", 1, b"b\n"), ("urn:uuid:2", 0, b"hel"), ("urn:uuid:2", 1, b"lo")]


def page(body: str, links: str = "") -> str:
    return (f"<!DOCTYPE html><html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='/x>y'>{links}</a></li></ul></nav>"
            f"<div class=\"top-ad\">Buy {links}</div>{body}<div>All rights reserved</div><footer>&copy; {links}</footer></body></html>")


@pytest.mark.parametrize(("html", "text"), [
    (page("<article><h1>Head</h1><p>One  <b>two</b>,\nthree<br>four<p>Fish &amp; chips&nbsp;&#33;</article>"), "Head\n\nOne two, three four\n\nFish & chips !"),
    (page("<article><p>Text<form>Name <input></form><div class='comments'><p>First!</div><p>more</article>"), "Text\n\nmore"),
    (page("<main><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></main>"), "a\n\nb\n\nc\n\nd"),
    ("<article><p>cut off &am", "cut off &am"), ("no markup", "no markup"), ("<p>a</b></i>b", "ab"), ("", ""), (None, ""), ("<article><!-- no end <p>x", ""),
    ("<body class='has-sidebar'><article class='post comments-open'><p>Story</p><div class='left sidebar'>Side</div></article></body>", "Story"),
    ("<body class='sidebar'><div class='with-ads'><p>Story</p></div><div id='ad-1'>Buy</div></body>", "Story"),
    ("<article>a <em>b</em><script>if (1<2) x()</script> c</article>", "a b c"),
])
def test_article_text(html, text):
    assert templates.article(html) == text


def test_site_template_goes_and_shared_passages_stay(spark):
    rows = []
    for i in range(12):
        own = "The same passage." if i % 2 else f"Story {i}."
        rows.append((i, "https://a.example/x", page(f"<article><p>{own}</p></article>", str(i)), "x"))
        rows.append((100 + i, "https://b.example/x", page(f"<div><p>{own}</p><p>tale {i}</p></div>", str(i)), "x"))
    rows += [(200, None, page("<p>Lone</p>"), "x"), (201, "https://c.example", None, None), (201, "https://c.example", None, None)]
    df = spark.createDataFrame(rows, PAGES).withColumn("text", F.lit("old"))
    got = templates.extract_articles(df)
    assert got.columns == df.columns and got.count() == len(rows)
    text = {r["page_id"]: r["text"] for r in got.collect()}
    assert [text[i] for i in range(12)] == ["The same passage." if i % 2 else f"Story {i}." for i in range(12)]
    assert text[102] == "Story 2.\n\ntale 2"  # without the line on all pages of the site
    assert text[200] == "Lone\n\nAll rights reserved" and text[201] == ""
    assert templates.extract_articles(df.where("false")).count() == 0


RULES = (("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow"))


def test_url_parts_and_longest_rule(spark):
    want = {"HTTP://WWW.Example.NET/en/a?b://c": ("www.example.net", "/en/a", "example.net/en/"), "https://net/x#y": ("net", "/x", "net/"),
            "https://subnet/x": ("subnet", "/x", None), "https://a.net": ("a.net", "", None), "https://a.org?/fr/": ("a.org", "", None), "//a.net/x": ("", "", None),
            "x://a.ORG/fr/://b": ("a.org", "/fr/://b", "org/fr/"), "": ("", "", None), None: ("", "", None)}
    df = spark.createDataFrame([(i, u, None, None) for i, u in enumerate(want)], PAGES).withColumn("verdict", F.lit(1))
    got = url_model.judge_urls(df, "url", F.lit(True), RULES).collect()
    assert {r["url"]: (r["host"], r["path"], r["rule"]) for r in got} == want
    assert {r["url"]: r["verdict"] for r in got if r["rule"]} == {u: dict(RULES)[w[2]] for u, w in want.items() if w[2]}
    assert url_model.judge_urls(df.where("false"), "url", F.lit(True), RULES).count() == 0


def test_model_tells_new_urls_apart(spark):
    good, bad = ("garden", "history", "museum", "river"), ("casino", "jackpot", "poker", "slots")
    rows = [(i, f"https://{(bad if i % 4 == 0 else good)[i // 4 % 4]}{i % 91}.example/{i * 37 % 1000}", None, None) for i in range(1600)]
    df = spark.createDataFrame(rows, PAGES)
    known = F.when(F.col("page_id") < 1200, F.col("page_id") % 4 != 0)
    hits = url_model.judge_urls(df.withColumn("known", known), "url", F.col("known"), ()).where("page_id >= 1200").select(
        F.avg(((F.col("verdict") == "allow") == (F.col("page_id") % 4 != 0)).cast("int"))).first()[0]
    assert hits > 0.97




def test_template_inside_articles_goes_and_copied_articles_stay(spark):
    rows = []
    for i in range(12):
        story = "<p>First passage.</p><blockquote>Quote.</blockquote><p>Last passage.</p>" if i % 2 else f"<p>Story {i}.</p>"
        rows.append((i, "https://a.example/x", page(f"<article><h1>Head {i}</h1>{story}<div class='x7'>Get our app</div></article>", str(i)), None))
        rows.append((100 + i, "https://b.example/x", page(f"<div>{story}</div>", "same" if i % 2 else str(i)), None))
        rows.append((200 + i, "https://c.example/x", page(f"<div>{story}</div>", str(i)), None))
    text = {r["page_id"]: r["text"] for r in templates.extract_articles(spark.createDataFrame(rows, PAGES)).collect()}
    copied = "First passage.\n\nQuote.\n\nLast passage."
    assert [text[i] for i in (0, 1)] == ["Head 0\n\nStory 0.", f"Head 1\n\n{copied}"]
    assert [text[i] for i in (100, 101, 200, 201)] == ["Story 0.", copied] * 2
