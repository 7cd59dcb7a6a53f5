"""Main text of web pages, with the template of each site worked out from its pages.

A site's pages come from one template: its tokens occur equally often on each page that
they are on, so over all pages of a host they share one vector of occurrences. Tokens are grouped by that vector.
A group is valid if it is on at least half of the pages, its tokens keep one order, and text that varies stands between them.
Texts of valid groups are the template where their elements hold nothing else on any page; the rest are
the slots that hold a page's own content.

The slots inside the article are the main text. Where a page marks no article, all slots count except those
in menus, adverts and the like. A passage that many pages share stays in each of them, as other pages have other text in its place.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import small_batches, written
from .url_model import url_host

#: Tags, comments and declarations. A quoted value may hold >, and a comment or tag may be cut off at the page's end.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S)
#: Elements whose content isn't markup; it is skipped up to the end tag.
RAW = frozenset("script style textarea title noscript iframe template svg".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text. All others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
MAIN = frozenset(("article", "main"))
#: Elements, and words of a class, id or role, that set apart what isn't an article's text.
ASIDE = frozenset("nav header footer aside form menu dialog button select head".split())
ASIDE_WORDS = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Last words of class names that name a part, like comment-list and ad-slot: their first word tells of what.
PARTS = frozenset("""area author block body box btn button buttons card container content count entry form frame group inner item items label link links list
    meta panel posts section slot text thread title unit wrap wrapper zone""".split())
#: Class names of articles that are comments on another one.
COMMENTS = frozenset("comment comments reply replies".split())
#: First words of class names that tell about an element's surroundings, like has-sidebar.
STATES = frozenset("has hide is no show with without".split())
#: Elements that hold a page or its article: no class name sets them apart, but an article may be a comment.
WHOLE = frozenset("html body main article".split())
#: An end tag that is left out: these elements end where another of their group starts.
SIBLINGS = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


@dataclass
class Piece:
    """Text between two tags, still encoded; ``path`` stands for the open elements."""
    path: str
    text: str
    block: int
    main: bool
    aside: bool


@dataclass
class Element:
    """An open element; ``outer`` is the place of the innermost one around or at it that isn't within a line, -1 without any."""
    name: str
    path: str
    main: bool
    aside: bool
    article: bool
    outer: int


def _set_apart(marks: str, words: frozenset[str] = ASIDE_WORDS) -> bool:
    """Whether a class name, id or role names something apart from the text: sidebar, left-sidebar and comment-list do, has-sidebar and sidebar-open don't."""
    for mark in marks.split():
        names = re.findall("[a-z]+", mark)
        if names and names[0] not in STATES and (names[-1] in words or names[0] in words and names[-1] in PARTS):
            return True
    return False


def pieces(page: str) -> Iterator[Piece]:
    """The texts of a page in order, with where they stand. Unclosed and stray tags are put up with, however many and deep."""
    open_ = [Element("", "", False, False, False, -1)]
    names: Counter[str] = Counter()
    at, block = 0, 0

    def close(k: int) -> None:
        names.subtract(e.name for e in open_[k:])
        del open_[k:]

    while True:
        tag = MARKUP.search(page, at)
        around = open_[-1]
        if text := page[at:tag.start() if tag else len(page)]:
            yield Piece(around.path, text, block, around.main, around.aside)
        if not tag:
            return
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE and name not in RAW:
            block += 1
        if tag[1]:
            if names[name] > 0:
                close(next(k for k in range(len(open_) - 1, 0, -1) if open_[k].name == name))
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in VOID:
            if name == "br":
                yield Piece(around.path, " ", block, around.main, around.aside)
            continue
        if name in SIBLINGS and around.outer > 0 and open_[around.outer].name in SIBLINGS[name].split():
            close(around.outer)
            around = open_[-1]
        marks = " ".join(a.strip("\"'").lower() for a in ATTRIBUTE.findall(tag[3])) if tag[3] else ""
        whole = name in WHOLE and not (name == "article" and (around.article or _set_apart(marks, COMMENTS)))
        path = xxhash.xxh64_hexdigest(f"{around.path}/{name}{'.' + marks if marks else ''}".encode("utf-8", "replace"))
        open_.append(Element(name, path, around.main or name in MAIN or marks == "main", around.aside or name in ASIDE or not whole and _set_apart(marks, ASIDE_WORDS | COMMENTS),
                             around.article or name == "article", around.outer if name in INLINE else len(open_)))
        names[name] += 1


def _token(path: str, text: str) -> int:
    return xxhash.xxh64_intdigest(f"{path}\n{text}".encode("utf-8", "replace")) >> 1


def page_tokens(page: str) -> list[dict[str, int]]:
    """Tokens of a page: its texts, and the elements around them (``path``, equal to ``token`` for the elements themselves). ``at`` is the place of the first."""
    found: dict[int, dict[str, int]] = {}
    for k, piece in enumerate(pieces(page)):
        if piece.text.strip():
            path = _token(piece.path, "")
            for token in (path, _token(piece.path, " ".join(piece.text.split()))):
                found.setdefault(token, {"token": token, "path": path, "n": 0, "at": k})["n"] += 1
    return list(found.values())


def site_templates(pages: DataFrame) -> DataFrame:
    """Template texts of each host from rows (``host``, ``page``): (``host``, ``template`` array).

    Copies of a page count once. A token's vector of occurrences over the pages is kept as a sum of hashes, so a host with any number of
    pages needs one row per token. Each token of a template is on at least half of its host's pages, which bounds the
    template by twice what a page has. Hosts of fewer than three different pages have none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("token", pa.int64()), ("path", pa.int64()), ("n", pa.int32()), ("at", pa.int32())]))
        for batch in batches:
            texts = [page or "" for page in batch.column(1).to_pylist()]
            own = [xxhash.xxh64_intdigest(page.encode("utf-8", "replace")) >> 1 for page in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.int64()), pa.array(map(page_tokens, texts), kind)], names=["host", "own", "tokens"])

    each = written(small_batches(pages).select("host", "page").mapInArrow(run, "host string, own long, tokens array<struct<token:long,path:long,n:int,at:int>>")
                   .dropDuplicates(["host", "own"]), "page-tokens")
    sizes = each.groupBy("host").agg(F.count(F.lit(1)).alias("pages")).where("pages >= 3")
    tokens = (each.select("host", "own", F.explode("tokens").alias("t")).groupBy("host", "t.token", "t.path")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("own", "t.n").cast("decimal(20,0)")).alias("vector"), F.sum("t.at").alias("position")).join(sizes, "host"))
    fixed = tokens.where("token != path").groupBy("host", "path").agg(F.min(F.expr("2 * n >= pages")).alias("fixed"))
    alike = Window.partitionBy("host", "n", "vector")
    common = written(tokens.where("2 * n >= pages").withColumn("alike", F.count(F.lit(1)).over(alike)).where("alike >= 2").join(fixed, ["host", "path"])
                     .select("host", "token", "position", F.xxhash64("n", "vector").alias("class"), F.expr("fixed AND token != path").alias("fixed")), "common-tokens")
    classes = common.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("position", "token", "class"))).alias("common"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, int], list[int]] = {}
            for host, own, common in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                at = {t["token"]: t["at"] for t in own}
                known = {c["token"] for c in common}
                varied = sorted(t["at"] for t in own if t["token"] != t["path"] and t["token"] not in known)
                places: dict[int, list[int]] = {}
                for c in common:
                    if c["token"] in at:
                        places.setdefault(c["class"], []).append(at[c["token"]])
                for name, order in places.items():
                    row = found.setdefault((host, name), [0, 0, 0])
                    row[0] += 1
                    row[1] += order == sorted(order)
                    row[2] += bisect(varied, min(order)) < bisect(varied, max(order))
            yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in found], pa.string()), pa.array([c for _, c in found], pa.int64()),
                                              *(pa.array([r[i] for r in found.values()], pa.int64()) for i in range(3))], names=["host", "class", "n", "ordered", "around"])

    valid = (each.join(classes, "host").select("host", "tokens", "common").mapInArrow(judge, "host string, class long, n long, ordered long, around long")
             .groupBy("host", "class").agg(F.sum("n").alias("n"), F.sum("ordered").alias("ordered"), F.sum("around").alias("around")).where("ordered = n AND 2 * around >= n"))
    return common.where("fixed").join(valid, ["host", "class"]).groupBy("host").agg(F.sort_array(F.collect_list("token")).alias("template"))


def article(page: str | None, template: frozenset[int] = frozenset()) -> str:
    """Main text of a page: its blocks, each with single spaces, joined by an empty line."""
    found = list(pieces(page or ""))
    marked = any(p.main and not p.aside for p in found)
    blocks: dict[int, list[str]] = {}
    for piece in found:
        if piece.aside or marked and not piece.main:
            continue
        if template and _token(piece.path, " ".join(piece.text.split())) in template:
            continue
        blocks.setdefault(piece.block, []).append(piece.text)
    return "\n\n".join(text for parts in blocks.values() if (text := " ".join(html.unescape("".join(parts)).split())))


def extract_articles(pages: DataFrame, url: str = "url", page: str = "html", out: str = "text") -> DataFrame:
    """Add ``out``, the main text of each page, to all rows; a column of that name is replaced.

    Null and empty pages have an empty text. Pages without a host have no site template. Every row gets its own text, repeated rows
    included; only what is set apart from the article, and the site's template around it, is left out.
    """
    rest = pages.drop(*[c for c in pages.columns if c.lower() == out.lower()])
    held = rest.select(F.struct("*").alias("row"), url_host(F.col(url)).alias("host"), F.col(page).cast("string").alias("page"))
    known = written(site_templates(held.where("host != ''")), "site-templates")
    joined = small_batches(held).join(known, "host", "left").select("row", "page", "template")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, tokens = None, frozenset()
        for batch in batches:
            texts = []
            for text, template in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                if template != last:
                    last, tokens = template, frozenset(template.as_py() or ())
                texts.append(article(text, tokens))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["row", out])

    kept = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(run, f"row {kept}, `{out}` string").select("row.*", out)
