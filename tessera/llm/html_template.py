"""Article text of web pages, by deducing the template that a host's pages share.

Elements and text blocks are told apart by their place in the page.  Those that occur
on the same pages form an equivalence class: they were put there by the host's
template.  The class that covers the most pages is the template's frame, and other
classes belong to it if they nest inside it and stand on nearly all pages.

The elements of the template are its slots, each with the text that no smaller one
holds.  A slot that has only the template's own text on a page is dropped, whatever its
name.  Among the open slots, names choose: menus, headers, footers, side bars, notices,
adverts, forms and comments are left out, and a page with an article or main element
has its text there.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.shared import bounded_batches, small_side, written

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[/!?a-zA-Z][^>]*>", re.S | re.I)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
_SPACE = re.compile(r"\s+")
_NUMBER = re.compile(r"\d+")

INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "col", "embed", "hr", "input", "link", "meta", "param", "source", "track"}
#: Elements that belong to the text of a slot and open none of their own, unless they are named.
FLOW = {"blockquote", "dd", "dt", "h1", "h2", "h3", "h4", "h5", "h6", "li", "p", "pre", "tbody", "td", "th", "thead", "tr"}
#: Elements, and words in an element's class, id or role, whose content is not the article.
ASIDE_TAGS = {"aside", "dialog", "footer", "form", "head", "header", "menu", "nav", "title"}
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
               "cookies", "disqus", "footer", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
               "notice", "notices", "pagination", "popup", "promo", "related", "search", "share", "sidebar", "social", "sponsor", "sponsored",
               "subscribe", "toolbar", "widget"}


class Block(NamedTuple):
    """A text block, the number of the element it stands in, and whether it is in an aside and in an article."""

    text: str
    token: int
    element: int
    aside: bool
    inside: bool


@dataclass
class Page:
    """The text blocks and elements of a page in order, each element as its token and its parent's number.

    `tokens` has those of the elements and of the blocks outside asides; none occurs twice.
    """

    blocks: list[Block]
    elements: list[tuple[int, int]]
    tokens: list[int]


def _token(place: str, text: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{place} {text}") - (1 << 63)


def parse(source: str) -> Page:
    """Split a page at block elements; unclosed elements end with their parent."""
    page, words = Page([], [(1, -1)], []), []
    aside = inside = None
    depth = at = 0
    stack, opened, seen = [("", 0)], Counter(), Counter()

    def placed(text: str) -> int:
        """A token for the text or tag, by the element around it and the equal ones before it there."""
        around = stack[-1][1]
        seen[around, text] += 1
        return _token(f"{page.elements[around][0]} {seen[around, text]}", text)

    def close() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(words))).strip()
        if text:
            page.blocks.append(Block(text, placed(text), stack[-1][1], aside is not None, inside is not None))
            if aside is None:
                page.tokens.append(page.blocks[-1].token)
        words.clear()

    for m in _MARKUP.finditer(source):
        words.append(source[at:m.start()])
        at, name = m.end(), (m[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            words.append(" " if name == "br" else "")
            continue
        close()
        if m[2]:
            if opened[name]:
                last = ""
                while last != name:
                    last = stack.pop()[0]
                    opened[last] -= 1
            if aside and name == aside:
                depth -= 1
                aside = aside if depth else None
            if name == inside:
                inside = aside = None
        elif name not in VOID:
            named = " ".join(_NAMED.findall(m[4]))
            if named or name not in FLOW:
                # Pages number their bodies and articles or name them by subject.
                key = placed(f"<{name}" if name in ("article", "main", "body") else f"<{name} {_NUMBER.sub('0', named)}")
                stack.append((name, len(page.elements)))
                opened[name] += 1
                page.elements.append((key, stack[-2][1]))
                page.tokens.append(key)
            if aside and name == aside:
                depth += 1
            elif name in ("article", "main", "body") and inside is None:
                aside, inside = None, None if name == "body" else name
            elif not aside and (name in ASIDE_TAGS or ASIDE_NAMES & set(re.split(r"[^a-z]+", named.lower()))):
                aside, depth = name, 1
    words.append(source[at:])
    close()
    return page


def host_of(url: Column) -> Column:
    """The host of an address in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def deduce_templates(pages: DataFrame, least_pages: int = 3) -> DataFrame:
    """`host` and the sorted `tokens` of its template, for hosts with at least `least_pages` pages.

    What only two pages share may be two versions of one article.

    `pages` has `host`, `page_id` and `html`.  Each page adds one hash per token to its
    occurrence vector, so the vectors of a host of any size fit in one number per token.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, tokens, vectors, places = [], [], [], []
            for host, page_id, source in zip(*(c.to_pylist() for c in batch.columns)):
                found = parse(source or "").tokens
                vector = _token("page", f"{page_id} {source and len(source)} {xxhash.xxh3_64_intdigest(source or '')}")
                hosts += [host] * (len(found) + 1)
                tokens += [0, *found]
                vectors += [vector] * (len(found) + 1)
                places += [0.0, *(i / len(found) for i in range(len(found)))]
            yield pa.RecordBatch.from_pydict({"host": hosts, "token": tokens, "vector": vectors, "place": places})

    tokens = (pages.select("host", "page_id", "html").mapInArrow(count, "host string, token long, vector long, place double")
              .groupBy("host", "token").agg(F.count("*").alias("pages"), F.bit_xor("vector").alias("vector"), F.avg("place").alias("place")))
    tokens = written(tokens.filter(F.col("pages") >= least_pages), "tokens")
    whole = tokens.filter("token = 0").select("host", F.col("pages").alias("all"))
    classes = (tokens.filter("token != 0").groupBy("host", "vector", "pages")
               .agg(F.collect_set("token").alias("tokens"), F.min("place").alias("first"), F.max("place").alias("last"))
               .join(whole, "host").filter((F.size("tokens") > 1) & (2 * F.col("pages") > F.col("all"))))
    frame = classes.groupBy("host").agg(F.max_by(F.struct("first", "last"), F.struct("pages", F.size("tokens"))).alias("frame"))
    nested = (F.col("first") >= F.col("frame.first")) & (F.col("last") <= F.col("frame.last"))
    return (classes.filter(10 * F.col("pages") >= 9 * F.col("all")).join(frame, "host").filter(nested)
            .groupBy("host").agg(F.array_sort(F.flatten(F.collect_list("tokens"))).alias("tokens")))


def article_text(source: str | None, template: set[int]) -> str:
    """The text in a page's open slots, one line for each block.

    In an article or main element an open slot keeps all of its lines, since articles
    repeat lines too; elsewhere the template's lines are dropped.  If the template covers
    all of the text, as when a host's pages are copies of each other, the text is kept.
    """
    page = parse(source or "")
    article = any(b.inside for b in page.blocks)
    blocks = [b for b in page.blocks if not b.aside and b.inside == article]
    slots = []
    for number, (token, parent) in enumerate(page.elements):
        slots.append(number if token in template or parent < 0 else slots[parent])
    varied = {slots[b.element] for b in blocks if b.token not in template}
    left = [b.text for b in blocks if b.token not in template or article and slots[b.element] in varied]
    return "\n".join(left or [b.text for b in blocks])


def extract_articles(pages: DataFrame, least_pages: int = 3) -> DataFrame:
    """All columns of `pages` (needs `page_id`, `url`, `html`) and the article's text as `text`.

    Null and empty pages have an empty text; an input column `text` is replaced.
    """
    bounded_batches(pages.sparkSession)
    kept = [c for c in pages.columns if c != "text"]
    hosted = pages.select(F.struct(*pages.columns).alias("page"), host_of(F.col("url")).alias("host"))
    templates = written(deduce_templates(hosted.select("host", "page.page_id", F.col("page.html").cast("string").alias("html")), least_pages), "templates")

    @F.arrow_udf("string")
    def extract(sources: pa.Array, tokens: pa.Array) -> pa.Array:
        return pa.array([article_text(s, set(t or ())) for s, t in zip(sources.to_pylist(), tokens.to_pylist())], pa.string())

    return (hosted.join(small_side(templates, 2048), "host", "left")
            .select(*[F.col("page")[c].alias(c) for c in kept], extract(F.col("page.html").cast("string"), F.col("tokens")).alias("text")))
