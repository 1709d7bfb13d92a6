"""Main text of web pages.

A page's markup says what many blocks are: navigation, forms, adverts and the like are left out.
The other template lines are found by comparison: pages are ordered by URL within their host,
each is laid beside its neighbour, and the lines of their longest common subsequence are deleted.
Only lines inside an ``article`` or ``main`` element are kept even if the neighbour has them,
since sites publish copies.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.llm.text import read_table, whole_text

# Elements whose content is never shown as text, and those that hold no content.
RAW = "script style noscript template textarea title svg iframe object select canvas audio video"
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line of text; all others begin and end a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp "
             "rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that surround the text, and words in a class, id or role that say the same.
AROUND = set("nav header footer aside form button dialog menu".split())
AROUND_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar "
    "navigation menu breadcrumb breadcrumbs header masthead footer sidebar aside complementary "
    "contentinfo cookie cookies consent gdpr notice notices alert popup modal overlay newsletter "
    "subscribe subscription signup login search share sharing social related recommended comment "
    "comments disqus respond reply replies pagination pager widget toolbar skip".split())
MAIN = {"article", "main"}

_markup = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    rf"|<({'|'.join(RAW.split())})\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|</?[a-z][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
_named = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)


def _surrounds(tag: str, attributes: str) -> bool:
    """Whether an element surrounds the text, by its tag or a whole name in its class, id or role."""
    return tag in AROUND or tag not in {"html", "body", *MAIN} and any(
        not AROUND_WORDS.isdisjoint(value.strip("\"'").lower().split()) for value in _named.findall(attributes))


def blocks(html: str) -> list[tuple[str, bool]]:
    """The page's blocks of text in order, without those that only surround it, and whether
    each lies in an article.  What contains an article does not surround the text."""
    found: list[tuple[str, bool, list[list[bool]]]] = []  # with the surrounding elements around it
    parts: list[str] = []
    open_tags: list[tuple[str, list[bool]]] = []  # with whether the element surrounds the text
    around: list[list[bool]] = []  # those of the open elements that do
    count = Counter()  # of open elements by name, and of those that hold the main text

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append((text, count["in main"] > 0, around[:]))

    def close(tags: set[str], until: int = 0) -> None:
        """Close the innermost of these elements with all that is open in it."""
        if not any(count[tag] for tag in tags):
            return
        for i in range(len(open_tags) - 1, until - 1, -1):
            if open_tags[i][0] in tags:
                for name, surrounds in reversed(open_tags[i:]):
                    if surrounds[0]:
                        around.pop()
                    count["in main"] -= name in MAIN
                    count[name] -= 1
                del open_tags[i:]
                return

    at = 0
    for markup in _markup.finditer(html):
        parts.append(html[at:markup.start()])
        at = markup.end()
        tag = (markup[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            end_block()
        if markup[2]:
            close({tag})
        elif tag not in VOID and not markup[4].endswith("/"):
            if tag not in INLINE and any(name == "p" for name, _ in open_tags[-4:]):
                close({"p"}, len(open_tags) - 4 if len(open_tags) > 4 else 0)  # as browsers do
            if tag in MAIN:
                for surrounds in around:
                    surrounds[0] = False
                around.clear()
            open_tags.append((tag, [_surrounds(tag, markup[4])]))
            if open_tags[-1][1][0]:
                around.append(open_tags[-1][1])
            count["in main"] += tag in MAIN
            count[tag] += 1
    parts.append(html[at:])
    end_block()
    return [(text, inside) for text, inside, outer in found if not any(surrounds[0] for surrounds in outer)]


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``.  The n-th copy of a line
    matches only the n-th copy, which keeps the search short for lines that repeat."""

    def numbered(lines: list[str]) -> list[tuple[str, int]]:
        seen: Counter = Counter()
        return [(line, seen.update((line,)) or seen[line]) for line in lines]

    place = {line: j for j, line in enumerate(numbered(b))}
    ends: list[int] = []  # smallest end in b of a subsequence of each length
    last: list[int] = []
    before: dict[int, int | None] = {}
    for i, line in enumerate(numbered(a)):
        if (j := place.get(line)) is not None:
            k = bisect_left(ends, j)
            before[i] = last[k - 1] if k else None
            ends[k:k + 1], last[k:k + 1] = [j], [i]
    found, i = set(), last[-1] if last else None
    while i is not None:
        found.add(i)
        i = before[i]
    return found


def main_text(page: list[tuple[str, bool]], neighbour: list[tuple[str, bool]] | None) -> str:
    """The page's text without the lines that it shares with its neighbour outside of articles."""
    shared = common_lines([text for text, _ in page], [text for text, _ in neighbour]) if neighbour else set()
    return " ".join(text for i, (text, inside) in enumerate(page) if inside or i not in shared)


def _in_url_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of pages that arrive by host and URL.  A page is compared with the one before it,
    the first of a host with the one after it; exact copies are not neighbours."""
    host, before, page, waiting = None, None, None, []

    def texts(rows: list, neighbour) -> Iterator[pd.DataFrame]:
        if rows:
            text = main_text(page, neighbour)
            yield pd.DataFrame([(*row, text) for row in rows], columns=["id", "url", "text"])

    for batch in batches:
        done = []
        for row in batch.itertuples(index=False):
            new = blocks(row.html)
            if row.host != host:
                done += texts(waiting, None)
                host, before, page, waiting = row.host, None, None, []
            elif new != page:
                done += texts(waiting, new)
                before, waiting = page, []
            page = new
            if before is None:
                waiting.append((row.id, row.url))
            else:
                done += texts([(row.id, row.url)], before)
        if done:
            yield pd.concat(done, ignore_index=True)
    yield from texts(waiting, None)


def extract(pages: DataFrame, key: str, url: str, html: str) -> DataFrame:
    """``key``, ``url`` and main ``text`` of every page; empty if it has none or is NULL.

    Pages are spread by host and URL, so a host of any size is shared out; where a task's range
    begins within a host, its first page is compared with the one after it.
    """
    address = F.lower(whole_text(url))
    rows = pages.select(F.col(key).cast("long").alias("id"), F.col(url).alias("url"),
                        whole_text(html).alias("html"),
                        F.regexp_extract(address, r"^[a-z]*:?//([^/?#]*)", 1).alias("host"),
                        F.regexp_extract(address, r"^[a-z]*:?//[^/?#]*([^?#]*)", 1).alias("path"))
    ordered = rows.repartitionByRange("host", "path", "id").sortWithinPartitions("host", "path", "id")
    return (ordered.mapInPandas(_in_url_order, "id long, url string, text string")
            .select(F.col("id").alias(key), F.col("url").alias(url), "text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length."""
    found = extract(read_table(spark, root, "pages"), "page_id", "url", "html")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
