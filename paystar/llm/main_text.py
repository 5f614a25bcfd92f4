"""Main text of web pages: the best-scoring contiguous region of the markup.

A page is a sequence of tags and runs of words. Tags score negative; words
score by the element that holds them. Both weights are learned from pages
whose authors marked the article with an ``<article>`` element. A linear scan
finds the region with the highest sum, which also works on pages without
such a mark. Menus, adverts, comments and the like inside it are left out.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystar.llm.sampling import bounded_sample

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title)\b(?:.*?</\1\s*>|.*\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
# Parts that run to the end of the page where nothing ends them.
OPEN_ENDED = re.compile(r"<(?:!--|(?:script|style|noscript|template|textarea|iframe|svg|title)\b)", re.I)
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
LEFT_OUT = frozenset("nav aside footer form button select dialog menu head".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# End tags that may be missing: the opening tag on the left ends the open elements on the right.
PARAGRAPH = frozenset(["p"])
ENDS_SIBLING = {
    "li": frozenset(["li"]), "option": frozenset(["option"]), "body": frozenset(["head"]),
    "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr"]), "td": frozenset(["td", "th"]), "th": frozenset(["td", "th"]),
}
# Elements whose inner tags end nothing outside them.
TABLE = frozenset(["table"])
LISTS = frozenset("ul ol menu dl table select".split())
# Names of classes, ids and roles that mark something other than the article.
OTHER_PARTS = re.compile(
    r"(?:^|[\s\"'_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?"
    r"|disqus|footer|masthead|menu|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|respond|share|sharing"
    r"|sidebar|site-header|social|sponsored|subscribe|toolbar|widget)(?:[\s\"'_-]|\d*$)",
    re.I,
)
# Bounds of a learned word weight, and weights where no page has taught one.
WORST_WORD, BEST_WORD = -2.0, 1.0
UNKNOWN_WORD, UNKNOWN_TAG = 0.5, -0.1
# A part that is left out anyway costs little, so that an article goes on behind an advert.
LEFT_OUT_RUN = -0.1


@dataclass(slots=True)
class Run:
    """A tag (``text`` is None) or the text between two tags."""

    element: str
    text: str | None
    left_out: bool
    in_article: bool
    block: bool = False


def closed_from(page: str) -> tuple[list[int], list[bool]]:
    """The places of all ``>`` and quotes, and whether a tag whose next such
    character is this one ever ends. A ``>`` inside quotes ends no tag."""
    places = [mark.start() for mark in re.finditer("[>\"']", page)]
    closed = [False] * (len(places) + 1)
    following = {'"': len(places), "'": len(places)}
    for i in range(len(places) - 1, -1, -1):
        mark = page[places[i]]
        if mark == ">":
            closed[i] = True
        else:
            closed[i] = following[mark] < len(places) and closed[following[mark] + 1]
            following[mark] = i
    return places, closed


def find_tags(page: str) -> list[re.Match]:
    """All tags, comments and scripts in order, in time linear in the page.

    A ``<`` that starts none is text. The first one found makes a table of
    where tags can end, so that no later one is followed to the end of the page.
    """
    tags, table, last = [], None, page.rfind(">")
    at = page.find("<")
    while at >= 0:
        stop = len(page)
        if table and not OPEN_ENDED.match(page, at):
            places, closed = table
            after = bisect_left(places, at)
            if page[at + 1 : at + 2] in ("!", "?") or not closed[after]:
                # Only a declaration or an end tag may still end, at the next ``>``.
                stop = page.find(">", at) + 1 if at < last and page[at + 1] in "!?/" else at
        tag = MARKUP.match(page, at, stop) if stop > at else None
        if tag:
            tags.append(tag)
        elif not table:
            table = closed_from(page)
        at = page.find("<", tag.end() if tag else at + 1)
    return tags


def element_ends(tags: list[re.Match]) -> dict[int, tuple[int, bool]]:
    """For the index of every opening tag, the index of the tag that ends its
    element, and whether that is its own end tag. An element without one ends
    at a sibling that cannot stand inside it, with its parent or with the page."""
    ends: dict[int, tuple[int, bool]] = {}
    stack: list[tuple[str, int]] = []
    places: dict[str, list[int]] = defaultdict(list)  # depths of the open elements of each name

    def close(depth: int, at: int, own: bool) -> None:
        while len(stack) > depth:
            name, start = stack.pop()
            places[name].pop()
            ends[start] = (at, own and len(stack) == depth)

    def find(names: frozenset[str], limits: frozenset[str]) -> int | None:
        depth = max((places[name][-1] for name in names if places[name]), default=None)
        if depth is None or depth == len(stack) - 1:
            return depth
        return None if any(places[name] and places[name][-1] > depth for name in limits) else depth

    for at, tag in enumerate(tags):
        name = (tag[3] or "").lower()
        if not name or name in EMPTY:
            continue
        if tag[2]:
            limits = frozenset() if name == "table" else TABLE if name in BLOCKS or name in LEFT_OUT else BLOCKS
            depth = find(frozenset([name]), limits)
            if depth is not None:
                close(depth, at, True)
            continue
        if name in BLOCKS and (depth := find(PARAGRAPH, BLOCKS - PARAGRAPH)) is not None:
            close(depth, at, False)
        if name in ENDS_SIBLING and (depth := find(ENDS_SIBLING[name], LISTS)) is not None:
            close(depth, at, False)
        places[name].append(len(stack))
        stack.append((name, at))
    close(0, len(tags), False)
    return ends


def article_range(tags: list[re.Match], ends: dict[int, tuple[int, bool]], words: list[int]) -> tuple[int, int, bool]:
    """(first tag, last tag, marked) of the longest ``<article>``, of ``<main>``
    where that holds ten times as much, or of the page where neither has words."""
    longest = {"article": (0, 0, 0), "main": (0, 0, 0)}
    for start, (end, _) in ends.items():
        name = tags[start][3].lower()
        if name in longest:
            longest[name] = max(longest[name], (words[end] - words[start], -start, end))
    size, start, end = longest["article"]
    if longest["main"][0] > 10 * size:
        size, start, end = longest["main"]
    return (-start, end, True) if size else (0, len(tags), False)


def read_markup(page: str) -> Iterator[Run]:
    """The runs of a page in order. Markup need not be closed or nested well.

    A part that looks like something other than the article is left out, unless
    it holds most of the words of the article. Where no article is marked, that
    is most words of the page, and navigation and the like are always left out.
    """
    tags = find_tags(page)
    ends = element_ends(tags)
    words, at = [], 0  # words before each tag, and on the page
    for tag in tags:
        words.append((words[-1] if words else 0) + len(page[at : tag.start()].split()))
        at = tag.end()
    words.append((words[-1] if words else 0) + len(page[at:].split()))
    first, last, marked = article_range(tags, ends, words)

    def holds_article(start: int, name: str) -> bool:
        if name == "head" or not (marked or name == "form" or name not in LEFT_OUT):
            return False
        shared = words[min(ends[start][0], last)] - words[max(start, first)]
        return 2 * shared > words[last] - words[first]

    at, element, article = 0, "", 0
    skipping, skip_end, own_end = False, 0, False
    for i, tag in enumerate(tags):
        if tag.start() > at:
            yield Run(element, page[at : tag.start()], skipping, article > 0)
        at = tag.end()
        if not tag[3]:
            continue
        name, closing = tag[3].lower(), bool(tag[2])
        marks = " ".join(MARKS.findall(tag[4])) if tag[4] else ""
        if name in ("article", "main"):
            article = max(0, article + (-1 if closing else 1))
        if skipping and i == skip_end:
            skipping = False
            if own_end:
                yield Run(name, None, True, article > 0, True)
                continue
        if not skipping and not closing and name not in EMPTY and name not in ("html", "body", "article", "main"):
            other = name in LEFT_OUT or (name == "header" and not article) or (marks and OTHER_PARTS.search(marks))
            if other and not holds_article(i, name):
                skipping, (skip_end, own_end) = True, ends[i]
        if not closing and name in BLOCKS:
            element = f"{name}.{marks.strip(chr(34) + chr(39)).split(' ')[0]}" if marks else name
        yield Run(name, None, skipping, article > 0, name in BLOCKS or name == "br")
    if at < len(page):
        yield Run(element, page[at:], skipping, article > 0)


def best_region(scores: list[float]) -> tuple[int, int]:
    """[start, end) with the highest positive sum; the first such region, or (0, 0)."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, region = total, (start, i + 1)
    return region


def main_text(page: str | None, words: dict[str, float], tags: dict[str, float]) -> str:
    """Text of the best region, one line per block."""
    runs = list(read_markup(page or ""))
    scores = []
    for run in runs:
        if run.left_out:
            scores.append(LEFT_OUT_RUN)
        elif run.text is None:
            scores.append(tags.get(run.element, UNKNOWN_TAG))
        else:
            scores.append(len(run.text.split()) * words.get(run.element, UNKNOWN_WORD))
    start, end = best_region(scores)
    lines: list[list[str]] = [[]]
    for run in runs[start:end]:
        if run.text is None:
            if run.element == "br":
                lines[-1].append(" ")
            elif run.block:
                lines.append([])
        elif not run.left_out:
            lines[-1].append(run.text)
    blocks = (" ".join(html.unescape("".join(line)).split()) for line in lines)
    return "\n".join(block for block in blocks if block)


def learn_weights(pages: DataFrame, content: str = "html", key: str = "page_id", max_pages: int = 5_000) -> tuple[dict, dict]:
    """(word weights, tag weights) per element: log odds of standing inside
    ``<article>``, from at most about ``max_pages`` pages that have one."""
    labelled = pages.where(F.col(content).ilike("%<article%")).select(key, content)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, bool], list[int]] = defaultdict(lambda: [0, 0])
        for batch in batches:
            for page in batch.column(1).to_pylist():
                for run in read_markup(page):
                    if run.left_out:
                        continue
                    seen[run.element, run.text is None][run.in_article] += 1 if run.text is None else len(run.text.split())
        rows = [{"element": e, "tag": t, "outside": a, "inside": b} for (e, t), (a, b) in seen.items()]
        yield pa.RecordBatch.from_pylist(rows, schema=counted)

    counted = pa.schema([("element", pa.string()), ("tag", pa.bool_()), ("outside", pa.int64()), ("inside", pa.int64())])
    counts = bounded_sample(labelled, key, max_pages).mapInArrow(count, "element string, tag boolean, outside bigint, inside bigint")
    totals = counts.groupBy("element", "tag").agg(F.sum("outside").alias("o"), F.sum("inside").alias("i"))
    words, tags = {}, {}
    for r in totals.where(F.col("o") + F.col("i") >= 10).collect():
        odds = float(np.log((r.i + 1) / (r.o + 1)))
        if r.tag:
            tags[r.element] = float(np.clip(odds - 1, -1.0, -0.1))
        else:
            words[r.element] = float(np.clip(odds, WORST_WORD, BEST_WORD))
    return words, tags


def extract_main_text(
    pages: DataFrame, weights: tuple[dict, dict], content: str = "html", keys: tuple[str, ...] = ("page_id", "url")
) -> DataFrame:
    """``keys`` and ``text`` per page: decoded, white space collapsed, one line
    per block; empty where there is no main text (also for NULL and empty pages)."""
    words, tags = weights

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), words, tags) for page in batch.column(len(keys))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*keys, "text"])

    chosen = pages.select(*keys, content)
    return chosen.mapInArrow(extract, T.StructType(chosen.schema.fields[:-1] + [T.StructField("text", T.StringType())]))
