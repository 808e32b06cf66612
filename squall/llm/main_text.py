"""The main text of web pages: the best contiguous region of scored words and tags.

A page is a sequence of words and tags. A word scores by the element it stands in, a tag
costs something; both weights come from pages whose markup names their article. One scan
finds the run with the largest sum, which is the article with whatever lies in it, and words in
elements that score below zero are then left out of it.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.common import slices

#: Labelled pages that weights are learned from at most.
LABELLED_PAGES = 2000

# Elements whose content is never text for readers. A head holds only these and empty ones, so it ends with or without a tag.
SILENT = "script|style|template|noscript|svg|iframe|textarea|select|title"
# Elements that stand inside a line of text and neither end a block nor change what a word belongs to.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
# Elements without content of their own.
EMPTY = frozenset("area base br col embed head hr img input link meta param source track wbr".split())
# Elements and words in class, id or role that mark what is not the article.
ASIDE_TAGS = frozenset("nav footer aside button dialog menu".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer masthead menu nav navbar navigation newsletter notice popup promo promoted related share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
MAIN_TAGS = frozenset(("article", "main"))
# Elements that are no aside whatever they are called, nor is what they stand in.
WHOLE_TAGS = MAIN_TAGS | {"html", "body"}

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({SILENT})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


def _around_main(tokens: list[re.Match]) -> set[int]:
    """The places of tags whose elements hold an article or page body; what lies in an article doesn't count."""
    found: set[int] = set()
    open_tags: list[tuple[str, int]] = []
    for i, token in enumerate(tokens):
        tag = (token[3] or "").lower()
        if not tag or tag in EMPTY or tag in INLINE and not _NAMES.search(token[4]):
            continue
        if token[2]:
            if any(tag == o[0] for o in open_tags):
                while open_tags.pop()[0] != tag:
                    pass
            continue
        if tag in ("p", "li") and open_tags and open_tags[-1][0] == tag:
            open_tags.pop()
        if tag in WHOLE_TAGS and all(o[0] != "article" for o in open_tags):
            found.update(place for _, place in open_tags)
        open_tags.append((tag, i))
    return found


def _kind(tag: str, attributes: str, within: str, in_main: bool, around_main: bool = False) -> str:
    """What the words directly in an element count as; an aside stays one all the way down."""
    if within.startswith("aside"):
        return within
    if around_main or tag in WHOLE_TAGS:
        return f"around {tag}" if tag in ASIDE_TAGS else tag
    names = {n for m in _NAMES.findall(attributes) for n in re.split(r"[^a-z0-9]+", "".join(m).lower())}
    if tag in ASIDE_TAGS or names & ASIDE_NAMES or tag == ("form" if in_main else "header"):
        return f"aside {tag}"
    return tag


def blocks(page: str) -> Iterator[tuple[str, str, bool]]:
    """The page's blocks in order: text, the kind of element it stands in, and whether in a named article.

    A tag that ends a block comes as an empty text with the tag's name as its kind.
    """
    open_tags: list[tuple[str, str, bool]] = [("", "page", False)]
    pieces: list[str] = []
    at = 0
    tokens = list(_TOKEN.finditer(page))
    around = _around_main(tokens)
    for i, token in enumerate(tokens):
        pieces.append(html.unescape(page[at : token.start()]))
        at = token.end()
        closing, tag = token[2], (token[3] or "").lower()
        if tag in ("br", "hr"):
            pieces.append(" ")
        if not tag or tag in INLINE and not _NAMES.search(token[4]) or tag in EMPTY:
            continue
        if tag in INLINE and not closing and _kind(tag, token[4], "", True, i in around) == tag:
            continue
        if closing and all(tag != o[0] for o in open_tags):
            continue
        if text := " ".join("".join(pieces).split()):
            yield text, *open_tags[-1][1:]
        pieces.clear()
        if closing:
            while open_tags.pop()[0] != tag:
                pass
        else:
            if tag in ("p", "li") and open_tags[-1][0] == tag:
                open_tags.pop()
            _, within, in_main = open_tags[-1]
            in_main = in_main or tag in MAIN_TAGS
            open_tags.append((tag, _kind(tag, token[4], within, in_main, i in around), in_main))
        yield "", f"{closing}{tag}", open_tags[-1][2]
    pieces.append(html.unescape(page[at:]))
    if text := " ".join("".join(pieces).split()):
        yield text, *open_tags[-1][1:]


def learn(pages: DataFrame, text: str = "html") -> dict[str, float]:
    """Weights by kind of element and of tag, from pages whose markup names the article.

    A weight is the log-odds of lying inside: for a kind of element, over its words; for a
    tag, over its occurrences, less what makes every tag a cost. Up to ``LABELLED_PAGES``
    different pages are read, chosen by hash; copies count once. Only hashes are sorted, the
    pages chosen stay spread over all tasks. Kinds that no labelled page shows get default weights.
    """
    labelled = pages.where(F.col(text).rlike("(?i)<(article|main)[ >]")).select(F.col(text).alias("html"), F.xxhash64(text).alias("mark"))
    last = labelled.select("mark").distinct().orderBy("mark").limit(LABELLED_PAGES).agg(F.max("mark")).first()[0]
    sample = labelled.where(F.col("mark") <= F.lit(last)).groupBy("mark").agg(F.min("html").alias("html")).select("html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in slices(batches, "html"):
            for page in batch.column("html").to_pylist():
                for words, kind, inside in blocks(page):
                    seen[kind if words else f"<{kind}>", inside] += words.count(" ") + 1
        if seen:
            yield pa.record_batch([pa.array([k for k, _ in seen]), pa.array([i for _, i in seen]), pa.array(seen.values())], ["kind", "inside", "n"])

    counts: dict[str, dict[bool, int]] = {}
    for r in sample.mapInArrow(run, "kind string, inside boolean, n long").groupBy("kind", "inside").agg(F.sum("n").alias("n")).collect():
        counts.setdefault(r["kind"], {})[r["inside"]] = r["n"]
    odds = {k: math.log((n.get(True, 0) + 0.5) / (n.get(False, 0) + 0.5)) for k, n in counts.items()}
    return {k: min(w, 0.0) - 0.5 if k[0] == "<" else w for k, w in odds.items()}


def main_text(page: str, weights: dict[str, float]) -> str:
    """The text of the best region, its blocks joined by one space."""
    found = list(blocks(page))
    best = total = 0.0
    region, start = (0, 0), 0
    for i, (words, kind, in_main) in enumerate(found):
        total += weight(words, kind, weights, in_main)
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, region = total, (start, i + 1)
    return " ".join(w for w, kind, in_main in found[slice(*region)] if w and weight(w, kind, weights, in_main) > 0)


def weight(words: str, kind: str, weights: dict[str, float], in_main: bool = False) -> float:
    """What a block or tag adds to a region's sum.

    In a named article a tag costs next to nothing and a word counts fully, so elements that
    labelled pages show elsewhere only, such as lists, stay in it, and short cells too.
    """
    if not words:
        return max(weights.get(f"<{kind}>", -0.5), -0.01 if in_main else -math.inf)
    if kind.startswith("aside"):
        return -0.5  # however long, it must not cut off what follows it
    return max(weights.get(kind, 1.0), 1.0 if in_main else -math.inf) * (words.count(" ") + 1)


def extract(pages: DataFrame, weights: dict[str, float], key: str = "page_id", text: str = "html", also: tuple[str, ...] = ()) -> DataFrame:
    """``key``, the columns ``also`` names, and ``text``, the main text of every page.

    White space inside a block becomes one space and character references are decoded. Null
    and empty pages, and pages with no word worth keeping, have an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(p or "", weights) for p in batch.column("html").to_pylist()]
            yield pa.record_batch([*batch.columns[1:], pa.array(texts, pa.string())], [*batch.schema.names[1:], "text"])

    rows = pages.select(F.col(text).alias("html"), F.col(key).alias("key"), *(F.col(c).alias(f"also_{c}") for c in also))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    found = rows.mapInArrow(run, f"{schema}, text string")
    return found.select(F.col("key").alias(key), *(F.col(f"also_{c}").alias(c) for c in also), "text")
