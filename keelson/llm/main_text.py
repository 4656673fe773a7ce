"""Extract the main text of web pages as the best-scoring stretch of their markup.

A page is read as a sequence of words and tags. Words score by how often words
in such a place belong to the main text of pages that mark it up themselves,
tags by the same measure but never above zero. One linear scan finds the
contiguous stretch with the greatest sum; its blocks are the main text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRAINING_PAGES = 2000
#: No place or tag weighs more than this, however one-sided the training pages are.
STRONGEST = 3.0
#: What a word gains inside, and loses outside, the element that a page marks as its main text: as much as any place.
MARKED = STRONGEST
#: A mark counts if it holds at least this share of the words outside furniture; teasers are marked articles, too.
MARKED_SHARE = 0.5

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>"""
    r"""|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|select|object)\b(?:[^>"']|"[^"]*"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<close>/?)(?P<name>[a-zA-Z][\w:-]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)"""
    r"""|(?P<text>[^<]+|<)""",
    re.DOTALL | re.IGNORECASE,
)
HINTS = re.compile(r"""(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HINT_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
HIDDEN = re.compile(r"""(?<![\w-])hidden(?![\w-])|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p"
    " pre section summary table tbody td tfoot th thead tr ul".split()
)
SPACES = {"br", "img", "td", "th"}
#: Elements that never hold main text, and words of class, id or role that say so of others.
ASIDE = set("aside button dialog footer form head menu nav".split())
ASIDE_WORDS = set(
    "alert alertdialog banner breadcrumb breadcrumbs complementary consent contentinfo footer form login masthead"
    " menu menubar modal nav navbar navigation notice notification pager pagination paywall popup promo promotion"
    " recommended signup skip subscribe subscription teaser toolbar widget".split()
)
#: Words that say so even beside one of MAIN_WORDS, as in "post-comments" or "ad-content".
ALWAYS_ASIDE_WORDS = set(
    "ad ads advert advertisement advertising adverts comment comments cookie cookies disqus newsletter replies respond"
    " sidebar sponsor sponsored".split()
)
#: Words that say so only with others of their kind, as in "social-links" but not in "social-impact".
TOPIC_WORDS = set("discussion related search share sharing social".split())
LIST_WORDS = set("area bar block box button buttons container icon icons items links list panel posts section wrapper".split())
MAIN_WORDS = set("article articlebody body content entry main post story text".split())
#: How a page marks its main text, best first.
MARKS = ("article", "main")


def _hints(attributes: str) -> set[str]:
    values = ("".join(found) for found in HINTS.findall(attributes))
    return {word.lower() for value in values for word in HINT_WORD.findall(value)}


def _is_aside(name: str, attributes: str, inside: bool) -> bool:
    """Whether an element is furniture; a header is, unless it belongs to the main text."""
    if name in ASIDE or (name == "header" and not inside):
        return True
    if name in ("html", "body", "main") or not attributes.strip():
        return False
    if HIDDEN.search(attributes):
        return True
    words = _hints(attributes)
    if words & ALWAYS_ASIDE_WORDS:
        return True
    topics = words & TOPIC_WORDS and words <= TOPIC_WORDS | LIST_WORDS | ASIDE_WORDS
    return bool(words & ASIDE_WORDS or topics) and not words & MAIN_WORDS


class Page:
    """The words and tags of a page outside its furniture.

    parts holds (kind, key, text, inside): kind is "tag" or "words", key the tag
    or the place of the words, inside tells whether the page marks that place as
    its main text. marked is None if the page marks none, or only a lesser part
    of its words.
    """

    def __init__(self, source: str):
        found = list(self._read(source))
        words = Counter()
        for kind, _, text, marks in found:
            if kind == "words":
                words.update(dict.fromkeys(["all", *marks], len(text.split())))
        self.marked = next((m for m in MARKS if words[m] and words[m] >= MARKED_SHARE * words["all"]), None)
        self.parts = [(kind, key, text, self.marked in marks) for kind, key, text, marks in found]

    def _read(self, source: str) -> Iterator[tuple[str, str, str, tuple[str, ...]]]:
        """The parts with the marks around each in place of inside."""
        stack: list[tuple[str, bool, tuple[str, ...]]] = []  # name, furniture, marks around
        for token in TOKEN.finditer(source):
            aside, inside = stack[-1][1:] if stack else (False, ())
            if token["text"] is not None:
                if not aside:
                    yield "words", self._place(stack), token["text"], inside
                continue
            if not token["name"]:
                continue
            name = token["name"].lower()
            if token["close"]:
                at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
                if at is not None:
                    del stack[at:]
                aside = aside and bool(stack) and stack[-1][1]
            elif name not in VOID:
                if name in BLOCKS:
                    while stack and (stack[-1][0] == "p" or stack[-1][0] not in BLOCKS):
                        stack.pop()
                    if stack and stack[-1][0] == name and name in ("li", "dt", "dd", "td", "th", "tr"):
                        stack.pop()
                    aside, inside = stack[-1][1:] if stack else (False, ())
                aside = aside or _is_aside(name, token["attributes"], bool(inside) or name in MARKS)
                if name in MARKS and not aside:
                    inside = (*inside, name)
                stack.append((name, aside, inside))
            if not aside:
                yield "tag", name, "", inside

    @staticmethod
    def _place(stack: list[tuple[str, bool, tuple[str, ...]]]) -> str:
        """The nearest block of a word, and whether it is part of a link."""
        block = next((name for name, *_ in reversed(stack) if name in BLOCKS), "none")
        return f"{block} link" if any(name == "a" for name, *_ in stack) else block


def label_counts(source: str) -> Counter:
    """How many words and tags of each key a page has in and outside the text it marks as main."""
    page, counts = Page(source), Counter()
    if page.marked:
        for kind, key, text, inside in page.parts:
            counts[kind, key, inside] += len(text.split()) if kind == "words" else 1
    return counts


def weights(counts: dict[tuple[str, str, bool], int]) -> dict[tuple[str, str], float]:
    """Log odds of a key to be main text, bounded; those of tags are never above zero."""
    found = {}
    for kind, key in {(kind, key) for kind, key, _ in counts}:
        odds = math.log((counts.get((kind, key, True), 0) + 1) / (counts.get((kind, key, False), 0) + 1))
        found[kind, key] = max(-STRONGEST, min(STRONGEST if kind == "words" else -0.05, odds))
    return found


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the greatest positive sum, the first and longest of equals."""
    best, at, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total < 0:
            total, start = 0.0, i
        total += score
        if total > best or (total == best > 0 and start == at[0]):
            best, at = total, (start, i + 1)
    return at


def main_text(source: str | None, weight: dict[tuple[str, str], float]) -> str:
    """Main text of one page: its blocks joined by an empty line; empty if there is none."""
    page = Page(source or "")
    scores = []
    for kind, key, text, inside in page.parts:
        if kind == "tag":
            scores.append(weight.get(("tag", key), -0.5))
        else:
            each = weight.get(("words", key), 1.0)
            if page.marked:
                each += MARKED if inside else -MARKED
            scores.append(each * len(text.split()))
    start, end = best_stretch(scores)
    blocks, open_block = [], []
    for kind, key, text, _ in page.parts[start:end]:
        if kind == "words":
            open_block.append(text)
        elif key in SPACES:
            open_block.append(" ")
        elif key in BLOCKS:
            blocks.append(open_block)
            open_block = []
    blocks.append(open_block)
    texts = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return "\n\n".join(text for text in texts if text)


def train(pages: DataFrame, limit: int = TRAINING_PAGES) -> dict[tuple[str, str], float]:
    """Weights from about ``limit`` pages that mark their main text, chosen by a hash of the page.

    Only counts per tag and place reach the driver. Without such pages every
    word scores the same and so does every tag.
    """
    marked = pages.where(F.col("html").rlike("(?i)<(" + "|".join(MARKS) + ")[ >]")).select("html")
    share = min(1.0, limit / max(1, marked.count()))
    chosen = marked.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = Counter()
        for batch in batches:
            for source in batch["html"]:
                total.update(label_counts(source))
        known = ((*key, n) for key, n in total.items() if key[1].split(" ")[0] in BLOCKS | VOID | INLINE)
        yield pd.DataFrame(known, columns=["kind", "key", "inside", "n"])

    rows = chosen.mapInPandas(count, "kind string, key string, inside boolean, n long")
    summed = rows.groupBy("kind", "key", "inside").agg(F.sum("n").alias("n")).collect()
    return weights({(r["kind"], r["key"], r["inside"]): r["n"] for r in summed})


#: Inline elements with a weight of their own; others share one.
INLINE = set("a abbr b cite code em i q s small span strong sub sup time u".split())


def extract(pages: DataFrame, weight: dict[tuple[str, str], float]) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages``.

    Reads columns page_id, url and html. A null or empty page and one without
    main text have an empty text. Repeated rows stay repeated.
    """

    @F.pandas_udf("string")
    def text(sources: pd.Series) -> pd.Series:
        return pd.Series([main_text(source, weight) for source in sources], dtype=object)

    found = pages.select("page_id", "url", text(F.col("html").cast("string")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def run_extract(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages under ``root``, with weights learnt from those that mark it."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return extract(pages, train(pages))
