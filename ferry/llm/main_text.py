"""The main text of web pages, by the maximum-scoring subsequence of words and tags.

A page is a sequence of words and tags.  Words score above zero and tags below, by weights learned from
pages that mark their article; the contiguous run with the highest sum, found in one scan, is the
content.  Menus lose because nearly every word of theirs brings tags along.  Elements that never belong to an
article (scripts, forms, adverts, reader comments and the like) are left out wherever they stand.  Pages of any length are read whole.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.storage import table

# Bounds of the training sample: pages, and characters of one of them.
SAMPLE = 2000
LONGEST_SAMPLED = 200_000

PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<more>(?:=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]*)|[^=>])*+)>"
    r"|<[a-z/!?][^>]*>?", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Names of elements, and words in their class, id or role, that mark what isn't part of an article.
LEFT_OUT = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
LEFT_OUT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|contentinfo|cookies?|disqus|footer|menu|nav\w*|newsletter|notice|popup|"
    r"promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe)(?:$|[\s_-])", re.I)
BLOCKS = {"address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
          "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table",
          "tbody", "td", "tfoot", "th", "thead", "tr", "ul"} | LEFT_OUT
# Within an article these hold its text, whatever their class is called.
TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figure", "figcaption", "table", "span", "em", "strong", "b", "i", "a", "code"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# A new one of these, or any block, ends one that is open.
SELF_ENDING = {"p", "li", "dt", "dd", "option"}


@dataclass
class Part:
    """A tag, or the text between two tags: ``block`` numbers the block and ``article`` the marked article it stands in."""

    kind: str
    text: str = ""
    block: int = 0
    article: int = 0
    left_out: bool = False


def parts(page: str) -> list[Part]:
    """The tags and texts of a page in order; broken markup never hides what follows it."""
    found: list[Part] = []
    at = block = article = articles = nested = depth = 0
    skipped, context = "", "body"

    def text(upto: int) -> None:
        if upto > at and (chars := html.unescape(page[at:upto])).strip():
            found.append(Part("word " + context, chars, block, article, bool(skipped)))
        elif upto > at:
            found.append(Part("space", " ", block, article, bool(skipped)))

    for m in PIECE.finditer(page):
        text(m.start())
        at = m.end()
        if not (tag := (m["tag"] or "").lower()):
            continue
        opens = not m["end"]
        if skipped in SELF_ENDING and tag in BLOCKS or opens and tag in ("article", "main", "h1") and skipped != "article":
            skipped = ""  # an element that nobody closed
        if skipped:
            depth += (tag == skipped) * (1 if opens else -1)
            if not depth:
                skipped = ""
        elif opens and tag not in VOID and tag not in ("html", "body", "main") and (
                tag in LEFT_OUT or tag == "header" and not article
                or "=" in m["more"] and not (article and tag in TEXT_BLOCKS) and any(LEFT_OUT_NAMES.search("".join(n)) for n in NAMES.findall(m["more"]))):
            skipped, depth = tag, 1
        elif tag in ("article", "main"):
            nested = nested + 1 if opens else max(nested - 1, 0)
            if opens and nested == 1:
                articles += 1
            article = articles if nested else 0
        if tag in BLOCKS:
            block += 1
            context = tag if opens else "body"
        found.append(Part("tag " + tag, " " if tag == "br" else "", block, article, bool(skipped)))
    text(len(page))
    return found


@dataclass
class ContentWeights:
    """What a word scores in each kind of block, and what a tag costs."""

    word: dict[str, float] = field(default_factory=dict)
    tag: dict[str, float] = field(default_factory=dict)

    def score(self, part: Part) -> float:
        if part.kind.startswith("tag"):
            return self.tag.get(part.kind, -1.0)
        return 0.0 if part.left_out else self.word.get(part.kind, 0.5) * len(part.text.split())


def learn(pages: list[str]) -> ContentWeights:
    """Weights from pages that mark one article: the log-odds of a word or tag inside against outside it."""
    inside, outside = Counter(), Counter()
    for page in pages:
        listed = parts(page)
        if {p.article for p in listed} == {0, 1}:
            for p in listed:
                (inside if p.article and not p.left_out else outside)[p.kind] += len(p.text.split()) or 1
    n_in, n_out, kinds = sum(inside.values()), sum(outside.values()), {*inside, *outside}
    odds = {k: math.log((inside[k] + 1) / (n_in + len(kinds))) - math.log((outside[k] + 1) / (n_out + len(kinds))) for k in kinds}
    return ContentWeights({k: min(max(v, 0.1), 2.0) for k, v in odds.items() if k.startswith("word")},
                          {k: max(min(v, -0.1), -3.0) for k, v in odds.items() if k.startswith("tag")})


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest sum above zero, the first if several have it."""
    best, start, end, total, begin = 0.0, 0, 0, 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, begin = 0.0, i
        total += score
        if total > best:
            best, start, end = total, begin, i + 1
    return start, end


def main_text(page: str | None, weights: ContentWeights) -> str:
    """The text of the content region: one line a block, white space as single spaces; empty if a page has none."""
    listed = parts(page or "")
    start, end = best_run([weights.score(p) for p in listed])
    lines: dict[int, list[str]] = {}
    for p in listed[start:end]:
        if not p.left_out and p.text:
            lines.setdefault(p.block, []).append(p.text)
    return "\n".join(line for texts in lines.values() if (line := " ".join("".join(texts).split())))


def train(pages: DataFrame, sample: int = SAMPLE, html_col: str = "html") -> ContentWeights:
    """Learns from about ``sample`` different pages of up to ``LONGEST_SAMPLED`` characters that hold an article element, chosen by a hash."""
    marked = pages.select(F.col(html_col).alias("page")).where(F.col("page").contains("<article") & (F.length("page") <= LONGEST_SAMPLED))
    # Copies of a page share its hash, so they are counted and taken once.
    different = marked.agg(F.approx_count_distinct(F.xxhash64("page"))).first()[0]
    share = min(1.0, sample / max(different, 1))
    return learn(sorted(r.page for r in marked.where(F.pmod(F.xxhash64("page"), F.lit(1_000_000)) < share * 1e6).distinct().collect()))


def extracted(page: Column, weights: ContentWeights) -> Column:
    """The main text of a page; null and empty pages give an empty text."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p, weights) for p in pages], dtype=object)

    return extract(page)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page of the folder."""
    pages = table(spark, source_dir, "pages")
    texts = pages.select("page_id", "url", extracted(F.col("html"), train(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
