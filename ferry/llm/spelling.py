"""Spelling variants: words one letter apart, each led to the form that is written far more often.

Words are points whose coordinates count their letters.  One edit moves a word by one (a letter more or less) or
two (another letter), so the words within reach of another lie in a small box around it.  K-d trees find them, one for each word length;
boxes out of reach are pruned, and what is left is verified letter by letter.

The upper levels of each tree are built from a bounded sample and cut the space into cells of some thousand words.
Every word goes to its own cell, and as a query to the cells within its reach.  A task builds
the lower levels over the words of one cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.storage import stored

MIN_LETTERS = 6
MIN_COUNT = 5
# A near word is the form of another if it occurs so many times as often.
DOMINANCE = 5

CELL_WORDS = 10_000
# Words on the driver to choose the cells from, on average.
SAMPLE_WORDS = 100_000
LEAF_WORDS = 48
AXES = 32
MOST = 100


def word_runs(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """``docs`` with a column ``word`` instead of the text: one row for each run of at least ``min_letters`` Latin letters, A-Z in lower case."""
    runs = F.regexp_extract_all(text_col, F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{min_letters},}}"), F.lit(0))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "word")]
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select(*others, F.explode(runs).alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


def letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """A point for each word: how often it has each letter from a to z, and six axes for all others."""
    axis = np.where((codes >= 97) & (codes < 123), codes - 97, 26 + codes % (AXES - 26))
    cells = (np.arange(len(codes))[:, None] * AXES + axis).ravel()
    counts = np.bincount(cells, minlength=len(codes) * AXES).reshape(-1, AXES)
    return np.minimum(counts, MOST).astype(np.int8)


class Node(NamedTuple):
    """A box of a k-d tree; leaves list the points inside."""

    low: np.ndarray
    high: np.ndarray
    points: np.ndarray | None
    parts: tuple


def build(points: np.ndarray, leaf_size: float, region: tuple | None = None, chosen: np.ndarray | None = None) -> Node:
    """A k-d tree over ``points``.  Boxes are as tight as the points allow, or with a ``region`` fill it without gaps."""
    chosen = np.arange(len(points)) if chosen is None else chosen
    inside = points[chosen]
    low, high = region or (inside.min(0), inside.max(0))
    if len(chosen) <= leaf_size or (inside == inside[:1]).all():
        return Node(low, high, chosen, ())
    axis = int(inside.var(0, dtype=np.float32).argmax())
    values = np.sort(inside[:, axis])
    cut = max(values[len(values) // 2], values[0] + 1)
    left, parts = inside[:, axis] < cut, []
    for side, bound, at in ((left, high, cut - 1), (~left, low, cut)):
        moved = bound.copy()
        moved[axis] = at
        box = None if region is None else (low, moved) if bound is high else (moved, high)
        parts.append(build(points, leaf_size, box, chosen[side]))
    return Node(low, high, None, tuple(parts))


def leaves(node: Node) -> Iterator[Node]:
    if node.points is not None:
        yield node
    for part in node.parts:
        yield from leaves(part)


def in_reach(node: Node, queries: np.ndarray, reach: int, asked: np.ndarray | None = None) -> Iterator[tuple[Node, np.ndarray]]:
    """Each leaf with the queries whose L1 distance to its box is at most ``reach``."""
    asked = np.arange(len(queries)) if asked is None else asked
    at = queries[asked]
    away = (np.maximum(node.low - at, 0) + np.maximum(at - node.high, 0)).sum(1, dtype=np.int16)
    asked = asked[away <= reach]
    if len(asked) and node.points is not None:
        yield node, asked
    elif len(asked):
        for part in node.parts:
            yield from in_reach(part, queries, reach, asked)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` becomes that of ``b``, as long or one letter longer, by exactly one edit."""
    same = a == b[:, :a.shape[1]]
    if a.shape == b.shape:
        return same.sum(1) == a.shape[1] - 1
    prefix = np.logical_and.accumulate(same, 1).sum(1)
    suffix = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], 1).sum(1)
    return prefix + suffix >= a.shape[1]


def near_pairs(words: list[str], queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of queries and words one edit apart; all words have one length, all queries the same or one letter less."""
    codes, asked_codes = letters(words), letters(queries)
    points, asked_points = letter_counts(codes), letter_counts(asked_codes)
    reach = 2 if codes.shape[1] == asked_codes.shape[1] else 1
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for leaf, asked in in_reach(build(points, LEAF_WORDS), asked_points, reach):
        # Many queries or words at one point are compared part by part.
        for few in np.array_split(asked, len(asked) * len(leaf.points) // 1_000_000 + 1):
            away = np.abs(asked_points[few][:, None] - points[leaf.points][None]).sum(2, dtype=np.int16)
            q, w = np.nonzero(away <= reach)
            q, w = few[q], leaf.points[w]
            right = one_edit(asked_codes[q], codes[w])
            found.append((q[right], w[right]))
    q, w = zip(*found)
    return np.concatenate(q), np.concatenate(w)


def numbered(node: Node, numbers: Iterator[int]) -> Node:
    """The tree with a cell number in each leaf instead of points."""
    return node._replace(points=None if node.points is None else next(numbers), parts=tuple(numbered(p, numbers) for p in node.parts))


EVERYWHERE = np.zeros(AXES, np.int8), np.full(AXES, MOST, np.int8)


def cells(words: DataFrame, cell_words: int = CELL_WORDS) -> dict[int, Node]:
    """The upper levels of the tree of each word length, from a sample of the words; cells fill all space."""
    share = min(1.0, SAMPLE_WORDS / max(1, words.count()))
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(share * (1 << 20))).select("word").toPandas()["word"]
    numbers = count()
    return {int(length): numbered(build(letter_counts(letters(sorted(some))), max(20, cell_words * share), EVERYWHERE), numbers)
            for length, some in sample.groupby(sample.str.len())}


def in_cells(words: DataFrame, trees: dict[int, Node]) -> DataFrame:
    """A row for each cell that a word lies in (``home``) or may have near words in."""
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, own in batch.groupby(batch["word"].str.len()):
                points = letter_counts(letters(own["word"].tolist()))
                for longer, reach in ((0, 2), (1, 1)):
                    tree = trees.get(length + longer, Node(*EVERYWHERE, -length - longer, ()))
                    for cell, asked in in_reach(tree, points, reach):
                        at = points[asked]
                        inside = ((at >= cell.low) & (at <= cell.high)).all(1)
                        yield own.iloc[asked].assign(cell=cell.points, home=inside & (not longer)).astype({"word": object})

    return words.mapInPandas(deal, "word string, n long, cell long, home boolean")


NEAR = "word string, n_near long, lack long, near string"


def near_in_cell(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words within one cell: their number for each word, and the most frequent one with its count below zero."""
    rows = rows.sort_values("word")
    home, found = rows[rows["home"]], []
    for length, queries in rows.groupby(rows["word"].str.len()) if len(home) else ():
        q, w = near_pairs(home["word"].tolist(), queries["word"].tolist())
        asked, near = queries.iloc[q], home.iloc[w]
        # Words of one length ask for each other; a longer word is told here of the shorter one that asked.
        both = [(asked, near)] if length == len(home["word"].iloc[0]) else [(asked, near), (near, asked)]
        found += [pd.DataFrame({"word": a["word"].to_numpy(), "lack": -b["n"].to_numpy(), "near": b["word"].to_numpy()}) for a, b in both]
    pairs = pd.concat(found) if found else pd.DataFrame({"word": [], "lack": [], "near": []})
    best = pairs.sort_values(["word", "lack", "near"]).groupby("word", as_index=False)
    return best.agg(n_near=("near", "size"), lack=("lack", "first"), near=("near", "first")).astype({"word": object, "near": object})


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (word, form) with the word that following forms leads to; each pass doubles the steps taken."""
    roots = stored(forms.withColumnRenamed("form", "root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return forms.join(roots, "word")


def spelling_variants(occurrences: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, cell_words: int = CELL_WORDS) -> DataFrame:
    """One row per distinct word of at least ``min_letters`` letters and ``min_count`` occurrences.

    ``occurrences`` has a row with a ``word`` for each occurrence; null words and other columns are ignored, an empty table gives
    an empty result.  Columns: word; form, its most frequent near word (of equals the first in code-point order) if that is
    at least five times as frequent, else null; root, where following forms ends; n, occurrences; n_near, near words; form_n.
    """
    words = stored(occurrences.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    dealt = in_cells(words, cells(words, cell_words))
    near = (dealt.groupBy("cell").applyInPandas(near_in_cell, NEAR)
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("lack", "near")).alias("best")))
    leads = -F.col("best.lack") >= DOMINANCE * F.col("n")
    judged = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.lack")).alias("form_n")))
    rooted = with_roots(judged.where("form IS NOT NULL").select("word", "form")).select("word", "root")
    return judged.join(rooted, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
