"""Spelling variants against a comparison of all words with all others."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ferry.llm import spelling


def edited_once(word, alphabet):
    """Every word that one edit of ``word`` gives."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in alphabet}
            | {a + c + b[1:] for a, b in cuts if b for c in alphabet}) - {word}


def slow_variants(occurrences, min_letters=6, min_count=5):
    n = {w: c for w, c in Counter(occurrences).items() if w and len(w) >= min_letters and c >= min_count}
    alphabet, forms, near = {c for w in n for c in w}, {}, {}
    for w in n:
        near[w] = edited_once(w, alphabet) & set(n)
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        forms[w] = best if best and n[best] >= 5 * n[w] else None

    def root(w):
        return root(forms[w]) if forms[w] else w

    return {w: (forms[w], root(w), n[w], len(near[w]), n.get(forms[w])) for w in n}


@pytest.mark.parametrize("cell_words", [20, 10_000])
def test_variants_match_a_comparison_of_all_words(spark, cell_words):
    rng, words = random.Random(3), []
    alphabet = "abcdeéÿ×" + "ő"
    for _ in range(120):
        word, n = "".join(rng.choices(alphabet, k=rng.randrange(5, 11))), rng.choice([5, 30, 2000])
        for _ in range(rng.randrange(7)):
            words += [word] * n
            word = rng.choice(sorted(edited_once(word, alphabet))) if rng.random() < 0.8 else "".join(rng.sample(word, len(word)))
            n = max(4, n // rng.choice([1, 5, 6]))
    words += [None, "", "a" * 300] + ["b" * 300] * 6 + ["b" * 301] * 30
    rows = spark.createDataFrame([(w,) for w in words], "word string").selectExpr("*", "1 n", "'x' near", "0 cell")
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(rows, cell_words=cell_words).collect()}
    want = slow_variants(words)
    assert got == want
    assert sum(f is not None for f, *_ in want.values()) > 30 and any(r != f for f, r, *_ in want.values() if f)


def test_runs_of_latin_letters(spark):
    texts = [("ABCdefÉÿ9straße_x",), ("short Words",), (None,), ("",), ("ŐABCDEFő",)]
    docs = spark.createDataFrame(texts, "text string").selectExpr("*", "7 word", "3 doc_id")
    assert [tuple(r) for r in spelling.word_runs(docs).collect()] == [(3, "abcdefÉÿ"), (3, "straße"), (3, "abcdef")]
    assert spelling.spelling_variants(spelling.word_runs(docs.limit(0))).count() == 0
