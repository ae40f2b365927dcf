"""Language identification: held-out accuracy, calibration, odd rows."""

from __future__ import annotations

import random

import numpy as np

from ferry.llm import language

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {"aa": ["ka", "lo", "mi", "te"], "bb": ["sch", "ung", "ein", "ter"], "cc": ["ñez", "ción", "lla", "que"]}


def invented(n, seed):
    """Texts of invented languages, made up for the test."""
    rng = random.Random(seed)
    word = lambda lang: "".join(rng.choice(SYLLABLES[lang] + ["an", "en", "or"]) for _ in range(rng.randint(1, 4)))
    langs = [rng.choice(["aa", "aa", "aa", "bb", "cc"]) for _ in range(n)]
    return [(i, " ".join(word(lang) for _ in range(rng.randint(6, 80))).capitalize(), lang) for i, lang in enumerate(langs)]


def test_held_out_accuracy_and_calibration(spark):
    rows = invented(900, 1)
    model = language.train(spark.createDataFrame(rows[:600], SCHEMA))
    new = spark.createDataFrame(rows[600:], SCHEMA)
    got = new.select("lang", language.identified(new.text, model).alias("p")).collect()
    right = [r.lang == r.p.lang for r in got]
    assert np.mean(right) > 0.97 and abs(np.mean([r.p.score for r in got]) - np.mean(right)) < 0.05
    assert (model.weights == 0).mean() > 0.5


def test_document_frequencies_match_a_count(spark):
    docs = spark.createDataFrame([(1, "abab", "x"), (2, "ab", "x"), (3, None, "x"), (4, "", "x")], SCHEMA).repartition(3)
    frequency, total = language.document_frequencies(docs)
    grams = [{int(g) for part in language.ngrams(t) for g in part} for t in ("abab", "ab", "")]
    assert total == 3 and all(frequency[g] == sum(g in s for s in grams) for g in range(1 << language.BITS))


def test_long_texts_in_blocks(monkeypatch):
    text = "Some text, über 12 words " * 30
    whole = np.sort(np.concatenate([*language.ngrams(text)]))
    monkeypatch.setattr(language, "BLOCK", 50)
    assert np.array_equal(np.sort(np.concatenate([*language.ngrams(text)])), whole)


def test_odd_rows(spark):
    model = language.train(spark.createDataFrame(invented(200, 2), SCHEMA))
    odd = [(None, None, None), (1, "", "x"), (2, "12 + 3 !", None), (3, "k", None), (4, "Kalo " * 100000, None), (4, "語", None)]
    docs = spark.createDataFrame(odd, SCHEMA)
    got = docs.select("text", language.identified(docs.text, model).alias("p")).collect()
    assert [r.p.lang for r in got[:3]] == ["und"] * 3 and all(r.p.lang in SYLLABLES and 0 <= r.p.score <= 1 for r in got[3:])
    nothing = language.train(docs.where("lang = 'y'"))
    assert {r.p.lang for r in docs.select(language.identified(docs.text, nothing).alias("p")).collect()} == {"und"}
    assert docs.limit(0).select(language.identified(docs.text, model)).count() == 0
