"""Consistent weighted sampling: unbiased likeness, edited copies in order, odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from ferry.llm import weighted_sampling

SCHEMA = "doc_id long, text string"


def similarity(a, b):
    """Generalised Jaccard similarity of the word pairs of two texts."""
    count = lambda t: Counter(zip(["^", *t.split()], [*t.split(), "$"]))
    a, b = count(a), count(b)
    return sum((a & b).values()) / sum((a | b).values())


def test_likeness_estimates_the_weighted_similarity():
    rng = random.Random(5)
    draws, errors = weighted_sampling.Fingerprinter(samples=2048), []
    for _ in range(12):
        words = rng.choices("abcdefghij", weights=range(1, 11), k=rng.choice([5, 60, 400]))
        other = words[:rng.randrange(len(words))] + rng.choices("abcdefghijkl", k=rng.choice([3, 80]))
        a, b = " ".join(words), " ".join(other)
        errors.append(weighted_sampling.likeness(draws.draw(a), draws.draw(b)) - similarity(a, b))
    assert max(map(abs, errors)) < 0.06 and abs(sum(errors) / len(errors)) < 0.02


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_likeness_of_very_long_texts(seed):
    """200,000 word pairs of their own each, and 1,000 in common that occur 25 times."""
    common = " ".join(f"c{i} " * 26 for i in range(1000))
    a, b = (common + " ".join(f"{name}{i}" for i in range(200_000)) for name in "ab")
    draws = weighted_sampling.Fingerprinter(samples=512, seed=seed)
    assert abs(weighted_sampling.likeness(draws.draw(a), draws.draw(b)) - similarity(a, b)) < 0.05


def test_long_texts_in_blocks(monkeypatch):
    text = " ".join(map(str, range(3000))) + " 1 2" * 50
    whole = weighted_sampling.Fingerprinter().draw(text)
    monkeypatch.setattr(weighted_sampling, "BLOCK", 100)
    assert (weighted_sampling.Fingerprinter().draw(text) == whole).mean() > 0.98


def test_edits_follow_the_order_of_ids(spark):
    rng = random.Random(8)
    texts = {i: "".join(rng.choice("ab éß😀\n") for _ in range(rng.choice([0, 3, 50, 900]))) for i in rng.sample(range(-50, 9000), 300)}
    texts |= {9001: None, 9002: "", 9003: "tail end of it all"}
    docs = spark.createDataFrame([*texts.items()], SCHEMA).selectExpr("*", "1 part", "2 guest", "3 place").repartition(6)
    got = {r.doc_id: r for r in weighted_sampling.compare_with_edits(docs).collect()}
    ids = sorted(texts)
    assert sorted(got) == ids
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, cut = texts[i] or "", len(texts[i] or "") // 4
        edited = text[:len(text) - cut] + (texts[after] or "")[:cut]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[i].fingerprint == got[i].edited_fingerprint) >= (edited == text)
        assert (got[i].near_next == 1) >= (got[i].fingerprint == got[after].fingerprint)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "x"), (None, None), (1, "same"), (1, "same"), (1, "other")], SCHEMA)
    assert len(weighted_sampling.compare_with_edits(docs).collect()) == 5
    assert weighted_sampling.compare_with_edits(docs.limit(0)).count() == 0
    assert weighted_sampling.compare_with_edits(docs.where("text = 'x'")).first().near_next == 1
    prints = docs.select("text", weighted_sampling.fingerprint(docs.text).alias("f")).distinct().collect()
    assert len({r.f for r in prints}) == 4
