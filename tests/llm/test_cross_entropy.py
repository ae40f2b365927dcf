"""Cross-entropy difference against a plain count of all word pairs."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from ferry.llm import cross_entropy as ce

SCHEMA = "doc_id long, text string"


@pytest.mark.parametrize("block", [7, 1 << 14])
def test_scores_match_a_plain_count(spark, monkeypatch, block):
    monkeypatch.setattr(ce, "BLOCK_DOCUMENTS", block)
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(["a", "b", "c", "D", "e", "f"], weights=[9, 5, 3, 2, 1, 1 + i % 3], k=rng.choice([0, 1, 9, 90])))) for i in range(60)]
    rows += [(70, None), (None, "a b"), (3, "a a a"), (3, "a a a")]
    target = {i for i in range(0, 60, 3)} | {3}
    words = [["", *(t or "").lower().split()] for _, t in rows]
    pairs, wanted, first, first_wanted = Counter(), Counter(), Counter(), Counter()
    for (i, _), n in zip(rows, words):
        pairs.update(zip(n, n[1:]))
        first.update(n[:-1])
        if i in target:
            wanted.update(zip(n, n[1:]))
            first_wanted.update(n[:-1])
    flat, want = ce.SMOOTHING / len({w for n in words for w in n[1:]}), []
    for (i, _), n in zip(rows, words):
        own, total = Counter(zip(n, n[1:])), 0.0
        for pair in zip(n, n[1:]):
            loss = lambda c, h, out: -math.log((c[pair] - own[pair] * out + flat) / (h[pair[0]] + ce.SMOOTHING))
            total += loss(wanted, first_wanted, i in target) - loss(pairs, first, True)
        want.append((str(i), len(n) - 1, total / max(len(n) - 1, 1)))
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 target", "'x' block").repartition(3)
    ids = spark.createDataFrame([(i,) for i in [*target, None, 999]], "id long")
    got = sorted((str(r.doc_id), r.n_words, r.score) for r in ce.cross_entropy_difference(docs, ids).collect())
    for g, w in zip(got, sorted(want), strict=True):
        assert g[:2] == w[:2] and g[2] == pytest.approx(w[2], abs=1e-9)


def test_documents_like_the_target_score_lower(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("red green blue" .split() if i % 2 else "one two three".split(), k=30)) for i in range(80)]
    docs = spark.createDataFrame([*enumerate(texts)], SCHEMA)
    scores = dict(ce.cross_entropy_difference(docs, docs.where("doc_id < 40 and doc_id % 2 = 1").select("doc_id")).select("doc_id", "score").collect())
    assert max(scores[i] for i in range(41, 80, 2)) < min(scores[i] for i in range(40, 80, 2))
    assert ce.cross_entropy_difference(docs.limit(0), docs.select("doc_id")).count() == 0


def test_a_pair_of_every_document_brings_one_number_for_each_block(spark):
    """Many words, none of which share a key, and a phrase that all documents hold."""
    words = [f"w{i}" for i in range(300_000)]
    keys = ce.keys_of(ce.Words().hashes(" ".join(words)))
    assert len(set(keys.tolist())) == 2 * len(words)
    docs = spark.range(3000).selectExpr("id doc_id", "concat('same phrase ', id) text").repartition(2)
    scores = {r.score for r in ce.cross_entropy_difference(docs, docs.select("doc_id").where("doc_id < 0")).collect()}
    assert len(scores) == 1


def test_long_and_odd_texts(spark):
    rows = [(1, "long text " * 300_000), (2, ""), (3, "   "), (4, None), (5, "\u00a0\u2003 \ud7ff x\x00y")]
    got = {r.doc_id: r for r in ce.cross_entropy_difference(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(1,)], "id long")).collect()}
    assert got[1].n_words == 600_000 and all(got[i].n_words == got[i].score == 0 for i in (2, 3, 4)) and got[5].n_words == 2
