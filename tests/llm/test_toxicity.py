"""The toxicity field: exact marginals, held-out accuracy, spans, odd rows."""

from __future__ import annotations

import itertools
import random

import numpy as np

from ferry.llm import toxicity

SCHEMA = "doc_id long, text string"


def test_marginals_match_enumeration():
    rng = np.random.default_rng(2)
    follow = np.array([[0.0, 0.7], [-0.4, 1.1]])
    scores = rng.normal(size=(3, 6))
    lengths = np.array([6, 4, 1])
    got = toxicity.marginals(scores, follow, lengths)
    for row, n in enumerate(lengths):
        total, on = 0.0, np.zeros(6)
        for labels in itertools.product([0, 1], repeat=int(n)):
            weight = np.exp(sum(scores[row, i] * y for i, y in enumerate(labels))
                            + sum(follow[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            on[:n] += weight * np.array(labels)
        assert np.allclose(got[row], on / total)


def invented(n, seed):
    """Texts made up for the test: toxic ones hold two or more of three invented insults."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [rng.choice("lorem ipsum dolor sit amet est non quo vel") + rng.choice(["", "a", "um"]) for _ in range(rng.randint(5, 80))]
        if bad := i % 4 == 0:
            for _ in range(rng.randint(2, 5)):
                words.insert(rng.randrange(len(words)), rng.choice(["Grumblehead!", "snotfoot", "blorgface,"]))
        rows.append((i, " ".join(words), int(bad)))
    return rows


def test_held_out_accuracy_and_spans(spark):
    rows = invented(1200, 1)
    seen = spark.createDataFrame(rows[:800], SCHEMA + ", toxic int")
    model = toxicity.train(seen.select("doc_id", "text"), seen.select("doc_id", "toxic"))
    new = spark.createDataFrame(rows[800:], SCHEMA + ", toxic int")
    scored = toxicity.score_documents(new, model).collect()
    assert sum((r.toxicity.score >= 0.5) == bool(r.toxic) for r in scored) >= 0.98 * len(scored)
    insults = ("grumblehead!", "snotfoot", "blorgface,")
    for r in scored:
        marked = [r.text[s.start:s.end].lower() for s in r.toxicity.spans]
        assert marked == [w for w in r.text.lower().split() if w in insults]


def test_rare_words_are_learnt_from_all_documents(spark):
    # Texts made up for the test: one toxic document in fifty holds its insult only, after a long harmless beginning.
    rows = invented(6000, 3)
    rare = [i for i, _, bad in rows if bad][::50]
    rows = [(i, "l o r " * 300 + "quibblewort s i", 1) if i in rare else (i, t, b) for i, t, b in rows]
    seen = spark.createDataFrame(rows, SCHEMA + ", toxic int")
    model = toxicity.train(seen.select("doc_id", "text"), seen.select("doc_id", "toxic"), toxic_sample=200, clean_sample=400)
    new = spark.createDataFrame([(1, "e n q Quibblewort! v e"), (2, "e n q v e")], SCHEMA)
    scored = {r.doc_id: r for r in toxicity.score_documents(new, model).collect()}
    assert [scored[1].text[s.start:s.end] for s in scored[1].toxicity.spans] == ["Quibblewort!"]
    assert scored[1].toxicity.score >= 0.5 > scored[2].toxicity.score


def test_odd_rows(spark):
    rows = invented(300, 2)
    seen = spark.createDataFrame(rows, SCHEMA + ", toxic int")
    model = toxicity.train(seen.select("doc_id", "text"), seen.select("doc_id", "toxic"))
    odd = [(None, None), (1, ""), (1, ""), (2, " \n"), (3, "snotfoot " * 60000), (4, "x" * 300000), (5, "İ snotfoot 😀 snotfoot")]
    docs = spark.createDataFrame(odd, SCHEMA).selectExpr("*", "'t' toxicity", "0 score")
    scored = {r.doc_id: r for r in toxicity.score_documents(docs, model).collect()}
    assert all(0 <= r.toxicity_.score <= 1 and r.toxicity == "t" for r in scored.values())
    assert [scored[i].toxicity_.score >= 0.5 for i in (None, 1, 2, 3, 4, 5)] == [False, False, False, True, False, True]
    assert [odd[-1][1][s.start:s.end] for s in scored[5].toxicity_.spans] == ["snotfoot", "snotfoot"]
    assert toxicity.score_documents(docs.limit(0), model).count() == 0


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], SCHEMA)
    model = toxicity.train(docs, spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int"))
    assert all(r.toxicity.score < 0.5 and not r.toxicity.spans for r in toxicity.score_documents(docs, model).collect())
