"""Containment search against a brute-force version, and odd rows."""

from __future__ import annotations

import random

from ferry.llm import decontamination

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def slow_containment(text, item):
    runs = lambda t: {tuple(w[i:i + 5]) for w in [decontamination.plain_words(t)] for i in range(len(w) - 4)}
    return len(runs(item) & runs(text)) / len(runs(item)) if runs(item) else 0


def test_pairs_match_brute_force(spark):
    rng = random.Random(4)
    word = lambda: "w%d" % rng.randrange(3000)
    items = [(i, " ".join(word() for _ in range(rng.choice([5, 9, 30, 60])))) for i in range(40)]
    docs = []
    for i in range(120):
        words = [word() for _ in range(rng.choice([20, 400, 6000]))]
        for _, text in rng.sample(items, rng.choice([0, 1, 3])):
            passage = text.split()
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                passage[rng.randrange(len(passage))] = "changed"
            at = rng.randrange(len(words))
            words[at:at] = [w.upper() + rng.choice(["", ",", "."]) for w in passage]
        docs.append((i, rng.choice([" ", "\n"]).join(words)))
    found = decontamination.contained_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    got = {(r.doc_id, r.item_id): round(r.containment, 9) for r in found}
    want = {(d, i): round(c, 9) for d, text in docs for i, item in items if (c := slow_containment(text, item)) >= 0.8}
    assert got == want and len(want) > 40


def test_odd_rows_and_clean_documents_stay(spark):
    item = "one two three four five six seven"
    items = spark.createDataFrame([(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "too short")], ITEMS)
    rows = [(1, f"x {item} y"), (1, f"x {item} y"), (None, item), (2, "too short"), (3, None), (4, ""), (5, "z " * 300000), (1, "clean")]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "0 item_id", "'k' doc_key", "1 leaking_key")
    found = sorted(((r.doc_id, r.item_id) for r in decontamination.contained_items(docs, items).collect()), key=str)
    assert found == [(1, 1), (1, None), (None, 1), (None, None)]
    kept = decontamination.without_benchmark(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 5]
    assert decontamination.without_benchmark(docs, items.limit(0)).count() == len(rows)
    assert decontamination.without_benchmark(docs.limit(0), items).count() == 0
