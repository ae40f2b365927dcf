"""Poisson replication: distribution of the counts, shares of the sources, odd rows."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from ferry.llm import poisson_mix

SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize("rate", [0.3, 2.0, 40.0])
def test_counts_follow_the_poisson_distribution(spark, rate):
    n = 4000
    docs = spark.range(n).selectExpr("id doc_id", "'t' text", "'s' source")
    rates = spark.createDataFrame([("s", rate)], "source string, rate double")
    copies = Counter(r.doc_id for r in poisson_mix.replicate(docs, rates).select("doc_id").collect())
    counts = Counter(copies.get(i, 0) for i in range(n))
    for k in range(int(rate + 5 * math.sqrt(rate)) + 1):
        p = math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        assert abs(counts[k] - n * p) <= 5 * math.sqrt(n * p) + 3


def test_very_large_and_zero_rates(spark):
    docs = spark.createDataFrame([(1, "a", "big"), (2, "b", "none"), (3, "c", "missing")], SCHEMA)
    rates = spark.createDataFrame([("big", 3000.0), ("none", 0.0)], "source string, rate double")
    rows = poisson_mix.replicate(docs, rates).collect()
    assert {r.doc_id for r in rows} == {1} and abs(len(rows) - 3000) < 400
    assert sorted(r.copy for r in rows) == list(range(1, len(rows) + 1))


def test_shares_follow_the_weights(spark):
    rows = [(i, "x" * 50, "hot" if i % 10 else ("rare" if i % 20 else None)) for i in range(6000)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    weights = spark.createDataFrame([("hot", 1.0), ("rare", 1.0), (None, 2.0), ("absent", 5.0)], "source string, weight double")
    mixed = poisson_mix.mix(docs, weights)
    assert mixed.columns == [*docs.columns, "copy"]
    got = mixed.collect()
    share = Counter(r.source for r in got)
    assert abs(len(got) - 6000) < 400
    for source, part in (("hot", 0.25), ("rare", 0.25), (None, 0.5)):
        assert abs(share[source] / len(got) - part) < 0.03
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, poisson_mix.mix(docs, weights).collect()), key=repr)
    ids = [r.doc_id for r in got]
    middle = sum(a < b for a, b in zip(ids, ids[1:])) / len(ids)
    assert 0.4 < middle < 0.6  # neighbours are in no order


def test_odd_rows(spark):
    rows = [(None, None, None), (1, "", "a"), (1, "", "a"), (2, None, "a"), (3, "word", "b"), (3, "word", "b"), (4, "w" * 200000, "b")]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "9 copy", "'m' mix_place", "0.5 rate", "'y' below")
    mixed = poisson_mix.mix(docs)
    assert mixed.columns == [*docs.columns, "copy_"]
    assert all(r.copy == 9 and r.mix_place == "m" and r.below == "y" for r in mixed.collect())
    assert poisson_mix.mix(docs.limit(0)).count() == 0
    nothing = spark.createDataFrame([], "source string, weight double")
    assert poisson_mix.mix(docs.where("doc_id > 2"), nothing).count() == 0
