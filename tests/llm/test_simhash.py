"""SimHash fingerprints and near-duplicate groups against a brute-force version."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from ferry.llm import simhash
from ferry.llm.components import connected_components

SCHEMA = "doc_id long, text string"


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(values):
    """The smallest position that chains of links reach, for each position."""
    group = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= 2 and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "Ä É ß x", "a b c d e a b c", "tab\tline\x0bfeed joined\x1fword x"])
def test_fingerprint_of_odd_texts(text):
    assert simhash.simhash_value(text) == slow_fingerprint(text)


def test_fingerprint_of_a_long_text_in_blocks(monkeypatch):
    text = " ".join(random.Random(1).choices(["red", "Green", "blue", "grey"], k=5000))
    monkeypatch.setattr(simhash, "BLOCK", 700)
    assert simhash.simhash_value(text) == slow_fingerprint(text)


def test_groups_match_brute_force(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(40)]
    texts = [None, "", "one", "One"]
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([5, 60, 300]))
        for _ in range(4):
            texts.append(" ".join(base))
            base[rng.randrange(len(base))] = rng.choice(words)
    rows = [(i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' f", "1 component_id", "2 root")
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    values = [slow_fingerprint(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{v:016x}" for v in values]
    assert [got[i].component_id for i in range(len(texts))] == slow_groups(values)


@pytest.mark.parametrize("crowded", [1, 64])
def test_links_connect_what_is_in_reach(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(3)
    values = {0, (1 << 64) - 1}
    for _ in range(6):
        v = rng.getrandbits(64)
        for _ in range(20):
            values.add(v)
            v ^= 1 << rng.randrange(64)
            v ^= rng.choice([0, 1, 2, 4]) << rng.randrange(60)
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    stored = spark.createDataFrame([(v,) for v in signed], "v long")
    roots = dict(connected_components(simhash.fingerprint_links(stored)).collect())
    got = [roots.get(v, v) for v in signed]
    want = slow_groups(values)
    assert len(set(zip(got, want))) == len(set(got)) == len(set(want))


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(40)] + [(7, 7), (None, 3)]
    roots = dict(connected_components(spark.createDataFrame(links, "x long, y long")).collect())
    assert len({roots[i] for i in range(61)}) == 1 and len({roots[i] for i in range(100, 140)}) == 1
    assert roots[0] != roots[100] and len(roots) == 101
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d"), (3, "A b c d"), (3, "A b c d"), (9, "p q r s"), (None, "x y z"), (None, None), (4, "")]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "7 kept_id", "'e' text_hash")
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "x y z"), (3, "A b c d"), (4, ""), (9, "p q r s")]
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0
