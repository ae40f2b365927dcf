"""Removal of repeated passages against a dictionary of all strings."""

from __future__ import annotations

import hashlib
import random

from ferry.llm.repeated_text import remove_repeats

SCHEMA = "doc_id long, text string"


def slow(docs):
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"x" * 100
            seen.add(data[i:i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        out[doc_id] = (len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_removal_matches_a_dictionary_of_all_strings(spark):
    rng = random.Random(9)
    fresh = lambda n: "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    passages = [fresh(rng.choice([60, 99, 100, 101, 150, 400])) for _ in range(8)]
    docs = []
    for i in range(80):
        parts = [rng.choice([fresh(rng.choice([0, 5, 80, 300])), rng.choice(passages), rng.choice(passages)[rng.randrange(50):]]) for _ in range(6)]
        docs.append((i * 3, "".join(parts)))
    docs += [(500, "ab" * 200), (501, "x" * 99), (502, "x" * 100), (503, "x" * 101), (504, None), (505, ""), (506, docs[3][1]), (507, docs[3][1]),
             (508, "ab" * 60 + fresh(60)), (509, "z" * 20000), (510, (fresh(120) + "q") * 3)]
    rows = spark.createDataFrame(docs, SCHEMA).selectExpr("*", "1 id", "'h' hash", "2 start").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(rows).collect()}
    assert got == slow(docs)


def test_odd_rows(spark):
    text = "some words " * 4 + "".join(map(str, range(90)))
    docs = spark.createDataFrame([(None, text), (1, text), (2, None), (1, text)], SCHEMA)
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(docs).collect())
    assert got == [(0, 0), (1, len(text)), (1, len(text)), (2, 0)]
    assert remove_repeats(docs.limit(0)).count() == 0
