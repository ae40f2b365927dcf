"""Secret scans against a plain search of the whole text.  All passwords, keys and tokens here are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from ferry.llm import secret_scan

PLAIN = {"assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
         "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24)}
# Made-up tokens: a random part and its checksum.
BODY = "Zx81kQ0vB7nM3pLw9TfYc2RsUeHgJd"
GITHUB, NPM = (p + BODY + secret_scan.token_checksum(BODY) for p in ("ghp_", "npm_"))


def slow_spans(text):
    found = [(k, m.start(), m.end()) for k, (p, ok) in PLAIN.items() for m in re.finditer(p, text or "", re.ASCII) if ok(m)]
    return sorted(found, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))


PIECES = ["password", "PassWd", "secret", "ToKen", "api_key", "APIKEY", "apikey", "'", '"', " ", "  ", ":", "=", "abc", "x1_/+.-=", "é",
          "AKIA", "AKI", "0123456789ABCDEF", "Z", "deadbeef", "0123456789abcdef", "cafe", "f", "\n", "ſecret", "𝄞", "toKen:"]


def test_random_texts_match_a_plain_search():
    rng = random.Random(5)
    for _ in range(4000):
        text = "".join(rng.choices(PIECES, k=rng.randrange(25)))
        assert [s for s in secret_scan.secret_spans(text) if s[0] in secret_scan.BASE_KINDS] == slow_spans(text), text


@pytest.mark.parametrize("text,want", [
    (None, []), ("", []), ("no secrets here, only words", []),
    (f"é {GITHUB}.", [("github", 2, 42)]), (NPM, [("npm", 0, 40)]),
    (GITHUB[:-1] + "_", []), (GITHUB + "0", []), (GITHUB.replace("k", "j"), []),
    (f"token={GITHUB}", [("assign", 0, 46), ("github", 6, 46)]),
])
def test_checksums_decide_on_tokens(text, want):
    assert secret_scan.secret_spans(text) == want


def test_a_very_long_text_is_scanned_to_its_end():
    text = "token " * 300_000 + "f" * 500_000 + " secret: abcdef"
    assert secret_scan.secret_spans(text) == [("hex", 1_800_000, 2_300_000), ("assign", 2_300_001, 2_300_015)]


def test_rows_stay_as_they_are(spark):
    rows = [(1, "password: hunter22"), (1, "password: hunter22"), (None, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 secrets", "1 kind")
    got = [(r.doc_id, [tuple(s) for s in r.secrets]) for r in secret_scan.find_secrets(docs).collect()]
    assert got == [(1, [("assign", 0, 18)]), (1, [("assign", 0, 18)]), (None, []), (3, [])]
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


def test_every_document_of_the_folder_is_listed(spark, odd):
    import hashlib
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    got = secret_scan.document_secrets(spark, odd).collect()
    assert len(got) == len(docs)
    for r in got:
        spans = slow_spans(docs[r.doc_id])
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[0] == k for s in spans) for k in secret_scan.BASE_KINDS)
        assert r.base_sha256 == hashlib.sha256(",".join("%s:%d:%d" % s for s in spans).encode()).hexdigest()
