"""Secrets in texts: passwords and keys that should never reach a training corpus.

One Aho-Corasick automaton finds every place where a secret can begin: a key word such as ``password``, a prefix
such as ``AKIA``, or four hex digits in a row.  Only there is the regular expression of that kind tried,
anchored at the hit.  Tokens that carry a checksum count only if it fits, so text that
merely looks like one is left alone.  Texts are scanned row by row, without a shuffle.

Kinds, in the order in which spans with the same start are listed:

* ``assign``: a value of six or more characters assigned to a password, secret, token or API key
* ``access``: a cloud access key id, ``AKIA`` and at least 16 capitals or digits
* ``hex``: a run of 24 or more lower-case hex digits
* ``github``, ``npm``: access tokens of these services, whose last six characters are a checksum of the rest

Spans of one kind never overlap; spans of different kinds may.  Null and empty texts have none.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import product

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.storage import table

ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNMENT = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile("AKIA[A-Z0-9]+")
HEX_RUN = re.compile("[0-9a-f]+")
CHECKED_TOKEN = re.compile("(?:gh[pousr]_|npm_)([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")

KINDS = ("assign", "access", "hex", "github", "npm")
BASE_KINDS = KINDS[:3]
TOKEN_PREFIXES = {"ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github", "npm_": "npm"}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
SPANS = "array<struct<kind:string,start:int,end:int>>"


def token_checksum(body: str) -> str:
    """The CRC-32 of a token's random part in six base-62 digits."""
    value, digits = zlib.crc32(body.encode("ascii")), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def _assignment(text: str, start: int) -> tuple[int, bool]:
    m = ASSIGNMENT.match(text, start)
    return (m.end(), len(m[1]) >= 6) if m else (start, False)


def _run(pattern: re.Pattern, at_least: int):
    def tried(text: str, start: int) -> tuple[int, bool]:
        m = pattern.match(text, start)
        return (m.end(), m.end() - start >= at_least) if m else (start, False)
    return tried


def _checked(text: str, start: int) -> tuple[int, bool]:
    m = CHECKED_TOKEN.match(text, start)
    return (m.end(), token_checksum(m[1]) == m[2]) if m else (start, False)


# How each kind is tried at a hit: where the match ends (the start if there is none) and whether it counts.
TRIED = {"assign": _assignment, "access": _run(ACCESS_KEY, 20), "hex": _run(HEX_RUN, 24), "github": _checked, "npm": _checked}


@cache
def automaton() -> ahocorasick.Automaton:
    """Every beginning of a secret, with its length and kind; key words in any mix of cases."""
    found = ahocorasick.Automaton()
    for name in ASSIGNED_NAMES:
        for cased in product(*({c, c.upper()} for c in name)):
            found.add_word("".join(cased), (len(name), "assign"))
    for digits in product("0123456789abcdef", repeat=4):
        found.add_word("".join(digits), (4, "hex"))
    found.add_word("AKIA", (4, "access"))
    for prefix, kind in TOKEN_PREFIXES.items():
        found.add_word(prefix, (4, kind))
    found.make_automaton()
    return found


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret by start, then kind; positions are code points, the end is exclusive.

    Hits of one kind come in order of their start, and a match uses up the hits inside it, so the spans are
    those of a search from the left over the whole text.
    """
    if not text:
        return []
    spans, passed = [], dict.fromkeys(KINDS, 0)
    for last, (length, kind) in automaton().iter(text):
        start = last - length + 1
        if start >= passed[kind]:
            passed[kind], counts = TRIED[kind](text, start)
            if counts:
                spans.append((kind, start, passed[kind]))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def spans_of(text: Column) -> Column:
    """The secrets of a text column as an array of kind, start and end."""

    @F.pandas_udf(SPANS)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t)] for t in texts], dtype=object)

    return found(text)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``secrets``, an array of kind, start and end, for every row of ``docs``.

    Repeated rows and null ids stay, other columns are ignored, and an empty table gives an empty result.
    """
    return docs.select(F.col(id_col).alias("doc_id"), spans_of(F.col(text_col)).alias("secrets"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document of the folder: counts by kind, a digest of the plain kinds, and all spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return find_secrets(table(spark, source_dir, "documents")).select(
        "doc_id", *[of_kind(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
