"""Document fingerprints by consistent weighted sampling.

A document is a set of weighted terms: its pairs of neighbouring words, each with its number of
occurrences.  Every element of a fingerprint is one term, drawn with gamma-distributed
random numbers that depend on the term alone.  Two documents draw the same
element with a chance equal to the generalised Jaccard similarity of their weights: the sum of the
smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.storage import table

SAMPLES = 64
SEED = 11
# Terms weighed at a time, which bounds the memory that a long text needs.
BLOCK = 1 << 13
REMEMBERED = 500_000
EDGE = 0x51ED270B35A1
# Tells levels of one term apart.
STEP = np.uint64(0x94D049BB133111EB)


def uniform(hashes: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1, both excluded."""
    return ((hashes >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ hashes >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ hashes >> np.uint64(31)


class Fingerprinter:
    """Draws fingerprints; remembers word hashes.

    Consistent weighted sampling gives each term and sample two gamma-distributed numbers r and c and a uniform b, and
    takes the term with the smallest a = c / exp(r (level + 1 - b)), where level = floor(log(weight) / r + b).  For weight 1 the level is 0
    and a is exponentially distributed.  So a is drawn first, straight from a hash, which settles all
    terms that occur once by comparing hashes.  For the others c, r and b are drawn to match it:
    c = a + e1, r = log(c / a) + e2, b = 1 - log(c / a) / r, with exponential e1 and e2.
    """

    def __init__(self, samples: int = SAMPLES, seed: int = SEED):
        rng = np.random.default_rng(seed)
        self.mixers = rng.integers(1 << 62, size=(samples, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.masks = rng.integers(1 << 63, size=(samples, 1), dtype=np.uint64)
        self.words: dict[str, int] = {}

    def terms(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and counts of the pairs of neighbouring words, with an edge before the first and after the last."""
        words, known = (text or "").lower().split(), self.words
        if not words:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        if len(known) > REMEMBERED:
            known.clear()
        for w in set(words).difference(known):
            known[w] = xxhash.xxh64_intdigest(w.encode("utf-8", "replace"))
        ids = np.fromiter((EDGE, *map(known.__getitem__, words), EDGE), np.uint64, len(words) + 2)
        pairs = (ids[:-1] ^ ids[:-1] >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) ^ ids[1:]
        return np.unique((pairs ^ pairs >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9), return_counts=True)

    def draw(self, text: str | None) -> np.ndarray:
        """The fingerprint: 16 bits for each sample, all zero for a text without words."""
        terms, counts = self.terms(text)
        samples = np.arange(len(self.mixers))
        least, chosen = np.full(len(samples), np.inf), np.zeros(len(samples), np.uint64)
        once = counts == 1
        for some, weight in ((terms[once], None), (terms[~once], counts[~once])):
            for at in range(0, len(some), BLOCK):
                part = some[at:at + BLOCK]
                drawn = (part ^ self.masks) * self.mixers
                if weight is None:
                    best = drawn.argmin(axis=1)
                    value, level = np.log(-np.log1p(-uniform(drawn[samples, best]))), np.uint64(0)
                else:
                    value, level = self.weighed(drawn, np.log(weight[at:at + BLOCK]))
                    best = value.argmin(axis=1)
                    value, level = value[samples, best], level[samples, best].astype(np.int64).astype(np.uint64)
                better = value < least
                least = np.where(better, value, least)
                chosen = np.where(better, part[best] + level * STEP, chosen)
        return ((chosen ^ chosen >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48)).astype(np.uint16)

    @staticmethod
    def weighed(drawn: np.ndarray, log_weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logarithm of a, and the level, of terms that occur several times."""
        a = -np.log1p(-uniform(drawn))
        second = mixed(drawn)
        log_c = np.log(a - np.log(uniform(second)))
        above = log_c - np.log(a)
        r = above - np.log(uniform(mixed(second)))
        b = 1 - above / r
        level = np.floor(log_weight / r + b)
        return log_c - r * (level + 1 - b), level


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated similarity of two fingerprints, 0 to 1."""
    return float((a == b).mean())


def fingerprint(text: Column, samples: int = SAMPLES, seed: int = SEED) -> Column:
    """The fingerprint of a text as hex digits, four a sample; equal texts have equal ones, null is like an empty text."""

    @F.pandas_udf("string")
    def drawn(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        draws = Fingerprinter(samples, seed)
        for texts in batches:
            yield pd.Series([draws.draw(t).astype(">u2").tobytes().hex() for t in texts])

    return drawn(text)


COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def with_followers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``part``, ``guest``, ``doc_id``, ``text`` in which every document meets the next one by id.

    Ids are cut into ranges, ``part``.  Sorted by part, guest and id, a part holds its documents and then, as a
    guest, the first one of the next part; the last part's guest is the first document of all.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("place"), F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).alias("text"))
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("place", [i / parts for i in range(parts)], 10000), F.min("place")).first()
    firsts = np.array(sorted({cuts[1], *(cuts[0] or [])} - {None}), np.int64)

    @F.pandas_udf("array<int>")
    def homes(places: pd.Series) -> pd.Series:
        part = np.searchsorted(firsts, places.to_numpy(), side="right") - 1
        return pd.Series([[p, (p - 1) % len(firsts)] if firsts[p] == i else [p] for p, i in zip(part.tolist(), places, strict=True)])

    return (rows.select("place", "doc_id", "text", F.posexplode(homes("place")).alias("guest", "part"))
            .repartition("part").sortWithinPartitions("part", "guest", "place", F.xxhash64("text")).drop("place"))


def compare_with_edits(docs: DataFrame, samples: int = SAMPLES, seed: int = SEED, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edit replaces the last quarter of the characters by as many from the start of the next document by id
    (all of them, if it is shorter); the last document is followed by the first.  Null texts count as empty,
    null ids come first, and documents that share an id follow each other in an order that their texts give.
    """

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        draws, last = Fingerprinter(samples, seed), None
        digits = lambda f: f.astype(">u2").tobytes().hex()
        for batch in batches:
            out = []
            for part, guest, doc_id, text in zip(batch["part"], batch["guest"], batch["doc_id"].array, batch["text"], strict=True):
                if last and last[0] != part:
                    last = None
                if last and last[1]:  # the part has met its guest
                    continue
                text = text or ""
                own = draws.draw(text)
                if last:
                    _, _, before_id, before, print_before = last
                    cut = len(before) // 4
                    edited = before[:len(before) - cut] + text[:cut]
                    print_edited = draws.draw(edited)
                    out.append((before_id, len(before), hashlib.sha256(edited.encode("utf-8")).hexdigest(), digits(print_before),
                                digits(print_edited), likeness(print_before, print_edited), likeness(print_before, own)))
                last = (part, guest, None if pd.isna(doc_id) else int(doc_id), text, own)
            yield pd.DataFrame(out, columns=[c.split()[0] for c in COMPARED.split(", ")]).astype({"doc_id": "Int64"})

    return with_followers(docs, id_col, text_col).mapInPandas(compared, COMPARED)


def fingerprints_and_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents of the folder, tried on edited copies and on neighbours."""
    return compare_with_edits(table(spark, source_dir, "documents"))
