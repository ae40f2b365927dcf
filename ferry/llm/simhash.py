"""SimHash fingerprints and near-duplicate groups of documents.

Two fingerprints are linked if they differ in few bits.  Candidates come from
the pigeonring principle: cut 64 bits into a ring of ``d + 1`` segments, where
``d`` is the allowed distance.  For every linked pair there is a segment from
which each run of ``l`` consecutive segments differs in at most
``l * d / (d + 1)`` bits.  The first segment of that chain is therefore equal and
the next one differs in one bit at most, so one of its halves is equal too: the
two equal parts are the key that brings a pair together.  Pairs then need a whole
chain within its budgets before their full distance is taken.

A large group of near copies can crowd one key.  Its fingerprints are not
paired with each other: each lists the values that are one bit away from
it, and two fingerprints share such a value exactly if they differ in two bits or
fewer.  That finds the same links with work in proportion to the group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.components import connected_components
from ferry.llm.storage import free_name, stored, table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Fingerprints under one key that are compared pair by pair; more take the other way.
CROWDED = 64
# Shingles hashed at a time, which bounds the memory that a long text needs.
BLOCK = 1 << 17


def simhash_value(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of one text.

    ASCII letters are lower-cased and words end at ASCII white space.  A bit is
    set if it is set in over half of the shingle hashes, repeats included.  A text
    shorter than one shingle is one shingle; a null or blank text has fingerprint 0.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(words_per_shingle, len(words))
    starts = np.concatenate(([0], ends[:-width] + 1)).tolist()
    stops = ends[width - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(stops), BLOCK):
        hashes = [digest(joined[i:j], HASH_SEED)
                  for i, j in zip(starts[at:at + BLOCK], stops[at:at + BLOCK], strict=True)]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(stops)).tobytes(), "big")


def simhash(text: Column, words_per_shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed long, for bit operations in Spark."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.fromiter((simhash_value(t, words_per_shingle) for t in texts), np.uint64, len(texts))
            yield pd.Series(values.view(np.int64))

    return fingerprints(text)


def _masks(distance: int) -> list[int]:
    """The ring's segments as bit masks, lowest bits first."""
    edges = [64 * i // (distance + 1) for i in range(distance + 2)]
    return [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]


def _long(bits: int) -> Column:
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def _key_masks(distance: int) -> list[int]:
    """For each chain start, its segment with either half of the next one."""
    ring, keys = _masks(distance), []
    for i, segment in enumerate(ring):
        after = ring[(i + 1) % len(ring)]
        low, high = (after & -after).bit_length() - 1, after.bit_length()
        half = after & ((1 << (low + high) // 2) - 1)
        keys += [segment | half, segment | (after & ~half)]
    return keys


def _within(difference: Column, distance: int) -> Column:
    """True if some chain keeps its budgets and the whole distance is allowed."""
    ring = _masks(distance)
    counts = [F.bit_count(difference.bitwiseAND(_long(m))) for m in ring]
    chains = F.lit(False)
    for start in range(len(ring)):
        chain, total = F.lit(True), F.lit(0)
        for length in range(1, len(ring)):
            total = total + counts[(start + length - 1) % len(ring)]
            chain = chain & (total <= length * distance // (distance + 1))
        chains = chains | chain
    return chains & (F.bit_count(difference) <= distance)


def fingerprint_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_distance`` bits.

    ``fingerprints`` has one long column without repeats, read from storage.  Every pair
    in reach is connected, directly or through others that are in reach of both.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    (value,) = fingerprints.columns
    keys = F.array(*[F.struct(F.lit(i).alias("slot"), F.col(value).bitwiseAND(_long(m)).alias("bits"))
                     for i, m in enumerate(_key_masks(max_distance))])
    keyed = fingerprints.select(F.col(value).alias("f"), F.explode(keys).alias("k")).select("f", "k.slot", "k.bits")
    shared = stored(keyed.groupBy("slot", "bits").count().where("count > 1"))
    members = keyed.join(shared, ["slot", "bits"])

    few = (members.where(F.col("count") <= CROWDED)
           .groupBy(F.struct("slot", "bits")).agg(F.collect_list("f").alias("all")))
    later = lambda a: F.filter("all", lambda b: (b > a) & _within(a.bitwiseXOR(b), max_distance))
    pairs = F.flatten(F.transform("all", lambda a: F.transform(later(a), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    near = few.select(F.explode(pairs).alias("p")).select("p.a", "p.b")

    crowd = members.where(F.col("count") > CROWDED).select("f").distinct()
    around = F.array(F.col("f"), *[F.col("f").bitwiseXOR(_long(1 << i)) for i in range(64)])
    if max_distance == 2:
        # At most 65 fingerprints share a value; each is in reach of the smallest of them.
        meeting = crowd.select("f", F.explode(around).alias("v")).groupBy("v").agg(F.collect_list("f").alias("all"))
        linked = (meeting.where(F.size("all") > 1)
                  .select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a != b"))
    else:
        linked = (crowd.select("f", F.explode(around).alias("v")).where("v > f")
                  .join(crowd.select(F.col("f").alias("v")), "v").select(F.col("f").alias("a"), F.col("v").alias("b")))
    return near.union(linked)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words_per_shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs``: its id, a hash of its text, its fingerprint and its group.

    Columns ``doc_id``, ``text_hash``, ``fingerprint`` (16 hex digits), ``component_id``: the smallest
    id in the group of documents that links connect.  Null and blank texts share fingerprint zero
    and so one group.  A null id takes part and never names a group unless all its members lack one.
    Repeated rows stay; other columns are ignored; an empty table gives an empty result.
    """
    marked = stored(docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                                simhash(F.col(text_col), words_per_shingle).alias("f")))
    distinct = stored(marked.groupBy("f").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(distinct.select("f"), max_distance))
    rooted = stored(distinct.join(roots.withColumnRenamed("node", "f"), "f", "left")
                    .select("f", "first_id", F.coalesce("root", "f").alias("root")))
    groups = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = stored(rooted.join(groups, "root").select("f", "component_id"))
    return marked.join(named, "f").select("doc_id", "text_hash", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"),
                                          "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       words_per_shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Among rows that share this id the smallest text hash decides, and of equal rows one stays.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, words_per_shingle, max_distance)
    kept_id, kept_hash = free_name(docs, "kept_id"), free_name(docs, "kept_hash")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("m")
    # Groups are told apart by their smallest id; those without any id by their fingerprint.
    kept = (groups.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint"))).agg(first)
            .select(F.col("m.doc_id").alias(kept_id), F.col("m.text_hash").alias(kept_hash)).distinct())
    same = docs[id_col].eqNullSafe(F.col(kept_id)) & (F.xxhash64(docs[text_col]) == F.col(kept_hash))
    return docs.join(stored(kept), same).dropDuplicates([kept_id, kept_hash]).select(*[docs[c] for c in docs.columns])


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the folder."""
    return near_duplicate_groups(table(spark, source_dir, "documents")).select("doc_id", "fingerprint", "component_id")
