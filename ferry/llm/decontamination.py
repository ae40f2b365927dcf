"""Benchmark items inside training documents, by containment MinHash.

Containment asks how much of a short item a long document holds, whatever else the
document holds, so items are sketched and documents are not.  Items are partitioned by size: one
of up to ``HASHES`` word shingles is its own sketch, a larger one is represented by its
smallest shingle under each of ``HASHES`` hash functions.  Such a shingle lies in a
document that holds a share ``c`` of the item with chance ``c`` for each function.  At a share
of 0.8, all of 16 functions miss with a chance of 7 in 10^12.

Documents are read once.  A bit table of fixed size, built from all sketches, passes
the shingles that may be in one; those few are joined with the sketches on their hash.
Each pair that shares a sketch shingle is then verified on the words of all shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.storage import free_name, stored, table

SHINGLE_WORDS = 5
LEAST_CONTAINMENT = 0.8
HASHES = 16
# The bit table has 2^24 positions: 2 MB, however many items there are.
TABLE_BITS = 24
# Word hashes that a task remembers.
REMEMBERED = 500_000
OUTER = ".,;:!?\"'()[]{}*&%$#|<>_-"


def plain_words(text: str | None) -> list[str]:
    """Lower-case words without outer punctuation, so that layout and punctuation hide nothing."""
    return [w for w in (w.strip(OUTER) for w in (text or "").lower().split()) if w]


class WordHashes(dict):
    """Remembers a 64-bit hash for each raw word; a word of punctuation alone has hash 0."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        plain = word.strip(OUTER)
        self[word] = value = xxhash.xxh64_intdigest(plain.encode("utf-8", "replace")) | 1 if plain else 0
        return value


def shingle_hashes(text: str | None, known: WordHashes) -> np.ndarray:
    """A 64-bit hash of each run of ``SHINGLE_WORDS`` words; none for a shorter text."""
    words = np.fromiter(map(known.__getitem__, (text or "").lower().split()), np.uint64)
    words = words[words != 0]
    count = len(words) - SHINGLE_WORDS + 1
    if count <= 0:
        return words[:0]
    mixed = np.zeros(count, np.uint64)
    for i in range(SHINGLE_WORDS):
        mixed = (mixed ^ words[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The shingles that stand for an item: all of a small one, else the smallest by each hash function."""
    hashes = np.unique(hashes)
    if len(hashes) <= HASHES:
        return hashes
    odd = np.arange(1, 2 * HASHES, 2, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
    ranks = hashes[:, None] * odd
    ranks ^= ranks >> np.uint64(32)
    return np.unique(hashes[(ranks * odd).argmin(axis=0)])


def _sketches(items: DataFrame) -> DataFrame:
    """Columns ``item_key`` and ``shingle``, the hash of one sketch shingle."""

    @F.pandas_udf("array<long>")
    def sketched(texts: pd.Series) -> pd.Series:
        known = WordHashes()
        return pd.Series([sketch(shingle_hashes(t, known)).view(np.int64) for t in texts])

    return items.select("item_key", F.explode(sketched("item_text")).alias("shingle"))


def _bit_table(sketches: DataFrame) -> np.ndarray:
    """One bit for each leading ``TABLE_BITS`` bits that a sketch shingle has; 2^18 words come to the driver at most."""
    place = F.shiftrightunsigned("shingle", 64 - TABLE_BITS)
    words = (sketches.select(F.shiftright(place, 6).alias("word"), F.expr("1L").alias("one"), (place % 64).cast("int").alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).collect())
    bits = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    for word, value in words:
        bits[word] = value
    return bits


def _possible(text: Column, bits: np.ndarray) -> Column:
    """The distinct shingle hashes of a text that the bit table lets pass."""

    @F.pandas_udf("array<long>")
    def passing(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known, wanted = WordHashes(), bits.view(np.uint64)
        for texts in batches:
            found = []
            for t in texts:
                hashes = shingle_hashes(t, known)
                place = hashes >> np.uint64(64 - TABLE_BITS)
                hit = wanted[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)
                found.append(np.unique(hashes[hit != 0]).view(np.int64))
            yield pd.Series(found)

    # A deterministic function would run a second time for the filter on its result.
    return passing.asNondeterministic()(text)


def _shared(texts: pd.Series, items: pd.Series) -> pd.Series:
    """For each candidate item of a document, how many of its distinct shingles the document holds."""
    out = []
    for text, candidates in zip(texts, items, strict=True):
        whole, rows = " " + " ".join(plain_words(text)) + " ", []
        for item in candidates:
            words = plain_words(item["item_text"])
            shingles = {" " + " ".join(words[i:i + SHINGLE_WORDS]) + " " for i in range(len(words) - SHINGLE_WORDS + 1)}
            rows.append({"item_id": item["item_id"], "shingles": len(shingles), "shared": sum(s in whole for s in shingles)})
        out.append(rows)
    return pd.Series(out)


def contained_items(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_CONTAINMENT, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row for each document and benchmark item (``item_id``, ``text``) of which it holds ``least`` or more.

    Columns ``doc_id``, ``item_id``, ``containment`` (shared part of the item's distinct five-word shingles),
    ``shingles`` (how many it has) and ``doc_key`` (a hash of the document's id and text).  Items of
    under five words are too short to prove anything and match nothing, as do null texts.  Repeated
    documents or items give one row; null ids are kept.
    """
    items = stored(benchmark.select("item_id", F.col("text").alias("item_text")).where("item_text is not null").distinct()
                   .withColumn("item_key", F.xxhash64("item_id", "item_text")))
    sketches = stored(_sketches(items))
    bits = _bit_table(sketches)
    read = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("doc_text"))
    hit = stored(read.withColumn("doc_key", F.xxhash64("doc_id", "doc_text")).withColumn("possible", _possible(F.col("doc_text"), bits))
                 .where(F.size("possible") > 0))
    pairs = (hit.select("doc_key", F.explode("possible").alias("shingle")).join(sketches, "shingle")
             .select("doc_key", "item_key").distinct())
    # A document names no more items than it has shingles, so each list is bounded by its document.
    listed = stored(pairs.join(items, "item_key").groupBy("doc_key").agg(F.collect_list(F.struct("item_id", "item_text")).alias("items")))
    verified = F.pandas_udf(_shared, "array<struct<item_id:long,shingles:int,shared:int>>")
    checked = (hit.drop("possible").dropDuplicates(["doc_key"]).join(listed, "doc_key")
               .select("doc_id", "doc_key", F.explode(verified("doc_text", "items")).alias("i")))
    share = F.col("i.shared") / F.col("i.shingles")
    return (checked.where(share >= least)
            .select("doc_id", "i.item_id", share.alias("containment"), "i.shingles", "doc_key"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_CONTAINMENT, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold ``least`` or more of a benchmark item."""
    key = free_name(docs, "leaking_key")
    leaks = stored(contained_items(docs, benchmark, least, id_col, text_col).select(F.col("doc_key").alias(key)).distinct())
    return docs.join(leaks, F.xxhash64(docs[id_col], docs[text_col]) == F.col(key), "left_anti")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item that a document of the folder holds, with the share that it holds."""
    return contained_items(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark")).drop("doc_key")
