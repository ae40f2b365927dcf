"""Removal of long passages that occur earlier in the corpus.

A byte goes if it is part of a 100-byte string that starts earlier as well: in a document with a smaller id, or before in
the same document.  Equal strings are found without sorting all positions:

1. Each string has a key, the smallest hash among its 50-byte parts.  Neighbouring strings mostly share
   one, so a document becomes runs of strings, about one for every 26 bytes.  Equal strings have equal keys.
2. A run whose whole content occurs earlier is repeated.  Only runs that share their key with another
   content can be repeated in part; these, at the edges of copied passages, are compared string by string.
3. Repeats within one document are found where the document is read.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.storage import stored, table

LENGTH = 100
PART = 50
BASE = 0xD6E8FEB86659FD93
U = np.uint64


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, and a random number for each byte value."""
    power = lambda b: np.multiply.accumulate(np.concatenate(([U(1)], np.full(size, b, np.uint64))))
    return power(U(BASE)), power(U(pow(BASE, -1, 1 << 64))), np.random.default_rng(1).integers(1 << 63, size=256, dtype=np.uint64)


class Hashes:
    """Hashes of any part of one text, from sums over its beginnings."""

    def __init__(self, data: bytes):
        size = max(1 << 16, 1 << len(data).bit_length())
        powers, self.inverse, values = _powers(size)
        self.sums = np.concatenate(([U(0)], np.cumsum(values[np.frombuffer(data, np.uint8)] * powers[:len(data)], dtype=np.uint64)))

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        h = (self.sums[stop] - self.sums[start]) * self.inverse[start]
        h = (h ^ h >> U(32)) * U(0x9E3779B97F4A7C15)
        return h ^ h >> U(29)

    def all(self, length: int) -> np.ndarray:
        start = np.arange(len(self.sums) - length)
        return self.of(start, start + length)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours."""
    out, have = values, 1
    while 2 * have <= width:
        out, have = pick(out[:-have], out[have:]), 2 * have
    rest = width - have
    return pick(out[:len(out) - rest], out[rest:]) if rest else out


def runs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends, keys and contents of the runs of strings, and the strings that occur before in the text."""
    nothing = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return nothing, nothing, nothing, nothing, nothing
    hashes = Hashes(data)
    parts = hashes.all(PART)
    width = LENGTH - PART + 1
    keys = _sliding(parts, width, np.minimum)
    start = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    stop = np.append(start[1:], len(keys))
    # A part is a key where the largest key around it is its own; equal strings bring two such parts.
    around = np.concatenate((np.zeros(width - 1, np.uint64), keys, np.zeros(width - 1, np.uint64)))
    own = parts[_sliding(around, width, np.maximum) == parts]
    again = nothing
    if len(np.unique(own)) < len(own):
        strings = hashes.all(LENGTH)
        again = np.setdiff1d(np.arange(len(strings)), np.unique(strings, return_index=True)[1])
    return start, stop, keys[start].view(np.int64), hashes.of(start, stop + LENGTH - 1).view(np.int64), again


RUNS = "id long, hash long, start int, stop int, key long, content long"
STRINGS = "id long, hash long, start int, string long"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            out = []
            for id_, hash_, text in batch.iloc[at:at + 500].itertuples(index=False):
                start, stop, key, content, _ = runs((text or "").encode("utf-8"))
                out.append((np.full(len(start), id_), np.full(len(start), hash_), start, stop, key, content))
            yield pd.DataFrame({c.split()[0]: np.concatenate(x) for c, x in zip(RUNS.split(", "), zip(*out, strict=True), strict=True)})


def _strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for id_, hash_, text, starts, stops in batch.itertuples(index=False):
            hashes = Hashes(text.encode("utf-8"))
            at = np.concatenate([np.arange(a, b) for a, b in zip(starts, stops, strict=True)])
            yield pd.DataFrame({"id": id_, "hash": hash_, "start": at, "string": hashes.of(at, at + LENGTH).view(np.int64)})


def _kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc_id, text, starts, stops in zip(batch["doc_id"].array, batch["text"], batch["starts"], batch["stops"], strict=True):
            data = (text or "").encode("utf-8")
            # One more for each repeated string that begins, one less behind its last byte.
            steps = np.zeros(len(data) + LENGTH + 1, np.int32)
            again = runs(data)[4]
            np.add.at(steps, again, 1)
            np.add.at(steps, again + LENGTH, -1)
            if starts is not None:
                np.add.at(steps, np.asarray(starts, np.int64), 1)
                np.add.at(steps, np.asarray(stops, np.int64) + LENGTH - 1, -1)
            gone = np.cumsum(steps)[:len(data)] > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
            out.append((doc_id, len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        yield pd.DataFrame(out, columns=[c.split()[0] for c in RESULT.split(", ")]).astype({"doc_id": "Int64"})


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sizes of the removed parts and what stays, for every row of ``docs``.

    Columns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed parts), ``kept_sha256`` and ``kept``, the
    remaining bytes.  Null texts count as empty.  Null ids come first.  Rows that share an id are read in an order that
    their texts give; of fully equal rows none counts as the earlier one.
    """
    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"),
                       F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("text"))
    place = F.struct("id", "hash", "start")
    of_key, of_content = Window.partitionBy("key"), Window.partitionBy("key", "content")
    known = (read.select("id", "hash", "text").mapInPandas(_runs, RUNS)
             .withColumn("whole", F.min(place).over(of_content) < place)
             .withColumn("shared", F.min("content").over(of_key) != F.max("content").over(of_key)))
    known = stored(known.where("whole or shared").select("id", "hash", "start", "stop", "whole"))

    ranges = F.collect_list(F.struct("start", "stop")).alias("r")
    edges = known.where("not whole").groupBy("id", "hash").agg(ranges)
    strings = (read.select("id", "hash", "text").join(stored(edges), ["id", "hash"])
               .select("id", "hash", "text", "r.start", "r.stop").mapInPandas(_strings, STRINGS))
    repeated = (strings.withColumn("earlier", F.min(place).over(Window.partitionBy("string")) < place).where("earlier")
                .select("id", "hash", "start", (F.col("start") + 1).alias("stop")))
    lists = stored(known.where("whole").select("id", "hash", "start", "stop").union(repeated).groupBy("id", "hash").agg(ranges))
    return (read.join(lists, ["id", "hash"], "left")
            .select("doc_id", "text", F.col("r.start").alias("starts"), F.col("r.stop").alias("stops")).mapInPandas(_kept, RESULT))


def without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document of the folder once passages that occur earlier are removed."""
    return remove_repeats(table(spark, source_dir, "documents")).drop("kept")
