"""Documents scored by cross-entropy difference between two word-pair models.

A target model is counted on the documents one wants more of, a background model on all documents.
They share one vocabulary, all words of the corpus, and one smoothing.  A document's score is the
mean over its words of the target model's loss less the background model's: below zero it is more like the target.
Its own occurrences are taken out of the pair counts first, so no document vouches for itself.

Words and pairs are known by 64-bit hashes.  Their counts grow with the corpus and never meet in one place: blocks of
documents add up their own words and pairs and send these sums to shards by a range of the hash; a shard adds up all blocks and
sends totals back.  So a pair that most documents hold brings one number for each block, not one for each document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.storage import table

# Weight of the uniform distribution against the counts of a word's followers.
SMOOTHING = 50.0
REMEMBERED = 500_000
# Documents (16-bit places) and words of one block, and characters of the corpus for one shard.
BLOCK_DOCUMENTS, BLOCK_WORDS = 1 << 14, 1 << 20
SHARD_CHARS = 1 << 24
# Identifiers that a broadcast may hold.
BROADCAST_IDS = 2_000_000
# Relative error of the estimated number of different words.
VOCABULARY_ERROR = 0.01
START = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)
# Sums of one block for one shard, or (with doc_ids) the documents of a block.
PACKED = ("shard long, block long, size long, keys binary, everywhere binary, wanted binary, "
          "doc_ids binary, known binary, target binary, n_words binary, entries long, place binary, times binary, holders binary")
COLUMNS = [c.split()[0] for c in PACKED.split(", ")]


class Words(dict):
    """Remembers the 64-bit hash of each word."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = number = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"))
        return number

    def hashes(self, text: str | None) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, (text or "").lower().split()), np.uint64)


def narrow(numbers: np.ndarray) -> bytes:
    """Numbers from 0 on, compressed: first the lowest byte of each, then the next one."""
    fitting = numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
    return zstandard.compress(fitting.view(np.uint8).reshape(len(fitting), -1).T.tobytes() if len(fitting) else b"", 1)


def widened(data: bytes, size: int) -> np.ndarray:
    """The ``size`` numbers that ``narrow`` wrote."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    if not size:
        return np.zeros(0, np.int64)
    return np.ascontiguousarray(planes.reshape(-1, size).T).view(f"<u{len(planes) // size}").ravel().astype(np.int64)


def keys_of(words: np.ndarray) -> np.ndarray:
    """A key for each word's pair with the one before it (even), then one for each word before another (odd)."""
    before = np.concatenate(([START], words[:-1]))[:len(words)]
    pair = (before * MIX ^ before >> np.uint64(29)) + words
    pair = (pair ^ pair >> np.uint64(32)) * MIX
    return np.concatenate(((pair ^ pair >> np.uint64(31)) & ~np.uint64(1), before | np.uint64(1)))


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Characters of all texts, and about how many different words they hold."""
    word = docs.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).where("word != ''")
    chars, words = word.agg(F.sum(F.length("word") + 1), F.approx_count_distinct("word", VOCABULARY_ERROR)).first()
    return chars or 0, max(words, 1)


def cross_entropy_difference(docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``doc_id``, ``n_words`` and ``score`` for every row of ``docs``.

    ``target_ids`` has one column: the ids of the target documents; nulls and ids that ``docs`` lacks don't matter.
    Texts without words have score 0 and give no counts; repeated rows count as often as they occur.
    A very long text makes a block of its own, which takes about 150 bytes of memory a word.
    """
    (column,) = target_ids.columns
    wanted = target_ids.select(F.col(column).alias("wanted")).dropna().distinct()
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted
    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    chars, vocabulary = corpus_size(read)
    read = read.join(wanted, F.col("doc_id") == F.col("wanted"), "left").select("doc_id", "text", F.col("wanted").isNotNull().alias("target"))
    flat = SMOOTHING / vocabulary
    shard_bits = np.uint64(64 - max(8, math.ceil(math.log2(chars / SHARD_CHARS + 1))))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, block, waiting, size = Words(), TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for doc_id, text, target in zip(batch["doc_id"].array, batch["text"], batch["target"], strict=True):
                hashes = words.hashes(text)
                if waiting and size + len(hashes) > BLOCK_WORDS or len(waiting) == BLOCK_DOCUMENTS:
                    yield pack(block, waiting)
                    waiting, size, block = [], 0, block + 1
                waiting.append((doc_id, hashes, target))
                size += len(hashes)
        if waiting:
            yield pack(block, waiting)

    def pack(block: int, rows: list) -> pd.DataFrame:
        n_words = np.array([len(h) for _, h, _ in rows], np.int64)
        target = np.array([bool(t) for _, _, t in rows])
        keys = np.concatenate([keys_of(h) for _, h, _ in rows])
        place = np.repeat(np.arange(len(rows), dtype=np.uint16), 2 * n_words)
        # Places ascend, so a stable sort by key leaves each document's occurrences of a key together.
        order = np.argsort(keys, kind="stable")
        keys, place = keys[order], place[order]
        new_key = np.diff(keys, prepend=~keys[:1]) != 0
        first = np.flatnonzero(new_key | (np.diff(place, prepend=place[:1]) != 0))
        times, place = np.diff(first, append=len(keys)), place[first]
        starts = np.flatnonzero(new_key[first])
        keys = keys[first[starts]]
        holders = np.diff(starts, append=len(first))
        everywhere = np.add.reduceat(times, starts) if len(starts) else times
        wanted = np.add.reduceat(times * target[place], starts) if len(starts) else times
        shard = (keys >> shard_bits).astype(np.int64)
        cuts = np.flatnonzero(np.diff(shard, prepend=-1))
        out = [{"shard": shard[a], "block": block, "size": b - a, "keys": narrow(np.diff(keys[a:b], prepend=np.uint64(0))), "everywhere": narrow(everywhere[a:b]),
                "wanted": narrow(wanted[a:b])} for a, b in zip(cuts, [*cuts[1:], len(keys)][:len(cuts)], strict=True)]
        known = np.array([not pd.isna(i) for i, _, _ in rows])
        ids = np.array([i if k else 0 for (i, _, _), k in zip(rows, known, strict=True)], np.int64)
        # The documents wait in a group of their own for the totals.
        out.append({"shard": -1 - block, "block": block, "size": len(keys), "keys": np.packbits(keys.astype(np.uint8) & 1).tobytes(), "doc_ids": ids.tobytes(), "known": known.tobytes(), "target": target.tobytes(),
                    "n_words": n_words.tobytes(), "entries": len(place), "place": narrow(place), "times": narrow(times), "holders": narrow(holders)})
        return pd.DataFrame(out, columns=COLUMNS)

    def totals(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["shard"].iloc[0] < 0:
            return rows
        parts = [np.cumsum(widened(*k).view(np.uint64)) for k in zip(rows["keys"], rows["size"], strict=True)]
        _, which = np.unique(np.concatenate(parts), return_inverse=True)
        ends = np.cumsum(rows["size"])[:-1]
        result = rows.assign(keys=None)
        for column in ("everywhere", "wanted"):
            total = np.bincount(which, np.concatenate([widened(*c) for c in zip(rows[column], rows["size"], strict=True)])).astype(np.int64)
            result[column] = [narrow(t) for t in np.split(total[which], ends)]
        return result

    def scored(rows: pd.DataFrame) -> pd.DataFrame:
        head, sums = rows[rows["shard"] < 0].iloc[0], rows[rows["shard"] >= 0].sort_values("shard")
        place, times = (widened(head[c], int(head["entries"])) for c in ("place", "times"))
        holders = widened(head["holders"], head["size"])
        n_words, known = np.frombuffer(head["n_words"], np.int64), np.frombuffer(head["known"], bool)
        single = np.repeat(np.unpackbits(np.frombuffer(head["keys"], np.uint8), count=head["size"]).astype(bool), holders)
        everywhere, wanted = (np.repeat(np.concatenate([np.zeros(0, np.int64), *map(widened, sums[c], sums["size"])]), holders)
                              for c in ("everywhere", "wanted"))
        own = np.where(single, 0, times)
        more = np.where(single, SMOOTHING, flat)
        loss = np.log(everywhere - own + more) - np.log(wanted - own * np.frombuffer(head["target"], bool)[place] + more)
        total = np.bincount(place, np.where(single, -loss, loss) * times, len(n_words))
        ids = pd.array(np.frombuffer(head["doc_ids"], np.int64), "Int64")
        ids[~known] = pd.NA
        return pd.DataFrame({"doc_id": ids, "n_words": n_words, "score": total / np.maximum(n_words, 1)})

    return (read.mapInPandas(packed, PACKED).groupBy("shard").applyInPandas(totals, PACKED)
            .groupBy("block").applyInPandas(scored, "doc_id long, n_words long, score double"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much more every document of the folder resembles those labelled as good than the whole corpus."""
    good = table(spark, source_dir, "labels").where("quality = 1").select("doc_id")
    return cross_entropy_difference(table(spark, source_dir, "documents"), good)
