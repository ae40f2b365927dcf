"""Token ids of a corpus in compressed shards with random access.

Documents are dealt out by ranges of their id, or taken in the order they come in, encoded, and packed into shards of about a
million ids, each with a grammar of its own.  A file set is a Parquet folder with one
row a shard:

==============  ============================================================================
``part``        place of the id range, ``shard`` place of the shard in it: the order of the corpus
``doc_ids``     the documents of the shard in order; ``symbol_ends`` where each one's symbols end
``tokens``      how many ids the shard has
``first_rule``  the lowest symbol that stands for a rule
``rules``       the pair of each rule, ``lengths`` the number of ids it expands to (32 bits each)
``symbols``     the ids and rule symbols, ``width`` bytes each
==============  ============================================================================

All numbers are little-endian and unsigned.  To read one document, take its part of ``symbols`` and expand it.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ferry.llm.repair import Grammar, compress, expand
from ferry.llm.storage import table
from ferry.session import checkpoint_root

END_ID = 0
SHARD_TOKENS = 1 << 20
# Pieces that a worker remembers at least; it holds up to twice as many.
REMEMBERED = 600_000
# New pieces that are encoded as one text, and characters of texts whose pieces are learnt at once.
TOGETHER = 1000
BLOCK = 1 << 21
# How a byte-level vocabulary writes a space.
SPACE = "\u0120"
# Words of letters below this code point are encoded by themselves.
LETTERS_BELOW = 0x2070
SHARDS = ("part int, shard int, doc_ids array<long>, symbol_ends array<long>, tokens long, first_rule long, "
          "rules binary, lengths binary, width int, symbols binary")


class Encoder:
    """Encodes whole texts, remembering the ids of the pieces between single spaces.

    A byte-level tokenizer starts a new word at a single space between two other characters, so the ids of a
    text are those of its pieces.  Texts with other white space next to a space are encoded whole.

    It also ends a word where its letters end.  So a word with punctuation or a line break after it has the ids of both
    parts, and those of words, which many pieces share, come from the vocabulary's merges directly.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.size = self.tokenizer.get_vocab_size()
        self.starts_word = np.zeros(self.size, bool)
        self.starts_word[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith(SPACE)]] = True
        self.merges = self.tokenizer.model
        self.written, self.word = self._letters()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _letters(self) -> tuple[dict[int, str], re.Pattern]:
        """How the vocabulary writes each letter, and a pattern for the letters that a piece begins with,
        if only punctuation follows them up to its end or a line break.

        Letters are what the tokenizer itself keeps in one word with an "a".  The pattern matches nothing if texts are
        normalized or a special token begins with a letter, as words are then not encoded by themselves.
        """
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        joined = {c: split("a" + chr(c)) for c in range(LETTERS_BELOW)}
        written = {c: words[0][0][1:] for c, words in joined.items() if len(words) == 1}
        special = any(ord(t.content[0]) in written for t in self.tokenizer.get_added_tokens_decoder().values())
        if self.tokenizer.normalizer or special:
            return {}, re.compile("(?!)")
        letters = re.escape("".join(map(chr, written)))
        return written, re.compile(rf"[{letters}]+(?=[^{letters}\w\s{chr(LETTERS_BELOW)}-\U0010ffff]*(?:\n|\Z))")

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, word: str, before: str = SPACE) -> bytes:
        """The ids of a word of letters, after a space unless ``before`` is empty."""
        written = word if word.isascii() else word.translate(self.written)
        return array("I", [t.id for t in self.merges.tokenize(before + written)]).tobytes()

    def _rest_ids(self, rests: set[str]) -> dict[str, bytes]:
        """The ids of what follows the first word of pieces; a word after the first line break is encoded by itself."""
        parts = {}
        for rest in rests:
            line = rest.find("\n") + 1
            word = self.word.match(rest, line) if line else None
            parts[rest] = (rest[:line], word[0], rest[word.end():]) if word else (rest, "", "")
        around = list({part for before, _, after in parts.values() for part in (before, after)})
        ids = dict(zip(around, self._ids(around), strict=True))
        return {rest: ids[before] + self._word_ids(word, "") + ids[after] for rest, (before, word, after) in parts.items()}

    def _piece_ids(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece after a space, from encoding all of them as one text."""
        ids = self._ids([" " + " ".join(pieces)])[0]
        starts = (4 * np.flatnonzero(self.starts_word[np.frombuffer(ids, "<u4")])).tolist()
        if len(starts) != len(pieces):
            return self._ids([" " + p for p in pieces])
        return [ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]

    def _learn(self, missing: list[str]) -> None:
        """Remembers these pieces, from the older memory if they are there."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        known.update((p, older[p]) for p in missing if p in older)
        new = [p for p in missing if p not in older and p and not (p[0].isspace() or p[-1].isspace())]
        begun = [(p, m.end()) for p, m in zip(new, map(self.word.match, new), strict=True) if m]
        for word in {p[:end] for p, end in begun}.difference(known):
            known[word] = older.get(word) or self._word_ids(word)
        rest_ids = self._rest_ids({p[end:] for p, end in begun})
        known.update((p, known[p[:end]] + rest_ids[p[end:]]) for p, end in begun if end < len(p))
        others = [p for p in new if p not in known]
        for at in range(0, len(others), TOGETHER):
            some = others[at:at + TOGETHER]
            known.update(zip(some, self._piece_ids(some), strict=True))

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        """Looks each different piece up once, then puts the ids of all places together."""
        if not texts:
            return
        split = pc.split_pattern(pa.array(texts, pa.string()), " ")
        begins = split.offsets.to_numpy()[:-1]
        coded = split.flatten().dictionary_encode()
        which, pieces = coded.indices.to_numpy(), coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        later = np.ones(len(which), bool)
        later[begins] = False
        used = np.zeros(len(pieces), bool)
        used[which[later]] = True
        found = [*map(self.known.get, pieces)]
        missing = [i for i, f in enumerate(found) if f is None]
        self._learn([pieces[i] for i in missing if used[i]])
        alone = np.ones(len(pieces), bool)
        for i in missing:
            found[i] = self.known.get(pieces[i], b"")
            if not found[i]:
                alone[i] = False
        pool = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        size = sizes[which] * later
        ends = np.cumsum(size)
        ids = pool[np.repeat((np.cumsum(sizes) - sizes)[which] - ends + size, size) + np.arange(ends[-1])].tobytes()
        # A piece that can't stand alone has its whole text encoded.
        whole = np.logical_or.reduceat(later & ~alone[which], begins)
        firsts = [pieces[i] for i in which[begins].tolist()]
        cuts = [*(4 * (ends - size)[begins]).tolist(), len(ids)]
        for i, (text, first, start) in enumerate(zip(texts, firsts, self._ids(firsts), strict=True)):
            apart = whole[i] or len(first) < len(text) and first[-1:].isspace()
            yield self._ids([text])[0] if apart else start + ids[cuts[i]:cuts[i + 1]]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        block: list[str] = []
        size = 0
        for text in texts:
            block.append(text)
            size += len(text)
            if size >= BLOCK:
                yield from self._encode(block)
                block, size = [], 0
        yield from self._encode(block)


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder for each Python worker and tokenizer."""
    return Encoder(definition)


def pack(doc_ids: list, texts: list[bytes], first_rule: int) -> dict:
    """One shard of documents, each given as the bytes of its ids with the end id."""
    ids = np.frombuffer(b"".join(texts), "<u4")
    symbols, grammar = compress(ids, first_rule, END_ID)
    # No rule holds the end id, so symbols and ids have it equally often and in one order.
    ends = np.cumsum([len(t) // 4 for t in texts]) - 1
    place = np.searchsorted(np.flatnonzero(ids == END_ID), ends)
    width = 2 if first_rule + len(grammar.rules) <= 1 << 16 else 4
    return {"doc_ids": doc_ids, "symbol_ends": np.flatnonzero(symbols == END_ID)[place] + 1, "tokens": len(ids),
            "first_rule": first_rule, "rules": grammar.rules.astype("<u4").tobytes(),
            "lengths": grammar.lengths.astype("<u4").tobytes(), "width": width, "symbols": symbols.astype(f"<u{width}").tobytes()}


def read_documents(shard: dict, places: list[int] | None = None) -> Iterator[np.ndarray]:
    """The ids of the documents at these places of a shard, each decoded by itself, or of all of them."""
    rules = np.frombuffer(shard["rules"], "<u4").astype(np.int64).reshape(-1, 2)
    grammar = Grammar(shard["first_rule"], rules, np.frombuffer(shard["lengths"], "<u4").astype(np.int64))
    symbols, flat = np.frombuffer(shard["symbols"], f"<u{shard['width']}"), grammar.expansions()
    ends = shard["symbol_ends"]
    if places is None:
        yield from np.split(expand(symbols, grammar, flat), np.cumsum(grammar.sizes(symbols))[ends[:-1] - 1])
    else:
        for i in places:
            yield expand(symbols[ends[i - 1] if i else 0:ends[i]], grammar, flat)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, shard_tokens: int = SHARD_TOKENS, id_col: str = "doc_id",
                 text_col: str = "text", by_id: bool = True) -> None:
    """Encodes every text of ``docs``, ends it with id 0 and writes the shards in ascending order of id.

    Null and empty texts have the end id alone.  Null ids come first; repeated ids stay next to each other.  Without ``by_id``
    each partition of ``docs`` keeps its rows and their order, so a shuffled corpus stays shuffled.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, part, shard = encoder(definition), TaskContext.get().partitionId(), 0
        ids: list = []
        texts: list[bytes] = []
        size = 0
        for batch in batches:
            encoded = tokens.encode(text or "" for text in batch["text"])
            for doc_id, text_ids in zip(batch["doc_id"].array, encoded, strict=True):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(text_ids + bytes(4))
                size += len(texts[-1]) // 4
                if size >= shard_tokens:
                    yield pd.DataFrame([{"part": part, "shard": shard} | pack(ids, texts, tokens.size)])
                    ids, texts, size, shard = [], [], 0, shard + 1
        if ids:
            yield pd.DataFrame([{"part": part, "shard": shard} | pack(ids, texts, tokens.size)])

    # The text hash splits an id that holds many rows.
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    tie = F.xxhash64("text")
    dealt = rows.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie) if by_id else rows
    dealt.mapInPandas(packed, SHARDS).write.parquet(path)


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """For each document of a file set: ``start`` (ids before it), ``n_tokens`` with the end id, and ``ids_crc32``."""
    files = spark.read.schema(SHARDS).parquet(path)

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch.to_dict("records"):
                sizes, sums = [], []
                for ids in read_documents(shard):
                    sizes.append(len(ids))
                    sums.append(zlib.crc32(ids.tobytes()))
                yield pd.DataFrame({"part": shard["part"], "shard": shard["shard"], "doc_id": pd.array(list(shard["doc_ids"]), "Int64"),
                                    "inside": np.cumsum(sizes) - sizes, "n_tokens": sizes, "ids_crc32": sums})

    rows = files.mapInPandas(decoded, "part int, shard int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    before = lambda order: F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1))
    # One row a part is all that a single task sums up.
    parts = (files.groupBy("part").agg(F.sum("tokens").alias("tokens"))
             .select("part", F.coalesce(before(Window.orderBy("part")), F.lit(0)).alias("part_start")))
    shards = files.select("part", "shard", F.coalesce(before(Window.partitionBy("part").orderBy("shard")), F.lit(0)).alias("shard_start"))
    return (rows.join(shards.join(parts, "part"), ["part", "shard"])
            .select("doc_id", (F.col("part_start") + F.col("shard_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))


def tokenized(docs: DataFrame, tokenizer_file: str | None = None, by_id: bool = True) -> DataFrame:
    """Writes ``docs`` as token files to a new folder of the shared storage and returns what reading them back gives.

    The tokenizer is ``byte_bpe_50k.json`` of the folder that the variable TOKENIZER_DIR names, unless given.  The column
    ``files`` names the folder, which stays.  ``by_id`` is that of ``write_tokens``.
    """
    spark = docs.sparkSession
    path = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), by_id=by_id)
    return token_digests(spark, path).withColumn("files", F.lit(path))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start, length and checksum of the token ids of every document of the folder, read back from its token files."""
    return tokenized(table(spark, source_dir, "documents"))
