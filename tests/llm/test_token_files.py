"""Token files: exact round trips of ids, texts and positions."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ferry.llm import repair, token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 4), max_size=400), st.integers(0, 40))
def test_grammar_round_trip(ids, repeats):
    ids = np.array(ids * repeats, np.uint32)
    symbols, grammar = repair.compress(ids, 5, 0)
    assert np.array_equal(repair.expand(symbols, grammar), ids)
    flat, starts = grammar.expansions()
    assert len(flat) == grammar.lengths.sum() and 0 not in flat
    assert not len(ids) or (symbols == 0).sum() == (ids == 0).sum()


def test_repeated_phrases_shrink():
    phrase = np.random.default_rng(1).integers(1, 50000, 500)
    symbols, grammar = repair.compress(np.tile(phrase, 200), 50257, 0)
    assert len(symbols) + 2 * len(grammar.rules) < 20000 and symbols.max() < 1 << 16


@pytest.mark.parametrize("text", [
    "", " ", "a", " a", "a ", "a  b", "a   b", "a \n b", "a\n b", "a \nb", "it's we'll", "x!! y! z", "tab\t b", "é ü\u00a0 ñ \u2003x",
    "a <|endoftext|> b<|endoftext|>c", "12 34,5 ... ???", "😀 😀 word", "end.\nNext one", "\u1680 a \x1f b"])
def test_pieces_give_the_ids_of_the_whole_text(text):
    whole = Tokenizer.from_file(FILE).encode(text, add_special_tokens=False).ids
    with open(FILE, encoding="utf-8") as f:
        assert np.frombuffer(next(token_files.encoder(f.read()).encode([text])), "<u4").tolist() == whole


def test_pieces_with_any_character_next_to_letters_give_the_ids_of_the_whole_text():
    texts = [f"x a{c} b{c}c d.{c} e\n{c}f g\nh{c}" for c in map(chr, [*range(0xD800), *range(0xE000, 0x10FFFF, 37)])]
    whole = Tokenizer.from_file(FILE).encode_batch_fast(texts, add_special_tokens=False)
    with open(FILE, encoding="utf-8") as f:
        for ids, encoding in zip(token_files.Encoder(f.read()).encode(texts), whole, strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == encoding.ids


def test_pieces_share_the_ids_of_their_word(monkeypatch):
    with open(FILE, encoding="utf-8") as f:
        encoder = token_files.Encoder(f.read())
    encoded = []
    word_ids = encoder._word_ids
    monkeypatch.setattr(encoder, "_word_ids", lambda word, *before: encoded.append(word) or word_ids(word, *before))
    list(encoder.encode(["the riverbank, riverbank. riverbank!", "a riverbank; riverbank"]))
    assert encoded.count("riverbank") == 1


def test_files_round_trip(spark, sf001, scratch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    more = spark.createDataFrame([(None, "no id"), (10**6, None), (10**6 + 1, ""), (10**6 + 2, "same ! id"), (10**6 + 2, "same ! id"),
                                  (10**6 + 3, "long " * 200000)], docs.schema)
    rows = sorted(docs.union(more).collect(), key=lambda r: (-1 if r.doc_id is None else r.doc_id))
    path = os.path.join(scratch, "token-files")
    token_files.write_tokens(docs.union(more).selectExpr("*", "1 part", "'x' tokens").repartition(5), path, FILE, shard_tokens=20000)
    got = sorted(token_files.token_digests(spark, path).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(FILE), 0
    for row, r in zip(rows, got, strict=True):
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (row.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    shard = spark.read.parquet(path).where("size(doc_ids) > 3").first().asDict()
    one, = token_files.read_documents(shard, [2])
    text = next(r.text for r in rows if r.doc_id == shard["doc_ids"][2])
    assert one.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_empty_table(spark):
    assert token_files.tokenized(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0


@pytest.mark.parametrize("first", [50_257, 200_000])
def test_compression_is_exact_for_narrow_and_wide_ids(first):
    rng = np.random.default_rng(1)
    for ids in ([], [5], [0] * 50, [7] * 501, rng.integers(0, 9, 9999), np.tile([first - 1, first - 2, 3], 99)):
        ids = np.asarray(ids, "<u4")
        symbols, grammar = repair.compress(ids, first, 0)
        assert np.array_equal(repair.expand(symbols, grammar), ids)
        assert (symbols == 0).sum() == (ids == 0).sum()
