"""Token counts, token shards and the key index against plain statements of what they do."""

from __future__ import annotations

import gc
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from table_folders import data_dir
from tokenizers import Tokenizer

from salesflow.llm import token_shards
from salesflow.llm.key_index import KeyIndex
from salesflow.llm.token_counts import PieceCounter, byte_level_pieces, token_counts
from salesflow.session import new_work_dir

FORM = "doc_id long, text string, size string, key int"
# made up for the test: null and empty texts, a repeated row, a null id, a very long text and a very long word
ROWS = [
    (3, "the  cat\tsat", "x", 1), (3, "the  cat\tsat", "x", 1), (1, None, "x", 1), (2, "", None, 2), (None, "no id", "x", 1),
    (9, "élan vital it's <|endoftext|> Áb ΣΑΣ", "x", 1), (-5, "word " * 30_000, "x", 1), (7, "ab" * 40_000, "x", 1), (8, " \n\x0b ", "x", 1),
    (10, "HELLO, it's. don'T, <|endoftext|>. <|EndOfText|>, x<|startoftext|>y. H\u0331. \u0130, \u03a3\u039f\u03a3. e\u0301. =\u0338. \u0958, 12.5%, ½. ,,, #", "x", 1),
]


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def greedy(pieces: set[bytes], word: bytes) -> int:
    at = count = 0
    while at < len(word):
        size = next((n for n in range(len(word) - at, 0, -1) if word[at : at + n] in pieces), 0)
        if not size:
            return 1
        at, count = at + size, count + 1
    return count


def test_piece_counter_is_greedy():
    random.seed(5)
    for _ in range(300):
        pieces = {bytes(random.choices(b"abc", k=random.randint(1, 5))) for _ in range(random.randint(1, 12))}
        counter = PieceCounter(pieces)
        for _ in range(40):
            word = bytes(random.choices(b"abcd", weights=[9, 9, 9, 1], k=random.randint(0, 12)))
            assert counter.count(word) == greedy(pieces, word), (pieces, word)


def test_token_counts(spark):
    pieces = set(byte_level_pieces(file("byte_bpe_50k.json")))
    got = token_counts(spark.createDataFrame(ROWS, FORM), file("byte_bpe_50k.json")).collect()
    short = [r for r in ROWS if len(r[1] or "") < 1000]
    want = [(r[0], len(w := (r[1] or "").encode().split()), sum(greedy(pieces, b" " + x) for x in w)) for r in short]
    assert [tuple(r) for r in got if r.doc_id not in (-5, 7)] == want
    assert token_counts(spark.createDataFrame([], FORM), file("byte_bpe_50k.json")).count() == 0


def test_key_index_fills_every_slot_and_rejects_strangers():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 50_000))
    index = KeyIndex.build(keys, np.arange(len(keys)) * 3)
    assert sorted(index._slots(keys)) == list(range(len(keys)))
    assert (index.find(keys) == np.arange(len(keys)) * 3).all()
    assert (index.find(keys + 1)[~np.isin(keys + 1, keys)] == -1).all()
    assert KeyIndex.build(keys[:0], keys[:0]).find(keys[:5]).tolist() == [-1] * 5


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_shards_hold_what_the_tokenizer_gives(spark, name):
    docs, folder = spark.createDataFrame(ROWS, FORM), new_work_dir(spark, "shards")
    token_shards.write_token_shards(docs, folder, file(name), shards=3)
    got = sorted(token_shards.read_token_shards(spark, folder).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(file(name))
    start, want = 0, []
    for doc_id, text in sorted(((r[0], r[1]) for r in ROWS), key=lambda r: (r[0] is not None, r[0])):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r)[:4] for r in got] == want
    assert token_shards.document_ids(spark, folder, 9).tolist() == tokenizer.encode(ROWS[5][1], add_special_tokens=False).ids + [1]
    assert token_shards.document_ids(spark, folder, 4) is None


def test_token_shards_of_real_texts(spark):
    docs, folder = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet"), new_work_dir(spark, "shards")
    token_shards.write_token_shards(docs, folder, file("word_bpe_49k.json"))
    tokenizer = Tokenizer.from_file(file("word_bpe_49k.json"))
    want = {r.doc_id: zlib.crc32(np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for r in docs.collect()}
    assert {r.doc_id: r.ids_crc32 for r in token_shards.read_token_shards(spark, folder).collect()} == want


def test_each_different_word_is_looked_up_once_for_many_texts(monkeypatch):
    asked = []
    known = token_shards._WordIds(file("word_bpe_49k.json"))
    monkeypatch.setattr(known, "learn", asked.extend, raising=True)
    texts = ["The cat sat. The CAT, sat&&&", None, "the cat"] * 500
    want = [np.array(known.tokenizer.encode(text or "", add_special_tokens=False).ids, "<u2").tobytes() for text in texts]
    assert known.of_texts(pa.array(texts)).to_pylist() == want
    assert sorted(filter(None, asked)) == [b"&&&", b",", b".", b"cat", b"sat", b"the"]


def test_a_full_word_table_keeps_the_words_in_use(monkeypatch):
    monkeypatch.setattr(token_shards, "REMEMBERED_WORDS", 3)
    known = token_shards._WordIds(file("word_bpe_49k.json"))
    for text in ("one two", "two three four"):
        ids = known.tokenizer.encode(text, add_special_tokens=False).ids
        assert known.of_texts(pa.array([text])).to_pylist() == [np.array(ids, "<u2").tobytes()]
    assert set(known) == {b"two", b"three", b"four"}


def test_a_large_word_table_takes_little_memory():
    known = token_shards._WordIds(file("word_bpe_49k.json"))
    words = [f"w{i * 7919 % 1_000_003:x}" for i in range(50_000)]  # made up for the test
    tracemalloc.start()
    arrow = pa.total_allocated_bytes()
    known.of_texts(pa.array([" ".join(words)]))
    gc.collect()
    kept = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    tracemalloc.stop()
    assert len(known) == len(words)
    assert kept < 50 * len(words)


def test_words_learned_before_keep_their_ids_beside_new_and_long_ones():
    known = token_shards._WordIds(file("word_bpe_49k.json"))
    # made up for the test; one word is too long to be kept
    for text in ("alpha beta", "gamma alpha " + "xyz" * 40 + " delta beta", "", "delta " + "xyz" * 40):
        ids = known.tokenizer.encode(text, add_special_tokens=False).ids
        assert known.of_texts(pa.array([text])).to_pylist() == [np.array(ids, "<u2").tobytes()]
    assert {*known} - {b""} == {b"alpha", b"beta", b"gamma", b"delta"}


def test_no_documents_give_no_shards(spark):
    folder = new_work_dir(spark, "shards")
    token_shards.write_token_shards(spark.createDataFrame([], FORM), folder, file("word_bpe_49k.json"))
    assert token_shards.read_token_shards(spark, folder).count() == 0
