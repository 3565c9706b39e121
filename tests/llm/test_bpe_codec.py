"""Streamed token ids against the tokenizers library, on texts made up for the test."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cadenza.llm import bpe_codec, queries

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "   x", "it's 're 'r", "a\n\n b \t", "naïve 中文 \U0001f600 é", "<|endoftext|>",
       "!<|endoftext|> b<|endo", "a" * 5000, " " * 3000 + "x", "-" * 3000 + "é", "1" * 2500, "\n " * 2000]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe_codec.Vocabulary(PATH)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_lookahead_of_a_chain_of_merges():
    # "ab" + "c" undoes nothing, but in "xab" a following "c" frees "x": b, then a, then x.
    assert bpe_codec.sufficient_lookahead([(b"b", b"c")]) == 1
    assert bpe_codec.sufficient_lookahead([(b"b", b"c"), (b"a", b"b"), (b"x", b"a")]) == 3
    assert bpe_codec.sufficient_lookahead([]) == 0


@pytest.mark.parametrize("slice_size", [1, 7, 1000])
def test_slices_give_the_ids_of_the_whole_text(monkeypatch, vocabulary, library, slice_size):
    monkeypatch.setattr(bpe_codec, "SLICE", slice_size)
    monkeypatch.setattr(bpe_codec, "LONG_PIECE", 8)
    draw = random.Random(slice_size)
    known = [t for t in vocabulary.bytes.values() if len(t) > 3]
    joined = ["".join(draw.choices("ab '\n ré1!中st", k=60)) for _ in range(100)]
    joined += [b"".join(draw.choices(known, k=90)).decode("utf-8", "ignore").replace(" ", "")
               for _ in range(40)]
    for text in ODD + joined:
        expected = library.encode(text or "", add_special_tokens=False).ids
        ids = bpe_codec.encode_text(text, vocabulary)
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert bpe_codec.decode_ids(ids, vocabulary) == (text or "")


def test_a_long_piece_keeps_little_in_memory(vocabulary):
    encoder = bpe_codec.Encoder(vocabulary)
    for _ in range(50):
        encoder.feed("abcdefghij" * 200)
        assert len(encoder.rest) + len(encoder.pending) <= 2000 + vocabulary.window


def test_any_ids_decode_as_in_the_library(vocabulary, library):
    draw = random.Random(5)
    for _ in range(200):
        ids = [draw.randrange(50_300) for _ in range(20)]  # some beyond the vocabulary
        packed = np.array(ids, "<u4").tobytes()
        assert bpe_codec.decode_ids(packed, vocabulary) == library.decode(
            ids, skip_special_tokens=False)


def test_query_over_odd_documents(spark, tmp_path, library):
    docs = spark.createDataFrame([(i, t, b"old", 1) for i, t in enumerate(ODD + ODD[4:6])],
                                 "doc_id long, text string, ids binary, decoded int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.document_token_ids(spark, str(tmp_path)).collect()
    assert len(rows) == len(ODD) + 2
    for row in rows:
        text = (ODD + ODD[4:6])[row["doc_id"]] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    empty = bpe_codec.decode(bpe_codec.encode(docs.limit(0), PATH), PATH)
    assert empty.count() == 0 and empty.columns == docs.columns
