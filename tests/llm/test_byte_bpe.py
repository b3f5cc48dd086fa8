"""Token ids equal those of an independent encoder of the same vocabulary, and decode to the text."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken

from screenwise.llm import byte_bpe

TEXTS = [
    None, "", " ", "plain words here", "don't  stop\n\n now 'S x", "é́ ǅ 12३4 漢字 😀😀 ퟿", "<|endoftext|> is text",
    "\x00\x1f▁▁    ", "a" * 3000, " " * 500 + "é" * 700, "word " * 5000, "plain words here",
]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_ids_and_round_trip(spark, ranks):
    model = byte_bpe.sentencepiece_model(ranks)
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    rows = byte_bpe.decode(byte_bpe.encode(docs, model), model).orderBy("doc_id").collect()
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    assert len(rows) == len(TEXTS)
    for row, text in zip(rows, TEXTS):
        assert np.frombuffer(row["ids"], "<u4").tolist() == other.encode_ordinary(text or "")
        assert row["n_tokens"] == len(row["ids"]) // 4
        assert bytes(row["decoded"]) == (text or "").encode()


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode(docs, byte_bpe.sentencepiece_model(ranks)).count() == 0


def test_ranks_with_gaps_are_refused():
    with pytest.raises(ValueError):
        byte_bpe.sentencepiece_model({b"a": 0, b"b": 2})
