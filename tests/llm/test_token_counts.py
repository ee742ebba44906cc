"""Token counts against the tokenizer's own library, over texts made up for the test."""

import json
import os
import random

import pytest

from shiftlens.llm import token_counts as module
from shiftlens.llm.token_counts import TOKENIZER_FILE, TokenCounter, read_tokenizer, with_token_count

tokenizers = pytest.importorskip("tokenizers")


def test_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    library = tokenizers.Tokenizer.from_file(path)
    chance = random.Random(9)
    texts = [None, "", " \n", "It's they'll WE'RE ''s !'s x'sand 12'3", "a<|endoftext|>b <|startoftext|>", "ΣΑΣ İx é ǅ 漢字 🙂🙂‍", "na" * 40_000]
    texts += ["".join(chance.choices("etaoinshr' dlu!1éß", k=chance.randint(1, 120))) for _ in range(1500)]
    texts += ["".join(chance.choices("the in", k=chance.randint(1, 60))) for _ in range(500)]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    found = with_token_count(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), read_tokenizer(path))
    expected = [len(code.ids) for code in library.encode_batch([text or "" for text in texts], add_special_tokens=False)]
    assert {row.doc_id: row.n_tokens for row in found.collect()} == dict(enumerate(expected))
    assert found.limit(0).collect() == []


def test_texts_read_in_chunks_have_the_same_count(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    library, counter = tokenizers.Tokenizer.from_file(path), TokenCounter(json.loads(read_tokenizer(path)))
    chance = random.Random(4)
    parts = ["the ", "they'll", " e\u0301", "\u0301", "\n", " ", "1", "tokenization", "<|endoftext|>", "\u00a0", "漢字", "=", "Σ"]
    texts = ["".join(chance.choices(parts, k=chance.randint(1, 60))) for _ in range(300)] + ["", " ", "abcdefgh" * 40]
    expected = [len(code.ids) for code in library.encode_batch(texts, add_special_tokens=False)]
    for size in (1, 7, 50):
        assert [counter.count_in_chunks(text, size) for text in texts] == expected
    monkeypatch.setattr(module, "_CHUNK_CHARS", 100)
    found = with_token_count(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), read_tokenizer(path))
    assert {row.doc_id: row.n_tokens for row in found.collect()} == dict(enumerate(expected))
