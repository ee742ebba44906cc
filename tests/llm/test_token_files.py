"""Token files: exact round trips, single tokens, and the order of documents, over texts made up for the test."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from shiftlens.llm import token_files as module
from shiftlens.llm.addressable_codes import TokenFile, write_codes
from shiftlens.llm.token_files import read_token_files, token_file_job, write_token_files
from shiftlens.sources.workspace import run_dir

tokenizers = pytest.importorskip("tokenizers")


@pytest.mark.parametrize("size, top", [(0, 1), (1, 1 << 10), (5000, 1 << 10), (5000, 1 << 16), (300_000, 49_408), (2000, 1 << 32)])
def test_every_token_can_be_read_by_itself(size, top):
    chance = np.random.default_rng(3)
    tokens = (top ** chance.random(size) - 1).astype(np.uint32)
    sink = pa.BufferOutputStream()
    write_codes(sink, tokens, pa.table({"id": ["a"], "start": [0]}))
    file = TokenFile(pa.BufferReader(sink.getvalue()))
    assert len(file) == size and file.documents.to_pylist() == [{"id": "a", "start": 0}]
    assert (file.read(0, size) == tokens).all()
    for place in chance.integers(0, size, min(size, 300)).tolist():
        assert file[place] == tokens[place]
        stop = min(size, place + 700)
        assert (file.read(place, stop) == tokens[place:stop]).all()
    with pytest.raises(IndexError):
        file[size]


def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], module.TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def test_files_hold_what_the_library_gives(spark, monkeypatch):
    monkeypatch.setattr(module, "_STRETCH_CHARS", 999)
    monkeypatch.setattr(module, "_MAX_KEPT", 150)
    chance = random.Random(4)
    texts = ["", " \n ", "It's  they'll\tWE'RE\n12'3", "a<|endoftext|>b <|startoftext|>", "ΣΑΣ e ́x é 漢字   🙂", "na" * 20_000, "a b " * 50_000, "a\x01b \x01 (c) d.e f's g."]
    texts += ["".join(chance.choices("etaoinshr'   dlu!1éß\n\t\x1d\x85", k=chance.randint(1, 200))) for _ in range(400)]
    rows = [(5 * i - 700, text, "x", "clash") for i, text in enumerate(texts)]
    rows += [(None, "no id", "x", None), (10_000, None, None, None), (10_001, "same", "x", ""), (10_001, "same", "x", "")]
    chance.shuffle(rows)
    documents = spark.createDataFrame(rows, "doc_id long, text string, start string, id string")
    encoder = module.PieceTokenizer(definition())
    library = tokenizers.Tokenizer.from_str(definition())
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    files = write_token_files(documents.repartition(5), definition(), run_dir(spark, "tokens-test"))
    found = sorted(read_token_files(files).collect(), key=lambda row: row.start)

    start = 0
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    assert [row.id for row in found] == [row[0] for row in rows]
    for row, (_, text, *_) in zip(found, rows):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.tokens, "<u4").tolist()) == (start, expected)
        start += len(expected)
    assert files.agg({"n_tokens": "sum"}).first()[0] == start


def test_small_files_text_ids_and_no_documents(spark):
    rows = [(f"d{i:03d}", "one two " * i) for i in range(50)]
    documents = spark.createDataFrame(rows, "name string, body string")
    files = write_token_files(documents, definition(), run_dir(spark, "tokens-test"), "name", "body", end_id=7)
    found = read_token_files(files, "string").orderBy("start").collect()
    assert [(row.id, len(row.tokens) // 4) for row in found] == [(name, 2 * i + 1) for i, (name, _) in enumerate(rows)]
    nothing = write_token_files(documents.limit(0), definition(), run_dir(spark, "tokens-test"), "name", "body")
    assert read_token_files(nothing, "string").collect() == []


def test_a_range_is_cut_into_several_files(monkeypatch):
    monkeypatch.setattr(module, "FILE_TOKENS", 10)
    batch = pa.RecordBatch.from_pydict({"id": list(range(7)), "text": ["a b c"] * 7})
    parts = list(module._file_contents(iter([batch]), module.PieceTokenizer(definition()), b"\2\0\0\0"))
    assert [ids for ids, _ in parts] == [[0, 1, 2], [3, 4, 5], [6]]


def test_job_describes_all_documents(spark, tables_root):
    found = token_file_job(spark, os.path.join(tables_root, "sf0.001")).collect()
    documents = spark.read.parquet(os.path.join(tables_root, "sf0.001", "documents.parquet")).orderBy("doc_id").collect()
    library, start = tokenizers.Tokenizer.from_str(definition()), 0
    for row, document in zip(sorted(found), documents, strict=True):
        ids = np.array([*library.encode(document.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (document.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
