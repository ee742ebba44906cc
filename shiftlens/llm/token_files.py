"""Turn documents into files of token ids for training, and read them back.

Documents are dealt by ranges of their id and sorted, and each task writes its range as files that
``addressable_codes`` describes. The table of files is written by Spark: it names a file only if the
task that wrote it was committed, so what a lost or repeated task leaves behind is never read.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlens.llm.addressable_codes import TokenFile, write_codes
from shiftlens.llm.written import written
from shiftlens.sources.tables import read_table
from shiftlens.sources.workspace import run_dir

TOKENIZER_FILE = "word_bpe_49k.json"
#: Ends each document.
END_ID = 2
#: A file ends with the document that reaches this many tokens.
FILE_TOKENS = 1 << 23

#: Tokens of whole documents that are read and returned together.
_READ_TOKENS = 1 << 20
#: Pieces of text whose ids a process remembers, and the longest of them.
_MAX_KEPT, _MAX_KEPT_CHARS = 1_000_000, 40
#: Parts pieces; texts hardly ever have this control character.
_MARK = "\x01"
#: A longer text is encoded in stretches that end with a space.
_STRETCH_CHARS = 1 << 20
#: Latin letters up to a space, an ASCII sign other than an apostrophe or the end; or anything else up to a space.
_PIECE = re.compile(r"[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]++(?=[\n -&(-/:-@\[-`{-~]|\Z)|[^ \n]+")


class PieceTokenizer:
    """Encodes each distinct piece of text by the tokenizer's library once.

    Right for tokenizers that drop white space and part words from signs, as no token of theirs
    reaches from one piece into the next.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self._known: dict[str, bytes] = {}
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._mark = self._codes([_MARK])[0].ids

    def encode(self, text: str) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers."""
        found, start = [], 0
        while start < len(text):
            # A stretch without a space goes on to the next one.
            end = start + _STRETCH_CHARS
            end = len(text) if end >= len(text) else text.rfind(" ", start, end) + 1 or text.find(" ", end) + 1 or len(text)
            pieces = _PIECE.findall(text[start:end])
            own = {}
            if new := list(set(pieces).difference(self._known)):
                own = dict(zip(new, self._encode_pieces(new)))
            if own and len(self._known) + len(own) > _MAX_KEPT:
                own |= {piece: self._known[piece] for piece in pieces if piece in self._known}
                self._known = {}
            self._known |= own
            found += map(self._known.__getitem__, pieces)
            for piece in own:
                if len(piece) > _MAX_KEPT_CHARS:
                    del self._known[piece]
            start = end
        return b"".join(found)

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """One call of the library for all pieces, with a mark between them where it has a token of its own."""
        joined = f" {_MARK} ".join(pieces)
        if len(self._mark) != 1 or joined.count(_MARK) != len(pieces) - 1:
            return [np.array(code.ids, "<u4").tobytes() for code in self._codes(pieces)]
        ids = np.array(self._codes([joined])[0].ids, "<u4")
        marks, data = 4 * np.flatnonzero(ids == self._mark[0]), ids.tobytes()
        return [data[start:end] for start, end in zip([0, *(marks + 4).tolist()], [*marks.tolist(), len(data)])]

    def _codes(self, texts: list[str]) -> list:
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)


def write_token_files(
    documents: DataFrame, tokenizer: str, folder: str, id_column: str = "doc_id", text: str = "text", end_id: int = END_ID
) -> DataFrame:
    """Encode every whole text, end it with ``end_id`` and write all ids to ``folder``, in ascending order of the id column.

    ``tokenizer`` is the content of a tokenizer file. Returns the table of files in their order:
    ``path``, ``start`` (tokens in the files before it), ``n_documents`` and ``n_tokens``. A null or
    empty text has only its end. Null ids come first, and rows with the same id stand together in any
    order. Without documents there are no files. Other columns are not read.
    """
    chosen = documents.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text"))
    ordered = chosen.repartitionByRange("id").sortWithinPartitions("id")
    id_type = pa.schema([("id", _arrow_type(chosen))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _tokenizer(tokenizer), TaskContext.get().partitionId()
        system, base = FileSystem.from_uri(folder)
        system.create_dir(base)
        end, number = np.array([end_id], "<u4").tobytes(), 0
        for ids, codes in _file_contents(batches, encoder, end):
            name = f"{task:06d}-{number:06d}-{uuid.uuid4().hex}.tokens"
            sizes = np.array([len(code) // 4 for code in codes], np.int64)
            rows = pa.table({"id": pa.array(ids, id_type.field("id").type), "start": np.cumsum(sizes) - sizes})
            with system.open_output_stream(f"{base}/{name}") as file:
                write_codes(file, np.frombuffer(b"".join(codes), "<u4"), rows)
            yield pa.RecordBatch.from_pydict(
                {"task": [task], "number": [number], "path": [f"{folder}/{name}"], "n_documents": [len(ids)], "n_tokens": [int(sizes.sum())]}
            )
            number += 1

    fields = "task long, number long, path string, n_documents long, n_tokens long"
    files = written(ordered.mapInArrow(write, fields), "token-files")
    # One row for each file, so a single task can add them up.
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("n_tokens").over(before), F.lit(0))
    return files.select("path", start.alias("start"), "n_documents", "n_tokens")


def read_token_files(files: DataFrame, id_type: str = "long") -> DataFrame:
    """All documents of the files: ``id``, ``start`` (tokens of all documents before it) and ``tokens``.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers, the end included.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = FileSystem.from_uri(row["path"])
                with system.open_input_file(path) as opened:
                    yield from _documents(TokenFile(opened), row["start"])

    count = max(files.count(), 1)
    return files.repartition(count).mapInArrow(read, f"id {id_type}, start long, tokens binary")


def token_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents as token files and describe each document from them (doc_id, start, n_tokens, ids_crc32).

    The tokenizer's file lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    files = write_token_files(read_table(spark, tables_dir, "documents"), tokenizer, run_dir(spark, "tokens"))
    return read_token_files(files).select(
        F.col("id").alias("doc_id"),
        "start",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )


@cache
def _tokenizer(definition: str) -> PieceTokenizer:
    return PieceTokenizer(definition)


def _arrow_type(ids: DataFrame) -> pa.DataType:
    return ids.select("id").limit(0).toArrow().schema.field("id").type


def _file_contents(batches: Iterator[pa.RecordBatch], encoder: PieceTokenizer, end: bytes) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and codes of the documents of each file."""
    ids, codes, size = [], [], 0
    for batch in batches:
        for document, text in zip(*batch.columns):
            ids.append(document.as_py())
            codes.append(encoder.encode(text.as_py() or "") + end)
            size += len(codes[-1]) // 4
            if size >= FILE_TOKENS:
                yield ids, codes
                ids, codes, size = [], [], 0
    if ids:
        yield ids, codes


def _documents(file: TokenFile, before: int) -> Iterator[pa.RecordBatch]:
    """The file's documents, about ``_READ_TOKENS`` at a time."""
    ids, starts = file.documents["id"].combine_chunks(), file.documents["start"].to_numpy()
    bounds, first = np.append(starts, len(file)), 0
    while first < len(ids):
        last = max(int(np.searchsorted(bounds, bounds[first] + _READ_TOKENS, "right")) - 1, first + 1)
        tokens = file.read(int(bounds[first]), int(bounds[last])).astype("<u4").tobytes()
        edges = 4 * (bounds[first : last + 1] - bounds[first])
        parts = [tokens[a:b] for a, b in zip(edges[:-1], edges[1:])]
        yield pa.RecordBatch.from_arrays(
            [ids[first:last], pa.array(starts[first:last] + before), pa.array(parts, pa.binary())], ["id", "start", "tokens"]
        )
        first = last
