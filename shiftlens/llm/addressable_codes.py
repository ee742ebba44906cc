"""A file of token ids in which any token can be read without decoding those before it.

An id is cut into chunks of bits, the lowest first. Level 0 holds the first chunk of every token, and
each further level the next chunk of those tokens whose id goes on; a bitmap beside each level marks
them. To follow a token to the next level, count the marks before it: a directory has that count for
every 512th place, so one short stretch of the bitmap is all that is left to count. Frequent tokens
have small ids in byte-pair vocabularies and end at level 0.

Behind the levels lie the documents, as an Arrow table of their ids and first tokens, and a JSON
footer that tells where everything is; the last eight bytes are the footer's length.
"""

from __future__ import annotations

import json
from functools import cached_property
from typing import BinaryIO

import numpy as np
import pyarrow as pa

#: Bits of a chunk at each level; together they hold any 32-bit id.
CHUNK_BITS = (10, 6, 16)

_RANK_EVERY = 512
#: Values that are packed at once: a multiple of 8, so that each run fills its bytes.
_RUN = 1 << 18


def write_codes(file: BinaryIO, tokens: np.ndarray, documents: pa.Table) -> None:
    """Write ``tokens`` (unsigned 32-bit) level by level; ``documents`` has a column ``start`` beside the ids."""
    levels, position, shift = [], 0, 0

    def put(data: bytes) -> int:
        nonlocal position
        file.write(data)
        position += len(data)
        return position - len(data)

    rest = tokens.astype(np.uint32)
    for bits in CHUNK_BITS:
        shift += bits
        more = rest >> np.uint32(bits) if bits < 32 else np.zeros_like(rest)
        goes_on = more > 0
        level = {"bits": bits, "count": len(rest)}
        level["chunks"] = position
        for first in range(0, len(rest), _RUN):
            put(_packed(rest[first : first + _RUN] & np.uint32((1 << bits) - 1), bits))
        level["marks"] = put(np.packbits(goes_on).tobytes())
        counts = np.add.reduceat(goes_on, np.arange(0, len(rest), _RANK_EVERY), dtype=np.int64) if len(rest) else []
        level["ranks"] = put(np.cumsum(np.append(0, counts)).astype("<u4").tobytes())
        levels.append(level)
        rest = more[goes_on]
        if not len(rest):
            break
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, documents.schema) as writer:
        writer.write_table(documents)
    described = {"levels": levels, "documents": put(sink.getvalue().to_pybytes()), "end": position}
    size = put(json.dumps(described).encode())
    file.write((position - size).to_bytes(8, "little"))


class TokenFile:
    """Reads tokens from an open file with random access (``size``, ``read_at``), a few hundred bytes for a single one."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        end = file.size() - 8
        length = int.from_bytes(file.read_at(8, end), "little")
        self._footer = json.loads(file.read_at(length, end - length))

    def __len__(self) -> int:
        return self._footer["levels"][0]["count"]

    def __getitem__(self, place: int) -> int:
        if not 0 <= place < len(self):
            raise IndexError(place)
        return int(self.read(place, place + 1)[0])

    @cached_property
    def documents(self) -> pa.Table:
        """The documents in order: their id and ``start``, the place of their first token."""
        begin, end = self._footer["documents"], self._footer["end"]
        return pa.ipc.open_stream(self._file.read_at(end - begin, begin)).read_all()

    def read(self, start: int, stop: int) -> np.ndarray:
        """The tokens from ``start`` up to ``stop``."""
        tokens = np.zeros(stop - start, np.uint32)
        open_tokens, shift = np.arange(stop - start), 0
        for level in self._footer["levels"]:
            if not len(open_tokens):
                break
            tokens[open_tokens] |= self._chunks(level, start, stop) << np.uint32(shift)
            block = start // _RANK_EVERY
            marks = self._bits(level["marks"], block * _RANK_EVERY, stop)
            before = int.from_bytes(self._file.read_at(4, level["ranks"] + 4 * block), "little")
            inside = start - block * _RANK_EVERY
            goes_on = marks[inside:] == 1
            open_tokens, shift = open_tokens[goes_on], shift + level["bits"]
            start = before + int(marks[:inside].sum())
            stop = start + len(open_tokens)
        return tokens

    def _chunks(self, level: dict, start: int, stop: int) -> np.ndarray:
        bits, found = level["bits"], []
        for first in range(start, stop, _RUN):
            last = min(first + _RUN, stop)
            digits = self._bits(level["chunks"], first * bits, last * bits).reshape(-1, bits)
            padded = np.zeros((len(digits), 32), np.uint8)
            padded[:, 32 - bits :] = digits
            found.append(np.packbits(padded, axis=1).view(">u4").ravel().astype(np.uint32))
        return np.concatenate(found)

    def _bits(self, offset: int, start: int, stop: int) -> np.ndarray:
        """Bits ``start`` to ``stop`` of the data that begins at byte ``offset``."""
        first = start // 8
        data = np.frombuffer(self._file.read_at(-(-stop // 8) - first, offset + first), np.uint8)
        return np.unpackbits(data)[start - 8 * first : stop - 8 * first]


def _packed(values: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` of each value, one behind the other."""
    digits = np.unpackbits(values.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(digits[:, 32 - bits :]).tobytes()
