"""Token counts of a byte-pair tokenizer with word ends, from a transducer compiled out of its merges.

The tokenizer splits a lower-cased text into words and merges the bytes of each word. Instead of
merging, a deterministic transducer reads a word byte by byte, and each transition says by how much
the number of tokens changes. It rests on one property of byte-pair encoding: a division into tokens
is the encoder's own exactly if every two neighbours would also stay apart by themselves. So the
last token of every beginning of a word follows from those of shorter beginnings, and a state only
has to remember the beginnings that some longer token could still start from. States are compiled
when a text first needs them and kept for the life of the Python process.

A word's end returns the transducer to its start, so words can be counted in any order. A long text is
read in chunks, which may begin and end inside words. What a chunk does depends on the state it starts
in only up to its first white space, so its map from states to states and counts is kept as that
beginning, the tokens of its inner words, and the end that stays open. Maps of neighbouring chunks
compose, pair by pair, into that of the whole text.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.spans import SpanHashes
from shiftlens.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
#: Documents with more tokens than this don't fit the context they are meant for.
TOKEN_LIMIT = 2048

#: Added to a byte that ends its word.
_END = 256
#: Words and states that a process remembers before it starts anew.
_MAX_KEPT = 4_000_000
_CHUNK_CHARS = 1 << 19
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
#: White space that always parts words: no special token has it, and no sign after it changes it.
_GAP = regex.compile("[ \n]")


class WordTransducer:
    """Counts the tokens of single words; ``merges`` are pairs of byte-level symbols, the first to be merged first."""

    def __init__(self, merges: list[tuple[str, str]]) -> None:
        letters = _byte_letters()
        names = {**{letter: byte for letter, byte in letters.items()}, **{f"{letter}</w>": byte + _END for letter, byte in letters.items()}}
        symbols = [(i,) for i in range(2 * _END)]
        self._merged: dict[tuple[int, int], int] = {}
        self._parts = [(i, i) for i in range(2 * _END)]
        for left, right in merges:
            pair = names[left], names[right]
            self._merged[pair] = names[left + right] = len(symbols)
            self._parts.append(pair)
            symbols.append(symbols[pair[0]] + symbols[pair[1]])
        # Tokens as a tree over their bytes; a node's children are kept under node and byte together.
        self._children: dict[int, int] = {}
        self._token, self._has_children = [-1], [False]
        for token, own in enumerate(symbols):
            node = 0
            for symbol in own:
                self._has_children[node] = True
                if (node << 9 | symbol) not in self._children:
                    self._children[node << 9 | symbol] = len(self._token)
                    self._token.append(-1)
                    self._has_children.append(False)
                node = self._children[node << 9 | symbol]
            self._token[node] = token
        self._apart: dict[tuple[int, int], bool] = {}
        self._forget()

    def count(self, word: bytes) -> int:
        """Number of tokens of a word that isn't empty."""
        state, total, steps = 0, 0, self._steps
        for symbol in word[:-1]:
            state, change = steps.get(state << 9 | symbol) or self._compile(state, symbol)
            total += change
        symbol = word[-1] + _END
        total += (steps.get(state << 9 | symbol) or self._compile(state, symbol))[1]
        if len(steps) > _MAX_KEPT:
            self._forget()
        return total

    def _forget(self) -> None:
        # A beginning that a token may start from: tree node since then, token before it, and tokens so far.
        start = ((0, -1, 0),)
        self._states, self._numbers = [start], {start: 0}
        self._steps: dict[int, tuple[int, int]] = {}

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        going_on, last, total = [], -1, 0
        for node, before, tokens in self._states[state]:
            node = self._children.get(node << 9 | symbol, -1)
            if node < 0:
                continue
            if last < 0 and self._token[node] >= 0 and (before < 0 or self._stay_apart(before, self._token[node])):
                last, total = self._token[node], tokens + 1
            if self._has_children[node]:
                going_on.append((node, before, tokens))
        following = 0
        if symbol < _END:
            found = (*((node, before, tokens - total) for node, before, tokens in going_on), (0, last, 0))
            following = self._numbers.setdefault(found, len(self._states))
            if following == len(self._states):
                self._states.append(found)
        step = self._steps[state << 9 | symbol] = following, total
        return step

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether the encoder leaves two neighbouring tokens as they are.

        Undoes the merges on both sides of the border, the latest first. If the two tokens that then
        meet there have a merge that comes before the one just undone, the encoder would have done it.
        """
        known = self._apart.get((left, right))
        if known is None:
            a, b, latest = left, right, len(self._parts)
            known = True
            while True:
                if self._merged.get((a, b), latest) < latest:
                    known = False
                    break
                undo_left = a > b if min(a, b) >= 2 * _END else a >= 2 * _END
                if max(a, b) < 2 * _END:
                    break
                # A merge to the right of the border comes later than an equal one to its left.
                latest, a, b = (a, self._parts[a][1], b) if undo_left else (b + 1, a, self._parts[b][0])
            self._apart[left, right] = known
        return known


@dataclass(frozen=True)
class ChunkMap:
    """Tokens of a chunk of text for any word that is open before it.

    ``head`` goes on with that word and ``tail`` is open at the end; it is None if the chunk has no
    white space, so that the same word stays open throughout.
    """

    head: str
    tokens: int = 0
    tail: str | None = None


class TokenCounter:
    """Counts the tokens of whole texts as the tokenizer in a file would."""

    def __init__(self, settings: dict) -> None:
        self._words = WordTransducer([tuple(pair) for pair in settings["merges"]])
        self._special = settings["special"]
        self._counts: dict[int, int] = {}

    def counts(self, texts: list[str]) -> np.ndarray:
        totals = np.zeros(len(texts), np.int64)
        cleaned = []
        for i, text in enumerate(texts):
            for special in self._special:
                if special in text:
                    totals[i] += text.count(special)
                    text = text.replace(special, " ")
            # The tokenizer lowers letter by letter, without the other form of sigma at a word's end.
            cleaned.append(text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        lengths = np.array([len(text) + 1 for text in cleaned])
        joined = "\n".join([*cleaned, ""])
        characters = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        starts, ends = _pieces(characters)
        place = np.concatenate(([0], np.cumsum(1 + (characters >= 0x80) + (characters >= 0x800) + (characters >= 0x10000))))
        data = joined.encode()
        first, last = place[starts], place[ends]
        hashes, where, which = np.unique(SpanHashes(np.frombuffer(data, np.uint8)).of(first, last), return_index=True, return_inverse=True)
        found = [self._counts.get(key, 0) for key in hashes.tolist()]
        for i in np.flatnonzero(np.array(found, int) == 0).tolist():
            word = data[first[where[i]] : last[where[i]]]
            found[i] = self._counts[int(hashes[i])] = self._words.count(word)
        if len(self._counts) > _MAX_KEPT:
            self._counts.clear()
        text = np.searchsorted(np.cumsum(lengths), starts, "right")
        return totals + np.bincount(text, np.array(found, float)[which], minlength=len(texts)).astype(np.int64)

    def count_in_chunks(self, text: str, size: int) -> int:
        """Tokens of one text, read ``size`` characters at a time."""
        maps = [self._chunk_map(text[i : i + size]) for i in range(0, len(text), size)]
        while len(maps) > 1:
            maps = self._composed(maps)
        return sum(map(int, self.counts([maps[0].head, maps[0].tail or ""]))) + maps[0].tokens if maps else 0

    def _chunk_map(self, chunk: str) -> ChunkMap:
        first = _GAP.search(chunk)
        if first is None:
            return ChunkMap(chunk)
        last = max(map(chunk.rfind, " \n"))
        return ChunkMap(chunk[: first.start()], int(self.counts([chunk[first.start() : last]])[0]), chunk[last:])

    def _composed(self, maps: list[ChunkMap]) -> list[ChunkMap]:
        """Half as many maps, each of two neighbours; the words that their borders cut are counted together."""
        pairs = list(zip(maps[::2], maps[1::2]))
        between = self.counts([a.tail + b.head if a.tail is not None and b.tail is not None else "" for a, b in pairs])
        found = []
        for (a, b), tokens in zip(pairs, between.tolist()):
            if a.tail is None:
                found.append(ChunkMap(a.head + b.head, b.tokens, b.tail))
            elif b.tail is None:
                found.append(ChunkMap(a.head, a.tokens, a.tail + b.head))
            else:
                found.append(ChunkMap(a.head, a.tokens + tokens + b.tokens, b.tail))
        return found + maps[2 * len(pairs) :]


def read_tokenizer(path: str) -> str:
    """What counting needs of a tokenizer file, as text that tasks can carry: its merges and special tokens."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    special = [token["content"] for token in settings["added_tokens"]]
    return json.dumps({"merges": settings["model"]["merges"], "special": special})


def with_token_count(documents: DataFrame, tokenizer: str, output: str = "n_tokens", text: str = "text") -> DataFrame:
    """Add column ``output``: the number of tokens of each whole text; ``tokenizer`` comes from ``read_tokenizer``.

    Null and empty texts have none. All other columns stay; one already named ``output`` is replaced.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(tokenizer)
        for batch in batches:
            found, run, size = [], [], 0
            for value in batch:
                content = value.as_py() or ""
                if len(content) > _CHUNK_CHARS:
                    found += [counter.counts(run), [counter.count_in_chunks(content, _CHUNK_CHARS)]]
                    run, size = [], 0
                    continue
                run.append(content)
                size += len(content)
                if size >= _CHUNK_CHARS:
                    found.append(counter.counts(run))
                    run, size = [], 0
            yield pa.array(np.concatenate([*found, counter.counts(run)]) if run or found else np.zeros(0, np.int64))

    return documents.withColumn(output, count.asNondeterministic()(F.col(text).cast("string")))


def token_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes and tokens of its text, and whether it exceeds the token limit (doc_id, n_bytes, n_tokens, over_limit).

    The tokenizer's file lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    counted = with_token_count(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


@cache
def _counter(tokenizer: str) -> TokenCounter:
    return TokenCounter(json.loads(tokenizer))


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable bytes of Latin-1 stand for themselves, the others for the letters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {**{chr(byte): byte for byte in printable}, **{chr(0x100 + i): byte for i, byte in enumerate(others)}}


@cache
def _classes() -> np.ndarray:
    """Whether each code point is white space, a letter, a number or something else."""
    classes = np.full(0x110000, _OTHER, np.uint8)
    characters = "".join(chr(i) if not 0xD800 <= i < 0xE000 else "!" for i in range(0x110000))
    for kind, pattern in ((_SPACE, r"\p{White_Space}+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for found in regex.finditer(pattern, characters):
            classes[found.start() : found.end()] = kind
    return classes


def _pieces(characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word: runs of letters, single numbers, runs of other signs, and short endings such as 's."""
    kind = _classes()[characters]
    before = np.append(_SPACE, kind[:-1])[: len(kind)]
    begins = (kind != before) | (kind == _NUMBER)
    padded = np.append(characters, [0, 0, 0])
    quotes = np.flatnonzero((characters == ord("'")) & (before != _OTHER))
    one, two = padded[quotes + 1], padded[quotes + 2]
    short = np.isin(one, [ord(letter) for letter in "stmd"])
    long = np.isin(one << 8 | two, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")]) & (two < 256)
    begins[quotes[short | long] + 1] = False
    begins[quotes[short] + 2] = True
    begins[quotes[long] + 3] = True
    starts = np.flatnonzero(begins & (kind != _SPACE))
    # A word goes on to the next beginning, white space included.
    edges = np.append(np.flatnonzero(begins), len(kind))
    return starts, edges[np.searchsorted(edges, starts, "right")]
