"""Find the passages of documents that also stand in a benchmark.

Training documents are indexed shard by shard (a shard is a run of whole texts in one task), and all
windows of consecutive benchmark words are searched in each index. Words that no benchmark item has
can't be part of a match; they end a sequence of the index, and sequences shorter than the shortest
window are left out of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.fm_index import FMIndex
from shiftlens.llm.spans import SpanHashes, Texts, runs, text_chunks, words
from shiftlens.llm.written import written
from shiftlens.sources.tables import read_table

WINDOW_WORDS = 13

#: Benchmark text that is searched at a time.
PART_BYTES = 16 << 20

#: Texts of about this many bytes share an index.
_SHARD_BYTES = 4 << 20
#: Windows that are searched together.
_SEARCHED_WINDOWS = 1 << 16
_FIELDS = "n_words: long, n_hit: long, spans: array<struct<start: long, end: long>>"

#: ASCII letters and digits, and every character beyond ASCII; A-Z become a-z.
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_WORD_BYTES = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


@dataclass(frozen=True)
class BenchmarkWindows:
    """The words of a benchmark as symbols, one item behind the other, and its distinct windows as places in them.

    ``vocabulary`` has the sorted hashes of the words. The items with window ``i`` are
    ``owners[owner_bounds[i]:owner_bounds[i + 1]]``, as places in ``item_ids``.
    """

    vocabulary: np.ndarray
    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owner_bounds: np.ndarray
    owners: np.ndarray
    item_ids: list


@dataclass(frozen=True)
class _Words:
    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray


def benchmark_windows(items: list[tuple[object, str | None]], window_words: int = WINDOW_WORDS) -> BenchmarkWindows:
    """Distinct windows of pairs of item id and text. A shorter item is one window; one without words has none."""
    ids = sorted({item for item, _ in items}, key=lambda item: (item is None, item))
    position = {item: i for i, item in enumerate(ids)}
    hashes = [_words(chunk).hashes for _, text in items for chunk in text_chunks(pa.array([text], pa.string()))]
    sizes = np.array([len(own) for own in hashes], int)
    vocabulary, symbols = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]), return_inverse=True)
    symbols = (symbols + 1).astype(np.int32)
    counts = np.where(sizes > 0, np.maximum(sizes - window_words + 1, 1), 0)
    first = np.repeat(np.cumsum(sizes) - sizes, counts)
    starts = first + np.arange(len(first)) - np.repeat(np.cumsum(counts) - counts, counts)
    lengths = np.repeat(np.minimum(sizes, window_words), counts)
    # Equal windows of several items are searched once.
    keys = SpanHashes(symbols).of(starts, starts + lengths)
    _, kept, which = np.unique(keys, return_index=True, return_inverse=True)
    owners = np.repeat(np.array([position[item] for item, _ in items], int), counts)
    pairs = np.unique(np.stack((which, owners), axis=1), axis=0) if len(which) else np.zeros((0, 2), int)
    bounds = np.searchsorted(pairs[:, 0], np.arange(len(kept) + 1))
    return BenchmarkWindows(vocabulary, symbols, starts[kept], lengths[kept], bounds, pairs[:, 1], ids)


def with_benchmark_hits(documents: DataFrame, benchmark: DataFrame, output: str = "hits", text: str = "text") -> DataFrame:
    """Add column ``output``: what each whole text shares with the benchmark (``item_id``, ``text``).

    Its fields are ``n_words``, ``n_hit`` (words inside any shared window), ``spans`` (start and end
    of each shared passage in characters, merged, so that cutting them removes it) and ``item_ids``.
    Null and empty texts have no words and share nothing; so does every text if the benchmark is
    empty. All other columns stay; one already named ``output`` is replaced.

    Every task holds the windows it searches. A benchmark of more than ``PART_BYTES`` is therefore
    searched part by part; what the parts before have found is written and counts together with the
    new passages, so that the result doesn't depend on the parts.
    """
    benchmark = benchmark.select("item_id", F.col("text").cast("string").alias("text"))
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = size // PART_BYTES + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts))
    item = f"array<{benchmark.schema['item_id'].dataType.simpleString()}>"
    found = documents.withColumn(output, F.lit(None).cast(f"struct<{_FIELDS}, item_ids: {item}>"))
    for number in range(n_parts):
        windows = benchmark_windows([tuple(row) for row in benchmark.where(part == number).collect()])
        found = found.withColumn(output, _search(windows, item)(F.col(text).cast("string"), F.col(output)))
        if number < n_parts - 1:
            found = written(found, "benchmark-hits")
    return found


def _search(windows: BenchmarkWindows, item: str) -> Callable[..., Column]:
    @F.arrow_udf(f"struct<{_FIELDS}, item_ids: {item}>")
    def hits(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, earlier in batches:
            found, first = [], 0
            for shard in text_chunks(texts, _SHARD_BYTES):
                found.append(_hits(shard, windows, earlier.slice(first, len(shard))))
                first += len(shard)
            yield pa.concat_arrays(found) if found else earlier

    # Nondeterministic keeps the planner from searching a text again for each field that is read.
    return hits.asNondeterministic()


def is_contaminated(hits: str = "hits") -> Column:
    """True where shared passages make up a twentieth of the words or more."""
    return (F.col(f"{hits}.n_hit") > 0) & (20 * F.col(f"{hits}.n_hit") >= F.col(f"{hits}.n_words"))


def benchmark_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much of it stands in the benchmark, and in which items.

    Columns doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted item ids), contaminated, spans.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_benchmark_hits(documents, read_table(spark, tables_dir, "benchmark"))
    names = F.array_sort(F.transform("hits.item_ids", lambda item: item.cast("string")))
    return found.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "hits.spans",
    )


def _words(texts: Texts) -> _Words:
    lowered = Texts(_LOWER[texts.data], texts.offsets)
    starts, ends, text = words(lowered, _WORD_BYTES)
    return _Words(lowered, starts, ends, text, SpanHashes(lowered.data).of(starts, ends))


def _hits(texts: Texts, benchmark: BenchmarkWindows, earlier: pa.StructArray) -> pa.StructArray:
    """Index the texts and search all windows in them; passages and items of ``earlier`` hits stay."""
    found = _words(texts)
    covered, pairs = _covered_words(found, benchmark)
    known = earlier.field("spans").flatten()
    characters = np.zeros(1, int)
    if covered.any() or len(known):
        characters = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))
    if len(known):
        begin = characters[texts.offsets[pc.list_parent_indices(earlier.field("spans")).to_numpy()]]
        places = characters[found.starts]
        first, last = (np.searchsorted(places, begin + known.field(edge).to_numpy()) for edge in ("start", "end"))
        covered |= np.cumsum(np.bincount(first, minlength=len(covered) + 1) - np.bincount(last, minlength=len(covered) + 1))[:-1] > 0
    bounds = np.searchsorted(found.text, np.arange(len(texts) + 1))
    inside = np.concatenate(([0], np.cumsum(covered)))
    # A passage ends with its text, even if the next text begins with one.
    firsts = covered & np.append(True, ~covered[:-1] | (found.text[1:] != found.text[:-1]))[: len(covered)]
    lasts = covered & np.append(~covered[1:] | (found.text[1:] != found.text[:-1]), True)[: len(covered)]
    owner = found.text[firsts]
    begin = characters[texts.offsets[owner]]
    spans = [pa.array(characters[edge] - begin, pa.int64()) for edge in (found.starts[firsts], found.ends[lasts])]
    span_bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    columns = [
        pa.array(np.diff(bounds), pa.int64()),
        pa.array(np.diff(inside[bounds]), pa.int64()),
        pa.ListArray.from_arrays(span_bounds, pa.StructArray.from_arrays(spans, ["start", "end"])),
        _with_items(earlier.field("item_ids"), pairs, benchmark.item_ids),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_hit", "spans", "item_ids"])


def _with_items(earlier: pa.ListArray, pairs: np.ndarray, item_ids: list) -> pa.ListArray:
    """The items of each text with those of ``pairs`` (text and place in ``item_ids``), each once and sorted."""
    rows = np.append(pc.list_parent_indices(earlier).to_numpy(), pairs[:, 0])
    new = pa.array([item_ids[i] for i in pairs[:, 1]], earlier.type.value_type)
    items = pa.table({"row": rows, "item": pa.concat_arrays([earlier.flatten(), new])})
    items = items.group_by(["row", "item"]).aggregate([]).sort_by([("row", "ascending"), ("item", "ascending")])
    bounds = np.searchsorted(items["row"].to_numpy(), np.arange(len(earlier) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, items["item"].combine_chunks())


def _covered_words(found: _Words, benchmark: BenchmarkWindows) -> tuple[np.ndarray, np.ndarray]:
    """Which words lie inside an occurrence of a window, and the pairs of text and item that share one."""
    covered, nothing = np.zeros(len(found.starts), bool), np.zeros((0, 2), int)
    if not len(benchmark.lengths) or not len(covered):
        return covered, nothing
    place = np.minimum(np.searchsorted(benchmark.vocabulary, found.hashes), len(benchmark.vocabulary) - 1)
    known = benchmark.vocabulary[place] == found.hashes
    # One place more after each text, so that no sequence goes on in the next text.
    shifted = np.arange(len(covered)) + found.text
    symbols = np.zeros(len(covered) + len(found.texts) + 1, np.int64)
    symbols[shifted[known]] = place[known] + 1
    starts, ends = runs(symbols > 0)
    long_enough = ends - starts >= benchmark.lengths.min()
    starts, ends = starts[long_enough], ends[long_enough] + 1
    if not len(starts):
        return covered, nothing
    places = _ranges(starts, ends)
    index = FMIndex(symbols[places])
    change, pairs, width = np.zeros(len(covered) + 1, np.int64), [nothing], int(benchmark.lengths.max())
    for first in range(0, len(benchmark.starts), _SEARCHED_WINDOWS):
        lengths = benchmark.lengths[first : first + _SEARCHED_WINDOWS]
        ends = benchmark.starts[first : first + _SEARCHED_WINDOWS] + lengths
        # A shorter window stands at the right, behind words that aren't searched.
        phrases = benchmark.symbols[np.maximum(ends[:, None] - np.arange(width, 0, -1), 0)].astype(np.int64)
        low, high = index.search(phrases, lengths)
        window = np.repeat(np.arange(len(lengths)), high - low)
        word = np.searchsorted(shifted, places[index.locate(_ranges(low, high))])
        change += np.bincount(word, minlength=len(change)) - np.bincount(word + lengths[window], minlength=len(change))
        text, window = np.unique(np.stack((found.text[word], window + first), axis=1), axis=0).T
        begin, end = benchmark.owner_bounds[window], benchmark.owner_bounds[window + 1]
        own = np.stack((np.repeat(text, end - begin), benchmark.owners[_ranges(begin, end)]), axis=1)
        pairs.append(np.unique(own, axis=0))
    return np.cumsum(change)[:-1] > 0, np.concatenate(pairs)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start up to its end, one range behind the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
