"""Near-duplicate documents by SimHash.

A text's fingerprint has a bit for each bit position that is set in most hashes of its shingles, so
similar texts differ in few bits. To find all fingerprints within a few bits of each other, a
fingerprint is embedded as the number of set bits in each two-bit segment. The Manhattan distance
of two such points never exceeds the number of differing bits, so a range join of the points finds
every pair, and the exact bit distance then decides.

The range join uses a grid. The coordinates are divided into blocks, a few more than the distance
allowed. Points within that distance have equal coordinates in several whole blocks, so they share
a cell of the grid that those blocks span. Cells with very many points are divided again by the
same rule on the coordinates that are still free.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.components import connected_components
from shiftlens.llm.written import written
from shiftlens.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4

#: Blocks of equal coordinates that make a cell. More of them make smaller cells, and more cells for each point.
_EQUAL_BLOCKS = 3
_SEGMENTS = 32
#: One bit in each segment: the low one.
_LOW_BITS = 0x5555555555555555
#: Cells with more points than this are divided again.
_CELL_POINTS = 20_000
#: In cells of up to this many points all pairs are compared at once.
_SMALL_CELL = 24
_SHINGLES_AT_ONCE = 1 << 16
#: A component's fingerprints are dealt into so many parts at most, which learn its smallest id separately.
_PARTS = 1024


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of a whole text; 0 if it has no words.

    Words are separated by ASCII white space and A-Z count as a-z. A text with fewer words than a
    shingle is one shingle.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(len(found) - shingle_words + 1, 1)
    spans = zip(starts[:count].tolist(), ends[min(shingle_words, len(found)) - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, np.int64)
    for first in range(0, count, _SHINGLES_AT_ONCE):
        size = min(_SHINGLES_AT_ONCE, count - first)
        hashes = np.fromiter((digest(joined[a:b], 42) for (a, b), _ in zip(spans, range(size))), np.uint64, size)
        set_bits += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > count, bitorder="little").view(np.uint64)[0])


def with_simhash(documents: DataFrame, output: str = "simhash", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add column ``output``, the fingerprint of each whole text as a long; a null text counts as empty."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = np.fromiter((simhash(value.as_py(), shingle_words) for value in batch), np.uint64, len(batch))
            yield pa.array(found.view(np.int64))

    return documents.withColumn(output, fingerprints.asNondeterministic()(F.col(text).cast("string")))


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``simhash``) that connect all within ``max_bits`` bits.

    Fingerprints that close to each other are always connected, though not each pair has a link of its own.
    """
    points = fingerprints.select("simhash").where("simhash is not null").distinct()
    masks = F.array(*(F.lit(mask) for mask in _cell_masks(0, max_bits)))
    cells, links = points.select("simhash", F.explode(masks).alias("mask")), None
    while True:
        # A cell is a choice of segments (the mask) and the bit counts in them.
        cells = cells.withColumn("cell", _bit_counts("simhash").bitwiseAND(F.col("mask")))
        cells = cells.repartition("mask", "cell").sortWithinPartitions("mask", "cell")
        found = written(cells.mapInArrow(_links_in_cells(max_bits, _CELL_POINTS), "a long, b long, mask long"), "near-links")
        own = found.where("mask is null").select("a", "b")
        links = own if links is None else links.union(own)
        cells = found.where("mask is not null").select(F.col("a").alias("simhash"), "mask")
        if cells.isEmpty():
            return links


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", max_bits: int = MAX_BITS) -> DataFrame:
    """Add ``component_id`` to documents with a ``simhash``: the smallest id reachable over links of up to ``max_bits`` bits.

    Equal fingerprints always belong together. Null ids are kept and never the smallest, unless a
    component has no other.
    """
    own = documents.groupBy("simhash").agg(F.min(id_column).alias("_smallest"))
    roots = connected_components(near_links(own, max_bits)).withColumnsRenamed({"node": "simhash", "root": "_root"})
    own = own.join(roots, "simhash", "left").withColumn("_root", F.coalesce("_root", "simhash"))
    own = own.withColumn("_part", F.pmod(F.xxhash64("simhash"), F.lit(_PARTS)))
    parts = own.groupBy("_root", "_part").agg(F.min("_smallest").alias("_smallest"))
    smallest = parts.groupBy("_root").agg(F.min("_smallest").alias("component_id"), F.collect_list("_part").alias("_parts"))
    smallest = smallest.select("_root", F.explode("_parts").alias("_part"), "component_id")
    components = own.join(smallest, ["_root", "_part"]).select("simhash", "component_id")
    return documents.drop("component_id").join(components, "simhash", "left")


def near_duplicate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and its near-duplicate component (doc_id, fingerprint, component_id)."""
    documents = with_simhash(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "simhash")
    found = near_duplicates(written(documents, "simhash"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def _bit_counts(column: str) -> Column:
    """Number of set bits in each two-bit segment, in the place of the segment."""
    low = F.col(column).bitwiseAND(F.lit(_LOW_BITS))
    high = F.shiftrightunsigned(column, 1).bitwiseAND(F.lit(_LOW_BITS))
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))


def _cell_masks(agreed: int, max_bits: int) -> list[int]:
    """Masks of segments that points within ``max_bits`` may agree in, besides those of ``agreed``.

    Among ``max_bits + 3`` blocks of the free segments at least three have no difference, so every
    choice of three blocks makes a mask. Returns none if too few segments are free.
    """
    free = [i for i in range(_SEGMENTS) if not agreed >> 2 * i & 3]
    blocks = max_bits + _EQUAL_BLOCKS
    if len(free) < blocks:
        return []
    masks = [sum(3 << 2 * i for i in free[block::blocks]) for block in range(blocks)]
    # A long's sign is its highest bit; without it ``agreed`` counts as 64 bits like the others.
    chosen = ((agreed | sum(three)) & (1 << 64) - 1 for three in combinations(masks, _EQUAL_BLOCKS))
    return [mask - (mask >> 63 << 64) for mask in chosen]


def _links_in_cells(max_bits: int, cell_points: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Link the points of every cell; rows come sorted by cell. Points of an overfull cell go on to smaller cells."""

    def batch(a: np.ndarray, b: np.ndarray | None, mask: int | None = None) -> pa.RecordBatch:
        nulls = pa.nulls(len(a), pa.int64())
        columns = [pa.array(a), nulls if b is None else pa.array(b), nulls if mask is None else pa.array(np.full(len(a), mask))]
        return pa.RecordBatch.from_arrays(columns, ["a", "b", "mask"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, points, overfull in _runs_of_cells(batches, max_bits, cell_points):
            if not len(points):
                continue
            if overfull:
                for mask in _cell_masks(int(keys[0, 0]), max_bits):
                    yield batch(points, None, mask)
                continue
            bounds = np.concatenate(([0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, [len(points)]))
            sizes = np.diff(bounds)
            cell = np.repeat(np.where(sizes <= _SMALL_CELL, np.arange(len(sizes)), -1), sizes)
            for apart in range(1, min(_SMALL_CELL, len(points))):
                first = np.flatnonzero((cell[apart:] == cell[:-apart]) & (cell[apart:] >= 0))
                first = first[_differing_bits(points[first], points[first + apart]) <= max_bits]
                if len(first):
                    yield batch(points[first], points[first + apart])
            for i in np.flatnonzero(sizes > _SMALL_CELL):
                yield batch(*_spanning_links(points[bounds[i] : bounds[i + 1]], max_bits))

    return link


def _runs_of_cells(batches: Iterator[pa.RecordBatch], max_bits: int, cell_points: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Keys and points of whole cells, many at a time, and those of overfull cells piece by piece.

    A cell is overfull if it has more than ``cell_points`` points and can still be divided.
    """
    kept, dividing = np.zeros((3, 0), np.int64), None
    for rows in _and_end(batches):
        if rows is not None:
            kept = np.concatenate((kept, [rows[name].to_numpy() for name in ("mask", "cell", "simhash")]), axis=1)
        if dividing is not None:
            more = int((kept[:2] == dividing).all(axis=0).sum())
            yield kept[:2, :more], kept[2, :more], True
            kept = kept[:, more:]
        if not kept.size:
            continue
        dividing = None
        starts = np.concatenate(([0], np.flatnonzero((kept[:2, 1:] != kept[:2, :-1]).any(axis=0)) + 1))
        sizes = np.diff(np.append(starts, kept.shape[1]))
        done = 0
        for i in np.flatnonzero(sizes > cell_points):
            start, end = int(starts[i]), int(starts[i] + sizes[i])
            if _cell_masks(int(kept[0, start]), max_bits):
                yield kept[:2, done:start], kept[2, done:start], False
                yield kept[:2, start:end], kept[2, start:end], True
                done = end
                if end == kept.shape[1]:
                    dividing = kept[:2, start : start + 1]
        # The last cell may go on in the next batch.
        whole = kept.shape[1] if rows is None else max(int(starts[-1]), done)
        yield kept[:2, done:whole], kept[2, done:whole], False
        kept = kept[:, whole:]


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def _spanning_links(points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what all pairs within ``max_bits`` would: each point takes up its unlinked neighbours once."""
    a, b, rest, waiting = [], [], points, []
    while len(rest):
        if not waiting:
            waiting, rest = [rest[:1]], rest[1:]
        for point in waiting.pop():
            near = _differing_bits(rest, point) <= max_bits
            if near.any():
                a.append(np.full(near.sum(), point))
                b.append(rest[near])
                waiting.append(rest[near])
                rest = rest[~near]
    none = [np.zeros(0, np.int64)]
    return np.concatenate(a or none), np.concatenate(b or none)
