"""Draw the documents that look most like a target, by the words and word pairs they use.

Every word and every pair of neighbours is a feature that falls into one of a fixed number of buckets
by its CRC-32. A bucket's gain is the log ratio of its share in the target to its share in all
documents, a document's weight the mean gain of its features, and random noise of the Gumbel kind on
top turns picking the highest scores into drawing by weight without replacement.

Most features come from few words. These head words and head pairs are counted over all documents and
given to every task with their checksums ready; only the features of the long tail are worked out
from their bytes. Both ways give the same checksum, so all counts are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlens.llm.spans import Texts, sums_between, text_chunks, words
from shiftlens.llm.written import written
from shiftlens.sources.tables import read_table

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
MIN_WORDS = 20
DRAWN_PERCENT = 25

#: Head words and head pairs that every task holds.
HEAD_WORDS, HEAD_PAIRS = 4096, 16384
#: Head words fit one 64-bit integer, which tells them apart exactly.
_HEAD_BYTES = 8
#: A word or pair is proposed for the head where it has this share of a run of texts, so none with it overall is missed.
_HEAD_SHARE = 1 / 20_000
_CHUNK_BYTES = 1 << 20

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_WORD_BYTES = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def _crc_table() -> np.ndarray:
    """What each byte does to a CRC-32."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()
_CRC_START = np.uint32(0xFFFFFFFF)


@dataclass(frozen=True)
class Head:
    """Frequent words, sorted, with the CRC state behind each, and frequent pairs of them with their buckets.

    A pair is the place of its first word times the number of words, plus the place of its second.
    """

    words: np.ndarray
    states: np.ndarray
    pairs: np.ndarray
    buckets: np.ndarray


def make_head(frequent_words: list[int], frequent_pairs: list[tuple[int, int]], buckets: int = BUCKETS) -> Head:
    """Work out the checksums of words (as 64-bit integers, see ``head_candidates``) and of pairs of these words."""
    keys = np.unique(np.array(frequent_words, np.int64).view(np.uint64))
    letters = keys.astype("<u8").view(np.uint8).reshape(-1, _HEAD_BYTES)
    sizes = (letters > 0).sum(axis=1)
    data = np.append(letters.ravel(), np.zeros(_HEAD_BYTES, np.uint8))
    begins = _HEAD_BYTES * np.arange(len(keys))
    states = _crc_states(data, begins, sizes, np.full(len(keys), _CRC_START))
    pairs = np.array(frequent_pairs, np.int64).reshape(-1, 2).view(np.uint64)
    first, second = (_places(keys, pairs[:, side]) for side in (0, 1))
    known = (first >= 0) & (second >= 0)
    first, second = first[known], second[known]
    joined = _crc_states(data, begins[second], sizes[second], _after_space(states[first]))
    numbers = first * len(keys) + second
    order = np.argsort(numbers)
    return Head(keys, states, numbers[order], (~joined[order] % buckets).astype(np.int64))


def head_candidates(texts: DataFrame, text: str = "text") -> DataFrame:
    """Frequent short words and pairs of them with their counts: ``first``, ``second`` (null for a word), ``n``.

    A word is the 64-bit integer that its bytes make, the first byte lowest.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(0), _CHUNK_BYTES):
                found = _Words(chunk)
                keys, counts = np.unique(found.keys[found.keys > 0], return_counts=True)
                least = max(2, _HEAD_SHARE * len(found.starts))
                keys, counts = keys[counts >= least], counts[counts >= least]
                place = _places(keys, found.keys)
                both = found.goes_on & (place >= 0) & (np.append(place[1:], -1) >= 0)
                pairs, pair_counts = np.unique(place[both] * len(keys) + np.append(place[1:], 0)[both], return_counts=True)
                pairs, pair_counts = pairs[pair_counts >= least], pair_counts[pair_counts >= least]
                size = max(len(keys), 1)
                first = np.concatenate((keys, keys[pairs // size])).view(np.int64)
                second = pa.array(np.concatenate((keys, keys[pairs % size])).view(np.int64), mask=np.arange(len(first)) < len(keys))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(first), second, pa.array(np.concatenate((counts, pair_counts)))], ["first", "second", "n"]
                )

    found = texts.select(F.col(text).cast("string")).mapInArrow(count, "first long, second long, n long")
    return found.groupBy("first", "second").agg(F.sum("n").alias("n"))


def read_head(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> Head:
    """The most frequent words and pairs of all texts, at most ``HEAD_WORDS`` and ``HEAD_PAIRS``."""
    candidates = written(head_candidates(texts, text), "head-words")
    # What few runs of texts proposed is not frequent overall; the rest is bounded by its share.
    total = candidates.where("second is null").agg(F.sum("n")).first()[0] or 0
    candidates = candidates.where(F.col("n") >= _HEAD_SHARE * total)
    order = [F.desc("n"), "first", "second"]
    frequent = candidates.where("second is null").orderBy(*order).limit(HEAD_WORDS).collect()
    pairs = candidates.where("second is not null").orderBy(*order).limit(HEAD_PAIRS).collect()
    return make_head([row["first"] for row in frequent], [(row["first"], row["second"]) for row in pairs], buckets)


def bucket_totals(texts: DataFrame, head: Head, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for chunk in text_chunks(batch.column(0), _CHUNK_BYTES):
                for found in _buckets(_Words(chunk), head, buckets):
                    total += np.bincount(found, minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    found = texts.select(F.col(text).cast("string")).mapInArrow(count, "bucket long, n long")
    totals = np.zeros(buckets, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's share in the target to its share in the source, rounded down.

    Every bucket counts one feature more than it has, so that none is impossible.
    """
    size = len(source)
    in_source, in_target = float(source.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1.0) * in_source / ((s + 1.0) * in_target))) for s, t in zip(source, target)])


def with_target_weight(
    documents: DataFrame, head: Head, gains: np.ndarray, output: str = "target", text: str = "text"
) -> DataFrame:
    """Add column ``output`` with ``n_words``, ``n_features`` and ``weight``, the mean gain of the features, rounded down.

    Null and empty texts have no features and weight 0. All other columns stay; one already named
    ``output`` is replaced.
    """

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [np.zeros((3, 0), np.int64)]
            for chunk in text_chunks(batch, _CHUNK_BYTES):
                found = _Words(chunk)
                singles, pairs = _buckets(found, head, len(gains))
                bounds = np.searchsorted(found.text, np.arange(len(chunk) + 1))
                n_words = np.diff(bounds)
                n_features = n_words + np.maximum(n_words - 1, 0)
                gain = gains[singles]
                gain[found.goes_on] += gains[pairs]
                total = sums_between(gain, bounds).astype(np.int64)
                parts.append(np.stack((n_words, n_features, total // np.maximum(n_features, 1))))
            columns = [pa.array(column) for column in np.concatenate(parts, axis=1)]
            yield pa.StructArray.from_arrays(columns, ["n_words", "n_features", "weight"])

    return documents.withColumn(output, weigh.asNondeterministic()(F.col(text).cast("string")))


def resample(
    documents: DataFrame, target: DataFrame, id_column: str = "doc_id", percent: int = DRAWN_PERCENT, seed: int = 7
) -> DataFrame:
    """Score all documents against the texts of ``target`` and draw ``percent`` of those with 20 words or more.

    Returns the id, ``n_features``, ``weight``, ``score`` and ``rank``: 1, 2, 3 ... from the highest
    score on, smaller ids first among equal ones, and null for documents that are not drawn. The noise
    depends on the id and ``seed`` only, so reruns agree, and rows with the same id share it. An empty
    target prefers rare features; without documents the result is empty.
    """
    documents = documents.select(F.col(id_column).alias("_id"), F.col("text").cast("string").alias("text"))
    head = read_head(documents)
    gains = bucket_gains(bucket_totals(documents, head), bucket_totals(target.select("text"), head))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    found = with_target_weight(documents, head, gains)
    scored = written(
        found.select("_id", "target.*").select("*", (F.col("weight") + noise).alias("score")), "target-scores"
    )
    return _ranked(scored, percent).select(F.col("_id").alias(id_column), "n_features", "weight", "score", "rank")


def resampling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of the documents towards the benchmark's texts (doc_id, n_features, weight, score, rank)."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def _ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Add ``rank`` without bringing all rows together.

    Scores are whole numbers that the noise spreads over thousands of values, so a document's rank is
    the number of higher scores, from a table with one row per score, plus its place among its equals.
    """
    eligible = F.col("n_words") >= MIN_WORDS
    per_score = scored.where(eligible).groupBy("score").count()
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    all_scores = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    places = per_score.select(
        F.col("score").alias("_score"),
        F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("_higher"),
        F.floor(F.sum("count").over(all_scores) * percent / 100).alias("_drawn"),
    )
    reached = scored.join(places.where("_higher < _drawn"), eligible & (F.col("score") == F.col("_score")), "left")
    equals = Window.partitionBy("score", "_higher").orderBy("_id")
    drawn = reached.where("_higher is not null").withColumn("_place", F.col("_higher") + F.row_number().over(equals))
    rest = reached.where("_higher is null").withColumn("_place", F.lit(None).cast("long"))
    return drawn.unionByName(rest).withColumn("rank", F.when(F.col("_place") <= F.col("_drawn"), F.col("_place")))


class _Words:
    """The words of a run of texts, lower-cased."""

    def __init__(self, texts: Texts) -> None:
        self.data = np.append(_LOWER[texts.data], np.zeros(_HEAD_BYTES, np.uint8))
        lowered = Texts(self.data[: len(texts.data)], texts.offsets)
        self.starts, ends, self.text = words(lowered, _WORD_BYTES)
        self.sizes = ends - self.starts
        #: Whether another word of the same text follows.
        self.goes_on = np.append(self.text[1:] == self.text[:-1], False)[: len(self.text)]
        # Eight bytes from each position on; a word's own are kept, and longer words have key 0.
        eight = np.ndarray(len(texts.data) + 1, "<u8", self.data, strides=(1,))
        unused = (8 * (_HEAD_BYTES - np.minimum(self.sizes, _HEAD_BYTES))).astype(np.uint64)
        self.keys = np.where(self.sizes <= _HEAD_BYTES, eight[self.starts] << unused >> unused, np.uint64(0))


def _places(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each value stands in the sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, place, -1)


def _crc_states(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, states: np.ndarray) -> np.ndarray:
    """CRC states after the bytes of each span, from the given states on."""
    order = np.argsort(-sizes, kind="stable")
    states, starts, sizes = states[order], starts[order], sizes[order]
    active, step = len(sizes), 0
    while active := int(np.searchsorted(-sizes[:active], -step, "left")):
        now = states[:active]
        states[:active] = _CRC[(now ^ data[starts[:active] + step]) & 0xFF] ^ now >> np.uint32(8)
        step += 1
    found = np.empty_like(states)
    found[order] = states
    return found


def _after_space(states: np.ndarray) -> np.ndarray:
    return _CRC[(states ^ 0x20) & 0xFF] ^ states >> np.uint32(8)


def _buckets(found: _Words, head: Head, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word, and of every word together with its next one."""
    place = _places(head.words, found.keys)
    states = np.empty(len(place), np.uint32)
    states[place >= 0] = head.states[place[place >= 0]]
    tail = np.flatnonzero(place < 0)
    states[tail] = _crc_states(found.data, found.starts[tail], found.sizes[tail], np.full(len(tail), _CRC_START))
    first = np.flatnonzero(found.goes_on)
    number = np.where((place[first] >= 0) & (place[first + 1] >= 0), place[first] * len(head.words) + place[first + 1], -1)
    known = _places(head.pairs, number)
    pairs = np.empty(len(first), np.int64)
    pairs[known >= 0] = head.buckets[known[known >= 0]]
    tail = first[known < 0]
    joined = _crc_states(found.data, found.starts[tail + 1], found.sizes[tail + 1], _after_space(states[tail]))
    pairs[known < 0] = ~joined % buckets
    return (~states % buckets).astype(np.int64), pairs
