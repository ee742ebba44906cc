"""Document fingerprints by winnowing.

A rolling hash is taken of every run of ``GRAM_CHARS`` characters, and the smallest hash of every
``WINDOW_GRAMS`` consecutive ones is kept, the rightmost if several are equal. Two texts that share a
passage of ``GRAM_CHARS + WINDOW_GRAMS - 1`` characters always share a kept hash, and its position
tells where the passage is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.spans import SpanHashes, mix

GRAM_CHARS = 8
WINDOW_GRAMS = 16

#: Fingerprints leave a task in batches of this many texts, which bounds its memory.
_TEXTS_AT_ONCE = 500
#: Ranges of ids, per shuffle partition, that following documents are looked up in.
_RANGES_PER_PARTITION = 8
_MAX_RANGES = 10_000


def winnow(text: str, gram_chars: int = GRAM_CHARS, window_grams: int = WINDOW_GRAMS) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes of a text and their positions in characters, in order.

    Short texts have smaller windows, so that either half of a text keeps a hash if a run fits in it. A text
    shorter than a run is one run, and an empty text keeps nothing.
    """
    characters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    if not len(characters):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = mix(SpanHashes(characters).grams(min(gram_chars, len(characters))))
    # The low bits hold the distance from the end, so that of equal hashes the rightmost is smallest.
    bits = np.uint64(len(hashes).bit_length())
    smallest = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)[::-1]
    width, window = 1, max(min(window_grams, (len(hashes) - gram_chars + 1) // 2), 1)
    while width < window:
        step = min(width, window - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    kept = smallest[np.append(True, smallest[1:] != smallest[:-1])]
    positions = len(hashes) - 1 - (kept & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    return hashes[positions], positions


def with_fingerprint(
    documents: DataFrame, output: str = "fingerprint", text: str = "text", gram_chars: int = GRAM_CHARS, window_grams: int = WINDOW_GRAMS
) -> DataFrame:
    """Add column ``output``: the kept hashes of each whole text with their positions, in order.

    A null text counts as empty and keeps nothing. All other columns stay; one already named
    ``output`` is replaced.
    """

    @F.arrow_udf("array<struct<hash long, position long>>")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (batch.slice(first, _TEXTS_AT_ONCE) for batch in batches for first in range(0, max(len(batch), 1), _TEXTS_AT_ONCE)):
            found = [winnow(value.as_py() or "", gram_chars, window_grams) for value in texts]
            offsets = np.cumsum([0, *(len(hashes) for hashes, _ in found)]).astype(np.int32)
            hashes = np.concatenate([hashes for hashes, _ in found] or [np.zeros(0, np.uint64)]).view(np.int64)
            positions = np.concatenate([positions for _, positions in found] or [np.zeros(0, np.int64)])
            items = pa.StructArray.from_arrays([pa.array(hashes), pa.array(positions)], ["hash", "position"])
            yield pa.ListArray.from_arrays(offsets, items)

    return documents.withColumn(output, fingerprints.asNondeterministic()(F.col(text).cast("string")))


def likeness(fingerprint: str, other: str) -> Column:
    """Share of common hashes among all of two fingerprints; 1 if both are empty."""
    hashes, others = F.col(f"{fingerprint}.hash"), F.col(f"{other}.hash")
    union = F.size(F.array_union(hashes, others))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(hashes, others)) / union)


def as_text(fingerprint: str) -> Column:
    """The hashes of a fingerprint in order, as 16 hexadecimal digits each."""
    return F.lower(F.array_join(F.transform(f"{fingerprint}.hash", lambda value: F.lpad(F.hex(value), 16, "0")), ""))


def with_next_text(documents: DataFrame, id_column: str = "doc_id", output: str = "next_text", text: str = "text") -> DataFrame:
    """Add column ``output``: the text of the document with the next larger id; after the last comes the first.

    Rows without an id come first, and rows of one id are ordered by a hash of their text. Ids are
    divided into ranges, and the first rows of each range are copied to the end of the one before,
    so every range finds its neighbours by itself.
    """
    least = -(1 << 63)
    key = F.coalesce(F.col(id_column).cast("long"), F.lit(least))
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = min(_RANGES_PER_PARTITION * partitions, _MAX_RANGES)
    quantiles = documents.agg(F.percentile_approx(key, [i / ranges for i in range(ranges)], 10 * ranges)).first()[0]
    # Each quantile is an id that occurs, so it is the first of its range.
    firsts = np.unique(np.array(quantiles or [least], np.int64))

    @F.arrow_udf("array<struct<range: int, copied: int>>")
    def places(keys: pa.Array) -> pa.Array:
        own = np.searchsorted(firsts, keys.to_numpy(zero_copy_only=False), "right") - 1
        is_first = firsts[own] == keys.to_numpy(zero_copy_only=False)
        before = (own - 1) % len(firsts)
        pairs = np.stack((own, before), axis=1)
        used = np.stack((np.ones(len(own), bool), is_first), axis=1)
        copied = np.broadcast_to([0, 1], pairs.shape)
        offsets = np.concatenate(([0], np.cumsum(used.sum(axis=1)))).astype(np.int32)
        items = [pa.array(values[used].astype(np.int32)) for values in (pairs, copied)]
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(items, ["range", "copied"]))

    placed = documents.withColumn("_key", key).withColumn("_place", F.explode(places("_key")))
    order = f"partition by _place.range order by _place.copied, _key, xxhash64({text})"
    following = placed.withColumn(output, F.expr(f"lead({text}) over ({order})"))
    return following.where("_place.copied = 0").drop("_key", "_place")
