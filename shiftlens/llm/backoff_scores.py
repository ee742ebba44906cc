"""How well the other texts of a corpus predict each document, by stupid backoff over word pairs.

A word scores the share of its predecessor's occurrences that it follows. A pair that no other text
has backs off to a fixed fraction of the word's own share. All counts are exact and cover every row
but the scored text and its copies; a word that no other text has counts as if it occurred once.

Texts are dealt into runs by their hash, so copies meet and make one text with a number of copies.
A run asks for each of its words and pairs once. The questions are partitioned by the hash of what
they ask for, the counts of all runs are summed there, and the sums go back to the runs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.spans import SpanHashes, Texts, mix, sums_between, text_chunks, words
from shiftlens.sources.tables import read_table

BACKOFF = 0.4

#: Words and pairs that a partition of the counts gets on average, at most.
_PARTITION_ITEMS = 1 << 21
_RUN_BYTES = 4 << 20
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_WORD_BYTES = np.arange(256) > 0x20


def with_backoff_score(documents: DataFrame, output: str = "score", text: str = "text") -> DataFrame:
    """Add column ``output``: a struct of ``n_words`` and ``log_score``, the logarithms' sum over the words of each whole text.

    Copies of a text are no evidence for it, so equal texts score alike; for other texts each copy
    counts. Null and empty texts have no words and a sum of 0. All other columns stay; one already
    named ``output`` is replaced.
    """
    column = F.coalesce(F.col(text).cast("string"), F.lit(""))
    keyed = documents.withColumn("_key", F.xxhash64(column))
    texts = keyed.select("_key", column.alias("text"))
    n_words, n_bytes = texts.select(F.sum(F.regexp_count("text", F.lit(r"[^\x00-\x20]+"))), F.sum(F.octet_length("text"))).first()
    runs = texts.mapInArrow(_dealt_texts(math.ceil((n_bytes or 1) / _RUN_BYTES)), "run int, key long, text string, copies long")
    partitions = math.ceil(2 * (n_words or 1) / _PARTITION_ITEMS)
    questions = runs.groupBy("run").applyInArrow(_questions(partitions), "part int, run int, items binary, times binary")
    answers = questions.groupBy("part").applyInArrow(_answers, "run int, part int, totals binary")
    scores = runs.groupBy("run").cogroup(answers.groupBy("run")).applyInArrow(_scores(n_words or 0), "_text long, n_words long, log_score double")
    scored = keyed.join(scores.withColumn("_score", F.struct("n_words", "log_score")).select("_text", "_score"), F.col("_key") == F.col("_text"), "left")
    return scored.withColumn(output, F.col("_score")).drop("_key", "_text", "_score")


def backoff_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, the sum of their log scores and its mean, null without words (doc_id, n_words, log_score, mean_score)."""
    scored = with_backoff_score(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    mean = F.when(F.col("score.n_words") > 0, F.col("score.log_score") / F.col("score.n_words"))
    return scored.select("doc_id", "score.n_words", "score.log_score", mean.alias("mean_score"))


def _hashed_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and text of every word, and the bounds of each text's own."""
    lowered = Texts(_LOWER[texts.data], texts.offsets)
    starts, ends, text = words(lowered, _WORD_BYTES)
    return SpanHashes(lowered.data).of(starts, ends), text, np.searchsorted(text, np.arange(len(texts) + 1))


@dataclass(frozen=True)
class _Run:
    """The distinct texts of a run and their words, then pairs: ``items[item]`` is the hash of each, ``owner`` its text."""

    keys: np.ndarray
    copies: np.ndarray
    bounds: np.ndarray
    second: np.ndarray
    items: np.ndarray
    item: np.ndarray
    owner: np.ndarray


def _run_of(rows: pa.Table) -> _Run:
    keys, first, text = np.unique(rows["key"].to_numpy(), return_index=True, return_inverse=True)
    copies = np.bincount(text, rows["copies"].to_numpy(), minlength=len(keys)).astype(np.int64)
    texts = rows["text"].cast(pa.large_string()).combine_chunks().take(pa.array(first))
    found = [_hashed_words(chunk) for chunk in text_chunks(texts)]
    hashes = np.concatenate([hashes for hashes, _, _ in found])
    bounds = np.cumsum(np.concatenate([[0], *(np.diff(bounds) for _, _, bounds in found)]))
    owner = np.repeat(np.arange(len(keys)), np.diff(bounds))
    second = np.flatnonzero(owner[1:] == owner[:-1]) + 1
    pairs = mix(hashes[second - 1] * np.uint64(0x9E3779B97F4A7C15) + hashes[second])
    # 48 bits tell all words and pairs of a corpus apart, and travel in six bytes.
    items, item = np.unique(np.concatenate((hashes, pairs)) >> np.uint64(16), return_inverse=True)
    return _Run(keys, copies, bounds, second, items, item, np.concatenate((owner, owner[second])))


def _dealt_texts(runs: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each text with the run that its hash falls in; copies within a batch make one row."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, first, copies = np.unique(batch["_key"].to_numpy(), return_index=True, return_counts=True)
            run = ((keys.view(np.uint64) >> np.uint64(32)) * np.uint64(runs) >> np.uint64(32)).astype(np.int32)
            columns = [pa.array(run), pa.array(keys), batch["text"].take(pa.array(first)), pa.array(copies)]
            yield pa.RecordBatch.from_arrays(columns, ["run", "key", "text", "copies"])

    return dealt


def _questions(partitions: int) -> Callable[[pa.Table], pa.Table]:
    """What a run has of each word and pair, in one block for each partition, ordered by hash."""

    def questions(rows: pa.Table) -> pa.Table:
        run = _run_of(rows)
        times = np.bincount(run.item, run.copies[run.owner], minlength=len(run.items)).astype(np.int64)
        part = ((run.items >> np.uint64(16)) * np.uint64(partitions) >> np.uint64(32)).astype(np.int32)
        used, first = np.unique(part, return_index=True)
        edges = [*first.tolist(), len(part)]
        # The upper bytes stand apart, as they hardly change from one hash to the next.
        upper, lower = (run.items >> np.uint64(32)).astype(np.uint16), run.items.astype(np.uint32)
        items = [upper[a:b].tobytes() + lower[a:b].tobytes() for a, b in zip(edges, edges[1:])]
        columns = {"items": items, "times": [times[a:b].tobytes() for a, b in zip(edges, edges[1:])]}
        number = pa.array(np.full(len(used), rows["run"][0].as_py(), np.int32))
        return pa.table({"part": used, "run": number} | {name: pa.array(values, pa.binary()) for name, values in columns.items()})

    return questions


def _answers(blocks: pa.Table) -> pa.Table:
    """The sums over all runs, for every word and pair in the order of its block."""
    items, sizes = [], []
    for value in blocks["items"]:
        size = len(value.as_buffer()) // 6
        upper = np.frombuffer(value.as_buffer(), np.uint16, size).astype(np.uint64)
        items.append(upper << np.uint64(32) | np.frombuffer(value.as_buffer(), np.uint32, size, 2 * size))
        sizes.append(size)
    times = np.concatenate([np.frombuffer(value.as_buffer(), np.int64) for value in blocks["times"]])
    _, item = np.unique(np.concatenate(items), return_inverse=True)
    totals = np.bincount(item, times).astype(np.int64)[item]
    found = [own.tobytes() for own in np.split(totals, np.cumsum(sizes)[:-1])]
    return pa.table({"run": blocks["run"], "part": blocks["part"], "totals": pa.array(found, pa.binary())})


def _scores(n_words: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Words and score of each distinct text of a run, from the totals of its words and pairs."""

    def scores(rows: pa.Table, answers: pa.Table) -> pa.Table:
        run = _run_of(rows)
        blocks = answers.sort_by("part")["totals"]
        totals = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(value.as_buffer(), np.int64) for value in blocks)])
        _, entry, times = np.unique(run.item * len(run.keys) + run.owner, return_inverse=True, return_counts=True)
        others = totals[run.item] - times[entry] * run.copies[run.owner]
        length = np.diff(run.bounds)
        word, pair = others[: run.bounds[-1]], others[run.bounds[-1] :]
        all_words = np.maximum(n_words - run.copies * length, 1)
        log_shares = np.log(np.maximum(word, 1) / np.repeat(all_words, length))
        log_shares[run.second] += math.log(BACKOFF)
        known = run.second[pair > 0]
        log_shares[known] = np.log(pair[pair > 0] / word[known - 1])
        return pa.table({"_text": run.keys, "n_words": length, "log_score": sums_between(log_shares, run.bounds)})

    return scores
