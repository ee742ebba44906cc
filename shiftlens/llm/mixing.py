"""Mix documents of several sources to a target number of words from each, by entropy balancing.

Every document gets a rate between 0 and the largest number of copies allowed. Among all rates that
meet the word targets, entropy balancing picks the ones closest to an even draw. The solution tilts
the odds of each document exponentially in its size, with one multiplier per source. The multipliers
minimise a convex function, which Newton's method solves; a step needs two sums per source, and Spark
takes them over the numbers of documents by source and size. Rates are then rounded to whole copies,
from the largest documents down, each step making up for the rounding before it. That takes a row per
source and size: a source of W words has documents of at most sqrt(2 W) different sizes.

The driver holds a few numbers per source, and never anything per document.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.written import written
from shiftlens.sources.tables import read_table

MAX_COPIES = 2

#: Documents of one source and size are dealt into so many parts, so that no task ranks all of them.
_PARTS = 32
_MAX_STEPS = 60

#: Weights that the sources take in turn, and the size of the mix as a share of all words.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5


@dataclass
class _Source:
    """Target words and total size of a source, its multiplier, and bounds between which that must lie."""

    name: str | None
    target: float
    size: int
    documents: int
    tilt: float = 0.0
    low: float = -math.inf
    high: float = math.inf


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_targets(sizes: list[int], weights: list[float], total: float, max_copies: int = MAX_COPIES) -> list[float]:
    """Divide ``total`` by weight; no part exceeds ``max_copies`` times its size, and the excess is shared again by weight."""
    targets, unfilled = [0.0] * len(sizes), set(range(len(sizes)))
    while unfilled:
        left = total - sum(targets)
        weight = sum(weights[i] for i in unfilled)
        full = {i for i in unfilled if left * weights[i] / weight >= max_copies * sizes[i]}
        if not full:
            return [left * weights[i] / weight if i in unfilled else target for i, target in enumerate(targets)]
        for i in full:
            targets[i] = float(max_copies * sizes[i])
        unfilled -= full
    return targets


def mix_to_targets(
    documents: DataFrame, targets: dict[str | None, float], id_column: str = "doc_id", max_copies: int = MAX_COPIES
) -> DataFrame:
    """Add ``copies``: how often the mix takes each document.

    ``documents`` has the id, ``source`` and ``size`` in words; ``targets`` gives the words wanted
    by source, where null is a source like any other. A source without a target gives no copies,
    and one that can't meet its target comes as near as it can. Documents of size 0 in a source
    with a target get the even draw's ``max_copies / 2``. Reruns give each id the same copies.
    """
    part = F.pmod(F.xxhash64(id_column), F.lit(_PARTS))
    counts = written(documents.groupBy("source", "size", part.alias("_part")).agg(F.count("*").alias("_n")), "mix-counts")
    totals = counts.groupBy("source").agg(F.sum(F.col("_n") * F.col("size")), F.sum("_n")).collect()
    sources = [_Source(name, targets.get(name, 0.0), size, n) for name, size, n in totals]
    _balance(counts, sources, max_copies)
    by_size = counts.groupBy("source", "size").agg(F.sum("_n").alias("_n"))
    by_size = _with_rates(by_size, sources, max_copies).select("_source", "size", "_n", "_rate")
    whole = by_size.groupBy("_source").applyInPandas(_whole_copies(max_copies), "_source int, size long, _all long, _each long, _extra long")
    # The plan has a row per source, size and part; documents rank within those before they meet it.
    keys = ["_source", "size", "_part"]
    plan = _numbered(counts, sources).select(*keys, "_n").join(whole, ["_source", "size"])
    plan = plan.withColumn("_upto", F.expr("sum(_n) over (partition by _source, size order by _part)"))
    share = "cast(_extra as decimal(19)) * {} div _all"
    plan = plan.select(*keys, "_each", F.expr(f"{share.format('_upto')} - {share.format('(_upto - _n)')}").alias("_more"))
    numbered = _numbered(documents.drop("copies").withColumn("_part", part), sources)
    ranked = numbered.withColumn("_rank", F.expr(f"row_number() over (partition by {', '.join(keys)} order by xxhash64({id_column}), {id_column})"))
    copies = F.col("_each") + (F.col("_rank") <= F.col("_more")).cast("long")
    return ranked.join(plan, keys).withColumn("copies", copies).drop("_source", "_part", "_rank", "_each", "_more")


def document_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the words that a mix of 1.5 times all words takes from it (doc_id, size, source_size, target, taken).

    Sources in code point order, null last, weigh 3, 1, 2 and so on in turn.
    """
    documents = read_table(spark, tables_dir, "documents")
    sizes = written(documents.select("doc_id", "source", word_count("text").alias("size")), "mix-sizes")
    by_source, targets = weighted_targets(sizes)
    rows = [(name, by_source[name], target) for name, target in targets.items()]
    wanted = spark.createDataFrame(rows, "_name string, source_size long, target double")
    mixed = mix_to_targets(sizes, targets).join(F.broadcast(wanted), F.expr("source <=> _name"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def weighted_targets(sizes: DataFrame) -> tuple[dict[str | None, int], dict[str | None, float]]:
    """Words that each source has, and words wanted of it by ``SOURCE_WEIGHTS`` and ``MIX_SHARE``."""
    totals = dict(tuple(row) for row in sizes.groupBy("source").agg(F.sum("size")).collect())
    names = sorted(totals, key=lambda name: (name is None, name or ""))
    weights = [SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i in range(len(names))]
    wanted = share_targets([totals[name] for name in names], weights, MIX_SHARE * sum(totals.values()))
    return totals, dict(zip(names, wanted))


def _balance(counts: DataFrame, sources: list[_Source], max_copies: int) -> None:
    """Find each source's multiplier by Newton's method, kept between the bounds that the steps so far have shown."""
    moving = []
    for source in sources:
        if source.target >= max_copies * source.size or source.target <= 0:
            source.tilt = math.inf if source.target > 0 else -math.inf
        else:
            moving.append(source)
    for _ in range(_MAX_STEPS):
        moving = [source for source in moving if source.high - source.low > 1e-12]
        if not moving:
            return
        words = F.col("_n") * F.col("size") * F.col("_rate")
        slope = words * F.col("_scaled") * (1 - F.col("_rate") / max_copies)
        sums = _with_rates(counts, moving, max_copies).groupBy("_source").agg(F.sum(words), F.sum(slope)).collect()
        for position, taken, steepness in sums:
            source = moving[position]
            if taken < source.target:
                source.low = source.tilt
            else:
                source.high = source.tilt
            if abs(taken - source.target) <= max(0.01, 1e-9 * source.target):
                source.low = source.high = source.tilt
                continue
            step = source.tilt + (source.target - taken) / steepness if steepness > 0 else math.nan
            if not source.low < step < source.high:
                low, high = max(source.low, min(2 * source.tilt, -1.0)), min(source.high, max(2 * source.tilt, 1.0))
                step = (low + high) / 2 if math.isfinite(source.low) and math.isfinite(source.high) else (high if taken < source.target else low)
            source.tilt = step


def _numbered(rows: DataFrame, sources: list[_Source]) -> DataFrame:
    """Rows of the given sources with the source's position, multiplier and mean size."""
    table = [(i, s.name, s.tilt, s.size / max(s.documents, 1)) for i, s in enumerate(sources)]
    known = rows.sparkSession.createDataFrame(table, "_source int, _name string, _tilt double, _mean double")
    return rows.join(F.broadcast(known), F.expr("source <=> _name")).drop("_name")


def _with_rates(counts: DataFrame, sources: list[_Source], max_copies: int) -> DataFrame:
    """Counts of the given sources with ``_rate``, the copies of each document as a fraction."""
    scaled = F.when(F.col("_mean") > 0, F.col("size") / F.col("_mean")).otherwise(0.0)
    power = F.when(F.col("size") > 0, F.exp(-F.col("_tilt") * F.col("_scaled"))).otherwise(1.0)
    rate = F.when(F.col("_tilt") == -math.inf, 0.0).otherwise(max_copies / (1 + power))
    return _numbered(counts, sources).withColumn("_scaled", scaled).withColumn("_rate", rate)


def _whole_copies(max_copies: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Copies for the documents of each size of a source: so many for each, and one more for some."""

    def rounded(counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("size", ascending=False)
        each = np.minimum(np.floor(counts["_rate"]), max_copies).astype(int)
        more, owed = [], 0.0
        for size, n, fraction in zip(counts["size"], counts["_n"], counts["_rate"] - each):
            owed += n * fraction * size
            more.append(min(max(round(owed / size), 0), n if fraction > 0 else 0) if size else 0)
            owed -= more[-1] * size
        return counts.assign(_all=counts["_n"], _each=each, _extra=more)[["_source", "size", "_all", "_each", "_extra"]]

    return rounded
