"""Bounded samples of labelled texts, brought to the driver to fit a small model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_fold(id_column: str, folds: int, fold: int):
    """True where the CRC-32 of the id, written as text, leaves remainder ``fold`` by ``folds``; false for a null id."""
    remainder = F.crc32(F.col(id_column).cast("string").cast("binary")) % folds
    return F.coalesce(remainder == fold, F.lit(False))


def labelled_sample(texts: DataFrame, labels: DataFrame, id_column: str, max_rows: int) -> list[tuple[str, object]]:
    """About ``max_rows`` pairs of text and label at most, the same ones on every run.

    ``texts`` has the id and ``text``; ``labels`` has the id and ``label``. Labels are thinned by
    a hash of the id before any text is read, so the join and the driver only see the sample.
    Rows without a label are left out, a null text counts as empty, and an id that is listed more
    than once counts once, with its smallest label and text.
    """
    labels = labels.where(F.col("label").isNotNull() & F.col(id_column).isNotNull())
    labels = labels.groupBy(F.col(id_column).alias("_id")).agg(F.min("label").alias("_label"))
    grain = 1_000_003
    share = min(1.0, max_rows / max(labels.count(), 1))
    thinned = labels.where(F.pmod(F.xxhash64("_id"), F.lit(grain)) < int(share * grain) + 1)
    # The sample holds about max_rows ids, so it always fits a broadcast.
    chosen = texts.join(F.broadcast(thinned), F.col(id_column) == F.col("_id"))
    rows = chosen.select("_id", F.coalesce("text", F.lit("")).alias("_text"), "_label").collect()
    return [(text, label) for _, text, label in sorted({row[0]: row for row in sorted(rows, reverse=True)}.values())]
