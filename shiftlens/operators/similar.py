"""Matching texts that differ by a few typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(text: Column, deletions: int) -> Column:
    """All texts that up to ``deletions`` (0 to 2) deleted characters leave of ``text``, each once."""

    def without_one(given: Column) -> Column:
        # Later deletions lie at or after the one before, so no set of places comes twice.
        left, place = given["left"], given["place"]
        places = F.when(place <= F.length(left), F.sequence(place, F.length(left))).otherwise(F.array().cast("array<int>"))
        return F.transform(
            places, lambda i: F.struct(F.concat(F.substring(left, F.lit(1), i - 1), F.substring(left, i + 1, F.length(left))).alias("left"), i.alias("place"))
        )

    found, last = F.array(text), F.array(F.struct(text.alias("left"), F.lit(1).alias("place")))
    for _ in range(deletions):
        last = F.flatten(F.transform(last, without_one))
        found = F.array_union(found, last["left"])
    return found


def _forms(df: DataFrame, text: str, max_edits: int) -> DataFrame:
    """Each text of ``df`` with the hashes of its shortened forms."""
    # A text of 40 characters has 800 forms: they are made in many tasks, however small the texts are together.
    count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = df.select(text).distinct().repartition(count)
    return texts.select(text, F.explode(shortened(F.col(text), max_edits)).alias("_form")).select(text, F.xxhash64("_form").alias("_form"))


def close_pairs(left: DataFrame, right: DataFrame, left_text: str, right_text: str, max_edits: int = 2) -> DataFrame:
    """Pairs of texts at most ``max_edits`` (0 to 2) inserted, deleted or replaced characters apart, and their ``distance``.

    Such texts have a shortened form in common. Forms are joined by equality, which spreads the work
    evenly also when all texts share a long part such as a domain, and the distance is checked last.
    The planner can't foresee how many forms a text has and would take them for small enough to send
    to every executor, so the join is told to sort and merge.
    """
    short, long = _forms(left, left_text, max_edits), _forms(right, right_text, max_edits)
    pairs = short.join(long.hint("merge"), "_form").select(left_text, right_text).distinct()
    return pairs.withColumn("distance", F.levenshtein(left_text, right_text)).filter(F.col("distance") <= max_edits)
