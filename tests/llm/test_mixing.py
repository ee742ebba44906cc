"""Mixing to word targets: targets by hand, sums near them, and odd rows."""

import pytest
from pyspark.sql import functions as F

from shiftlens.llm.mixing import mix_to_targets, share_targets, weighted_targets, word_count


def test_excess_is_shared_by_weight():
    assert share_targets([100, 100, 100], [3, 1, 2], 300) == [150, 50, 100]
    # The first part stops at 20; the other 280 go 1 to 2, of which the last stops at 160.
    assert share_targets([10, 100, 80], [3, 1, 2], 300) == [20, 120, 160]
    assert share_targets([0, 5], [3, 1], 7.5) == [0, 7.5]
    assert share_targets([], [], 0) == []


def test_each_source_comes_near_its_target(spark):
    sizes = [(i, ["a", "b", None][i % 3], 1 + (i * i * 7919) % (5000 if i % 50 == 0 else 300)) for i in range(3000)]
    documents = spark.createDataFrame(sizes, "doc_id long, source string, size long").withColumn("copies", F.lit("old"))
    totals, targets = weighted_targets(documents)
    targets["a"] = 0.3 * totals["a"]
    mixed = mix_to_targets(documents, targets).collect()
    assert sorted(row.doc_id for row in mixed) == list(range(3000))
    assert {row.copies for row in mixed} <= {0, 1, 2}
    for source, target in targets.items():
        taken = sum(row.copies * row["size"] for row in mixed if row.source == source)
        assert taken == pytest.approx(target, abs=100)
    again = mix_to_targets(documents.repartition(7), targets).collect()
    assert {row.doc_id: row.copies for row in again} == {row.doc_id: row.copies for row in mixed}


def test_odd_rows(spark):
    schema = "doc_id long, source string, text string"
    empty = spark.createDataFrame([], schema).withColumn("size", word_count("text"))
    assert mix_to_targets(empty, {}).collect() == []
    rows = [(1, "a", None), (1, "a", None), (None, None, "x y\x0bz"), (3, "b", "w " * 20_000), (4, "c", "  q")]
    documents = spark.createDataFrame(rows, schema).withColumn("size", word_count("text"))
    assert sorted(row["size"] for row in documents.collect()) == [0, 0, 2, 3, 20_000]
    mixed = mix_to_targets(documents, {"a": 0.0, None: 6.0, "b": 20_000.0}).collect()
    assert sorted((row["size"], row.copies) for row in mixed) == [(0, 0), (0, 0), (2, 0), (3, 2), (20_000, 1)]


def test_copies_of_one_size_are_shared_among_all_parts(spark):
    documents = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit(10).cast("long").alias("size"))
    mixed = mix_to_targets(documents, {"a": 12_340.0})
    part = F.pmod(F.xxhash64("doc_id"), F.lit(32))
    by_part = mixed.groupBy(part).agg(F.sum("copies").alias("copies"), F.count("*").alias("n")).collect()
    assert sum(row.copies for row in by_part) == 1234
    assert all(abs(row.copies - 1234 / 5000 * row.n) <= 1 for row in by_part)
