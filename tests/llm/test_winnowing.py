"""Winnowing against a plain version, and the order of documents, over texts made up for the test."""

import random

from pyspark.sql import functions as F

from shiftlens.llm import winnowing as module
from shiftlens.llm.winnowing import likeness, winnow, with_fingerprint, with_next_text


def test_keeps_the_rightmost_minimum_of_every_window():
    chance = random.Random(2)
    for _ in range(60):
        text = "".join(chance.choices("abé", k=chance.randint(1, 80)))
        grams = [text[i : i + 3] for i in range(max(len(text) - 2, 1))]
        hashes = dict(zip(grams, (int(winnow(gram, 3, 1)[0][0]) for gram in grams)))
        size = max(min(5, (len(grams) - 2) // 2), 1)
        expected = sorted({min(range(i, i + size), key=lambda j: (hashes[grams[j]], -j)) for i in range(len(grams) - size + 1)})
        kept, positions = winnow(text, 3, 5)
        assert positions.tolist() == expected
        assert kept.tolist() == [hashes[grams[i]] for i in expected]


def test_shared_passages_share_a_hash():
    chance = random.Random(4)
    text = lambda size: "".join(chance.choices("abcdefgh ", k=size))
    for _ in range(50):
        passage = text(module.GRAM_CHARS + module.WINDOW_GRAMS - 1)
        one, other = (set(winnow(text(chance.randint(0, 300)) + passage + text(100))[0].tolist()) for _ in range(2))
        assert one & other


def test_short_texts_with_a_changed_half_stay_alike():
    chance = random.Random(7)
    text = lambda size: "".join(chance.choices("abcdefghijklmnopqrstuvwxyz ", k=size))
    for size in [*range(16, 300), *[16, 30, 45, 60, 100, 200] * 20]:
        half = size // 2
        original = text(size)
        assert set(winnow(original)[0].tolist()) & set(winnow(original[: size - half] + text(half))[0].tolist())


def test_next_text_follows_the_ids_round(spark, monkeypatch):
    monkeypatch.setattr(module, "_RANGES_PER_PARTITION", 1)
    ids = random.Random(6).sample(range(-500, 5000), 300)
    documents = spark.createDataFrame([(i, f"text {i}", "x") for i in ids], "doc_id long, text string, next_text string")
    for rows in (documents, documents.where(F.col("doc_id") == ids[0])):
        order = sorted(row.doc_id for row in rows.collect())
        found = {row.doc_id: row.next_text for row in with_next_text(rows).collect()}
        assert found == {i: f"text {j}" for i, j in zip(order, order[1:] + order[:1])}
    repeated = spark.createDataFrame([(5, "a"), (5, "a"), (None, "b"), (None, None)], "doc_id long, text string")
    assert with_next_text(repeated).count() == 4
    assert with_next_text(documents.limit(0)).collect() == []


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "long text " * 100_000), (4, "long text " * 100_000)]
    found = with_fingerprint(spark.createDataFrame(rows, "doc_id long, text string"), "text_print")
    prints = {row.doc_id: row.text_print for row in found.collect()}
    assert prints[1] == prints[2] == [] and prints[3] == prints[4] != []
    assert {row[0] for row in found.select(likeness("text_print", "text_print")).collect()} == {1.0}
