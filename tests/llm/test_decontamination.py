"""Benchmark passages found through the index against a plain search, over texts made up for the test."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftlens.llm import decontamination as module
from shiftlens.llm.decontamination import is_contaminated, with_benchmark_hits
from shiftlens.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_hits(text, items):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    found, hit, shared = list(WORD.finditer(lowered)), set(), set()
    for item, phrase in items:
        phrase = WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), phrase or ""))
        size = min(13, len(phrase))
        windows = {tuple(phrase[i : i + size]) for i in range(len(phrase) - size + 1)} if size else set()
        for i in range(len(found) - size + 1):
            if tuple(word[0] for word in found[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                shared.add(item)
    spans = [(found[i].start(), i) for i in sorted(hit) if i - 1 not in hit], [found[i].end() for i in sorted(hit) if i + 1 not in hit]
    return len(found), len(hit), [(start, end) for (start, _), end in zip(*spans)], sorted(shared)


def test_index_finds_every_occurrence():
    chance = np.random.default_rng(5)
    symbols = np.concatenate([np.append(chance.integers(1, 4, chance.integers(1, 60)), 0) for _ in range(40)])
    index = FMIndex(symbols)
    phrases = chance.integers(1, 5, (200, 4))
    lengths = chance.integers(1, 5, 200)
    for phrase, length, low, high in zip(phrases, lengths, *index.search(phrases, lengths)):
        own = phrase[4 - length :]
        expected = [i for i in range(len(symbols) - length + 1) if (symbols[i : i + length] == own).all()]
        assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize("part_bytes, searched", [(1 << 20, 1 << 16), (300, 7)])
def test_hits_match_a_plain_search(spark, monkeypatch, part_bytes, searched):
    monkeypatch.setattr(module, "_SHARD_BYTES", 3000)
    monkeypatch.setattr(module, "PART_BYTES", part_bytes)
    monkeypatch.setattr(module, "_SEARCHED_WINDOWS", searched)
    chance = random.Random(1)
    vocabulary = ["alpha", "Beta", "gamma", "élan", "x1", "9", "ça"]
    items = [(i, " ".join(chance.choices(vocabulary, k=size))) for i, size in enumerate([40, 13, 12, 5, 30, 20, 0])]
    items += [(7, None), (8, items[0][1]), (9, "--")]
    texts = []
    for i in range(150):
        parts = chance.choices([*vocabulary, "other", "words"], k=chance.randint(0, 60))
        for _ in range(chance.randint(0, 2)):
            passage = chance.choice(items[:6])[1].upper().replace("É", "é").replace("Ç", "ç").split()
            cut = chance.randint(0, 8)
            parts[cut:cut] = passage[cut:]
        texts.append((i, chance.choice([" ", ", ", "\n-"]).join(parts), "clash"))
    texts += [(200, None, "clash"), (201, "", None), (202, "Alpha " * 30_000, None), (202, "Alpha " * 30_000, None)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, hits string")
    found = with_benchmark_hits(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(texts)
    for row in found:
        spans = [(span.start, span.end) for span in row.hits.spans]
        assert (row.hits.n_words, row.hits.n_hit, spans, sorted(row.hits.item_ids)) == plain_hits(row.text, items)


def test_empty_tables_and_contamination_rule(spark):
    documents = spark.createDataFrame([(1, "a b c d " * 5), (2, "q " * 21 + "z"), (3, "q " * 19 + "z"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([("i", "z")], "item_id string, text string")
    nothing = with_benchmark_hits(documents, items.limit(0)).select("hits.*").collect()
    assert {(row.n_hit, tuple(row.spans), tuple(row.item_ids)) for row in nothing} == {(0, (), ())}
    assert with_benchmark_hits(documents.limit(0), items).collect() == []
    found = with_benchmark_hits(documents, items).where(is_contaminated()).select("doc_id", F.col("hits.item_ids")[0])
    assert [tuple(row) for row in found.collect()] == [(3, "i")]
