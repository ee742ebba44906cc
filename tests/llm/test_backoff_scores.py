"""Backoff scores against a plain computation, over texts made up for the test."""

import math
import random
from collections import Counter

import pytest

from shiftlens.llm import backoff_scores as module
from shiftlens.llm.backoff_scores import with_backoff_score


def plain_score(text, texts):
    split = lambda value: (value or "").lower().split()
    others = [split(other) for other in texts if (other or "") != (text or "")]
    n = Counter(word for other in others for word in other)
    pairs = Counter(pair for other in others for pair in zip(other, other[1:]))
    own, total = split(text), max(sum(n.values()), 1)
    share = lambda word: max(n[word], 1) / total
    score = math.log(share(own[0])) if own else 0
    for before, word in zip(own, own[1:]):
        pair = pairs[before, word]
        score += math.log(pair / n[before] if pair else 0.4 * share(word))
    return score


def test_scores_match_a_plain_computation(spark, monkeypatch):
    monkeypatch.setattr(module, "_PARTITION_ITEMS", 500)
    monkeypatch.setattr(module, "_RUN_BYTES", 20_000)
    chance = random.Random(8)
    texts = [" ".join(chance.choices(["The", "of", "x", "é", *map(str, range(60))], k=chance.randint(1, 60))) for _ in range(120)]
    texts += [None, "", texts[0], texts[0], "of the " * 20_000]
    documents = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, score string")
    found = {row.doc_id: row.score for row in with_backoff_score(documents).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i].n_words == len((text or "").split())
        assert found[i].log_score == pytest.approx(plain_score(text, texts), rel=1e-9)
    assert with_backoff_score(documents.limit(0)).collect() == []


def test_every_copy_is_evidence_for_other_texts(spark):
    texts = ["a b c"] * 50 + ["a d"] * 2 + ["a b"]
    found = with_backoff_score(spark.createDataFrame([(text,) for text in texts], "text string")).collect()
    scores = {row.text: row.score.log_score for row in found}
    assert len(found) == len(texts)
    assert scores["a b"] == pytest.approx(math.log(52 / 154) + math.log(50 / 52))


def test_rare_words_keep_their_own_counts_among_very_many(spark):
    texts = [" ".join(f"w{i}" for i in range(first, first + 50_000)) for first in range(0, 3_000_000, 50_000)]
    rare = [f"w{i}" for i in range(0, 3_000_000, 10_000)]
    rows = [(text,) for text in [*texts, *rare]]
    found = with_backoff_score(spark.createDataFrame(rows, "text string")).where("score.n_words = 1").collect()
    assert len(found) == len(rare)
    for row in found:
        assert row.score.log_score == pytest.approx(math.log(1 / (3_000_000 + len(rare) - 1)))
