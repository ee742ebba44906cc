"""Drawing documents towards a target against a plain version, over texts made up for the test."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from shiftlens.llm import importance_resampling as module
from shiftlens.llm.importance_resampling import bucket_totals, make_head, read_head, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    found = WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    return len(found), [zlib.crc32(" ".join(run).encode()) % 10_000 for run in [*zip(found), *zip(found, found[1:])]]


def plain_resample(documents, target, percent=25):
    source, wanted = np.zeros(10_000, int), np.zeros(10_000, int)
    for counts, texts in ((source, [text for _, text in documents]), (wanted, target)):
        for text in texts:
            np.add.at(counts, features(text)[1], 1)
    S, T = source.sum(), wanted.sum()
    gain = [math.floor(1000 * math.log((t + 1) * (S + 10_000) / ((s + 1) * (T + 10_000)))) for s, t in zip(source.tolist(), wanted.tolist())]
    rows, eligible = {}, []
    for name, text in documents:
        n_words, found = features(text)
        weight = sum(gain[bucket] for bucket in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"7:{name}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[name] = [len(found), weight, score, None]
        if n_words >= 20:
            eligible.append((-score, name))
    for rank, (_, name) in enumerate(sorted(eligible)[: percent * len(eligible) // 100], 1):
        rows[name][3] = rank
    return {name: tuple(row) for name, row in rows.items()}


def made_up_texts(count, chance):
    common = ["the", "of", "Zebra", "ça", "x1", "7", "straße", "internationalisation", "eightlet", "ninelette"]
    rare = ["".join(chance.choices("abcdeé", k=chance.randint(1, 14))) for _ in range(300)]
    return ["".join(f"{word}{chance.choice([' ', ', ', chr(10), '-'])}" for word in chance.choices(common * 20 + rare, k=chance.randint(0, 90))) for _ in range(count)]


@pytest.mark.parametrize("head_words, head_pairs", [(4096, 16384), (3, 2), (0, 0)])
def test_draw_equals_the_plain_version(spark, monkeypatch, head_words, head_pairs):
    monkeypatch.setattr(module, "HEAD_WORDS", head_words)
    monkeypatch.setattr(module, "HEAD_PAIRS", head_pairs)
    monkeypatch.setattr(module, "_CHUNK_BYTES", 5000)
    chance = random.Random(8)
    texts = [*made_up_texts(400, chance), None, "", " -- ", "the " * 40_000, "word " * 20]
    documents = list(enumerate(texts))
    target = [*made_up_texts(20, chance), None, "zebra of zebra " * 30]
    frame = spark.createDataFrame([(i, text, "clash", 1.5) for i, text in documents], "doc_id long, text string, score string, weight double")
    found = resample(frame.repartition(4), spark.createDataFrame([(text,) for text in target], "text string"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {row[0]: tuple(row[1:]) for row in found.collect()} == plain_resample(documents, target)


def test_head_holds_the_most_frequent(spark):
    texts = spark.createDataFrame([("big cat big cat big dog ninelette ninelette " * 50,)], "text string")
    head = read_head(texts)
    assert {int(key).to_bytes(8, "little").rstrip(b"\0") for key in head.words} == {b"big", b"cat", b"dog"}
    assert len(head.pairs) == 3
    expected = {zlib.crc32(pair) % 10_000 for pair in (b"big cat", b"cat big", b"big dog")}
    assert set(head.buckets.tolist()) == expected
    assert (bucket_totals(texts, head) == bucket_totals(texts, make_head([], []))).all()


def test_repeated_and_missing_ids_and_empty_tables(spark):
    rows = [(1, "a b " * 20), (1, "a b " * 20), (None, "a b " * 20), (None, None), (2, "c " * 30)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([("c c",)], "text string")
    found = resample(documents, target, percent=100).collect()
    assert len(found) == 5 and sorted(row["rank"] for row in found if row["rank"]) == [1, 2, 3, 4]
    assert resample(documents.limit(0), target).collect() == []
    assert len(resample(documents, target.limit(0)).collect()) == 5
