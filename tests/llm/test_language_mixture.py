"""Language mixtures of texts whose shares are known, made up for the test, and odd rows."""

import random

import numpy as np
import pyarrow as pa

from shiftlens.llm.language_mixture import fit_document_languages, fit_languages, language_shares, with_languages
from shiftlens.llm.spans import text_chunks

# Three invented languages, each with syllables of its own.
SYLLABLES = {"aa": ("ba", "lo", "mi", "tu"), "bb": ("krz", "esch", "ung", "lo"), "cc": ("жи", "во", "mi", "да")}


def text_in(language, count, chance):
    return " ".join("".join(chance.choices(SYLLABLES[language], k=chance.randint(2, 4))) for _ in range(count))


def shares_of(texts, models):
    return np.concatenate([language_shares(chunk, models) for chunk in text_chunks(pa.array(texts))])


def test_single_languages_and_mixtures_are_told_with_their_shares():
    chance = random.Random(1)
    models = fit_languages([(text_in(language, 200, chance), language) for language in SYLLABLES for _ in range(20)])
    for position, language in enumerate(models.languages):
        found = shares_of([text_in(language, 60, chance) for _ in range(50)], models)
        assert (found[:, position] == 1).mean() > 0.95
    mixed = shares_of([f"{text_in('aa', 300, chance)} {text_in('bb', 100, chance)}" for _ in range(20)], models)
    assert np.abs(mixed - [0.75, 0.25, 0]).max() < 0.06


def test_odd_rows_and_no_known_language(spark):
    chance = random.Random(2)
    rows = [(i, text_in(language, 30, chance), language, "x") for i, language in enumerate(list(SYLLABLES) * 12)]
    rows += [(90, None, "aa", "x"), (91, "", None, "x"), (92, " 12 !?", "bb", "x"), (93, "balo " * 60_000, None, None), (93, "balo", None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, languages string")
    found = with_languages(documents, fit_document_languages(documents)).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id in (90, 91, 92):
            assert row.languages == []
        else:
            assert row.languages[0].language == (row.lang or "aa") and abs(sum(part.share for part in row.languages) - 1) < 1e-6
    unknown = fit_document_languages(documents.where("lang is null"))
    assert all(row.languages == [] for row in with_languages(documents, unknown).collect())
    assert with_languages(documents.limit(0), unknown).collect() == []
