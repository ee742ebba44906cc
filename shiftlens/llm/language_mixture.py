"""Languages of a text and their shares, as a mixture fitted to the text by expectation-maximisation.

Each language has a table of log-probabilities of letter trigrams. A word's likelihood in a
language is the product over its trigrams, and a text is a mixture: every word comes from one of
the text's languages, which have unknown shares. Expectation-maximisation finds the shares. The
set of languages is chosen by penalised likelihood: starting from all of them, the weakest one is
dropped for as long as the text's likelihood does not fall by more than the penalty for one more
language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.sampling import in_fold, labelled_sample
from shiftlens.llm.spans import Texts, sums_between, text_chunks, words
from shiftlens.sources.tables import read_table

#: Labelled documents that the trigram tables are counted on, at most.
MAX_TRAINING_DOCUMENTS = 6000

#: One in FOLDS documents is held out of training, to measure the predictions on.
FOLDS, HELD_OUT_FOLD = 4, 2

UNDETERMINED = "und"

_TABLE = 1 << 16
_SPACE = 0x20
#: Lower-cases A-Z and turns every other ASCII character into a space; bytes of other scripts stay.
_LETTERS = np.array([b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else _SPACE for b in range(256)], np.uint8)
_WORD_BYTES = np.arange(256) != _SPACE


@dataclass(frozen=True)
class LanguageModels:
    """Language names in ascending order, and for each the log-probability of every hashed trigram."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_languages(rows: list[tuple[str, str]], smoothing: float = 0.5) -> LanguageModels:
    """Count trigrams per language over pairs of text and language."""
    languages = tuple(sorted({language for _, language in rows}))
    counts = np.full((len(languages), _TABLE), smoothing)
    for position, language in enumerate(languages):
        for chunk in text_chunks(pa.array([text for text, own in rows if own == language], pa.string())):
            trigrams, _, _ = _word_trigrams(chunk)
            counts[position] += np.bincount(trigrams, minlength=_TABLE)
    # Each letter stands in three trigrams, so their product counts it three times; the cube root counts it once.
    return LanguageModels(languages, (np.log(counts / counts.sum(axis=1, keepdims=True)) / 3).astype(np.float32))


def language_shares(texts: Texts, models: LanguageModels, penalty: float = 2.0, steps: int = 6) -> np.ndarray:
    """Share of each language in each text; rows sum to 1, or to 0 for a text without words.

    ``penalty`` times the logarithm of the number of words is the log-likelihood that one more
    language has to bring; ``steps`` expectation-maximisation steps are made for each set tried.
    """
    trigrams, word_bounds, text_bounds = _word_trigrams(texts)
    scores = np.stack([sums_between(table[trigrams], word_bounds) for table in models.log_probabilities], axis=1)
    best = scores.max(axis=1, initial=-np.inf, keepdims=True)
    likelihoods = np.exp(scores - best).astype(np.float32)
    length = np.diff(text_bounds)
    price = penalty * np.log(np.maximum(length, 2))
    shares = np.where(length[:, None] > 0, 1 / len(models.languages), 0) * np.ones(len(models.languages))
    shares, fitted = _maximise(likelihoods, text_bounds, shares, steps)
    open_sets = length > 0
    for _ in range(len(models.languages) - 1):
        rows = np.arange(len(shares))
        weakest = np.where(shares > 0, shares, np.inf).argmin(axis=1)
        fewer = shares.copy()
        fewer[rows, weakest] = 0
        open_sets &= fewer.sum(axis=1) > 0
        fewer /= np.maximum(fewer.sum(axis=1, keepdims=True), 1e-30)
        fewer, likelihood = _maximise(likelihoods, text_bounds, fewer, steps)
        open_sets &= likelihood >= fitted - price
        shares[open_sets], fitted[open_sets] = fewer[open_sets], likelihood[open_sets]
        if not open_sets.any():
            break
    return shares


def with_languages(documents: DataFrame, models: LanguageModels, output: str = "languages", text: str = "text") -> DataFrame:
    """Add column ``output``: the languages of each whole text with their shares, the largest first.

    Null texts and texts without a letter have an empty list. All other columns stay; one already
    named ``output`` is replaced. With no languages to choose from every list is empty.
    """

    @F.arrow_udf("array<struct<language string, share double>>")
    def mixture(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array(models.languages, pa.string())
        for batch in batches:
            found = [language_shares(chunk, models) for chunk in text_chunks(batch)] if models.languages else []
            shares = np.concatenate(found) if found else np.zeros((len(batch), len(names)))
            order = np.argsort(-shares, axis=1, kind="stable")
            ranked = np.take_along_axis(shares, order, axis=1)
            offsets = np.concatenate(([0], np.cumsum((ranked > 0).sum(axis=1)))).astype(np.int32)
            items = [names.take(pa.array(order[ranked > 0])), pa.array(ranked[ranked > 0], pa.float64())]
            yield pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(items, ["language", "share"]))

    column = F.col(text).cast("string")
    has_letter = F.coalesce(column.rlike(r"\p{L}"), F.lit(False))
    # Nondeterministic keeps the planner from fitting a text's mixture again in each later filter.
    found = mixture.asNondeterministic()(F.when(has_letter, column))
    return documents.withColumn(output, found)


def fit_document_languages(documents: DataFrame, max_rows: int = MAX_TRAINING_DOCUMENTS) -> LanguageModels:
    """Trigram tables from the documents with a known language outside the held-out fold."""
    known = documents.where(~in_fold("doc_id", FOLDS, HELD_OUT_FOLD)).select("doc_id", F.col("lang").alias("label"))
    return fit_languages(labelled_sample(documents, known, "doc_id", max_rows))


def document_language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its main language and that language's share (doc_id, held_out, lang_pred, score).

    The language is ``und`` and the share 0 where the text is null or has no letter.
    """
    documents = read_table(spark, tables_dir, "documents")
    mixed = with_languages(documents.select("doc_id", "text"), fit_document_languages(documents))
    main = F.get("languages", F.lit(0))
    return mixed.select(
        "doc_id",
        in_fold("doc_id", FOLDS, HELD_OUT_FOLD).alias("held_out"),
        F.coalesce(main["language"], F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(main["share"], F.lit(0.0)).alias("score"),
        "languages",
    )


def _maximise(likelihoods: np.ndarray, bounds: np.ndarray, shares: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares after some expectation-maximisation steps, and each text's log-likelihood just before the last."""
    length = np.diff(bounds)
    total = np.zeros(len(shares))
    for _ in range(steps):
        weighted = likelihoods * np.repeat(shares.astype(np.float32), length, axis=0)
        total = weighted.sum(axis=1, keepdims=True) + np.float32(1e-30)
        shares = sums_between(weighted / total, bounds) / np.maximum(length, 1)[:, None]
    return shares, sums_between(np.log(total[:, 0]), bounds)


def _word_trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigrams of all words, each word taken with a space on both sides.

    Returns the trigrams in order, the bounds of each word's own, and the bounds of each text's words.
    """
    # A space before the first text and after each keeps every word's trigrams inside its own text.
    letters = np.insert(_LETTERS[texts.data], np.concatenate(([0], texts.offsets[1:])), _SPACE)
    spaced = Texts(letters, texts.offsets + np.arange(len(texts.offsets)))
    starts, ends, text = words(spaced, _WORD_BYTES)
    wide = letters.astype(np.uint32)
    hashed = (wide[:-2] * 0x9E3779B1 + wide[1:-1] * 0x85EBCA77 + wide[2:] * 0xC2B2AE3D) >> 16 if len(wide) > 2 else wide[:0]
    # A word of n bytes has n trigrams, the first one from the space before it.
    inside = np.zeros(len(letters), bool)
    inside[:-1] = _WORD_BYTES[letters[1:]]
    bounds = np.concatenate(([0], np.cumsum(ends - starts)))
    return hashed[np.flatnonzero(inside)], bounds, np.searchsorted(text, np.arange(len(texts) + 1))
