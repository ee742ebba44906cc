"""Text classifier on learned subword embeddings.

Every word, word pair and short run of bytes of a text is hashed to a row of an embedding table. A
text is the average of its rows; a softmax layer turns the average into class probabilities. Both
layers are trained together by stochastic gradient descent, one text at a time.

Averaging and the softmax layer's product commute, so a fitted model keeps only each row's
contribution to the class scores, and scoring a text is a mean of looked-up numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.spans import SpanHashes, Texts, sums_between, text_chunks, words

#: Everything but white space belongs to a word; upper and lower case stay apart, as case tells quality.
_WORD_BYTES = np.arange(256) > 0x20
_BYTE_GRAM = 4
#: The feature of a pair of equal words, whatever the word: repetition tells junk in any vocabulary.
_SAME_WORD_TWICE = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """A fitted model: class values in ascending order, and each hashed feature's score for every class."""

    classes: tuple
    scores: np.ndarray
    prior: np.ndarray

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Probability of each class for each text; a text without features gets the classes' shares in training."""
        total, count = np.zeros((len(texts), len(self.classes))), np.zeros(len(texts))
        for features, bounds in _features(texts, self.scores.shape[1]):
            for position, scores in enumerate(self.scores):
                total[:, position] += sums_between(scores[features], bounds)
            count += np.diff(bounds)
        return _softmax(total / np.maximum(count, 1)[:, None] + self.prior)


def fit(
    rows: list[tuple[str, object]], dimensions: int = 8, bits: int = 17, epochs: int = 5, rate: float = 1.0, seed: int = 7
) -> SubwordClassifier:
    """Train on pairs of text and label.

    ``bits`` sets the size of the hashed table, ``rate`` the first learning rate, which falls to
    zero over the epochs. Without rows the model knows no class; with one class it always says so.
    """
    classes = tuple(sorted({label for _, label in rows}))
    random = np.random.default_rng(seed)
    table = random.uniform(-1 / dimensions, 1 / dimensions, (1 << bits, dimensions)).astype(np.float32)
    layer = np.zeros((dimensions, len(classes)), np.float32)
    labels = np.array([classes.index(label) for _, label in rows], int)
    prior = np.log(np.bincount(labels, minlength=len(classes)) / max(len(rows), 1))
    examples = [_example(text, 1 << bits) for text, _ in rows]
    steps = epochs * len(rows) if len(classes) > 1 else 0
    order = np.concatenate([random.permutation(len(rows)) for _ in range(epochs)]) if steps else []
    for done, i in enumerate(order):
        features, weights = examples[i]
        vectors = table[features]
        mean = weights @ vectors
        error = _softmax(mean @ layer + prior).astype(np.float32)
        error[labels[i]] -= 1
        step = np.float32(rate * (1 - done / steps))
        to_rows = step * (layer @ error)
        layer -= 5 * step * np.outer(mean, error)
        # A row moves by its share in the mean; relative to the largest share, so that long texts teach too.
        table[features] = vectors - np.outer(weights / weights.max(initial=1e-9), to_rows)
    return SubwordClassifier(classes, np.ascontiguousarray((table @ layer).T), prior)


def with_class_probability(
    documents: DataFrame, model: SubwordClassifier, label: object, output: str, text: str = "text"
) -> DataFrame:
    """Add column ``output``, the probability that each whole text has class ``label``.

    Null and empty texts get the model's prior. All other columns stay; one already named
    ``output`` is replaced. A label that the model has not learned has probability 0.
    """
    position = model.classes.index(label) if label in model.classes else None

    @F.arrow_udf("double")
    def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            chunks = text_chunks(batch)
            found = [np.zeros(len(c)) if position is None else model.probabilities(c)[:, position] for c in chunks]
            yield pa.array(np.concatenate(found) if found else np.zeros(0), pa.float64())

    # Nondeterministic keeps the planner from scoring a text again in each later filter.
    return documents.withColumn(output, probability.asNondeterministic()(F.col(text).cast("string")))


def _features(texts: Texts, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed features below ``size``, kind by kind, with the bounds of each text's own.

    Where a pair of words or a run of bytes would reach into the next text, it is hashed up to
    the end of its own text only.
    """
    spans, shift = SpanHashes(texts.data), np.uint64(64 - size.bit_length() + 1)
    starts, ends, text = words(texts, _WORD_BYTES)
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    single = spans.of(starts, ends)
    yield (single >> shift).astype(np.int64), bounds
    paired = np.append(ends[1:], ends[-1:])
    last = bounds[1:][np.diff(bounds) > 0] - 1
    paired[last] = ends[last]
    pairs = (spans.of(starts, paired) >> shift).astype(np.int64)
    repeated = np.append(single[1:] == single[:-1], False)[: len(single)]
    repeated[last] = False
    pairs[repeated] = _SAME_WORD_TWICE
    yield pairs, bounds
    grams = np.zeros(len(texts.data), np.int64)
    inner = spans.grams(_BYTE_GRAM) >> shift
    grams[: len(inner)] = inner
    tails = (texts.offsets[1:, None] - np.arange(1, _BYTE_GRAM)).ravel()
    finish = np.repeat(texts.offsets[1:], _BYTE_GRAM - 1)
    own = tails >= np.repeat(texts.offsets[:-1], _BYTE_GRAM - 1)
    grams[tails[own]] = spans.of(tails[own], finish[own]) >> shift
    yield grams, texts.offsets


def _example(text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of a text and their shares in it."""
    found = [features for chunk in text_chunks(pa.array([text])) for features, _ in _features(chunk, size)]
    features, counts = np.unique(np.concatenate(found), return_counts=True)
    return features.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True, initial=-np.inf))
    return powers / powers.sum(axis=-1, keepdims=True)
