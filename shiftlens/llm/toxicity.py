"""Toxicity of documents by a chain of classifiers.

Categories are predicted one after the other by linear models over the words that a text has. Each
model also sees the probabilities of the categories before it. It is fitted on probabilities that
came from models which had not seen the row, so it learns to trust them as far as they hold on new
texts.

Labels only tell toxic texts from others. The categories are therefore learned as well: toxic texts
fall into kinds by the telling words that they have in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.sampling import in_fold, labelled_sample
from shiftlens.llm.spans import SpanHashes, Texts, text_chunks, words
from shiftlens.sources.tables import read_table

#: Labelled documents that the chain is fitted on, at most.
MAX_TRAINING_DOCUMENTS = 6000
#: One in FOLDS documents is held out of training, to measure the chain on.
FOLDS, HELD_OUT_FOLD = 3, 1

#: Kinds of toxic texts that are told apart.
KINDS = ("kind_1", "kind_2")
#: The last category is the label itself.
OVERALL = "toxic"

_BITS = 20
_MAX_WORDS = 400
#: Words, most telling first, by which toxic texts are divided into kinds.
_KIND_WORDS = 150
#: Besides whole words, their beginnings of so many bytes count, as inflected and joined words share them.
_STEM_BYTES = (4, 5, 6, 7, 8)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_WORD_BYTES = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])


@dataclass(frozen=True)
class _Link:
    """A linear model: hashed words and their weights, weights of the earlier categories, and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    intercept: float

    def probabilities(self, rows: np.ndarray, features: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """For texts given as pairs of row and hashed word, and the earlier categories' probabilities of each."""
        scores = self.intercept + earlier @ self.earlier
        if len(self.slots):
            place = np.minimum(np.searchsorted(self.slots, features), len(self.slots) - 1)
            known = self.slots[place] == features
            scores += np.bincount(rows[known], self.weights[place[known]], minlength=len(earlier))
        return 1 / (1 + np.exp(-np.clip(scores, -50, 50)))


@dataclass(frozen=True)
class ClassifierChain:
    categories: tuple[str, ...]
    links: tuple[_Link, ...]

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Probability of each category for each text."""
        return self._of(*_distinct_words(texts), len(texts))

    def _of(self, rows: np.ndarray, features: np.ndarray, count: int) -> np.ndarray:
        found = np.zeros((count, 0))
        for link in self.links:
            found = np.column_stack((found, link.probabilities(rows, features, found)))
        return found


def fit_chain(texts: list[str], labels: dict[str, np.ndarray], folds: int = 4) -> ClassifierChain:
    """Fit one model per category in the given order; ``labels`` has a 0 or 1 for each text."""
    rows, features = _all_words(texts)
    fold = np.arange(len(texts)) % folds
    earlier, links = np.zeros((len(texts), 0)), []
    for label in labels.values():
        links.append(_fit_link(rows, features, earlier, label, np.ones(len(texts), bool)))
        unseen = np.zeros(len(texts))
        for part in range(folds):
            own = fold == part
            if own.any():
                unseen[own] = _fit_link(rows, features, earlier, label, ~own).probabilities(rows, features, earlier)[own]
        earlier = np.column_stack((earlier, unseen))
    return ClassifierChain(tuple(labels), tuple(links))


def learned_kinds(texts: list[str], toxic: np.ndarray, names: tuple[str, ...] = KINDS) -> dict[str, np.ndarray]:
    """Divide the toxic texts into kinds: a 0 or 1 for each text and kind. Reruns agree.

    Each toxic text joins the kind whose mean it is most like, and the means follow until nothing
    changes. The first kinds to start from are texts that are as different as possible.
    """
    rows, features = _all_words(texts)
    _, _, gain = _telling(rows, features, toxic, np.ones(len(texts), bool))
    words = np.sort(np.argsort(-gain, kind="stable")[:_KIND_WORDS])
    place = np.minimum(np.searchsorted(words, features), len(words) - 1)
    known = (words[place] == features) & (gain[features] > 0)
    table = np.zeros((len(texts), len(words)))
    table[rows[known], place[known]] = gain[features[known]]
    members = np.flatnonzero((toxic == 1) & table.any(axis=1))
    found = {name: np.zeros(len(texts), int) for name in names}
    if len(members) < len(names):
        return found
    table = table[members] / np.linalg.norm(table[members], axis=1, keepdims=True)
    centres = table[[int(np.argmax(table @ table.mean(axis=0)))]]
    while len(centres) < len(names):
        centres = np.vstack((centres, table[np.argmin((table @ centres.T).max(axis=1))]))
    kind = np.full(len(members), -1)
    for _ in range(100):
        before, kind = kind, np.argmax(table @ centres.T, axis=1)
        if (kind == before).all():
            break
        for i in range(len(names)):
            if (kind == i).any():
                centre = table[kind == i].mean(axis=0)
                centres[i] = centre / np.linalg.norm(centre)
    for i, name in enumerate(names):
        found[name][members[kind == i]] = 1
    return found


def with_toxicity(documents: DataFrame, chain: ClassifierChain, output: str = "toxicity", text: str = "text") -> DataFrame:
    """Add column ``output``: a struct with the probability of each category for each whole text.

    Null and empty texts have no words, which leaves the share of each category in training. All
    other columns stay; one already named ``output`` is replaced.
    """

    @F.arrow_udf("struct<" + ", ".join(f"{name}: double" for name in chain.categories) + ">")
    def probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = np.concatenate([chain.probabilities(chunk) for chunk in text_chunks(batch)] or [np.zeros((0, len(chain.categories)))])
            yield pa.StructArray.from_arrays([pa.array(column) for column in found.T], list(chain.categories))

    return documents.withColumn(output, probabilities.asNondeterministic()(F.col(text).cast("string")))


def fit_toxicity_chain(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_DOCUMENTS) -> ClassifierChain:
    """Learn the categories and ``labels.toxic`` from the labelled documents outside the held-out fold."""
    known = labels.where(~in_fold("doc_id", FOLDS, HELD_OUT_FOLD)).select("doc_id", F.col("toxic").alias("label"))
    rows = labelled_sample(documents, known, "doc_id", max_rows)
    toxic = np.array([label for _, label in rows], int)
    texts = [text for text, _ in rows]
    return fit_chain(texts, {**learned_kinds(texts, toxic), OVERALL: toxic})


def document_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the probability of each category and whether it is toxic (doc_id, held_out, score, toxic, kind_1, kind_2)."""
    documents = read_table(spark, tables_dir, "documents")
    chain = fit_toxicity_chain(documents, read_table(spark, tables_dir, "labels"))
    score: Column = F.col(f"toxicity.{OVERALL}")
    return with_toxicity(documents.select("doc_id", "text"), chain).select(
        "doc_id",
        in_fold("doc_id", FOLDS, HELD_OUT_FOLD).alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("toxic"),
        *(F.col(f"toxicity.{name}").alias(name) for name in KINDS),
    )


def _distinct_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed words and stems of each text, as pairs of text and word."""
    lowered = Texts(_LOWER[texts.data], texts.offsets)
    starts, ends, text = words(lowered, _WORD_BYTES)
    spans, pairs = SpanHashes(lowered.data), []
    for length in (None, *_STEM_BYTES):
        longer = slice(None) if length is None else ends - starts > length
        first = starts[longer]
        hashed = spans.of(first, ends if length is None else first + length) >> np.uint64(64 - _BITS)
        pairs.append(text[longer] << _BITS | hashed.astype(np.int64))
    pairs = np.unique(np.concatenate(pairs))
    return pairs >> _BITS, pairs & (1 << _BITS) - 1


def _all_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``_distinct_words`` of single texts, one after the other."""
    pairs = [_distinct_words(chunk)[1] for text in texts for chunk in text_chunks(pa.array([text], pa.string()))]
    rows = np.repeat(np.arange(len(texts)), [len(own) for own in pairs])
    return rows, np.concatenate(pairs or [np.zeros(0, np.int64)])


def _telling(rows: np.ndarray, features: np.ndarray, label: np.ndarray, used: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Labelled and all texts among those in ``used``, and by how much more often than expected each word is in labelled ones."""
    positive, total = int(label[used].sum()), int(used.sum())
    chosen = used[rows]
    counts = np.bincount(features[chosen], minlength=1 << _BITS)
    hits = np.bincount(features[chosen & (label[rows] == 1)], minlength=1 << _BITS)
    share = counts / max(total, 1)
    expected = positive * share
    return positive, total, (hits - expected) / np.sqrt(np.maximum(expected * (1 - share), 1e-9)) * (counts > 1)


def _fit_link(rows: np.ndarray, features: np.ndarray, earlier: np.ndarray, label: np.ndarray, used: np.ndarray) -> _Link:
    """Logistic regression by Newton's method on the words that tell the classes apart best, over the rows in ``used``."""
    positive, total, gain = _telling(rows, features, label, used)
    chosen = used[rows]
    slots = np.sort(np.argsort(-np.abs(gain), kind="stable")[:_MAX_WORDS]) if 0 < positive < total else np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(slots, features), max(len(slots) - 1, 0))
    known = chosen & (slots[place] == features) if len(slots) else np.zeros(len(rows), bool)
    inputs = np.zeros((len(label), len(slots) + earlier.shape[1] + 1), np.float32)
    inputs[rows[known], place[known]] = 1
    inputs[:, len(slots) : -1] = earlier
    inputs[:, -1] = 1
    inputs, wanted = inputs[used], label[used]
    # The intercept starts at the classes' odds and is hardly held back; the weights are.
    weights = np.zeros(inputs.shape[1])
    weights[-1] = np.log((positive + 0.5) / (total - positive + 0.5))
    held_back = np.append(np.full(inputs.shape[1] - 1, 0.3), 1e-3)
    for _ in range(8 if len(slots) else 0):
        found = 1 / (1 + np.exp(-np.clip(inputs @ weights, -50, 50)))
        curvature = (inputs * (found * (1 - found))[:, None].astype(np.float32)).T @ inputs + np.diag(held_back)
        weights -= np.linalg.solve(curvature, inputs.T @ (found - wanted) + held_back * np.append(weights[:-1], 0))
    return _Link(slots, weights[: len(slots)], weights[len(slots) : -1], float(weights[-1]))
