"""The subword classifier on held-out texts made up for the test, and on odd rows."""

import random

import numpy as np
import pyarrow as pa

from shiftlens.llm.quality import fit_quality_model
from shiftlens.llm.spans import text_chunks
from shiftlens.llm.subword_classifier import fit, with_class_probability


def made_up(count, seed):
    """Good texts vary their words; bad ones shout and repeat themselves."""
    chance = random.Random(seed)
    rows = []
    for _ in range(count):
        good = chance.random() < 0.7
        vocabulary = [f"word{i}" for i in range(900)] if good else ["BUY", "NOW", "click", "free!!!", f"deal{chance.randint(0, 99)}"]
        rows.append((" ".join(chance.choices(vocabulary, k=chance.randint(5, 200))), int(good)))
    return rows


def test_classifier_holds_on_new_texts_and_refits_alike():
    model, again = fit(made_up(400, 1)), fit(made_up(400, 1))
    texts, labels = zip(*made_up(300, 2))
    found, repeated = (
        np.concatenate([m.probabilities(chunk) for chunk in text_chunks(pa.array(texts), 5000)])[:, 1] for m in (model, again)
    )
    assert ((found >= 0.5) == np.array(labels)).mean() > 0.97
    assert (found == repeated).all()


def test_a_score_does_not_depend_on_the_texts_around():
    model = fit(made_up(100, 3))
    texts = [text for text, _ in made_up(30, 4)] + ["", "x", "é"]
    together = np.concatenate([model.probabilities(chunk) for chunk in text_chunks(pa.array(texts))])
    alone = np.concatenate([model.probabilities(chunk) for text in texts for chunk in text_chunks(pa.array([text]))])
    assert np.allclose(together, alone)


def test_odd_rows_and_missing_labels(spark):
    rows = [(i, text, "x") for i, (text, _) in enumerate(made_up(40, 5))] + [(90, None, "x"), (91, "", None), (92, "free " * 60_000, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (3, None), (3, 1)], "doc_id long, quality int")
    for known in (labels, labels.where("quality = 1"), labels.limit(0)):
        model = fit_quality_model(documents, known)
        found = {row.doc_id: row.score for row in with_class_probability(documents, model, 1, "score").collect()}
        assert len(found) == len(rows) and found[90] == found[91]
        assert all(0 <= value <= 1 for value in found.values())
    assert with_class_probability(documents.limit(0), model, 1, "score").collect() == []
