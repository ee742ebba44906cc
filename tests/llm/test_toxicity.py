"""The classifier chain on held-out texts made up for the test."""

import random

import numpy as np
import pyarrow as pa

from shiftlens.llm.spans import text_chunks
from shiftlens.llm.toxicity import fit_chain, fit_toxicity_chain, learned_kinds, with_toxicity


def made_up(count, seed):
    chance = random.Random(seed)
    rows = []
    for _ in range(count):
        insult, contempt = chance.random() < 0.2, chance.random() < 0.2
        text = chance.choices([f"word{i}" for i in range(3000)], k=chance.randint(1, 400))
        text += chance.choices(["Idiot", "moron"], k=insult) + chance.choices(["pathetic", "TRASH"], k=contempt)
        chance.shuffle(text)
        rows.append((" ".join(text), int(insult), int(contempt), int(insult or contempt)))
    return rows


def test_chain_holds_on_new_texts():
    texts, *labels = zip(*made_up(600, 1))
    chain = fit_chain(list(texts), dict(zip(("insult", "contempt", "toxic"), map(np.array, labels))))
    texts, *labels = zip(*made_up(300, 2))
    found = np.concatenate([chain.probabilities(chunk) for chunk in text_chunks(pa.array(texts))])
    for column, label in zip(found.T, labels):
        assert ((column >= 0.5) == np.array(label)).mean() > 0.97


def test_kinds_are_learned_from_the_words_of_toxic_texts():
    chance, rows = random.Random(5), []
    for _ in range(600):
        insult, contempt = (chance.random() < 0.15 for _ in range(2))
        text = chance.choices([f"word{i}" for i in range(3000)], k=chance.randint(1, 200))
        text += chance.sample(["Idiot", "moron", "clown"], k=2 * insult) + chance.sample(["pathetic", "TRASH", "worthless"], k=2 * contempt)
        rows.append((" ".join(text), int(insult), int(contempt), int(insult or contempt)))
    texts, insult, contempt, toxic = (np.array(column) for column in zip(*rows))
    kinds = learned_kinds(texts.tolist(), toxic)
    assert (sum(kinds.values()) == toxic).mean() > 0.99
    clear = insult + contempt == 1
    agreed = [(kind[clear] == insult[clear]).mean() for kind in kinds.values()]
    assert max(agreed) > 0.95 and min(agreed) < 0.05
    assert sum(kind.sum() for kind in learned_kinds(["a b", "c"], np.zeros(2, int)).values()) == 0


def test_odd_rows_and_missing_labels(spark):
    rows = [(i, text, "x") for i, (text, *_) in enumerate(made_up(40, 3))] + [(90, None, "x"), (91, "", "x"), (92, "moron " * 50_000, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (3, None), (3, 1)], "doc_id long, toxic int")
    for known in (labels, labels.where("toxic = 0"), labels.limit(0)):
        chain = fit_toxicity_chain(documents, known)
        found = {row.doc_id: tuple(row.toxicity) for row in with_toxicity(documents, chain).collect()}
        assert len(found) == len(rows) and found[90] == found[91]
        assert all(0 <= value <= 1 for values in found.values() for value in values)
    assert with_toxicity(documents.limit(0), chain).collect() == []
