"""Spelling variants against a comparison of all pairs, over words made up for the test."""

import random
import re
from collections import Counter

import pytest

from shiftlens.llm import spelling_variants as module
from shiftlens.llm.spelling_variants import near_words, spelling_variants, word_counts


def is_near(a, b):
    """Exactly one inserted, deleted or replaced character."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def made_up_words(chance, count, alphabet):
    found = {"".join(chance.choices(alphabet, k=chance.randint(2, 11))) for _ in range(count)}
    for word in list(found)[: count // 2]:
        i = chance.randrange(len(word))
        found |= {word[:i] + word[i + 1 :], word[:i] + chance.choice(alphabet) + word[i:], word[:i] + chance.choice(alphabet) + word[i + 1 :]}
    return sorted(word for word in found if len(word) >= 2)


@pytest.mark.parametrize("group_words, task_words, searched", [(50_000, 100_000, 20_000), (20, 1500, 7), (1, 5000, 100)])
def test_pairs_equal_a_comparison_of_all(spark, monkeypatch, group_words, task_words, searched):
    monkeypatch.setattr(module, "_GROUP_WORDS", group_words)
    monkeypatch.setattr(module, "_TASK_WORDS", task_words)
    monkeypatch.setattr(module, "_SEARCHED_WORDS", searched)
    chance = random.Random(6)
    words = [*made_up_words(chance, 250, "abß"), *made_up_words(chance, 100, "aéxyz漢🙂")]
    words += ["n" * size for size in ((3000, 2999) if group_words > 1 else (40, 39))]
    words = sorted(set(words))
    found = near_words(spark.createDataFrame([(word, len(word)) for word in words], "word string, n long")).collect()
    expected = {(a, b) for a in words for b in words if abs(len(a) - len(b)) < 2 and a != b and is_near(a, b)}
    assert len(found) == len(expected) and {(row.word, row.near) for row in found} == expected
    assert all((row.n, row.near_n) == (len(row.word), len(row.near)) for row in found)


def plain_variants(counts):
    rows = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if is_near(word, other))
        form = near[0] if near and -near[0][0] >= 5 * n else None
        rows[word] = [form and form[1], word, n, len(near), form and -form[0]]
    for row in rows.values():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return {word: tuple(row) for word, row in rows.items()}


def test_forms_and_roots_equal_the_plain_version(spark):
    chance = random.Random(2)
    vocabulary = [word for word in made_up_words(chance, 60, "abcé") if len(word) > 4]
    weights = [chance.choice([1, 1, 6, 40, 300]) for _ in vocabulary]
    chain = ["lanternes"] * 5 + ["lanterne"] * 25 + ["lantern"] * 125 + ["Lanter"] * 625
    texts = [", ".join([*chance.choices(vocabulary, weights, k=400), *chain[i::30]]) + chance.choice(["", "1", " Ÿ_"]) for i in range(30)]
    frame = spark.createDataFrame([(text, "clash") for text in [*texts, None, "", "short"]], "text string, word string")
    counts = Counter(re.sub("[A-Z]", lambda letter: letter[0].lower(), word) for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text))
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    words = word_counts(frame)
    assert {row.word: row.n for row in words.collect()} == counts
    found = spelling_variants(words)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    found = {row[0]: tuple(row[1:]) for row in found.collect()}
    assert found == plain_variants(counts)
    assert found["lanternes"][:2] == ("lanterne", "lanter")


def test_no_words(spark):
    assert spelling_variants(word_counts(spark.createDataFrame([(None,)], "text string"))).collect() == []
