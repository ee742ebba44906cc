"""Group the spelling variants of the words in a corpus: rare words that differ by one letter from a frequent one.

If two words differ by one letter, one half of the shorter stands unchanged in the other. Words are
therefore dealt by their halves, and each task indexes the words it has in both reading directions,
one behind the other with an end mark between them. A search begins with the half that is the same,
which leaves a narrow range of sorted suffixes, and goes on letter by letter through the other half,
where it may take one other or additional letter.

The place of the difference lies in a window, at first one half. Where very many words share
everything outside the window, it is halved again; a window of one letter leaves no more words than
there are letters, so no group outgrows its task, whatever the words are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.fm_index import FMIndex
from shiftlens.llm.spans import SpanHashes
from shiftlens.llm.written import written

#: Latin letters up to U+00FF, as a word has them.
LETTERS = r"A-Za-zÀ-ÿ"
#: Shorter words have too many neighbours that are words of their own.
MIN_LETTERS = 6
#: Rarer words are left out.
MIN_COUNT = 5
#: A word is a variant of another that is this many times as frequent.
MIN_RATIO = 5

#: More words than this in one group are divided by a smaller window.
_GROUP_WORDS = 50_000
#: Words of whole groups that are indexed together.
_TASK_WORDS = 100_000
#: Words that are searched at once.
_SEARCHED_WORDS = 20_000


def word_counts(texts: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """All distinct words (``word``, ``n``) of the whole texts, with A-Z in lower case.

    A word is a longest possible run of letters. Null texts have none.
    """
    lowered = F.translate(F.col(text).cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = F.regexp_extract_all(lowered, F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    counts = texts.select(F.explode(found).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by exactly one inserted, deleted or replaced character, in both directions.

    ``words`` has distinct ``word`` of two characters or more, and ``n``. Returns ``word``, ``near``
    and the counts of both, ``n`` and ``near_n``; each pair once.
    """
    groups = _grouped(words.where(F.length("word") >= 2).select("word", F.col("n").cast("long")))
    n_parts = max(1, -(-groups.count() // _TASK_WORDS))
    parts = groups.withColumn("part", F.pmod("group", F.lit(n_parts)))
    return parts.groupBy("part").applyInArrow(_near_in_part, "word string, near string, n long, near_n long")


def spelling_variants(words: DataFrame, min_ratio: int = MIN_RATIO) -> DataFrame:
    """The form that each word is a variant of.

    ``words`` has distinct ``word`` and ``n``. A word's ``form`` is its most frequent near word (the
    first in code-point order among equals) if that is ``min_ratio`` times as frequent as the word, at
    least twice; else null. ``root`` is reached by following forms to the last. ``n_near`` counts the
    near words and ``form_n`` is the form's count. Words without near words stay, as their own root.
    """
    words = written(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_words(words).groupBy(F.col("word").alias("_word")).agg(F.count("*").alias("n_near"), best)
    joined = words.join(near, F.col("word") == F.col("_word"), "left")
    form_n = -F.col("best.order")
    is_variant = form_n >= max(min_ratio, 2) * F.col("n")
    found = written(
        joined.select(
            "word",
            F.when(is_variant, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_variant, form_n).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(found.where("form is not null").select(F.col("word").alias("_word"), F.col("form").alias("_root")))
    with_roots = found.join(roots, F.col("word") == F.col("_word"), "left")
    return with_roots.select("word", "form", F.coalesce("_root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(links: DataFrame) -> DataFrame:
    """Follow each link to its end. Counts grow at least twofold with each link, so that chains are short and have no cycles."""
    while True:
        links = written(links, "word-roots")
        onwards = links.select(F.col("_word").alias("_via"), F.col("_root").alias("_end"))
        joined = links.join(onwards, F.col("_root") == F.col("_via"), "left")
        if joined.where("_end is not null").isEmpty():
            return links
        links = joined.select("_word", F.coalesce("_end", "_root").alias("_root"))


def _grouped(words: DataFrame) -> DataFrame:
    """Each word once for every group it belongs to.

    ``size`` is the length of the shorter word of a pair, and the difference lies from character
    ``low`` up to ``high`` of it; all words of a group are equal before and behind.
    """
    sizes = F.array(F.length("word"), F.length("word") - 1)
    whole = words.select("word", "n", F.explode(sizes).alias("size")).where("size >= 2")
    groups = _halved(whole.withColumns({"low": F.lit(0), "high": F.col("size")}))
    while True:
        groups = written(groups, "word-groups")
        large = groups.where("high - low > 1").groupBy("group").count().where(F.col("count") > _GROUP_WORDS).select("group")
        if large.isEmpty():
            return groups
        groups = groups.join(large, "group", "left_anti").unionByName(_halved(groups.join(large, "group", "left_semi")))


def _halved(groups: DataFrame) -> DataFrame:
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    halves = F.array(*[F.struct(low.alias("low"), high.alias("high")) for low, high in ((F.col("low"), middle), (middle, F.col("high")))])
    found = groups.select("word", "n", "size", F.explode(halves).alias("window")).select("word", "n", "size", "window.*")
    return found.withColumn("group", _group_hash())


def _group_hash() -> Column:
    behind = F.col("size") - F.col("high")
    end = F.substring(F.col("word"), F.length("word") - behind + 1, behind)
    return F.xxhash64("size", "low", "high", F.substring(F.col("word"), F.lit(1), F.col("low")), end)


def _near_in_part(part: pa.Table) -> pa.Table:
    """All near words within the groups of a part."""
    encoded = part["word"].combine_chunks().dictionary_encode()
    row_word, names = encoded.indices.to_numpy(), encoded.dictionary
    counts = np.zeros(len(names), np.int64)
    counts[row_word] = part["n"].to_numpy()
    letters = np.frombuffer("\0".join([*names.to_pylist(), ""]).encode("utf-32-le"), np.uint32)
    symbols = np.unique(np.append(letters, 0), return_inverse=True)[1][:-1].astype(np.int64)
    ends = np.flatnonzero(letters == 0)
    starts = np.append(0, ends[:-1] + 1)
    prefixes = SpanHashes(symbols)

    size, low, high = (part[name].to_numpy().astype(np.int64) for name in ("size", "low", "high"))
    searched = (ends - starts)[row_word] == size
    pairs = [np.zeros((2, 0), np.int64)]
    for backwards in (False, True):
        # The end that is read first must be one that doesn't change.
        rows = np.flatnonzero(searched & ((high == size) == backwards))
        if not len(rows):
            continue
        # Reading backwards, a word's end mark stays behind it.
        text = symbols.copy()
        if backwards:
            place = np.arange(len(symbols))
            word = np.searchsorted(ends, place)
            text = np.where(symbols == 0, 0, symbols[np.where(symbols == 0, place, starts[word] + ends[word] - 1 - place)])
        index = FMIndex(text)
        for first in range(0, len(rows), _SEARCHED_WORDS):
            own = rows[first : first + _SEARCHED_WORDS]
            window = (size[own] - high[own], size[own] - low[own]) if backwards else (low[own], high[own])
            which, position = _one_difference(index, text, starts[row_word[own]], size[own], *window)
            word, near = row_word[own][which], np.searchsorted(ends, position)
            # Words that still agree behind the window differ in a later one.
            until = high[own][which]
            same = prefixes.of(starts[word], starts[word] + until) == prefixes.of(starts[near], starts[near] + until)
            kept = ~same | (until == size[own][which])
            pairs.append(np.stack((word[kept], near[kept])))
    word, near = np.unique(np.concatenate(pairs, axis=1), axis=1).astype(np.int64)
    # Only shorter words search longer ones.
    longer = (ends - starts)[near] > (ends - starts)[word]
    word, near = np.append(word, near[longer]), np.append(near, word[longer])
    columns = [names.take(pa.array(word)), names.take(pa.array(near)), pa.array(counts[word]), pa.array(counts[near])]
    return pa.Table.from_arrays(columns, ["word", "near", "n", "near_n"])


def _one_difference(
    index: FMIndex, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the words that have one other or additional letter from ``low`` to ``high`` of a word, and else equal it.

    Returns the number of the searched word and the position of the found one in the text.
    """
    which, left = np.arange(len(starts)), sizes.copy()
    n_words = int((text == 0).sum())
    first, last = np.zeros(len(starts), np.int64), np.full(len(starts), n_words)
    changed = []
    while len(which):
        may_change = np.flatnonzero(left <= high[which])
        owner, letter = index.branches(first[may_change], last[may_change])
        owner = may_change[owner]
        begin, end = index.extended(letter, first[owner], last[owner])
        there = begin < end
        owner, letter, begin, end = owner[there], letter[there], begin[there], end[there]
        changed.append((which[owner], left[owner], begin, end))
        replaced = (left[owner] > low[which[owner]]) & (letter != text[starts[which[owner]] + np.maximum(left[owner] - 1, 0)])
        changed.append((which[owner][replaced], left[owner][replaced] - 1, begin[replaced], end[replaced]))
        which, left, first, last = _read_on(index, text, starts, *_kept(left > low[which], which, left, first, last))
    which, left, first, last = (np.concatenate(column) for column in zip(*changed)) if changed else [np.zeros(0, np.int64)] * 4
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    while len(which):
        row = index.first_beginning(first, last)
        complete = (left == 0) & (row >= 0)
        found.append((which[complete], index.locate(row[complete])))
        which, left, first, last = _read_on(index, text, starts, *_kept(left > 0, which, left, first, last))
    return tuple(np.concatenate(column) for column in zip(*found))


def _kept(keep: np.ndarray, *columns: np.ndarray) -> Iterator[np.ndarray]:
    return (column[keep] for column in columns)


def _read_on(
    index: FMIndex, text: np.ndarray, starts: np.ndarray, which: np.ndarray, left: np.ndarray, first: np.ndarray, last: np.ndarray
) -> Iterator[np.ndarray]:
    """Read one more letter of each word; searches without a match end."""
    first, last = index.extended(text[starts[which] + left - 1], first, last)
    return _kept(first < last, which, left - 1, first, last)
