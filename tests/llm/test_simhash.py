"""Near-duplicates by SimHash against brute force over small fingerprints and texts made up for the test."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from shiftlens.llm import simhash as module
from shiftlens.llm.components import connected_components
from shiftlens.llm.simhash import near_duplicates, simhash, with_simhash


def roots_of(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_fingerprint_takes_the_majority_of_each_bit():
    text = "The Quick  brown\tfox jumps OVER É the\x0blazy dog"
    words = "the quick brown fox jumps over É the lazy dog".split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(7)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > 7)
    assert simhash(text) == expected
    assert simhash("Two words") == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash(None) == simhash("") == simhash(" \n") == 0


@pytest.mark.parametrize("cell_points", [20_000, 30])
def test_components_match_brute_force(spark, monkeypatch, cell_points):
    monkeypatch.setattr(module, "_CELL_POINTS", cell_points)
    monkeypatch.setattr(module, "_SMALL_CELL", 5)
    chance = random.Random(3)
    prints = [chance.getrandbits(64) for _ in range(60)]
    for _ in range(240):  # chains and dense groups around a few fingerprints
        near = chance.choice(prints[:4] if chance.random() < 0.7 else prints)
        for bit in chance.sample(range(64), chance.randint(0, 5)):
            near ^= 1 << bit
        prints.append(near)
    signed = [p - (p >> 63 << 64) for p in prints]
    rows = [(i, p, "extra") for i, p in enumerate(signed)] + [(None, signed[0], None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, simhash long, component_id string")).collect()
    links = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    expected = roots_of(links, range(len(prints)))
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == expected


def test_overfull_cells_are_divided_over_several_levels(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(module, "written", lambda table, name, write=module.written: tables.append(write(table, name)) or tables[-1])
    monkeypatch.setattr(module, "_CELL_POINTS", 40)
    monkeypatch.setattr(module, "_SMALL_CELL", 5)
    chance = random.Random(5)
    prints = {chance.getrandbits(64) for _ in range(50)}
    for centre, most in ((chance.getrandbits(64), 3), (chance.getrandbits(64), 9)):
        for _ in range(300):
            prints.add(centre ^ sum(1 << bit for bit in chance.sample(range(64), chance.randint(1, most))))
    prints = sorted(prints)
    rows = [(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, simhash long")).collect()
    links = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    assert {r.doc_id: r.component_id for r in found} == roots_of(links, range(len(prints)))
    divided = [table.where("mask is not null") for table in tables if "mask" in table.columns]
    assert len(divided) > 2 and divided[0].where("mask < 0").count() and divided[1].count()


def test_a_large_component_is_spread_over_tasks(spark):
    """One component holds almost all fingerprints; no key of a shuffle may hold many of them."""
    near = [sum(1 << bit for bit in bits) for n in range(3) for bits in combinations(range(40), n)]
    found = near_duplicates(spark.createDataFrame([(i + 1, p) for i, p in enumerate(near)], "doc_id long, simhash long"))
    assert {row.component_id for row in found.collect()} == {1}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Join \[_root#\w+, _part#\w+\]", plan) and not re.search(r"Join \[_root#\w+\]", plan)


def test_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(100)] + [(200, 201), (201, 200), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long"))
    assert {(r.node, r.root) for r in found.collect()} == {(i, 0) for i in range(101)} | {(200, 200), (201, 200)}


def test_empty_tables_and_odd_texts(spark):
    schema = "doc_id long, text string, simhash string"
    assert near_duplicates(with_simhash(spark.createDataFrame([], schema))).collect() == []
    rows = [(4, None, "x"), (2, "", "y"), (9, "one two three four five " * 5000, None), (5, "one two three four five " * 5000, None)]
    found = near_duplicates(with_simhash(spark.createDataFrame(rows, schema))).collect()
    assert {r.doc_id: r.component_id for r in found} == {4: 2, 2: 2, 9: 5, 5: 5}
