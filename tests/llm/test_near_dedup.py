"""Near-duplicate components against a comparison of all pairs of exact sets."""

from __future__ import annotations

import posixpath
import random

import numpy as np
import pytest

from cohortspark.llm.components import connected_components
from cohortspark.llm import near_dedup
from cohortspark.llm.near_dedup import near_duplicates


def shingles(text, words):
    found = (text or "").encode().lower().split()
    return frozenset(tuple(found[i : i + words]) for i in range(max(len(found) - words + 1, 1))) if found else frozenset()


def expected(rows, words, percent):
    sets = {i: shingles(text, words) for i, text in rows}
    parent = {i: i for i in sets}

    def root(x):
        return x if parent[x] == x else root(parent[x])

    holders = {}
    for i, s in sets.items():
        for shingle in s:
            holders.setdefault(shingle, []).append(i)
    for i, s in sets.items():
        for j in {j for shingle in s for j in holders[shingle] if j < i}:
            common = len(s & sets[j])
            if 100 * common >= percent * (len(s) + len(sets[j]) - common):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return sorted((i, len(s), root(i), root(i) == i) for i, s in sets.items())


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_all_documents(spark, data_root, words, percent):
    documents = spark.read.parquet(posixpath.join(data_root, "odd", "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    assert sorted(tuple(r) for r in near_duplicates(documents, words, percent).collect()) == expected(rows, words, percent)


def test_a_large_group_of_edited_copies(spark):
    """Copies with many or few words changed, so that some are linked only through others."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(400)}" for _ in range(120)]
    rows = []
    for i in range(900):
        text = list(base)
        for _ in range(rng.choice([0, 1, 2, 3, 4, 6])):
            text[rng.randrange(len(text))] = f"v{rng.randrange(9999)}"
        rows.append((i, " ".join(text)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, 3, 85)


def test_odd_rows(spark):
    long = " ".join(f"w{i % 7000}" for i in range(60000))
    rows = [(5, None), (6, ""), (7, " \t\n"), (3, "One two"), (4, "one  TWO"), (8, "é"), (9, "É"), (10, long), (11, long + " end"), (None, "one two"), (12, "x" * 200000), (4, "one  TWO")]
    documents = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, class string")
    got = sorted(map(str, map(tuple, near_duplicates(documents, 3, 85).collect())))
    want = [(5, 0, 5, True), (6, 0, 6, True), (7, 0, 7, True), (3, 1, 3, True), (4, 1, 3, False), (4, 1, 3, False), (8, 1, 8, True), (9, 1, 9, True)]
    want += [(10, 7000, 10, True), (11, 7001, 10, False), (12, 1, 12, True), (None, 1, None, True)]
    assert got == sorted(map(str, want))
    assert near_duplicates(documents.limit(0)).count() == 0


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 200), (300, 200), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(1, 61), 1), **dict.fromkeys((100, 200, 300), 100)}


def test_groups_spread_over_blocks_are_joined(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE", 8)
    words = [f"w{i}" for i in range(200)]
    # Made-up copies of one text, each with another last word.
    rows = [(i, " ".join([*words, f"end{i}"])) for i in range(60)] + [(99, "a text of its own kind")]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: 0 for i in range(60)} | {99: 99}


@pytest.mark.parametrize(("common", "union", "percent"), [(51, 60, 85), (40, 50, 80), (2550, 3000, 85), (24000, 30000, 80), (51000, 60000, 85), (56000, 70000, 80)])
def test_sketches_refuse_no_pair_at_the_threshold(common, union, percent):
    rng = np.random.default_rng(3)
    for _ in range(3000 if union < 100 else 60):
        hashes = rng.integers(0, 2**64, union, np.uint64)
        half = (common + union) // 2
        pair = sorted((np.sort(hashes[:half]), np.sort(np.concatenate([hashes[:common], hashes[half:]]))), key=len)
        found = [near_dedup.odd_sketch(s) for s in pair]
        sketches = np.frombuffer(b"".join(s for s, _ in found), np.uint64).reshape(2, -1)
        samples, sizes = np.array([n for _, n in found], float), np.array([len(s) for s in pair], float)
        assert near_dedup.compare_sketches(sketches, samples, sizes, 0, 2, percent / 100)[1].all()


def test_sketches_refuse_pairs_that_are_clearly_apart():
    rng = np.random.default_rng(4)
    for size in (60, 600, 3000):
        hashes = rng.integers(0, 2**64, size * 3 // 2, np.uint64)
        found = [near_dedup.odd_sketch(np.sort(s)) for s in (hashes[:size], hashes[size // 2 :])]
        sketches = np.frombuffer(b"".join(s for s, _ in found), np.uint64).reshape(2, -1)
        samples = np.array([n for _, n in found], float)
        assert not near_dedup.compare_sketches(sketches, samples, np.full(2, float(size)), 0, 2, 0.8)[1].any()


def test_a_pair_at_the_threshold_whose_shingles_share_a_range(spark):
    """Made-up texts with 51 of 60 shingles in common, many enough that some lose a sample."""
    rows = []
    for i in range(0, 400, 2):
        words = [f"p{i}w{k}" for k in range(53)]
        rows += [(i, " ".join(words)), (i + 1, " ".join([*words, *(f"q{i}w{k}" for k in range(9))]))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, 3, 85)
