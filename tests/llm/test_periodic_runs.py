"""Runs against a search over all periods and starts."""

from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortspark.llm.periodic_runs import LEAST_LENGTH, periodic_runs, run_report, text_runs


def slow_runs(words):
    """Every maximal stretch for every period, less those that have a smaller one."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - start >= max(LEAST_LENGTH, 2 * period):
                found.setdefault((start, stop + period - start), period)
            start = stop + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def fast_runs(texts):
    bounds = np.cumsum([0, *map(len, texts)])
    runs = text_runs(np.array([w for t in texts for w in t], np.int64), bounds).T.tolist()
    return [sorted((s - a, n, p) for s, n, p in runs if a <= s < b) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


phrase = st.lists(st.integers(0, 3), min_size=1, max_size=9)
repeated = st.tuples(phrase, st.integers(1, 9)).map(lambda x: x[0] * x[1])


@settings(max_examples=600, deadline=None)
@given(st.lists(st.lists(repeated, max_size=6).map(lambda parts: sum(parts, [])), min_size=1, max_size=4))
def test_any_texts(texts):
    assert fast_runs(texts) == [slow_runs(t) for t in texts]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 1), min_size=50, max_size=150))
def test_two_words(text):
    assert fast_runs([text]) == [slow_runs(text)]


def test_long_texts():
    rng = np.random.default_rng(3)
    block = rng.integers(0, 50, 3000).tolist()
    texts = [block * 7 + block[:100], [1] * 20000, rng.integers(0, 1000, 5000).tolist(), (block[:40] * 30 + [99]) * 9]
    got = fast_runs(texts)
    assert (0, 21100, 3000) in got[0]
    assert got[1] == [(0, 20000, 1)] and got[2] == []
    assert (0, 1201 * 9, 1201) in got[3] and [r for r in got[3] if r[2] == 40] == [(1201 * i, 1200, 40) for i in range(9)]


def test_odd_rows(spark):
    rows = [
        (1, "x " + "a b\tc \n" * 5 + "y", "p"),
        (1, None, "q"),
        (None, "la " * 12, None),
        (None, "", None),
        (2, "one two three", "r"),  # a no-break space belongs to the word
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {(r.doc_id, r.collapsed): [tuple(x) for x in r.runs] for r in periodic_runs(documents).collect()}
    assert got == {(1, "x a b c y"): [(1, 15, 3)], (1, ""): [], (None, "la"): [(0, 12, 1)], (None, ""): [], (2, "one two three"): []}
    report = {r.collapsed_sha256: r for r in run_report(documents).collect()}
    row = report[hashlib.sha256(b"x a b c y").hexdigest()]
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (1, 1, 15, 3, 5000)
    assert row.runs_sha256 == hashlib.sha256(b"1,15,3\n").hexdigest()
    row = report[hashlib.sha256(b"").hexdigest()]
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (0, None, None, None, None)
    assert periodic_runs(documents.limit(0)).count() == 0
