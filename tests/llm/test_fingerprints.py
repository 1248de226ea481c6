"""Sketches against exact shingle sets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cohortspark.llm.fingerprints import as_text, containment, distinct_shingles, fingerprint_documents, merge, resemblance, sketch


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_estimates_follow_exact_sets(spark):
    rng = random.Random(4)
    base = [f"w{rng.randrange(5000)}" for _ in range(3000)]
    pairs = [(" ".join(base), " ".join(base[: 3000 - cut] + [f"v{i}" for i in range(cut)])) for cut in (0, 100, 750, 1500, 3000)]
    pairs += [("a b c d e f", "A b\tc d  e f g "), (None, ""), ("x", None), ("one two", "one  Two"), (" ".join(base), " ".join(base[:600]))]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i long, a string, b string")
    frame = frame.select("i", sketch(F.col("a")).alias("a"), sketch(F.col("b")).alias("b"))
    a, b = F.col("a"), F.col("b")
    for row in frame.select("i", resemblance(a, b).alias("r"), containment(b, a).alias("c"), distinct_shingles(merge(a, b)).alias("n")).collect():
        x, y = map(shingles, pairs[row.i])
        assert row.r == pytest.approx(len(x & y) / len(x | y) if x | y else 1, abs=0.13)
        assert row.c == pytest.approx(len(x & y) / len(y) if y else 1, abs=0.3)
        assert row.n == pytest.approx(len(x | y), rel=0.3)


def test_merged_parts_equal_the_whole(spark):
    words = [f"w{i}" for i in range(1000)]
    whole, first, second = " ".join(words), " ".join(words[:504]), " ".join(words[500:])
    frame = spark.createDataFrame([(whole, first, second)], "w string, a string, b string")
    got = frame.select(as_text(sketch(F.col("w"))), as_text(merge(sketch(F.col("a")), sketch(F.col("b"))))).first()
    assert got[0] == got[1] and len(got[0]) == 128 * 16


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, None, "x"), (None, "a b", "y"), (2, "z " * 200000, None)]
    got = fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string, sketch string"))
    assert sorted((str(r.doc_id), len(r.sketch)) for r in got.collect()) == [("1", 0), ("1", 0), ("2", 1), ("None", 1)]
    assert fingerprint_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
