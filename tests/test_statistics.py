"""Mann-Whitney U, p-values, FDR adjustment, quantiles and box statistics on small built inputs."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortspark.config import NON_RESPONDER, RESPONDER
from cohortspark.operators import mannwhitney as mw
from cohortspark.operators.quantiles import exact_median, exact_quantiles
from cohortspark.operators.summaries import box_outliers, box_statistics
from cohortspark.plans import comparison


def arm_frame(spark, responders, non_responders, population="b_cell"):
    rows = [(population, RESPONDER, float(v)) for v in responders] + [
        (population, NON_RESPONDER, float(v)) for v in non_responders
    ]
    return spark.createDataFrame(rows, "population string, response_group string, percentage double")


def brute_u(x, y):
    return sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in x for b in y)


def tie_term(values):
    _, counts = np.unique(values, return_counts=True)
    return float(sum(t**3 - t for t in counts))


def enumerate_p(x, y):
    """Two-sided exact p by enumerating every split of the pooled ranks."""
    pooled = sorted(x + y)
    n1, n2 = len(x), len(y)
    observed = brute_u(x, y)
    big = max(observed, n1 * n2 - observed)
    hits = total = 0
    for chosen in itertools.combinations(range(n1 + n2), n1):
        rest = [pooled[i] for i in range(n1 + n2) if i not in chosen]
        u = brute_u([pooled[i] for i in chosen], rest)
        hits += u >= big
        total += 1
    return min(1.0, 2 * hits / total)


def test_u_and_p_known_cases(spark):
    table = mw.with_p_values(mw.mann_whitney_u(arm_frame(spark, [1, 2, 3], [4, 5, 6]), ["population"])).first()
    assert table["u"] == 0.0 and table["tie_term"] == 0.0
    assert table["p_value"] == pytest.approx(0.1) and table["method"] == "exact"
    table = mw.with_p_values(mw.mann_whitney_u(arm_frame(spark, [1, 2, 2], [2, 3, 4]), ["population"])).first()
    assert table["u"] == 1.0 and table["tie_term"] == 24.0
    assert round(table["p_value"], 4) == 0.1642 and table["method"] == "normal"


def test_degenerate_arms(spark):
    same = mw.with_p_values(mw.mann_whitney_u(arm_frame(spark, [5, 5, 5], [5, 5]), ["population"])).first()
    assert same["p_value"] == 1.0
    empty = mw.with_p_values(mw.mann_whitney_u(arm_frame(spark, [1, 2], []), ["population"])).first()
    assert empty["n2"] == 0 and empty["u"] is None and empty["p_value"] is None and empty["method"] is None


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.integers(0, 12), min_size=1, max_size=9),
    st.lists(st.integers(0, 12), min_size=1, max_size=9),
)
def test_u_equals_pair_counting(spark, x, y):
    # Values in hundredths spread over several buckets, so the two-level running sum is exercised.
    xs, ys = [v * 0.37 for v in x], [v * 0.37 for v in y]
    row = mw.mann_whitney_u(arm_frame(spark, xs, ys), ["population"], bucket_scale=1.0).first()
    single = mw.mann_whitney_u(arm_frame(spark, xs, ys), ["population"], bucket_scale=None).first()
    assert row["u"] == brute_u(xs, ys) == single["u"]
    assert row["u"] + brute_u(ys, xs) == len(x) * len(y)
    assert row["tie_term"] == tie_term(xs + ys)


@pytest.mark.parametrize(("x", "y"), [([1, 4, 9], [2, 3, 5, 7]), ([0.5, 8, 2.5, 11, 3], [1, 6, 7]), ([3], [1, 2])])
def test_exact_p_equals_enumeration(x, y):
    assert mw.exact_two_sided_p(len(x), len(y), brute_u(x, y)) == pytest.approx(enumerate_p(x, y), abs=1e-12)


def test_exact_distribution_with_large_arm():
    counts = mw._gaussian_binomial_counts(8, 3000)
    assert int(counts.sum()) == math.comb(3008, 8)
    assert all(int(a) == int(b) for a, b in zip(counts, counts[::-1], strict=True))
    assert min(int(c) for c in counts) >= 1


@pytest.mark.parametrize(
    ("u", "p"),
    [
        (515277.5, 0.013339773203683436),
        (459968.0, 0.05567186466219834),
        (464546.5, 0.12106031279217618),
        (466509.0, 0.1631261907294168),
        (478175.5, 0.6390575277665635),
    ],
)
def test_normal_p_matches_published_values(u, p):
    # Published study results: 993 responders against 975 non-responders.
    assert mw.normal_two_sided_p(993, 975, u, 0.0) == pytest.approx(p, abs=1e-8)


def bh(spark, values):
    rows = [(f"t{i}", v) for i, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "population string, p_value double")
    out = mw.benjamini_hochberg(frame, []).toPandas().sort_values("population")
    return [None if v != v else v for v in out["fdr_adjusted_p_value"]]


def test_benjamini_hochberg(spark):
    assert bh(spark, [0.01, 0.04, 0.03, 0.9]) == pytest.approx([0.04, 0.04 * 4 / 3, 0.04 * 4 / 3, 0.9])
    assert bh(spark, [0.01, None]) == [pytest.approx(0.02), None]
    published = [0.013339773203683436, 0.05567186466219834, 0.12106031279217618, 0.1631261907294168, 0.6390575277665635]
    expected = [0.06669886601841718, 0.13917966165549583, 0.20176718798696028, 0.203907738411771, 0.6390575277665635]
    assert bh(spark, published) == expected
    q = bh(spark, [0.2, 0.2, 0.01, 0.6, 0.7])
    assert q[0] == q[1] and all(p <= v <= 1 for p, v in zip([0.2, 0.2, 0.01, 0.6, 0.7], q, strict=True))


def test_box_statistics(spark):
    values = spark.createDataFrame([("g", float(v)) for v in [1, 2, 3, 4, 100]], "k string, percentage double")
    box = box_statistics(values, ["k"], decimals=None).first()
    assert (box["q1"], box["median"], box["q3"], box["mean"]) == (2.0, 3.0, 4.0, 22.0)
    assert (box["whisker_low"], box["whisker_high"], box["outliers"]) == (1.0, 4.0, 1)
    flagged = box_outliers(values, box_statistics(values, ["k"], decimals=None), ["k"]).collect()
    assert [(r["percentage"], r["side"]) for r in flagged] == [(100.0, "high")]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(0, 4000), min_size=1, max_size=60))
def test_exact_quantiles_match_numpy(spark, units):
    values = [u / 40.0 for u in units]
    frame = spark.createDataFrame([("g", v) for v in values], "k string, v double")
    got = exact_quantiles(frame, ["k"], "v", {"q1": 0.25, "q2": 0.5, "q3": 0.75}, bucket_scale=1.0).first()
    expected = np.percentile(values, [25, 50, 75])
    assert [got["q1"], got["q2"], got["q3"]] == pytest.approx(list(expected), rel=1e-12, abs=1e-12)
    median = exact_median(frame, ["k"], "v").first()
    assert median["median"] == pytest.approx(float(np.median(values)), rel=1e-12)
    single = exact_quantiles(frame, ["k"], "v", {"q1": 0.25, "q3": 0.75}, bucket_scale=None).first()
    assert [single["q1"], single["q3"]] == pytest.approx([expected[0], expected[2]], rel=1e-12, abs=1e-12)
    assert median["n"] == len(values)


def test_interpretation_lines_and_significant_rows(spark):
    rows = [
        ("b_cell", 1.25, 0.0000123456, True),
        ("nk_cell", -0.5, 0.25, False),
        ("monocyte", None, None, False),
    ]
    schema = "population string, median_difference_pct double, fdr_adjusted_p_value double, significant_at_fdr_0_05 boolean"
    lines = {r["population"]: r["message"] for r in comparison.interpret(spark.createDataFrame(rows, schema)).collect()}
    assert lines == {
        "b_cell": "b_cell: significant; median difference = 1.250 percentage points (higher in responders); FDR-adjusted p = 1.235e-05",
        "nk_cell": "nk_cell: not significant; median difference = -0.500 percentage points (higher in non-responders); FDR-adjusted p = 0.25",
        "monocyte": "monocyte: not significant; median difference = nan percentage points (higher in non-responders); FDR-adjusted p = nan",
    }


def test_significant_populations_on_given_tables(spark, sf001):
    table = comparison.population_statistics(spark, sf001).collect()
    expected = sorted((r["fdr_adjusted_p_value"], r["population"]) for r in table if (r["fdr_adjusted_p_value"] or 1) < 0.05)
    assert [(r["fdr_adjusted_p_value"], r["population"]) for r in comparison.significant_populations(spark, sf001).collect()] == expected
