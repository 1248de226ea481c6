"""Site-adjusted comparison, balance of the arms and effect sizes, against plain loops over made-up and given rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.operators import mannwhitney as mw
from cohortspark.operators.balance import standardized_differences
from cohortspark.operators.effects import STEPS, TOP, shift_estimates, shift_of
from cohortspark.operators.strata import stratified_statistics
from cohortspark.plans import evidence
from cohortspark.plans.baseline import analysis_cohort_rows
from cohortspark.sources import StudyTables

VALUES = "project string, population string, response_group string, percentage double"


def adjusted(spark, rows):
    u = mw.mann_whitney_u(spark.createDataFrame(rows, VALUES), ["project", "population"], bucket_scale=None)
    return {r["population"]: r for r in stratified_statistics(u, ["population"]).collect()}


def van_elteren(strata):
    """Number of strata, arm sizes and z for a list of (responder values, non-responder values)."""
    strata = [(x, y) for x, y in strata if x and y]
    excess = variance = 0.0
    for x, y in strata:
        n = len(x) + len(y)
        u = sum((a > b) + 0.5 * (a == b) for a in x for b in y)
        ties = sum((x + y).count(v) ** 3 - (x + y).count(v) for v in set(x + y))
        excess += (u - len(x) * len(y) / 2) / (n + 1)
        variance += len(x) * len(y) / 12 * (n + 1 - ties / (n * (n - 1))) / (n + 1) ** 2
    z = excess / math.sqrt(variance) if variance > 1e-12 else 0.0
    return len(strata), sum(len(x) for x, _ in strata), sum(len(y) for _, y in strata), z


def by_stratum(rows, population):
    strata = {}
    for project, name, arm, value in rows:
        if name == population and value is not None:
            strata.setdefault(project, ([], []))[arm == "Non-responder"].append(value)
    return list(strata.values())


def test_projects_are_compared_within_themselves(spark):
    rng = random.Random(5)
    arms = ["Responder", "Non-responder"]
    rows = [(f"P{rng.randrange(6)}", "b_cell", rng.choice(arms), float(rng.randrange(12))) for _ in range(120)]
    rows += [("one arm", "b_cell", "Responder", 50.0), ("P0", "b_cell", "Responder", None)]
    rows += [("P1", "monocyte", arm, 3.0) for arm in arms * 2]
    got = adjusted(spark, rows)
    strata, n1, n2, z = van_elteren(by_stratum(rows, "b_cell"))
    row = got["b_cell"]
    assert (row["strata"], row["n1"], row["n2"]) == (strata, n1, n2) and row["z"] == pytest.approx(z)
    assert row["p_value"] == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))
    assert (got["monocyte"]["z"], got["monocyte"]["p_value"]) == (0.0, 1.0)
    shifted = adjusted(spark, [(p, c, arm, v + 100 if p == "P2" and v is not None else v) for p, c, arm, v in rows])
    assert shifted["b_cell"]["z"] == pytest.approx(z, rel=1e-12)


def test_site_adjusted_statistics_on_given_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        cohort = analysis_cohort_rows(StudyTables.read(spark, folder)).select(*VALUES.replace(" string", "").replace(" double", "").split(", "))
        rows = [tuple(r) for r in cohort.collect()]
        got = evidence.site_adjusted_statistics(spark, folder).collect()
        assert len(got) == 5
        for row in got:
            strata, n1, n2, z = van_elteren(by_stratum(rows, row["population"]))
            assert (row["projects"], row["responder_n"], row["non_responder_n"]) == (strata, n1, n2)
            assert row["z"] == (pytest.approx(z, abs=1e-9) if strata else None)
            assert (row["fdr_adjusted_p_value"] is None) == (row["p_value"] is None)


def test_balance_by_hand(spark):
    yes, no = "Responder", "Non-responder"
    rows = [(yes, 40, "M", "P1"), (yes, 50, "F", "P1"), (yes, None, None, "P2"), (no, 30, "M", "P1"), (no, 40, "M", ""), (no, 50, "M", "P1")]
    table = spark.createDataFrame(rows, "response_group string, age long, gender string, project string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in standardized_differences(table, "age", ["gender", "project"]).collect()}
    assert set(got) == {("age", "mean"), ("gender", "M"), ("gender", "F"), ("project", "P1"), ("project", "P2"), ("project", "")}
    assert got["age", "mean"] == pytest.approx((2, 3, 45.0, 40.0, 5 / math.sqrt((50 + 100) / 2)))
    assert got["gender", "M"] == pytest.approx((2, 3, 0.5, 1.0, -0.5 / math.sqrt(0.25 / 2)))
    assert got["project", "P1"] == (3, 3, pytest.approx(2 / 3), pytest.approx(2 / 3), 0.0)
    nobody = standardized_differences(table.limit(0), "age", ["gender"]).collect()
    assert [tuple(r) for r in nobody] == [("age", "mean", 0, 0, None, None, None)]


def counts_of(values):
    return np.bincount([round(v * STEPS) for v in values], minlength=TOP + 1)


def slow_shift(x, y):
    differences = sorted(round(a * STEPS) - round(b * STEPS) for a in x for b in y)
    pairs = len(differences)
    k = max(1, math.floor(pairs / 2 - 1.959964 * math.sqrt(pairs * (len(x) + len(y) + 1) / 12)))
    middle = (differences[(pairs - 1) // 2] + differences[pairs // 2]) / 2
    return tuple(round(d / STEPS, 5) for d in (middle, differences[k - 1], differences[pairs - k]))


def test_shift_is_the_median_of_all_differences():
    assert shift_of(counts_of([1, 2, 3]), counts_of([4, 5, 6])) == (-3.0, -5.0, -1.0)
    rng = random.Random(2)
    for size in (1, 2, 5, 40):
        x, y = ([rng.choice([0.0, 100.0, rng.randrange(10**6) / 10**4]) for _ in range(n)] for n in (size, size + 3))
        assert shift_of(counts_of(x), counts_of(y)) == slow_shift(x, y)


def test_effect_sizes_on_given_tables(spark, sf001):
    cohort = analysis_cohort_rows(StudyTables.read(spark, sf001)).toPandas()
    for row in evidence.response_effect_sizes(spark, sf001).collect():
        values = cohort[(cohort.population == row["population"]) & cohort.percentage.notna()]
        x, y = (values[values.response_group == arm].percentage.tolist() for arm in ("Responder", "Non-responder"))
        assert (row["responder_n"], row["non_responder_n"]) == (len(x), len(y))
        assert (row["shift_pct"], row["shift_low_pct"], row["shift_high_pct"]) == slow_shift(x, y)
        assert row["superiority"] == pytest.approx(sum((a > b) + 0.5 * (a == b) for a in x for b in y) / len(x) / len(y))


def test_effect_sizes_without_an_arm(spark):
    rows = [("b_cell", "Responder", 1.0, 3), ("b_cell", "Non-responder", None, 2)]
    got = shift_estimates(spark.createDataFrame(rows, "population string, response_group string, percentage double, _c long")).collect()
    assert [tuple(r) for r in got] == [("b_cell", None, None, None)]


def newton(x, y):
    """Coefficients and standard errors of a logistic regression, all rows at once."""
    x, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        information = x.T * (p * (1 - p)) @ x
        beta = beta + np.linalg.solve(information, x.T @ (y - p))
    return beta, np.sqrt(np.diag(np.linalg.inv(information)))


ODDS_ROWS = "population string, yes int, percentage double, age long, male int"


def test_adjusted_odds_by_newton_and_where_there_are_none(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.uniform(5, 30, 300).round(4), rng.integers(20, 80, 300), rng.integers(0, 2, 300)])
    y = (rng.random(300) < 1 / (1 + np.exp(3 - 0.2 * x[:, 0] + 0.5 * x[:, 2]))).astype(int)
    # Made-up groups without a finite maximum: told apart by share, told apart by gender in part, one age only.
    kinds = {
        "b_cell": (x, y),
        "cd4_t_cell": (x, (x[:, 0] > 17).astype(int)),
        "nk_cell": (x, np.where(x[:, 2] == 1, 1, y)),
        "monocyte": (x * [1, 0, 1] + [0, 50, 0], y),
    }
    rows = [(name, int(b), float(a[0]), int(a[1]), int(a[2])) for name, (xs, ys) in kinds.items() for a, b in zip(xs, ys, strict=True)]
    got = {r["population"]: r for r in evidence.response_odds(spark, spark.createDataFrame(rows, ODDS_ROWS)).collect()}
    beta, errors = newton(x, y)
    row = got["b_cell"]
    assert row["odds_ratio"] == pytest.approx(math.exp(beta[1]), rel=1e-8)
    assert row["odds_ratio_high"] == pytest.approx(math.exp(beta[1] + 1.959964 * errors[1]), rel=1e-8)
    assert row["p_value"] == pytest.approx(math.erfc(abs(beta[1] / errors[1]) / math.sqrt(2)), rel=1e-6)
    assert row["fdr_adjusted_p_value"] == pytest.approx(min(1, 5 * row["p_value"]))
    for name in ("cd4_t_cell", "nk_cell", "monocyte"):
        assert got[name]["responder_n"] == kinds[name][1].sum() and got[name]["odds_ratio"] is None and got[name]["p_value"] is None
    assert tuple(got["cd8_t_cell"])[1:] == (0, 0, None, None, None, None, None)
    months = spark.createDataFrame(rows, ODDS_ROWS).filter("population = 'b_cell'").withColumn("age", F.col("age") * 12)
    again = evidence.response_odds(spark, months).filter("population = 'b_cell'").first()
    assert again["odds_ratio"] == pytest.approx(row["odds_ratio"], rel=1e-9)


def test_adjusted_odds_on_given_tables(spark, sf001):
    tables = StudyTables.read(spark, sf001)
    cohort = analysis_cohort_rows(tables).toPandas().merge(tables.subjects.select("subject_id", "age").toPandas(), on="subject_id")
    gender = cohort.gender.str.upper()
    cohort = cohort[(cohort.time_from_treatment_start == 0) & gender.isin(["M", "F"]) & cohort.age.notna() & cohort.percentage.notna()]
    for row in evidence.adjusted_response_odds(spark, sf001).collect():
        rows = cohort[cohort.population == row["population"]]
        x = np.column_stack([rows.percentage, rows.age, rows.gender.str.upper() == "M"]).astype(float)
        y = (rows.response == "yes").to_numpy(float)
        assert (row["responder_n"], row["non_responder_n"]) == (y.sum(), len(y) - y.sum())
        assert row["odds_ratio"] == pytest.approx(math.exp(newton(x, y)[0][1]), rel=1e-7)
