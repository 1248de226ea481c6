"""Whole queries without reference SQL, checked against brute-force pandas versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from cohortspark.plans import approximate, baseline, comparison

DECLARED = ["b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte"]


def brute_comparison(cohort: pd.DataFrame) -> pd.DataFrame:
    """Arm sizes, medians, pair-counted U, normal or enumerated p and BH q for one family."""
    rows = []
    for population in DECLARED:
        values = cohort[(cohort.population == population) & cohort.percentage.notna()]
        x = values[values.response_group == "Responder"].percentage.to_numpy()
        y = values[values.response_group == "Non-responder"].percentage.to_numpy()
        u = p = None
        if len(x) and len(y):
            u = float((x[:, None] > y[None, :]).sum() + 0.5 * (x[:, None] == y[None, :]).sum())
            _, counts = np.unique(np.concatenate([x, y]), return_counts=True)
            ties = float((counts.astype(float) ** 3 - counts).sum())
            n1, n2 = len(x), len(y)
            if min(n1, n2) <= 8 and ties == 0:
                p = None  # exact path: checked in the operator tests
            else:
                n = n1 + n2
                sigma = math.sqrt(n1 * n2 / 12 * ((n + 1) - ties / (n * (n - 1))))
                p = 1.0 if sigma == 0 else min(1.0, math.erfc(((abs(u - n1 * n2 / 2) - 0.5) / sigma) / math.sqrt(2)))
        rows.append(
            {
                "population": population,
                "responder_n": len(x),
                "non_responder_n": len(y),
                "responder_median_pct": float(np.median(x)) if len(x) else None,
                "non_responder_median_pct": float(np.median(y)) if len(y) else None,
                "mann_whitney_u": u,
                "p_value": p,
            }
        )
    # q of a p-value is the least p * m / rank among it and all that are as large or larger, at most 1.
    known = sorted(row["p_value"] for row in rows if row["p_value"] is not None)
    for row in rows:
        bounds = [p * len(rows) / rank for rank, p in enumerate(known, 1) if row["p_value"] is not None and p >= row["p_value"]]
        row["fdr_adjusted_p_value"] = min([1.0, *bounds]) if bounds else None
    table = pd.DataFrame(rows)
    return table


def _check(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    got = got.set_index("population")
    for _, row in expected.iterrows():
        mine = got.loc[row.population]
        assert mine.responder_n == row.responder_n and mine.non_responder_n == row.non_responder_n
        for column in ("responder_median_pct", "non_responder_median_pct", "mann_whitney_u"):
            if row[column] is None or pd.isna(row[column]):
                assert pd.isna(mine[column])
            else:
                assert mine[column] == pytest.approx(row[column], rel=1e-12)
        if row.p_value is not None and not pd.isna(row.p_value):
            assert mine.p_value == pytest.approx(row.p_value, rel=1e-9)
            assert mine.fdr_adjusted_p_value == pytest.approx(row.fdr_adjusted_p_value, rel=1e-9)


def test_population_statistics(spark, sf001):
    cohort = baseline.analysis_cohort_rows(baseline.StudyTables.read(spark, sf001)).toPandas()
    _check(comparison.population_statistics(spark, sf001).toPandas(), brute_comparison(cohort))


def test_statistics_by_timepoint(spark, sf001):
    cohort = baseline.analysis_cohort_rows(baseline.StudyTables.read(spark, sf001)).toPandas()
    got = comparison.statistics_by_timepoint(spark, sf001).toPandas()
    assert set(got.time_from_treatment_start) == set(cohort.time_from_treatment_start)
    assert len(got) == 5 * cohort.time_from_treatment_start.nunique()
    for time, rows in cohort.groupby("time_from_treatment_start"):
        _check(got[got.time_from_treatment_start == time].drop(columns="time_from_treatment_start"), brute_comparison(rows))


def test_statistics_by_project_largest_projects(spark, sf001):
    cohort = baseline.analysis_cohort_rows(baseline.StudyTables.read(spark, sf001)).toPandas()
    got = comparison.statistics_by_project(spark, sf001).toPandas()
    assert len(got) == 5 * cohort.project.nunique()
    for project in cohort.project.value_counts().index[:4]:
        rows = cohort[cohort.project == project]
        _check(got[got.project == project].drop(columns="project"), brute_comparison(rows))


def test_grid_contains_the_study_cohort(spark, sf001):
    grid = comparison.cohort_grid_statistics(spark, sf001).toPandas()
    study = comparison.population_statistics(spark, sf001).toPandas().set_index("population")
    cell = grid[(grid.indication == "melanoma") & (grid.treatment == "miraclib") & (grid.sample_type == "PBMC")]
    cell = cell.drop(columns=["indication", "treatment", "sample_type"]).set_index("population").loc[study.index]
    pd.testing.assert_frame_equal(cell, study, check_dtype=False)


def _rank_ok(values: np.ndarray, estimate: float, q: float) -> bool:
    values = np.sort(values)
    n = len(values)
    lo, hi = np.searchsorted(values, estimate, "left"), np.searchsorted(values, estimate, "right") - 1
    target = q * (n - 1)
    return estimate in values and min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n + 1


def test_approximate_quartiles_within_rank_error(spark, sf001):
    cohort = baseline.analysis_cohort_rows(baseline.StudyTables.read(spark, sf001)).toPandas()
    for row in approximate.approx_arm_quantiles(spark, sf001).collect():
        values = cohort[
            (cohort.population == row.population) & (cohort.response_group == row.response_group) & cohort.percentage.notna()
        ].percentage.to_numpy()
        assert row.n == len(values)
        assert row.q1 <= row.median <= row.q3
        for q, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert _rank_ok(values, estimate, q)


def test_approximate_subjects_within_five_percent(spark, sf001):
    sheet = spark.read.parquet(f"{sf001}/sample_sheet.parquet").toPandas()
    exact = sheet[sheet.project.notna()].groupby("project").agg(lines=("sheet_file", "size"), subjects=("subject", "nunique"))
    got = approximate.approx_subjects_by_project(spark, sf001).toPandas().set_index("project")
    assert set(got.index) == set(exact.index)
    for project, row in exact.iterrows():
        assert got.loc[project, "lines"] == row.lines
        assert abs(got.loc[project, "subjects"] - row.subjects) <= 0.05 * row.subjects


def test_approximate_medians_by_project_within_rank_error(spark, sf001):
    from cohortspark.operators import cohorts
    from cohortspark.operators import composition as comp
    from cohortspark.sources import StudyTables

    rows = comp.cell_frequencies(StudyTables.read(spark, sf001), sample_filter=cohorts.response_condition()).toPandas()
    rows = rows[rows.percentage.notna()]
    got = approximate.approx_population_medians_by_project(spark, sf001).toPandas()
    assert len(got) == rows.groupby(["project", "population", "response"]).ngroups
    for row in got.itertuples():
        values = rows[
            (rows.project == row.project) & (rows.population == row.population) & (rows.response == row.response)
        ].percentage.to_numpy()
        assert row.n == len(values)
        assert _rank_ok(values, row.median, 0.5)
