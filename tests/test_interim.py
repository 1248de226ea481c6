"""Monthly looks at the sheets received so far, against a plain replay of every look."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from cohortspark.config import DECLARED_POPULATIONS
from cohortspark.operators import sheet as sh
from cohortspark.operators.interim import look_histograms, look_lines, monthly_looks
from cohortspark.plans import comparison
from tests.sheets import BASE_TIME, line, sheet
from tests.test_query_brute_force import _check, brute_comparison

ARMS = {"yes": "Responder", "no": "Non-responder"}


def replay(lines: pd.DataFrame, end: pd.Timestamp) -> pd.DataFrame:
    """Cohort values at a look, from the valid lines in order of arrival."""
    samples, indications = {}, {}
    for row in lines[lines.uploaded_at < end].itertuples():
        indications.setdefault(row.subject, row.condition)
        samples[row.sample] = row
    values = []
    for row in samples.values():
        counts = [getattr(row, p) for p in DECLARED_POPULATIONS]
        in_cohort = (indications[row.subject].lower(), row.treatment.lower(), row.sample_type.upper()) == ("melanoma", "miraclib", "PBMC")
        if in_cohort and row.response in ARMS and sum(counts):
            values += [(p, ARMS[row.response], round(100 * c / sum(counts) * 10000) / 10000) for p, c in zip(DECLARED_POPULATIONS, counts, strict=True)]
    return pd.DataFrame(values, columns=["population", "response_group", "percentage"])


def test_every_look_on_given_sheets(spark, sf0001, odd):
    for folder in (sf0001, odd):
        lines = sh.parse_sheet_lines(spark.read.parquet(f"{folder}/sample_sheet.parquet")).filter("valid").toPandas()
        lines = lines.sort_values(["uploaded_at", "sheet_file", "sheet_line"])
        got = comparison.interim_analyses(spark, folder).toPandas()
        months = pd.date_range(lines.uploaded_at.min().to_period("M").start_time, lines.uploaded_at.max(), freq="MS")
        assert sorted(got.month) == sorted(m.date() for m in months for _ in DECLARED_POPULATIONS)
        for month in months:
            _check(got[got.month == month.date()], brute_comparison(replay(lines, month + pd.DateOffset(months=1))))


def test_values_enter_and_leave(spark):
    month = 31 * 24 * 60
    rows = [
        line(number=2, sample="S1"),
        line(number=3, sample="S1", minutes=2 * month, response="no"),
        line(number=4, sample="S2", minutes=4 * month, response=""),
    ]
    valid = sh.parse_sheet_lines(sheet(spark, rows)).filter("valid")
    looks = monthly_looks(valid)
    got = look_histograms(valid, looks).filter("population = 'b_cell'").orderBy("month").collect()
    assert BASE_TIME.month == 1 and looks.count() == 5
    arms = ["Responder"] * 2 + ["Non-responder"] * 3
    assert [(r.month, r.response_group, r.percentage, r._c) for r in got] == [(dt.date(2026, 1 + i, 1), arm, 10.0, 1) for i, arm in enumerate(arms)]
    assert monthly_looks(valid.limit(0)).count() == 0 == look_histograms(valid.limit(0), looks).count()


def test_looks_keep_only_the_fields_they_need(spark):
    rows = [line(number=2, sample="S1"), line(number=2, sample="S1"), line(number=3, sample="S2", age="x")]
    kept = look_lines(sheet(spark, rows))
    assert [(r.sheet_line, r.sample) for r in kept.collect()] == [(2, "S1")]
    assert not {"project", "age", "sex", "time_from_treatment_start", "comment"} & set(kept.columns)
