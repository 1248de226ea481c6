"""Builders for small made-up sheet lines used by the tests."""

from __future__ import annotations

import datetime as dt

from cohortspark.sources import SHEET_SCHEMA

BASE_TIME = dt.datetime(2026, 1, 1, 12, 0, 0)


def line(file="uploads/P1/a.csv", number=2, minutes=0, **fields):
    """One sheet row; unspecified fields get a clean, valid value."""
    values = {
        "project": "PRJ0001",
        "subject": "SBJ000000001",
        "condition": "melanoma",
        "age": "40",
        "sex": "M",
        "treatment": "miraclib",
        "response": "yes",
        "sample": "SMP000000001",
        "sample_type": "PBMC",
        "time_from_treatment_start": "0",
        "b_cell": "10",
        "cd8_t_cell": "20",
        "cd4_t_cell": "30",
        "nk_cell": "15",
        "monocyte": "25",
        "comment": None,
    }
    values.update(fields)
    return (file, number, BASE_TIME + dt.timedelta(minutes=minutes), *[values[f.name] for f in SHEET_SCHEMA.fields[3:]])


def sheet(spark, rows):
    return spark.createDataFrame(rows, SHEET_SCHEMA)
