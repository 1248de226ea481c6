"""Shared fixtures: a local session, the test-table folders and a DuckDB reference."""

from __future__ import annotations

import os
import posixpath
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

STUDY_TABLES = ("sample_sheet", "subjects", "samples", "cell_counts", "cell_populations")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cohortspark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    session.conf.set("spark.cohortspark.outputDir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return posixpath.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return posixpath.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return posixpath.join(data_root, "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in STUDY_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{posixpath.join(folder, name + '.parquet')}')")
    return con


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    return duck_for(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck_for(odd)


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for column in out.columns:
        series = out[column]
        if pd.api.types.is_datetime64_any_dtype(series):
            if getattr(series.dt, "tz", None) is not None:
                series = series.dt.tz_convert("UTC").dt.tz_localize(None)
            out[column] = series.astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(series) or series.dtype == object and series.map(type).eq(bool).any():
            out[column] = series.astype(object)
        elif pd.api.types.is_numeric_dtype(series):
            out[column] = series.astype("float64")
    return out.astype(object).where(out.notna(), None)


def _sort_key(value):
    if value is None:
        return (1, "")
    if isinstance(value, float):
        return (0, f"{value:.6g}")
    return (0, str(value))


def assert_same_rows(
    got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, ordered: bool = False, keys=None
) -> None:
    """Same columns and the same multiset of rows (or the same sequence when ``ordered``)."""
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = _normalise(got), _normalise(expected[list(got.columns)])
    if not ordered:
        order = list(keys) if keys else list(g.columns)
        g = g.sort_values(order, key=lambda s: s.map(_sort_key)).reset_index(drop=True)
        e = e.sort_values(order, key=lambda s: s.map(_sort_key)).reset_index(drop=True)
    for column in g.columns:
        for a, b in zip(g[column], e[column], strict=True):
            if a is None or b is None:
                assert a is None and b is None, (column, a, b)
            elif isinstance(a, float) and isinstance(b, float):
                assert np.isclose(a, b, rtol=rtol, atol=1e-12), (column, a, b)
            else:
                assert a == b, (column, a, b)
