"""Shared fixtures: one local Spark session and a DuckDB view catalog per data folder."""

from __future__ import annotations

import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from fleetgauge.session import build_session

TABLES = [
    "snapshots", "raw_variables", "os_captures", "mounts", "master_status", "replica_status",
    "processes", "sources", "receipts", "rules", "custom_queries", "charts",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="fleetgauge-test-ckpt-")
    s = build_session("local[4]", "fleetgauge-tests", 8, checkpoint=ckpt)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return sf_dir("sf0.01")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.execute(sql).df()


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: type(v).__name__ == "Decimal").any():
            df[c] = s.map(lambda v: float(v) if v is not None else np.nan)
        elif s.dtype == object:
            df[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def assert_same(spark_df, expected: pd.DataFrame) -> None:
    a = normalise(spark_df.toPandas())
    b = normalise(expected[list(a.columns)])
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} expected"
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y):
            ok = np.isclose(x.astype(float), y.astype(float), rtol=1e-9, atol=1e-9, equal_nan=True)
        else:
            ok = (x.astype(str) == y.astype(str)).values
        assert ok.all(), f"column {c}: {list(x[~ok][:3])} vs {list(y[~ok][:3])}"
