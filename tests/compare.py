"""Row comparison between Spark results and DuckDB reference statements."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from streamgrid.schemas import TABLE_SCHEMAS

_FLOAT_TYPES = (T.FloatType, T.DoubleType)


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _cell(v, is_float: bool):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and np.isnan(v) and not is_float:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return int(ts.value // 1000)
    if isinstance(v, dt.date):
        return int(pd.Timestamp(v).value // 1000)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if is_float:
        return float(v)
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def spark_rows(df: DataFrame) -> tuple[pd.DataFrame, list[str]]:
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, _FLOAT_TYPES)]
    rows = [tuple(r) for r in df.collect()]
    return pd.DataFrame(rows, columns=df.columns, dtype=object), floats


def _normalise(df: pd.DataFrame, floats: list[str]) -> pd.DataFrame:
    out = {}
    for c in df.columns:
        out[c] = [_cell(v, c in floats) for v in df[c].tolist()]
    return pd.DataFrame(out, dtype=object)


def assert_same_rows(actual: DataFrame, expected: pd.DataFrame, rtol: float = 1e-6) -> None:
    """Same multiset of rows: exact on non-float columns, relative tolerance on floats."""
    a_raw, floats = spark_rows(actual)
    assert list(a_raw.columns) == list(expected.columns), (list(a_raw.columns), list(expected.columns))
    assert len(a_raw) == len(expected), (len(a_raw), len(expected))
    a, e = _normalise(a_raw, floats), _normalise(expected, floats)
    exact = [c for c in a.columns if c not in floats]
    keyed = []
    for df in (a, e):
        key = df[exact].astype(str).agg("|".join, axis=1) if exact else pd.Series([""] * len(df))
        rounded = [df[c].map(lambda v: "None" if v is None else f"{v:.4f}") for c in floats]
        for r in rounded:
            key = key + "|" + r
        keyed.append(df.assign(_key=key.values).sort_values("_key", kind="mergesort").reset_index(drop=True))
    a, e = keyed
    for c in exact:
        mism = [i for i, (x, y) in enumerate(zip(a[c], e[c])) if x != y]
        assert not mism, f"column {c}: {[a[c][i] for i in mism[:5]]} vs {[e[c][i] for i in mism[:5]]}"
    for c in floats:
        x = np.array([np.nan if v is None else v for v in a[c]], dtype=float)
        y = np.array([np.nan if v is None else v for v in e[c]], dtype=float)
        ok = np.isclose(x, y, rtol=rtol, atol=1e-9, equal_nan=True)
        assert ok.all(), f"column {c}: {x[~ok][:5]} vs {y[~ok][:5]}"
