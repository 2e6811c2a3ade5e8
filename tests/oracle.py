"""Compare a Spark result with DuckDB reference SQL over the same parquet tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("epos", "products", "stores", "plans", "discount_trials", "store_weeks")


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame, columns: list[str], digits: int) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in columns:
        s = df[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]").astype(str)
        elif pd.api.types.is_bool_dtype(s):
            s = s.astype(object)
        elif pd.api.types.is_numeric_dtype(s):
            s = pd.to_numeric(s, errors="coerce").astype("float64").round(digits)
            s = s.where(~(s.abs() < 10 ** -digits), 0.0)
        elif s.dtype == object:
            s = s.map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else (str(v) if v is not None and not isinstance(v, float) else v))
        out[c] = s
    return out


def compare(spark_df, sql: str, data_dir: str, digits: int = 6, rel: float = 1e-9) -> tuple[bool, str]:
    """True when both sides hold the same rows in any order.

    Rows are matched after sorting on values rounded to 4 places; numbers then
    must agree to ``digits`` places or a relative ``rel`` (sums of many
    doubles differ in the last bits between engines).
    """
    left = spark_df.toPandas()
    right = duckdb_result(sql, data_dir)
    cols = list(left.columns)
    missing = [c for c in cols if c not in right.columns]
    if missing:
        return False, f"columns missing in SQL result: {missing}"
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs sql {len(right)}"
    a = _normalise(left, cols, digits)
    b = _normalise(right, cols, digits)
    keys_a = _normalise(left, cols, 4).astype(str)
    keys_b = _normalise(right, cols, 4).astype(str)
    a = a.loc[keys_a.sort_values(cols).index].reset_index(drop=True)
    b = b.loc[keys_b.sort_values(cols).index].reset_index(drop=True)
    bad = pd.Series(False, index=a.index)
    for c in cols:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) and pd.api.types.is_float_dtype(y):
            both_nan = x.isna() & y.isna()
            close = np.isclose(x.fillna(0), y.fillna(0), rtol=rel, atol=10 ** -digits) & (x.isna() == y.isna())
            bad |= ~(close | both_nan)
        else:
            bad |= x.astype(str) != y.astype(str)
    if bad.any():
        i = int(np.flatnonzero(bad.values)[0])
        return False, f"{int(bad.sum())} rows differ; first spark {a.iloc[i].to_dict()} sql {b.iloc[i].to_dict()}"
    return True, "ok"
