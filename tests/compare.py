"""Compare a Spark result with a reference SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

RAW_TABLES = (
    "gen_readings",
    "unit_register",
    "market_prices",
    "api_responses",
    "daily_history",
    "fuel_mix_history",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]").astype(object).where(out[c].notna(), None)
        elif s.dtype == object:
            out[c] = s.map(lambda v: tuple(v) if isinstance(v, (list,)) or hasattr(v, "tolist") and not isinstance(v, str) else v)
    return out


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.6g}")
    return (1, str(v))


def _same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a_null = a is None or (isinstance(a, float) and math.isnan(a))
    b_null = b is None or (isinstance(b, float) and math.isnan(b))
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(pd.Timestamp(a)) == str(pd.Timestamp(b))
    return a == b


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = _normalise(pdf)
    rows = [tuple(None if v is pd.NA or (isinstance(v, float) and math.isnan(v)) else v for v in r) for r in pdf.itertuples(index=False)]
    rows = [tuple(v.item() if hasattr(v, "item") else v for v in r) for r in rows]
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def assert_same_rows(spark_df, con, sql: str, *, check_columns: bool = True):
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    if check_columns:
        assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    else:
        want = want[list(got.columns)]
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for i, (rg, rw) in enumerate(zip(g, w)):
        if not all(_same(a, b) for a, b in zip(rg, rw)):
            raise AssertionError(f"row {i} differs:\n spark {rg}\n sql   {rw}")
