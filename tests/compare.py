"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["readings", "oversight_log", "run_documents", "forest_nodes"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is None else v.tz_convert("UTC").tz_localize(None)
    if hasattr(v, "item"):
        return v.item()
    return v


def same_rows(actual: pd.DataFrame, expected: pd.DataFrame, cols=None, rel=1e-9, abs_tol=1e-9):
    cols = cols or list(expected.columns)
    assert set(cols) <= set(actual.columns), f"missing columns {set(cols) - set(actual.columns)}"
    a = [tuple(_norm(x) for x in r) for r in actual[cols].itertuples(index=False)]
    e = [tuple(_norm(x) for x in r) for r in expected[cols].itertuples(index=False)]
    assert len(a) == len(e), f"{len(a)} rows against {len(e)}"
    key = lambda r: tuple((0, "") if x is None else (1, str(x) if not isinstance(x, float) else f"{x:.6e}") for x in r)
    a.sort(key=key)
    e.sort(key=key)
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, f"{c}: {x} != {y}"
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol) or (
                        math.isinf(x) and math.isinf(y)), f"{c}: {x} != {y}"
            else:
                if hasattr(x, "to_pydatetime"):
                    x = x.to_pydatetime()
                if hasattr(y, "to_pydatetime"):
                    y = y.to_pydatetime()
                if isinstance(x, dt.datetime) != isinstance(y, dt.datetime) and isinstance(x, dt.date) \
                        and isinstance(y, dt.date):
                    x = x.date() if isinstance(x, dt.datetime) else x
                    y = y.date() if isinstance(y, dt.datetime) else y
                assert x == y, f"{c}: {x!r} != {y!r}"
