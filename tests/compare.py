"""Multiset comparison of Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["raw_records", "countries", "customs_regimes", "extract_lines"]


def duck(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 4))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        f = float(v)
        if f == 0:
            return ("n", 0.0)
        return ("n", float(f"{f:.9g}"))
    if isinstance(v, pd.Timestamp):
        return ("t", v.to_pydatetime().replace(tzinfo=None).isoformat())
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", dt.datetime(v.year, v.month, v.day).isoformat())
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, np.ndarray):
        return ("a", tuple(_norm(x) for x in v.tolist()))
    if isinstance(v, (list, tuple)):
        return ("a", tuple(_norm(x) for x in v))
    return ("s", str(v))


def rows_of_pandas(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple, np.ndarray)) and pd.isna(x)) else x)
                         for x in rec))
    return out


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-6) -> None:
    cols = spark_df.columns
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"reference lacks columns {missing}"
    got = sorted(rows_of_spark(spark_df), key=_key)
    want = sorted(rows_of_pandas(expected, cols), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if a == b:
                continue
            if a and b and a[0] == "n" and b[0] == "n" and math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-6):
                continue
            raise AssertionError(f"column {c}: {a!r} != {b!r}\nrow got={g}\nrow want={w}")
