"""Helpers to compare a Spark result with a DuckDB reference result."""

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["trips", "places", "landmarks", "counties", "zip_boxes", "roads", "granules", "swath_rows"]


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if type(v) is datetime.date:
        return pd.Timestamp(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(df: pd.DataFrame, columns) -> list:
    out = [tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, ref: pd.DataFrame):
    cols = spark_df.columns
    got = spark_df.toPandas()
    for c in cols:
        if str(got[c].dtype).startswith("datetime64"):
            got[c] = pd.to_datetime(got[c])
        if c in ref.columns and str(ref[c].dtype).startswith("datetime64"):
            ref[c] = pd.to_datetime(ref[c]).dt.tz_convert("UTC").dt.tz_localize(None) if getattr(ref[c].dt, "tz", None) else ref[c]
    a, b = rows(got, cols), rows(ref, cols)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} rows differ, e.g. {diff[:3]}"
