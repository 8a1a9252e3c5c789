"""Row-set comparison between Spark results and DuckDB statements."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _canon(v, digits: int):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return _canon(v.item(), digits)
    if v is pd.NA:
        return None
    return v


def canonical_rows(frame: pd.DataFrame, columns: list[str], digits: int = 6) -> list[tuple]:
    rows = [tuple(_canon(v, digits) for v in rec) for rec in frame[columns].astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, duck: pd.DataFrame, digits: int = 6) -> None:
    columns = spark_df.columns
    assert list(duck.columns) == columns, f"columns differ: {list(duck.columns)} vs {columns}"
    mine = canonical_rows(spark_df.toPandas(), columns, digits)
    theirs = canonical_rows(duck, columns, digits)
    assert len(mine) == len(theirs), f"row counts differ: spark {len(mine)} vs duckdb {len(theirs)}"
    for a, b in zip(mine, theirs):
        assert a == b, f"first differing row:\n spark  {a}\n duckdb {b}"
