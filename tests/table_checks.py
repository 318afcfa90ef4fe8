"""Table folders, and comparisons of Spark results with DuckDB statements and pandas frames."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import types as T

DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """The folder of one table set: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    return os.path.join(DATA_DIR, name)


def duck_query(tables_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every Parquet table of ``tables_dir`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con.execute(sql).df()


def _norm(value, dtype):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT or value is pd.NA:
        return None
    if isinstance(dtype, T.ArrayType):
        return tuple(_norm(v, dtype.elementType) for v in list(value))
    if isinstance(dtype, T.DateType):
        if isinstance(value, (pd.Timestamp, dt.datetime)):
            value = value.date()
        if isinstance(value, np.datetime64):
            value = pd.Timestamp(value).date()
        return value.isoformat()
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return float(value)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return int(value)
    if isinstance(dtype, T.BooleanType):
        return bool(value)
    if isinstance(value, decimal.Decimal):
        return float(value)
    return value


def _rows(pdf: pd.DataFrame, schema: T.StructType):
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(_norm(v, f.dataType) for v, f in zip(rec, schema.fields)))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (1, repr(v))
                 for v in row)


def assert_same_rows(actual_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6):
    """Compare a Spark DataFrame with an expected pandas frame as multisets of rows."""
    schema = actual_df.schema
    assert list(expected.columns) == schema.names, (list(expected.columns), schema.names)
    got = sorted(_rows(actual_df.toPandas(), schema), key=_key)
    want = sorted(_rows(expected, schema), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for a, b, f in zip(g, w, schema.fields):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (f.name, g, w)
            else:
                assert a == b, (f.name, g, w)


def assert_matches_sql(actual_df, tables_dir: str, sql: str, **kw):
    assert_same_rows(actual_df, duck_query(tables_dir, sql), **kw)
