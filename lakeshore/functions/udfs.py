"""User code that plugs into SQL: a vectorised scalar function and a table function.

The library's own versions of these computations use built-ins (``F.get`` for safe indexing,
``operators.logs.explode_events`` for event arrays); these show how a team registers its own.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

EVENT_ROWS_SCHEMA = "event_index int, event_name string, event_json string"


def element_at_index(values: pd.Series, index: pd.Series) -> pd.Series:
    """Element ``index`` (0-based) of each array, or null when the index is out of range."""
    out = []
    for arr, i in zip(values, index):
        ok = arr is not None and i is not None and 0 <= int(i) < len(arr)
        out.append(arr[int(i)] if ok else None)
    return pd.Series(out, dtype=object)


class EventRows:
    """One row per element of a JSON event array that is an object with a non-empty 'en'."""

    def eval(self, et_json: str | None):
        if not et_json or not et_json.strip():
            return
        try:
            events = json.loads(et_json)
        except ValueError:
            return
        if not isinstance(events, list):
            return
        for i, e in enumerate(events):
            if isinstance(e, dict) and isinstance(e.get("en"), str) and e["en"]:
                yield i, e["en"], json.dumps(e, separators=(",", ":"))


def register(spark: SparkSession) -> None:
    """Register the functions for SQL as ``element_at_index(arr, i)`` and ``event_rows(et)``."""
    spark.udf.register("element_at_index", F.pandas_udf(element_at_index, "string"))
    spark.udtf.register("event_rows", udtf(EventRows, returnType=EVENT_ROWS_SCHEMA))
