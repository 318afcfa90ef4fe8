"""Event-time window aggregates that run unchanged on batch and streaming frames.

Windows are aligned to the Unix epoch, start inclusive and end exclusive (Spark's ``window``).
On a stream, add ``withWatermark`` on the time column before calling these to bound state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _window(ts: str, size: str, slide: str | None) -> Column:
    return F.window(ts, size, slide) if slide else F.window(ts, size)


def window_aggregate(df: DataFrame, ts: str, keys: Sequence[str], aggs: Sequence[Column],
                     size: str, slide: str | None = None) -> DataFrame:
    """Group by (window, *keys) and compute ``aggs``; adds ``window_start`` and ``window_end``."""
    out = df.groupBy(_window(ts, size, slide).alias("w"), *keys).agg(*aggs)
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *[c for c in out.columns if c != "w"])


def window_count(df: DataFrame, ts: str, keys: Sequence[str], size: str,
                 slide: str | None = None, name: str = "count") -> DataFrame:
    """Rows per key and tumbling (or, with ``slide``, sliding) window."""
    return window_aggregate(df, ts, keys, [F.count(F.lit(1)).alias(name)], size, slide)
