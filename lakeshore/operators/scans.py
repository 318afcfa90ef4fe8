"""Ordered scans per key that stay parallel when one key holds a large share of the rows.

A running value along an ordering (the previous row, a running maximum, the last non-null value)
is usually a window partitioned by the key, which puts a whole key in one task.  These scans
work in two levels instead: rows are windowed per (key, bucket) where the bucket is a coarse
slice of the ordering (a time range or a row-number range), and each bucket takes what it needs
from the buckets before it through a per-bucket summary.  The summary has one row per
(key, bucket), so even its per-key window is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"


def _prep(df: DataFrame, bucket: Column) -> DataFrame:
    return df.withColumn(_B, bucket)


def previous_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                    bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` holding column ``c`` of the previous row of the same key by ``order``
    (null on a key's first row).  ``bucket`` must be non-decreasing along ``order``."""
    d = _prep(df, bucket)
    inner = Window.partitionBy(*keys, _B).orderBy(*order)
    d = d.withColumn("_prev_in", F.lag(F.struct(*cols)).over(inner))
    summary = (d.groupBy(*keys, _B)
               .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_last")))
    across = Window.partitionBy(*keys).orderBy(_B)
    summary = summary.withColumn("_prev_b", F.lag("_last").over(across)).select(*keys, _B, "_prev_b")
    d = d.join(summary, [*keys, _B])
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_b"))
    return d.select(*df.columns, *[prev[c].alias(prefix + c) for c in cols])


def running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, bucket: Column,
                name: str, inclusive: bool = True) -> DataFrame:
    """Add ``name``: the maximum of ``value`` over the key's rows up to this row by ``order``
    (this row included unless ``inclusive`` is false).  An empty key prefix gives one global
    order."""
    d = _prep(df, bucket)
    part = [*keys, _B]
    inner = Window.partitionBy(*part).orderBy(*order)
    upto = Window.unboundedPreceding, (Window.currentRow if inclusive else -1)
    d = d.withColumn("_run", F.max(value).over(inner.rowsBetween(*upto)))
    summary = d.groupBy(*part).agg(F.max(value).alias("_bmax"))
    across = Window.partitionBy(*keys).orderBy(_B) if keys else Window.orderBy(_B)
    summary = summary.withColumn("_before", F.max("_bmax").over(
        across.rowsBetween(Window.unboundedPreceding, -1))).select(*part, "_before")
    d = d.join(summary, part)
    return d.select(*df.columns, F.greatest("_run", "_before").alias(name))


def last_non_null(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, bucket: Column,
                  name: str) -> DataFrame:
    """Add ``name``: the last non-null ``value`` of the key's rows up to and including this row."""
    d = _prep(df, bucket)
    part = [*keys, _B]
    inner = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                  Window.currentRow)
    d = d.withColumn("_run", F.last(value, ignorenulls=True).over(inner))
    filled = F.when(F.col(value).isNotNull(), F.struct(*order))
    summary = d.groupBy(*part).agg(F.max_by(F.col(value), filled).alias("_blast"))
    across = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_before", F.last("_blast", ignorenulls=True).over(across)) \
        .select(*part, "_before")
    d = d.join(summary, part)
    return d.select(*df.columns, F.coalesce("_run", "_before").alias(name))


def nearest_non_null(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, bucket: Column,
                     before: str, after: str) -> DataFrame:
    """Add ``before``: the last non-null ``value`` of the key's rows up to and including this row,
    and ``after``: the first non-null ``value`` from this row on, both by ``order``.  One pass:
    both come from the same per-bucket window and the same per-bucket summary."""
    d = _prep(df, bucket)
    part = [*keys, _B]
    inner = Window.partitionBy(*part).orderBy(*order)
    d = (d.withColumn("_run_b", F.last(value, ignorenulls=True).over(
            inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
         .withColumn("_run_a", F.first(value, ignorenulls=True).over(
            inner.rowsBetween(Window.currentRow, Window.unboundedFollowing))))
    filled = F.when(F.col(value).isNotNull(), F.struct(*order))
    summary = d.groupBy(*part).agg(F.max_by(F.col(value), filled).alias("_blast"),
                                   F.min_by(F.col(value), filled).alias("_bfirst"))
    across = Window.partitionBy(*keys).orderBy(_B)
    summary = (summary
               .withColumn("_before", F.last("_blast", ignorenulls=True).over(
                   across.rowsBetween(Window.unboundedPreceding, -1)))
               .withColumn("_after", F.first("_bfirst", ignorenulls=True).over(
                   across.rowsBetween(1, Window.unboundedFollowing)))
               .select(*part, "_before", "_after"))
    d = d.join(summary, part)
    return d.select(*df.columns, F.coalesce("_run_b", "_before").alias(before),
                    F.coalesce("_run_a", "_after").alias(after))
