"""Database tables over JDBC: parallel range reads and batch appends.

These need a reachable database and its JDBC driver on the classpath.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession


def key_ranges(lo: int, hi: int, parts: int) -> list[tuple[int, int]]:
    """Disjoint half-open predicates covering [lo, hi] in ``parts`` ranges of the key; every
    key value falls in exactly one range (no repeats at range boundaries)."""
    parts = max(1, parts)
    step = max(1, math.ceil((hi - lo + 1) / parts))
    bounds = list(range(lo, hi + 1, step)) + [hi + 1]
    return [(b, e) for b, e in zip(bounds, bounds[1:])]


def scan_jdbc(spark: SparkSession, url: str, table: str, key: str, split_rows: int = 100_000,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table in parallel key ranges: count the rows first, then read
    ceil(count / split_rows) disjoint ranges of ``key``, one task each; null keys are read by
    one extra range so every row is read exactly once."""
    props = dict(properties or {})
    stats = (spark.read.jdbc(url, f"(SELECT COUNT(*) AS n, MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) s",
                             properties=props).first())
    n, lo, hi = int(stats["n"] or 0), stats["lo"], stats["hi"]
    if n == 0 or lo is None:
        return spark.read.jdbc(url, table, properties=props)
    ranges = key_ranges(int(lo), int(hi), math.ceil(n / split_rows))
    predicates = [f"{key} >= {b} AND {key} < {e}" for b, e in ranges] + [f"{key} IS NULL"]
    return spark.read.jdbc(url, table, predicates=predicates, properties=props)


def append_batch(batch: DataFrame, batch_id: int, url: str, table: str, log_table: str,
                 properties: dict[str, str] | None = None) -> None:
    """Append one micro-batch; a batch id already recorded in ``log_table`` is skipped, so a
    replayed batch is not inserted twice.  Use as ``foreachBatch`` target."""
    spark = batch.sparkSession
    props = dict(properties or {})
    seen = spark.read.jdbc(url, f"(SELECT batch_id FROM {log_table} WHERE batch_id = {int(batch_id)}) s",
                           properties=props)
    if seen.limit(1).count():
        return
    batch.write.jdbc(url, table, mode="append", properties=props)
    spark.createDataFrame([(int(batch_id),)], "batch_id long").write.jdbc(url, log_table, mode="append",
                                                                          properties=props)
