"""Incremental pulls from a changing source with a stored cursor.

A pull reads the rows with ``cursor <= ts < until``, writes them, and only then stores ``until``
as the new cursor -- and only if the pull returned rows, so an empty pull (for example a source
that has not caught up yet) is retried from the same cursor next time.  Each stored cursor is a
one-row table written with Spark under the store folder, so the store works on any shared file
system; the greatest stored cursor is the current one.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakeshore.sources.tables import parse_text_time


def read_cursor(spark: SparkSession, store: str, default: str) -> str:
    try:
        row = (spark.read.schema("cursor string").option("recursiveFileLookup", "true").json(store)
               .agg(F.max("cursor")).first())
    except AnalysisException:
        return default
    return row[0] if row and row[0] else default


def write_cursor(spark: SparkSession, store: str, cursor: str) -> None:
    stamp = dt.datetime.now(dt.timezone.utc).isoformat()
    (spark.createDataFrame([(cursor, stamp)], "cursor string, stored_at string").coalesce(1)
     .write.mode("errorifexists").json(f"{store.rstrip('/')}/{uuid.uuid4().hex}"))


def pull_increment(spark: SparkSession, source: DataFrame, ts_col: str, store: str, until: str,
                   out_path: str, default_cursor: str) -> tuple[DataFrame, str]:
    """Write the rows changed in ``[cursor, until)`` to a new folder under ``out_path`` and
    advance the cursor after a non-empty write.  Returns the pulled rows (read back) and the
    cursor now stored.

    The range predicate compares the raw timestamp column, so it is pushed into the scan.
    """
    cursor = read_cursor(spark, store, default_cursor)
    rows = source.where((F.col(ts_col) >= parse_text_time(F.lit(cursor)))
                        & (F.col(ts_col) < parse_text_time(F.lit(until))))
    target = os.path.join(out_path, f"pull-{uuid.uuid4().hex}")
    rows.write.mode("errorifexists").parquet(target)
    written = spark.read.schema(rows.schema).parquet(target)
    # The count of a written Parquet folder comes from its file footers.
    if written.count() > 0:
        write_cursor(spark, store, until)
        cursor = until
    return written, cursor
