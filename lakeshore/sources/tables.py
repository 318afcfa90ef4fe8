"""Readers for the estate's raw Parquet tables.

Each table lives at ``<tables_dir>/<name>.parquet`` (a file or a folder of part files).  Readers
return lazily planned DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The time format used by text timestamps across the estate (UTC).
TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_pattern(tables_dir: str, name: str) -> str:
    """The same path as a pattern: a stream takes a single file only as the match of one."""
    return f"{tables_dir.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The named table as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def parse_text_time(col) -> F.Column:
    """'yyyy-MM-dd HH:mm:ss' text in UTC to a timestamp, whatever the session's time zone; text that
    does not parse gives null."""
    return F.try_to_timestamp(F.concat(col, F.lit("Z")), F.lit(TEXT_TIME_FORMAT + "X"))


def format_utc(timestamp, pattern: str) -> F.Column:
    """A timestamp as text in UTC, whatever the session's time zone."""
    return F.date_format(F.to_utc_timestamp(timestamp, F.current_timezone()), pattern)


def visit_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visit log rows whose action_time parses, with ``event_time`` added.

    Filters applied later by the caller (click rows, ids) are pushed below the de-duplication by
    Catalyst, because every column is a grouping column of the distinct.  Copies are rare, so rows
    are shuffled first: looking for copies within each file part would only fill memory.
    """
    visits = read_table(spark, tables_dir, "visit_actions")
    return (visits.repartition(*visits.columns)
            .distinct()
            .withColumn("event_time", parse_text_time(F.col("action_time")))
            .where(F.col("event_time").isNotNull()))


def shop_order_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order: the INSERT change of each distinct order_id."""
    changes = read_table(spark, tables_dir, "shop_orders").where(F.col("op") == "INSERT")
    # Identical rows count once; an order has one INSERT, so the earliest change id is kept
    # should a feed ever repeat it under another change id.
    return (changes.distinct()
            .groupBy("order_id")
            .agg(F.min_by(F.struct(*[c for c in changes.columns if c != "order_id"]),
                          F.col("change_id")).alias("o"))
            .select("order_id", "o.*"))


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct movie_feedback rows that carry a rating (re-ratings stay separate rows)."""
    return (read_table(spark, tables_dir, "movie_feedback")
            .where(F.col("rating").isNotNull())
            .distinct())
