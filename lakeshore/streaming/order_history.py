"""Every version of every order with the time in which it held, kept up to date from the change feed.

A batch takes the stored versions of its own orders, puts its changes among them by their time and
stores these orders' versions again.  So a late change also corrects when the version before it ended.
Deletes are kept as markers that end a version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.streaming.keyed_table import KeyedTable, keep_newest
from lakeshore.streaming.runner import file_stream, run_batches

VERSION = ["order_id", "valid_from"]
VALUES = ["change_id", "user_id", "order_status", "total_amount"]


def history_table(spark: SparkSession, root: str) -> KeyedTable:
    """The versions and deletes of every order; a later batch replaces what an earlier one stored."""
    return KeyedTable(spark, root, VERSION, keep_newest(VERSION, ["batch_id"]))


def apply_changes(table: KeyedTable, changes: DataFrame, batch_id: int) -> None:
    """Put a batch of order changes in their places; doing so again changes nothing."""
    new = changes.select("order_id", F.col("change_ts").alias("valid_from"), *VALUES, "op")
    known = table.rows_of(new.select("order_id"), before=batch_id)
    rows = new if known is None else new.unionByName(known.select(*new.columns))
    rows = keep_newest(VERSION, ["change_id"])(rows)
    until = F.lead("valid_from").over(Window.partitionBy("order_id").orderBy("valid_from"))
    table.apply(rows.withColumn("valid_to", until).withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)


def start_order_history(spark: SparkSession, changes_dir: str, table_root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the history of all orders over a stream of their changes, in whatever order these come."""
    table = history_table(spark, table_root)
    stream = file_stream(spark, changes_dir, max_files_per_trigger=max_files_per_trigger)
    return run_batches(stream, lambda batch, batch_id: apply_changes(table, batch, batch_id), checkpoint)


def order_versions(spark: SparkSession, table_root: str) -> DataFrame:
    """All versions: valid_from is included, valid_to isn't and is null for orders as they are now."""
    return history_table(spark, table_root).read().where("op <> 'DELETE'").select("order_id", "valid_from", "valid_to", *VALUES)


def orders_as_of(versions: DataFrame, time: str) -> DataFrame:
    """The orders as they stood at a time."""
    at = F.lit(time).cast("timestamp")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
