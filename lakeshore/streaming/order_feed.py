"""The order change feed as a stream: decode, quarantine, publish inserts, keep current orders.

Messages are rows with a JSON ``value``.  Their offsets are kept in the checkpoint, so a stopped
query goes on where it ended; every output is committed per batch, so a replay changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.operators import orders as ops
from lakeshore.sinks.messages import publish
from lakeshore.sources.tables import format_utc
from lakeshore.streaming.keyed_table import KeyedTable, keep_newest
from lakeshore.streaming.runner import file_stream, read_batches, run_batches, without_written, write_batch_once

CHANGE_SCHEMA = ("change_id long, op string, change_ts timestamp, order_id long, user_id long, order_status string, "
                 "total_amount double, create_time string, operate_time string, consignee string, consignee_tel string, "
                 "delivery_address string, payment_way string, province_id long")
CHANGE_COLUMNS = [column.split()[0] for column in CHANGE_SCHEMA.split(", ")]
TIME_FORMAT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
CHANGE_TOPIC, INSERT_TOPIC = "order_change", "order_insert"


def change_messages(changes: DataFrame) -> DataFrame:
    """Order changes as messages (topic, key, value), keyed by order."""
    value = F.to_json(F.struct(*CHANGE_COLUMNS), TIME_FORMAT)
    return changes.select(F.lit(CHANGE_TOPIC).alias("topic"), F.col("order_id").cast("string").alias("key"), value.alias("value"))


def decode_changes(messages: DataFrame) -> DataFrame:
    """The columns of CHANGE_SCHEMA and ``undecoded``: the value of a message that is no JSON of
    that schema or has no change_id, else null."""
    options = {**TIME_FORMAT, "columnNameOfCorruptRecord": "_corrupt"}
    decoded = messages.select("value", F.from_json("value", CHANGE_SCHEMA + ", _corrupt string", options).alias("_change"))
    broken = F.col("_change._corrupt").isNotNull() | F.col("_change.change_id").isNull()
    return decoded.select(*[f"_change.{c}" for c in CHANGE_COLUMNS],
                          F.when(broken, F.coalesce("value", F.lit(""))).alias("undecoded"))


def message_stream(spark: SparkSession, topic_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A folder of message files as a stream.

    The rate cap counts files; ``sinks.messages.publish`` bounds the messages of each.
    """
    return file_stream(spark, topic_dir, schema="key string, value string", max_files_per_trigger=max_files_per_trigger)


def order_table(spark: SparkSession, root: str) -> KeyedTable:
    """The latest change of every order.  Deletes stay as markers, so that an older change that
    comes late can't bring a deleted order back."""
    return KeyedTable(spark, root, ["order_id"], keep_newest(["order_id"], ["change_ts", "change_id"]))


def merge_orders(table: KeyedTable, changes: DataFrame, batch_id: int) -> None:
    """Merge a batch of changes into the stored table; doing so again changes nothing."""
    table.apply(changes.select(*CHANGE_COLUMNS), batch_id)


def start_order_feed(messages: DataFrame, out_root: str, checkpoint: str) -> StreamingQuery:
    """Run the feed over a stream of messages, with four outputs under ``out_root``:

    ``changes`` has each decoded change once, ``quarantine`` the values that can't be decoded,
    ``inserts`` the after-images of new orders as messages keyed by order id, and ``orders`` the
    table of current orders.
    """
    spark = messages.sparkSession
    table = order_table(spark, f"{out_root}/orders")

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_changes(batch)
        write_batch_once(spark, f"{out_root}/quarantine", batch_id,
                         lambda path: decoded.where("undecoded IS NOT NULL").select("undecoded").write.parquet(path))
        changes = (decoded.where("undecoded IS NULL").drop("undecoded")
                   .withColumn("change_day", F.coalesce(format_utc("change_ts", "yyyy-MM-dd"), F.lit(""))))
        root = f"{out_root}/changes"
        path = write_batch_once(spark, root, batch_id, lambda path: without_written(
            changes, root, batch_id, ["change_id"], "change_day").write.parquet(path))
        new = spark.read.schema(changes.schema).parquet(path)
        inserts = ops.after_image_json(new).select(
            F.lit(INSERT_TOPIC).alias("topic"), F.col("order_id").cast("string").alias("key"), F.col("after_json").alias("value"))
        write_batch_once(spark, f"{out_root}/inserts", batch_id, lambda path: publish(spark, inserts, path))
        merge_orders(table, new, batch_id)

    return run_batches(messages, handle, checkpoint)


def read_order_changes(spark: SparkSession, out_root: str) -> DataFrame:
    """Every decoded change once."""
    return read_batches(spark, f"{out_root}/changes").select(*CHANGE_COLUMNS)


def read_current_orders(spark: SparkSession, out_root: str) -> DataFrame:
    """The orders that exist now, each as its latest change left it."""
    return ops.live_orders(order_table(spark, f"{out_root}/orders").read())
