"""The order feed as a stream that stops, resumes and gets copies, late changes and broken messages."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeshore.functions.text import decimal_text
from lakeshore.plans import orders
from lakeshore.sinks.messages import publish
from lakeshore.sources.tables import read_table
from lakeshore.streaming import order_feed as feed
from lakeshore.streaming.runner import read_batches, run_batches
from table_checks import assert_matches_sql, tables


def test_feed_equals_the_batch_jobs(spark, scratch_dir):
    changes = read_table(spark, tables("sf0.01"), "shop_orders")
    topic, out = f"{scratch_dir}/topic", f"{scratch_dir}/out"
    # Later changes of an order, deletes among them, come before earlier ones.
    newest = F.col("change_id") % 2 == 1
    broken = [("1", "{\"change_id\": \"one"), ("2", ""), ("3", "{\"op\": \"INSERT\"}")]  # made up for the test
    for rows in (changes.where(newest), changes.where(~newest).unionByName(changes.limit(50))):
        messages = feed.change_messages(rows).select("key", "value").unionByName(spark.createDataFrame(broken, "key string, value string"))
        messages.coalesce(2).write.mode("append").parquet(topic)
        query = feed.start_order_feed(feed.message_stream(spark, topic), out, f"{scratch_dir}/checkpoint")
        query.awaitTermination()
        assert query.exception() is None
    found = feed.read_order_changes(spark, out)
    assert_matches_sql(found.select(orders.order_messages(spark, tables("sf0.01")).columns), tables("sf0.01"), orders.ORDER_MESSAGE_INGEST_SQL)
    assert_matches_sql(feed.read_current_orders(spark, out), tables("sf0.01"), orders.ORDER_STATE_MERGE_SQL)
    assert sorted(row[0] for row in read_batches(spark, f"{out}/quarantine").collect()) == sorted(2 * [value for _, value in broken])
    sent = read_batches(spark, f"{out}/inserts")
    assert sent.count() == orders.order_insert_cdc(spark, tables("sf0.01")).count()


def test_merging_a_batch_again_or_late_changes_nothing(spark, scratch_dir):
    rows = read_table(spark, tables("sf0.01"), "shop_orders").limit(1)
    delete = rows.withColumn("op", F.lit("DELETE")).withColumn("change_ts", F.lit("2030-01-01").cast("timestamp"))
    table = feed.order_table(spark, scratch_dir)
    for batch_id, batch in ((0, delete), (1, rows), (1, rows)):
        feed.merge_orders(table, batch, batch_id)
    assert [row["op"] for row in table.read().collect()] == ["DELETE"]


def test_decimal_text_has_no_exponent(spark):
    numbers = {12345678.5: "12345678.5", 23.0: "23.0", 1.2e7: "12000000.0", 0.0001: "0.0001", 0.25: "0.25"}
    found = spark.createDataFrame([(n,) for n in numbers], "n double").select("n", decimal_text(F.col("n"))).collect()
    assert {row[0]: row[1] for row in found} == numbers


def test_a_batch_takes_a_limited_number_of_messages(spark, scratch_dir):
    rows = spark.range(25_000).select(F.lit("t").alias("topic"), F.col("id").cast("string").alias("key"), F.lit("{}").alias("value"))
    publish(spark, rows.coalesce(1), f"{scratch_dir}/topic")
    sizes = []
    query = run_batches(feed.message_stream(spark, f"{scratch_dir}/topic/topic=t"), lambda batch, _: sizes.append(batch.count()), f"{scratch_dir}/c")
    query.awaitTermination()
    assert sum(sizes) == 25_000 and max(sizes) <= 10_000
