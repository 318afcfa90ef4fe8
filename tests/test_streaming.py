"""Streams replayed from table files in arrival order, stopped and resumed, against the batch jobs."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from table_checks import assert_same_rows, tables
from lakeshore.plans import clickstream, sensors, social
from lakeshore.streaming import jobs
from lakeshore.streaming.runner import file_stream, read_batches, write_batch_once

SF = "sf0.01"


def _split(table: str, parts: int) -> list[pa.Table]:
    t = pq.read_table(os.path.join(tables(SF), f"{table}.parquet"))
    bounds = np.linspace(0, t.num_rows, parts + 1).astype(int)
    return [t.slice(int(a), int(b - a)) for a, b in zip(bounds, bounds[1:])]


def _land(folder: str, pieces: list[pa.Table], start: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, piece in enumerate(pieces, start):
        pq.write_table(piece, os.path.join(folder, f"part-{i:05d}.parquet"))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _data_files(root: str) -> list[str]:
    return [os.path.join(d, f) for d, _, files in os.walk(root) if "_spark_metadata" not in d
            for f in files if f.endswith(".parquet")]


def test_running_word_count_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-words-")
    landing, ckpt, table_root = f"{root}/landing", f"{root}/ckpt", f"{root}/table"
    pieces = _split("social_actions", 4)
    for start, step in ((0, pieces[:2]), (2, pieces[2:])):
        _land(landing, step, start=start)
        stream = file_stream(spark, landing, max_files_per_trigger=1).dropDuplicates(["action_id"])
        _run(jobs.start_running_aggregate(spark, jobs.running_word_counts(stream), ["word"], table_root, ckpt))
    got = jobs.totals_table(spark, table_root, ["word"]).read()
    assert_same_rows(got.select("word", "count"), social.post_word_count(spark, tables(SF)).toPandas())


def test_sensor_latest_stream_and_replayed_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-latest-")
    landing, ckpt, table_root = f"{root}/landing", f"{root}/ckpt", f"{root}/table"
    _land(landing, _split("sensor_readings", 5))
    _run(jobs.start_sensor_latest(spark, landing, table_root, ckpt, max_files_per_trigger=1))
    table = jobs.latest_readings(spark, table_root)
    want = sensors.sensor_latest_upsert(spark, tables(SF)).toPandas()
    assert_same_rows(table.read(), want)
    # Replaying the last batch changes nothing, even with other rows.
    last = table.commit()
    table.apply(spark.read.parquet(f"{landing}/part-00004.parquet").withColumn("ts", F.lit("2030-01-01").cast("timestamp")), last["batch_id"])
    assert table.commit() == last
    assert_same_rows(table.read(), want)


def test_hot_items_stream_emits_closed_windows(spark):
    root = tempfile.mkdtemp(prefix="stream-hot-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    pieces = _split("visit_actions", 3)
    # A made-up click far in the future closes every real window; its own windows are left out.
    flush = pieces[0].slice(0, 1).to_pandas()
    flush["action_time"] = "2030-01-01 00:00:00"
    flush["click_product_id"] = 1
    _land(landing, pieces + [pa.Table.from_pandas(flush, schema=pieces[0].schema, preserve_index=False)])
    _run(jobs.start_hot_items(spark, landing, out, ckpt, max_files_per_trigger=1))
    got = read_batches(spark, out, output="hot_items").where(F.col("window_end") < F.lit("2029-01-01").cast("timestamp"))
    want = clickstream.hot_items(spark, tables(SF)).toPandas()
    assert_same_rows(got.select("window_end", "category_id", "item_id", "views", "rank"), want)


def test_rising_alerts_stream_survives_restart_and_matches_batch(spark):
    from lakeshore.operators.sensors import reading_changes, rising_alerts
    root = tempfile.mkdtemp(prefix="stream-rising-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    pieces = _split("sensor_readings", 4)
    # A made-up reading far in the future moves the watermark past every real reading and timer.
    flush = pieces[0].slice(0, 1).to_pandas()
    flush["sensor_id"], flush["ts"], flush["temperature"] = "flush", pd.Timestamp("2030-01-01"), 0.0
    flush_table = pa.Table.from_pandas(flush, schema=pieces[0].schema, preserve_index=False)
    _land(landing, pieces[:2])
    _run(jobs.start_rising_alerts(spark, landing, out, ckpt, max_files_per_trigger=1))
    _land(landing, pieces[2:] + [flush_table], start=2)
    _run(jobs.start_rising_alerts(spark, landing, out, ckpt, max_files_per_trigger=1))
    readings = spark.read.parquet(os.path.join(tables(SF), "sensor_readings.parquet"))
    got = jobs.read_rising_steps(spark, out, "alert").where(F.col("sensor_id") != "flush")
    assert_same_rows(got, rising_alerts(readings).toPandas())
    changes = jobs.read_rising_steps(spark, out, "change").where(F.col("sensor_id") != "flush")
    want = reading_changes(readings.where(F.col("temperature").isNotNull()).distinct())
    assert_same_rows(changes, want.toPandas())


def test_sale_detail_stream_upserts_one_row_per_line(spark):
    from lakeshore.plans import orders
    root = tempfile.mkdtemp(prefix="stream-sales-")
    order_dir, detail_dir, table_root, ckpt = (f"{root}/orders", f"{root}/details", f"{root}/table",
                                               f"{root}/ckpt")
    order_pieces, detail_pieces = _split("shop_orders", 2), _split("order_details", 2)
    users = spark.read.parquet(os.path.join(tables(SF), "shop_users.parquet"))
    # A delay longer than the feeds' span, so no row counts as late and the batch result is exact.
    for i in range(2):
        _land(order_dir, order_pieces[i:i + 1], start=i)
        _land(detail_dir, detail_pieces[i:i + 1], start=i)
        _run(jobs.start_sale_details(spark, order_dir, detail_dir, users, table_root, ckpt, delay="400 days"))
    got = jobs.read_sale_details(spark, table_root)
    assert got.count() == got.select("detail_id").distinct().count()
    assert_same_rows(got, orders.sale_detail_wide(spark, tables(SF)).toPandas())


def test_replayed_batch_is_written_once(spark):
    root = tempfile.mkdtemp(prefix="batches-")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    again = spark.createDataFrame([(9, "z")], "k int, v string")
    p0 = write_batch_once(spark, f"{root}/out", 0, lambda path: first.write.parquet(path))
    # A replay of batch 0 finds its commit and writes nothing.
    assert write_batch_once(spark, f"{root}/out", 0, lambda path: again.write.parquet(path)) == p0
    write_batch_once(spark, f"{root}/out", 1, lambda path: again.write.parquet(path))
    got = sorted(tuple(r) for r in read_batches(spark, f"{root}/out").collect())
    assert got == [(1, "a"), (2, "b"), (9, "z")]
