"""Jobs that run tables through streams, and new table jobs, against SQL."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from table_checks import assert_matches_sql, assert_same_rows, duck_query, tables

from lakeshore.plans import clickstream, orders, sensors, streams
from lakeshore.streaming import order_history, order_value
from lakeshore.streaming.runner import read_batches


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_jobs_match_sql(spark, folder):
    assert_matches_sql(clickstream.category_conversion(spark, tables(folder)), tables(folder), clickstream.CATEGORY_CONVERSION_SQL)
    assert_matches_sql(orders.order_status_versions(spark, tables(folder)), tables(folder), orders.ORDER_STATUS_VERSIONS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_jobs_match_sql(spark, folder):
    assert_matches_sql(streams.hourly_order_value(spark, tables(folder)), tables(folder), streams.HOURLY_ORDER_VALUE_SQL)
    assert_matches_sql(streams.app_log_replay(spark, tables(folder)), tables(folder), streams.APP_LOG_REPLAY_SQL)


def test_reading_jobs_match_the_batch_forms(spark):
    folder = tables("sf0.001")
    assert_same_rows(streams.late_readings(spark, folder), sensors.late_readings(spark, folder).toPandas())
    assert_same_rows(streams.closed_window_counts(spark, folder), sensors.closed_window_counts(spark, folder).toPandas())


def test_order_value_corrects_hours_across_batches(spark, scratch_dir):
    rows = pq.read_table(f"{tables('odd')}/shop_orders.parquet")
    rows = rows.sort_by([("change_id", "descending")])  # an order's first insert comes after later ones
    third, inputs, out = rows.num_rows // 3, f"{scratch_dir}/in", f"{scratch_dir}/out"
    os.makedirs(inputs)
    for k, piece in enumerate([rows.slice(0, third), rows.slice(third, third), rows.slice(2 * third), rows.slice(0, third)]):
        pq.write_table(piece, f"{inputs}/part-{k}.parquet")
        order_value.start_hourly_order_value(spark, inputs, out, f"{scratch_dir}/c").awaitTermination()
    want = duck_query(tables("odd"), streams.HOURLY_ORDER_VALUE_SQL)
    assert_same_rows(order_value.with_day_totals(order_value.hour_totals(spark, out).read()), want)
    # The newest published row of each hour is its current one.
    published = read_batches(spark, f"{out}/hours").toPandas().drop_duplicates(["order_date", "order_hour"], keep="last")
    assert len(published) >= len(want)


def test_order_history_takes_late_changes_in_their_place(spark, scratch_dir):
    rows = pq.read_table(f"{tables('odd')}/shop_orders.parquet")
    half, inputs, table = rows.num_rows // 2, f"{scratch_dir}/in", f"{scratch_dir}/table"
    rows = rows.sort_by([("change_ts", "descending")])
    os.makedirs(inputs)
    for k, piece in enumerate([rows.slice(0, half), rows.slice(half - 100)]):  # the newest come first, some of them twice
        pq.write_table(piece, f"{inputs}/part-{k}.parquet")
        order_history.start_order_history(spark, inputs, table, f"{scratch_dir}/c").awaitTermination()
    found = order_history.order_versions(spark, table).cache()
    assert_matches_sql(found, tables("odd"), streams.ORDER_VERSIONS_SQL)
    now = orders.order_state_merge(spark, tables("odd")).select("order_id", "order_status")
    assert_same_rows(order_history.orders_as_of(found, "2100-01-01").select("order_id", "order_status"), now.toPandas())
    order_history.apply_changes(order_history.history_table(spark, table), spark.read.parquet(inputs).limit(5), 1)
    assert order_history.order_versions(spark, table).count() == found.count()


def test_order_versions_match_sql(spark):
    assert_matches_sql(streams.order_versions(spark, tables("sf0.01")), tables("sf0.01"), streams.ORDER_VERSIONS_SQL)
