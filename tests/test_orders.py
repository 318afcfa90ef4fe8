"""Order-feed and user-table jobs against their SQL statements."""

from __future__ import annotations

import json

import pytest

from table_checks import assert_matches_sql, duck_query, tables
from lakeshore.plans import orders as jobs

CASES = [
    (jobs.lapsed_buyer_summary, jobs.LAPSED_BUYER_SUMMARY_SQL),
    (jobs.priciest_line_per_order, jobs.PRICIEST_LINE_PER_ORDER_SQL),
    (jobs.order_state_merge, jobs.ORDER_STATE_MERGE_SQL),
    (jobs.order_amount_totals, jobs.ORDER_AMOUNT_TOTALS_SQL),
    (jobs.order_detail_session_join, jobs.ORDER_DETAIL_SESSION_JOIN_SQL),
    (jobs.sale_detail_wide, jobs.SALE_DETAIL_WIDE_SQL),
    (jobs.incremental_order_pull, jobs.INCREMENTAL_ORDER_PULL_SQL),
    (jobs.order_messages, jobs.ORDER_MESSAGE_INGEST_SQL),
    (jobs.user_profile_by_keys, jobs.USER_PROFILE_BY_KEYS_SQL),
    (jobs.user_delete_by_keys, jobs.USER_DELETE_BY_KEYS_SQL),
    (jobs.user_column_copy, jobs.USER_COLUMN_COPY_SQL),
    (jobs.user_cell_scan, jobs.USER_CELL_SCAN_SQL),
]


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, tables_name):
    assert_matches_sql(job(spark, tables(tables_name)), tables(tables_name), sql)


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
def test_after_images_are_string_objects(spark, tables_name):
    got = {r.change_id: (r.order_id, json.loads(r.after_json))
           for r in jobs.order_insert_cdc(spark, tables(tables_name)).collect()}
    want = duck_query(tables(tables_name), "SELECT DISTINCT * FROM shop_orders WHERE op = 'INSERT'")
    assert len(got) == len(want)
    for r in want.itertuples():
        order_id, image = got[r.change_id]
        assert order_id == r.order_id
        assert all(isinstance(v, str) for v in image.values())
        assert image["order_id"] == str(r.order_id)
        assert float(image["total_amount"]) == r.total_amount and "." in image["total_amount"]
        assert ("operate_time" in image) == (r.operate_time is not None)


def test_cursor_moves_only_after_rows(spark, scratch_dir):
    from lakeshore.sources.incremental import pull_increment, read_cursor
    from lakeshore.sources.tables import read_table
    src = read_table(spark, tables("sf0.01"), "shop_orders")
    store = f"{scratch_dir}/cursor"
    rows, cur = pull_increment(spark, src, "change_ts", store, "2030-01-01 00:00:00", f"{scratch_dir}/a",
                               "2029-01-01 00:00:00")
    assert rows.count() == 0 and cur == "2029-01-01 00:00:00"
    assert read_cursor(spark, store, "none") == "none"
    rows, cur = pull_increment(spark, src, "change_ts", store, "2026-03-02 00:00:00", f"{scratch_dir}/a",
                               "2026-03-01 00:00:00")
    assert rows.count() > 0 and read_cursor(spark, store, "none") == "2026-03-02 00:00:00"
