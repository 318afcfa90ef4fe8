"""Clickstream jobs against their SQL statements, on the sf0.01 tables and the odd-rows tables."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from table_checks import assert_matches_sql, assert_same_rows, tables
from lakeshore.operators import clickstream as ops
from lakeshore.plans import clickstream as jobs

CASES = [
    (jobs.area_hot_products, jobs.AREA_HOT_PRODUCTS_SQL),
    (jobs.province_top_cities, jobs.PROVINCE_TOP_CITIES_SQL),
    (jobs.page_dwell_time, jobs.PAGE_DWELL_TIME_SQL),
    (jobs.top_categories, jobs.TOP_CATEGORIES_SQL),
    (jobs.user_gap_sessions, jobs.USER_GAP_SESSIONS_SQL),
    (jobs.date_dimension, jobs.DATE_DIMENSION_SQL),
    (jobs.area_category_click_grid, jobs.AREA_CATEGORY_CLICK_GRID_SQL),
    (jobs.tumbling_click_counts, jobs.TUMBLING_CLICK_COUNTS_SQL),
    (jobs.sliding_click_counts, jobs.SLIDING_CLICK_COUNTS_SQL),
    (jobs.hot_items, jobs.HOT_ITEMS_SQL),
    (jobs.visit_partitioned_write, jobs.VISIT_PARTITIONED_WRITE_SQL),
]


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, tables_name):
    assert_matches_sql(job(spark, tables(tables_name)), tables(tables_name), sql)


def test_area_remark_shapes(spark):
    """One city gives 'name:100.0%,other:0.0%'; shares round half up to one decimal."""
    visits = spark.createDataFrame(
        [(1, 1), (2, 1), (1, 2), (1, 2), (2, 2)] + [(3, 1)] * 7 + [(3, -1)],
        "city_id long, click_product_id long")
    cities = spark.createDataFrame([(1, "A", "X"), (2, "B", "X"), (3, "C", "Y")],
                                   "city_id long, city_name string, area string")
    products = spark.createDataFrame([(1, "p1"), (2, "p2")], "product_id long, product_name string")
    got = {(r.area, r.product_name): r.city_remark
           for r in ops.area_hot_products(visits, cities, products).collect()}
    assert got[("X", "p1")] == "A:50.0%,B:50.0%,other:0.0%"
    assert got[("X", "p2")] == "A:66.7%,B:33.3%,other:0.0%"
    assert got[("Y", "p1")] == "C:100.0%,other:0.0%"


def test_gap_sessions_split_across_buckets(spark):
    """Sessions that cross the scan's time buckets number on as one sequence."""
    rows = [(1, t) for t in (0, 10, 61, 3590, 3610, 3700, 7300, 7301)] + [(2, 5)]
    events = spark.createDataFrame(rows, "user_id long, event_ts long")
    got = sorted(tuple(r) for r in ops.gap_sessions(events, bucket_seconds=3600).collect())
    assert got == [(1, 0, 0, 1), (1, 10, 10, 1), (1, 61, 51, 2), (1, 3590, 3529, 3),
                   (1, 3610, 20, 3), (1, 3700, 90, 4), (1, 7300, 3600, 5), (1, 7301, 1, 5),
                   (2, 5, 0, 1)]


def test_page_dwell_time_for_one_long_session_across_buckets(spark):
    """One session with many actions over several buckets, tied times on different pages, and a
    second short session; compared with a plain pandas next-action pass."""
    import random
    from lakeshore.operators.clickstream import page_dwell_time
    rnd = random.Random(3)
    rows, t = [], 0
    for _ in range(300):
        t += rnd.choice([0, 0, 1, 5, 40, 130])
        rows.append(("s-long", rnd.randint(1, 6), t))
    rows += [("s-short", 2, 10), ("s-short", 3, 10), ("s-short", 1, 70)]
    df = spark.createDataFrame(rows, "session_id string, page_id long, sec long") \
        .selectExpr("session_id", "page_id", "timestamp_seconds(sec) AS event_time")
    got = page_dwell_time(df, bucket_seconds=60)
    pdf = pd.DataFrame(rows, columns=["session_id", "page_id", "sec"]).sort_values(
        ["session_id", "sec", "page_id"], kind="mergesort")
    pdf["dwell_ms"] = (pdf.groupby("session_id")["sec"].shift(-1) - pdf["sec"]) * 1000
    want = (pdf.dropna(subset=["dwell_ms"]).groupby("page_id")["dwell_ms"].agg(["mean", "count"])
            .reset_index().rename(columns={"mean": "avg_dwell_ms", "count": "visits"}))
    assert_same_rows(got, want[["page_id", "avg_dwell_ms", "visits"]])


def test_hot_items_spread_their_windows_over_tasks(spark, monkeypatch, capsys):
    """The number of tasks that count windows follows the size of the visit log."""
    monkeypatch.setattr(jobs, "VISITS_PER_TASK", 1_000, raising=False)
    found = jobs.hot_items(spark, tables("sf0.01"))
    found.explain()
    tasks = 1 + spark.read.parquet(f"{tables('sf0.01')}/visit_actions.parquet").count() // 1_000
    assert f", {tasks}), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert_matches_sql(found, tables("sf0.01"), jobs.HOT_ITEMS_SQL)


def test_category_conversion_reads_the_log_once(spark):
    rnd = random.Random(3)
    lists = ["null", "null", None, "", "1", "2,1", " 1 ,x,,3", "1,1"]
    rows = [(rnd.choice([*"abcdefgh", None]), rnd.choice([-1, -1, -1, None, 1, 2, 4]), rnd.choice(lists), rnd.choice(lists), rnd.randrange(30))
            for _ in range(300)]
    steps: dict[str, dict[tuple, list[int]]] = {"click": {}, "order": {}, "pay": {}}
    for session, click, order, pay, second in [*rows, *rows[:40]]:
        if click is None or click == -1 and (order is None or order == "null" and pay in (None, "null")):
            continue
        kind, ids = ("click", [click]) if click != -1 else ("order", order) if order != "null" else ("pay", pay)
        for category in ids if kind == "click" else [int(x) for x in ids.split(",") if x.strip().isdigit()]:
            steps[kind].setdefault((session, category), []).append(second)
    want = {}
    for (session, category), clicks in steps["click"].items():
        orders, pays = (steps[kind].get((session, category), []) if session else [] for kind in ("order", "pay"))
        ordered = min((x for x in orders if x >= min(clicks)), default=None)
        paid = ordered is not None and max(pays, default=-1) >= ordered
        want[category] = [a + b for a, b in zip(want.get(category, [0, 0, 0]), (1, ordered is not None, paid))]
    visits = spark.createDataFrame([*rows, *rows[:40]], "session_id string, click_category_id long, order_category_ids string, "
                                   "pay_category_ids string, second long").withColumn("event_time", F.timestamp_seconds("second"))
    found = ops.category_conversion(visits)
    assert {row.category_id: [row.clicked, row.ordered, row.paid] for row in found.collect()} == want
    assert any(paid for *_, paid in want.values())
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
