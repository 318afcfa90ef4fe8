"""Web clickstream analytics over the visit log.

Inputs are visit-log DataFrames with the raw columns plus ``event_time`` (the parsed
``action_time``).  Missing ids in the log are the sentinel -1 and missing lists the text 'null'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.operators.common import percent_tenths, split_ids, top_n, top_n_per_group
from lakeshore.operators.scans import previous_values

NO_ID = -1
NO_LIST = "null"


def click_rows(visits: DataFrame) -> DataFrame:
    """Rows that record a product click."""
    return visits.where(F.col("click_product_id") != NO_ID)


def area_hot_products(visits: DataFrame, cities: DataFrame, products: DataFrame, n: int = 3,
                      other_label: str = "other") -> DataFrame:
    """Top ``n`` product names per area by clicks, with the two leading cities' shares.

    ``city_remark`` reads 'cityA:p1%,cityB:p2%,other:r%': shares of the product's clicks in the
    area, rounded half up to one decimal; a product clicked in one city only shows that city and
    'other:0.0%'.  Products that share a name are counted together.

    Plan: clicks are joined to the two fixed dimension tables (broadcast when their size is
    under the planner's threshold), counted per (area, product, city) with map-side partial
    aggregation, then rolled up per (area, product).  The per-group city list is bounded by the
    size of the city dimension, so no group can grow with the click volume.
    """
    clicks = click_rows(visits).select("city_id", F.col("click_product_id").alias("product_id"))
    joined = (clicks
              .join(cities.select("city_id", "city_name", "area"), "city_id")
              .join(products.select("product_id", "product_name"), "product_id"))
    per_city = (joined.groupBy("area", "product_name", "city_id", "city_name")
                .agg(F.count(F.lit(1)).alias("city_clicks")))
    per_product = (per_city.groupBy("area", "product_name")
                   .agg(F.sum("city_clicks").alias("click_count"),
                        F.slice(F.array_sort(F.collect_list(
                            F.struct((-F.col("city_clicks")).alias("neg"), "city_name", "city_id",
                                     "city_clicks"))), 1, 2).alias("lead")))
    ranked = top_n_per_group(per_product, ["area"],
                             [F.col("click_count").desc(), F.col("product_name")], n)
    first, second = F.col("lead")[0], F.get(F.col("lead"), 1)
    rest = F.col("click_count") - first["city_clicks"] - F.coalesce(second["city_clicks"], F.lit(0))
    remark = F.concat_ws(
        ",",
        F.concat(first["city_name"], F.lit(":"), percent_tenths(first["city_clicks"], "click_count"),
                 F.lit("%")),
        F.when(second.isNotNull(),
               F.concat(second["city_name"], F.lit(":"),
                        percent_tenths(second["city_clicks"], "click_count"), F.lit("%"))),
        F.concat(F.lit(other_label + ":"), percent_tenths(rest, "click_count"), F.lit("%")))
    return ranked.select("area", "product_name", "click_count", F.col("rank").cast("int"),
                         remark.alias("city_remark"))


def province_top_cities(visits: DataFrame, cities: DataFrame, n: int = 3) -> DataFrame:
    """Per area (province), the ``n`` cities with the most ad clicks; ties by city id."""
    counts = (click_rows(visits).select("city_id")
              .join(cities.select("city_id", "city_name", "area"), "city_id")
              .groupBy("area", "city_id", "city_name").agg(F.count(F.lit(1)).alias("clicks")))
    ranked = top_n_per_group(counts, ["area"], [F.col("clicks").desc(), F.col("city_id")], n)
    return ranked.select("area", "city_id", "city_name", "clicks", F.col("rank").cast("int"))


def page_dwell_time(visits: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Mean milliseconds from an action to the next action of the same session, per page.

    A session's last action has no dwell and is left out of both the sum and the count.  The
    next action is the previous one in reverse (time, page) order, found with the two-level
    bucketed scan, so a session holding a large share of all actions is still spread over many
    tasks (one per session and hour of its actions).
    """
    ms = F.unix_millis(F.col("event_time"))
    rows = visits.select("session_id", "page_id", ms.alias("ms"), (-ms).alias("neg_ms"),
                         (-F.col("page_id")).alias("neg_page"))
    bucket = F.floor(F.col("neg_ms") / (bucket_seconds * 1000)).cast("long")
    nxt = previous_values(rows, ["session_id"], ["neg_ms", "neg_page"], ["ms"], bucket, "next_")
    dwell = nxt.select("page_id", (F.col("next_ms") - F.col("ms")).alias("dwell_ms")).where(
        F.col("dwell_ms").isNotNull())
    return dwell.groupBy("page_id").agg(F.avg("dwell_ms").alias("avg_dwell_ms"),
                                        F.count(F.lit(1)).alias("visits"))


def category_actions(visits: DataFrame) -> DataFrame:
    """One row per (category_id, kind) occurrence; a visit row counts for its first kind only.

    A click (click_category_id set) wins over an order list, which wins over a payment list.
    Order and payment lists are exploded, one occurrence per listed id.
    """
    cat = F.col("click_category_id")
    kind = (F.when(cat != NO_ID, F.lit("click"))
            .when(F.col("order_category_ids") != NO_LIST, F.lit("order"))
            .when(F.col("pay_category_ids") != NO_LIST, F.lit("pay")))
    ids = (F.when(kind == "click", F.array(cat))
           .when(kind == "order", split_ids("order_category_ids"))
           .otherwise(split_ids("pay_category_ids")))
    return (visits.select(kind.alias("kind"), ids.alias("ids"))
            .where(F.col("kind").isNotNull())
            .select("kind", F.explode("ids").alias("category_id")))


def top_categories(visits: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hottest categories by clicks, then orders, then payments, then category id."""
    counts = (category_actions(visits).groupBy("category_id")
              .agg(F.count_if(F.col("kind") == "click").alias("click_count"),
                   F.count_if(F.col("kind") == "order").alias("order_count"),
                   F.count_if(F.col("kind") == "pay").alias("pay_count")))
    ranked = top_n(counts, [F.col("click_count").desc(), F.col("order_count").desc(),
                            F.col("pay_count").desc(), F.col("category_id")], n)
    return ranked.select("category_id", "click_count", "order_count", "pay_count",
                         F.col("rank").cast("int"))


def gap_sessions(events: DataFrame, key: str = "user_id", ts: str = "event_ts", gap: int = 50,
                 bucket_seconds: int = 3600) -> DataFrame:
    """Split each key's events into sessions where consecutive times are more than ``gap`` apart.

    ``events`` holds distinct (key, ts) pairs with ``ts`` in epoch seconds.  Adds ``diff_ts``
    (0 on a key's first event) and ``group_id`` (1-based, +1 after every gap > ``gap``).

    A single key may hold a large share of all events, so the scan runs in two levels instead
    of one window per key: events are windowed per (key, time bucket), and each bucket's
    predecessor time and the number of session breaks before it come from a small per-bucket
    summary scanned per key.  No task ever holds more than one bucket of one key.
    """
    bucket = F.floor(F.col(ts) / bucket_seconds).cast("long")
    ev = events.select(key, ts).withColumn("_bucket", bucket)
    inner = Window.partitionBy(key, "_bucket").orderBy(ts)
    ev = ev.withColumn("_prev", F.lag(ts).over(inner))

    summary = ev.groupBy(key, "_bucket").agg(F.max(ts).alias("_bmax"), F.min(ts).alias("_bmin"))
    across = Window.partitionBy(key).orderBy("_bucket")
    summary = summary.withColumn("_prev_bmax", F.lag("_bmax").over(across))

    ev = ev.join(summary.select(key, "_bucket", "_prev_bmax"), [key, "_bucket"])
    ev = ev.withColumn("diff_ts", F.coalesce(F.col(ts) - F.coalesce("_prev", "_prev_bmax"),
                                             F.lit(0)).cast("long"))
    ev = ev.withColumn("_break", (F.col("diff_ts") > gap).cast("long"))

    breaks = ev.groupBy(key, "_bucket").agg(F.sum("_break").alias("_breaks"))
    breaks = breaks.withColumn(
        "_before", F.coalesce(F.sum("_breaks").over(
            across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ev = ev.join(breaks.select(key, "_bucket", "_before"), [key, "_bucket"])
    running = F.sum("_break").over(inner.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ev.select(key, ts, "diff_ts",
                     (F.col("_before") + running + 1).cast("long").alias("group_id"))


def date_dimension(dates: DataFrame, date_col: str = "the_date",
                   holidays: Sequence[str] = ()) -> DataFrame:
    """Calendar attributes for each distinct date: keys, ISO week and its bounds, month end,
    quarter, weekend and holiday flags."""
    d = F.col(date_col)
    week_start = F.date_trunc("week", d).cast("date")
    holiday_dates = [F.lit(h).cast("date") for h in holidays]
    is_holiday = d.isin(*holiday_dates) if holiday_dates else F.lit(False)
    return dates.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        d.alias("the_date"),
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"), F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("iso_week"), week_start.alias("week_start"),
        F.date_add(week_start, 6).alias("week_end"), F.last_day(d).alias("month_end"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"), is_holiday.alias("is_holiday"))


def area_category_grid(visits: DataFrame, cities: DataFrame) -> DataFrame:
    """Clicks for every (area, click category) pair, zero-filled.

    Both sides of the cross product are small derived sets (areas of the fixed city table,
    distinct categories); the counts are aggregated first and joined back to the grid.
    """
    areas = cities.where(F.col("area").isNotNull()).select("area").distinct()
    cats = visits.where(F.col("click_category_id") != NO_ID).select("click_category_id").distinct()
    grid = areas.crossJoin(cats)
    counts = (visits.where(F.col("click_category_id") != NO_ID)
              .select("city_id", "click_category_id")
              .join(cities.select("city_id", "area"), "city_id")
              .groupBy("area", "click_category_id").agg(F.count(F.lit(1)).alias("clicks")))
    return (grid.join(counts, ["area", "click_category_id"], "left")
            .select("area", "click_category_id",
                    F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks")))


def category_conversion(visits: DataFrame) -> DataFrame:
    """Per clicked category: sessions that click it, then order it, and then pay for it.

    A step counts if it comes at or after the first time of the step before.  Only the first click and
    the last payment of a session and category matter, so they are aggregated before the shuffle; what
    meets in one place is at most one row for each different time of an order.  The log is read once.
    """
    clicked = F.col("click_category_id") != NO_ID
    ordered = ~clicked & (F.col("order_category_ids") != NO_LIST)
    paid = ~clicked & ~ordered & (F.col("pay_category_ids") != NO_LIST)
    ids = (F.when(clicked, F.array("click_category_id")).when(ordered, split_ids("order_category_ids"))
           .otherwise(split_ids("pay_category_ids")))
    # Orders and payments without a session follow no click.
    steps = visits.where(clicked | (ordered | paid) & F.col("session_id").isNotNull()).select(
        "session_id", F.explode(ids).alias("category_id"),
        *[F.when(step, F.col("event_time")).alias(name) for name, step in (("clicked", clicked), ("ordered", ordered), ("paid", paid))])
    key = ["session_id", "category_id"]
    times = steps.groupBy(*key, "ordered").agg(F.min("clicked").alias("clicked"), F.max("paid").alias("paid"))
    whole = Window.partitionBy(*key)
    sessions = (times.select(*key, "ordered", F.min("clicked").over(whole).alias("clicked"), F.max("paid").over(whole).alias("paid"))
                .where(F.col("clicked").isNotNull())
                .groupBy(*key, "clicked", "paid")
                .agg(F.min(F.when(F.col("ordered") >= F.col("clicked"), F.col("ordered"))).alias("ordered")))
    counts = sessions.groupBy("category_id").agg(F.count("clicked").alias("clicked"), F.count("ordered").alias("ordered"),
                                                 F.count_if(F.col("paid") >= F.col("ordered")).alias("paid"))
    return counts.select("*", (F.col("ordered") / F.col("clicked")).alias("order_rate"),
                         F.try_divide("paid", "ordered").alias("pay_rate"))
