"""Shop order analytics over the order change feed, order lines and the user table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.text import decimal_text
from lakeshore.sources.tables import parse_text_time

AFTER_IMAGE_COLUMNS = ("order_id", "user_id", "order_status", "total_amount", "create_time",
                       "operate_time", "consignee", "consignee_tel", "delivery_address",
                       "payment_way", "province_id")


def lapsed_buyer_summary(orders: DataFrame, month: str = "2026-01") -> DataFrame:
    """Buyers with an order in ``month`` and none in the next month, with their orders two months
    later: how many exceed 10, and the first and last amounts (by time, then order id).

    One grouped pass per user; the text time filter bounds the scan to the three months.
    """
    m0 = F.to_date(F.lit(month + "-01"))
    lo, hi = F.date_format(m0, "yyyy-MM-dd"), F.date_format(F.add_months(m0, 3), "yyyy-MM-dd")
    t = parse_text_time(F.col("create_time"))
    scoped = (orders.where((F.col("create_time") >= lo) & (F.col("create_time") < hi))
              .select("user_id", "order_id", "total_amount", t.alias("t"))
              .where(F.col("t").isNotNull())
              .withColumn("m", F.months_between(F.trunc("t", "month"), m0).cast("int")))
    in_m2 = F.col("m") == 2
    order_key = F.when(in_m2, F.struct("t", "order_id"))
    per_user = scoped.groupBy("user_id").agg(
        F.max((F.col("m") == 0).cast("int")).alias("in_month"),
        F.max((F.col("m") == 1).cast("int")).alias("in_next"),
        F.count_if(in_m2 & (F.col("total_amount") > 10)).alias("orders_over_10"),
        F.min_by(F.col("total_amount"), order_key).alias("first_amount"),
        F.max_by(F.col("total_amount"), order_key).alias("last_amount"))
    return (per_user.where((F.col("in_month") == 1) & (F.col("in_next") == 0))
            .select("user_id", "orders_over_10",
                    F.coalesce("first_amount", F.lit(0.0)).alias("first_amount"),
                    F.coalesce("last_amount", F.lit(0.0)).alias("last_amount")))


def priciest_line_per_order(details: DataFrame) -> DataFrame:
    """Each order's most expensive priced line; ties by lowest sku_id, then detail_id."""
    priced = details.where(F.col("sku_price").isNotNull())
    best = F.min_by(F.struct("detail_id", "sku_id", "sku_price"),
                    F.struct(-F.col("sku_price"), F.col("sku_id"), F.col("detail_id")))
    return (priced.groupBy("order_id").agg(best.alias("b"))
            .select("order_id", "b.detail_id", "b.sku_id", "b.sku_price"))


def latest_change_per_key(changes: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The latest change of every key by ``order`` (greatest wins); one grouped pass."""
    rest = [c for c in changes.columns if c != key]
    return (changes.groupBy(key)
            .agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_r"))
            .select(key, "_r.*"))


def merge_order_changes(changes: DataFrame) -> DataFrame:
    """Current orders from a change feed: the latest change per order (time, then change id)
    wins and a latest DELETE removes the order.  Merging is idempotent: re-applying any batch
    leaves the same result, because the latest change of an order does not depend on copies."""
    return live_orders(latest_change_per_key(changes, "order_id", ["change_ts", "change_id"]))


def live_orders(latest: DataFrame) -> DataFrame:
    """Orders from the latest change of each, without those that it deleted."""
    return latest.where(F.col("op") != "DELETE").select(
        "order_id", "user_id", "order_status", "total_amount", "create_time", "operate_time",
        F.col("change_id").alias("last_change_id"))


def after_image_json(changes: DataFrame, ops: Sequence[str] = ("INSERT",),
                     columns: Sequence[str] = AFTER_IMAGE_COLUMNS) -> DataFrame:
    """Change rows of the chosen kinds with their after-image as a JSON object of strings.

    Every value is text (numbers in decimal); null fields are left out of the object.
    """
    kinds = dict(changes.dtypes)
    image = F.to_json(F.struct(*[(decimal_text(F.col(c)) if kinds[c] == "double" else F.col(c).cast("string")).alias(c)
                                 for c in columns]))
    return (changes.where(F.col("op").isin(*ops))
            .select("change_id", "order_id", image.alias("after_json")))


def amount_totals(orders: DataFrame) -> DataFrame:
    """Order count, exact decimal total and mean of the non-null amounts, independent of how
    the input is partitioned (the mean is the exact decimal total divided by the count)."""
    amount = F.col("total_amount").cast("decimal(18,2)")
    return orders.agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(amount).cast("decimal(18,2)").alias("total_amount"),
        (F.sum(amount) / F.count(amount)).cast("double").alias("avg_amount"))


def session_pairs(orders: DataFrame, details: DataFrame, gap_seconds: int = 10) -> DataFrame:
    """Order/detail pairs of one order id that fall in the same event-time session.

    Events of both inputs are merged per order id and ordered by time; a gap of more than
    ``gap_seconds`` starts a new session.  An order id's events are few, so the per-key window
    stays small.
    """
    ev = (orders.select("order_id", F.lit(None).cast("long").alias("detail_id"),
                        F.col("create_time").alias("text_time"))
          .unionByName(details.select("order_id", "detail_id", F.col("create_time").alias("text_time")))
          .withColumn("t", parse_text_time(F.col("text_time")))
          .where(F.col("t").isNotNull()))
    spec = Window.partitionBy("order_id").orderBy("t")
    gap = F.unix_micros("t") - F.lag(F.unix_micros("t")).over(spec)
    ev = ev.withColumn("_new", F.coalesce((gap > gap_seconds * 1_000_000).cast("int"), F.lit(1)))
    ev = ev.withColumn("session", F.sum("_new").over(
        spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    o = ev.where(F.col("detail_id").isNull()).select("order_id", "session", F.col("text_time").alias("order_time"))
    d = ev.where(F.col("detail_id").isNotNull()).select("order_id", "session", "detail_id",
                                                         F.col("text_time").alias("detail_time"))
    return o.join(d, ["order_id", "session"]).select("order_id", "detail_id", "order_time", "detail_time")


def sale_details(orders: DataFrame, details: DataFrame, users: DataFrame,
                 before_seconds: int = 120, after_seconds: int = 20) -> DataFrame:
    """One wide sale row per order line: the line joined to its order when the line was created
    from ``before_seconds`` before to ``after_seconds`` after the order, and to the buyer's
    profile (left join).  Age is the order year minus the birth year of a valid birthday."""
    o = orders.select("order_id", "user_id", "province_id",
                      F.col("create_time").alias("order_create_time"),
                      parse_text_time(F.col("create_time")).alias("ot"))
    d = details.select("detail_id", "order_id", "sku_id", "sku_name", "sku_price", "sku_num",
                       F.col("create_time").alias("detail_create_time"),
                       parse_text_time(F.col("create_time")).alias("dt"))
    cond = ((o.order_id == d.order_id)
            & (d.dt >= o.ot - F.expr(f"INTERVAL {before_seconds} SECONDS"))
            & (d.dt <= o.ot + F.expr(f"INTERVAL {after_seconds} SECONDS")))
    joined = d.join(o, cond).drop(o.order_id)
    u = users.select("user_id", F.col("gender").alias("user_gender"), F.col("user_level"),
                     F.try_to_date(F.col("birthday"), "yyyy-MM-dd").alias("birth"))
    wide = joined.join(u, "user_id", "left")
    return wide.select("detail_id", "order_id", "user_id", "sku_id", "sku_name", "sku_price", "sku_num",
                       "order_create_time", "detail_create_time", "province_id", "user_gender",
                       "user_level", (F.year("ot") - F.year("birth")).cast("int").alias("user_age"))
