"""The value of placed orders by hour, kept up to date from the order change feed.

The hour of an order is that of its creation, however late it arrives.  Two keyed tables hold what has
been counted: each order's first insert, and the totals of each hour.  A batch adds the difference it
makes to the totals, so an order counts once, in whatever batches its copies and corrections come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.sources.tables import format_utc, parse_text_time
from lakeshore.streaming.keyed_table import KeyedTable, keep_newest
from lakeshore.streaming.runner import file_stream, run_batches, write_batch_once

HOUR = ["order_date", "order_hour"]


def placed_orders(spark: SparkSession, out_root: str) -> KeyedTable:
    """The hour and amount of every order, by its insert with the smallest change id."""
    return KeyedTable(spark, f"{out_root}/orders", ["order_id"], keep_newest(["order_id"], [-F.col("change_id")]))


def _sum_hours(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*HOUR).agg(F.sum("orders").alias("orders"), F.sum("amount").cast("decimal(18,2)").alias("amount"))


def hour_totals(spark: SparkSession, out_root: str) -> KeyedTable:
    """The number and value of the orders of every hour."""
    return KeyedTable(spark, f"{out_root}/totals", HOUR, _sum_hours)


def with_day_totals(hours: DataFrame) -> DataFrame:
    """Hours that have orders, with the day's value up to and including each."""
    upto = Window.partitionBy("order_date").orderBy("order_hour")  # at most 24 rows
    day = F.sum("amount").over(upto).cast("decimal(18,2)")
    return hours.where("orders > 0").select(*HOUR, "orders", "amount", day.alias("day_amount"))


def start_hourly_order_value(spark: SparkSession, changes_dir: str, out_root: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count the orders of each hour.  Every batch publishes, under ``hours``, the hours that it changed and
    those after them on the same day."""
    orders, totals = placed_orders(spark, out_root), hour_totals(spark, out_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        created = parse_text_time(F.col("create_time"))
        new = orders.combine(batch.where("op = 'INSERT'").select(
            "order_id", "change_id", format_utc(created, "yyyy-MM-dd").alias("order_date"), format_utc(created, "HH").alias("order_hour"),
            F.col("total_amount").cast("decimal(18,2)").alias("amount"))).persist()
        known = orders.rows_of(new, before=batch_id)
        change = new.select(*HOUR, F.lit(1).alias("orders"), "amount")
        if known is not None:
            now = orders.combine(new.unionByName(known)).select(*HOUR, F.lit(1).alias("orders"), "amount")
            change = now.union(known.select(*HOUR, F.lit(-1), -F.col("amount")))
        change = _sum_hours(change.where("order_date IS NOT NULL")).where("orders <> 0 OR amount <> 0").persist()
        since = {row[0]: row[1] for row in change.groupBy("order_date").agg(F.min("order_hour")).collect()}
        totals.apply(change, batch_id)
        of_days = totals.read(batch_id + 1, lambda level: level.where(F.col("order_date").isin(list(since))))
        first = F.create_map(*[F.lit(x) for item in since.items() for x in item]) if since else F.lit(None).cast("map<string,string>")
        hours = with_day_totals(of_days).where(F.col("order_hour") >= first[F.col("order_date")])
        write_batch_once(spark, f"{out_root}/hours", batch_id, lambda path: hours.write.parquet(path))
        orders.apply(new, batch_id)
        change.unpersist()
        new.unpersist()

    return run_batches(file_stream(spark, changes_dir, max_files_per_trigger=max_files_per_trigger), handle, checkpoint)
