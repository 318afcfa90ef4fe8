"""Streaming forms of the jobs: app-log ingest, start-up time buckets, daily active devices,
running counts, latest reading per sensor, rising-temperature alerts, wide sale rows and hot
items.

Each ``start_*`` function starts a query over a folder of landed files and returns its handle;
with the default available-now trigger the query drains the folder and stops, and running it
again with the same checkpoint picks up only files that arrived since.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.operators import clickstream, logs, sensors, social
from lakeshore.operators import orders as orders_ops
from lakeshore.operators.common import top_n_per_group
from lakeshore.operators.windows import window_count
from lakeshore.sources.landing import APPLOG_FOLDER
from lakeshore.sources.tables import format_utc, parse_text_time
from lakeshore.streaming.keyed_table import KeyedTable, keep_newest
from lakeshore.streaming.readings import start_in_time_order
from lakeshore.streaming.runner import file_stream, read_batch, read_batches, run_batches, without_written, write_batch_once


LINE_KEY = ["file_path", "line_no"]
TOPICS = (logs.START_TOPIC, logs.EVENT_TOPIC, logs.REJECTED)
LINE_COUNTS = ("valid_start", "valid_event", "rejected")


def _app_log_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    return (file_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
            .where(F.col("file_path").startswith(APPLOG_FOLDER))
            .withColumn("log_day", F.split("file_path", "/")[APPLOG_FOLDER.count("/")]))


def start_app_log_ingest(spark: SparkSession, landing_dir: str, out_root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Validate app-log lines as they land and route each to the output of its topic:
    topic_start, topic_event, or rejected with the reason.  Per batch and day of arrival, ``counts``
    gets the numbers of valid and rejected lines.  Redelivered copies of a line are dropped, late
    lines are kept."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = logs.validate_logs(batch).select("log_day", *LINE_KEY, "received_at", "topic", "reject_reason", "line").persist()
        written = []
        for topic in TOPICS:
            root = f"{out_root}/{topic}"
            target = write_batch_once(
                spark, root, batch_id,
                lambda path: without_written(routed.where(F.col("topic") == topic), root, batch_id, LINE_KEY, "log_day")
                .sortWithinPartitions("log_day").write.parquet(path))
            written.append(spark.read.schema(routed.schema).parquet(target))
        routed.unpersist()
        day = F.to_date(format_utc("received_at", "yyyy-MM-dd")).alias("arrival_date")
        counts = reduce(DataFrame.union, written).groupBy(day).agg(
            *[F.count_if(F.col("topic") == topic).alias(name) for name, topic in zip(LINE_COUNTS, TOPICS)])
        write_batch_once(spark, f"{out_root}/counts", batch_id, lambda path: counts.coalesce(1).write.parquet(path))

    return run_batches(_app_log_lines(spark, landing_dir, max_files_per_trigger), handle, checkpoint)


def read_app_log_topics(spark: SparkSession, out_root: str) -> DataFrame:
    """All routed lines written so far, one row per (file_path, line_no)."""
    found = [read_batches(spark, f"{out_root}/{topic}") for topic in TOPICS]
    return (reduce(DataFrame.unionByName, [rows for rows in found if rows is not None])
            .select(*LINE_KEY, "topic", "reject_reason", "line"))


def read_app_log_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The valid and rejected line counts of every day of arrival."""
    counts = read_batches(spark, f"{out_root}/counts")
    return counts.groupBy("arrival_date").agg(*[F.sum(name).alias(name) for name in LINE_COUNTS])


def replay_app_log(spark: SparkSession, lines: DataFrame, work_root: str) -> DataFrame:
    """Run stored log lines through the ingest again, a batch for each day of arrival (UTC), and return
    the counts of each day.  The stream stops after every day and goes on with the next one.

    The lines of a day are read by their time of arrival, so storage in that order is read once.
    """
    lines = lines.where(F.col("file_path").startswith(APPLOG_FOLDER))
    day_us = 24 * 3600 * 1_000_000
    days = lines.select(F.floor(F.unix_micros("received_at") / day_us).alias("day")).distinct().orderBy("day").collect()
    for (day,) in days:
        since, until = (F.timestamp_micros(F.lit(int(d) * day_us)) for d in (day, day + 1))
        lines.where((F.col("received_at") >= since) & (F.col("received_at") < until)).write.mode("append").parquet(f"{work_root}/landing")
        start_app_log_ingest(spark, f"{work_root}/landing", f"{work_root}/out", f"{work_root}/checkpoint").awaitTermination()
    return read_app_log_counts(spark, f"{work_root}/out")


def start_startup_buckets(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                          pattern: str = "yyyy-MM-dd--HHmm", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream start-up records into one folder per time bucket of their own event time.

    Each batch writes its own set of bucket folders; ``read_startup_buckets`` reads the committed
    ones.  Redelivered copies of a line are dropped, late lines are kept.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        def write(path: str) -> None:
            rows = logs.time_bucketed(logs.startup_records(batch), pattern)
            rows = rows.withColumn("log_day", F.split("file_path", "/")[APPLOG_FOLDER.count("/")])
            without_written(rows, out_dir, batch_id, LINE_KEY, "log_day").write.partitionBy("bucket").parquet(path)
        write_batch_once(spark, out_dir, batch_id, write)

    return run_batches(_app_log_lines(spark, landing_dir, max_files_per_trigger), handle, checkpoint)


def read_startup_buckets(spark: SparkSession, out_dir: str) -> DataFrame:
    """All start-up records written so far, with their bucket."""
    return read_batches(spark, out_dir).drop("log_day")


def daily_devices(spark: SparkSession, out_root: str) -> KeyedTable:
    """The first start of every device on every day."""
    return KeyedTable(spark, f"{out_root}/devices", ["log_date", "mid"],
                      lambda rows: rows.groupBy("log_date", "mid").agg(F.min("first_start").alias("first_start")))


def _devices_per_hour(devices: DataFrame) -> DataFrame:
    return devices.groupBy("log_date", format_utc("first_start", "HH").alias("log_hour")).agg(F.count(F.lit(1)).alias("devices"))


def start_daily_active_devices(spark: SparkSession, landing_dir: str, out_root: str, checkpoint: str,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the devices seen per day as a keyed table (first start per device and day), updated
    each batch, and publish after each batch the per-hour counts of first starts of the days the
    batch touched (the latest published counts of a day are its current ones)."""
    devices = daily_devices(spark, out_root)
    lines = file_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger) \
        .where(F.col("file_path").startswith(APPLOG_FOLDER))

    def handle(batch: DataFrame, batch_id: int) -> None:
        firsts = (logs.startup_records(batch)
                  .groupBy(format_utc("event_time", "yyyy-MM-dd").alias("log_date"), "mid")
                  .agg(F.min("event_time").alias("first_start")))
        days = [row[0] for row in firsts.select("log_date").distinct().collect()]
        devices.apply(firsts, batch_id)
        touched = devices.read(batch_id + 1, lambda level: level.where(F.col("log_date").isin(days)))
        write_batch_once(spark, f"{out_root}/hourly", batch_id, lambda path: _devices_per_hour(touched).write.parquet(path))

    return run_batches(lines, handle, checkpoint)


def read_daily_active(spark: SparkSession, out_root: str) -> DataFrame:
    return _devices_per_hour(daily_devices(spark, out_root).read())


def totals_table(spark: SparkSession, root: str, keys: Sequence[str]) -> KeyedTable:
    """Rows that a later batch replaces by key; ``batch_id`` tells which batch a row is from."""
    return KeyedTable(spark, root, keys, keep_newest(keys, ["batch_id"]))


def start_running_aggregate(spark: SparkSession, aggregated: DataFrame, keys: Sequence[str], table_root: str,
                            checkpoint: str) -> StreamingQuery:
    """Run a streaming aggregation in update mode and keep its latest totals in a keyed table;
    totals survive restarts through the checkpoint's state store."""
    table = totals_table(spark, table_root, keys)
    return run_batches(aggregated, lambda b, i: table.apply(b.withColumn("batch_id", F.lit(i).cast("long")), i), checkpoint,
                       output_mode="update")


def running_word_counts(posts_stream: DataFrame) -> DataFrame:
    return social.word_count(social.posts(posts_stream), "content")


def running_warn_max(readings_stream: DataFrame) -> DataFrame:
    return sensors.warn_running_max(readings_stream)


def latest_readings(spark: SparkSession, root: str) -> KeyedTable:
    """The latest reading of every sensor."""
    return KeyedTable(spark, root, ["sensor_id"], sensors.latest_per_sensor)


def start_sensor_latest(spark: SparkSession, readings_dir: str, table_root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each sensor's latest reading (last write wins by time, then temperature); a replayed
    batch changes nothing."""
    table = latest_readings(spark, table_root)
    readings = file_stream(spark, readings_dir, max_files_per_trigger=max_files_per_trigger)
    return run_batches(readings, table.apply, checkpoint)


def start_rising_alerts(spark: SparkSession, readings_dir: str, out_root: str, checkpoint: str,
                        delay_seconds: float = 900.0, min_rise: float = 0.1, hold_seconds: float = 1.0,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Rising-temperature alerts over a stream of readings, taken in the order of their time.

    Each batch leaves every sensor's last reading and armed timer for the next one.
    ``read_rising_steps`` gives the alerts, and every handled reading with its change; readings that
    come more than ``delay_seconds`` late go to the output ``late``."""
    readings = (file_stream(spark, readings_dir, max_files_per_trigger=max_files_per_trigger)
                .where(F.col("temperature").isNotNull()).select("sensor_id", "ts", "temperature"))

    def handle(rows: DataFrame, batch_id: int, since_us: int | None, until_us: int | None) -> dict[str, DataFrame]:
        state = read_batch(spark, out_root, batch_id - 1, "steps", sensors.RISING_STEPS).where("kind = 'state'")
        new = rows.distinct().select("sensor_id", F.unix_micros("ts").alias("ts_us"), "temperature")
        step = sensors.rising_timer_step(until_us or 0, min_rise, hold_seconds)
        steps = new.groupBy("sensor_id").cogroup(state.groupBy("sensor_id")).applyInPandas(step, sensors.RISING_STEPS)
        return {"steps": steps}

    return start_in_time_order(readings, "ts", delay_seconds, out_root, checkpoint, handle)


def read_rising_steps(spark: SparkSession, out_root: str, kind: str) -> DataFrame:
    """What the rising-temperature stream has found: ``kind`` is 'alert' or 'change'."""
    steps = read_batches(spark, out_root, schema=sensors.RISING_STEPS, output="steps").where(F.col("kind") == kind)
    time = F.timestamp_micros("ts_us")
    if kind == "alert":
        return steps.select("sensor_id", time.alias("alert_ts"))
    return steps.select("sensor_id", time.alias("ts"), "temperature", "change")


SALE_COLUMNS = ["detail_id", "order_id", "user_id", "sku_id", "sku_name", "sku_price", "sku_num",
                "order_create_time", "detail_create_time", "province_id", "user_gender", "user_level", "user_age"]


def start_sale_details(spark: SparkSession, orders_dir: str, details_dir: str, users: DataFrame,
                       table_root: str, checkpoint: str, delay: str = "1 hour",
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Join the order change stream (its inserts), the order-line stream and the user table into
    one wide sale row per line, upserted by detail_id into a keyed table.

    Both streams carry a watermark of ``delay`` on their own create time, which together with
    the join's time bounds lets Spark drop join state that can no longer match; redelivered
    copies (same change_id or detail_id) are dropped.  The upsert replaces a line's row, so a
    replayed batch or a copy that slips through leaves one row per detail_id."""
    orders = (file_stream(spark, orders_dir, max_files_per_trigger=max_files_per_trigger)
              .where(F.col("op") == "INSERT")
              .withColumn("ot", parse_text_time(F.col("create_time")))
              .withWatermark("ot", delay).dropDuplicatesWithinWatermark(["change_id"]))
    details = (file_stream(spark, details_dir, max_files_per_trigger=max_files_per_trigger)
               .withColumn("dt", parse_text_time(F.col("create_time")))
               .withWatermark("dt", delay).dropDuplicatesWithinWatermark(["detail_id"]))
    table = totals_table(spark, table_root, ["detail_id"])
    wide = orders_ops.sale_details(orders, details, users)
    return run_batches(wide, lambda b, i: table.apply(b.withColumn("batch_id", F.lit(i).cast("long")), i), checkpoint)


def read_sale_details(spark: SparkSession, table_root: str) -> DataFrame:
    """The current wide sale rows, one per detail_id."""
    return totals_table(spark, table_root, ["detail_id"]).read().select(*SALE_COLUMNS)


OPEN_VIEWS = "window_start timestamp, window_end timestamp, category_id long, item_id long, views long"


def start_hot_items(spark: SparkSession, visits_dir: str, out_root: str, checkpoint: str, delay_seconds: float = 86_400.0,
                    size: str = "1 hour", slide: str = "5 minutes", n: int = 3,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """The most viewed items of sliding windows: each window is published once, under ``hot_items``, when
    no click of its time can come any more.  Later clicks go to the output ``late``."""
    visits = file_stream(spark, visits_dir, max_files_per_trigger=max_files_per_trigger)
    clicks = clickstream.click_rows(visits.withColumn("event_time", parse_text_time(F.col("action_time")))
                                    .where(F.col("event_time").isNotNull()))
    key = ["window_start", "window_end", "category_id", "item_id"]

    def handle(rows: DataFrame, batch_id: int, since_us: int | None, until_us: int | None) -> dict[str, DataFrame]:
        new = rows.distinct().select("event_time", F.col("click_category_id").alias("category_id"), F.col("click_product_id").alias("item_id"))
        views = window_count(new, "event_time", ["category_id", "item_id"], size, slide, name="views").select(*key, "views")
        views = views.union(read_batch(spark, out_root, batch_id - 1, "open_views", OPEN_VIEWS)).groupBy(*key).agg(F.sum("views").alias("views"))
        closed = F.unix_micros("window_end") <= F.lit(until_us)
        ranked = top_n_per_group(views.where(closed), ["window_end"], [F.col("views").desc(), F.col("category_id"), F.col("item_id")], n)
        return {"hot_items": ranked.select("window_end", "category_id", "item_id", "views", F.col("rank").cast("int")),
                "open_views": views.where(~closed)}

    return start_in_time_order(clicks, "event_time", delay_seconds, out_root, checkpoint, handle)
