"""Jobs that run a whole table through a stream and return what the stream has published.

Outputs and checkpoints go to a new folder of the work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.session import work_path
from lakeshore.sources.tables import read_table, table_pattern
from lakeshore.streaming import jobs, order_history, order_value, readings
from lakeshore.streaming.runner import read_batches


def _arrivals(spark: SparkSession, tables_dir: str) -> str:
    out = work_path(spark, "streams", "arrivals")
    readings.start_arrivals(spark, table_pattern(tables_dir, "sensor_readings"), out, f"{out}/checkpoint").awaitTermination()
    return out


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that arrive behind the watermark; those on time go to an output of their own."""
    return read_batches(spark, _arrivals(spark, tables_dir), output="late")


def closed_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per sensor and five-second window, each published once when it is closed; the end of the
    table closes the rest."""
    return readings.read_windows(spark, _arrivals(spark, tables_dir), last_batch=0)


def hourly_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and value of the orders placed in each hour, with the day's running total."""
    out = work_path(spark, "streams", "order-value")
    order_value.start_hourly_order_value(spark, table_pattern(tables_dir, "shop_orders"), out, f"{out}/checkpoint").awaitTermination()
    return order_value.with_day_totals(order_value.hour_totals(spark, out).read())


HOURLY_ORDER_VALUE_SQL = """
WITH o AS (SELECT * FROM (SELECT DISTINCT * FROM shop_orders WHERE op = 'INSERT')
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id) = 1),
t AS (SELECT try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS t, CAST(total_amount AS DECIMAL(18,2)) AS amount FROM o),
h AS (SELECT strftime(t, '%Y-%m-%d') AS order_date, strftime(t, '%H') AS order_hour, count(*) AS orders, sum(amount) AS amount
      FROM t WHERE t IS NOT NULL GROUP BY ALL)
SELECT order_date, order_hour, orders, CAST(amount AS DECIMAL(18,2)) AS amount,
       CAST(sum(amount) OVER (PARTITION BY order_date ORDER BY order_hour) AS DECIMAL(18,2)) AS day_amount FROM h
"""


def app_log_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The app-log ingest run again day by day: valid and rejected lines of every day of arrival."""
    return jobs.replay_app_log(spark, read_table(spark, tables_dir, "landing_lines"), work_path(spark, "streams", "app-log-replay"))


APP_LOG_REPLAY_SQL = r"""
WITH l AS (SELECT DISTINCT * FROM landing_lines WHERE starts_with(file_path, '/landing/applog/')),
s AS (SELECT CAST(received_at AS DATE) AS arrival_date, contains(line, 'start') AS is_start,
             CASE WHEN contains(line, 'start') THEN line WHEN regexp_full_match(line, '[0-9]{13}\|[^|]*', 's') THEN line[15:] END AS body FROM l),
v AS (SELECT *, coalesce(regexp_full_match(body, '\s*\{(.*\})?\s*', 's') AND regexp_full_match(body, '\s*(\{.*)?\}\s*', 's'), false) AS valid FROM s)
SELECT arrival_date, count(*) FILTER (WHERE valid AND is_start) AS valid_start, count(*) FILTER (WHERE valid AND NOT is_start) AS valid_event,
       count(*) FILTER (WHERE NOT valid) AS rejected FROM v GROUP BY arrival_date
"""


def order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every order with the time in which it held."""
    out = work_path(spark, "streams", "order-history")
    order_history.start_order_history(spark, table_pattern(tables_dir, "shop_orders"), f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return order_history.order_versions(spark, f"{out}/table")


ORDER_VERSIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM shop_orders
           QUALIFY row_number() OVER (PARTITION BY order_id, change_ts ORDER BY change_id DESC) = 1),
v AS (SELECT *, lead(change_ts) OVER (PARTITION BY order_id ORDER BY change_ts) AS valid_to FROM c)
SELECT order_id, change_ts AS valid_from, valid_to, change_id, user_id, order_status, total_amount FROM v WHERE op <> 'DELETE'
"""
