"""Clickstream jobs over the web visit log (``visit_actions``) and its city and product tables.

Each job takes the folder that holds the tables and returns its result as a DataFrame.  The
SQL constants state the same results in plain SQL over tables of the same names; the test suite
runs them in DuckDB and compares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import clickstream as ops
from lakeshore.operators.common import top_n_per_group
from lakeshore.operators.windows import window_count
from lakeshore.session import work_path
from lakeshore.sinks.files import replace_version, write_partitioned, write_report
from lakeshore.sources.tables import read_table, visit_actions

# Rows of the visit log whose sliding windows one task counts.
VISITS_PER_TASK = 50_000


def area_hot_products(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Top three product names per area by clicks, with the leading cities' shares; the result
    is written to a report table and read back."""
    result = ops.area_hot_products(visit_actions(spark, tables_dir),
                                   read_table(spark, tables_dir, "cities"),
                                   read_table(spark, tables_dir, "products"))
    return write_report(spark, result, report_path or work_path(spark, "reports", "area_hot_products"))


AREA_HOT_PRODUCTS_SQL = """
WITH v AS (SELECT DISTINCT * FROM visit_actions),
clicks AS (
  SELECT city_id, click_product_id AS product_id FROM v
  WHERE try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND click_product_id <> -1),
per_city AS (
  SELECT c.area, p.product_name, c.city_id, c.city_name, count(*) AS cc
  FROM clicks k JOIN cities c ON k.city_id = c.city_id JOIN products p ON k.product_id = p.product_id
  GROUP BY ALL),
ranked_city AS (
  SELECT *, row_number() OVER (PARTITION BY area, product_name ORDER BY cc DESC, city_name, city_id) AS rn,
         sum(cc) OVER (PARTITION BY area, product_name) AS total
  FROM per_city),
grp AS (
  SELECT area, product_name, CAST(max(total) AS BIGINT) AS click_count,
         max(CASE WHEN rn = 1 THEN city_name END) AS n1, max(CASE WHEN rn = 1 THEN cc END) AS c1,
         max(CASE WHEN rn = 2 THEN city_name END) AS n2, max(CASE WHEN rn = 2 THEN cc END) AS c2
  FROM ranked_city GROUP BY ALL),
tenths AS (
  SELECT *, (2000 * c1 + click_count) // (2 * click_count) AS t1,
         (2000 * c2 + click_count) // (2 * click_count) AS t2,
         (2000 * (click_count - c1 - coalesce(c2, 0)) + click_count) // (2 * click_count) AS tr,
         row_number() OVER (PARTITION BY area ORDER BY click_count DESC, product_name) AS rk
  FROM grp)
SELECT area, product_name, click_count, CAST(rk AS INTEGER) AS rank,
       n1 || ':' || CAST(t1 // 10 AS VARCHAR) || '.' || CAST(t1 % 10 AS VARCHAR) || '%'
       || CASE WHEN n2 IS NULL THEN ''
               ELSE ',' || n2 || ':' || CAST(t2 // 10 AS VARCHAR) || '.' || CAST(t2 % 10 AS VARCHAR) || '%' END
       || ',other:' || CAST(tr // 10 AS VARCHAR) || '.' || CAST(tr % 10 AS VARCHAR) || '%' AS city_remark
FROM tenths WHERE rk <= 3
"""


def province_top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area, the three cities with the most ad clicks."""
    return ops.province_top_cities(visit_actions(spark, tables_dir),
                                   read_table(spark, tables_dir, "cities"))


PROVINCE_TOP_CITIES_SQL = """
WITH v AS (SELECT DISTINCT * FROM visit_actions),
k AS (SELECT c.area, c.city_id, c.city_name, count(*) AS clicks
      FROM v JOIN cities c ON v.city_id = c.city_id
      WHERE try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND click_product_id <> -1
      GROUP BY ALL)
SELECT area, city_id, city_name, clicks,
       CAST(row_number() OVER (PARTITION BY area ORDER BY clicks DESC, city_id) AS INTEGER) AS rank
FROM k QUALIFY rank <= 3
"""


def page_dwell_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean time users stay on each page, up to the next action of the same session."""
    return ops.page_dwell_time(visit_actions(spark, tables_dir))


PAGE_DWELL_TIME_SQL = """
WITH v AS (SELECT DISTINCT * FROM visit_actions),
t AS (SELECT session_id, page_id, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS et FROM v),
d AS (SELECT page_id,
             epoch_ms(lead(et) OVER (PARTITION BY session_id ORDER BY et, page_id)) - epoch_ms(et) AS dwell
      FROM t WHERE et IS NOT NULL)
SELECT page_id, avg(dwell) AS avg_dwell_ms, count(*) AS visits FROM d WHERE dwell IS NOT NULL GROUP BY page_id
"""


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hottest product categories by clicks, then orders, then payments."""
    return ops.top_categories(visit_actions(spark, tables_dir))


TOP_CATEGORIES_SQL = """
WITH v AS (SELECT DISTINCT * FROM visit_actions
           WHERE try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
k AS (
  SELECT 'click' AS kind, click_category_id AS category_id FROM v WHERE click_category_id <> -1
  UNION ALL
  SELECT kind, TRY_CAST(trim(x) AS BIGINT) FROM (
    SELECT 'order' AS kind, unnest(string_split(order_category_ids, ',')) AS x FROM v
    WHERE click_category_id = -1 AND order_category_ids <> 'null'
    UNION ALL
    SELECT 'pay' AS kind, unnest(string_split(pay_category_ids, ',')) AS x FROM v
    WHERE click_category_id = -1 AND order_category_ids = 'null' AND pay_category_ids <> 'null')
  WHERE trim(x) <> ''),
c AS (SELECT category_id,
             count(*) FILTER (WHERE kind = 'click') AS click_count,
             count(*) FILTER (WHERE kind = 'order') AS order_count,
             count(*) FILTER (WHERE kind = 'pay') AS pay_count
      FROM k WHERE category_id IS NOT NULL GROUP BY category_id)
SELECT category_id, click_count, order_count, pay_count,
       CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)
            AS INTEGER) AS rank
FROM c QUALIFY rank <= 10
"""


def user_gap_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's actions split into sessions at gaps of more than 50 seconds."""
    events = (visit_actions(spark, tables_dir)
              .select("user_id", F.unix_timestamp("event_time").alias("event_ts")).distinct())
    return ops.gap_sessions(events, "user_id", "event_ts", gap=50)


USER_GAP_SESSIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM visit_actions),
e AS (SELECT DISTINCT user_id, CAST(epoch(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS event_ts
      FROM v WHERE try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
d AS (SELECT user_id, event_ts,
             coalesce(event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts), 0) AS diff_ts
      FROM e)
SELECT user_id, event_ts, CAST(diff_ts AS BIGINT) AS diff_ts,
       CAST(1 + sum(CASE WHEN diff_ts > 50 THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS BIGINT) AS group_id
FROM d
"""


def date_dimension(spark: SparkSession, tables_dir: str, holidays: Sequence[str] = ()) -> DataFrame:
    """The calendar dimension for every day that occurs in the visit log."""
    dates = (read_table(spark, tables_dir, "visit_actions")
             .select(F.try_to_date("action_date", "yyyy-MM-dd").alias("the_date"))
             .where(F.col("the_date").isNotNull()).distinct())
    return ops.date_dimension(dates, "the_date", holidays)


DATE_DIMENSION_SQL = """
WITH d AS (SELECT DISTINCT CAST(try_strptime(action_date, '%Y-%m-%d') AS DATE) AS the_date
           FROM visit_actions WHERE try_strptime(action_date, '%Y-%m-%d') IS NOT NULL)
SELECT CAST(strftime(the_date, '%Y%m%d') AS INTEGER) AS date_key, the_date,
       CAST(year(the_date) AS INTEGER) AS year, CAST(quarter(the_date) AS INTEGER) AS quarter,
       CAST(month(the_date) AS INTEGER) AS month, CAST(day(the_date) AS INTEGER) AS day_of_month,
       CAST(dayofyear(the_date) AS INTEGER) AS day_of_year, CAST(weekofyear(the_date) AS INTEGER) AS iso_week,
       CAST(date_trunc('week', the_date) AS DATE) AS week_start,
       CAST(date_trunc('week', the_date) AS DATE) + 6 AS week_end,
       last_day(the_date) AS month_end, dayofweek(the_date) IN (0, 6) AS is_weekend, false AS is_holiday
FROM d
"""


def area_category_click_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks for every area and click category, zero-filled."""
    visits = read_table(spark, tables_dir, "visit_actions").distinct()
    return ops.area_category_grid(visits, read_table(spark, tables_dir, "cities"))


AREA_CATEGORY_CLICK_GRID_SQL = """
WITH v AS (SELECT DISTINCT * FROM visit_actions),
a AS (SELECT DISTINCT area FROM cities WHERE area IS NOT NULL),
c AS (SELECT DISTINCT click_category_id FROM v WHERE click_category_id <> -1),
k AS (SELECT ci.area, v.click_category_id, count(*) AS clicks
      FROM v JOIN cities ci ON v.city_id = ci.city_id WHERE v.click_category_id <> -1 GROUP BY ALL)
SELECT a.area, c.click_category_id, CAST(coalesce(k.clicks, 0) AS BIGINT) AS clicks
FROM a CROSS JOIN c LEFT JOIN k ON k.area = a.area AND k.click_category_id = c.click_category_id
"""


def tumbling_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per product in five-second event-time windows."""
    clicks = ops.click_rows(visit_actions(spark, tables_dir))
    return window_count(clicks, "event_time", ["click_product_id"], "5 seconds", name="clicks")


TUMBLING_CLICK_COUNTS_SQL = """
WITH v AS (SELECT DISTINCT * FROM visit_actions),
k AS (SELECT click_product_id,
             CAST(floor(epoch(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) / 5) * 5 AS BIGINT) AS s
      FROM v WHERE try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND click_product_id <> -1)
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 5) * 1000000) AS window_end,
       click_product_id, count(*) AS clicks
FROM k GROUP BY ALL
"""


def sliding_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per category in 20-second windows starting every 5 seconds."""
    clicks = ops.click_rows(visit_actions(spark, tables_dir))
    return window_count(clicks, "event_time", ["click_category_id"], "20 seconds", "5 seconds",
                        name="clicks")


SLIDING_CLICK_COUNTS_SQL = """
WITH v AS (SELECT DISTINCT * FROM visit_actions),
k AS (SELECT click_category_id,
             CAST(floor(epoch(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) / 5) * 5 AS BIGINT) AS b
      FROM v WHERE try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND click_product_id <> -1),
w AS (SELECT click_category_id, b - 5 * i AS s FROM k, range(0, 4) r(i))
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 20) * 1000000) AS window_end,
       click_category_id, count(*) AS clicks
FROM w GROUP BY ALL
"""


def hot_items(spark: SparkSession, tables_dir: str, size: str = "1 hour", slide: str = "5 minutes",
              n: int = 3) -> DataFrame:
    """The three most viewed items in each sliding one-hour window (every five minutes).

    A click counts in twelve windows, so the rows to count are far more than those read.  They are
    spread over tasks by the size of the visit log, which bounds what one task holds.
    """
    clicks = ops.click_rows(visit_actions(spark, tables_dir)).select(
        "event_time", F.col("click_category_id").alias("category_id"),
        F.col("click_product_id").alias("item_id"))
    tasks = 1 + read_table(spark, tables_dir, "visit_actions").count() // VISITS_PER_TASK
    keys = ["window_end", "category_id", "item_id"]
    seen = clicks.select(F.window("event_time", size, slide).alias("w"), "category_id", "item_id")
    views = (seen.select(F.col("w.end").alias("window_end"), "category_id", "item_id").repartition(tasks, *keys)
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("views")))
    ranked = top_n_per_group(views, ["window_end"],
                             [F.col("views").desc(), F.col("category_id"), F.col("item_id")], n)
    return ranked.select("window_end", "category_id", "item_id", "views", F.col("rank").cast("int"))


HOT_ITEMS_SQL = """
WITH v AS (SELECT DISTINCT * FROM visit_actions),
k AS (SELECT click_category_id AS category_id, click_product_id AS item_id,
             CAST(floor(epoch(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) / 300) * 300 AS BIGINT) AS b
      FROM v WHERE try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND click_product_id <> -1),
w AS (SELECT category_id, item_id, b - 300 * i + 3600 AS e FROM k, range(0, 12) r(i)),
c AS (SELECT e, category_id, item_id, count(*) AS views FROM w GROUP BY ALL)
SELECT make_timestamp(e * 1000000) AS window_end, category_id, item_id, views,
       CAST(row_number() OVER (PARTITION BY e ORDER BY views DESC, category_id, item_id) AS INTEGER) AS rank
FROM c QUALIFY rank <= 3
"""


def visit_partitioned_write(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                            files_per_partition: int = 3) -> DataFrame:
    """Rewrite the visit log as a table partitioned by day, at most three files per day.

    The table at ``table_path`` (by default one in the work folder) is versioned: each run
    writes a new version, which replaces the previous one for readers."""
    visits = read_table(spark, tables_dir, "visit_actions")
    root = table_path or work_path(spark, "tables", "visit_actions_by_day", fresh=False)
    written = {}

    def write(path: str) -> None:
        written["df"] = write_partitioned(spark, visits, path, "action_date", files_per_partition)

    replace_version(spark, root, write)
    return written["df"]


VISIT_PARTITIONED_WRITE_SQL = "SELECT * FROM visit_actions"


def category_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sessions go from clicking a category to ordering and to paying for it."""
    return ops.category_conversion(visit_actions(spark, tables_dir))


CATEGORY_CONVERSION_SQL = """
WITH v AS (SELECT DISTINCT *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t FROM visit_actions
           WHERE try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
c AS (SELECT session_id, click_category_id AS category_id, min(t) AS t FROM v WHERE click_category_id <> -1 GROUP BY ALL),
o AS (SELECT session_id, t, try_cast(trim(unnest(string_split(order_category_ids, ','))) AS BIGINT) AS category_id FROM v
      WHERE click_category_id = -1 AND order_category_ids <> 'null'),
fo AS (SELECT session_id, category_id, min(o.t) AS t FROM o JOIN c USING (session_id, category_id) WHERE o.t >= c.t GROUP BY ALL),
p AS (SELECT session_id, t, try_cast(trim(unnest(string_split(pay_category_ids, ','))) AS BIGINT) AS category_id FROM v
      WHERE click_category_id = -1 AND order_category_ids = 'null' AND pay_category_ids <> 'null'),
fp AS (SELECT DISTINCT session_id, category_id FROM p JOIN fo USING (session_id, category_id) WHERE p.t >= fo.t)
SELECT category_id, count(*) AS clicked, count(fo.t) AS ordered, count(fp.session_id) AS paid,
       count(fo.t) / count(*) AS order_rate, count(fp.session_id) / nullif(count(fo.t), 0) AS pay_rate
FROM c LEFT JOIN fo USING (session_id, category_id) LEFT JOIN fp USING (session_id, category_id) GROUP BY category_id
"""
