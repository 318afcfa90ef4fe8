"""Jobs over the shop's order change feed (``shop_orders``), order lines and user table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators import orders as ops
from lakeshore.session import work_path
from lakeshore.sources.incremental import pull_increment
from lakeshore.sources.tables import read_table, shop_order_inserts


def _details(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Rows repeated with the same detail_id are copies, so one per detail_id is exact.
    return read_table(spark, tables_dir, "order_details").dropDuplicates(["detail_id"])


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Redelivered changes repeat their change_id with identical values.
    return read_table(spark, tables_dir, "shop_orders").dropDuplicates(["change_id"])


_ORDERS = """
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE op = 'INSERT')
"""


def lapsed_buyer_summary(spark: SparkSession, tables_dir: str, month: str = "2026-01") -> DataFrame:
    """Buyers active in January 2026 but not February, with their March order summary."""
    return ops.lapsed_buyer_summary(shop_order_inserts(spark, tables_dir), month)


LAPSED_BUYER_SUMMARY_SQL = _ORDERS + """,
t AS (SELECT user_id, order_id, total_amount, strptime(create_time, '%Y-%m-%d %H:%M:%S') AS t FROM o
      WHERE try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
u AS (SELECT user_id FROM t WHERE t >= TIMESTAMP '2026-01-01' AND t < TIMESTAMP '2026-02-01'
      EXCEPT SELECT user_id FROM t WHERE t >= TIMESTAMP '2026-02-01' AND t < TIMESTAMP '2026-03-01'),
m AS (SELECT * FROM t WHERE t >= TIMESTAMP '2026-03-01' AND t < TIMESTAMP '2026-04-01')
SELECT u.user_id, count(*) FILTER (WHERE m.total_amount > 10) AS orders_over_10,
       coalesce(arg_min(m.total_amount, (m.t, m.order_id)), 0.0) AS first_amount,
       coalesce(arg_max(m.total_amount, (m.t, m.order_id)), 0.0) AS last_amount
FROM u LEFT JOIN m ON u.user_id = m.user_id GROUP BY u.user_id
"""


def priciest_line_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order's single most expensive line."""
    return ops.priciest_line_per_order(_details(spark, tables_dir))


PRICIEST_LINE_PER_ORDER_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_details WHERE sku_price IS NOT NULL)
SELECT order_id, detail_id, sku_id, sku_price FROM d
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sku_price DESC, sku_id, detail_id) = 1
"""


def order_state_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders after merging the whole change feed (deletes remove the order)."""
    return ops.merge_order_changes(_changes(spark, tables_dir))


ORDER_STATE_MERGE_SQL = """
WITH c AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_ts DESC, change_id DESC) = 1)
SELECT order_id, user_id, order_status, total_amount, create_time, operate_time, change_id AS last_change_id
FROM l WHERE op <> 'DELETE'
"""


def order_insert_cdc(spark: SparkSession, tables_dir: str, ops_kept=("INSERT",)) -> DataFrame:
    """After-images of inserted orders as JSON messages of string values, keyed by order id."""
    return ops.after_image_json(_changes(spark, tables_dir), ops_kept)


def order_amount_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-feed order count, exact total and mean order amount."""
    return ops.amount_totals(shop_order_inserts(spark, tables_dir))


ORDER_AMOUNT_TOTALS_SQL = _ORDERS + """
SELECT count(*) AS orders, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_amount,
       avg(total_amount) AS avg_amount
FROM (SELECT DISTINCT ON (order_id) * FROM o)
"""


def order_detail_session_join(spark: SparkSession, tables_dir: str, gap_seconds: int = 10) -> DataFrame:
    """Orders paired with their lines when both fall in one event-time session of the order id."""
    return ops.session_pairs(shop_order_inserts(spark, tables_dir), _details(spark, tables_dir), gap_seconds)


ORDER_DETAIL_SESSION_JOIN_SQL = _ORDERS + """,
ev AS (SELECT order_id, NULL::BIGINT AS detail_id, create_time AS text_time FROM (SELECT DISTINCT ON (order_id) * FROM o)
       UNION ALL SELECT order_id, detail_id, create_time FROM (SELECT DISTINCT * FROM order_details)),
t AS (SELECT *, try_strptime(text_time, '%Y-%m-%d %H:%M:%S') AS t FROM ev WHERE try_strptime(text_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
g AS (SELECT *, CASE WHEN epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY order_id ORDER BY t)) <= 10000000
                     THEN 0 ELSE 1 END AS new_s FROM t),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY order_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT a.order_id, b.detail_id, a.text_time AS order_time, b.text_time AS detail_time
FROM s a JOIN s b ON a.order_id = b.order_id AND a.session = b.session
WHERE a.detail_id IS NULL AND b.detail_id IS NOT NULL
"""


def sale_detail_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide sale row per order line with the order and buyer profile."""
    return ops.sale_details(shop_order_inserts(spark, tables_dir), _details(spark, tables_dir),
                            read_table(spark, tables_dir, "shop_users"))


SALE_DETAIL_WIDE_SQL = _ORDERS + """,
oo AS (SELECT DISTINCT ON (order_id) * FROM o),
d AS (SELECT DISTINCT * FROM order_details)
SELECT d.detail_id, d.order_id, oo.user_id, d.sku_id, d.sku_name, d.sku_price, d.sku_num,
       oo.create_time AS order_create_time, d.create_time AS detail_create_time, oo.province_id,
       u.gender AS user_gender, u.user_level,
       CAST(year(strptime(oo.create_time, '%Y-%m-%d %H:%M:%S'))
            - year(try_strptime(u.birthday, '%Y-%m-%d')) AS INTEGER) AS user_age
FROM d JOIN oo ON d.order_id = oo.order_id
 AND try_strptime(d.create_time, '%Y-%m-%d %H:%M:%S')
     BETWEEN try_strptime(oo.create_time, '%Y-%m-%d %H:%M:%S') - INTERVAL 120 SECOND
         AND try_strptime(oo.create_time, '%Y-%m-%d %H:%M:%S') + INTERVAL 20 SECOND
LEFT JOIN shop_users u ON u.user_id = oo.user_id
"""


def incremental_order_pull(spark: SparkSession, tables_dir: str, cursor: str = "2026-03-01 00:00:00",
                           until: str = "2026-03-04 00:00:00", state_dir: str | None = None) -> DataFrame:
    """The order changes made since the stored cursor (``cursor`` on the first run) up to
    ``until``; the cursor advances to ``until`` after a non-empty pull is written."""
    state = state_dir or work_path(spark, "pulls", "shop_orders", fresh=True)
    source = read_table(spark, tables_dir, "shop_orders").select(
        "change_id", "op", "change_ts", "order_id", "order_status")
    rows, _ = pull_increment(spark, source, "change_ts", os.path.join(state, "cursor"), until,
                             os.path.join(state, "data"), cursor)
    return rows


INCREMENTAL_ORDER_PULL_SQL = """
SELECT change_id, op, change_ts, order_id, order_status FROM shop_orders
WHERE change_ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND change_ts < TIMESTAMPTZ '2026-03-04 00:00:00+00'
"""


def order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded order topic over its whole history, each message once (the batch form of
    the rate-capped ingest stream); redelivered identical copies collapse."""
    return _changes(spark, tables_dir).select(
        "change_id", "op", "change_ts", "order_id", "user_id", "order_status", "total_amount", "create_time")


ORDER_MESSAGE_INGEST_SQL = """
SELECT DISTINCT change_id, op, change_ts, order_id, user_id, order_status, total_amount, create_time
FROM shop_orders
"""


def user_profile_by_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles of every user who appears in the order feed, fetched in one pass."""
    from lakeshore.operators.cells import get_by_keys
    keys = read_table(spark, tables_dir, "shop_orders").select("user_id")
    return get_by_keys(read_table(spark, tables_dir, "shop_users"), keys, "user_id")


USER_PROFILE_BY_KEYS_SQL = """
SELECT * FROM shop_users WHERE user_id IN (SELECT user_id FROM shop_orders)
"""


def user_delete_by_keys(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """The user table without the users whose orders were deleted, written as a new version."""
    from lakeshore.operators.cells import delete_by_keys
    keys = read_table(spark, tables_dir, "shop_orders").where(F.col("op") == "DELETE").select("user_id")
    remaining = delete_by_keys(read_table(spark, tables_dir, "shop_users"), keys, "user_id")
    path = table_path or work_path(spark, "tables", "shop_users", fresh=True)
    remaining.write.mode("errorifexists").parquet(path)
    return spark.read.schema(remaining.schema).parquet(path)


USER_DELETE_BY_KEYS_SQL = """
SELECT * FROM shop_users WHERE user_id NOT IN (SELECT user_id FROM shop_orders WHERE op = 'DELETE')
"""


def user_column_copy(spark: SparkSession, tables_dir: str, columns=("user_name",),
                     table_path: str | None = None) -> DataFrame:
    """The chosen columns of every user copied into a narrow table (written, then read back)."""
    from lakeshore.operators.cells import copy_columns
    narrow = copy_columns(read_table(spark, tables_dir, "shop_users"), "user_id", list(columns))
    path = table_path or work_path(spark, "tables", "shop_user_names")
    narrow.write.parquet(path)
    return spark.read.schema(narrow.schema).parquet(path)


USER_COLUMN_COPY_SQL = "SELECT user_id, user_name FROM shop_users"


def user_cell_scan(spark: SparkSession, tables_dir: str, level: str = "5", prefix: str = "user_",
                   limit: int = 100) -> DataFrame:
    """Key-ordered scan of the user table as cells: rows at user level ``level``, the first
    ``limit`` of them, cells whose column name starts with ``prefix``."""
    from lakeshore.operators.cells import scan_cells, to_cells
    cells = to_cells(read_table(spark, tables_dir, "shop_users"), "user_id")
    return scan_cells(cells, "user_level", level, prefix, limit)


USER_CELL_SCAN_SQL = """
WITH c AS (
  UNPIVOT (SELECT CAST(user_id AS VARCHAR) AS row_key, login_name, user_name, user_level, birthday, gender,
                  email, create_time FROM shop_users)
  ON login_name, user_name, user_level, birthday, gender, email, create_time
  INTO NAME qualifier VALUE value),
k AS (SELECT DISTINCT row_key FROM c WHERE qualifier = 'user_level' AND value = '5' ORDER BY row_key LIMIT 100)
SELECT row_key, qualifier, value FROM c WHERE starts_with(qualifier, 'user_') AND row_key IN (SELECT row_key FROM k)
"""


def order_status_versions(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Every order's status as a versioned cell, after deleting the newest version for orders that the
    feed deletes.  The versions that remain are written as the new table."""
    from lakeshore.operators.cells import delete_newest_version
    changes = _changes(spark, tables_dir)
    versions = (changes.where(F.col("op").isin("INSERT", "UPDATE")).groupBy("order_id", "change_ts")
                .agg(F.max_by("order_status", "change_id").alias("order_status")))
    left = delete_newest_version(versions, changes.where("op = 'DELETE'"), "order_id", "change_ts")
    rank = F.row_number().over(Window.partitionBy("order_id").orderBy(F.col("change_ts").desc()))
    left = left.select("order_id", rank.alias("version_rank"), "change_ts", "order_status")
    path = table_path or work_path(spark, "tables", "order_status")
    left.write.parquet(path)
    return spark.read.schema(left.schema).parquet(path)


ORDER_STATUS_VERSIONS_SQL = """
WITH v AS (SELECT order_id, change_ts, arg_max(order_status, change_id) AS order_status FROM shop_orders
           WHERE op IN ('INSERT', 'UPDATE') GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY change_ts DESC)
                - CASE WHEN order_id IN (SELECT order_id FROM shop_orders WHERE op = 'DELETE') THEN 1 ELSE 0 END AS n FROM v)
SELECT order_id, CAST(n AS INTEGER) AS version_rank, change_ts, order_status FROM r WHERE n > 0
"""
