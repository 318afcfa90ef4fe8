"""Results don't depend on the time zone of the caller's session."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from table_checks import tables

from lakeshore.plans import clickstream, orders


@pytest.mark.parametrize("job", [clickstream.hot_items,
                                 orders.incremental_order_pull])
def test_same_rows_in_another_zone(spark, job):
    def rows() -> list[str]:
        found = job(spark, tables("sf0.001"))
        plain = [F.unix_micros(c).alias(c) if kind == "timestamp" else F.col(c) for c, kind in found.dtypes]
        return sorted(map(str, found.select(plain).collect()))

    expected = rows()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert rows() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
