"""Reading streams that stop and resume: late rows, closed windows, and rules that change on the way."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from table_checks import assert_same_rows, tables

from lakeshore.plans import sensors
from lakeshore.sources.tables import read_table
from lakeshore.streaming import readings
from lakeshore.streaming.runner import read_batches


def _land(folder, table, name):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, f"{folder}/{name}.parquet")


def _finish(query):
    query.awaitTermination()
    assert query.exception() is None


def _pieces(folder, table, parts):
    rows = pq.read_table(f"{tables(folder)}/{table}.parquet")
    return [rows.slice(k * rows.num_rows // parts, (k + 1) * rows.num_rows // parts - k * rows.num_rows // parts) for k in range(parts)]


@pytest.mark.parametrize("folder, parts", [("sf0.001", 3), ("odd", 2)])
def test_late_rows_and_closed_windows(spark, scratch_dir, folder, parts):
    pieces, out = _pieces(folder, "sensor_readings", parts), f"{scratch_dir}/out"
    for k, piece in enumerate([*pieces, pieces[0]]):  # the first file comes again
        _land(f"{scratch_dir}/in", piece, f"part-{k}")
        _finish(readings.start_arrivals(spark, f"{scratch_dir}/in", out, f"{scratch_dir}/c"))
        if k == 0:
            first = readings.read_windows(spark, out).count()
    late = read_batches(spark, out, output="late")
    assert_same_rows(late, sensors.late_readings(spark, tables(folder)).toPandas())
    handled = late.unionByName(read_batches(spark, out, output="on_time")).select("sensor_id", "ts", "temperature")
    assert_same_rows(handled, read_table(spark, tables(folder), "sensor_readings").distinct().toPandas())
    # Windows are published on the way, each once; with the open ones they are those of the whole table.
    closed = readings.read_windows(spark, out)
    assert 0 < first <= closed.count() == closed.select("sensor_id", "window_start").distinct().count()
    assert_same_rows(readings.read_windows(spark, out, last_batch=parts), sensors.closed_window_counts(spark, tables(folder)).toPandas())


def test_rules_that_arrive_on_the_way(spark, scratch_dir):
    folder = "sf0.01"
    rows, rules = _pieces(folder, "sensor_readings", 3), _pieces(folder, "sensor_controls", 1)[0].sort_by("ts")
    # A made-up reading far in the future settles all others.
    end = rows[0].slice(0, 1).set_column(1, rows[0].schema.field("ts"), pa.array([4102444800000000], pa.int64()).cast(rows[0].schema.field("ts").type))
    out, third = f"{scratch_dir}/out", rules.num_rows // 3
    for k, piece in enumerate(rows):
        # Messages come with the readings of about their time.
        own = rules.slice(k * third, third if k < 2 else None)
        _land(f"{scratch_dir}/rules", own, f"part-{k}")
        _land(f"{scratch_dir}/in", pa.concat_tables([piece, end]) if k == 2 else piece, f"part-{k}")
        _finish(readings.start_sensor_rules(spark, f"{scratch_dir}/in", f"{scratch_dir}/rules", out, f"{scratch_dir}/c", 7200))
    _land(f"{scratch_dir}/in", rows[1].slice(0, 5), "part-9")
    _finish(readings.start_sensor_rules(spark, f"{scratch_dir}/in", f"{scratch_dir}/rules", out, f"{scratch_dir}/c", 7200))
    assert read_batches(spark, out, output="late").count() == sum(x is not None for x in rows[1].slice(0, 5)["temperature"].to_pylist())
    assert_same_rows(read_batches(spark, out, output="jumps"), sensors.threshold_jump_alerts(spark, tables(folder)).toPandas())
    real = read_batches(spark, out, output="passed").where(F.col("ts") < "2099-01-01")
    assert_same_rows(real, sensors.gated_readings(spark, tables(folder)).toPandas())
