"""Sensor jobs against SQL, or against a plain-Python pass over the readings in file order."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from table_checks import assert_matches_sql, assert_same_rows, tables
from lakeshore.plans import sensors as jobs

SQL_CASES = [
    (jobs.sensor_window_mean, jobs.SENSOR_WINDOW_MEAN_SQL),
    (jobs.sensor_window_low_high, jobs.SENSOR_WINDOW_LOW_HIGH_SQL),
    (jobs.sensor_window_peak, jobs.SENSOR_WINDOW_PEAK_SQL),
    (jobs.danger_sliding_max, jobs.DANGER_SLIDING_MAX_SQL),
    (jobs.reading_levels, jobs.READING_LEVELS_SQL),
    (jobs.freezing_alerts, jobs.FREEZING_ALERTS_SQL),
    (jobs.running_warn_max, jobs.RUNNING_WARN_MAX_SQL),
    (jobs.sensor_latest_upsert, jobs.SENSOR_LATEST_UPSERT_SQL),
    (jobs.threshold_jump_alerts, jobs.THRESHOLD_JUMP_ALERTS_SQL),
    (jobs.gated_readings, jobs.GATED_READINGS_SQL),
    (jobs.reading_changes, jobs.READING_CHANGES_SQL),
]


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_job_matches_sql(spark, job, sql, tables_name):
    assert_matches_sql(job(spark, tables(tables_name)), tables(tables_name), sql)


def _file_order(tables_name):
    df = pd.read_parquet(os.path.join(tables(tables_name), "sensor_readings.parquet"))
    df["ts"] = df["ts"].dt.tz_convert("UTC").dt.tz_localize(None)
    return df


def _first_arrivals(df):
    key = df[["sensor_id", "ts", "temperature"]].astype(str).agg("|".join, axis=1)
    return df[~key.duplicated()].reset_index(drop=True)


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
def test_late_and_closed_windows_against_python(spark, tables_name):
    df = _first_arrivals(_file_order(tables_name))
    seen = df["ts"].cummax().shift(1)
    wm = seen - pd.Timedelta(seconds=3)
    late = df[df["ts"] < wm].assign(watermark=wm[df["ts"] < wm])
    assert_same_rows(jobs.late_readings(spark, tables(tables_name)),
                     late[["sensor_id", "ts", "temperature", "watermark"]])
    start = df["ts"].dt.floor("5s")
    keep = wm.isna() | (start + pd.Timedelta(seconds=5) > wm)
    kept = df[keep].assign(window_start=start[keep], window_end=start[keep] + pd.Timedelta(seconds=5))
    counts = kept.groupby(["sensor_id", "window_start", "window_end"]).size().reset_index(name="readings")
    assert_same_rows(jobs.closed_window_counts(spark, tables(tables_name)), counts)


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
def test_cell_versions_against_python(spark, tables_name):
    df = _file_order(tables_name)
    last = df.drop_duplicates(["sensor_id", "ts"], keep="last")
    top = last.sort_values("ts", ascending=False).groupby("sensor_id").head(3).copy()
    top["version_rank"] = top.groupby("sensor_id")["ts"].rank(ascending=False, method="first").astype(int)
    assert_same_rows(jobs.latest_cell_versions(spark, tables(tables_name)),
                     top[["sensor_id", "ts", "temperature", "version_rank"]])


def _rising_python(df):
    alerts = []
    df = df.dropna(subset=["temperature"]).drop_duplicates()
    for sensor, g in df.groupby("sensor_id"):
        g = g.sort_values(["ts", "temperature"], kind="mergesort")
        prev, deadline = None, None
        for ts, temp in zip(g["ts"], g["temperature"]):
            if deadline is not None and ts >= deadline:
                alerts.append((sensor, deadline))
                deadline = None
            if prev is not None:
                if temp - prev > 0.1 and deadline is None:
                    deadline = ts + pd.Timedelta(seconds=1)
                elif temp - prev < 0:
                    deadline = None
            prev = temp
        if deadline is not None:
            alerts.append((sensor, deadline))
    return pd.DataFrame(alerts, columns=["sensor_id", "alert_ts"])


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
def test_rising_alerts_against_python(spark, tables_name):
    assert_same_rows(jobs.rising_alerts(spark, tables(tables_name)), _rising_python(_file_order(tables_name)))


def _readings_frame(spark, rows):
    return spark.createDataFrame(rows, "sensor_id string, ms long, temperature double") \
        .selectExpr("sensor_id", "timestamp_millis(ms) AS ts", "temperature")


def test_rising_alerts_edge_rows(spark):
    """Deadline ties, a fall just before and exactly at the deadline, same-millisecond readings,
    repeats and null temperatures."""
    from lakeshore.operators.sensors import rising_alerts
    rows = [
        # a: rise at 0 arms (deadline 1000); rise at 1000 fires and re-arms; end of input fires 2000
        ("a", -5, 10.0), ("a", 0, 11.0), ("a", 500, 11.05), ("a", 1000, 12.0),
        # b: arm at 0, a fall at 999 cancels; arm at 1500, a fall exactly at the deadline fires first
        ("b", -5, 10.0), ("b", 0, 11.0), ("b", 999, 10.5), ("b", 1500, 11.0), ("b", 2500, 9.0),
        # c: same millisecond, ordered by temperature: 20 -> 20.5 is a rise, the repeat counts once
        ("c", 0, 20.5), ("c", 0, 20.0), ("c", 0, 20.5), ("c", 100, None), ("c", 200, 20.6),
        # d: a single reading and a flat line never alert
        ("d", 0, 1.0), ("e", 0, 1.0), ("e", 10, 1.05), ("e", 20, 1.1),
    ]
    got = sorted((r.sensor_id, r.alert_ts) for r in rising_alerts(_readings_frame(spark, rows)).collect())
    expected = pd.DataFrame(rows, columns=["sensor_id", "ms", "temperature"])
    expected["ts"] = pd.to_datetime(expected["ms"], unit="ms")
    want = _rising_python(expected[["sensor_id", "ts", "temperature"]])
    assert got == sorted((s, t.to_pydatetime()) for s, t in zip(want["sensor_id"], want["alert_ts"]))
    assert [(s, t.microsecond // 1000 + t.second * 1000) for s, t in got] == [
        ("a", 1000), ("a", 2000), ("b", 2500), ("c", 1000)]


def test_rising_alerts_random_walks_with_small_batches(spark):
    """Random walks (many rises and flats, few falls) with Arrow batches of a few rows, so that
    segments are carried from one batch to the next."""
    import random
    from lakeshore.operators.sensors import rising_alerts
    rnd = random.Random(7)
    rows = []
    for sensor in ["s1", "s2", "s3"]:
        ms, temp = 0, 50.0
        for _ in range(400):
            ms += rnd.choice([0, 1, 50, 200, 400, 900, 1000, 1500])
            temp = round(temp + rnd.choice([-0.3, 0.0, 0.05, 0.1, 0.2, 0.5, 0.5, 1.0]), 2)
            rows.append((sensor, ms, temp))
    prev = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        got = rising_alerts(_readings_frame(spark, rows)).toPandas()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", prev)
    expected = pd.DataFrame(rows, columns=["sensor_id", "ms", "temperature"])
    expected["ts"] = pd.to_datetime(expected["ms"], unit="ms")
    want = _rising_python(expected[["sensor_id", "ts", "temperature"]])
    assert len(want) > 20
    key = ["sensor_id", "alert_ts"]
    pd.testing.assert_frame_equal(got.sort_values(key).reset_index(drop=True)[key],
                                  want.sort_values(key).reset_index(drop=True)[key], check_dtype=False)


def test_threshold_rules_on_small_rows(spark):
    """First readings never alert; a threshold of 0 removes the rule; controls apply at their time."""
    from lakeshore.operators.sensors import threshold_jumps
    readings = spark.createDataFrame(
        [("s", 1, 10.0), ("s", 2, 20.0), ("s", 3, 21.0), ("s", 5, 40.0), ("s", 7, 80.0), ("t", 1, 99.0)],
        "sensor_id string, t long, temperature double").selectExpr("sensor_id", "timestamp_seconds(t) AS ts",
                                                                     "temperature")
    controls = spark.createDataFrame([("s", 0, 5.0), ("s", 5, 100.0), ("s", 6, 0.0), ("t", 0, 1.0)],
                                     "sensor_id string, t long, threshold double") \
        .selectExpr("sensor_id", "timestamp_seconds(t) AS ts", "threshold")
    got = sorted((r.sensor_id, r.ts.second, r.prev_temperature) for r in threshold_jumps(readings, controls).collect())
    assert got == [("s", 2, 10.0)]
