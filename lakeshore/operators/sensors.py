"""Sensor telemetry: event-time windows, level labels, alerts, gates, lateness and keyed state.

Readings are (sensor_id, ts, temperature).  The window aggregates run unchanged on streams.
Running per-sensor state (previous reading, current threshold, gate deadline, arrival
watermark) is computed with the bucketed scans of :mod:`lakeshore.operators.scans`, so a sensor
that sends a large share of all readings is still spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.common import top_n_per_group
from lakeshore.operators.scans import last_non_null, nearest_non_null, previous_values, running_max
from lakeshore.operators.windows import window_aggregate

DANGER, WARN = 100.0, 90.0


def time_bucket(ts: str = "ts", seconds: int = 60) -> Column:
    """Coarse time slice used to split a key's ordered scan into parallel pieces."""
    return F.floor(F.unix_micros(F.col(ts)) / (seconds * 1_000_000)).cast("long")


def valued(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("temperature").isNotNull())


def window_mean(readings: DataFrame, size: str = "5 seconds") -> DataFrame:
    return window_aggregate(valued(readings), "ts", ["sensor_id"],
                            [F.avg("temperature").alias("avg_temp"), F.count(F.lit(1)).alias("readings")], size)\
        .select("sensor_id", "window_start", "window_end", "avg_temp", "readings")


def window_low_high(readings: DataFrame, size: str = "5 seconds") -> DataFrame:
    return window_aggregate(valued(readings), "ts", ["sensor_id"],
                            [F.min("temperature").alias("low"), F.max("temperature").alias("high")], size)\
        .select("sensor_id", "window_start", "window_end", "low", "high")


def window_peak(readings: DataFrame, size: str = "5 seconds") -> DataFrame:
    """The whole hottest reading per sensor and window; the later one wins a tie."""
    peak = F.max_by(F.struct("ts", "temperature"), F.struct("temperature", "ts")).alias("p")
    out = window_aggregate(valued(readings), "ts", ["sensor_id"], [peak], size)
    return out.select("sensor_id", "window_end", "p.ts", "p.temperature")


def sliding_extreme(readings: DataFrame, where: Column, size: str = "10 seconds", slide: str = "2 seconds",
                    agg: str = "max") -> DataFrame:
    fn = F.max if agg == "max" else F.min
    out = window_aggregate(valued(readings).where(where), "ts", ["sensor_id"],
                           [fn("temperature").alias(f"{agg}_temp")], size, slide)
    return out.select("sensor_id", "window_start", "window_end", f"{agg}_temp")


def level(temperature: Column) -> Column:
    """DANGER at 100 or more, WARN from 90, else NORMAL; null stays null."""
    return (F.when(temperature >= DANGER, F.lit("DANGER")).when(temperature >= WARN, F.lit("WARN"))
            .when(temperature.isNotNull(), F.lit("NORMAL")))


def with_levels(readings: DataFrame) -> DataFrame:
    return readings.withColumn("level", level(F.col("temperature")))


def freezing_split(readings: DataFrame, below: float = 30.0) -> DataFrame:
    """Every reading tagged for the main output, plus a copy of each cold one for the alert
    output, so one pass writes both (``output`` is 'main' or 'alert')."""
    outputs = F.when(F.col("temperature") < below, F.array(F.lit("main"), F.lit("alert"))) \
        .otherwise(F.array(F.lit("main")))
    return valued(readings).select("*", F.explode(outputs).alias("output"))


def warn_running_max(readings: DataFrame) -> DataFrame:
    warn = valued(readings).where((F.col("temperature") >= WARN) & (F.col("temperature") < DANGER))
    return warn.groupBy("sensor_id").agg(F.max("temperature").alias("max_temp"),
                                         F.count(F.lit(1)).alias("warn_readings"))


def latest_per_sensor(readings: DataFrame) -> DataFrame:
    """Each sensor's reading with the greatest ts (then greatest temperature)."""
    best = F.max_by(F.struct("ts", "temperature"), F.struct("ts", "temperature")).alias("r")
    return valued(readings).groupBy("sensor_id").agg(best).select("sensor_id", "r.ts", "r.temperature")


def threshold_jumps(readings: DataFrame, controls: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Readings whose change from the sensor's previous reading exceeds the current threshold.

    Controls and readings are merged per sensor in time order (controls first on equal time,
    readings by temperature); a control sets the threshold, and one of 0 or less (or null)
    removes it.  The first reading of a sensor never alerts.
    """
    r = valued(readings).select("sensor_id", "ts", "temperature", F.lit(1).alias("kind"),
                                F.lit(None).cast("double").alias("ctl"))
    c = controls.select("sensor_id", "ts", F.lit(None).cast("double").alias("temperature"),
                        F.lit(0).alias("kind"),
                        F.when(F.col("threshold") > 0, F.col("threshold")).otherwise(F.lit(-1.0)).alias("ctl"))
    merged = r.unionByName(c)
    order = ["ts", "kind", "temperature"]
    b = time_bucket("ts", bucket_seconds)
    merged = last_non_null(merged, ["sensor_id"], order, "ctl", b, "threshold_state")
    readings_only = merged.where(F.col("kind") == 1)
    with_prev = previous_values(readings_only, ["sensor_id"], order, ["temperature"], b)
    thr = F.when(F.col("threshold_state") > 0, F.col("threshold_state"))
    return (with_prev.withColumn("threshold", thr)
            .where(F.col("prev_temperature").isNotNull() & F.col("threshold").isNotNull()
                   & (F.abs(F.col("temperature") - F.col("prev_temperature")) > F.col("threshold")))
            .select("sensor_id", "ts", "temperature", "prev_temperature", "threshold"))


def gated(readings: DataFrame, switches: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Readings that fall while their sensor's gate is open.

    A switch opens its sensor's gate on [ts, ts + duration_ms); overlapping switches extend it
    (the latest deadline wins).  Per sensor in time order (switches first on equal time), the
    running maximum deadline decides whether a reading passes.
    """
    r = valued(readings).select("sensor_id", "ts", "temperature", F.lit(1).alias("kind"),
                                F.lit(None).cast("timestamp").alias("until"))
    s = switches.select("sensor_id", "ts", F.lit(None).cast("double").alias("temperature"),
                        F.lit(0).alias("kind"),
                        F.timestamp_micros(F.unix_micros("ts") + F.col("duration_ms") * 1000).alias("until"))
    merged = running_max(r.unionByName(s), ["sensor_id"], ["ts", "kind"], "until",
                         time_bucket("ts", bucket_seconds), "open_until")
    return (merged.where((F.col("kind") == 1) & (F.col("ts") < F.col("open_until")))
            .select("sensor_id", "ts", "temperature"))


def arrival_order(readings: DataFrame) -> DataFrame:
    """Readings with their arrival position (file, row index) from the Parquet scan; identical
    rows keep only their first arrival."""
    pos = readings.select("*", F.col("_metadata.file_path").alias("_file"),
                          F.col("_metadata.row_index").alias("_row"))
    cols = [c for c in readings.columns]
    first = pos.groupBy(*cols).agg(F.min(F.struct("_file", "_row")).alias("_at"))
    return first.select(*cols, F.col("_at._file").alias("_file"), F.col("_at._row").alias("_row"))


def arrival_watermarks(arrivals: DataFrame, delay_seconds: float = 3.0,
                       chunk_rows: int = 1_000_000) -> DataFrame:
    """Each row's watermark: the greatest ts of all earlier arrivals minus ``delay_seconds``
    (null for the first row).  A global prefix maximum, computed per chunk of arrivals and
    carried across chunks through a per-chunk summary."""
    bucket = F.concat_ws("#", F.col("_file"), F.lpad((F.col("_row") / chunk_rows).cast("long").cast("string"), 20, "0"))
    marked = running_max(arrivals, [], ["_file", "_row"], "ts", bucket, "_seen", inclusive=False)
    return marked.withColumn("watermark",
                             F.timestamp_micros(F.unix_micros("_seen") - int(delay_seconds * 1_000_000)))


def late_rows(arrivals: DataFrame, delay_seconds: float = 3.0) -> DataFrame:
    marked = arrival_watermarks(arrivals, delay_seconds)
    return (marked.where(F.col("ts") < F.col("watermark"))
            .select("sensor_id", "ts", "temperature", "watermark"))


def window_readings(marked: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Readings per sensor and window, dropping rows whose window had closed (window end at or
    before the row's watermark) when they arrived."""
    marked = marked.withColumn("w", F.window("ts", size))
    kept = marked.where(F.col("watermark").isNull() | (F.col("w.end") > F.col("watermark")))
    return (kept.groupBy("sensor_id", "w").agg(F.count(F.lit(1)).alias("readings"))
            .select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "readings"))


def closed_window_counts(arrivals: DataFrame, delay_seconds: float = 3.0, size: str = "5 seconds") -> DataFrame:
    """The readings of every window once all of them are closed."""
    return window_readings(arrival_watermarks(arrivals, delay_seconds), size)


def newest_versions(arrivals: DataFrame, versions: int = 3) -> DataFrame:
    """Each sensor as a versioned cell (version = ts): a rewrite of a version replaces it (the
    last arrival wins), and the ``versions`` newest versions are kept."""
    cells = (arrivals.groupBy("sensor_id", "ts")
             .agg(F.max_by("temperature", F.struct("_file", "_row")).alias("temperature")))
    ranked = top_n_per_group(cells, ["sensor_id"], [F.col("ts").desc()], versions, "version_rank")
    return ranked.select("sensor_id", "ts", "temperature", F.col("version_rank").cast("int"))


def _segment_arms(seg: np.ndarray, ts: np.ndarray, hold_us: int) -> tuple[np.ndarray, np.ndarray]:
    """Arming rises of complete segments: positions of every arm and whether it is the last arm
    of its segment.  Rows are rises sorted by (segment, ts); within a segment the first rise
    arms, and each later arm is the first rise at or after the previous deadline."""
    n = len(ts)
    codes = np.concatenate(([0], np.cumsum(seg[1:] != seg[:-1])))
    uniq = np.unique(ts)
    key = codes * (len(uniq) + 2) + np.searchsorted(uniq, ts)
    seg_end = np.searchsorted(codes, codes, side="right")
    active = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1]))) if n else np.zeros(0, np.int64)
    arms, last = [], []
    while active.size:
        target = codes[active] * (len(uniq) + 2) + np.searchsorted(uniq, ts[active] + hold_us)
        nxt = np.searchsorted(key, target, side="left")
        more = nxt < seg_end[active]
        arms.append(active)
        last.append(~more)
        active = nxt[more]
    if not arms:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    return np.concatenate(arms), np.concatenate(last)


def _segment_alerts(hold_us: int):
    """Turn partitions of rises, sorted by (sensor, segment, ts), into alerts.  A segment may
    span Arrow batches, so the rows of the batch's last segment are carried to the next one."""
    def run(batches):
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            same = (pdf["sensor_id"] == pdf["sensor_id"].iloc[-1]) & (pdf["seg"] == pdf["seg"].iloc[-1])
            cut = len(pdf) - int(same.sum())
            carry = pdf.iloc[cut:].reset_index(drop=True)
            yield _alerts_of(pdf.iloc[:cut], hold_us)
        if carry is not None and len(carry):
            yield _alerts_of(carry, hold_us)
    return run


def _alerts_of(pdf: pd.DataFrame, hold_us: int) -> pd.DataFrame:
    sensor, seg = pdf["sensor_id"].to_numpy(), pdf["seg"].to_numpy()
    seg = np.cumsum(np.concatenate(([False], (sensor[1:] != sensor[:-1]) | (seg[1:] != seg[:-1]))))
    ts = pdf["ts_us"].to_numpy(np.int64)
    pos, last = _segment_arms(seg, ts, hold_us)
    deadline = ts[pos] + hold_us
    next_fall = pdf["next_fall_us"].to_numpy(np.float64)[pos]
    fires = ~last | np.isnan(next_fall) | (next_fall >= deadline)
    return pd.DataFrame({"sensor_id": pdf["sensor_id"].to_numpy()[pos][fires], "alert_us": deadline[fires]})


def rising_alerts(readings: DataFrame, min_rise: float = 0.1, hold_seconds: float = 1.0,
                  bucket_seconds: int = 60) -> DataFrame:
    """Alerts when a sensor keeps rising: a rise over ``min_rise`` arms a timer for
    ``hold_seconds`` (if none is armed), a fall cancels it, and an expiry alerts at the deadline.

    Per sensor the readings are taken in (ts, temperature) order.  A fall leaves the sensor
    disarmed whatever came before, so the runs between falls are independent, and readings that
    neither rise by more than ``min_rise`` nor fall never change the timer.  The job therefore
    keeps only rises and falls, cuts each sensor at its falls into segments (a fall and the rises
    after it), and runs the timer per segment in parallel: inside a segment every arm fires,
    because the next arm waits for its deadline, except the last, which fires unless the fall
    that ends the segment comes strictly before its deadline.  A segment's rises each add more
    than ``min_rise`` degrees, so its size is bounded by the temperature span, not by how many
    readings a sensor sends.
    """
    hold_us = int(hold_seconds * 1_000_000)
    changes = reading_changes(readings.select("sensor_id", "ts", "temperature").distinct(), bucket_seconds)
    events = (changes.where((F.col("change") > min_rise) | (F.col("change") < 0))
              .select("sensor_id", "ts", "temperature", F.unix_micros("ts").alias("ts_us"),
                      F.when(F.col("change") < 0, F.unix_micros("ts")).alias("fall_us")))
    events = nearest_non_null(events, ["sensor_id"], ["ts", "temperature"], "fall_us",
                              time_bucket("ts", bucket_seconds), "seg", "next_fall_us")
    rises = (events.where(F.col("fall_us").isNull())
             .select("sensor_id", F.coalesce("seg", F.lit(-(2 ** 63))).alias("seg"), "ts_us",
                     F.col("next_fall_us").cast("double").alias("next_fall_us")))
    alerts = (rises.repartition("sensor_id", "seg").sortWithinPartitions("sensor_id", "seg", "ts_us")
              .mapInPandas(_segment_alerts(hold_us), "sensor_id string, alert_us long"))
    return alerts.select("sensor_id", F.timestamp_micros("alert_us").alias("alert_ts"))


RISING_STEPS = "kind string, sensor_id string, ts_us long, temperature double, change double, deadline_us long"


def rising_timer_step(until_us: int, min_rise: float = 0.1, hold_seconds: float = 1.0):
    """The per-sensor timer of :func:`rising_alerts` over one slice of time, for a cogrouped
    ``applyInPandas`` of a sensor's new readings with its state.

    All readings before ``until_us`` are known.  Emits rows of RISING_STEPS: a 'change' for every
    reading, an 'alert' (ts_us is the deadline) whenever a timer fires, and the 'state' for the next
    slice: the last reading and the deadline of an armed timer.
    """
    hold_us = int(hold_seconds * 1_000_000)

    def step(key, readings: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        last_ts = last_temp = deadline = None
        if len(state):
            last_ts, last_temp, deadline = (None if pd.isna(x) else x for x in state[["ts_us", "temperature", "deadline_us"]].iloc[0])
        out = []
        for t, v in readings.sort_values(["ts_us", "temperature"])[["ts_us", "temperature"]].itertuples(index=False):
            if deadline is not None and t >= deadline:
                out.append(("alert", key[0], deadline, None, None, None))
                deadline = None
            change = None if last_temp is None else v - last_temp
            if change is not None and change > min_rise and deadline is None:
                deadline = t + hold_us
            elif change is not None and change < 0:
                deadline = None
            out.append(("change", key[0], t, v, change, None))
            last_ts, last_temp = t, v
        if deadline is not None and deadline <= until_us:
            out.append(("alert", key[0], deadline, None, None, None))
            deadline = None
        out.append(("state", key[0], last_ts, last_temp, None, deadline))
        steps = pd.DataFrame(out, columns=[c.split()[0] for c in RISING_STEPS.split(", ")])
        return steps.astype({"ts_us": "Int64", "deadline_us": "Int64", "temperature": float, "change": float})

    return step


def reading_changes(readings: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Every reading with its change from the sensor's previous reading (null on the first)."""
    prev = previous_values(valued(readings), ["sensor_id"], ["ts", "temperature"], ["temperature"],
                           time_bucket("ts", bucket_seconds))
    return prev.select("sensor_id", "ts", "temperature",
                       (F.col("temperature") - F.col("prev_temperature")).alias("change"))
