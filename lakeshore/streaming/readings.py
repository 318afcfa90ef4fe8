"""Sensor readings as streams that lose no row: what comes late goes to an output of its own.

``start_arrivals`` marks each reading with the watermark at its arrival, and publishes windows once
they are closed.  ``start_sensor_rules`` takes readings and control messages in the order of their
time; later messages change what happens to later readings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.operators import sensors
from lakeshore.streaming.keyed_table import KeyedTable, keep_newest
from lakeshore.streaming.runner import file_stream, read_batch, read_batches, run_batches, write_outputs_once

WINDOWS = "sensor_id string, window_start timestamp, window_end timestamp, readings long"
PROGRESS = "greatest_us long"


def _advance(rows: DataFrame, time: str, out_root: str, batch_id: int) -> tuple[int | None, int | None]:
    """The greatest event time, in microseconds, before and after a batch."""
    row = read_batch(rows.sparkSession, out_root, batch_id - 1, "progress", PROGRESS).first()
    before, own = row and row[0], rows.agg(F.max(F.unix_micros(time))).first()[0]
    return before, max((x for x in (before, own) if x is not None), default=None)


def _progress(spark: SparkSession, now: int | None) -> DataFrame:
    return spark.createDataFrame([(now,)], PROGRESS).coalesce(1)


def seen_readings(spark: SparkSession, out_root: str) -> KeyedTable:
    """Every reading that has arrived, by time; ``value`` is its temperature as text, '' for null."""
    return KeyedTable(spark, f"{out_root}/seen", ["ts", "sensor_id", "value"], DataFrame.distinct)


def start_arrivals(spark: SparkSession, readings_dir: str, out_root: str, checkpoint: str, delay_seconds: float = 3.0,
                   size: str = "5 seconds", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Mark readings with their watermark: the greatest time of all earlier arrivals less the delay.

    Three outputs: ``on_time``, ``late`` (readings before their watermark) and ``windows``, the number of
    readings per sensor and window, written once when the watermark passes the window's end.  A
    reading whose window is closed by then isn't counted.  Copies of a reading are dropped.  The
    result doesn't depend on how the files are split into batches.
    """
    delay_us = int(delay_seconds * 1_000_000)
    seen = seen_readings(spark, out_root)
    stream = file_stream(spark, readings_dir, max_files_per_trigger=max_files_per_trigger).select(
        "sensor_id", "ts", "temperature", F.coalesce(F.col("temperature").cast("string"), F.lit("")).alias("value"),
        F.concat(F.lpad(F.unix_micros("_metadata.file_modification_time").cast("string"), 20, "0"), "_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = (batch.groupBy("ts", "sensor_id", "value").agg(F.min_by(F.struct("temperature", "_file", "_row"), F.struct("_file", "_row")).alias("_r"))
                 .select("ts", "sensor_id", "value", "_r.*"))
        known = seen.rows_of(first, before=batch_id)
        new = (first if known is None else first.join(known, seen.keys, "left_anti")).persist()
        before, now = _advance(new, "ts", out_root, batch_id)
        marked = sensors.arrival_watermarks(new, delay_seconds)
        if before is not None:
            marked = marked.withColumn("watermark", F.greatest("watermark", F.timestamp_micros(F.lit(before - delay_us))))
        marked = marked.persist()
        readings = marked.select("sensor_id", "ts", "temperature", "watermark")
        late = F.coalesce(F.col("ts") < F.col("watermark"), F.lit(False))
        still_open = read_batch(spark, out_root, batch_id - 1, "open_windows", WINDOWS)
        windows = (sensors.window_readings(marked, size).union(still_open)
                   .groupBy("sensor_id", "window_start", "window_end").agg(F.sum("readings").alias("readings")))
        closed = F.unix_micros("window_end") <= F.lit(None if now is None else now - delay_us)
        write_outputs_once(spark, out_root, batch_id, {
            "on_time": readings.where(~late), "late": readings.where(late), "windows": windows.where(closed),
            "open_windows": windows.where(~closed), "progress": _progress(spark, now)})
        marked.unpersist()
        seen.apply(new.select(*seen.keys), batch_id)
        new.unpersist()

    return run_batches(stream, handle, checkpoint)


def read_windows(spark: SparkSession, out_root: str, last_batch: int | None = None) -> DataFrame:
    """All closed windows; with the id of the last batch also those still open, as at the end of the input."""
    closed = read_batches(spark, out_root, schema=WINDOWS, output="windows")
    return closed if last_batch is None else closed.union(read_batch(spark, out_root, last_batch, "open_windows", WINDOWS))


def start_in_time_order(rows: DataFrame, time: str, delay_seconds: float, out_root: str, checkpoint: str,
                        handle: Callable[[DataFrame, int, int | None, int | None], dict[str, DataFrame]]) -> StreamingQuery:
    """Give the rows of a stream to ``handle(rows, batch_id, since_us, until_us)`` in slices of event time,
    and write the outputs that it returns by name.

    Rows wait until the watermark, the greatest time of all batches less the delay, has passed them.
    So a slice is complete, and no later one has an earlier row.  Rows behind the watermark of the
    batch before go to the output ``late``: each row of the stream is handled or late.
    """
    spark, delay_us, schema = rows.sparkSession, int(delay_seconds * 1_000_000), rows.schema
    at = F.unix_micros(time)

    def settle(batch: DataFrame, batch_id: int) -> None:
        before, now = _advance(batch, time, out_root, batch_id)
        since, until = (None if x is None else x - delay_us for x in (before, now))
        late = F.coalesce(at < since, F.lit(False))
        rows = batch.where(~late).unionByName(read_batch(spark, out_root, batch_id - 1, "waiting", schema)).persist()
        waits = F.coalesce(at >= until, F.lit(True))
        write_outputs_once(spark, out_root, batch_id, {
            **handle(rows.where(~waits), batch_id, since, until), "late": batch.where(late), "waiting": rows.where(waits),
            "progress": _progress(spark, now)})
        rows.unpersist()

    return run_batches(rows, settle, checkpoint)


RULE_COLUMNS = ["sensor_id", "ts", "kind", "temperature", "threshold", "duration_ms"]


def last_messages(spark: SparkSession, out_root: str) -> KeyedTable:
    """What still matters of each sensor's past: its last reading, its threshold, and the switch that
    keeps its gate open for longest."""
    return KeyedTable(spark, f"{out_root}/last", ["sensor_id", "kind"], keep_newest(["sensor_id", "kind"], ["until_us", "temperature"]))


def start_sensor_rules(spark: SparkSession, readings_dir: str, controls_dir: str, out_root: str, checkpoint: str,
                       delay_seconds: float = 900.0, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Apply control messages to readings while both stream in.

    Output ``jumps``: readings that differ from the sensor's previous one by more than its threshold at
    that time.  Output ``passed``: readings while a switch holds the sensor's gate open.  Output ``late``:
    readings and messages that came after their time was settled.  Readings without a value are skipped.
    """
    readings = file_stream(spark, readings_dir, max_files_per_trigger=max_files_per_trigger).where("temperature IS NOT NULL")
    controls = file_stream(spark, controls_dir, max_files_per_trigger=max_files_per_trigger)
    both = readings.withColumn("kind", F.lit("reading")).unionByName(controls, allowMissingColumns=True).select(*RULE_COLUMNS)
    last = last_messages(spark, out_root)

    def handle(rows: DataFrame, batch_id: int, since_us: int | None, until_us: int | None) -> dict[str, DataFrame]:
        past, rows = last.read(before=batch_id), rows.distinct()
        known = rows if past is None else rows.unionByName(past.select(*RULE_COLUMNS))
        readings, thresholds, switches = (known.where(F.col("kind") == kind) for kind in ("reading", "threshold", "switch"))
        new = F.lit(True) if since_us is None else F.unix_micros("ts") >= since_us
        open_for = F.when(F.col("kind") == "switch", F.coalesce("duration_ms", F.lit(0)) * 1000).otherwise(0)
        last.apply(rows.withColumn("until_us", F.unix_micros("ts") + open_for), batch_id)
        return {"jumps": sensors.threshold_jumps(readings, thresholds).where(new),
                "passed": sensors.gated(readings.where(new), switches.where("duration_ms IS NOT NULL"))}

    return start_in_time_order(both, "ts", delay_seconds, out_root, checkpoint, handle)
