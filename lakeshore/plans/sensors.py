"""Sensor telemetry jobs over ``sensor_readings`` and the ``sensor_controls`` stream.

These are the batch forms of the streaming jobs in :mod:`lakeshore.streaming.sensors`: over the
whole input they give the final result the stream converges to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import sensors as ops
from lakeshore.session import work_path
from lakeshore.sources.tables import read_table


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings").distinct()


def _arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.arrival_order(read_table(spark, tables_dir, "sensor_readings"))


def _controls(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_controls").where(F.col("kind") == kind)


_R = "WITH r AS (SELECT DISTINCT * FROM sensor_readings WHERE temperature IS NOT NULL)\n"


def sensor_window_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per sensor in five-second windows."""
    return ops.window_mean(_readings(spark, tables_dir))


SENSOR_WINDOW_MEAN_SQL = _R + """,
k AS (SELECT *, (epoch_us(ts) // 5000000) * 5000000 AS s FROM r)
SELECT sensor_id, make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end,
       avg(temperature) AS avg_temp, count(*) AS readings
FROM k GROUP BY sensor_id, s
"""


def sensor_window_low_high(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest temperature per sensor in five-second windows."""
    return ops.window_low_high(_readings(spark, tables_dir))


SENSOR_WINDOW_LOW_HIGH_SQL = _R + """,
k AS (SELECT *, (epoch_us(ts) // 5000000) * 5000000 AS s FROM r)
SELECT sensor_id, make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end,
       min(temperature) AS low, max(temperature) AS high
FROM k GROUP BY sensor_id, s
"""


def sensor_window_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hottest whole reading per sensor in five-second windows (later wins a tie)."""
    return ops.window_peak(_readings(spark, tables_dir))


SENSOR_WINDOW_PEAK_SQL = _R + """,
k AS (SELECT *, (epoch_us(ts) // 5000000) * 5000000 AS s FROM r)
SELECT sensor_id, make_timestamp(s + 5000000) AS window_end, ts, temperature FROM k
QUALIFY row_number() OVER (PARTITION BY sensor_id, s ORDER BY temperature DESC, ts DESC) = 1
"""


def danger_sliding_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding maximum of dangerous readings: 10-second windows every 2 seconds."""
    return ops.sliding_extreme(_readings(spark, tables_dir), F.col("temperature") >= ops.DANGER,
                               "10 seconds", "2 seconds", "max")


DANGER_SLIDING_MAX_SQL = _R + """,
k AS (SELECT sensor_id, temperature, (epoch_us(ts) // 2000000) * 2000000 AS b FROM r WHERE temperature >= 100),
w AS (SELECT sensor_id, temperature, b - 2000000 * i AS s FROM k, range(0, 5) t(i))
SELECT sensor_id, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end,
       max(temperature) AS max_temp
FROM w GROUP BY sensor_id, s
"""


def reading_levels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct reading labelled DANGER, WARN or NORMAL; written as one output per level
    (null temperatures under an empty level) and returned as read back."""
    labelled = ops.with_levels(_readings(spark, tables_dir))
    path = out_dir or work_path(spark, "outputs", "reading_levels")
    labelled.write.partitionBy("level").parquet(path)
    return spark.read.schema(labelled.schema).parquet(path).select(*labelled.columns)


READING_LEVELS_SQL = """
SELECT sensor_id, ts, temperature,
       CASE WHEN temperature >= 100 THEN 'DANGER' WHEN temperature >= 90 THEN 'WARN'
            WHEN temperature IS NOT NULL THEN 'NORMAL' END AS level
FROM (SELECT DISTINCT * FROM sensor_readings)
"""


def freezing_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings below 30 degrees; one pass writes the main output (every reading) and the alert
    output (the cold ones), and the alert output is returned as read back."""
    split = ops.freezing_split(_readings(spark, tables_dir))
    path = out_dir or work_path(spark, "outputs", "freezing")
    split.write.partitionBy("output").parquet(path)
    back = spark.read.schema(split.schema).parquet(path)
    return back.where(F.col("output") == "alert").select("sensor_id", "ts", "temperature")


FREEZING_ALERTS_SQL = _R + "SELECT sensor_id, ts, temperature FROM r WHERE temperature < 30"


def running_warn_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the highest WARN-level temperature and the number of WARN readings."""
    return ops.warn_running_max(_readings(spark, tables_dir))


RUNNING_WARN_MAX_SQL = _R + """
SELECT sensor_id, max(temperature) AS max_temp, count(*) AS warn_readings FROM r
WHERE temperature >= 90 AND temperature < 100 GROUP BY sensor_id
"""


def sensor_latest_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's latest reading (last write wins by time, then temperature)."""
    return ops.latest_per_sensor(_readings(spark, tables_dir))


SENSOR_LATEST_UPSERT_SQL = _R + """
SELECT sensor_id, ts, temperature FROM r
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, temperature DESC) = 1
"""


def threshold_jump_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that jump from the previous one by more than the sensor's current threshold."""
    return ops.threshold_jumps(_readings(spark, tables_dir), _controls(spark, tables_dir, "threshold"))


THRESHOLD_JUMP_ALERTS_SQL = _R + """,
c AS (SELECT sensor_id, ts, CASE WHEN threshold > 0 THEN threshold ELSE -1 END AS ctl
      FROM sensor_controls WHERE kind = 'threshold'),
m AS (SELECT sensor_id, ts, 1 AS kind, temperature, NULL::DOUBLE AS ctl FROM r
      UNION ALL SELECT sensor_id, ts, 0, NULL, ctl FROM c),
s AS (SELECT *, last_value(ctl IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY ts, kind, temperature
                                                   ROWS UNBOUNDED PRECEDING) AS st FROM m),
q AS (SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY ts, kind, temperature) AS prev
      FROM s WHERE kind = 1)
SELECT sensor_id, ts, temperature, prev AS prev_temperature, st AS threshold FROM q
WHERE prev IS NOT NULL AND st > 0 AND abs(temperature - prev) > st
"""


def gated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that arrive while a switch message holds their sensor's gate open."""
    switches = _controls(spark, tables_dir, "switch").where(F.col("duration_ms").isNotNull())
    return ops.gated(_readings(spark, tables_dir), switches)


GATED_READINGS_SQL = _R + """,
s AS (SELECT sensor_id, ts, ts + to_microseconds(duration_ms * 1000) AS until FROM sensor_controls
      WHERE kind = 'switch' AND duration_ms IS NOT NULL)
SELECT sensor_id, ts, temperature FROM r
WHERE EXISTS (SELECT 1 FROM s WHERE s.sensor_id = r.sensor_id AND s.ts <= r.ts AND r.ts < s.until)
"""


def rising_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts when a sensor's temperature keeps rising for a second."""
    return ops.rising_alerts(_readings(spark, tables_dir))


def reading_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct reading with a temperature and its change from the sensor's previous
    reading in (ts, temperature) order (null on a sensor's first reading): the side output of
    the rising-temperature alerts."""
    return ops.reading_changes(_readings(spark, tables_dir))


READING_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT sensor_id, ts, temperature FROM sensor_readings WHERE temperature IS NOT NULL)
SELECT sensor_id, ts, temperature,
       temperature - lag(temperature) OVER (PARTITION BY sensor_id ORDER BY ts, temperature) AS change
FROM r
"""


def late_readings(spark: SparkSession, tables_dir: str, delay_seconds: float = 3.0) -> DataFrame:
    """Readings that arrive behind the watermark (greatest earlier ts minus the delay)."""
    return ops.late_rows(_arrivals(spark, tables_dir), delay_seconds)


def closed_window_counts(spark: SparkSession, tables_dir: str, delay_seconds: float = 3.0) -> DataFrame:
    """Readings per sensor and five-second window, without rows for already closed windows."""
    return ops.closed_window_counts(_arrivals(spark, tables_dir), delay_seconds)


def latest_cell_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor as a versioned cell: its three newest versions (rewrites replace)."""
    arrivals = read_table(spark, tables_dir, "sensor_readings").select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return ops.newest_versions(arrivals, 3)
