"""Readers for raw text lines landing from collectors (the ``landing_lines`` table).

A row is one line of one landed file: ``file_path``, 1-based ``line_no``, ``line`` and
``received_at``.  Redelivered copies share (file_path, line_no), so de-duplicating on that pair
keeps exactly one copy of every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.sources.tables import read_table

APPLOG_FOLDER = "/landing/applog/"
TRAFFIC_FOLDER = "/landing/traffic/"
VIDEO_FOLDER = "/landing/video/"
SOCIAL_FOLDER = "/landing/social/"
EMP_FILES = "/landing/hr/emp-"
DEPT_FILE = "/landing/hr/dept.csv"


def lines_under(lines: DataFrame, prefix: str, distinct: bool = True) -> DataFrame:
    """Lines of files whose path starts with ``prefix``, one copy per (file_path, line_no)."""
    out = lines.where(F.col("file_path").startswith(prefix))
    return out.dropDuplicates(["file_path", "line_no"]) if distinct else out


def landing_lines(spark: SparkSession, tables_dir: str, prefix: str, distinct: bool = True) -> DataFrame:
    """Landed lines under one folder (the prefix filter is pushed into the Parquet scan)."""
    return lines_under(read_table(spark, tables_dir, "landing_lines"), prefix, distinct)


def split_fields(line, sep: str) -> F.Column:
    """Split on a literal separator keeping empty trailing fields."""
    import re
    return F.split(line, re.escape(sep), -1)
