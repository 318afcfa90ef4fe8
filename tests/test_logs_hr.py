"""Landed-line jobs: app logs, video and traffic records, staff reports."""

from __future__ import annotations

import json
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from table_checks import assert_matches_sql, tables
from lakeshore.functions.text import braced, json_object, strip_ws
from lakeshore.plans import hr

SQL_CASES = [
    (hr.emp_csv_read, hr.EMP_CSV_READ_SQL),
    (hr.department_stats, hr.DEPARTMENT_STATS_SQL),
    (hr.top_paid_per_department, hr.TOP_PAID_PER_DEPARTMENT_SQL),
    (hr.employee_department_lookup, hr.EMPLOYEE_DEPARTMENT_LOOKUP_SQL),
    (hr.departments_without_staff, hr.DEPARTMENTS_WITHOUT_STAFF_SQL),
    (hr.staff_department_right_join, hr.STAFF_DEPARTMENT_RIGHT_JOIN_SQL),
    (hr.mean_salary_udaf, hr.MEAN_SALARY_UDAF_SQL),
]


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_job_matches_sql(spark, job, sql, tables_name):
    assert_matches_sql(job(spark, tables(tables_name)), tables(tables_name), sql)


def _lines(tables_name: str, prefix: str) -> pd.DataFrame:
    df = pd.read_parquet(os.path.join(tables(tables_name), "landing_lines.parquet"))
    df = df[df.file_path.str.startswith(prefix)]
    return df.drop_duplicates(["file_path", "line_no"])


def _event_object(line: str):
    parts = line.split("|")
    if len(parts) != 2 or not parts[1].strip():
        return None
    body = parts[1].strip()
    if not (body.startswith("{") and body.endswith("}")):
        return None
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("cm"), dict):
        return None
    return parts[0], obj


def test_dropped_lines_are_counted(spark, scratch_dir):
    kept = hr.emp_csv_read(spark, tables("odd"), counts_path=f"{scratch_dir}/counts").count()
    row = spark.read.json(f"{scratch_dir}/counts").first()
    lines = spark.read.parquet(f"{tables('odd')}/landing_lines.parquet") \
        .where("file_path LIKE '/landing/hr/emp-%'").dropDuplicates(["file_path", "line_no"]).count()
    assert row.kept == kept and row.kept + row.dropped == lines


def test_json_objects_may_have_any_white_space_around(spark):
    around = [chr(code) for code in range(1, 0x10000) if not 0xD800 <= code < 0xE000]
    texts = [text for c in around for text in (c + "{}" + c, "{} " + c)] + ["", " ", "{", "}", " {} {} ", None]
    frame = spark.createDataFrame(pd.DataFrame({"line": texts}), "line string")
    stripped = braced("line") & F.try_parse_json(strip_ws("line")).isNotNull()
    parsed = frame.select(json_object("line").isNotNull().alias("parsed"), F.coalesce(stripped, F.lit(False)).alias("stripped"))
    assert parsed.where("parsed").count() > 40
    assert parsed.where("parsed != stripped").count() == 0
    # A pattern would try every character of a line.
    assert "regexp" not in frame.select(json_object("line").isNull())._jdf.queryExecution().optimizedPlan().toString()
