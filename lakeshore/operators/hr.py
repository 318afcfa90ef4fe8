"""Staff and department tables parsed from landed CSV lines, and the HR reports over them."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.common import top_n_per_group
from lakeshore.sources.landing import split_fields

EMP_COLUMNS = ("empno", "ename", "job", "mgr", "hiredate", "sal", "comm", "deptno")


def _typed_employees(lines: DataFrame, line: str) -> DataFrame:
    """Every line typed, with ``_ok`` telling whether it is a well-formed employee."""
    f = split_fields(F.col(line), ",")
    raw = {name: F.get(f, i) for i, name in enumerate(EMP_COLUMNS)}

    def typed(name: str, kind: str):
        return F.when(raw[name] != "", raw[name].try_cast(kind))

    cols = {
        "empno": typed("empno", "int"), "ename": raw["ename"], "job": raw["job"],
        "mgr": typed("mgr", "int"), "hiredate": raw["hiredate"], "sal": typed("sal", "double"),
        "comm": typed("comm", "double"), "deptno": typed("deptno", "int"),
    }
    bad_type = F.lit(False)
    for name in ("mgr", "comm"):
        bad_type = bad_type | ((raw[name] != "") & cols[name].isNull())
    ok = ((F.size(f) == 8) & cols["empno"].isNotNull() & cols["sal"].isNotNull()
          & cols["deptno"].isNotNull() & ~bad_type)
    return lines.select(*[c.alias(n) for n, c in cols.items()], F.coalesce(ok, F.lit(False)).alias("_ok"))


def parse_employees(lines: DataFrame, line: str = "line") -> DataFrame:
    """Typed employees from 'empno,ename,job,mgr,hiredate,sal,comm,deptno' lines (lenient).

    A line must have exactly eight fields; empno, mgr and deptno are integers, sal and comm
    decimals, empty mgr or comm become null.  Lines with another field count, a typed field
    that does not parse, or an empty empno, sal or deptno are dropped.
    """
    return _typed_employees(lines, line).where("_ok").drop("_ok")


def employee_line_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row: how many employee lines were kept and how many dropped as malformed."""
    return _typed_employees(lines, line).agg(F.count_if("_ok").alias("kept"),
                                             F.count_if(~F.col("_ok")).alias("dropped"))


def parse_departments(lines: DataFrame, line: str = "line") -> DataFrame:
    """Departments from 'deptno,dname,loc' lines; lines that do not fit are skipped."""
    f = split_fields(F.col(line), ",")
    deptno = F.get(f, 0).try_cast("int")
    return (lines.where((F.size(f) == 3) & deptno.isNotNull())
            .select(deptno.alias("deptno"), F.get(f, 1).alias("dname"), F.get(f, 2).alias("loc")))


def department_stats(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Per known department: name and max, min, total (exact decimal), count and mean of pay,
    where pay is salary plus commission (a missing commission counts 0)."""
    pay = F.col("sal").cast("decimal(18,2)") + F.coalesce(F.col("comm").cast("decimal(18,2)"),
                                                          F.lit(0).cast("decimal(18,2)"))
    joined = emp.select("deptno", pay.alias("pay")).join(dept.select("deptno", "dname"), "deptno")
    return (joined.groupBy("deptno", "dname")
            .agg(F.max("pay").cast("double").alias("max_pay"), F.min("pay").cast("double").alias("min_pay"),
                 F.sum("pay").cast("decimal(18,2)").alias("total_pay"),
                 F.count(F.lit(1)).alias("employees"), F.avg("pay").cast("double").alias("avg_pay")))


def top_paid(emp: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` highest salaries per department number (known or not); ties by lower empno."""
    ranked = top_n_per_group(emp, ["deptno"], [F.col("sal").desc(), F.col("empno")], n)
    return ranked.select("deptno", F.col("rank").cast("int"), "empno", "ename", "sal")


def lookup_department(emp: DataFrame, dept: DataFrame, fill: str = "") -> DataFrame:
    """Attach the department name to every employee; an unknown department gives ``fill``."""
    return (emp.join(dept.select("deptno", "dname"), "deptno", "left")
            .select("empno", "ename", "deptno", F.coalesce("dname", F.lit(fill)).alias("dname")))


def departments_without_staff(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Departments no employee belongs to (anti join)."""
    return dept.join(emp.select("deptno"), "deptno", "left_anti").select("deptno", "dname", "loc")


def staff_right_join(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Every department with its employees, or one null-padded row when it has none."""
    return (emp.select("deptno", "empno", "ename")
            .join(dept.select("deptno", "dname"), "deptno", "right")
            .select("deptno", "dname", "empno", "ename"))


def _partial_mean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Update phase of the mean aggregate: one (key, sum, count) buffer per key and partition."""
    acc: dict = {}
    for pdf in batches:
        g = pdf.groupby("key")["value"].agg(["sum", "count"])
        for key, row in g.iterrows():
            s, c = acc.get(key, (0.0, 0))
            acc[key] = (s + float(row["sum"]), c + int(row["count"]))
    yield pd.DataFrame({"key": list(acc), "sum": [v[0] for v in acc.values()],
                        "count": [v[1] for v in acc.values()]})


def _merge_mean(pdf: pd.DataFrame) -> pd.DataFrame:
    """Merge and evaluate phases: add the buffers of one key, then divide."""
    s, c = float(pdf["sum"].sum()), int(pdf["count"].sum())
    return pd.DataFrame({"key": [pdf["key"].iloc[0]], "mean": [s / c if c else None]})


def mergeable_mean(df: DataFrame, key: str, value: str) -> DataFrame:
    """Mean of ``value`` per ``key`` through a user-defined aggregate with a (sum, count) buffer.

    The update phase runs per partition (``mapInPandas``), so only one small buffer per key and
    partition is shuffled; the merge phase adds the buffers of a key (``applyInPandas``).  The
    result does not depend on how the input is partitioned.
    """
    key_type = df.schema[key].dataType.simpleString()
    rows = df.select(F.col(key).alias("key"), F.col(value).cast("double").alias("value")) \
             .where(F.col("value").isNotNull())
    partial = rows.mapInPandas(_partial_mean, f"key {key_type}, sum double, count long")
    merged = partial.groupBy("key").applyInPandas(_merge_mean, f"key {key_type}, mean double")
    return merged.select(F.col("key").alias(key), F.col("mean"))
