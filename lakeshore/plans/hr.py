"""Staff reports over employee and department CSV lines landed from the HR system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.operators import hr as ops
from lakeshore.session import work_path
from lakeshore.sources.landing import DEPT_FILE, EMP_FILES, landing_lines


def employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_employees(landing_lines(spark, tables_dir, EMP_FILES))


def departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = landing_lines(spark, tables_dir, DEPT_FILE)
    return ops.parse_departments(lines.where(lines.file_path == DEPT_FILE))


def emp_csv_read(spark: SparkSession, tables_dir: str, counts_path: str | None = None) -> DataFrame:
    """Typed employee rows read leniently: malformed lines are skipped, and the kept and dropped
    line counts are stored as a one-row table."""
    lines = landing_lines(spark, tables_dir, EMP_FILES)
    (ops.employee_line_counts(lines).coalesce(1).write
     .json(counts_path or work_path(spark, "metrics", "emp_csv_read")))
    return ops.parse_employees(lines)


def emp_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept and dropped employee lines."""
    return ops.employee_line_counts(landing_lines(spark, tables_dir, EMP_FILES))


def department_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known department: max, min, total, count and mean of salary plus commission."""
    return ops.department_stats(employees(spark, tables_dir), departments(spark, tables_dir))


def top_paid_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two highest-paid employees of each department number."""
    return ops.top_paid(employees(spark, tables_dir), 2)


def employee_department_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee with the name of its department ('' when unknown)."""
    return ops.lookup_department(employees(spark, tables_dir), departments(spark, tables_dir))


def departments_without_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments that have no employees."""
    return ops.departments_without_staff(employees(spark, tables_dir), departments(spark, tables_dir))


def staff_department_right_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every department with its employees, or a null-padded row when it has none."""
    return ops.staff_right_join(employees(spark, tables_dir), departments(spark, tables_dir))


def mean_salary_udaf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary per department number through the mergeable (sum, count) aggregate."""
    return ops.mergeable_mean(employees(spark, tables_dir), "deptno", "sal").withColumnRenamed("mean", "avg_sal")


_EMP = """
WITH l AS (SELECT DISTINCT ON (file_path, line_no) line FROM landing_lines
           WHERE starts_with(file_path, '/landing/hr/emp-')),
s AS (SELECT string_split(line, ',') AS f FROM l),
e0 AS (SELECT f, TRY_CAST(NULLIF(f[1], '') AS INTEGER) AS empno, f[2] AS ename, f[3] AS job,
              TRY_CAST(NULLIF(f[4], '') AS INTEGER) AS mgr, f[5] AS hiredate,
              TRY_CAST(NULLIF(f[6], '') AS DOUBLE) AS sal, TRY_CAST(NULLIF(f[7], '') AS DOUBLE) AS comm,
              TRY_CAST(NULLIF(f[8], '') AS INTEGER) AS deptno
       FROM s WHERE len(f) = 8),
emp AS (SELECT empno, ename, job, mgr, hiredate, sal, comm, deptno FROM e0
        WHERE empno IS NOT NULL AND sal IS NOT NULL AND deptno IS NOT NULL
          AND (f[4] = '' OR mgr IS NOT NULL) AND (f[7] = '' OR comm IS NOT NULL)),
dl AS (SELECT DISTINCT ON (file_path, line_no) string_split(line, ',') AS f FROM landing_lines
       WHERE file_path = '/landing/hr/dept.csv'),
dept AS (SELECT TRY_CAST(f[1] AS INTEGER) AS deptno, f[2] AS dname, f[3] AS loc FROM dl
         WHERE len(f) = 3 AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL)
"""

EMP_CSV_READ_SQL = _EMP + "SELECT * FROM emp"

DEPARTMENT_STATS_SQL = _EMP + """
, p AS (SELECT e.deptno, d.dname, CAST(e.sal AS DECIMAL(18,2)) + coalesce(CAST(e.comm AS DECIMAL(18,2)), 0) AS pay
        FROM emp e JOIN dept d ON e.deptno = d.deptno)
SELECT deptno, dname, CAST(max(pay) AS DOUBLE) AS max_pay, CAST(min(pay) AS DOUBLE) AS min_pay,
       CAST(sum(pay) AS DECIMAL(18,2)) AS total_pay, count(*) AS employees, avg(CAST(pay AS DOUBLE)) AS avg_pay
FROM p GROUP BY deptno, dname
"""

TOP_PAID_PER_DEPARTMENT_SQL = _EMP + """
SELECT deptno, CAST(row_number() OVER (PARTITION BY deptno ORDER BY sal DESC, empno) AS INTEGER) AS rank,
       empno, ename, sal
FROM emp QUALIFY rank <= 2
"""

EMPLOYEE_DEPARTMENT_LOOKUP_SQL = _EMP + """
SELECT e.empno, e.ename, e.deptno, coalesce(d.dname, '') AS dname FROM emp e LEFT JOIN dept d ON e.deptno = d.deptno
"""

DEPARTMENTS_WITHOUT_STAFF_SQL = _EMP + """
SELECT deptno, dname, loc FROM dept WHERE deptno NOT IN (SELECT deptno FROM emp)
"""

STAFF_DEPARTMENT_RIGHT_JOIN_SQL = _EMP + """
SELECT d.deptno, d.dname, e.empno, e.ename FROM emp e RIGHT JOIN dept d ON e.deptno = d.deptno
"""

MEAN_SALARY_UDAF_SQL = _EMP + "SELECT deptno, avg(sal) AS avg_sal FROM emp GROUP BY deptno"
