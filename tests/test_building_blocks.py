"""Generic operators on small rows built here, including odd rows (nulls, repeats, ragged text)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from table_checks import tables
from lakeshore.functions import udfs
from lakeshore.operators import relational as rel
from lakeshore.sources import files
from lakeshore.sources.jdbc import key_ranges


@pytest.fixture
def emp(spark):
    return spark.createDataFrame([(1, "A", 10, 100.0), (2, "B", 20, 200.0), (3, "C", 99, None), (4, "D", 10, 50.0)],
                                 "empno int, ename string, deptno int, sal double")


@pytest.fixture
def dept(spark):
    return spark.createDataFrame([(10, "X"), (20, "Y"), (30, "Z")], "deptno int, dname string")


def test_join_strategies_give_one_answer(spark, emp, dept):
    base = sorted(map(tuple, rel.join_inner(emp, dept, "deptno").collect()))
    for strategy in ("broadcast", "shuffle_hash", "merge"):
        joined = rel.join_inner(emp, dept, "deptno", strategy)
        assert sorted(map(tuple, joined.collect())) == base
    plan = rel.join_inner(emp, dept, "deptno", "shuffle_hash")._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan or "ShuffledHashJoin" in str(plan)


def test_outer_anti_and_lookup(spark, emp, dept):
    left = {r.empno: r.dname for r in rel.join_left(emp, dept, "deptno", {"dname": ""}).collect()}
    assert left == {1: "X", 2: "Y", 3: "", 4: "X"}
    right = rel.join_right(emp, dept, "deptno").where(F.col("empno").isNull()).collect()
    assert [r.deptno for r in right] == [30]
    assert [r.deptno for r in rel.join_anti(dept, emp, "deptno").collect()] == [30]
    assert rel.lookup(emp, dept, "deptno").count() == emp.count()


def test_cross_join_checks_its_bound(spark, emp, dept):
    assert rel.join_cross(emp, dept).count() == 12
    with pytest.raises(ValueError):
        rel.join_cross(emp, dept, max_right_rows=2)


def test_aggregates_and_limits(spark, emp):
    g = {r.deptno: r.s for r in rel.aggregate_grouped(emp, ["deptno"], [F.sum("sal").alias("s")]).collect()}
    assert g == {10: 150.0, 20: 200.0, 99: None}
    assert rel.aggregate_global(emp.repartition(3), [F.sum("sal").alias("s")]).first().s == 350.0
    assert rel.distinct_rows(emp, ["deptno"]).count() == 3
    assert [r.empno for r in rel.first_n(emp, 2, [F.col("sal").desc_nulls_last()]).collect()] == [2, 1]
    top = rel.first_n_per_group(emp, ["deptno"], [F.col("sal").desc()], 1).collect()
    assert sorted((r.deptno, r.empno) for r in top) == [(10, 1), (20, 2), (99, 3)]


def test_sum_arrays_pads_shorter_arrays(spark):
    df = spark.createDataFrame([("k", [1, 2, 3]), ("k", [10, 20]), ("j", [5])], "key string, v array<int>")
    got = {r.key: list(r.v) for r in rel.sum_arrays(df, ["key"], "v").collect()}
    assert got == {"k": [11, 22, 3], "j": [5]}


def test_write_with_counts_and_sql_over_frames(spark, emp, dept, scratch_dir):
    counts = rel.write_with_counts(emp, f"{scratch_dir}/emp", f"{scratch_dir}/counts",
                                   rows=F.count(F.lit(1)), paid=F.count("sal"))
    row = counts.first()
    assert (row.rows, row.paid) == (4, 3)
    out = rel.sql_over_frames(spark, "SELECT d.dname, max(e.sal) AS m FROM e JOIN d USING (deptno) GROUP BY d.dname",
                              e=emp, d=dept)
    assert {r.dname: r.m for r in out.collect()} == {"X": 100.0, "Y": 200.0}


def test_derived_columns(spark):
    df = spark.createDataFrame([(" a ", "b", 1, 3, "2026-03-01 10:20:00", "1990-05-01"),
                                ("c", "d", 1, 0, "2026-03-01 10:20:00", "0000-00-00")],
                               "x string, y string, p int, w int, t string, b string") \
        .withColumn("ts", F.to_timestamp("t"))
    txt = rel.derive_text_columns(df, "x", "y", "p", "w").collect()
    assert [r.composite_key for r in txt] == ["a_b", "c_d"] and txt[0].share == "33.3%" and txt[1].share is None
    tm = rel.derive_time_columns(df, "ts", "b").collect()
    assert tm[0].month_key == "202603" and str(tm[0].six_months_back) == "2025-09-01"
    assert tm[0].age == 36 and tm[1].age is None


def test_udf_and_udtf_in_sql(spark):
    udfs.register(spark)
    got = spark.sql("SELECT element_at_index(array('a','b'), 1) AS x, element_at_index(array('a'), 5) AS y").first()
    assert (got.x, got.y) == ("b", None)
    rows = spark.sql("""SELECT * FROM event_rows('[{"en":"a","ett":"1"},{"en":""},5,{"en":"b"}]')""").collect()
    assert [(r.event_index, r.event_name) for r in rows] == [(0, "a"), (3, "b")]


def test_lenient_csv_and_delimited(spark, scratch_dir):
    from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType
    # Made-up staff lines, one with a bad salary and one with a missing field.
    path = os.path.join(scratch_dir, "emp.csv")
    with open(path, "w") as f:
        f.write("1,A,100.5\n2,B,n/a\n3,C\n4,D,7\n")
    schema = StructType([StructField("id", IntegerType()), StructField("name", StringType()),
                         StructField("sal", DoubleType())])
    got = files.scan_csv(spark, path, schema, lenient=True)
    assert sorted(r.id for r in got.collect()) == [1, 4]
    with pytest.raises(Exception):
        files.scan_csv(spark, path, schema, lenient=False).collect()
    lines = spark.createDataFrame([("1^ A ^2.5",), ("2^B",), ("x^C^1",)], "value string")
    parsed = files.parse_delimited(lines, "value", "^", schema).collect()
    assert [(r.id, r.name, r.sal) for r in parsed] == [(1, "A", 2.5)]


def test_text_scan_keeps_paths(spark):
    df = files.scan_text(spark, os.path.join(tables("sf0.001")), recursive=False, with_path=True)
    assert "file_path" in df.columns


def test_jdbc_ranges_are_disjoint_and_cover():
    for lo, hi, parts in ((1, 10, 3), (5, 5, 4), (1, 100000, 7), (-3, 3, 2)):
        ranges = key_ranges(lo, hi, parts)
        covered = [k for b, e in ranges for k in range(b, e)]
        assert covered == list(range(lo, hi + 1))


def test_nearest_non_null_matches_a_plain_scan(spark):
    import random
    from pyspark.sql import functions as F
    from lakeshore.operators.scans import nearest_non_null
    rnd = random.Random(11)
    rows = [(k, t, rnd.choice([None, None, None, t * 10])) for k in ["a", "b"] for t in range(60)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = {(r.k, r.t): (r.before, r.after) for r in
           nearest_non_null(df, ["k"], ["t"], "v", F.floor(F.col("t") / 7), "before", "after").collect()}
    for k in ["a", "b"]:
        vals = [v for kk, _, v in rows if kk == k]
        for t in range(60):
            before = next((x for x in reversed(vals[:t + 1]) if x is not None), None)
            after = next((x for x in vals[t:] if x is not None), None)
            assert got[(k, t)] == (before, after)
