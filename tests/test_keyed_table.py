"""The keyed table of the streams: what it holds, what a batch writes, and batches that are done again."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from lakeshore.streaming.keyed_table import KeyedTable, keep_newest

SCHEMA = "k long, at long, v string"


def _bytes(root):
    return sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(root) for name in names)


def test_newest_row_wins_in_any_split(spark, scratch_dir):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 40), at, str(at)) for at in range(200)]
    want = {k: v for k, at, v in rows}
    rnd.shuffle(rows)
    table, done = KeyedTable(spark, scratch_dir, ["k"], keep_newest(["k"], ["at"])), 0
    for batch_id, size in enumerate([120, 5, 0, 5, 40, 30]):
        batch = spark.createDataFrame(rows[done:done + size], SCHEMA)
        for _ in range(2):  # as after a failure
            table.apply(batch, batch_id)
        done += size
    assert done == len(rows) and {row.k: row.v for row in table.read().collect()} == want
    assert len(table.commit()["levels"]) <= 3
    first = {row.k: row.at for row in table.read(before=1).collect()}
    assert first == {k: max(at for key, at, _ in rows[:120] if key == k) for k, _, _ in rows[:120]}


def test_a_small_batch_writes_little(spark, scratch_dir):
    table = KeyedTable(spark, scratch_dir, ["k"], keep_newest(["k"], ["at"]))
    table.apply(spark.range(300_000).select(F.col("id").alias("k"), F.lit(0).cast("long").alias("at"), F.sha2(F.col("id").cast("string"), 256).alias("v")), 0)
    large = _bytes(scratch_dir)
    for batch_id in range(1, 5):
        table.apply(spark.createDataFrame([(batch_id, 1, "new"), (-batch_id, 1, "new")], SCHEMA), batch_id)
    assert _bytes(scratch_dir) - large < large / 200
    before = _bytes(scratch_dir)
    table.apply(spark.createDataFrame([(7, 9, "again")], SCHEMA), 4)
    assert _bytes(scratch_dir) == before
    assert table.read().where("v = 'new'").count() == 8 and table.read().count() == 300_004
    wanted = spark.createDataFrame([(2,), (-2,), (9,), (10**9,)], "k long")
    assert sorted(row.k for row in table.rows_of(wanted).collect()) == [-2, 2, 9]


def test_sums_count_every_batch_once(spark, scratch_dir):
    table = KeyedTable(spark, scratch_dir, ["k"], lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))
    assert table.read() is None
    for batch_id in [0, 1, 1, 2, 5, 5]:
        table.apply(spark.createDataFrame([(1, 1), (1, 1), (batch_id, 1)], "k long, n long"), batch_id)
    assert {row.k: row.n for row in table.read().collect()} == {0: 1, 1: 9, 2: 1, 5: 1}
