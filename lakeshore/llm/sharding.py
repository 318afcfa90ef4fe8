"""Sharding on a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.storage import own_names

# The ring is cut into 2**RING_BITS equal arcs.  Whatever the number of documents, only the
# number of rows in each arc reaches the driver.
RING_BITS = 14
VIRTUAL_NODES = 64


def ring_points(shards: int) -> list[tuple[int, int]]:
    """(arc, shard) of every virtual node, in ring order.  Adding a shard only adds points."""
    def arc(shard: int, copy: int) -> int:
        return int.from_bytes(hashlib.sha256(f"{shard}/{copy}".encode()).digest()[:8]) >> (64 - RING_BITS)
    return sorted((arc(shard, copy), shard) for shard in range(shards) for copy in range(VIRTUAL_NODES))


def fill_ring(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int]]:
    """Deal the rows of each arc to shards: (arc, first rank in the arc, shard, first slot in it).

    An arc belongs to the next virtual node clockwise.  A shard takes its equal part of all rows
    and no more; rows that find it full go on to the next virtual nodes.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used, points, dealt, at = [0] * shards, ring_points(shards), [], 0
    for arc in sorted(counts):
        while at < len(points) and points[at][0] < arc:
            at += 1
        rank, step = 0, at
        while rank < counts[arc]:
            shard = points[step % len(points)][1]
            take = min(room[shard] - used[shard], counts[arc] - rank)
            if take:
                dealt.append((arc, rank, shard, used[shard]))
                used[shard] += take
                rank += take
            step += 1
    return dealt


@own_names
def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row of ``docs`` (doc_id, text and others).

    A row's place on the ring follows from its id and text.  Row counts of shards differ by one at
    most, and slots count up from 0 in each shard.  Rows that repeat both id and text stand side
    by side.  Columns named shard or slot are replaced.
    """
    placed = (docs.withColumn("_text", F.xxhash64("text")).withColumn("_place", F.xxhash64("doc_id", "_text"))
              .withColumn("_arc", F.shiftrightunsigned("_place", 64 - RING_BITS).cast("int")))
    counts = {row["_arc"]: row["count"] for row in placed.groupBy("_arc").count().collect()}
    dealt = docs.sparkSession.createDataFrame(fill_ring(counts, shards), "_arc int, since long, to int, first long")
    dealt = dealt.groupBy("_arc").agg(F.sort_array(F.collect_list(F.struct("since", "to", "first"))).alias("_dealt"))
    rank = F.row_number().over(Window.partitionBy("_arc").orderBy("_place", "doc_id", "_text")) - 1
    part = F.element_at(F.filter("_dealt", lambda part: part["since"] <= F.col("_rank")), -1)
    return (placed.withColumn("_rank", rank).join(F.broadcast(dealt), "_arc").withColumn("_part", part)
            .withColumn("shard", F.col("_part.to"))
            .withColumn("slot", F.col("_part.first") + F.col("_rank") - F.col("_part.since"))
            .select(*[c for c in docs.columns if c not in ("shard", "slot")], "shard", "slot"))
