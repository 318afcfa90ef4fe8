"""Substring deduplication by content-defined chunks.

A gear hash rolls over the bytes of a text.  Each window of ``shortest`` bytes is cut where this
hash is smallest in it, and neighbouring windows with the same cut form a chunk.  So cuts follow
the content: text put in before a chunk moves it but doesn't change it, and equal windows have
their cut at the same place.  Chunks vary in length and overlap by less than a window, so each
window is whole in one chunk.

Chunks are deduplicated by digest.  Where different chunks have equal bytes at their cuts, as at
the ends of a passage, their windows are compared one by one.  So every repeat is found to the
byte.  The first copy stays, and later ones go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.arrays import RollingHash, mix, owners, row_sums, text_buffer, text_slices
from lakeshore.llm.spans import cut_text, merged
from lakeshore.llm.storage import join_stored, own_names, stored

GEAR = np.random.default_rng(5).integers(0, 2**32, 256, dtype=np.uint32)
GEAR_BYTES = 32  # a byte leaves a 32-bit gear hash after 32 shifts
PIECE = 1 << 18  # bytes of text worked on at once
SLICE_RUNS = 2000  # chunks whose windows are hashed or compared at once
SLICE_TEXTS = 500  # texts whose spans are joined at once
# Chunks with equal cuts that a single task compares; more are compared by shuffled rows.
GROUP_RUNS = 10_000
CHUNKS = "key long, context long, node long, doc_id long, at long, since int, windows int"
HASHED = "key long, context long, doc_id long, node long, at long, since int, copies long, runs long, hashes array<long>"
PARTS = "key long, context long, first_id long, first_node long, first_at long, since int, until int"


def gear_hashes(data: np.ndarray, width: int = GEAR_BYTES) -> np.ndarray:
    """The gear hash of the ``width`` bytes (a power of two) from each place."""
    sums, size = GEAR[data], 1
    while size < width:
        sums, size = sums[size:] + (sums[:-size] << np.uint32(size)), 2 * size
    return sums


def cut_chunks(data: np.ndarray, offsets: np.ndarray, length: int, hasher: RollingHash) -> tuple[np.ndarray, ...]:
    """The chunks of the texts between ``offsets``: hash of the bytes at the cut, digest, place of
    the cut, first window and number of windows."""
    width = min(GEAR_BYTES, 1 << (length.bit_length() - 1))
    least = gear_hashes(data, width).astype(np.uint64) << np.uint64(32)
    least |= np.arange(len(least), dtype=np.uint64)  # the leftmost of equal hashes makes the cut
    places, size = length - width + 1, 1
    while 2 * size <= places:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if places > size:
        least = np.minimum(least[:size - places], least[places - size:])
    ends = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.flatnonzero(np.arange(len(least)) + length <= ends[:len(least)])  # no window crosses texts
    cuts = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.append(True, cuts[1:] != cuts[:-1])[:len(cuts)])
    count, first, at = np.diff(np.append(new, len(cuts))), starts[new], cuts[new]
    sums = hasher.prefix(data)
    shape = ((at - first) * (length + 1) + count).astype(np.uint64)
    return hasher.of(sums, at, at + width), mix(hasher.of(sums, first, first + count - 1 + length) + shape), at, first, count


def find_chunks(length: int):
    """The chunks of all texts; long texts are cut piece by piece."""
    def task(frames):
        hasher = RollingHash()
        for frame in frames:
            for row, data, offsets in text_slices(frame["text"], PIECE):
                # Pieces overlap by less than a window, so each window is in one piece.
                for start in range(0, len(data) - length + 1, PIECE):
                    piece = data[start:start + PIECE + length - 1]
                    keys, digests, at, first, count = cut_chunks(piece, np.clip(offsets - start, 0, len(piece)), length, hasher)
                    own = np.searchsorted(offsets, at + start, side="right") - 1
                    nodes, ids = (frame[c].take(pa.array(own + row)) for c in ("node", "doc_id"))
                    yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(digests.view(np.int64)), nodes, ids,
                                           pa.array(at + start - offsets[own]), pa.array((first - at).astype(np.int32)),
                                           pa.array(count.astype(np.int32))], [c.split()[0] for c in CHUNKS.split(", ")])
    return task


def _hashed_runs(length: int):
    """The wanted chunks of each text with the hashes of their windows, which count their place from the cut."""
    def task(frames):
        hasher = RollingHash()
        for frame in frames:
            data, offsets = text_buffer(frame["text"])
            rows = np.repeat(np.arange(frame.num_rows), frame["wanted"].value_lengths().to_numpy())
            wanted = frame["wanted"].flatten()
            for start in range(0, len(wanted), SLICE_RUNS):
                part, row = wanted.slice(start, SLICE_RUNS), rows[start:start + SLICE_RUNS]
                counts, at, since = (part.field(c).to_numpy().astype(np.int64) for c in ("windows", "at", "since"))
                sizes, ends = counts + length - 1, np.append(0, np.cumsum(counts))
                begins = np.cumsum(sizes) - sizes
                bytes_at = np.arange(sizes.sum()) + np.repeat(offsets[row] + at + since - begins, sizes)
                own = np.repeat(np.arange(len(part)), counts)
                step = np.arange(len(own)) - ends[own]
                begin = begins[own] + step
                hashes = hasher.of(hasher.prefix(data[bytes_at]), begin, begin + length) + mix((since[own] + step).view(np.uint64))
                whole = pa.array(row)
                yield pa.record_batch([part.field("key"), part.field("context"), frame["doc_id"].take(whole), frame["node"].take(whole),
                                       *[part.field(c) for c in ("at", "since", "copies", "runs")],
                                       pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes.view(np.int64)))],
                                      [c.split()[0] for c in HASHED.split(", ")])
    return task


def _compared(length: int):
    """The repeated spans of chunks and their first copies; the input is sorted by key."""
    def parts(runs: pa.RecordBatch) -> pa.RecordBatch:
        ids, nodes, at, copies, since = (runs[c].to_numpy() for c in ("doc_id", "node", "at", "copies", "since"))
        rank = np.empty(len(ids), np.int64)
        rank[np.lexsort((at, nodes, ids))] = np.arange(len(ids))
        counts, hashes = runs["hashes"].value_lengths().to_numpy().astype(np.int64), runs["hashes"].flatten().to_numpy()
        own = np.repeat(np.arange(len(ids)), counts)
        step = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
        order = np.lexsort((rank[own], hashes))
        own, step, hashes = own[order], step[order], hashes[order]
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        sizes = np.diff(np.append(starts, len(own)))
        again = np.repeat(np.add.reduceat(copies[own], starts) > 1, sizes)
        own, step, first = own[again], step[again], np.repeat(own[starts], sizes)[again]
        order = np.lexsort((step, first, own))
        own, step, first = own[order], step[order], first[order]
        new = np.append(True, (own[1:] != own[:-1]) | (first[1:] != first[:-1]))[:len(own)]
        begin, end = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)[:len(own)])
        row, source = own[begin], first[begin]
        return pa.record_batch([runs["key"].take(pa.array(row)), runs["context"].take(pa.array(row)), pa.array(ids[source]), pa.array(nodes[source]),
                                pa.array(at[source]), pa.array((since[row] + step[begin]).astype(np.int32)),
                                pa.array((since[row] + step[end] + length).astype(np.int32))], [c.split()[0] for c in PARTS.split(", ")])

    def task(frames):
        rest = []
        for frame in frames:
            for at in range(0, frame.num_rows, SLICE_RUNS):
                batch = pa.Table.from_batches([*rest, frame.slice(at, SLICE_RUNS)]).combine_chunks().to_batches()[0]
                keys = batch["key"].to_numpy()
                whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next rows
                if whole:
                    yield parts(batch.slice(0, whole))
                rest = [batch.slice(whole)]
        if rest:
            yield parts(rest[0])
    return task


def _rows_summary(found: pa.Array) -> pa.Array:
    """The bytes in the spans of each text, its later copies as joined spans, and the documents of their first copies."""
    counts, spans = found.value_lengths().to_numpy(), found.flatten()
    since, until, ids = (spans.field(c).to_numpy() for c in ("since", "until", "first_id"))
    own, later = np.repeat(np.arange(len(found)), counts), spans.field("later").to_numpy(zero_copy_only=False)
    # Laid end to end with a byte between them, the spans of all texts are joined at once.
    sizes = np.zeros(len(found), np.int64)
    np.maximum.at(sizes, own, until + 1)
    begins = np.append(0, np.cumsum(sizes))
    placed = np.stack((since, until), axis=1) + begins[own][:, None]
    every, gone = (merged(some) if len(some) else some for some in (placed, placed[later]))
    removed = np.searchsorted(gone[:, 0], begins)
    gone = gone - begins[owners(removed)][:, None]
    order = np.lexsort((ids[later], own[later]))
    own, ids = own[later][order], ids[later][order]
    new = np.append(True, (own[1:] != own[:-1]) | (ids[1:] != ids[:-1]))[:len(own)]
    return pa.StructArray.from_arrays([
        pa.array(row_sums(every[:, 1] - every[:, 0], np.searchsorted(every[:, 0], begins))),
        pa.ListArray.from_arrays(pa.array(removed, pa.int32()), pa.StructArray.from_arrays([pa.array(gone[:, 0]), pa.array(gone[:, 1])], ["since", "until"])),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(own[new], np.arange(len(found) + 1)), pa.int32()), pa.array(ids[new]))],
        ["n_repeated", "removed", "first_doc_ids"])


def _summary(found: pa.Array) -> pa.Array:
    return pa.concat_arrays([_rows_summary(found.slice(at, SLICE_TEXTS)) for at in range(0, max(len(found), 1), SLICE_TEXTS)])


def repeated_chunks(docs: DataFrame, shortest: int = 100) -> DataFrame:
    """Which parts of each text occur elsewhere, in the same text or another.

    Reads doc_id and text of ``docs`` and returns a row for each of its rows: doc_id, n_bytes,
    n_repeated (bytes in passages of at least ``shortest`` bytes that occur elsewhere, first copies
    included), removed (spans of bytes of later copies) and first_doc_ids (the documents that hold
    their first copies).  The first copy is in the document with the smallest id; what overlaps it
    isn't a later copy.  Null texts are empty, null ids count as the largest, and rows that repeat
    an id and its text share their result.
    """
    texts = docs.select(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), F.xxhash64("text").alias("node"), "text")
    chunks = texts.mapInArrow(find_chunks(shortest), CHUNKS)
    again = chunks.groupBy("key").count().where("count > 1").select("key")
    matched = stored(chunks.join(again, "key"), "matched-chunks")
    runs = stored(matched.groupBy("key", "context").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "node", "at")).alias("first"),
        F.first("since").alias("since"), F.first("windows").alias("windows")), "runs")
    several = runs.groupBy("key").agg(F.count("*").alias("runs")).where("runs > 1")
    whole = runs.join(several, "key", "left_anti").select(
        "key", "context", "first", "since", (F.col("since") + F.col("windows") + shortest - 1).alias("until"))
    wanted = stored(runs.join(several, "key").groupBy("first.doc_id", "first.node").agg(
        F.collect_list(F.struct("key", "context", "first.at", "since", "windows", "copies", "runs")).alias("wanted")), "wanted")
    hashed = stored(join_stored(texts, wanted, ["doc_id", "node"]).select("doc_id", "node", "text", "wanted")
                    .mapInArrow(_hashed_runs(shortest), HASHED), "hashed-runs")
    usual = (hashed.where(F.col("runs") <= GROUP_RUNS).repartition("key").sortWithinPartitions("key").mapInArrow(_compared(shortest), PARTS)
             .select("key", "context", F.struct(F.col("first_id").alias("doc_id"), F.col("first_node").alias("node"), F.col("first_at").alias("at")).alias("first"),
                     "since", "until"))
    windows = hashed.where(F.col("runs") > GROUP_RUNS).select("*", F.posexplode("hashes").alias("step", "hash"))
    firsts = windows.groupBy("hash").agg(F.sum("copies").alias("total"), F.min(F.struct("doc_id", "node", "at")).alias("first")).where("total > 1")
    # All windows of a chunk hold its cut, so those with the same first copy cover one span.
    since = F.col("since") + F.col("step")
    single = windows.select("hash", "key", "context", since.alias("since")).join(firsts, "hash").groupBy("key", "context", "first").agg(
        F.min("since").alias("since"), (F.max("since") + shortest).alias("until"))
    parts = stored(whole.unionByName(usual.unionByName(single)), "repeated-parts")
    place, first = F.struct("doc_id", "node", "at"), F.col("first")
    overlaps = (F.col("doc_id") == first["doc_id"]) & (F.col("node") == first["node"]) & (F.col("at") - first["at"] < shortest)
    spans = matched.select("key", "context", "doc_id", "node", "at").join(parts, ["key", "context"]).select(
        "doc_id", "node", F.struct((F.col("at") + F.col("since")).alias("since"), (F.col("at") + F.col("until")).alias("until"),
                                   ((place != first) & ~overlaps).alias("later"), first["doc_id"].alias("first_id")).alias("span"))
    kind = "struct<n_repeated long, removed array<struct<since long, until long>>, first_doc_ids array<long>>"
    found = (spans.groupBy("doc_id", "node").agg(F.collect_set("span").alias("_spans"))
             .select("doc_id", "node", F.arrow_udf(_summary, kind)("_spans").alias("_found")))
    sizes = texts.select("doc_id", "node", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return (sizes.join(found, ["doc_id", "node"], "left")
            .select(F.nullif("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "node", "n_bytes",
                    F.coalesce("_found.n_repeated", F.lit(0)).alias("n_repeated"),
                    F.coalesce("_found.removed", F.array().cast("array<struct<since:bigint,until:bigint>>")).alias("removed"),
                    F.coalesce("_found.first_doc_ids", F.array().cast("array<bigint>")).alias("first_doc_ids")))


@own_names
def drop_repeated_chunks(docs: DataFrame, shortest: int = 100) -> DataFrame:
    """``docs`` without the later copies of repeated passages; characters split by a cut go whole."""
    found = repeated_chunks(docs, shortest).where("size(removed) > 0").dropDuplicates(["doc_id", "node"])
    found = found.select(F.col("doc_id").alias("_id"), F.col("node").alias("_node"), F.col("removed").alias("_removed"))
    same = docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_node"])
    joined = docs.join(found, same, "left").withColumn("_cut_text", F.when(F.col("_removed").isNotNull(), F.col("text")))
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(cut_text("_cut_text", "_removed"))
    return joined.withColumn("text", text).select(*docs.columns)
