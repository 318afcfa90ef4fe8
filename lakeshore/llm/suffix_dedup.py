"""Removal of long repeated byte strings with a logarithmic family of sparse suffix arrays.

Only suffixes at *anchors* are indexed.  The anchor of a window of ``length`` bytes is the place
in it whose next ``PREFIX`` bytes have the smallest hash, so equal windows have their anchors at
the same place, wherever they stand.  A suffix array lists the anchors in the order of the hash
of those bytes: suffixes with a long common start are neighbours.  Documents come in batches.  A
new batch gets its array, is merge-scanned against the existing levels, and joins them; levels of
equal size merge, so n batches make at most log2(n) + 1 levels.

Suffixes that match another one are then resolved to exact bytes.  The windows of an anchor span
a *context*.  Where the context itself repeats, all of it goes.  Otherwise the windows of the
different contexts around equal anchors are compared one by one.

Passages of a number of words are found in the same way, in strings of word codes of equal size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.arrays import WORD_BYTES, RollingHash, mix, text_buffer, word_codes
from lakeshore.llm.spans import cut_passages, cut_spans, cut_text
from lakeshore.llm.storage import join_stored, own_names, stored

PREFIX = 100
PIECE = 1 << 20
# Contexts around one anchor that a single task compares; more are compared by shuffled rows.
GROUP_CONTEXTS = 10_000
# Contexts whose windows are hashed together.
SLICE_CONTEXTS = 500
ANCHORS = "key long, context long, node long, doc_id long, at long, first long, windows int, batch int"
PARTS = "key long, context long, since int, until int"


def anchor_runs(data: np.ndarray, hasher: RollingHash, length: int, prefix: int = PREFIX):
    """The anchors of all windows of one text: for each run of windows with the same anchor the
    hash of the anchor's prefix, the hash of the run's bytes, the anchor, first window and count."""
    prefix = min(prefix, length)
    sums = hasher.prefix(data)
    at = np.arange(len(data) - prefix + 1)
    keys = hasher.of(sums, at, at + prefix)
    # The place breaks ties: the leftmost of equal hashes is the anchor.
    least = (keys & np.uint64(0xFFFFFFFFFF << 24)) | at.astype(np.uint64)
    width, size = length - prefix + 1, 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if width > size:
        least = np.minimum(least[:size - width], least[width - size:])
    anchors = (least & np.uint64(0xFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    count = np.diff(np.append(first, len(anchors)))
    at = anchors[first]
    shape = ((at - first) * (length + 1) + count).astype(np.uint64)
    contexts = mix(hasher.of(sums, first, first + count - 1 + length) + shape)
    return keys[at], contexts, at, first, count


def find_anchors(length: int, batches: int, prefix: int = PREFIX, read=text_buffer):
    def task(frames):
        hasher = RollingHash()
        for frame in frames:
            data, offsets = read(frame["text"])
            found, size = [], 0
            for row in range(frame.num_rows):
                # Pieces overlap by less than a window, so each window is in one piece.
                for start in range(offsets[row], offsets[row + 1] - length + 1, PIECE):
                    piece = data[start:min(start + PIECE + length - 1, offsets[row + 1])]
                    keys, contexts, at, first, count = anchor_runs(piece, hasher, length, prefix)
                    moved = start - offsets[row]
                    found.append((keys, contexts, np.full(len(at), row), at + moved, first + moved, count))
                    size += len(at)
                if found and (size > 200_000 or row == frame.num_rows - 1):
                    keys, contexts, rows, at, first, count = (np.concatenate(x) for x in zip(*found))
                    nodes, ids = (frame[c].take(pa.array(rows)) for c in ("node", "doc_id"))
                    yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(contexts.view(np.int64)), nodes, ids,
                                           pa.array(at), pa.array(first), pa.array(count.astype(np.int32)),
                                           pa.array((nodes.to_numpy() % batches).astype(np.int32))],
                                          [c.split()[0] for c in ANCHORS.split(", ")])
                    found, size = [], 0
    return task


class SuffixIndex:
    """Levels of sorted suffix arrays; level i holds the suffixes of 2**i batches or none."""

    def __init__(self):
        self.levels: list[DataFrame | None] = []

    def add(self, suffixes: DataFrame, last: bool = False) -> list[DataFrame]:
        """Index a batch (key) and return the keys that it has in common with itself or a level.

        The ``last`` batch is scanned but needn't be merged into the levels.
        """
        array = stored(suffixes.groupBy("key").agg(F.count("*").alias("copies")).sortWithinPartitions("key"), "suffix-array")
        matches = [array.where("copies > 1").select("key")]
        matches += [array.join(level.hint("merge"), "key", "left_semi").select("key") for level in self.levels if level]
        if not last:
            place = 0
            while place < len(self.levels) and self.levels[place]:
                merged = array.unionByName(self.levels[place]).groupBy("key").agg(F.sum("copies").alias("copies"))
                array = stored(merged.sortWithinPartitions("key"), "suffix-array")
                self.levels[place] = None
                place += 1
            self.levels[place:place + 1] = [array]
        return matches


def _context_bytes(length: int, read=text_buffer):
    """Cut the wanted contexts, encoded as runs of six numbers, out of their texts."""
    def task(frames):
        for frame in frames:
            data, offsets = read(frame["text"])
            for row, wanted in enumerate(frame["wanted"]):
                out = [(w["key"], w["context"], w["at"] - w["first"], w["windows"],
                        data[offsets[row] + w["first"]:offsets[row] + w["first"] + w["windows"] + length - 1].tobytes())
                       for w in wanted.as_py()]
                yield pa.record_batch([pa.array(x, t) for x, t in zip(
                    zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                    ["key", "context", "before", "windows", "bytes"])
    return task


def _window_hashes(table: pa.RecordBatch, hasher: RollingHash, length: int):
    """Hash of each window with its place before the anchor, and the row and place it belongs to."""
    data, offsets = text_buffer(table["bytes"])
    counts = table["windows"].to_numpy().astype(np.int64)
    rows = np.repeat(np.arange(len(counts)), counts)
    step = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    data, starts = data[offsets[0]:offsets[-1]], (offsets[:-1] - offsets[0])[rows] + step
    since = step - table["before"].to_numpy()[rows]
    return hasher.of(hasher.prefix(data), starts, starts + length) + mix(since.view(np.uint64)), rows, since


def _repeated_parts(length: int):
    """Compare the windows of the contexts of each key; the input is sorted by key."""
    def parts(group: pa.RecordBatch, hasher: RollingHash):
        # Only the hashes of a whole group are held at once; all else is made for some rows at a time.
        slices = [group.slice(at, SLICE_CONTEXTS) for at in range(0, group.num_rows, SLICE_CONTEXTS)]
        seen = np.concatenate([_window_hashes(part, hasher, length)[0] for part in slices])
        seen.sort()
        twice = np.unique(seen[1:][seen[1:] == seen[:-1]])
        del seen
        for part in slices if len(twice) else []:
            hashes, rows, since = _window_hashes(part, hasher, length)
            again = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)] == hashes)
            begins = np.append(True, (np.diff(again) != 1) | (np.diff(rows[again]) != 0))[:len(again)]
            begin, end = again[begins], again[np.append(begins[1:], True)[:len(again)]]
            at = pa.array(rows[begin])
            yield pa.record_batch([part["key"].take(at), part["context"].take(at), pa.array(since[begin].astype(np.int32)),
                                   pa.array((since[end] + length).astype(np.int32))], ["key", "context", "since", "until"])

    def task(frames):
        hasher, rest = RollingHash(), []
        for frame in frames:
            for at in range(0, frame.num_rows, 2000):
                batch = pa.Table.from_batches([*rest, frame.slice(at, 2000)]).combine_chunks().to_batches()[0]
                keys = batch["key"].to_numpy()
                whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next rows
                if whole:
                    yield from parts(batch.slice(0, whole), hasher)
                rest = [batch.slice(whole)]
        if rest:
            yield from parts(rest[0], hasher)
    return task


def _single_windows(length: int):
    def task(frames):
        hasher = RollingHash()
        for frame in frames:
            for at in range(0, frame.num_rows, SLICE_CONTEXTS):
                part = frame.slice(at, SLICE_CONTEXTS)
                hashes, rows, since = _window_hashes(part, hasher, length)
                picked = part.select(["key", "context"]).take(pa.array(rows))
                yield pa.record_batch([picked["key"], picked["context"], pa.array(since.astype(np.int32)),
                                       pa.array((since + length).astype(np.int32)), pa.array(hashes.view(np.int64))],
                                      ["key", "context", "since", "until", "hash"])
    return task


def repeated_spans(docs: DataFrame, length: int = 400, batches: int = 4, read=text_buffer) -> DataFrame:
    """The byte spans of each text that strings of ``length`` bytes found elsewhere cover.

    Reads doc_id and text of ``docs``.  Returns node (64-bit hash of a text) and spans (array of
    since, until; unsorted, may overlap) for texts that have any.  Repeats within a text count.
    ``read`` turns a column of texts into the bytes to search and the offsets of its rows.
    """
    texts = docs.select(F.coalesce("doc_id", F.lit(-2**63)).alias("doc_id"), F.xxhash64("text").alias("node"), "text")
    anchors = stored(texts.mapInArrow(find_anchors(length, batches, read=read), ANCHORS), "anchors")
    index, matches = SuffixIndex(), None
    for batch in range(batches):
        for found in index.add(anchors.where(F.col("batch") == batch).select("key"), batch == batches - 1):
            matches = found if matches is None else matches.unionByName(found)
    matched = stored(anchors.join(matches.distinct(), "key").drop("batch"), "matches")
    contexts = matched.groupBy("key", "context").agg(
        F.count("*").alias("copies"), F.min(F.struct("node", "doc_id", "at", "first", "windows")).alias("one"))
    contexts = stored(contexts.select("key", "context", "copies", "one.*"), "contexts")
    whole = contexts.where("copies > 1").select(
        "key", "context", (F.col("first") - F.col("at")).cast("int").alias("since"),
        (F.col("first") - F.col("at") + F.col("windows") + length - 1).cast("int").alias("until"))
    several = contexts.groupBy("key").agg(F.count("*").alias("contexts")).where("contexts > 1")
    mixed = contexts.join(several, "key")
    wanted = stored(mixed.groupBy("node", "doc_id").agg(
        F.collect_list(F.struct("key", "context", "at", "first", "windows")).alias("wanted")), "wanted")
    cut = stored(join_stored(texts, wanted, ["node", "doc_id"]).select("text", "wanted").mapInArrow(
        _context_bytes(length, read), "key long, context long, before int, windows int, bytes binary"), "context-bytes")
    cut = cut.join(several, "key")
    fields = ["key", "context", "before", "windows", "bytes"]
    usual = (cut.where(F.col("contexts") <= GROUP_CONTEXTS).select(fields).repartition("key")
             .sortWithinPartitions("key", "context").mapInArrow(_repeated_parts(length), PARTS))
    single = cut.where(F.col("contexts") > GROUP_CONTEXTS).select(fields).mapInArrow(_single_windows(length), PARTS + ", hash long")
    again = single.groupBy("hash").count().where("count > 1").select("hash")
    parts = whole.unionByName(usual).unionByName(single.join(again, "hash").drop("hash"))
    spans = matched.join(parts, ["key", "context"]).select(
        "node", F.struct((F.col("at") + F.col("since")).alias("since"), (F.col("at") + F.col("until")).alias("until")).alias("span"))
    return stored(spans.groupBy("node").agg(F.collect_set("span").alias("spans")), "spans")


def _with_spans(docs: DataFrame, length: int, batches: int, words: int | None = None) -> DataFrame:
    """``docs`` with ``_spans``, null where nothing repeats, and ``_cut_text``: the texts to cut.

    With ``words`` there are also ``_passages``: spans of the word codes of each text.  Few texts
    have repeats, and only those need to go to Python.
    """
    spans = repeated_spans(docs, length, batches)
    if words:
        passages = repeated_spans(docs, words * WORD_BYTES, batches, word_codes).withColumnRenamed("spans", "passages")
        none = F.array().cast(spans.schema["spans"].dataType)
        spans = stored(spans.join(passages, "node", "full").withColumn("spans", F.coalesce("spans", none)), "spans")
    spans = spans.withColumnsRenamed({name: f"_{name}" for name in spans.columns})
    found = join_stored(docs.withColumn("_node", F.xxhash64("text")), spans, "_node", "left").drop("_node")
    return found.withColumn("_cut_text", F.when(F.col("_spans").isNotNull(), F.col("text")))


@own_names
def cut_repeats(docs: DataFrame, length: int = 400, batches: int = 4) -> DataFrame:
    """``docs`` with ``cut``: the bytes left of each text and the number of removed runs.

    Every byte covered by a string of ``length`` bytes that also starts elsewhere goes, first
    copies included.  A null text counts as empty; texts shorter than ``length`` stay whole.
    """
    whole = F.struct(F.coalesce("text", F.lit("")).cast("binary").alias("kept"), F.lit(0).cast("long").alias("n_spans"))
    cut = F.when(F.col("_spans").isNull(), whole).otherwise(cut_spans("_cut_text", "_spans"))
    return _with_spans(docs, length, batches).withColumn("cut", cut).drop("_spans", "_cut_text")


@own_names
def drop_repeats(docs: DataFrame, length: int = 400, batches: int = 4, words: int | None = None) -> DataFrame:
    """``docs`` with the repeated strings cut out of ``text``.

    With ``words``, passages of that many words found elsewhere go too, however few bytes they
    have and whatever white space is between their words.  A character that a cut splits goes
    whole.  A null text stays null.
    """
    cut = cut_passages("_cut_text", "_spans", "_passages") if words else cut_text("_cut_text", "_spans")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(cut)
    return _with_spans(docs, length, batches, words).withColumn("text", text).select(*docs.columns)
