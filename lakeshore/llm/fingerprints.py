"""SimHash fingerprints and the search for all fingerprints within a Hamming radius."""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.llm.arrays import SLICE_BYTES, RollingHash, lower_ascii, mix, owners, text_slices, word_bounds

BITS = 128
CHANGES = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")
CHANGE_COLUMNS = [column.split()[0] for column in CHANGES.split(", ")]
# Sorted rows of one range; tasks stream them, so this bounds only the time to sort and repeat one.
RANGE_ROWS = 200_000
# Changing 5 % of the words of a text moves 17 bits on average, and 24 or fewer in 95 % of the
# texts; texts that have nothing to do with each other are 36 or more apart, nearly always.
NEAR_BITS = 24
# Fingerprints asked for and searched in one task of the near count.
CELL_QUERIES, CELL_PRINTS = 100_000, 200_000


def term_hashes(data: np.ndarray, offsets: np.ndarray, hasher: RollingHash) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of each row: two hashes (as rows of 16 bytes), the row and the weight.

    Terms are words and pairs of neighbouring words, A-Z lowered.  A term weighs one plus the
    logarithm of its count; a pair twice that, as pairs tell texts apart and frequent words don't.
    """
    data = lower_ascii(data)
    starts, ends, first = word_bounds(data, offsets)
    words, rows = hasher.of(hasher.prefix(data), starts, ends), owners(first)
    paired = np.flatnonzero(rows[1:] == rows[:-1])
    pairs = mix(words[paired] + np.uint64(1)) + mix(words[paired + 1] + np.uint64(2))
    keys = np.concatenate((mix(words), mix(pairs)))
    rows, double = np.concatenate((rows, rows[paired])), np.repeat([1.0, 2.0], [len(words), len(pairs)])
    _, one, counts = np.unique(keys + mix(rows.astype(np.uint64)), return_index=True, return_counts=True)
    keys, rows = keys[one], rows[one]
    both = np.stack((keys, mix(keys + np.uint64(3))), axis=1)
    return both.view(np.uint8), rows, double[one] * (1 + np.log(counts))


def simhash(data: np.ndarray, offsets: np.ndarray, hasher: RollingHash) -> np.ndarray:
    """The fingerprint of each row as 16 bytes: every term votes for the bits of its hash with its
    weight.  Rows without words have the fingerprint 0."""
    lanes, rows, weights = term_hashes(data, offsets, hasher)
    signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
    order = np.argsort(rows, kind="stable")
    parts = np.searchsorted(rows[order], np.arange(len(offsets)))
    out = np.zeros((len(offsets) - 1, BITS // 8), np.uint8)
    places = lanes + np.arange(BITS // 8) * 256
    for row, (a, b) in enumerate(zip(parts, parts[1:])):
        if b > a:
            own = order[a:b]
            # Add up the weights of equal hash bytes first, then let each byte value vote once.
            votes = np.bincount(places[own].reshape(-1), np.repeat(weights[own], BITS // 8), BITS * 32).reshape(-1, 256) @ signs
            out[row] = np.packbits(votes > 0)
    return out


@F.arrow_udf(T.StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The fingerprint of a text as 32 hex digits.  A null text counts as empty."""
    hasher = RollingHash()
    return pa.array([row.tobytes().hex() for _, data, offsets in text_slices(text) for row in simhash(data, offsets, hasher)], pa.string())


def _words(value: Column) -> list[Column]:
    """A fingerprint as four numbers of 32 bits."""
    return [F.conv(F.substring(value, at, 8), 16, 10).cast("long") for at in range(1, BITS // 4, 8)]


def likeness(one: Column, other: Column) -> Column:
    """The share of equal bits of two fingerprints."""
    apart = sum((F.bit_count(a.bitwiseXOR(b)) for a, b in zip(_words(one), _words(other))), F.lit(0))
    return 1 - apart / BITS


def _tables(value: Column, radius: int, blocks: int) -> Column:
    """Keys of the block tables: each takes ``blocks - radius`` of the blocks to the front.

    Two fingerprints within the radius differ in at most ``radius`` blocks, so at least one table
    gives them the same key.
    """
    bits = F.concat(*[F.lpad(F.conv(F.substring(value, at, 8), 16, 2), 32, "0") for at in range(1, BITS // 4, 8)])
    edges = np.linspace(0, BITS, blocks + 1).astype(int).tolist()
    parts = [F.substring(bits, a + 1, b - a) for a, b in zip(edges, edges[1:])]
    return F.array(*[F.xxhash64(F.lit(number), *[parts[k] for k in chosen])
                     for number, chosen in enumerate(combinations(range(blocks), blocks - radius))])


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 5, blocks: int = 7) -> DataFrame:
    """All pairs of distinct fingerprints (query, found) at most ``radius`` bits apart.

    Both inputs have a column ``fingerprint``; equal fingerprints count once, so a text with many
    copies is one entry.  ``blocks`` must exceed ``radius``; more blocks mean more tables with
    longer keys, which find fewer candidates in vain.
    """
    asked = queries.select(F.col("fingerprint").alias("query")).distinct()
    known = prints.select(F.col("fingerprint").alias("found")).distinct()
    asked = asked.withColumn("key", F.explode(_tables(F.col("query"), radius, blocks)))
    known = known.withColumn("key", F.explode(_tables(F.col("found"), radius, blocks)))
    near = likeness(F.col("query"), F.col("found")) * BITS >= BITS - radius
    return asked.join(known, "key").where(near).select("query", "found").distinct()


def _lanes(prints: pa.ChunkedArray) -> np.ndarray:
    """Fingerprints as two rows of 64-bit numbers."""
    return np.frombuffer(bytes.fromhex("".join(prints.to_pylist())), np.uint64).reshape(-1, 2).T.copy()


def _near_counts(radius: int):
    def count(cell: pa.Table) -> pa.Table:
        """``copies`` is null for the fingerprints asked for."""
        wanted = pc.is_null(cell["copies"])
        asked, known = cell.filter(wanted), cell.filter(pc.invert(wanted))
        queries, prints, copies = _lanes(asked["fingerprint"]), _lanes(known["fingerprint"]), known["copies"].to_numpy()
        close = np.zeros(asked.num_rows, np.int64)
        # Blocks of 16 by 2,048 pairs stay in the processor's cache.
        for at in range(0, prints.shape[1], 2048):
            low, high = prints[:, at:at + 2048]
            for row in range(0, len(close), 16):
                one, other = queries[:, row:row + 16, None]
                apart = np.bitwise_count(one ^ low) + np.bitwise_count(other ^ high)
                near = np.flatnonzero(apart <= radius)
                if len(near):
                    np.add.at(close, row + near // len(low), copies[at + near % len(low)])
        return pa.table({"fingerprint": asked["fingerprint"], "close": close})
    return count


def count_within(queries: DataFrame, prints: DataFrame, radius: int = NEAR_BITS) -> DataFrame:
    """How many rows of ``prints`` are at most ``radius`` bits from each distinct fingerprint of
    ``queries``: fingerprint and close.

    Compares all pairs, so it is exact at any radius, and makes no row per pair, so large groups of
    copies cost no more than others.  The work grows with queries times fingerprints: ask for a
    sample.  For all pairs within a few bits use ``within_radius``.
    """
    across, down = queries.count() // CELL_QUERIES + 1, prints.count() // CELL_PRINTS + 1

    def place(parts: int) -> Column:
        return F.pmod(F.xxhash64("fingerprint"), F.lit(parts)).cast("int")

    def each(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    asked = queries.select("fingerprint").distinct().select(
        "fingerprint", F.lit(None).cast("long").alias("copies"), place(across).alias("across"), each(down).alias("down"))
    known = prints.groupBy("fingerprint").agg(F.count("*").alias("copies")).select(
        "fingerprint", "copies", each(across).alias("across"), place(down).alias("down"))
    found = asked.unionByName(known).groupBy("across", "down").applyInArrow(_near_counts(radius), "fingerprint string, close long")
    return found.groupBy("fingerprint").agg(F.sum("close").alias("close"))


def _change(length: int = BITS):
    """For rows sorted by range: compare each text with its edited form and with the next text."""
    def compare(rows: list[tuple]) -> pa.RecordBatch:
        """``rows`` are (doc_id, text, next text)."""
        edited = [text[:len(text) - len(text) // 3] + after[:len(text) // 3] for _, text, after in rows]
        hasher = RollingHash()
        prints = []
        for texts in ([text for _, text, _ in rows], edited, [after for *_, after in rows]):
            parts = [simhash(data, offsets, hasher) for _, data, offsets in text_slices(pa.array(texts, pa.string()))]
            prints.append(np.concatenate(parts))
        own, changed, after = prints
        like = [1 - np.unpackbits(own ^ other, axis=1).sum(axis=1) / length for other in (changed, after)]
        return pa.record_batch([
            pa.array([row[0] for row in rows], pa.int64()), pa.array([len(row[1]) for row in rows], pa.int64()),
            pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited]),
            pa.array([row.tobytes().hex() for row in own]), pa.array([row.tobytes().hex() for row in changed]),
            pa.array(like[0]), pa.array(like[1])], CHANGE_COLUMNS)

    def task(frames):
        last, ready, size = None, [], 0
        for frame in frames:
            for at in range(0, frame.num_rows, 500):
                part = frame.slice(at, 500)
                for doc_id, text, place, lead in zip(*(part[c].to_pylist() for c in ("doc_id", "text", "range", "lead"))):
                    if last and last[2] == place:
                        ready.append((last[0], last[1], text))
                        size += len(last[1])
                    last = None if lead else (doc_id, text, place)
                    if size > SLICE_BYTES:
                        yield compare(ready)
                        ready, size = [], 0
        if ready:
            yield compare(ready)
    return task


def fingerprint_changes(docs: DataFrame) -> DataFrame:
    """How far a fingerprint moves when the last third of a text is replaced.

    The new end comes from the start of the next document by falling doc_id; the first document
    follows the last.  Reads doc_id and text of ``docs`` and returns a row for each of its rows:
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (the
    likeness of the fingerprint to the edited text's and to the next document's).  Null texts are
    empty; null ids come last; equal ids follow each other by the hash of their texts.

    Texts are shuffled once, in ranges of ids.  The first document of each range goes to the range
    before it as well.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(-2**63)).alias("key"))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // RANGE_ROWS)
    edges = rows.select(F.percentile_approx("key", [k / parts for k in range(1, parts)] or [0.5], 100 * parts)).first()[0]
    edges = np.unique(np.array(edges or [], np.int64))

    def place(key: pa.Array) -> pa.Array:
        return pa.array((len(edges) - np.searchsorted(edges, key.to_numpy(), side="right")).astype(np.int32))

    rows = rows.withColumn("range", F.arrow_udf(place, "int")("key")).withColumn("node", F.xxhash64("text"))
    # One row per range reaches the driver.
    tops = rows.groupBy("range").agg(F.max("key").alias("key")).orderBy("range").collect()
    firsts = spark.createDataFrame([(row["range"], row["key"], tops[k - 1]["range"]) for k, row in enumerate(tops)], "range int, top long, before int")
    lead = F.when(F.col("key") == F.col("top"), F.array(F.struct(F.col("range"), F.lit(0).alias("lead")), F.struct(F.col("before").alias("range"), F.lit(1).alias("lead"))))
    sent = (rows.join(F.broadcast(firsts), "range").withColumn("to", F.explode(F.coalesce(lead, F.array(F.struct(F.col("range"), F.lit(0).alias("lead"))))))
            .select("doc_id", "text", "key", "node", "to.*"))
    return (sent.repartition(parts, "range").sortWithinPartitions("range", "lead", F.desc("key"), "node")
            .select("doc_id", "text", "range", "lead").mapInArrow(_change(), CHANGES))
