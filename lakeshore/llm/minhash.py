"""Near-duplicate groups: SuperMinHash signatures, banding, verification and union-find.

A document is the set of its distinct word shingles.  Signatures are cut into bands; documents
that agree on a band are candidates, and only a link from each to the bucket's first document is
made, never all pairs.  The components of these links are small sets in which every true link is
then confirmed on the full shingle sets.  Large candidate components are compared in blocks of
bounded size: first all blocks with one of them, which joins the copies of one text, then only
what is still apart.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.arrays import RollingHash, lower_ascii, mix, text_slices, word_bounds
from lakeshore.llm.components import connected_components
from lakeshore.llm.storage import join_stored, own_names, stored

SHINGLE_WORDS = 5
# Two texts at similarity 0.85 share none of the 22 bands with a chance of 3 in a million.
BANDS, BAND_ROWS = 22, 5
BLOCK = 512
# Elements whose permutations are held at once.
SIGNED_ELEMENTS = 100_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, hasher: RollingHash,
                 width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """For each row the sorted hashes of its distinct ``width``-word shingles, A-Z in lower case.

    A row with fewer words has one shingle of all its words; a row without words has none.
    """
    data = lower_ascii(data)
    starts, ends, first = word_bounds(data, offsets)
    words = np.concatenate((hasher.of_words(data, starts, ends), np.zeros(width, np.uint64)))
    close = np.repeat(first[1:], np.diff(first))
    at = np.arange(len(starts))
    rolled = np.zeros(len(starts), np.uint64)
    for k in range(width):
        salt = np.uint64((2 * k + 1) * 0xD6E8FEB86659FD93 % 2**64)
        rolled += np.where(at + k < close, mix(words[k:k + len(starts)] + salt), np.uint64(0))
    rolled = mix(rolled)
    return [np.unique(rolled[a:max(b - width + 1, min(a + 1, b))]) for a, b in zip(first[:-1], first[1:])]


def super_minhash(sets: list[np.ndarray], size: int) -> np.ndarray:
    """SuperMinHash signatures, one row of ``size`` values for each set (all ones for an empty set).

    Every element walks through its own random permutation of the slots and offers slot p[j] the
    value j plus a fraction.  All elements take step j together; a set whose slots all hold values
    below j + 1 is complete, so large sets stop after a few steps.
    """
    elements = np.concatenate([*sets, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    out = np.full((len(sets), size), np.uint64(2**64 - 1))
    for start in range(0, len(elements), SIGNED_ELEMENTS):
        _offer_values(out, elements[start:start + SIGNED_ELEMENTS], owner[start:start + SIGNED_ELEMENTS])
    return out


def _offer_values(out: np.ndarray, elements: np.ndarray, owner: np.ndarray) -> None:
    """Lower the slots of ``out`` to the values that ``elements`` offer to the rows of their owners."""
    size = out.shape[1]
    order = np.tile(np.arange(size, dtype=np.uint8 if size <= 256 else np.uint16), (len(elements), 1))
    for j in range(size):
        if not len(elements):
            break
        rank = mix(elements + np.uint64((j + 1) * 0x9E3779B97F4A7C15 % 2**64))
        row = np.arange(len(elements))
        k = j + ((rank & np.uint64(0xFFFFFFFF)) * np.uint64(size - j) >> np.uint64(32)).astype(np.int64)
        slot = order[row, k].astype(np.int64)
        order[row, k] = order[row, j]
        value = (np.uint64(j) << np.uint64(52)) | (mix(rank) >> np.uint64(12))
        np.minimum.at(out.reshape(-1), owner * size + slot, value)
        done = (out >> np.uint64(52)).max(axis=1) <= j
        if done.any():
            stay = ~done[owner]
            elements, owner, order = elements[stay], owner[stay], order[stay]


def signature_bands(signatures: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` signature values."""
    out = np.zeros((len(signatures), signatures.shape[1] // rows), np.uint64)
    for k in range(rows):
        out = mix(out ^ signatures[:, k::rows][:, :out.shape[1]]) + np.uint64(k)
    return mix(out + np.arange(out.shape[1], dtype=np.uint64)).view(np.int64)


def _sign(batches):
    hasher = RollingHash()
    for batch in batches:
        for first, data, offsets in text_slices(batch["text"]):
            sets = shingle_sets(data, offsets, hasher)
            bands = signature_bands(super_minhash(sets, BANDS * BAND_ROWS))
            bands = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.reshape(-1))
            yield pa.record_batch([batch["doc_id"].slice(first, len(sets)), batch["node"].slice(first, len(sets)),
                                   pa.array([len(s) for s in sets], pa.int64()), bands],
                                  ["doc_id", "node", "n_shingles", "bands"])


def _shingle(batches):
    hasher = RollingHash()
    for batch in batches:
        for first, data, offsets in text_slices(batch["text"]):
            sets = shingle_sets(data, offsets, hasher)
            yield pa.record_batch([batch["node"].slice(first, len(sets)), batch["root"].slice(first, len(sets)),
                                   pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "root", "shingles"])


def similar_links(sets: list[np.ndarray], labels: np.ndarray, pivots: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all sets connected by ``100 * intersection >= percent * union``.

    Sets with equal ``labels`` are known to be connected.  Each pivot is compared with every set
    of another label; labels merge as links appear, so few comparisons remain among copies.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    has = np.zeros(len(codes) + 1, bool)
    labels, links = np.unique(labels, return_inverse=True)[1], []
    for p in pivots:
        own = codes[ends[p] - sizes[p]:ends[p]]
        near = (labels != labels[p]) & (100 * np.minimum(sizes, sizes[p]) >= percent * np.maximum(sizes, sizes[p]))
        others = np.flatnonzero(near)
        if not len(others):
            continue
        has[own] = True
        picked = np.concatenate([codes[ends[o] - sizes[o]:ends[o]] for o in others])
        common = np.add.reduceat(has[picked], np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        has[own] = False
        for o in others[100 * common >= percent * (sizes[others] + sizes[p] - common)]:
            if labels[o] != labels[p]:
                labels[labels == labels[o]] = labels[p]
                links.append((p, o))
    return links


def _confirmed(candidates: DataFrame, percent: int) -> DataFrame:
    """Links within each (root, i, j) group between its pivots and its other members."""
    def confirm(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["pivot", "node"], ascending=False).drop_duplicates("node")
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        links = similar_links(sets, group["label"].to_numpy(), np.flatnonzero(group["pivot"]), percent)
        nodes = group["node"].to_numpy()
        return pd.DataFrame({"a": [nodes[a] for a, _ in links], "b": [nodes[b] for _, b in links]}, dtype="int64")

    return candidates.groupBy("root", "i", "j").applyInPandas(confirm, "a long, b long")


def _blocks(rows: F.Column) -> F.Column:
    return F.ceil(rows / BLOCK).cast("int")


def confirmed_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links among ``sets`` (root, node, shingles) that connect all similar members of each root."""
    sized = sets.join(sets.groupBy("root").agg(_blocks(F.count("*")).alias("k")), "root")
    sized = sized.withColumn("block", F.pmod(F.xxhash64("node"), F.col("k")).cast("int"))
    # Every block meets block 0, whose members are the pivots.
    to = F.when(F.col("block") == 0, F.sequence(F.lit(0), F.col("k") - 1)).otherwise(F.array("block"))
    star = stored(_confirmed(sized.select(
        "root", F.lit(0).alias("i"), F.explode(to).alias("j"), "node", F.col("node").alias("label"), "shingles",
        (F.col("block") == 0).alias("pivot")), percent), "similar-links")
    # In components of several blocks, what isn't in the largest group so far meets all the rest.
    found = connected_components(star).withColumnRenamed("root", "label")
    large = (sized.where("k > 1").join(found, "node", "left")
             .withColumn("label", F.coalesce("label", "node")))
    groups = large.groupBy("root", "label").count()
    main = groups.groupBy("root").agg(F.max_by("label", F.struct("count", "label")).alias("main"),
                                      _blocks(F.sum("count") - F.max("count")).alias("apart"))
    large = large.join(main.where("apart > 0"), "root")
    pivots = (large.where("label != main")
              .withColumn("i", F.pmod(F.xxhash64("node", F.lit(1)), F.col("apart")).cast("int"))
              .select("root", "i", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("j"), "node", "label",
                      "shingles", F.lit(True).alias("pivot")))
    rest = large.select("root", F.explode(F.sequence(F.lit(0), F.col("apart") - 1)).alias("i"),
                        F.col("block").alias("j"), "node", "label", "shingles", F.lit(False).alias("pivot"))
    return star.unionByName(_confirmed(pivots.unionByName(rest), percent))


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The near-duplicate component of every row of ``docs`` (doc_id, text; other columns ignored).

    Two texts are linked when ``100 * intersection >= percent * union`` of their shingle sets.
    Returns one row per input row: doc_id, node (64-bit hash of the text), n_shingles,
    component_id (the smallest doc_id of the component) and kept (doc_id is component_id).  Texts
    without words are linked with nothing, not even each other.  Null ids count as the largest;
    rows that repeat an id and its text share their result.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("node"), "text")
    signed = stored(rows.mapInArrow(_sign, "doc_id long, node long, n_shingles long, bands array<long>"), "signatures")
    texts = signed.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"),
                                                               F.first("bands").alias("bands"))
    banded = texts.select("node", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1")
    candidates = connected_components(
        banded.join(leaders, "band").where("node != leader").select(F.col("node").alias("a"), F.col("leader").alias("b")))
    one_each = texts.join(candidates, "node").select("node", "root", "first_id")
    sets = (rows.join(one_each, "node").where(F.col("doc_id").eqNullSafe(F.col("first_id")))
            .select("node", "root", "text").mapInArrow(_shingle, "node long, root long, shingles binary")
            .groupBy("node").agg(F.first("root").alias("root"), F.first("shingles").alias("shingles")))
    linked = connected_components(confirmed_links(stored(sets, "shingle-sets"), percent))
    named = texts.join(linked, "node", "left").select("node", "first_id", F.coalesce("root", "node").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "root").select("node", "component_id")
    return (signed.drop("bands").join(named, "node", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


@own_names
def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate component, all columns kept.

    The document with the smallest id stays; of rows that repeat its id and text, one.  Texts
    without words all stay, but for such repeats.
    """
    kept = near_duplicates(docs, percent).where("kept").groupBy(F.col("doc_id").alias("_id"), F.col("node").alias("_node")).count()
    kept = stored(kept, "kept")
    keyed = docs.withColumn("_hash", F.xxhash64("text"))
    same = (F.col("_hash") == F.col("_node")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    left = join_stored(keyed, kept, same, "left_semi")
    if not kept.where("count > 1").isEmpty():
        left = left.dropDuplicates(["_hash", "doc_id"])
    return left.select(*docs.columns)
