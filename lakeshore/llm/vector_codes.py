"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

The codebooks are improved in rounds, each of which assigns every part of every vector.  To do that
without measuring all distances, the vectors are stored in blocks, and each part position of a block
has a tree of balls (an anchors hierarchy): balls grow around points that lie far apart and are then
joined upwards and split downwards.  A ball caches the sum and the count of its points.  Going down,
it inherits its parent's list of candidate entries and drops those that are farther from all its
points than another; a ball with one candidate left counts as a whole.  All results are exact.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.storage import join_stored, stored

# A ball of at most so many points isn't split, and a block has at most so many components.
LEAF_POINTS = 128
BLOCK_NUMBERS = 1 << 20
# Scaled components beyond this count as this, which keeps all sums of squares within 64 bits.
LARGEST = 1 << 26

# The arrays of a block, stored as bytes: its scaled vectors, and the trees of its parts one after another.
ARRAYS = {"points": np.int32, "sizes": np.int64, "children": np.int32, "sums": np.int64, "counts": np.int64, "radius": np.float64,
          "leaf": np.int32}


def distances(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer points (rows) to the entries of a codebook (columns)."""
    largest = max(np.abs(points).max(initial=0), np.abs(book).max(initial=0))
    kind = np.float64 if 4 * points.shape[1] * int(largest) ** 2 < 2**53 else np.int64
    x, b = points.astype(kind), book.astype(kind)
    return (x * x).sum(1)[:, None] - 2 * (x @ b.T) + (b * b).sum(1)


def _length(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x * x).sum(-1))


def _anchor_groups(points: np.ndarray) -> list[np.ndarray]:
    """Points dealt to about the square root of their number of anchors.

    Each new anchor is the point farthest from its own, and takes the points that are nearer to it.
    A point closer to its anchor than half the way between the two anchors needn't be asked.
    """
    away, owner, anchors = _length(points - points[0]), np.zeros(len(points), np.int64), [0]
    for new in range(1, math.isqrt(len(points))):
        farthest = int(away.argmax())
        if not away[farthest]:
            break
        between = _length(points[anchors] - points[farthest])
        asked = np.flatnonzero(2 * away > between[owner])
        found = _length(points[asked] - points[farthest])
        nearer = found < away[asked]
        owner[asked[nearer]], away[asked[nearer]] = new, found[nearer]
        anchors.append(farthest)
    order = np.argsort(owner, kind="stable")
    return np.split(order, np.searchsorted(owner[order], np.arange(1, len(anchors))))


class BallTree:
    """A tree of balls over integer points; a ball comes after its children, so the root is last."""

    def __init__(self, points: np.ndarray):
        self.points, self.leaf = points.astype(np.float64), np.zeros(len(points), np.int32)
        self.children, self.sums, self.counts, self.centres, self.radius = [], [], [], [], []
        self._grow(np.arange(len(points)))

    def _add(self, children: tuple[int, int], total: np.ndarray, count: int, radius: Callable[[np.ndarray], float]) -> int:
        centre = total / count
        for store, value in zip((self.children, self.sums, self.counts, self.centres, self.radius),
                                (children, total, count, centre, radius(centre))):
            store.append(value)
        return len(self.counts) - 1

    def _grow(self, rows: np.ndarray) -> int:
        if len(rows) > LEAF_POINTS:
            groups = _anchor_groups(self.points[rows])
            if len(groups) > 1:
                return self._join([self._grow(rows[group]) for group in groups])
        points = self.points[rows]
        ball = self._add((-1, -1), points.sum(0), len(rows), lambda centre: _length(points - centre).max())
        self.leaf[rows] = ball
        return ball

    def _join(self, balls: list[int]) -> int:
        """Join the two balls that make the smallest new one, until one is left."""
        centre, radius = np.array([self.centres[b] for b in balls]), np.array([self.radius[b] for b in balls])
        size = _length(centre[:, None] - centre) + radius[:, None] + radius
        np.fill_diagonal(size, np.inf)
        for _ in range(len(balls) - 1):
            a, b = divmod(int(size.argmin()), len(balls))
            x, y = balls[a], balls[b]
            balls[a] = self._add((x, y), self.sums[x] + self.sums[y], self.counts[x] + self.counts[y], lambda middle: max(
                _length(middle - self.centres[ball]) + self.radius[ball] for ball in (x, y)))
            centre[a], radius[a] = self.centres[-1], self.radius[-1]
            size[b], size[:, b], centre[b] = np.inf, np.inf, np.inf
            size[a] = size[:, a] = _length(centre - centre[a]) + radius + radius[a]
            size[a, a] = np.inf
        return len(self.counts) - 1


def _blocks(batches: Iterator[pa.RecordBatch], parts: int, width: int, scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, max(1, BLOCK_NUMBERS // (parts * width))):
            rows = batch.slice(at, max(1, BLOCK_NUMBERS // (parts * width)))
            vectors, n = rows.column(2), rows.num_rows
            values = np.zeros((n, parts * width))
            lengths = pc.list_value_length(vectors).to_numpy()
            values[np.arange(parts * width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
            points = np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int32)
            trees = [BallTree(points[:, k * width:(k + 1) * width]) for k in range(parts)]
            arrays = {"points": points, "sizes": [len(tree.counts) for tree in trees]}
            arrays |= {name: np.concatenate([getattr(tree, name) for tree in trees]) for name in list(ARRAYS)[2:]}
            lists = [pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), rows.column(k).take(pa.array(np.arange(n)))) for k in (0, 1)]
            yield pa.record_batch(lists + [pa.array([np.ascontiguousarray(arrays[name], kind).tobytes()], pa.binary())
                                           for name, kind in ARRAYS.items()], ["vec_ids", "labels", *ARRAYS])


def _trees(row: dict[str, pa.Scalar], parts: int, width: int) -> Iterator[dict[str, np.ndarray]]:
    """The points and the ball tree of each part position of a stored block."""
    arrays = {name: np.frombuffer(row[name].as_buffer(), kind) for name, kind in ARRAYS.items()}
    points = arrays["points"].reshape(-1, parts * width)
    ends = np.cumsum(arrays["sizes"])
    for k, (since, until) in enumerate(zip(ends - arrays["sizes"], ends)):
        yield {"points": points[:, k * width:(k + 1) * width].astype(np.int64), "children": arrays["children"].reshape(-1, 2)[since:until],
               "sums": arrays["sums"].reshape(-1, width)[since:until], "counts": arrays["counts"][since:until],
               "radius": arrays["radius"][since:until], "leaf": arrays["leaf"][k * len(points):(k + 1) * len(points)]}


def owned_balls(tree: dict[str, np.ndarray], book: np.ndarray, to_leaves: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Go down the tree with shrinking lists of candidate entries.

    Returns the entry that owns each ball (-1: none, or an outer ball is owned) and the candidates of
    the leaves that no entry owns.  With ``to_leaves`` an owned ball hands its entry down to its leaves.
    """
    entry = np.full(len(tree["counts"]), -1)
    candidates = np.zeros((len(entry), len(book)), bool)
    balls, apart = np.array([len(entry) - 1]), _length((book[:, None] - book).astype(np.float64))
    # Of equal entries the first wins every tie.
    lists = ~np.tril(apart == 0, -1).any(1)[None]
    while len(balls):
        centre = tree["sums"][balls] / tree["counts"][balls, None]
        away = np.where(lists, ((centre[:, None] - book) ** 2).sum(-1), np.inf)
        best = away.argmin(1)
        least = away[np.arange(len(balls)), best][:, None]
        # An entry is out if all of the ball lies on the best one's side of the plane between them; the
        # last term is far above the rounding errors.
        reach = 2 * tree["radius"][balls, None] * apart[best] + 1e-6 * (1 + np.where(lists, away, 0) + least)
        lists = lists & (away - least <= reach)
        owned, inner = lists.sum(1) == 1, tree["children"][balls, 0] >= 0
        ends = owned & (~inner | (not to_leaves))
        entry[balls[ends]] = best[ends]
        left = ~owned & ~inner
        candidates[balls[left]] = lists[left]
        down = inner & ~ends
        balls, lists = tree["children"][balls[down]].reshape(-1), np.repeat(lists[down], 2, axis=0)
    return entry, candidates


def _nearest(tree: dict[str, np.ndarray], book: np.ndarray, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The points in leaves that no entry owns, and the nearest candidate of each."""
    rows = np.flatnonzero(candidates.any(1)[tree["leaf"]])
    away = distances(tree["points"][rows], book)
    away[~candidates[tree["leaf"][rows]]] = np.iinfo(np.int64).max
    return rows, away.argmin(1)


def _sum_parts(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per task the sums and counts of the points of every entry, as numbered totals."""
    parts, entries, width = books.shape
    totals = np.zeros((parts, entries, width + 1), np.int64)
    for batch in batches:
        for at in range(batch.num_rows):
            row = {name: batch.column(name)[at] for name in ARRAYS}
            for total, book, tree in zip(totals, books, _trees(row, parts, width)):
                entry, candidates = owned_balls(tree, book)
                balls = np.flatnonzero(entry >= 0)
                np.add.at(total, entry[balls], np.column_stack([tree["sums"][balls], tree["counts"][balls]]))
                rows, code = _nearest(tree, book, candidates)
                own = (np.arange(entries)[:, None] == code).astype(np.int64)
                total += np.column_stack([own @ tree["points"][rows], own.sum(1)])
    slots = np.flatnonzero(totals)
    yield pa.record_batch([pa.array(slots), pa.array(totals.reshape(-1)[slots])], ["slot", "total"])


def _codes(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    parts, _, width = books.shape
    for batch in batches:
        for at in range(batch.num_rows):
            row = {name: batch.column(name)[at] for name in batch.schema.names}
            codes, error = [], 0
            for book, tree in zip(books, _trees(row, parts, width)):
                entry, candidates = owned_balls(tree, book, to_leaves=True)
                code = entry[tree["leaf"]]
                rows, found = _nearest(tree, book, candidates)
                code[rows] = found
                codes.append(code.astype(np.uint8))
                error = error + ((tree["points"] - book[code]) ** 2).sum(1)
            text, n = np.column_stack(codes).tobytes().hex().encode(), len(error)
            text = pa.Array.from_buffers(pa.string(), n, [None, pa.py_buffer(np.arange(n + 1, dtype=np.int32) * 2 * parts), pa.py_buffer(text)])
            yield pa.record_batch([row["vec_ids"].values, row["labels"].values, text, pa.array(error)], ["vec_id", "label", "code", "error"])


def _first_books(vectors: DataFrame, parts: int, entries: int, scale: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids; parts of uneven vectors are filled up with zeros."""
    width = -(-(vectors.agg(F.max(F.size("embedding"))).first()[0] or 1) // parts)
    first = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).collect()
    values = np.zeros((len(first), parts * width))
    for row, found in zip(values, first):
        row[:len(found.embedding)] = found.embedding
    scaled = np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64)
    return scaled.reshape(len(first), parts, width).transpose(1, 0, 2).copy()


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part position, entry, component) they refer to.

    ``vectors`` has vec_id, embedding and label; other columns are ignored.  Rows without a vector, or
    with a null or non-finite component, are left out.  Components are scaled and rounded down to
    integers.  The result has vec_id, label, code (two hex digits a part, at most 256 entries) and error,
    the squared distance to what the code stands for.  Equal distances go to the lower entry.  Shorter
    vectors count as followed by zeros.  An empty table gives no rows and empty codebooks.
    """
    vectors = vectors.select("vec_id", "label", "embedding").where(
        F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)))
    books = _first_books(vectors, parts, entries, scale)
    id_type, label_type = (vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    schema = f"vec_ids array<{id_type}>, labels array<{label_type}>, " + ", ".join(f"{name} binary" for name in ARRAYS)
    blocks = stored(vectors.mapInArrow(partial(_blocks, parts=parts, width=books.shape[2], scale=scale), schema), "vector-blocks")
    for _ in range(rounds):
        summed = blocks.select(*ARRAYS).mapInArrow(partial(_sum_parts, books=books), "slot long, total long")
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for row in summed.groupBy("slot").agg(F.sum("total").alias("total")).collect():
            totals.reshape(-1)[row.slot] = row.total
        used = totals[..., -1:] > 0
        books = np.where(used, totals[..., :-1] // np.where(used, totals[..., -1:], 1), books)
    codes = blocks.mapInArrow(partial(_codes, books=books), f"vec_id {id_type}, label {label_type}, code string, error long")
    return codes, books


def vector_codes(vectors: DataFrame) -> DataFrame:
    """vec_id, code, error, label_error (the error of all vectors of the label; null is a label too)
    and a checksum of the codebooks for every usable vector."""
    codes, books = compress_vectors(vectors)
    codes = stored(codes, "vector-codes")
    labels = stored(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    checksum = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return join_stored(codes, labels, codes.label.eqNullSafe(labels.of_label)).select(
        "vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))
