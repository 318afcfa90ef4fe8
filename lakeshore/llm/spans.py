"""Spans of bytes to remove from texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.llm.arrays import WORD_BYTES, text_buffer, word_bounds


def merged(spans: np.ndarray) -> np.ndarray:
    """Sorted (since, until) rows with overlapping and touching ones joined."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.append(True, spans[1:, 0] > reach[:-1])
    return np.stack((spans[new, 0], reach[np.append(new[1:], True)]), axis=1)


def _edges(spans: pa.Array) -> Iterator[np.ndarray]:
    """The (since, until) rows of each text; null has none."""
    flat = spans.flatten()
    ends = np.cumsum(np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
    edges = np.stack((flat.field("since").to_numpy(), flat.field("until").to_numpy()), axis=1)
    for end, start in zip(ends, np.append(0, ends)):
        yield edges[start:end]


def _passage_edges(own: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """From the first to the last whole word of each span of a text's word codes, in bytes of the text."""
    starts, ends, _ = word_bounds(own, np.array([0, len(own)]))
    first, last = -(-passages[:, 0] // WORD_BYTES), passages[:, 1] // WORD_BYTES
    some = first < last
    return np.stack((starts[first[some]], ends[last[some] - 1]), axis=1)


def _cut(text: pa.Array, spans: pa.Array, passages: pa.Array | None = None) -> Iterator[tuple[bytes, int]]:
    """The UTF-8 bytes of each text outside its spans, and the number of removed runs."""
    data, offsets = text_buffer(text)
    of_words = _edges(passages) if passages is not None else None
    for row, gone in enumerate(_edges(spans)):
        own = data[offsets[row]:offsets[row + 1]]
        if of_words and len(words := next(of_words)):
            gone = np.concatenate((gone, _passage_edges(own, words)))
        gone = merged(gone) if len(gone) else gone
        bounds = [0, *gone.reshape(-1).tolist(), len(own)]
        yield b"".join(own[a:b].tobytes() for a, b in zip(bounds[::2], bounds[1::2])), len(gone)


@F.arrow_udf(T.StructType().add("kept", T.BinaryType()).add("n_spans", T.LongType()))
def cut_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    """The UTF-8 bytes of ``text`` outside ``spans``, and the number of removed runs."""
    kept, runs = zip(*_cut(text, spans)) if len(text) else ((), ())
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(runs, pa.int64())], ["kept", "n_spans"])


@F.arrow_udf(T.StringType())
def cut_text(text: pa.Array, spans: pa.Array) -> pa.Array:
    """``text`` outside ``spans``, without the remains of characters that a cut has split."""
    return pa.array([kept.decode("utf-8", "ignore") for kept, _ in _cut(text, spans)], pa.string())


@F.arrow_udf(T.StringType())
def cut_passages(text: pa.Array, spans: pa.Array, passages: pa.Array) -> pa.Array:
    """``cut_text``, also without ``passages``, which are spans of the text's word codes."""
    return pa.array([kept.decode("utf-8", "ignore") for kept, _ in _cut(text, spans, passages)], pa.string())
