"""Quality rules: fixed limits, then boosted trees over the statistics of a document."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.arrays import RollingHash, mix, owners, row_sums, text_slices, word_bounds
from lakeshore.llm.boosting import BoostedTrees, fit_trees, no_trees
from lakeshore.llm.samples import labelled_sample
from lakeshore.llm.storage import own_names

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
EXTRA = ["n_upper", "n_digits", "n_marks", "n_lines", "n_distinct_words"]
# The features of the trees.  More symbols, capitals, marks or repeats never make a text better.
DIRECTION = {"words": 0, "word_length": 0, "symbols": -1, "upper": -1, "digits": 0, "marks": -1,
             "line_words": 0, "dup_lines": -1, "repeats": -1, "distinct": 0}
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?^~=+_@{}[]"
WINDOW = 8
SAMPLE = 20_000


def _repeats(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: does its row hold it twice or more, and is it the first of its kind there?"""
    keys = mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, which, copies = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    new = np.zeros(len(keys), bool)
    new[first] = True
    return copies[which] > 1, new


def document_counts(data: np.ndarray, offsets: np.ndarray, hasher: RollingHash) -> np.ndarray:
    """COUNTS and EXTRA of each row of a slice, as integers."""
    starts, ends, first = word_bounds(data, offsets)
    sums = hasher.prefix(data)
    words, rows = hasher.of(sums, starts, ends), owners(first)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] = 1
    inside[ends] -= 1
    characters = np.cumsum(inside[:-1]).astype(bool) & ((data & 0xC0) != 0x80)
    # Words in windows that the text holds twice.
    at = np.flatnonzero(np.arange(len(words)) + WINDOW <= first[1:][rows])
    windows = np.zeros(len(at), np.uint64)
    for k in range(WINDOW):
        windows = mix(windows + words[at + k])
    again = np.zeros(len(words) + WINDOW, np.int64)
    again[at[_repeats(windows, rows[at])[0]] + WINDOW] = 1
    begun = np.cumsum(np.append(again, 0))
    covered = begun[WINDOW:WINDOW + len(words)] > begun[:len(words)]
    # Lines: from a row's start or a line feed to the next line feed or the row's end.
    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    line_starts = line_starts[line_starts < len(data)]
    line_rows = np.searchsorted(offsets, line_starts, side="right") - 1
    line_ends = np.append(breaks, len(data))[np.searchsorted(breaks, line_starts)]
    line_ends = np.minimum(line_ends, offsets[line_rows + 1])
    used = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_rows = line_starts[used], line_ends[used], line_rows[used]
    new_line = _repeats(hasher.of(sums, line_starts, line_ends), line_rows)[1]
    lines = np.bincount(line_rows, minlength=len(offsets) - 1)
    kinds = np.zeros((4, 256), bool)
    kinds[0, list(SYMBOLS)] = kinds[1, 65:91] = kinds[2, 48:58] = kinds[3, list(MARKS)] = True
    symbols, upper, digits, marks = (row_sums(kind[data], offsets) for kind in kinds)
    return np.stack((np.diff(first), row_sums(characters, offsets), symbols,
                     np.bincount(line_rows[~new_line], minlength=len(lines)), row_sums(covered, first),
                     upper, digits, marks, lines, row_sums(_repeats(words, rows)[1], first)), axis=1).astype(np.int64)


def tree_features(counts: np.ndarray) -> np.ndarray:
    """The features named in DIRECTION from document counts."""
    words, chars, symbols, dup_lines, repeats, upper, digits, marks, lines, distinct = counts.T.astype(float)
    some, letters = np.maximum(words, 1), np.maximum(chars, 1)
    return np.stack((words, chars / some, symbols / letters, upper / letters, digits / letters, marks / letters,
                     words / np.maximum(lines, 1), dup_lines / np.maximum(lines, 1), repeats / some,
                     distinct / np.sqrt(some)), axis=1)


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Fewer than 20 words, or over 30% of them in repeated windows."""
    return (counts[:, 0] < 20) | (100 * counts[:, 4] > 30 * counts[:, 0])


def judge(model: BoostedTrees | None) -> Callable[[Column | str], Column]:
    """A column function: text to its counts, base_failed, score and kept (without a model, the
    counts alone).  A null text counts as empty."""
    def counted(text: pa.Array) -> pa.Array:
        hasher = RollingHash()
        counts = [document_counts(data, offsets, hasher) for _, data, offsets in text_slices(text)]
        counts = np.concatenate([np.zeros((0, len(COUNTS + EXTRA)), np.int64), *counts])
        columns = dict(zip(COUNTS + EXTRA, counts.T))
        if model:
            failed, score = base_failed(counts), model.score(tree_features(counts))
            columns |= {"base_failed": failed, "score": score, "kept": ~failed & (score >= 0.5)}
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns.values()], list(columns))

    kind = ", ".join(f"{c} long" for c in COUNTS + EXTRA)
    return F.arrow_udf(counted, f"struct<{kind}{', base_failed boolean, score double, kept boolean' if model else ''}>")


def train_quality(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> BoostedTrees:
    """Fit the trees to ``labels.quality`` on at most ``most`` labelled documents.

    Documents that the fixed limits reject teach nothing.  Without labelled ones all texts score
    one half, and so are kept.
    """
    sample = labelled_sample(docs, labels, "quality", most).select(judge(None)("text").alias("c"), "label")
    table = sample.select("c.*", "label").toPandas()
    counts = table[COUNTS + EXTRA].to_numpy(np.int64)
    good = ~base_failed(counts)
    if not good.any():
        return no_trees()
    return fit_trees(tree_features(counts[good]), table["label"].to_numpy(float)[good], list(DIRECTION.values()))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``quality``: the counts, base_failed, score and kept of each text.

    A column of that name is replaced.
    """
    return docs.withColumn("quality", judge(train_quality(docs, labels))("text"))


@own_names
def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the fixed limits and the trees keep, with their columns."""
    judged = judge(train_quality(docs, labels))
    return docs.withColumn("_quality", judged("text")).where("_quality.kept").select(*docs.columns)
