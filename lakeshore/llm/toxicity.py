"""Toxicity scores by non-negative positive-unlabelled learning.

The classifier sees confirmed toxic examples and text of which nothing is known, in which toxic
documents hide at a known rate.  Its risk is corrected for that rate and kept from going below
zero, which would reward it for learning the examples by heart.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.llm.arrays import RollingHash, is_token, lower_ascii, owners, text_slices, word_bounds
from lakeshore.llm.samples import labelled_sample

BUCKET_BITS = 20
SAMPLE = 20_000
WORDS = 1000


@dataclass
class ToxicModel:
    """Weights of hashed words (sorted buckets) and the bias of a logistic score."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def word_buckets(text: pa.Array) -> list[np.ndarray]:
    """The sorted distinct hash buckets of each text's words, A-Z lowered, without punctuation."""
    hasher, out = RollingHash(7), []
    for _, data, offsets in text_slices(text):
        starts, ends, first = word_bounds(data, offsets, is_token(data))
        hashes = hasher.of(hasher.prefix(lower_ascii(data)), starts, ends) >> np.uint64(64 - BUCKET_BITS)
        keys = np.unique((owners(first).astype(np.uint64) << np.uint64(BUCKET_BITS)) | hashes)
        parts = np.searchsorted(keys, np.arange(len(offsets), dtype=np.uint64) << np.uint64(BUCKET_BITS))
        keys = (keys & np.uint64(2**BUCKET_BITS - 1)).astype(np.int32)
        out += [keys[a:b] for a, b in zip(parts, parts[1:])]
    return out


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def buckets_of(text: pa.Array) -> pa.Array:
    return pa.array(word_buckets(text), pa.list_(pa.int32()))


def fit_toxic(texts: list[np.ndarray], toxic: np.ndarray, words: int = WORDS, steps: int = 600, decay: float = 2e-5) -> ToxicModel:
    """Train on word buckets; only ``toxic`` examples are marked, all texts serve as unlabelled.

    The share of marked texts is the class prior.  The features are at most ``words`` words:
    those whose count among the examples stands out most, by over 3.5 standard deviations.
    """
    prior = toxic.mean() if len(toxic) else 0.0
    if prior in (0.0, 1.0):
        return ToxicModel(np.zeros(0, np.int32), np.zeros(0), 20.0 if prior else -20.0)
    rows, flat = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate(texts)
    hits, seen = np.bincount(flat[toxic[rows]], minlength=2**BUCKET_BITS), np.bincount(flat, minlength=2**BUCKET_BITS)
    share = seen / len(texts)
    excess = (hits - share * toxic.sum()) / np.sqrt(toxic.sum() * share * (1 - share) + 1)
    ranked = np.argsort(-excess, kind="stable")[:words]
    picked = np.sort(ranked[(hits[ranked] >= 5) & (excess[ranked] > 3.5)]).astype(np.int32)
    column = np.full(2**BUCKET_BITS, -1)
    column[picked] = np.arange(len(picked))
    used = column[flat] >= 0
    rows, columns = rows[used], column[flat[used]]
    weights, bias = np.zeros(len(picked)), float(np.log(prior / (1 - prior)))
    moment, square = np.zeros(len(picked) + 1), np.zeros(len(picked) + 1)
    known, free = toxic / toxic.sum(), np.full(len(texts), 1 / len(texts))
    for step in range(1, steps + 1):
        score = bias + np.bincount(rows, weights[columns], len(texts))
        chance = 1 / (1 + np.exp(-score))
        # Risk of calling unlabelled texts clean, less what the toxic ones among them add to it.
        clean = free - prior * known
        slope = clean * chance
        if (clean * np.logaddexp(0, score)).sum() < 0:
            slope = -slope
        else:
            slope = slope - prior * known * (1 - chance)
        gradient = np.append(np.bincount(columns, slope[rows], len(picked)) + decay * weights, slope.sum())
        moment, square = 0.9 * moment + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        move = 0.05 * moment / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicModel(picked, weights, float(bias))


def toxic_score(model: ToxicModel) -> Callable[[Column | str], Column]:
    """A column function: text to its chance of being toxic.  A null text counts as empty."""
    def score(text: pa.Array) -> pa.Array:
        weight = np.zeros(2**BUCKET_BITS)
        weight[model.buckets] = model.weights
        total = np.array([model.bias + weight[found].sum() for found in word_buckets(text)], float)
        return pa.array(1 / (1 + np.exp(-total)))
    return F.arrow_udf(score, "double")


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> ToxicModel:
    """Fit a model to ``labels.toxic`` on at most ``most`` labelled documents."""
    sample = labelled_sample(docs, labels, "toxic", most).select(buckets_of("text").alias("found"), "label").toPandas()
    return fit_toxic([np.asarray(x, np.int32) for x in sample["found"]], sample["label"].to_numpy() == 1)
