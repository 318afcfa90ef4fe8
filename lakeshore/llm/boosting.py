"""Gradient-boosted trees in numpy: histogram splits, monotonic constraints, flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Trees as flat node arrays.  A leaf is its own child, so scoring needs no branches."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of features."""
        total, at = np.full(len(rows), self.start), np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                low = rows[at, self.feature[node]] <= self.threshold[node]
                node = np.where(low, self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def no_trees() -> BoostedTrees:
    """A model that scores every row one half."""
    return BoostedTrees(*_columns([]), np.zeros(0, int), 0, 0.0)


def fit_trees(rows: np.ndarray, labels: np.ndarray, direction: list[int], trees: int = 80, depth: int = 4,
              rate: float = 0.15, bins: int = 64, least: float = 5.0, ridge: float = 1.0) -> BoostedTrees:
    """Fit trees for a 0/1 label by logistic loss.

    ``direction`` has 1 for a feature with which the score may only rise, -1 for one with which it
    may only fall, else 0.  A split on such a feature must order its two values, and bounds passed
    down keep all later leaves on their side.
    """
    count = rows.shape[1]
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)], axis=1)
    places = binned + np.arange(count) * bins
    base = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(base / (1 - base)))
    total, nodes, roots = np.full(len(rows), start), [], []

    def leaf(gradient: float, weight: float, low: float, high: float) -> np.ndarray:
        return np.clip(-gradient / (weight + ridge), low, high)

    def grow(own: np.ndarray, level: int, low: float, high: float) -> int:
        """Add the node of the rows ``own`` and those below it; returns its index."""
        g, h = gradient[own].sum(), hessian[own].sum()
        value = float(leaf(g, h, low, high))
        node = len(nodes)
        nodes.append([0, 0.0, node, node, rate * value])
        if level < depth and h >= 2 * least:
            flat = places[own].reshape(-1)
            sums = [np.bincount(flat, np.repeat(x[own], count), count * bins).reshape(count, bins).cumsum(1) for x in (gradient, hessian)]
            (gl, hl), (gr, hr) = sums, (g - sums[0], h - sums[1])
            vl, vr = leaf(gl, hl, low, high), leaf(gr, hr, low, high)
            gain = -(gl * vl + (hl + ridge) * vl**2 / 2) - (gr * vr + (hr + ridge) * vr**2 / 2) + g * value + (h + ridge) * value**2 / 2
            allowed = (hl >= least) & (hr >= least) & (np.array(direction)[:, None] * (vr - vl) >= 0)
            gain = np.where(allowed, gain, 0)
            feature, cut = divmod(int(gain.argmax()), bins)
            if gain[feature, cut] > 1e-6 and cut < len(cuts[feature]):
                middle, way = (vl[feature, cut] + vr[feature, cut]) / 2, direction[feature]
                below = binned[own, feature] <= cut
                left = grow(own[below], level + 1, middle if way < 0 else low, middle if way > 0 else high)
                right = grow(own[~below], level + 1, middle if way > 0 else low, middle if way < 0 else high)
                nodes[node] = [feature, cuts[feature][cut], left, right, 0.0]
        return node

    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, hessian = chance - labels, chance * (1 - chance)
        roots.append(grow(np.arange(len(rows)), 0, -np.inf, np.inf))
        one = BoostedTrees(*_columns(nodes), np.array(roots[-1:]), depth, 0.0)
        raw = one.score(rows)
        total = total + np.log(raw / (1 - raw))
    return BoostedTrees(*_columns(nodes), np.array(roots, int), depth, start)


def _columns(nodes: list[list]) -> list[np.ndarray]:
    kinds = (int, float, int, int, float)
    return [np.array([node[k] for node in nodes], kind) for k, kind in enumerate(kinds)]
