"""Generalised additive models with pairwise interactions, learned by cyclic boosting.

Every feature has a lookup table over its bins, and so have a few pairs of features. In
each round every table in turn gets a small step towards the residual, found by a shallow
tree over its bins. A score is the sum of one table entry per feature and pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and position of the best two-way cut of the bins."""
    if len(g) < 2:
        return 0.0, 0
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h) - _gain(g.sum(), h.sum())
    at = int(np.argmax(gains))
    return float(gains[at]), at + 1


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Step of each bin from a tree of the given depth over one feature's bins."""
    gain, cut = _best_cut(g, h) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(g), g.sum() / (h.sum() + 1.0))
    return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and steps of a tree that cuts one feature, then the other within each half."""
    best = (-1.0, np.zeros_like(g))
    for flip in (False, True):
        a, b = (g.T, h.T) if flip else (g, h)
        gain, cut = _best_cut(a.sum(1), b.sum(1))
        for cut in {cut, len(a) // 2}:
            step, total = np.zeros_like(a), 0.0
            for part in (slice(0, cut), slice(cut, None)):
                column_g, column_h = a[part].sum(0), b[part].sum(0)
                step[part] = _tree(column_g, column_h, 1)
                total += _best_cut(column_g, column_h)[0]
            if total + gain > best[0]:
                best = (total + gain, step.T if flip else step)
    return best


@dataclass
class AdditiveModel:
    """Bin edges per feature and lookup tables per feature and pair."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]
    bias: float

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)], 1)

    def logits(self, x: np.ndarray) -> np.ndarray:
        """Log odds of class 1, one table lookup and addition per feature and pair."""
        b = self.bins(x)
        out = np.full(len(x), self.bias)
        for i, table in enumerate(self.tables):
            out += table[b[:, i]]
        for (i, j), table in self.pairs.items():
            out += table[b[:, i], b[:, j]]
        return out


def fit(x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 150, rate: float = 0.15,
        max_pairs: int = 6) -> AdditiveModel:
    """Fit on rows ``x`` with labels ``y`` (0 or 1). Without both classes the score is constant."""
    p = (y.sum() + 0.5) / (len(y) + 1.0)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
    model = AdditiveModel(edges, [np.zeros(len(e) + 1) for e in edges], {}, float(np.log(p / (1 - p))))
    if len(np.unique(y)) < 2:
        return model
    b, z = model.bins(x), np.full(len(y), model.bias)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        q = 1 / (1 + np.exp(-z))
        return y - q, q * (1 - q)

    def cells(key, size) -> tuple[np.ndarray, np.ndarray]:
        g, h = residual()
        return np.bincount(key, g, size), np.bincount(key, h, size)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            step = rate * _tree(*cells(b[:, i], len(table)))
            table += step
            z += step[b[:, i]]
    keys = {(i, j): b[:, i] * len(model.tables[j]) + b[:, j] for i, j in combinations(range(x.shape[1]), 2)}

    def pair_step(pair) -> tuple[float, np.ndarray]:
        shape = len(model.tables[pair[0]]), len(model.tables[pair[1]])
        g, h = cells(keys[pair], shape[0] * shape[1])
        return _pair_tree(g.reshape(shape), h.reshape(shape))

    chosen = sorted(keys, key=lambda pair: -pair_step(pair)[0])[:max_pairs]
    model.pairs = {pair: np.zeros((len(model.tables[pair[0]]), len(model.tables[pair[1]]))) for pair in chosen}
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            step = rate * pair_step(pair)[1]
            table += step
            z += step.ravel()[keys[pair]]
    return model
