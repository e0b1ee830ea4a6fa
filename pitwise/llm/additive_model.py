"""A generalised additive model with pairwise interactions, for two classes.

The score of a row is a sum of table entries: one table over the bins of each
feature and one over the bin pairs of the few feature pairs that add most. The
tables are learned by cyclic boosting: feature after feature, a shallow tree on
that feature alone is fitted to what the sum so far leaves unexplained, and a
small part of it is added to the feature's table. Scoring is binning and adding.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np


def _gain(g: np.ndarray, h: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    return g * g / (h + ridge)


def _step_tree(g: np.ndarray, h: np.ndarray, leaves: int) -> np.ndarray:
    """Leaf values along ordered bins with gradient sums ``g`` and curvature sums ``h``."""
    cuts = [0, len(g)]
    G, H = np.concatenate(([0.0], np.cumsum(g))), np.concatenate(([0.0], np.cumsum(h)))
    while len(cuts) <= leaves:
        best = (1e-6, None)
        for a, b in zip(cuts[:-1], cuts[1:]):
            at = np.arange(a + 1, b)
            if len(at):
                won = _gain(G[at] - G[a], H[at] - H[a]) + _gain(G[b] - G[at], H[b] - H[at]) - _gain(G[b] - G[a], H[b] - H[a])
                if won.max() > best[0]:
                    best = (won.max(), int(at[won.argmax()]))
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    values = [(G[b] - G[a]) / (H[b] - H[a] + 1.0) for a, b in zip(cuts[:-1], cuts[1:])]
    return np.repeat(values, np.diff(cuts))


def _grid_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """The best cut of a grid of two features, each side cut once along the other; values and gain."""
    best = (None, 0.0)
    for turned in (False, True):
        a, b = (g.T, h.T) if turned else (g, h)
        for cut in range(1, len(a)):
            rows, won = [], 0.0
            for part in (slice(0, cut), slice(cut, None)):
                ga, ha = a[part].sum(0), b[part].sum(0)
                values = _step_tree(ga, ha, 2)
                rows.append(np.broadcast_to(values, a[part].shape))
                won += float(np.sum(values * ga))
            if won > best[1]:
                values = np.concatenate(rows)
                best = (values.T if turned else values, won)
    return (best[0] if best[0] is not None else np.zeros_like(g)), best[1]


@dataclass
class AdditiveModel:
    """A fitted model; ``score`` gives the probability of class 1."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    start: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def margins(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for j, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, x[:, j], "right")]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[i], x[:, i], "right"), np.searchsorted(self.coarse[j], x[:, j], "right")]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x), -50, 50)))


def _quantiles(column: np.ndarray, times: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Linear quantiles of the column with each value repeated as often as ``times`` says."""
    order = np.argsort(column, kind="stable")
    ends = np.cumsum(times[order])
    place = shares * (ends[-1] - 1)
    value = lambda at: column[order][np.searchsorted(ends, at, "right")]
    low, high, part = value(np.floor(place)), value(np.ceil(place)), place % 1
    return np.where(part < 0.5, low + (high - low) * part, high - (high - low) * (1 - part))


def fit(x: np.ndarray, y: np.ndarray, times: np.ndarray | None = None, rounds: int = 150, rate: float = 0.1, pairs: int = 6, bins: int = 64, leaves: int = 3) -> AdditiveModel:
    """Fit to features ``x`` (n, f) and classes ``y`` (0 or 1); row i counts ``times[i]`` times, or once.

    With one class or no rows, the model gives that class' smoothed share.
    """
    times = np.ones(len(y), np.int64) if times is None else times
    share = (np.dot(y, times) + 0.5) / (times.sum() + 1)
    quantiles = lambda n: [np.unique(_quantiles(c, times, np.arange(1, n) / n)) if len(c) else np.zeros(0) for c in x.T]
    model = AdditiveModel(quantiles(bins), quantiles(8), float(np.log(share / (1 - share))), [])
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    if len(np.unique(y)) < 2:
        return model
    at = [np.searchsorted(e, c, "right") for e, c in zip(model.edges, x.T)]
    total = np.full(len(y), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return times * (y - p), times * p * (1 - p)

    for _ in range(rounds):
        for own, table in zip(at, model.tables):
            g, h = slopes()
            step = rate * _step_tree(np.bincount(own, g, len(table)), np.bincount(own, h, len(table)), leaves)
            table += step
            total += step[own]

    near = [np.searchsorted(e, c, "right") for e, c in zip(model.coarse, x.T)]
    sizes = [len(e) + 1 for e in model.coarse]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        cell, (g, h) = near[i] * sizes[j] + near[j], slopes()
        return tuple(np.bincount(cell, v, sizes[i] * sizes[j]).reshape(sizes[i], sizes[j]) for v in (g, h))

    gains = {(i, j): _grid_tree(*grid(i, j))[1] for i, j in combinations(range(x.shape[1]), 2)}
    model.pairs = {p: np.zeros((sizes[p[0]], sizes[p[1]])) for p in sorted(gains, key=gains.get, reverse=True)[:pairs]}
    for _ in range(rounds // 5):
        for (i, j), table in model.pairs.items():
            step = rate * _grid_tree(*grid(i, j))[0]
            table += step
            total += step[near[i], near[j]]
    return model
