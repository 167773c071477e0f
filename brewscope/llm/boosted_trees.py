"""Small gradient-boosted trees that are fitted in numpy and applied as a Spark column."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Node:
    """A leaf with `value`, or a split that sends `feature < cut` to `low`."""

    value: float
    feature: str | None = None
    cut: float = 0.0
    low: Node | None = None
    high: Node | None = None

    def column(self) -> Column:
        if self.feature is None:
            return F.lit(self.value)
        return F.when(F.col(self.feature) < self.cut, self.low.column()).otherwise(self.high.column())


def _fit(x: dict[str, np.ndarray], pull: np.ndarray, weight: np.ndarray, rows: np.ndarray, depth: int, rate: float) -> Node:
    g, h = pull[rows], weight[rows]
    leaf = Node(float(rate * g.sum() / (h.sum() + 1.0)))
    if depth == 0 or len(rows) < 10:
        return leaf
    best, best_gain = None, 1e-6
    for name, values in x.items():
        v = values[rows]
        order = np.argsort(v, kind="stable")
        gs, hs, vs = np.cumsum(g[order]), np.cumsum(h[order]), v[order]
        at = np.flatnonzero(vs[1:] > vs[:-1])
        if len(at):
            gain = gs[at] ** 2 / (hs[at] + 1) + (gs[-1] - gs[at]) ** 2 / (hs[-1] - hs[at] + 1) - gs[-1] ** 2 / (hs[-1] + 1)
            k = int(gain.argmax())
            if gain[k] > best_gain:
                best, best_gain = (name, float((vs[at[k]] + vs[at[k] + 1]) / 2)), gain[k]
    if best is None:
        return leaf
    name, cut = best
    low = x[name][rows] < cut
    return Node(0.0, name, cut, *(_fit(x, pull, weight, rows[side], depth - 1, rate) for side in (low, ~low)))


def _apply(node: Node, x: dict[str, np.ndarray]) -> np.ndarray:
    if node.feature is None:
        return np.full(len(next(iter(x.values()))), node.value)
    return np.where(x[node.feature] < node.cut, _apply(node.low, x), _apply(node.high, x))


def fit_trees(x: dict[str, np.ndarray], y: np.ndarray, trees: int = 20, depth: int = 3, rate: float = 0.4) -> list[Node]:
    """Trees whose summed values are the log-odds of y being true."""
    score, out = np.zeros(len(y)), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        out.append(_fit(x, y - chance, chance * (1 - chance), np.arange(len(y)), depth, rate))
        score += _apply(out[-1], x)
    return out


def scores(trees: list[Node], x: dict[str, np.ndarray]) -> np.ndarray:
    return sum(_apply(t, x) for t in trees)


def score_column(trees: list[Node]) -> Column:
    out = F.lit(0.0)
    for t in trees:
        out = out + t.column()
    return out


def calibrated_threshold(score: np.ndarray, y: np.ndarray, precision: float) -> float:
    """The lowest score, of even odds at least, from which on `precision` of the rows are true."""
    order = np.argsort(-score, kind="stable")
    good = np.cumsum(y[order]) / np.arange(1, len(y) + 1)
    ends = np.append(score[order][1:] < score[order][:-1], True)
    ok = np.flatnonzero((good >= precision) & ends)
    return max(0.0, float(score[order][ok[-1]])) if len(ok) else float("inf")
