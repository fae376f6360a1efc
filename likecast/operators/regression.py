"""Linear model of likes: prediction, cost, gradient steps and the descent fit.

For squared loss every step depends on the data only through the moments
``XᵀX``, ``Xᵀy``, ``yᵀy`` and the row count. :func:`moments` computes them for
every group in one distributed aggregate, so a fit of any number of steps reads
the training table once; only those sums (a few dozen numbers per group) reach
the driver, which then updates nine weights per step.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def prediction(weights: dict[str, float | Column]) -> Column:
    """Σ weight · column; a column without a weight adds nothing."""
    terms = [F.col(c) * (w if isinstance(w, Column) else F.lit(float(w))) for c, w in weights.items()]
    out = F.lit(0.0)
    for t in terms:
        out = out + t
    return out


def moments(rows: DataFrame, cols: list[str], label: str = "likes", by: list[str] | None = None) -> DataFrame:
    """One row per ``by`` group: n, ``xx_i_j`` (i <= j), ``xy_i`` and ``yy`` sums."""
    by = by or []
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y * y).alias("yy")]
    for i, a in enumerate(cols):
        aggs.append(F.sum(F.col(a) * y).alias(f"xy_{i}"))
        for j in range(i, len(cols)):
            aggs.append(F.sum(F.col(a) * F.col(cols[j])).alias(f"xx_{i}_{j}"))
    return rows.groupBy(*by).agg(*aggs)


@dataclass
class Moments:
    n: int
    G: np.ndarray
    b: np.ndarray
    c: float

    @staticmethod
    def from_row(row, d: int) -> "Moments":
        G = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                G[i, j] = G[j, i] = row[f"xx_{i}_{j}"] or 0.0
        b = np.array([row[f"xy_{i}"] or 0.0 for i in range(d)])
        return Moments(int(row["n"] or 0), G, b, float(row["yy"] or 0.0))

    def sse(self, w: np.ndarray) -> float:
        """Σ(h − y)² at weights ``w``; clamped at 0 against rounding."""
        return max(float(w @ self.G @ w - 2.0 * w @ self.b + self.c), 0.0)


@dataclass
class Fit:
    weights: np.ndarray
    history: list[float] = field(default_factory=list)

    @property
    def steps(self) -> int:
        return len(self.history) - 1


def descend(m: Moments, rate: float, tolerance: float, max_steps: int, initial: np.ndarray | None = None) -> Fit:
    """Full-batch gradient descent on moments.

    All weights move at once: ``w ← w − rate · (Gw − b) / n``. After each step
    the training cost Σ(h − y)² / 2n is recorded; the loop stops after
    ``max_steps`` steps or as soon as the previous cost minus the new one is
    below ``tolerance``, keeping the new weights even if the cost rose.
    """
    if m.n == 0:
        raise ValueError("cannot fit on an empty training set")
    d = len(m.b)
    w = np.zeros(d) if initial is None else np.asarray(initial, dtype=float)
    cost = m.sse(w) / (2 * m.n)
    history = [cost]
    step = 0
    while step < max_steps:
        w = w - rate * (m.G @ w - m.b) / m.n
        new = m.sse(w) / (2 * m.n)
        if not math.isfinite(new):
            raise ArithmeticError(f"cost is not finite after step {step + 1}; lower the rate")
        history.append(new)
        step += 1
        if cost - new < tolerance:
            break
        cost = new
    return Fit(w, history)


def descend_scan(rows: DataFrame, cols: list[str], label: str, rate: float, tolerance: float,
                 max_steps: int) -> Fit:
    """The same descent with one aggregate over the rows per step (no moments).

    Suits tables too wide for d² sums; also a cross-check of :func:`descend`.
    """
    y = F.col(label).cast("double")
    d = len(cols)
    w = np.zeros(d)

    def evaluate(w):
        h = prediction(dict(zip(cols, w)))
        r = h - y
        row = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(r * r).alias("sse"),
                       *[F.sum(r * F.col(c)).alias(f"g{i}") for i, c in enumerate(cols)]).first()
        return row["n"], row["sse"] or 0.0, np.array([row[f"g{i}"] or 0.0 for i in range(d)])

    n, sse, grad = evaluate(w)
    if n == 0:
        raise ValueError("cannot fit on an empty training set")
    cost = sse / (2 * n)
    history = [cost]
    step = 0
    while step < max_steps:
        w = w - rate * grad / n
        _, sse, grad = evaluate(w)
        new = sse / (2 * n)
        if not math.isfinite(new):
            raise ArithmeticError(f"cost is not finite after step {step + 1}; lower the rate")
        history.append(new)
        step += 1
        if cost - new < tolerance:
            break
        cost = new
    return Fit(w, history)


def least_squares(m: Moments) -> np.ndarray:
    """Minimum-norm weights minimising Σ(h − y)²: the pseudo-inverse of XᵀX applied to Xᵀy."""
    return np.linalg.pinv(m.G, rcond=1e-12, hermitian=True) @ m.b
