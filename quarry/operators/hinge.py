"""Many soft-margin linear classifiers fitted together, one pass over the rows per step.

The objective is ``0.5 |w|^2 + C * sum max(0, 1 - y (w.x + b))``. The corner of the
hinge is rounded within a margin band that narrows as a fit settles, so that
Newton's method applies (Chapelle, "Training a support vector machine in the
primal", 2007). Every task sums loss, gradient and curvature over its own rows;
all rows count in all three, and a model's result does not depend on how many
rows, tasks or other models there are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from quarry.operators.training import SVMModel, SVMSpec, _matrix, array_width, sum_vectors_by_key
from quarry.session import arrow_tasks, cut_lineage

#: Half widths of the rounded corner, from first to last.
BANDS = (0.5, 0.1, 0.02)
MAX_PASSES = 60
#: Least share of the objective that a step has to gain for the band to stay.
TOLERANCE = 1e-4
#: Shares of each Newton step that are tried in one pass.
SHARES = np.array([1.0, 0.4, 0.15, 0.05])


def _row_sums(x: np.ndarray, y: np.ndarray, w: np.ndarray, band: float) -> np.ndarray:
    """Rounded hinge loss, its gradient and its curvature over some rows, in one vector."""
    gap = 1.0 - y * (x @ w)
    beyond, corner = gap > band, np.abs(gap) <= band
    bent = gap[corner] + band
    loss = gap[beyond].sum() + (bent**2).sum() / (4 * band)
    slope = -(x[beyond].T @ y[beyond]) - x[corner].T @ (y[corner] * bent) / (2 * band)
    curve = x[corner].T @ x[corner] / (2 * band)
    return np.concatenate([[loss], slope, curve.ravel()])


class _Fit:
    """The steps of one model on the driver; holds numbers for each feature only."""

    def __init__(self, c: float, width: int):
        self.c, self.width, self.band = c, width, 0
        self.w, self.step, self.lowest, self.done = np.zeros(width), None, np.inf, False

    @property
    def tried(self) -> np.ndarray:
        """The weights to look at next, one per row: shares of the last step, from the longest."""
        if self.step is None:
            return self.w[None, :]
        return self.w + np.outer(SHARES, self.step)

    def take(self, sums: np.ndarray) -> None:
        """Move to the best of ``tried``, whose sums are the rows of ``sums``, and plan a step."""
        d, penal = self.width, np.append(np.ones(self.width - 1), 0.0)
        tried = self.tried
        objective = 0.5 * (tried**2 * penal).sum(axis=1) + self.c * sums[:, 0]
        best = int(np.argmin(objective))
        if objective[best] >= self.lowest:
            self.step = self.step * SHARES[-1] / 2
            if np.abs(self.step).max() < 1e-9 * (1 + np.abs(self.w).max()):
                self._narrow()
            return
        gain = self.lowest - objective[best]
        self.w, self.lowest = tried[best], float(objective[best])
        slope = penal * self.w + self.c * sums[best, 1 : d + 1]
        curve = np.diag(penal + 1e-8) + self.c * sums[best, d + 1 :].reshape(d, d)
        self.step = -np.linalg.solve(curve, slope)
        if gain <= TOLERANCE * self.lowest or not slope.any():
            self._narrow()

    def _narrow(self) -> None:
        self.band += 1
        self.lowest, self.step, self.done = np.inf, None, self.band == len(BANDS)


def hinge_many(
    df: DataFrame, specs: Sequence[SVMSpec], features: str = "features", label: str = "y"
) -> dict[str, SVMModel]:
    """Fit every spec on the rows where its ``train_col`` is true; ``label`` is 1 or -1.

    A spec without rows gets zero weights.
    """
    data = cut_lineage(df.select(features, label, *sorted({s.train_col for s in specs})))
    width = array_width(data, features) + 1
    fits = {s.name: _Fit(s.c, width) for s in specs}

    for _ in range(MAX_PASSES):
        left = [(s, fits[s.name]) for s in specs if not fits[s.name].done]
        now = [(s.name, s.train_col, fit.tried, BANDS[fit.band]) for s, fit in left]
        if not now:
            break

        def sums(batches, now=now):
            total = {name: np.zeros((len(tried), 1 + width + width * width)) for name, _, tried, _ in now}
            for pdf in batches:
                if len(pdf):
                    x = np.hstack([_matrix(pdf[features]), np.ones((len(pdf), 1))])
                    y = pdf[label].to_numpy(dtype="float64")
                    rows = {col: pdf[col].to_numpy(dtype=bool) for _, col, _, _ in now}
                    rows = {col: (x[mask], y[mask]) for col, mask in rows.items()}
                    for name, col, tried, band in now:
                        total[name] += [_row_sums(*rows[col], w, band) for w in tried]
            yield pd.DataFrame({"model": list(total), "v": [v.ravel() for v in total.values()]})

        parts = arrow_tasks(data).mapInPandas(sums, "model string, v array<double>")
        found = sum_vectors_by_key(parts, "model")
        for name, _, tried, _ in now:
            fits[name].take(found[name].reshape(len(tried), -1) if name in found else np.zeros((len(tried), 1 + width + width**2)))
    return {s.name: SVMModel(s, fits[s.name].w) for s in specs}
