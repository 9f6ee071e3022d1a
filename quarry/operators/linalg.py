"""Distributed sufficient statistics for least-squares models.

A linear fit needs only the d x d Gram matrix of its inputs and their products
with the target. Each partition computes its share with NumPy inside
``mapInPandas`` (Arrow batches, no per-row Python), partial matrices are
summed by Spark position by position, and only the d x d result reaches the
driver, whatever the row count. Inputs are centred with exact means from a
first pass, so the second pass sums small numbers and stays accurate even
for high polynomial powers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import arrow_tasks

Expand = Callable[[np.ndarray], np.ndarray]


def _identity(x: np.ndarray) -> np.ndarray:
    return x


def _sum_vectors(partials: DataFrame, width: int) -> np.ndarray:
    """Position-wise sum of the ``v`` arrays of ``partials`` (Spark-side)."""
    rows = (
        partials.select(F.posexplode("v").alias("pos", "x"))
        .groupBy("pos")
        .agg(F.sum("x").alias("x"))
        .collect()
    )
    out = np.zeros(width)
    for r in rows:
        out[r.pos] = r.x
    return out


def _batches_as_matrix(pdf: pd.DataFrame, inputs: Sequence[str]) -> np.ndarray:
    return pdf[list(inputs)].to_numpy(dtype="float64")


def feature_sums(
    df: DataFrame, inputs: Sequence[str], target: str, expand: Expand | None = None
) -> tuple[int, np.ndarray, float]:
    """Row count, column sums of the expanded inputs, and the target sum."""
    expand = expand or _identity
    probe = expand(np.zeros((1, len(inputs))))
    p = probe.shape[1]
    cols = list(inputs)

    def part(batches):
        acc = np.zeros(p + 2)
        for pdf in batches:
            x = expand(_batches_as_matrix(pdf, cols))
            acc[0] += len(pdf)
            acc[1 : p + 1] += x.sum(axis=0)
            acc[p + 1] += pdf[target].to_numpy(dtype="float64").sum()
        yield pd.DataFrame({"v": [acc]})

    partials = arrow_tasks(df.select(*cols, target)).mapInPandas(part, "v array<double>")
    tot = _sum_vectors(partials, p + 2)
    return int(round(tot[0])), tot[1 : p + 1], float(tot[p + 1])


@dataclass
class CenteredGram:
    """Statistics of a least-squares problem with centred inputs."""

    n: int
    means: np.ndarray  # input means (p)
    y_mean: float
    gram: np.ndarray  # sum of outer products of centred inputs (p x p)
    xty: np.ndarray  # sum of centred inputs times centred target (p)
    yty: float  # sum of squared centred target

    @property
    def std(self) -> np.ndarray:
        """Population deviations, with 0 replaced by 1."""
        s = np.sqrt(np.maximum(np.diag(self.gram) / max(self.n, 1), 0.0))
        return np.where(s > 0, s, 1.0)

    def subset(self, idx: Sequence[int]) -> CenteredGram:
        idx = list(idx)
        return CenteredGram(
            self.n, self.means[idx], self.y_mean,
            self.gram[np.ix_(idx, idx)], self.xty[idx], self.yty,
        )


def centered_gram(
    df: DataFrame, inputs: Sequence[str], target: str, expand: Expand | None = None
) -> CenteredGram:
    """Two passes: exact means, then sums of centred products."""
    expand = expand or _identity
    n, sums, ysum = feature_sums(df, inputs, target, expand)
    means = sums / max(n, 1)
    y_mean = ysum / max(n, 1)
    p = len(means)
    cols = list(inputs)

    def part(batches):
        g = np.zeros((p, p))
        b = np.zeros(p)
        yy = 0.0
        for pdf in batches:
            x = expand(_batches_as_matrix(pdf, cols)) - means
            y = pdf[target].to_numpy(dtype="float64") - y_mean
            g += x.T @ x
            b += x.T @ y
            yy += float(y @ y)
        yield pd.DataFrame({"v": [np.concatenate([g.ravel(), b, [yy]])]})

    partials = arrow_tasks(df.select(*cols, target)).mapInPandas(part, "v array<double>")
    tot = _sum_vectors(partials, p * p + p + 1)
    return CenteredGram(
        n, means, y_mean, tot[: p * p].reshape(p, p), tot[p * p : p * p + p], float(tot[-1])
    )


@dataclass
class LinearModel:
    """``y = intercept + ((expand(x) - center) / scale) . weights``."""

    intercept: float
    weights: np.ndarray
    center: np.ndarray
    scale: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        return self.intercept + ((features - self.center) / self.scale) @ self.weights


def solve_least_squares(
    stats: CenteredGram, alpha: float = 0.0, standardize: bool = False
) -> LinearModel:
    """Least squares with an unpenalised intercept and optional ridge penalty.

    With ``standardize`` the inputs are z-scored (population deviation, 0
    becomes 1) and weights are in standardized units. A rank-deficient
    system is solved by minimum-norm least squares, which gives the same
    predictions as any other solution.
    """
    scale = stats.std if standardize else np.ones_like(stats.means)
    g = stats.gram / np.outer(scale, scale)
    b = stats.xty / scale
    a = g + alpha * np.eye(len(b))
    w = np.linalg.lstsq(a, b, rcond=None)[0]
    return LinearModel(stats.y_mean, w, stats.means, scale)


def raw_coefficients(model: LinearModel) -> tuple[float, np.ndarray]:
    """Intercept and weights in the units of the (expanded) inputs."""
    w = model.weights / model.scale
    return float(model.intercept - model.center @ w), w


def prediction_errors(
    df: DataFrame,
    inputs: Sequence[str],
    target: str,
    group: str,
    models: dict[str, tuple[LinearModel, Expand | None]],
) -> DataFrame:
    """Per (model, group): n, mean absolute and root mean squared error.

    All models are scored in one pass over ``df``.
    """
    cols = list(inputs)
    names = list(models)

    def part(batches):
        acc: dict[tuple[str, str], np.ndarray] = {}
        for pdf in batches:
            x = _batches_as_matrix(pdf, cols)
            y = pdf[target].to_numpy(dtype="float64")
            g = pdf[group].astype(str).to_numpy()
            for name in names:
                model, expand = models[name]
                e = model.predict((expand or _identity)(x)) - y
                for key in np.unique(g):
                    m = g == key
                    a = acc.setdefault((name, key), np.zeros(3))
                    a += [m.sum(), np.abs(e[m]).sum(), (e[m] ** 2).sum()]
        rows = [(k[0], k[1], float(v[0]), float(v[1]), float(v[2])) for k, v in acc.items()]
        yield pd.DataFrame(rows, columns=["model", "grp", "n", "abs", "sq"])

    partials = arrow_tasks(df.select(*cols, target, group)).mapInPandas(
        part, "model string, grp string, n double, abs double, sq double"
    )
    return partials.groupBy("model", "grp").agg(
        F.sum("n").cast("long").alias("n"),
        (F.sum("abs") / F.sum("n")).alias("mae"),
        F.sqrt(F.sum("sq") / F.sum("n")).alias("rmse"),
    )
