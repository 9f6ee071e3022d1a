"""Model evaluation and selection tables.

Each function turns scored rows (or per-configuration results) into the
small table a study reports, with one aggregate or one window over a
bounded per-configuration table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.columns import dot


def accuracy(pred: DataFrame, by: Sequence[str] = (), predicted: str = "predicted", label: str = "y",
             percent: bool = False) -> DataFrame:
    """Share (or percentage) of rows whose prediction equals the label, per group."""
    share = F.avg((F.col(predicted) == F.col(label)).cast("double"))
    if percent:
        share = share * 100.0
    return pred.groupBy(*by).agg(share.alias("accuracy"))


def regression_errors(pred: DataFrame, by: Sequence[str] = (), predicted: str = "predicted",
                      target: str = "target") -> DataFrame:
    """MAE, MSE and RMSE pooled over all rows (and outputs, for array columns), per group."""
    p, t = F.col(predicted), F.col(target)
    if dict(pred.dtypes)[predicted].startswith("array"):
        diffs = pred.select(*by, F.explode(F.arrays_zip(p.alias("p"), t.alias("t"))).alias("z")).select(
            *by, (F.col("z.p") - F.col("z.t")).alias("e")
        )
    else:
        diffs = pred.select(*by, (p - t).alias("e"))
    return diffs.groupBy(*by).agg(
        F.avg(F.abs("e")).alias("mae"),
        F.avg(F.col("e") * F.col("e")).alias("mse"),
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
    )


def linear_score(df: DataFrame, weights: Sequence[float], bias: float = 0.0, features: str = "features",
                 target_mean: float | None = None, target_std: float | None = None,
                 sign: bool = False) -> Column:
    """Dot product plus bias; un-standardized to target units, or its sign (0 stays 0)."""
    score = dot(features, F.array(*[F.lit(float(w)) for w in weights])) + F.lit(float(bias))
    if sign:
        return F.signum(score).cast("int")
    if target_mean is not None:
        score = score * float(target_std or 1.0) + float(target_mean)
    return score


def top_features_by_weight(coefs: DataFrame, k: int = 3, feature: str = "feature",
                           weight: str = "weight") -> DataFrame:
    """The k features of largest absolute weight; ties by name."""
    return coefs.orderBy(F.abs(weight).desc(), feature).limit(k)


def best_config(results: DataFrame, metric: str, experiment: Sequence[str] = (),
                config: str = "config_id") -> DataFrame:
    """Per experiment, the configuration with the highest metric; the first id wins a tie.

    The window runs over the result table, one row per configuration.
    """
    w = Window.partitionBy(*experiment).orderBy(F.desc(metric), config) if experiment else Window.orderBy(
        F.desc(metric), config
    )
    return results.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
