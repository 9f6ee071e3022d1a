"""Small problems whose answers are known exactly or to 1%."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import training
from quarry.operators.training import LMSSpec, lms_many

X = [1.0, 2.0, 3.0, 4.0, 5.0, 8.0, 9.0, 11.0]


def _targets():
    return [0.05 * (x - 5) + 0.002 * (x - 8) ** 2 for x in X]


def test_online_linear_fit_matches_known_weights_and_predictions(spark):
    t = _targets()
    df = spark.createDataFrame(
        [(i, x, y) for i, (x, y) in enumerate(zip(X, t))], "row_id long, x double, t double"
    )
    st = df.agg(
        F.avg("x").alias("mx"), F.stddev_pop("x").alias("sx"),
        F.avg("t").alias("mt"), F.stddev_pop("t").alias("st"),
    ).first()
    assert st.mx == pytest.approx(5.375, rel=0.01) and st.sx == pytest.approx(3.352, rel=0.01)
    assert st.mt == pytest.approx(0.055, rel=0.01) and st.st == pytest.approx(0.1414, rel=0.01)
    design = df.select(
        "row_id",
        F.array((F.col("x") - st.mx) / st.sx).alias("xs"),
        ((F.col("t") - st.mt) / st.st).alias("ts"),
        F.lit(True).alias("tr"),
    )
    fit = lms_many(design, [LMSSpec("m", "tr", 0.001)], "xs", "ts", "row_id", 1000)
    w = fit["m"][1000]
    assert w[0] == pytest.approx(1.86e-5, rel=0.01, abs=1e-7) and w[1] == pytest.approx(0.992, rel=0.01)
    pred = (w[0] + w[1] * (np.array(X) - st.mx) / st.sx) * st.st + st.mt
    want = [-0.12808, -0.08623, -0.04439, -0.00254, 0.03931, 0.16485, 0.20670, 0.29040]
    assert np.allclose(pred, want, rtol=0.01, atol=1e-4)
    rmse = np.sqrt(((pred - np.array(t)) ** 2).mean())
    assert rmse == pytest.approx(0.0176, rel=0.01)


@pytest.mark.parametrize("maps_per_task", [256, 3])
@pytest.mark.parametrize("parts", [1, 11])
def test_fit_equals_row_by_row_updates_for_any_partitioning(spark, monkeypatch, parts, maps_per_task):
    monkeypatch.setattr(training, "MAPS_PER_TASK", maps_per_task)
    monkeypatch.setattr(training, "ORDER_RANGES", parts)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 3))
    targets = x @ np.array([[0.5, 1.0], [-1.0, 0.0], [2.0, -3.0]]) + 0.1 * rng.normal(size=(40, 2))
    df = spark.createDataFrame(
        [(i, x[i].tolist(), float(targets[i, 0]), targets[i].tolist(), i != 7) for i in range(40)],
        "row_id long, xs array<double>, ts double, both array<double>, tr boolean",
    ).repartition(5)
    one = lms_many(df, [LMSSpec("m", "tr", 0.05)], "xs", "ts", "row_id", 5, snapshots=[2])["m"]
    both = lms_many(df, [LMSSpec("m", "tr", 0.05)], "xs", "both", "row_id", 5)["m"]
    w = np.zeros((4, 2))
    for epoch in range(1, 6):
        for i in range(40):
            if i != 7:
                xi = np.concatenate([[1.0], x[i]])
                w += 0.05 * np.outer(xi, targets[i] - xi @ w)
        if epoch in (2, 5):
            assert np.allclose(one[epoch], w[:, 0], rtol=1e-9, atol=1e-12)
    assert np.allclose(both[5], w, rtol=1e-9, atol=1e-12)
