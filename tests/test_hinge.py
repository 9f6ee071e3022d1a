"""Joint hinge-loss fits against MLlib, and the penalty search's splits and accuracy."""

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from conftest import data_dir
from quarry.operators.hinge import hinge_many
from quarry.operators.training import SVMSpec
from quarry.plans import classifiers as cl


def objective(x, y, w, b, c):
    return 0.5 * w @ w + c * np.maximum(0, 1 - y * (x @ w + b)).sum()


def test_objective_as_low_as_mllib_for_any_partitioning(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 4))
    y = np.where(x @ np.array([1.0, -2.0, 0.5, 0.0]) + 0.7 * rng.normal(size=300) > 0.3, 1, -1)
    rows = [(x[i].tolist(), int(y[i]), i % 3 > 0, False) for i in range(300)]
    df = spark.createDataFrame(rows, "features array<double>, y int, tr boolean, none boolean")
    used = np.arange(300) % 3 > 0
    specs = [SVMSpec(str(c), "tr", c) for c in (0.01, 1.0, 50.0)] + [SVMSpec("none", "none")]
    fits = {parts: hinge_many(df.repartition(parts), specs) for parts in (1, 7)}
    train = df.where("tr").select(array_to_vector("features").alias("f"), ((F.col("y") + 1) / 2).alias("label")).coalesce(1).cache()
    for c in (0.01, 1.0, 50.0):
        svc = LinearSVC(featuresCol="f", regParam=1 / (used.sum() * c), standardization=False, maxIter=300, tol=1e-6)
        model = svc.fit(train)
        best = objective(x[used], y[used], model.coefficients.toArray(), model.intercept, c)
        for fit in fits.values():
            w = fit[str(c)].weights
            assert objective(x[used], y[used], w[:-1], w[-1], c) <= 1.005 * best
        assert np.allclose(fits[1][str(c)].weights, fits[7][str(c)].weights, rtol=1e-6, atol=1e-8)
    assert not fits[1]["none"].weights.any()


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_penalty_search(spark, scale):
    std = cl._standardized(spark, data_dir(scale))
    rows = cl.svm_penalty_search(std).collect()
    assert [r.repeat for r in rows] == list(range(10))
    assert all(r.best_c in cl.PENALTIES for r in rows)
    assert np.mean([r.test_accuracy for r in rows]) >= 0.78
    single = {r.split: r for r in cl.linear_svm_fit(std).collect()}
    assert single["test"].accuracy >= 0.78
