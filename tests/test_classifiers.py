import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from quarry.operators.training import (
    PerceptronSpec,
    SVMSpec,
    perceptron_many,
    shard_rows,
    svm_many,
)
from quarry.plans import classifiers as cl
from quarry.plans import molecules as mol


def _toy(spark, n=120, d=4, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    y = np.where(x @ np.arange(1, d + 1) + 0.3 * rng.normal(size=n) > 0, 1, -1)
    rows = [(i, x[i].tolist(), int(y[i]), True, int(rng.integers(1 << 40))) for i in range(n)]
    df = spark.createDataFrame(rows, "mol_id long, features array<double>, y int, tr boolean, ord long")
    return df, x, y, np.array([r[4] for r in rows])


def test_one_shard_perceptron_is_sequential(spark):
    df, x, y, order = _toy(spark)
    got = perceptron_many(shard_rows(df, "mol_id"), [PerceptronSpec("p", "tr", "ord")], max_passes=7)["p"]
    w = np.zeros(x.shape[1])
    for _ in range(7):
        changed = 0
        for i in np.argsort(order, kind="stable"):
            if y[i] * (x[i] @ w) <= 0:
                w += 0.2 * y[i] * x[i]
                changed += 1
        if changed == 0:
            break
    assert np.allclose(got, w)


def test_many_shards_mix_weights(spark):
    df, x, y, _ = _toy(spark, n=200)
    sharded = shard_rows(df, "mol_id", rows_per_shard=50)
    assert sharded.select("_shard").distinct().count() > 1
    w = perceptron_many(sharded, [PerceptronSpec("p", "tr", "ord")], max_passes=20)["p"]
    assert ((np.sign(x @ w) == y).mean()) > 0.8


def test_newton_svm_reaches_minimum(spark):
    df, x, y, _ = _toy(spark, n=80, d=2)
    model = svm_many(df, [SVMSpec("lin", "tr", c=1.0)])["lin"]

    def objective(v):
        s = np.maximum(0, 1 - y * (x @ v[:2] + v[2]))
        return 0.5 * v[:2] @ v[:2] + (s * s).sum()

    best = objective(model.weights)
    rng = np.random.default_rng(0)
    for _ in range(200):
        probe = model.weights + rng.normal(scale=0.05, size=3)
        assert objective(probe) >= best - 1e-9


@pytest.fixture(scope="module")
def std(spark):
    return mol.standardized(spark, data_dir("sf0.01"))


def test_single_fits_report_both_splits(std):
    for job in (cl.perceptron_fit, cl.linear_svm_fit, cl.rbf_svm_fit):
        rows = {r.split: r for r in job(std).collect()}
        assert set(rows) == {"train", "test"}
        assert rows["test"].n == int(np.ceil(0.3 * std.count()))
        assert 0.5 < rows["train"].accuracy <= 1.0


def test_validation_search_uses_training_neighbours_only(std):
    rows = cl.validation_search(std, repeats=range(2)).collect()
    assert [r.repeat for r in rows] == [0, 1]
    assert all(r.best_k in cl.NEIGHBOR_COUNTS and r.test_accuracy is not None for r in rows)


def test_grid_and_nested_cv_shapes(std, tmp_out):
    grid = cl.grid_search_cv(std, grid_values=[1.0, 10.0], model_dir=tmp_out + "/model").collect()
    assert len(grid) == 4 and sum(r.is_best for r in grid) == 1
    best = max(grid, key=lambda r: (r.mean_score, -r.c, -r.gamma))
    assert best.is_best
    saved = std.sparkSession.read.parquet(tmp_out + "/model").collect()
    assert len(saved) == 1 and len(saved[0].weights) == len(saved[0].whiten[0]) + 1
    nested = cl.nested_cv(std, grid_values=[1.0, 10.0]).collect()
    assert [r.fold for r in nested] == [0, 1, 2, 3, 4]


def test_studies_shapes(std, spark):
    assert [r.size for r in cl.learning_curve(std).collect()] == [10, 20, 40, 80, 200]
    assert [r.n_noise for r in cl.noise_sweep(std).collect()] == cl.NOISE_COUNTS
    assert {r.variant for r in cl.scaling_ablation(mol.prepared(spark, data_dir("sf0.01")), seeds=range(2)).collect()} == {
        "raw", "standardized"
    }
    cv = {r.fold: r.accuracy for r in cl.cross_val_score(std).collect()}
    assert sorted(cv) == [-1, 0, 1, 2, 3, 4]
    assert cv[-1] == pytest.approx(np.mean([cv[f] for f in range(5)]))
    sweep = cl.pca_sweep(std, sizes=[1, 5]).collect()
    assert sorted((r.estimator, r.k) for r in sweep) == [("knn", 1), ("knn", 5), ("linear_svm", 1), ("linear_svm", 5)]
    rh = {r.estimator for r in cl.repeated_holdout(std, seeds=range(2)).collect()}
    assert rh == {"perceptron", "rbf_svm"}


def test_subsampled_hessian_reaches_the_same_minimum(spark):
    df, x, y, _ = _toy(spark, n=400, d=3)
    exact = svm_many(df, [SVMSpec("a", "tr", c=1.0)])["a"].weights
    sampled = svm_many(df, [SVMSpec("a", "tr", c=1.0)], hessian_rows=120, max_iter=60)["a"].weights
    assert np.allclose(exact, sampled, rtol=1e-4, atol=1e-6)


def test_kernel_fit_on_sampled_hessian_reaches_the_same_minimum(spark):
    from quarry.operators.training import nystrom_whitening

    df, x, y, _ = _toy(spark, n=400, d=3)
    spec = SVMSpec("k", "tr", c=1.0, gamma=0.3, landmarks=x[:8], whiten=nystrom_whitening(x[:8], 0.3))
    exact = svm_many(df, [spec])["k"]
    sampled = svm_many(df, [spec], hessian_rows=200, max_iter=60)["k"]
    assert np.allclose(exact.decision(x), sampled.decision(x), rtol=1e-3, atol=1e-4)


def test_packed_rows_hold_every_value(spark, monkeypatch):
    from quarry.operators import training

    monkeypatch.setattr(training, "BLOCK_ROWS", 3)
    rows = [(i, [i + 0.5, -1.0], None if i == 4 else i % 2 == 0) for i in range(10)]
    packed = training.PackedRows(spark.createDataFrame(rows, "id long, x array<double>, even boolean"), 2)
    cells = [tuple(r.asDict().values()) for r in packed.frame.collect()]
    got = [
        (int(i), list(x), bool(e))
        for ids, xs, even in cells
        for i, x, e in zip(np.frombuffer(ids, "int64"), np.frombuffer(xs).reshape(-1, 2), np.frombuffer(even, "bool"))
    ]
    assert sorted(got) == [(i, x, bool(even)) for i, x, even in rows]


def test_specs_sharing_a_training_column_fit_independently(spark):
    df, x, y, _ = _toy(spark, n=120, d=3)
    specs = [SVMSpec(f"s{c}", "tr", c=c) for c in (0.1, 1.0, 10.0)]
    together = svm_many(df, specs)
    for s in specs:
        alone = svm_many(df, [s])[s.name].weights
        assert np.allclose(together[s.name].weights, alone, rtol=1e-9, atol=1e-12)


def test_trainers_accept_specs_without_rows(spark):
    df, x, y, _ = _toy(spark, n=30, d=2)
    df = df.withColumn("none", F.lit(False))
    from quarry.operators.training import LMSSpec, lms_many

    w = perceptron_many(shard_rows(df, "mol_id"), [PerceptronSpec("p", "none", "ord")])["p"]
    assert not w.any()
    m = svm_many(df, [SVMSpec("s", "none")])["s"]
    assert not m.weights.any()
    t = df.withColumn("t", F.lit(1.0))
    fit = lms_many(shard_rows(t, "mol_id"), [LMSSpec("l", "none", 0.1)], "features", "t", "ord", 3)
    assert not fit["l"][3].any()


def test_shards_that_advance_together_equal_passes_one_by_one(spark):
    import pandas as pd

    from quarry.operators.training import _mixed_passes, _perceptron_passes

    rng = np.random.default_rng(5)
    x, shard = rng.normal(size=(90, 4)), np.sort(rng.integers(0, 3, 90))
    y, order = np.sign(x[:, 0] + rng.normal(size=90)), rng.permutation(90)
    pdf = pd.DataFrame({"features": list(x), "y": y, "_shard": shard, "ord": order, "tr": order % 4 > 0})
    center, scale, start = np.full(4, 0.5), np.full(4, 2.0), rng.normal(size=4)
    specs = [PerceptronSpec("raw", "tr", "ord"), PerceptronSpec("std", "tr", "ord", center, scale)]
    got = _mixed_passes(pdf, specs, {"raw": start, "std": start}, "features", "y", 0.2).set_index("model")["v"]
    for name, rows in {"raw": x, "std": (x - center) / scale}.items():
        total = np.zeros(6)
        for s in range(3):
            mine = np.flatnonzero((shard == s) & (order % 4 > 0))
            mine = mine[np.argsort(order[mine])]
            w, updates = _perceptron_passes(rows[mine], y[mine], start.copy(), 0.2, 1)
            total += np.concatenate([[1, updates], w])
        assert np.allclose(got[name], total)


def test_shared_splits_are_dealt_over_all_cores(spark):
    # Distinct short rows fit one partition, but every split hashes each of them.
    rows = spark.range(2000).withColumnRenamed("id", "mol_id").dropDuplicates(["mol_id"])
    data = cl._multi_holdout(rows, [3, 4], 0.3)
    parts = data.groupBy(F.spark_partition_id()).count().count()
    assert parts == min(2000, spark.sparkContext.defaultParallelism)
    assert data.where("tr3").count() == data.where("tr4").count() == 1400
