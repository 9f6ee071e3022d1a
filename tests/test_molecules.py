import math

import numpy as np
import pytest

from conftest import data_dir
from oracle import assert_matches
from quarry.operators import splits
from quarry.plans import molecules as mo

SQL_CASES = [
    (mo.prepared_molecules_job, mo.PREPARED_MOLECULES_SQL),
    (mo.binarize_label_job, mo.BINARIZE_LABEL_SQL),
    (mo.fill_missing_job, mo.FILL_MISSING_SQL),
    (mo.zero_count_per_row_job, mo.ZERO_COUNT_PER_ROW_SQL),
    (mo.zero_counts_by_column_job, mo.ZERO_COUNTS_BY_COLUMN_SQL),
    (mo.column_moments_job, mo.COLUMN_MOMENTS_SQL),
    (mo.validate_dataset_job, mo.VALIDATE_DATASET_SQL),
    (mo.standardize_job, mo.STANDARDIZE_SQL),
    (mo.drop_sparse_columns_job, mo.DROP_SPARSE_COLUMNS_SQL),
    (mo.nearest_molecules_job, mo.NEAREST_MOLECULES_SQL),
    (mo.knn_classify_job, mo.KNN_CLASSIFY_SQL),
    (mo.knn_confusion_matrix_job, mo.KNN_CONFUSION_MATRIX_SQL),
    (mo.train_test_split_job, mo.TRAIN_TEST_SPLIT_SQL),
    (mo.train_val_test_split_job, mo.TRAIN_VAL_TEST_SPLIT_SQL),
    (mo.kfold_assign_job, mo.KFOLD_ASSIGN_SQL),
    (mo.kfold_rotations_job, mo.KFOLD_ROTATIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_molecule_reports_match_sql(spark, scale, job, sql):
    d = data_dir(scale)
    assert_matches(job(spark, d), d, sql)


M = [[2.0, 0.0, 3.0, 0.0], [0.0, 0.0, 1.0, 5.0], [0.0, 0.0, 0.0, 6.0]]


def _matrix(spark, rows):
    return spark.createDataFrame(
        [(i, r, "RB") for i, r in enumerate(rows)], "mol_id long, descriptors array<double>, label string"
    )


def test_zero_counts_and_sparse_columns_known_cases(spark):
    m = _matrix(spark, M)
    assert [r.n_zero for r in sorted(mo.zero_counts_by_column(m).collect())] == [2, 3, 1, 1]
    assert [r.n_zero for r in sorted(mo.zero_count_per_row(m).collect())] == [2, 2, 3]
    kept = [r.descriptors for r in sorted(mo.drop_sparse_columns(m).collect())]
    assert kept == [[2.0, 3.0, 0.0], [0.0, 1.0, 5.0], [0.0, 0.0, 6.0]]
    m2 = _matrix(spark, [[2.0, 1.0, 3.0, 0.0]] + M[1:])
    assert [r.descriptors for r in sorted(mo.drop_sparse_columns(m2).collect())] == [
        [2.0, 1.0, 3.0, 0.0]
    ] + M[1:]


def test_fill_missing_known_case(spark):
    rows = [[2.0, 1.0, float("nan"), 4.0], [5.0, None, 7.0, 8.0], [9.0, 10.0, 11.0, 12.0]]
    out = [r.descriptors for r in sorted(mo.fill_missing(_matrix(spark, rows)).collect())]
    assert out == [[2.0, 1.0, 0.0, 4.0], [5.0, 0.0, 7.0, 8.0], [9.0, 10.0, 11.0, 12.0]]


def test_standardize_has_zero_mean_unit_deviation(spark):
    s = mo.standardized(spark, data_dir("sf0.01")).collect()
    x = np.array([r.features for r in s])
    sd = x.std(axis=0)
    assert np.allclose(x.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(sd[sd > 1e-12], 1, atol=1e-9)


def test_split_sizes_and_stability(spark):
    p = mo.prepared(spark, data_dir("sf0.01"))
    n = p.count()
    a = {r.mol_id: r.split for r in splits.train_test_split(p, "mol_id", 0.3, seed=7).collect()}
    b = {
        r.mol_id: r.split
        for r in splits.train_test_split(p.repartition(5), "mol_id", 0.3, seed=7).collect()
    }
    c = {r.mol_id: r.split for r in splits.train_test_split(p, "mol_id", 0.3, seed=8).collect()}
    assert a == b and a != c
    assert sum(v == "test" for v in a.values()) == math.ceil(0.3 * n)
    three = [r.split for r in splits.train_val_test_split(p, "mol_id", seed=1).collect()]
    h = math.ceil(0.3 * n)
    assert three.count("test") == math.ceil(0.5 * h) and three.count("val") == h - math.ceil(0.5 * h)


def test_kfold_sizes_and_rotations(spark):
    ten = spark.range(10).withColumnRenamed("id", "mol_id")
    sizes = sorted(
        r["count"] for r in splits.kfold_assign(ten, "mol_id", 4, seed=3).groupBy("fold").count().collect()
    )
    assert sizes == [2, 2, 2, 4]
    six = spark.range(6).withColumnRenamed("id", "mol_id")
    folds = splits.kfold_assign(six, "mol_id", 3, seed=0)
    rot = splits.kfold_rotations(folds, 3)
    assert rot.count() == 6 * 6
    per = rot.groupBy("val_fold", "test_fold", "role").count().collect()
    assert all(r["count"] == 2 for r in per)


def test_pca_matches_numpy(spark):
    p = mo.prepared(spark, data_dir("sf0.01"))
    rows = sorted(mo.pca_project(p, 3).collect())
    base = sorted(p.collect())
    x = np.array([r.features for r in base])
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc.T, bias=True))
    comps = vecs[:, np.argsort(-vals)].T[:3]
    for j in range(3):
        if comps[j][np.argmax(np.abs(comps[j]))] < 0:
            comps[j] = -comps[j]
    want = xc @ comps.T
    got = np.array([r.pcs for r in rows])
    assert np.allclose(got, want, atol=1e-6)
    assert np.allclose(got.mean(axis=0), 0, atol=1e-8)


@pytest.mark.parametrize("dist,mean,sd", [("normal", 0.0, 0.5), ("uniform", 0.5, 0.2887)])
def test_noise_features_moments_and_repeatability(spark, dist, mean, sd):
    p = mo.prepared(spark, data_dir("sf0.01"))
    a = mo.add_noise_features(p, m=8, dist=dist, seed=3)
    b = mo.add_noise_features(p.repartition(7), m=8, dist=dist, seed=3)
    ra = {r.mol_id: r.features for r in a.collect()}
    rb = {r.mol_id: r.features for r in b.collect()}
    assert ra == rb
    base = {r.mol_id: r.features for r in p.collect()}
    noise = np.array([v[41:] for v in ra.values()]).ravel()
    assert all(v[:41] == base[k] for k, v in ra.items())
    assert abs(noise.mean() - mean) < 0.05 and abs(noise.std() - sd) < 0.1 * sd


@pytest.mark.parametrize("n,k,sizing,want", [
    (10, 4, "rounded", [2, 2, 2, 4]),
    (10, 4, "spread", [3, 3, 2, 2]),
    (2, 5, "rounded", [0, 0, 0, 0, 2]),
    (7, 3, "spread", [3, 2, 2]),
])
def test_fold_sizings(spark, n, k, sizing, want):
    rows = spark.range(n).withColumnRenamed("id", "mol_id")
    counts = {r.fold: r["count"] for r in splits.kfold_assign(rows, "mol_id", k, 5, sizing).groupBy("fold").count().collect()}
    assert [counts.get(f, 0) for f in range(k)] == want


def test_rank_keys_refine_large_buckets(spark, monkeypatch):
    rows = spark.range(3000).withColumnRenamed("id", "mol_id")
    n, plain = splits.rank_keys(rows, "mol_id", 4, [1, 1500, 2999])
    many = splits.rank_keys_many(rows, "mol_id", [4], [1, 1500, 2999])[4][1]
    monkeypatch.setattr(splits, "RANK_BUCKET_BITS", 2)
    monkeypatch.setattr(splits, "BUCKET_READ_LIMIT", 5)
    _, refined = splits.rank_keys(rows, "mol_id", 4, [1, 1500, 2999])
    refined_many = splits.rank_keys_many(rows, "mol_id", [4], [1, 1500, 2999])[4][1]
    assert n == 3000 and plain == refined == many == refined_many
