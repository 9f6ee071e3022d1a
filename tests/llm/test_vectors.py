"""Vector searches against brute force over small made-up vectors."""

import math

import numpy as np
import pytest

from quarry.llm.inner_products import coordinate_survivors, nearest_products_job, top_products
from quarry.llm.negatives import hard_negatives
from quarry.llm.vectors import integer_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, norm string"


def made_up_rows(n: int, seed: int) -> list[tuple]:
    """Vectors of very different lengths around a few directions, some of them equal."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 8))
    rows = []
    for i in range(n):
        spread = rng.choice([0.0, 0.02, 1.0])
        x = (centres[i % 6] + spread * rng.normal(size=8)) * rng.choice([0.1, 1.0, 5.0])
        rows.append((i, [float(v) for v in x.astype(np.float32)], int(rng.integers(0, 3)), "x", None))
    return rows


ODD_ROWS = [
    (900, None, 1, None, None),
    (901, [1.0, None, 0.0], 1, None, None),
    (902, [math.nan] * 8, 1, None, None),
    (903, [math.inf] + [0.0] * 7, 1, None, None),
    (None, [1.0] * 8, 1, None, None),
    (910, [0.0] * 8, 0, None, None),
    (920, [], 2, None, None),
    (930, [3.0, 1.0], 1, None, None),
    (940, [0.5] * 8, 1, None, None),
    (940, [0.5] * 8, 1, None, None),
    (950, [0.25] * 8, None, None, None),
]


def whole(rows: list[tuple], scale: int) -> dict[int, tuple[list[int], int]]:
    out = {}
    for key, x, label, *_ in rows:
        if key is not None and x is not None and all(v is not None and math.isfinite(v) for v in x):
            out[key] = ([math.floor(scale * v) for v in x] + [0] * (8 - len(x)), label)
    return out


def product(a: list[int], b: list[int]) -> int:
    return sum(x * y for x, y in zip(a, b, strict=True))


@pytest.mark.parametrize("k", [1, 10])
def test_top_products_equal_brute_force(spark, k):
    rows = made_up_rows(400, 1) + ODD_ROWS
    vectors = integer_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", 1024)
    from pyspark.sql import functions as F

    got = top_products(vectors.where(F.col("id") % 10 == 0), vectors, k).collect()
    v = {key: x for key, (x, _) in whole(rows, 1024).items()}
    expected = []
    for q in [key for key in v if key % 10 == 0]:
        best = sorted((-product(v[q], v[p]), p) for p in v if p != q)[:k]
        expected += [(q, rank, p, -s) for rank, (s, p) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_scores_beyond_exact_floats(spark):
    rows = [(i, [2e6 + i, 1e6 - i], 0, None, None) for i in range(40)]
    vectors = integer_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", 1024)
    v = {key: x[:2] for key, (x, _) in whole([(a, list(np.float32(b)), *c) for a, b, *c in rows], 1024).items()}
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_products(vectors, vectors, 2).collect()}
    for q in v:
        best = sorted((-product(v[q], v[p]), p) for p in v if p != q)[:2]
        assert [got[q, 1], got[q, 2]] == [(p, -s) for s, p in best]


def test_coordinates_rule_out_no_vector_near_enough():
    rng = np.random.default_rng(3)
    query = rng.normal(size=6)
    query /= np.linalg.norm(query)
    units = query + rng.choice([0.02, 0.2, 1.0], size=(3000, 1)) * rng.normal(size=(3000, 6))
    units /= np.linalg.norm(units, axis=1)[:, None]
    left = coordinate_survivors(query, units, 0.9)
    near = np.flatnonzero(units @ query >= 0.9)
    assert set(near) <= set(left) and len(left) < 2500


def expected_negatives(v: dict, every: int) -> list[tuple]:
    v = {key: x for key, x in v.items() if x[1] is not None}
    out = []
    for a in [key for key in v if key % every == 0]:
        ranked = sorted((-product(v[a][0], v[p][0]), p) for p in v if p != a)
        for score, p in [r for r in ranked if v[r[1]][1] == v[a][1]][:5]:
            fits = [
                (s, n) for s, n in ranked
                if v[n][1] != v[a][1] and 50 * -score <= 100 * -s <= 95 * -score
            ]
            out += [(a, p, rank, n, -score, -s) for rank, (s, n) in enumerate(fits[:3], 1)]
    return out


def test_hard_negatives_equal_brute_force(spark):
    from pyspark.sql import functions as F

    rows = made_up_rows(600, 2) + ODD_ROWS
    vectors = integer_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", 256, "label")
    got = hard_negatives(vectors.where(F.col("id") % 10 == 0), vectors).collect()
    assert sorted(tuple(r) for r in got) == sorted(expected_negatives(whole(rows, 256), 10))


def test_empty_tables_give_no_rows(spark, tmp_out):
    empty = spark.createDataFrame([], SCHEMA)
    vectors = integer_vectors(empty, "vec_id", "embedding", 256, "label")
    assert hard_negatives(vectors, vectors).collect() == []
    empty.write.parquet(f"{tmp_out}/embeddings.parquet")
    assert nearest_products_job(spark, tmp_out).collect() == []
