"""Molecule descriptor tables: cleaning, profiling, splitting, neighbours, projections.

``prepared_molecules`` is the training view every classifier reads: one row
per molecule (repeated rows are copies and collapse with a partial
aggregate), missing descriptors zeroed, and the label mapped to +1 / -1.
Per-position statistics are single-pass aggregates over array elements, so
the table is never exploded to one row per value. Small results (41 means
and deviations, a 41 x 41 covariance) are read on the driver and applied as
literal arrays inside native expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import dot, fill_nan, zero_count
from quarry.operators.joins import broadcast_if_small
from quarry.operators.linalg import centered_gram
from quarry.operators.neighbors import majority, nearest_neighbors, neighbor_lists
from quarry.operators.splits import (
    kfold_assign,
    kfold_rotations,
    train_test_split,
    train_val_test_split,
)
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

POSITIVE_LABEL = "RB"
KNOWN_LABELS = ["RB", "NRB"]
WIDTH = 41


def load_molecules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw molecule table of ``data_dir``."""
    return read_table(spark, data_dir, "molecules")


def binarize_label(label: str = "label", positive: str = POSITIVE_LABEL):
    """+1 when the label equals ``positive`` exactly, else -1 (NULL included)."""
    return F.when(F.col(label) == positive, 1).otherwise(-1).cast("int")


def prepared_molecules(molecules: DataFrame) -> DataFrame:
    """One row per molecule with labelled, zero-filled features."""
    return (
        molecules.filter(F.col("label").isNotNull())
        .dropDuplicates(["mol_id"])
        .select(
            "mol_id",
            fill_nan("descriptors").alias("features"),
            binarize_label().alias("y"),
        )
    )


def fill_missing(molecules: DataFrame) -> DataFrame:
    """Every NULL or NaN descriptor becomes 0.0; all rows kept."""
    return molecules.select("mol_id", fill_nan("descriptors").alias("descriptors"), "label")


def array_width(df: DataFrame, col: str) -> int:
    """Length of the longest array in ``col``."""
    return df.agg(F.max(F.size(col)).alias("w")).first().w or 0


def _array_shape(df: DataFrame, col: str):
    """(largest length, smallest length, whether any element is NULL or NaN), in one pass."""
    r = df.agg(
        F.max(F.size(col)).alias("hi"),
        F.min(F.size(col)).alias("lo"),
        F.max(F.exists(col, lambda x: x.isNull() | F.isnan(x)).cast("int")).alias("gaps"),
    ).first()
    return r.hi or 0, r.lo or 0, bool(r.gaps)


def array_moments(df: DataFrame, col: str, ddof: int = 0, width: int | None = None) -> DataFrame:
    """(pos, mean, std) of each array position in one aggregate pass.

    std = sqrt(sum of squared deviations / (n - ddof)); NULL when n <= ddof.
    Dense arrays (one length, no NULL or NaN) go through MLlib's vector
    summarizer, one typed aggregate; others through one aggregate of
    per-position expressions that skip missing elements.
    """
    spark = df.sparkSession
    hi, lo, gaps = _array_shape(df, col)
    if width is None:
        width = hi
    if hi == lo == width and width > 0 and not gaps:
        from pyspark.ml.functions import array_to_vector
        from pyspark.ml.stat import Summarizer

        s = df.select(
            Summarizer.metrics("mean", "variance", "count").summary(array_to_vector(col)).alias("s")
        ).first().s
        n = int(s["count"])
        rows = []
        for i in range(width):
            var_pop = float(s["variance"][i]) * (n - 1) / n if n > 1 else 0.0
            std = (var_pop * n / (n - ddof)) ** 0.5 if n > ddof else None
            rows.append((i, float(s["mean"][i]), std))
        return spark.createDataFrame(rows, "pos int, mean double, std double")
    aggs = []
    for i in range(width):
        v = F.get(F.col(col), i)
        v = F.when(~F.isnan(v), v)
        aggs += [F.avg(v).alias(f"m{i}"), F.var_pop(v).alias(f"v{i}"), F.count(v).alias(f"n{i}")]
    row = df.agg(*aggs)
    items = []
    for i in range(width):
        n = F.col(f"n{i}")
        std = F.when(n > ddof, F.sqrt(F.col(f"v{i}") * n / (n - ddof)))
        items.append(F.struct(F.lit(i).alias("pos"), F.col(f"m{i}").alias("mean"), std.alias("std")))
    return row.select(F.explode(F.array(*items)).alias("r")).select("r.pos", "r.mean", "r.std")


def standardize_features(
    df: DataFrame, col: str = "features", fit_on: DataFrame | None = None, ddof: int = 0
) -> DataFrame:
    """Z-score each position with moments of ``fit_on`` (default ``df``); std 0 -> 1."""
    moments = sorted(array_moments(fit_on if fit_on is not None else df, col, ddof).collect())
    means = F.array(*[F.lit(float(r.mean or 0.0)) for r in moments])
    stds = F.array(*[F.lit(float(r.std) if r.std else 1.0) for r in moments])
    z = F.transform(
        F.col(col),
        lambda x, i: (x - F.element_at(means, i + 1)) / F.element_at(stds, i + 1),
    )
    return df.withColumn(col, z)


def zero_counts_by_column(molecules: DataFrame, col: str = "descriptors") -> DataFrame:
    """(pos, n_zero): rows whose value at pos equals 0, in one aggregate pass."""
    width = array_width(molecules, col)
    row = molecules.agg(
        *[F.count_if(F.get(F.col(col), i) == 0).alias(f"z{i}") for i in range(width)]
    )
    items = [F.struct(F.lit(i).alias("pos"), F.col(f"z{i}").alias("n_zero")) for i in range(width)]
    return row.select(F.explode(F.array(*items)).alias("r")).select("r.pos", "r.n_zero")


def zero_count_per_row(molecules: DataFrame) -> DataFrame:
    """Exact zeros among each row's descriptors (NULL and NaN are not zero)."""
    return molecules.select("mol_id", zero_count("descriptors").alias("n_zero"))


def drop_sparse_columns(molecules: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Keep positions whose share of zeros is strictly below ``threshold``."""
    n = molecules.count()
    counts = sorted(zero_counts_by_column(molecules).collect())
    keep = [r.pos for r in counts if n == 0 or r.n_zero / n < threshold]
    kept = F.array(*[F.get(F.col("descriptors"), i) for i in keep]) if keep else F.array().cast(
        "array<double>"
    )
    return molecules.select("mol_id", kept.alias("descriptors"), "label")


def validate_dataset(molecules: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row of checks: counts, width, missing values and label set."""
    missing = F.exists("descriptors", lambda x: x.isNull() | F.isnan(x))
    label_ok = F.coalesce(F.col("label").isin(KNOWN_LABELS), F.lit(False))
    return molecules.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("mol_id").alias("n_distinct"),
        F.coalesce(F.bool_and(F.size("descriptors") == width), F.lit(True)).alias("width_ok"),
        F.coalesce(F.bool_and(~missing), F.lit(True)).alias("no_missing"),
        F.coalesce(F.bool_and(label_ok), F.lit(True)).alias("labels_ok"),
    )


def pca_fit(df: DataFrame, col: str = "features", k: int | None = None):
    """Means and the leading unit eigenvectors of the population covariance.

    Each component is signed so its entry of largest magnitude is positive.
    The covariance comes from the distributed centred Gram matrix.
    """
    width = array_width(df, col)
    names = [f"_f{i}" for i in range(width)]
    flat = df.select(*[F.get(F.col(col), i).alias(n) for i, n in enumerate(names)], F.lit(0.0).alias("_t"))
    stats = centered_gram(flat, names, "_t")
    cov = stats.gram / max(stats.n, 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")
    comps = vecs[:, order].T
    for j in range(len(comps)):
        big = np.argmax(np.abs(comps[j]))
        if comps[j][big] < 0:
            comps[j] = -comps[j]
    return stats.means, comps[: (k or width)]


def pca_transform(df: DataFrame, means, comps, col: str = "features", out: str = "pcs") -> DataFrame:
    """Dot products of the centred rows with each component."""
    mean_arr = F.array(*[F.lit(float(m)) for m in means])
    centred = F.transform(F.col(col), lambda x, i: x - F.element_at(mean_arr, i + 1))
    pcs = F.array(
        *[dot(centred, F.array(*[F.lit(float(v)) for v in comp])) for comp in comps]
    )
    return df.withColumn(out, pcs)


def pca_project(prepared: DataFrame, k: int = 5) -> DataFrame:
    """Each molecule projected on the k leading principal components of all rows."""
    means, comps = pca_fit(prepared, "features", k)
    return pca_transform(prepared, means, comps).select("mol_id", "pcs", "y")


def uniform_draw(seed: int, id_col: str, pos, salt: int):
    """A value in (0, 1) from a hash of (seed, id, position, salt)."""
    h = F.xxhash64(F.lit(seed), F.col(id_col), pos, F.lit(salt))
    return (F.shiftrightunsigned(h, 11).cast("double") + 0.5) / F.lit(float(2**53))


def add_noise_features(
    df: DataFrame, m: int = 8, dist: str = "normal", seed: int = 0,
    id_col: str = "mol_id", col: str = "features", sd: float = 0.5,
) -> DataFrame:
    """Append m noise values per row, N(0, sd^2) or U[0, 1), repeatable per (seed, id)."""
    if m <= 0:
        return df

    def draw(i):
        u1 = uniform_draw(seed, id_col, i, 1)
        if dist == "uniform":
            return u1 - F.lit(0.5) / F.lit(float(2**53))
        u2 = uniform_draw(seed, id_col, i, 2)
        return F.lit(sd) * F.sqrt(-2.0 * F.log(u1)) * F.cos(F.lit(2 * np.pi) * u2)

    noise = F.transform(F.sequence(F.lit(0), F.lit(m - 1)), draw)
    return df.withColumn(col, F.concat(F.col(col), noise))


def knn_predictions(standardized: DataFrame, k: int = 5) -> DataFrame:
    """Leave-one-out k-NN vote for every molecule: (mol_id, y, predicted)."""
    std = cut_lineage(standardized)
    lists = neighbor_lists(
        std, std, k, query_id="mol_id", point_id="mol_id", exclude_same_id=True, carry=("y",)
    )
    votes = lists.filter(F.size("neighbors") > 0).select("mol_id", majority(F.col("neighbors.y")).alias("predicted"))
    return std.select("mol_id", "y").join(votes, "mol_id")


def confusion_matrix(pred: DataFrame, actual: str = "y", predicted: str = "predicted") -> DataFrame:
    """Percentage of each true class given each label, over the true classes.

    The class grid is built from the distinct true classes (a bounded set)
    and left-joined to the counts, so empty cells appear as 0.
    """
    pred = cut_lineage(pred.select(actual, predicted))
    counts = pred.groupBy(actual, predicted).agg(F.count(F.lit(1)).alias("c"))
    totals = pred.groupBy(actual).agg(F.count(F.lit(1)).alias("t"))
    classes = [r[0] for r in pred.select(actual).distinct().collect()]
    grid_rows = [(a, p) for a in classes for p in classes]
    spark = pred.sparkSession
    grid = spark.createDataFrame(grid_rows, "actual int, predicted int")
    joined = (
        grid.join(counts.withColumnRenamed(actual, "actual").withColumnRenamed(predicted, "predicted"),
                  ["actual", "predicted"], "left")
        .join(broadcast_if_small(totals.withColumnRenamed(actual, "actual")), "actual")
    )
    return joined.select(
        "actual", "predicted",
        (F.lit(100.0) * F.coalesce("c", F.lit(0)) / F.col("t")).alias("pct"),
    )


# ---------------------------------------------------------- (spark, dir) jobs


def prepared(spark, data_dir):
    """The prepared training view of the molecules in ``data_dir``."""
    return prepared_molecules(load_molecules(spark, data_dir))


def standardized(spark, data_dir):
    """The prepared molecules with every position z-scored (population deviation)."""
    return standardize_features(prepared(spark, data_dir))


def prepared_molecules_job(spark, data_dir):
    return prepared(spark, data_dir)


def binarize_label_job(spark, data_dir):
    m = load_molecules(spark, data_dir)
    return m.select("mol_id", binarize_label().alias("y"))


def fill_missing_job(spark, data_dir):
    return fill_missing(load_molecules(spark, data_dir))


def column_moments_job(spark, data_dir):
    return array_moments(prepared(spark, data_dir), "features", ddof=0)


def standardize_job(spark, data_dir):
    return standardized(spark, data_dir)


def zero_counts_by_column_job(spark, data_dir):
    return zero_counts_by_column(load_molecules(spark, data_dir))


def zero_count_per_row_job(spark, data_dir):
    return zero_count_per_row(load_molecules(spark, data_dir))


def drop_sparse_columns_job(spark, data_dir):
    return drop_sparse_columns(load_molecules(spark, data_dir))


def validate_dataset_job(spark, data_dir):
    return validate_dataset(load_molecules(spark, data_dir))


def train_test_split_job(spark, data_dir):
    return train_test_split(prepared(spark, data_dir), "mol_id", 0.3, seed=42).select(
        "mol_id", "split"
    )


def train_val_test_split_job(spark, data_dir):
    return train_val_test_split(prepared(spark, data_dir), "mol_id", seed=42).select(
        "mol_id", "split"
    )


def kfold_assign_job(spark, data_dir):
    return kfold_assign(prepared(spark, data_dir), "mol_id", 5, seed=42).select("mol_id", "fold")


def kfold_rotations_job(spark, data_dir):
    folds = kfold_assign(prepared(spark, data_dir), "mol_id", 5, seed=42).select("mol_id", "fold")
    return kfold_rotations(folds, 5).select("mol_id", "val_fold", "test_fold", "role")


def nearest_molecules_job(spark, data_dir):
    s = cut_lineage(standardized(spark, data_dir))
    return nearest_neighbors(
        s, s, 3, query_id="mol_id", point_id="mol_id", exclude_same_id=True
    )


def knn_classify_job(spark, data_dir):
    return knn_predictions(standardized(spark, data_dir), 5)


def knn_confusion_matrix_job(spark, data_dir):
    return confusion_matrix(knn_predictions(standardized(spark, data_dir), 5))


def pca_project_job(spark, data_dir):
    return pca_project(prepared(spark, data_dir), 5)


def add_noise_features_job(spark, data_dir):
    return add_noise_features(prepared(spark, data_dir), m=8, dist="normal", seed=42)


# ------------------------------------------------- DuckDB statements of the reports

_FILLED = "list_transform(descriptors, lambda x: CASE WHEN x IS NULL OR isnan(x) THEN 0.0 ELSE x END)"

PREPARED_MOLECULES_SQL = f"""
SELECT mol_id, {_FILLED} AS features, CASE WHEN label = 'RB' THEN 1 ELSE -1 END::INTEGER AS y
FROM (SELECT DISTINCT ON (mol_id) * FROM molecules WHERE label IS NOT NULL)
"""

BINARIZE_LABEL_SQL = """
SELECT mol_id, CASE WHEN label = 'RB' THEN 1 ELSE -1 END::INTEGER AS y FROM molecules
"""

FILL_MISSING_SQL = f"SELECT mol_id, {_FILLED} AS descriptors, label FROM molecules"

ZERO_COUNT_PER_ROW_SQL = """
SELECT mol_id, len(list_filter(descriptors, lambda x: x = 0))::INTEGER AS n_zero FROM molecules
"""

ZERO_COUNTS_BY_COLUMN_SQL = """
WITH w AS (SELECT max(len(descriptors)) AS w FROM molecules),
p AS (SELECT range::INTEGER AS pos FROM range(0, (SELECT w FROM w)))
SELECT p.pos, count(m.mol_id) FILTER (WHERE m.descriptors[p.pos + 1] = 0) AS n_zero
FROM p, molecules m GROUP BY p.pos
"""

COLUMN_MOMENTS_SQL = f"""
WITH f AS ({PREPARED_MOLECULES_SQL}),
u AS (SELECT unnest(range(0, len(features)))::INTEGER AS pos, unnest(features) AS v FROM f)
SELECT pos, avg(v) AS mean, stddev_pop(v) AS std FROM u GROUP BY pos
"""

VALIDATE_DATASET_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT mol_id) AS n_distinct,
  bool_and(len(descriptors) = 41) AS width_ok,
  bool_and(len(list_filter(descriptors, lambda x: x IS NULL OR isnan(x))) = 0) AS no_missing,
  bool_and(coalesce(label IN ('RB', 'NRB'), false)) AS labels_ok
FROM molecules
"""

STANDARDIZE_SQL = f"""
WITH f AS ({PREPARED_MOLECULES_SQL}),
u AS (SELECT mol_id, y, unnest(range(0, len(features)))::INTEGER AS pos, unnest(features) AS v FROM f),
s AS (SELECT pos, avg(v) AS m, stddev_pop(v) AS sd FROM u GROUP BY pos)
SELECT u.mol_id, list((u.v - s.m) / CASE WHEN s.sd > 0 THEN s.sd ELSE 1 END ORDER BY u.pos) AS features, any_value(u.y) AS y
FROM u JOIN s ON s.pos = u.pos GROUP BY u.mol_id
"""

DROP_SPARSE_COLUMNS_SQL = """
WITH n AS (SELECT count(*) AS n FROM molecules),
p AS (SELECT range::INTEGER AS pos FROM range(0, (SELECT max(len(descriptors)) FROM molecules))),
z AS (SELECT p.pos, count(m.mol_id) FILTER (WHERE m.descriptors[p.pos + 1] = 0) AS nz
      FROM p, molecules m GROUP BY p.pos),
k AS (SELECT list(pos + 1 ORDER BY pos) AS keep FROM z, n WHERE nz / n.n < 0.9)
SELECT mol_id, list_transform(k.keep, lambda i: descriptors[i]) AS descriptors, label FROM molecules, k
"""

NEAREST_MOLECULES_SQL = f"""
WITH s AS ({STANDARDIZE_SQL}),
d AS (SELECT a.mol_id, b.mol_id AS neighbor_id, b.y AS ny, list_distance(a.features, b.features) AS distance
      FROM s a JOIN s b ON a.mol_id <> b.mol_id),
r AS (SELECT *, row_number() OVER (PARTITION BY mol_id ORDER BY distance, neighbor_id)::INTEGER AS rank FROM d)
SELECT mol_id, neighbor_id, distance, rank FROM r WHERE rank <= 3
"""

KNN_CLASSIFY_SQL = f"""
WITH s AS ({STANDARDIZE_SQL}),
d AS (SELECT a.mol_id, b.y AS ny, row_number() OVER (PARTITION BY a.mol_id
        ORDER BY list_distance(a.features, b.features), b.mol_id) AS rank
      FROM s a JOIN s b ON a.mol_id <> b.mol_id),
v AS (SELECT mol_id, ny, count(*) AS votes FROM d WHERE rank <= 5 GROUP BY mol_id, ny),
p AS (SELECT mol_id, ny AS predicted, row_number() OVER (PARTITION BY mol_id ORDER BY votes DESC, ny) AS r FROM v)
SELECT s.mol_id, s.y, p.predicted::INTEGER AS predicted FROM s JOIN p ON p.mol_id = s.mol_id AND p.r = 1
"""

KNN_CONFUSION_MATRIX_SQL = f"""
WITH k AS ({KNN_CLASSIFY_SQL}),
c AS (SELECT DISTINCT y FROM k),
g AS (SELECT a.y AS actual, b.y AS predicted FROM c a, c b),
n AS (SELECT y, predicted, count(*) AS cnt FROM k GROUP BY y, predicted),
t AS (SELECT y, count(*) AS tot FROM k GROUP BY y)
SELECT g.actual, g.predicted, 100.0 * coalesce(n.cnt, 0) / t.tot AS pct
FROM g JOIN t ON t.y = g.actual LEFT JOIN n ON n.y = g.actual AND n.predicted = g.predicted
"""

# Seeded shuffle order: the first 12 hex digits of md5('<seed>:<mol_id>'), ties by id.
_RANKED = f"""
WITH f AS ({PREPARED_MOLECULES_SQL}),
r AS (SELECT mol_id, row_number() OVER (
        ORDER BY ('0x' || substr(md5('42:' || mol_id::VARCHAR), 1, 12))::BIGINT, mol_id) - 1 AS rk,
      count(*) OVER () AS n FROM f)
"""

TRAIN_TEST_SPLIT_SQL = _RANKED + """
SELECT mol_id, CASE WHEN rk < ceil(n * 3 / 10) THEN 'test' ELSE 'train' END AS split FROM r
"""

TRAIN_VAL_TEST_SPLIT_SQL = _RANKED + """
, h AS (SELECT *, ceil(n * 3 / 10) AS held FROM r)
SELECT mol_id, CASE WHEN rk < ceil(held / 2) THEN 'test' WHEN rk < held THEN 'val' ELSE 'train' END AS split
FROM h
"""

KFOLD_ASSIGN_SQL = _RANKED + """
, s AS (SELECT *, round_even(n / 5, 0) AS size FROM r)
SELECT mol_id, (CASE WHEN size = 0 THEN 4 ELSE least(floor(rk / size), 4) END)::INTEGER AS fold FROM s
"""

KFOLD_ROTATIONS_SQL = "WITH k AS (" + KFOLD_ASSIGN_SQL + """),
p AS (SELECT a.range::INTEGER AS val_fold, b.range::INTEGER AS test_fold FROM range(5) a, range(5) b WHERE a.range <> b.range)
SELECT k.mol_id, p.val_fold, p.test_fold,
  CASE WHEN k.fold = p.val_fold THEN 'val' WHEN k.fold = p.test_fold THEN 'test' ELSE 'train' END AS role
FROM k, p
"""
