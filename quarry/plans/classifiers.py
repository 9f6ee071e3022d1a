"""Classifier jobs on the molecule table and their model-selection studies.

Every job starts from ``prepared_molecules`` (and usually its standardized
form). Splits and folds are columns computed from seeded hashes of the
molecule id, so every study shares its splits across estimators, and a
whole grid (seeds, folds, penalties, kernel widths) is trained in one pass
per iteration by the multi-model trainers of ``operators.training``.
Nearest-neighbour studies run one blocked exact search for all their
splits or feature counts at once, using the search's group column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.hinge import hinge_many
from quarry.operators.neighbors import majority, neighbor_lists
from quarry.operators.splits import (
    before_key,
    kfold_assign,
    rank_keys,
    rank_keys_many,
    shuffle_key,
    split_from_keys,
    train_test_split,
)
from quarry.operators.training import (
    PerceptronSpec,
    SVMModel,
    SVMSpec,
    _cores,
    landmark_rows,
    nystrom_whitening,
    perceptron_many,
    shard_rows,
    svm_accuracy,
    svm_many,
)
from quarry.plans import molecules as mol
from quarry.session import cut_lineage, scratch_path

SEED = 0
PENALTIES = [0.0001, 0.001, 0.01, 0.1, 1.0, 10.0, 100.0]
C_GAMMA_GRID = [0.1, 1.0, 10.0, 100.0]
NEIGHBOR_COUNTS = [1, 3, 5, 10, 15, 20, 25, 30]
LEARNING_SIZES = [10, 20, 40, 80, 200, 400, 800]
NOISE_COUNTS = [0, 2, 4, 8, 16, 32]
PCA_SIZES = [1, 2, 5, 10, 20, 41]
# Landmark rows of the kernel approximation; a bounded sample of the training rows.
LANDMARKS = 256


# ------------------------------------------------------------------ helpers


def linear_accuracy(
    df: DataFrame,
    models: dict[str, tuple],
    features: str = "features",
    label: str = "y",
) -> DataFrame:
    """(model, grp, n, accuracy) for linear scorers, all in one pass.

    ``models`` maps a name to (weights, bias, center, scale, eval_col); the
    prediction is the sign of the score, and a score of 0 predicts 0.
    """
    fitted = {
        name: SVMModel(SVMSpec(name, "", center=center, scale=scale), np.append(w, b))
        for name, (w, b, center, scale, _) in models.items()
    }
    return svm_accuracy(df, fitted, {name: m[4] for name, m in models.items()}, features, label)


def _split_frame(acc: DataFrame, model: str) -> DataFrame:
    return (
        acc.filter(F.col("model") == model)
        .select(F.col("grp").alias("split"), "n", "accuracy")
        .orderBy(F.desc("split"))
    )


def kernel_widths(df: DataFrame, train_cols: Sequence[str | None], features: str = "features") -> list[float]:
    """gamma = 1 / (d * var) per training set, var over all its feature values (population).

    Every training set is summarised in the same aggregate pass.
    """
    total = F.aggregate(features, F.lit(0.0), lambda a, x: a + x)
    squares = F.aggregate(features, F.lit(0.0), lambda a, x: a + x * x)
    aggs = []
    for i, col in enumerate(train_cols):
        keep = F.lit(True) if col is None else F.col(col)
        aggs += [
            F.sum(F.when(keep, total)).alias(f"s{i}"),
            F.sum(F.when(keep, squares)).alias(f"q{i}"),
            F.sum(F.when(keep, F.size(features))).alias(f"n{i}"),
            F.max(F.when(keep, F.size(features))).alias(f"d{i}"),
        ]
    r = df.agg(*aggs).first()
    out = []
    for i in range(len(train_cols)):
        n = r[f"n{i}"] or 0
        mean = (r[f"s{i}"] or 0.0) / max(n, 1)
        var = (r[f"q{i}"] or 0.0) / max(n, 1) - mean * mean
        out.append(1.0 / (r[f"d{i}"] * var) if n and var > 0 else 1.0)
    return out


def kernel_width(df: DataFrame, train_col: str | None = None, features: str = "features") -> float:
    """gamma = 1 / (d * var), var over every training feature value (population)."""
    return kernel_widths(df, [train_col], features)[0]


def with_holdout(df: DataFrame, seed: int, test_size: float = 0.3, suffix: str = "") -> DataFrame:
    """Add split{suffix} ('train'/'test'), tr{suffix} (bool) and ord{suffix} (shuffle key)."""
    out = train_test_split(df, "mol_id", test_size, seed).withColumnRenamed("split", f"split{suffix}")
    return out.withColumn(f"tr{suffix}", F.col(f"split{suffix}") == "train").withColumn(
        f"ord{suffix}", shuffle_key(seed, "mol_id")
    )


def rbf_spec(
    data: DataFrame, name: str, train_col: str, c: float, gamma: float,
    landmarks: np.ndarray | None = None, seed: int = SEED,
) -> SVMSpec:
    """A radial-kernel fit through Nystrom features on landmarks drawn from its training rows."""
    if landmarks is None:
        landmarks = landmark_rows(data, train_col, LANDMARKS, seed)
    return SVMSpec(name, train_col, c, gamma, landmarks=landmarks, whiten=nystrom_whitening(landmarks, gamma))


def _standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    return mol.standardized(spark, data_dir)


# ------------------------------------------------------------ single fits


def perceptron_fit(std: DataFrame, seed: int = SEED) -> DataFrame:
    """Train/test accuracy of a bias-free perceptron on a 70/30 split."""
    data = cut_lineage(with_holdout(std, seed))
    sharded = shard_rows(data, "mol_id")
    w = perceptron_many(sharded, [PerceptronSpec("p", "tr", "ord")])["p"]
    acc = linear_accuracy(data, {"p": (w, 0.0, None, None, "split")})
    return _split_frame(acc, "p")


def linear_svm_fit(std: DataFrame, c: float = 1.0, seed: int = SEED) -> DataFrame:
    """Train/test accuracy of the hinge-loss linear classifier (C = 1) on a 70/30 split."""
    data = cut_lineage(with_holdout(std, seed))
    models = hinge_many(data, [SVMSpec("svm", "tr", c)])
    return _split_frame(svm_accuracy(data, models, {"svm": "split"}), "svm")


def rbf_svm_fit(std: DataFrame, c: float = 1.0, seed: int = SEED) -> DataFrame:
    """Radial-kernel classifier (random Fourier features) on a 70/30 split."""
    data = cut_lineage(with_holdout(std, seed))
    gamma = kernel_width(data, "tr")
    models = svm_many(data, [rbf_spec(data, "rbf", "tr", c, gamma, seed=seed)])
    return _split_frame(svm_accuracy(data, models, {"rbf": "split"}), "rbf")


# ------------------------------------------------------------- studies


def _multi_holdout(df: DataFrame, seeds: Sequence[int], test_size: float) -> DataFrame:
    """One exact split per seed, as split{seed}, tr{seed} and ord{seed} columns."""
    # A few numbers a row may arrive in one partition, which is too much hashing for one task.
    df = cut_lineage(df.repartition(_cores(df)))
    keys = rank_keys_many(df, "mol_id", seeds, lambda n: [math.ceil(n * test_size - 1e-12)])
    cols = []
    for s in seeds:
        n, k = keys[s]
        split = split_from_keys("mol_id", s, n, k, test_size)
        cols += [split.alias(f"split{s}"), (split == "train").alias(f"tr{s}"), shuffle_key(s, "mol_id").alias(f"ord{s}")]
    return cut_lineage(df.select("*", *cols))


def repeated_holdout(std: DataFrame, seeds: Sequence[int] = range(10)) -> DataFrame:
    """Mean and population deviation of test accuracy over shared 70/30 splits."""
    data = _multi_holdout(std, seeds, 0.3)
    sharded = shard_rows(data, "mol_id")
    pw = perceptron_many(sharded, [PerceptronSpec(f"p{s}", f"tr{s}", f"ord{s}") for s in seeds])
    p_acc = linear_accuracy(data, {f"p{s}": (pw[f"p{s}"], 0.0, None, None, f"split{s}") for s in seeds})
    widths = kernel_widths(data, [f"tr{s}" for s in seeds])
    specs = [rbf_spec(data, f"r{s}", f"tr{s}", 1.0, g, seed=s) for s, g in zip(seeds, widths)]
    r_acc = svm_accuracy(data, svm_many(data, specs), {f"r{s}": f"split{s}" for s in seeds})
    tests = p_acc.unionByName(r_acc).filter(F.col("grp") == "test").withColumn(
        "estimator", F.when(F.col("model").startswith("p"), "perceptron").otherwise("rbf_svm")
    )
    return tests.groupBy("estimator").agg(
        F.avg("accuracy").alias("mean_accuracy"), F.stddev_pop("accuracy").alias("std_accuracy")
    )


def learning_curve(std: DataFrame, seed: int = SEED, sizes: Sequence[int] = LEARNING_SIZES) -> DataFrame:
    """Perceptron test accuracy when trained on the first `size` shuffled training rows."""
    data = cut_lineage(with_holdout(std, seed))
    n_train, keys = rank_keys(data.filter("tr"), "mol_id", seed, list(sizes))
    used = [s for s in sizes if s <= n_train]
    for s in used:
        data = data.withColumn(f"in{s}", F.col("tr") & before_key("mol_id", seed, keys.get(s)))
    data = cut_lineage(data)
    # No fit reads more than the longest prefix.
    prefix = data.filter(f"in{max(used)}") if used else data
    w = perceptron_many(shard_rows(prefix, "mol_id"), [PerceptronSpec(str(s), f"in{s}", "ord") for s in used])
    acc = linear_accuracy(data, {str(s): (w[str(s)], 0.0, None, None, "split") for s in used})
    return acc.filter(F.col("grp") == "test").select(
        F.col("model").cast("int").alias("size"), "accuracy"
    ).orderBy("size")


def scaling_ablation(prepared: DataFrame, seeds: Sequence[int] = range(10)) -> DataFrame:
    """Mean perceptron test accuracy on raw and on split-standardized features (80/20)."""
    data = _multi_holdout(prepared, seeds, 0.2)
    specs, evals = [], {}
    for s in seeds:
        moments = sorted(mol.array_moments(data.filter(f"tr{s}"), "features", 0).collect())
        center = np.array([r.mean for r in moments])
        scale = np.array([r.std if r.std else 1.0 for r in moments])
        specs.append(PerceptronSpec(f"raw{s}", f"tr{s}", f"ord{s}"))
        specs.append(PerceptronSpec(f"std{s}", f"tr{s}", f"ord{s}", center, scale))
        evals[f"raw{s}"] = (None, None, f"split{s}")
        evals[f"std{s}"] = (center, scale, f"split{s}")
    w = perceptron_many(shard_rows(data, "mol_id"), specs)
    acc = linear_accuracy(
        data, {n: (w[n], 0.0, c, sc, e) for n, (c, sc, e) in evals.items()}
    )
    return (
        acc.filter(F.col("grp") == "test")
        .withColumn("variant", F.when(F.col("model").startswith("raw"), "raw").otherwise("standardized"))
        .groupBy("variant")
        .agg(F.avg("accuracy").alias("mean_accuracy"))
    )


def validation_splits(df: DataFrame, repeats: Sequence[int]) -> dict[int, F.Column]:
    """Per seed, a column that deals rows 70/15/15 to 'train', 'val' and 'test'."""

    def cuts(n):
        h = math.ceil(0.3 * n - 1e-12)
        return [math.ceil(0.5 * h), h]

    keys, out = rank_keys_many(df, "mol_id", repeats, cuts), {}
    for r in repeats:
        n, k = keys[r]
        n_test, h = cuts(n)
        test = F.lit(False) if n_test <= 0 else before_key("mol_id", r, k.get(n_test))
        held = F.lit(False) if h <= 0 else before_key("mol_id", r, k.get(h))
        out[r] = F.when(test, "test").when(held, "val").otherwise("train")
    return out


def svm_penalty_search(
    std: DataFrame, repeats: Sequence[int] = range(10), penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Choose the linear classifier's penalty C on validation rows and score the choice on test rows.

    One row per repeat, each with a 70/15/15 split of its own: ``best_c`` (the
    smallest on a tie), ``val_accuracy`` and ``test_accuracy``. All penalties of
    all repeats are fitted together on training rows alone.
    """
    splits = validation_splits(std, repeats)
    data = std.withColumns({f"split{r}": splits[r] for r in repeats})
    data = cut_lineage(data.withColumns({f"tr{r}": F.col(f"split{r}") == "train" for r in repeats}))
    specs = {f"{r}|{c}": SVMSpec(f"{r}|{c}", f"tr{r}", c) for r in repeats for c in penalties}
    models = hinge_many(data, list(specs.values()))
    scores = svm_accuracy(data, models, {name: f"split{name.split('|')[0]}" for name in specs})
    name = F.split("model", r"\|")
    return (
        scores.groupBy(name[0].cast("int").alias("repeat"), name[1].cast("double").alias("c"))
        .agg(
            F.max(F.when(F.col("grp") == "val", F.col("accuracy"))).alias("val_accuracy"),
            F.max(F.when(F.col("grp") == "test", F.col("accuracy"))).alias("test_accuracy"),
        )
        .groupBy("repeat")
        .agg(F.min_by(F.struct("c", "val_accuracy", "test_accuracy"), F.struct(-F.col("val_accuracy"), "c")).alias("b"))
        .select("repeat", F.col("b.c").alias("best_c"), "b.val_accuracy", "b.test_accuracy")
        .orderBy("repeat")
    )


def validation_search(std: DataFrame, repeats: Sequence[int] = range(10), ks=NEIGHBOR_COUNTS) -> DataFrame:
    """Pick k on validation rows and score it on test rows, per 70/15/15 split.

    One exact search finds, for every repeat, the largest k neighbours among that
    repeat's training rows; every smaller k reuses its leading neighbours.
    """
    splits = validation_splits(std, repeats)
    data = cut_lineage(std.withColumn("splits", F.array(*[splits[r] for r in repeats])))

    def repeats_where(test):
        found = F.transform("splits", lambda s, i: F.when(test(s), i))
        return data.withColumn("place", F.filter(found, lambda i: i.isNotNull()))

    nn = neighbor_lists(
        repeats_where(lambda s: s != "train"), repeats_where(lambda s: s == "train"), max(ks),
        query_id="mol_id", point_id="mol_id", carry=("y",), group="place",
    )
    votes = F.array(*[
        F.struct(F.lit(k).alias("k"), majority(F.slice("neighbors.y", 1, k)).alias("predicted")) for k in ks
    ])
    repeat = F.element_at(F.array(*[F.lit(r) for r in repeats]), F.col("place") + 1)
    scored = (
        nn.select("mol_id", "place", votes.alias("votes"))
        .join(data.select("mol_id", "y", "splits"), "mol_id")
        .select(repeat.alias("repeat"), F.col("splits")[F.col("place")].alias("split"), "y", F.inline("votes"))
    )
    acc = scored.groupBy("repeat", "split", "k").agg(
        F.avg((F.col("predicted") == F.col("y")).cast("double")).alias("accuracy")
    )
    val = acc.filter(F.col("split") == "val").groupBy("repeat").agg(
        F.max(F.struct("accuracy", (-F.col("k")).alias("neg"))).alias("b")
    ).select("repeat", (-F.col("b.neg")).alias("best_k"), F.col("b.accuracy").alias("val_accuracy"))
    test = acc.filter(F.col("split") == "test").select(
        "repeat", F.col("k").alias("best_k"), F.col("accuracy").alias("test_accuracy")
    )
    return val.join(test, ["repeat", "best_k"], "left").select(
        F.col("repeat").cast("int"), F.col("best_k").cast("int"), "val_accuracy", "test_accuracy"
    ).orderBy("repeat")


def noise_sweep(std: DataFrame, seed: int = SEED, counts: Sequence[int] = NOISE_COUNTS) -> DataFrame:
    """1-NN test accuracy with the first m of 32 normal noise features appended."""
    noisy = mol.add_noise_features(std, m=max(counts), dist="normal", seed=seed)
    data = cut_lineage(with_holdout(noisy, seed))
    queries = data.filter(~F.col("tr"))
    nn = neighbor_lists(
        queries, data.filter("tr"), 1, query_id="mol_id", point_id="mol_id", carry=("y",),
        widths=[mol.WIDTH + m for m in counts],
    )
    scored = nn.select((F.col("width") - mol.WIDTH).alias("n_noise"), "mol_id", F.col("neighbors.y")[0].alias("pred")).join(
        queries.select("mol_id", "y"), "mol_id"
    )
    return scored.groupBy("n_noise").agg(
        F.avg((F.col("pred") == F.col("y")).cast("double")).alias("accuracy")
    ).orderBy("n_noise")


def pca_sweep(std: DataFrame, seed: int = SEED, sizes: Sequence[int] = PCA_SIZES, neighbors: int = 5) -> DataFrame:
    """Test accuracy of 5-NN and a linear SVM on the first k principal components.

    Components are fitted on training rows only and applied to both sides.
    """
    data = cut_lineage(with_holdout(std, seed))
    means, comps = mol.pca_fit(data.filter("tr"), "features", None)
    projected = cut_lineage(mol.pca_transform(data, means, comps, "features", "pcs").drop("features"))
    sizes = [k for k in sizes if k <= len(comps)]
    queries = projected.filter(~F.col("tr"))
    nn = neighbor_lists(
        queries, projected.filter("tr"), neighbors, query_id="mol_id", point_id="mol_id", features="pcs",
        carry=("y",), widths=sizes,
    )
    votes = nn.select(F.col("width").alias("k"), "mol_id", majority(F.col("neighbors.y")).alias("predicted"))
    knn = votes.join(queries.select("mol_id", "y"), "mol_id").groupBy("k").agg(
        F.avg((F.col("predicted") == F.col("y")).cast("double")).alias("accuracy")
    ).select(F.lit("knn").alias("estimator"), "k", "accuracy")
    # Shorter rows are filled up with zeros, whose weights stay 0, so all sizes are fitted together.
    stacked = projected.withColumn("k", F.explode(F.array(*[F.lit(k) for k in sizes])))
    zeros = F.array_repeat(F.lit(0.0), F.lit(max(sizes)) - F.col("k"))
    even = stacked.withColumn("features", F.concat(F.slice("pcs", 1, F.col("k")), zeros)).drop("pcs").withColumns(
        {f"tr{k}": F.col("tr") & (F.col("k") == k) for k in sizes}
        | {f"of{k}": F.when(F.col("k") == k, F.col("split")) for k in sizes}
    )
    models = hinge_many(even, [SVMSpec(str(k), f"tr{k}") for k in sizes])
    linear = svm_accuracy(even, models, {str(k): f"of{k}" for k in sizes}).where("grp = 'test'")
    return knn.unionByName(
        linear.select(F.lit("linear_svm").alias("estimator"), F.col("model").cast("int").alias("k"), "accuracy")
    )


def _fold_specs(data: DataFrame, folds: Sequence[int], fold_col: str, grid, prefix: str):
    """One RBF spec per (fold, C, gamma): trained on rows outside the fold."""
    specs = []
    data = cut_lineage(
        data.select("*", *[(F.col(fold_col) != f).alias(f"{prefix}out{f}") for f in folds])
    )
    for f in folds:
        col = f"{prefix}out{f}"
        marks = landmark_rows(data, col, LANDMARKS, SEED)
        for c, g in grid:
            specs.append(rbf_spec(data, f"{prefix}{f}|{c}|{g}", col, c, g, landmarks=marks))
    return data, specs


def cross_val_score(std: DataFrame, k: int = 5, seed: int = SEED) -> DataFrame:
    """Accuracy on each of k shuffled folds of an RBF SVM trained on the others, and the mean."""
    data = kfold_assign(std, "mol_id", k, seed)
    specs = []
    for f in range(k):
        data = data.withColumn(f"out{f}", F.col("fold") != f)
    data = cut_lineage(data)
    widths = kernel_widths(data, [f"out{f}" for f in range(k)])
    for f in range(k):
        specs.append(rbf_spec(data, str(f), f"out{f}", 1.0, widths[f]))
    acc = svm_accuracy(data, svm_many(data, specs), {str(f): "fold" for f in range(k)})
    per_fold = acc.filter(F.col("model") == F.col("grp")).select(
        F.col("model").cast("int").alias("fold"), "accuracy"
    )
    mean = per_fold.agg(F.lit(-1).alias("fold"), F.avg("accuracy").alias("accuracy"))
    return per_fold.unionByName(mean).orderBy("fold")


def _grid_scores(data: DataFrame, fold_col: str, folds: Sequence[int], grid, prefix: str) -> tuple[DataFrame, list]:
    data, specs = _fold_specs(data, folds, fold_col, grid, prefix)
    data = cut_lineage(data)
    models = svm_many(data, specs)
    acc = svm_accuracy(data, models, {s.name: fold_col for s in specs})
    parts = F.split("model", r"\|")
    scored = acc.withColumn("f", F.substring(parts.getItem(0), len(prefix) + 1, 10)).filter(
        F.col("f") == F.col("grp")
    )
    means = scored.groupBy(
        parts.getItem(1).cast("double").alias("c"), parts.getItem(2).cast("double").alias("gamma")
    ).agg(F.avg("accuracy").alias("mean_score"))
    return means, means.collect()


def _best(rows) -> tuple[float, float]:
    top = sorted(rows, key=lambda r: (-r.mean_score, r.c, r.gamma))[0]
    return top.c, top.gamma


def save_svm(models: dict[str, SVMModel], path: str, spark: SparkSession) -> None:
    """Store fitted SVMs (weights and the feature map's parameters) as a small table."""
    rows = [
        (
            n, m.spec.c, m.spec.gamma,
            m.spec.landmarks.tolist() if m.spec.landmarks is not None else None,
            m.spec.whiten.tolist() if m.spec.whiten is not None else None,
            [float(v) for v in m.weights],
        )
        for n, m in models.items()
    ]
    spark.createDataFrame(
        rows,
        "name string, c double, gamma double, landmarks array<array<double>>, "
        "whiten array<array<double>>, weights array<double>",
    ).write.mode("errorifexists").parquet(path)


def grid_search_cv(
    std: DataFrame, k: int = 3, seed: int = SEED, grid_values=C_GAMMA_GRID, model_dir: str | None = None
) -> DataFrame:
    """Mean k-fold accuracy of every (C, gamma); the best pair is refitted on all rows and saved."""
    spark = std.sparkSession
    data = kfold_assign(std, "mol_id", k, seed)
    grid = [(c, g) for c in grid_values for g in grid_values]
    means, rows = _grid_scores(data, "fold", range(k), grid, "g")
    c_best, g_best = _best(rows)
    full = cut_lineage(data.withColumn("all", F.lit(True)))
    refit = svm_many(full, [rbf_spec(full, "best", "all", c_best, g_best)])
    save_svm(refit, model_dir or scratch_path(spark, "svm-model"), spark)
    return means.select(
        "c", "gamma", "mean_score",
        ((F.col("c") == c_best) & (F.col("gamma") == g_best)).alias("is_best"),
    ).orderBy("c", "gamma")


def nested_cv(
    std: DataFrame, outer: int = 5, inner: int = 3, seed: int = SEED, grid_values=C_GAMMA_GRID
) -> DataFrame:
    """Outer-fold accuracy of the grid-searched RBF SVM; each search sees only its training folds."""
    spark = std.sparkSession
    data = cut_lineage(kfold_assign(std, "mol_id", outer, seed).withColumnRenamed("fold", "outer"))
    grid = [(c, g) for c in grid_values for g in grid_values]
    chosen = []
    for f in range(outer):
        train = kfold_assign(data.filter(F.col("outer") != f), "mol_id", inner, seed + 1 + f)
        _, rows = _grid_scores(train, "fold", range(inner), grid, f"o{f}i")
        chosen.append((f, *_best(rows)))
    marked = data
    specs = []
    for f, c, g in chosen:
        marked = marked.withColumn(f"tr{f}", F.col("outer") != f)
    marked = cut_lineage(marked)
    for f, c, g in chosen:
        specs.append(rbf_spec(marked, str(f), f"tr{f}", c, g))
    acc = svm_accuracy(marked, svm_many(marked, specs), {str(f): "outer" for f in range(outer)})
    picked = spark.createDataFrame(chosen, "fold int, c double, gamma double")
    scores = acc.filter(F.col("model") == F.col("grp")).select(
        F.col("model").cast("int").alias("fold"), "accuracy"
    )
    return picked.join(scores, "fold").orderBy("fold")


# ---------------------------------------------------------- (spark, dir) jobs


def perceptron_fit_job(spark, data_dir):
    return perceptron_fit(_standardized(spark, data_dir))


def svm_penalty_search_job(spark, data_dir):
    return svm_penalty_search(_standardized(spark, data_dir))


def linear_svm_fit_job(spark, data_dir):
    return linear_svm_fit(_standardized(spark, data_dir))


def rbf_svm_fit_job(spark, data_dir):
    return rbf_svm_fit(_standardized(spark, data_dir))


def repeated_holdout_job(spark, data_dir):
    return repeated_holdout(_standardized(spark, data_dir))


def learning_curve_job(spark, data_dir):
    return learning_curve(_standardized(spark, data_dir))


def scaling_ablation_job(spark, data_dir):
    return scaling_ablation(mol.prepared(spark, data_dir))


def validation_search_job(spark, data_dir):
    return validation_search(_standardized(spark, data_dir))


def noise_sweep_job(spark, data_dir):
    return noise_sweep(_standardized(spark, data_dir))


def pca_sweep_job(spark, data_dir):
    return pca_sweep(_standardized(spark, data_dir))


def cross_val_score_job(spark, data_dir):
    return cross_val_score(_standardized(spark, data_dir))


def grid_search_cv_job(spark, data_dir):
    return grid_search_cv(_standardized(spark, data_dir))


def nested_cv_job(spark, data_dir):
    return nested_cv(_standardized(spark, data_dir))
