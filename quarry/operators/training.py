"""Distributed fitting loops that train many model configurations at once.

Rows stay on the executors. Each iteration is one Spark job: a
``mapInPandas`` pass computes, for every configuration, its share of the
update (weights after a local pass, or loss, gradient and Hessian sums) with
NumPy on Arrow batches; Spark sums the shares per configuration; the driver
receives only parameter-sized vectors and takes the step. Carrying every
configuration in the same pass (splits, folds, penalties, shapes) means a
grid costs one scan per iteration, not one per configuration.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import arrow_tasks, cut_lineage

# Rows per shard for mini-batch networks. One shard reproduces the sequential
# algorithm exactly; more shards mix weights every epoch.
ROWS_PER_SHARD = 200_000
# The same for perceptrons, whose shards advance together, row by row.
PERCEPTRON_ROWS = 10_000
SUM_CHUNK = 4096
# Rows that one packed block holds.
BLOCK_ROWS = 4096
# Visits of all perceptrons of a task whose rows are gathered and scaled at once.
VISIT_BLOCK = 32
# Steps after which a sampled Hessian is measured again.
HESSIAN_STEPS = 5
# Above this many rows, Newton fits estimate the Hessian from a row sample.
HESSIAN_ROWS = 200_000


def sum_vectors_by_key(partials: DataFrame, key: str, col: str = "v") -> dict:
    """Position-wise sums of equal-length array columns, per key.

    Vectors are cut into chunks; each (key, chunk) group holds one chunk per
    input row (one per partition), summed in the JVM. Returns key -> array.
    """
    nchunks = F.ceil(F.size(col) / SUM_CHUNK).cast("int")
    pieces = partials.select(
        key,
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), nchunks - 1),
                lambda c: F.slice(col, c * SUM_CHUNK + 1, SUM_CHUNK),
            )
        ).alias("c", "piece"),
    )
    lst = F.collect_list("piece")
    summed = pieces.groupBy(key, "c").agg(
        F.aggregate(
            F.slice(lst, 2, F.size(lst)),
            F.element_at(lst, 1),
            lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b),
        ).alias("piece")
    )
    out: dict = {}
    for r in summed.collect():
        out.setdefault(r[key], {})[r.c] = np.asarray(r.piece, dtype="float64")
    return {k: np.concatenate([v[c] for c in sorted(v)]) for k, v in out.items()}


def gathered_sums(partials: DataFrame) -> dict[str, np.ndarray]:
    """Sums of ``v`` per ``model``, added up on the driver without a shuffle.

    For rows in at most one part per core: every pass of a fit waits for its sums,
    and the driver gets no more than a vector per core and model.
    """
    sums: dict[str, np.ndarray] = {}
    for batch in partials.toArrow().to_batches():
        for name, v in zip(batch.column("model").to_pylist(), batch.column("v")):
            sums[name] = sums.get(name, 0.0) + v.values.to_numpy()
    return sums


def _cores(df: DataFrame) -> int:
    """Tasks that the session runs at once."""
    try:
        return df.sparkSession.sparkContext.defaultParallelism
    except Exception:
        return 8


def shard_rows(df: DataFrame, id_col: str, rows_per_shard: int = PERCEPTRON_ROWS) -> DataFrame:
    """Place rows in hash shards, each whole in one partition, and checkpoint them.

    Iterations then scan the checkpoint without any shuffle.
    """
    n = df.count()
    shards = max(1, math.ceil(n / rows_per_shard))
    sharded = df.withColumn("_shard", F.pmod(F.xxhash64(id_col), F.lit(shards)).cast("int"))
    return cut_lineage(sharded.repartitionByRange(min(shards, _cores(df)), "_shard"))


def spread_specs(df: DataFrame, n_specs: int) -> tuple[DataFrame, int]:
    """Copy a small input into G groups, one task each, to train specs in parallel.

    Adds ``_grp``; spec i belongs to group i % G. G is at most the default
    parallelism and the spec count. Only used for inputs small enough to be
    one shard or task, whose copies are bounded by that size.
    """
    groups = max(1, min(n_specs, _cores(df)))
    if groups == 1:
        return df.withColumn("_grp", F.lit(0)), 1
    copied = df.withColumn("_grp", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    return copied.repartition(groups, "_grp"), groups


class PackedRows:
    """Rows written once as blocks of numbers, for fits that read them in every iteration.

    A block is one row of ``frame`` with a binary per column, which tasks read
    without converting single values. Columns hold numbers, booleans (a missing one
    is false) or equally long arrays of numbers. Rows stay in their partitions
    unless ``parts`` asks for that many even ones.
    """

    def __init__(self, df: DataFrame, parts: int | None = None):
        self.kinds = {}
        for f in df.schema.fields:
            whole = isinstance(f.dataType, (T.IntegerType, T.LongType))
            kind = "bool" if isinstance(f.dataType, T.BooleanType) else "int64" if whole else "float64"
            self.kinds[f.name] = kind, isinstance(f.dataType, T.ArrayType)
        kinds = self.kinds

        def pack(batches):
            for batch in batches:
                for at in range(0, batch.num_rows, BLOCK_ROWS):
                    cells = []
                    for name, (kind, lists) in kinds.items():
                        column = batch.column(name).slice(at, BLOCK_ROWS)
                        column = column.flatten() if lists else column.fill_null(False) if kind == "bool" else column
                        cells.append(pa.array([column.to_numpy(zero_copy_only=False).astype(kind).tobytes()], pa.binary()))
                    yield pa.RecordBatch.from_arrays(cells, list(kinds))

        blocks = arrow_tasks(df).mapInArrow(pack, ", ".join(f"`{name}` binary" for name in kinds))
        self.frame = cut_lineage(blocks.repartition(parts) if parts else blocks)


def read_blocks(batches, kinds: dict):
    """The blocks of ``PackedRows`` as dictionaries of NumPy arrays; plain columns added later stay single values."""
    for batch in batches:
        for i in range(batch.num_rows):
            block = {}
            for name in batch.schema.names:
                value = batch.column(name)[i]
                block[name] = np.frombuffer(value.as_buffer(), kinds[name][0]) if name in kinds else value.as_py()
            n = next(len(block[name]) for name, (_, lists) in kinds.items() if not lists)
            yield {k: v.reshape(n, -1) if k in kinds and kinds[k][1] else v for k, v in block.items()}


def _model_batch(sums: dict[str, np.ndarray]) -> pa.RecordBatch:
    """A row (``model``, ``v``) per entry."""
    vectors = pa.array([np.asarray(v, dtype="float64") for v in sums.values()], pa.list_(pa.float64()))
    return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), vectors], ["model", "v"])


def array_width(df: DataFrame, col: str) -> int:
    """Length of the longest array in ``col`` (0 for an empty frame)."""
    return df.agg(F.max(F.size(col)).alias("w")).first().w or 0


def _matrix(series: pd.Series | np.ndarray) -> np.ndarray:
    if isinstance(series, np.ndarray):
        return series
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.stack(series.to_numpy()).astype("float64")


# ---------------------------------------------------------------- perceptron


@dataclass
class PerceptronSpec:
    """One perceptron fit: rows where ``train_col`` is true, visited by ``order_col``."""

    name: str
    train_col: str
    order_col: str
    center: np.ndarray | None = None
    scale: np.ndarray | None = None


def perceptron_many(
    sharded: DataFrame,
    specs: Sequence[PerceptronSpec],
    features: str = "features",
    label: str = "y",
    lr: float = 0.2,
    max_passes: int = 101,
) -> dict[str, np.ndarray]:
    """Perceptron without bias: on y (w.x) <= 0 add lr * y * x; stop after a clean pass.

    Each shard runs one ordered pass per epoch from the mixed weights; the
    new weights are the mean over shards (iterative parameter mixing). A
    configuration stops once an epoch makes no update in any shard.
    """
    cols = sorted({features, label, "_shard", *[s.train_col for s in specs], *[s.order_col for s in specs]})
    data = sharded.select(*cols)
    width = array_width(data, features)
    weights = {s.name: np.zeros(width) for s in specs}
    active = {s.name for s in specs}
    by_name = {s.name: s for s in specs}
    # With one shard, mixing is the identity: every epoch runs in one task,
    # and the specs are spread over parallel tasks.
    single = sharded.select("_shard").distinct().count() <= 1
    passes_per_job = max_passes if single else 1
    if single:
        data, groups = spread_specs(data, len(specs))
        if groups > 1:
            data = cut_lineage(data)
    else:
        packed, groups = PackedRows(data), 1
        kinds = packed.kinds
    group_of = {s.name: i % groups for i, s in enumerate(specs)}
    done = 0
    while active and done < max_passes:
        current = {n: weights[n] for n in active}
        passes = min(passes_per_job, max_passes - done)

        def epoch(batches, current=current, passes=passes):
            frames = [b for b in batches]
            if not frames:
                return
            pdf = pd.concat(frames, ignore_index=True)
            if not len(pdf):
                return
            for (shard, grp), g in pdf.groupby(["_shard", "_grp"]):
                x_all = _matrix(g[features])
                y_all = g[label].to_numpy(dtype="float64")
                for name, w0 in current.items():
                    if group_of[name] != grp:
                        continue
                    spec = by_name[name]
                    mask = g[spec.train_col].to_numpy(dtype=bool)
                    if not mask.any():
                        continue
                    x = x_all[mask]
                    if spec.center is not None:
                        x = (x - spec.center) / spec.scale
                    y = y_all[mask]
                    order = np.argsort(g[spec.order_col].to_numpy()[mask], kind="stable")
                    w, updates = _perceptron_passes(x[order], y[order], w0.copy(), lr, passes)
                    yield pd.DataFrame({"model": [name], "v": [np.concatenate([[1.0, updates], w])]})

        def mixed_epoch(batches, current=current):
            blocks = list(read_blocks(batches, kinds))
            if blocks:
                rows = {name: np.concatenate([b[name] for b in blocks]) for name in kinds}
                found = _mixed_passes(rows, [by_name[n] for n in current], current, features, label, lr)
                yield _model_batch(dict(zip(found["model"], found["v"])))

        if single:
            partials = arrow_tasks(data).mapInPandas(epoch, "model string, v array<double>")
        else:
            partials = arrow_tasks(packed.frame).mapInArrow(mixed_epoch, "model string, v array<double>")
        sums = gathered_sums(partials)
        for name, v in sums.items():
            shards, updates = v[0], v[1]
            weights[name] = v[2:] / shards
            if updates == 0:
                active.discard(name)
        done += passes
    return weights


def _mixed_passes(rows, specs, weights: dict, features: str, label: str, lr: float) -> pd.DataFrame:
    """One ordered pass of every spec over each of a task's shards; per spec, the sums over the shards.

    ``rows`` maps column names to their values. All (spec, shard) pairs visit their
    first row together, then their second, and so on, each with weights of its own.
    """
    width, n = len(next(iter(weights.values()))), len(rows[label])
    x = np.vstack([_matrix(rows[features]).reshape(n, -1), np.zeros((1, width))])
    y = np.append(np.asarray(rows[label], dtype="float64"), 0.0)
    shard, lanes, owner, dealt = np.asarray(rows["_shard"]), [], [], {}
    for i, spec in enumerate(specs):
        key = spec.train_col, spec.order_col
        if key not in dealt:
            own = np.flatnonzero(np.asarray(rows[spec.train_col], dtype=bool))
            own = own[np.lexsort((np.asarray(rows[spec.order_col])[own], shard[own]))]
            dealt[key] = np.split(own, np.flatnonzero(np.diff(shard[own])) + 1) if len(own) else []
        lanes += dealt[key]
        owner += [i] * len(dealt[key])
    if not lanes:
        return pd.DataFrame({"model": [], "v": []})
    # Shorter shards end on the added row, which changes nothing.
    visits = np.full((max(map(len, lanes)), len(lanes)), n)
    for lane, own in enumerate(lanes):
        visits[: len(own), lane] = own
    scaled = any(s.center is not None for s in specs)
    center = np.array([np.zeros(width) if specs[i].center is None else specs[i].center for i in owner])
    scale = np.array([np.ones(width) if specs[i].center is None else specs[i].scale for i in owner])
    w = np.array([weights[specs[i].name] for i in owner])
    updates = np.zeros(len(lanes))
    for begin in range(0, len(visits), VISIT_BLOCK):
        visited = visits[begin : begin + VISIT_BLOCK]
        pulls, sides = x.take(visited, axis=0), y[visited]
        if scaled:
            pulls -= center
            pulls /= scale
        pulls *= sides[:, :, None]
        # A label of 0 is on no side and never wrong.
        for pull, limit in zip(pulls, np.where(sides == 0, -1.0, 0.0)):
            wrong = (np.einsum("ij,ij->i", pull, w) <= limit).nonzero()[0]
            if len(wrong):
                w[wrong] = w.take(wrong, axis=0) + lr * pull.take(wrong, axis=0)
                updates[wrong] += 1
    sums = np.zeros((len(specs), 2 + width))
    np.add.at(sums, owner, np.hstack([np.ones((len(lanes), 1)), updates[:, None], w]))
    used = sorted(set(owner))
    return pd.DataFrame({"model": [specs[i].name for i in used], "v": [sums[i] for i in used]})


def _perceptron_passes(x: np.ndarray, y: np.ndarray, w: np.ndarray, lr: float, passes: int, block: int = 32):
    """Sequential perceptron passes over ordered rows; returns weights and last-pass updates.

    Margins are checked a block at a time; the first mistaken row of a block
    is updated and checking resumes right after it, which is exactly the
    row-by-row algorithm.
    """
    n = len(x)
    updates = 0
    for _ in range(passes):
        updates = 0
        i = 0
        while i < n:
            j = min(i + block, n)
            bad = np.flatnonzero(y[i:j] * (x[i:j] @ w) <= 0)
            if len(bad) == 0:
                i = j
                continue
            k = i + int(bad[0])
            w += lr * y[k] * x[k]
            updates += 1
            i = k + 1
        if updates == 0:
            break
    return w, updates


# ------------------------------------------------------ kernel-approximated SVM


@dataclass
class SVMSpec:
    """One soft-margin fit on rows where ``train_col`` is true.

    With ``landmarks`` and ``whiten`` the inputs are first mapped to the
    Nystrom features of the radial kernel (Williams and Seeger, 2001):
    ``k(x, L) @ whiten``; otherwise the model is linear in the inputs.
    """

    name: str
    train_col: str
    c: float = 1.0
    gamma: float | None = None
    center: np.ndarray | None = None
    scale: np.ndarray | None = None
    landmarks: np.ndarray | None = None
    whiten: np.ndarray | None = None

    @property
    def width(self) -> int | None:
        return None if self.whiten is None else self.whiten.shape[1]


@dataclass
class SVMModel:
    spec: SVMSpec
    weights: np.ndarray  # last entry is the bias

    def decision(self, x: np.ndarray) -> np.ndarray:
        return _lift(x, self.spec) @ self.weights


def rbf_kernel(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    """exp(-gamma |a_i - b_j|^2) for all pairs of rows of a and b."""
    d2 = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2.0 * a @ b.T
    return np.exp(-gamma * np.maximum(d2, 0.0))


def nystrom_whitening(landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """K(L, L)^(-1/2) restricted to its numerically non-zero spectrum."""
    vals, vecs = np.linalg.eigh(rbf_kernel(landmarks, landmarks, gamma))
    keep = vals > 1e-10 * max(vals.max(), 1e-300)
    return vecs[:, keep] / np.sqrt(vals[keep])


def landmark_rows(
    df: DataFrame, train_col: str, m: int, seed: int, id_col: str = "mol_id", features: str = "features"
) -> np.ndarray:
    """The m training rows first in seeded hash order: a bounded, repeatable sample."""
    from quarry.operators.splits import shuffle_key

    rows = (
        df.filter(F.col(train_col))
        .select(shuffle_key(seed, id_col).alias("_h"), id_col, features)
        .orderBy("_h", id_col)
        .limit(m)
        .collect()
    )
    return np.array([r[features] for r in rows], dtype="float64")


def _similarities(x: np.ndarray, spec: SVMSpec) -> np.ndarray:
    """Kernel values with the landmarks, or the inputs of a linear model; the last column is 1."""
    if spec.center is not None:
        x = (x - spec.center) / spec.scale
    k = x if spec.landmarks is None else rbf_kernel(x, spec.landmarks, spec.gamma)
    return np.hstack([k, np.ones((len(k), 1))])


def _whitened(k: np.ndarray, spec: SVMSpec) -> np.ndarray:
    """``k`` times the whitening, with its last column kept."""
    return k if spec.whiten is None else np.hstack([k[:, :-1] @ spec.whiten, k[:, -1:]])


def _lift(x: np.ndarray, spec: SVMSpec) -> np.ndarray:
    return _whitened(_similarities(x, spec), spec)


def _unwhitened(w: np.ndarray, spec: SVMSpec) -> np.ndarray:
    """Weights of the similarities that score as ``w`` scores the whitened ones."""
    return w if spec.whiten is None else np.append(spec.whiten @ w[:-1], w[-1])


def _feature_map(spec: SVMSpec) -> tuple:
    """Equal for specs that map rows to the same features."""
    return id(spec.landmarks), spec.gamma or 0.0, id(spec.center), id(spec.scale)


def svm_many(
    df: DataFrame,
    specs: Sequence[SVMSpec],
    features: str = "features",
    label: str = "y",
    max_iter: int = 30,
    tol: float = 1e-7,
    hessian_rows: int = HESSIAN_ROWS,
    seed: int = 0,
) -> dict[str, SVMModel]:
    """Squared-hinge soft-margin SVMs by Newton's method, all specs per pass.

    Minimises 0.5 |w|^2 + C * sum max(0, 1 - y (w.z + b))^2 with the bias
    unpenalised (Keerthi and DeCoste, 2005). Each pass returns, per spec,
    the loss and gradient sums over its active rows; a step that raises the
    objective is halved. Up to ``hessian_rows`` rows the Hessian is summed
    in the same pass. Beyond it, the fit starts from the minimum over a tenth of
    that many random rows, and the Hessian is estimated from a random sample of about
    ``hessian_rows`` rows, once in a few steps (subsampled Newton). Every partition of
    the full data then returns only d numbers per spec, while loss and gradient
    stay exact. Several tasks read the sample; each sums the Hessians of some specs.
    """
    cols = sorted({features, label, *[s.train_col for s in specs]})
    n_rows = df.count()
    sampled = n_rows > hessian_rows
    groups = max(1, min(len(specs), _cores(df)))
    start: dict[str, SVMModel] = {}
    if sampled:
        packed = PackedRows(df.select(*cols), _cores(df))
        sample = cut_lineage(df.select(*cols).filter(F.rand(seed) < hessian_rows / n_rows).coalesce(1))
        h_scale = n_rows / max(1, sample.count())
        few = cut_lineage(sample.filter(F.rand(seed + 1) < 0.1))
        share = n_rows / max(1, few.count())
        start = svm_many(few, [replace(s, c=s.c * share) for s in specs], features, label, max_iter, 1e-4, n_rows)
        shared = PackedRows(sample)
    else:
        packed = shared = PackedRows(df.select(*cols).coalesce(1))
        h_scale = 1.0
    copies = [shared.frame.withColumn("_grp", F.lit(g)) for g in range(groups)]
    hdata, kinds = reduce(DataFrame.union, copies), packed.kinds
    data = packed.frame if sampled else hdata
    width = array_width(df, features)
    dims = {s.name: (s.width or width) + 1 for s in specs}
    by_name = {s.name: s for s in specs}
    group_of = {s.name: i % groups for i, s in enumerate(specs)}
    w = {s.name: start[s.name].weights if start else np.zeros(dims[s.name]) for s in specs}
    curves: dict[str, np.ndarray] = {}
    prev: dict[str, tuple[np.ndarray, float, np.ndarray]] = {}
    active = set(by_name)

    def pass_sums(frame: DataFrame, current: dict, parts: str) -> dict:
        """Per spec sums: 'g' gives [loss, gradient], 'h' gives [Hessian], 'gh' both."""

        def stats(batches):
            acc: dict[str, np.ndarray] = {}
            order = sorted(current, key=lambda n: (by_name[n].train_col, _feature_map(by_name[n])))
            # A gradient needs no whitened rows: the weights are turned instead.
            flat = {n: _unwhitened(current[n], by_name[n]) for n in order} if parts == "g" else current
            for rows in read_blocks(batches, kinds):
                x, y, lifted, z = rows[features], rows[label], None, None
                for name in order:
                    spec = by_name[name]
                    if rows.get("_grp", group_of[name]) != group_of[name]:
                        continue
                    key = spec.train_col, _feature_map(spec)
                    if key != lifted:
                        mask = rows[spec.train_col]
                        lifted, ym = key, y[mask]
                        z = _similarities(x[mask], spec) if parts == "g" else _lift(x[mask], spec)
                    if not len(ym):
                        continue
                    slack = 1.0 - ym * (z @ flat[name])
                    on = slack > 0
                    pieces = []
                    if "g" in parts:
                        pull = np.where(on, ym * slack, 0.0)
                        pieces += [[spec.c * float(pull @ pull)], -2.0 * spec.c * (pull @ z)]
                    if "h" in parts:
                        za = z[on]
                        pieces.append((2.0 * spec.c * (za.T @ za)).ravel())
                    v = np.concatenate(pieces)
                    if name in acc:
                        acc[name] += v
                    else:
                        acc[name] = v
            if parts == "g":
                acc = {n: np.append(v[:1], _whitened(v[None, 1:], by_name[n])[0]) for n, v in acc.items()}
            yield _model_batch(acc)

        return gathered_sums(arrow_tasks(frame).mapInArrow(stats, "model string, v array<double>"))

    for step_no in range(max_iter):
        if not active:
            break
        current = {n: w[n] for n in active}
        sums = pass_sums(data, current, "g" if sampled else "gh")
        if sampled and step_no % HESSIAN_STEPS == 0:
            curves = pass_sums(hdata, current, "h")
        for name in list(active):
            d = dims[name]
            v = sums.get(name, np.zeros(1 + d + (0 if sampled else d * d)))
            h = curves.get(name, np.zeros(d * d)) * h_scale if sampled else v[d + 1 :]
            reg = np.ones(d)
            reg[-1] = 0.0
            wv = w[name]
            obj = 0.5 * float((reg * wv) @ wv) + v[0]
            grad = reg * wv + v[1 : d + 1]
            hess = np.diag(reg) + h.reshape(d, d)
            if name in prev and obj > prev[name][1] * (1 + 1e-12):
                base, base_obj, step = prev[name]
                step = step / 2
                prev[name] = (base, base_obj, step)
                w[name] = base + step
                if np.linalg.norm(step) <= tol * (1 + np.linalg.norm(base)):
                    w[name] = base
                    active.discard(name)
                continue
            step = np.linalg.solve(hess + 1e-10 * np.eye(d), -grad)
            prev[name] = (wv, obj, step)
            w[name] = wv + step
            if np.linalg.norm(step) <= tol * (1 + np.linalg.norm(wv)):
                active.discard(name)
    return {n: SVMModel(by_name[n], w[n]) for n in by_name}


def svm_accuracy(
    df: DataFrame,
    models: dict[str, SVMModel],
    eval_cols: dict[str, str],
    features: str = "features",
    label: str = "y",
) -> DataFrame:
    """Per (model, group of its eval column): n and accuracy of sign(decision) == y."""
    cols = sorted({features, label, *eval_cols.values()})

    def score(batches):
        acc: dict[tuple[str, str], list[float]] = {}
        for pdf in batches:
            x = _matrix(pdf[features])
            if len(x) == 0:
                continue
            y = pdf[label].to_numpy(dtype="float64")
            lifted, z = None, None
            for name, model in sorted(models.items(), key=lambda m: _feature_map(m[1].spec)):
                if _feature_map(model.spec) != lifted:
                    lifted, z = _feature_map(model.spec), _lift(x, model.spec)
                groups = pdf[eval_cols[name]].astype(str).to_numpy()
                correct = np.sign(z @ model.weights) == y
                for gval in np.unique(groups):
                    m = groups == gval
                    a = acc.setdefault((name, gval), [0.0, 0.0])
                    a[0] += m.sum()
                    a[1] += correct[m].sum()
        yield pd.DataFrame(
            [(k[0], k[1], v[0], v[1]) for k, v in acc.items()],
            columns=["model", "grp", "n", "correct"],
        )

    parts = arrow_tasks(df.select(*cols)).mapInPandas(score, "model string, grp string, n double, correct double")
    return parts.groupBy("model", "grp").agg(
        F.sum("n").cast("long").alias("n"), (F.sum("correct") / F.sum("n")).alias("accuracy")
    )



# ------------------------------------------------------- online least squares


@dataclass
class LMSSpec:
    """Per-row least-mean-squares fit: w += lr * x (t - x.w), bias first."""

    name: str
    train_col: str
    lr: float


#: Ranges of the visiting order; None leaves their number to the session's shuffle setting.
ORDER_RANGES: int | None = None
#: Maps that one task puts together; more are put together in rounds.
MAPS_PER_TASK = 256


def _compose(maps: np.ndarray, width: int) -> np.ndarray:
    """One affine map ``[A | B]`` that does what the rows of ``maps`` do one after the other."""
    out = np.hstack([np.eye(width), np.zeros((width, maps.shape[1] // width - width))])
    for m in maps.reshape(len(maps), width, -1):
        out = m[:, :width] @ out
        out[:, width:] += m[:, width:]
    return out.ravel()


def lms_many(
    rows: DataFrame,
    specs: Sequence[LMSSpec],
    inputs: str,
    target: str,
    order_col: str,
    epochs: int,
    snapshots: Sequence[int] = (),
) -> dict[str, dict[int, np.ndarray]]:
    """Stochastic gradient descent for linear regression, row by row in ``order_col``.

    Weights start at zero; a constant 1 is prepended to the inputs. ``target`` is
    a number or an array of numbers, one output each. Returns, per spec, the
    weights after each epoch count in ``snapshots`` (and the last): a vector, or a
    matrix with a column per output.

    A pass over some rows in order is an affine map of the weights,
    ``W -> A W + B``, whatever ``W`` is: each row applies
    ``W -> (I - lr x x^T) W + lr x t``. Every task composes the map of one range of
    the order, the ranges' maps are composed in order, and an epoch is then one
    small step on the driver. The weights are those of the sequential algorithm
    for any number of rows, partitions or tasks.
    """
    several = isinstance(rows.schema[target].dataType, T.ArrayType)
    cols = sorted({inputs, target, order_col, *[s.train_col for s in specs]})
    width = array_width(rows, inputs) + 1
    outputs = array_width(rows, target) if several else 1
    ranges = [ORDER_RANGES] if ORDER_RANGES else []
    ordered = rows.select(*cols).repartitionByRange(*ranges, order_col)
    ordered = ordered.sortWithinPartitions(order_col, inputs, target)

    def epoch_maps(batches):
        state = {s.name: (np.eye(width), np.zeros((width, outputs))) for s in specs}
        for pdf in batches:
            x_all = np.hstack([np.ones((len(pdf), 1)), _matrix(pdf[inputs])]) if len(pdf) else np.zeros((0, width))
            t_all = _matrix(pdf[target]) if several else pdf[target].to_numpy(dtype="float64")[:, None]
            for s in specs:
                m = pdf[s.train_col].to_numpy(dtype=bool)
                a, b = state[s.name]
                for x, t in zip(x_all[m], t_all[m]):
                    a -= s.lr * np.outer(x, x @ a)
                    b += s.lr * np.outer(x, t - x @ b)
        part = TaskContext.get().partitionId()
        maps = [np.hstack(state[s.name]).ravel() for s in specs]
        yield pd.DataFrame({"model": [s.name for s in specs], "part": part, "map": maps})

    def join_maps(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("part")
        joined = _compose(np.stack(pdf["map"].to_numpy()), width)
        return pd.DataFrame({"model": pdf["model"].iloc[:1], "part": pdf["part"].iloc[0] // MAPS_PER_TASK, "map": [joined]})

    schema = "model string, part long, map array<double>"
    maps = cut_lineage(arrow_tasks(ordered).mapInPandas(epoch_maps, schema))
    while (maps.agg(F.max("part")).first()[0] or 0) >= MAPS_PER_TASK:
        run = F.floor(F.col("part") / MAPS_PER_TASK)
        maps = cut_lineage(maps.groupBy("model", run).applyInPandas(lambda _, pdf: join_maps(pdf), schema))
    found: dict[str, list] = {s.name: [] for s in specs}
    for row in sorted(maps.collect(), key=lambda r: r["part"]):
        found[row["model"]].append(row["map"])

    marks = sorted({*snapshots, epochs})
    saved: dict[str, dict[int, np.ndarray]] = {}
    for s in specs:
        none = np.zeros((0, width * (width + outputs)))
        step = _compose(np.array(found[s.name]) if found[s.name] else none, width).reshape(width, -1)
        w = np.zeros((width, outputs))
        saved[s.name] = {}
        for e in range(1, epochs + 1):
            w = step[:, :width] @ w + step[:, width:]
            if e in marks:
                saved[s.name][e] = w.copy() if several else w[:, 0].copy()
    return saved
