"""Next-day temperature forecasts learned iteratively: SGD, small networks, shape search.

All jobs start from the cleaned station days and their next-day targets
(``plans.weather``). Scaling statistics are Spark aggregates over training
rows; the fits are the distributed trainers of ``operators.training`` and
``operators.networks``, which read only parameter-sized results back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import dot
from quarry.operators.networks import NetShape, NetSpec, fit_full_batch, hidden_activations
from quarry.operators.splits import kfold_assign
from quarry.operators.training import LMSSpec, lms_many
from quarry.plans import weather as wx
from quarry.session import arrow_tasks, cut_lineage, scratch_path

MISSING_LIMIT = 0.10
SGD_RATES = [0.001, 0.01, 0.1]
SGD_EPOCHS = [50, 100, 200]
MLP_EPOCHS = 200
MLP_RATE = 0.01
SHAPES = {"[]": [], "[10]": [10], "[20,20]": [20, 20]}


def _arr(values) -> F.Column:
    return F.array(*[F.lit(float(v)) for v in values])


def scaling(df: DataFrame, cols: list[str], ddof: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations (population or sample) of columns; a deviation of 0 becomes 1."""
    sd = F.stddev_pop if ddof == 0 else F.stddev_samp
    r = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[sd(c).alias(f"s_{c}") for c in cols]).first()
    means = np.array([r[f"m_{c}"] for c in cols], dtype="float64")
    stds = np.array([r[f"s_{c}"] or 0.0 for c in cols], dtype="float64")
    return means, np.where(stds > 0, stds, 1.0)


def visit_key(seed: int = 0) -> F.Column:
    """Visiting order of station days for online updates: a seeded shuffle.

    A chronological order would leave the last weights leaning towards the
    final weeks of the training period; a fixed shuffle does not, and is
    the same for every run and partitioning.
    """
    return F.xxhash64(F.lit(seed), "station_id", "obs_date")


# ------------------------------------------------------------------- SGD


def sgd_rows(days: DataFrame, out_dir: str | None = None) -> tuple[DataFrame, list[str]]:
    """Forecast rows whose measure columns are at most 10% missing, complete rows only.

    Missing counts per measure are written to ``out_dir/missing`` when given.
    """
    nxt = wx.with_next_row(days, "station_id", "obs_date", ["tave"], F.year("obs_date"))
    rows = nxt.filter(F.col("next_obs_date").isNotNull()).withColumn("target_tave", F.col("next_tave"))
    counts = rows.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(m).isNull()).alias(m) for m in wx.MEASURES],
    ).first()
    if out_dir:
        spark = days.sparkSession
        spark.createDataFrame(
            [(m, int(counts[m])) for m in wx.MEASURES], "column_name string, n_missing long"
        ).write.parquet(f"{out_dir}/missing")
    keep = [m for m in wx.MEASURES if counts.n == 0 or counts[m] / counts.n <= MISSING_LIMIT]
    complete = rows.dropna(subset=[*keep, "target_tave"])
    split = F.when(F.col("obs_date") < F.lit(wx.TEST_START), "train").otherwise("test")
    return complete.select("station_id", "obs_date", *keep, "target_tave", split.alias("split")), keep


def _standardized_design(rows: DataFrame, inputs: list[str]):
    train = rows.filter(F.col("split") == "train")
    xm, xs = scaling(train, inputs, 0)
    tm, ts = scaling(train, ["target_tave"], 0)
    x = F.array(*[(F.col(c) - float(m)) / float(s) for c, m, s in zip(inputs, xm, xs)])
    t = (F.col("target_tave") - float(tm[0])) / float(ts[0])
    design = rows.select(
        "station_id", "obs_date", "split", "target_tave",
        x.alias("x"), t.alias("t"), (F.col("split") == "train").alias("tr"),
        visit_key().alias("ord"), F.concat_ws("|", "station_id", F.col("obs_date").cast("string")).alias("row_key"),
    )
    return design, (xm, xs, float(tm[0]), float(ts[0]))


def _degrees(w: np.ndarray, t_mean: float, t_sd: float) -> F.Column:
    return (F.lit(float(w[0])) + dot("x", _arr(w[1:]))) * t_sd + t_mean


def weather_next_day_sgd(
    days: DataFrame, lr: float = 0.01, epochs: int = 100, out_dir: str | None = None
) -> DataFrame:
    """The whole forecasting job: clean, target, standardize, fit by SGD, report errors.

    Writes to ``out_dir`` (fresh under the checkpoint root when not given):
    ``missing`` (per-column missing counts), ``model`` (weights with the
    input and target means and deviations) and ``predictions`` (test rows,
    in degrees). Returns one row per split with n and rmse in degrees.
    """
    spark = days.sparkSession
    out_dir = out_dir or scratch_path(spark, "sgd-forecast")
    rows, inputs = sgd_rows(days, out_dir)
    design, (xm, xs, tm, ts) = _standardized_design(rows, inputs)
    design = cut_lineage(design)
    fit = lms_many(design, [LMSSpec("sgd", "tr", lr)], "x", "t", "ord", epochs)
    w = fit["sgd"][epochs]
    spark.createDataFrame(
        [(["bias", *inputs], w.tolist(), xm.tolist(), xs.tolist(), tm, ts)],
        "terms array<string>, weights array<double>, input_mean array<double>, "
        "input_std array<double>, target_mean double, target_std double",
    ).write.parquet(f"{out_dir}/model")
    scored = design.withColumn("prediction", _degrees(w, tm, ts))
    scored.filter(F.col("split") == "test").select(
        "station_id", "obs_date", "target_tave", "prediction"
    ).write.parquet(f"{out_dir}/predictions")
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg((F.col("prediction") - F.col("target_tave")) ** 2)).alias("rmse"),
    ).orderBy(F.desc("split"))


def sgd_grid(days: DataFrame, rates=SGD_RATES, epoch_counts=SGD_EPOCHS) -> DataFrame:
    """Training RMSE (degrees) per learning rate and epoch count; one pass per rate carries every count."""
    rows, inputs = sgd_rows(days)
    design, (_, _, tm, ts) = _standardized_design(rows, inputs)
    design = cut_lineage(design)
    fits = lms_many(
        design, [LMSSpec(str(r), "tr", r) for r in rates],
        "x", "t", "ord", max(epoch_counts), snapshots=epoch_counts,
    )
    train = design.filter("tr")
    aggs, keys = [], []
    for r in rates:
        for e in epoch_counts:
            err = _degrees(fits[str(r)][e], tm, ts) - F.col("target_tave")
            aggs.append(F.sqrt(F.avg(err * err)).alias(f"e{len(keys)}"))
            keys.append((float(r), int(e)))
    res = train.agg(*aggs).first()
    return days.sparkSession.createDataFrame(
        [(r, e, float(res[f"e{i}"])) for i, (r, e) in enumerate(keys)],
        "lr double, epochs int, train_rmse double",
    )


MULTI_TARGETS = ["tave", "tmax", "tmin"]


def weather_multi_target_sgd(
    days: DataFrame, lr: float = 0.001, epochs: int = 100, out_dir: str | None = None
) -> DataFrame:
    """Forecast the next day's mean, highest and lowest temperature with one linear model.

    Inputs are the day's measures but gusts; rows with any input or target
    missing are left out. The model is fitted by stochastic gradient descent on
    standardized inputs and targets, days before 2024 being the training rows.
    Weights, means and deviations are written to ``out_dir`` (fresh under the
    checkpoint root when not given). One row per target and split: ``n`` and the
    ``rmse`` in degrees.
    """
    spark = days.sparkSession
    out_dir = out_dir or scratch_path(spark, "multi-target-forecast")
    inputs, targets = wx.FORECAST_INPUTS, [f"next_{t}" for t in MULTI_TARGETS]
    rows = wx.with_next_row(days, "station_id", "obs_date", MULTI_TARGETS, F.year("obs_date"))
    split = F.when(F.col("obs_date") < F.lit(wx.TEST_START), "train").otherwise("test")
    rows = cut_lineage(
        rows.dropna(subset=[*inputs, *targets])
        .select("station_id", "obs_date", *inputs, *targets, split.alias("split"))
    )
    train = rows.where("split = 'train'")
    (xm, xs), (tm, ts) = scaling(train, inputs), scaling(train, targets)

    def scaled(cols, means, stds):
        return F.array(*[(F.col(c) - float(m)) / float(s) for c, m, s in zip(cols, means, stds)])

    design = rows.select(
        "split", *targets, scaled(inputs, xm, xs).alias("x"), scaled(targets, tm, ts).alias("t"),
        (F.col("split") == "train").alias("tr"), visit_key().alias("ord"),
    )
    w = lms_many(design, [LMSSpec("sgd", "tr", lr)], "x", "t", "ord", epochs)["sgd"][epochs]
    spark.createDataFrame(
        [(["bias", *inputs], MULTI_TARGETS, w.T.tolist(), xm.tolist(), xs.tolist(), tm.tolist(), ts.tolist())],
        "terms array<string>, targets array<string>, weights array<array<double>>, "
        "input_mean array<double>, input_std array<double>, target_mean array<double>, target_std array<double>",
    ).write.parquet(f"{out_dir}/model")
    errors = [
        F.struct(
            F.lit(name).alias("target"),
            (_degrees(w[:, i], float(tm[i]), float(ts[i])) - F.col(targets[i])).alias("error"),
        )
        for i, name in enumerate(MULTI_TARGETS)
    ]
    return (
        design.select("split", F.inline(F.array(*errors)))
        .groupBy("target", "split")
        .agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"))
    )


# ------------------------------------------------------------------- MLP


def _mlp_design(rows: DataFrame, inputs: list[str]) -> DataFrame:
    return rows.select(
        "station_id", "obs_date", "split", "target_tave",
        F.array(*[F.col(c).cast("double") for c in inputs]).alias("x"),
        F.array(F.col("target_tave").cast("double")).alias("t"),
        F.concat_ws("|", "station_id", F.col("obs_date").cast("string")).alias("row_key"),
    )


def _net_spec(name, hidden, train_col, stats, seed=0) -> NetSpec:
    xm, xs, tm, ts = stats
    return NetSpec(
        name, NetShape(1, len(xm), dense=list(hidden), outputs=1, act="tanh"), train_col,
        xm, xs, np.array([tm]), np.array([ts]), seed,
    )


def regression_errors(df: DataFrame, models: dict[str, tuple[NetSpec, np.ndarray]], groups: dict[str, str]) -> DataFrame:
    """Per (model, group value of its group column): n and rmse in target units."""
    cols = sorted({"x", "target_tave", *groups.values()})

    def score(batches):
        acc: dict[tuple[str, str], list[float]] = {}
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["x"].to_numpy()).astype("float64")
            t = pdf["target_tave"].to_numpy(dtype="float64")
            for name, (spec, params) in models.items():
                e = spec.outputs(params, x)[:, 0] - t
                grp = pdf[groups[name]].astype(str).to_numpy()
                for g in np.unique(grp):
                    m = grp == g
                    a = acc.setdefault((name, g), [0.0, 0.0])
                    a[0] += m.sum()
                    a[1] += float((e[m] ** 2).sum())
        yield pd.DataFrame([(k[0], k[1], v[0], v[1]) for k, v in acc.items()], columns=["model", "grp", "n", "sse"])

    parts = arrow_tasks(df.select(*cols)).mapInPandas(score, "model string, grp string, n double, sse double")
    return parts.groupBy("model", "grp").agg(
        F.sum("n").cast("long").alias("n"), F.sqrt(F.sum("sse") / F.sum("n")).alias("rmse")
    )


def mlp_fit(days: DataFrame, hidden=(10,), out_dir: str | None = None, seed: int = 0) -> DataFrame:
    """One-hidden-layer tanh network forecasting next-day tave; train/test rmse in degrees.

    Saves the weights with the input and target scaling (``model``) and the
    per-epoch training loss (``loss``) under ``out_dir``.
    """
    spark = days.sparkSession
    out_dir = out_dir or scratch_path(spark, "mlp-forecast")
    rows = wx.forecast_rows(days)
    train = rows.filter(F.col("split") == "train")
    xm, xs = scaling(train, wx.FORECAST_INPUTS, 1)
    tm, ts = scaling(train, ["target_tave"], 1)
    design = cut_lineage(_mlp_design(rows, wx.FORECAST_INPUTS).withColumn("tr", F.col("split") == "train"))
    spec = _net_spec("mlp", hidden, "tr", (xm, xs, float(tm[0]), float(ts[0])), seed)
    fit = fit_full_batch(design, [spec], "x", "t", MLP_EPOCHS, MLP_RATE)["mlp"]
    save_network(spark, spec, fit.params, f"{out_dir}/model")
    spark.createDataFrame(
        [(i + 1, float(v)) for i, v in enumerate(fit.losses)], "epoch int, loss double"
    ).write.parquet(f"{out_dir}/loss")
    errs = regression_errors(design, {"mlp": (spec, fit.params)}, {"mlp": "split"})
    return errs.select(F.col("grp").alias("split"), "n", "rmse").orderBy(F.desc("split"))


def save_network(spark: SparkSession, spec: NetSpec, params: np.ndarray, path: str) -> None:
    """Store a dense network's layer sizes, weights and scaling as a one-row table."""
    spark.createDataFrame(
        [(spec.name, spec.shape.dense, spec.shape.act, params.tolist(), spec.x_center.tolist(),
          spec.x_scale.tolist(), spec.t_center.tolist(), spec.t_scale.tolist())],
        "name string, hidden array<int>, act string, params array<double>, x_mean array<double>, "
        "x_std array<double>, t_mean array<double>, t_std array<double>",
    ).write.mode("errorifexists").parquet(path)


def load_network(spark: SparkSession, path: str) -> tuple[NetSpec, np.ndarray]:
    """A network saved by ``save_network``: its spec (shape and scaling) and parameters."""
    r = spark.read.parquet(path).first()
    x_mean = np.array(r.x_mean)
    shape = NetShape(1, len(x_mean), dense=list(r.hidden), outputs=len(r.t_mean), act=r.act)
    spec = NetSpec(r.name, shape, "", x_mean, np.array(r.x_std), np.array(r.t_mean), np.array(r.t_std))
    return spec, np.array(r.params)


def network_score(days: DataFrame, model_path: str | None = None) -> DataFrame:
    """Batch inference with a saved network: forecasts in degrees and hidden activations.

    Without ``model_path`` the network of ``mlp_fit`` is trained and saved
    first. Weights travel to the executors inside the scoring closure (a few
    hundred numbers); rows are scored in Arrow batches.
    """
    spark = days.sparkSession
    if model_path is None:
        out = scratch_path(spark, "scored-network")
        mlp_fit(days, out_dir=out).collect()
        model_path = f"{out}/model"
    spec, params = load_network(spark, model_path)
    rows = wx.forecast_rows(days)
    design = _mlp_design(rows, wx.FORECAST_INPUTS)

    def score(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["x"].to_numpy()).astype("float64")
            pred = spec.outputs(params, x)[:, 0]
            hidden = hidden_activations(spec.shape, params, spec.inputs(x), 0)
            yield pd.DataFrame({
                "station_id": pdf["station_id"], "obs_date": pdf["obs_date"],
                "prediction": pred, "hidden": list(hidden),
            })

    return arrow_tasks(design.select("station_id", "obs_date", "x")).mapInPandas(
        score, "station_id string, obs_date date, prediction double, hidden array<double>"
    )


def architecture_cv(days: DataFrame, shapes: dict[str, list[int]] = SHAPES, k: int = 3, seed: int = 0) -> DataFrame:
    """Mean rmse (degrees) on train, validation and test rows over all fold rotations, per shape.

    Rotations that only swap validation and test rows share one network. All
    networks are trained in the same passes; each is scaled by its own training
    rows (means and sample deviations).
    """
    rows = wx.forecast_rows(days)
    design = _mlp_design(rows, wx.FORECAST_INPUTS)
    folded = kfold_assign(design, "row_key", k, seed)
    pairs = [(v, t) for v in range(k) for t in range(k) if v != t]
    roles = []
    for v, t in pairs:
        folded = folded.withColumn(f"tr{v}{t}", ~F.col("fold").isin(v, t)).withColumn(
            f"role{v}{t}",
            F.when(F.col("fold") == v, "val").when(F.col("fold") == t, "test").otherwise("train"),
        )
        roles.append((v, t))
    flat = folded.select("*", *[F.col("x")[i].alias(c) for i, c in enumerate(wx.FORECAST_INPUTS)])
    flat = cut_lineage(flat)
    specs, groups = [], {}
    for v, t in pairs:
        if v > t:  # trained on the same rows as (t, v)
            continue
        train = flat.filter(F.col(f"tr{v}{t}"))
        xm, xs = scaling(train, wx.FORECAST_INPUTS, 1)
        tm, ts = scaling(train, ["target_tave"], 1)
        for name, hidden in shapes.items():
            key = f"{name}#{v}{t}"
            specs.append(_net_spec(key, hidden, f"tr{v}{t}", (xm, xs, float(tm[0]), float(ts[0])), seed))
    fits = fit_full_batch(flat, specs, "x", "t", MLP_EPOCHS, MLP_RATE)
    models = {}
    for s in specs:
        name, (v, t) = s.name.split("#")
        for val, test in ((v, t), (t, v)):
            models[f"{name}#{val}{test}"] = s, fits[s.name].params
            groups[f"{name}#{val}{test}"] = f"role{val}{test}"
    errs = regression_errors(flat, models, groups)
    per_shape = errs.withColumn("arch", F.split("model", "#").getItem(0))
    return per_shape.groupBy("arch").agg(
        F.avg(F.when(F.col("grp") == "train", F.col("rmse"))).alias("train_rmse"),
        F.avg(F.when(F.col("grp") == "val", F.col("rmse"))).alias("val_rmse"),
        F.avg(F.when(F.col("grp") == "test", F.col("rmse"))).alias("test_rmse"),
    )


# ---------------------------------------------------------- (spark, dir) jobs


def _days(spark, data_dir):
    return wx.station_days(wx.load_weather(spark, data_dir))


def weather_next_day_sgd_job(spark, data_dir):
    return weather_next_day_sgd(_days(spark, data_dir))


def weather_multi_target_sgd_job(spark, data_dir):
    return weather_multi_target_sgd(_days(spark, data_dir))


def sgd_grid_job(spark, data_dir):
    return sgd_grid(_days(spark, data_dir))


def mlp_fit_job(spark, data_dir):
    return mlp_fit(_days(spark, data_dir))


def architecture_cv_job(spark, data_dir):
    return architecture_cv(_days(spark, data_dir))


def network_score_job(spark, data_dir):
    return network_score(_days(spark, data_dir))
