import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from quarry.plans import forecasts as fc
from quarry.plans import games as gm
from quarry.plans import weather as wx


@pytest.fixture(scope="module")
def days(spark):
    return wx.station_days(wx.load_weather(spark, data_dir("sf0.01")))


def _least_squares_rmse(spark, days):
    rows, inputs = fc.sgd_rows(days)
    data = rows.collect()
    x = np.array([[getattr(r, c) for c in inputs] for r in data])
    y = np.array([r.target_tave for r in data])
    tr = np.array([r.split == "train" for r in data])
    a = np.column_stack([np.ones(len(x)), x])
    w = np.linalg.lstsq(a[tr], y[tr], rcond=None)[0]
    e = a @ w - y
    return np.sqrt((e[tr] ** 2).mean()), np.sqrt((e[~tr] ** 2).mean())


def test_sgd_forecast_near_least_squares(spark, days, tmp_out):
    ls_train, ls_test = _least_squares_rmse(spark, days)
    got = {r.split: r for r in fc.weather_next_day_sgd(days, out_dir=tmp_out + "/sgd").collect()}
    assert got["train"].rmse <= 1.05 * ls_train and got["test"].rmse <= 1.10 * ls_test
    for part in ("missing", "model", "predictions"):
        assert spark.read.parquet(f"{tmp_out}/sgd/{part}").count() > 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_three_targets_near_least_squares(spark, tmp_out, scale):
    days = wx.station_days(wx.load_weather(spark, data_dir(scale)))
    got = {(r.target, r.split): r for r in fc.weather_multi_target_sgd(days, out_dir=tmp_out + "/multi").collect()}
    rows = wx.with_next_row(days, "station_id", "obs_date", fc.MULTI_TARGETS, F.year("obs_date"))
    targets = [f"next_{t}" for t in fc.MULTI_TARGETS]
    data = rows.dropna(subset=[*wx.FORECAST_INPUTS, *targets]).toPandas()
    train = (data["obs_date"] < wx.TEST_START).to_numpy()
    a = np.column_stack([np.ones(len(data)), data[wx.FORECAST_INPUTS].to_numpy(float)])
    # Below a thousand rows, a hundred epochs at this rate are too few updates to come near.
    near = {"train": 1.05, "test": 1.10} if train.sum() >= 1000 else {"train": 1.5, "test": 1.5}
    for name, column in zip(fc.MULTI_TARGETS, targets, strict=True):
        y = data[column].to_numpy(float)
        error = a @ np.linalg.lstsq(a[train], y[train], rcond=None)[0] - y
        for split, part in (("train", train), ("test", ~train)):
            best = np.sqrt((error[part] ** 2).mean())
            assert got[name, split].n == part.sum() and got[name, split].rmse <= near[split] * best
        assert got[name, "train"].rmse >= np.sqrt((error[train] ** 2).mean()) * (1 - 1e-9)
    model = spark.read.parquet(tmp_out + "/multi/model").first()
    assert len(model.weights) == 3 and len(model.weights[0]) == len(model.terms)


def test_sgd_grid_never_beats_least_squares(spark, days):
    ls_train, _ = _least_squares_rmse(spark, days)
    grid = fc.sgd_grid(days).collect()
    assert len(grid) == 9
    assert all(r.train_rmse >= ls_train * (1 - 1e-9) for r in grid)


def test_mlp_trains_and_saves(spark, days, tmp_out):
    got = {r.split: r for r in fc.mlp_fit(days, out_dir=tmp_out + "/mlp").collect()}
    assert set(got) == {"train", "test"} and all(r.rmse > 0 for r in got.values())
    loss = [r.loss for r in spark.read.parquet(tmp_out + "/mlp/loss").orderBy("epoch").collect()]
    assert len(loss) == fc.MLP_EPOCHS and loss[-1] < loss[0]
    scored = fc.network_score(days, tmp_out + "/mlp/model")
    row = scored.first()
    assert len(row.hidden) == 10


def test_architecture_cv_rows(days):
    rows = {r.arch: r for r in fc.architecture_cv(days).collect()}
    assert set(rows) == set(fc.SHAPES)
    assert all(r.train_rmse > 0 and r.val_rmse > 0 and r.test_rmse > 0 for r in rows.values())


def test_action_values_per_round(spark):
    moves = gm.load_moves(spark, data_dir("sf0.01"))
    rows = gm.action_value_fit(moves, rounds=2, epochs=20).collect()
    assert sorted((r.round, r.player) for r in rows) == [(0, "O"), (0, "X"), (1, "O"), (1, "X")]
    assert all(r.rmse >= 0 for r in rows)
