import datetime as dt

import numpy as np
import pytest

from conftest import data_dir
from oracle import assert_matches
from quarry.plans import weather as wx

SQL_CASES = [
    (wx.weather_station_days_job, wx.STATION_DAYS_SQL),
    (wx.next_step_target_job, wx.NEXT_STEP_TARGET_SQL),
    (wx.next_step_delta_job, wx.NEXT_STEP_DELTA_SQL),
    (wx.null_counts_job, wx.NULL_COUNTS_SQL),
    (wx.value_histogram_job, wx.VALUE_HISTOGRAM_SQL),
    (wx.one_hot_job, wx.ONE_HOT_SQL),
    (wx.poly_features_job, wx.POLY_FEATURES_SQL),
    (wx.median_baseline_job, wx.MEDIAN_BASELINE_SQL),
    (wx.outlier_influence_job, wx.OUTLIER_INFLUENCE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_weather_reports_match_sql(spark, scale, job, sql):
    d = data_dir(scale)
    assert_matches(job(spark, d), d, sql)


def test_drop_null_columns_keeps_rows_and_complete_columns(spark):
    d = data_dir("sf0.01")
    raw = wx.load_weather(spark, d)
    out = wx.drop_null_columns(raw)
    assert out.count() == raw.count()
    counts = {r.column_name: r.n_missing for r in wx.null_counts(raw).collect()}
    assert out.columns == [c for c in raw.columns if counts[c] == 0]
    assert out.columns[:3] == ["station_id", "region", "obs_date"]


def test_blocked_lead_crosses_years_and_gaps(spark):
    rows = [
        ("A", "r", dt.date(2020, 12, 30), 1.0),
        ("A", "r", dt.date(2021, 1, 5), 2.0),
        ("A", "r", dt.date(2023, 3, 1), None),
        ("A", "r", dt.date(2023, 3, 2), 4.0),
        ("B", "r", dt.date(2020, 1, 1), 5.0),
    ]
    measures = ", ".join(f"{m} double" for m in wx.MEASURES[1:])
    df = spark.createDataFrame(
        [r + (None,) * 7 for r in rows],
        f"station_id string, region string, obs_date date, tave double, {measures}",
    )
    got = sorted(
        (r.station_id, r.obs_date, r.target_tave)
        for r in wx.next_step_target(wx.station_days(df)).collect()
    )
    assert got == [
        ("A", dt.date(2020, 12, 30), 2.0),
        ("A", dt.date(2021, 1, 5), None),
        ("A", dt.date(2023, 3, 1), 4.0),
    ]


def _numpy_rows(spark, d, inputs):
    rows = wx._rows(spark, d, inputs).collect()
    x = np.array([[getattr(r, c) for c in inputs] for r in rows])
    y = np.array([r.target_tave for r in rows])
    train = np.array([r.split == "train" for r in rows])
    return x, y, train


def test_ols_matches_numpy(spark):
    d = data_dir("sf0.01")
    x, y, train = _numpy_rows(spark, d, wx.FORECAST_INPUTS)
    a = np.column_stack([np.ones(train.sum()), x[train]])
    want = np.linalg.lstsq(a, y[train], rcond=None)[0]
    got = {r.term: r.weight for r in wx.ols_fit_job(spark, d).collect()}
    assert got["intercept"] == pytest.approx(want[0], rel=1e-6, abs=1e-8)
    for i, name in enumerate(wx.FORECAST_INPUTS):
        assert got[name] == pytest.approx(want[i + 1], rel=1e-6, abs=1e-8)


def test_ridge_matches_closed_form(spark):
    d = data_dir("sf0.01")
    x, y, train = _numpy_rows(spark, d, wx.FORECAST_INPUTS)
    xt, yt = x[train], y[train]
    s = xt.std(axis=0)
    s[s == 0] = 1
    z = (xt - xt.mean(axis=0)) / s
    w = np.linalg.solve(z.T @ z + 1.0 * np.eye(z.shape[1]), z.T @ (yt - yt.mean()))
    got = {r.term: r.weight for r in wx.ridge_fit_job(spark, d).collect()}
    assert got["intercept"] == pytest.approx(yt.mean(), rel=1e-9)
    for i, name in enumerate(wx.FORECAST_INPUTS):
        assert got[name] == pytest.approx(w[i], rel=1e-6, abs=1e-8)


def test_poly_sweep_matches_numpy(spark):
    d = data_dir("sf0.01")
    x, y, train = _numpy_rows(spark, d, wx.POLY_INPUTS)
    got = {r.degree: r for r in wx.poly_degree_sweep_job(spark, d).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    for deg in (1, 3):
        f = wx.poly_expand(x, deg)
        mu, sd = f[train].mean(axis=0), f[train].std(axis=0)
        sd[sd == 0] = 1
        z = np.column_stack([np.ones(len(f)), (f - mu) / sd])
        w = np.linalg.lstsq(z[train], y[train], rcond=None)[0]
        err = np.abs(z @ w - y)
        assert got[deg].mae_train == pytest.approx(err[train].mean(), rel=1e-6)
        assert got[deg].mae_test == pytest.approx(err[~train].mean(), rel=1e-6)


def test_ridge_sweep_and_top_features_run(spark):
    d = data_dir("sf0.01")
    sweep = wx.ridge_alpha_sweep_job(spark, d).collect()
    assert [r.alpha for r in sweep] == [0.001, 0.01, 0.1, 1.0, 10.0, 100.0]
    assert all(r.mae_train > 0 and r.mae_test > 0 for r in sweep)
    top = {r.variant: r for r in wx.refit_top_features_job(spark, d).collect()}
    assert set(top) == {"all", "top3"}
    assert top["all"].features == ",".join(wx.FORECAST_INPUTS)
    assert len(top["top3"].features.split(",")) == 3
