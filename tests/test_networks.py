import numpy as np
import pytest


def _numeric(f, p, eps=1e-6):
    g = np.zeros_like(p)
    for i in range(len(p)):
        d = np.zeros_like(p)
        d[i] = eps
        g[i] = (f(p + d) - f(p - d)) / (2 * eps)
    return g


def test_shape_comparison_trains_once_for_the_same_rows(spark, monkeypatch):
    from conftest import data_dir
    from quarry.plans import forecasts

    fitted, fit = [], forecasts.fit_full_batch

    def counted(df, specs, *rest):
        fitted.extend(s.name for s in specs)
        return fit(df, specs, *rest)

    monkeypatch.setattr(forecasts, "fit_full_batch", counted)
    days = forecasts._days(spark, data_dir("sf0.001"))
    (row,) = forecasts.architecture_cv(days, {"[]": []}).collect()
    assert len(fitted) == 3 and min(row.train_rmse, row.val_rmse, row.test_rmse) > 0
