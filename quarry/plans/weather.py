"""Daily weather: cleaning, next-day targets, feature transforms and linear forecasts.

Repeated station days are merged with one aggregate keyed by (station, day).
Next-day targets come from a blocked ``lead`` (see ``operators.series``), so
a station with a very long record is not sorted in one task. Every linear
forecast is fitted from distributed Gram statistics (``operators.linalg``):
the rows never leave the executors; only d x d matrices reach the driver,
and one pass over the data serves every degree or penalty of a sweep.
"""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import broadcast_if_small
from quarry.operators.linalg import (
    centered_gram,
    prediction_errors,
    raw_coefficients,
    solve_least_squares,
)
from quarry.operators.ranking import exact_median
from quarry.operators.series import with_next_row
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

MEASURES = ["tave", "tmax", "tmin", "vp", "rhmax", "rhmin", "pp", "gust"]
KEYS = ["station_id", "region", "obs_date"]
FORECAST_INPUTS = ["tave", "tmax", "tmin", "vp", "rhmax", "rhmin", "pp"]
POLY_INPUTS = ["tave", "tmax", "tmin"]
TEST_START = dt.date(2024, 1, 1)


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw daily weather table of ``data_dir``."""
    return read_table(spark, data_dir, "weather_daily")


def _clean(c: str):
    return F.when(~F.isnan(c), F.col(c))


# ------------------------------------------------------------------ cleaning


def station_days(weather: DataFrame) -> DataFrame:
    """One row per (station, day): greatest non-missing copy of each measure.

    A station's region is the smallest of its region values over all its rows.
    """
    days = weather.groupBy("station_id", "obs_date").agg(
        *[F.max(_clean(m)).alias(m) for m in MEASURES]
    )
    regions = weather.groupBy("station_id").agg(F.min("region").alias("region"))
    return days.join(broadcast_if_small(regions), "station_id").select(
        "station_id", "region", "obs_date", *MEASURES
    )


def null_counts(weather: DataFrame) -> DataFrame:
    """Missing values (NULL, or NaN in double columns) per column."""
    doubles = {f.name for f in weather.schema.fields if f.dataType.typeName() in ("double", "float")}
    aggs = []
    for c in weather.columns:
        missing = F.col(c).isNull()
        if c in doubles:
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(c))
    return weather.agg(*aggs).unpivot([], weather.columns, "column_name", "n_missing")


def drop_null_columns(weather: DataFrame) -> DataFrame:
    """The table without every column that holds any missing value."""
    counts = null_counts(weather).collect()
    keep = {r.column_name for r in counts if r.n_missing == 0}
    return weather.select(*[c for c in weather.columns if c in keep])


def next_step_target(days: DataFrame) -> DataFrame:
    """Each station day with the next observed day's tave; last days dropped."""
    nxt = with_next_row(days, "station_id", "obs_date", ["tave"], F.year("obs_date"))
    return nxt.filter(F.col("next_obs_date").isNotNull()).select(
        "station_id", "obs_date", "tave", F.col("next_tave").alias("target_tave")
    )


def next_step_delta(days: DataFrame) -> DataFrame:
    """Each station day with the change in tave to the next observed day."""
    return next_step_target(days).select(
        "station_id", "obs_date", "tave",
        (F.col("target_tave") - F.col("tave")).alias("delta_tave"),
    )


# ---------------------------------------------------------------- transforms


def value_histogram(weather: DataFrame, col: str = "tave", bins: int = 50) -> DataFrame:
    """Equal-width histogram; the last bin also holds the maximum."""
    spark = weather.sparkSession
    values = weather.select(F.col(col).alias("x")).filter(
        F.col("x").isNotNull() & ~F.isnan("x")
    )
    st = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count("x").alias("n")).first()
    schema = "bin int, lo double, hi double, n bigint"
    if st.n == 0:
        return spark.createDataFrame([], schema)
    if st.lo == st.hi:
        return spark.createDataFrame([(1, st.lo, st.hi, st.n)], schema)
    lo, width = st.lo, (st.hi - st.lo) / bins
    b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    counts = values.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        )
        .orderBy("bin")
    )


def one_hot(weather: DataFrame, col: str = "region") -> DataFrame:
    """Indicator array over the sorted distinct values of ``col``; none dropped.

    The vocabulary (one row per category) is numbered and broadcast after a
    size check; each row then builds its array from its category's position.
    """
    vocab = weather.select(col).distinct()
    size = vocab.count()
    numbered = vocab.select(
        col, (F.row_number().over(_order_by(col)) - 1).alias("_idx")
    )
    indexed = weather.join(broadcast_if_small(numbered), col)
    onehot = F.transform(
        F.sequence(F.lit(0), F.lit(size - 1)),
        lambda i: F.when(i == F.col("_idx"), 1).otherwise(0),
    )
    return indexed.select("station_id", "obs_date", col, onehot.alias("onehot"))


def _order_by(col: str):
    from pyspark.sql.window import Window

    # Ordering the small vocabulary, not the table.
    return Window.orderBy(col)


def monomials(n_inputs: int, degree: int) -> list[tuple[int, ...]]:
    """Index tuples of every monomial of total degree 1..degree, graded lex order."""
    out: list[tuple[int, ...]] = []
    for d in range(1, degree + 1):
        out += list(itertools.combinations_with_replacement(range(n_inputs), d))
    return out


def poly_expand(x: np.ndarray, degree: int) -> np.ndarray:
    """All monomials of the columns of ``x`` up to ``degree`` (NumPy)."""
    cols = [np.prod(x[:, list(m)], axis=1) for m in monomials(x.shape[1], degree)]
    return np.column_stack(cols) if cols else np.zeros((x.shape[0], 0))


def poly_features(days: DataFrame, inputs=("tmax", "tmin", "vp"), degree: int = 2) -> DataFrame:
    """Station days with every monomial of ``inputs`` up to ``degree``."""
    kept = days.dropna(subset=list(inputs))
    terms = []
    for m in monomials(len(inputs), degree):
        t = F.col(inputs[m[0]])
        for i in m[1:]:
            t = t * F.col(inputs[i])
        terms.append(t)
    return kept.select("station_id", "obs_date", F.array(*terms).alias("poly"))


# ------------------------------------------------------------------ forecasts


def forecast_rows(days: DataFrame, inputs=FORECAST_INPUTS) -> DataFrame:
    """Complete rows for next-day forecasting, with a 'train'/'test' split."""
    nxt = with_next_row(days, "station_id", "obs_date", ["tave"], F.year("obs_date"))
    rows = nxt.filter(F.col("next_obs_date").isNotNull()).withColumn(
        "target_tave", F.col("next_tave")
    )
    rows = rows.dropna(subset=[*inputs, "target_tave"])
    split = F.when(F.col("obs_date") < F.lit(TEST_START), "train").otherwise("test")
    return rows.select("station_id", "obs_date", *inputs, "target_tave", split.alias("split"))


def _train(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("split") == "train")


def _coef_frame(spark, names, intercept, weights) -> DataFrame:
    data = [("intercept", float(intercept))] + [(n, float(w)) for n, w in zip(names, weights)]
    return spark.createDataFrame(data, "term string, weight double")


def ols_fit(rows: DataFrame, inputs=FORECAST_INPUTS) -> DataFrame:
    """Least-squares weights on raw inputs, with an intercept."""
    stats = centered_gram(_train(rows), inputs, "target_tave")
    b0, w = raw_coefficients(solve_least_squares(stats))
    return _coef_frame(rows.sparkSession, inputs, b0, w)


def ridge_fit(rows: DataFrame, alpha: float = 1.0, inputs=FORECAST_INPUTS) -> DataFrame:
    """Ridge weights on standardized inputs; the intercept is not penalised."""
    stats = centered_gram(_train(rows), inputs, "target_tave")
    model = solve_least_squares(stats, alpha=alpha, standardize=True)
    return _coef_frame(rows.sparkSession, inputs, model.intercept, model.weights)


def median_baseline(rows: DataFrame) -> DataFrame:
    """Test error of always predicting the training median of the target."""
    med = exact_median(_train(rows), "target_tave")
    test = rows.filter(F.col("split") == "test")
    return test.agg(
        F.lit(med).cast("double").alias("median"),
        F.avg(F.abs(F.col("target_tave") - F.lit(med))).alias("mae_test"),
        F.count(F.lit(1)).alias("n_test"),
    )


def refit_top_features(rows: DataFrame, k: int = 3, inputs=FORECAST_INPUTS) -> DataFrame:
    """Test MAE of the full fit against a refit on the k largest-|weight| inputs."""
    stats = centered_gram(_train(rows), inputs, "target_tave")
    full = solve_least_squares(stats)
    _, w = raw_coefficients(full)
    ranked = sorted(range(len(inputs)), key=lambda i: (-abs(w[i]), inputs[i]))[:k]
    top = solve_least_squares(stats.subset(ranked))

    def pick(idx):
        return lambda x: x[:, idx]

    errors = prediction_errors(
        rows.filter(F.col("split") == "test"), inputs, "target_tave", "split",
        {"all": (full, None), f"top{k}": (top, pick(ranked))},
    )
    names = {"all": ",".join(inputs), f"top{k}": ",".join(inputs[i] for i in ranked)}
    spark = rows.sparkSession
    labels = spark.createDataFrame(list(names.items()), "variant string, features string")
    return labels.join(
        errors.select(F.col("model").alias("variant"), F.col("mae").alias("mae_test")), "variant"
    )


def poly_degree_sweep(rows: DataFrame, degrees=range(1, 6), inputs=POLY_INPUTS) -> DataFrame:
    """Train and test MAE of standardized polynomial least squares per degree.

    One Gram pass at the highest degree serves every lower degree, since
    their monomials are a leading subset; one scoring pass serves all fits.
    """
    top = max(degrees)
    stats = centered_gram(_train(rows), inputs, "target_tave", lambda x: poly_expand(x, top))
    models = {}
    for d in degrees:
        k = len(monomials(len(inputs), d))
        model = solve_least_squares(stats.subset(range(k)), standardize=True)
        models[str(d)] = (model, _poly_expander(d))
    errors = prediction_errors(rows, inputs, "target_tave", "split", models)
    return _train_test_table(errors, "degree", "int")


def ridge_alpha_sweep(
    rows: DataFrame, alphas=(0.001, 0.01, 0.1, 1.0, 10.0, 100.0), degree: int = 3,
    inputs=POLY_INPUTS,
) -> DataFrame:
    """Train and test MAE of the degree-3 polynomial ridge forecast per penalty."""
    stats = centered_gram(
        _train(rows), inputs, "target_tave", lambda x: poly_expand(x, degree)
    )
    models = {
        repr(float(a)): (solve_least_squares(stats, alpha=a, standardize=True), _poly_expander(degree))
        for a in alphas
    }
    errors = prediction_errors(rows, inputs, "target_tave", "split", models)
    return _train_test_table(errors, "alpha", "double")


def _poly_expander(degree: int):
    return lambda x: poly_expand(x, degree)


def _train_test_table(errors: DataFrame, key: str, key_type: str) -> DataFrame:
    return (
        errors.groupBy("model")
        .agg(
            F.max(F.when(F.col("grp") == "train", F.col("mae"))).alias("mae_train"),
            F.max(F.when(F.col("grp") == "test", F.col("mae"))).alias("mae_test"),
        )
        .select(F.col("model").cast(key_type).alias(key), "mae_train", "mae_test")
        .orderBy(key)
    )


def outlier_influence(rows: DataFrame, edit_shift: float = 100.0) -> DataFrame:
    """Slope and intercept of target on tave, before and after one input is moved.

    The edited row is the training row with the smallest (station, day).
    """
    train = _train(rows)
    first = train.orderBy("station_id", "obs_date").limit(1).select(
        F.col("station_id").alias("_s"), F.col("obs_date").alias("_d")
    )
    marked = train.join(F.broadcast(first), (F.col("station_id") == F.col("_s")) & (F.col("obs_date") == F.col("_d")), "left")
    edited_x = F.when(F.col("_s").isNotNull(), F.col("tave") + F.lit(edit_shift)).otherwise(F.col("tave"))
    fits = marked.agg(
        F.regr_slope("target_tave", "tave").alias("s0"),
        F.regr_intercept("target_tave", "tave").alias("i0"),
        F.regr_slope("target_tave", edited_x).alias("s1"),
        F.regr_intercept("target_tave", edited_x).alias("i1"),
    )
    return fits.select(
        F.explode(
            F.array(
                F.struct(F.lit("original").alias("variant"), F.col("s0").alias("slope"), F.col("i0").alias("intercept")),
                F.struct(F.lit("edited").alias("variant"), F.col("s1").alias("slope"), F.col("i1").alias("intercept")),
            )
        ).alias("r")
    ).select("r.variant", "r.slope", "r.intercept")


# ---------------------------------------------------------- (spark, dir) jobs


def _days(spark, data_dir):
    return station_days(load_weather(spark, data_dir))


def _rows(spark, data_dir, inputs=FORECAST_INPUTS):
    # Fits read their rows several times (means, Gram sums, scoring, rank
    # search); a checkpoint makes those later passes plain scans.
    return cut_lineage(forecast_rows(_days(spark, data_dir), inputs))


def weather_station_days_job(spark, data_dir):
    return _days(spark, data_dir)


def null_counts_job(spark, data_dir):
    return null_counts(load_weather(spark, data_dir))


def drop_null_columns_job(spark, data_dir):
    return drop_null_columns(load_weather(spark, data_dir))


def next_step_target_job(spark, data_dir):
    return next_step_target(_days(spark, data_dir))


def next_step_delta_job(spark, data_dir):
    return next_step_delta(_days(spark, data_dir))


def value_histogram_job(spark, data_dir):
    return value_histogram(load_weather(spark, data_dir))


def one_hot_job(spark, data_dir):
    return one_hot(load_weather(spark, data_dir))


def poly_features_job(spark, data_dir):
    return poly_features(_days(spark, data_dir))


def ols_fit_job(spark, data_dir):
    return ols_fit(_rows(spark, data_dir))


def ridge_fit_job(spark, data_dir):
    return ridge_fit(_rows(spark, data_dir))


def median_baseline_job(spark, data_dir):
    return median_baseline(_rows(spark, data_dir))


def refit_top_features_job(spark, data_dir):
    return refit_top_features(_rows(spark, data_dir))


def poly_degree_sweep_job(spark, data_dir):
    return poly_degree_sweep(_rows(spark, data_dir, POLY_INPUTS))


def ridge_alpha_sweep_job(spark, data_dir):
    return ridge_alpha_sweep(_rows(spark, data_dir, POLY_INPUTS))


def outlier_influence_job(spark, data_dir):
    return outlier_influence(_rows(spark, data_dir))


# ------------------------------------------------- DuckDB statements of the reports

STATION_DAYS_SQL = """
WITH r AS (SELECT station_id, min(region) AS region FROM weather_daily GROUP BY 1),
d AS (SELECT station_id, obs_date, """ + ", ".join(
    f"max(CASE WHEN isnan({m}) THEN NULL ELSE {m} END) AS {m}" for m in MEASURES
) + """ FROM weather_daily GROUP BY 1, 2)
SELECT d.station_id, r.region, d.obs_date, """ + ", ".join(MEASURES) + """
FROM d JOIN r ON r.station_id = d.station_id
"""

_DAYS = "WITH days AS (" + STATION_DAYS_SQL + "),\n"

NEXT_STEP_TARGET_SQL = _DAYS + """
n AS (SELECT station_id, obs_date, tave, lead(tave) OVER w AS target_tave, lead(obs_date) OVER w AS nd
      FROM days WINDOW w AS (PARTITION BY station_id ORDER BY obs_date))
SELECT station_id, obs_date, tave, target_tave FROM n WHERE nd IS NOT NULL
"""

NEXT_STEP_DELTA_SQL = _DAYS + """
n AS (SELECT station_id, obs_date, tave, lead(tave) OVER w AS nt, lead(obs_date) OVER w AS nd
      FROM days WINDOW w AS (PARTITION BY station_id ORDER BY obs_date))
SELECT station_id, obs_date, tave, nt - tave AS delta_tave FROM n WHERE nd IS NOT NULL
"""

NULL_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in MEASURES else "")
    + ") AS n_missing FROM weather_daily"
    for c in KEYS + MEASURES
)

VALUE_HISTOGRAM_SQL = """
WITH v AS (SELECT tave AS x FROM weather_daily WHERE tave IS NOT NULL AND NOT isnan(tave)),
s AS (SELECT min(x) AS lo, (max(x) - min(x)) / 50 AS w FROM v),
c AS (SELECT least(floor((x - lo) / w) + 1, 50)::INTEGER AS bin, count(*) AS n FROM v, s GROUP BY 1)
SELECT g.bin::INTEGER AS bin, lo + (g.bin - 1) * w AS lo, lo + g.bin * w AS hi, coalesce(c.n, 0) AS n
FROM (SELECT range AS bin FROM range(1, 51)) g CROSS JOIN s LEFT JOIN c ON c.bin = g.bin
ORDER BY bin
"""

ONE_HOT_SQL = """
WITH v AS (SELECT list(region ORDER BY region) AS vocab FROM (SELECT DISTINCT region FROM weather_daily))
SELECT station_id, obs_date, region,
       list_transform(vocab, lambda r: CASE WHEN r = region THEN 1 ELSE 0 END) AS onehot
FROM weather_daily, v
"""

POLY_FEATURES_SQL = _DAYS + """
x AS (SELECT station_id, obs_date, tmax AS a, tmin AS b, vp AS c FROM days
      WHERE tmax IS NOT NULL AND tmin IS NOT NULL AND vp IS NOT NULL)
SELECT station_id, obs_date, [a, b, c, a*a, a*b, a*c, b*b, b*c, c*c] AS poly FROM x
"""

_FORECAST = _DAYS + """
n AS (SELECT *, lead(tave) OVER w AS target_tave, lead(obs_date) OVER w AS nd
      FROM days WINDOW w AS (PARTITION BY station_id ORDER BY obs_date)),
f AS (SELECT * FROM n WHERE nd IS NOT NULL AND target_tave IS NOT NULL AND {filled}),
"""

MEDIAN_BASELINE_SQL = _FORECAST.format(
    filled=" AND ".join(f"{c} IS NOT NULL" for c in FORECAST_INPUTS)
) + """
m AS (SELECT median(target_tave) AS med FROM f WHERE obs_date < DATE '2024-01-01')
SELECT med AS median, avg(abs(target_tave - med)) AS mae_test, count(*) AS n_test
FROM f, m WHERE obs_date >= DATE '2024-01-01' GROUP BY med
"""

OUTLIER_INFLUENCE_SQL = _FORECAST.format(
    filled=" AND ".join(f"{c} IS NOT NULL" for c in FORECAST_INPUTS)
) + """
t AS (SELECT * FROM f WHERE obs_date < DATE '2024-01-01'),
e AS (SELECT station_id AS s, obs_date AS d FROM t ORDER BY station_id, obs_date LIMIT 1),
x AS (SELECT t.*, CASE WHEN t.station_id = e.s AND t.obs_date = e.d THEN tave + 100 ELSE tave END AS x2
      FROM t, e)
SELECT 'original' AS variant, regr_slope(target_tave, tave) AS slope,
       regr_intercept(target_tave, tave) AS intercept FROM x
UNION ALL
SELECT 'edited', regr_slope(target_tave, x2), regr_intercept(target_tave, x2) FROM x
"""
