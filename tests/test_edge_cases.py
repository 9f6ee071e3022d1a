"""Hand-made rows for boundary cases of the reports and operators."""

import datetime as dt

import pytest
from quarry.plans import games, molecules, songs, weather


def _songs(spark, rows):
    base = {c: None for c in songs.SONG_COLUMNS}
    full = []
    for i, r in enumerate(rows):
        d = dict(base, song_id=f"S{i}", artist_name="a", title=f"t{i}")
        d.update(r)
        full.append(tuple(d[c] for c in songs.SONG_COLUMNS))
    schema = ", ".join(
        f"{c} {'double' if c in songs.ANALYSIS_DOUBLES else 'int' if c == 'year' else 'string'}"
        for c in songs.SONG_COLUMNS
    )
    return spark.createDataFrame(full, schema)


def test_hotness_range_and_ties(spark):
    df = _songs(spark, [
        {"hotness": float("nan"), "title": "nan"},
        {"hotness": 0.0009, "title": "low"},
        {"hotness": 0.001, "title": "edge"},
        {"hotness": 1.0, "title": "b"},
        {"hotness": 1.0, "title": "a"},
        {"hotness": 1.1, "title": "over"},
    ])
    got = [(r.title, r.hotness) for r in songs.hottest_song(df, k=3).collect()]
    assert got == [("a", 1.0), ("b", 1.0), ("edge", 0.001)]


def test_no_positive_fade_total_gives_no_row(spark):
    df = _songs(spark, [{"fade_in": 0.0, "duration": 10.0, "fade_out_start": 10.0},
                        {"fade_in": 1.0, "duration": 10.0, "fade_out_start": 12.0}])
    assert songs.top_fade_artist(df).count() == 0


def test_duration_extremes_upper_median_and_title_merge(spark):
    df = _songs(spark, [
        {"title": "zero", "duration": 0.0},
        {"title": "x", "duration": 10.0}, {"title": "x", "duration": 20.0},
        {"title": "y", "duration": 15.0},
        {"title": "w", "duration": 30.0},
    ])
    got = {r.kind: (r.title, r.duration) for r in songs.duration_extremes(df).collect()}
    # Distinct means 0, 15 (shared by x and y; the greater title wins), 30: n = 3.
    assert got == {"shortest": ("zero", 0.0), "median": ("y", 15.0), "longest": ("w", 30.0)}
    df2 = _songs(spark, [{"title": t, "duration": d} for t, d in [("a", 1.0), ("b", 2.0), ("c", 3.0), ("d", 4.0)]])
    assert {r.kind: r.title for r in songs.duration_extremes(df2).collect()}["median"] == "c"


def test_segment_lists_of_zero_one_and_many_items(spark):
    df = _songs(spark, [{"seg_start": "[]"}, {"seg_start": "[2.0]"}, {"seg_start": "[1, 2 3,,x]"}])
    got = {r.feature: r.avg_value for r in songs.segment_feature_means(df).collect()}
    assert got["start_time"] == pytest.approx((2.0 + 2.0) / 2)
    assert got["pitch"] is None


def test_exactly_ninety_percent_zeros_is_dropped(spark):
    rows = [(i, [0.0, 1.0] if i < 9 else [1.0, 1.0], "RB") for i in range(10)]
    df = spark.createDataFrame(rows, "mol_id long, descriptors array<double>, label string")
    assert molecules.drop_sparse_columns(df).first().descriptors == [1.0]


def test_constant_position_standardizes_to_zero(spark):
    df = spark.createDataFrame([(1, [5.0, 1.0], 1), (2, [5.0, 3.0], -1)], "mol_id long, features array<double>, y int")
    out = sorted(molecules.standardize_features(df).collect())
    assert [r.features for r in out] == [[0.0, -1.0], [0.0, 1.0]]


def test_one_row_series_is_dropped(spark):
    measures = ", ".join(f"{m} double" for m in weather.MEASURES)
    df = spark.createDataFrame(
        [("A", "r", dt.date(2020, 1, 1)) + (1.0,) * 8],
        f"station_id string, region string, obs_date date, {measures}",
    )
    assert weather.next_step_target(weather.station_days(df)).count() == 0


def test_incomplete_last_bin_is_dropped(spark):
    # Made-up log of 23 finished one-move games in one run: X wins on even episodes.
    rows = [(1, 0, e, 8, "X", [0] * 9, 0, 1.0 if e % 2 == 0 else 0.0, 0.1) for e in range(23)]
    moves = spark.createDataFrame(
        rows,
        "run_id long, config_id int, episode long, step int, player string, board array<int>, "
        "action int, reward double, q double",
    )
    bins = sorted((r.bin, r.wins, r.draws) for r in games.outcome_bins(games.finished_games(moves)).collect())
    assert bins == [(0, 5, 5), (1, 5, 5)]
    tail = games.tail_mean(games.finished_games(moves), moves).first()
    # The last ceil(23 / 5) = 5 games are episodes 18..22: three wins.
    assert tail.mean_outcome == pytest.approx(3 / 5) and tail.n_runs == 1
