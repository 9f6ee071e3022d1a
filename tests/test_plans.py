"""Plan shape and partition independence of the relational jobs."""

import contextlib
import io
import re

import pytest

from conftest import data_dir
from oracle import rows_of_spark
from quarry.plans import ballparks, games, molecules, movies, songs, weather

JOBS = [
    movies.genre_avg_rating_job,
    movies.tag_avg_rating_job,
    movies.top_genre_combos_job,
    songs.joined_songs,
    songs.loudest_artists_job,
    songs.artist_term_extremes_job,
    ballparks.hit_park_join_job,
    ballparks.ballpark_outcomes_whole_word_job,
    weather.weather_station_days_job,
    weather.next_step_target_job,
    games.outcome_bins_job,
    games.td_targets_job,
    games.greedy_action_job,
    molecules.prepared_molecules_job,
    molecules.train_test_split_job,
    molecules.kfold_assign_job,
    molecules.zero_counts_by_column_job,
]


def _plan(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_rows_and_no_global_windows(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")), "simple")
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert not re.search(r"Window \[[^\n]*?\], \[\], ", plan), plan


def test_reports_do_not_depend_on_partitioning(spark):
    d = data_dir("sf0.01")
    mv, rt = movies.load_movies(spark, d), movies.load_ratings(spark, d)
    base = rows_of_spark(movies.genre_avg_rating(mv, rt))
    moved = rows_of_spark(movies.genre_avg_rating(mv.repartition(7), rt.repartition(13, "user_id")))
    assert sorted(base, key=str) == sorted(moved, key=str)
    a, m = songs.load_song_lines(spark, d)
    s1 = rows_of_spark(songs.typed_songs(a, m))
    s2 = rows_of_spark(songs.typed_songs(a.repartition(5), m.repartition(3)))
    assert sorted(s1, key=str) == sorted(s2, key=str)
    w = weather.load_weather(spark, d)
    t1 = rows_of_spark(weather.next_step_target(weather.station_days(w)))
    t2 = rows_of_spark(weather.next_step_target(weather.station_days(w.repartition(11))))
    assert sorted(t1, key=str) == sorted(t2, key=str)


def test_filters_reach_the_parquet_scan(spark):
    d = data_dir("sf0.01")
    tags = _plan(movies.tag_avg_rating_job(spark, d))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(relevance,0\.5\)", tags), tags
    outcomes = _plan(ballparks.ballpark_outcomes_whole_word_job(spark, d))
    for col in ("hit_distance_sc", "launch_speed", "launch_angle"):
        assert f"IsNotNull({col})" in outcomes


def test_scans_read_only_needed_columns(spark):
    d = data_dir("sf0.01")
    plan = _plan(movies.genre_avg_rating_job(spark, d))
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan
    assert "user_id" not in plan and "rated_at" not in plan
