import pytest

from conftest import data_dir
from oracle import assert_matches
from quarry.plans import ballparks as bp


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hit_park_join_matches_sql(spark, scale):
    d = data_dir(scale)
    assert_matches(bp.hit_park_join_job(spark, d), d, bp.HIT_PARK_JOIN_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_outcomes_match_sql(spark, scale, tmp_out):
    d = data_dir(scale)
    report = bp.ballpark_outcomes_job(spark, d, out_dir=tmp_out + "/report")
    assert_matches(report, d, bp.BALLPARK_OUTCOMES_SQL)
    lines = spark.read.text(tmp_out + "/report").collect()
    assert len(lines) == report.count()
    assert all("\thome_runs: " in r.value for r in lines)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_word_outcomes_match_sql(spark, scale):
    d = data_dir(scale)
    assert_matches(
        bp.ballpark_outcomes_whole_word_job(spark, d), d, bp.BALLPARK_OUTCOMES_WHOLE_WORD_SQL
    )


def test_team_keys_and_outcomes_on_hand_made_rows(spark):
    hits = spark.createDataFrame(
        [
            (1, "SF", "double_play", 100.0, 90.0, 10.0),
            (2, "K ", "home_run", 400.0, 105.0, 30.0),
            (3, "NYYA", "single", 200.0, 80.0, 5.0),
            (4, "SF", "home_run", None, 100.0, 20.0),
            (5, "SF", "single", 150.0, 85.0, 12.0),
            (5, "SF", "single", 150.0, 85.0, 12.0),
        ],
        "pitch_id long, home_team string, events string, hit_distance_sc double, "
        "launch_speed double, launch_angle double",
    )
    parks = spark.createDataFrame(
        [("SF001", "Bay Park"), ("SF002", "Old Bay"), ("K0001", "Kay Field"), ("NYY01", "Bronx")],
        "park_id string, park_name string",
    )
    joined = bp.hit_park_join(hits, parks)
    keys = sorted({(r.pitch_id, r.team_key) for r in joined.collect()})
    # 'SF' pads to 'SF0' and 'K ' to 'K00'; 'NYYA' stays whole and matches no park.
    assert keys == [(1, "SF0"), (2, "K00"), (4, "SF0"), (5, "SF0")]
    report = {r.park_name: r for r in bp.ballpark_outcomes(joined).collect()}
    bay = report["Bay Park"]
    # The double play counts as a double; ball 4 lacks a distance; ball 5 is repeated.
    assert (bay.home_runs, bay.singles, bay.doubles, bay.n_hits) == (0, 2, 1, 3)
    assert bay.avg_hr_distance is None
    exact = {r.park_name: r for r in bp.ballpark_outcomes(joined, exact=True).collect()}
    assert exact["Bay Park"].doubles == 0
