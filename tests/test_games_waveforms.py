import pytest

from conftest import data_dir
from oracle import assert_matches
from quarry.plans import games as gm

SQL_CASES = [
    (gm.outcome_bins_job, gm.OUTCOME_BINS_SQL),
    (gm.tail_mean_job, gm.TAIL_MEAN_SQL),
    (gm.td_targets_job, gm.TD_TARGETS_SQL),
    (gm.greedy_action_job, gm.GREEDY_ACTION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_reports_match_sql(spark, scale, job, sql):
    d = data_dir(scale)
    assert_matches(job(spark, d), d, sql)


def test_rank_within_crosses_blocks(spark):
    from quarry.operators.ranking import rank_within

    rows = [(1, e) for e in (3, 9, 10, 25, 26, 40)] + [(2, 5), (2, 1)]
    df = spark.createDataFrame(rows, "run_id long, episode long")
    got = sorted((r.run_id, r.episode, r._rank) for r in rank_within(df, ["run_id"], "episode", 8).collect())
    assert got == [(1, 3, 0), (1, 9, 1), (1, 10, 2), (1, 25, 3), (1, 26, 4), (1, 40, 5), (2, 1, 0), (2, 5, 1)]


def test_td_targets_hand_made_game(spark):
    empty = [0] * 9
    # A made-up five-move game that X wins, with one move logged twice
    # (the copy lacks its value).
    rows = [
        (1, 0, 7, 0, "X", empty, 0, 0.0, 0.5),
        (1, 0, 7, 1, "O", empty, 1, 0.0, 0.25),
        (1, 0, 7, 2, "X", empty, 2, 0.0, 0.75),
        (1, 0, 7, 2, "X", empty, 2, 0.0, None),
        (1, 0, 7, 3, "O", empty, 3, 0.0, None),
        (1, 0, 7, 4, "X", empty, 4, 1.0, 0.9),
    ]
    moves = spark.createDataFrame(
        rows,
        "run_id long, config_id int, episode long, step int, player string, board array<int>, "
        "action int, reward double, q double",
    )
    got = {r.step: (r.reward, r.target) for r in gm.td_targets(moves).collect()}
    assert got[0] == (0.0, 0.75)
    assert got[1][0] == 0.0 and got[1][1] is None  # next O value is missing
    assert got[2] == (0.0, 0.9)
    assert got[3] == (-1.0, -1.0)  # O's last move carries the negated final reward
    assert got[4] == (1.0, 1.0)
    games = gm.finished_games(moves).collect()
    assert [(g.episode, g.outcome) for g in games] == [(7, 1.0)]
