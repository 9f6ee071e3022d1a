"""Statistics of logged self-play games (tic-tac-toe).

The log holds one row per move. Repeated rows are merged per (episode,
step); a game's outcome is the reward of its highest-step move. Games are
ranked within their run by episode with block offsets (see
``operators.ranking.rank_within``), so a run with a very large share of the
games is still ranked by many tasks. Per-game and per-board work is keyed
by episode or board, where every group is small (at most nine moves, at
most nine actions), and boards seen in every game collapse map-side in
partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators.ranking import rank_within
from quarry.session import arrow_tasks
from quarry.sources.tables import read_table

LAST_STEP = 8


def load_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logged moves of ``data_dir``."""
    return read_table(spark, data_dir, "game_moves")


def unique_moves(moves: DataFrame) -> DataFrame:
    """One row per (episode, step); copies differing only by a NULL q keep the value."""
    cols = ["run_id", "config_id", "player", "board", "action", "reward", "q"]
    return moves.groupBy("episode", "step").agg(*[F.max(c).alias(c) for c in cols])


def finished_games(moves: DataFrame) -> DataFrame:
    """(run_id, episode, outcome) of games whose last move ends them."""
    last = unique_moves(moves).groupBy("episode").agg(
        F.max("run_id").alias("run_id"),
        F.max_by(F.struct("step", "reward"), "step").alias("last"),
    )
    done = (F.col("last.reward").isin(1.0, -1.0)) | (F.col("last.step") == LAST_STEP)
    return last.filter(done).select(
        "run_id", "episode", F.col("last.reward").alias("outcome")
    )


def outcome_bins(games: DataFrame, size: int = 10) -> DataFrame:
    """Per run, consecutive groups of ``size`` finished games; a short last group is dropped."""
    ranked = rank_within(games, ["run_id"], "episode")
    binned = ranked.withColumn("bin", F.floor(F.col("_rank") / size).cast("int"))
    return (
        binned.groupBy("run_id", "bin")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("outcome").alias("mean_outcome"),
            F.count_if(F.col("outcome") == 1).alias("wins"),
            F.count_if(F.col("outcome") == 0).alias("draws"),
            F.count_if(F.col("outcome") == -1).alias("losses"),
        )
        .filter(F.col("_n") == size)
        .drop("_n")
    )


def tail_mean(games: DataFrame, moves: DataFrame, parts: int = 5) -> DataFrame:
    """Per configuration, the mean over runs of each run's last-fifth mean outcome."""
    ranked = rank_within(games, ["run_id"], "episode")
    sizes = games.groupBy("run_id").agg(F.count(F.lit(1)).alias("_n"))
    tail = (
        ranked.join(sizes, "run_id")
        .filter(F.col("_rank") >= F.col("_n") - F.ceil(F.col("_n") / parts))
        .groupBy("run_id")
        .agg(F.avg("outcome").alias("tail"))
    )
    configs = moves.select("run_id", "config_id").distinct()
    return configs.join(tail, "run_id").groupBy("config_id").agg(
        F.avg("tail").alias("mean_outcome"), F.count(F.lit(1)).alias("n_runs")
    )


def td_targets(moves: DataFrame, gamma: float = 1.0) -> DataFrame:
    """Target of every move: its reward plus gamma times its player's next logged value.

    A move's reward is the game's final reward on its player's last move
    (negated for 'O'), else 0. After a player's last move the next value is 0.
    """
    mv = unique_moves(moves)
    per_player = Window.partitionBy("episode", "player").orderBy("step")
    per_game = Window.partitionBy("episode")
    final = F.max_by("reward", "step").over(per_game)
    has_next = F.lead("step").over(per_player).isNotNull()
    sign = F.when(F.col("player") == "O", -1.0).otherwise(1.0)
    r = F.when(has_next, F.lit(0.0)).otherwise(final) * sign
    next_q = F.when(has_next, F.lead("q").over(per_player)).otherwise(F.lit(0.0))
    return mv.select(
        "episode", "step", "player",
        r.alias("reward"),
        (r + F.lit(gamma) * next_q).alias("target"),
    )


def greedy_action(moves: DataFrame) -> DataFrame:
    """Per board, the action with the highest mean logged value; lowest action on a tie."""
    pairs = (
        unique_moves(moves)
        .filter(F.col("q").isNotNull())
        .groupBy("board", "action")
        .agg(F.avg("q").alias("q"))
    )
    best = pairs.groupBy("board").agg(
        F.max(F.struct("q", (-F.col("action")).alias("neg"))).alias("b")
    )
    return best.select("board", (-F.col("b.neg")).cast("int").alias("action"), F.col("b.q").alias("q"))


# ---------------------------------------------------------- (spark, dir) jobs


def outcome_bins_job(spark, data_dir):
    return outcome_bins(finished_games(load_moves(spark, data_dir)))


def tail_mean_job(spark, data_dir):
    moves = load_moves(spark, data_dir)
    return tail_mean(finished_games(moves), moves)


def td_targets_job(spark, data_dir):
    return td_targets(load_moves(spark, data_dir))


def greedy_action_job(spark, data_dir):
    return greedy_action(load_moves(spark, data_dir))


# ------------------------------------------------- DuckDB statements of the reports

_MOVES = """
WITH mv AS (
  SELECT episode, step, max(run_id) AS run_id, max(config_id) AS config_id, max(player) AS player,
         max(board) AS board, max(action) AS action, max(reward) AS reward, max(q) AS q
  FROM game_moves GROUP BY episode, step),
g AS (SELECT episode, max(run_id) AS run_id, arg_max(reward, step) AS outcome, max(step) AS last_step
      FROM mv GROUP BY episode),
f AS (SELECT run_id, episode, outcome FROM g WHERE outcome IN (1, -1) OR last_step = 8),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY episode) - 1 AS rk FROM f)
"""

OUTCOME_BINS_SQL = _MOVES + """
SELECT run_id, (rk // 10)::INTEGER AS bin, avg(outcome) AS mean_outcome,
       count(*) FILTER (WHERE outcome = 1) AS wins, count(*) FILTER (WHERE outcome = 0) AS draws,
       count(*) FILTER (WHERE outcome = -1) AS losses
FROM r GROUP BY run_id, rk // 10 HAVING count(*) = 10
"""

TAIL_MEAN_SQL = _MOVES + """
, n AS (SELECT run_id, count(*) AS n FROM f GROUP BY run_id),
t AS (SELECT r.run_id, avg(outcome) AS tm FROM r JOIN n ON n.run_id = r.run_id
      WHERE rk >= n - ceil(n / 5.0) GROUP BY r.run_id),
c AS (SELECT DISTINCT run_id, config_id FROM game_moves)
SELECT config_id, avg(tm) AS mean_outcome, count(*) AS n_runs
FROM c JOIN t ON t.run_id = c.run_id GROUP BY config_id
"""

TD_TARGETS_SQL = _MOVES + """
, e AS (SELECT episode, arg_max(reward, step) AS fin FROM mv GROUP BY episode),
x AS (SELECT mv.*, lead(q) OVER w AS nq, lead(step) OVER w AS ns
      FROM mv WINDOW w AS (PARTITION BY episode, player ORDER BY step)),
y AS (SELECT x.episode, x.step, x.player,
        (CASE WHEN ns IS NULL THEN e.fin ELSE 0.0 END) * (CASE WHEN player = 'O' THEN -1.0 ELSE 1.0 END) AS r,
        CASE WHEN ns IS NULL THEN 0.0 ELSE nq END AS nq
      FROM x JOIN e ON e.episode = x.episode)
SELECT episode, step, player, r AS reward, r + 1.0 * nq AS target FROM y
"""

GREEDY_ACTION_SQL = _MOVES + """
, p AS (SELECT board, action, avg(q) AS q FROM mv WHERE q IS NOT NULL GROUP BY board, action)
SELECT board, action, q FROM (
  SELECT *, row_number() OVER (PARTITION BY board ORDER BY q DESC, action) AS rn FROM p)
WHERE rn = 1
"""


# ---------------------------------------------------------- action values


def _move_features():
    """Board cells followed by a one-hot of the action: 18 inputs."""
    onehot = F.transform(F.sequence(F.lit(0), F.lit(8)), lambda i: F.when(i == F.col("action"), 1.0).otherwise(0.0))
    return F.concat(F.transform("board", lambda c: c.cast("double")), onehot)


def _targets_from(values: DataFrame, value_col: str, gamma: float) -> DataFrame:
    """TD targets r + gamma * value of the same player's next move (0 after the last)."""
    per_player = Window.partitionBy("episode", "player").orderBy("step")
    final = F.max_by("reward", "step").over(Window.partitionBy("episode"))
    has_next = F.lead("step").over(per_player).isNotNull()
    sign = F.when(F.col("player") == "O", -1.0).otherwise(1.0)
    r = F.when(has_next, F.lit(0.0)).otherwise(final) * sign
    nxt = F.when(has_next, F.lead(value_col).over(per_player)).otherwise(F.lit(0.0))
    return values.withColumn("target", r + F.lit(gamma) * nxt)


def action_value_fit(
    moves: DataFrame, hidden=(20,), gamma: float = 1.0, rounds: int = 3, epochs: int = 100, lr: float = 0.01
) -> DataFrame:
    """Fit one network per player valuing (board, action), refitted to TD targets each round.

    Round 0 bootstraps from the logged values; each later round recomputes
    the targets from the previous round's networks. Targets are a window per
    (episode, player), at most five moves. Between rounds the scored moves
    are checkpointed, so the plan does not grow with the number of rounds.
    A network sees each (board, action) pair once, with the mean of its targets
    and the number of its moves: the squared error has the same gradient then as
    over all moves, and the game has only so many pairs however many are logged.
    Returns (round, player, n, rmse) of each fit on its own targets.
    """
    import numpy as np

    from quarry.operators.networks import NetShape, NetSpec, fit_full_batch, forward
    from quarry.session import cut_lineage

    mv = cut_lineage(
        unique_moves(moves).select(
            "episode", "step", "player", "reward", "q", _move_features().alias("x")
        )
    )
    shape = NetShape(1, 18, dense=list(hidden), outputs=1, act="tanh")
    values = mv.withColumn("value", F.col("q"))
    results = []
    for rnd in range(rounds):
        data = cut_lineage(
            _targets_from(values, "value", gamma)
            .filter(F.col("target").isNotNull())
        )
        pairs = (
            data.groupBy("player", "x")
            .agg(F.array(F.avg("target")).alias("t"), F.count(F.lit(1)).alias("times"))
            .withColumn("isX", F.col("player") == "X")
            .withColumn("isO", F.col("player") == "O")
        )
        specs = [NetSpec("X", shape, "isX", seed=rnd), NetSpec("O", shape, "isO", seed=rnd)]
        fits = fit_full_batch(cut_lineage(pairs), specs, "x", "t", epochs, lr, weight="times")
        params = {s.name: (s, fits[s.name].params) for s in specs}

        def score(batches, params=params):
            for pdf in batches:
                if len(pdf) == 0:
                    continue
                x = np.stack(pdf["x"].to_numpy()).astype("float64")
                out = np.zeros(len(pdf))
                for player, (spec, p) in params.items():
                    m = (pdf["player"] == player).to_numpy()
                    if m.any():
                        out[m] = forward(spec.shape, p, x[m])[:, 0]
                yield pdf.assign(value=out)

        from pyspark.sql.types import DoubleType, StructField, StructType

        out_schema = StructType([*mv.schema.fields, StructField("value", DoubleType())])
        scored = cut_lineage(arrow_tasks(mv).mapInPandas(score, out_schema))
        err = data.select("episode", "step", "player", "target").join(
            scored.select("episode", "step", "value"), ["episode", "step"]
        )
        summary = err.groupBy("player").agg(
            F.count(F.lit(1)).alias("n"),
            F.sqrt(F.avg((F.col("value") - F.col("target")) ** 2)).alias("rmse"),
        )
        results.append(summary.withColumn("round", F.lit(rnd)))
        values = scored
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("round", "player", "n", "rmse").orderBy("round", "player")


def action_value_fit_job(spark, data_dir):
    return action_value_fit(load_moves(spark, data_dir))
