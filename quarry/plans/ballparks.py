"""Ballpark report: batted balls joined to parks by team code.

A ball's home-team code is padded to a three-character key; a park's key is
the first three characters of its id, so one ball can meet several parks.
The park table is a small dimension: it is broadcast after a size check, so
the batted balls (and a home team with several times the usual games) are
never shuffled for the join. The per-park aggregate is partial, so every
map task sends at most one row per park name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import classify_outcome, park_key, team_key
from quarry.operators.joins import broadcast_if_small
from quarry.session import scratch_path
from quarry.sources.csv_files import through_csv
from quarry.sources.tables import read_table
from quarry.sources.text import sink_keyed_text

MEASURES = ["hit_distance_sc", "launch_speed", "launch_angle"]

REPORT_COLUMNS = [
    "home_runs", "singles", "doubles", "triples", "n_hits",
    "avg_distance", "avg_hr_distance", "avg_exit_velocity", "avg_launch_angle",
]


def hit_park_join(hits: DataFrame, parks: DataFrame) -> DataFrame:
    """Every (ball, park) pair whose keys match; unmatched balls drop out."""
    keyed_parks = parks.select(
        park_key("park_id").alias("team_key"), "park_id", "park_name"
    )
    keyed_hits = hits.select(
        "pitch_id", team_key("home_team").alias("team_key"), "events", *MEASURES
    )
    return keyed_hits.join(broadcast_if_small(keyed_parks), "team_key").select(
        "pitch_id", "team_key", "park_id", "park_name", "events", *MEASURES
    )


def ballpark_outcomes(joined: DataFrame, exact: bool = False) -> DataFrame:
    """Outcome counts and mean measures per park name over complete pairs.

    Pairs with a NULL measure are dropped (NaN is a value). By default an outcome is the first
    of home_run, single, double, triple found inside the event name (so a
    double play is a double); ``exact=True`` needs the whole name.
    """
    outcome = classify_outcome("events", exact=exact)
    complete = F.lit(True)
    for m in MEASURES:
        complete = complete & F.col(m).isNotNull()
    kept = joined.filter(complete).withColumn("outcome", outcome)

    def is_(name):
        return F.col("outcome") == name

    return kept.groupBy("park_name").agg(
        F.count_if(is_("home_run")).alias("home_runs"),
        F.count_if(is_("single")).alias("singles"),
        F.count_if(is_("double")).alias("doubles"),
        F.count_if(is_("triple")).alias("triples"),
        F.count(F.lit(1)).alias("n_hits"),
        F.avg("hit_distance_sc").alias("avg_distance"),
        F.avg(F.when(is_("home_run"), F.col("hit_distance_sc"))).alias("avg_hr_distance"),
        F.avg("launch_speed").alias("avg_exit_velocity"),
        F.avg("launch_angle").alias("avg_launch_angle"),
    )


def load_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The batted-ball and park tables of ``data_dir``."""
    return read_table(spark, data_dir, "batted_balls"), read_table(spark, data_dir, "ballparks")


def hit_park_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hit_park_join(*load_tables(spark, data_dir))


def ballpark_outcomes_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, exact: bool = False
) -> DataFrame:
    """The whole ballpark job.

    Stages the hit-park join once, aggregates it, and writes one
    ``park_name<TAB>label: value ...`` line per park to ``out_dir`` (a fresh
    folder under the checkpoint root when not given).
    """
    stage = scratch_path(spark, "hit-park-stage")
    hit_park_join(*load_tables(spark, data_dir)).write.parquet(stage)
    report = ballpark_outcomes(spark.read.parquet(stage), exact=exact)
    out_dir = out_dir or scratch_path(spark, "ballpark-report")
    sink_keyed_text(report, "park_name", REPORT_COLUMNS, out_dir, labels=REPORT_COLUMNS)
    return report


def ballpark_outcomes_whole_word_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ballpark_outcomes(hit_park_join(*load_tables(spark, data_dir)), exact=True)


def ballpark_outcomes_from_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ballpark report made from quoted CSV files of both tables.

    The hits file has the play's free text before the fields that the report
    needs, so a comma or quote read wrongly there would shift them.
    """
    hits, parks = load_tables(spark, data_dir)
    first = [c for c in hits.columns if c not in ("des", "home_team", *MEASURES)]
    hits, _ = through_csv(hits.select(*first, "des", "home_team", *MEASURES), "hits")
    parks, _ = through_csv(parks, "parks")
    return ballpark_outcomes(hit_park_join(hits, parks))


# ------------------------------------------------- DuckDB statements of the reports

HIT_PARK_JOIN_SQL = """
WITH h AS (
  SELECT *, CASE WHEN length(home_team) < 3 THEN replace(rpad(home_team, 3, ' '), ' ', '0')
                 ELSE home_team END AS team_key
  FROM batted_balls),
p AS (SELECT park_id, park_name, substr(park_id, 1, 3) AS pkey FROM ballparks)
SELECT h.pitch_id, h.team_key, p.park_id, p.park_name, h.events,
       h.hit_distance_sc, h.launch_speed, h.launch_angle
FROM h JOIN p ON h.team_key = p.pkey
"""

_OUTCOME_SQL = """
WITH j AS ({join}),
k AS (SELECT *, CASE {cases} END AS outcome FROM j
      WHERE hit_distance_sc IS NOT NULL AND launch_speed IS NOT NULL AND launch_angle IS NOT NULL)
SELECT park_name,
  count(*) FILTER (WHERE outcome = 'home_run') AS home_runs,
  count(*) FILTER (WHERE outcome = 'single') AS singles,
  count(*) FILTER (WHERE outcome = 'double') AS doubles,
  count(*) FILTER (WHERE outcome = 'triple') AS triples,
  count(*) AS n_hits,
  avg(hit_distance_sc) AS avg_distance,
  avg(hit_distance_sc) FILTER (WHERE outcome = 'home_run') AS avg_hr_distance,
  avg(launch_speed) AS avg_exit_velocity,
  avg(launch_angle) AS avg_launch_angle
FROM k GROUP BY park_name
"""

BALLPARK_OUTCOMES_SQL = _OUTCOME_SQL.format(
    join=HIT_PARK_JOIN_SQL,
    cases=" ".join(
        f"WHEN contains(events, '{o}') THEN '{o}'"
        for o in ["home_run", "single", "double", "triple"]
    ),
)

BALLPARK_OUTCOMES_WHOLE_WORD_SQL = _OUTCOME_SQL.format(
    join=HIT_PARK_JOIN_SQL,
    cases=" ".join(
        f"WHEN events = '{o}' THEN '{o}'" for o in ["home_run", "single", "double", "triple"]
    ),
)
