import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from oracle import assert_matches, duck
from quarry.plans import songs as sg

CASES = [
    (sg.joined_songs, sg.JOINED_SONGS_SQL),
    (sg.top_artist_by_songs_job, sg.TOP_ARTIST_BY_SONGS_SQL),
    (sg.loudest_artists_job, sg.LOUDEST_ARTISTS_SQL),
    (sg.hottest_song_job, sg.HOTTEST_SONG_SQL),
    (sg.top_fade_artist_job, sg.TOP_FADE_ARTIST_SQL),
    (sg.duration_extremes_job, sg.DURATION_EXTREMES_SQL),
    (sg.top_energetic_songs_job, sg.TOP_ENERGETIC_SONGS_SQL),
    (sg.segment_feature_means_job, sg.SEGMENT_FEATURE_MEANS_SQL),
    (sg.artist_term_extremes_job, sg.ARTIST_TERM_EXTREMES_SQL),
    (sg.song_profile_job, sg.SONG_PROFILE_SQL),
    (sg.yearly_trends_job, sg.YEARLY_TRENDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_song_reports_match_sql(spark, scale, job, sql):
    d = data_dir(scale)
    assert_matches(job(spark, d), d, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_accounts_for_every_line(spark, scale):
    d = data_dir(scale)
    q = sg.song_line_quarantine_job(spark, d)
    joined = sg.joined_songs(spark, d).count()
    con = duck(d)
    for source, table in (("analysis", "song_analysis"), ("metadata", "song_metadata")):
        total = con.execute(f"SELECT count(*) FROM {table}").fetchall()[0][0]
        assert q.filter(F.col("source") == source).count() + joined == total
    reasons = {r.reason for r in q.select("reason").distinct().collect()}
    assert reasons <= {"width", "unmatched", "superseded"}


def test_duration_extremes_approx_is_close(spark):
    d = data_dir("sf0.01")
    exact = {r.kind: r.duration for r in sg.duration_extremes_job(spark, d).collect()}
    approx = {r.kind: r.duration for r in sg.duration_extremes_approx_job(spark, d).collect()}
    assert approx["shortest"] == exact["shortest"]
    assert approx["longest"] == exact["longest"]
    durations = sorted(
        r.duration for r in sg.distinct_mean_durations(sg.joined_songs(spark, d)).collect()
    )
    n = len(durations)
    rank = durations.index(approx["median"])
    assert abs(rank - n // 2) <= 0.01 * n + 1e-9


def test_hand_made_lines(spark):
    fields = ["x"] * 32
    fields[0], fields[1], fields[4], fields[9] = "S1", "nan", "10.0", "1e400"
    good = "|".join(fields)
    other = good.replace("S1", "S2", 1)
    meta = ["m"] * 14
    meta[6], meta[7], meta[8], meta[10], meta[13] = "Artist", "S1", "Song", "", "1999"
    analysis = spark.createDataFrame(
        [(good,), (good,), (good + "|",), (other,), ("S9|1",), ("",)], "line string"
    )
    metadata = spark.createDataFrame([("|".join(meta),)], "line string")
    songs = sg.typed_songs(analysis, metadata).collect()
    assert len(songs) == 1
    s = songs[0]
    assert s.song_id == "S1" and s.hotness is None and s.loudness is None
    assert s.duration == 10.0 and s.year == 1999 and s.terms == ""
    q = sg.song_line_quarantine(analysis, metadata).collect()
    reasons = sorted(((r.source, r.reason, r.song_id) for r in q), key=str)
    # Three copies of S1's line (a trailing '|' is an empty trailing field):
    # one is used, two are superseded; S2 has no metadata; two lines are too short.
    assert reasons == sorted(
        [
            ("analysis", "superseded", "S1"),
            ("analysis", "superseded", "S1"),
            ("analysis", "unmatched", "S2"),
            ("analysis", "width", None),
            ("analysis", "width", "S9"),
        ],
        key=str,
    )
    terms = sg.artist_term_extremes(sg.typed_songs(analysis, metadata)).collect()
    # One artist with the single empty term: no 'unique' winner, but 'generic'.
    assert [(r.kind, r.n_terms) for r in terms] == [("generic", 1)]


def test_quarantine_does_not_depend_on_partitioning(spark):
    from oracle import rows_of_spark

    a, m = sg.load_song_lines(spark, data_dir("odd"))
    base = rows_of_spark(sg.song_line_quarantine(a, m))
    moved = rows_of_spark(sg.song_line_quarantine(a.repartition(7), m.repartition(3)))
    assert sorted(base, key=str) == sorted(moved, key=str)


def test_repeated_lines_are_regenerated_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(sg, "COPY_CHUNK", 10)
    fields = ["1"] * 32
    fields[0] = "SX"
    meta = ["m"] * 14
    meta[7] = "SX"
    analysis = spark.createDataFrame([("|".join(fields),)] * 25 + [("a|b",)] * 13, "line string")
    metadata = spark.createDataFrame([("|".join(meta),)], "line string")
    q = sg.song_line_quarantine(analysis, metadata)
    counts = {r.reason: r["count"] for r in q.groupBy("reason").count().collect()}
    assert counts == {"superseded": 24, "width": 13}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_matches_sql(spark, scale):
    d = data_dir(scale)
    assert_matches(sg.song_line_quarantine(*sg.load_song_lines(spark, d)), d, sg.SONG_LINE_QUARANTINE_SQL)
