"""Jobs run from the raw file layouts (small files written by the tests)."""

import os


from quarry.plans import ballparks, molecules, movies, songs, weather
from quarry.sources import formats


def _write(path, text):
    with open(path, "w") as f:
        f.write(text)
    return path


def test_song_text_files(spark, tmp_out):
    fields = ["0.5"] * 32
    fields[0], fields[17] = "SOAAA", "[1, 2]"
    meta = ["x"] * 14
    meta[6], meta[7], meta[8], meta[10], meta[13] = "Band", "SOAAA", "Tune", "rock pop", "2001"
    a = _write(os.path.join(tmp_out, "analysis.txt"), "|".join(fields) + "\nshort|line\n")
    m = _write(os.path.join(tmp_out, "metadata.txt"), "|".join(meta) + "\n")
    joined = songs.typed_songs(formats.read_lines(spark, a), formats.read_lines(spark, m)).collect()
    assert [(r.song_id, r.artist_name, r.year, r.tempo) for r in joined] == [("SOAAA", "Band", 2001, 0.5)]


def test_ballpark_csv_exports(spark, tmp_out):
    def hit(team, event, dist):
        # A made-up 92-field export row; field 3 holds a quoted description.
        f = ["0"] * 92
        f[3] = '"Lined out, to ""left"""'
        f[8], f[19], f[52], f[53], f[54] = event, team, dist, "100", "20"
        return ",".join(f)

    header = ",".join(f"c{i}" for i in range(92))
    hits = _write(os.path.join(tmp_out, "hits.csv"), "\n".join([header, hit("SF", "home_run", "400"),
                                                             hit("SF", "double_play", "NA")]) + "\n")
    parks = _write(os.path.join(tmp_out, "parks.csv"), 'id,name\nSF001,"Bay Park, West"\n')
    h, p = formats.read_ballpark_csv(spark, hits, parks)
    report = ballparks.ballpark_outcomes(ballparks.hit_park_join(h, p)).collect()
    assert [(r.park_name, r.home_runs, r.n_hits) for r in report] == [("Bay Park, West", 1, 1)]


def test_movie_csvs(spark, tmp_out):
    _write(os.path.join(tmp_out, "movies.csv"), 'movieId,title,genres\n1,"Heat, The (1995)",Action|Crime\n')
    _write(os.path.join(tmp_out, "ratings.csv"), "userId,movieId,rating,timestamp\n7,1,4.0,946684800\n8,1,2.0,946684801\n")
    _write(os.path.join(tmp_out, "genome-tags.csv"), "tagId,tag\n1,noir\n")
    _write(os.path.join(tmp_out, "genome-scores.csv"), "movieId,tagId,relevance\n1,1,0.75\n")
    t = formats.read_movie_csvs(spark, tmp_out)
    assert {r.genre: r.avg_rating for r in movies.genre_avg_rating(t["movies"], t["ratings"]).collect()} == {
        "action": 3.0, "crime": 3.0}
    tags = movies.tag_avg_rating(t["genome_scores"], t["genome_tags"], t["movies"], t["ratings"]).collect()
    assert [(r.tag, r.avg_rating) for r in tags] == [("noir", 3.0)]
    assert {r.year for r in movies.movies_per_year(t["movies"]).collect()} == {"1995"}


def test_weather_text(spark, tmp_out):
    text = "day tave tmax tmin vp rhmax rhmin pp gust\n0 1.0 2 0 1 90 50 0 ***\n1 3.0 4 2 1 90 50 0 5\n"
    w = formats.read_weather_text(spark, _write(os.path.join(tmp_out, "w.txt"), text), "WS1", "plains", "2020-01-01")
    rows = weather.next_step_target(weather.station_days(w)).collect()
    assert [(str(r.obs_date), r.tave, r.target_tave) for r in rows] == [("2020-01-01", 1.0, 3.0)]


def test_descriptor_matrix(spark, tmp_out):
    m = formats.read_descriptor_matrix(spark, _write(os.path.join(tmp_out, "qsar.csv"), "1;?;RB\n0;2;NRB\n"))
    rows = sorted(molecules.prepared_molecules(m).collect())
    assert [(r.mol_id, r.features, r.y) for r in rows] == [(0, [1.0, 0.0], 1), (1, [0.0, 2.0], -1)]
