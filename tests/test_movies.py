import pytest

from conftest import data_dir
from oracle import assert_matches
from quarry.plans import movies as mv

CASES = [
    (mv.movies_per_year_job, mv.MOVIES_PER_YEAR_SQL, True),
    (mv.avg_genres_per_movie_job, mv.AVG_GENRES_PER_MOVIE_SQL, False),
    (mv.genre_avg_rating_job, mv.GENRE_AVG_RATING_SQL, False),
    (mv.top_genre_combos_job, mv.TOP_GENRE_COMBOS_SQL, True),
    (mv.genre_movie_count_job, mv.GENRE_MOVIE_COUNT_SQL, False),
    (mv.movies_per_genre_job, mv.MOVIES_PER_GENRE_SQL, False),
    (mv.tag_avg_rating_job, mv.TAG_AVG_RATING_SQL, False),
    (mv.movie_rating_counts_job, mv.MOVIE_RATING_COUNTS_SQL, False),
    (mv.movie_load_check_job, mv.MOVIE_LOAD_CHECK_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_movie_reports_match_sql(spark, scale, job, sql, ordered):
    d = data_dir(scale)
    assert_matches(job(spark, d), d, sql, ordered=ordered)


def test_genre_rules_on_hand_made_rows(spark):
    movies = spark.createDataFrame(
        [
            (1, "A (1999)", "Comedy|comedy"),
            (2, "B (2000) (2001)", "\\N"),
            (3, "C", None),
            (4, "D (123)", "Drama|"),
            (5, "E (2000)", "(no genres listed)"),
        ],
        "movie_id long, title string, genres string",
    )
    ratings = spark.createDataFrame(
        [(1, 1, 4.0), (1, 1, 4.0), (2, 1, None), (3, 4, 2.0), (4, 99, 5.0)],
        "user_id long, movie_id long, rating double",
    )
    years = {r.year: r.n for r in mv.movies_per_year(movies).collect()}
    assert years == {"1999": 1, "2000": 2}
    assert mv.genre_movie_count(movies).first().n == 2
    # Lengths: 2, 0 (\N), 0 (NULL), 1 (trailing empty piece dropped), 1.
    assert mv.avg_genres_per_movie(movies).first().avg_genres == pytest.approx(4 / 5)
    means = {r.genre: r.avg_rating for r in mv.genre_avg_rating(movies, ratings).collect()}
    # Both comedy entries of film 1 pair with its three rating rows; the null
    # rating is a pair but not a value. Film 99 is unknown and ignored; film 4's
    # trailing '|' leaves an empty piece, which is a genre of its own here.
    assert means == {"comedy": 4.0, "drama": 2.0, "": 2.0}
    per_genre = {r.genre: r.n for r in mv.movies_per_genre(movies).collect()}
    assert per_genre["Comedy"] == 1 and per_genre["comedy"] == 1 and per_genre["\\N"] == 1
