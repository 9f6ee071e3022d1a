"""Movie reports over films, ratings and genome tags.

Ratings are by far the largest table and one film can hold a large share of
them. Every report that needs ratings therefore first reduces them to one row
per film (rating sum, rated count, row count) with a partial, map-side
combined aggregate, and only then joins to genres or tags. A hot film
collapses to one row per map task before any shuffle, and the genre or tag
fan-out multiplies films, not ratings. Means are always carried as sums and
counts, never as a mean of means.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import extract_year, list_length, split_list
from quarry.sources.csv_files import through_csv
from quarry.sources.tables import read_table
from quarry.sources.text import scan_keyed_text, sink_keyed_text


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film id, title and genre list from ``data_dir``."""
    return read_table(spark, data_dir, "movies").select("movie_id", "title", "genres")


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating rows of ``data_dir``."""
    return read_table(spark, data_dir, "ratings")


def rating_stats_per_movie(ratings: DataFrame) -> DataFrame:
    """One row per film: sum and count of non-null ratings, and all rating rows."""
    return ratings.groupBy("movie_id").agg(
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("n_rated"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def _mean(sum_col: str, n_col: str):
    return F.when(F.col(n_col) > 0, F.col(sum_col) / F.col(n_col))


# ---------------------------------------------------------------- reports


def movies_per_year(movies: DataFrame) -> DataFrame:
    """Films per release year, the year being the first '(dddd)' in the title."""
    year = extract_year("title")
    return (
        movies.select(year.alias("year"))
        .filter(F.col("year") != "")
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("year")
    )


def avg_genres_per_movie(movies: DataFrame) -> DataFrame:
    """Mean genre-list length over all films; NULL lists and '\\N' count 0."""
    return movies.agg(F.avg(list_length("genres").cast("double")).alias("avg_genres"))


def genre_entries(movies: DataFrame, fold_case: bool) -> DataFrame:
    """One row per (film, genre piece); NULL genre lists give none."""
    return movies.select(
        "movie_id",
        F.explode(split_list("genres", "|", fold_case=fold_case)).alias("genre"),
    )


def genre_avg_rating(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating per lower-cased genre over every (genre entry, rating) pair."""
    stats = rating_stats_per_movie(ratings)
    per_genre = (
        genre_entries(movies, fold_case=True)
        .join(stats, "movie_id")
        .groupBy("genre")
        .agg(F.sum("rating_sum").alias("s"), F.sum("n_rated").alias("n"))
    )
    return per_genre.select("genre", _mean("s", "n").alias("avg_rating")).orderBy(
        F.desc_nulls_last("avg_rating"), "genre"
    )


def top_genre_combos(movies: DataFrame, ratings: DataFrame, k: int = 3) -> DataFrame:
    """The k raw genre strings with the best mean rating (NULL lists form one group)."""
    stats = rating_stats_per_movie(ratings)
    per_combo = (
        movies.select("movie_id", "genres")
        .join(stats, "movie_id")
        .groupBy("genres")
        .agg(F.sum("rating_sum").alias("s"), F.sum("n_rated").alias("n"))
        .filter(F.col("n") > 0)
    )
    return (
        per_combo.select("genres", (F.col("s") / F.col("n")).alias("avg_rating"))
        .orderBy(F.desc("avg_rating"), F.asc_nulls_last("genres"))
        .limit(k)
    )


def genre_movie_count(movies: DataFrame, genre: str = "comedy") -> DataFrame:
    """Genre entries equal to ``genre`` ignoring case; a film can count twice."""
    return genre_entries(movies, fold_case=True).agg(
        F.count_if(F.col("genre") == genre.lower()).alias("n")
    )


def movies_per_genre(movies: DataFrame) -> DataFrame:
    """Entries per exact (case-sensitive) genre name, most first."""
    return (
        genre_entries(movies, fold_case=False)
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "genre")
    )


def tag_avg_rating(
    scores: DataFrame,
    tags: DataFrame,
    movies: DataFrame,
    ratings: DataFrame,
    min_relevance: float = 0.5,
) -> DataFrame:
    """Mean rating per genome tag over films whose relevance exceeds the threshold."""
    stats = rating_stats_per_movie(ratings)
    relevant = scores.filter(F.col("relevance") > min_relevance).select("movie_id", "tag_id")
    per_tag = (
        relevant.join(tags.select("tag_id", "tag"), "tag_id")
        .join(movies.select("movie_id"), "movie_id")
        .join(stats, "movie_id")
        .groupBy("tag")
        .agg(F.sum("rating_sum").alias("s"), F.sum("n_rated").alias("n"))
    )
    return per_tag.select("tag", _mean("s", "n").alias("avg_rating")).orderBy(
        F.desc_nulls_last("avg_rating"), "tag"
    )


# ---------------------------------------------------------- (spark, dir) jobs


def movies_per_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movies_per_year(load_movies(spark, data_dir))


def avg_genres_per_movie_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_genres_per_movie(load_movies(spark, data_dir))


def genre_avg_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_avg_rating(load_movies(spark, data_dir), load_ratings(spark, data_dir))


def top_genre_combos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_genre_combos(load_movies(spark, data_dir), load_ratings(spark, data_dir))


def genre_movie_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_movie_count(load_movies(spark, data_dir))


def movies_per_genre_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movies_per_genre(load_movies(spark, data_dir))


def tag_avg_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_avg_rating(
        read_table(spark, data_dir, "genome_scores"),
        read_table(spark, data_dir, "genome_tags"),
        load_movies(spark, data_dir),
        load_ratings(spark, data_dir),
    )


def movie_questions_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The whole movie job: seven questions from one read of each table.

    Ratings are read once and reduced to per-film statistics, which are
    staged next to the films; every question then reads the stage. Each
    answer is written as ``key<TAB>value`` text in its own folder under
    ``out_dir`` (a fresh folder under the checkpoint root when not given).
    Returns all answers as (question, key, value) text rows, read from the folders.
    """
    from quarry.session import scratch_path

    out_dir = out_dir or scratch_path(spark, "movie-answers")
    movies = load_movies(spark, data_dir)
    stats = rating_stats_per_movie(load_ratings(spark, data_dir))
    stage_path = scratch_path(spark, "movie-stage")
    movies.join(stats, "movie_id", "left").write.parquet(stage_path)
    staged = spark.read.parquet(stage_path)
    films = staged.select("movie_id", "title", "genres")
    # Staged per-film statistics stand in for ratings: each film's sum and
    # count reproduce exactly the pairs the questions average over.
    per_film = staged.filter(F.col("n_rows").isNotNull()).select(
        "movie_id", "rating_sum", "n_rated", "n_rows"
    )

    def genre_means(fold_case: bool, key: str) -> DataFrame:
        return (
            genre_entries(films, fold_case)
            .join(per_film, "movie_id")
            .groupBy("genre")
            .agg(F.sum("rating_sum").alias("s"), F.sum("n_rated").alias("n"))
            .select(F.col("genre").alias(key), _mean("s", "n").alias("value"))
        )

    scores = read_table(spark, data_dir, "genome_scores")
    tags = read_table(spark, data_dir, "genome_tags")
    tag_means = (
        scores.filter(F.col("relevance") > 0.5)
        .select("movie_id", "tag_id")
        .join(tags.select("tag_id", "tag"), "tag_id")
        .join(per_film, "movie_id")
        .groupBy("tag")
        .agg(F.sum("rating_sum").alias("s"), F.sum("n_rated").alias("n"))
        .select(F.col("tag").alias("key"), _mean("s", "n").alias("value"))
    )
    combos = (
        films.join(per_film, "movie_id")
        .groupBy("genres")
        .agg(F.sum("rating_sum").alias("s"), F.sum("n_rated").alias("n"))
        .filter(F.col("n") > 0)
        .select(F.col("genres").alias("key"), (F.col("s") / F.col("n")).alias("value"))
        .orderBy(F.desc("value"), F.asc_nulls_last("key"))
        .limit(3)
    )
    answers = {
        "movies_per_year": movies_per_year(films).select(
            F.col("year").alias("key"), F.col("n").cast("double").alias("value")
        ),
        "avg_genres_per_movie": avg_genres_per_movie(films).select(
            F.lit("all").alias("key"), F.col("avg_genres").alias("value")
        ),
        "genre_avg_rating": genre_means(True, "key"),
        "top_genre_combos": combos,
        "genre_movie_count": genre_movie_count(films).select(
            F.lit("comedy").alias("key"), F.col("n").cast("double").alias("value")
        ),
        "movies_per_genre": movies_per_genre(films).select(
            F.col("genre").alias("key"), F.col("n").cast("double").alias("value")
        ),
        "tag_avg_rating": tag_means,
    }
    result = None
    for question, df in answers.items():
        folder = f"{out_dir.rstrip('/')}/{question}"
        sink_keyed_text(df, "key", ["value"], folder)
        # The written folder is the answer: read it back instead of recomputing.
        tagged = scan_keyed_text(spark, folder).select(F.lit(question).alias("question"), "key", "value")
        result = tagged if result is None else result.unionByName(tagged)
    return result


def movie_rating_counts(movies: DataFrame, added: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ratings and mean rating of each film of ``movies`` or ``added``, films without any included.

    A film in both keeps its title from ``movies``. Ratings are reduced to one
    row per film before the join, so a very popular film is no hot key.
    """
    late = added.join(movies.select("movie_id"), "movie_id", "left_anti")
    catalogue = movies.select("movie_id", "title").unionByName(late.select("movie_id", "title"))
    return catalogue.join(rating_stats_per_movie(ratings), "movie_id", "left").select(
        "movie_id",
        "title",
        F.coalesce("n_rated", F.lit(0).cast("long")).alias("n_ratings"),
        _mean("rating_sum", "n_rated").alias("avg_rating"),
    )


def movie_rating_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    added = read_table(spark, data_dir, "movies_added")
    return movie_rating_counts(load_movies(spark, data_dir), added, load_ratings(spark, data_dir))


# ------------------------------------------------------------- loading from CSV


def load_check(table: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """One row: ``n_rows``, ``n_missing``, ``n_repeats`` and ``n_orphans`` of a loaded table.

    ``parents`` maps a key column to the table that should hold its values. A row
    is missing if any column is null, a repeat if an equal row came before it
    (nulls being equal), and an orphan if any key is unknown. Equal rows are
    counted first, so a row repeated very often meets the parents once.
    """
    rows = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_copies"))
    orphan = F.lit(False)
    for key, parent in parents.items():
        known = parent.select(F.col(key)).distinct().withColumn(f"_known_{key}", F.lit(True))
        rows = rows.join(known, key, "left")
        orphan = orphan | F.col(f"_known_{key}").isNull()
    missing = F.lit(False)
    for name in table.columns:
        missing = missing | F.col(name).isNull()
    copies, none = F.col("_copies"), F.lit(0).cast("long")
    return rows.agg(
        F.coalesce(F.sum(copies), none).alias("n_rows"),
        F.coalesce(F.sum(F.when(missing, copies)), none).alias("n_missing"),
        F.coalesce(F.sum(copies - 1), none).alias("n_repeats"),
        F.coalesce(F.sum(F.when(orphan, copies)), none).alias("n_orphans"),
    )


def movie_load_check(tables: dict[str, DataFrame]) -> DataFrame:
    """``load_check`` of films, ratings, genome tags and genome scores, one row per table."""
    parents = {"movie_id": tables["movies"], "tag_id": tables["genome_tags"]}
    wanted = {"movies": [], "ratings": ["movie_id"], "genome_tags": [], "genome_scores": ["movie_id", "tag_id"]}
    checks = [
        load_check(tables[name], {key: parents[key] for key in keys}).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, keys in wanted.items()
    ]
    return reduce(DataFrame.unionByName, checks)


def movie_load_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the movie reports would silently drop or count twice after loading the tables from CSV.

    The four tables are written as CSV and read back with declared types; only
    what was read is counted. Lines that do not fit their table are kept by the
    reader and are no rows here.
    """
    names = ["movies", "ratings", "genome_tags", "genome_scores"]
    return movie_load_check({n: through_csv(read_table(spark, data_dir, n), n)[0] for n in names})


# ------------------------------------------------- DuckDB statements of the reports

MOVIES_PER_YEAR_SQL = r"""
SELECT regexp_extract(title, '\((\d{4})\)', 1) AS year, count(*) AS n
FROM movies
WHERE regexp_extract(title, '\((\d{4})\)', 1) <> ''
GROUP BY 1 ORDER BY 1
"""

AVG_GENRES_PER_MOVIE_SQL = r"""
SELECT avg(CASE
    WHEN genres IS NULL OR genres = '\N' THEN 0
    WHEN regexp_replace(genres, '\|+$', '') = '' THEN 0
    ELSE len(string_split(regexp_replace(genres, '\|+$', ''), '|'))
  END)::DOUBLE AS avg_genres
FROM movies
"""

GENRE_AVG_RATING_SQL = r"""
WITH g AS (
  SELECT movie_id, lower(unnest(string_split(genres, '|'))) AS genre
  FROM movies WHERE genres IS NOT NULL)
SELECT g.genre, avg(r.rating) AS avg_rating
FROM g JOIN ratings r ON r.movie_id = g.movie_id
GROUP BY g.genre
ORDER BY avg_rating DESC NULLS LAST, genre
"""

TOP_GENRE_COMBOS_SQL = r"""
SELECT m.genres, avg(r.rating) AS avg_rating
FROM ratings r JOIN movies m ON m.movie_id = r.movie_id
GROUP BY m.genres
HAVING count(r.rating) > 0
ORDER BY avg_rating DESC, m.genres ASC NULLS LAST
LIMIT 3
"""

GENRE_MOVIE_COUNT_SQL = r"""
SELECT count(*) AS n
FROM (SELECT unnest(string_split(genres, '|')) AS g FROM movies WHERE genres IS NOT NULL)
WHERE lower(g) = 'comedy'
"""

MOVIES_PER_GENRE_SQL = r"""
SELECT g AS genre, count(*) AS n
FROM (SELECT unnest(string_split(genres, '|')) AS g FROM movies WHERE genres IS NOT NULL)
GROUP BY g ORDER BY n DESC, genre
"""

TAG_AVG_RATING_SQL = r"""
SELECT t.tag, avg(r.rating) AS avg_rating
FROM genome_scores s
JOIN genome_tags t ON t.tag_id = s.tag_id
JOIN movies m ON m.movie_id = s.movie_id
JOIN ratings r ON r.movie_id = s.movie_id
WHERE s.relevance > 0.5
GROUP BY t.tag
ORDER BY avg_rating DESC NULLS LAST, t.tag
"""

_LOAD_CHECK_SQL = """
SELECT '{name}' AS table_name, count(*) AS n_rows,
  count(*) FILTER (WHERE {missing}) AS n_missing,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS n_repeats,
  count(*) FILTER (WHERE {orphan}) AS n_orphans
FROM {name}
"""
_NO_FILM = "movie_id IS NULL OR movie_id NOT IN (SELECT movie_id FROM movies)"
_NO_TAG = "tag_id IS NULL OR tag_id NOT IN (SELECT tag_id FROM genome_tags)"

MOVIE_LOAD_CHECK_SQL = " UNION ALL ".join(
    _LOAD_CHECK_SQL.format(
        name=name, missing=" OR ".join(f"{c} IS NULL" for c in columns.split()), orphan=orphan
    )
    for name, columns, orphan in [
        ("movies", "movie_id title genres", "false"),
        ("ratings", "user_id movie_id rating rated_at", _NO_FILM),
        ("genome_tags", "tag_id tag", "false"),
        ("genome_scores", "movie_id tag_id relevance", f"{_NO_FILM} OR {_NO_TAG}"),
    ]
)

MOVIE_RATING_COUNTS_SQL = """
WITH catalogue AS (
  SELECT movie_id, title FROM movies
  UNION ALL SELECT movie_id, title FROM movies_added WHERE movie_id NOT IN (SELECT movie_id FROM movies))
SELECT c.movie_id, any_value(c.title) AS title, count(r.rating) AS n_ratings, avg(r.rating) AS avg_rating
FROM catalogue c LEFT JOIN ratings r ON r.movie_id = c.movie_id GROUP BY c.movie_id
"""
