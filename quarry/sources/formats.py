"""Readers for the raw file layouts the jobs were first written against.

Each returns DataFrames in the shapes the jobs take, so a job can run on
the original files as well as on Parquet tables:

* song files: pipe-delimited text, one record per line;
* batted balls and parks: quoted CSV with a header and ``NA`` for missing,
  fields picked by position;
* film tables: CSV with a header (``movieId``, ``userId`` ... columns);
* daily weather: whitespace-separated text with ``***`` for missing;
* molecule descriptors: semicolon-separated numbers with the class last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.text import (
    scan_header_csv,
    scan_labeled_matrix,
    scan_quoted_csv,
    scan_whitespace_table,
)

# Field positions in the batted-ball export and in the park list.
HIT_FIELDS = {"events": 8, "home_team": 19, "hit_distance_sc": 52, "launch_speed": 53, "launch_angle": 54}
PARK_FIELDS = {"park_id": 0, "park_name": 1}
WEATHER_MEASURES = ["tave", "tmax", "tmin", "vp", "rhmax", "rhmin", "pp", "gust"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One ``line`` per record from a text file or folder."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_ballpark_csv(spark: SparkSession, hits_path: str, parks_path: str) -> tuple[DataFrame, DataFrame]:
    """Batted balls and parks from their quoted CSV exports.

    Each ball gets a ``pitch_id`` from its position in the file order
    (file name and line), which is stable for the same files.
    """
    types = {"hit_distance_sc": "double", "launch_speed": "double", "launch_angle": "double"}
    hits = scan_quoted_csv(spark, hits_path, HIT_FIELDS, types).withColumn(
        "pitch_id", F.xxhash64(F.input_file_name(), F.monotonically_increasing_id())
    )
    parks = scan_quoted_csv(spark, parks_path, PARK_FIELDS)
    return hits, parks


def read_movie_csvs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Films, ratings, genome tags and genome scores from header CSVs in ``folder``."""
    folder = folder.rstrip("/")
    movies = scan_header_csv(spark, f"{folder}/movies.csv", "movieId long, title string, genres string")
    ratings = scan_header_csv(
        spark, f"{folder}/ratings.csv", "userId long, movieId long, rating double, timestamp long"
    )
    tags = scan_header_csv(spark, f"{folder}/genome-tags.csv", "tagId long, tag string")
    scores = scan_header_csv(
        spark, f"{folder}/genome-scores.csv", "movieId long, tagId long, relevance double"
    )
    return {
        "movies": movies.select(F.col("movieId").alias("movie_id"), "title", "genres"),
        "ratings": ratings.select(
            F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"), "rating",
            F.timestamp_seconds("timestamp").alias("rated_at"),
        ),
        "genome_tags": tags.select(F.col("tagId").alias("tag_id"), "tag"),
        "genome_scores": scores.select(
            F.col("movieId").alias("movie_id"), F.col("tagId").alias("tag_id"), "relevance"
        ),
    }


def read_weather_text(
    spark: SparkSession, path: str, station_id: str, region: str, start_date: str
) -> DataFrame:
    """One station's daily measures from whitespace text, one row per day in file order.

    The file has a header line ``day`` followed by the measure names; ``day``
    counts days from ``start_date``.
    """
    raw = scan_whitespace_table(spark, path, ["day", *WEATHER_MEASURES], numeric=WEATHER_MEASURES)
    return raw.select(
        F.lit(station_id).alias("station_id"),
        F.lit(region).alias("region"),
        F.date_add(F.lit(start_date).cast("date"), F.col("day").cast("int")).alias("obs_date"),
        *WEATHER_MEASURES,
    )


def read_descriptor_matrix(spark: SparkSession, path: str, sep: str = ";", na: str = "?") -> DataFrame:
    """Molecule rows (mol_id, descriptors, label) from a headerless numeric file."""
    m = scan_labeled_matrix(spark, path, sep=sep, na=na, header=False)
    return m.select(F.col("row_id").alias("mol_id"), F.col("features").alias("descriptors"), "label")
