"""Assembling feature tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_labeled(frames_by_label: Mapping[str, DataFrame], label: str = "label") -> DataFrame:
    """Stack per-class sample sets, tagging every row with its class."""
    out = None
    for name, df in frames_by_label.items():
        tagged = df.withColumn(label, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def assemble_features(df: DataFrame, inputs: Sequence[str], targets: Sequence[str] = (),
                      bias: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Input columns as one ``features`` array (optionally led by a constant 1), targets as ``targets``."""
    cols = [F.col(c).cast("double") for c in inputs]
    if bias:
        cols = [F.lit(1.0), *cols]
    out = [*keep, F.array(*cols).alias("features")]
    if targets:
        out.append(F.array(*[F.col(c).cast("double") for c in targets]).alias("targets"))
    return df.select(*out)


def join_movie_ratings(movies: DataFrame, ratings: DataFrame, by_genre: bool = False) -> DataFrame:
    """Ratings joined to their films, optionally one row per (genre entry, rating)."""
    films = movies.select("movie_id", "title", "genres")
    if by_genre:
        films = films.withColumn("genre", F.explode(F.split("genres", r"\|")))
    return ratings.join(films, "movie_id")
