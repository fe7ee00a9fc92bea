"""Cleaning of the catalogue, links and user tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesketch.functions.text import NO_TAG, clean_title, genres_or_unknown, release_year


def clean_movies(movies: DataFrame) -> DataFrame:
    """Title without years, the first release year, and genres as a list ('Unknown' if missing)."""
    return movies.select(
        "movie_id",
        clean_title(F.col("title")).alias("clean_title"),
        release_year(F.col("title")).alias("year"),
        genres_or_unknown(F.col("genres")).alias("genres_list"),
    )


def clean_links(links: DataFrame) -> DataFrame:
    """Missing external ids become 0."""
    return links.select(
        "movie_id",
        F.coalesce("imdb_id", F.lit(0).cast("bigint")).alias("imdb_id"),
        F.coalesce("tmdb_id", F.lit(0).cast("bigint")).alias("tmdb_id"),
    )


def clean_user_tags(tags: DataFrame) -> DataFrame:
    """Missing tags become 'No Tag'; everything else is copied exactly."""
    return tags.select("user_id", "movie_id", F.coalesce("tag", F.lit(NO_TAG)).alias("tag"), "ts")
