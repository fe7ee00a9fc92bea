"""Films that the catalogue lists under several ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesketch.functions.text import clean_title, release_year


def plain_title(title: Column) -> Column:
    """A cleaned title in lower case, with single spaces and a final article moved to the front."""
    spaced = F.trim(F.regexp_replace(F.lower(title), r"(?U)\s+", " "))
    return F.regexp_replace(spaced, "^(.*), (the|a|an)$", "$2 $1")


def film_ids(movies: DataFrame) -> DataFrame:
    """(movie_id, film_id): the smallest id among titles of one year that read the same.

    Titles without a year or without letters beside it are films of their own.
    """
    keyed = movies.select(
        "movie_id", release_year(F.col("title")).alias("year"), plain_title(clean_title(F.col("title"))).alias("plain")
    )
    same = F.when(F.col("year").isNotNull() & (F.col("plain") != ""), F.concat_ws(" ", "year", "plain")).otherwise(
        F.concat_ws(" ", F.lit("id"), "movie_id")
    )
    films = keyed.groupBy(same.alias("same")).agg(F.min("movie_id").alias("film_id"), F.collect_set("movie_id").alias("ids"))
    return films.select(F.explode("ids").alias("movie_id"), "film_id")


def under_film_ids(rows: DataFrame, films: DataFrame) -> DataFrame:
    """``rows`` with film_id in place of movie_id; ids outside the catalogue stay as they are."""
    others = [F.col(c) for c in rows.columns if c != "movie_id"]
    return rows.join(films, "movie_id", "left").select(F.coalesce("film_id", "movie_id").alias("film_id"), *others)


def film_summary(movies: DataFrame, films: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per film: its ids, the title of its smallest id, and figures of ``ratings`` (by film_id)."""
    ids = films.groupBy("film_id").agg(F.sort_array(F.collect_set("movie_id")).alias("movie_ids"))
    rated = ratings.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("rating_count"), F.count_distinct("user_id").alias("user_count"), F.avg("rating").alias("rating_avg")
    )
    titles = movies.select(F.col("movie_id").alias("film_id"), "title")
    none = F.lit(0).cast("long")
    return ids.join(titles, "film_id").join(rated, "film_id", "left").select(
        "film_id", "movie_ids", "title", F.coalesce("rating_count", none).alias("rating_count"),
        F.coalesce("user_count", none).alias("user_count"), "rating_avg",
    )
