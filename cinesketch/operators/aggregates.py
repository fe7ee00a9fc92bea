"""Grouped figures over ratings, genres and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesketch.functions.text import split_genres


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per title and genre piece, position from 1; NULL genres give no row."""
    return movies.select(
        "movie_id", F.posexplode(split_genres(F.col("genres"))).alias("pos", "genre")
    ).select("movie_id", (F.col("pos") + 1).cast("int").alias("position"), "genre")


def genre_vocabulary(movies: DataFrame) -> DataFrame:
    """Distinct genre pieces numbered from 1 in code-point order (range-partitioned numbering)."""
    from cinesketch.operators.minhash import dense_index

    pieces = movies.select(F.explode(split_genres(F.col("genres"))).alias("genre")).distinct()
    numbered = dense_index(pieces, ["genre"], "_idx")
    return numbered.select("genre", (F.col("_idx") + 1).cast("int").alias("position"))


def genre_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating joined to its title, one row per genre piece (rating, ts, genre).

    Catalogue ids are unique, so the join keeps the ratings grain; the explode runs after it.
    """
    rated = ratings.select("movie_id", "rating", "ts").join(movies.select("movie_id", "genres"), "movie_id")
    return rated.select("rating", "ts", F.explode(split_genres(F.col("genres"))).alias("genre"))


def _rating_figures() -> list:
    return [F.avg("rating").alias("average_rating"), F.count("rating").alias("rating_count")]


def ratings_by_genre(genre_rows: DataFrame) -> DataFrame:
    """Mean and count of non-null ratings per genre, best first."""
    return genre_rows.groupBy("genre").agg(*_rating_figures()).orderBy(
        F.desc_nulls_last("average_rating"), "genre"
    )


def ratings_by_year(rows: DataFrame) -> DataFrame:
    """Mean and count of non-null ratings per calendar year of ts, ascending, NULL year first."""
    return rows.groupBy(F.year("ts").cast("int").alias("year")).agg(*_rating_figures()).orderBy(
        F.asc_nulls_first("year")
    )


def ratings_by_genre_year(genre_rows: DataFrame) -> DataFrame:
    """Mean and count of non-null ratings per (genre, year)."""
    return genre_rows.groupBy("genre", F.year("ts").cast("int").alias("year")).agg(*_rating_figures())


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Count and mean of non-null ratings per movie id."""
    return ratings.groupBy("movie_id").agg(
        F.count("rating").alias("rating_count"), F.avg("rating").alias("rating_avg")
    )


def tag_frequencies(tags: DataFrame) -> DataFrame:
    """Uses of each exact tag string per movie, NULL tags skipped."""
    return tags.where(F.col("tag").isNotNull()).groupBy("movie_id", "tag").agg(F.count(F.lit(1)).alias("tag_count"))


def user_item_sets(ratings: DataFrame) -> DataFrame:
    """Each user's distinct rated movie ids, ascending.

    Pairs are de-duplicated by a shuffle on (user, movie) first, so a heavy account's
    repeats are combined map-side before its one set is built.
    """
    pairs = ratings.select("user_id", "movie_id").distinct()
    return pairs.groupBy("user_id").agg(F.sort_array(F.collect_list("movie_id")).alias("movie_ids"))


def user_item_lists(ratings: DataFrame) -> DataFrame:
    """Each user's movie ids in (ts, movie_id, rating) order, NULLs first, repeats kept."""
    keyed = F.struct(
        F.col("ts"), F.col("movie_id"), F.col("rating")
    )
    lists = ratings.groupBy("user_id").agg(F.sort_array(F.collect_list(keyed)).alias("_rows"))
    return lists.select("user_id", F.transform("_rows", lambda r: r["movie_id"]).alias("movie_ids"))


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Rows per distinct rating value, NULL included."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("row_count"))


def interaction_pivot(ratings: DataFrame, users: list[int]) -> DataFrame:
    """Items x listed users 0/1 matrix; one column per listed user.

    The column list must be given explicitly and stays model-sized; the sparse form for
    all users is the characteristic matrix.
    """
    rated = ratings.where(F.col("user_id").isin(users)).select("movie_id", "user_id").distinct()
    wide = rated.groupBy("movie_id").pivot("user_id", users).agg(F.max(F.lit(1)))
    return wide.fillna(0)
