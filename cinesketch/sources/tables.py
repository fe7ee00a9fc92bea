"""Declared schemas of the rating-service tables and their readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.TimestampNTZType()),
])

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

USER_TAGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
])

MOVIE_LINKS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("imdb_id", T.LongType()),
    T.StructField("tmdb_id", T.LongType()),
])

GENOME_TAGS = T.StructType([
    T.StructField("tag_id", T.LongType()),
    T.StructField("tag", T.StringType()),
])

GENOME_SCORES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("tag_id", T.LongType()),
    T.StructField("relevance", T.DoubleType()),
])

MOVIE_POINTS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("pc1", T.DoubleType()),
    T.StructField("pc2", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "user_tags": USER_TAGS,
    "movie_links": MOVIE_LINKS,
    "genome_tags": GENOME_TAGS,
    "genome_scores": GENOME_SCORES,
    "movie_points": MOVIE_POINTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one table inside a data folder (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, so no inference pass runs over the data."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def user_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_tags")


def movie_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_links")


def genome_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "genome_tags")


def genome_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "genome_scores")


def movie_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_points")
