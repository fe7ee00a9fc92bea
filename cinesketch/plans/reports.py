"""Rating reports by genre and year; the genre and yearly reports are exported as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesketch.operators import aggregates as agg
from cinesketch.sources import storage, tables

GENRE_REPORT_SCHEMA = T.StructType([
    T.StructField("genre", T.StringType()),
    T.StructField("average_rating", T.DoubleType()),
    T.StructField("rating_count", T.LongType()),
])

YEAR_REPORT_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("average_rating", T.DoubleType()),
    T.StructField("rating_count", T.LongType()),
])

_GENRE_ROWS_SQL = """
SELECT r.rating, r.ts, g.genre
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id,
     UNNEST(string_split(m.genres, '|')) AS g(genre)
WHERE m.genres IS NOT NULL
"""

GENRE_RATING_REPORT_SQL = f"""
SELECT genre, AVG(rating) AS average_rating, COUNT(rating) AS rating_count
FROM ({_GENRE_ROWS_SQL}) GROUP BY genre
"""

YEARLY_GENRE_RATING_REPORT_SQL = f"""
SELECT CAST(YEAR(ts) AS INTEGER) AS year, AVG(rating) AS average_rating, COUNT(rating) AS rating_count
FROM ({_GENRE_ROWS_SQL}) GROUP BY 1
"""

RATINGS_BY_YEAR_SQL = """
SELECT CAST(YEAR(ts) AS INTEGER) AS year, AVG(rating) AS average_rating, COUNT(rating) AS rating_count
FROM ratings GROUP BY 1
"""

GENRE_YEAR_TRENDS_SQL = f"""
SELECT genre, CAST(YEAR(ts) AS INTEGER) AS year, AVG(rating) AS average_rating, COUNT(rating) AS rating_count
FROM ({_GENRE_ROWS_SQL}) GROUP BY 1, 2
"""


def _genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.genre_ratings(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def _export(spark: SparkSession, report: DataFrame, job: str, data_dir: str, schema: T.StructType) -> DataFrame:
    """Write a small report as one CSV file into a new folder and return it as read back."""
    path = storage.fresh_dir(storage.job_dir(spark, job, data_dir))
    storage.write_csv(report, path, single_file=True)
    return storage.read_csv(spark, path, schema)


def genre_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count of ratings per genre piece, best first, exported as CSV."""
    report = agg.ratings_by_genre(_genre_rows(spark, data_dir))
    saved = _export(spark, report, "genre_rating_report", data_dir, GENRE_REPORT_SCHEMA)
    return saved.orderBy(F.desc_nulls_last("average_rating"), "genre")


def yearly_genre_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count per rating year, each rating counted once per genre piece, exported as CSV."""
    report = agg.ratings_by_year(_genre_rows(spark, data_dir))
    saved = _export(spark, report, "yearly_genre_rating_report", data_dir, YEAR_REPORT_SCHEMA)
    return saved.orderBy(F.asc_nulls_first("year"))


def ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count per rating year over the plain ratings table."""
    return agg.ratings_by_year(tables.ratings(spark, data_dir))


def genre_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count per (genre piece, rating year)."""
    return agg.ratings_by_genre_year(_genre_rows(spark, data_dir))
