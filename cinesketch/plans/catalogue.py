"""Jobs that validate, clean, profile and join the source tables."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cinesketch.operators import clean, films, joins, profile, tags, validate
from cinesketch.operators import aggregates as agg
from cinesketch.sources import storage, tables

VALID_RATINGS_SQL = """
SELECT DISTINCT r.user_id, r.movie_id, r.rating, r.ts
FROM ratings r
WHERE r.rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
  AND r.ts IS NOT NULL
  AND r.ts BETWEEN TIMESTAMP '1995-01-09 00:00:00' AND TIMESTAMP '2015-03-31 23:59:59'
  AND r.movie_id IN (SELECT movie_id FROM movies)
"""

RATING_HISTORY_SQL = f"""
SELECT user_id, movie_id, ts AS valid_from, lead(ts) OVER (PARTITION BY user_id, movie_id ORDER BY ts) AS valid_to, max(rating) AS rating
FROM ({VALID_RATINGS_SQL}) GROUP BY user_id, movie_id, ts
"""

WEEKLY_CHARTS_SQL = f"""
SELECT week_start, CAST(row_number() OVER w AS INTEGER) AS rank, movie_id, raters
FROM (
  SELECT CAST(date_trunc('week', ts) AS DATE) AS week_start, movie_id, count(DISTINCT user_id) AS raters
  FROM ({VALID_RATINGS_SQL}) GROUP BY 1, 2
) WINDOW w AS (PARTITION BY week_start ORDER BY raters DESC, movie_id) QUALIFY rank <= 10
"""

REJECTED_RATINGS_SQL = """
SELECT * FROM (
  SELECT r.user_id, r.movie_id, r.rating, r.ts,
    CASE WHEN r.rating IS NULL THEN 'null_rating'
         WHEN r.rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'bad_rating'
         WHEN r.ts IS NULL THEN 'null_ts'
         WHEN r.ts < TIMESTAMP '1995-01-09 00:00:00' OR r.ts > TIMESTAMP '2015-03-31 23:59:59' THEN 'ts_out_of_range'
         WHEN r.movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
    END AS reason
  FROM ratings r
) WHERE reason IS NOT NULL
"""

CLEAN_LINKS_SQL = """
SELECT movie_id, COALESCE(imdb_id, 0) AS imdb_id, COALESCE(tmdb_id, 0) AS tmdb_id FROM movie_links
"""

CLEAN_USER_TAGS_SQL = """
SELECT user_id, movie_id, COALESCE(tag, 'No Tag') AS tag, ts FROM user_tags
"""

NAMED_GENOME_SCORES_SQL = """
SELECT s.movie_id, s.tag_id, s.relevance, t.tag AS genome_tag
FROM genome_scores s JOIN genome_tags t ON s.tag_id = t.tag_id
"""

TOP_GENOME_TAG_SQL = """
SELECT movie_id, tag_id, relevant_genome_tag, relevance FROM (
  SELECT s.movie_id, s.tag_id, t.tag AS relevant_genome_tag, s.relevance,
         ROW_NUMBER() OVER (PARTITION BY s.movie_id ORDER BY s.relevance DESC, s.tag_id) AS rn
  FROM genome_scores s LEFT JOIN genome_tags t ON s.tag_id = t.tag_id
  WHERE s.relevance IS NOT NULL
) WHERE rn = 1
"""

TOP_USER_TAG_SQL = """
SELECT movie_id, tag AS common_user_tag, tag_count FROM (
  SELECT movie_id, tag, tag_count,
         ROW_NUMBER() OVER (PARTITION BY movie_id ORDER BY tag_count DESC, tag) AS rn
  FROM (SELECT movie_id, tag, COUNT(*) AS tag_count FROM user_tags WHERE tag IS NOT NULL GROUP BY movie_id, tag)
) WHERE rn = 1
"""

ENRICHED_MOVIES_SQL = f"""
WITH stats AS (
  SELECT movie_id, COUNT(rating) AS rating_count, AVG(rating) AS rating_avg FROM ratings GROUP BY movie_id
), g AS ({TOP_GENOME_TAG_SQL}), u AS ({TOP_USER_TAG_SQL})
SELECT m.movie_id, m.title, m.genres, stats.rating_count, stats.rating_avg,
       g.relevant_genome_tag, u.common_user_tag
FROM movies m
LEFT JOIN stats ON m.movie_id = stats.movie_id
LEFT JOIN g ON m.movie_id = g.movie_id
LEFT JOIN u ON m.movie_id = u.movie_id
"""

WIDE_RATING_TABLE_SQL = """
SELECT r.movie_id, r.user_id, m.title, COALESCE(m.genres, 'Unknown') AS genres, r.rating,
       r.ts AS rating_ts, COALESCE(t.tag, 'No Tag') AS user_tag, t.ts AS tag_ts, g.tag_id,
       COALESCE(g.relevance, 0.0) AS relevance, COALESCE(g.genome_tag, 'No Tag') AS genome_tag,
       CAST(r.ts AS DATE) AS rating_date
FROM ratings r
JOIN movies m ON r.movie_id = m.movie_id
LEFT JOIN user_tags t ON r.user_id = t.user_id AND r.movie_id = t.movie_id
LEFT JOIN (SELECT s.movie_id, s.tag_id, s.relevance, n.tag AS genome_tag
           FROM genome_scores s JOIN genome_tags n ON s.tag_id = n.tag_id) g ON r.movie_id = g.movie_id
"""

RATING_DISTRIBUTION_SQL = """
SELECT rating, COUNT(*) AS row_count FROM ratings GROUP BY rating
"""

RATING_COLUMN_SUMMARY_SQL = """
SELECT 'user_id' AS column_name, COUNT(user_id) AS non_null, AVG(user_id::DOUBLE) AS mean,
       STDDEV_SAMP(user_id::DOUBLE) AS stddev, MIN(user_id)::DOUBLE AS min_value, MAX(user_id)::DOUBLE AS max_value
FROM ratings
UNION ALL
SELECT 'movie_id', COUNT(movie_id), AVG(movie_id::DOUBLE), STDDEV_SAMP(movie_id::DOUBLE),
       MIN(movie_id)::DOUBLE, MAX(movie_id)::DOUBLE FROM ratings
UNION ALL
SELECT 'rating', COUNT(rating), AVG(rating), STDDEV_SAMP(rating), MIN(rating), MAX(rating) FROM ratings
"""

SOURCE_TABLES = ["ratings", "movies", "user_tags", "movie_links", "genome_tags", "genome_scores", "movie_points"]


def _null_profile_sql() -> str:
    parts = []
    for name in SOURCE_TABLES:
        schema = tables.SCHEMAS[name]
        for field in schema.fields:
            parts.append(
                f"SELECT '{name}' AS table_name, '{field.name}' AS column_name, "
                f"'{field.dataType.simpleString()}' AS data_type, "
                f"COUNT(*) FILTER (WHERE {field.name} IS NULL) AS null_count, COUNT(*) AS row_count FROM {name}"
            )
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.classify_ratings(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def validate_ratings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split delivered ratings into a valid table and a quarantine table, and publish both together.

    Each run writes its own folder and names it as current when both tables are complete, so a
    run that was stopped leaves no trace in what :func:`validated_ratings` reads. Returns the
    two tables of this run.
    """
    base = storage.job_dir(spark, "rating_validation", data_dir)
    run = storage.fresh_dir(base)
    classified = _classified(spark, data_dir)
    storage.write_table(validate.valid_rows(classified), f"{run}/valid")
    storage.write_table(validate.rejected_rows(classified), f"{run}/rejected")
    storage.publish(spark, base, time.time_ns(), [run])
    return validated_ratings(spark, data_dir)


def validated_ratings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The valid table and the quarantine of the last complete run."""
    runs = storage.published(spark, storage.job_dir(spark, "rating_validation", data_dir))
    if not runs:
        raise FileNotFoundError(f"no complete validation of {data_dir} yet")
    rejected = T.StructType([*tables.RATINGS.fields, T.StructField("reason", T.StringType())])
    return spark.read.schema(tables.RATINGS).parquet(f"{runs[0]}/valid"), spark.read.schema(rejected).parquet(f"{runs[0]}/rejected")


def valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ratings rows passing every rule, from the written valid table."""
    return validate_ratings(spark, data_dir)[0]


def rejected_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined ratings rows with the first rule each breaks, from the written quarantine."""
    return validate_ratings(spark, data_dir)[1]


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned catalogue (title without years, year, genre list), written as a table."""
    out = clean.clean_movies(tables.movies(spark, data_dir))
    return storage.write_and_reload(out, f"{storage.job_dir(spark, 'clean_movies', data_dir)}/movies")


def clean_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_links(tables.movie_links(spark, data_dir))


def clean_user_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_user_tags(tables.user_tags(spark, data_dir))


def movies_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalogue as CSV into a new folder and read it back with the declared schema."""
    path = storage.fresh_dir(storage.job_dir(spark, "movies_csv", data_dir))
    storage.write_csv(tables.movies(spark, data_dir), path)
    return storage.read_csv(spark, path, tables.MOVIES)


def wide_rating_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged rating/tag/genome table, written as Parquet and read back."""
    wide = joins.wide_rating_table(
        tables.ratings(spark, data_dir),
        tables.movies(spark, data_dir),
        tables.user_tags(spark, data_dir),
        tables.genome_scores(spark, data_dir),
        tables.genome_tags(spark, data_dir),
    )
    return storage.write_and_reload(wide, f"{storage.job_dir(spark, 'wide_rating_table', data_dir)}/wide")


def named_genome_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.named_genome_scores(tables.genome_scores(spark, data_dir), tables.genome_tags(spark, data_dir))


def top_genome_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.top_genome_tag(tables.genome_scores(spark, data_dir), tables.genome_tags(spark, data_dir))


def top_user_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.top_user_tag(tables.user_tags(spark, data_dir))


def enriched_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.enriched_movies(
        tables.movies(spark, data_dir),
        tables.ratings(spark, data_dir),
        tables.genome_scores(spark, data_dir),
        tables.genome_tags(spark, data_dir),
        tables.user_tags(spark, data_dir),
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.rating_distribution(tables.ratings(spark, data_dir))


def rating_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_summary(tables.ratings(spark, data_dir), ["user_id", "movie_id", "rating"])


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, null count and row count of every column of the seven source tables."""
    out = None
    for name in SOURCE_TABLES:
        part = profile.null_profile(name, tables.read_table(spark, data_dir, name))
        out = part if out is None else out.unionByName(part)
    return out


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.movie_rating_stats(tables.ratings(spark, data_dir))


def tag_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.tag_frequencies(tables.user_tags(spark, data_dir))


def user_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.user_item_sets(tables.ratings(spark, data_dir))


def user_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.user_item_lists(tables.ratings(spark, data_dir))


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.movie_genres(tables.movies(spark, data_dir))


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.genre_vocabulary(tables.movies(spark, data_dir))




CLEAN_MOVIES_SQL = r"""
SELECT movie_id,
       regexp_replace(title, '\s*\([0-9]{4}\)\s*', '', 'g') AS clean_title,
       CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS year,
       COALESCE(string_split(genres, '|'), ['Unknown']) AS genres_list
FROM movies
"""

MOVIE_RATING_STATS_SQL = """
SELECT movie_id, COUNT(rating) AS rating_count, AVG(rating) AS rating_avg FROM ratings GROUP BY movie_id
"""

TAG_FREQUENCIES_SQL = """
SELECT movie_id, tag, COUNT(*) AS tag_count FROM user_tags WHERE tag IS NOT NULL GROUP BY movie_id, tag
"""

USER_ITEM_SETS_SQL = """
SELECT user_id, list(DISTINCT movie_id ORDER BY movie_id) AS movie_ids FROM ratings GROUP BY user_id
"""

USER_ITEM_LISTS_SQL = """
SELECT user_id, list(movie_id ORDER BY ts NULLS FIRST, movie_id, rating NULLS FIRST) AS movie_ids
FROM ratings GROUP BY user_id
"""


USER_TAG_GENOME_MATCHES_SQL = r"""
WITH g AS (SELECT tag_id, tag AS genome_tag, trim(lower(regexp_replace(tag, '\s+', ' ', 'g'))) AS k FROM genome_tags),
u AS (SELECT user_id, movie_id, trim(lower(regexp_replace(tag, '\s+', ' ', 'g'))) AS k FROM user_tags WHERE tag IS NOT NULL)
SELECT g.tag_id, g.genome_tag, COUNT(*) AS applications, COUNT(DISTINCT u.movie_id) AS titles,
       COUNT(DISTINCT u.user_id) AS users
FROM u JOIN g ON u.k = g.k GROUP BY g.tag_id, g.genome_tag
"""


def user_tag_genome_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often free-text user tags coincide with a genome tag name (case and spacing ignored)."""
    return tags.user_tag_genome_matches(tables.user_tags(spark, data_dir), tables.genome_tags(spark, data_dir))


MOVIES_CSV_ROUNDTRIP_SQL = """
SELECT movie_id, title, genres FROM movies
"""

MERGED_CATALOGUE_SQL = rf"""
WITH spaced AS (
  SELECT movie_id, year, trim(regexp_replace(lower(clean_title), '[\t-\r\x{{85}}\p{{Z}}]+', ' ', 'g')) AS name FROM ({CLEAN_MOVIES_SQL})
),
plain AS (SELECT movie_id, year, regexp_replace(name, '^(.*), (the|a|an)$', '\2 \1') AS name FROM spaced),
films AS (
  SELECT min(movie_id) AS film_id, list(movie_id ORDER BY movie_id) AS movie_ids FROM plain
  GROUP BY CASE WHEN year IS NOT NULL AND name <> '' THEN year || ' ' || name ELSE 'id ' || movie_id END
),
rated AS (
  SELECT DISTINCT f.film_id, r.user_id, r.rating, r.ts
  FROM ({VALID_RATINGS_SQL}) r JOIN (SELECT film_id, unnest(movie_ids) AS movie_id FROM films) f USING (movie_id)
)
SELECT f.film_id, any_value(f.movie_ids) AS movie_ids, any_value(m.title) AS title, count(r.user_id) AS rating_count,
       count(DISTINCT r.user_id) AS user_count, avg(r.rating) AS rating_avg
FROM films f JOIN movies m ON m.movie_id = f.film_id LEFT JOIN rated r ON r.film_id = f.film_id GROUP BY f.film_id
"""


def merged_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per film with all its catalogue ids and the figures of its ratings.

    The map from title ids to film ids, and the valid ratings and user tags under film ids, are
    published together as the tables ``films``, ``ratings`` and ``tags`` of one run folder.
    """
    base = storage.job_dir(spark, "merged_catalogue", data_dir)
    run = storage.fresh_dir(base)
    movies = tables.movies(spark, data_dir)
    storage.write_table(films.film_ids(movies), f"{run}/films")
    film_of = spark.read.schema("movie_id long, film_id long").parquet(f"{run}/films")
    valid = validate.valid_rows(_classified(spark, data_dir))
    storage.write_table(films.under_film_ids(valid, film_of).distinct(), f"{run}/ratings")
    storage.write_table(films.under_film_ids(tables.user_tags(spark, data_dir), film_of), f"{run}/tags")
    storage.publish(spark, base, time.time_ns(), [run])
    return films.film_summary(movies, film_of, spark.read.parquet(f"{run}/ratings"))
