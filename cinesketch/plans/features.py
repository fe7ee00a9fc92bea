"""Feature jobs: genre flags, token corpus, word vectors, pooled embeddings, features and PCA.

Word vectors are trained once per corpus, with a fixed seed, and saved; every job over the same
corpus reads them. Everything after them is exact given the vectors.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesketch.operators import aggregates as agg
from cinesketch.plans.catalogue import TOP_GENOME_TAG_SQL, TOP_USER_TAG_SQL
from cinesketch.operators import clean, pca, tags
from cinesketch.operators import features as feat
from cinesketch.operators.word_vectors import train_word_vectors
from cinesketch.sources import storage, tables

GENRE_VOCABULARY_SQL = """
SELECT genre, CAST(ROW_NUMBER() OVER (ORDER BY genre) AS INTEGER) AS position FROM (
  SELECT DISTINCT unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL
)
"""

MOVIE_GENRES_SQL = """
SELECT movie_id, CAST(generate_subscripts(string_split(genres, '|'), 1) AS INTEGER) AS position,
       unnest(string_split(genres, '|')) AS genre
FROM movies WHERE genres IS NOT NULL
"""

GENRE_MULTI_HOT_SQL = f"""
WITH v AS ({GENRE_VOCABULARY_SQL})
SELECT m.movie_id,
       list(CASE WHEN list_contains(COALESCE(string_split(m.genres, '|'), []), v.genre) THEN 1 ELSE 0 END
            ORDER BY v.position) AS genre_flags
FROM movies m, v GROUP BY m.movie_id
"""


TOKEN_CORPUS_SQL = rf"""
WITH t AS (SELECT movie_id, regexp_replace(title, '\s*\([0-9]{{4}}\)\s*', '', 'g') AS text FROM movies),
g AS ({TOP_GENOME_TAG_SQL}),
u AS ({TOP_USER_TAG_SQL}),
texts AS (
  SELECT m.movie_id, 'title' AS source, t.text FROM movies m JOIN t ON t.movie_id = m.movie_id
  UNION ALL SELECT m.movie_id, 'genome_tag', g.relevant_genome_tag FROM movies m LEFT JOIN g ON g.movie_id = m.movie_id
  UNION ALL SELECT m.movie_id, 'user_tag', u.common_user_tag FROM movies m LEFT JOIN u ON u.movie_id = m.movie_id
)
SELECT movie_id, source, regexp_extract_all(COALESCE(text, ''), '\S+') AS tokens FROM texts
"""


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = tables.movies(spark, data_dir)
    genome = tags.top_genome_tag(tables.genome_scores(spark, data_dir), tables.genome_tags(spark, data_dir))
    user = tags.top_user_tag(tables.user_tags(spark, data_dir))
    return feat.token_corpus(clean.clean_movies(movies), genome, user)


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.genre_vocabulary(tables.movies(spark, data_dir))


def genre_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.genre_multi_hot(tables.movies(spark, data_dir))


def token_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each title, its top genome tag and its most common user tag (three rows per title)."""
    return _corpus(spark, data_dir)


def _saved_corpus(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return storage.write_and_reload(_corpus(spark, data_dir), f"{storage.job_dir(spark, job, data_dir)}/corpus")


def _vectors(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    """The token corpus, and the word vectors that belong to it: saved ones if there are, else newly trained."""
    corpus = _saved_corpus(spark, data_dir, job)
    rows = F.xxhash64("movie_id", "source", "tokens").cast("decimal(38, 0)")
    count, mark = corpus.agg(F.count(F.lit(1)), F.coalesce(F.sum(rows), F.lit(0))).first()
    base = f"{storage.job_dir(spark, 'trained_vectors', data_dir)}/{count}_{mark}"
    if not storage.published(spark, base):
        run = storage.fresh_dir(base)
        storage.write_table(train_word_vectors(corpus), run)
        storage.publish(spark, base, time.time_ns(), [run])
    return corpus, spark.read.schema("word string, vector array<double>").parquet(*storage.published(spark, base))


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-dimensional skip-gram vectors for every corpus token (seed 42)."""
    return _vectors(spark, data_dir, "word_vectors")[1]


def mean_token_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus, vectors = _vectors(spark, data_dir, "mean_token_embeddings")
    return feat.mean_embeddings(corpus, vectors)


def build_movie_features(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The scaled feature table of dated titles, written and read back."""
    movies = tables.movies(spark, data_dir)
    corpus, vectors = _vectors(spark, data_dir, job)
    embeddings = feat.mean_embeddings(corpus, vectors)
    flags = feat.genre_multi_hot(movies)
    num_flags = agg.genre_vocabulary(movies).count()
    stats = agg.movie_rating_stats(tables.ratings(spark, data_dir))
    table = feat.movie_features(clean.clean_movies(movies), stats, flags, embeddings, num_flags)
    return storage.write_and_reload(table, f"{storage.job_dir(spark, job, data_dir)}/features")


def movie_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_movie_features(spark, data_dir, "movie_features")


def movie_pca(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """First two centred principal components of the features, saved as ``movie_points.parquet``.

    The clustering jobs read that table from ``out_dir``, by default a new folder of this job.
    """
    features = build_movie_features(spark, data_dir, "movie_pca")
    model = pca.fit_pca(features, 2)
    points = model.transform(features)
    target = f"{out_dir or storage.fresh_dir(storage.job_dir(spark, 'movie_pca', data_dir))}/movie_points.parquet"
    points.write.mode("errorifexists").parquet(target)
    return spark.read.schema(points.schema).parquet(target)


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    features = build_movie_features(spark, data_dir, "pca_explained_variance")
    return pca.explained_variance_table(spark, pca.fit_pca(features, 2))
