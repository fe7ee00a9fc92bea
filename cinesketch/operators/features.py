"""Title features: genre flags, text tokens, pooled embeddings and scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesketch.functions.text import tokenize
from cinesketch.operators.aggregates import genre_vocabulary, movie_genres
from cinesketch.operators.word_vectors import EMBEDDING_SIZE
from cinesketch.sources.storage import save_step

TEXT_SOURCES = ("title", "genome_tag", "user_tag")


def genre_multi_hot(movies: DataFrame) -> DataFrame:
    """(movie_id, genre_flags array<int>): one flag per vocabulary entry, in vocabulary order.

    The vocabulary stays a table; each title's flag positions are joined from it and the
    dense array is expanded from the vocabulary size alone.
    """
    vocab = genre_vocabulary(movies)
    size = vocab.count()
    positions = (
        movie_genres(movies).select("movie_id", "genre").join(vocab, "genre").groupBy("movie_id").agg(F.collect_set("position").alias("_pos"))
    )
    with_pos = movies.select("movie_id").join(positions, "movie_id", "left")
    pos = F.coalesce(F.col("_pos"), F.array().cast("array<int>"))
    if size == 0:
        flags = F.array().cast("array<int>")
    else:
        flags = F.transform(F.sequence(F.lit(1), F.lit(size)), lambda i: F.array_contains(pos, i).cast("int"))
    return with_pos.select("movie_id", flags.alias("genre_flags"))


def token_corpus(clean_titles: DataFrame, genome_pick: DataFrame, user_pick: DataFrame) -> DataFrame:
    """(movie_id, source, tokens): three token arrays per title, empty arrays kept.

    ``clean_titles`` has (movie_id, clean_title); ``genome_pick`` (movie_id, relevant_genome_tag);
    ``user_pick`` (movie_id, common_user_tag).
    """
    texts = clean_titles.select("movie_id", "clean_title").join(
        genome_pick.select("movie_id", "relevant_genome_tag"), "movie_id", "left"
    ).join(user_pick.select("movie_id", "common_user_tag"), "movie_id", "left")
    rows = F.array(
        F.struct(F.lit("title").alias("source"), tokenize(F.col("clean_title")).alias("tokens")),
        F.struct(F.lit("genome_tag").alias("source"), tokenize(F.col("relevant_genome_tag")).alias("tokens")),
        F.struct(F.lit("user_tag").alias("source"), tokenize(F.col("common_user_tag")).alias("tokens")),
    )
    return texts.select("movie_id", F.explode(rows).alias("r")).select("movie_id", "r.source", "r.tokens")


def mean_embeddings(corpus: DataFrame, vectors: DataFrame, size: int = EMBEDDING_SIZE) -> DataFrame:
    """(movie_id, source, embedding, embedding_sum): mean vector of the known tokens, repeats counted.

    Tokens without a vector are skipped; a text with no known token gets zeros.
    """
    tokens = corpus.select("movie_id", "source", F.explode("tokens").alias("word"))
    known = tokens.join(vectors, "word")
    pooled = known.groupBy("movie_id", "source").agg(
        F.array(*[F.avg(F.col("vector")[i]) for i in range(size)]).alias("_mean")
    )
    zeros = F.array_repeat(F.lit(0.0), size)
    out = corpus.select("movie_id", "source").join(pooled, ["movie_id", "source"], "left").select(
        "movie_id", "source", F.coalesce("_mean", zeros).alias("embedding")
    )
    return out.withColumn("embedding_sum", array_sum(F.col("embedding")))


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)


def minmax_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale columns to (x - min) / (max - min) over the table; constant columns give 0, NULL stays NULL.

    The extremes are one aggregate row read back as literals, so scaling is a projection.
    """
    ext = df.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(columns)],
                 *[F.max(c).alias(f"hi{i}") for i, c in enumerate(columns)]).first()
    out = df
    for i, c in enumerate(columns):
        lo, hi = ext[f"lo{i}"], ext[f"hi{i}"]
        if lo is None or hi == lo:
            scaled = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            scaled = (F.col(c).cast("double") - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
        out = out.withColumn(c, scaled)
    return out


def minmax_array(df: DataFrame, col: str, length: int) -> DataFrame:
    """Scale each position of an array column over the table; constant positions give 0."""
    ext = df.agg(
        F.array(*[F.min(F.col(col)[i]) for i in range(length)]).alias("lo"),
        F.array(*[F.max(F.col(col)[i]) for i in range(length)]).alias("hi"),
    ).first()
    lo, hi = list(ext["lo"] or []), list(ext["hi"] or [])
    terms = []
    for i in range(length):
        x = F.col(col)[i]
        if lo[i] is None or hi[i] == lo[i]:
            terms.append(F.lit(0.0))
        else:
            terms.append((x - F.lit(float(lo[i]))) / F.lit(float(hi[i]) - float(lo[i])))
    return df.withColumn(col, F.array(*terms))


def movie_features(
    clean_catalogue: DataFrame, stats: DataFrame, flags: DataFrame, embeddings: DataFrame, num_flags: int
) -> DataFrame:
    """(movie_id, features): year, rating count and mean, genre flags, three text sums, all in [0, 1].

    Year, count and mean are scaled over all titles first; titles without a year are
    dropped; remaining NULLs become 0; then every position is scaled over the kept titles.
    """
    sums = embeddings.groupBy("movie_id").agg(
        *[F.max(F.when(F.col("source") == s, F.col("embedding_sum"))).alias(f"sum_{s}") for s in TEXT_SOURCES]
    )
    base = (
        clean_catalogue.select("movie_id", F.col("year").cast("double").alias("year"))
        .join(stats.select("movie_id", F.col("rating_count").cast("double").alias("rating_count"), "rating_avg"),
              "movie_id", "left")
        .join(flags, "movie_id", "left")
        .join(sums, "movie_id", "left")
    )
    # Each scaling reads the table twice, so its joins are done once and saved.
    base = minmax_columns(save_step(base, "unscaled-features"), ["year", "rating_count", "rating_avg"])
    kept = base.where(F.col("year").isNotNull())
    zero_flags = F.array_repeat(F.lit(0), num_flags)
    features = F.concat(
        F.array(F.col("year"), F.coalesce("rating_count", F.lit(0.0)), F.coalesce("rating_avg", F.lit(0.0))),
        F.transform(F.coalesce("genre_flags", zero_flags), lambda v: v.cast("double")),
        F.array(*[F.coalesce(f"sum_{s}", F.lit(0.0)) for s in TEXT_SOURCES]),
    )
    table = kept.select("movie_id", features.alias("features"))
    return minmax_array(table, "features", 3 + num_flags + len(TEXT_SOURCES))
