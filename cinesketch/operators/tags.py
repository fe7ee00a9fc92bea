"""Per-title tag picks: the most relevant genome tag and the most used user tag.

Both picks are aggregates over a struct ordering rather than windows: a title with a
huge share of rows is combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesketch.operators.aggregates import tag_frequencies


def named_genome_scores(scores: DataFrame, genome_tags: DataFrame) -> DataFrame:
    """Score rows with their tag name; unknown tag ids drop out."""
    names = genome_tags.select("tag_id", F.col("tag").alias("genome_tag"))
    return scores.join(names, "tag_id").select("movie_id", "tag_id", "relevance", "genome_tag")


def top_genome_tag(scores: DataFrame, genome_tags: DataFrame) -> DataFrame:
    """Highest-relevance tag per title, ties to the smallest tag_id; NULL relevance ignored."""
    best = (
        scores.where(F.col("relevance").isNotNull())
        .groupBy("movie_id")
        .agg(F.max(F.struct(F.col("relevance"), (-F.col("tag_id")).alias("neg_tag"))).alias("b"))
        .select("movie_id", (-F.col("b.neg_tag")).alias("tag_id"), F.col("b.relevance").alias("relevance"))
    )
    names = genome_tags.select("tag_id", F.col("tag").alias("relevant_genome_tag"))
    return best.join(names, "tag_id", "left").select(
        "movie_id", "tag_id", "relevant_genome_tag", "relevance"
    )


def top_user_tag(tags: DataFrame) -> DataFrame:
    """Most frequent exact tag per title, ties to the smallest tag in code-point order."""
    freq = tag_frequencies(tags)
    best = freq.groupBy("movie_id").agg(
        F.min(F.struct((-F.col("tag_count")).alias("neg_count"), F.col("tag"))).alias("b")
    )
    return best.select(
        "movie_id", F.col("b.tag").alias("common_user_tag"), (-F.col("b.neg_count")).alias("tag_count")
    )


def normalised_tag(tag):
    """Lower-case tag with white space runs collapsed to one space and the ends trimmed."""
    return F.trim(F.lower(F.regexp_replace(tag, r"(?U)\s+", " ")))


def user_tag_genome_matches(tags: DataFrame, genome_tags: DataFrame) -> DataFrame:
    """(tag_id, genome_tag, applications, titles, users) for user tags equal to a genome tag name.

    A user tag matches when, lower-cased and with white space collapsed and trimmed, it
    equals the genome tag name. Every application counts; titles and users are distinct
    counts. Genome tags never used get no row.
    """
    names = genome_tags.select("tag_id", F.col("tag").alias("genome_tag"), normalised_tag(F.col("tag")).alias("_key"))
    used = tags.where(F.col("tag").isNotNull()).select("user_id", "movie_id", normalised_tag(F.col("tag")).alias("_key"))
    matched = used.join(names, "_key")
    return matched.groupBy("tag_id", "genome_tag").agg(
        F.count(F.lit(1)).alias("applications"),
        F.countDistinct("movie_id").alias("titles"),
        F.countDistinct("user_id").alias("users"),
    )
