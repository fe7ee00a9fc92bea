"""The corpus pipeline: from raw documents to training data in a target mix, as piece ids.

Each stage takes what the one before it kept, saved as a table, so a failed run or a lost
executor costs one stage at most. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinesketch.llm import near_duplicates, piece_codec, secret_scan, source_mix, text_quality
from cinesketch.sources.storage import save_step


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are too short, repeat themselves or are mostly boilerplate."""
    return text_quality.drop_poor_texts(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def near_duplicate_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-identical texts."""
    return near_duplicates.drop_near_duplicates(docs)


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets inside the texts; no document is dropped."""
    return secret_scan.mask_secrets(docs, "source", ["source", "lang"])


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat texts of small sources to meet the tempered weights, shuffled block by block."""
    return source_mix.mixed_documents(docs)


def piece_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text, in the order of the mix."""
    return piece_codec.encode_texts(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_texts),
    ("secret scan", secrets),
    ("source mixing", source_mixing),
    ("piece encoding", piece_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the last stage's table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save_step(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
