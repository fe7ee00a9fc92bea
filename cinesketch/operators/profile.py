"""Profiles of tables: typed describe and null counts, each in one scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample stddev, min and max per numeric column, as doubles, in one pass."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__non_null"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min_value"),
            F.max(x).alias(f"{c}__max_value"),
        ]
    one_row = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__non_null").alias("non_null"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stddev").alias("stddev"),
            F.col(f"{c}__min_value").alias("min_value"),
            F.col(f"{c}__max_value").alias("max_value"),
        )
        for c in columns
    ])).alias("r")
    out = one_row.select(rows).select("r.*")
    # stddev_samp of a single value is NaN in Spark; the profile reports it as missing.
    return out.withColumn("stddev", F.when(F.col("non_null") >= 2, F.col("stddev")))


def null_profile(table_name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, data_type, null_count, row_count) for every column, one scan."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    types = dict(df.dtypes)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(types[c]).alias("data_type"),
            F.col(f"n{i}").cast("bigint").alias("null_count"),
        )
        for i, c in enumerate(cols)
    ])).alias("r")
    return counts.select(F.lit(table_name).alias("table_name"), rows, F.col("__rows").alias("row_count")).select(
        "table_name", "r.column_name", "r.data_type", "r.null_count", "row_count"
    )
