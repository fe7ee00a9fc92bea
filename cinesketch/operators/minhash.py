"""MinHash signatures and LSH banding over (id, element) tables.

A signature is the element-wise minimum of a hash family over an id's set. The sets are
gathered first, without repeats, so that elements are shuffled and not their many hash values.
Repeats and order of rows cannot change a signature, and that of a union is the element-wise
minimum of the parts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinesketch.functions.hashing import HashFamily, indexed_family
from cinesketch.operators.pairs import pairs_sharing_key
from cinesketch.operators.similarity import element_sets
from cinesketch.sources.storage import save_step


def minhash_signatures(
    rows: DataFrame, family: HashFamily, id_col: str = "user_id", element_col: str = "movie_id"
) -> DataFrame:
    """(id, signature array<bigint>) with signature[i] = min of h_i over the id's elements."""

    @F.pandas_udf("array<bigint>")
    def signature(sets: pd.Series) -> pd.Series:
        if sets.empty:
            return pd.Series([], dtype=object)
        ends = np.cumsum(sets.map(len).to_numpy())
        values = np.concatenate(sets.to_list()) % family.p
        least = [np.minimum.reduceat((values * a + b) % family.p, np.r_[0, ends[:-1]]) for a, b in zip(family.a, family.b)]
        return pd.Series(list(np.stack(least, axis=1)))

    return element_sets(rows, id_col, element_col).select(id_col, signature(F.col("elements").cast("array<bigint>")).alias("signature"))


def dense_index(items: DataFrame, order_cols: list[str], index_col: str, num_ranges: int | None = None) -> DataFrame:
    """Rows of ``items`` (distinct in ``order_cols``) numbered 0..m-1 in ``order_cols`` order.

    Rows are range-partitioned on the order and saved with their range, so that every later
    step sees the same limits. Each range is numbered locally and shifted by the sizes of the
    ranges before it (a table of one row per range), so no window sees all rows at once.
    """
    spark = items.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = save_step(
        items.repartitionByRange(n, *order_cols).withColumn("_range", F.spark_partition_id()), "index-ranges"
    )
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order_cols)) - 1)
    return local.join(F.broadcast(offsets), "_range").withColumn(
        index_col, (F.col("_local") + F.col("_offset")).cast("bigint")
    ).drop("_range", "_local", "_offset")


def dense_item_index(items: DataFrame, id_col: str = "movie_id", num_ranges: int | None = None) -> DataFrame:
    """(id, item_idx): the number of ids smaller than each id, 0..m-1."""
    ids = items.select(id_col).distinct()
    return dense_index(ids, [id_col], "item_idx", num_ranges).select(id_col, "item_idx")


def characteristic_matrix(ratings: DataFrame, index: DataFrame) -> DataFrame:
    """Sparse incidence (item_idx, user_id) of indexed titles each user rated; zeros not stored."""
    pairs = ratings.select("user_id", "movie_id").distinct()
    return pairs.join(index, "movie_id").select("item_idx", "user_id")


def indexed_signatures(ratings: DataFrame, movies: DataFrame, num_hashes: int = 100, seed: int = 42) -> DataFrame:
    """Signatures over dense title indices with modulus the first prime above the catalogue size."""
    index = dense_item_index(movies)
    m = movies.count()
    family = indexed_family(m, num_hashes, seed)
    matrix = characteristic_matrix(ratings, index)
    return minhash_signatures(matrix, family, "user_id", "item_idx")


def lsh_bands(signatures: DataFrame, num_bands: int, rows_per_band: int | None = None,
              signature_length: int | None = None, truncate: bool = False, id_col: str = "user_id") -> DataFrame:
    """(id, band, band_key): band j holds signature positions j*r .. j*r + r - 1.

    Uneven bands raise unless ``truncate`` is set, which drops the tail positions.
    """
    if rows_per_band is None:
        if signature_length is None:
            raise ValueError("give rows_per_band or signature_length")
        rows_per_band = signature_length // num_bands
        if not truncate and rows_per_band * num_bands != signature_length:
            raise ValueError(f"{signature_length} values do not split into {num_bands} equal bands")
    if rows_per_band < 1:
        raise ValueError("bands need at least one value each")
    bands = F.array(*[
        F.struct(F.lit(j).alias("band"), F.slice("signature", j * rows_per_band + 1, rows_per_band).alias("band_key"))
        for j in range(num_bands)
    ])
    return signatures.select(id_col, F.explode(bands).alias("b")).select(id_col, "b.band", "b.band_key")


def lsh_buckets(bands: DataFrame, id_col: str = "user_id") -> DataFrame:
    """(band, band_key, bucket_size, members ascending); members are not capped."""
    return bands.groupBy("band", "band_key").agg(
        F.count(F.lit(1)).alias("bucket_size"), F.sort_array(F.collect_list(id_col)).alias("members")
    )


def lsh_candidates(bands: DataFrame, id_col: str = "user_id") -> DataFrame:
    """Ordered pairs (user_id, candidate_id) of different ids sharing a bucket in some band, once each."""
    pairs = pairs_sharing_key(bands, ["band", "band_key"], id_col, unordered=True)
    once = pairs.select("id_a", "id_b").distinct()
    return once.select(F.col("id_a").alias("user_id"), F.col("id_b").alias("candidate_id")).unionByName(
        once.select(F.col("id_b").alias("user_id"), F.col("id_a").alias("candidate_id"))
    )


def candidates_for(candidates: DataFrame, targets: DataFrame) -> DataFrame:
    """Restrict a per-user result to a table of target users (one column user_id)."""
    return candidates.join(targets.select("user_id").distinct(), "user_id", "left_semi")
