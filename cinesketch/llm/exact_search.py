"""Exact top-k search: for a set of query vectors, the rows of a whole table with the highest inner products.

Queries and table are multiplied tile by tile, each tile keeps the best few rows of every query
by partial selection, and the short lists are merged in a tree. See :mod:`.whole_vectors` for
the rules on odd rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesketch.llm import whole_vectors as wv


def search(vectors: DataFrame, queries: Column, top: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``top`` other rows with the highest score for each query.

    ``queries`` is a condition on vec_id. A score is the inner product of the two vectors, each
    component x taken as floor(scale * x). Ties go to the smaller vec_id. A query with fewer
    other rows gets them all; an empty table gives no rows.
    """
    rows, asking = wv.picked(vectors, queries)

    def nearest(askers: pd.DataFrame, a: np.ndarray, held: pd.DataFrame, b: np.ndarray) -> pd.DataFrame:
        ids, others = askers["vec_id"].to_numpy(), held["vec_id"].to_numpy()
        scores = wv.product(a, b.T)
        row, place = wv.best_places(scores, ids[:, None] != others, top)
        return pd.DataFrame({"query_id": ids[row], "vec_id": others[place], "score": scores[row, place]})

    lists, parts = wv.tiles(rows, asking, scale, "query_id long", nearest)
    return wv.merged(lists, parts, ["query_id"], top)


def embedding_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hundredth embedding searched for among all others."""
    return search(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
