"""Quality measures of point clusterings: distortion, Calinski-Harabasz, silhouette, separation.

All measures take a labelled point table and run as Spark aggregates. Assignments of
several clusterings are handled together through a ``fit`` key column.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinesketch.operators.blocks import BLOCK_ROWS, Compared, compare_blocks
from cinesketch.operators.kmeans import COORDS
from cinesketch.sources.storage import save_step


def dispersion(labelled: DataFrame, coords: Sequence[str] = COORDS) -> DataFrame:
    """(fit, n, k_present, within, between) from (fit, cluster, coords) rows.

    Cluster means come from a first aggregate; deviations are summed in a second pass
    against those means (joined as a table of one row per fit and cluster), which avoids
    the cancellation of sum-of-squares formulas.
    """
    means = labelled.groupBy("fit", "cluster").agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(f"m_{c}") for c in coords]
    )
    overall = labelled.groupBy("fit").agg(*[F.avg(c).alias(f"o_{c}") for c in coords])
    dev = labelled.join(F.broadcast(means), ["fit", "cluster"]).groupBy("fit").agg(
        F.sum(sum(((F.col(c) - F.col(f"m_{c}")) ** 2 for c in coords), F.lit(0.0))).alias("within")
    )
    betw = means.join(overall, "fit").groupBy("fit").agg(
        F.sum(F.col("size") * sum(((F.col(f"m_{c}") - F.col(f"o_{c}")) ** 2 for c in coords), F.lit(0.0))).alias(
            "between"
        ),
        F.sum("size").alias("n"),
        F.count(F.lit(1)).alias("k_present"),
    )
    return betw.join(dev, "fit")


def calinski_harabasz(within: F.Column, between: F.Column, n: F.Column, k: F.Column) -> F.Column:
    """(B / (k - 1)) / (W / (n - k)); NULL when W is 0."""
    return F.when(within > 0, (between / (k - 1)) / (within / (n - k)))


def mean_silhouette(
    labelled: DataFrame, fits: Sequence[int], ks: Sequence[int], id_col: str = "movie_id", coords: Sequence[str] = COORDS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """(fit, score): mean Euclidean silhouette per clustering, exact over all points.

    ``labelled`` has one row per point with ``labels`` array<int>, one label below ``ks`` for each
    fit. Points are compared block by block, and each pair of blocks returns the summed
    distances of every point to the clusters. A point alone in its cluster scores 0.
    """
    starts = np.cumsum([0, *ks])

    def against(second: pd.DataFrame) -> Compared:
        b = second[list(coords)].to_numpy(float)
        member = np.zeros((len(b), starts[-1]))
        for k, start in enumerate(starts[:-1]):
            member[np.arange(len(b)), start + second["labels"].map(lambda row, k=k: row[k])] = 1

        def distances(first: pd.DataFrame, counted: np.ndarray | None) -> pd.DataFrame:
            a = first[list(coords)].to_numpy(float)
            away = np.sqrt(sum((a[:, None, k] - b[:, k]) ** 2 for k in range(len(coords))))
            return pd.DataFrame({id_col: first[id_col], "sums": list((away if counted is None else away * counted) @ member)})

        return distances

    points = save_step(labelled.select(id_col, *coords, "labels"), "silhouette-points")
    sizes = points.select(F.posexplode("labels").alias("f", "c")).groupBy("f", "c").count().collect()
    size = np.zeros(int(starts[-1]))
    for row in sizes:
        size[starts[row["f"]] + row["c"]] = row["count"]
    parts = compare_blocks(points, id_col, against, f"{id_col} long, sums array<double>", block_rows, both_ways=True)
    total = parts.groupBy(id_col).agg(F.array(*[F.sum(F.col("sums")[k]) for k in range(int(starts[-1]))]).alias("sums"))

    @F.pandas_udf("array<double>")
    def scores(sums: pd.Series, labels: pd.Series) -> pd.Series:
        sums, labels = np.stack(sums), np.stack(labels)
        rows, out = np.arange(len(sums)), []
        for k, (start, end) in enumerate(zip(starts, starts[1:])):
            own = labels[:, k]
            others = np.where(size[start:end] > 0, sums[:, start:end] / np.maximum(size[start:end], 1), np.inf)
            inside = sums[rows, start + own] / np.maximum(size[start + own] - 1, 1)
            others[rows, own] = np.inf
            near = others.min(axis=1)
            most = np.maximum(inside, near)
            scored = (size[start + own] > 1) & np.isfinite(near) & (most > 0)
            out.append(np.where(scored, (np.where(scored, near, 0) - inside) / np.where(scored, most, 1), 0.0))
        return pd.Series(list(np.column_stack(out)))

    each = total.join(points.select(id_col, "labels"), id_col).select(F.posexplode(scores("sums", "labels")).alias("k", "s"))
    return each.groupBy(F.element_at(F.array(*[F.lit(f) for f in fits]), F.col("k") + 1).alias("fit")).agg(F.avg("s").alias("score"))


def separating_features(features: DataFrame, labels: DataFrame, id_col: str = "movie_id") -> DataFrame:
    """(feature_index, score, rank): per-feature F-ratio of between- to within-cluster variance."""
    joined = features.join(labels.select(id_col, "cluster"), id_col)
    cells = joined.select("cluster", F.posexplode("features").alias("feature_index", "x"))
    n_k = joined.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("cluster").alias("k")).first()
    n, k = int(n_k["n"]), int(n_k["k"])
    means = cells.groupBy("feature_index", "cluster").agg(F.count(F.lit(1)).alias("size"), F.avg("x").alias("m"))
    overall = cells.groupBy("feature_index").agg(F.avg("x").alias("o"))
    within = cells.join(means, ["feature_index", "cluster"]).groupBy("feature_index").agg(
        F.sum((F.col("x") - F.col("m")) ** 2).alias("w")
    )
    between = means.join(overall, "feature_index").groupBy("feature_index").agg(
        F.sum(F.col("size") * (F.col("m") - F.col("o")) ** 2).alias("b")
    )
    scored = between.join(within, "feature_index").select(
        F.col("feature_index").cast("int"),
        F.when((F.col("w") > 0) & F.lit(k > 1) & F.lit(n > k), (F.col("b") / (k - 1)) / (F.col("w") / (n - k))).alias(
            "score"
        ),
    )
    w = Window.orderBy(F.desc_nulls_last("score"), "feature_index")
    return scored.withColumn("rank", F.row_number().over(w).cast("int"))
