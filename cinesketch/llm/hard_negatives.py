"""Hard-negative mining: for each anchor and positive, rows of other labels that score nearly as high.

Anchors and table are multiplied tile by tile with Strassen's recursion on 64-bit integers.
Its sums and differences are exact, as integers wrap around and back. Each tile hands on bounded
heaps, kept as sorted lists, and two of them merge into one: first the heaps of an anchor's
positives, then those of the window below each positive. See :mod:`.whole_vectors` for the
rules on odd rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesketch.llm import whole_vectors as wv
from cinesketch.sources.storage import save_step

LEAF = 32


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two integer matrices with seven half-size products for eight; odd sizes are padded with zeros."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return wv.product(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


def mine_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
    window: tuple[int, int] = (30, 90), scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``anchors`` picks.

    A score is the inner product with the anchor, each component x taken as floor(scale * x);
    ties go to the smaller vec_id. The positives of an anchor are its ``positives`` best other
    rows of the same label. For each of them, the ``negatives`` best rows of other labels are
    returned whose score lies within ``window`` percent of the positive's, ends included; a
    positive below 0 has none. Rows without label take no part. ``vectors`` has vec_id,
    embedding and label.
    """
    rows, asking = wv.picked(vectors.where("label is not null"), anchors, "label")

    def same_label(askers: pd.DataFrame, a: np.ndarray, held: pd.DataFrame, b: np.ndarray) -> pd.DataFrame:
        ids, others = askers["vec_id"].to_numpy(), held["vec_id"].to_numpy()
        scores = strassen(a, b.T)
        alike = askers["label"].to_numpy()[:, None] == held["label"].to_numpy()
        row, place = wv.best_places(scores, alike & (ids[:, None] != others), positives)
        return pd.DataFrame({"anchor_id": ids[row], "vec_id": others[place], "score": scores[row, place]})

    def in_window(askers: pd.DataFrame, a: np.ndarray, held: pd.DataFrame, b: np.ndarray) -> pd.DataFrame:
        ids, others = askers["vec_id"].to_numpy(), held["vec_id"].to_numpy()
        scores = strassen(a, b.T)
        other = askers["label"].to_numpy()[:, None] != held["label"].to_numpy()
        found = []
        for k in range(positives):
            has = np.flatnonzero(askers["positives"].map(len).to_numpy() > k)
            if not len(has):
                break
            best = np.array([askers["positive_scores"].iloc[i][k] for i in has])
            who = np.array([askers["positives"].iloc[i][k] for i in has])
            near = scores[has]
            fits = other[has] & (window[0] * best[:, None] <= 100 * near) & (100 * near <= window[1] * best[:, None])
            row, place = wv.best_places(near, fits, negatives)
            found.append(pd.DataFrame({
                "anchor_id": ids[has[row]], "positive_id": who[row], "positive_score": best[row],
                "vec_id": others[place], "score": near[row, place],
            }))
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in ("anchor_id", "positive_id", "positive_score", "vec_id", "score")})

    lists, parts = wv.tiles(rows, asking, scale, "anchor_id long", same_label)
    best = wv.merged(lists, parts, ["anchor_id"], positives).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("p")
    )
    found = save_step(best.select(F.col("anchor_id").alias("vec_id"), F.col("p.vec_id").alias("positives"), F.col("p.score").alias("positive_scores")), "positives")
    lists, parts = wv.tiles(
        rows, asking.join(found, "vec_id"), scale, "anchor_id long, positive_id long, positive_score long", in_window
    )
    return wv.merged(lists, parts, ["anchor_id", "positive_id", "positive_score"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
