"""Clustering jobs on the smallest data folder: laws from their definitions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinesketch.operators import cluster_metrics as cm
from cinesketch.operators import kmeans as km
from cinesketch.plans import clustering


def test_sweeps_follow_their_laws(spark, sf_small):
    elbow = clustering.elbow_sweep(spark, sf_small).orderBy("k").collect()
    assert [r["k"] for r in elbow] == list(range(2, 9))
    assert sum(r["is_elbow"] for r in elbow) == 1
    assert all(r["distortion"] >= 0 for r in elbow)
    ch = clustering.calinski_harabasz_sweep(spark, sf_small).collect()
    assert len(ch) == 7 and all(r["score"] is None or r["score"] >= 0 for r in ch)
    sil = clustering.silhouette_sweep(spark, sf_small).collect()
    assert len(sil) == 7 and all(-1 <= r["score"] <= 1 for r in sil)


def test_kmeans_jobs_agree_with_their_trace(spark, sf_small):
    trace = clustering.kmeans_convergence_trace(spark, sf_small).orderBy("round").collect()
    assert 1 <= len(trace) <= 100
    costs = [r["cost"] for r in trace]
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))
    assert [r["converged"] for r in trace[:-1]] == [False] * (len(trace) - 1)
    clusters = clustering.kmeans_movie_clusters(spark, sf_small)
    points = km.distinct_points(clustering.tables.movie_points(spark, sf_small))
    assert clusters.count() == points.count()
    cents = sorted({(r["cluster"], r["c1"], r["c2"]) for r in clusters.collect()})
    model = km.CentroidModel(tuple((c1, c2) for _, c1, c2 in cents))
    again = model.transform(points).join(clusters.select("movie_id", F.col("cluster").alias("c0")), "movie_id")
    assert again.where(F.col("cluster") != F.col("c0")).count() == 0
    hist = clustering.kmeans_iteration_history(spark, sf_small)
    assert hist.count() == len(trace) * points.count()


def test_separating_features_matches_numpy(spark):
    rng = np.random.default_rng(5)
    rows, labels = [], []
    for i in range(30):
        c = i % 3
        rows.append((i, [float(c + rng.normal()), float(rng.normal()), 1.0]))
        labels.append((i, c))
    feats = spark.createDataFrame(rows, "movie_id long, features array<double>")
    labs = spark.createDataFrame(labels, "movie_id long, cluster int")
    got = {r["feature_index"]: (r["score"], r["rank"]) for r in cm.separating_features(feats, labs).collect()}
    x = np.array([r[1] for r in rows])
    y = np.array([c for _, c in labels])
    for f in range(3):
        overall = x[:, f].mean()
        b = sum((y == c).sum() * (x[y == c, f].mean() - overall) ** 2 for c in range(3))
        w = sum(((x[y == c, f] - x[y == c, f].mean()) ** 2).sum() for c in range(3))
        want = None if w == 0 else (b / 2) / (w / 27)
        assert (got[f][0] is None) == (want is None)
        if want is not None:
            assert got[f][0] == pytest.approx(want)
    assert got[0][1] == 1 and got[2][1] == 3
