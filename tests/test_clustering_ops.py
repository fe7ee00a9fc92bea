"""Clustering, PCA and scaling operators against small fixtures and NumPy calculations."""

from __future__ import annotations


import numpy as np
import pytest
from pyspark.sql import functions as F

from cinesketch.operators import cluster_metrics as cm
from cinesketch.operators import features as feat
from cinesketch.operators import kmeans as km
from cinesketch.operators import pca

FOUR = [(0, 10.0, 7.0), (1, 11.0, 7.0), (2, 14.0, 7.0), (3, 15.0, 7.0)]


@pytest.fixture()
def four(spark):
    return spark.createDataFrame(FOUR, "movie_id long, pc1 double, pc2 double")


def random_points(spark, n=60, seed=1):
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0], [5, 5], [0, 6]])
    xy = np.vstack([centres[i % 3] + rng.normal(size=2) for i in range(n)])
    rows = [(i + 1, float(x), float(y)) for i, (x, y) in enumerate(xy)]
    return spark.createDataFrame(rows, "movie_id long, pc1 double, pc2 double"), xy


def test_cluster_sums_of_several_fits(four):
    sums = km.cluster_sums(four, {2: [(10.0, 7.0), (15.0, 7.0)], 3: [(12.5, 7.0), (12.5, 7.0), (90.0, 7.0)]}).collect()
    assert sorted(tuple(r) for r in sums) == [(2, 0, 2, 21.0, 14.0, 1.0), (2, 1, 2, 29.0, 14.0, 1.0), (3, 0, 4, 50.0, 28.0, 17.0)]


def test_kmeans_and_pp_on_four_points(spark, four):
    for init in (km.initial_from_sample(four, 2, 5), km.pp_seeds(four, 2, 5)):
        fit = km.lloyd(four, {2: init}, 1e-6)[2]
        assert sorted(c[0] for c in fit.centroids) == pytest.approx([10.5, 14.5])
        costs = [t["cost"] for t in fit.trace]
        assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))
        assert fit.trace[-1]["converged"]


def test_far_centroid_keeps_its_place(spark, four):
    fit = km.lloyd(four, {3: [(10.0, 7.0), (15.0, 7.0), (1000.0, 1000.0)]}, 1e-6)[3]
    assert fit.centroids[2] == (1000.0, 1000.0)


def test_seeds_are_distinct_points_and_too_few_fails(spark):
    dup = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 1.0, 1.0)], "movie_id long, pc1 double, pc2 double")
    seeds = km.pp_seeds(dup, 2, 42)
    assert sorted(seeds) == [(0.0, 0.0), (1.0, 1.0)]
    with pytest.raises(ValueError):
        km.pp_seeds(dup, 3, 42)
    with pytest.raises(ValueError):
        km.initial_from_sample(dup, 4, 42)


def test_sample_is_repeatable_and_exact_size(spark):
    pts, _ = random_points(spark)
    a = [r["movie_id"] for r in km.sample_points(pts, 5, 9).collect()]
    b = [r["movie_id"] for r in km.sample_points(pts.repartition(7), 5, 9).collect()]
    assert a == b and len(set(a)) == 5


def test_assignment_ties_go_to_lowest_index(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0)], "movie_id long, pc1 double, pc2 double")
    model = km.CentroidModel(((1.0, 0.0), (-1.0, 0.0)))
    (r,) = model.transform(pts).collect()
    assert r["cluster"] == 0 and r["distance"] == pytest.approx(1.0)
    with pytest.raises(ValueError):
        km.CentroidModel(()).transform(pts)


def test_metrics_on_four_points(spark, four):
    labelled = four.withColumn("labels", F.array(F.when(F.col("pc1") < 12, 0).otherwise(1)))
    long = labelled.select(F.lit(0).alias("fit"), F.col("labels")[0].alias("cluster"), "pc1", "pc2")
    (d,) = cm.dispersion(long).collect()
    assert d["within"] == pytest.approx(1.0)
    ch = (d["between"] / 1) / (d["within"] / 2)
    assert ch == pytest.approx(32.0)
    (s,) = cm.mean_silhouette(labelled, [0], [2]).collect()
    assert s["score"] == pytest.approx(0.746032, abs=1e-6)


def brute_silhouette(xy, labels):
    n = len(xy)
    d = np.sqrt(((xy[:, None] - xy[None]) ** 2).sum(-1))
    out = []
    for i in range(n):
        own = labels == labels[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out.append((b - a) / max(a, b))
    return float(np.mean(out))


@pytest.mark.parametrize("block_rows", [1000, 17])
def test_silhouette_matches_brute_force(spark, block_rows):
    pts, xy = random_points(spark, 90)
    labels = np.array([(i % 3, 0 if i else 1) for i in range(90)])  # the second clustering has a point alone
    rows = spark.createDataFrame([(i + 1, [int(x) for x in row]) for i, row in enumerate(labels)], "movie_id long, labels array<int>")
    got = cm.mean_silhouette(pts.join(rows, "movie_id"), [5, 7], [3, 4], block_rows=block_rows).collect()
    assert {r["fit"]: r["score"] for r in got} == pytest.approx({5: brute_silhouette(xy, labels[:, 0]), 7: brute_silhouette(xy, labels[:, 1])}, abs=1e-9)


def test_minmax_scaling(spark, four):
    out = feat.minmax_columns(four, ["pc1", "pc2"]).orderBy("movie_id").collect()
    assert [r["pc1"] for r in out] == pytest.approx([0, 0.2, 0.8, 1])
    assert [r["pc2"] for r in out] == [0.0, 0.0, 0.0, 0.0]


def test_pca_matches_numpy(spark, four):
    feats = four.select("movie_id", F.array("pc1", "pc2").alias("features"))
    model = pca.fit_pca(feats, 2)
    got = model.transform(feats).orderBy("movie_id").collect()
    assert [r["pc1"] for r in got] == pytest.approx([-2.5, -1.5, 1.5, 2.5])
    assert model.explained == pytest.approx((1.0, 0.0))
    rng = np.random.default_rng(2)
    x = rng.normal(size=(50, 5)) @ rng.normal(size=(5, 5))
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "movie_id long, features array<double>")
    model = pca.fit_pca(df, 2)
    got = np.array([[r["pc1"], r["pc2"]] for r in model.transform(df).orderBy("movie_id").collect()])
    centred = x - x.mean(0)
    vals, vecs = np.linalg.eigh(np.cov(centred.T))
    order = np.argsort(vals)[::-1][:2]
    want = np.column_stack([centred @ pca.orient(vecs[:, j]) for j in order])
    assert np.allclose(got, want, atol=1e-8)
    assert model.explained == pytest.approx(tuple(vals[order] / vals.sum()))
    assert abs(got[:, 0].mean()) < 1e-9
