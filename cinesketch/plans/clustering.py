"""Clustering jobs over the saved two-dimensional title points.

Points are the distinct rows of the point table. k-means starts from seeded random points
and stops when the sum of centroid moves falls below 1e-6; k-means++ seeds by D^2 weighting
and stops on the Frobenius norm of the move (1e-5). Both return the centroids from before
the last move on convergence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesketch.functions.geometry import argmin_index, centre_distances
from cinesketch.operators import cluster_metrics as cm
from cinesketch.operators import features as feat
from cinesketch.operators import kmeans as km
from cinesketch.operators import ward
from cinesketch.plans.features import build_movie_features, movie_pca
from cinesketch.sources import storage, tables

K = 4
SEED = 42
KMEANS_TOL = 1e-6
KMEANS_PP_TOL = 1e-5
MAX_ROUNDS = 100
SWEEP = tuple(range(2, 9))

MINMAX_SCALED_POINTS_SQL = """
WITH e AS (SELECT MIN(pc1) a1, MAX(pc1) b1, MIN(pc2) a2, MAX(pc2) b2 FROM movie_points)
SELECT movie_id,
       CASE WHEN b1 = a1 THEN 0.0 ELSE (pc1 - a1) / (b1 - a1) END AS pc1,
       CASE WHEN b2 = a2 THEN 0.0 ELSE (pc2 - a2) / (b2 - a2) END AS pc2
FROM movie_points, e
"""


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return km.distinct_points(tables.movie_points(spark, data_dir))


def fit_kmeans(points: DataFrame, k: int = K, seed: int = SEED) -> km.KMeansFit:
    """Lloyd's k-means from k seeded random points (sum-of-moves stop rule)."""
    init = km.initial_from_sample(points, k, seed)
    return km.lloyd(points, {k: init}, KMEANS_TOL, "sum", MAX_ROUNDS)[k]


def fit_kmeans_pp(points: DataFrame, k: int = K, seed: int = SEED) -> km.KMeansFit:
    """k-means++ seeding, then Lloyd rounds (Frobenius stop rule)."""
    init = km.pp_seeds(points, k, seed)
    return km.lloyd(points, {k: init}, KMEANS_PP_TOL, "frobenius", MAX_ROUNDS)[k]


def fit_sweep(points: DataFrame, ks=SWEEP, seed: int = SEED) -> dict[int, km.KMeansFit]:
    """k-means++ fits for every k, sharing each round's job; seeds are prefixes of one draw."""
    seeds = km.pp_seeds(points, max(ks), seed)
    return km.lloyd(points, {k: seeds[:k] for k in ks}, KMEANS_PP_TOL, "frobenius", MAX_ROUNDS)


def _save_fit(spark: SparkSession, fit: km.KMeansFit, points: DataFrame, job: str, data_dir: str) -> DataFrame:
    base = storage.job_dir(spark, job, data_dir)
    cents = spark.createDataFrame(
        [(j, float(c[0]), float(c[1])) for j, c in enumerate(fit.centroids)], "cluster int, c1 double, c2 double"
    )
    storage.write_table(cents, f"{base}/centroids")
    assigned = km.assign(points, fit.centroids).select("movie_id", "cluster", "c1", "c2")
    return storage.write_and_reload(assigned, f"{base}/assignments")


def sample_points(spark: SparkSession, data_dir: str, k: int = K, seed: int = SEED) -> DataFrame:
    """k distinct points drawn uniformly without replacement (seeded)."""
    pts = _points(spark, data_dir)
    if pts.count() < k:
        raise ValueError(f"fewer than {k} points to sample")
    return km.sample_points(pts, k, seed)


def kmeans_movie_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _points(spark, data_dir)
    return _save_fit(spark, fit_kmeans(points), points, "kmeans_movie_clusters", data_dir)


def kmeans_pp_movie_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _points(spark, data_dir)
    return _save_fit(spark, fit_kmeans_pp(points), points, "kmeans_pp_movie_clusters", data_dir)


def kmeans_pp_seeds(spark: SparkSession, data_dir: str, k: int = K, seed: int = SEED) -> DataFrame:
    seeds = km.pp_seeds(_points(spark, data_dir), k, seed)
    return spark.createDataFrame(
        [(j, float(c[0]), float(c[1])) for j, c in enumerate(seeds)], "seed_index int, c1 double, c2 double"
    )


def kmeans_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = fit_kmeans(_points(spark, data_dir))
    rows = [(t["round"], t["shift_sum"], t["shift_norm"], t["cost"], bool(t["converged"])) for t in fit.trace]
    return spark.createDataFrame(
        rows, "round int, shift_sum double, shift_norm double, cost double, converged boolean"
    )


def kmeans_iteration_history(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _points(spark, data_dir)
    fit = fit_kmeans(points)
    return km.history_rows(points, fit.history)


def assign_to_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point row (repeats kept) scored against the fitted k-means centroids."""
    fit = fit_kmeans(_points(spark, data_dir))
    model = km.CentroidModel(tuple(fit.centroids))
    return model.transform(tables.movie_points(spark, data_dir)).select(
        "movie_id", "pc1", "pc2", "cluster", "distance"
    )


def _labelled(points: DataFrame, fits: dict[int, km.KMeansFit]) -> DataFrame:
    """(movie_id, pc1, pc2, labels array<int>) with one label per fit, in key order."""
    cols = [F.col(c) for c in km.COORDS]
    labels = F.array(*[argmin_index(centre_distances(cols, fits[k].centroids)) for k in sorted(fits)])
    return points.select("movie_id", *km.COORDS, labels.alias("labels"))


def _long_labels(labelled: DataFrame, keys: list) -> DataFrame:
    return labelled.select(*km.COORDS, F.posexplode("labels").alias("_f", "cluster")).select(
        F.element_at(F.array(*[F.lit(k) for k in keys]), F.col("_f") + 1).alias("fit"), "cluster", *km.COORDS
    )


def elbow_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distortion to the returned centroids for k = 2..8, and the elbow k."""
    points = _points(spark, data_dir)
    fits = fit_sweep(points)
    cols = [F.col(c) for c in km.COORDS]
    mins = points.agg(*[F.sum(F.array_min(centre_distances(cols, fits[k].centroids))).alias(f"k{k}") for k in SWEEP]).first()
    dist = [(k, float(mins[f"k{k}"])) for k in SWEEP]
    (k0, d0), (k1, d1) = dist[0], dist[-1]
    best, best_gap = None, -1.0
    for k, d in dist:
        # distance of (k, d) from the line through the end points, up to a constant factor
        gap = abs((d1 - d0) * (k - k0) - (k1 - k0) * (d - d0))
        if gap > best_gap + 1e-12 * max(1.0, abs(d0), abs(d1)):
            best, best_gap = k, gap
    rows = [(k, d, k == best) for k, d in dist]
    return spark.createDataFrame(rows, "k int, distortion double, is_elbow boolean")


def calinski_harabasz_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _points(spark, data_dir)
    fits = fit_sweep(points)
    disp = cm.dispersion(_long_labels(_labelled(points, fits), sorted(fits)))
    return disp.select(
        F.col("fit").cast("int").alias("k"),
        cm.calinski_harabasz(F.col("within"), F.col("between"), F.col("n"), F.col("fit")).alias("score"),
    )


def silhouette_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _points(spark, data_dir)
    fits = fit_sweep(points)
    keys = sorted(fits)
    scores = cm.mean_silhouette(_labelled(points, fits), keys, [fits[k].k for k in keys])
    return scores.select(F.col("fit").cast("int").alias("k"), "score")


def _ward_tree(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    points = _points(spark, data_dir)
    return points, storage.write_and_reload(ward.linkage_table(points), f"{storage.job_dir(spark, 'ward_tree', data_dir)}/merges")


def ward_linkage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Ward merge tree of the distinct points, leaves numbered by ascending movie id."""
    return _ward_tree(spark, data_dir)[1].select("step", "left_id", "right_id", "distance", "size")


def ward_movie_clusters(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Ward clusters cut at k; clusters numbered by their smallest movie id."""
    points, tree = _ward_tree(spark, data_dir)
    return ward.cut_tree(points, tree, k)


def clustering_comparison(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """k-means, k-means++ and Ward at k = 4 on distortion, Calinski-Harabasz and silhouette."""
    points = _points(spark, data_dir)
    algos = ["kmeans", "kmeans_pp", "ward"]
    fits = {0: fit_kmeans(points, k), 1: fit_kmeans_pp(points, k)}
    labelled = _labelled(points, fits)
    ward_lab = ward_movie_clusters(spark, data_dir, k).select("movie_id", F.col("cluster").alias("_w"))
    labelled = labelled.join(ward_lab, "movie_id").select(
        "movie_id", *km.COORDS, F.concat("labels", F.array("_w")).alias("labels")
    )
    disp = cm.dispersion(_long_labels(labelled, [0, 1, 2]))
    sil = cm.mean_silhouette(labelled, [0, 1, 2], [k, k, k])
    name = F.element_at(F.array(*[F.lit(a) for a in algos]), F.col("fit") + 1)
    metrics = disp.join(sil, "fit").select(
        name.alias("algorithm"),
        F.col("within").alias("distortion"),
        cm.calinski_harabasz(F.col("within"), F.col("between"), F.col("n"), F.lit(k)).alias("calinski_harabasz"),
        F.col("score").alias("silhouette"),
    )
    return metrics.select("algorithm", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
        for m in ("distortion", "calinski_harabasz", "silhouette")
    ])).alias("r")).select("algorithm", "r.metric", "r.value")


def minmax_scaled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point coordinate scaled to [0, 1] over the whole table; repeated rows kept."""
    return feat.minmax_columns(tables.movie_points(spark, data_dir), list(km.COORDS))


def separating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank title feature positions by how well they separate the k-means++ clusters."""
    features = build_movie_features(spark, data_dir, "separating_features")
    points = _points(spark, data_dir)
    labels = km.assign(points, fit_kmeans_pp(points).centroids).select("movie_id", "cluster")
    return cm.separating_features(features, labels)


def catalogue_segments(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Every dated title with its point, computed afresh from the source tables, its segment and the segment's centre.

    The points are saved as a table that the other clustering jobs can read, and so are the
    segments and their centroids.
    """
    points = movie_pca(spark, data_dir)
    segments = _save_fit(spark, fit_kmeans_pp(points, k), points, "catalogue_segments", data_dir)
    named = tables.movies(spark, data_dir).select("movie_id", "title").join(points, "movie_id").join(segments, "movie_id")
    return storage.write_and_reload(named, f"{storage.job_dir(spark, 'catalogue_segments', data_dir)}/segments")
