"""Lloyd's k-means and k-means++ on (id, coordinate columns) point tables.

Points stay distributed and are persisted for the length of a fit; each round is one
aggregate job that assigns every point to its nearest centroid (ties to the lowest index) and
sums coordinates per cluster, first within Arrow batches and then over all of them. Only the
k x d centroid table reaches Spark's driver. Several fits (for example one per k of a sweep) share
the same job per round. Every random choice is a seeded hash of the point id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesketch.functions.geometry import argmin_index, centre_distances

COORDS = ("pc1", "pc2")
TWO_53 = 2**53

Centroids = list[tuple[float, ...]]


@dataclass
class KMeansFit:
    """Outcome of one fit: returned centroids, per-round history and trace."""

    k: int
    centroids: Centroids
    history: list[Centroids] = field(default_factory=list)
    trace: list[dict] = field(default_factory=list)
    converged: bool = False


def distinct_points(points: DataFrame, id_col: str = "movie_id", coords: Sequence[str] = COORDS) -> DataFrame:
    """One row per point (repeated rows count once)."""
    return points.select(id_col, *coords).distinct()


def uniform_key(seed: int, draw: int, id_col: str = "movie_id") -> Column:
    """Seeded uniform value in (0, 1) per id, from a 64-bit hash."""
    h = F.pmod(F.xxhash64(F.lit(seed), F.lit(draw), F.col(id_col)), F.lit(TWO_53))
    return (h.cast("double") + F.lit(0.5)) / F.lit(float(TWO_53))


def sample_points(points: DataFrame, k: int, seed: int = 42, id_col: str = "movie_id",
                  coords: Sequence[str] = COORDS) -> DataFrame:
    """Exactly k distinct points, each equally likely: the k smallest seeded hash keys."""
    pts = distinct_points(points, id_col, coords)
    chosen = pts.withColumn("_u", uniform_key(seed, -1, id_col)).orderBy("_u", id_col).limit(k).drop("_u")
    return chosen


def initial_from_sample(points: DataFrame, k: int, seed: int = 42, id_col: str = "movie_id",
                        coords: Sequence[str] = COORDS) -> Centroids:
    rows = sample_points(points, k, seed, id_col, coords).collect()
    if len(rows) < k:
        raise ValueError(f"k = {k} exceeds the {len(rows)} distinct points")
    return [tuple(float(r[c]) for c in coords) for r in rows]


def pp_seeds(points: DataFrame, k: int, seed: int = 42, id_col: str = "movie_id",
             coords: Sequence[str] = COORDS) -> Centroids:
    """k-means++ seeds: the first uniform, each next one with chance proportional to D^2.

    Each draw is an exponential race: the point with the smallest -ln(u) / D^2 wins, which
    picks point i with probability D_i^2 / sum D^2 without a global running sum. Points at a
    chosen location (D^2 = 0) cannot win.
    """
    pts = points.select(id_col, *coords)
    cols = [F.col(c) for c in coords]
    payload = F.struct(*[F.col(c) for c in coords])
    first = pts.agg(F.min_by(payload, uniform_key(seed, 0, id_col)).alias("p")).first()
    if first is None or first["p"] is None:
        raise ValueError("no points to seed from")
    seeds: Centroids = [tuple(float(first["p"][c]) for c in coords)]
    for j in range(1, k):
        d2 = F.array_min(centre_distances(cols, seeds))
        key = -F.log(uniform_key(seed, j, id_col)) / d2
        row = pts.withColumn("_d2", d2).where(F.col("_d2") > 0).agg(
            F.min_by(payload, key).alias("p")
        ).first()
        if row is None or row["p"] is None:
            raise ValueError(f"fewer than {k} distinct locations to seed from")
        seeds.append(tuple(float(row["p"][c]) for c in coords))
    return seeds


def _shift(old: Centroids, new: Centroids) -> tuple[float, float]:
    moves = [math.dist(a, b) for a, b in zip(old, new)]
    return float(sum(moves)), float(math.sqrt(sum(m * m for m in moves)))


def cluster_sums(points: DataFrame, centroids: dict[int, Centroids], coords: Sequence[str] = COORDS) -> DataFrame:
    """(fit, cluster, n, s_<coordinate>..., cost) of the points nearest to each centroid of each fit; clusters without points are left out."""
    columns = ["fit", "cluster", "n", *[f"s_{c}" for c in coords], "cost"]

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values, rows = batch.to_numpy(float).T, []
            for key, centres in centroids.items():
                distances = np.stack([sum((x - c) * (x - c) for x, c in zip(values, centre)) for centre in centres])
                nearest, least = distances.argmin(axis=0), distances.min(axis=0)
                for j in np.unique(nearest):
                    own = nearest == j
                    rows.append((key, j, own.sum(), *values[:, own].sum(axis=1), least[own].sum()))
            yield pd.DataFrame(rows, columns=columns)

    schema = ", ".join(["fit int, cluster int, n long", *[f"`{c}` double" for c in columns[3:]]])
    parts = points.select(*coords).mapInPandas(partial, schema)
    return parts.groupBy("fit", "cluster").agg(*[F.sum(c).alias(c) for c in columns[2:]])


def lloyd(
    points: DataFrame,
    initial: dict[int, Centroids],
    tol: float,
    rule: str = "sum",
    max_rounds: int = 100,
    coords: Sequence[str] = COORDS,
) -> dict[int, KMeansFit]:
    """Run Lloyd fits from the given initial centroids (one fit per key), sharing each round's job.

    ``rule`` 'sum' stops when the sum of centroid moves is below ``tol``; 'frobenius' when
    the Frobenius norm of the change is. On convergence the centroids from before the last
    move are returned; an empty cluster keeps its centroid.
    """
    if rule not in ("sum", "frobenius"):
        raise ValueError("rule must be 'sum' or 'frobenius'")
    fits = {key: KMeansFit(k=len(c), centroids=list(c)) for key, c in initial.items()}
    active = set(fits)
    cached = points.select(*coords).persist()
    try:
        for rnd in range(1, max_rounds + 1):
            if not active:
                break
            sums = cluster_sums(cached, {key: fits[key].centroids for key in sorted(active)}, coords).collect()
            by_fit: dict[int, dict[int, tuple]] = {}
            for r in sums:
                by_fit.setdefault(r["fit"], {})[r["cluster"]] = r
            for key in sorted(active):
                fit = fits[key]
                old = fit.centroids
                got = by_fit.get(key, {})
                new = []
                for j, c in enumerate(old):
                    r = got.get(j)
                    new.append(tuple(r[f"s_{x}"] / r["n"] for x in coords) if r is not None else c)
                shift_sum, shift_norm = _shift(old, new)
                cost = float(sum(r["cost"] for r in got.values()))
                fit.history.append(list(old))
                measure = shift_sum if rule == "sum" else shift_norm
                done = measure < tol
                fit.trace.append({"round": rnd, "shift_sum": shift_sum, "shift_norm": shift_norm,
                                  "cost": cost, "converged": done})
                if done:
                    fit.converged = True
                    active.discard(key)
                else:
                    fit.centroids = new
    finally:
        cached.unpersist()
    return fits


def assign(points: DataFrame, centroids: Centroids, coords: Sequence[str] = COORDS) -> DataFrame:
    """Points with cluster (nearest centroid, ties to lowest index), its centroid and squared distance."""
    if not centroids:
        raise ValueError("the model has no centroids")
    cols = [F.col(c) for c in coords]
    d = centre_distances(cols, centroids)
    out = points.withColumn("_d", d).withColumn("cluster", argmin_index(F.col("_d")))
    for i, _ in enumerate(coords):
        arr = F.array(*[F.lit(float(c[i])) for c in centroids])
        out = out.withColumn(f"c{i + 1}", F.element_at(arr, F.col("cluster") + 1))
    return out.withColumn("d2", F.array_min("_d")).drop("_d")


@dataclass(frozen=True)
class CentroidModel:
    """A fitted set of centroids; ``transform`` scores points against them."""

    centroids: tuple[tuple[float, ...], ...]

    def transform(self, points: DataFrame, coords: Sequence[str] = COORDS) -> DataFrame:
        if not self.centroids:
            raise ValueError("an empty centroid list cannot score points")
        scored = assign(points, list(self.centroids), coords)
        return scored.withColumn("distance", F.sqrt("d2")).drop("d2", *[f"c{i + 1}" for i in range(len(coords))])


def history_rows(points: DataFrame, history: list[Centroids], id_col: str = "movie_id",
                 coords: Sequence[str] = COORDS) -> DataFrame:
    """(round, id, coords..., cluster, c1, c2): each round's assignment with the centroid used.

    The per-round centroid lists are model-sized literals; each point expands to one row per round.
    """
    cols = [F.col(c) for c in coords]
    rounds = []
    for t, cents in enumerate(history, start=1):
        d = centre_distances(cols, cents)
        idx = argmin_index(d)
        rounds.append(F.struct(
            F.lit(t).alias("round"), idx.alias("cluster"),
            *[F.element_at(F.array(*[F.lit(float(c[i])) for c in cents]), idx + 1).alias(f"c{i + 1}")
              for i in range(len(coords))],
        ))
    return points.select(id_col, *coords, F.explode(F.array(*rounds)).alias("h")).select(
        "h.round", id_col, *coords, "h.cluster", *[f"h.c{i + 1}" for i in range(len(coords))]
    )
