"""Ward trees built in parallel, against always merging the nearest pair."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from cinesketch.operators import ward
from cinesketch.plans import clustering


def nearest_pair_merges(xy):
    """(distance, members) of every merge, nearest pair first."""
    clusters = {i: [i] for i in range(len(xy))}
    nxt, out = len(xy), []
    while len(clusters) > 1:
        best = None
        for a, b in itertools.combinations(sorted(clusters), 2):
            pa, pb = xy[clusters[a]], xy[clusters[b]]
            na, nb = len(pa), len(pb)
            dist = np.sqrt(2 * na * nb / (na + nb)) * np.linalg.norm(pa.mean(0) - pb.mean(0))
            if best is None or dist < best[0]:
                best = (dist, a, b)
        dist, a, b = best
        clusters[nxt] = clusters.pop(a) + clusters.pop(b)
        out.append((dist, frozenset(clusters[nxt])))
        nxt += 1
    return out


def table(spark, xy):
    """Points with ids that have gaps and fall as the row number rises in places."""
    return spark.createDataFrame([(10 + 3 * i, float(x), float(y)) for i, (x, y) in enumerate(xy)], "movie_id long, pc1 double, pc2 double")


def merged_members(rows, n):
    members = {i: [i] for i in range(n)}
    for r in rows:
        assert r["left_id"] < r["right_id"] < n + r["step"] - 1
        members[n + r["step"] - 1] = members.pop(r["left_id"]) + members.pop(r["right_id"])
        yield r["distance"], frozenset(members[n + r["step"] - 1])


@pytest.mark.parametrize("region_clusters", [4096, 25, 6])
def test_tree_equals_merging_the_nearest_pair(spark, region_clusters):
    rng = np.random.default_rng(4)
    xy = np.concatenate([rng.normal(0, 1, (60, 2)), rng.normal(9, 0.3, (35, 2)), [[500.0, -80.0]]])
    rows = ward.linkage_table(table(spark, xy), region_clusters=region_clusters).orderBy("step").collect()
    want, got = nearest_pair_merges(xy), list(merged_members(rows, len(xy)))
    assert [r["step"] for r in rows] == list(range(1, len(xy)))
    assert [d for d, _ in got] == pytest.approx([d for d, _ in want])
    assert [m for _, m in got] == [m for _, m in want]
    assert rows[-1]["size"] == len(xy)


@pytest.mark.parametrize("region_clusters", [4096, 5])
def test_equal_points_and_ties_give_a_full_tree(spark, region_clusters):
    grid = [(x, y) for x in range(5) for y in range(5)] + [(2, 2)] * 20
    rows = ward.linkage_table(table(spark, grid), region_clusters=region_clusters).orderBy("step").collect()
    distances = [d for d, _ in merged_members(rows, len(grid))]
    assert len(rows) == len(grid) - 1 and distances == sorted(distances) and distances[:20] == [0.0] * 20


def test_single_points_and_empty_tables_have_no_merges(spark):
    one = table(spark, [(1, 2)])
    assert ward.linkage_table(one).count() == 0 and ward.linkage_table(one.limit(0)).count() == 0
    assert [r["cluster"] for r in ward.cut_tree(one, ward.linkage_table(one), 1).collect()] == [0]


def test_cut_gives_the_clusters_before_the_last_merges(spark):
    rng = np.random.default_rng(7)
    xy = rng.normal(size=(50, 2))
    points = table(spark, xy)
    got = ward.cut_tree(points, ward.linkage_table(points, region_clusters=12), 4).collect()
    groups = {frozenset((r["movie_id"] - 10) // 3 for r in got if r["cluster"] == c) for c in range(4)}
    together = [m for _, m in nearest_pair_merges(xy)[: 50 - 4]]
    roots = {m for m in together if not any(m < o for o in together)}
    assert groups == roots | {frozenset([i]) for i in range(50) if not any(i in m for m in roots)}
    assert next(r["cluster"] for r in got if r["movie_id"] == 10) == 0
    with pytest.raises(ValueError):
        ward.cut_tree(points, points, 51)


def test_comparison_measures_three_clusterings(spark, sf_small):
    rows = {(r["algorithm"], r["metric"]): r["value"] for r in clustering.clustering_comparison(spark, sf_small).collect()}
    assert len(rows) == 9
    points = {r["movie_id"]: (r["pc1"], r["pc2"], r["cluster"]) for r in clustering.ward_movie_clusters(spark, sf_small).collect()}
    xy = np.array([p[:2] for p in points.values()])
    labels = np.array([p[2] for p in points.values()])
    n, within = len(xy), sum(((xy[labels == c] - xy[labels == c].mean(0)) ** 2).sum() for c in range(4))
    between = sum((labels == c).sum() * ((xy[labels == c].mean(0) - xy.mean(0)) ** 2).sum() for c in range(4))
    away = np.linalg.norm(xy[:, None] - xy, axis=2)
    scores = []
    for i, c in enumerate(labels):
        mean = [away[i, labels == o].sum() / max(1, (labels == o).sum() - (o == c)) for o in range(4)]
        other = min(m for o, m in enumerate(mean) if o != c)
        scores.append((other - mean[c]) / max(other, mean[c]) if (labels == c).sum() > 1 else 0)
    assert rows["ward", "distortion"] == pytest.approx(within)
    assert rows["ward", "calinski_harabasz"] == pytest.approx((between / 3) / (within / (n - 4)))
    assert rows["ward", "silhouette"] == pytest.approx(np.mean(scores), abs=0.01)
