"""Exact Ward trees of large point tables, merged in parallel.

With Ward linkage, two clusters that are each other's nearest can merge at any time: no other
merge brings a cluster nearer to them. So the plane is cut into regions of bounded size and one
task per region merges such pairs until none is left. A pair counts only if both clusters are
nearer to each other than to the border of their region, since the Ward distance is never below
the straight one. What remains is dealt to new, fewer regions with other borders, until one
region holds the rest. Sorting all merges by distance gives the tree that merging the nearest
pair each time would give.

The Ward distance of clusters A and B is sqrt(2|A||B| / (|A| + |B|)) * ||mean A - mean B||.

A cluster is named by its smallest point and its size: clusters that share their smallest
point lie inside each other, so their sizes differ.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesketch.operators.components import connected_components
from cinesketch.operators.kmeans import COORDS
from cinesketch.operators.minhash import dense_index
from cinesketch.sources.storage import save_step

REGION_CLUSTERS = 4096
_COLUMNS = "first long, size long, height double, level int, centre array<double>, b_first long, b_size long"


def _merge_region(block: pd.DataFrame) -> pd.DataFrame:
    """Merge all pairs of one region that are surely each other's nearest.

    Returns a row per merge (with b_first and b_size) and one per cluster that is left. Chains
    of nearest neighbours are followed until two clusters point at each other. A chain that
    reaches a cluster nearer to the border than to any other stays for a later round.
    """
    block = block.sort_values("first")
    low, high = np.array(block["low"].iloc[0]), np.array(block["high"].iloc[0])
    first, height, level = (block[c].tolist() for c in ("first", "height", "level"))
    n = len(first)
    sizes = np.append(block["size"].to_numpy(float), np.zeros(n))
    where = np.concatenate([np.stack(block["centre"]), np.zeros((n, len(low)))])
    alive, waiting = np.arange(2 * n) < n, np.zeros(2 * n, bool)
    found, chain, start = [], [], 0
    while True:
        if not chain:
            while start < len(first) and (waiting[start] or not alive[start]):
                start += 1
            if start == len(first):
                break
            chain.append(start)
        here = chain[-1]
        others = np.flatnonzero(alive)
        gaps = ((where[others] - where[here]) ** 2).sum(axis=1)
        far = np.sqrt(2 * sizes[here] * sizes[others] / (sizes[here] + sizes[others]) * gaps)
        far[np.searchsorted(others, here)] = np.inf
        near = float(far.min())
        border = min((where[here] - low).min(), (high - where[here]).min())
        # On a tie the cluster that the chain came from wins, so chains end.
        back = len(chain) > 1 and far[np.searchsorted(others, chain[-2])] == near
        following = chain[-2] if back else int(others[far.argmin()])
        if np.isinf(near) or near > np.sqrt(2 * sizes[here] / (sizes[here] + 1)) * border or waiting[following]:
            waiting[chain] = True
            chain = []
        elif not back:
            chain.append(following)
        else:
            a, b = sorted(chain[-2:], key=first.__getitem__)
            del chain[-2:]
            new, total = len(first), sizes[a] + sizes[b]
            where[new], sizes[new] = (sizes[a] * where[a] + sizes[b] * where[b]) / total, total
            first.append(first[a])
            # Rounding must not put a merge before those that made its parts.
            height.append(max(near, height[a], height[b]))
            level.append(1 + max(level[a], level[b]))
            alive[[a, b]], alive[new] = False, True
            found.append((first[a], int(sizes[a]), height[new], level[new], None, first[b], int(sizes[b])))
    left = [(first[k], int(sizes[k]), height[k], level[k], where[k], None, None) for k in np.flatnonzero(alive)]
    return pd.DataFrame(found + left, columns=[c.split()[0] for c in _COLUMNS.split(", ")]).astype({"b_first": "Int64", "b_size": "Int64"})


def _limits(values: DataFrame, by: list[str], column, parts: int, shift: float) -> DataFrame:
    """Inner borders that cut ``column`` into ``parts`` of about equal counts, per value of ``by``."""
    shares = [(k + shift) / parts for k in range(1, parts)]
    cut = F.percentile_approx(column, shares, 10_000) if shares else F.array().cast("array<double>")
    return values.groupBy(*by).agg(cut.alias("limits"))


def _placed(clusters: DataFrame, regions: int, dims: int, turn: int) -> DataFrame:
    """Clusters with their region: strips along one axis, each cut along another.

    The axes change and the borders move from turn to turn, so a border pair is soon inside.
    """
    inf = F.lit(float("inf"))
    if regions == 1:
        return clusters.withColumns({"strip": F.lit(0), "cell": F.lit(0), "low": F.array_repeat(-inf, dims), "high": F.array_repeat(inf, dims)})
    strips = round(regions**0.5) or 1
    first, second = turn % dims, (turn + 1) % dims
    shift = (0.0, 0.3, -0.3)[turn % 3]

    def split(rows: DataFrame, axis: int, name: str) -> DataFrame:
        value = F.col("centre")[axis]
        inner = F.array_distinct("limits")
        place = F.size(F.filter(inner, lambda x: x <= value))
        edges = F.concat(F.array(-inf), inner, F.array(inf))
        return rows.withColumns({name: place, f"{name}_low": F.get(edges, place), f"{name}_high": F.get(edges, place + 1)}).drop("limits")

    (whole,) = _limits(clusters, [], F.col("centre")[first], strips, shift).collect()
    cut = split(clusters.withColumn("limits", F.lit(list(whole["limits"])).cast("array<double>")), first, "strip")
    cells = -(-regions // strips) if dims > 1 else 1
    cut = split(cut.join(_limits(cut, ["strip"], F.col("centre")[second], cells, shift), "strip"), second, "cell")

    def bounds(side: str, open_end) -> F.Column:
        ends = {first: F.col(f"strip_{side}")} | ({second: F.col(f"cell_{side}")} if dims > 1 else {})
        return F.array(*[ends.get(axis, open_end) for axis in range(dims)])

    return cut.withColumns({"low": bounds("low", -inf), "high": bounds("high", inf)})


def ward_merges(points: DataFrame, coords: Sequence[str] = COORDS, region_clusters: int = REGION_CLUSTERS) -> DataFrame:
    """(a_first, a_size, b_first, b_size, distance, level): the n - 1 merges of ``points`` (idx, coords...).

    Regions hold about ``region_clusters`` clusters. They grow only if no pair of a whole round
    was far enough from the borders.
    """
    clusters = save_step(
        points.select(
            F.col("idx").alias("first"), F.lit(1).cast("long").alias("size"), F.lit(0.0).alias("height"), F.lit(0).alias("level"),
            F.array(*[F.col(c).cast("double") for c in coords]).alias("centre"),
        ),
        "ward-clusters",
    )

    found, turn = None, 0
    count = clusters.count()
    while count > 1:
        placed = _placed(clusters, -(-count // region_clusters), len(coords), turn)
        done = save_step(
            placed.groupBy("strip", "cell").applyInPandas(_merge_region, _COLUMNS), "ward-round"
        )
        merges = done.where("b_first is not null").select(
            F.col("first").alias("a_first"), F.col("size").alias("a_size"), "b_first", "b_size", F.col("height").alias("distance"), "level"
        )
        found = merges if found is None else found.union(merges)
        clusters = done.where("b_first is null").drop("b_first", "b_size")
        left = clusters.count()
        if left == count:
            region_clusters *= 2
        count, turn = left, turn + 1
    if found is None:
        return points.sparkSession.createDataFrame([], "a_first long, a_size long, b_first long, b_size long, distance double, level int")
    return found


def linkage_table(points: DataFrame, id_col: str = "movie_id", coords: Sequence[str] = COORDS, region_clusters: int = REGION_CLUSTERS) -> DataFrame:
    """(step, left_id, right_id, distance, size, left_first, right_first): the merges from the nearest pair on.

    ``points`` are numbered 0..n-1 by ``id_col``; the merge of step s makes cluster n + s - 1.
    left_first and right_first are the smallest points of the two parts.
    """
    indexed = save_step(dense_index(points, [id_col], "idx"), "ward-points")
    n = indexed.count()
    order = ["distance", "level", "a_first", "b_first"]
    steps = save_step(dense_index(ward_merges(indexed, coords, region_clusters), order, "at"), "ward-steps")
    made = steps.select(
        F.least("a_first", "b_first").alias("first"), (F.col("a_size") + F.col("b_size")).alias("size"), (F.col("at") + n).alias("id")
    )

    def named(rows: DataFrame, side: str) -> DataFrame:
        own = made.select(*[F.col(c).alias(f"{side}_{c}") for c in made.columns])
        joined = rows.join(own, [f"{side}_first", f"{side}_size"], "left")
        return joined.withColumn(f"{side}_id", F.coalesce(f"{side}_id", f"{side}_first"))

    both = named(named(steps, "a"), "b")
    a_left = F.col("a_id") < F.col("b_id")
    return both.select(
        (F.col("at") + 1).cast("int").alias("step"), F.least("a_id", "b_id").alias("left_id"), F.greatest("a_id", "b_id").alias("right_id"),
        "distance", (F.col("a_size") + F.col("b_size")).alias("size"),
        F.when(a_left, F.col("a_first")).otherwise(F.col("b_first")).alias("left_first"),
        F.when(a_left, F.col("b_first")).otherwise(F.col("a_first")).alias("right_first"),
    )


def cut_tree(points: DataFrame, tree: DataFrame, k: int, id_col: str = "movie_id") -> DataFrame:
    """``points`` with the column cluster, 0..k-1, after all merges but the last k - 1.

    Clusters are numbered by their smallest id.
    """
    n = points.count()
    if not 1 <= k <= n:
        raise ValueError(f"cannot cut {n} points into {k} clusters")
    indexed = dense_index(points, [id_col], "idx")
    joined = connected_components(tree.where(F.col("step") <= n - k).select(F.col("left_first").alias("a"), F.col("right_first").alias("b")))
    members = save_step(
        indexed.join(joined.withColumnRenamed("id", "idx"), "idx", "left").withColumn("first", F.coalesce("component", "idx")), "ward-members"
    )
    firsts = [r["first"] for r in members.select("first").distinct().orderBy("first").collect()]  # k rows
    number = F.array_position(F.lit(firsts).cast("array<bigint>"), F.col("first")) - 1
    return members.withColumn("cluster", number.cast("int")).drop("idx", "component", "first")
