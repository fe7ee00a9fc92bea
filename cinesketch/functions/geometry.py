"""Distances between points held as coordinate columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(coords: Sequence[Column], centre: Sequence[float | Column]) -> Column:
    """Squared Euclidean distance between a point and a centre, coordinate by coordinate."""
    terms = [(c - (x if isinstance(x, Column) else F.lit(float(x)))) ** 2 for c, x in zip(coords, centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def centre_distances(coords: Sequence[Column], centres: Sequence[Sequence[float]]) -> Column:
    """Array of squared distances from a point to each centre, in centre order.

    Centres travel as one array literal, which generated code references rather than
    inlines, so an iterative fit whose centres change every round reuses compiled code.
    """
    if not centres:
        raise ValueError("at least one centre is needed")
    table = F.lit([[float(x) for x in c] for c in centres])

    def dist(c: Column) -> Column:
        total = (coords[0] - c[0]) * (coords[0] - c[0])
        for i in range(1, len(coords)):
            total = total + (coords[i] - c[i]) * (coords[i] - c[i])
        return total

    return F.transform(table, dist)


def argmin_index(distances: Column) -> Column:
    """Index (from 0) of the smallest element, ties to the lowest index."""
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
