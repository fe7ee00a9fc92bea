"""Vectors scaled to whole numbers, compared tile by tile, for searches with exact scores.

A set of asking vectors is compared with a whole table. Both are dealt to blocks of bounded
size, and each pair of blocks is one tile: one task multiplies it and hands on the best few
rows of each asker. These short lists are merged in a tree, so neither a task nor an asker
ever holds more than a bounded number of rows.

Vectors that are null or hold a null or non-finite component take no part, nor do rows without
vec_id. A vector shorter than another counts as padded with zeros. Rows that repeat a vec_id
count once; if they differ, the one with the smallest numbers counts. Scores are exact as long
as they fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASKING_ROWS = 8192
HELD_ROWS = 8192
#: Short lists of one asker that meet in one step of the merging tree.
FAN_IN = 64
_STRIP = 512
_LEAST = np.iinfo(np.int64).min


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)


def scaled(vectors: pd.Series, scale: int, width: int = 0) -> np.ndarray:
    """floor(scale * x) of every component, one row per vector, padded with zeros to ``width``."""
    width = max([width, *(len(v) for v in vectors)])
    rows = np.zeros((len(vectors), width), np.int64)
    for k, vector in enumerate(vectors):
        rows[k, : len(vector)] = np.floor(np.asarray(vector, float) * scale)
    return rows


def by_id(block: pd.DataFrame, scale: int) -> tuple[pd.DataFrame, np.ndarray]:
    """The rows of a block in order of vec_id, each id once, and their whole-number vectors."""
    rows = scaled(block["embedding"], scale)
    ids = block["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort([*rows.T[::-1], ids])
        order = order[np.append(True, np.diff(ids[order]) != 0)]
    return block.iloc[order], rows[order]


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whole-number matrix product; in doubles where every sum is exact in them."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


def best_places(scores: np.ndarray, allowed: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``top`` highest allowed scores of each row; ties go to the first columns."""
    if scores.shape[1] <= top:
        return np.nonzero(allowed)
    ranked = np.where(allowed, scores, _LEAST)
    edge = np.partition(ranked, -top, axis=1)[:, -top, None]
    above = ranked > edge
    tied = (ranked == edge) & allowed
    return np.nonzero(above | (tied & (tied.cumsum(axis=1) <= top - above.sum(axis=1, keepdims=True))))


def tiles(
    vectors: DataFrame, asking: DataFrame, scale: int, keys: str,
    chosen: Callable[[pd.DataFrame, np.ndarray, pd.DataFrame, np.ndarray], pd.DataFrame],
) -> tuple[DataFrame, int]:
    """Compare every asking row with every row of ``vectors``; returns the short lists and the number of parts.

    ``chosen`` gets a strip of askers, their numbers, a block of the table and its numbers, and
    returns the columns of ``keys`` (a schema), vec_id and score of the rows to hand on.
    """
    parts = -(-vectors.count() // HELD_ROWS) or 1
    groups = -(-asking.count() // ASKING_ROWS) or 1

    def run(key: tuple, askers: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        held = held.rename(columns=lambda name: name.removeprefix("held_"))
        if len(askers) and len(held):
            (askers, a), (held, b) = by_id(askers, scale), by_id(held, scale)
            width = max(a.shape[1], b.shape[1])
            a, b = (np.pad(rows, ((0, 0), (0, width - rows.shape[1]))) for rows in (a, b))
            for at in range(0, len(askers), _STRIP):
                found.append(chosen(askers.iloc[at : at + _STRIP], a[at : at + _STRIP], held, b))
        columns = [name.split()[0] for name in keys.split(",")]
        out = pd.concat(found) if found else pd.DataFrame({c: [] for c in (*columns, "vec_id", "score")})
        return out.assign(part=key[1])

    ask = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")
    hold = F.pmod(F.xxhash64("held_vec_id"), F.lit(parts)).cast("int")
    every_ask, every_hold = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (groups, parts))
    first = asking.withColumn("_a", ask).withColumn("_h", every_hold).groupBy("_a", "_h")
    # New names keep the columns of the two sides apart, as both come from one table.
    other = vectors.select(*[F.col(c).alias(f"held_{c}") for c in vectors.columns])
    second = other.withColumn("_h", hold).withColumn("_a", every_ask).groupBy("_a", "_h")
    return first.cogroup(second).applyInPandas(run, f"{keys}, vec_id long, score long, part int"), parts


def merged(lists: DataFrame, parts: int, keys: list[str], top: int) -> DataFrame:
    """(keys, rank, vec_id, score): the ``top`` best rows per key, merged from the lists of all parts in a tree."""
    entry = F.struct((-F.col("score")).alias("low"), "vec_id")
    while True:
        parts = -(-parts // FAN_IN)
        step = lists.groupBy(*keys, F.expr(f"part div {FAN_IN}").cast("int").alias("part")).agg(
            F.slice(F.sort_array(F.collect_list(entry)), 1, top).alias("best")
        ).select(*keys, "part", F.posexplode("best").alias("place", "row"))
        lists = step.select(*keys, "part", (F.col("place") + 1).cast("int").alias("rank"), "row.vec_id", (-F.col("row.low")).alias("score"))
        if parts == 1:
            return lists.drop("part")


def picked(vectors: DataFrame, condition: Column, *columns: str) -> tuple[DataFrame, DataFrame]:
    """The usable rows of a table, and those among them that ask."""
    rows = usable(vectors).select(F.col("vec_id").cast("long"), "embedding", *columns)
    return rows, rows.where(condition)
