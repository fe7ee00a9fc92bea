"""Near-duplicate vectors by cosine, with an inverted multi-index.

Vectors are cut in halves and each half has its own codebook; a pair of codewords is a cell.
From a vector, cells are visited in order of distance, summed over both halves, until the share
of neighbours at the threshold that should be met reaches the target recall. How many cells
that takes is measured by moving sampled vectors to exactly the threshold. Every vector is
searched for, and each meeting is verified by its cosine in double precision.

Equal vectors are searched for once. Work is grouped by the first codeword and cut into blocks
of bounded size. A block returns one row per linked vector with its number of links and one
member of its group, never the pairs, so a dense group costs no more rows than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cinesketch.operators.components import connected_components
from cinesketch.sources.storage import save_step

BLOCK_ROWS = 20_000
_TILE = 1000


def unit_rows(vectors: list) -> np.ndarray:
    """Vectors as rows of length one."""
    rows = np.array([np.asarray(v, float) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vector) -> bool:
    """Whether a vector has a direction: not null, only finite components, not all zero."""
    if vector is None or len(vector) == 0:
        return False
    row = np.asarray(vector, float)
    return bool(np.isfinite(row).all() and row.any())


def codebook(rows: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centres of a seeded k-means over ``rows``."""
    centres = rows[np.random.default_rng(0).choice(len(rows), size, replace=False)].copy()
    for _ in range(rounds):
        near = (rows @ centres.T - 0.5 * (centres**2).sum(axis=1)).argmax(axis=1)
        counts = np.bincount(near, minlength=size)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, rows)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and the number of cells that a search visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int = 1

    def _distances(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = rows.shape[1] // 2
        return tuple(
            (book**2).sum(axis=1) - 2 * part @ book.T
            for part, book in ((rows[:, :half], self.first), (rows[:, half:], self.second))
        )

    def own_cell(self, rows: np.ndarray) -> np.ndarray:
        """The nearest cell of each row, numbered by first and then second codeword."""
        one, two = self._distances(rows)
        return one.argmin(axis=1) * len(self.second) + two.argmin(axis=1)

    def visited(self, rows: np.ndarray, visits: int | None = None) -> np.ndarray:
        """The nearest ``visits`` cells of each row, nearest first.

        A cell made of the i-th and j-th nearest codewords has i * j nearer or equal ones, so
        only those with i * j up to ``visits`` are ranked.
        """
        visits = min(visits or self.visits, len(self.first) * len(self.second))
        i, j = np.divmod(np.arange(len(self.first) * len(self.second)), len(self.second))
        i, j = i[(i + 1) * (j + 1) <= visits], j[(i + 1) * (j + 1) <= visits]
        one, two = self._distances(rows)
        by_one, by_two = one.argsort(axis=1, kind="stable"), two.argsort(axis=1, kind="stable")
        total = np.take_along_axis(one, by_one, 1)[:, i] + np.take_along_axis(two, by_two, 1)[:, j]
        order = total.argsort(axis=1, kind="stable")[:, :visits]
        return np.take_along_axis(by_one[:, i] * len(self.second) + by_two[:, j], order, 1)


def build_index(sample: np.ndarray, vectors: int, threshold: float, recall: float, cell_rows: int = 40) -> MultiIndex:
    """Codebooks for ``vectors`` vectors and the visits that reach ``recall``, from a sample."""
    size = int(np.clip(round((vectors / cell_rows) ** 0.5), 1, min(1024, max(1, len(sample) // 4))))
    half = sample.shape[1] // 2
    index = MultiIndex(codebook(sample[:, :half], size), codebook(sample[:, half:], size))
    tested = sample[:1000]
    away = np.random.default_rng(1).normal(size=tested.shape)
    away -= (away * tested).sum(axis=1, keepdims=True) * tested
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    moved = index.own_cell(threshold * tested + (1 - threshold**2) ** 0.5 * away)
    visits = 1
    while visits < size * size and (index.visited(tested, visits) == moved[:, None]).any(axis=1).mean() < recall:
        visits = min(size * size, max(visits + 1, visits * 5 // 4))
    return MultiIndex(index.first, index.second, visits)


def _groups(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest row connected to each of ``n`` rows by the pairs (a, b)."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b):
            np.minimum.at(new, end, low)
            np.minimum.at(new, label[end], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _search_block(index: MultiIndex, threshold: float):
    """Find the links between the stored and the searching vectors of one block."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        ids, place = np.unique(block["vec_id"].to_numpy(), return_inverse=True)
        rows, stored = unit_rows(block["embedding"].tolist()), block["stored"].to_numpy()
        copies, own = block["copies"].to_numpy(), index.own_cell(rows)
        links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        base = np.flatnonzero(stored)
        base = base[np.argsort(own[base], kind="stable")]
        cells, first = np.unique(own[base], return_index=True)
        ends = np.append(first[1:], len(base))
        asking = np.flatnonzero(~stored)
        for some in np.array_split(asking, max(1, -(-len(asking) // _TILE))):
            wanted = index.visited(rows[some])
            for cell, start, end in zip(cells, first, ends, strict=True):
                who = some[(wanted == cell).any(axis=1)]
                for at in range(start, end, _TILE):
                    held = base[at : min(end, at + _TILE)]
                    a, b = np.nonzero(rows[who] @ rows[held].T >= threshold)
                    a, b = who[a], held[b]
                    a, b = a[place[a] != place[b]], b[place[a] != place[b]]
                    if not len(a):
                        continue
                    np.add.at(links, place[a], copies[b])
                    # The other vector counts this link itself if its own search comes here.
                    met, row = np.unique(b, return_inverse=True)
                    back = np.zeros(len(a), bool)
                    seen = index.visited(rows[met])
                    for k in range(seen.shape[1]):
                        back |= seen[row, k] == own[a]
                    np.add.at(links, place[b[~back]], copies[a[~back]])
                    found = _groups(label[place[a]], label[place[b]], len(ids))
                    label = found[label]
        hit = np.flatnonzero((links > 0) | (label != np.arange(len(ids))))
        return pd.DataFrame({"vec_id": ids[hit], "n_links": links[hit], "linked_to": ids[label[hit]]})

    return run


def _named(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add a key that equal vectors share, null for vectors without direction."""
    for batch in batches:
        batch["same"] = [
            xxh3_128_digest((np.asarray(v, float) + 0.0).tobytes()) if usable(v) else None for v in batch["embedding"]
        ]
        yield batch


def similar_vectors(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.97, sample: int = 20_000) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): n_links, component_id and kept.

    Two vectors are linked when their cosine is ``threshold`` or more; links are searched for
    with the given recall and never reported below the threshold. component_id is the smallest
    vec_id reachable over links, kept marks the row that holds it. Vectors that are null, zero
    or hold a null or non-finite component link with nothing, nor do rows without vec_id;
    those are kept. Rows that repeat a vec_id count once. All vectors have one length. The
    codebooks come from up to ``sample`` vectors.
    """
    named = save_step(
        vectors.select(F.col("vec_id").cast("long"), "embedding").mapInPandas(
            _named, f"vec_id long, embedding {vectors.schema['embedding'].dataType.simpleString()}, same binary"
        ),
        "vectors",
    )
    classes = save_step(
        named.where("same is not null and vec_id is not null").groupBy("same").agg(
            F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies"), F.first("embedding").alias("embedding")
        ),
        "vector-classes",
    )
    chosen = classes.orderBy(F.xxhash64("id")).limit(sample).select("embedding").toPandas()["embedding"].tolist()
    if not chosen:
        return named.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    index = build_index(unit_rows(chosen), classes.count(), threshold, recall)
    width = len(index.second)

    @F.pandas_udf("struct<own: int, rows: array<int>>")
    def placed(embedding: pd.Series) -> pd.DataFrame:
        rows = unit_rows(embedding.tolist())
        return pd.DataFrame({
            "own": index.own_cell(rows) // width, "rows": [np.unique(v // width).tolist() for v in index.visited(rows)],
        })

    found = save_step(
        classes.select(F.col("id").alias("vec_id"), "embedding", "copies", placed("embedding").alias("at")), "placed-vectors"
    )
    held = found.select("vec_id", F.col("at.own").alias("part"), F.lit(True).alias("stored"))
    asks = found.select("vec_id", F.explode("at.rows").alias("part"), F.lit(False).alias("stored"))
    sizes = held.union(asks).groupBy("part").agg(
        *[F.ceil(F.sum(F.col("stored").cast("int") if s else 1 - F.col("stored").cast("int")) / BLOCK_ROWS).cast("int").alias(n)
          for s, n in ((True, "held_blocks"), (False, "ask_blocks"))]
    ).where("held_blocks > 0 and ask_blocks > 0")
    cut = held.union(asks).join(F.broadcast(sizes), "part")  # one row per codeword, 1,024 at most
    blocks = (
        cut.withColumn("h", F.when(F.col("stored"), F.array(F.pmod(F.xxhash64("vec_id"), "held_blocks").cast("int")))
                       .otherwise(F.sequence(F.lit(0), F.col("held_blocks") - 1)))
        .withColumn("a", F.when(~F.col("stored"), F.array(F.pmod(F.xxhash64("vec_id"), "ask_blocks").cast("int")))
                    .otherwise(F.sequence(F.lit(0), F.col("ask_blocks") - 1)))
        .withColumn("h", F.explode("h")).withColumn("a", F.explode("a")).select("vec_id", "part", "stored", "h", "a")
    )
    links = save_step(
        blocks.join(found.drop("at"), "vec_id").groupBy("part", "h", "a").applyInPandas(
            _search_block(index, threshold), "vec_id long, n_links long, linked_to long"
        ),
        "vector-links",
    )
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("linked_to").alias("b")))
    counted = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    judged = (
        classes.select("same", F.col("id").alias("vec_id"), "copies").join(counted, "vec_id", "left")
        .join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("same", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component"))
    )
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return named.drop("embedding").join(judged, "same", "left").select(
        "vec_id",
        F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding, whatever its label."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
