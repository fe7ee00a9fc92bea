"""Near-duplicate texts: MinHash by one-permutation hashing, star-shaped candidates, exact check.

A text is the set of its distinct five-word shingles. Texts with equal sets form a class and
one member stands for it. A class is sketched by one pass over its sorted shingle hashes: the
leading bits pick a bin, the smallest hash in a bin is its value, and an empty bin takes the
value of the first filled bin in its own fixed random order (optimal densification). Bands of
bins are the buckets.

Inside a bucket every member is compared with one hub only, so a bucket of n members costs
n - 1 candidates. Candidates are confirmed on the full shingle sets and joined into groups.
Where one bucket still holds several groups, a link between two of its other members may be
missing. Those documents are matched once more by their rarest shared shingles, which finds
every link between different groups exactly; nothing is compared inside a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cinesketch.llm.text import fold_columns, folded_words, window_hashes, word_hashes
from cinesketch.operators.components import connected_components
from cinesketch.sources.storage import save_step

BINS = 128
ROWS_PER_BAND = 4
_BIN_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
_BIN_STARTS = np.arange(BINS, dtype=np.uint64) << _BIN_SHIFT
#: For each bin, the order in which it looks for a filled bin to copy.
_LENDERS = np.array([np.random.default_rng(j).permutation(BINS) for j in range(BINS)])


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct shingle hashes of a text."""
    return np.unique(window_hashes(word_hashes(folded_words(text)), width))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One value per bin for a non-empty sorted shingle set."""
    first = np.minimum(np.searchsorted(shingles, _BIN_STARTS), len(shingles) - 1)
    values = shingles[first]
    filled = values >> _BIN_SHIFT == np.arange(BINS, dtype=np.uint64)
    empty = np.flatnonzero(~filled)
    lender = _LENDERS[empty, filled[_LENDERS[empty]].argmax(axis=1)]
    values[empty] = values[lender]
    return values


def band_keys(values: np.ndarray, rows: int = ROWS_PER_BAND) -> np.ndarray:
    """One bucket key per band; the band's number is part of the key."""
    bands = values.reshape(-1, rows)
    numbered = np.column_stack([np.arange(len(bands), dtype=np.uint64), bands])
    return fold_columns(numbered)


def _sketch_batches(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, names, bands = [], [], []
            for text in batch["text"]:
                found = shingle_set(text, width)
                sizes.append(len(found))
                names.append(xxh3_128_digest(found.tobytes()) if len(found) else None)
                bands.append(band_keys(sketch(found)).view(np.int64) if len(found) else None)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "set_key": names, "bands": bands})

    return run


def _set_batches(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, width).view(np.int64) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["doc_id"], "shingles": sets})

    return run


def _shingle_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """(id, shingles) for the documents named in ``ids``, saved."""
    texts = docs.join(ids.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return save_step(texts.mapInPandas(_set_batches(width), "id long, shingles array<long>"), "shingle-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    either = F.size("set_a") + F.size("set_b") - F.col("shared")
    return (
        pairs.join(left, "a").join(right, "b")
        .withColumn("shared", F.size(F.array_intersect("set_a", "set_b")))
        .where(F.col("shared") >= F.lit(threshold) * either)
        .select("a", "b")
    )


def _pairs_between_groups(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of different groups that can reach the threshold, for ``members`` (id, component).

    Under any common order, the first shingle that two such sets share comes early in both: in
    the first ``n - threshold * n + 1`` of the larger set, and sooner still in the smaller one.
    What follows it must also be long enough to reach the threshold. Rarest first, a passage
    that many documents quote comes too late to pair them. Per shingle, only pairs with a
    member outside its largest group are formed.
    """
    cells = members.join(sets, "id").select(
        "id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")
    )
    spread = cells.groupBy("shingle").agg(F.count("*").alias("spread")).where("spread > 1")
    ordered = (
        cells.join(spread, "shingle").groupBy("id", "component", "n")
        .agg(F.sort_array(F.collect_list(F.struct("spread", "shingle"))).alias("found"))
    )
    # Shingles of one document only come first in the order, so the shared ones start after them.
    single = F.col("n") - F.size("found")
    common = threshold / (1 + threshold)
    firsts = save_step(
        ordered.withColumn("places", (F.col("n") - F.ceil(F.lit(threshold) * F.col("n")) + 1 - single).cast("int"))
        .where("places > 0")
        .select("id", "component", "n", single.alias("single"), F.posexplode(F.expr("slice(found, 1, places)")).alias("at", "cell"))
        .select(
            "id", "component", "n", "cell.shingle", (F.col("n") - F.col("single") - F.col("at") - 1).alias("after"),
            (F.col("single") + F.col("at") < F.col("n") - F.ceil(F.lit(2 * common) * F.col("n")) + 1).alias("early"),
        ),
        "first-shingles",
    )
    largest = (
        firsts.groupBy("shingle", "component").agg(F.count("*").alias("size"), F.max("early").alias("early"))
        .groupBy("shingle").agg(F.max_by("component", "size").alias("main"), F.count("*").alias("groups"), F.max("early").alias("met"))
        .where("groups > 1 and met").select("shingle", "main")
    )
    mixed = firsts.join(largest, "shingle")
    outside = F.col("component") != F.col("main")
    smaller = [F.col(c).alias(f"x_{c}") for c in ("id", "component", "n", "after")]

    def meet(left: DataFrame, right: DataFrame) -> DataFrame:
        size = F.col("x_n") + F.col("n")
        return left.select("shingle", *smaller).join(right, "shingle").where(
            (F.col("x_component") != F.col("component")) & (F.col("x_n") <= F.col("n"))
            & (F.least("x_after", "after") + 1 >= F.lit(common) * size - 1e-6)
        ).select(F.least("x_id", "id").alias("a"), F.greatest("x_id", "id").alias("b"))

    early = mixed.where("early")
    return meet(early.where(outside), mixed).union(meet(early.where(~outside), mixed.where(outside))).distinct()


def duplicate_groups(docs: DataFrame, width: int = 5, threshold: float = 0.75) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id and kept.

    Two texts are linked when the Jaccard similarity of their shingle sets reaches
    ``threshold``. component_id is the smallest doc_id reachable over links; kept marks the
    row that holds it. Null and blank texts have no shingles and link with nothing. Rows that
    repeat a doc_id are one document; its texts link what they are like. A row without doc_id
    links with nothing, has no component_id and is kept. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = save_step(
        docs.mapInPandas(_sketch_batches(width), "doc_id long, n_shingles long, set_key binary, bands array<long>"),
        "sketches",
    )
    known = sketches.where("doc_id is not null and set_key is not null")
    classes = save_step(known.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "classes")

    cells = classes.select("id", F.explode("bands").alias("bucket"))
    hubs = cells.groupBy("bucket").agg(F.min("id").alias("hub"), F.count("*").alias("members")).where("members > 1")
    buckets = save_step(cells.join(hubs.drop("members"), "bucket"), "buckets")
    sets = _shingle_sets(docs, buckets.select("id").distinct(), width)
    star = buckets.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    groups = connected_components(_confirmed(star, sets, threshold))

    placed = buckets.join(groups, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
    split = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    unsettled = save_step(placed.join(split, "bucket", "left_semi").select("id", "component").distinct(), "unsettled")
    late = _confirmed(_pairs_between_groups(unsettled, sets, threshold), sets, threshold)

    same_text = known.join(classes.drop("bands"), "set_key").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    links = groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(late).union(same_text)
    final = connected_components(links).withColumnRenamed("id", "doc_id")
    return sketches.select("doc_id", "n_shingles").join(final, "doc_id", "left").select(
        "doc_id", "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-identical texts for every document, and whether the document stays."""
    return duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group; rows without doc_id stay."""
    kept = duplicate_groups(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))
