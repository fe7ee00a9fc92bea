"""Set similarity: exact Jaccard search, MinHash estimates and their summaries.

Exact search uses prefix filtering: with every set sorted by a global order (rarest
element first), two sets with Jaccard >= t must share an element among the first
|A| - ceil(t|A|) + 1 elements of each. Only those prefix elements are joined, and the most
popular elements rarely take part. Each set carries a row of parity bits, one for each hash
value of its elements: sets differ in at least as many elements as bits, so the join itself
drops pairs that differ too much. The few candidates left are verified exactly. The search is
lossless for t > 0.

MinHash agreement counts come from a join on (position, value): a pair appears once per
agreeing position and the counts are summed. Pairs that agree nowhere are absent and have
agreement exactly 0. Where only the number of pairs matters, ids are compared block by block
and the pairs are never rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesketch.operators.blocks import (
    BLOCK_ROWS, LISTED_ROWS, Compared, SharedElements, compare_blocks, counted_pairs, signature_elements,
)
from cinesketch.operators.pairs import pairs_sharing_key
from cinesketch.sources.storage import save_step

#: Words of 64 parity bits that each set carries through the search for similar sets.
_PARITY_WORDS = 4


def as_fraction(t: float | Fraction) -> Fraction:
    """Threshold as an exact fraction, so 0.2 compares as 1/5."""
    return t if isinstance(t, Fraction) else Fraction(str(t))


def agreement_estimate(sig_a: Column, sig_b: Column) -> Column:
    """Share of positions where two signatures are equal."""
    equal = F.zip_with(sig_a, sig_b, lambda x, y: x == y)
    return F.size(F.filter(equal, lambda e: e)) / F.size(sig_a)


def set_jaccard(a: Column, b: Column) -> Column:
    """|distinct a & b| / |distinct a | b|, 0 when both are empty."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, inter / union).otherwise(F.lit(0.0))


def signature_agreements(signatures: DataFrame, id_col: str = "user_id") -> DataFrame:
    """(user_a, user_b, agree): pairs (user_a < user_b) with at least one equal position."""
    cells = signatures.select(id_col, F.posexplode("signature").alias("pos", "value"))
    pairs = pairs_sharing_key(cells, ["pos", "value"], id_col, unordered=True)
    return pairs.groupBy(F.col("id_a").alias("user_a"), F.col("id_b").alias("user_b")).agg(
        F.count(F.lit(1)).alias("agree")
    )


def element_sets(rows: DataFrame, id_col: str, element_col: str) -> DataFrame:
    """(id, elements array) of distinct elements per id."""
    return rows.where(F.col(element_col).isNotNull()).groupBy(id_col).agg(
        F.collect_set(element_col).alias("elements")
    )


def similar_pairs(
    rows: DataFrame, threshold: float | Fraction, id_col: str = "user_id", element_col: str = "movie_id",
) -> DataFrame:
    """(id_a, id_b, inter, union_size, jaccard) for every pair id_a < id_b with Jaccard >= threshold."""
    return similar_sets(element_sets(rows, id_col, element_col), threshold, id_col)


def similar_sets(sets: DataFrame, threshold: float | Fraction, id_col: str = "user_id") -> DataFrame:
    """:func:`similar_pairs` of sets that are given as (id, elements array without repeats).

    Candidates share an element among both prefixes, and neither their sizes nor their parity
    bits rule them out; they are de-duplicated and verified exactly on the whole sets.
    """
    t = as_fraction(threshold)
    if t <= 0:
        raise ValueError("prefix filtering needs a positive threshold")
    num, den = t.numerator, t.denominator
    sets = save_step(sets.where(F.col(id_col).isNotNull()).select(id_col, "elements"), "element-sets")
    elements = sets.select(id_col, F.explode("elements").alias("element"))
    frequency = save_step(elements.groupBy("element").agg(F.count(F.lit(1)).alias("freq")), "element-counts")
    place = F.pmod(F.xxhash64("element"), F.lit(64 * _PARITY_WORDS)).cast("int")
    words = [f"parity_{w}" for w in range(_PARITY_WORDS)]
    bits = [F.when(F.floor(place / 64) == w, F.call_function("shiftleft", F.lit(1).cast("bigint"), place % 64)).otherwise(0) for w in range(_PARITY_WORDS)]
    ordered = elements.join(frequency, "element").groupBy(id_col).agg(
        F.count(F.lit(1)).alias("set_size"), F.sort_array(F.collect_list(F.struct("freq", "element"))).alias("ordered"),
        *[F.bit_xor(bit).alias(word) for bit, word in zip(bits, words)],
    )
    prefix_len = (F.col("set_size") - F.expr(f"(set_size * {num} + {den - 1}) div {den}") + 1).cast("int")
    prefixes = ordered.select(id_col, "set_size", *words, F.explode(F.slice("ordered.element", F.lit(1), prefix_len)).alias("element"))
    prefixes = save_step(prefixes, "set-prefixes")
    small = F.least("set_size_a", "set_size_b")
    large = F.greatest("set_size_a", "set_size_b")
    differing = sum((F.bit_count(F.col(f"{w}_a").bitwiseXOR(F.col(f"{w}_b"))) for w in words), F.lit(0))
    cand = pairs_sharing_key(prefixes, ["element"], id_col, carry=["set_size", *words], unordered=True).where(
        (small * den >= large * num) & (differing * (den + num) <= (small + large) * (den - num))
    ).select("id_a", "id_b").distinct()
    left = sets.select(F.col(id_col).alias("id_a"), F.col("elements").alias("ea"))
    right = sets.select(F.col(id_col).alias("id_b"), F.col("elements").alias("eb"))
    verified = cand.join(left, "id_a").join(right, "id_b").select(
        "id_a", "id_b",
        F.size(F.array_intersect("ea", "eb")).cast("bigint").alias("inter"),
        (F.size("ea") + F.size("eb")).cast("bigint").alias("_sum"),
    )
    verified = verified.withColumn("union_size", (F.col("_sum") - F.col("inter")).cast("bigint"))
    return verified.where(F.col("inter") * den >= F.col("union_size") * num).select(
        "id_a", "id_b", "inter", "union_size", (F.col("inter") / F.col("union_size")).alias("jaccard")
    )


def all_similar_pairs(
    rows: DataFrame, threshold: float | Fraction, id_col: str = "user_id", element_col: str = "movie_id", block_rows: int = LISTED_ROWS,
) -> DataFrame:
    """(id_a, id_b, jaccard) for every pair id_a < id_b with Jaccard >= threshold, by comparing all pairs block by block.

    Unlike :func:`similar_pairs` it makes no rows for pairs below the threshold, which suits low
    thresholds and sets that share common elements.
    """
    t = as_fraction(threshold)
    if t <= 0:
        raise ValueError("pairs are listed from a positive threshold")

    def against(second: pd.DataFrame) -> Compared:
        held, sizes, others = SharedElements(second["elements"]), second["elements"].map(len).to_numpy(), second[id_col].to_numpy()

        def compared(first: pd.DataFrame, counted: np.ndarray | None) -> pd.DataFrame:
            row, place, shared, both = close_pairs(held, sizes, first["elements"], t, counted)
            a, b = first[id_col].to_numpy()[row], others[place]
            return pd.DataFrame({"id_a": np.minimum(a, b), "id_b": np.maximum(a, b), "jaccard": shared / (both - shared)})

        return compared

    sets = element_sets(rows.where(F.col(id_col).isNotNull()), id_col, element_col)
    return compare_blocks(sets, id_col, against, "id_a long, id_b long, jaccard double", block_rows, most_blocks=None)


def _per_threshold(counts: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """(threshold, pairs) from partial counts (k, n); thresholds without pairs get 0."""
    wanted = counts.sparkSession.createDataFrame([(k, float(t)) for k, t in enumerate(thresholds)], "k int, threshold double")
    total = counts.groupBy("k").agg(F.sum("n").alias("n"))
    return wanted.join(total, "k", "left").select("threshold", F.coalesce("n", F.lit(0)).cast("bigint").alias("pairs"))


def jaccard_counts(
    rows: DataFrame, thresholds: Sequence[float], id_col: str = "user_id", element_col: str = "movie_id",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """(threshold, pairs): pairs of ids whose element sets have at least that Jaccard similarity, compared as fractions."""
    fractions = [as_fraction(t) for t in thresholds]
    sets = element_sets(rows.where(F.col(id_col).isNotNull()), id_col, element_col)

    def against(second: pd.DataFrame) -> Compared:
        held, sizes = SharedElements(second["elements"]), second["elements"].map(len).to_numpy()

        def compared(first: pd.DataFrame, counted: np.ndarray | None) -> pd.DataFrame:
            _, _, common, both = close_pairs(held, sizes, first["elements"], min(fractions), counted)
            return pd.DataFrame({"k": range(len(fractions)), "n": [reaches(common, both, f).sum() for f in fractions]})

        return compared

    return _per_threshold(compare_blocks(sets, id_col, against, "k int, n long", block_rows), thresholds)


def reaches(common: np.ndarray, both: np.ndarray, t: Fraction) -> np.ndarray:
    """Whether sets with ``common`` shared elements and ``both`` elements in all, shared ones counted twice, have Jaccard >= t."""
    return common.astype(np.int64) * (t.numerator + t.denominator) >= both * t.numerator


def close_pairs(
    held: SharedElements, sizes: np.ndarray, others: Sequence[np.ndarray], t: Fraction, counted: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, column, shared elements and elements in all of the pairs that count and have Jaccard >= t > 0.

    ``sizes`` are those of the held sets. Most pairs share too few elements for the other set
    alone, so they are dropped before sizes are compared.
    """
    common, own = held.count(others), np.array([len(s) for s in others])
    least = -(-own * t.numerator // t.denominator)
    # Sizes, and so the least numbers, fit the type of the counts.
    close = common >= np.maximum(least, 1).astype(common.dtype)[:, None]
    row, place = np.divmod(np.flatnonzero(close if counted is None else close & counted), held.size)
    shared, both = common[row, place].astype(np.int64), own[row] + sizes[place]
    kept = reaches(shared, both, t)
    return row[kept], place[kept], shared[kept], both[kept]


def agreement_counts(signatures: DataFrame, num_positions: int, id_col: str = "user_id", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(agree, n): pairs of signatures by their number of equal positions, pairs without any included."""

    def against(second: pd.DataFrame) -> Compared:
        held = SharedElements(signature_elements(second["signature"]))

        def compared(first: pd.DataFrame, counted: np.ndarray | None) -> pd.DataFrame:
            agree = counted_pairs(held.count(signature_elements(first["signature"])), counted)
            some = agree[agree > 0]
            found = np.bincount(some, minlength=num_positions + 1)
            found[0] = len(agree) - len(some)
            return pd.DataFrame({"agree": np.flatnonzero(found), "n": found[found > 0]})

        return compared

    parts = compare_blocks(signatures.select(id_col, "signature"), id_col, against, "agree int, n long", block_rows)
    return parts.groupBy("agree").agg(F.sum("n").alias("n"))


def agreement_thresholds(counts: DataFrame, num_positions: int, thresholds: Sequence[float]) -> DataFrame:
    """(threshold, pairs) from :func:`agreement_counts`: pairs whose share of equal positions reaches each threshold."""
    reached = F.array(*[
        F.when(F.col("agree") * f.denominator >= num_positions * f.numerator, F.lit(k)) for k, f in enumerate(map(as_fraction, thresholds))
    ])
    return _per_threshold(counts.select(F.explode(reached).alias("k"), "n").where("k is not null"), thresholds)


def agreement_histogram(counts: DataFrame, num_positions: int, bins: int = 30) -> DataFrame:
    """Equal-width histogram of the share of equal positions, from :func:`agreement_counts`.

    (bin, lo, hi, pairs) for every bin from the least to the highest share found; a share on a
    border belongs to the upper bin, the highest to the last. Without pairs all counts are 0.
    """
    ends = counts.agg(F.coalesce(F.min("agree"), F.lit(0)), F.coalesce(F.max("agree"), F.lit(0))).first()
    low, span = ends[0], ends[1] - ends[0]
    place = F.least(F.lit(bins), F.expr(f"({bins} * (agree - {low})) div {span}") + 1) if span else F.lit(1)
    binned = counts.groupBy(place.cast("int").alias("bin")).agg(F.sum("n").alias("pairs"))
    every = counts.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))

    def edge(k: Column) -> Column:
        return (F.lit(low) + k * F.lit(span) / bins) / num_positions

    return every.join(binned, "bin", "left").select(
        "bin", edge(F.col("bin") - 1).alias("lo"), edge(F.col("bin")).alias("hi"), F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs")
    )
