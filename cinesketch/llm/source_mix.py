"""Mixing sources to target weights by temperature, as token-budgeted blocks.

A source's share of all tokens, raised to an exponent from 0 to 1 and normalised, is its
weight: 1 keeps the natural shares, 0 treats all sources alike. The exponent is the smallest
that respects two limits: the entropy of the weights, and how often a source is repeated while
the largest one is used exactly once. So no text is left out and small sources are repeated.

The weights are met in tokens: a source gives whole passes over its texts and one partial pass
that stops where its budget ends. Each pass is a new permutation of the texts, dealt evenly to
blocks, so every block holds the sources in the target weights.

Everything runs as DataFrame operations. A source that holds most rows is summed in parts
first, and texts are neither grouped nor sorted by source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinesketch.sources.storage import save_step

#: A source's tokens are summed in so many parts before its budget is cut inside one of them.
PARTS = 4096
_PLACES = 2**62
MAX_REPEATS, BLOCK_TOKENS = 1.5, 10_000_000


def token_count(text: str) -> Column:
    """Words between ASCII white space; none for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _place(doc_id: Column, copy: Column) -> Column:
    """Where a copy of a text stands in its pass: a repeatable whole number below 2**62."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, copy), 2)


def tempered_exponent(sources: DataFrame, max_repeats: float, max_entropy: float | None = None) -> float:
    """The smallest exponent for ``sources`` (source, tokens) within both limits, to 1e-6.

    Entropy is in nats. The interval is narrowed sixteenfold per aggregation. Without any
    tokens, or if even the natural shares pass the entropy limit, the exponent is 1.
    """
    filled = sources.where("tokens > 0")
    edge = filled.agg(F.max("tokens").cast("double").alias("most"), F.min("tokens").cast("double").alias("fewest")).first()
    if edge["most"] is None:
        return 1.0
    low, high = 0.0, 1.0
    while high - low > 1e-6:
        tries = [low + (high - low) * k / 16 for k in range(16)]
        share = F.col("tokens") / F.lit(edge["most"])
        sums = filled.agg(
            *[F.sum(F.pow(share, F.lit(a))).alias(f"s{k}") for k, a in enumerate(tries)],
            *[F.sum(F.pow(share, F.lit(a)) * F.log(share) * a).alias(f"l{k}") for k, a in enumerate(tries)],
            F.sum(F.lit(1.0)).alias("n"),
        )
        fits = [
            (F.lit((edge["most"] / edge["fewest"]) ** (1 - a)) <= max_repeats)
            & (F.lit(True) if max_entropy is None else F.log(f"s{k}") - F.col(f"l{k}") / F.col(f"s{k}") <= max_entropy)
            for k, a in enumerate(tries)
        ]
        fit = sums.select(F.array_position(F.array(*fits), True).alias("at")).first()["at"]
        if fit == 1:
            return low
        low, high = tries[fit - 2 if fit else 15], (tries[fit - 1] if fit else high)
    return high


def mixing_plan(sized: DataFrame, max_repeats: float, max_entropy: float | None = None) -> DataFrame:
    """One row per source of ``sized`` (source, doc_id, tokens): weight, passes and last_place.

    ``passes`` counts the whole passes; one more takes the texts placed up to ``last_place``,
    which is -1 if the budget is used up.
    """
    sources = save_step(sized.groupBy("source").agg(F.sum("tokens").alias("tokens")), "mix-sources")
    exponent = tempered_exponent(sources, max_repeats, max_entropy)
    filled = F.when(F.col("tokens") > 0, F.pow("tokens", F.lit(exponent))).otherwise(0.0)
    totals = sources.agg(F.max("tokens").alias("most"), F.sum(filled).alias("all")).first()
    most, every = float(totals["most"] or 0), float(totals["all"] or 1)
    use = F.when(F.col("tokens") > 0, F.pow(F.lit(most) / F.col("tokens"), F.lit(1 - exponent))).otherwise(1.0)
    budgets = sources.select(
        F.col("source").alias("of"),
        (filled / F.lit(every)).alias("weight"),
        F.floor(use + 1e-9).alias("passes"),
        F.greatest(F.lit(0.0), (use - F.floor(use + 1e-9)) * F.col("tokens")).alias("left"),
    )
    # The partial pass: find the part in which a source's budget ends, then the text inside it.
    placed = (
        sized.join(budgets.where("left >= 1"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("place", _place(F.col("doc_id"), F.col("passes") + 1))
        .withColumn("part", F.floor(F.col("place") / (_PLACES // PARTS)))
    )
    parts = placed.groupBy("of", "part").agg(F.sum("tokens").alias("tokens"), F.first("left").alias("left"))
    upto = F.sum("tokens").over(Window.partitionBy("of").orderBy("part"))
    cuts = (
        parts.withColumn("before", upto - F.col("tokens"))
        .where((F.col("before") <= F.col("left")) & (F.col("before") + F.col("tokens") > F.col("left")))
        .select(F.col("of").alias("cut_of"), F.col("part").alias("cut_part"), "before")
    )
    inside = placed.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")) & (F.col("part") == F.col("cut_part")))
    so_far = F.col("before") + F.sum("tokens").over(Window.partitionBy("of").orderBy("place"))
    ends = (
        inside.select("of", "place", "left", "cut_part", so_far.alias("so_far")).groupBy("of")
        .agg(
            F.coalesce(
                F.max(F.when(F.col("so_far") <= F.col("left"), F.col("place"))),
                F.first("cut_part") * (_PLACES // PARTS) - 1,
            ).alias("last_place")
        )
        .select(F.col("of").alias("end_of"), "last_place")
    )
    return save_step(
        budgets.join(ends, F.col("of").eqNullSafe(F.col("end_of")), "left").select(
            F.struct("of", "weight", "passes", F.coalesce("last_place", F.lit(-1)).alias("last_place")).alias("_plan")
        ),
        "mix-plan",
    )


def _dealt(docs: DataFrame, source: str, max_repeats: float, max_entropy: float | None, block_tokens: int) -> DataFrame:
    """A row for each copy in the mix: the columns of ``docs`` with own_ before their names, and mix."""
    sized = save_step(
        docs.select(F.col(source).cast("string").alias("source"), "doc_id", token_count("text").alias("tokens")),
        "mix-sizes",
    )
    plan = mixing_plan(sized, max_repeats, max_entropy)
    volume = sized.agg(F.sum("tokens")).first()[0] or 0
    blocks = max(1, round(volume * max_repeats / block_tokens))
    doc_id = F.col("own_doc_id")
    copies = F.col("_plan.passes") + (_place(doc_id, F.col("_plan.passes") + 1) <= F.col("_plan.last_place")).cast("long")
    named = docs.select(*[F.col(f"`{c}`").alias(f"own_{c}") for c in docs.columns])
    dealt = named.join(plan, F.col(f"own_{source}").cast("string").eqNullSafe(F.col("_plan.of"))).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), copies))
    )
    reach = F.when(F.col("_copy") > F.col("_plan.passes"), F.col("_plan.last_place") + 1).otherwise(F.lit(_PLACES))
    spot = _place(doc_id, F.col("_copy")) / reach * blocks
    mix = F.struct(
        F.col("_plan.weight").alias("weight"), F.col("_copy").alias("copy"),
        F.least(F.floor(spot), F.lit(blocks - 1)).alias("block"), (spot - F.floor(spot)).alias("place"),
    )
    return dealt.withColumn("mix", mix).drop("_plan", "_copy")


def _as_named(columns: list[str]) -> list[Column]:
    return [F.col(f"`own_{c}`").alias(c) for c in columns]


def mix_sources(
    docs: DataFrame, source: str = "source", max_repeats: float = MAX_REPEATS, max_entropy: float | None = None,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """``docs`` (doc_id, text) in the target mix, a row for each copy, with a ``mix`` column.

    ``mix`` has the source's weight, the copy's number from 1, its block and its place inside
    the block. A block holds about ``block_tokens`` tokens. Every row is used at least once,
    rows without text too. A null source is a source like any other; rows that share a
    doc_id share their places. An existing ``mix`` column is replaced.
    """
    dealt = _dealt(docs, source, max_repeats, max_entropy, block_tokens)
    return dealt.select(*_as_named([c for c in docs.columns if c != "mix"]), "mix")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every copy of every document stands in the tempered mix of sources."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "source", "mix.*")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The texts of the mix themselves, block by block and shuffled inside each block."""
    mixed = _dealt(docs, "source", MAX_REPEATS, None, BLOCK_TOKENS)
    shuffled = mixed.repartitionByRange("mix.block", "mix.place").sortWithinPartitions("mix.block", "mix.place")
    return shuffled.select(*_as_named(docs.columns))
