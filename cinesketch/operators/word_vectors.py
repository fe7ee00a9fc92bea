"""Skip-gram word vectors, trained in parallel parts and averaged by word.

Sentences are dealt to parts of bounded size. In every round each part gets the vectors of its
own words, trains them by negative sampling, and returns them; Spark averages each word over
its parts, weighted by how often it occurs there. So no task and no driver holds all sentences or
the whole vocabulary, and the same seed gives the same vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesketch.sources.storage import save_step

EMBEDDING_SIZE = 50
#: Tokens that one task trains on.
PART_TOKENS = 100_000
NEGATIVES = 5
RATE = 0.05
_SMALLEST_PASS = 20_000


def _pairs(sentences: list, index: dict[str, int], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Every word with each word up to ``window`` places away in its sentence."""
    flat = np.array([index[w] for tokens in sentences for w in tokens])
    owner = np.repeat(np.arange(len(sentences)), [len(t) for t in sentences])
    centre, near = [], []
    for gap in range(1, min(window, len(flat) - 1) + 1):
        same = owner[gap:] == owner[:-gap]
        left, right = flat[:-gap][same], flat[gap:][same]
        centre += [left, right]
        near += [right, left]
    none = np.empty(0, int)
    return np.concatenate([none, *centre]), np.concatenate([none, *near])


def _train(rows: np.ndarray, counts: np.ndarray, centre: np.ndarray, near: np.ndarray, rate: float, rng: np.random.Generator) -> np.ndarray:
    """One pass over the pairs, or several when they are few; ``rows`` holds word and context vectors side by side."""
    size = rows.shape[1] // 2
    words, contexts = rows[:, :size].copy(), rows[:, size:].copy()
    chance = np.cumsum(counts**0.75)
    step = int(np.clip(len(rows), 16, 512))
    for _ in range(-(-_SMALLEST_PASS // max(1, len(centre))) if len(centre) else 0):
        order = rng.permutation(len(centre))
        for at in range(0, len(order), step):
            some = order[at : at + step]
            drawn = np.searchsorted(chance, rng.random((len(some), NEGATIVES)) * chance[-1], side="right")
            others = np.column_stack([near[some], drawn])
            own, met = words[centre[some]], contexts[others]
            off = -1 / (1 + np.exp(-np.einsum("bd,bkd->bk", own, met)))
            off[:, 0] += 1
            np.add.at(words, centre[some], rate * np.einsum("bk,bkd->bd", off, met))
            np.add.at(contexts, others, rate * off[:, :, None] * own[:, None])
    return np.column_stack([words, contexts])


def _trained(window: int, rate: float, seed: list[int]):
    """One round over one part: its sentences and the vectors of their words in, the trained vectors out."""

    def run(key: tuple, texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        texts, known = texts.sort_values("mark"), known.sort_values("word")
        index = {word: k for k, word in enumerate(known["word"])}
        pairs = _pairs(texts["tokens"].tolist(), index, window)
        rng = np.random.default_rng([*seed, key[0]])
        rows = _train(np.stack(known["row"]), known["n"].to_numpy(float), *pairs, rate, rng)
        return pd.DataFrame({"word": known["word"], "n": known["n"], "row": list(rows)})

    return run


def train_word_vectors(
    corpus: DataFrame, size: int = EMBEDDING_SIZE, window: int = 5, seed: int = 42, rounds: int = 4, part_tokens: int = PART_TOKENS,
) -> DataFrame:
    """(word, vector array<double>) for every word in the ``tokens`` arrays of ``corpus``.

    Empty arrays are skipped. The other columns of ``corpus`` tell equal sentences apart when they
    are dealt to parts.
    """
    filled = corpus.where(F.size("tokens") > 0)
    parts = -(-(filled.agg(F.sum(F.size("tokens"))).first()[0] or 0) // part_tokens) or 1
    mark = F.xxhash64(*corpus.columns)
    sentences = save_step(filled.select(F.pmod(mark, F.lit(parts)).alias("part"), mark.alias("mark"), "tokens"), "sentences")
    used = save_step(
        sentences.select("part", F.explode("tokens").alias("word")).groupBy("part", "word").agg(F.count(F.lit(1)).alias("n")), "part-words"
    )
    start = F.transform(
        F.sequence(F.lit(0), F.lit(2 * size - 1)),
        lambda i: F.when(i < size, (F.pmod(F.xxhash64("word", i, F.lit(seed)), F.lit(2**20)) / 2.0**20 - 0.5) / size).otherwise(0.0),
    )
    vectors = used.select("word").distinct().withColumn("row", start)

    for turn in range(rounds):
        known = used.join(vectors, "word").withColumnRenamed("part", "at")
        told = sentences.groupBy("part").cogroup(known.groupBy("at")).applyInPandas(
            _trained(window, RATE * (1 - turn / rounds), [seed, turn]), "word string, n long, row array<double>"
        )
        mean = F.array(*[F.sum(F.col("row")[i] * F.col("n")) / F.sum("n") for i in range(2 * size)])
        vectors = save_step(told.groupBy("word").agg(mean.alias("row")), "word-vectors")
    return vectors.select("word", F.slice("row", 1, size).alias("vector"))
