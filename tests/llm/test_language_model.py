"""The bit model: ranges of words must give what one table of all words gives, and training must help."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinesketch.llm import language_model as lm

#: Made-up words with long common beginnings, so that ranges share several of them.
WORDS = sorted({f"{a}{b}{c}".encode() for a in ("con", "cone", "é", "z") for b in ("", "st", "sta") for c in ("", "r", "x" * 40, "7")} | {b""})


def test_ranges_know_the_word_beginnings_of_their_neighbours(spark):
    rng = np.random.default_rng(3)
    times = [[float(rng.integers(0, 5)), None if k % 3 else 2.0] for k in range(len(WORDS))]
    rows = [(k // 7, bytearray(w), t) for k, (w, t) in enumerate(zip(WORDS, times, strict=True))]
    ranges = spark.createDataFrame(rows, "part int, word binary, by_kind array<double>")
    letters = lm.letter_table(ranges)
    shared = lm.Counts(letters, *lm.shared_counts(ranges))
    alone = lm.Counts(letters, np.empty(0, np.uint64), np.empty((0, 2)))
    mixing = lm.mixing_of(np.zeros((48, 1 + lm.CONTEXTS + 48)))
    used = [(k, kind, w, t) for k, w in enumerate(WORDS) for kind, t in enumerate(times[k]) if t is not None]

    def scores(counts, some):
        places, kinds, words, n = zip(*some, strict=True)
        return mixing.word_scores(counts, list(words), np.array(kinds), np.array(n)).tolist()

    whole = scores(alone, used)
    parts = [[u for u in used if u[0] // 7 == part] for part in range(-(-len(WORDS) // 7))]
    assert len(shared.keys) and [s for part in parts for s in scores(shared, part)] == pytest.approx(whole)
    assert [s for part in parts for s in scores(alone, part)] != pytest.approx(whole)


def test_held_out_texts_score_better_than_by_word_counts(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").where("lang is not null")
    known = lm.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.col("lang")).where("held_out and n_known = n_tokens")
    model, base = known.agg(F.sum("score"), F.sum("base_score")).first()
    assert model > base
