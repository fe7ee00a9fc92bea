"""The banding and hash-family reports on the smallest data folder: laws from their definitions."""

from __future__ import annotations
from itertools import combinations

import numpy as np
import pytest

from cinesketch.functions.hashing import mersenne_family
from cinesketch.plans import similarity
from cinesketch.sources import tables


def test_banding_report_laws(spark, sf_small):
    rows = similarity.banding_probability_report(spark, sf_small).collect()
    assert {r["bands"] for r in rows} <= {5, 10, 20, 25, 50}
    for r in rows:
        assert r["bands"] * r["rows"] == 100
        assert 0 <= r["level_lo"] < r["level_hi"] <= 1.0 + 1e-9
        assert 0 <= r["expected_rate"] <= 1 and 0 <= r["observed_rate"] <= 1
    # every band count sees the same pairs
    per_bands = {}
    for r in rows:
        per_bands[r["bands"]] = per_bands.get(r["bands"], 0) + r["pairs"]
    users = tables.ratings(spark, sf_small).where("movie_id is not null").select("user_id").distinct().dropna().count()
    assert set(per_bands.values()) == {users * (users - 1) // 2}
    # more, shorter bands never lower the expected rate at a level
    by_level = {}
    for r in rows:
        by_level.setdefault(r["level_lo"], {})[r["bands"]] = r["expected_rate"]
    for rates in by_level.values():
        ordered = [rates[b] for b in sorted(rates)]
        assert all(b >= a - 1e-12 for a, b in zip(ordered, ordered[1:]))


def test_hash_family_report_laws(spark, sf_small):
    rows = similarity.hash_family_report(spark, sf_small).collect()
    assert {r["family"] for r in rows} == {"small_prime", "wide_coefficients", "mersenne_31", "dense_index"}
    for r in rows:
        assert r["hits"] <= r["true_pairs"] and r["hits"] <= r["flagged_pairs"]
        for k in ("precision", "recall"):
            assert r[k] is None or 0 <= r[k] <= 1
        assert r["mean_abs_error"] is None or 0 <= r["mean_abs_error"] <= 1
    truth = {}
    for r in rows:
        truth.setdefault(r["threshold"], set()).add(r["true_pairs"])
    assert all(len(v) == 1 for v in truth.values())
