"""MinHash, LSH and exact-Jaccard operators on small sets, checked by brute force."""

from __future__ import annotations

import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cinesketch.functions.hashing import mersenne_family
from cinesketch.operators import minhash, similarity
from cinesketch.plans import similarity as similarity_jobs

# Five users and six titles; exact Jaccard of user 1 with 2..5 is 1/4, 0, 1/2, 1/5.
TOY = {1: [1, 2, 3], 2: [3, 4], 3: [5, 6], 4: [1, 3, 5], 5: [2, 4, 6]}


def toy_rows(spark, sets=TOY):
    return spark.createDataFrame([(u, m) for u, ms in sets.items() for m in ms], "user_id long, movie_id long")


def jaccard(a, b):
    a, b = set(a), set(b)
    return Fraction(len(a & b), len(a | b)) if a | b else Fraction(0)


def test_exact_pairs_on_toy_sets(spark):
    got = {(r["id_a"], r["id_b"]): r["jaccard"] for r in similarity.similar_pairs(toy_rows(spark), 0.2).collect()}
    want = {(a, b): jaccard(TOY[a], TOY[b]) for a, b in itertools.combinations(sorted(TOY), 2)}
    want = {k: v for k, v in want.items() if v >= Fraction(1, 5)}
    assert set(got) == set(want)
    assert len(got) == 7
    for k, v in want.items():
        assert got[k] == pytest.approx(float(v))


def test_exact_pairs_random_against_brute_force(spark):
    rng = random.Random(7)
    sets = {u: rng.sample(range(30), rng.randint(1, 12)) for u in range(1, 60)}
    sets[100] = list(sets[1])  # an identical copy
    sets[101] = list(range(30))  # one very large set
    rows = toy_rows(spark, sets).unionByName(toy_rows(spark, {1: sets[1]}))  # repeated rows
    for t in (0.2, 0.5, 0.8):
        got = {(r["id_a"], r["id_b"]) for r in similarity.similar_pairs(rows, t).collect()}
        want = {(a, b) for a, b in itertools.combinations(sorted(sets), 2)
                if jaccard(sets[a], sets[b]) >= Fraction(str(t))}
        assert got == want


def test_signature_properties(spark):
    fam = mersenne_family()
    rows = toy_rows(spark)
    sig = {r["user_id"]: r["signature"] for r in minhash.minhash_signatures(rows, fam).collect()}
    for u, items in TOY.items():
        assert sig[u] == [min(fam.hash_python(x, i) for x in items) for i in range(50)]
    union = minhash.minhash_signatures(rows.where(F.col("user_id").isin(1, 2)).withColumn("user_id", F.lit(9)), fam)
    (u,) = union.collect()
    assert u["signature"] == [min(a, b) for a, b in zip(sig[1], sig[2])]


def test_copied_accounts_are_not_compared_with_each_other(spark, tmp_path, monkeypatch):
    sets = {u: range(20) for u in range(1, 31)} | {40: range(18), 50: range(14)}
    rows = toy_rows(spark, sets).selectExpr("*", "3.0D AS rating", "TIMESTAMP_NTZ '2020-01-01 00:00:00' AS ts")
    rows.write.parquet(f"{tmp_path}/ratings.parquet")
    counts, components = [], similarity_jobs.connected_components

    def counted(edges):
        counts.append(edges.where("a <> b").count())
        return components(edges)

    monkeypatch.setattr(similarity_jobs, "connected_components", counted)
    got = {tuple(r) for r in similarity_jobs.similar_user_groups(spark, str(tmp_path)).select("user_id", "group_id", "group_size").collect()}
    assert got == {(u, 1, 31) for u in [*range(1, 31), 40]}
    assert counts == [30]


def test_signatures_shuffle_titles_and_not_hash_values(spark, capsys):
    minhash.minhash_signatures(toy_rows(spark), mersenne_family()).explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "min(" in line]
    assert not shuffles


def test_agreement_counts_match_brute_force(spark):
    rng = random.Random(3)
    sets = {u: rng.sample(range(12), rng.randint(1, 6)) for u in range(1, 40)}
    fam = mersenne_family()
    sigs = minhash.minhash_signatures(toy_rows(spark, sets), fam)
    local = {r["user_id"]: r["signature"] for r in sigs.collect()}
    got = {(r["user_a"], r["user_b"]): r["agree"] for r in similarity.signature_agreements(sigs).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(local), 2):
        c = sum(x == y for x, y in zip(local[a], local[b]))
        if c:
            want[(a, b)] = c
    assert got == want


def test_lsh_bands_and_candidates(spark):
    sets = {1: [1, 2, 3], 2: [1, 2, 3], 3: [7, 8]}
    sigs = minhash.minhash_signatures(toy_rows(spark, sets), mersenne_family())
    with pytest.raises(ValueError):
        minhash.lsh_bands(sigs, 7, signature_length=50)
    bands7 = minhash.lsh_bands(sigs, 7, signature_length=50, truncate=True)
    assert {len(r["band_key"]) for r in bands7.collect()} == {7}
    cand = {(r["user_id"], r["candidate_id"]) for r in minhash.lsh_candidates(minhash.lsh_bands(sigs, 5, 10)).collect()}
    assert cand == {(1, 2), (2, 1)}


def test_dense_index_is_rank(spark):
    ids = [5, 1000, 3, 2**40, 77, 78, 12]
    df = spark.createDataFrame([(i,) for i in ids], "movie_id long")
    got = {r["movie_id"]: r["item_idx"] for r in minhash.dense_item_index(df, num_ranges=3).collect()}
    assert got == {m: i for i, m in enumerate(sorted(ids))}


def test_histogram_counts_zero_pairs(spark):
    counts = spark.createDataFrame([(0, 4), (50, 1), (25, 1)], "agree int, n long")
    rows = similarity.agreement_histogram(counts, 50, 30).orderBy("bin").collect()
    assert sum(r["pairs"] for r in rows) == 6
    assert rows[0]["pairs"] == 4 and rows[15]["pairs"] == 1 and rows[29]["pairs"] == 1
    assert rows[0]["lo"] == 0.0 and rows[29]["hi"] == pytest.approx(1.0)
    assert [r["pairs"] for r in similarity.agreement_histogram(counts.limit(0), 50, 30).collect()] == [0] * 30


def test_all_similar_pairs_match_the_prefix_search(spark):
    rng = random.Random(4)
    rows = toy_rows(spark, {u: rng.sample(range(20), rng.randint(1, 12)) for u in range(70)})
    got = similarity.all_similar_pairs(rows, 0.2, block_rows=9).collect()
    assert sorted(got) == sorted(similarity.similar_pairs(rows, 0.2).select("id_a", "id_b", "jaccard").collect())


def test_item_numbers_have_no_gaps_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ids = spark.range(100_000).select((F.col("id") * 7 % 1_000_003).alias("movie_id"))
        numbers = minhash.dense_item_index(ids)
        assert numbers.agg(F.count_distinct("item_idx"), F.min("item_idx"), F.max("item_idx")).first()[:] == (100_000, 0, 99_999)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
