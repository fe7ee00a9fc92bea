"""Column expressions on small hand-built rows, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinesketch.functions import hashing, text


def test_release_year_and_clean_title(spark):
    rows = [("Plain",), ("A (1999) B (2001)",), ("Range (2001-2005)",), ("  Harbor, The (1987)\t",),
            ('"Quoted" (12345)',), (None,)]
    df = spark.createDataFrame(rows, "title string").select(
        "title", text.release_year(F.col("title")).alias("y"), text.clean_title(F.col("title")).alias("c")
    )
    got = {r["title"]: (r["y"], r["c"]) for r in df.collect()}
    assert got["Plain"] == (None, "Plain")
    assert got["A (1999) B (2001)"] == (1999, "AB")
    assert got["Range (2001-2005)"] == (None, "Range (2001-2005)")
    assert got["  Harbor, The (1987)\t"] == (1987, "  Harbor, The")
    assert got['"Quoted" (12345)'] == (None, '"Quoted" (12345)')
    assert got[None] == (None, None)


def test_clean_title_is_idempotent(spark):
    df = spark.createDataFrame([("X (1999)  Y (2000) ",), ("Z",)], "title string")
    once = df.select(text.clean_title(F.col("title")).alias("t"))
    twice = once.select(text.clean_title(F.col("t")).alias("t"))
    assert once.collect() == twice.collect()


def test_split_genres_keeps_pieces_as_written(spark):
    df = spark.createDataFrame([("Drama|drama|",), (None,), ("(no genres listed)",)], "g string")
    got = [r[0] for r in df.select(text.split_genres(F.col("g"))).collect()]
    assert got == [["Drama", "drama", ""], None, ["(no genres listed)"]]
    got2 = [r[0] for r in df.select(text.genres_or_unknown(F.col("g"))).collect()]
    assert got2[1] == ["Unknown"]


def test_tokenize_unicode_space_and_empty(spark):
    df = spark.createDataFrame([("a b  c\n",), ("",), ("   ",), (None,), ("Straße, x!",)], "s string")
    got = [r[0] for r in df.select(text.tokenize(F.col("s"))).collect()]
    assert got == [["a", "b", "c"], [], [], [], ["Straße,", "x!"]]


def test_family_coefficients_and_exact_hash(spark):
    fam = hashing.mersenne_family()
    assert (fam.a[0], fam.b[0]) == (275317741, 736415671)
    assert fam.size == 50 and fam.p == 2**31 - 1
    big = 2**62
    df = spark.createDataFrame([(1,), (big,), (2**31 - 1,)], "x long").select(
        "x", *[fam.hash_column(F.col("x"), i).alias(f"h{i}") for i in range(3)]
    )
    for r in df.collect():
        for i in range(3):
            assert r[f"h{i}"] == fam.hash_python(r["x"], i)


def test_indexed_family_modulus():
    fam = hashing.indexed_family(400, 100)
    assert fam.p == 401
    assert all(1 <= a <= 399 for a in fam.a) and all(0 <= b <= 399 for b in fam.b)
    assert hashing.next_prime(6) == 7 and hashing.next_prime(7) == 11
