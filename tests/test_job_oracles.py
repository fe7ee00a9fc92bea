"""Similarity, recommendation and feature jobs against DuckDB SQL, plus round trips."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from cinesketch.plans import catalogue
from cinesketch.sources import tables
from conftest import  rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} not present")
    return path


def test_csv_roundtrip_loses_nothing(spark, data_dir):
    original = rows_of(tables.movies(spark, data_dir))
    back = catalogue.movies_csv_roundtrip(spark, data_dir)
    assert rows_of(back) == original


def test_csv_roundtrip_odd_strings(spark, tmp_path):
    from cinesketch.sources import storage

    # Made-up titles with the awkward characters a catalogue can hold.
    rows = [(1, 'A "b, c" (1999)', ""), (2, "  lead and trail\t", None), (3, "Ünïcödé, ěšč", "Drama|"),
            (4, "two\nlines", "x")]
    df = spark.createDataFrame(rows, tables.MOVIES)
    path = str(tmp_path / "csv")
    storage.write_csv(df, path)
    assert sorted(storage.read_csv(spark, path, tables.MOVIES).collect()) == sorted(df.collect())
    with pytest.raises(Exception):
        storage.write_csv(df, path)


def test_clean_movies_laws(spark, data_dir):
    from pyspark.sql import functions as F

    from cinesketch.functions.text import clean_title

    out = catalogue.clean_movies(spark, data_dir)
    again = out.select(clean_title(F.col("clean_title")).alias("t"), "clean_title")
    assert again.where(F.col("t") != F.col("clean_title")).count() == 0
    assert out.count() == tables.movies(spark, data_dir).count()
    assert out.where(F.col("genres_list").isNull()).count() == 0


def test_valid_and_rejected_account_for_every_row(spark, data_dir):
    valid, rejected = catalogue.validate_ratings(spark, data_dir)
    ratings = tables.ratings(spark, data_dir)
    passing = ratings.exceptAll(rejected.drop("reason"))
    assert passing.distinct().count() == valid.count()
    assert passing.count() + rejected.count() == ratings.count()
