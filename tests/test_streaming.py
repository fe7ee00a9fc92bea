"""Streaming jobs over a folder of arriving files, including a restart."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cinesketch.operators import minhash
from cinesketch.functions.hashing import mersenne_family
from cinesketch.operators import aggregates as agg
from cinesketch.plans import catalogue
from cinesketch.sources import storage, tables
from cinesketch.streaming import ratings as rs
from conftest import duck, duck_rows, rows_of


@pytest.fixture(scope="module")
def arrivals(spark, sf_small, tmp_path_factory):
    """The smallest ratings table split into 4 files, the later ones holding late rows."""
    root = tmp_path_factory.mktemp("stream")
    ratings = tables.ratings(spark, sf_small).withColumn("_o", F.monotonically_increasing_id())
    src = str(root / "incoming")
    ratings.repartitionByRange(4, "_o").drop("_o").write.parquet(src)
    return str(root), src


def test_ingest_equals_valid_rows_and_survives_restart(spark, sf_small, arrivals):
    _, src = arrivals
    movies = tables.movies(spark, sf_small)
    out = rs.ingest_ratings(spark, src, movies, "test_ingest", files_per_batch=1)
    first = rows_of(rs.read_ingested(spark, out))
    rs.ingest_ratings(spark, src, movies, "test_ingest", files_per_batch=1)
    second = rows_of(rs.read_ingested(spark, out))
    want = rows_of(catalogue.validate_ratings(spark, sf_small)[0])
    assert first == want and second == want
    rejected = rs.read_ingested(spark, out, "rejected")
    assert rejected.count() == catalogue.validate_ratings(spark, sf_small)[1].count()


def test_genre_stats_and_signatures(spark, sf_small, arrivals):
    _, src = arrivals
    movies = tables.movies(spark, sf_small)
    out = rs.genre_stats_stream(spark, src, movies, "test_genres", files_per_batch=2)
    got = rows_of(rs.read_genre_stats(spark, out))
    want = rows_of(agg.ratings_by_genre(agg.genre_ratings(tables.ratings(spark, sf_small), movies)))
    assert got == want
    out = rs.signature_stream(spark, src, "test_signatures")
    got = rows_of(rs.current_signatures(spark, out))
    want = rows_of(minhash.minhash_signatures(tables.ratings(spark, sf_small), mersenne_family()))
    assert got == want


def test_history_puts_late_ratings_in_their_place(spark, tmp_path):
    # Made-up ratings; the second file holds a late one, a repeat and two values for one time.
    files = [
        [(1, 7, 3.0, "2001-01-01"), (1, 7, 4.0, "2003-01-01"), (2, 7, 5.0, "2002-01-01"), (3, 99, 5.0, "2002-01-01")],
        [(1, 7, 2.0, "2002-01-01"), (1, 7, 4.0, "2003-01-01"), (2, 7, 1.0, "2002-01-01"), (2, 8, 9.0, "2002-01-01")],
        [(1, 7, 3.5, "2000-01-01")],
    ]
    movies = spark.createDataFrame([(7, "a", None), (8, "b", None)], tables.MOVIES)
    source = str(tmp_path / "incoming")
    expected = {
        0: {(1, "2001", "2003", 3.0), (1, "2003", None, 4.0), (2, "2002", None, 5.0)},
        1: {(1, "2001", "2002", 3.0), (1, "2002", "2003", 2.0), (1, "2003", None, 4.0), (2, "2002", None, 5.0)},
        2: {(1, "2000", "2001", 3.5), (1, "2001", "2002", 3.0), (1, "2002", "2003", 2.0), (1, "2003", None, 4.0), (2, "2002", None, 5.0)},
    }
    for k, rows in enumerate(files):
        arriving = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, at string")
        arriving.select("user_id", "movie_id", "rating", F.col("at").cast("timestamp_ntz").alias("ts")).coalesce(1).write.mode("append").parquet(source)
        out = rs.history_stream(spark, source, movies, "test_history")  # goes on where the last call stopped
        got = rs.current_history(spark, out).collect()
        year = {(r["user_id"], str(r["valid_from"].year), r["valid_to"] and str(r["valid_to"].year), r["rating"]) for r in got}
        assert year == expected[k] and len(got) == len(year)


def test_history_rows_are_shuffled_once_to_be_merged(spark):
    rows = spark.createDataFrame([(0, 1, 2, 5, None, 3.5)], "bucket int, user_id long, movie_id long, valid_from long, valid_to long, rating double")
    merged = rs.rating_periods(rows.repartition(8, "bucket"), ["bucket"])
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_weekly_charts_count_each_user_once_even_after_a_stop(spark, sf_small, arrivals, monkeypatch):
    _, src = arrivals
    movies = tables.movies(spark, sf_small)
    merge = rs.merge_batch

    def stop_after_publishing(batch, batch_id, *rest):
        merge(batch, batch_id, *rest)
        if batch_id == 1:
            raise RuntimeError("stopped")

    monkeypatch.setattr(rs, "merge_batch", stop_after_publishing)
    with pytest.raises(StreamingQueryException):
        rs.chart_stream(spark, src, movies, "test_charts")
    monkeypatch.undo()
    out = rs.chart_stream(spark, src, movies, "test_charts")  # repeats the second batch
    got = rows_of(rs.current_charts(spark, out))
    assert got == duck_rows(duck(sf_small), catalogue.WEEKLY_CHARTS_SQL) and got


def test_stopped_validation_leaves_the_last_complete_pair(spark, sf_small, tmp_path, monkeypatch):
    tables.movies(spark, sf_small).write.parquet(f"{tmp_path}/movies.parquet")
    tables.ratings(spark, sf_small).write.parquet(f"{tmp_path}/ratings.parquet")
    with pytest.raises(FileNotFoundError):
        catalogue.validated_ratings(spark, str(tmp_path))
    before = [t.count() for t in catalogue.validate_ratings(spark, str(tmp_path))]
    write = storage.write_table

    def stop_between(df, path, partition_by=None):
        if path.endswith("rejected"):
            raise KeyboardInterrupt
        write(df.limit(5), path, partition_by)

    monkeypatch.setattr(storage, "write_table", stop_between)
    with pytest.raises(KeyboardInterrupt):
        catalogue.validate_ratings(spark, str(tmp_path))
    assert [t.count() for t in catalogue.validated_ratings(spark, str(tmp_path))] == before
    monkeypatch.undo()
    assert [t.count() for t in catalogue.validate_ratings(spark, str(tmp_path))] == before


def test_reading_rejected_rows_leaves_the_ratings_schema_alone(spark, sf_small, tmp_path):
    one = spark.read.parquet(f"{sf_small}/ratings.parquet").limit(1)
    one.withColumn("reason", F.lit("null rating")).write.parquet(f"{tmp_path}/rejected")
    before = list(tables.RATINGS.names)
    for _ in range(2):
        assert rs.read_ingested(spark, str(tmp_path), "rejected").columns == [*before, "reason"]
    assert tables.RATINGS.names == before
