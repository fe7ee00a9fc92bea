"""Loading the six-file CSV export with its camelCase headers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cinesketch.sources import csv_catalog, storage, tables
from conftest import duck, duck_rows, rows_of


def write(path, name, text):
    (path / name).write_text(text, encoding="utf-8")


def test_csv_export_loads_typed(spark, tmp_path):
    # Made-up rows in the export's layout, with odd values on purpose.
    write(tmp_path, "rating.csv", "userId,movieId,rating,timestamp\n1,10,4.5,1112486027\n2,x,3.0,2005-04-02 23:53:47\n")
    write(tmp_path, "movie.csv", 'movieId,title,genres\n10,"A ""b, c"" (1999)",Drama|Comedy\n11,Plain,\n')
    write(tmp_path, "tag.csv", "userId,movieId,tag,timestamp\n1,10,funny,1112486027\n")
    write(tmp_path, "link.csv", "movieId,imdbId,tmbdId\n10,114709,862\n11,113497,\n")
    write(tmp_path, "genome_scores.csv", "movieId,tagId,relevance\n10,1,0.025\n")
    write(tmp_path, "genome_tags.csv", "tagId,tag\n1,007\n")
    cat = csv_catalog.load_csv_catalog(spark, str(tmp_path))
    ratings = sorted(cat["ratings"].collect(), key=lambda r: r["user_id"])
    assert ratings[0]["ts"] == dt.datetime(2005, 4, 2, 23, 53, 47)
    assert ratings[1]["movie_id"] is None and ratings[1]["ts"] == dt.datetime(2005, 4, 2, 23, 53, 47)
    movies = {r["movie_id"]: r for r in cat["movies"].collect()}
    assert movies[10]["title"] == 'A "b, c" (1999)' and movies[11]["genres"] is None
    links = {r["movie_id"]: r["tmdb_id"] for r in cat["movie_links"].collect()}
    assert links == {10: 862, 11: None}
    assert cat["genome_tags"].collect()[0]["tag"] == "007"
    assert dict(cat["user_tags"].dtypes)["ts"] == "timestamp_ntz"


def test_imported_export_equals_the_tables(spark, sf_small, tmp_path):
    odd = ["", " ", "\t a ", 'say "hi"', "a,b", "two\nlines", "old\rmac", "both\r\nends", "漢字 🙂 é", "\\", '\\"', "null", "\u00a0", None]
    source = {name: tables.read_table(spark, sf_small, name) for name in csv_catalog.CSV_FILES}
    # Tags made up for the test, one of them twice.
    tags = spark.createDataFrame([(k, 5, t, dt.datetime(2001, 2, 3, 4, 5, 6, k)) for k, t in enumerate([*odd, "x"])] * 2, tables.USER_TAGS)
    source["user_tags"] = source["user_tags"].union(tags)
    for name, (file_name, headers) in csv_catalog.CSV_FILES.items():
        columns = [(F.col(c).cast("string") if c == "ts" else F.col(c)).alias(h) for c, h in headers.items()]
        storage.write_csv(source[name].select(*columns), f"{tmp_path}/{file_name}")
    imported = csv_catalog.import_export(spark, str(tmp_path))
    for name, want in source.items():
        got = tables.read_table(spark, imported, name)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
        assert spark.read.parquet(tables.table_path(imported, name)).dtypes == want.dtypes
    con = duck(imported, list(source))
    assert rows_of(csv_catalog.describe_import(spark, imported)) == duck_rows(con, csv_catalog.IMPORT_SUMMARY_SQL)


def test_files_without_text_are_split(spark, tmp_path):
    write(tmp_path, "genome_scores.csv", "movieId,tagId,relevance\n" + "10,1,0.025\n" * 50_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        scores = csv_catalog.read_csv_table(spark, str(tmp_path), "genome_scores")
        assert scores.select(F.spark_partition_id()).distinct().count() > 3 and scores.where("relevance = 0.025").count() == 50_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_larger_imports_are_described_by_more_tasks(spark, sf_small, monkeypatch, capsys):
    monkeypatch.setattr(storage, "task_count", lambda _, rows: 37)
    csv_catalog.describe_import(spark, sf_small).explain()
    assert capsys.readouterr().out.count(", 37), REPARTITION_BY_NUM") == 6
