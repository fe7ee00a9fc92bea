"""Load the rating service's CSV export (six files with camelCase headers) as typed tables.

Files: rating.csv, movie.csv, tag.csv, link.csv, genome_scores.csv, genome_tags.csv. Column
names are mapped to this package's snake_case names (the link file may spell its second
id ``tmdbId`` or ``tmbdId``); values are cast with ``try_cast`` so a malformed value
becomes NULL instead of failing the job; epoch-second timestamps are converted to
``timestamp_ntz``. Reading is lazy and, by default, without a schema-inference pass.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesketch.sources import storage, tables

# CSV file of each table and the CSV header name of each of its columns.
CSV_FILES = {
    "ratings": ("rating.csv", {"user_id": "userId", "movie_id": "movieId", "rating": "rating", "ts": "timestamp"}),
    "movies": ("movie.csv", {"movie_id": "movieId", "title": "title", "genres": "genres"}),
    "user_tags": ("tag.csv", {"user_id": "userId", "movie_id": "movieId", "tag": "tag", "ts": "timestamp"}),
    "movie_links": ("link.csv", {"movie_id": "movieId", "imdb_id": "imdbId", "tmdb_id": "tmdbId"}),
    "genome_scores": ("genome_scores.csv", {"movie_id": "movieId", "tag_id": "tagId", "relevance": "relevance"}),
    "genome_tags": ("genome_tags.csv", {"tag_id": "tagId", "tag": "tag"}),
}
# Alternative header spellings accepted for a column.
ALIASES = {"tmdbId": ["tmbdId"]}


def _timestamp(col: F.Column) -> F.Column:
    """Epoch seconds (UTC) or a 'yyyy-MM-dd HH:mm:ss' text, as timestamp_ntz (NULL when neither).

    Seconds are added to the zone-free epoch, so the result does not depend on the
    session time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    from_epoch = F.timestamp_add("SECOND", col.try_cast("bigint"), epoch)
    return F.coalesce(from_epoch, col.try_cast("timestamp_ntz"))


def read_csv_table(spark: SparkSession, folder: str, name: str, infer_schema: bool = False) -> DataFrame:
    """One table of the CSV export, typed as in :mod:`cinesketch.sources.tables`."""
    file_name, columns = CSV_FILES[name]
    # Only free text can hold line breaks. Files without it are split across tasks.
    has_text = any(isinstance(f.dataType, T.StringType) for f in tables.SCHEMAS[name].fields)
    reader = spark.read.options(**storage.CSV_READ_OPTIONS | {"multiLine": str(has_text).lower()}).option(
        "inferSchema", str(infer_schema).lower()
    )
    raw = reader.csv(f"{folder.rstrip('/')}/{file_name}")
    present = set(raw.columns)
    target = tables.SCHEMAS[name]
    out = []
    for field in target.fields:
        header = columns[field.name]
        source = next((h for h in [header, *ALIASES.get(header, [])] if h in present), None)
        if source is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif field.name == "ts":
            out.append(_timestamp(F.col(source).cast("string")).alias(field.name))
        else:
            out.append(F.col(source).cast("string").try_cast(field.dataType).alias(field.name))
    return raw.select(*out)


def load_csv_catalog(spark: SparkSession, folder: str, infer_schema: bool = False) -> dict[str, DataFrame]:
    """All six tables of a CSV export folder, keyed by table name."""
    return {name: read_csv_table(spark, folder, name, infer_schema) for name in CSV_FILES}


def import_export(spark: SparkSession, folder: str) -> str:
    """Write the CSV export in ``folder`` as typed Parquet tables and return their new folder.

    The folder can be given to every job as its ``data_dir``. It is published below the
    import's own place once all six tables are complete.
    """
    base = storage.job_dir(spark, "import_csv_export", folder)
    target = storage.fresh_dir(base)
    for name, table in load_csv_catalog(spark, folder).items():
        storage.write_table(table, tables.table_path(target, name))
    storage.publish(spark, base, time.time_ns(), [target])
    return target


IMPORT_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows,
       {' + '.join(f'count(*) - count({c})' for c in tables.SCHEMAS[name].names)} AS null_values,
       {' + '.join(f'coalesce(sum(length({f.name})), 0)' for f in tables.SCHEMAS[name].fields if isinstance(f.dataType, T.StringType)) or '0'} AS text_chars,
       {'count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM movies))' if 'movie_id' in tables.SCHEMAS[name].names else 'NULL'} AS unknown_movies
FROM {name}"""
    for name in CSV_FILES
)


def describe_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """(table_name, row_count, distinct_rows, null_values, text_chars, unknown_movies) of the imported tables.

    text_chars counts the characters of all strings, unknown_movies the rows whose title the
    catalogue lacks (null for a table without titles).
    """
    known = tables.movies(spark, data_dir).select("movie_id").distinct().withColumn("known", F.lit(1))
    out = None
    for name in CSV_FILES:
        fields = tables.SCHEMAS[name].fields
        table, columns = tables.read_table(spark, data_dir, name), [f.name for f in fields]
        # Nearly all rows differ, so they are dealt out before they are grouped, to as many tasks as they need.
        dealt = table.repartition(storage.task_count(spark, table.count()), *columns)
        rows = dealt.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
        nulls = sum((F.col(f.name).isNull().cast("int") for f in fields), F.lit(0))
        chars = sum((F.coalesce(F.length(f.name), F.lit(0)) for f in fields if isinstance(f.dataType, T.StringType)), F.lit(0))
        unknown = F.lit(None).cast("long")
        if "movie_id" in rows.columns:
            rows = rows.join(known, "movie_id", "left")
            unknown = F.sum(F.when(F.col("known").isNull(), F.col("copies")).otherwise(0))
        figures = {
            "row_count": F.sum("copies"), "distinct_rows": F.count(F.lit(1)), "null_values": F.sum(nulls * F.col("copies")),
            "text_chars": F.sum(chars * F.col("copies")), "unknown_movies": unknown,
        }
        zero = {c: F.coalesce(v, F.lit(0)) if c != "unknown_movies" or "movie_id" in rows.columns else v for c, v in figures.items()}
        part = rows.agg(*[v.cast("long").alias(c) for c, v in zero.items()]).select(F.lit(name).alias("table_name"), *zero)
        out = part if out is None else out.unionByName(part)
    return out


def load_catalog(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All seven Parquet tables of a data folder, keyed by table name (lazy)."""
    return {name: tables.read_table(spark, data_dir, name) for name in tables.SCHEMAS}
