"""Streaming jobs over ratings that arrive as Parquet files in a folder.

Each job reads the folder as a file stream with the declared ratings schema, keeps its
progress in a checkpoint folder and writes through sinks that make a restart neither lose
nor repeat rows: the file sink's commit log for appended tables, and whole-table
replacement or per-batch partition replacement in ``foreachBatch``.

* ingest: validate rows against the catalogue (a static table), drop exact repeats across
  the whole stream with streaming de-duplication (its state lives in the checkpoint), and
  append valid rows; rejected rows go to a quarantine table with their reason. No
  watermark is used, so late rows are never dropped for their age.
* genre stats: a running per-genre sum and count (state is one row per genre); each batch
  publishes the current figures as a new folder.
* signatures: each batch lowers the minima of the users it holds in a table with one row per
  user, so batch order, repeats and late rows cannot change it.
* history: the periods in which each user held a rating of a title; a late rating ends the
  period before it and starts its own.
* weekly charts: the titles that most users rated in each week. Streaming de-duplication lets
  each user of a title and week through once; a batch adds to the counts of the weeks it holds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesketch.functions.hashing import HashFamily, mersenne_family
from cinesketch.functions.text import split_genres
from cinesketch.operators.minhash import minhash_signatures
from cinesketch.operators.validate import rejection_reason
from cinesketch.sources import storage, tables
from cinesketch.streaming.current import merge_batch, read_current


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SIGNATURES = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("signature", T.ArrayType(T.LongType()))])
HISTORY = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
    T.StructField("rating", T.DoubleType()),
])
CHARTS = T.StructType([
    T.StructField("week_start", T.DateType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("raters", T.LongType()),
])


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started here keep their state on disk, unless the session names a store: it grows with the stream."""
    chosen = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, chosen or ROCKSDB)
    try:
        yield
    finally:
        if chosen is None:
            spark.conf.unset(STATE_STORE)


def rating_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Ratings files arriving in ``source_dir``, read in name order, a few files per batch."""
    return (
        spark.readStream.schema(tables.RATINGS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _run(query, available_now: bool) -> None:
    if available_now:
        query.awaitTermination()


def _classified(stream: DataFrame, movies: DataFrame) -> DataFrame:
    known = movies.select("movie_id").distinct().withColumn("_known", F.lit(True))
    joined = stream.join(known, "movie_id", "left")
    return joined.select(
        "user_id", "movie_id", "rating", "ts",
        rejection_reason(F.col("rating"), F.col("ts"), F.coalesce(F.col("_known"), F.lit(False))).alias("reason"),
    )


def ingest_ratings(
    spark: SparkSession, source_dir: str, movies: DataFrame, job: str = "rating_stream_ingest",
    files_per_batch: int = 1, available_now: bool = True,
) -> str:
    """Run the ingest into the job's folder: valid rows to ``valid``, rejected rows to ``rejected``.

    The folder is derived from ``job`` and ``source_dir`` below the shared output folder and
    returned. With ``available_now`` the call returns once every file present at start is
    processed; a later call continues from the checkpoint.
    """
    out_dir = storage.job_dir(spark, job, source_dir)
    stream = _classified(rating_stream(spark, source_dir, files_per_batch), movies)
    valid = stream.where(F.col("reason").isNull()).drop("reason").dropDuplicates(
        ["user_id", "movie_id", "rating", "ts"]
    )
    rejected = stream.where(F.col("reason").isNotNull())
    queries = []
    with _state_on_disk(spark):
        for name, frame in (("valid", valid), ("rejected", rejected)):
            writer = (
                frame.writeStream.format("parquet")
                .option("path", f"{out_dir}/{name}")
                .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
                .outputMode("append")
            )
            writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
            queries.append(writer.start())
    for q in queries:
        _run(q, available_now)
    return out_dir


def read_ingested(spark: SparkSession, out_dir: str, name: str = "valid") -> DataFrame:
    """Read an ingest table back (only committed files are visible through the sink log)."""
    fields = list(tables.RATINGS.fields)
    if name != "valid":
        fields.append(T.StructField("reason", T.StringType()))
    schema = T.StructType(fields)
    return spark.read.schema(schema).parquet(f"{out_dir}/{name}")


def genre_stats_stream(
    spark: SparkSession, source_dir: str, movies: DataFrame, job: str = "rating_stream_genre_stats",
    files_per_batch: int = 1, available_now: bool = True,
) -> str:
    """Keep per-genre mean and count current in the job folder's ``genre_stats`` table; returns the folder."""
    out_dir = storage.job_dir(spark, job, source_dir)
    stream = rating_stream(spark, source_dir, files_per_batch)
    rows = stream.select("movie_id", "rating").join(movies.select("movie_id", "genres"), "movie_id").select(
        "rating", F.explode(split_genres(F.col("genres"))).alias("genre")
    )
    running = rows.groupBy("genre").agg(
        F.sum("rating").alias("rating_sum"), F.count("rating").alias("rating_count")
    )
    target = f"{out_dir}/genre_stats"

    def publish(batch: DataFrame, batch_id: int) -> None:
        figures = batch.select(
            "genre",
            F.when(F.col("rating_count") > 0, F.col("rating_sum") / F.col("rating_count")).alias("average_rating"),
            F.col("rating_count").cast("bigint"),
        )
        storage.write_table(figures, f"{target}/batch-{batch_id}")
        storage.publish(spark, target, batch_id, [f"{target}/batch-{batch_id}"])

    writer = (
        running.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/genre_stats")
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    _run(q, available_now)
    return out_dir


def read_genre_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """The figures as of the last complete batch."""
    return read_current(spark, f"{out_dir}/genre_stats", "genre string, average_rating double, rating_count long")


def _merged_stream(stream: DataFrame, out_dir: str, name: str, update, available_now: bool) -> str:
    """Run ``update(batch, batch_id)`` on every batch, with progress kept in the job's folder."""
    writer = stream.writeStream.outputMode("append").option("checkpointLocation", f"{out_dir}/_checkpoints/{name}").foreachBatch(update)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    _run(writer.start(), available_now)
    return out_dir


def signature_stream(
    spark: SparkSession, source_dir: str, job: str = "rating_stream_signatures", family: HashFamily | None = None,
    files_per_batch: int = 1, available_now: bool = True,
) -> str:
    """Keep the MinHash signature of every user current in the job folder's ``signatures`` table; returns the folder."""
    family = family or mersenne_family()
    out_dir = storage.job_dir(spark, job, source_dir)

    def least(rows: DataFrame) -> DataFrame:
        minima = [F.min(F.col("signature")[i]) for i in range(family.size)]
        return rows.groupBy("bucket", "user_id").agg(F.array(*minima).alias("signature"))

    def update(batch: DataFrame, batch_id: int) -> None:
        merge_batch(minhash_signatures(batch, family), batch_id, f"{out_dir}/signatures", ["user_id"], least)

    return _merged_stream(rating_stream(spark, source_dir, files_per_batch), out_dir, "signatures", update, available_now)


def current_signatures(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each user's signature over all ratings of the batches so far."""
    return read_current(spark, f"{out_dir}/signatures", SIGNATURES)


def rating_periods(rows: DataFrame, parts: Sequence[str] = ()) -> DataFrame:
    """(parts..., user_id, movie_id, valid_from, valid_to, rating) from ratings or periods in any order.

    ``parts`` name columns that are equal for all rows of a user and title. Rows that are already
    dealt out by them are not shuffled again.

    A rating holds until the user's next rating of the title, the last one until further notice
    (null). Of several ratings at one time the highest counts.
    """
    following = F.lead("valid_from").over(Window.partitionBy(*parts, "user_id", "movie_id").orderBy("valid_from"))
    return rows.groupBy(*parts, "user_id", "movie_id", "valid_from").agg(F.max("rating").alias("rating")).select(
        *parts, "user_id", "movie_id", "valid_from", following.alias("valid_to"), "rating"
    )


def history_stream(
    spark: SparkSession, source_dir: str, movies: DataFrame, job: str = "rating_stream_history",
    files_per_batch: int = 1, available_now: bool = True,
) -> str:
    """Keep each user's rating history per title current in the job folder's ``history`` table; returns the folder.

    Only valid ratings count. Late ones split the period they fall in.
    """
    out_dir = storage.job_dir(spark, job, source_dir)
    valid = _classified(rating_stream(spark, source_dir, files_per_batch), movies).where("reason is null").select(
        "user_id", "movie_id", F.col("ts").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"), "rating"
    )

    def update(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, f"{out_dir}/history", ["user_id", "movie_id"], lambda rows: rating_periods(rows, ["bucket"]))

    return _merged_stream(valid, out_dir, "history", update, available_now)


def current_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rating history over all batches so far."""
    return read_current(spark, f"{out_dir}/history", HISTORY)


def weekly_charts(counts: DataFrame, parts: Sequence[str] = ()) -> DataFrame:
    """(parts..., week_start, rank, movie_id, raters): all titles of each week ranked by the sum of ``raters``, ties to the smaller id.

    ``parts`` name columns that are equal for all rows of a week. Rows that are already dealt out
    by them are not shuffled again.
    """
    order = Window.partitionBy(*parts, "week_start").orderBy(F.desc("raters"), "movie_id")
    total = counts.groupBy(*parts, "week_start", "movie_id").agg(F.sum("raters").alias("raters"))
    return total.select(*parts, "week_start", F.row_number().over(order).cast("int").alias("rank"), "movie_id", "raters")


def chart_stream(
    spark: SparkSession, source_dir: str, movies: DataFrame, job: str = "rating_stream_weekly_charts",
    files_per_batch: int = 1, available_now: bool = True,
) -> str:
    """Keep the ranks of all titles rated in each week current in the job folder's ``charts`` table; returns the folder.

    Weeks start on Monday. Only valid ratings count, and each user once per title and week,
    however late a rating arrives.
    """
    out_dir = storage.job_dir(spark, job, source_dir)
    valid = _classified(rating_stream(spark, source_dir, files_per_batch), movies).where("reason is null")
    raters = valid.select(F.date_trunc("week", "ts").cast("date").alias("week_start"), "movie_id", "user_id").dropDuplicates()

    def update(batch: DataFrame, batch_id: int) -> None:
        done = storage.published_number(spark, f"{out_dir}/charts")
        if done is not None and done >= batch_id:
            # Repeated after a stop: its raters are counted, only the de-duplication has yet to see them.
            batch.write.format("noop").mode("overwrite").save()
            return
        new = batch.groupBy("week_start", "movie_id").agg(F.count(F.lit(1)).alias("raters")).withColumn("rank", F.lit(None).cast("int"))
        merge_batch(new, batch_id, f"{out_dir}/charts", ["week_start"], lambda rows: weekly_charts(rows, ["bucket"]))

    with _state_on_disk(spark):
        return _merged_stream(raters, out_dir, "charts", update, available_now)


def current_charts(spark: SparkSession, out_dir: str, limit: int = 10) -> DataFrame:
    """The first ``limit`` titles of every week over all batches so far."""
    return read_current(spark, f"{out_dir}/charts", CHARTS).where(F.col("rank") <= limit)
