"""Where jobs write their tables, and the writers they use.

Jobs write into a shared folder: the session's ``spark.checkpoint.dir`` when it is set
(the folder a cluster names for checkpoints and cut lineage), else the SQL warehouse
folder. Every run writes to a new folder below the job's own path, so a result that is
still in use stays readable when the job runs again. CSV reports refuse to overwrite.
"""

from __future__ import annotations

import hashlib
import math
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows that one task can sort or group in some hundred MB.
TASK_ROWS = 2_000_000

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
}

CSV_WRITE_OPTIONS = {
    **CSV_OPTIONS,
    # The writer trims values unless told not to; titles keep their white space.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_READ_OPTIONS = {
    **CSV_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    # The writer leaves NULL unquoted and empty strings as "". With the default NULL marker
    # "" the reader would turn both into NULL; a NUL-character marker keeps them apart:
    # unquoted empty fields read as NULL, "" reads as the empty string.
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def output_root(spark: SparkSession) -> str:
    """Shared folder for written tables: ``spark.checkpoint.dir``, else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Deterministic folder of one job over one input folder."""
    digest = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/cinesketch/{job}/{digest}"


def fresh_dir(base: str) -> str:
    """A new, unused folder name below ``base`` for outputs that must not overwrite."""
    return f"{base}/run-{time.strftime('%Y%m%d-%H%M%S')}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder below ``path`` and return the table read back (lineage cut)."""
    target = fresh_dir(path)
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def save_step(df: DataFrame, name: str) -> DataFrame:
    """Save an intermediate table in the shared folder and return it read back.

    Later steps start from the saved files, so a lost executor costs a re-read and not the
    steps before.
    """
    return write_and_reload(df, f"{output_root(df.sparkSession)}/cinesketch/steps/{name}")


def task_count(spark: SparkSession, rows: float, task_rows: int = TASK_ROWS) -> int:
    """Tasks for a step that handles so many ``rows``: enough for all cores, and none with many more than ``task_rows``.

    Spark's own number does not grow with the tables, or counts packed bytes where a task makes many rows of few.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / task_rows))


def publish(spark: SparkSession, base: str, number: int, folders: list[str]) -> None:
    """Name ``folders`` as the current content of ``base``, in one step.

    Readers see either the folders published before or all of these. The highest ``number``
    counts, so publishing the same number again changes nothing.
    """
    named = spark.createDataFrame([(number, folder) for folder in folders], "number long, folder string")
    named.coalesce(1).write.mode("append").parquet(f"{base}/published")


def _publications(spark: SparkSession, base: str) -> DataFrame | None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base}/published")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.schema("number long, folder string").parquet(f"{base}/published")


def published_number(spark: SparkSession, base: str) -> int | None:
    """The highest number that :func:`publish` was given; none if nothing was published yet."""
    named = _publications(spark, base)
    return None if named is None else named.agg(F.max("number")).first()[0]


def published(spark: SparkSession, base: str) -> list[str]:
    """The folders that :func:`publish` named last; none if nothing was published yet."""
    last = published_number(spark, base)
    if last is None:
        return []
    return sorted({r["folder"] for r in _publications(spark, base).where(F.col("number") == last).collect()})


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV with a header, doubled quotes and untrimmed values; fails if ``path`` exists."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
