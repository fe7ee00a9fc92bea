"""Quality of texts from the text itself and from where it was published.

A logistic model scores each text alone. Its scores are then averaged by path and by host, and
each average is shrunk: a path towards its host, a host towards the whole corpus, the more so
the fewer texts it has. How strongly is estimated from the data (empirical Bayes, by comparing
the spread between sites with the spread inside them). The site's posterior replaces the
corpus-wide prior in the text's odds, so weak evidence about one text leans on its neighbours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesketch.llm.text_quality import text_counts
from cinesketch.sources.storage import save_step

N_FEATURES = 9
_EDGE = 1e-4


def text_features(text: str | None) -> tuple[float, ...]:
    """Bounded measures of a whole text; a text without words has only the constant."""
    n_words, word_chars, n_symbols, n_dup_lines, n_repeated = text_counts(text)
    if not n_words:
        return (1.0,) + (0.0,) * (N_FEATURES - 1)
    lines = text.count("\n") + 1
    capitals = sum(map(str.isupper, text)) / len(text)
    return (
        1.0,
        min(1.0, n_symbols / n_words),
        n_repeated / n_words,
        n_dup_lines / lines,
        min(2.0, capitals * 4),
        min(2.0, word_chars / n_words / 10),
        min(1.0, n_words / 100),
        min(1.0, lines / n_words * 5),
        min(2.0, (text.count(".") + text.count("?")) / n_words * 10),
    )


def fit_logistic(x: np.ndarray, good: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton steps; zeros but for the constant if one class is missing."""
    weights = np.zeros(x.shape[1])
    if len(x) == 0 or good.min() == good.max():
        weights[0] = 4.0 if len(x) == 0 or good.min() == 1 else -4.0
        return weights
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (good - chance) - penalty * weights
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + penalty * np.eye(x.shape[1])
        weights += np.linalg.solve(bend, slope)
    return weights


def fit_text_model(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> np.ndarray:
    """Train on up to ``sample`` documents with a quality of 0 or 1 in ``labels`` (doc_id, quality)."""

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts])

    known = labels.where("quality in (0, 1)").select("doc_id", "quality").distinct()
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "quality", features("text").alias("x")).toPandas()
    rows = rows.sort_values(["doc_id", "quality"])
    return fit_logistic(np.array(rows["x"].tolist(), float).reshape(-1, N_FEATURES), rows["quality"].to_numpy(float))


def _odds(chance: Column) -> Column:
    bounded = F.greatest(F.lit(_EDGE), F.least(F.lit(1 - _EDGE), chance))
    return F.log(bounded / (1 - bounded))


def prior_strength(groups: DataFrame) -> float:
    """How many texts a group's prior is worth, for ``groups`` (n, total, squares) of scores.

    The variance inside groups over the variance between them, after taking off what chance
    alone would spread; groups that do not differ give a very strong prior.
    """
    row = groups.agg(
        F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"),
        F.sum(F.col("total") ** 2 / F.col("n")).alias("explained"),
    ).first()
    if not row["n"] or row["groups"] < 2 or row["n"] <= row["groups"]:
        return 1e6
    inside = max(row["squares"] - row["explained"], 1e-9) / (row["n"] - row["groups"])
    between = (row["explained"] - row["total"] ** 2 / row["n"] - (row["groups"] - 1) * inside) / row["n"]
    return float(min(1e6, max(1.0, inside / between))) if between > 0 else 1e6


def classify_quality(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column, min_quality: float = 0.5
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): text_score, host_prior, path_prior, quality and kept.

    ``host`` and ``path`` say where a row was published; null is a place like any other. A
    row's own score is left out of its site's averages. Null texts count as empty. Repeated
    rows are each scored and counted. A row is kept if its quality is ``min_quality`` or more.
    """
    weights = fit_text_model(docs, labels)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([text_features(t) for t in texts]).reshape(-1, N_FEATURES)
        return pd.Series(1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30))))

    scored = save_step(
        docs.select(
            "doc_id", F.coalesce(host.cast("string"), F.lit("")).alias("host"),
            F.coalesce(path.cast("string"), F.lit("")).alias("path"), score("text").alias("text_score"),
        ),
        "text-scores",
    )
    sums = [F.count("*").alias("n"), F.sum("text_score").alias("total"), F.sum(F.col("text_score") ** 2).alias("squares")]
    paths = save_step(scored.groupBy("host", "path").agg(*sums), "path-scores")
    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    path_weight, host_weight = prior_strength(paths), prior_strength(hosts)
    whole = hosts.agg(F.sum("total") / F.sum("n")).first()[0]
    prior = F.lit(0.5 if whole is None else float(whole))

    sites = paths.select("host", "path", F.col("n").alias("path_n"), F.col("total").alias("path_total")).join(
        hosts.select("host", F.col("n").alias("host_n"), F.col("total").alias("host_total")), "host"
    )

    def shrunk(level: str, towards: Column, weight: float) -> Column:
        others = F.col(f"{level}_total") - F.col("text_score")
        return (others + weight * towards) / (F.col(f"{level}_n") - 1 + weight)

    placed = scored.join(sites, ["host", "path"]).withColumn("host_prior", shrunk("host", prior, host_weight))
    placed = placed.withColumn("path_prior", shrunk("path", F.col("host_prior"), path_weight))
    odds = _odds(F.col("text_score")) + _odds(F.col("path_prior")) - _odds(prior)
    quality = 1 / (1 + F.exp(-odds))
    return placed.select(
        "doc_id", "text_score", "host_prior", "path_prior", quality.alias("quality"), (quality >= min_quality).alias("kept")
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a source is a host, its texts in one language a path."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return classify_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), F.col("source"), F.col("lang"))
