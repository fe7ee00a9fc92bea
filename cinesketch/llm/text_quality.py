"""Text quality rules: counts over the whole text, then content and boilerplate by line.

The counts reject texts that are very short or repeat themselves. All other texts are judged
by their lines: a linear-chain conditional random field gives every line a label, content or
boilerplate, from what the line looks like and from its neighbours' labels. The best label
sequence (Viterbi) gives the share of words in content lines, which decides.

The field is trained on documents of known quality, taking a good document's lines as content
and a poor one's as boilerplate. Scoring a text needs nothing but the text and the small model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesketch.llm.text import raw_words, window_hashes, word_hashes

SYMBOLS = "#*$%&|<>"
SEPARATORS = " \t\n\v\f\r"
WINDOW = 5
LINE_FEATURES = 7
#: Lines that are trained on as one chain.
CHAIN_LINES = 50
#: Score for content before the first line, so that a doubtful short text counts as content.
CAUTION = 2.0


@dataclass(frozen=True)
class LineModel:
    """Score of a line being content (``weights`` times its features) and of two neighbours agreeing."""

    weights: tuple[float, ...] = (1.0,) + (0.0,) * (LINE_FEATURES - 1)
    agreement: float = 0.0


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a whole text."""
    text = text or ""
    words = raw_words(text)
    lines = [line for line in text.split("\n") if line.strip(SEPARATORS)]
    repeated = 0
    if len(words) > WINDOW:
        _, place, times = np.unique(window_hashes(word_hashes(words), WINDOW), return_inverse=True, return_counts=True)
        starts = np.flatnonzero(times[place] > 1)
        steps = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + WINDOW, minlength=len(words) + 1)
        repeated = int(np.count_nonzero(np.cumsum(steps)))
    return (
        len(words),
        len(text) - sum(map(text.count, SEPARATORS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features and number of words of every line that has a word."""
    rows, sizes = [], []
    for line in (text or "").split("\n"):
        words = line.split()
        if not words:
            continue
        n = len(words)
        rows.append((
            1.0,
            min(1.0, sum(map(line.count, SYMBOLS)) / n),
            float(n > 1 and line.isupper()),
            1.0 - len(set(words)) / n,
            float(words[-1][-1] in ".!?"),
            min(1.0, n / 40),
            min(2.0, len(line) / n / 10),
        ))
        sizes.append(n)
    return np.array(rows, float).reshape(-1, LINE_FEATURES), np.array(sizes, np.int64)


def label_lines(features: np.ndarray, model: LineModel) -> np.ndarray:
    """The most likely label of every line, True for content; ties go to content."""
    other, content = 0.0, CAUTION
    came_from = []
    for score in (features @ np.array(model.weights)).tolist():
        stay_other = other + model.agreement >= content
        stay_content = content + model.agreement >= other
        came_from.append((not stay_other, stay_content))
        other, content = (
            other + model.agreement if stay_other else content,
            (content + model.agreement if stay_content else other) + score,
        )
    labels = np.empty(len(came_from), bool)
    state = content >= other
    for k in range(len(came_from) - 1, -1, -1):
        labels[k] = state
        state = came_from[k][state]
    return labels


def content_share(text: str | None, model: LineModel) -> float:
    """Share of a text's words that stand in content lines; 0 for a text without words."""
    features, sizes = line_features(text)
    return float(sizes[label_lines(features, model)].sum() / sizes.sum()) if len(sizes) else 0.0


def train_line_model(
    texts: list[np.ndarray], good: np.ndarray, rounds: int = 300, penalty: float = 0.001, chain: int = CHAIN_LINES,
) -> LineModel:
    """Fit the field by gradient steps on its conditional likelihood.

    ``texts`` holds the line features of each document, ``good`` whether its lines are
    content. Without documents of both kinds every line counts as content. All lines count;
    those of a long document are cut into chains of ``chain`` lines, so one such document does
    not make all others as long.
    """
    documents = [(x, y) for x, y in zip(texts, good, strict=True) if len(x)]
    if len({bool(y) for _, y in documents}) < 2:
        return LineModel()
    share = float(np.mean([float(y) for _, y in documents]))
    each = np.array([1 / len(x) for x, _ in documents for _ in range(0, len(x), chain)]) / len(documents)
    kept = [(x[at : at + chain], y) for x, y in documents for at in range(0, len(x), chain)]
    longest = max(len(x) for x, _ in kept)
    x = np.zeros((len(kept), longest, LINE_FEATURES))
    there = np.zeros((len(kept), longest), bool)
    for i, (rows, _) in enumerate(kept):
        x[i, : len(rows)], there[i, : len(rows)] = rows, True
    y = np.array([float(label) for _, label in kept])
    weight = np.where(y == 1, 0.5 / share, 0.5 / (1 - share)) * each
    theta, slope, scale = np.zeros(LINE_FEATURES + 1), 0.0, 0.0
    for step in range(1, rounds + 1):
        content, agree = _marginals(x @ theta[:-1], there, theta[-1])
        gap = (y[:, None] - content) * there * weight[:, None]
        links = (there[:, 1:] * (1 - agree) * weight[:, None]).sum()
        gradient = np.append(np.einsum("ij,ijk->k", gap, x), links) - penalty * theta / LINE_FEATURES
        slope, scale = 0.9 * slope + 0.1 * gradient, 0.99 * scale + 0.01 * gradient**2
        theta += 0.1 * (slope / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return LineModel(tuple(theta[:-1].tolist()), max(0.0, float(theta[-1])))


def _marginals(scores: np.ndarray, there: np.ndarray, agreement: float) -> tuple[np.ndarray, np.ndarray]:
    """Probability of content per line and of agreement per neighbouring pair, for all rows at once."""
    n, longest = scores.shape
    pair = np.array([[agreement, 0.0], [0.0, agreement]])
    emit = np.stack([np.zeros_like(scores), scores], axis=2)
    ahead, behind = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))
    ahead[:, 0] = emit[:, 0]
    for t in range(1, longest):
        ahead[:, t] = emit[:, t] + np.logaddexp(ahead[:, t - 1, :1] + pair[0], ahead[:, t - 1, 1:] + pair[1])
    for t in range(longest - 2, -1, -1):
        after = emit[:, t + 1] + behind[:, t + 1]
        behind[:, t] = np.where(there[:, t + 1, None], np.logaddexp(after[:, :1] + pair[0], after[:, 1:] + pair[1]), 0.0)
    both = ahead + behind
    total = np.logaddexp(both[..., 0], both[..., 1])
    after = emit[:, 1:] + behind[:, 1:] + agreement
    same = np.logaddexp(ahead[:, :-1, 0] + after[..., 0], ahead[:, :-1, 1] + after[..., 1])
    return np.exp(both[..., 1] - total), np.exp(np.minimum(0.0, same - total[:, 1:]))


def fit_line_model(docs: DataFrame, labels: DataFrame, sample: int = 500) -> LineModel:
    """Train on all lines of up to ``sample`` labelled documents of each quality.

    ``labels`` has doc_id and quality (1 good, 0 poor). The sample is the same in every run.
    """

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([line_features(t)[0].ravel() for t in texts])

    known = labels.where("quality in (0, 1)").select("doc_id", "quality").distinct()
    chosen = [
        known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for q in (0, 1)
    ]
    rows = (
        docs.select("doc_id", "text").join(chosen[0].union(chosen[1]), "doc_id")
        .select("doc_id", "quality", features("text").alias("x")).toPandas().sort_values(["doc_id", "quality"])
    )
    return train_line_model([np.array(x, float).reshape(-1, LINE_FEATURES) for x in rows["x"]], rows["quality"].to_numpy())


def text_verdict(text, model: LineModel, min_content: float = 0.5, min_words: int = 10, max_repeated: float = 0.2):
    """Column expression: the counts of a text, base_failed, content_share and kept, as a struct.

    A text is kept if it has ``min_words`` words, at most ``max_repeated`` of them in
    repeated five-word windows, and at least ``min_content`` of them in content lines.
    A null text counts as empty and is not kept. Repeated rows are each judged, and an empty
    table gives no rows.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @F.pandas_udf(", ".join(f"{c} long" for c in names) + ", base_failed boolean, content_share double, kept boolean")
    def verdict(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame([text_counts(t) for t in texts], columns=names, dtype="int64")
        out["base_failed"] = (out["n_words"] < min_words) | (100 * out["n_repeat_words"] > round(100 * max_repeated) * out["n_words"])
        out["content_share"] = [content_share(t, model) for t in texts]
        out["kept"] = ~out["base_failed"] & (out["content_share"] >= min_content)
        return out

    return verdict(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_line_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.select("doc_id", text_verdict("text", model).alias("verdict")).select("doc_id", "verdict.*")


def drop_poor_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that the quality rules reject."""
    return docs.where(text_verdict("text", fit_line_model(docs, labels))["kept"])
