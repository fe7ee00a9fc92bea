"""Phrase collocations: word sequences that occur together far more often than apart.

Counts come from a weighted de Bruijn graph of the corpus. Its edges are the runs of five words,
from the node of their first four words to that of their last four. Every word of a text starts
one edge, or at the end of a piece a shorter run; these ends correct the flow. The count of any
shorter phrase is then the flow out of it: the sum over all edges and ends that begin with it.

So texts are read once and each word travels once. Edges are summed in the tasks that read them
and dealt by their first two words, so most counts are complete where they arrive and rare
phrases go no further. Pairs of words that begin a large share of all edges are dealt by the
whole edge instead, and their parts are summed afterwards.

A phrase whose whole flow runs on through one longer phrase is an inner node of an unary path.
Such paths are compacted: only the longest phrase stands for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesketch.llm.text import fold_columns, word_hashes
from cinesketch.sources.storage import save_step

LONGEST = 5
#: Characters of text whose edges one task sums, on average.
BUCKET_CHARS = 8_000_000
#: Share of all edges above which a pair of first words is split over tasks, and the texts that it is estimated from.
HOT_SHARE = 0.001
HOT_SAMPLE = 10_000
_CHUNK = 4_000_000
_END = b"."
#: Pieces end at these characters; none is part of a word.
_SEPARATORS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", _END * 10)


def _edges(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words, and the distinct runs of up to five of them (-1 past the end) with their counts."""
    text = _END.join(t.encode("utf-8", "surrogatepass") for t in texts).lower().translate(_SEPARATORS)
    tokens = (text.replace(_END, b" . ") + b" ." * LONGEST).split()
    codes, words = pd.factorize(np.array(tokens, object))
    end = codes[-1]
    runs = np.lib.stride_tricks.sliding_window_view(codes, LONGEST).T.astype(np.int32)
    runs[np.logical_or.accumulate(runs == end, axis=0)] = -1
    runs, counts = _summed(runs[:, runs[0] >= 0], None)
    return words, runs, counts


def _summed(runs: np.ndarray, counts: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Runs (one per column) sorted and each once, with their total counts."""
    order = np.lexsort(runs[::-1])
    runs = runs[:, order]
    first = np.flatnonzero(np.append(True, (runs[:, 1:] != runs[:, :-1]).any(axis=0))[: runs.shape[1]])
    if counts is None:
        return runs[:, first], np.diff(np.append(first, runs.shape[1]))
    return runs[:, first], np.add.reduceat(counts[order], first) if len(first) else counts


def _first_pairs(words: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """One hash per run of its first two words."""
    return fold_columns(np.append(word_hashes(list(words)), np.uint64(0))[runs[:2]].T)


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[str]]]:
    """Texts of one language in chunks of bounded size; a longer text is a chunk of its own."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            held, size = [], 0
            for text in texts:
                if held and size + len(text) > _CHUNK:
                    yield lang, held
                    held, size = [], 0
                held.append(text)
                size += len(text)
            yield lang, held


def _hot_pairs(docs: DataFrame, rows: int, share: float) -> np.ndarray:
    """Hashes of the pairs of words that begin more than ``share`` of the edges in a sample of texts."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, texts in _chunks(batches):
            words, runs, counts = _edges(texts)
            yield pd.DataFrame({"pair": _first_pairs(words, runs).view(np.int64), "n": counts}).groupby("pair", as_index=False).sum()

    pairs = docs.sample(min(1.0, HOT_SAMPLE / max(rows, 1)), seed=1).mapInPandas(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    total = pairs.agg(F.sum("n")).first()[0] or 0
    return np.array([r["pair"] for r in pairs.where(F.col("n") > share * total).collect()], np.int64).view(np.uint64)


def phrase_counts(documents: DataFrame, least: int, bucket_chars: int = BUCKET_CHARS, hot_share: float = HOT_SHARE) -> DataFrame:
    """(lang, phrase, size, n): occurrences of every word, and of phrases of 2 to 5 words with ``least`` or more."""
    docs = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    rows, chars = docs.agg(F.count("*"), F.sum(F.length("text"))).first()
    buckets = np.uint64(-(-(chars or 0) // bucket_chars) or 1)
    hot = _hot_pairs(docs, rows, hot_share)

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, texts in _chunks(batches):
            words, runs, counts = _edges(texts)
            if not len(counts):
                continue
            to = _first_pairs(words, runs)
            split = np.isin(to, hot)
            to[split] = fold_columns(np.append(word_hashes(list(words)), np.uint64(0))[runs[:, split]].T)
            to = (to % buckets).astype(np.int64)
            order = np.argsort(to, kind="stable")
            found = []
            for some in np.split(order, np.flatnonzero(np.diff(to[order])) + 1):
                used, local = np.unique(runs[:, some], return_inverse=True)
                local = local.reshape(LONGEST, -1) - int(used[0] < 0)
                narrow = np.int16 if len(used) < 2**15 else np.int32
                found.append((
                    lang, to[some[0]], b" ".join(words[used[used >= 0]]), local.astype(narrow).tobytes(), counts[some].astype(np.int32).tobytes(),
                ))
            yield pd.DataFrame(found, columns=["lang", "bucket", "words", "runs", "counts"])

    def flow(key: tuple, sent: pd.DataFrame) -> pd.DataFrame:
        parts = [w.split(b" ") for w in sent["words"]]
        codes, words = pd.factorize(np.array([w for part in parts for w in part], object))
        starts, codes = np.cumsum([0, *map(len, parts)]), codes.astype(np.int32)
        counts = [np.frombuffer(c, np.int32) for c in sent["counts"]]
        runs = np.concatenate([
            np.append(codes[a:b], np.int32(-1))[np.frombuffer(r, f"i{len(r) // (LONGEST * len(c))}").reshape(LONGEST, -1)]
            for a, b, r, c in zip(starts, starts[1:], sent["runs"], counts)
        ], axis=1)
        runs, counts = _summed(runs, np.concatenate(counts).astype(np.int64))
        partial = np.isin(_first_pairs(words, runs), hot)
        text = np.array([w.decode("utf-8", "surrogatepass") for w in words], object)
        new = np.append(True, np.zeros(len(counts) - 1, bool))
        found = []
        for size in range(1, LONGEST + 1):
            new[1:] |= runs[size - 1, 1:] != runs[size - 1, :-1]
            first = np.flatnonzero(new)
            n = np.add.reduceat(counts, first)
            kept = (runs[size - 1, first] >= 0) & ((n >= least) | partial[first] | (size == 1))
            found.append(pd.DataFrame({
                "phrase": [" ".join(text[run]) for run in runs[:size, first[kept]].T], "size": size, "n": n[kept],
            }))
        return pd.concat(found).assign(lang=key[0])

    sent = docs.mapInPandas(dealt, "lang string, bucket long, words binary, runs binary, counts binary")
    counted = sent.groupBy("lang", "bucket").applyInPandas(flow, "lang string, phrase string, size int, n long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("size") == 1) | (F.col("n") >= least))


def collocations(documents: DataFrame, least: int = 100, top: int = 2000, **dealing) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language by how strongly they hold together.

    ``documents`` has text and lang; a null lang counts as ``und``, a null or empty text has no
    phrase. A-Z are lower-cased, texts are cut into pieces at ``.,;:!?`` and line breaks, and
    phrases are 2 to 5 neighbouring words of a piece with ``least`` or more occurrences. Of the
    cuts in two parts, the one with the lowest floor(1000 * a * n / (l * r)) counts, where a is
    the count of the phrase, l and r those of the parts and n all words. A phrase that only
    occurs inside one longer phrase is left out. Ties go to the higher a, then to the phrase
    that sorts first. Repeated rows count as often as they occur; an empty table gives no rows.
    """
    counts = save_step(phrase_counts(documents, least, **dealing), "phrase-counts")
    frequent = counts.where(F.col("n") >= least).select("lang", "phrase", "size", F.col("n").alias("a"))
    inner = F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)")))
    through = frequent.where("size > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("through"))
    ends = frequent.where("size > 1").join(through, ["lang", "phrase"], "left").where("through is null or through < a")
    cuts = ends.withColumn("cut", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "lang", "phrase", "a", "cut",
        F.expr("substring_index(phrase, ' ', cut)").alias("left"), F.expr("substring_index(phrase, ' ', cut - size)").alias("right"),
    )
    words = counts.where("size = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    scored = (
        cuts.join(frequent.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
        .join(frequent.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
        .join(words, "lang")
    )
    exact = {c: f"cast({c} as decimal(18, 0))" for c in "alrn"}
    score = F.expr(f"(1000 * {exact['a']} * {exact['n']}) div ({exact['l']} * {exact['r']})")
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return lowest.withColumn("rank", place.cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
