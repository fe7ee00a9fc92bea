"""Token counts under a SentencePiece vocabulary, without building the tokens.

The distinct parts of many texts form a trie: sorted, a part shares its first characters with
the one before it. The best unigram score of a prefix is computed once, at the first part that
has it, together with the number of pieces it takes; a part's count stands at its last node.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesketch.llm.pieces import PieceTable, code_points, default_model, kept_results, piece_table, prefix_hashes, solved_parts
from cinesketch.llm.text import raw_words

#: Cells (parts x depths) of one trie, and those whose pieces are looked up at a time.
_CELLS, _SLICE_CELLS = 2_000_000, 200_000
#: Stands behind the end of a part; no character has this number.
_NO_LETTER = 0x110000


def _trie_counts(parts: list[str], table: PieceTable) -> np.ndarray:
    """Pieces per part, for sorted distinct parts.

    A node is the first row that has a prefix. Pieces are looked up for a slice of depths at once,
    so that memory for them stays the same however deep the trie is.
    """
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    width, reach = int(sizes.max()), table.longest
    codes = code_points(parts, width)
    hashes = np.ascontiguousarray(prefix_hashes(codes).T)
    codes = np.ascontiguousarray(codes.T)
    codes[np.arange(width)[:, None] >= sizes] = _NO_LETTER
    new = np.ones((width, len(parts)), bool)
    new[:, 1:] = np.logical_or.accumulate(codes[:, 1:] != codes[:, :-1], axis=0)
    # Depth d stands at d + reach; the rows before the root cannot be reached.
    node = np.zeros((width + reach + 1, len(parts)), np.int32)
    node[reach + 1 :] = np.maximum.accumulate(np.where(new, np.arange(len(parts)), 0), axis=1)
    new &= np.arange(1, width + 1)[:, None] <= sizes
    score = np.full(node.shape, -np.inf)
    count = np.zeros(node.shape, np.int32)
    score[reach, 0] = 0.0
    step = max(1, _SLICE_CELLS // len(parts))
    for start in range(0, width, step):
        above, rows = np.nonzero(new[start : start + step])
        above += start
        # Row k holds the pieces of length reach - k, so that ties go to the longest.
        found = np.zeros((reach, len(rows)), np.int32)
        for size in range(1, reach + 1):
            first = np.searchsorted(above, size - 1)
            deep, row = above[first:], rows[first:]
            found[reach - size, first:] = table.find(hashes[deep + 1 - size, row], hashes[deep + 1, row], size)
        gain, taken = table.score_of[found], np.ones(found.shape, np.int32)
        letters, missing = codes[above, rows], found[-1] == 0
        gain[-1, missing] = table.unknown
        taken[-1, missing] = (1 + (letters > 0x7F).astype(np.int32) + (letters > 0x7FF) + (letters > 0xFFFF))[missing]
        ends = np.searchsorted(above, np.arange(start, min(start + step, width) + 1))
        for depth, (low, high) in enumerate(pairwise(ends.tolist()), start + 1):
            at = rows[low:high]
            before = node[depth : depth + reach, at]
            ways = np.take_along_axis(score[depth : depth + reach], before, 1) + gain[:, low:high]
            best, every = ways.argmax(axis=0), np.arange(high - low)
            score[depth + reach, at] = ways[best, every]
            count[depth + reach, at] = count[depth + best, before[best, every]] + taken[best, low + every]
    return count[sizes + reach, node[sizes + reach, np.arange(len(parts))]]


def count_parts(parts: list[str], table: PieceTable) -> list[int]:
    """Number of pieces of every part; ``parts`` are sorted and distinct.

    Parts of similar length share a trie.
    """
    classes = defaultdict(list)
    for k, part in enumerate(parts):
        classes[max(4, len(part)).bit_length()].append(k)
    out = np.zeros(len(parts), np.int64)
    for bits, places in classes.items():
        step = max(1, _CELLS >> bits)
        for start in range(0, len(places), step):
            some = places[start : start + step]
            out[some] = _trie_counts([parts[k] for k in some], table)
    return out.tolist()


def count_tokens(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_tokens and n_words.

    The tokens are those of the best segmentation by the model's unigram scores; a character
    without a piece counts its UTF-8 bytes. Null and empty texts have none. Repeated rows are
    each counted; other columns are ignored.
    """
    path = model or default_model()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, known = piece_table(path), kept_results(path, "counts")
        for batch in batches:
            counts = [sum(c) for c in solved_parts(batch["text"], lambda new: count_parts(new, table), known)]
            words = [len(raw_words(t)) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": counts, "n_words": words})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        run, "doc_id long, n_tokens long, n_words long"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
