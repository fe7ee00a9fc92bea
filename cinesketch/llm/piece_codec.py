"""SentencePiece encoding by a batched Viterbi search, and decoding.

Parts of equal length advance together, position by position. Substring hashes are looked up
in the sorted piece keys, and the best way to reach a position is one vectorised maximum over
piece lengths, kept for the way back. A character without a piece becomes its UTF-8 bytes, so
decoding gives every text back exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesketch.llm.pieces import PieceTable, code_points, default_model, kept_results, piece_table, prefix_hashes, solved_parts

#: Cells (parts x positions) of one search, and those whose pieces are looked up at a time.
_CELLS, _SLICE_CELLS = 400_000, 100_000
#: Rows whose ids a worker holds before it hands them on.
_SLICE_ROWS = 1000


def _search(words: list[str], table: PieceTable) -> list[tuple[int, ...]]:
    """Ids of words that all have the same length; a character without a piece is -1 - its code point.

    Pieces are looked up for a slice of positions at once. Only the chosen id and its length are
    kept for the way back, so one unbroken text of any length can be searched.
    """
    length = len(words[0])
    codes = code_points(words, length)
    hashes = prefix_hashes(codes)
    reach, rows = min(length, table.longest), np.arange(len(words))
    # Column c of a position holds the piece of length reach - c that ends there.
    ids, back = np.zeros((length + 1, len(words)), np.int32), np.zeros((length + 1, len(words)), np.uint8)
    best = np.full((len(words), reach), -np.inf)
    best[:, -1] = 0.0
    step = max(reach, _SLICE_CELLS // len(words))
    for start in range(0, length, step):
        ends = np.arange(start + 1, min(start + step, length) + 1)
        pieces = np.zeros((len(ends), len(words), reach), np.int32)
        for size in range(1, reach + 1):
            some = ends[ends >= size]
            pieces[len(ends) - len(some) :, :, reach - size] = table.find(hashes[:, some - size], hashes[:, some], size).T
        scores = table.score_of[pieces]
        missing = pieces[:, :, -1] == 0
        scores[:, :, -1][missing] = table.unknown
        best = np.concatenate([best[:, -reach:], np.full((len(words), len(ends)), -np.inf)], axis=1)
        for k, end in enumerate(ends.tolist()):
            ways = best[:, k : k + reach] + scores[k]
            back[end] = ways.argmax(axis=1)
            best[:, k + reach] = ways.max(axis=1)
        chosen = np.take_along_axis(pieces, back[ends][:, :, None].astype(np.int64), 2)[:, :, 0]
        ids[ends] = np.where(chosen > 0, table.id_of[chosen], -1 - codes.T[ends - 1].astype(np.int32))

    at, steps = np.full(len(words), length), []
    while at.any():
        steps.append(np.where(at > 0, ids[at, rows], 0).tolist())
        at = np.maximum(at - reach + back[at, rows], 0)
    return [tuple(x for x in reversed(way) if x) for way in zip(*steps, strict=True)]


def encode_parts(parts: list[str], table: PieceTable) -> list[tuple[int, ...]]:
    """Piece ids of every part."""
    by_length = defaultdict(list)
    for k, part in enumerate(parts):
        by_length[len(part)].append(k)
    out: list[tuple[int, ...]] = [()] * len(parts)
    for length, places in by_length.items():
        step = max(1, _CELLS // length)
        for start in range(0, len(places), step):
            some = places[start : start + step]
            for k, ids in zip(some, _search([parts[k] for k in some], table), strict=True):
                if min(ids) < 0:
                    spelled = ((i,) if i > 0 else map(table.byte_ids.__getitem__, chr(-1 - i).encode("utf-8", "surrogatepass")) for i in ids)
                    ids = tuple(chain.from_iterable(spelled))
                out[k] = ids
    return out


def decode(ids: list[int], table: PieceTable) -> str:
    """The text of a sequence of piece ids, without the space that encoding puts in front."""
    return b"".join(map(table.spelled.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


def encode_texts(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, piece ids, their number and round_trip.

    round_trip says whether the ids decode to the text. Null and empty texts have no ids.
    Repeated rows are each encoded; other columns are ignored. ``model`` is the path of a
    SentencePiece file that every executor can read, by default the one in TOKENIZER_DIR.
    """
    path = model or default_model()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, known = piece_table(path), kept_results(path, "ids")
        slices = (b.iloc[k : k + _SLICE_ROWS] for b in batches for k in range(0, len(b), _SLICE_ROWS))
        for batch in slices:
            ids = [list(chain.from_iterable(p)) for p in solved_parts(batch["text"], lambda new: encode_parts(new, table), known)]
            same = [decode(i, table) == (t or "") for i, t in zip(ids, batch["text"], strict=True)]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_pieces": [len(i) for i in ids], "piece_ids": ids, "round_trip": same,
            })

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        run, "doc_id long, n_pieces long, piece_ids array<int>, round_trip boolean"
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids."""
    return encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
