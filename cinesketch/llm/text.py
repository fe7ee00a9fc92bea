"""Words and word hashes of whole texts, for code that runs inside tasks.

Words are the runs between ASCII white space (space, tab to carriage return). Texts are cut
as UTF-8 bytes: every separator is one byte there, so nothing else can be split by it.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def raw_words(text: str | None) -> list[bytes]:
    """Words as UTF-8 bytes, case kept; none for a null text."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def folded_words(text: str | None) -> list[bytes]:
    """Words as UTF-8 bytes with A-Z lower-cased; none for a null text."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def fold_columns(rows: np.ndarray) -> np.ndarray:
    """One 64-bit hash per row of a 64-bit matrix; the order of columns matters."""
    out = np.full(len(rows), rows.shape[1], np.uint64)
    for k in range(rows.shape[1]):
        out = (out ^ rows[:, k]) * _PRIME
        out ^= out >> _SHIFT
    return out


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash per run of ``width`` neighbouring word hashes; order matters.

    A sequence shorter than ``width`` gives one hash of the whole, an empty one gives none.
    """
    n = len(hashes)
    span = min(width, n)
    if span == 0:
        return np.empty(0, np.uint64)
    return fold_columns(np.lib.stride_tricks.sliding_window_view(hashes, span))
