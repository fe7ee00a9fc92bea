"""A SentencePiece vocabulary as sorted key tables, for numpy code inside tasks.

Text is cut before every run of spaces and around line breaks. No piece reaches across such a
cut, so the parts can be solved alone and each distinct part only once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import sentencepiece

_BASE = np.uint64(0x100000001B3)
_PART = re.compile(r" *[^ \n]+|\n| +")
#: Texts are solved in groups of about this many characters, and results of so many parts are kept.
GROUP_CHARS, KEPT_PARTS = 2_000_000, 400_000
UNKNOWN_PENALTY = 10.0


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Hash of every prefix of every row of code points, the empty one first."""
    out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    for k in range(codes.shape[1]):
        out[:, k + 1] = out[:, k] * _BASE + codes[:, k] + np.uint64(1)
    return out


def code_points(words: list[str], width: int) -> np.ndarray:
    """One row of code points per word, filled with zeros up to ``width``."""
    joined = "".join(w.ljust(width, "\0") for w in words).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(joined, np.uint32).reshape(len(words), width).astype(np.uint64)


class PieceTable:
    """Pieces of a model by length, with their scores; a space stands for the model's space mark.

    A file trained by merges holds merge ranks instead of log-probabilities. They are turned
    into log-probabilities that fall with the rank (Zipf's law).
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.text = [model.id_to_piece(i).replace("▁", " ") for i in every]
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(model.is_byte(i) for i in self.byte_ids):
            raise ValueError("the model has no piece for every byte")
        self.byte_of = {i: b for b, i in enumerate(self.byte_ids)}
        plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        if any("\n" in self.text[i] or " " in self.text[i].lstrip(" ") for i in plain):
            raise ValueError("a piece reaches across a word or line")
        scores = np.array([model.get_score(i) for i in plain], float)
        if np.all(scores == np.round(scores)):
            chances = 1 / (1 - scores)
            scores = np.log(chances / chances.sum())
        self.scores = dict(zip(plain, scores.tolist(), strict=True))
        self.unknown = float(scores.min()) - UNKNOWN_PENALTY
        self.longest = max(len(self.text[i]) for i in plain)
        self.spelled = [bytes([self.byte_of[i]]) if i in self.byte_of else t.encode() for i, t in enumerate(self.text)]
        keys, ids = [], []
        for length in range(1, self.longest + 1):
            some = np.array([i for i in plain if len(self.text[i]) == length], np.int64)
            found = prefix_hashes(code_points([self.text[i] for i in some], length))[:, -1]
            order = np.argsort(found)
            keys.append(found[order])
            ids.append(some[order])
        self.keys = keys
        self.first = np.cumsum([1] + [len(k) for k in keys])
        #: Piece id and score by number, pieces sorted by length and key; number 0 is no piece.
        self.id_of = np.concatenate([[0], *ids]).astype(np.int32)
        self.score_of = np.array([-np.inf] + [self.scores[i] for i in self.id_of[1:].tolist()])

    def find(self, before: np.ndarray, after: np.ndarray, length: int) -> np.ndarray:
        """Number of the piece between two prefixes ``length`` apart, 0 for none."""
        keys = self.keys[length - 1]
        if not len(keys):
            return np.zeros(after.shape, np.int32)
        wanted = after - before * np.uint64(pow(int(_BASE), length, 2**64))
        at = np.searchsorted(keys, wanted)
        at[at == len(keys)] = 0
        return ((at + self.first[length - 1]) * (keys[at] == wanted)).astype(np.int32)


@lru_cache(maxsize=2)
def piece_table(path: str) -> PieceTable:
    """The table of a model file, built once per worker."""
    return PieceTable(path)


def parts_of(text: str | None) -> list[str]:
    """The parts a text is solved in; a text starts with a space, an empty or null one has none."""
    return _PART.findall(" " + text) if text else []


@lru_cache(maxsize=4)
def kept_results(path: str, kind: str) -> dict:
    """Results for parts that a worker has met, kept from task to task."""
    return {}


def solved_parts(texts: Iterable[str | None], solve: Callable[[list[str]], Iterable], known: dict) -> Iterator[list]:
    """For every text the results of its parts; ``solve`` gets each part that ``known`` lacks once."""

    def finish(group: list[list[str]]) -> Iterator[list]:
        new = sorted(set().union(*group) - known.keys())
        known.update(zip(new, solve(new), strict=True))
        yield from ([known[p] for p in parts] for parts in group)
        if len(known) > KEPT_PARTS:
            known.clear()

    group, size = [], 0
    for text in texts:
        group.append(parts_of(text))
        size += len(text or "")
        if size > GROUP_CHARS:
            yield from finish(group)
            group, size = [], 0
    yield from finish(group)
