"""Licence notices in texts, by comparing passages with templates.

Texts and templates are reduced to lower-case letters and digits. In a text, a passage is a run
of words whose neighbouring pairs occur in some template, with short gaps for changed words.
Stretches of a passage are compared with the templates by the Dice coefficient over sets of word
pairs, and the fewest notices that together account for most of its words are reported, so
notices that stand side by side are all found. Texts of very different size cannot be alike, so
only templates of a similar size are tried.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesketch.llm.licence_templates import TEMPLATES
from cinesketch.llm.text import fold_columns, word_hashes

_WORD = re.compile(rb"[a-z0-9]+")
#: Word pairs outside every template that a passage may span in a row.
MAX_GAP = 4


def word_pairs(text: str | None) -> np.ndarray:
    """A hash for each pair of neighbouring normalised words, in order."""
    hashes = word_hashes(_WORD.findall((text or "").encode("utf-8", "surrogatepass").lower()))
    return fold_columns(np.column_stack([hashes[:-1], hashes[1:]])) if len(hashes) > 1 else np.empty(0, np.uint64)


def _runs(places: np.ndarray, gap: int) -> list[np.ndarray]:
    """Increasing places, cut where two neighbours are more than ``gap`` apart."""
    return np.split(places, np.flatnonzero(np.diff(places) > gap) + 1) if len(places) else []


class LicenceIndex:
    """Templates as pair sets, by size, and all their pairs together."""

    def __init__(self, templates: Mapping[str, tuple[str, ...]], min_dice: float):
        pairs = [(name, word_pairs(t)) for name, texts in templates.items() for t in texts]
        self.templates = sorted([(name, np.unique(p), len(p)) for name, p in pairs], key=lambda s: len(s[1]))
        self.sizes = np.array([len(s) for _, s, _ in self.templates])
        self.pairs = np.unique(np.concatenate([s for _, s, _ in self.templates]))
        self.min_dice = min_dice
        #: The least share of a notice's pairs that its template has, and of a template's that the notice has.
        self.least = min_dice / (2 - min_dice)
        self.longest = max(n for *_, n in self.templates) / self.least

    def compare(self, passage: np.ndarray) -> tuple[str, float, int] | None:
        """The best template for a passage's pairs, the first by name among equals, or None.

        Gives its name, the Dice coefficient and how many of the passage's pairs it has. A passage
        too long for one copy of a template is not compared with it.
        """
        pairs = np.unique(passage)
        first, last = np.searchsorted(self.sizes, len(pairs) * self.least), np.searchsorted(self.sizes, len(pairs) / self.least, "right")
        best = None
        for name, template, length in self.templates[first:last]:
            if len(passage) * self.least > length:
                continue
            dice = 2 * len(np.intersect1d(pairs, template, assume_unique=True)) / (len(pairs) + len(template))
            if dice >= self.min_dice and (best is None or (-dice, name) < (-best[1], best[0])):
                best = (name, dice, template)
        return best and (best[0], best[1], int(np.isin(passage, best[2]).sum()))

    def notices(self, pairs: np.ndarray, wide: np.ndarray) -> list[tuple[str, float]]:
        """The notices at the places ``wide`` of a text's pairs: most pairs explained, then fewest notices."""
        runs = _runs(wide, 1)
        starts, ends = np.array([r[0] for r in runs]), np.array([r[-1] + 1 for r in runs])
        hits = np.concatenate([[0], np.cumsum(ends - starts)])
        # By number of runs passed: pairs explained, notices (negative), sum of coefficients, and the notices.
        best: list[tuple] = [(0, 0, 0.0, ())] + [(-1,)] * len(runs)
        for k, start in enumerate(starts):
            best[k + 1] = max(best[k + 1], best[k])
            last = np.searchsorted(ends, start + self.longest, "right")
            shared = hits[k + 1 : last + 1] - hits[k]
            alike = (shared >= self.sizes[0] * self.least) & (shared >= (ends[k:last] - start) * self.least)
            for end in np.flatnonzero(alike) + k:
                match = self.compare(pairs[start : ends[end]])
                if match:
                    explained, notices, total, found = best[k]
                    name, dice, more = match
                    best[end + 1] = max(best[end + 1], (explained + more, notices - 1, total + dice, (*found, (name, dice))))
        return list(best[-1][3])

    def find(self, text: str | None) -> list[tuple[str, float]]:
        """(licence, dice) of every notice in a text, in order."""
        pairs = word_pairs(text)
        if not len(pairs):
            return []
        at = np.searchsorted(self.pairs, pairs)
        at[at == len(self.pairs)] = 0
        hits = np.flatnonzero(self.pairs[at] == pairs)
        smallest = self.sizes[0] * self.least
        return [m for wide in _runs(hits, MAX_GAP) if len(wide) >= smallest for m in self.notices(pairs, wide)]


def scan_licences(docs: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES, min_dice: float = 0.8) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_notices, licences and best_dice.

    licences lists the distinct licences found, sorted; best_dice is null without any. Null and
    empty texts have none. Repeated rows are each scanned; other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = LicenceIndex(templates, min_dice)
        for batch in batches:
            found = [index.find(t) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_notices": [len(f) for f in found],
                "licences": [sorted({name for name, _ in f}) for f in found],
                "best_dice": [max((d for _, d in f), default=None) for f in found],
            })

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        run, "doc_id long, n_notices long, licences array<string>, best_dice double"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
