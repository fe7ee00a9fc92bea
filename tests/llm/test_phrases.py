"""Collocations against counting every phrase of every text, on made-up texts."""

import re
from collections import Counter

import numpy as np
import pytest

from cinesketch.llm import phrases

RNG = np.random.default_rng(8)
WORDS = ["new", "York", "city", "hall", "of", "the", "é", "漢字", "a"]


def made_up(n):
    return "".join(RNG.choice(WORDS) + RNG.choice([" ", " ", " ", " \t", ", ", "\n", "\x0b", ". "]) for _ in range(n))


TEXTS = [
    *((made_up(int(n)), lang) for n, lang in zip(RNG.integers(0, 120, 30), ["en", "de", None] * 10)),
    *[("Once upon a time there was! The end", "en")] * 9, (None, "en"), ("", None), (" .,;\n", "de"), ("word", "xx"), ("the of " * 700, "en"),
]


def expected(least, top):
    counts = Counter()
    for text, lang in TEXTS:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts.update((lang or "und", *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    rows = {}
    for (lang, *words), a in counts.items():
        around = [p for p in counts if p[0] == lang and len(p) > len(words) + 1 and counts[p] >= a]
        inside = any(list(p[i : i + len(words)]) == words for p in around for i in range(1, len(p) - len(words) + 1))
        if len(words) < 2 or a < least or inside:
            continue
        n = sum(c for p, c in counts.items() if p[0] == lang and len(p) == 2)
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((1000 * a * n // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        rows.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r, n))
    return {(g, i + 1, p.decode(), -a, l, r, n, -s) for g, found in rows.items() for i, (s, a, p, l, r, n) in enumerate(sorted(found)[:top])}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(t, g, 1, "x", "y") for t, g in TEXTS], "text string, lang string, n int, phrase string, size string")


@pytest.mark.parametrize("dealing", [{}, {"bucket_chars": 500, "hot_share": 2}, {"bucket_chars": 300, "hot_share": 0.02}])
def test_collocations_match_counting_every_phrase(docs, dealing):
    got = phrases.collocations(docs, least=4, top=25, **dealing).collect()
    assert {tuple(r) for r in got} == expected(4, 25) and len(got) == len(expected(4, 25))


def test_empty_table_has_no_phrases(docs):
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_products_beyond_64_bits_stay_exact(spark, docs, monkeypatch):
    # The counts are invented; no small text could reach them.
    big = 3 * 10**12 + 7
    rows = [("en", "x", 1, big), ("en", "y", 1, big + 2), ("en", "x y", 2, big - 5)]
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: spark.createDataFrame(rows, "lang string, phrase string, size int, n long"))
    (row,) = phrases.collocations(docs).collect()
    assert row["score"] == 1000 * (big - 5) * (2 * big + 2) // (big * (big + 2))
