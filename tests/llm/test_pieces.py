"""Piece ids and counts against a plain search over all segmentations, on made-up strings."""

import random

import pytest

from cinesketch.llm import piece_codec, piece_counts, pieces


@pytest.fixture(scope="module")
def table():
    return pieces.piece_table(pieces.default_model())


def best_score(part: str, table: pieces.PieceTable) -> float:
    """The highest sum of piece scores over all ways to cut ``part``, character by character."""
    scores = {table.text[i]: s for i, s in table.scores.items()}
    best = [0.0]
    for end in range(1, len(part) + 1):
        starts = range(max(0, end - table.longest), end)
        best.append(max(
            best[k] + scores.get(part[k:end], table.unknown if k == end - 1 else float("-inf")) for k in starts
        ))
    return best[-1]


def parts_with(letters: str, sizes: list[int]) -> list[str]:
    draw = random.Random(11)
    return sorted({"".join(draw.choices(letters, k=size)) for size in sizes for _ in range(12)})


def test_ids_have_the_best_score_and_counts_are_their_numbers(table):
    parts = parts_with("aeinrsth\0é漢🙂", [1, 2, 7, 15, 16, 17, 63, 64, 300])
    found = piece_codec.encode_parts(parts, table)
    spelled = set(table.byte_ids)
    for part, ids in zip(parts, found, strict=True):
        assert piece_codec.decode([0, *ids], table)[-len(part):] == part
        if not spelled & set(ids):
            assert sum(table.scores[i] for i in ids) == pytest.approx(best_score(part, table))
    assert piece_counts.count_parts(parts, table) == [len(ids) for ids in found]


def test_slices_do_not_change_long_parts(table, monkeypatch):
    parts = parts_with("aeinrsth", [900, 1000])
    ids, counts = piece_codec.encode_parts(parts, table), piece_counts.count_parts(parts, table)
    monkeypatch.setattr(piece_codec, "_SLICE_CELLS", 50)
    monkeypatch.setattr(piece_counts, "_SLICE_CELLS", 50)
    assert piece_codec.encode_parts(parts, table) == ids
    assert piece_counts.count_parts(parts, table) == counts == [len(i) for i in ids]


def test_parts_that_end_where_others_hold_a_nul_character(table):
    assert piece_counts.count_parts(["a", "a\0", "a\0b"], table) == [len(i) for i in piece_codec.encode_parts(["a", "a\0", "a\0b"], table)]
