"""Log-probability of texts by logistic mixing of hashed-context bit predictors.

A text is coded word by word: the bytes of the word, bit by bit, and a space; the empty word
ends the text. For each bit, several contexts (the last one, two and three bytes of the word,
and all of it so far) are hashed to counts of zeros and ones seen there in the training texts.
All but the first also hold the kind of text, such as its language, as the words before tell it.
Their log-odds are mixed with weights that a gate picks by how much the two longest contexts saw.
The weights are learned online, step by step over words whose own occurrence is taken out of
the counts, and a last table corrects the mixed probability where it proved wrong.

Contexts end at word limits, so a distinct word has one probability per kind of text, and the
corpus is reduced to distinct words first. Nothing about them is capped. The last bytes can take
few values, whatever the corpus, and their counts travel as one table. Whole word beginnings grow
with the corpus: words are cut into alphabetical ranges, each of which counts its own beginnings,
and only those that reach over the border of a range are added up between them. Every range
learns weights over all its words, and the ranges' weights are averaged. Texts are scored by
joining their words back; the most frequent ones travel as a small table, so none is a join key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesketch.llm.text import folded_words, word_hashes
from cinesketch.sources.storage import save_step

#: Cells for the contexts of one, two and three bytes, as powers of two.
LETTER_BITS = (17, 19, 20)
CONTEXTS = len(LETTER_BITS) + 1
CELLS = sum(1 << b for b in LETTER_BITS)
#: Bytes of distinct words in one alphabetical range.
RANGE_BYTES = 600_000
#: Counts travel in blocks of so many table cells.
_BLOCK = 1 << 15
_MIX, _BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0x100000001B3)
_GATES = 12 * 4
_BINS = 24
_FIRST_WEIGHTS = np.array([0.0, 0.1, 0.2, 0.7])
#: Distinct words that travel as a table, and the frequent words that tell kinds of text apart.
FREQUENT_WORDS, CUE_WORDS = 100_000, 20_000


@dataclass(frozen=True)
class KindCues:
    """Sorted word hashes and how much each word speaks for every kind against the first.

    Evidence is a log-likelihood ratio in thousandths; a last row of zeros serves all other words.
    """

    keys: np.ndarray
    evidence: np.ndarray

    @property
    def kinds(self) -> int:
        return self.evidence.shape[1]

    def before(self, hashes: np.ndarray) -> np.ndarray:
        """The likeliest kind before each word of a text, from the words ahead of it; 0 without evidence."""
        if not len(self.keys):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        at[self.keys[at] != hashes] = -1
        best, kinds = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        for kind in range(1, self.evidence.shape[1]):
            ahead = np.cumsum(self.evidence[at, kind])
            ahead = np.concatenate([[0], ahead[:-1]])
            kinds[ahead > best] = kind
            np.maximum(best, ahead, out=best)
        return kinds


def word_starts(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of ``words`` with closing spaces, each one's place and a hash of the word before it, and word sizes."""
    data = np.frombuffer(b"".join(w + b" " for w in words), np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = np.arange(len(data)) - starts
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(int(sizes.max()), _BASE, np.uint64)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * powers[place])])
    return data, place, (sums[:-1] - sums[starts]) ^ place.astype(np.uint64) << np.uint64(56), sizes


@dataclass(frozen=True)
class Letters:
    """The distinct letters that follow distinct word beginnings in texts of one kind.

    A letter's probability depends on nothing else, so words that start alike share the work.
    """

    data: np.ndarray
    #: Hashes of the last one, two and three bytes and of the whole beginning, and the beginning's hash without the kind.
    keys: np.ndarray
    start: np.ndarray
    #: How often the letter occurs, and how often in words that occur more than once.
    repeat: np.ndarray
    counted: np.ndarray
    #: The first byte of all words that is this letter, the letter of every byte, and the sizes of the words.
    first: np.ndarray
    at: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, words: list[bytes], kinds: np.ndarray, times: np.ndarray, apart: bool = False) -> Letters:
        """The letters of ``words`` in texts of ``kinds``, each occurring ``times``.

        With ``apart``, those of words that occur once are kept apart from the same letters of other words.
        """
        data, place, start, sizes = word_starts(words)
        kind, repeat = np.repeat(kinds.astype(np.uint64), sizes) * _BASE << np.uint64(20), np.repeat(times.astype(float), sizes)
        counted = np.where(repeat > 1, repeat, 0)
        same = ((start ^ kind) * _MIX + data) * _BASE + (counted > 0 if apart else np.uint64(0))
        at, found = pd.factorize(same)
        first = np.empty(len(found), np.int64)
        first[at[::-1]] = np.arange(len(data))[::-1]
        last = [np.where(place[first] >= k, data[first - k], 0).astype(np.uint64) for k in (1, 2, 3)]
        contexts = [last[0], last[0] | last[1] << np.uint64(8), last[0] | last[1] << np.uint64(8) | last[2] << np.uint64(16), start[first]]
        contexts[1:] = [c ^ kind[first] for c in contexts[1:]]
        keys = np.stack([(c * np.uint64(CONTEXTS) + np.uint64(k) + np.uint64(1)) * _MIX for k, c in enumerate(contexts)])
        keys ^= keys >> np.uint64(29)
        sums = [np.bincount(at, n, len(found)) for n in (repeat, counted)]
        return cls(data[first], keys, start[first], *sums, first, at, sizes)

    def bits(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each of 8 bit places: a table cell for every short context, a key for the word so far, and the bits."""
        shifts = np.array([[64 - b] for b in LETTER_BITS], np.uint64)
        firsts = np.cumsum([0, *(1 << b for b in LETTER_BITS[:-1])])[:, None]
        seen = np.ones(len(self.data), np.uint64)
        for k in range(8):
            bits = (self.data >> np.uint8(7 - k)) & np.uint8(1)
            mixed = (self.keys + seen) * _MIX
            yield (mixed[:-1] >> shifts).astype(np.int64) + firsts, mixed[-1], bits
            seen = seen * np.uint64(2) + bits


def count_letters(words: list[bytes], kinds: np.ndarray, times: np.ndarray, table: np.ndarray) -> None:
    """Add the bits of ``words`` in texts of ``kinds``, each occurring ``times``, to the short contexts' ``table`` (cell, bit)."""
    letters, first = Letters.of(words, kinds, times), 0
    every = [(cells * 2 + bits) for cells, _, bits in letters.bits()]
    for context, size in enumerate(2 << b for b in LETTER_BITS):
        places = np.concatenate([e[context] for e in every]) - first
        table.reshape(-1)[first : first + size] += np.bincount(places, np.tile(letters.repeat, 8), size)
        first += size


def count_starts(keys: np.ndarray, bits: np.ndarray, counted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, their counts of zeros and ones, and where each key of ``keys`` went.

    A word seen once would be known from itself alone, so ``counted`` leaves it out.
    """
    at, found = pd.factorize(keys)
    return found, np.bincount(at * 2 + bits, counted, 2 * len(found)).reshape(-1, 2), at


def gate_of(counts: np.ndarray) -> np.ndarray:
    """Which weights apply, from the total counts of the third and the longest context."""
    third, longest = np.log2(1 + counts)
    return np.minimum(longest, 11).astype(np.int64) * 4 + np.minimum(third / 3, 3).astype(np.int64)


def log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Evidence for a one; none without counts."""
    return np.log((ones + np.float32(0.4)) / (zeros + np.float32(0.4)))


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


@dataclass(frozen=True)
class Counts:
    """Counts by cell of the short contexts, and those of word beginnings that several ranges share, by sorted key."""

    letters: np.ndarray
    keys: np.ndarray
    shared: np.ndarray

    def inputs(self, letters: Letters, leave_out: bool = False) -> Iterator[tuple]:
        """For each of 8 bit places: evidence (context, letter), gates and bits of all letters of one range.

        With ``leave_out``, a word does not see one occurrence of its own.
        """
        every = np.arange(len(letters.data))
        for cells, keys, bits in letters.bits():
            found, starts, at = count_starts(keys, bits, letters.counted)
            if len(self.keys):
                place = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
                hit = self.keys[place] == found
                starts[hit] = self.shared[place[hit]]
            counts = np.concatenate([self.letters[cells], starts.astype(np.float32)[at][None]])
            if leave_out:
                counts[:-1, every, bits] -= 1
                counts[-1, every, bits] -= letters.counted > 0
                np.maximum(counts, 0, out=counts)
            yield log_odds(counts[..., 0], counts[..., 1]), gate_of(counts[-2:, :, 0] + counts[-2:, :, 1]), bits


@dataclass(frozen=True)
class Mixing:
    """Weights by gate and context, and corrected chances by gate and bin."""

    weights: np.ndarray
    corrected: np.ndarray

    def word_scores(self, counts: Counts, words: list[bytes], kinds: np.ndarray, times: np.ndarray) -> np.ndarray:
        """log10 probability of each word of a range with its closing space, in a text of the given kind."""
        letters, total = Letters.of(words, kinds, times), 0.0
        for inputs, gates, bits in counts.inputs(letters):
            mixed = np.einsum("ij,ji->j", inputs, self.weights[gates])
            one = 0.5 * (_chance(mixed) + self.corrected[gates, _bin(mixed)])
            total = total + np.log10(np.where(bits == 1, one, 1 - one))
        return np.add.reduceat(total[letters.at], np.cumsum(letters.sizes) - letters.sizes)


def _bin(mixed: np.ndarray) -> np.ndarray:
    return np.clip((mixed + 12) * (_BINS / 24), 0, _BINS - 1).astype(np.int64)


def learn_mixing(
    counts: Counts, words: list[bytes], kinds: np.ndarray, times: np.ndarray, step: int = 4000, rate: float = 0.05,
) -> np.ndarray:
    """Learn online over the words of one range, each left out of its own counts and weighing as often as it occurs.

    Steps are scaled by the gradients so far. Returns, for every gate, how often it was used, its
    weights times that, and the ones and tries in every bin; such rows can be added up.
    """
    weights, gradients = np.tile(_FIRST_WEIGHTS, (_GATES, 1)), np.full((_GATES, CONTEXTS), 1e-9)
    used, right, tries = np.zeros(_GATES), np.zeros(_GATES * _BINS), np.zeros(_GATES * _BINS)
    letters = Letters.of(words, kinds, times, apart=True)
    every, repeat = list(counts.inputs(letters, leave_out=True)), letters.repeat
    order = np.argsort(np.repeat(word_hashes(words), letters.sizes)[letters.first], kind="stable")
    for start in range(0, len(order), step):
        some = order[start : start + step]
        for inputs, gates, bits in every:
            x, gate, bit, times_seen = inputs[:, some], gates[some], bits[some], repeat[some]
            mixed = np.einsum("ij,ji->j", x, weights[gate])
            error = times_seen * (bit - _chance(mixed))
            moves = np.stack([np.bincount(gate, error * row, _GATES) for row in x], axis=1)
            gradients += moves**2
            weights += rate * moves / np.sqrt(gradients)
            used += np.bincount(gate, times_seen, _GATES)
            at = gate * _BINS + _bin(mixed)
            right += np.bincount(at, times_seen * bit, _GATES * _BINS)
            tries += np.bincount(at, times_seen, _GATES * _BINS)
    return np.column_stack([used, weights * used[:, None], right.reshape(_GATES, -1), tries.reshape(_GATES, -1)])


def mixing_of(sums: np.ndarray) -> Mixing:
    """The mean weights and corrected chances from added-up results of :func:`learn_mixing`."""
    used, weights = sums[:, :1], sums[:, 1 : 1 + CONTEXTS]
    right, tries = sums[:, 1 + CONTEXTS : -_BINS], sums[:, -_BINS:]
    middle = _chance((np.arange(_BINS) + 0.5) * (24 / _BINS) - 12)
    corrected = np.clip((right + 4 * middle) / (tries + 4), 1e-6, 1 - 1e-6)
    return Mixing(np.where(used > 0, weights / np.maximum(used, 1), _FIRST_WEIGHTS), corrected)


def _kind_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Word counts of each batch by kind of text."""
    for batch in batches:
        for kind, texts in batch.groupby("kind")["text"]:
            found = Counter()
            for text in texts:
                found.update(folded_words(text))
            yield pd.DataFrame({"key": word_hashes(list(found)).view(np.int64), "kind": kind, "n": list(found.values())})


def fit_cues(rows: DataFrame, sample: int = 1000) -> KindCues:
    """Learn what tells the kinds of text apart, from up to ``sample`` texts of each.

    ``rows`` has doc_id, text and kind, which takes few values, such as languages; rows without
    kind teach nothing.
    """
    named = rows.where("kind is not null")
    common = named.groupBy("kind").count().orderBy(F.desc("count"), "kind").select("kind").toPandas()["kind"].tolist()
    if len(common) < 2:
        return KindCues(np.empty(0, np.uint64), np.zeros((1, 1), np.int64))
    order = Window.partitionBy("kind").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = named.select("doc_id", "kind").withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= sample)
    number = (F.array_position(F.lit(common), F.col("kind")) - 1).cast("int")
    texts = named.join(chosen.select("doc_id", "kind").distinct(), ["doc_id", "kind"]).select("text", number.alias("kind"))
    per_kind = [F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)) for k in range(len(common))]
    top = (
        texts.mapInPandas(_kind_batches, "key long, kind int, n long").groupBy("key")
        .agg(F.array(*per_kind).alias("counts"), F.sum("n").alias("n")).orderBy(F.desc("n"), "key").limit(CUE_WORDS).toPandas()
    )
    keys = top["key"].to_numpy(np.int64).view(np.uint64)
    counts = np.array(top["counts"].tolist(), float).reshape(-1, len(common)) + 0.5
    order = keys.argsort()
    evidence = np.log(counts / counts.sum(axis=0))[order]
    evidence = np.rint(1000 * (evidence - evidence[:, :1])).astype(np.int64)
    return KindCues(keys[order], np.vstack([evidence, np.zeros_like(evidence[:1])]))


def _word_batches(cues: Broadcast):
    """Distinct words by kind in each batch with their number in training texts; the empty word ends a text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen, learned = [[Counter() for _ in range(cues.value.kinds)] for _ in range(2)]
            for text, held_out in zip(batch["text"], batch["held_out"], strict=True):
                words = [*folded_words(text), b""]
                kinds = cues.value.before(word_hashes(words))
                starts = [0, *(np.flatnonzero(np.diff(kinds)) + 1).tolist(), len(words)]
                for start, end in pairwise(starts):
                    (seen if held_out else learned)[kinds[start]].update(words[start:end])
            for kind in range(cues.value.kinds):
                known = learned[kind]
                words = [*known, *(seen[kind].keys() - known.keys())]
                yield pd.DataFrame({
                    "key": word_hashes(words).view(np.int64), "word": words, "kind": kind, "n": [known[w] for w in words],
                })

    return run


def _letter_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    table = np.zeros((CELLS, 2), np.float32)
    for batch in batches:
        if len(batch):
            count_letters(batch["word"].tolist(), batch["kind"].to_numpy(), batch["n"].to_numpy(), table)
    blocks = table.reshape(-1, _BLOCK * 2)
    used = np.flatnonzero(blocks.any(axis=1))
    yield pd.DataFrame({"block": used, "counts": [blocks[k].tobytes() for k in used]})


def _summed(block: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(c, np.float32).astype(float) for c in block["counts"])
    return pd.DataFrame({"block": block["block"].iloc[:1], "counts": [total.astype(np.float32).tobytes()]})


def letter_table(words: DataFrame) -> np.ndarray:
    """Counts of the short contexts over all ``words`` (word, by_kind); the table has a fixed size."""
    known = words.select("word", F.posexplode("by_kind").alias("kind", "n")).where("n > 0")
    tasks = int(min(1000, max(1, known.count() // 1_000_000)))
    counted = known.repartition(tasks).mapInPandas(_letter_batches, "block int, counts binary")
    blocks = counted.groupBy("block").applyInPandas(_summed, "block int, counts binary").toPandas()
    table = np.zeros(CELLS * 2, np.float32).reshape(-1, _BLOCK * 2)
    for block, counts in zip(blocks["block"], blocks["counts"], strict=True):
        table[block] = np.frombuffer(counts, np.float32)
    return table.reshape(-1, 2)


def _used_words(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, list[bytes], np.ndarray]:
    """Row, kind, word and number in training texts for every kind of text that a word of the group occurs in."""
    times = np.array(group["by_kind"].tolist(), float)
    rows, kinds = np.nonzero(~np.isnan(times))
    return rows, kinds, group["word"].iloc[rows].tolist(), times[rows, kinds]


def border_starts(borders: list[tuple[int, bytes, bytes]]) -> dict[int, np.ndarray]:
    """For each range (number, first and last word, in order): hashes of the word beginnings it shares with a neighbour."""
    shared = {number: [] for number, _, _ in borders}
    for (one, _, last), (two, first, _) in pairwise(borders):
        common = len(commonprefix([last, first]))
        starts = word_starts([last])[2][: common + 1]
        shared[one].append(starts)
        shared[two].append(starts)
    return {number: np.unique(np.concatenate(s)) for number, s in shared.items() if s}


def shared_counts(ranges: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and counts of word beginnings that reach over the border of a range (part, word, by_kind).

    There are as many as borders times the letters in common there, so few words' worth of each range.
    """
    borders = ranges.groupBy("part").agg(F.min("word").alias("first"), F.max("word").alias("last")).orderBy("part").collect()
    starts = border_starts([(r["part"], bytes(r["first"]), bytes(r["last"])) for r in borders])
    if not starts:
        return np.empty(0, np.uint64), np.empty((0, 2))
    sent = ranges.sparkSession.sparkContext.broadcast(starts)

    def counted(group: pd.DataFrame) -> pd.DataFrame:
        _, kinds, words, times = _used_words(group)
        letters = Letters.of(words, kinds, times)
        inside = np.isin(letters.start, sent.value[int(group["part"].iloc[0])])
        found = [count_starts(keys[inside], bits[inside], letters.counted[inside])[:2] for _, keys, bits in letters.bits()]
        keys, counts = (np.concatenate(column) for column in zip(*found, strict=True))
        return pd.DataFrame({"key": keys.view(np.int64), "zeros": counts[:, 0], "ones": counts[:, 1]})

    sums = ranges.groupBy("part").applyInPandas(counted, "key long, zeros double, ones double").groupBy("key").agg(
        F.count(F.lit(1)).alias("parts"), F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")
    ).where("parts > 1").toPandas()
    keys = sums["key"].to_numpy(np.int64).view(np.uint64)
    order = keys.argsort()
    return keys[order], sums[["zeros", "ones"]].to_numpy(float)[order]


def train_mixing(ranges: DataFrame, counts: Broadcast) -> Mixing:
    """Learn in every range over all its words, and average."""

    def learned(group: pd.DataFrame) -> pd.DataFrame:
        _, kinds, words, times = _used_words(group)
        some = np.flatnonzero(times > 0)
        if not len(some):
            return pd.DataFrame({"place": [], "value": []})
        sums = learn_mixing(counts.value, [words[k] for k in some], kinds[some], times[some]).ravel()
        return pd.DataFrame({"place": np.flatnonzero(sums), "value": sums[sums != 0]})

    found = ranges.groupBy("part").applyInPandas(learned, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    sums = np.zeros(_GATES * (1 + CONTEXTS + 2 * _BINS))
    sums[found["place"].to_numpy(int)] = found["value"]
    return mixing_of(sums.reshape(_GATES, -1))


def score_texts(docs: DataFrame, held_out: Column, kind: Column | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its log10 probability and that of a word-count baseline.

    The model learns from rows where ``held_out`` is not true and scores all. Adds held_out,
    n_tokens (words and one end), n_known (those seen in training), train_tokens, base_score
    (add-one smoothed word frequencies), score, and bits_per_byte of the text. A null text is
    empty: one end. Repeated rows are each learned from and scored. Without training rows
    every bit is a coin toss. ``kind`` says what sort of text a training row is, such as its
    language; a scored row's own is never looked at.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("text").cast("string").alias("text"), (F.lit(None) if kind is None else kind).cast("string").alias("kind"),
    )
    cues = spark.sparkContext.broadcast(fit_cues(rows.where("not held_out")))
    per_kind = [F.sum(F.when(F.col("kind") == k, F.col("n"))) for k in range(cues.value.kinds)]
    words = save_step(
        rows.select("text", "held_out").mapInPandas(_word_batches(cues), "key long, word binary, kind int, n long")
        .groupBy("key", "word").agg(F.sum("n").alias("n"), F.array(*per_kind).alias("by_kind")),
        "words",
    )
    size = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count_if(F.col("n") > 0).alias("distinct"),
        F.coalesce(F.sum(F.length("word") + 1), F.lit(0)).alias("bytes"),
    ).first()
    ranges = save_step(
        words.repartitionByRange(1 + size["bytes"] // RANGE_BYTES, "word").withColumn("part", F.spark_partition_id()), "word-ranges"
    )
    counts = spark.sparkContext.broadcast(Counts(letter_table(words), *shared_counts(ranges)))
    mixing = spark.sparkContext.broadcast(train_mixing(ranges, counts))

    def word_values(group: pd.DataFrame) -> pd.DataFrame:
        scores = np.full((len(group), cues.value.kinds), np.nan)
        rows, kinds, found, times = _used_words(group)
        scores[rows, kinds] = mixing.value.word_scores(counts.value, found, kinds, times)
        return pd.DataFrame({"key": group["key"], "n": group["n"], "scores": list(scores)})

    valued = save_step(ranges.groupBy("part").applyInPandas(word_values, "key long, n long, scores array<double>"), "word-scores").withColumn(
        "base", F.log10((F.col("n") + 1) / F.lit(float(size["tokens"] + size["distinct"] + 1)))
    )
    top = valued.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).toPandas()
    top["key"] = top["key"].to_numpy(np.int64).view(np.uint64)
    top = top.sort_values("key")
    scores = np.array(top["scores"].tolist(), float).reshape(-1, cues.value.kinds)
    frequent = spark.sparkContext.broadcast(
        (top["key"].to_numpy(), np.column_stack([top["n"] > 0, top["base"]]).astype(float), scores)
    )

    def first_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, values, scores = frequent.value
        for batch in batches:
            out = []
            for text in batch["text"]:
                found = word_hashes([*folded_words(text), b""])
                kinds = cues.value.before(found)
                at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                hit = keys[at] == found
                known, base = values[at[hit]].sum(axis=0)
                size = len((text or "").encode("utf-8", "surrogatepass"))
                score = scores[at[hit], kinds[hit]].sum()
                out.append((len(found), int(known), base, score, size, found[~hit].view(np.int64), kinds[~hit]))
            sums = pd.DataFrame(out, columns=["n_tokens", "n_known", "base_score", "score", "n_bytes", "key", "kind"])
            yield pd.concat([batch[["doc_id", "held_out"]].reset_index(drop=True), sums], axis=1)

    started = save_step(
        rows.select("doc_id", "held_out", "text").mapInPandas(
            first_sums,
            "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, n_bytes long,"
            " key array<long>, kind array<int>",
        ).withColumn("row", F.monotonically_increasing_id()),
        "text-sums",
    )
    rare = (
        started.select("row", F.inline(F.arrays_zip("key", "kind"))).join(valued, "key").groupBy("row")
        .agg(F.count_if(F.col("n") > 0).alias("known"), F.sum("base").alias("base"), F.sum(F.get("scores", "kind")).alias("more"))
    )
    score = F.col("score") + F.coalesce("more", F.lit(0.0))
    return started.drop("key", "kind").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(size["tokens"]).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("base", F.lit(0.0))).alias("base_score"),
        score.alias("score"),
        F.when(F.col("n_bytes") > 0, -score / float(np.log10(2)) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of all but a seventh, chosen by id, and their languages."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), held_out, F.col("lang"))
