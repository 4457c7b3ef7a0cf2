"""Passages that repeat the same words over and over, found as runs of a text's word sequence.

A run is a stretch of words with a smallest period q (words q apart are equal)
that can't be extended to either side with that period. Every run contains a
Lyndon word of length q that is the longest one starting at its place, under
one of the two orders of the words. So there are three steps:

1. *Lyndon lengths.* The first phase of Baier's suffix sorter groups places by
   what follows them, from the greatest group down. Places of a finished group
   join the place before them, and the length of a place's group is that of
   the longest Lyndon word there. This takes linear time; it is done under the
   order of the words and under the reverse.
2. *Roots.* A Lyndon word that repeats right behind itself is the root of a run.
3. *Extension.* The longest common extensions of the root and its repetition,
   to the left and to the right, give the whole run.

Runs of several periods repeat all their short word sequences, so only the
stretches of a text whose sequences recur in it are searched. That leaves out no run.

Words are maximal sequences of characters other than space and U+0009 to
U+000D; case counts. Null and empty texts have no runs. Repeated rows each get
their own result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.llm.batches import small_batches
from civicpanel.llm.hashing import BYTE_CODES, mix
from civicpanel.llm.shingles import word_hashes

LEAST_LENGTH = 6
LEAST_PERIODS = 4
_PRIMES = (2_147_483_647, 2_147_483_629)


def lyndon_lengths(letters: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place; letters are 0, 1, 2, ...

    Unfinished places form a chain, each with the block of letters up to the
    next one. Places with equal blocks are a group; groups are ordered by
    their blocks. The greatest group is finished first: each series of its
    places is appended to the block before it, whose place moves to a new
    group right above its old one, the higher the longer the series.
    """
    n = len(letters)
    lengths, group = [0] * n, [*letters, -1]  # the last entry stands for both ends of the chain
    before, after = list(range(-1, n)), [*range(1, n + 1), 0]
    members: list[list[int]] = [[] for _ in range(max(letters, default=-1) + 1)]
    for place, letter in enumerate(letters):
        members[letter].append(place)
    size, lower, higher = [1] * len(members), list(range(-1, len(members) - 1)), [*range(1, len(members) + 1)]
    top = len(members) - 1
    while top >= 0:
        series = []
        for place in members[top]:
            if group[place] != top:
                continue
            lengths[place] = size[top]
            left = before[place]
            if group[left] == top:
                continue
            right, times = after[place], 1
            while group[right] == top:
                right, times = after[right], times + 1
            after[left], before[right] = right, left
            if left >= 0:
                series.append((times, left))
        if len(series) > 1:
            series.sort(reverse=True)
        made: dict[tuple[int, int], int] = {}
        for times, place in series:
            old = group[place]
            new = made.get((old, times))
            if new is None:
                new = made[old, times] = len(size)
                size.append(size[old] + times * size[top])
                members.append([])
                lower.append(old)
                higher.append(higher[old])
                lower[higher[old]] = higher[old] = new
            group[place] = new
            members[new].append(place)
        top = lower[top]
    return lengths


class Repetitions:
    """Tells whether stretches of a sequence are equal, by hashes from running sums under two primes."""

    def __init__(self, letters: np.ndarray):
        codes, self.tables = mix(letters.astype(np.uint64) + np.uint64(1)), []
        for prime in _PRIMES:
            powers = np.ones(1, np.int64)
            while len(powers) <= len(letters):
                powers = np.concatenate([powers, powers * (int(powers[-1]) * 1_000_003 % prime) % prime])
            terms = (codes % np.uint64(prime)).astype(np.int64) * powers[:len(letters)] % prime
            self.tables.append((prime, powers, np.concatenate([[0], np.cumsum(terms) % prime])))

    def periodic(self, begins: np.ndarray, ends: np.ndarray, periods: np.ndarray) -> np.ndarray:
        """Whether letters[begin:end] equals the stretch one period later."""
        return np.logical_and.reduce([
            (sums[ends] - sums[begins]) % prime * powers[periods] % prime == (sums[ends + periods] - sums[begins + periods]) % prime
            for prime, powers, sums in self.tables])


def furthest(holds, lengths: np.ndarray) -> np.ndarray:
    """The greatest number up to ``lengths`` for which ``holds``, true at 0 and false beyond some number."""
    low, high = np.zeros_like(lengths), lengths.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        good = holds(middle)
        low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
    return low


def find_runs(letters: np.ndarray, least_length: int, least_periods: int) -> np.ndarray:
    """Rows (start, length, period), in that order, of the runs of a sequence of letters 0, 1, 2, ..."""
    if not len(letters):
        return np.zeros((0, 3), np.int64)
    same, found = Repetitions(letters), []
    for order in (letters, letters.max() - letters):
        period = np.array(lyndon_lengths(order.tolist()), np.int64)
        root = np.arange(len(letters))
        # The first root in a run of n periods is followed by at least n - 2 repetitions.
        repeated = root + (least_periods - 1) * period <= len(letters)
        root, period = root[repeated], period[repeated]
        repeated = same.periodic(root, root + (least_periods - 2) * period, period)
        root, period = root[repeated], period[repeated]
        start = root - furthest(lambda n: same.periodic(root - n, root, period), root)
        end = root + period + furthest(lambda n: same.periodic(root, root + n, period), len(letters) - root - period)
        found.append(np.stack([start, end - start, period], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[runs[:, 1] >= np.maximum(least_length, least_periods * runs[:, 2])]


def recurring_stretches(words: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words inside sequences of ``width`` words that occur twice in their text, and which of them end a stretch."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    sequences = mix(text.astype(np.uint64))
    for i in range(width):
        sequences = mix(sequences + np.roll(words, -i))
    whole = np.flatnonzero(np.arange(len(words)) + width <= starts[1:][text])
    ordered = np.sort(sequences[whole])
    again = whole[np.isin(sequences[whole], ordered[1:][ordered[1:] == ordered[:-1]])]
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + width, -1)
    places = np.flatnonzero(np.cumsum(edges[:-1]))
    last = np.ones(len(places), bool)
    last[:-1] = (places[1:] != places[:-1] + 1) | (text[places[1:]] != text[places[:-1]])
    return places, last


def runs_of_texts(texts: pa.Array, least_length: int, least_periods: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, start, length, period) of all runs, in that order, and the n + 1 offsets of the texts' words."""
    words, starts = word_hashes(texts, codes=BYTE_CODES)
    # A run of L words and period q repeats every sequence of up to L - 2q + 1 words.
    width = min(max(least_length, least_periods * q) - 2 * q + 1 for q in range(1, least_length + 1))
    places, last = recurring_stretches(words, starts, width)
    _, letters = np.unique(words[places], return_inverse=True)
    # A letter of its own after each stretch keeps runs inside it.
    ends = np.flatnonzero(last) + 1
    letters = np.insert(letters, ends, letters.max(initial=-1) + 1 + np.arange(len(ends)))
    places = np.insert(places, ends, -1)
    runs = find_runs(letters, least_length, least_periods)
    first = places[runs[:, 0]]
    text = np.searchsorted(starts, first, "right") - 1
    return np.column_stack([text, first - starts[text], runs[:, 1:]]), starts


def without_repetitions(text: bytes, runs: np.ndarray) -> bytes:
    """The words joined by spaces, less those that a run (start, length, period) repeats after its first period."""
    words = text.split()
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, least_length: int = LEAST_LENGTH, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, runs and collapsed.

    ``docs`` needs doc_id and text; further columns are ignored. runs holds
    (start, length, period) of the runs of at least ``least_length`` words and
    ``least_periods`` (2 or more) periods, by start and then period; start counts words
    from 0. collapsed is the text with one period left of each run.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    runs_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column("text").fill_null("")
            runs, starts = runs_of_texts(texts, least_length, least_periods)
            runs = runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]
            offsets = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
            collapsed = [without_repetitions(text, runs[offsets[i]:offsets[i + 1], 1:])
                         for i, text in enumerate(texts.cast(pa.binary()).to_pylist())]
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(np.diff(starts)),
                pa.ListArray.from_arrays(offsets.astype(np.int32), pa.StructArray.from_arrays(
                    [np.ascontiguousarray(runs[:, i]) for i in (1, 2, 3)], fields=list(runs_type))),
                pa.array(collapsed, pa.binary()).cast(pa.string()),
            ], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {id_type}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Number, longest run and digests of every document's runs.

    Columns: doc_id, n_runs; start, length, period and exponent_milli (1000
    times length by period, rounded down) of the longest run, null without
    one (ties: the smallest start, then period); runs_sha256 of all runs as
    lines ``start,length,period``; collapsed_sha256 of the collapsed text.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
