"""Runs of repeating words, found through a grammar that compresses the text.

A run is a stretch of words that repeats with a period at least four times.
All pairs of neighbours in it occur three times or more, so text around rarer
pairs is set aside first.  The rest is compressed by pair replacement: again
and again, the pairs that occur most often become one symbol each, until every
stretch is a single symbol.  Every run lies in some symbol across the place
where its two halves meet, so each symbol is searched there once, at its first
occurrence, and what is found is carried over to all of its occurrences.  Runs
cut off at the edge of a symbol lie within one found at a larger symbol.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.common import text_slices

REPEATS = 4
LEAST_WORDS = 6
FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
PRIMES = (2147483647, 2147483629)


def first_of_each(*keys: np.ndarray) -> np.ndarray:
    """Row numbers, sorted by ``keys``, of the first row for each value of all keys but the last."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order[1:]] != k[order[:-1]] for k in keys[:-1]], axis=0)
    return order[new]


def up_to_each(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every count n its row number n times, and beside it 0 to n - 1."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)


class EqualParts:
    """Compares stretches of ``words`` by polynomial hashes under two primes."""

    def __init__(self, words: np.ndarray, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.words, self.powers, self.sums = words, [], []
        for prime in PRIMES:
            values, base = rng.integers(1, prime, int(words.max(initial=0)) + 1), int(rng.integers(2, prime))
            powers = np.ones(1, np.int64)
            while len(powers) <= len(words):
                powers = np.concatenate((powers, powers * (int(powers[-1]) * base % prime) % prime))
            sums = np.cumsum(np.concatenate(([0], values[words] * powers[:len(words)] % prime))) % prime
            self.powers.append(powers)
            self.sums.append(sums)

    def same(self, start: np.ndarray, period: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``start`` recur ``period`` words later."""
        equal = np.ones(len(start), bool)
        for prime, powers, sums in zip(PRIMES, self.powers, self.sums):
            here = (sums[start + length] - sums[start]) % prime
            there = (sums[start + period + length] - sums[start + period]) % prime
            equal &= here * powers[period] % prime == there
        return equal

    def reach(self, start: np.ndarray, period: np.ndarray, most: np.ndarray, backwards: bool) -> np.ndarray:
        """The greatest length up to ``most``, before or after ``start``, that recurs a period later."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = self.same(start - middle if backwards else start, period, middle)
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


def runs_across(text: EqualParts, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Runs around ``middle`` within each stretch from ``start`` to ``end``: stretch number, start, end, period.

    Two periods of such a run lie on one side of the middle, so a period is
    followed up where the words next to the middle, on either side, recur a period on.
    """
    rows, period = up_to_each((end - start) // REPEATS)
    period += 1
    tried = []
    for anchor in (middle[rows], middle[rows] - 2 * period):
        fits = np.flatnonzero((anchor >= start[rows]) & (anchor + 2 * period <= end[rows]))
        for inside in (0, period - 1):
            place = (anchor + inside)[fits]
            fits = fits[text.words[place] == text.words[place + period[fits]]]
        tried.append((fits, anchor[fits]))
    chosen, anchor = (np.concatenate(part) for part in zip(*tried))
    rows, period = rows[chosen], period[chosen]
    left = anchor - text.reach(anchor, period, anchor - start[rows], backwards=True)
    right = anchor + period + text.reach(anchor, period, end[rows] - period - anchor, backwards=False)
    whole = (right >= anchor + 2 * period) & (right - left >= REPEATS * period)
    found = [part[whole] for part in (rows, left, right, period)]
    smallest = first_of_each(*found)
    return [part[smallest] for part in found]


def runs_in_stretches(words: np.ndarray, linked: np.ndarray) -> list[np.ndarray]:
    """Start, end and period of all runs; ``linked`` tells whether a word's stretch goes on after it."""
    text = EqualParts(words)
    symbol, names = np.unique(words, return_inverse=True)[1], int(words.max(initial=0)) + 1
    start, end = np.arange(len(words)), np.arange(1, len(words) + 1)
    found = []
    while linked.any():
        pairs = np.flatnonzero(linked)
        kinds, kind, count = np.unique(symbol[pairs] * names + symbol[pairs + 1], return_inverse=True, return_counts=True)
        mixed = (kinds.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        rank = np.empty(len(kinds), np.int64)
        rank[np.lexsort((mixed ^ mixed >> np.uint64(29), np.frexp(count)[1]))] = np.arange(1, len(kinds) + 1)
        value = np.zeros(len(symbol) + 2, np.int64)
        value[pairs + 1] = rank[kind]
        best = np.flatnonzero(linked & (value[1:-1] >= value[:-2]) & (value[1:-1] >= value[2:]))
        first = np.maximum.accumulate(np.where(np.diff(best, prepend=-2) > 1, np.arange(len(best)), 0))
        taken = best[(np.arange(len(best)) - first) % 2 == 0]

        _, example, rule = np.unique(value[taken + 1], return_index=True, return_inverse=True)
        shown = taken[example]
        rules, left, right, period = runs_across(text, start[shown], end[shown], end[shown + 1])
        uses, by_rule = np.bincount(rule, minlength=len(shown)), np.argsort(rule, kind="stable")
        run, use = up_to_each(uses[rules])
        place = by_rule[(np.cumsum(uses) - uses)[rules[run]] + use]
        moved = start[taken[place]] - start[shown[rules[run]]]
        found.append((left[run] + moved, right[run] + moved, period[run]))

        symbol[taken], end[taken], linked[taken] = names + rule, end[taken + 1], linked[taken + 1]
        names += len(shown)
        kept = np.ones(len(symbol), bool)
        kept[taken + 1] = False
        symbol, start, end, linked = symbol[kept], start[kept], end[kept], linked[kept]
    return widest([np.concatenate(part) for part in zip(*found)]) if found else [np.zeros(0, np.int64)] * 3


def widest(runs: list[np.ndarray]) -> list[np.ndarray]:
    """The runs that lie in no other of the same period, each with its smallest period, by start and period."""
    start, end, period = runs
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(end + period * (int(end.max(initial=0)) + 1))
    new = np.ones(len(start), bool)
    new[1:] = reach[1:] > reach[:-1]
    new &= end - start >= LEAST_WORDS
    start, end, period = start[new], end[new], period[new]
    smallest = first_of_each(start, end, period)
    smallest = smallest[np.lexsort((period[smallest], start[smallest]))]
    return [start[smallest], end[smallest], period[smallest]]


def find_runs(words: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Start, end and period of the runs in texts whose word numbers lie one after the other in ``words``."""
    document = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    pairs = np.flatnonzero(document[1:] == document[:-1])
    names = int(words.max(initial=0)) + 1
    own = document * names + words
    _, kind, count = np.unique(own[pairs] * names + words[pairs + 1], return_inverse=True, return_counts=True)
    linked = np.zeros(len(words), bool)
    linked[pairs] = count[kind] >= REPEATS - 1
    starts = np.flatnonzero(np.concatenate(([True], ~linked[:-1]))[:len(words)])
    lengths = np.diff(starts, append=len(words))
    kept = np.flatnonzero(np.repeat(lengths >= LEAST_WORDS, lengths))
    start, end, period = runs_in_stretches(np.unique(own[kept], return_inverse=True)[1], linked[kept])
    return [kept[start], kept[end - 1] + 1, period] if len(start) else [start, end, period]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts one after the other, and where each text's words start."""
    lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words, bounds = lists.flatten(), np.asarray(lists.offsets)
    full = pc.not_equal(pc.binary_length(words), 0)
    before = np.concatenate(([0], np.cumsum(full.to_numpy(zero_copy_only=False))))
    return words.filter(full), before[bounds - bounds[0]]


def collapse(texts: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Runs of every text, and the texts with one period left of each run."""
    for rows, _, _ in text_slices(texts):
        words, bounds = split_words(texts[rows])
        numbers = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        start, end, period = find_runs(numbers, bounds)
        depth = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
        kept = np.cumsum(depth)[:len(words)] == 0
        left = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(kept)))[bounds].astype(np.int32), words.filter(pa.array(kept)))
        owner = np.searchsorted(start, bounds)
        first = bounds[np.searchsorted(bounds, start, "right") - 1]
        runs = pa.StructArray.from_arrays([pa.array(p, pa.int64()) for p in (start - first, end - start, period)],
                                          ["start", "length", "period"])
        yield pa.ListArray.from_arrays(owner.astype(np.int32), runs), pc.binary_join(left, " ")


def found_runs(texts: pa.Array) -> pa.Array:
    """:func:`collapse` as one struct column."""
    parts = list(collapse(texts))
    columns = [pa.concat_arrays([p[i] for p in parts]) for i in range(2)] if parts else [
        pa.array([], pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))), pa.array([], pa.string())]
    return pa.StructArray.from_arrays(columns, ["runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the id, its ``runs`` by start and period, and the ``collapsed`` text.

    Words are separated by ASCII white space and numbered from 0.  A run holds
    six words or more and its smallest period at least four times, and no
    neighbouring word continues it.  The collapsed text keeps the words outside runs and the
    first period of each run, with single spaces.  A null text counts as
    empty: no runs and an empty collapsed text.  Rows are kept as often as
    they occur, whatever their id, and other columns are left out.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    found = docs.select(id_column, F.arrow_udf(found_runs, FOUND)(text).alias("found"))
    return found.select(id_column, "found.runs", "found.collapsed")


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one and digests of all runs and of the collapsed text, for every document."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("less"), r.start.alias("start"), r.period.alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = periodic_runs(docs).withColumn("longest", longest)
    length, period = -F.col("longest.less"), F.col("longest.period")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
                        length.alias("length"), period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
