"""Passages in which the same words come round again and again.

A run is a stretch of words that repeats with some period at least twice and
can't be made longer.  Few texts have one, so most words are ruled out first:
every word of a run occurs in it twice or more, hence a word that occurs once
in a stretch splits it there.  The pieces are split in the same way until
nothing changes, and only what is left is scanned at every lag.

The scan doesn't compare all words at each lag.  A run of period ``lag`` holds
so many phrases that return after ``lag`` words that looking at every
``lag - PHRASE + 1``-th phrase meets one of them; from there the run is
followed to both ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import text_udf

#: A run has at least this many words.
SHORTEST = 12
PHRASE = SHORTEST // 2
FOUND = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def unsplit_stretches(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and stop of the stretches of ``SHORTEST`` words or more in which every word occurs at least twice."""
    at, stretch = np.arange(len(words)), np.zeros(len(words), np.int64)
    while len(at):
        _, place, seen = np.unique(stretch * len(words) + words[at], return_inverse=True, return_counts=True)
        often = seen[place] > 1
        settled = often.all()
        at = at[often]
        stretch = np.cumsum(np.diff(at, prepend=at[:1]) > 1)
        long = np.bincount(stretch)[stretch] >= SHORTEST if len(at) else often[:0]
        at, stretch = at[long], stretch[long]
        if settled:
            break
    bounds = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    for start, stop in zip(bounds, [*bounds[1:], len(at)]):
        yield int(at[start]), int(at[stop - 1]) + 1


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two arrays have in common from the start."""
    end, done, size = min(len(a), len(b)), 0, 64
    while done < end:
        stop = min(done + size, end)
        differ = a[done:stop] != b[done:stop]
        if differ.any():
            return done + int(differ.argmax())
        done, size = stop, 2 * size
    return end


def lag_scan(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by period."""
    count = len(words) - PHRASE + 1
    phrases = np.zeros(count, np.uint64)
    for k in range(PHRASE):
        phrases = phrases * np.uint64(0x9E3779B97F4A7C15) + words[k:k + count].astype(np.uint64) + np.uint64(1)
        phrases ^= phrases >> np.uint64(29)
    if len(np.unique(phrases)) == count:
        return
    known: list[tuple[int, int, int]] = []
    for lag in range(1, len(words) // 2 + 1):
        step = max(1, lag - PHRASE + 1)
        hits = np.flatnonzero(phrases[:count - lag:step] == phrases[lag::step]) if lag < count else ()
        if not len(hits):
            continue
        # A run whose period divides the lag agrees at this lag too, but it is no other run.
        known = [run for run in known if run[1] > lag]
        passed = 0
        for i in (hits * step).tolist():
            if i < passed:
                continue
            around = next((s + n for s, n, p in known if lag % p == 0 and s <= i and i + lag < s + n), 0)
            if around:
                passed = around - lag
                continue
            passed = i + agreement(words[i:], words[i + lag:])
            start = i - agreement(words[:i][::-1], words[:i + lag][::-1])
            length = passed - start + lag
            if length >= max(SHORTEST, 2 * lag):
                known.append((start, length, lag))
                yield start, length, lag


def periodic_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in a list of words, by start, then period."""
    index: dict[bytes, int] = {}
    numbers = np.array([index.setdefault(word, len(index)) for word in words], np.int64)
    return sorted((start + begin, length, period) for begin, end in unsplit_stretches(numbers)
                  for start, length, period in lag_scan(numbers[begin:end]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run contains after its first period."""
    if not runs:
        return words
    depth = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]


def with_periodic_runs(docs: DataFrame, text: str = "text", into: str = "periodic") -> DataFrame:
    """Add ``into``: the number of words of each text, its runs, and the text with each run cut to one period.

    Words are parted by blanks and line ends, and ``collapsed`` has one space
    between them.  Null, empty and blank texts have no words; every row stays,
    repeated ones included.  A very long text takes about a hundred times its
    words in bytes and time in proportion to them, but for a logarithm.  A
    column already named ``into`` is replaced.
    """
    def found(body: bytes) -> tuple[int, list[dict], bytes]:
        words = body.split()
        runs = periodic_runs(words) if len(words) >= SHORTEST else []
        return (len(words), [dict(zip(("start", "length", "period"), run)) for run in runs],
                b" ".join(collapsed(words, runs)))

    return docs.withColumn(into, text_udf(FOUND, lambda: found)(F.col(text)))
