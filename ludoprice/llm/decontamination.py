"""Search for benchmark passages in documents with Wu-Manber multi-pattern matching.

The alphabet is words, not characters.  A pattern is a window of consecutive
words of a benchmark item.  A table over blocks of two words tells how far the
search may move on: a block that no pattern holds lets it skip nearly a whole
window.  Where the block ends some pattern, the patterns behind it are compared
word by word.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import arrow_type, share_package

WINDOW = 10
#: Items whose windows are searched in one pass; a larger benchmark takes more passes over the texts.
ITEMS_PER_PASS = 50_000
FOUND = "n_words long, n_hit long, spans array<struct<start: int, stop: int>>, items array<string>"

_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The words of a text in UTF-8."""
    return text.translate(_WORD_BYTES).split()


class WuManber:
    """Finds patterns of one length (in words) in a list of words."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]], length: int):
        self.length, self.block = length, min(2, length)
        self.longest_shift = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list] = defaultdict(list)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block:end]
                self.shifts[block] = min(length - end, self.shifts.get(block, self.longest_shift))
            self.buckets[pattern[-self.block:]].append((pattern, items))

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """The end position and the items of every occurrence, from left to right."""
        end, size = self.length, self.block
        shifts, longest = self.shifts, self.longest_shift
        while end <= len(words):
            block = tuple(words[end - size:end])
            shift = shifts.get(block, longest)
            if shift:
                end += shift
                continue
            first = words[end - self.length]
            for pattern, items in self.buckets[block]:
                if pattern[0] == first and pattern == tuple(words[end - self.length:end]):
                    yield end, items
                    break
            end += 1


def compile_windows(items: list[tuple[str, bytes]], window: int) -> list[WuManber]:
    """One searcher per pattern length; an item with fewer words than ``window`` is one shorter pattern."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            by_length[length][tuple(words[start:start + length])].add(item)
    return [WuManber(patterns, length) for length, patterns in by_length.items()]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and adjacent spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def _search_udf(items: list[tuple[str, bytes]], window: int):
    share_package()
    kind = arrow_type(FOUND)

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        searchers = compile_windows(items, window)
        for texts, before in batches:
            rows = []
            for text, earlier in zip(texts.cast(pa.binary()), before):
                words = words_of(text.as_buffer().to_pybytes() if text.is_valid else b"")
                spans, names = [], set()
                if earlier.is_valid:
                    known = earlier.as_py()
                    spans = [(s["start"], s["stop"]) for s in known["spans"]]
                    names.update(known["items"])
                for searcher in searchers:
                    for end, found in searcher.search(words):
                        spans.append((end - searcher.length, end))
                        names |= found
                spans = merged(spans)
                rows.append({"n_words": len(words), "n_hit": sum(b - a for a, b in spans),
                             "spans": [{"start": a, "stop": b} for a, b in spans], "items": sorted(names)})
            yield pa.array(rows, type=kind)

    run.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, f"struct<{FOUND}>").asNondeterministic()


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "found",
                        item: str = "item_id", item_text: str = "text", window: int = WINDOW,
                        items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """Add ``into``: the words of each text, how many lie inside a benchmark window, where, and of which items.

    ``spans`` are word positions, joined where they touch; ``items`` are item
    ids as sorted strings.  Null texts have no words, neither here nor in the
    benchmark; an item without an id is named by the empty string, and items
    that repeat an id count once.  The benchmark passes through the driver in
    blocks of ``items_per_pass`` items, each searched in one pass.  A column
    already named ``into`` is replaced.
    """
    rows = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")), F.encode(item_text, "UTF-8"))
    items = ((name, bytes(body)) for name, body in rows.toLocalIterator() if body is not None)
    found: Column = F.lit(None).cast(f"struct<{FOUND}>")
    out, block = docs.withColumn(into, found), list(islice(items, items_per_pass))
    while True:
        out = out.withColumn(into, _search_udf(block, window)(F.col(text), F.col(into)))
        if not (block := list(islice(items, items_per_pass))):
            return out
