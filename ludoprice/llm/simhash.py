"""Near-duplicate detection by SimHash fingerprints, compared in bit slices.

A text's fingerprint has 64 bits; texts that share most of their shingles
differ in few of them.  Fingerprints within ``RADIUS`` bits are linked, and a
group is whatever links connect.

To find the links, fingerprints are dealt into buckets that agree in half of
the bits, in so many ways that any two within the radius meet.  Inside a bucket
bit ``b`` of all members is one long integer, a *plane*.  One fingerprint is
compared with all members at once by adding the planes in which they differ
into carry-save counters, one bit position per member; once every member has
overflowed, the rest of the planes are left unread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import share_package, text_udf, unused, written
from .components import components

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
#: A bucket with more fingerprints is dealt again by half of its remaining bits, which leaves at most 2 ** 16.
BUCKET = 4096


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: bit b is set where more than half of its shingles' hashes have it set.

    Shingles are runs of ``words`` words with A-Z lower-cased, counted as often
    as they occur; a shorter text is one shingle, and a text without words has
    fingerprint zero.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    width = min(words, len(parts))
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(width))))
    count = len(parts) - width + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", count)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(count, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near(planes: dict[int, int], members: int, value: int, radius: int) -> int:
    """The members (a bitmask) whose fingerprints differ from ``value`` in at most ``radius`` of the planes' bits."""
    width = radius.bit_length()
    # Counters start so high that the difference after the last one allowed overflows.
    start = (1 << width) - 1 - radius
    counters = [members if start >> j & 1 else 0 for j in range(width)]
    within = members
    for bit, plane in planes.items():
        carry = (plane ^ members if value >> bit & 1 else plane) & within
        for j in range(width):
            counters[j], carry = counters[j] ^ carry, counters[j] & carry
        within &= ~carry
        if not within:
            break
    return within


def links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """For each group that steps of at most ``radius`` bits connect, pairs of one member with each of the others."""
    varying = 0
    for value in values:
        varying |= value ^ values[0]
    bits = [b for b in range(64) if varying >> b & 1]
    planes = {b: int("".join("1" if v >> b & 1 else "0" for v in reversed(values)), 2) for b in bits}
    unseen = (1 << len(values)) - 1
    while unseen:
        seed = unseen.bit_length() - 1
        unseen ^= 1 << seed
        queue = [seed]
        while queue and unseen:
            found = near(planes, unseen, values[queue.pop()], radius)
            unseen ^= found
            while found:
                member = found.bit_length() - 1
                found ^= 1 << member
                queue.append(member)
                yield values[seed], values[member]


def _bucket_keys(free: list[int], radius: int) -> list[int]:
    """Masks over the bits ``free``, cut into ``2 + radius`` parts: each mask keeps all parts but ``radius``."""
    parts = np.array_split(free, 2 + radius)
    return [sum(1 << int(b) for part in kept for b in part) for kept in combinations(parts, 2)]


def _dealt(prints: DataFrame, masks: list[tuple[int, int]]) -> DataFrame:
    keys = F.array(*(F.struct(F.lit(i).alias("deal"), F.col("print").bitwiseAND(F.lit(_signed(mask)).cast("long"))
                              .alias("key")) for i, mask in masks))
    return prints.select("print", F.inline(keys))


def linked_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs ``a``, ``b`` whose components are the groups that links connect; ``prints`` has distinct values ``print``.

    A first deal agrees in 32 bits at radius 2.  A bucket of more than
    ``BUCKET`` fingerprints is dealt again by 16 of the other bits, so no list
    exceeds 65,536 fingerprints however many are alike.
    """
    first = _bucket_keys(list(range(64)), radius)
    again = [(i, mask | more) for i, mask in enumerate(first)
             for more in _bucket_keys([b for b in range(64) if not mask >> b & 1], radius)]
    dealt = _dealt(prints, list(enumerate(first)))
    sizes = dealt.groupBy("deal", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = written(dealt.join(sizes, ["deal", "key"]), "simhash_buckets")
    masks = F.array(*(F.struct(F.lit(i).alias("of"), F.lit(len(first) + n).alias("next"),
                               F.lit(_signed(mask)).cast("long").alias("mask")) for n, (i, mask) in enumerate(again)))
    crowded = (shared.where(F.col("size") > BUCKET)
               .select("print", F.inline(F.filter(masks, lambda m: m["of"] == F.col("deal"))))
               .select("print", F.col("next").alias("deal"), F.col("print").bitwiseAND(F.col("mask")).alias("key")))
    buckets = (shared.where(F.col("size") <= BUCKET).select("print", "deal", "key").union(crowded)
               .groupBy("deal", "key").agg(F.collect_list("print").alias("prints")).where("size(prints) > 1"))

    share_package()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(b.column(0) for b in batches):
            if found := [(_signed(a), _signed(b)) for a, b in links([v % (1 << 64) for v in row.as_py()], radius)]:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found)], names=["a", "b"])

    return buckets.select("prints").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``fingerprint`` (16 hex digits), ``component_id``, ``survives``.

    ``component_id`` is the smallest doc_id that links reach, null only where
    no member has one.  ``survives`` marks one (doc_id, text_hash) in each
    group, that of the smallest doc_id.  Null, empty and blank texts have
    fingerprint zero and are linked like any other.
    """
    of_text: Callable[..., Column] = text_udf("print long", lambda: lambda body: (_signed(fingerprint(body, words)),))
    rows = written(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                               of_text(F.col(text))["print"].alias("print")), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    prints = rows.groupBy("print").agg(first)
    groups = components(linked_fingerprints(prints.select("print"), radius))
    rooted = (prints.join(groups.withColumnRenamed("node", "print"), "print", "left")
              .withColumn("root", F.coalesce("root", "print")))
    heads = rooted.groupBy("root").agg(F.min("first").alias("head"))
    named = rooted.select("print", "root").join(heads, "root").select("print", "head")
    survives = F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & (F.col("text_hash") == F.col("head.text_hash"))
    return rows.join(named, "print").select(
        "doc_id", "text_hash", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("head.doc_id").alias("component_id"), survives.alias("survives"))


def _row_key(doc_id: Column, text_hash: Column) -> Column:
    return F.xxhash64(doc_id.isNull(), doc_id, text_hash)


def keep_one_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                  radius: int = RADIUS) -> DataFrame:
    """The documents without near-duplicates: one row of each group stays, with all its columns."""
    kept = written(near_duplicates(docs, doc_id, text, words, radius).where("survives")
                   .select(_row_key(F.col("doc_id"), F.col("text_hash")).alias("kept_key")).distinct(), "survivors")
    key, nth = unused(docs, "key"), unused(docs, "nth")
    keyed = docs.withColumn(key, _row_key(F.col(doc_id), F.xxhash64(text)))
    # Rows that repeat are dropped first, in every task before the texts move; the join needs no other order.
    once = keyed.withColumn(nth, F.row_number().over(Window.partitionBy(key).orderBy(key))).where(F.col(nth) == 1)
    return once.join(kept, F.col(key) == F.col("kept_key"), "left_semi").select(*docs.columns)
