"""Documents dealt to shards of nearly equal size, equal texts together.

Groups of equal texts are placed by longest-processing-time scheduling: sorted
by size, each goes to the shard that has least so far, which a heap gives.

A corpus has far too many groups to place one by one.  Those smaller than a
``BUNDLES``-th of a shard are therefore first tied into bundles by a hash of
their text, and a bundle is placed like a group.  At most twice ``BUNDLES``
groups and bundles per shard are left, however large the corpus, and shards
differ by about one bundle at most.  Only a group larger than a shard's share
makes its shard larger than the others.
"""

from __future__ import annotations

from collections.abc import Iterable
from heapq import heapreplace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import numbered, unused, written

SHARDS = 16
#: Parts of a shard's share that small groups are tied into.
BUNDLES = 1024
#: Bytes of text in each file that is written.
FILE_BYTES = 128 << 20


def longest_first(items: Iterable[tuple], shards: int) -> list[tuple]:
    """Items ``(size, *name)`` as ``(*name, shard)``: the largest first, each to the shard that has least so far."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for size, *name in sorted(items, reverse=True):
        load, shard = loads[0]
        heapreplace(loads, (load + size, shard))
        placed.append((*name, shard))
    return placed


def write_shards(docs: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text",
                 into: str = "placed") -> DataFrame:
    """Write the documents shard after shard and return them with ``into``: ``struct<shard int, slot long>``.

    ``slot`` numbers the documents of a shard from 0 in the order of
    ``doc_id``.  A document's size is its UTF-8 bytes and one more.  Null texts
    are grouped with empty ones; repeated rows each keep a slot.  No documents
    give no rows, and a shard stays empty if there are fewer groups than
    shards.  A very long text only has to fit a task's memory.  Other columns
    are kept; one already named ``into`` is replaced.
    """
    group = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    sizes = written(docs.select(group.alias("group"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).alias("size"))
                    .groupBy("group").agg(F.sum("size").alias("size")), "shard_groups")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    bundles = shards * BUNDLES
    alone = F.col("size") > total / bundles
    bundle = F.pmod("group", F.lit(bundles))
    items = sizes.groupBy(alone.alias("alone"), F.when(alone, F.col("group")).otherwise(bundle).alias("name"))
    placed = longest_first(((r.size, r.alone, r.name) for r in items.agg(F.sum("size").alias("size")).collect()), shards)

    shard, own, shared = (unused(docs, name) for name in ("shard", "own", "shared"))
    places = docs.sparkSession.createDataFrame(placed, "alone boolean, name long, place int")
    large = places.where("alone").select(F.col("name").alias("large"), F.col("place").alias(own))
    small = places.where("not alone").select(F.col("name").alias("small"), F.col("place").alias(shared))
    dealt = (docs.join(F.broadcast(large), group == F.col("large"), "left")
             .join(F.broadcast(small), F.pmod(group, F.lit(bundles)) == F.col("small"), "left")
             .select(*docs.columns, F.coalesce(own, shared).alias(shard)))
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // FILE_BYTES)
    at = unused(dealt, "at")
    rows = numbered(dealt, [F.col(shard), F.col(doc_id), F.xxhash64(text)], at, parts)
    first = unused(rows, "first")
    starts = rows.groupBy(shard).agg(F.min(at).alias(first))
    slot = F.struct(F.col(shard).alias("shard"), (F.col(at) - F.col(first)).alias("slot"))
    return rows.join(F.broadcast(starts), shard).select(*(c for c in docs.columns if c != into), slot.alias(into))
