"""Token ids in one long array, with document boundaries in Elias-Fano code.

A store is a Parquet table of blocks.  Each block holds the ids of some
consecutive documents back to back, in 2 or 4 bytes per id, and the positions
where documents end.  The positions only grow, so they are kept in Elias-Fano
code: about ``2 + log2(average length)`` bits per document instead of 64.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import UnitMemo, arrow_type, share_package

#: A block is closed once it holds this many ids; a longer document fills a block of its own.
BLOCK_IDS = 1 << 20
#: Every so many ones, the select directory notes the position in the upper bits.
SELECT_STEP = 256

BLOCKS = ("shard int, block int, shard_offset long, n_ids long, id_bytes int, ids binary, doc_ids array<long>, "
          "low_bits int, low binary, high binary, hints binary")


class EliasFano:
    """A non-decreasing sequence of positions in near-minimal space, with random access."""

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes, hints: bytes):
        self.n, self.low_bits, self.low, self.high, self.hints = n, low_bits, low, high, hints

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """``values`` are non-negative integers in ascending order, repeats allowed."""
        values = np.asarray(values, np.int64)
        n = len(values)
        top = int(values[-1]) + 1 if n else 1
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(n)
        upper = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        upper[ones] = 1
        return cls(n, low_bits, np.packbits(bits.astype(np.uint8), bitorder="little").tobytes(),
                   np.packbits(upper, bitorder="little").tobytes(), ones[::SELECT_STEP].astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """The value at index ``i``: the directory gives a place to start, from which ones are counted."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        start = int(np.frombuffer(self.hints, "<u4")[i // SELECT_STEP])
        left, byte = i % SELECT_STEP, start >> 3
        word = self.high[byte] >> (start & 7) << (start & 7)
        while (ones := word.bit_count()) <= left:
            left, byte = left - ones, byte + 1
            word = self.high[byte]
        for _ in range(left):
            word &= word - 1
        one = 8 * byte + (word & -word).bit_length() - 1
        first = i * self.low_bits
        span = int.from_bytes(self.low[first >> 3:(first + self.low_bits + 7 >> 3)], "little")
        return (one - i) << self.low_bits | span >> (first & 7) & (1 << self.low_bits) - 1

    def values(self) -> np.ndarray:
        """All values at once."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little", count=self.n * self.low_bits)
        low = bits.reshape(self.n, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return (ones - np.arange(self.n)) << self.low_bits | low


class UnitEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct unit once.

    The split pattern of such a tokenizer never joins a non-blank character to
    a blank behind it, so the ids of a text are those of its units in turn
    (see ``UnitMemo``).  Other tokenizers get whole texts, and so do texts in
    which a special token's string stands for that token; with
    ``special_as_text`` such a string is ordinary text.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = special_as_text
        self.special = [] if special_as_text else [
            token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        split = type(self.tokenizer.pre_tokenizer).__name__
        self.by_unit = split == "ByteLevel" and self.tokenizer.normalizer is None and \
            not self.tokenizer.pre_tokenizer.add_prefix_space and self.tokenizer.pre_tokenizer.use_regex
        self.memo = UnitMemo(self._codes)

    def _codes(self, texts: list[str]) -> Iterator[bytes]:
        for code in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield array("I", code.ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as unsigned 32-bit integers."""
        by_unit = self.by_unit and not any(token in text for token in self.special)
        return b"".join(self.memo.values(text) if by_unit else self._codes([text]))


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str, special_as_text: bool) -> UnitEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return UnitEncoder(tokenizer_json, special_as_text)


def _block(shard: int, number: int, offset: int, docs: list, id_bytes: int) -> dict:
    ids = np.frombuffer(b"".join(code for _, code in docs), "<u4")
    ends = EliasFano.encode(np.cumsum([len(code) // 4 for _, code in docs]))
    return {"shard": shard, "block": number, "shard_offset": offset, "n_ids": len(ids), "id_bytes": id_bytes,
            "ids": ids.astype(f"<u{id_bytes}").tobytes(), "doc_ids": [doc for doc, _ in docs],
            "low_bits": ends.low_bits, "low": ends.low, "high": ends.high, "hints": ends.hints}


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, doc_id: str = "doc_id",
                 text: str = "text", special_as_text: bool = False) -> None:
    """Encode every text, append ``end_id`` and write the ids to a store at ``path`` in ascending ``doc_id`` order.

    Null texts count as empty and hold only the end id.  Rows without a
    ``doc_id`` come first; rows that share one are ordered by a hash of their
    text.  No documents give an empty store; a long text has to fit a task's
    memory with its ids.  Strings such as ``<|endoftext|>`` become special
    tokens, as the tokenizer does by default, unless ``special_as_text`` is set.
    """
    share_package()
    schema = pa.schema(list(arrow_type(BLOCKS)))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json, special_as_text)
        end = np.array([end_id], "<u4").tobytes()
        id_bytes = 2 if max(end_id, encoder.tokenizer.get_vocab_size() - 1) < 1 << 16 else 4
        shard, number, offset, held, size = TaskContext.get().partitionId(), 0, 0, [], 0
        rows = chain.from_iterable(zip(b.column(0), b.column(1)) for b in batches)
        for name, body in rows:
            code = encoder.encode(body.as_py() or "") + end
            held.append((name.as_py(), code))
            size += len(code) // 4
            if size >= BLOCK_IDS:
                yield pa.RecordBatch.from_pylist([_block(shard, number, offset, held, id_bytes)], schema)
                number, offset, held, size = number + 1, offset + size, [], 0
        if held:
            yield pa.RecordBatch.from_pylist([_block(shard, number, offset, held, id_bytes)], schema)

    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text")))
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.  The start of each shard
    comes from one row per file partition; everything else is read in place.
    """
    share_package()
    table = spark.read.schema(BLOCKS).parquet(path)
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    shards = table.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", (before - F.col("n")).alias("first"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(b.to_pylist() for b in batches):
            ends = EliasFano(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"], row["hints"]).values()
            starts = np.concatenate([[0], ends[:-1]])
            ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
            bodies = pa.Array.from_buffers(pa.binary(), len(ends), [
                None, pa.py_buffer(np.concatenate([[0], 4 * ends]).astype("<i4")), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"] + row["shard_offset"]),
                 pa.array(ends - starts), bodies], names=["doc_id", "start", "n_tokens", "ids"])

    return table.join(F.broadcast(shards), "shard").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary")

