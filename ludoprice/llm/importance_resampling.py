"""Documents drawn so that their words are spread like those of a target.

Every feature, a run of up to ``length`` words, falls into one of ``buckets``
buckets.  A bucket's gain is the logarithm of how much more often the target has
it than the corpus, and a document's weight is the mean gain of its features.
Adding Gumbel noise to the weights and taking the highest scores draws without
replacement in proportion to them.

The texts of a batch are joined into one, with a word between them that no text
can hold.  One search then finds the words of all, and where that word stands
tells which features belong to which text and which would span two.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import MEMO_UNITS, arrow_type, numbered, share_package, written

LENGTH = 1
BUCKETS = 10_000
PERCENT = 10
MIN_WORDS = 20
SEED = "2024"
#: Gains, weights and scores are integers, in thousandths.
SCALE = 1000
#: Bytes of text that are joined at a time; a longer text has a batch of its own.
JOINED_BYTES = 1 << 20

#: A byte that UTF-8 doesn't use, so that no text holds it.
SENTINEL = b"\xff"
#: Runs of ASCII letters, digits and characters beyond ASCII, after A-Z were lower-cased.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WEIGHED = "n_words long, n_features long, weight long"


class Buckets(dict):
    """The bucket of each word, worked out once."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, word: bytes) -> int:
        if len(self) > MEMO_UNITS:
            self.clear()
        self[word] = bucket = crc32(word) % self.buckets
        return bucket


def joined_features(texts: list[bytes], length: int, memo: Buckets) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1 word, then 2 and so on: the number of the text and the bucket of each feature of ``texts``."""
    words = WORD.findall((b" " + SENTINEL + b" ").join(texts).lower())
    ends = np.array([i for i, word in enumerate(words) if word == SENTINEL] if len(texts) > 1 else [], np.int64)
    for size in range(1, length + 1):
        if size == 1:
            hashed = map(memo.__getitem__, words)
        else:
            hashed = (crc32(b" ".join(run)) % memo.buckets for run in zip(*(words[k:] for k in range(size))))
        count = max(len(words) - size + 1, 0)
        buckets, first = np.fromiter(hashed, np.int64, count), np.arange(count)
        of_text = np.searchsorted(ends, first)
        inside = of_text == np.searchsorted(ends, first + size - 1, side="right")
        yield of_text[inside], buckets[inside]


def _joined(batch: pa.Array) -> Iterator[list[bytes]]:
    texts, size = [], 0
    for value in batch.cast(pa.binary()):
        texts.append(value.as_buffer().to_pybytes() if value.is_valid else b"")
        size += len(texts[-1])
        if size >= JOINED_BYTES:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


def bucket_counts(docs: DataFrame, text: str = "text", length: int = LENGTH, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    share_package()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, total = Buckets(buckets), np.zeros(buckets, np.int64)
        for texts in (texts for batch in batches for texts in _joined(batch.column(0))):
            for _, found in joined_features(texts, length, memo):
                total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    rows = docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in rows.collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket; one more feature in every bucket keeps empty ones finite."""
    n_corpus, n_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(SCALE * math.log(((t + 1) * n_corpus) / ((s + 1) * n_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray, text: str = "text", length: int = LENGTH,
                 into: str = "weighed") -> DataFrame:
    """Add ``into``: the words, the features and the weight of each text; a text without features has weight 0."""
    share_package()
    kind = arrow_type(WEIGHED)

    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memo = Buckets(len(gains))
        for batch in batches:
            parts = []
            for texts in _joined(batch):
                # Words, features and gains of each text.
                sums = np.zeros((3, len(texts)), np.int64)
                for size, (of_text, buckets) in enumerate(joined_features(texts, length, memo)):
                    found = np.bincount(of_text, minlength=len(texts))
                    sums[0] += found * (size == 0)
                    sums[1] += found
                    sums[2] += np.bincount(of_text, gains[buckets], len(texts)).astype(np.int64)
                sums[2] //= np.maximum(sums[1], 1)
                parts.append(sums)
            columns = np.concatenate(parts, axis=1) if parts else np.zeros((3, 0), np.int64)
            yield pa.StructArray.from_arrays([pa.array(column) for column in columns], fields=list(kind))

    weigh.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(into, F.arrow_udf(weigh, f"struct<{WEIGHED}>").asNondeterministic()(F.col(text)))


def importance_draw(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    target_text: str = "text", length: int = LENGTH, buckets: int = BUCKETS, percent: int = PERCENT,
                    min_words: int = MIN_WORDS, seed: str = SEED) -> DataFrame:
    """One row per document: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, null if it isn't drawn.

    Drawn are ``percent`` of the documents with at least ``min_words`` words;
    ``rank`` counts from 1 by score, then by doc_id.  Join on ``doc_id`` to get
    the documents.  Null texts have no words, repeated rows take part each
    time, and a missing doc_id counts as an empty one.  An empty target or
    corpus gives no feature an advantage beyond the one added to each bucket.
    The noise depends on ``seed`` and the doc_id alone.  A very long text takes
    about fifty times its words in bytes.
    """
    gains = bucket_gains(bucket_counts(docs, text, length, buckets), bucket_counts(target, target_text, length, buckets))
    name = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), name), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-SCALE * F.log(-F.log((drawn + 0.5) / F.lit(float(1 << 32)))))
    weighed = with_weights(docs.select(F.col(doc_id).alias("doc_id"), noise.alias("noise"), F.col(text).alias("text")),
                           gains, length=length)
    scored = weighed.select("doc_id", "weighed.n_features", "weighed.weight",
                            (F.col("weighed.weight") + F.col("noise")).alias("score"),
                            (F.col("weighed.n_words") >= min_words).alias("long_enough"))
    ranked = numbered(written(scored, "importance_scores"), [F.desc("long_enough"), F.desc("score"), F.asc("doc_id")], "rank")
    n_drawn = ranked.where("long_enough").count() * percent // 100
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("rank") < n_drawn, F.col("rank") + 1).alias("rank"))
