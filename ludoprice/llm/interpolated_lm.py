"""A bigram language model by deleted interpolation, learned from and applied to a whole corpus.

The probability of a word after another is a mixture of three estimates:

    P(w | v) = a * c(v w) / c(v)  +  b * c(w) / N  +  (1 - a - b) / (V + 1)

How far the first can be trusted depends on how often ``v`` was seen, so the
weights differ by the size of ``c(v)``, in powers of two.  They are learned by
expectation-maximisation on a tenth of the training texts that is left out
("deleted") when the counts for this step are taken; the final counts cover
them again.

Counts are never gathered in one place.  Texts are packed into chunks of
thousands of documents; each chunk sends its distinct words and bigrams, as
sorted 64-bit hashes, to buckets by hash range, where they are summed over all
chunks, and gets back the totals of just these.  A frequent word is sent once
per chunk like any other, so no bucket is hot.  The number of buckets follows
the size of the corpus, which keeps each of them small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import arrow_type, release_memory, share_package, written

#: Roles of documents: counted, left out while the weights are learned, and never learned from.
COUNTED, DELETED, UNSEEN = 0, 1, 2
DELETED_SHARE = 10
#: Bytes of text after which a chunk ends; a longer text ends the chunk it is in.
CHUNK_BYTES = 6 << 20
#: Tokens of the corpus for each bucket that sums counts.
BUCKET_TOKENS = 2_000_000
EM_STEPS = 100
END = np.uint64(0x9E3779B97F4A7C15)
WORD, PAIR, VOCABULARY = 1, 2, 0

CHUNKS = "chunk long, role int, doc_ids array<long>, lengths array<int>, tokens binary, words binary, n_tokens long"
SENT = "bucket long, chunk long, role int, kind int, keys binary, counts binary"
TOTALS = "chunk long, bucket long, kind int, counted binary, total binary, n_words long"
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double")


def packed(values: np.ndarray) -> bytes:
    """Integers with their first bytes together, then their second bytes and so on, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpacked(data: bytes, kind: str) -> np.ndarray:
    """The integers behind ``packed``."""
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def pair_hashes(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each pair of word hashes."""
    mixed = before * np.uint64(0xD6E8FEB86659FD93) + word
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


def _chunk_rows(batch: pa.RecordBatch, first: int) -> Iterator[dict]:
    """One chunk for each role in a batch of (doc_id, text, role); each text ends in an end token."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(batch.column(1), "")))
    coded = split.flatten().dictionary_encode()
    words = coded.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))
    codes = np.asarray(coded.indices).astype(np.int64)
    real = np.array([bool(w) for w in words], bool)[codes] if len(words) else np.zeros(0, bool)
    bounds = np.concatenate([[0], np.cumsum(real)])[np.asarray(split.offsets) - split.offsets[0].as_py()]
    codes, roles = codes[real], np.asarray(batch.column(2))
    for role in np.unique(roles):
        own = np.flatnonzero(roles == role)
        lengths = (bounds[own + 1] - bounds[own]).astype(np.int32)
        taken = np.repeat(roles == role, np.diff(bounds))
        stream = np.full(len(own) + int(lengths.sum()), len(words), np.int64)
        within = np.ones(len(stream), bool)
        within[np.cumsum(lengths + 1) - 1] = False
        stream[within] = codes[taken]
        # Frequent words get small numbers, which compress better.
        seen = np.bincount(stream, minlength=len(words) + 1)
        order = np.argsort(-seen, kind="stable")[:np.count_nonzero(seen)]
        place = np.zeros(len(seen), np.uint32)
        place[order] = np.arange(len(order))
        yield {"chunk": first + int(role), "role": int(role), "doc_ids": batch.column(0).take(pa.array(own)).to_pylist(),
               "lengths": lengths + 1, "tokens": packed(place[stream]),
               "words": np.append(hashes, END)[order].tobytes(), "n_tokens": len(stream)}


def _joined_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows dealt anew to batches of ``CHUNK_BYTES`` of text, whatever the size of those that arrive."""
    held, size = [], 0
    for batch in batches:
        ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(1)), 0), np.int64))
        start = before = 0
        while start < len(batch):
            stop = min(int(np.searchsorted(ends, before + CHUNK_BYTES - size)) + 1, len(batch))
            held.append(batch.slice(start, stop - start))
            size += int(ends[stop - 1]) - before
            start, before = stop, int(ends[stop - 1])
            if size >= CHUNK_BYTES:
                yield pa.concat_batches(held)
                held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def pack_corpus(docs: DataFrame, role: Column, doc_id: str, text: str) -> DataFrame:
    """The corpus as chunks of hashed words, written once and read by every later step."""
    share_package()
    schema = pa.schema(list(arrow_type(CHUNKS)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in _joined_batches(batches):
            for row in _chunk_rows(batch, number):
                yield pa.RecordBatch.from_pylist([row], schema)
            del batch, row
            release_memory()
            number += UNSEEN + 1

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), role.alias("role"))
    return written(rows.mapInArrow(pack, CHUNKS), "lm_chunks")


class Chunk:
    """The tokens of a chunk and its distinct words and pairs, in hash order."""

    def __init__(self, tokens: bytes, words: bytes):
        hashes = np.frombuffer(words, np.uint64)
        order = np.argsort(hashes)
        self.words, place = hashes[order], np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        #: For each token, where its word stands in ``words``, and likewise its pair in ``pairs``.
        self.word_at = place[unpacked(tokens, "<u4")]
        before = np.empty_like(self.word_at)
        before[1:] = self.word_at[:-1]
        before[:1] = np.searchsorted(self.words, END)
        self.before_at = before
        self.pairs, place = np.unique(pair_hashes(self.words[before], self.words[self.word_at]), return_inverse=True)
        self.pair_at = place.astype(np.int32)

    def grams(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Kind, hashes and counts of the distinct words and of the distinct pairs."""
        yield WORD, self.words, np.bincount(self.word_at, minlength=len(self.words))
        yield PAIR, self.pairs, np.bincount(self.pair_at, minlength=len(self.pairs))


def sum_counts(chunks: DataFrame, bits: int) -> DataFrame:
    """For each chunk and bucket, the corpus totals of the chunk's words and pairs: see ``TOTALS``.

    ``counted`` leaves out the deleted documents and is given to their chunks
    only.  Each bucket adds a row of kind ``VOCABULARY`` with its number of
    distinct training words.
    """
    sent_schema, totals_schema = pa.schema(list(arrow_type(SENT))), pa.schema(list(arrow_type(TOTALS)))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))):
            rows = []
            for kind, keys, counts in Chunk(row["tokens"], row["words"]).grams():
                buckets = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
                starts = np.flatnonzero(np.diff(buckets, prepend=-1))
                for start, stop in zip(starts, [*starts[1:], len(keys)]):
                    own = keys[start:stop]
                    rows.append({"bucket": int(buckets[start]), "chunk": row["chunk"], "role": row["role"], "kind": kind,
                                 "keys": packed(np.diff(own, prepend=np.uint64(0))),
                                 "counts": packed(counts[start:stop].astype("<u4"))})
            yield pa.RecordBatch.from_pylist(rows, sent_schema)
            del rows
            release_memory()

    def total(table: pa.Table) -> pa.Table:
        release_memory()
        rows, out, n_words = table.to_pylist(), [], 0
        for kind in (WORD, PAIR):
            own = [r for r in rows if r["kind"] == kind]
            if not own:
                continue
            keys = [np.cumsum(unpacked(r["keys"], "<u8"), dtype=np.uint64) for r in own]
            bounds = np.cumsum([0, *map(len, keys)])
            distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
            sums = {}
            for name, roles in (("counted", {COUNTED}), ("total", {COUNTED, DELETED})):
                weights = [unpacked(r["counts"], "<u4") * (r["role"] in roles) for r in own]
                sums[name] = np.bincount(place, np.concatenate(weights), len(distinct)).astype("<u8")
            if kind == WORD:
                n_words = int(np.count_nonzero(sums["total"]))
            for row, start, stop in zip(own, bounds, bounds[1:]):
                at = place[start:stop]
                out.append({"chunk": row["chunk"], "bucket": row["bucket"], "kind": kind, "n_words": 0,
                            "counted": packed(sums["counted"][at]) if row["role"] == DELETED else None,
                            "total": packed(sums["total"][at])})
        out.append({"chunk": -1, "bucket": rows[0]["bucket"], "kind": VOCABULARY, "n_words": n_words})
        return pa.Table.from_pylist(out, totals_schema)

    share_package()
    return written(chunks.select("chunk", "role", "tokens", "words").mapInArrow(send, SENT)
                   .groupBy("bucket").applyInArrow(total, TOTALS), "lm_totals")


def _answers(totals: pa.Table, column: str) -> dict[int, np.ndarray]:
    rows = sorted(totals.select(["bucket", "kind", column]).to_pylist(), key=lambda r: r["bucket"])
    return {kind: np.concatenate([unpacked(r[column], "<u8") for r in rows if r["kind"] == kind]).astype(np.int64)
            for kind in (WORD, PAIR)}


def context_bucket(seen: np.ndarray) -> np.ndarray:
    """0 for a word never seen, else one more than the whole part of the binary logarithm of its count."""
    return np.frexp(seen.astype(float))[1]


def estimates(chunk: Chunk, counts: dict[int, np.ndarray], n_tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token: the bucket of the word before, the pair estimate and the word estimate."""
    before = counts[WORD][chunk.before_at]
    return (context_bucket(before), counts[PAIR][chunk.pair_at] / np.maximum(before, 1),
            counts[WORD][chunk.word_at] / max(n_tokens, 1))


def learn_weights(chunks: DataFrame, totals: DataFrame, n_counted: int, n_words: int) -> np.ndarray:
    """Weights of the three estimates for each context bucket, learned on the deleted documents.

    Tokens are counted by context bucket and by both estimates, the latter in
    steps of a tenth of a power of ten, so that the driver gets a table whose
    size does not depend on the corpus.  A bucket without deleted tokens takes the
    weights of the one below.
    """
    kind = "bucket int, pair int, word int, n long"
    schema = pa.schema(list(arrow_type(kind)))

    def step(p: np.ndarray) -> np.ndarray:
        return np.where(p > 0, np.rint(10 * np.log10(np.maximum(p, 1e-300))), -9999).astype(np.int32)

    def tally(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        release_memory()
        row = chunk.to_pylist()[0]
        own = Chunk(row["tokens"], row["words"])
        bucket, pair, word = estimates(own, _answers(answers, "counted"), n_counted)
        found, n = np.unique(np.stack([bucket, step(pair), step(word)]), axis=1, return_counts=True)
        return pa.Table.from_arrays([*(pa.array(x, pa.int32()) for x in found), pa.array(n)], schema=schema)

    left = chunks.where(F.col("role") == DELETED).select("chunk", "tokens", "words").groupBy("chunk")
    right = totals.where("counted is not null").groupBy("chunk")
    counted = (left.cogroup(right).applyInArrow(tally, kind).groupBy("bucket", "pair", "word")
               .agg(F.sum("n").alias("n")).toPandas())
    weights = np.full((65, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5
    for bucket in range(65):
        own = counted[counted.bucket == bucket]
        if own.empty:
            if bucket > 1:
                weights[bucket] = weights[bucket - 1]
            continue
        parts = np.stack([np.where(own[c] > -9999, 10.0 ** (own[c] / 10), 0) for c in ("pair", "word")]
                         + [np.full(len(own), 1 / (n_words + 1))], axis=1)
        for _ in range(EM_STEPS):
            mixed = parts * weights[bucket]
            shares = mixed / mixed.sum(1, keepdims=True) * own.n.to_numpy()[:, None]
            weights[bucket] = shares.sum(0) / shares.sum()
        # Every estimate keeps some weight, so that no word becomes impossible.
        weights[bucket] = (weights[bucket] + 1e-6) / (1 + 3e-6)
    return weights


def score_documents(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document with a model learned from those where ``held_out`` is false: see ``SCORES``.

    ``score`` is the log10 probability of the text with its end, ``base_score``
    that under add-one word frequencies.  Null and empty texts consist of the
    end alone; repeated rows are scored, and counted, each time.  With nothing
    to learn from, every word is equally unlikely.
    """
    share_package()
    deleted = F.pmod(F.xxhash64(F.col(doc_id), F.lit("deleted")), F.lit(DELETED_SHARE)) == 0
    role = F.when(F.coalesce(held_out, F.lit(False)), UNSEEN).when(deleted, DELETED).otherwise(COUNTED).cast("int")
    chunks = pack_corpus(docs, role, doc_id, text)
    sizes = {r[0]: r[1] for r in chunks.groupBy("role").agg(F.sum("n_tokens")).collect()}
    n_counted, n_train = sizes.get(COUNTED, 0), sizes.get(COUNTED, 0) + sizes.get(DELETED, 0)
    totals = sum_counts(chunks, (sum(sizes.values()) // BUCKET_TOKENS).bit_length())
    n_words = totals.where(F.col("kind") == VOCABULARY).agg(F.sum("n_words")).first()[0] or 0
    weights = learn_weights(chunks, totals, n_counted, n_words)
    schema = pa.schema(list(arrow_type(SCORES)))

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        release_memory()
        row = chunk.to_pylist()[0]
        own, counts = Chunk(row["tokens"], row["words"]), _answers(answers, "total")
        bucket, pair, word = estimates(own, counts, n_train)
        mixed = weights[bucket, 0] * pair + weights[bucket, 1] * word + weights[bucket, 2] / (n_words + 1)
        seen = counts[WORD][own.word_at]
        starts = np.concatenate([[0], np.cumsum(row["lengths"])[:-1]])
        base = np.log10((seen + 1) / (n_train + n_words + 1))
        size = len(starts)
        return pa.Table.from_arrays(
            [pa.array(row["doc_ids"], pa.int64()), pa.array([row["role"] == UNSEEN] * size),
             pa.array(row["lengths"], pa.int64()), pa.array(np.add.reduceat((seen > 0).astype(np.int64), starts)),
             pa.array([n_train] * size, pa.int64()), pa.array(np.add.reduceat(base, starts)),
             pa.array(np.add.reduceat(np.log10(mixed), starts))], schema=schema)

    answered = totals.where(F.col("kind") != VOCABULARY).select("chunk", "bucket", "kind", "total")
    return chunks.drop("n_tokens").groupBy("chunk").cogroup(answered.groupBy("chunk")).applyInArrow(score, SCORES)
