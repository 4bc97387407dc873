"""The corpus operators applied to whole tables, as ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from ..tables import read_table
from . import (decontamination, importance_resampling, interpolated_lm, language_id, line_dedup, periodic_runs,
               piece_transducer, quality_rules, sharding, simhash, token_counts, token_store, warc)

#: The vocabulary files, named in the folder that TOKENIZER_DIR gives.
BYTE_BPE = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _text_file(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def clean_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that are boilerplate on their source."""
    return line_dedup.drop_boilerplate(read_table(spark, folder, "documents"))


def token_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in the concatenated token ids, read back from the written store."""
    path = f"{run_dir(spark, 'token_store')}/tokens"
    token_store.write_tokens(read_table(spark, folder, "documents"), path, _text_file(_tokenizer_file(BYTE_BPE)), 2)
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and the near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", "fingerprint", "component_id", "survives")


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ledger = quality_rules.with_ledger(docs, abuse=quality_rules.learn_abuse(docs, read_table(spark, folder, "labels")))
    return ledger.select(
        "doc_id", *(f"ledger.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                  "n_repeat_words")),
        quality_rules.fails_policy("base").alias("base_failed"), (~quality_rules.fails_policy("v1")).alias("kept"),
        F.col("ledger.failed").alias("failed_rules"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of which items."""
    found = decontamination.with_benchmark_hits(
        read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives, normalised and read back by offset."""
    root = run_dir(spark, "warc")
    archives = warc.write_archives(read_table(spark, folder, "pages"), f"{root}/streams", "2024-03-01T00:00:00Z")
    index = warc.normalise_archives(archives, f"{root}/records")
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language_id.fit_language_model(docs.where(~held_out))
    found = language_id.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score")


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether decoding them gives the text back."""
    with open(_tokenizer_file(PIECES), "rb") as file:
        model = file.read()
    pieces = piece_transducer.with_pieces(read_table(spark, folder, "documents").select("doc_id", "text"), model)
    return pieces.select("doc_id", F.size("pieces.ids").cast("long").alias("n_pieces"),
                         F.col("pieces.ids").alias("pieces"), "pieces.restored")


def greedy_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and greedy longest-match tokens of every document."""
    counted = token_counts.with_token_counts(read_table(spark, folder, "documents").select("doc_id", "text"),
                                             _text_file(_tokenizer_file(BYTE_BPE)))
    return counted.select("doc_id", "counted.n_bytes", "counted.n_tokens")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document under a model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return interpolated_lm.score_documents(read_table(spark, folder, "documents"), held_out)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document and its place there, with shards nearly equal in bytes."""
    placed = sharding.write_shards(read_table(spark, folder, "documents").select("doc_id", "text"))
    body = F.coalesce(F.col("text"), F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "placed.shard", "placed.slot", F.lit(None).cast("int").alias("grown_shard"))


def periodic_passages(docs: DataFrame) -> DataFrame:
    """For each document its longest run, digests of all runs and of the text without repetition."""
    runs = F.col("periodic.runs")
    found = periodic_runs.with_periodic_runs(docs.select("doc_id", "text")).withColumn("longest", F.array_max(
        F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"),
                                             (-r["period"]).alias("faster")))))
    listed = F.array_join(F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    length, period = F.col("longest.length"), -F.col("longest.faster")
    return found.select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.when(F.size(runs) > 0, F.concat(listed, F.lit("\n"))).otherwise(F.lit("")), 256).alias("runs_sha256"),
        F.sha2("periodic.collapsed", 256).alias("collapsed_sha256"))


def benchmark_like_draw(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the longer documents, drawn so that their words are spread like those of the benchmark."""
    return importance_resampling.importance_draw(read_table(spark, folder, "documents"),
                                                 read_table(spark, folder, "benchmark"))
