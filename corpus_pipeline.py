"""From raw documents to token ids for training, in five stages.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns what it keeps.  ``run`` writes the result of
every stage to the shared work folder and reads it back, so a lost executor
costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoprice.llm import decontamination, line_dedup, piece_transducer, quality_rules, simhash
from ludoprice.llm.common import unused
from ludoprice.store import Store
from ludoprice.tables import read_table


#: Words whose piece ids a worker remembers: fewer than by default, since earlier stages have left their mark on its memory.
PIPELINE_UNITS = 300_000


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule of the current policy."""
    abuse = quality_rules.learn_abuse(docs, read_table(spark, sf_dir, "labels"))
    ledger = unused(docs, "ledger")
    judged = quality_rules.with_ledger(docs, into=ledger, abuse=abuse)
    return judged.where(~quality_rules.fails_policy("v1", ledger)).select(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that recur all over their source; ``n_chars`` follows the text."""
    dropped = unused(docs, "dropped")
    cleaned = line_dedup.drop_boilerplate(docs, dropped=dropped)
    length = F.when(F.col(dropped) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id."""
    return simhash.keep_one_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    into = unused(docs, "found")
    found = decontamination.with_benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"), into=into)
    return found.where(F.col(f"{into}.n_hit") == 0).select(*docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of each document, and whether they decode to its text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    pieces = piece_transducer.with_pieces(docs.select("doc_id", "source", "lang", "text"), model,
                                         units=PIPELINE_UNITS)
    return pieces.select("doc_id", "source", "lang", F.size("pieces.ids").cast("long").alias("n_pieces"),
                         F.col("pieces.ids").alias("pieces"), "pieces.restored")


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", without_boilerplate),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("piece encoding", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    store = Store.for_run(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = store.write(f"stage_{number}", stage(spark, docs, sf_dir))
    return docs
