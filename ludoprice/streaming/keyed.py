"""Keyed tables that streams update in place, partition by partition, on plain Parquet.

A table is partitioned by a hash of its key.  A micro-batch reads and rewrites
only the partitions that hold its keys: their new content is first written to a
staging folder and then copied over the old one.  If a run stops while it
copies, the next run copies the staged partitions again before it does anything
else; if it stops earlier, the table is still as it was.  Either way the batch
is then applied anew, which changes nothing the second time.

Merges are made order-independent by keeping, per row, the apply-order key
(``_last``) of the batch row its updatable columns came from and, for keys
first seen in the stream, the order key (``_first``) of the row its other
columns came from.  A record replaces a value only when it comes later (or,
for first values, earlier) than the one held, so the final table equals the
batch merge of all records in order, whatever the micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

HIDDEN = ["_new", "_last", "_first"]
PART = "_part"
#: Partitions of a table; it can't change once the table exists.
PARTS = 32


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has ended."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


class KeyedTable:
    """A table under ``root`` that starts as ``initial`` and is updated key by key by one writer at a time."""

    def __init__(self, root: str, key: str, initial: DataFrame, parts: int = PARTS):
        self.spark, self.root, self.key = initial.sparkSession, root.rstrip("/"), key
        self.part = F.pmod(F.xxhash64(F.col(key)), F.lit(parts)).cast("int")
        self.staged = f"{self.root}-staged"
        self.columns = initial.columns
        self.schema = StructType([*initial.schema.fields, StructField(PART, IntegerType())])
        if not is_complete(self.spark, self.root):
            self._write(initial.withColumn(PART, self.part), self.root)
        elif is_complete(self.spark, self.staged):
            self._replace()

    def _write(self, rows: DataFrame, path: str, mode: str = "static") -> None:
        (rows.repartition(PART).write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(PART)
         .parquet(path))

    def _replace(self) -> None:
        """Put the staged partitions in place of the table's own."""
        self._write(self.spark.read.schema(self.schema).parquet(self.staged), self.root, "dynamic")

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.root).select(*self.columns)

    def _touched(self, batch: DataFrame) -> list[int]:
        return [row[0] for row in batch.select(self.part).distinct().collect()]

    def _rows(self, parts: list[int]) -> DataFrame:
        rows = self.spark.read.schema(self.schema).parquet(self.root)
        return rows.where(F.col(PART).isin(parts)).select(*self.columns)

    def held(self, batch: DataFrame) -> DataFrame:
        """The rows of the partitions that hold keys of ``batch``."""
        return self._rows(self._touched(batch))

    def update(self, batch: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the partitions that hold keys of ``batch`` by ``merge(their rows, batch)``."""
        touched = self._touched(batch)
        if touched:
            self._write(merge(self._rows(touched), batch).withColumn(PART, self.part), self.staged)
            self._replace()


def as_state(stored: DataFrame, seq_type: str) -> DataFrame:
    """A stored table with empty merge-state columns: no row came from the stream yet."""
    return stored.select("*", F.lit(False).alias("_new"), F.lit(None).cast(seq_type).alias("_last"),
                         F.lit(None).cast(seq_type).alias("_first"))


def merge_ordered(state: DataFrame, batch: DataFrame, key: str, seq: list[str], update_cols: list[str],
                  first_cols: list[str], columns: list[str]) -> DataFrame:
    """Merge batch rows into a state table so that the apply order is ``seq``.

    Stored keys (``_new`` false) take ``update_cols`` from their latest row
    overall and keep the other columns; keys first seen in batches take
    ``update_cols`` from their latest row and ``first_cols`` from their
    earliest.  Every stored row of a repeated key is updated alike.  Rows
    with a NULL key are ignored.
    """
    order = F.struct(*[F.col(c) for c in seq])
    folded = (batch.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in update_cols]), order).alias("_u"),
        F.max(order).alias("_u_seq"),
        F.min_by(F.struct(*[F.col(c) for c in first_cols]), order).alias("_f"),
        F.min(order).alias("_f_seq")))
    joined = state.join(folded, key, "left")
    take_u = F.col("_u_seq").isNotNull() & (F.col("_last").isNull() | (F.col("_u_seq") > F.col("_last")))
    take_f = F.col("_new") & F.col("_f_seq").isNotNull() & (F.col("_f_seq") < F.col("_first"))

    def value(c: str) -> F.Column:
        if c in update_cols:
            return F.when(take_u, F.col(f"_u.{c}")).otherwise(F.col(c)).alias(c)
        if c in first_cols:
            return F.when(take_f, F.col(f"_f.{c}")).otherwise(F.col(c)).alias(c)
        return F.col(c)

    kept = joined.select(key, *[value(c) for c in columns], "_new",
                         F.when(take_u, F.col("_u_seq")).otherwise(F.col("_last")).alias("_last"),
                         F.when(take_f, F.col("_f_seq")).otherwise(F.col("_first")).alias("_first"))
    inserted = folded.join(state.select(key), key, "left_anti").select(
        key, *[(F.col(f"_u.{c}") if c in update_cols else F.col(f"_f.{c}")).alias(c) for c in columns],
        F.lit(True).alias("_new"), F.col("_u_seq").alias("_last"), F.col("_f_seq").alias("_first"))
    return kept.unionByName(inserted)


def visible(state: DataFrame) -> DataFrame:
    """The table without its merge-state columns."""
    return state.drop(*HIDDEN)
