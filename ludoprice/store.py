"""A folder of stored tables that jobs write and read back.

Plain Parquet has no MERGE, UPDATE or DELETE, so every job computes the new
version of a table as a DataFrame and writes it whole into the folder of its
own run.  Reading the written table back cuts the lineage: a later step (or a
retried task after an executor is lost) starts from the files, not from a
recomputation of everything before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .session import run_dir, work_dir


class Store:
    """Tables under ``root``; a run writes each name at most once."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    @classmethod
    def for_run(cls, spark: SparkSession, job: str) -> "Store":
        """A new store in the shared work folder for one run of ``job``."""
        return cls(spark, run_dir(spark, job))

    @classmethod
    def shared(cls, spark: SparkSession, job: str) -> "Store":
        """Tables that all runs of ``job`` add to, such as a history of reports."""
        return cls(spark, f"{work_dir(spark)}/{job}/shared")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, mode: str = "overwrite") -> DataFrame:
        """Write ``df`` as table ``name`` and return the table as read back."""
        df.write.mode(mode).format(self.fmt).save(self.path(name))
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to table ``name`` (a history such as run reports)."""
        return self.write(name, df, mode="append")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.path(name))
