"""Streams over a folder of landed Parquet files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ..store import Store


def apply_landed_files(store: Store, landing: str, apply: Callable[[DataFrame, int], None],
                       files_per_trigger: int | None = None, name_glob: str | None = None) -> None:
    """Call ``apply(batch, batch_id)`` for every landed file not yet committed, then stop.

    Progress is kept in the store's checkpoint.  After a crash the batch that
    was not committed is applied once more, with the same id and rows.
    ``name_glob`` restricts the stream to the matching entries of ``landing``,
    each of which is a file or a folder of files.
    """
    # The braces make any name a pattern; streams read a single file only through a pattern.
    source = f"{landing.rstrip('/')}/{{{name_glob}}}" if name_glob else landing
    schema = store.spark.read.parquet(source).schema
    reader = store.spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    query = (reader.parquet(source).writeStream
             .foreachBatch(apply)
             .option("checkpointLocation", store.path("checkpoint"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
