"""Catalog ingest as a resumable stream of landed page fetches.

Landed fetches arrive as Parquet files.  Each micro-batch parses its good
fetches leniently (``last_update`` is the fetch time), quarantines rejected
records, merges the rest into the games table with the partial-update rules
and only then moves the cursor to the highest page applied.  Records apply in
``(fetched_at, fetch_id, pos)`` order whatever the batch boundaries, so a
refetched page applies again and its latest fetch sets title and update time.

Keyed state lives in the table itself (see :mod:`.keyed`): no state
store and no watermark are needed, and a restart resumes after the last
batch the checkpoint committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import merge as W
from ..sources import catalog as C
from ..store import Store
from .keyed import KeyedTable, as_state, merge_ordered, visible
from .landing import apply_landed_files

SEQ = ["fetched_at", "fetch_id", "pos"]
SEQ_TYPE = "struct<fetched_at: timestamp_ntz, fetch_id: bigint, pos: int>"
GAME_COLUMNS = W.GAME_VALUE_COLUMNS
FIRST_COLUMNS = [c for c in GAME_COLUMNS if c not in W.GAME_PARTIAL_UPDATES]


def fetch_records(fetches: DataFrame) -> DataFrame:
    """Lenient rows of every good fetch, stamped with the fetch time, rejects flagged.

    ``reject_reason`` is the lenient reason or 'null_id' for a record without
    a usable id; such records never reach the merge.
    """
    rows = C.with_lenient_columns(C.catalog_records(C.good_fetches(fetches)),
                                  F.col("fetched_at").cast("timestamp_ntz"))
    return rows.withColumn("reject_reason", F.coalesce(
        F.col("reject_reason"), F.when(F.col("game_id").isNull(), F.lit("null_id"))))


def catalog_ingest_batch(pages: DataFrame, games: DataFrame) -> DataFrame:
    """The same merge as the stream, over all landed fetches at once."""
    rows = fetch_records(pages).filter(F.col("reject_reason").isNull())
    return W.upsert_games_partial(games, rows, SEQ)


def advanced_cursor(cursor: DataFrame, applied: DataFrame) -> DataFrame:
    """Cursor id 1 at the highest page of all batches; totals grow by the records applied.

    ``applied`` has one row per batch, so a batch that is replayed counts once.
    """
    old = W.evolve_cursor(cursor, 0).filter(F.col("id") == 1)
    stats = applied.agg(F.max("page").alias("_page"), F.max_by("at", "batch_id").alias("_at"),
                        F.coalesce(F.sum("n"), F.lit(0)).alias("_n"))
    return old.crossJoin(stats).select(
        "id",
        F.greatest(F.col("last_page"), F.coalesce(F.col("_page"), F.col("last_page"))).cast("int").alias("last_page"),
        F.coalesce(F.col("_at").cast("timestamp_ntz"), F.col("last_extraction")).alias("last_extraction"),
        (F.col("total_games_extracted") + F.col("_n")).cast("int").alias("total_games_extracted"))


class CatalogStream:
    """Tables of one catalog ingest stream under a store: games, cursor, quarantine, checkpoint."""

    def __init__(self, store: Store, games: DataFrame, cursor: DataFrame):
        self.store = store
        self.spark = store.spark
        self.initial_cursor = cursor
        self.games = KeyedTable(store.path("games"), "game_id",
                                as_state(games.select("game_id", *GAME_COLUMNS), SEQ_TYPE))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """One micro-batch: quarantine, merge into the games, then note what the cursor has to pass."""
        records = self.store.write(f"staged/batch_id={batch_id}", fetch_records(batch))
        records.filter(F.col("reject_reason").isNotNull()).select(
            "fetch_id", "page", "pos", F.col("reject_reason").alias("reason")) \
            .write.mode("overwrite").parquet(self.store.path(f"quarantine/batch_id={batch_id}"))
        good = records.filter(F.col("reject_reason").isNull())
        self.games.update(good, lambda held, rows: merge_ordered(
            held, rows, "game_id", SEQ, W.GAME_PARTIAL_UPDATES, FIRST_COLUMNS, GAME_COLUMNS))
        self.store.write(f"applied/batch_id={batch_id}", good.agg(
            F.max("page").alias("page"), F.max("fetched_at").alias("at"), F.count(F.lit(1)).alias("n")).filter("n > 0"))

    def run(self, landing: str, files_per_trigger: int | None = None, name_glob: str | None = None) -> DataFrame:
        """Process every landed file not yet committed, then stop; return the games table."""
        apply_landed_files(self.store, landing, self.apply, files_per_trigger, name_glob)
        self.store.write("cursor", self.cursor_row())
        return self.result()

    def result(self) -> DataFrame:
        return visible(self.games.read())

    def cursor_row(self) -> DataFrame:
        """The cursor after all batches so far."""
        schema = "page int, at timestamp_ntz, n long, batch_id long"
        return advanced_cursor(self.initial_cursor, self.spark.read.schema(schema).parquet(self.store.path("applied")))


def stream_catalog_ingest(spark: SparkSession, landing: str, games: DataFrame, cursor: DataFrame, store: Store,
                          files_per_trigger: int | None = None, name_glob: str | None = None) -> DataFrame:
    """Run (or resume) the catalog stream over the files of folder ``landing`` and return the games table.

    ``name_glob`` restricts the stream to matching tables, each a file or a
    folder of files, when the folder holds other tables too.
    """
    return CatalogStream(store, games, cursor).run(landing, files_per_trigger, name_glob)
