"""The catalog paging cursor: pages after it, moving it, and its progress.

The cursor is a one-row table.  Where pages are read after it, its page number
is fetched first and enters the plan as a literal, so that the file scan can
skip all pages before it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import DEFAULT_NOW
from ..functions.formatting import naive_time
from ..sources.catalog import catalog_page_scan

PAGE_SIZE = 40


def cursor_page(cursor: DataFrame, initial: int = 0) -> DataFrame:
    """One row ``last_page``: the cursor of id 1, or ``initial`` when there is none."""
    return cursor.agg(F.coalesce(F.max(F.when(F.col("id") == 1, F.col("last_page"))), F.lit(initial))
                      .cast("int").alias("last_page"))


def page_number(cursor: DataFrame, initial: int = 0) -> int:
    """The last page read, as a number."""
    return cursor_page(cursor, initial).first()["last_page"]


def pages_after_cursor(pages: DataFrame, cursor: DataFrame, initial: int = 0) -> DataFrame:
    """Every landed fetch of a page beyond the cursor, all fetches kept."""
    return pages.filter(F.col("page") > page_number(cursor, initial))


def whole_pages(limit: int, page_size: int = PAGE_SIZE) -> int:
    """Pages needed to hold ``limit`` records: the limit rounded up to whole pages."""
    return -(-limit // page_size)


def scan_after_cursor(pages: DataFrame, cursor: DataFrame, limit: int | None = None,
                      max_pages: int | None = None, initial: int = 0) -> DataFrame:
    """catalog_page_scan starting at the page after the cursor."""
    return catalog_page_scan(pages, page_number(cursor, initial) + 1, limit, max_pages)


def union_page_batches(pages: DataFrame, cursor: DataFrame, limit: int = 100,
                       page_size: int = PAGE_SIZE, initial: int = 0) -> DataFrame:
    """Records of the next ceil(limit / page_size) whole pages after the cursor, cut to ``limit``.

    Repeats are kept: a game on two pages appears twice.
    """
    return scan_after_cursor(pages, cursor, limit, whole_pages(limit, page_size), initial)


def advance_cursor(cursor: DataFrame, batch: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """The id 1 cursor row moved to the batch's last page, stamped, with the batch size added.

    An empty batch leaves the row as it was, or absent if it was absent.
    """
    old = cursor.filter(F.col("id") == 1).select(
        "id", "last_page", F.col("last_extraction").cast("timestamp_ntz").alias("last_extraction"),
        F.col("total_games_extracted").cast("int").alias("total_games_extracted"))
    stats = batch.agg(F.max("page").alias("_page"), F.count(F.lit(1)).alias("_n"))
    totals = old.agg(F.coalesce(F.max("total_games_extracted"), F.lit(0)).alias("_old_total"))
    moved = stats.filter(F.col("_n") > 0).crossJoin(totals).select(
        F.lit(1).alias("id"), F.col("_page").cast("int").alias("last_page"),
        naive_time(now).alias("last_extraction"),
        (F.col("_old_total") + F.col("_n")).cast("int").alias("total_games_extracted"))
    unchanged = old.crossJoin(stats.filter(F.col("_n") == 0).select()).select(*old.columns)
    return moved.unionByName(unchanged)


def cursor_progress(cursor: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Next page, running total and the estimated id range of the last page."""
    row = cursor.agg(
        F.coalesce(F.max(F.when(F.col("id") == 1, F.col("last_page"))), F.lit(0)).alias("last_page"),
        F.coalesce(F.max(F.when(F.col("id") == 1, F.col("total_games_extracted"))), F.lit(0)).alias("total"))
    return row.select((F.col("last_page") + 1).cast("int").alias("next_page"), F.col("total").cast("int").alias("total"),
                      ((F.col("last_page") - 1) * page_size).cast("int").alias("range_start"),
                      (F.col("last_page") * page_size).cast("int").alias("range_end"))
