"""Composed jobs: ingest, refresh, pricing and clean-up runs over the stored tables.

Each job takes the landed and stored tables as DataFrames plus a
:class:`~ludoprice.store.Store` to write into, and returns the tables it
wrote, as read back.  Steps that later steps depend on are written first and
read back, which cuts the lineage and makes a lost executor cost one stage,
not the whole job.  The cursor is always written after the data it
describes, so a crash between the two re-reads pages instead of skipping them.

Only single-row counts ever reach the Python driver (to decide whether a
step runs at all); tables never do.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import DEFAULT_NOW
from ..functions.formatting import naive_time
from ..operators import comparison as CMP
from ..operators import cursor as CUR
from ..operators import history as H
from ..operators import merge as W
from ..operators import offers as O
from ..operators import queues as Q
from ..operators import repair as FIX
from ..operators import reports as R
from ..sources import catalog as C
from ..store import Store
from ..streaming import catalog as SC
from ..streaming import prices as SP

PAGE_SIZE = CUR.PAGE_SIZE


def _one_value(df: DataFrame, column: str):
    """The value of ``column`` in a one-row DataFrame (a count or a flag)."""
    row = df.select(column).first()
    return None if row is None else row[0]


def games_only_ingest(pages: DataFrame, games: DataFrame, store: Store, now: datetime = DEFAULT_NOW,
                      limit: int = 500) -> dict[str, DataFrame]:
    """Catalog half alone: pages from 1, ``limit`` rounded up to whole pages, merged partially.

    The cursor is neither read nor moved: this job always starts at page 1.
    """
    scan = C.catalog_page_scan(pages, 1, limit=None, max_pages=CUR.whole_pages(limit, PAGE_SIZE))
    batch = store.write("batch", C.parse_scan_lenient(scan, now))
    out = {"batch": batch}
    out["games"] = store.write("games", W.upsert_games_partial(games, batch, ["page", "pos"]))
    out["upsert_counts"] = store.write("upsert_counts", W.upsert_counts(games, batch))
    return out


def sequential_ingest(pages: DataFrame, games: DataFrame, cursor: DataFrame, prices: DataFrame, store: Store,
                      now: datetime = DEFAULT_NOW, limit: int = 50, seed_page: int = 64) -> dict[str, DataFrame]:
    """Self-contained ingest with the nullable dialect and full overwrites.

    The cursor table is migrated (and seeded at ``seed_page`` when empty), the
    next whole pages after it are read as the page scan reads them, rejects
    are quarantined, the batch overwrites all fields of stored keys, and the
    cursor moves only after the games table is written.
    """
    state = store.write("cursor_before", W.evolve_cursor(cursor, seed_page))
    scan = store.write("scan", CUR.scan_after_cursor(pages, state, limit=None,
                                                     max_pages=CUR.whole_pages(limit, PAGE_SIZE)))
    rows, rejects = C.parse_scan_nullable(scan, now)
    out = {"quarantine": store.write("quarantine", rejects)}
    batch = store.write("batch", rows)
    out["games"] = store.write("games", W.upsert_games_full(games, batch, ["page", "pos"]))
    out["upsert_counts"] = store.write("upsert_counts", W.upsert_counts(games, batch))
    out["cursor"] = store.write("cursor", CUR.advance_cursor(state, scan, now))
    out["cursor_progress"] = store.write("cursor_progress", CUR.cursor_progress(out["cursor"], PAGE_SIZE))
    out["duplicate_audit"] = store.write("duplicate_audit", R.duplicate_audit(out["games"], prices))
    return out


def _of_batch(batch: DataFrame, responses: DataFrame, store: Store, name: str) -> DataFrame:
    """The responses about games of the batch, written so that no other body is ever parsed.

    Spark moves filters on parsed bodies below a join; a written table stops them.
    """
    wanted = responses.join(batch.select("game_id").distinct(), "game_id", "left_semi")
    return store.write(name, wanted.select(*responses.columns))


def _batch_searches_and_offers(batch: DataFrame, search: DataFrame, offers: DataFrame,
                               store: Store) -> tuple[DataFrame, DataFrame]:
    """The batch's aggregator searches, and the price lists of their first hits."""
    searches = _of_batch(batch, search, store, "batch_searches")
    wanted = offers.join(O.hit_keys(searches), "plain", "left_semi")
    return searches, store.write("batch_offers", wanted.select(*offers.columns))


def gated_records(games: DataFrame, prices: DataFrame, search: DataFrame, offers: DataFrame, store: Store,
                  max_games: int | None = 50, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Price records of the work batch from the aggregator, where the listing's title matches the game's."""
    batch = store.write("work_batch", Q.work_batch(games, prices, max_games))
    searches, lists = _batch_searches_and_offers(batch, search, offers, store)
    titled = games.join(batch.select("game_id").distinct(), "game_id", "left_semi")
    return O.price_records(batch, O.gated_best_price(titled, searches, lists), now)


def cascade_records(games: DataFrame, prices: DataFrame, search: DataFrame, offers: DataFrame, deals: DataFrame,
                    store: Store, max_games: int | None = 50, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Price records of the work batch from the first source that answers: aggregator, then deal site."""
    batch = store.write("work_batch", Q.work_batch(games, prices, max_games))
    searches, lists = _batch_searches_and_offers(batch, search, offers, store)
    own_deals = _of_batch(batch, deals, store, "batch_deals")
    return O.source_cascade(batch, [O.aggregator_first_hit(searches, lists), O.deal_site_first_hit(own_deals)], now)


def incremental_refresh(pages: DataFrame, games: DataFrame, prices: DataFrame, cursor: DataFrame,
                        search: DataFrame, offers: DataFrame, store: Store, now: datetime = DEFAULT_NOW,
                        limit: int = 100, stale_days: int = 30, stale_limit: int = 20,
                        max_games: int = 50) -> dict[str, DataFrame]:
    """The default incremental run: touch stale games, ingest new pages, then price if anything changed.

    Pricing takes the best-rated unpriced games of the updated tables and runs
    only when a stored row was touched or a record was read.
    """
    stale = Q.stale_games(games, now, stale_days, stale_limit)
    keys = store.write("stale_keys", stale.select("game_id").distinct())
    touched_games = W.touch_rows(games, keys, now)
    touched = games.join(keys, "game_id", "left_semi").agg(F.count(F.lit(1)).alias("touched"))
    # The limit is rounded up to whole pages and every record of a page is kept,
    # however many it holds, because the cursor moves past it.
    scan = store.write("scan", CUR.scan_after_cursor(pages, cursor, limit=None,
                                                     max_pages=CUR.whole_pages(limit, PAGE_SIZE)))
    batch = store.write("batch", C.parse_scan_lenient(scan, now))
    out = {"games": store.write("games", W.upsert_games_partial(touched_games, batch, ["page", "pos"]))}
    counts = store.write("upsert_counts", W.upsert_counts(touched_games, batch))
    out["cursor"] = store.write("cursor", CUR.advance_cursor(cursor, scan, now))
    read = scan.agg(F.count(F.lit(1)).alias("read"))
    ingested = batch.agg(F.count(F.lit(1)).alias("ingested"))
    changes = store.write("changes", touched.crossJoin(read).crossJoin(ingested))
    changed = (F.col("touched") > 0) | (F.col("read") > 0)
    records = store.write("price_records", gated_records(out["games"], prices, search, offers, store, max_games, now)
                          .crossJoin(changes.filter(changed).select()))
    if _one_value(changes.select(changed.alias("ran")), "ran"):
        out["prices"] = store.write("prices", W.upsert_prices(prices, records, ["game_id"]))
    last_page = CUR.cursor_page(out["cursor"], 0)
    found = records.agg(F.count(F.lit(1)).alias("priced"),
                        F.count_if(F.col("price_label").isNotNull()).alias("found"))
    out["report"] = store.write("report", changes.crossJoin(counts).crossJoin(found).crossJoin(last_page).select(
        F.col("touched").cast("bigint"), F.col("ingested").cast("bigint"), "inserted", "updated",
        F.col("priced").cast("bigint"), F.col("found").cast("bigint"), F.col("last_page").cast("int")))
    return out


def ingest_price_report(pages: DataFrame, games: DataFrame, prices: DataFrame, cursor: DataFrame,
                        search: DataFrame, offers: DataFrame, store: Store, now: datetime = DEFAULT_NOW,
                        limit: int = 50, max_games: int = 15, history: Store | None = None) -> dict[str, DataFrame]:
    """Snapshot statistics, ingest the next whole pages, price a small batch, report the change.

    The report is one row: batch quality and the change against the snapshot.
    It is also added, with its time, to ``run_history`` in ``history``, a store
    that all runs share; without one, the history stays with this run.
    """
    before = store.write("stats_before", R.catalog_stats(games, prices))
    scan = store.write("scan", CUR.scan_after_cursor(pages, cursor, limit=None,
                                                     max_pages=CUR.whole_pages(limit, PAGE_SIZE)))
    batch = store.write("batch", C.parse_scan_lenient(scan, now))
    out = {"games": store.write("games", W.upsert_games_partial(games, batch, ["page", "pos"]))}
    out["cursor"] = store.write("cursor", CUR.advance_cursor(cursor, scan, now))
    records = store.write("price_records",
                          gated_records(out["games"], prices, search, offers, store, max_games, now))
    out["prices"] = store.write("prices", W.upsert_prices(prices, records, ["game_id"]))
    after = store.write("stats_after", R.catalog_stats(out["games"], out["prices"]))
    report = R.priced_batch_quality(records).crossJoin(R.run_delta(before, after))
    out["report"] = store.write("report", report)
    out["history"] = (history or store).append("run_history", out["report"].withColumn("run_at", naive_time(now)))
    return out


def prices_only_refresh(games: DataFrame, prices: DataFrame, search: DataFrame, offers: DataFrame, store: Store,
                        now: datetime = DEFAULT_NOW, max_games: int = 50) -> dict[str, DataFrame]:
    """Pricing half alone: gated aggregator quotes for the head of the unpriced queue.

    Misses are stored too (NULL price, score 0.0), so they leave the queue.
    """
    records = store.write("price_records", gated_records(games, prices, search, offers, store, max_games, now))
    out = {"prices": store.write("prices", W.upsert_prices(prices, records, ["game_id"]))}
    out["batch_quality"] = store.write("batch_quality", R.batch_quality(records))
    return out


def storefront_pricing(games: DataFrame, prices: DataFrame, storefront: DataFrame, store: Store,
                       now: datetime = DEFAULT_NOW, max_games: int = 50) -> dict[str, DataFrame]:
    """Price the work batch from the storefront's first search hit alone."""
    batch = store.write("work_batch", Q.work_batch(games, prices, max_games))
    quotes = O.storefront_first_hit(_of_batch(batch, storefront, store, "batch_storefront"))
    records = store.write("price_records", O.price_records(batch, quotes, now))
    out = {"prices": store.write("prices", W.upsert_prices(prices, records, ["game_id"]))}
    out["batch_quality"] = store.write("batch_quality", R.batch_quality(records))
    return out


def multi_source_pricing(games: DataFrame, prices: DataFrame, search: DataFrame, offers: DataFrame,
                         deals: DataFrame, store: Store, now: datetime = DEFAULT_NOW,
                         max_games: int = 50) -> dict[str, DataFrame]:
    """Price the work batch through the cascade: aggregator first, deal site second."""
    records = store.write("price_records", cascade_records(games, prices, search, offers, deals, store, max_games, now))
    out = {"prices": store.write("prices", W.upsert_prices(prices, records, ["game_id"]))}
    out["tier_counts"] = store.write("tier_counts", R.tier_counts(records))
    return out


def stale_refresh_batch(games: DataFrame, pages: DataFrame, now: datetime = DEFAULT_NOW,
                        days: int = 30) -> DataFrame:
    """Newest lenient catalog rows of every stale stored game, with their apply order.

    ``fetched_at`` of the page's latest fetch, then page and position order
    the rows, so the latest catalog record of a key is applied last.
    """
    keys = Q.stale_games(games, now, days, None).select("game_id").distinct()
    rows = C.lenient_rows(pages, now).filter(F.col("reject_reason").isNull())
    return rows.join(keys, "game_id", "left_semi").select("fetched_at", "page", "pos", *C.GAME_OUTPUT)


def stale_refresh_full(games: DataFrame, pages: DataFrame, store: Store, now: datetime = DEFAULT_NOW,
                       days: int = 30) -> dict[str, DataFrame]:
    """Refresh stale games with their newest catalog record, overwriting every field."""
    batch = store.write("batch", stale_refresh_batch(games, pages, now, days))
    return {"games": store.write("games", W.upsert_games_full(games, batch, ["fetched_at", "page", "pos"]))}


def catalog_backfill(pages: DataFrame, games: DataFrame, cursor: DataFrame, store: Store,
                     now: datetime = DEFAULT_NOW) -> dict[str, DataFrame]:
    """Recover games of pages the cursor has passed that were never stored.

    The latest usable fetch of each page counts, so a later failure hides
    nothing.  Stored games and the cursor stay as they are, and a second run
    finds nothing more.  Without a cursor no page has been passed.
    """
    passed = pages.filter(F.col("page") <= CUR.page_number(cursor, initial=-1))
    usable = C.with_page_state(passed).filter("reason is null").select(*pages.columns)
    rows = C.with_lenient_columns(C.catalog_records(C.latest_fetches(usable)), now).filter("reject_reason is null")
    missing = rows.join(games.select("game_id"), "game_id", "left_anti")
    found = W.fold_batch(missing, "game_id", ["page", "pos"], ["page", *W.GAME_VALUE_COLUMNS], [])
    out = {"recovered": store.write("recovered", found.select("last.page", "game_id", *[
        f"last.{c}" for c in W.GAME_VALUE_COLUMNS]))}
    columns = ["game_id", *W.GAME_VALUE_COLUMNS]
    out["games"] = store.write("games", games.select(*columns).unionByName(out["recovered"].select(*columns)))
    return out


def comparison_page_pricing(pages: DataFrame, games: DataFrame, prices: DataFrame, store: Store) -> dict[str, DataFrame]:
    """Price games from stored comparison pages and merge the quotes into the stored prices."""
    listings = store.write("listings", CMP.comparison_listings(pages))
    quotes = store.write("quotes", CMP.comparison_quotes(games, listings))
    return {"quotes": quotes, "prices": store.write("prices", W.upsert_prices(prices, quotes, ["game_id"]))}


def repair_stored_tables(games: DataFrame, prices: DataFrame, store: Store) -> dict[str, DataFrame]:
    """Leave the newest row of every game in both tables and keep the other rows beside them."""
    out = {}
    for name, table in (("games", games), ("prices", prices)):
        out[name] = store.write(name, FIX.newest_rows(table))
        out[f"{name}_set_aside"] = store.write(f"{name}_set_aside", FIX.set_aside(table, out[name]))
    return out


def run_history(pages: DataFrame, games: DataFrame, prices: DataFrame, search: DataFrame, offers: DataFrame,
                store: Store, history: Store | None = None) -> DataFrame:
    """The landed data replayed as one run per day, with one report row each.

    Records and quotes are those of the catalog and price streams.  The rows
    are also kept in the table ``days`` of ``history``, a store that all runs
    share: a day replayed again replaces its row, and days whose landed data
    is gone keep theirs.
    """
    records = store.write("records", SC.fetch_records(pages).filter("reject_reason is null")
                          .select("game_id", "fetched_at"))
    quotes = store.write("quotes", SP.response_quotes(offers, store.write("matches", SP.matched_games(games, search))))
    days = store.write("run_history", H.run_history(pages, games, prices, offers, records, quotes))
    (days.repartition(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_day")
     .parquet((history or store).path("days")))
    return days


def placeholder_cleanup(prices: DataFrame, store: Store, k: int = 5) -> dict[str, DataFrame]:
    """Purge placeholder price rows, count what each rule removed, and report the shops left."""
    out = {"purge_counts": store.write("purge_counts", W.purge_counts(prices))}
    survivors = store.write("prices", W.purge_placeholder_prices(prices))
    out["prices"] = survivors
    out["shop_summary"] = store.write("shop_summary", R.shop_summary(survivors))
    out["top_shops"] = store.write("top_shops", R.top_shops(survivors, k))
    return out


def similarity_upgrade(games: DataFrame, prices: DataFrame, cursor: DataFrame, store: Store,
                       seed_page: int = 0) -> dict[str, DataFrame]:
    """Add the score and extraction columns where missing, then report score coverage.

    The migration is additive and idempotent: run on its own output it
    writes the same tables again.
    """
    new_prices, new_cursor = W.evolve_schema(prices, cursor, seed_page)
    out = {"prices": store.write("prices", new_prices), "cursor": store.write("cursor", new_cursor)}
    out["score_coverage"] = store.write("score_coverage", R.score_coverage(games, out["prices"]))
    return out


def table_roundtrip(df: DataFrame, location: str, fmt: str = "parquet") -> DataFrame:
    """Write a table at ``location`` and read it back; an empty frame gives an empty table.

    Spark writes the schema even for an empty frame, so the read-back table
    keeps the column names and types.
    """
    df.write.mode("overwrite").format(fmt).save(location)
    return df.sparkSession.read.format(fmt).load(location)
