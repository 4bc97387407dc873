"""Queries over a folder of landed and stored tables.

Every function here takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns a lazy DataFrame; nothing is collected.  They are the
operators of the library applied with their default parameters.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import DEFAULT_NOW
from ..functions import formatting as FMT
from ..functions.text import PROFILES, normalize_title as normalize_col, title_terms as terms_col
from ..operators import catalog_versions as CV
from ..operators import cursor as CUR
from ..operators import evidence as E
from ..operators import history as H
from ..operators import matching as M
from ..operators import merge as W
from ..operators import offer_front as OF
from ..operators import offers as O
from ..operators import outages as OUT
from ..operators import queues as Q
from ..operators import reports as R
from ..operators import trends as TR
from ..operators import typed_search as TS
from ..operators import write_audit as WA
from ..sources import catalog as C
from ..sources import responses as S
from ..store import Store
from ..streaming import alerts as SA
from ..streaming import catalog as SC
from ..streaming import prices as SP
from ..tables import Tables
from . import jobs as JOB


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# Catalog pages -------------------------------------------------------------

def catalog_page_scan(spark: SparkSession, folder: str) -> DataFrame:
    return C.catalog_page_scan(_t(spark, folder).catalog_pages, start_page=1, limit=500)


def catalog_parse_lenient(spark: SparkSession, folder: str) -> DataFrame:
    return C.catalog_parse_lenient(_t(spark, folder).catalog_pages, DEFAULT_NOW)


def catalog_parse_nullable(spark: SparkSession, folder: str) -> DataFrame:
    """Second-dialect rows; rejected records go to a quarantine table first."""
    store = Store.for_run(spark, "catalog_parse_nullable")
    rows, rejects = C.catalog_parse_nullable(_t(spark, folder).catalog_pages, DEFAULT_NOW)
    store.write("quarantine", rejects)
    return rows


def parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return C.parse_rejects(_t(spark, folder).catalog_pages)


def failed_page_fetches(spark: SparkSession, folder: str) -> DataFrame:
    return C.failed_page_fetches(_t(spark, folder).catalog_pages)


def join_names(spark: SparkSession, folder: str) -> DataFrame:
    return C.join_names(_t(spark, folder).catalog_pages)


# Cursor ----------------------------------------------------------------------

def pages_after_cursor(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return CUR.pages_after_cursor(t.catalog_pages, t.ingest_cursor, initial=0)


def advance_cursor(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    batch = CUR.scan_after_cursor(t.catalog_pages, t.ingest_cursor, limit=None)
    return CUR.advance_cursor(t.ingest_cursor, batch, DEFAULT_NOW)


def cursor_progress(spark: SparkSession, folder: str) -> DataFrame:
    return CUR.cursor_progress(_t(spark, folder).ingest_cursor, page_size=40)


def union_page_batches(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return CUR.union_page_batches(t.catalog_pages, t.ingest_cursor, limit=100)


# Responses -------------------------------------------------------------------

def aggregator_offers(spark: SparkSession, folder: str) -> DataFrame:
    return S.aggregator_offers(_t(spark, folder).offer_responses).select(
        "request_id", "listing_key", "offer_pos", "amount", "shop", "url")


def deal_site_offers(spark: SparkSession, folder: str) -> DataFrame:
    return S.deal_site_offers(_t(spark, folder).deal_responses).select(
        "request_id", "game_id", "deal_pos", "listing_title", "price_text", "amount", "store_id", "deal_id")


def storefront_details(spark: SparkSession, folder: str) -> DataFrame:
    return S.storefront_details(_t(spark, folder).storefront_responses).select(
        "request_id", "game_id", "app_id", "listing_title", "final_label", "initial_label", "discount")


def latest_responses(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return S.latest_responses(t.search_responses, t.deal_responses, t.storefront_responses)


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """How current each price source's latest answers are, at the jobs' time."""
    t = _t(spark, folder)
    latest = S.latest_responses(t.search_responses, t.deal_responses, t.storefront_responses)
    return R.source_freshness(latest, DEFAULT_NOW, stale_days=7)


def response_health(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return S.response_health(t.catalog_pages, t.search_responses, t.offer_responses, t.deal_responses,
                             t.storefront_responses)


# Text and matching -------------------------------------------------------

def normalize_title(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    titles = (t.game_rows.select("title")
              .unionByName(t.shop_listings.select(F.col("listing_title").alias("title")))
              .distinct())
    return titles.select("title", *[normalize_col(F.col("title"), p).alias(p) for p in PROFILES])


def title_terms(spark: SparkSession, folder: str) -> DataFrame:
    titles = _t(spark, folder).game_rows.select("title").distinct()
    return titles.select("title", terms_col(normalize_col(F.col("title"), "full")).alias("terms"))


def _groups(spark: SparkSession, folder: str) -> DataFrame:
    return S.search_groups(_t(spark, folder).search_responses)


def group_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    return M.group_tfidf(_groups(spark, folder), profile="full")


def pair_similarity(spark: SparkSession, folder: str) -> DataFrame:
    return M.pair_similarity(_groups(spark, folder), profile="full")


def is_similar(spark: SparkSession, folder: str) -> DataFrame:
    return M.is_similar(M.pair_similarity(_groups(spark, folder), profile="full"), threshold=0.6)


def best_match_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    return M.best_match_tfidf(_groups(spark, folder), threshold=0.6, profile="full")


def best_match_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    return M.best_match_jaccard(_groups(spark, folder), threshold=0.3, profile="standard")


def best_match(spark: SparkSession, folder: str) -> DataFrame:
    return M.best_match(_groups(spark, folder), threshold=0.6, profile="standard")


def candidate_search(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return M.candidate_search(t.game_rows, t.shop_listings, k=5, store=Store.for_run(spark, "candidate_search"))


def typed_title_search(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog games that visitors meant by what they typed."""
    t = _t(spark, folder)
    return TS.typed_title_search(t.typed_searches, t.game_rows, k=5,
                                 store=Store.for_run(spark, "typed_title_search"))


# Merges ------------------------------------------------------------------

def _lenient_batch(t: Tables) -> DataFrame:
    return C.catalog_parse_lenient(t.catalog_pages, DEFAULT_NOW)


def upsert_games_partial(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return W.upsert_games_partial(t.game_rows, _lenient_batch(t), ["page", "pos"])


def upsert_games_full(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return W.upsert_games_full(t.game_rows, _lenient_batch(t), ["page", "pos"])


def upsert_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return W.upsert_counts(t.game_rows, _lenient_batch(t))


def storefront_records(storefront: DataFrame) -> DataFrame:
    """Storefront detail rows as price records: the query as title, fixed shop and score."""
    d = S.storefront_details(storefront)
    return d.select("game_id", F.col("query").alias("title"), F.col("final_label").alias("price_label"),
                    F.lit(O.STOREFRONT_SHOP).alias("shop"), F.lit(None).cast("string").alias("url"),
                    F.col("requested_at").alias("last_update"), F.lit(O.STOREFRONT_SCORE).alias("similarity_score"),
                    "request_id")


def upsert_prices(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return W.upsert_prices(t.price_rows, storefront_records(t.storefront_responses), ["last_update", "request_id"])


def touch_rows(spark: SparkSession, folder: str) -> DataFrame:
    games = _t(spark, folder).game_rows
    return W.touch_rows(games, Q.stale_games(games, DEFAULT_NOW, 30, 20), DEFAULT_NOW)


def purge_placeholder_prices(spark: SparkSession, folder: str) -> DataFrame:
    return W.purge_placeholder_prices(_t(spark, folder).price_rows)


def purge_counts(spark: SparkSession, folder: str) -> DataFrame:
    return W.purge_counts(_t(spark, folder).price_rows)


def evolve_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate a price table stored before scores existed, and the cursor table."""
    t = _t(spark, folder)
    store = Store.for_run(spark, "evolve_schema")
    prices, cursor = W.evolve_schema(t.price_rows.drop("similarity_score"), t.ingest_cursor)
    store.write("cursor", cursor)
    return store.write("prices", prices)


def nan_to_null(spark: SparkSession, folder: str) -> DataFrame:
    return W.nan_to_null(_t(spark, folder).game_rows)


# Queues ------------------------------------------------------------------

def stale_games(spark: SparkSession, folder: str) -> DataFrame:
    return Q.stale_games(_t(spark, folder).game_rows, DEFAULT_NOW, 30, 20)


def unpriced_queue(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return Q.unpriced_queue(t.game_rows, t.price_rows, 50)


def rematch_queue(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return Q.rematch_queue(t.game_rows, t.price_rows, 0.6, 50)


def work_batch(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return Q.work_batch(t.game_rows, t.price_rows, 50)


# Offers and quotes ---------------------------------------------------------

def cheapest_offer(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return O.cheapest_offer(O.all_offers(t.offer_responses, t.deal_responses)).select(
        "source", "request_id", "listing_key", "offer_pos", "amount")


def gated_best_price(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return O.gated_best_price(t.game_rows, t.search_responses, t.offer_responses)


def first_hit_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return O.first_hit_lookup(t.deal_responses, t.storefront_responses)


def store_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return O.store_lookup(S.deal_site_offers(_t(spark, folder).deal_responses))


def cascade_records(t: Tables, max_games: int | None = 50) -> DataFrame:
    return JOB.cascade_records(t.game_rows, t.price_rows, t.search_responses, t.offer_responses, t.deal_responses,
                               Store.for_run(t.spark, "pricing"), max_games)


def source_cascade(spark: SparkSession, folder: str) -> DataFrame:
    return cascade_records(_t(spark, folder))


def gated_records(t: Tables, max_games: int | None = 50) -> DataFrame:
    return JOB.gated_records(t.game_rows, t.price_rows, t.search_responses, t.offer_responses,
                             Store.for_run(t.spark, "pricing"), max_games)


def price_records(spark: SparkSession, folder: str) -> DataFrame:
    return gated_records(_t(spark, folder))


def price_label(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return O.price_label_rows(t.offer_responses, t.deal_responses)


def price_quote_union(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return O.price_quote_union(t.game_rows, t.search_responses, t.offer_responses, t.deal_responses,
                               t.storefront_responses)


# Formats -----------------------------------------------------------------

def listing_url(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    product = (t.storefront_responses.filter(F.try_parse_json(F.col("search_body")).isNotNull())
               .select(F.lit("product").alias("style"), F.col("request_id").alias("ref"), F.lit(0).alias("pos"),
                       FMT.listing_url(F.try_variant_get(F.try_parse_json(F.col("search_body")), "$[0].appid",
                                                         "string"), FMT.PRODUCT_URL_TEMPLATE).alias("url")))
    redirect = S.deal_site_offers(t.deal_responses).select(
        F.lit("redirect").alias("style"), F.col("request_id").alias("ref"), F.col("deal_pos").alias("pos"),
        FMT.listing_url(F.col("deal_id"), FMT.REDIRECT_URL_TEMPLATE).alias("url"))
    search = t.game_rows.select(F.lit("search").alias("style"), F.col("game_id").alias("ref"), F.lit(0).alias("pos"),
                                FMT.search_url(F.col("title"), FMT.SEARCH_URL_TEMPLATE).alias("url"))
    return product.unionByName(redirect).unionByName(search)


def quality_tier(spark: SparkSession, folder: str) -> DataFrame:
    p = _t(spark, folder).price_rows
    s = F.col("similarity_score")
    return p.select("game_id", "similarity_score",
                    FMT.quality_tier(s, FMT.FOUR_TIERS, FMT.FOUR_TIERS_FLOOR).alias("tier4"),
                    FMT.quality_tier(s, FMT.THREE_TIERS, FMT.THREE_TIERS_FLOOR).alias("tier3"))


def format_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    g = _t(spark, folder).game_rows
    return g.select("game_id", "last_update", FMT.format_timestamp(F.col("last_update")).alias("last_update_text"))


# Reports -----------------------------------------------------------------

def similarity_stats(spark: SparkSession, folder: str) -> DataFrame:
    return R.similarity_stats(_t(spark, folder).price_rows)


def catalog_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return R.catalog_stats(t.game_rows, t.price_rows)


def duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return R.duplicate_audit(t.game_rows, t.price_rows)


def status_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return R.status_report(t.game_rows, t.price_rows, t.ingest_cursor)


def shop_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.shop_summary(_t(spark, folder).price_rows)


def score_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return R.score_coverage(t.game_rows, t.price_rows)


def top_shops(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_shops(_t(spark, folder).price_rows, 5)


def batch_quality(spark: SparkSession, folder: str) -> DataFrame:
    return R.batch_quality(gated_records(_t(spark, folder), 50))


def priced_batch_quality(spark: SparkSession, folder: str) -> DataFrame:
    return R.priced_batch_quality(gated_records(_t(spark, folder), 50))


# Jobs ----------------------------------------------------------------------

def games_only_ingest(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    out = JOB.games_only_ingest(t.catalog_pages, t.game_rows, Store.for_run(spark, "games_only_ingest"),
                                DEFAULT_NOW, limit=500)
    return out["games"]


def sequential_ingest(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    out = JOB.sequential_ingest(t.catalog_pages, t.game_rows, t.ingest_cursor, t.price_rows,
                                Store.for_run(spark, "sequential_ingest"), DEFAULT_NOW, limit=50)
    return out["games"]


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    out = JOB.incremental_refresh(t.catalog_pages, t.game_rows, t.price_rows, t.ingest_cursor,
                                  t.search_responses, t.offer_responses,
                                  Store.for_run(spark, "incremental_refresh"), DEFAULT_NOW, limit=100)
    return out["report"]


def _ingest_price_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    out = JOB.ingest_price_report(t.catalog_pages, t.game_rows, t.price_rows, t.ingest_cursor,
                                  t.search_responses, t.offer_responses,
                                  Store.for_run(spark, "ingest_price_report"), DEFAULT_NOW,
                                  history=Store.shared(spark, "ingest_price_report"))
    return out["report"]


def ingest_price_report(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_price_report(spark, folder).select(
        "priced", "mean_score", "high_quality", "new_games", "new_prices", "score_change",
        "coverage_before", "coverage_after")


def run_delta(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_price_report(spark, folder).select(
        "new_games", "new_prices", "score_change", "coverage_before", "coverage_after")


def prices_only_refresh(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    out = JOB.prices_only_refresh(t.game_rows, t.price_rows, t.search_responses, t.offer_responses,
                                  Store.for_run(spark, "prices_only_refresh"), DEFAULT_NOW, max_games=50)
    return out["prices"]


def storefront_pricing(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    out = JOB.storefront_pricing(t.game_rows, t.price_rows, t.storefront_responses,
                                 Store.for_run(spark, "storefront_pricing"), DEFAULT_NOW, max_games=50)
    return out["prices"]


def multi_source_pricing(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    out = JOB.multi_source_pricing(t.game_rows, t.price_rows, t.search_responses, t.offer_responses,
                                   t.deal_responses, Store.for_run(spark, "multi_source_pricing"), DEFAULT_NOW,
                                   max_games=50)
    return out["prices"]


def stale_refresh_full(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    out = JOB.stale_refresh_full(t.game_rows, t.catalog_pages, Store.for_run(spark, "stale_refresh_full"),
                                 DEFAULT_NOW, days=30)
    return out["games"]


def placeholder_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    out = JOB.placeholder_cleanup(_t(spark, folder).price_rows, Store.for_run(spark, "placeholder_cleanup"))
    return out["purge_counts"]


def similarity_upgrade(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    out = JOB.similarity_upgrade(t.game_rows, t.price_rows, t.ingest_cursor,
                                 Store.for_run(spark, "similarity_upgrade"))
    return out["score_coverage"]


def catalog_backfill(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return JOB.catalog_backfill(t.catalog_pages, t.game_rows, t.ingest_cursor,
                                Store.for_run(spark, "catalog_backfill"))["recovered"]


def comparison_page_pricing(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    out = JOB.comparison_page_pricing(t.shop_html, t.game_rows, t.price_rows,
                                      Store.for_run(spark, "comparison_page_pricing"))
    return out["quotes"].drop("title", "shop")


def repair_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return JOB.repair_stored_tables(t.game_rows, t.price_rows, Store.for_run(spark, "repair_stored_tables"))["games"]


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return JOB.run_history(t.catalog_pages, t.game_rows, t.price_rows, t.search_responses, t.offer_responses,
                           Store.for_run(spark, "run_history"), Store.shared(spark, "run_history"))


def source_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Every outage of every source, with the requests it left unanswered."""
    t = _t(spark, folder)
    return OUT.source_outages(S.response_outcomes(t.catalog_pages, t.search_responses, t.offer_responses, t.deal_responses,
                                                  t.storefront_responses))


def price_write_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each price was right when it was written to the store, and since when it no longer is."""
    t = _t(spark, folder)
    return WA.price_write_audit(t.price_writes, t.offer_responses)


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    return H.price_history(_t(spark, folder).offer_responses)


def catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each game's catalog record, with the time it held."""
    return CV.catalog_history(_t(spark, folder).catalog_pages)


def undominated_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Each game's offers that no other beats in price, freshness and match together."""
    t = _t(spark, folder)
    return OF.undominated_offers(t.game_rows, t.search_responses, t.offer_responses)


def genre_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """What the games of each genre cost, week by week."""
    t = _t(spark, folder)
    return TR.genre_price_trend(t.game_rows, t.search_responses, t.offer_responses, region="eu")


def match_quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """How many games were searched and how well they matched over the last 7 and 30 days, for every day."""
    store = Store.for_run(spark, "match_quality_trend")
    return TR.match_quality_trend(store.write("daily", TR.daily_matches(_groups(spark, folder))), spans=(7, 30))


def price_evidence_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return E.price_evidence(t.price_rows, t.search_responses, t.offer_responses, t.deal_responses,
                            t.storefront_responses, Store.for_run(spark, "price_evidence_audit"))


def table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    store = Store.for_run(spark, "table_roundtrip")
    return JOB.table_roundtrip(_t(spark, folder).game_rows, store.path("games"), "parquet")


# Stored HTML -------------------------------------------------------------


# Streams -------------------------------------------------------------------

def stream_catalog_ingest(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    store = Store.for_run(spark, "stream_catalog_ingest")
    return SC.stream_catalog_ingest(spark, folder, t.game_rows, t.ingest_cursor, store,
                                    name_glob="catalog_pages.parquet")


def stream_price_refresh(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    store = Store.for_run(spark, "stream_price_refresh")
    return SP.stream_price_refresh(spark, folder, t.game_rows, t.search_responses, t.price_rows, store,
                                   name_glob="offer_responses.parquet")


def low_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every game that became cheaper than ever before, reported as the answers landed."""
    t = _t(spark, folder)
    return SA.low_price_alerts(spark, folder, t.game_rows, t.search_responses, Store.for_run(spark, "low_price_alerts"),
                               name_glob="offer_responses.parquet")


# Reference SQL -------------------------------------------------------------

SQL_FOLDER = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """SQL stating what some queries return, for DuckDB over the same tables as views.

    Keys are query names; each file sits in ``sql/`` beside this module.
    """
    return {p.stem: p.read_text() for p in sorted(SQL_FOLDER.glob("*.sql"))}
