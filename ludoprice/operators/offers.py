"""Offers and quotes: cheapest offer, gated aggregator price, first-hit lookups,
store names, the source cascade and price records.

Prices from different sources are never compared: euro and dollar labels
share the price column only as display text.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import DEFAULT_NOW
from ..functions import json as J
from ..functions.formatting import (PRODUCT_URL_TEMPLATE, REDIRECT_URL_TEMPLATE, dollar_label, euro_label,
                                    listing_url, naive_time)
from ..sources.responses import (AGGREGATOR, DEAL_SITE, DEFAULT_AGGREGATOR_SHOP, STOREFRONT, aggregator_offers,
                                 deal_site_offers, latest_rows, search_groups, storefront_details)
from .matching import ROUND_PLACES, with_best_match, with_candidates

AGGREGATOR_GATE = 0.5
AGGREGATOR_FIRST_HIT_SCORE = 0.9
DEAL_SITE_SCORE = 0.8
STOREFRONT_SCORE = 0.8
STOREFRONT_SHOP = "Storefront"
CASCADE_AGGREGATOR_SHOP = "Unknown"

# Deal-site store ids and their shop names.
STORE_NAMES = {
    "1": "Steam", "2": "GamersGate", "3": "GreenManGaming", "7": "GOG", "8": "Origin",
    "11": "Humble Store", "13": "Uplay", "15": "Fanatical", "25": "Epic Games Store",
}

QUOTE_COLUMNS = ["game_id", "listing_title", "price_label", "shop", "url", "similarity_score"]


def cheapest_offer(offers: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The lowest-priced offer per listing; NULL amounts rank last, earliest offer wins ties.

    ``offers`` needs ``offer_pos`` and ``amount``; every other column of the
    winning offer is carried along.  The pick is a partial aggregate, so a
    long offer list is reduced map-side.
    """
    keys = keys or ["source", "request_id", "listing_key"]
    rest = [c for c in offers.columns if c not in keys]
    order = F.struct(F.col("amount").isNull(), F.col("amount"), F.col("offer_pos"))
    return (offers.groupBy(*keys)
            .agg(F.min_by(F.struct(*[F.col(c) for c in rest]), order).alias("best"))
            .select(*keys, "best.*"))


def all_offers(offer_responses: DataFrame, deal_responses: DataFrame) -> DataFrame:
    """Aggregator and deal-site offers in one shape for :func:`cheapest_offer`."""
    agg = aggregator_offers(offer_responses).select(
        F.lit(AGGREGATOR).alias("source"), "request_id", "listing_key", "offer_pos", "amount")
    deals = deal_site_offers(deal_responses).select(
        F.lit(DEAL_SITE).alias("source"), "request_id", F.lit(None).cast("string").alias("listing_key"),
        F.col("deal_pos").alias("offer_pos"), F.col("amount").cast("double").alias("amount"))
    return agg.unionByName(deals)


def store_name(store_id: Column) -> Column:
    """Shop name of a deal-site store id; other ids give 'Store <id>', NULL gives 'Store '.

    The id list is a literal map inside the expression, so no join is needed.
    """
    names = F.create_map(*[x for k, v in STORE_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(names, store_id),
                      F.concat(F.lit("Store "), F.coalesce(store_id, F.lit(""))))


def store_lookup(deal_offers: DataFrame) -> DataFrame:
    """Each deal-site offer with its store's shop name."""
    return deal_offers.select("request_id", "deal_pos", "store_id", store_name(F.col("store_id")).alias("shop"))


def game_titles(games: DataFrame) -> DataFrame:
    """One title per game: the first by title order (NULL titles only when there is no other)."""
    return games.groupBy("game_id").agg(F.min("title").alias("title"))


def _ok_latest(responses: DataFrame, bodies: list[str]) -> DataFrame:
    """Latest row per game, kept only if its status is 200 and its bodies parse."""
    latest = latest_rows(responses, "game_id")
    ok = F.col("status") == 200
    for b in bodies:
        ok = ok & J.parse(F.col(b)).isNotNull()
    return latest.filter(ok)


def latest_cheapest_offers(offer_responses: DataFrame, default_shop: str) -> DataFrame:
    """Cheapest offer under key p of the latest ok price response of every listing key p.

    The latest ok response per key is chosen on narrow columns (a partial
    aggregate, so the popular key's many responses collapse map-side); only
    the winners' bodies are then kept by a semi-join, exploded and reduced.
    """
    ok = offer_responses.filter((F.col("status") == 200) & J.parse(F.col("body")).isNotNull())
    latest = latest_rows(ok, "plain")
    offers = aggregator_offers(latest, default_shop).filter(F.col("listing_key") == F.col("plain"))
    return cheapest_offer(offers.select("request_id", "plain", "listing_key", "offer_pos", "amount", "shop", "url"),
                          keys=["request_id", "plain", "listing_key"])


def _hit_zero(search: DataFrame) -> DataFrame:
    """Latest ok search per game with its first hit."""
    latest = _ok_latest(search, ["body"])
    groups = search_groups(latest)
    return groups.withColumn("hit0", F.try_element_at(F.col("hits"), F.lit(1)))


def hit_keys(search: DataFrame) -> DataFrame:
    """``plain``: the listing keys of the first hits of every game's latest ok search."""
    return _hit_zero(search).select(F.col("hit0.id").alias("plain")).where("plain is not null").distinct()


def passing_hits(games: DataFrame, search: DataFrame, gate: float = AGGREGATOR_GATE,
                 first: int | None = None) -> DataFrame:
    """Hits of every game's latest search that match its title: (game_id, plain, listing_title, similarity_score).

    Each of the ``first`` hits (None: all) is scored by itself against the
    catalog title with :func:`best_match` (profile standard).
    """
    hits = F.col("hits") if first is None else F.slice("hits", 1, first)
    found = search_groups(_ok_latest(search, ["body"])).select("game_id", "request_id", F.explode(hits).alias("hit"))
    groups = (found.filter(F.col("hit.id").isNotNull() & F.col("hit.title").isNotNull())
              .join(game_titles(games), "game_id")
              .select("game_id", "request_id", F.col("title").alias("query"), F.array("hit").alias("hits"),
                      F.col("hit.id").alias("plain"), F.col("hit.title").alias("listing_title")))
    scored = with_best_match(with_candidates(groups, "standard"))
    return scored.filter(F.round(F.col("score"), ROUND_PLACES) >= F.lit(gate)).select(
        "game_id", "plain", "listing_title", F.col("score").alias("similarity_score"))


def gated_best_price(games: DataFrame, search: DataFrame, offer_responses: DataFrame,
                     gate: float = AGGREGATOR_GATE, default_shop: str = DEFAULT_AGGREGATOR_SHOP) -> DataFrame:
    """Aggregator quote per game when its first search hit really matches the title.

    When hit 0 passes ``gate``, the cheapest offer of the latest ok price
    list under the hit's id is the quote, with the real score.
    """
    best = latest_cheapest_offers(offer_responses, default_shop)
    return passing_hits(games, search, gate, first=1).join(best.select("plain", "amount", "shop", "url"), "plain").select(
        "game_id", "listing_title", euro_label(F.col("amount")).alias("price_label"),
        "shop", "url", "similarity_score")


def aggregator_first_hit(search: DataFrame, offer_responses: DataFrame,
                         default_shop: str = CASCADE_AGGREGATOR_SHOP,
                         score: float = AGGREGATOR_FIRST_HIT_SCORE) -> DataFrame:
    """Aggregator quote from hit 0 taken unchecked, with a fixed score."""
    hits = _hit_zero(search).select("game_id", F.col("hit0.id").alias("plain"),
                                    F.col("hit0.title").alias("listing_title")).filter(F.col("plain").isNotNull())
    best = latest_cheapest_offers(offer_responses, default_shop)
    return hits.join(best.select("plain", "amount", "shop", "url"), "plain").select(
        "game_id", "listing_title", euro_label(F.col("amount")).alias("price_label"), "shop", "url",
        F.lit(score).alias("similarity_score"))


def deal_site_first_hit(deal_responses: DataFrame, redirect_template: str = REDIRECT_URL_TEMPLATE,
                        score: float = DEAL_SITE_SCORE) -> DataFrame:
    """Deal-site quote: hit 0 needs a gameID; the cheapest of its deals wins."""
    latest = _ok_latest(deal_responses, ["search_body", "deals_body"])
    with_hit = latest.filter(J.get(J.parse(F.col("search_body")), "$[0].gameID", "string").isNotNull())
    deals = deal_site_offers(with_hit).select(
        "request_id", "game_id", F.col("deal_pos").alias("offer_pos"), F.col("amount").cast("double").alias("amount"),
        "listing_title", "price_text", "store_id", "deal_id")
    best = cheapest_offer(deals, keys=["request_id", "game_id"])
    return best.select(
        "game_id", "listing_title", dollar_label(F.col("price_text")).alias("price_label"),
        store_name(F.col("store_id")).alias("shop"), listing_url(F.col("deal_id"), redirect_template).alias("url"),
        F.lit(score).alias("similarity_score"))


def storefront_first_hit(storefront: DataFrame, product_template: str = PRODUCT_URL_TEMPLATE,
                         shop: str = STOREFRONT_SHOP, score: float = STOREFRONT_SCORE) -> DataFrame:
    """Storefront quote: hit 0 needs an appid and details that succeeded."""
    latest = _ok_latest(storefront, ["search_body", "details_body"])
    details = storefront_details(latest).filter(F.col("app_id").isNotNull())
    return details.select(
        "game_id", "listing_title", F.col("final_label").alias("price_label"), F.lit(shop).alias("shop"),
        listing_url(F.col("app_id"), product_template).alias("url"), F.lit(score).alias("similarity_score"))


def first_hit_lookup(deal_responses: DataFrame, storefront: DataFrame,
                     redirect_template: str = REDIRECT_URL_TEMPLATE,
                     product_template: str = PRODUCT_URL_TEMPLATE,
                     storefront_shop: str = STOREFRONT_SHOP) -> DataFrame:
    """Quotes of the deal site and the storefront, hit 0 taken unchecked."""
    deal = deal_site_first_hit(deal_responses, redirect_template).select(
        F.lit(DEAL_SITE).alias("source"), *QUOTE_COLUMNS)
    store = storefront_first_hit(storefront, product_template, storefront_shop).select(
        F.lit(STOREFRONT).alias("source"), *QUOTE_COLUMNS)
    return deal.unionByName(store)


def price_quote_union(games: DataFrame, search: DataFrame, offer_responses: DataFrame,
                      deal_responses: DataFrame, storefront: DataFrame) -> DataFrame:
    """Every source's quote per game, one row per source that answered."""
    agg = gated_best_price(games, search, offer_responses).select(F.lit(AGGREGATOR).alias("source"), *QUOTE_COLUMNS)
    return agg.unionByName(first_hit_lookup(deal_responses, storefront))


def price_records(batch: DataFrame, quotes: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """One record per batch game, platform PC; a miss has NULL price fields and score 0.0."""
    q = quotes.select("game_id", "price_label", "shop", "url", "similarity_score")
    return batch.select("game_id", "title").join(q, "game_id", "left").select(
        "game_id", "title", F.lit("PC").alias("platform"), "price_label", "shop", "url",
        naive_time(now).alias("last_update"),
        F.coalesce(F.col("similarity_score").cast("double"), F.lit(0.0)).alias("similarity_score"))


def source_cascade(batch: DataFrame, quotes_by_priority: list[DataFrame], now: datetime = DEFAULT_NOW) -> DataFrame:
    """One quote per game from the first source that answers, in priority order.

    Sources are unioned with their priority and the lowest priority wins per
    game (``min_by``); amounts are never compared across sources.
    """
    ranked = None
    for prio, quotes in enumerate(quotes_by_priority):
        q = quotes.select(*QUOTE_COLUMNS).withColumn("_prio", F.lit(prio))
        ranked = q if ranked is None else ranked.unionByName(q)
    wanted = ranked.join(batch.select("game_id"), "game_id", "left_semi")
    first = (wanted.groupBy("game_id")
             .agg(F.min_by(F.struct(*[F.col(c) for c in QUOTE_COLUMNS if c != "game_id"]), F.col("_prio"))
                  .alias("q"))
             .select("game_id", "q.*"))
    return price_records(batch, first, now)


def price_label_rows(offer_responses: DataFrame, deal_responses: DataFrame) -> DataFrame:
    """Display labels of every aggregator offer (euro) and deal-site deal (dollar)."""
    agg = aggregator_offers(offer_responses).select(
        F.lit(AGGREGATOR).alias("source"), "request_id", "offer_pos", "listing_key",
        euro_label(F.col("amount")).alias("price_label"))
    deals = deal_site_offers(deal_responses).select(
        F.lit(DEAL_SITE).alias("source"), "request_id", F.col("deal_pos").alias("offer_pos"),
        F.lit(None).cast("string").alias("listing_key"), dollar_label(F.col("price_text")).alias("price_label"))
    return agg.unionByName(deals)
