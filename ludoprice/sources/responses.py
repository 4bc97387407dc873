"""Landed price-source responses: searches, offer lists, deals and storefront details.

Each source's HTTP answers are landed as rows with the request, its time,
the status and the JSON text.  These readers flatten them into offer and
quote rows with native JSON functions; nothing is parsed in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J

AGGREGATOR = "aggregator"
DEAL_SITE = "deal_site"
STOREFRONT = "storefront"

#: Shop name used when an aggregator offer names none.
DEFAULT_AGGREGATOR_SHOP = "IsThereAnyDeal"


def _ok(status_col: str, body_col: str):
    return (F.col(status_col) == 200) & J.parse(F.col(body_col)).isNotNull()


def latest_by_key(responses: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """The latest row per key by (requested_at, request_id), with the given columns.

    Only narrow columns travel through the aggregation; a key that is polled
    over and over collapses in the map-side partial aggregate.
    """
    pick = F.max_by(F.struct(*[F.col(c) for c in value_cols]),
                    F.struct("requested_at", "request_id")).alias("latest")
    return responses.groupBy(*keys).agg(pick).select(*keys, "latest.*")


def latest_request_ids(responses: DataFrame, key: str = "game_id") -> DataFrame:
    """``(key, request_id)`` of the latest response per key."""
    return latest_by_key(responses, [key], ["request_id"])


def latest_rows(responses: DataFrame, key: str = "game_id") -> DataFrame:
    """Whole latest rows per key: winners are picked on narrow columns, then the
    wide bodies are kept by a semi-join on the winning request ids."""
    return whole_rows(responses, latest_request_ids(responses, key), [key, "request_id"])


def whole_rows(responses: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The responses whose keys are in ``wanted``.

    Bodies leave through a generator, so that a later step parses only these:
    a filter on a parsed body would otherwise be moved below the join.
    """
    bodies = [c for c in responses.columns if c.endswith("body")]
    rest = [c for c in responses.columns if c not in bodies]
    return responses.join(wanted, keys, "left_semi").select(*rest, F.inline(F.array(F.struct(*bodies))))


def latest_responses(search: DataFrame, deals: DataFrame, storefront: DataFrame) -> DataFrame:
    """The most recent landed search response per source and game.

    Late-arriving rows count by their request time.  ``ok`` is true when the
    status is 200 and the (search) body parses; failed rows can win.
    """
    def shaped(df: DataFrame, source: str, body: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), "game_id", "request_id", "requested_at", "status",
                         F.coalesce(_ok("status", body), F.lit(False)).alias("ok"))

    unioned = (shaped(search, AGGREGATOR, "body")
               .unionByName(shaped(deals, DEAL_SITE, "search_body"))
               .unionByName(shaped(storefront, STOREFRONT, "search_body")))
    return latest_by_key(unioned, ["source", "game_id"], ["request_id", "requested_at", "status", "ok"])


def search_groups(search: DataFrame) -> DataFrame:
    """One matching group per ok search response: the query and its hits.

    ``hits`` is ``array<struct<pos, id, title>>`` in body order, 0-based.
    """
    v = J.parse(F.col("body"))
    hits = J.as_array(J.field(v, "$.data"))
    hit_structs = F.transform(
        F.coalesce(hits, F.array().cast("array<variant>")),
        lambda h, i: F.struct(i.cast("int").alias("pos"),
                              J.get(h, "$.id", "string").alias("id"),
                              J.get(h, "$.title", "string").alias("title")))
    return (search.filter((F.col("status") == 200) & v.isNotNull())
            .select("request_id", "game_id", "query", "requested_at", hit_structs.alias("hits")))


def aggregator_offers(offers: DataFrame, default_shop: str = DEFAULT_AGGREGATOR_SHOP,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per offer of every listing key in ok aggregator price responses, with the response's ``keep`` columns."""
    v = J.parse(F.col("body"))
    data = J.as_map(J.field(v, "$.data"))
    ok = offers.filter((F.col("status") == 200) & J.is_object(v) & data.isNotNull())
    keyed = ok.select("request_id", "plain", "requested_at", *keep, F.explode(data).alias("listing_key", "offers_v"))
    exploded = keyed.select("request_id", "plain", "requested_at", *keep, "listing_key",
                            F.posexplode(J.as_array(F.col("offers_v"))).alias("offer_pos", "o"))
    o = F.col("o")
    return exploded.select(
        "request_id", "listing_key", F.col("offer_pos").cast("int").alias("offer_pos"),
        J.number(J.field(o, "$.price_new")).alias("amount"),
        F.coalesce(J.get(o, "$.shop.name", "string"), F.lit(default_shop)).alias("shop"),
        F.coalesce(J.get(o, "$.url", "string"), F.lit("")).alias("url"),
        "plain", "requested_at", *keep,
    )


def deal_site_offers(deals: DataFrame) -> DataFrame:
    """One row per deal of ok deal-site responses, price text and its numeric value."""
    v = J.parse(F.col("deals_body"))
    ok = deals.filter((F.col("status") == 200) & J.is_object(v))
    exploded = ok.select("request_id", "game_id", "query", "requested_at", "search_body",
                         J.get(v, "$.info.title", "string").alias("info_title"),
                         F.posexplode(J.as_array(J.field(v, "$.deals"))).alias("deal_pos", "d"))
    d = F.col("d")
    price_text = J.get(d, "$.price", "string")
    return exploded.select(
        "request_id", "game_id", F.col("deal_pos").cast("int").alias("deal_pos"),
        F.coalesce(F.col("info_title"), F.col("query")).alias("listing_title"),
        price_text.alias("price_text"),
        price_text.try_cast("decimal(12,2)").alias("amount"),
        J.get(d, "$.storeID", "string").alias("store_id"),
        J.get(d, "$.dealID", "string").alias("deal_id"),
        "requested_at", "search_body",
    )


def storefront_details(storefront: DataFrame) -> DataFrame:
    """Final label, original label and discount of the first search hit's details."""
    details = J.parse(F.col("details_body"))
    app_id = J.get(J.parse(F.col("search_body")), "$[0].appid", "string")
    ok = storefront.filter((F.col("status") == 200) & J.is_object(details))
    entry = F.try_element_at(J.as_map(details), app_id)
    rows = ok.select("request_id", "game_id", "query", "requested_at",
                     app_id.alias("app_id"), entry.alias("entry"))
    data = J.field(F.col("entry"), "$.data")
    kept = rows.filter(F.coalesce(J.get(F.col("entry"), "$.success", "boolean"), F.lit(False))
                       & J.is_object(data))
    overview = J.field(F.col("entry"), "$.data.price_overview")
    has_overview = J.is_object(overview)
    final_label = F.when(has_overview,
                         F.coalesce(J.get(overview, "$.final_formatted", "string"), F.lit("N/A"))) \
        .when(F.coalesce(J.get(data, "$.is_free", "boolean"), F.lit(False)), F.lit("Gratuit")) \
        .otherwise(F.lit("N/A"))
    initial_label = F.when(has_overview, J.get(overview, "$.initial_formatted", "string"))
    discount = F.when(has_overview, F.coalesce(J.get(overview, "$.discount_percent", "int"), F.lit(0))) \
        .otherwise(F.lit(0))
    return kept.select("request_id", "game_id", "app_id",
                       J.get(data, "$.name", "string").alias("listing_title"),
                       final_label.alias("final_label"), initial_label.alias("initial_label"),
                       discount.alias("discount"), "query", "requested_at")


def response_outcomes(catalog_pages: DataFrame, search: DataFrame, offers: DataFrame,
                      deals: DataFrame, storefront: DataFrame) -> DataFrame:
    """Every landed response: source_table, status, whether the body parses, the key asked for, time and id.

    For catalog pages a parsing body must also hold a results array.  The key
    is a page, a game or a listing key.
    """
    def shaped(df: DataFrame, name: str, body: str, key: str, needs_results: bool = False) -> DataFrame:
        v = J.parse(F.col(body))
        parses = v.isNotNull()
        if needs_results:
            parses = parses & J.is_array(J.field(v, "$.results"))
        at, number = ("fetched_at", "fetch_id") if needs_results else ("requested_at", "request_id")
        return df.select(F.lit(name).alias("source_table"), "status",
                         F.coalesce(parses, F.lit(False)).alias("parses"),
                         F.col(key).cast("string").alias("key"),
                         F.col(at).cast("timestamp_ntz").alias("at"), F.col(number).alias("response_id"))

    return (shaped(catalog_pages, "catalog_pages", "body", "page", True)
            .unionByName(shaped(search, "search_responses", "body", "game_id"))
            .unionByName(shaped(offers, "offer_responses", "body", "plain"))
            .unionByName(shaped(deals, "deal_responses", "search_body", "game_id"))
            .unionByName(shaped(storefront, "storefront_responses", "search_body", "game_id")))


def response_health(catalog_pages: DataFrame, search: DataFrame, offers: DataFrame,
                    deals: DataFrame, storefront: DataFrame) -> DataFrame:
    """Landed responses per table, status and whether the body parses; keys counts distinct keys asked for."""
    outcomes = response_outcomes(catalog_pages, search, offers, deals, storefront)
    return outcomes.groupBy("source_table", "status", "parses").agg(
        F.count(F.lit(1)).alias("responses"), F.count_distinct("key").alias("keys"))
