"""Stored prices checked against everything the price sources ever answered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.formatting import euro_label
from ..sources.responses import aggregator_offers, deal_site_offers, search_groups, storefront_details
from ..store import Store

#: An amount with the currency sign before or after it, white space allowed.
PRICE_TEXT = r"^\s*([€$]?)\s*([0-9]+)(?:[.,]([0-9]+))?\s*([€$]?)\s*$"
NO_PRICE = ["", "N/A"]


def price_key(label: Column) -> Column:
    """One text for all ways to write a price: '$12.5' and '$12.50' agree, and so do '14,99€' and '14.99€'.

    A label without an amount stands for itself.
    """
    def part(group: int) -> Column:
        return F.regexp_extract(label, PRICE_TEXT, group)

    whole = F.regexp_replace(part(2), "^0+(?=[0-9])", "")
    decimals = F.regexp_replace(part(3), "0+$", "")
    return F.when(part(2) != "", F.concat(part(1), part(4), whole, F.lit("."), decimals)).otherwise(label)


def price_evidence(prices: DataFrame, search: DataFrame, offers: DataFrame, deals: DataFrame,
                   storefront: DataFrame, store: Store | None = None) -> DataFrame:
    """Per stored game and price label: was that price ever quoted for the game, and when last?

    verdict is 'no_price', 'confirmed', 'contradicted' (the game has other
    quotes only) or 'unquoted'.  A game's aggregator quotes are those of every
    listing its searches ever returned.  Price lists are reduced to their
    distinct prices first and meet a game only where a stored price equals one
    of them, so a popular listing isn't copied out for each of its games.

    The quotes are written to the store, so each answer is parsed once.  All
    sides grow with the catalog, so they meet in sorted joins: none is small
    enough to be sent whole to every executor.
    """
    store = store or Store.for_run(prices.sparkSession, "price_evidence")
    stored = (prices.groupBy("game_id", "price_label").agg(F.count(F.lit(1)).alias("stored"))
              .withColumn("key", price_key(F.col("price_label"))))
    wanted = stored.filter(F.col("price_label").isNotNull() & ~F.col("price_label").isin(NO_PRICE))
    # Amounts repeat, so each distinct one is written as a price only once per listing.
    amounts = (aggregator_offers(offers).filter("amount is not null").groupBy("listing_key", "amount")
               .agg(F.max("requested_at").alias("at")))
    listed = store.write("listed", amounts.groupBy("listing_key", price_key(euro_label(F.col("amount"))).alias("key"))
                         .agg(F.max("at").alias("at")).filter("key is not null")).hint("merge")
    hits = store.write("hits", search_groups(search).select("game_id", F.explode("hits.id").alias("listing_key"))
                       .filter("listing_key is not null").distinct()).hint("merge")
    direct = store.write("direct", deal_site_offers(deals).filter("amount is not null")
              .select("game_id", price_key(F.concat(F.lit("$"), F.col("amount").cast("string"))).alias("key"),
                      "requested_at")
              .unionByName(storefront_details(storefront).filter(~F.col("final_label").isin(NO_PRICE))
                           .select("game_id", price_key(F.col("final_label")).alias("key"), "requested_at"))
                         .groupBy("game_id", "key").agg(F.max("requested_at").alias("at")))
    agreeing = (wanted.select("game_id", "key").distinct().join(hits, "game_id").join(listed, ["listing_key", "key"])
                .select("game_id", "key", "at").unionByName(direct)
                .groupBy("game_id", "key").agg(F.max("at").alias("at")))
    quoted = (hits.join(listed.select("listing_key"), "listing_key", "left_semi").select("game_id")
              .unionByName(direct.select("game_id")).distinct().withColumn("quoted", F.lit(True)))
    verdict = (F.when(F.col("price_label").isNull() | F.col("price_label").isin(NO_PRICE), "no_price")
               .when(F.col("at").isNotNull(), "confirmed")
               .when(F.col("quoted"), "contradicted").otherwise("unquoted"))
    return (stored.join(agreeing.hint("merge"), ["game_id", "key"], "left").join(quoted.hint("merge"), "game_id", "left")
            .withColumn("verdict", verdict)
            .select("game_id", "price_label", "stored", "verdict",
                    F.when(F.col("verdict") == "confirmed", F.col("at")).cast("timestamp_ntz").alias("last_quoted")))
