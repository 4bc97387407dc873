"""Best-price refresh as a resumable stream of landed aggregator price lists.

The static side is the match of every game to the aggregator: its latest ok
search response, the first hit scored against the catalog title, kept when
the score passes the gate.  Each streamed ok price response for listing key
``p`` quotes every game whose passing first hit is ``p``: the cheapest offer
under ``p``, a euro label, the game's match score and the response time.
Quotes merge into the stored prices with the price upsert rules, in
``(requested_at, request_id)`` order whatever the micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.formatting import euro_label
from ..operators import merge as W
from ..operators.matching import ROUND_PLACES, with_best_match, with_candidates
from ..operators.offers import AGGREGATOR_GATE, cheapest_offer, game_titles
from ..sources.responses import DEFAULT_AGGREGATOR_SHOP, aggregator_offers, latest_rows, search_groups
from ..store import Store
from .keyed import KeyedTable, as_state, merge_ordered, visible
from .landing import apply_landed_files

SEQ = ["requested_at", "request_id"]
SEQ_TYPE = "struct<requested_at: timestamp_ntz, request_id: bigint>"
PRICE_COLUMNS = ["title", "price_label", "shop", "url", "last_update", "similarity_score"]


def matched_games(games: DataFrame, search: DataFrame, gate: float = AGGREGATOR_GATE) -> DataFrame:
    """Games whose latest ok search has a first hit that passes the gate: (game_id, title, plain, score)."""
    ok = search.filter((F.col("status") == 200) & J.parse(F.col("body")).isNotNull())
    hits = (search_groups(latest_rows(ok, "game_id"))
            .withColumn("hit0", F.try_element_at(F.col("hits"), F.lit(1)))
            .join(game_titles(games), "game_id"))
    groups = hits.select("game_id", "request_id", F.col("title").alias("query"), F.array(F.col("hit0")).alias("hits"),
                         F.col("hit0.id").alias("plain"), F.col("title").alias("game_title")) \
        .filter(F.col("plain").isNotNull() & F.col("hits")[0]["title"].isNotNull())
    scored = with_best_match(with_candidates(groups, "standard"))
    return scored.filter(F.round(F.col("score"), ROUND_PLACES) >= F.lit(gate)).select(
        "game_id", F.col("game_title").alias("title"), "plain", F.col("score").alias("match_score"))


def response_quotes(responses: DataFrame, matches: DataFrame,
                    default_shop: str = DEFAULT_AGGREGATOR_SHOP) -> DataFrame:
    """Price records from ok price responses for every matched game of their listing key."""
    offers = aggregator_offers(responses, default_shop).filter(F.col("listing_key") == F.col("plain"))
    best = cheapest_offer(offers.select("request_id", "plain", "requested_at", "listing_key", "offer_pos",
                                        "amount", "shop", "url"),
                          keys=["request_id", "plain", "requested_at", "listing_key"])
    return best.join(matches, "plain").select(
        "game_id", "title", euro_label(F.col("amount")).alias("price_label"), "shop", "url",
        F.col("requested_at").cast("timestamp_ntz").alias("last_update"),
        F.col("match_score").cast(W.SCORE_TYPE).alias("similarity_score"),
        "requested_at", "request_id")


def price_refresh_batch(offers: DataFrame, matches: DataFrame, prices: DataFrame) -> DataFrame:
    """The same merge as the stream, over all landed price responses at once."""
    return W.upsert_prices(prices, response_quotes(offers, matches), SEQ)


class PriceStream:
    """Tables of one price refresh stream under a store: prices and checkpoint."""

    def __init__(self, store: Store, prices: DataFrame, matches: DataFrame):
        self.store = store
        self.spark = store.spark
        self.matches = matches
        initial = as_state(W.evolve_prices(prices).select("game_id", *PRICE_COLUMNS), SEQ_TYPE)
        self.prices = KeyedTable(store.path("prices"), "game_id", initial)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        quotes = self.store.write(f"staged/batch_id={batch_id}", response_quotes(batch, self.matches))
        self.prices.update(quotes, lambda held, rows: merge_ordered(
            held, rows, "game_id", SEQ, W.PRICE_UPDATES, W.PRICE_KEPT, PRICE_COLUMNS))

    def run(self, landing: str, files_per_trigger: int | None = None, name_glob: str | None = None) -> DataFrame:
        apply_landed_files(self.store, landing, self.apply, files_per_trigger, name_glob)
        return self.result()

    def result(self) -> DataFrame:
        return visible(self.prices.read())


def stream_price_refresh(spark: SparkSession, landing: str, games: DataFrame, search: DataFrame,
                         prices: DataFrame, store: Store, files_per_trigger: int | None = None,
                         name_glob: str | None = None) -> DataFrame:
    """Run (or resume) the price stream over ``landing`` and return the merged price table.

    The static match is written once to the store, so every micro-batch joins
    against files instead of re-deriving the search matching.
    """
    matches = store.write("matches", matched_games(games, search))
    return PriceStream(store, prices, matches).run(landing, files_per_trigger, name_glob)
