"""Offers that no other offer of the game beats in price, freshness and match together.

An offer beats another if it is no worse in any of the three and better in one.
Whether one is beaten shows in a single pass from the newest offer to the
oldest: the cheapest one met so far (of equally cheap ones the newest, then the
best match) must be the offer itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.responses import DEFAULT_AGGREGATOR_SHOP, aggregator_offers, whole_rows
from .history import LISTING, price_answers
from .matching import ROUND_PLACES
from .offers import AGGREGATOR_GATE, passing_hits


def fresh_and_cheap(answers: DataFrame) -> DataFrame:
    """Priced answers, as from :func:`price_answers`, that no newer answer of their listing and region undercuts.

    A popular listing is put in order day by day; later days count by their lowest amount.
    """
    answers = answers.filter("amount is not null").withColumn("day", F.to_date("requested_at"))
    rank = F.struct((-F.col("amount")).alias("cheap"), "requested_at")
    newest_first = Window.partitionBy(*LISTING, "day").orderBy(F.desc("requested_at"))
    later_days = (Window.partitionBy(*LISTING).orderBy(F.desc("day"))
                  .rowsBetween(Window.unboundedPreceding, -1))
    days = (answers.groupBy(*LISTING, "day").agg(F.min("amount").alias("low"))
            .withColumn("later", F.min("low").over(later_days)).drop("low"))
    return (answers.withColumn("best", F.max(rank).over(newest_first)).filter(F.col("best") == rank)
            .join(days, [*LISTING, "day"], "left")
            .filter(F.col("later").isNull() | (F.col("amount") < F.col("later")))
            .drop("day", "best", "later"))


def unbeaten(offers: DataFrame) -> DataFrame:
    """Of offers (game_id, region, amount, requested_at, similarity_score, ...) those that no other of the game beats.

    Games and regions are kept apart; offers equal in all three respects stay
    together.  An offer meets those that match at least as well, so it is
    repeated for each lower score among the game's hits, of which a search
    has a handful.
    """
    match = F.round("similarity_score", ROUND_PLACES)
    scores = (offers.select("game_id", match.alias("match")).groupBy("game_id")
              .agg(F.collect_set("match").alias("scores")))
    rank = F.struct((-F.col("amount")).alias("cheap"), "requested_at", "match")
    newest_first = Window.partitionBy("game_id", "region", "level").orderBy(F.desc("requested_at"))
    return (offers.withColumn("match", match).join(scores, "game_id")
            .withColumn("level", F.explode(F.filter("scores", lambda s: s <= F.col("match"))))
            .withColumn("best", F.max(rank).over(newest_first))
            .filter((F.col("level") == F.col("match")) & (F.col("best") == rank))
            .drop("match", "scores", "level", "best"))


def undominated_offers(games: DataFrame, search: DataFrame, offer_responses: DataFrame,
                       gate: float = AGGREGATOR_GATE, default_shop: str = DEFAULT_AGGREGATOR_SHOP) -> DataFrame:
    """Each game's unbeaten aggregator offers under all hits of its latest search that pass ``gate``.

    Only answers that are unbeaten within their own listing are read in full.
    """
    hits = (passing_hits(games, search, gate).groupBy("game_id", "plain")
            .agg(F.max("similarity_score").alias("similarity_score")))
    answers = fresh_and_cheap(price_answers(offer_responses)).select("request_id")
    offers = aggregator_offers(whole_rows(offer_responses, answers, ["request_id"]), default_shop, keep=("region",))
    own = (offers.filter((F.col("listing_key") == F.col("plain")) & F.col("amount").isNotNull())
           .withColumn("requested_at", F.col("requested_at").cast("timestamp_ntz")))
    return unbeaten(own.join(hits, "plain")).select(
        "game_id", "request_id", "offer_pos", "region", "plain", "amount", "requested_at", "similarity_score", "shop")
