"""What changed over time: price periods per listing, and the landed data replayed day by day.

A popular listing can own a large share of all answers, so nothing here
orders the whole past of one key: rows are ordered within a day, and the days
of a key are joined up through one summary row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import json as J
from ..sources.responses import DEFAULT_AGGREGATOR_SHOP

LISTING = ["plain", "region"]


def price_answers(offer_responses: DataFrame, default_shop: str = DEFAULT_AGGREGATOR_SHOP) -> DataFrame:
    """Amount and shop of the cheapest offer under its own key, for each response that holds one.

    The offers are compared inside their row; unpriced ones rank last.
    """
    data = J.as_map(J.field(J.parse(F.col("body")), "$.data"))
    own = J.as_array(F.try_element_at(data, F.col("plain")))

    def ranked(offer: Column, pos: Column) -> Column:
        amount = J.number(J.field(offer, "$.price_new"))
        shop = F.coalesce(J.get(offer, "$.shop.name", "string"), F.lit(default_shop))
        return F.struct(amount.isNull().alias("unpriced"), amount.alias("amount"), pos.alias("pos"), shop.alias("shop"))

    best = F.array_min(F.transform(own, ranked))
    return (offer_responses.filter("status = 200")
            .select(*LISTING, "request_id", F.col("requested_at").cast("timestamp_ntz").alias("requested_at"),
                    F.inline(F.array(best)))
            .filter("pos is not null").drop("unpriced", "pos"))


def price_history(offer_responses: DataFrame) -> DataFrame:
    """Every period in which the cheapest offer of a listing and region cost the same: see :func:`amount_periods`."""
    return amount_periods(price_answers(offer_responses))


def amount_periods(answers: DataFrame) -> DataFrame:
    """The periods in which successive answers of a listing and region, as from :func:`price_answers`, agree.

    Answers count in the order of their time, however late they landed.  An
    answer without any priced offer has no amount, and such answers form
    periods too.  ``new_low`` marks a price below all earlier ones.
    """
    order = F.struct("requested_at", "request_id")
    answers = answers.withColumn("day", F.to_date("requested_at"))
    in_day = Window.partitionBy(*LISTING, "day").orderBy("requested_at", "request_id")
    before = F.lag(F.struct("amount")).over(in_day)
    answers = (answers
               .withColumn("changed", (before.isNotNull() & ~before["amount"].eqNullSafe(F.col("amount"))).cast("long"))
               .withColumn("changes", F.sum("changed").over(in_day))
               .withColumn("low", F.min("amount").over(in_day.rowsBetween(Window.unboundedPreceding, -1))))
    # One row per day: whether it opens with another amount than the day before
    # closed with, and how many periods and which lowest amount came before it.
    by_day = Window.partitionBy(*LISTING).orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    closed = F.lag("last").over(by_day)
    days = (answers.groupBy(*LISTING, "day")
            .agg(F.min_by(F.struct("amount"), order).alias("first"), F.max_by(F.struct("amount"), order).alias("last"),
                 F.sum("changed").alias("changed"), F.min("amount").alias("lowest"))
            .withColumn("opens", (closed.isNull() | ~closed["amount"].eqNullSafe(F.col("first.amount"))).cast("long"))
            .select(F.col("plain").alias("_plain"), F.col("region").alias("_region"), F.col("day").alias("_day"),
                    (F.coalesce(F.sum(F.col("opens") + F.col("changed")).over(earlier), F.lit(0)) + F.col("opens"))
                    .alias("periods"), F.min("lowest").over(earlier).alias("lowest")))
    same_day = ((F.col("plain") == F.col("_plain")) & F.col("region").eqNullSafe(F.col("_region"))
                & (F.col("day") == F.col("_day")))
    periods = (answers.join(days, same_day)
               .withColumn("period", (F.col("periods") + F.col("changes")).cast("int"))
               .groupBy(*LISTING, "period")
               .agg(F.min("requested_at").alias("valid_from"), F.min("amount").alias("amount"),
                    F.min_by("shop", order).alias("shop"), F.count(F.lit(1)).alias("answers"),
                    F.min_by(F.struct(F.least("low", "lowest").alias("amount")), order).alias("past")))
    # Each period also tells the one before it when it ended.
    no_time = F.lit(None).cast("timestamp_ntz")
    period = F.struct("valid_from", "amount", "shop", "answers",
                      F.coalesce(F.col("amount") < F.col("past.amount"), F.lit(False)).alias("new_low"))
    told = periods.select(*LISTING, F.inline(F.array(
        F.struct(F.col("period"), no_time.alias("valid_to"), period.alias("p")),
        F.struct((F.col("period") - 1).alias("period"), F.col("valid_from").alias("valid_to"),
                 F.when(F.lit(False), period).alias("p")))))
    return (told.filter("period > 0").groupBy(*LISTING, "period")
            .agg(F.max("valid_to").alias("valid_to"), F.max("p").alias("p"))
            .select(*LISTING, "period", "p.valid_from", "valid_to", "p.amount", "p.shop", "p.answers", "p.new_low"))


def run_history(pages: DataFrame, games: DataFrame, prices: DataFrame, offer_responses: DataFrame,
                records: DataFrame, quotes: DataFrame) -> DataFrame:
    """One row per day with landed pages or price lists: what a run on that day would have added.

    ``records`` are the catalog records that reach the games table, with
    ``fetched_at``; ``quotes`` the price records that reach the price table,
    with ``requested_at`` and the game's match score.  A game's score never
    changes between its quotes, so it is enough to know each game's first
    day: sums over first days replace a run per day.
    """
    day = F.col("run_day")
    days = (pages.select(F.to_date("fetched_at").alias("run_day"))
            .unionByName(offer_responses.select(F.to_date("requested_at").alias("run_day"))).distinct())
    new_games = (records.groupBy("game_id").agg(F.min(F.to_date("fetched_at")).alias("run_day"))
                 .join(games.select("game_id"), "game_id", "left_anti")
                 .groupBy(day).agg(F.count(F.lit(1)).alias("new_games")))
    priced = (quotes.filter("price_label is not null").groupBy(F.to_date("requested_at").alias("run_day"))
              .agg(F.count_distinct("game_id").alias("priced")))
    stored = prices.groupBy("game_id").agg(F.count(F.lit(1)).alias("rows"), F.count("similarity_score").alias("scored"),
                                           F.sum("similarity_score").alias("score"))
    rows = F.coalesce(F.col("rows"), F.lit(1))
    changes = (quotes.groupBy("game_id").agg(F.min(F.to_date("requested_at")).alias("run_day"),
                                             F.max("similarity_score").alias("match"))
               .join(stored, "game_id", "left")
               .groupBy(day)
               .agg(F.count_if(F.col("rows").isNull()).alias("new_prices"),
                    F.sum(rows - F.coalesce("scored", F.lit(0))).alias("scored"),
                    F.sum(rows * F.col("match") - F.coalesce("score", F.lit(0))).alias("score")))
    start = (games.agg(F.count(F.lit(1)).alias("games_before"))
             .crossJoin(prices.agg(F.count(F.lit(1)).alias("prices_before"),
                                   F.count("similarity_score").alias("scored_before"),
                                   F.coalesce(F.sum("similarity_score"), F.lit(0)).alias("score_before"))))
    daily = (days.join(new_games, "run_day", "left").join(priced, "run_day", "left").join(changes, "run_day", "left")
             .fillna(0, ["new_games", "priced", "new_prices", "scored", "score"]).crossJoin(start))
    so_far = Window.orderBy("run_day")  # one row per calendar day

    def total(before: str, added: str) -> Column:
        return F.col(before) + F.sum(added).over(so_far)

    totals = daily.select("run_day", "new_games", "new_prices", "priced",
                          total("games_before", "new_games").alias("total_games"),
                          total("prices_before", "new_prices").alias("total_prices"),
                          total("scored_before", "scored").alias("scored"),
                          total("score_before", "score").cast("double").alias("score"))
    return totals.select("run_day", "new_games", "new_prices", "priced", "total_games", "total_prices",
                         F.when(F.col("scored") > 0, F.col("score") / F.col("scored")).otherwise(F.lit(0.0))
                         .alias("mean_score"),
                         F.when(F.col("total_games") > 0, 100 * F.col("total_prices") / F.col("total_games"))
                         .otherwise(F.lit(0.0)).alias("coverage"))
