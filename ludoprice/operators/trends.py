"""Trends over time: what the games of a genre cost per week, and how well searches match per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.catalog import OUTER_SPACE
from .history import price_answers
from .matching import with_best_match, with_candidates
from .offers import AGGREGATOR_GATE, passing_hits

#: Sizes of the sketches kept per day: distinct games are off by 0.8 % (standard error), ranks of scores by about 0.3 %.
DISTINCT_BITS, QUANTILE_ITEMS = 14, 1000


def weekly_prices(offer_responses: DataFrame, region: str) -> DataFrame:
    """Lowest amount of each listing per week (from Monday), and its change if the week before has one too."""
    monday = F.date_sub(F.next_day(F.to_date("requested_at"), "Mon"), 7)
    weekly = (price_answers(offer_responses.filter(F.col("region") == region)).filter("amount is not null")
              .groupBy("plain", monday.alias("week")).agg(F.min("amount").alias("price")))
    before = F.lag(F.struct("week", "price")).over(Window.partitionBy("plain").orderBy("week"))
    return weekly.withColumn("before", before).select(
        "plain", "week", "price",
        F.when(F.col("before.week") == F.date_sub("week", 7), F.col("price") - F.col("before.price")).alias("change"))


def game_genres(games: DataFrame) -> DataFrame:
    """The distinct genres of each game over all its rows: (game_id, genre)."""
    return (games.select("game_id", F.explode(F.split("genres", ",")).alias("genre"))
            .select("game_id", F.trim("genre", F.lit(OUTER_SPACE)).alias("genre")).filter("genre != ''").distinct())


def genre_price_trend(games: DataFrame, search: DataFrame, offer_responses: DataFrame, region: str = "eu",
                      gate: float = AGGREGATOR_GATE) -> DataFrame:
    """Per genre and week: priced games, their median and lowest price, and the median change against the week before.

    Medians are exact.  A group holds a counter per distinct price, not its rows.
    """
    listed = passing_hits(games, search, gate, first=1).select("game_id", "plain")
    priced = listed.join(weekly_prices(offer_responses, region), "plain").join(game_genres(games), "game_id")
    return priced.groupBy("genre", "week").agg(
        F.count(F.lit(1)).alias("games"), F.median("price").alias("median_price"), F.min("price").alias("lowest_price"),
        F.median("change").alias("change"))


def daily_matches(groups: DataFrame) -> DataFrame:
    """One row per day with search answers: their number, those matched, and sketches of the games and the scores.

    ``groups`` are matching groups as from ``search_groups``.  Kept as a
    table, these rows let any span of days be reported without reading the
    answers again.
    """
    matched = with_best_match(with_candidates(groups, "standard"))
    return matched.groupBy(F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("answers"), F.count("match_pos").alias("matched"),
        F.hll_sketch_agg("game_id", DISTINCT_BITS).alias("games"),
        F.kll_sketch_agg_double("score", QUANTILE_ITEMS).alias("scores"))


def match_quality_trend(daily: DataFrame, spans: tuple[int, ...] = (7, 30)) -> DataFrame:
    """For every calendar day and span: the answers of the ``span`` days up to it, from :func:`daily_matches`.

    Distinct games and the 10 % and 50 % quantiles of the scores come from the
    merged sketches of these days.
    """
    span = F.explode(F.array(*[F.lit(s) for s in spans])).alias("span")
    calendar = (daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first is not null")
                .select(F.explode(F.sequence("first", "last")).alias("day")).select("day", span))
    merged = (daily.select("*", span)
              .withColumn("later", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
              .groupBy(F.date_add("day", F.col("later")).alias("day"), "span")
              .agg(F.sum("answers").alias("answers"), F.sum("matched").alias("matched"),
                   F.hll_union_agg("games").alias("games"), F.kll_merge_agg_double("scores").alias("scores")))
    return calendar.join(merged, ["day", "span"], "left").select(
        "day", "span", F.coalesce("answers", F.lit(0)).alias("answers"), F.coalesce("matched", F.lit(0)).alias("matched"),
        F.coalesce(F.hll_sketch_estimate("games"), F.lit(0)).alias("games"),
        F.kll_sketch_get_quantile_double("scores", F.lit(0.1)).alias("low_score"),
        F.kll_sketch_get_quantile_double("scores", F.lit(0.5)).alias("median_score"))
