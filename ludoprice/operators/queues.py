"""Work queues: stale games, unpriced games, games to re-match and the pricing batch."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import DEFAULT_NOW
from ..functions.formatting import naive_time


def stale_games(games: DataFrame, now: datetime = DEFAULT_NOW, days: int = 30,
                limit: int | None = 20) -> DataFrame:
    """Games updated strictly before ``now - days``, oldest first.

    A row exactly at the cutoff is not stale and NULL times are excluded.  The
    ordered limit plans as a top-k (no global sort).
    """
    cutoff = now - timedelta(days=days)
    rows = (games.filter(F.col("last_update") < naive_time(cutoff))
            .select("game_id", "title", "last_update"))
    if limit is None:
        return rows
    return rows.orderBy("last_update", "game_id", F.asc_nulls_last("title")).limit(limit)


def _rated_pairs(games: DataFrame) -> DataFrame:
    """Distinct (game_id, title) pairs with their highest rating, NaN ignored."""
    rating = F.when(~F.isnan("rating"), F.col("rating"))
    return games.groupBy("game_id", "title").agg(F.max(rating).alias("best_rating"))


def _queue_order(df: DataFrame, limit: int | None) -> DataFrame:
    if limit is None:
        return df.select("game_id", "title")
    return (df.orderBy(F.desc_nulls_last("best_rating"), F.asc("game_id"), F.asc_nulls_last("title"))
            .limit(limit).select("game_id", "title"))


def unpriced_pairs(games: DataFrame, prices: DataFrame) -> DataFrame:
    """Rated (game_id, title) pairs whose game has no price row at all."""
    return _rated_pairs(games).join(prices.select("game_id"), "game_id", "left_anti")


def unpriced_queue(games: DataFrame, prices: DataFrame, limit: int | None = 50) -> DataFrame:
    """Games with no stored price row, best rated first.

    A price row with a NULL price still counts as priced.  Pairs are
    de-duplicated before the anti-join, so repeated stored rows cost nothing
    in the join.
    """
    return _queue_order(unpriced_pairs(games, prices), limit)


def rematch_queue(games: DataFrame, prices: DataFrame, min_similarity: float | None = 0.6,
                  limit: int | None = 50) -> DataFrame:
    """Unpriced games plus games with a stored score below ``min_similarity``.

    NULL scores do not qualify.  A bound of 0 or None is the unpriced queue.
    """
    if not min_similarity:
        return unpriced_queue(games, prices, limit)
    flags = prices.groupBy("game_id").agg(
        F.max(F.coalesce(F.col("similarity_score").cast("double") < F.lit(float(min_similarity)), F.lit(False)))
        .alias("low"))
    pairs = _rated_pairs(games).join(flags, "game_id", "left").filter(F.col("low").isNull() | F.col("low"))
    return _queue_order(pairs, limit)


def clean_title(col):
    """Title with outer white space removed."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def work_batch(games: DataFrame, prices: DataFrame, max_games: int | None = 50) -> DataFrame:
    """The head of the unpriced queue with cleaned titles.

    The first ``max_games`` queue rows are taken first and blank titles are
    dropped afterwards, so blanks use up places in the batch.
    """
    head = unpriced_queue(games, prices, max_games)
    return (head.select("game_id", clean_title(F.col("title")).alias("title"))
            .filter(F.col("title").isNotNull() & (F.col("title") != "")))
