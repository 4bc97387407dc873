"""Single-row reports on the stored tables and on pricing batches.

Each report is one aggregate per table (partial and final phases, so it
scales with the table) and single-row results are combined with cross joins
of one row by one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.formatting import format_timestamp, naive_time

HIGH = 0.8
MEDIUM = 0.6
SIMILARITY_COLUMNS = ["similarity_support", "scored", "mean_score", "high", "medium", "low"]


def similarity_stats(prices: DataFrame) -> DataFrame:
    """Count, mean and high/medium/low bands of the stored (three-decimal) scores."""
    if "similarity_score" not in prices.columns:
        return prices.sparkSession.range(1).select(
            F.lit(False).alias("similarity_support"), F.lit(None).cast("bigint").alias("scored"),
            F.lit(None).cast("double").alias("mean_score"), F.lit(None).cast("bigint").alias("high"),
            F.lit(None).cast("bigint").alias("medium"), F.lit(None).cast("bigint").alias("low"))
    s = F.col("similarity_score")
    return prices.agg(
        F.lit(True).alias("similarity_support"),
        F.count(s).alias("scored"),
        F.coalesce(F.avg(s.cast("double")), F.lit(0.0)).alias("mean_score"),
        F.count_if(s >= F.lit(HIGH)).alias("high"),
        F.count_if((s >= F.lit(MEDIUM)) & (s < F.lit(HIGH))).alias("medium"),
        F.count_if(s < F.lit(MEDIUM)).alias("low"))


def catalog_stats(games: DataFrame, prices: DataFrame) -> DataFrame:
    """Game and price row counts, latest update as text, and the score summary."""
    g = games.agg(F.count(F.lit(1)).alias("total_games"),
                  format_timestamp(F.max("last_update")).alias("last_extraction"))
    p = prices.agg(F.count(F.lit(1)).alias("total_prices"))
    return g.crossJoin(p).crossJoin(similarity_stats(prices)).select(
        "total_games", "total_prices", "last_extraction", *SIMILARITY_COLUMNS)


def duplicate_audit(games: DataFrame, prices: DataFrame) -> DataFrame:
    """Rows, distinct ids and repeated ids of the catalog, price rows and latest update."""
    g = games.agg(F.count(F.lit(1)).alias("total_rows"), F.count_distinct("game_id").alias("distinct_ids"),
                  F.max("last_update").alias("last_update"))
    p = prices.agg(F.count(F.lit(1)).alias("total_prices"))
    return g.crossJoin(p).select("total_rows", "distinct_ids",
                                 (F.col("total_rows") - F.col("distinct_ids")).alias("duplicates"),
                                 "total_prices", "last_update")


def status_report(games: DataFrame, prices: DataFrame, cursor: DataFrame) -> DataFrame:
    """Totals, cursor, unpriced games, freshness, coverage and which job to run next."""
    g = games.agg(F.count(F.lit(1)).alias("total_games"), F.max("last_update").alias("last_update"))
    p = prices.agg(F.count(F.lit(1)).alias("total_prices"))
    unpriced = (games.select("game_id").distinct().join(prices.select("game_id"), "game_id", "left_anti")
                .agg(F.count(F.lit(1)).alias("unpriced")))
    c = cursor.agg(F.coalesce(F.max(F.when(F.col("id") == 1, F.col("last_page"))), F.lit(0)).cast("int")
                   .alias("last_page"))
    return g.crossJoin(p).crossJoin(c).crossJoin(unpriced).select(
        "total_games", "total_prices", "last_page", "unpriced", "last_update",
        (F.col("total_prices") / F.greatest(F.col("total_games"), F.lit(1))).cast("double").alias("coverage"),
        (F.col("unpriced") > 50).alias("advise_pricing"),
        (F.col("total_games") < 1000).alias("advise_ingest"))


def shop_summary(prices: DataFrame) -> DataFrame:
    """Price rows and distinct non-NULL shops (compared exactly)."""
    return prices.agg(F.count(F.lit(1)).alias("price_rows_count"), F.count_distinct("shop").alias("distinct_shops"))


def score_coverage(games: DataFrame, prices: DataFrame) -> DataFrame:
    """Games, price rows and price rows that carry a score."""
    g = games.agg(F.count(F.lit(1)).alias("games"))
    p = prices.agg(F.count(F.lit(1)).alias("prices"),
                   (F.count("similarity_score") if "similarity_score" in prices.columns else F.lit(0).cast("bigint"))
                   .alias("scored"))
    return g.crossJoin(p)


def top_shops(prices: DataFrame, k: int = 5) -> DataFrame:
    """The k shops with most price rows, NULL shops excluded; rank 1-based."""
    counts = (prices.filter(F.col("shop").isNotNull()).groupBy("shop").agg(F.count(F.lit(1)).alias("row_count"))
              .orderBy(F.desc("row_count"), F.asc("shop")).limit(k))
    ranked = counts.select(F.posexplode(F.array_sort(F.collect_list(F.struct(
        (-F.col("row_count")).alias("neg"), F.col("shop"), F.col("row_count"))))).alias("i", "s"))
    # collect_list here gathers at most k rows (the limit above bounds it).
    return ranked.select((F.col("i") + 1).cast("int").alias("rank"), F.col("s.shop").alias("shop"),
                         F.col("s.row_count").alias("row_count"))


def batch_quality(records: DataFrame) -> DataFrame:
    """Attempted, found (non-empty label), mean score with misses as 0, and scores >= 0.8."""
    s = F.coalesce(F.col("similarity_score").cast("double"), F.lit(0.0))
    return records.agg(
        F.count(F.lit(1)).alias("attempted"),
        F.count_if(F.col("price_label").isNotNull() & (F.col("price_label") != "")).alias("found"),
        F.coalesce(F.avg(s), F.lit(0.0)).alias("mean_score"),
        F.count_if(F.col("similarity_score").cast("double") >= F.lit(HIGH)).alias("high_quality"))


def priced_batch_quality(records: DataFrame) -> DataFrame:
    """Count, mean score and scores >= 0.8 over records that carry a price; zeros if none."""
    priced = records.filter(F.col("price_label").isNotNull())
    s = F.col("similarity_score").cast("double")
    return priced.agg(F.count(F.lit(1)).alias("priced"), F.coalesce(F.avg(s), F.lit(0.0)).alias("mean_score"),
                      F.count_if(s >= F.lit(HIGH)).alias("high_quality"))


def tier_counts(records: DataFrame) -> DataFrame:
    """Records per three-tier match quality band (high, medium, low)."""
    s = F.col("similarity_score").cast("double")
    return records.agg(F.count_if(s >= F.lit(HIGH)).alias("high"),
                       F.count_if((s >= F.lit(MEDIUM)) & (s < F.lit(HIGH))).alias("medium"),
                       F.count_if(s < F.lit(MEDIUM)).alias("low"))


def _coverage(stats: str) -> F.Column:
    games = F.col(f"{stats}.total_games")
    return F.when(games > 0, F.lit(100.0) * F.col(f"{stats}.total_prices") / games).otherwise(F.lit(0.0))


def run_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Change in games, prices and mean score between two catalog_stats rows, and coverage."""
    b = before.select(F.struct(*before.columns).alias("b"))
    a = after.select(F.struct(*after.columns).alias("a"))
    return b.crossJoin(a).select(
        (F.col("a.total_games") - F.col("b.total_games")).cast("bigint").alias("new_games"),
        (F.col("a.total_prices") - F.col("b.total_prices")).cast("bigint").alias("new_prices"),
        (F.coalesce(F.col("a.mean_score"), F.lit(0.0)) - F.coalesce(F.col("b.mean_score"), F.lit(0.0)))
        .cast("double").alias("score_change"),
        _coverage("b").cast("double").alias("coverage_before"),
        _coverage("a").cast("double").alias("coverage_after"))


def source_freshness(latest: DataFrame, now, stale_days: int = 7) -> DataFrame:
    """Per price source: games answered, games whose latest answer is usable, and answer age.

    ``latest`` is one row per (source, game) with the most recent landed
    response (see ``latest_responses``).  Ages are whole hours from the
    request time to ``now``; ``stale_games`` counts latest answers older than
    ``stale_days``.  A source whose usable share drops or whose ages grow has
    stopped answering.
    """
    now_col = naive_time(now)
    age_hours = F.timestamp_diff("HOUR", F.col("requested_at"), now_col)
    return latest.groupBy("source").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if("ok").alias("usable_games"),
        F.min("requested_at").alias("oldest_answer"),
        F.max("requested_at").alias("newest_answer"),
        F.avg(age_hours.cast("double")).alias("mean_age_hours"),
        F.count_if(age_hours > F.lit(stale_days * 24)).alias("stale_games"))
