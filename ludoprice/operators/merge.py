"""Keyed merges and clean-ups of the stored tables, as pure DataFrame functions.

A batch applies in its own order (``seq`` columns).  When a key repeats in a
batch, updatable columns come from its last row and the others from its first
row; an incoming NULL overwrites.  The batch is folded to one row per key with
``max_by``/``min_by`` (partial aggregation, so a hot key collapses map-side)
before it meets the target, and the target is only ever left-joined to the
folded batch, so a stored key that repeats is updated alike on every row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import DEFAULT_NOW
from ..functions.formatting import naive_time

GAME_VALUE_COLUMNS = ["title", "release_date", "genres", "platforms", "rating", "critic_score", "last_update"]
GAME_PARTIAL_UPDATES = ["title", "last_update"]
PRICE_UPDATES = ["price_label", "shop", "last_update", "similarity_score"]
PRICE_KEPT = ["title", "url"]
SCORE_TYPE = "decimal(4,3)"


def fold_batch(batch: DataFrame, key: str, seq: list[str], last_cols: list[str],
               first_cols: list[str]) -> DataFrame:
    """One row per key: ``last`` struct from its last batch row, ``first`` from its first."""
    order = F.struct(*[F.col(c) for c in seq])
    aggs = [F.max_by(F.struct(*[F.col(c) for c in last_cols]), order).alias("last")]
    if first_cols:
        aggs.append(F.min_by(F.struct(*[F.col(c) for c in first_cols]), order).alias("first"))
    return batch.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def _merge(target: DataFrame, folded: DataFrame, key: str, columns: list[str],
           updated: list[str], new_values: dict[str, Column]) -> DataFrame:
    """Stored rows with ``updated`` columns replaced where matched, plus the new keys."""
    matched = F.col("_matched")
    joined = target.join(folded.withColumn("_matched", F.lit(True)), key, "left")
    kept = joined.select(key, *[
        (F.when(matched.isNotNull(), F.col(f"last.{c}")).otherwise(F.col(c)) if c in updated else F.col(c)).alias(c)
        for c in columns])
    new_keys = folded.join(target.select(key), key, "left_anti")
    inserted = new_keys.select(key, *[new_values[c].alias(c) for c in columns])
    return kept.unionByName(inserted)


def upsert_games_partial(target: DataFrame, batch: DataFrame, seq: list[str] | None = None) -> DataFrame:
    """Insert new keys; on a stored key update only title and last_update.

    A new key takes title and last_update from its last batch row and every
    other column from its first.  Rows with a NULL key are ignored.
    """
    seq = seq or ["page", "pos"]
    others = [c for c in GAME_VALUE_COLUMNS if c not in GAME_PARTIAL_UPDATES]
    folded = fold_batch(batch, "game_id", seq, GAME_PARTIAL_UPDATES, others)
    new_values = {c: F.col(f"last.{c}") if c in GAME_PARTIAL_UPDATES else F.col(f"first.{c}")
                  for c in GAME_VALUE_COLUMNS}
    return _merge(target.select("game_id", *GAME_VALUE_COLUMNS), folded, "game_id", GAME_VALUE_COLUMNS,
                  GAME_PARTIAL_UPDATES, new_values)


def upsert_games_full(target: DataFrame, batch: DataFrame, seq: list[str] | None = None) -> DataFrame:
    """Insert new keys; on a stored key overwrite all seven columns, NULLs included."""
    seq = seq or ["page", "pos"]
    folded = fold_batch(batch, "game_id", seq, GAME_VALUE_COLUMNS, [])
    new_values = {c: F.col(f"last.{c}") for c in GAME_VALUE_COLUMNS}
    return _merge(target.select("game_id", *GAME_VALUE_COLUMNS), folded, "game_id", GAME_VALUE_COLUMNS,
                  GAME_VALUE_COLUMNS, new_values)


def upsert_counts(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows inserted, updated and rejected when a batch is merged into stored games.

    inserted counts distinct new keys; every other non-NULL-key batch row is an
    update, so a repeat of a new key inside the batch counts as an update.
    """
    new_keys = (batch.filter(F.col("game_id").isNotNull()).select("game_id").distinct()
                .join(target.select("game_id"), "game_id", "left_anti")
                .agg(F.count(F.lit(1)).alias("inserted")))
    totals = batch.agg(F.count_if(F.col("game_id").isNotNull()).alias("keyed"),
                       F.count_if(F.col("game_id").isNull()).alias("rejected"))
    return new_keys.crossJoin(totals).select(
        F.col("inserted").cast("bigint").alias("inserted"),
        (F.col("keyed") - F.col("inserted")).cast("bigint").alias("updated"),
        F.col("rejected").cast("bigint").alias("rejected"))


def upsert_prices(target: DataFrame, batch: DataFrame, seq: list[str] | None = None) -> DataFrame:
    """Merge price records: update price, shop, time and score, never title or URL.

    A new key takes title and URL from its first batch row and the rest from
    its last.  Scores are stored as decimal(4,3), rounded half-up; a target
    without a score column stays without one.
    """
    seq = seq or ["last_update"]
    has_score = "similarity_score" in target.columns
    updates = PRICE_UPDATES if has_score else [c for c in PRICE_UPDATES if c != "similarity_score"]
    columns = ["title", "price_label", "shop", "url", "last_update"] + (["similarity_score"] if has_score else [])
    b = batch
    if has_score:
        b = b.withColumn("similarity_score", F.col("similarity_score").cast(SCORE_TYPE))
    folded = fold_batch(b, "game_id", seq, updates, PRICE_KEPT)
    new_values = {c: F.col(f"last.{c}") if c in updates else F.col(f"first.{c}") for c in columns}
    return _merge(target.select("game_id", *columns), folded, "game_id", columns, updates, new_values)


def touch_rows(games: DataFrame, keys: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Set last_update = now on every stored row whose game_id is among ``keys``."""
    hits = keys.select("game_id").distinct().withColumn("_touched", F.lit(True))
    joined = games.join(hits, "game_id", "left")
    return joined.select(*[
        (F.when(F.col("_touched").isNotNull(), naive_time(now)).otherwise(F.col(c))
         if c == "last_update" else F.col(c)).alias(c)
        for c in games.columns])


def default_purge_rules() -> list[tuple[str, Column]]:
    """Placeholder rows left by simulated runs, in rule order.

    A shop named exactly 'TestShop', a URL containing 'example.com', or a
    score of exactly 0.700.  Comparisons are case-sensitive.
    """
    return [
        ("test_shop", F.col("shop") == F.lit("TestShop")),
        ("example_url", F.col("url").contains("example.com")),
        ("score_0700", F.col("similarity_score") == F.lit(0.7).cast(SCORE_TYPE)),
    ]


def purge_placeholder_prices(prices: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Rows that match no rule; a rule on a NULL column does not match."""
    rules = rules if rules is not None else default_purge_rules()
    hit = F.lit(False)
    for _, cond in rules:
        hit = hit | F.coalesce(cond, F.lit(False))
    return prices.filter(~hit)


def purge_counts(prices: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Rows each rule deletes, crediting a row to the first rule it matches.

    One pass with one partial aggregate; rules that match nothing show 0.
    """
    rules = rules if rules is not None else default_purge_rules()
    first = None
    for name, cond in rules:
        c = F.coalesce(cond, F.lit(False))
        first = F.when(c, F.lit(name)) if first is None else first.when(c, F.lit(name))
    flagged = prices.select(first.alias("rule"))
    counts = flagged.agg(*[F.count_if(F.col("rule") == F.lit(name)).alias(f"n{i}")
                           for i, (name, _) in enumerate(rules)])
    pairs = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"n{i}").cast("bigint").alias("deleted"))
                      for i, (name, _) in enumerate(rules)])
    return counts.select(F.inline(pairs))


def evolve_prices(prices: DataFrame) -> DataFrame:
    """Add the score column as NULL decimal(4,3) when it is missing; otherwise unchanged."""
    if "similarity_score" in prices.columns:
        return prices
    return prices.withColumn("similarity_score", F.lit(None).cast(SCORE_TYPE))


def evolve_cursor(cursor: DataFrame, seed_page: int = 0) -> DataFrame:
    """Add missing cursor columns and seed an empty cursor with (1, seed_page, NULL, 0).

    The seed row is produced by the plan itself (a one-row side filtered on
    the cursor being empty), so nothing is collected to decide it.
    """
    c = cursor
    if "last_extraction" not in c.columns:
        c = c.withColumn("last_extraction", F.lit(None).cast("timestamp_ntz"))
    if "total_games_extracted" not in c.columns:
        c = c.withColumn("total_games_extracted", F.lit(0).cast("int"))
    c = c.select(F.col("id").cast("int").alias("id"), F.col("last_page").cast("int").alias("last_page"),
                 F.col("last_extraction").cast("timestamp_ntz").alias("last_extraction"),
                 F.col("total_games_extracted").cast("int").alias("total_games_extracted"))
    seed = (c.agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") == 0)
            .select(F.lit(1).alias("id"), F.lit(seed_page).alias("last_page"),
                    F.lit(None).cast("timestamp_ntz").alias("last_extraction"),
                    F.lit(0).alias("total_games_extracted")))
    return c.unionByName(seed)


def evolve_schema(prices: DataFrame, cursor: DataFrame, seed_page: int = 0) -> tuple[DataFrame, DataFrame]:
    """Idempotent additive migration of the price and cursor tables."""
    return evolve_prices(prices), evolve_cursor(cursor, seed_page)


def nan_to_null(df: DataFrame) -> DataFrame:
    """NaN in float and double columns becomes NULL; everything else is unchanged."""
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    return df.select(*[
        (F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) if c in floats else F.col(c)) for c in df.columns])
