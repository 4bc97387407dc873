"""Every version of a game's catalog record, with the time it held."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.catalog import catalog_records, good_fetches, with_lenient_columns

VERSIONED = ["title", "release_date", "genres", "platforms", "rating", "critic_score"]


def _differs(a: Column, b: Column) -> Column:
    return reduce(lambda x, y: x | y, [~a[c].eqNullSafe(b[c]) for c in VERSIONED])


def fetched_records(pages: DataFrame) -> DataFrame:
    """The lenient parser's games rows of every good fetch, refetched pages included, with the fetch's time and id."""
    rows = with_lenient_columns(catalog_records(good_fetches(pages)))
    return rows.filter(F.col("reject_reason").isNull() & F.col("game_id").isNotNull()).select(
        "game_id", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "fetch_id", "pos", *VERSIONED)


def record_versions(records: DataFrame) -> DataFrame:
    """Successive equal records of a game, as from :func:`fetched_records`, folded to one row with its validity.

    Of a game's records in one fetch the last counts.  Records are put in
    order within a day only; the days of a game are joined up through one
    row each, so a game fetched over and over is never sorted as a whole.
    """
    order = F.struct("fetched_at", "fetch_id")
    in_day = Window.partitionBy("game_id", "day").orderBy("fetched_at", "fetch_id", "pos")
    following = F.lead("fetch_id").over(in_day)
    rows = (records.select("game_id", "fetched_at", "fetch_id", "pos", F.to_date("fetched_at").alias("day"),
                           F.struct(*VERSIONED).alias("record"))
            .withColumn("replaced", following.eqNullSafe(F.col("fetch_id"))).filter(~F.col("replaced"))
            .withColumn("before", F.lag("record").over(in_day))
            .withColumn("changed", (F.col("before").isNotNull() & _differs(F.col("before"), F.col("record"))).cast("long"))
            .withColumn("changes", F.sum("changed").over(in_day)))
    by_day = Window.partitionBy("game_id").orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy("game_id", "day")
            .agg(F.min_by("record", order).alias("first"), F.max_by("record", order).alias("last"),
                 F.sum("changed").alias("changed"))
            .withColumn("closed", F.lag("last").over(by_day))
            .withColumn("opens", (F.col("closed").isNull() | _differs(F.col("closed"), F.col("first"))).cast("long"))
            .select("game_id", "day", "closed",
                    (F.coalesce(F.sum(F.col("opens") + F.col("changed")).over(earlier), F.lit(0)) + F.col("opens"))
                    .alias("versions")))
    versions = (rows.join(days, ["game_id", "day"])
                .withColumn("version", (F.col("versions") + F.col("changes")).cast("int"))
                .groupBy("game_id", "version")
                .agg(F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("seen"),
                     F.min_by(F.struct("record", F.coalesce("before", "closed").alias("before")), order).alias("start")))
    # Each version also tells the one before it when it ended.
    version = F.struct("valid_from", "seen", "start")
    told = versions.select("game_id", F.inline(F.array(
        F.struct("version", F.lit(None).cast("timestamp_ntz").alias("valid_to"), version.alias("v")),
        F.struct((F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"),
                 F.when(F.lit(False), version).alias("v")))))
    start = F.col("v.start")
    changed = F.array_compact(F.array(*[
        F.when(~start["before"][c].eqNullSafe(start["record"][c]), F.lit(c)) for c in VERSIONED]))
    return (told.filter("version > 0").groupBy("game_id", "version")
            .agg(F.max("valid_to").alias("valid_to"), F.max("v").alias("v"))
            .select("game_id", "version", "v.valid_from", "valid_to", "v.start.record.*", "v.seen",
                    F.when(start["before"].isNull(), F.array().cast("array<string>")).otherwise(changed).alias("changed")))


def catalog_history(pages: DataFrame) -> DataFrame:
    """Every version of every game's catalog record in the landed pages."""
    return record_versions(fetched_records(pages))
