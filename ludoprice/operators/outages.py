"""Outages of the sources: unbroken runs of failed responses.

There are few sources and very many responses, so the responses of a source are
put in order within an hour only, and the hours are joined up through one row
each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def numbered_runs(outcomes: DataFrame) -> DataFrame:
    """Add ``run``, which counts a source's runs of responses that all failed or all succeeded, in order of time."""
    hour = F.date_trunc("hour", "at")
    order = F.struct("at", "response_id")
    in_hour = Window.partitionBy("source_table", "hour").orderBy("at", "response_id")
    changed = F.coalesce((F.lag("failed").over(in_hour) != F.col("failed")).cast("long"), F.lit(0))
    rows = outcomes.withColumn("hour", hour).withColumn("changed", changed)
    rows = rows.withColumn("changes", F.sum("changed").over(in_hour))
    # Whether an hour opens unlike the one before it ended, and how many runs began earlier.
    by_hour = Window.partitionBy("source_table").orderBy("hour")
    hours = (rows.groupBy("source_table", "hour")
             .agg(F.min_by("failed", order).alias("first"), F.max_by("failed", order).alias("last"),
                  F.sum("changed").alias("changed"))
             .withColumn("opens", F.coalesce((F.lag("last").over(by_hour) != F.col("first")).cast("long"), F.lit(1)))
             .select("source_table", "hour", (F.sum(F.col("opens") + F.col("changed")).over(by_hour) - F.col("changed"))
                     .alias("begun")))
    return (rows.join(hours, ["source_table", "hour"]).withColumn("run", F.col("begun") + F.col("changes"))
            .drop("hour", "changed", "changes", "begun"))


def source_outages(outcomes: DataFrame) -> DataFrame:
    """One row per outage: when it began and ended, its failures, and the keys that never got an answer afterwards.

    ``outcomes`` are the responses of :func:`~ludoprice.sources.responses.response_outcomes`.
    A response has failed if its status isn't 200 or its body doesn't parse.
    """
    order = F.struct("at", "response_id")
    failed = ~(F.coalesce(F.col("status") == 200, F.lit(False)) & F.col("parses"))
    runs = numbered_runs(outcomes.withColumn("failed", failed))
    spans = runs.groupBy("source_table", "run", "failed").agg(
        F.min("at").alias("started_at"), F.max("at").alias("last_failed_at"), F.count(F.lit(1)).alias("failures"))
    recovered = spans.filter("not failed").select("source_table", (F.col("run") - 1).alias("run"),
                                                  F.col("started_at").alias("recovered_at"))
    # A hot key counts once per run before it meets the last success of its key.
    keys = runs.filter("failed").groupBy("source_table", "run", "key").agg(F.max(order).alias("failed_at"))
    answered = runs.filter("not failed").groupBy("source_table", "key").agg(F.max(order).alias("answered_at"))
    never = F.coalesce(F.col("answered_at") < F.col("failed_at"), F.lit(True))
    affected = keys.join(answered, ["source_table", "key"], "left").groupBy("source_table", "run").agg(
        F.count(F.lit(1)).alias("affected"), F.count_if(never).alias("unanswered"))
    # Runs alternate, so an outage's number follows from that of its run and from how the source began.
    first = spans.groupBy("source_table").agg(F.min_by("failed", "run").alias("began_failed"))
    number = F.floor((F.col("run") + F.col("began_failed").cast("int")) / 2)
    return (spans.filter("failed").join(affected, ["source_table", "run"]).join(recovered, ["source_table", "run"], "left")
            .join(first, "source_table").select(
                "source_table", number.cast("long").alias("outage"), "started_at", "last_failed_at", "recovered_at",
                "failures", "affected", "unanswered"))
