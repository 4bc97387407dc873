"""Was a price right when it was written to the store, and until when?

Every write is compared with the answer that was current at its time.  A popular
listing has a large share of all answers and writes, so they are put in order
within a day only; what held when a day began comes from one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .history import LISTING, amount_periods, price_answers

PLACES = 2
_NUMBER = r"(\d+(?:[.,]\d+)?)"


def written_amount(label: str) -> F.Column:
    """The first number of a price label, with point or comma as decimal mark; NULL if there is none."""
    digits = F.regexp_replace(F.regexp_extract(label, _NUMBER, 1), ",", ".")
    return F.round(F.when(digits != "", digits).cast("double"), PLACES)


def with_current_period(writes: DataFrame, periods: DataFrame, at: str) -> DataFrame:
    """Add ``current``, the last of the listing's periods to begin by the time ``at``; NULL if none had."""
    period = F.struct("period", "valid_from", "valid_to", "amount")
    begun = periods.select(*LISTING, F.col("valid_from").alias("time"), period.alias("found"))
    rows = writes.select(*LISTING, F.col(at).alias("time"), F.struct(*writes.columns).alias("write"))
    day = F.to_date("time").alias("day")
    events = begun.unionByName(rows, allowMissingColumns=True).select("*", day)
    # At equal times a period begins before the write.
    in_day = (Window.partitionBy(*LISTING, "day").orderBy("time", F.col("write").isNotNull(), "found.period")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    by_day = Window.partitionBy(*LISTING).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = (events.groupBy(*LISTING, "day").agg(F.max("found").alias("last"))
               .select(*(F.col(c).alias(f"of_{c}") for c in [*LISTING, "day"]), F.max("last").over(by_day).alias("opening")))
    same = F.lit(True)
    for c in [*LISTING, "day"]:
        same = same & F.col(c).eqNullSafe(F.col(f"of_{c}"))
    return (events.withColumn("since", F.last("found", ignorenulls=True).over(in_day)).filter("write is not null")
            .join(opening, same).select("write.*", F.coalesce("since", "opening").alias("current")))


def price_write_audit(writes: DataFrame, offer_responses: DataFrame) -> DataFrame:
    """One row per write with the price current at that time, a verdict, and since when a right price is wrong.

    ``unanswered``: no answer had come for that listing and region yet;
    ``right``: the price equals that of the current answer, where no price
    equals no price; ``outdated``: an earlier answer had it; ``wrong``: none of these.
    """
    answers = price_answers(offer_responses).withColumn("amount", F.round("amount", PLACES))
    periods = amount_periods(answers).select(*LISTING, "period", "valid_from", "valid_to", "amount")
    known = writes.select("write_id", "game_id", *LISTING, written_amount("price_label").alias("written"),
                          F.col("written_at").cast("timestamp_ntz").alias("written_at"))
    current = with_current_period(known, periods, "written_at")
    first = periods.filter("amount is not null").groupBy(*LISTING, F.col("amount").alias("written")).agg(
        F.min("period").alias("seen"))
    audited = current.join(first, [*LISTING, "written"], "left")
    verdict = (F.when(F.col("current").isNull(), "unanswered")
               .when(F.col("written").eqNullSafe(F.col("current.amount")), "right")
               .when(F.col("seen") < F.col("current.period"), "outdated").otherwise("wrong"))
    return audited.select("write_id", "game_id", "written", F.col("current.amount").alias("current_amount"),
                          verdict.alias("verdict"),
                          F.when(verdict == "right", F.col("current.valid_to")).alias("wrong_since"))
