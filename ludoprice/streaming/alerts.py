"""Alerts on games that have become cheaper than ever, as price lists land.

Price lists count in the order of their request ids, which is the order of
landing.  For each listing and region the stream keeps its lowest amount and the
latest request time so far.  A batch is applied in three steps: its answers are
written, then its alerts, then what it adds to the kept values.  A repeated batch
skips the alerts if they are complete, since its own amounts may be among the
kept values by then; adding these once more changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators.history import LISTING, price_answers
from ..store import Store
from .keyed import KeyedTable, is_complete
from .landing import apply_landed_files
from .prices import matched_games

#: Request ids that are put in order together; these blocks are joined up through one row each.
BLOCK = 100_000
KEPT = "plain string, region string, lowest double, latest timestamp_ntz"
ALERTS = ("game_id bigint, request_id bigint, title string, plain string, region string, amount double, "
          "previous_low double, shop string, alerted_at timestamp_ntz")


def new_lows(answers: DataFrame, kept: DataFrame) -> DataFrame:
    """Answers below every amount that landed before them, with that ``previous_low``.

    ``answers`` are those of :func:`price_answers`; ``kept`` holds the lowest
    amount and latest request time of earlier batches.  An answer older than
    one that landed before it is out of date and left out, but it counts for
    those after it.
    """
    answers = answers.withColumn("block", F.floor(F.col("request_id") / BLOCK))
    in_block = Window.partitionBy(*LISTING, "block").orderBy("request_id").rowsBetween(Window.unboundedPreceding, -1)
    blocks = Window.partitionBy(*LISTING).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (answers.groupBy(*LISTING, "block").agg(F.min("amount").alias("low"), F.max("requested_at").alias("at"))
              .join(kept, LISTING, "left")
              .select(*LISTING, "block", F.least("lowest", F.min("low").over(blocks)).alias("lowest"),
                      F.greatest("latest", F.max("at").over(blocks)).alias("latest")))
    return (answers.withColumn("low", F.min("amount").over(in_block)).withColumn("at", F.max("requested_at").over(in_block))
            .filter(F.col("low").isNull() | (F.col("amount") < F.col("low")))
            .join(before, [*LISTING, "block"])
            .withColumn("previous_low", F.least("low", "lowest")).withColumn("newest", F.greatest("at", "latest"))
            .filter((F.col("amount") < F.col("previous_low")) & (F.col("requested_at") >= F.col("newest")))
            .select("request_id", *LISTING, "amount", "previous_low", "shop", F.col("requested_at").alias("alerted_at")))


def merge_kept(kept: DataFrame, answers: DataFrame) -> DataFrame:
    """The kept values after ``answers``."""
    added = answers.groupBy(*LISTING).agg(F.min("amount").alias("lowest"), F.max("requested_at").alias("latest"))
    return kept.unionByName(added).groupBy(*LISTING).agg(F.min("lowest").alias("lowest"), F.max("latest").alias("latest"))


class AlertStream:
    """Tables of one alert stream under a store: alerts, kept values and checkpoint."""

    def __init__(self, store: Store, matches: DataFrame):
        self.store, self.matches = store, matches
        self.kept = KeyedTable(store.path("kept"), "plain", store.spark.createDataFrame([], KEPT))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        alerts = f"alerts/batch_id={batch_id}"
        answers = self.store.write(f"answers/batch_id={batch_id}", price_answers(batch))
        if not is_complete(self.store.spark, self.store.path(alerts)):
            lows = new_lows(answers, self.kept.held(answers))
            self.store.write(alerts, lows.join(self.matches.select("game_id", "title", "plain"), "plain"))
        self.kept.update(answers, merge_kept)

    def run(self, landing: str, files_per_trigger: int | None = None, name_glob: str | None = None) -> DataFrame:
        """Process every landed file not yet committed, then stop; return all alerts so far."""
        apply_landed_files(self.store, landing, self.apply, files_per_trigger, name_glob)
        return self.result()

    def result(self) -> DataFrame:
        columns = [part.split()[0] for part in ALERTS.split(", ")]
        return self.store.spark.read.schema(f"{ALERTS}, batch_id bigint").parquet(self.store.path("alerts")).select(*columns)


def low_price_alerts(spark: SparkSession, landing: str, games: DataFrame, search: DataFrame, store: Store,
                     files_per_trigger: int | None = None, name_glob: str | None = None) -> DataFrame:
    """Run (or resume) the alert stream over ``landing``: one row per new lowest price and game that matches its listing.

    The match of games to listings is written to the store when a run starts.
    """
    matches = store.write("matches", matched_games(games, search))
    return AlertStream(store, matches).run(landing, files_per_trigger, name_glob)
