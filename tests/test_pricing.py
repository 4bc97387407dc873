"""Pricing and job results by value, on small made-up responses."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ludoprice.functions.formatting import euro_label, naive_time
from ludoprice.operators import offers as O
from ludoprice.plans import jobs
from ludoprice.plans import queries as Q
from ludoprice.store import Store
from ludoprice.tables import Tables

DAY = datetime(2024, 2, 1)


@pytest.fixture(scope="module")
def tables(data_dir, spark):
    return Tables(spark, str(data_dir / "sf0.001"))


def searches(spark, rows):
    """Searches from (game_id, hits or None for a failed one), later rows being newer."""
    return spark.createDataFrame(
        [(i, game, "q", DAY.replace(hour=i), 200 if hits is not None else 500,
          json.dumps({"data": [{"id": k, "title": t} for k, t in hits]}) if hits is not None else "oops")
         for i, (game, hits) in enumerate(rows)],
        "request_id long, game_id long, query string, requested_at timestamp_ntz, status int, body string")


def price_lists(spark, rows):
    """Price lists from (plain, [(price, shop)])."""
    return spark.createDataFrame(
        [(i, plain, "eu", DAY.replace(hour=i), 200, json.dumps({"data": {plain: [
            {"price_new": price, "shop": {"name": shop}, "url": f"u/{shop}"} for price, shop in offers]}}))
         for i, (plain, offers) in enumerate(rows)],
        "request_id long, plain string, region string, requested_at timestamp_ntz, status int, body string")


def test_gate_takes_the_cheapest_offer_of_a_matching_first_hit(spark):
    games = spark.createDataFrame([(1, "Silver Harbor"), (2, "Iron Meadow"), (3, "Quiet Comet"), (4, "Amber Circuit"),
                                   (5, "Velvet Orchard")], "game_id long, title string")
    search = searches(spark, [(1, [("old", "Silver Harbor")]), (1, [("silver", "Silver Harbor"), ("x", "X")]),
                              (2, [("other", "Unrelated Words"), ("iron", "Iron Meadow")]), (3, [("quiet", "Quiet Comet")]),
                              (4, [("amber", "Amber Circuit")]), (4, None), (5, [])])
    lists = price_lists(spark, [("silver", [(1.0, "Early")]), ("silver", [(9.5, "A"), (7.255, "B"), (None, "C")]),
                                ("quiet", []), ("other", [(1.0, "A")]), ("amber", [(2.0, "A")]), ("iron", [(3.0, "A")])])
    found = {r.game_id: (r.price_label, r.shop, r.url, r.similarity_score)
             for r in O.gated_best_price(games, search, lists).collect()}
    assert found == {1: ("7.26€", "B", "u/B", pytest.approx(1.0))}


@pytest.mark.parametrize("cascade", [False, True])
def test_pricing_only_the_batch_changes_nothing(spark, tables, cascade):
    """The batch's records equal those from quotes over the whole catalog."""
    t = tables
    batch = Q.work_batch(spark, t.folder)
    if cascade:
        expected = O.source_cascade(batch, [O.aggregator_first_hit(t.search_responses, t.offer_responses),
                                            O.deal_site_first_hit(t.deal_responses)])
        found = Q.source_cascade(spark, t.folder)
    else:
        expected = O.price_records(batch, O.gated_best_price(t.game_rows, t.search_responses, t.offer_responses))
        found = Q.price_records(spark, t.folder)
    rows = sorted(map(str, found.collect()))
    assert rows == sorted(map(str, expected.collect())) and any("€" in row for row in rows)


def test_each_run_adds_one_row_to_the_history(spark, tables, tmp_path):
    t, history = tables, Store(spark, f"{tmp_path}/history")
    for run in (1, 2):
        out = jobs.ingest_price_report(t.catalog_pages, t.game_rows, t.price_rows, t.ingest_cursor, t.search_responses,
                                       t.offer_responses, Store(spark, f"{tmp_path}/{run}"), history=history)
        assert out["report"].count() == 1 and out["history"].count() == run


def test_refresh_keeps_every_record_of_a_long_page(spark, tables, tmp_path):
    t = tables
    records = [{"id": 10**9 + i, "name": f"Game {i}"} for i in range(45)] + [{"name": "no id"}]
    pages = spark.createDataFrame([(1, 8, DAY, 200, json.dumps({"results": records}))],
                                  "fetch_id long, page int, fetched_at timestamp_ntz, status int, body string")
    cursor = spark.createDataFrame([(1, 7, DAY, 100)],
                                   "id int, last_page int, last_extraction timestamp_ntz, total_games_extracted int")
    out = jobs.incremental_refresh(pages, t.game_rows, t.price_rows, cursor, t.search_responses, t.offer_responses,
                                   Store(spark, str(tmp_path)), limit=40)
    report = out["report"].first()
    assert (report.ingested, report.inserted, report.updated, report.last_page) == (46, 45, 0, 8)
    assert out["games"].where(F.col("game_id") >= 10**9).count() == 45


def test_times_ignore_time_zones_and_absurd_prices_are_null(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        row = spark.range(1).select(naive_time(DAY).cast("string"), euro_label(F.lit(1e300))).first()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert tuple(row) == ("2024-02-01 00:00:00", None)
