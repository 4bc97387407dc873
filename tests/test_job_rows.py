"""Rows of lookups, reports and pricing jobs on small made-up answers."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ludoprice.functions.formatting import search_url
from ludoprice.operators import matching as M
from ludoprice.operators import offers as O
from ludoprice.operators import reports as R
from ludoprice.plans import jobs
from ludoprice.sources.responses import response_health
from ludoprice.store import Store

from .helpers import assert_same_rows
from .test_pricing import DAY, price_lists, searches

GAMES = ("game_id long, title string, release_date date, genres string, platforms string, rating double, critic_score int, "
         "last_update timestamp_ntz")
PRICES = ("game_id long, title string, price_label string, shop string, url string, last_update timestamp_ntz, "
          "similarity_score decimal(4,3)")
SCORED = "price_label string, similarity_score double"


def _tuples(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def deal_lookups(spark, rows):
    """Deal-site lookups from (game_id, hit id or None for no hit, info title, [(price text, store, deal)] or None if failed)."""
    return spark.createDataFrame(
        [(i, game, f"query {game}", DAY.replace(hour=i), 503 if deals is None else 200,
          json.dumps([{"gameID": hit}] if hit else []),
          json.dumps({"info": {"title": title}, "deals": [{"price": p, "storeID": s, "dealID": d} for p, s, d in deals or []]}))
         for i, (game, hit, title, deals) in enumerate(rows)],
        "request_id long, game_id long, query string, requested_at timestamp_ntz, status int, search_body string, deals_body string")


def storefront_lookups(spark, rows):
    """Storefront lookups from (game_id, app id, data of its details or None)."""
    return spark.createDataFrame(
        [(i, game, f"query {game}", DAY.replace(hour=i), 200, json.dumps([{"appid": app, "name": "n"}]),
          json.dumps({str(app): {"success": data is not None, "data": data}})) for i, (game, app, data) in enumerate(rows)],
        "request_id long, game_id long, query string, requested_at timestamp_ntz, status int, search_body string, details_body string")


@pytest.fixture(scope="module")
def deals(spark):
    return deal_lookups(spark, [
        (1, "11", "One", [("1.00", "1", "old")]), (1, "11", "One", [("9.99", "7", "a"), ("5.49", "25", "b"), ("5.49", "1", "c")]),
        (2, None, "Two", [("2.00", "1", "d")]), (3, "33", None, [("N/A", "99", "e")]), (4, "44", "Four", [("4.00", "1", "f")]),
        (4, "44", "Four", None)])


def test_first_hits_of_deal_site_and_storefront(spark, deals):
    storefront = storefront_lookups(spark, [
        (1, 570, {"name": "One", "price_overview": {"final_formatted": "14,99€"}}), (2, 20, {"name": "Two", "is_free": True}),
        (3, 30, None)])
    assert_same_rows(_tuples(O.first_hit_lookup(deals, storefront, "deal/", "app/", "Front"), "source", *O.QUOTE_COLUMNS), [
        ("deal_site", 1, "One", "$5.49", "Epic Games Store", "deal/b", 0.8),
        ("deal_site", 3, "query 3", "$N/A", "Store 99", "deal/e", 0.8),
        ("storefront", 1, "One", "14,99€", "Front", "app/570", 0.8), ("storefront", 2, "Two", "Gratuit", "Front", "app/20", 0.8)])


def test_the_first_source_that_answers_prices_a_game(spark, deals, tmp_path):
    """Game 1 is on both sources and dearer on the first, 3 on the second only, 5 on none; 6 has a price already."""
    games = spark.createDataFrame([(i, f"Game {i}", None, "", "", 5.0 - i / 10, None, None) for i in (1, 3, 5, 6)], GAMES)
    prices = spark.createDataFrame([(6, "Mine", "1.00€", "S", "u", DAY, Decimal("0.9"))], PRICES)
    search = searches(spark, [(1, [("one", "Anything")]), (5, []), (6, [("six", "Six")])])
    lists = price_lists(spark, [("one", [(59.0, "Dear"), (49.5, "Less dear")]), ("six", [(0.5, "A")])])
    now = datetime(2024, 3, 1)
    out = jobs.multi_source_pricing(games, prices, search, lists, deals, Store(spark, str(tmp_path)), now)
    assert_same_rows(_tuples(out["prices"], *(c.split()[0] for c in PRICES.split(", "))), [
        (1, "Game 1", "49.50€", "Less dear", "u/Less dear", now, 0.9), (3, "Game 3", "$N/A", "Store 99", O.REDIRECT_URL_TEMPLATE + "e", now, 0.8),
        (5, "Game 5", None, None, None, now, 0.0), (6, "Mine", "1.00€", "S", "u", DAY, 0.9)])
    assert _tuples(out["tier_counts"]) == [(2, 0, 1)]


def test_batch_quality_counts_misses_only_where_asked(spark):
    records = spark.createDataFrame([("1€", 0.8), ("2€", 0.5), ("", 0.9), (None, 0.0), (None, None)], SCORED)
    assert_same_rows(_tuples(R.batch_quality(records)), [(5, 2, 0.44, 2)])
    assert_same_rows(_tuples(R.priced_batch_quality(records)), [(3, 2.2 / 3, 2)])
    assert _tuples(R.batch_quality(records.limit(0))) == [(0, 0, 0.0, 0)]
    assert _tuples(R.priced_batch_quality(records.limit(0))) == [(0, 0.0, 0)]


def test_run_delta_compares_two_snapshots(spark):
    schema = "total_games long, total_prices long, mean_score double"
    before, after = spark.createDataFrame([(0, 0, None)], schema), spark.createDataFrame([(8, 6, 0.75)], schema)
    assert _tuples(R.run_delta(before, after)) == [(8, 6, 0.75, 0.0, 75.0)]
    assert _tuples(R.run_delta(after, before)) == [(-8, -6, -0.75, 75.0, 0.0)]


def test_scores_at_the_threshold_are_similar(spark):
    pairs = spark.createDataFrame([(1, 0.6), (2, 0.6 - 1e-12), (3, 0.5999), (4, 1.0)], "pair long, score double")
    assert _tuples(M.is_similar(pairs), "pair", "similar") == [(1, True), (2, True), (3, False), (4, True)]


def test_links_and_labels(spark, deals):
    titles = spark.createDataFrame([("A  b & c",), ("",), (None,)], "title string")
    assert _tuples(titles, search_url(F.col("title"), "s?q=")) == [("s?q=A++b+&+c",), ("s?q=",), (None,)]
    labels = O.price_label_rows(price_lists(spark, [("k", [(2.675, "A"), (None, "B")])]), deals.filter("game_id = 3"))
    assert_same_rows(_tuples(labels, "source", "offer_pos", "price_label"),
                     [("aggregator", 0, "2.68€"), ("aggregator", 1, None), ("deal_site", 0, "$N/A")])


def test_sequential_ingest_overwrites_all_fields_and_moves_the_cursor(spark, tmp_path):
    """Page 3 holds a stored game with fewer fields, a new one and one with a nameless genre; page 2 was read before."""
    def page(fetch, number, *records):
        return fetch, number, DAY, 200, json.dumps({"results": records})

    pages = spark.createDataFrame([
        page(1, 2, {"id": 9, "name": "Read before"}),
        page(2, 3, {"id": 1, "name": " One "}, {"id": 2, "name": "Two", "rating": 4.5, "genres": [{"name": "Action"}, {"name": "Indie"}]},
             {"id": 3, "name": "Three", "genres": [{"id": 7}]})],
        "fetch_id long, page int, fetched_at timestamp_ntz, status int, body string")
    games = spark.createDataFrame([(1, "Old", None, "Puzzle", "PC", 3.0, 80, DAY), (4, "Kept", None, None, None, None, None, DAY)], GAMES)
    cursor = spark.createDataFrame([(1, 2, DAY, 40)], "id int, last_page int, last_extraction timestamp_ntz, total_games_extracted int")
    now = datetime(2024, 3, 1)
    out = jobs.sequential_ingest(pages, games, cursor, spark.createDataFrame([], PRICES), Store(spark, str(tmp_path)), now)
    assert_same_rows(_tuples(out["games"], *(c.split()[0] for c in GAMES.split(", "))), [
        (1, " One ", None, None, None, None, None, now), (2, "Two", None, "Action, Indie", None, 4.5, None, now),
        (4, "Kept", None, None, None, None, None, DAY)])
    assert _tuples(out["quarantine"]) == [(3, 2, "nameless_item")]
    assert _tuples(out["cursor"], "id", "last_page", "last_extraction", "total_games_extracted") == [(1, 3, now, 43)]


def test_response_health_counts_by_status_and_readability(spark, deals):
    search = searches(spark, [(1, []), (1, []), (2, None)])
    pages = spark.createDataFrame([(1, 1, DAY, 200, "{}"), (2, 1, DAY, 200, '{"results": []}')],
                                  "fetch_id long, page int, fetched_at timestamp_ntz, status int, body string")
    health = response_health(pages, search, price_lists(spark, [("a", []), ("b", [])]), deals, storefront_lookups(spark, [(1, 2, None)]))
    assert_same_rows(_tuples(health), [
        ("catalog_pages", 200, False, 1, 1), ("catalog_pages", 200, True, 1, 1), ("search_responses", 200, True, 2, 1),
        ("search_responses", 500, False, 1, 1), ("offer_responses", 200, True, 2, 2), ("deal_responses", 200, True, 5, 4),
        ("deal_responses", 503, True, 1, 1), ("storefront_responses", 200, True, 1, 1)])
