"""Merges, purges, queues, reports and the page scan on small hand-made tables."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ludoprice.operators import cursor as CUR
from ludoprice.operators import merge as W
from ludoprice.operators import offers as O
from ludoprice.operators import queues as Q
from ludoprice.operators import reports as R
from ludoprice.sources import catalog as C

GAMES = ("game_id bigint, title string, release_date date, genres string, platforms string, rating double, "
         "critic_score int, last_update timestamp_ntz")
BATCH = GAMES + ", page int, pos int"
PRICES = ("game_id bigint, title string, price_label string, shop string, url string, last_update timestamp_ntz, "
          "similarity_score decimal(4,3)")
NOW = dt.datetime(2024, 3, 1)
T0 = dt.datetime(2024, 1, 1)


def _stored(spark):
    return spark.createDataFrame([(1, "Old", None, "G", "P", 3.0, 70, T0),
                                  (1, "Old twin", None, "G2", "P2", 2.0, 60, T0)], GAMES)


def _batch(spark):
    # A new key twice, (A, rating 1) then (B, rating 2), and a stored key once.
    return spark.createDataFrame([
        (5, "A", None, "g1", "p1", 1.0, None, NOW, 1, 0),
        (1, "", None, None, None, None, None, NOW, 1, 1),
        (5, "B", None, "g2", "p2", 2.0, None, NOW, 1, 2),
        (None, "no id", None, None, None, None, None, NOW, 1, 3),
    ], BATCH)


def test_partial_upsert_updates_title_and_time_only(spark):
    out = {(r["game_id"], r["genres"]): r for r in W.upsert_games_partial(_stored(spark), _batch(spark)).collect()}
    assert len(out) == 3
    new = out[(5, "g1")]
    assert (new["title"], new["rating"]) == ("B", 1.0)
    stored = [out[(1, "G")], out[(1, "G2")]]
    assert all(r["title"] == "" and r["last_update"] == NOW for r in stored)
    assert [r["rating"] for r in stored] == [3.0, 2.0]


def test_full_upsert_overwrites_all_columns_with_nulls(spark):
    out = sorted((tuple(r) for r in W.upsert_games_full(_stored(spark), _batch(spark)).collect()),
                 key=lambda r: (r[0], r[1]))
    assert [(r[0], r[1], r[5]) for r in out] == [(1, "", None), (1, "", None), (5, "B", 2.0)]


def test_upsert_counts(spark):
    row = W.upsert_counts(_stored(spark), _batch(spark)).first()
    assert (row["inserted"], row["updated"], row["rejected"]) == (1, 2, 1)


def test_price_upsert_keeps_title_and_url(spark):
    stored = spark.createDataFrame([(7, "Game", "5.00€", "X", "u1", T0, 0.5)], PRICES.replace("decimal(4,3)", "double")) \
        .withColumn("similarity_score", F.col("similarity_score").cast("decimal(4,3)"))
    batch = spark.createDataFrame([(7, "Other", None, "Y", "u2", NOW, 0.6996)],
                                  "game_id bigint, title string, price_label string, shop string, url string, "
                                  "last_update timestamp_ntz, similarity_score double")
    row = W.upsert_prices(stored, batch, ["game_id"]).first()
    assert (row["title"], row["price_label"], row["shop"], row["url"]) == ("Game", None, "Y", "u1")
    assert float(row["similarity_score"]) == 0.7


def test_purge_rules_first_match_and_null_rows(spark):
    prices = spark.createDataFrame([
        (1, "t", "1€", "TestShop", "https://example.com/1", T0, 0.7),
        (2, "t", None, None, None, T0, None),
        (3, "t", "1€", "testshop", "https://shop.test/3", T0, 0.701),
    ], PRICES.replace("decimal(4,3)", "double")).withColumn("similarity_score",
                                                            F.col("similarity_score").cast("decimal(4,3)"))
    counts = {r["rule"]: r["deleted"] for r in W.purge_counts(prices).collect()}
    assert counts == {"test_shop": 1, "example_url": 0, "score_0700": 0}
    assert sorted(r["game_id"] for r in W.purge_placeholder_prices(prices).collect()) == [2, 3]


def test_rematch_queue_bound(spark):
    games = spark.createDataFrame([(i, f"g{i}", None, None, None, 5.0 - i, None, T0) for i in range(1, 5)], GAMES)
    prices = spark.createDataFrame([(1, "g1", None, None, None, T0, 0.599), (2, "g2", None, None, None, T0, 0.6),
                                    (3, "g3", None, None, None, T0, None)],
                                   PRICES.replace("decimal(4,3)", "double")) \
        .withColumn("similarity_score", F.col("similarity_score").cast("decimal(4,3)"))
    assert [r["game_id"] for r in Q.rematch_queue(games, prices, 0.6).collect()] == [1, 4]
    assert [r["game_id"] for r in Q.rematch_queue(games, prices, 0).collect()] == [4]


def test_similarity_stats_bands(spark):
    prices = spark.createDataFrame([(i, None, None, None, None, None, s) for i, s in
                                    enumerate([0.599, 0.600, 0.799, 0.800, None])],
                                   PRICES.replace("decimal(4,3)", "double")) \
        .withColumn("similarity_score", F.col("similarity_score").cast("decimal(4,3)"))
    row = R.similarity_stats(prices).first()
    assert (row["scored"], row["high"], row["medium"], row["low"]) == (4, 1, 2, 1)
    assert row["mean_score"] == pytest.approx(0.6995)
    without = R.similarity_stats(prices.drop("similarity_score")).first()
    assert without["similarity_support"] is False and without["scored"] is None


def test_stale_cutoff_is_strict(spark):
    cutoff = NOW - dt.timedelta(days=30)
    games = spark.createDataFrame([(1, "a", None, None, None, None, None, cutoff),
                                   (2, "b", None, None, None, None, None, cutoff - dt.timedelta(seconds=1)),
                                   (3, "c", None, None, None, None, None, None)], GAMES)
    assert [r["game_id"] for r in Q.stale_games(games, NOW).collect()] == [2]


def test_cheapest_offer_ties_and_unpriced(spark):
    offers = spark.createDataFrame([("deal_site", 1, None, 0, 10.0), ("deal_site", 1, None, 1, 9.99),
                                    ("deal_site", 1, None, 2, 9.99), ("aggregator", 2, "k", 0, None)],
                                   "source string, request_id bigint, listing_key string, offer_pos int, amount double")
    got = {r["request_id"]: (r["offer_pos"], r["amount"]) for r in O.cheapest_offer(offers).collect()}
    assert got == {1: (1, 9.99), 2: (0, None)}


def test_work_batch_blank_titles_use_places(spark):
    games = spark.createDataFrame([(1, "  ", None, None, None, 5.0, None, T0),
                                   (2, " Keep  Me ", None, None, None, 4.0, None, T0),
                                   (3, "Third", None, None, None, 3.0, None, T0)], GAMES)
    prices = spark.createDataFrame([], PRICES)
    assert [tuple(r) for r in Q.work_batch(games, prices, 2).collect()] == [(2, "Keep  Me")]


def _page(results):
    return json.dumps({"count": 100, "next": None, "previous": None, "results": results})


def test_page_scan_stops_at_first_unusable_page(spark):
    rec = [{"id": 1, "name": "a"}, {"id": 2, "name": "b"}]
    pages = spark.createDataFrame([
        (1, 1, T0, 200, _page(rec)),
        (2, 2, T0, 200, _page([])),
        (3, 3, T0, 200, _page(rec)),
        (4, 2, T0 - dt.timedelta(days=1), 200, _page(rec)),
    ], "fetch_id bigint, page int, fetched_at timestamp_ntz, status int, body string")
    assert [r["page"] for r in C.catalog_page_scan(pages, 1, limit=None).collect()] == [1, 1]
    assert [r["page"] for r in C.catalog_page_scan(pages, 3, limit=1).collect()] == [3]
    failed = {r["page"]: r["reason"] for r in C.failed_page_fetches(pages).collect()}
    assert failed == {2: "empty"}


def test_lenient_and_nullable_dialects(spark):
    # Made-up catalog records covering the cases where the two dialects differ.
    records = [
        {"id": 1, "name": " \tPadded\n", "genres": [{"name": "Action"}, {"name": ""}, {"id": 3}],
         "platforms": [{"platform": {"name": "PC"}}], "released": "2020-02-30", "rating": 4.5},
        {"id": 2, "name": None, "genres": [], "platforms": []},
        {"id": 3, "genres": None},
        {"name": "no id", "genres": [{"name": "RPG"}], "platforms": [{"platform": None}]},
        5,
    ]
    pages = spark.createDataFrame([(1, 1, T0, 200, _page(records))],
                                  "fetch_id bigint, page int, fetched_at timestamp_ntz, status int, body string")
    lenient = {r["pos"]: r for r in C.catalog_parse_lenient(pages, NOW).collect()}
    assert sorted(lenient) == [0]
    assert (lenient[0]["title"], lenient[0]["genres"], lenient[0]["platforms"]) == ("Padded", "Action", "PC")
    assert lenient[0]["release_date"] is None
    rejects = {r["pos"]: r["reason"] for r in C.parse_rejects(pages).collect()}
    assert rejects == {1: "null_name", 2: "null_list", 3: "null_item", 4: "not_object"}
    rows, bad = C.catalog_parse_nullable(pages, NOW)
    nullable = {r["pos"]: r for r in rows.collect()}
    assert sorted(nullable) == [1, 2]
    assert (nullable[1]["title"], nullable[1]["genres"]) == (None, None)
    assert nullable[2]["genres"] is None and nullable[2]["title"] is None
    assert {r["pos"] for r in bad.collect()} == {0, 3, 4}


def test_cursor_advance_and_empty_batch(spark):
    cursor = spark.createDataFrame([(1, 4, None, None)],
                                   "id int, last_page int, last_extraction timestamp_ntz, total_games_extracted int")
    batch = spark.createDataFrame([(5, 0), (6, 0), (6, 1)], "page int, pos int")
    row = CUR.advance_cursor(cursor, batch, NOW).first()
    assert (row["last_page"], row["last_extraction"], row["total_games_extracted"]) == (6, NOW, 3)
    same = CUR.advance_cursor(cursor, batch.limit(0), NOW).collect()
    assert [tuple(r) for r in same] == [(1, 4, None, None)]
    seeded = W.evolve_cursor(cursor.limit(0).select("id", "last_page"), 64).collect()
    assert [tuple(r) for r in seeded] == [(1, 64, None, 0)]
