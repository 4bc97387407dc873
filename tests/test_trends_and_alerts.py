"""Versions, trends, shop prices, unbeaten offers and alerts against plain-Python readings of the tables."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import groupby
from statistics import median

import pytest
from pyspark.sql import functions as F

from ludoprice.functions.text import normalize_title
from ludoprice.operators import catalog_versions as CV
from ludoprice.operators import offer_front as OF
from ludoprice.operators import trends as TR
from ludoprice.operators.matching import with_best_match, with_candidates
from ludoprice.plans import queries as Q
from ludoprice.store import Store
from ludoprice.streaming import alerts as SA

from .helpers import assert_same_rows
from .test_history_and_repair import _amount, _json, _lists, _parses, _rows, _tuples


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "odd"


def _scores(spark, pairs):
    """The matcher's score of each (query, title) pair by itself."""
    rows = spark.createDataFrame(sorted(set(pairs)), "query string, title string").select(
        "query", "title", F.array(F.struct(F.lit(0).alias("pos"), "title")).alias("hits"))
    scored = with_best_match(with_candidates(rows, "standard")).select("query", "title", "score")
    return {(r["query"], r["title"]): r["score"] for r in scored.collect()}


@pytest.fixture(scope="module")
def hits(spark, folder):
    """Per game the hits of its latest search that match its title: [(position, listing key, score)]."""
    titles, latest = defaultdict(list), {}
    for r in _rows(folder, "game_rows"):
        titles[r["game_id"]] += [r["title"]] if r["title"] is not None else []
    for r in sorted(_rows(folder, "search_responses"), key=lambda r: (r["requested_at"], r["request_id"])):
        latest[r["game_id"]] = r
    found = []
    for game, r in latest.items():
        body = _json(r["body"]) if r["status"] == 200 else None
        for pos, hit in enumerate((body.get("data") if isinstance(body, dict) else None) or []):
            if titles.get(game) and hit.get("id") is not None and hit.get("title") is not None:
                found.append((game, pos, hit["id"], (min(titles[game]), hit["title"])))
    scores, out = _scores(spark, [f[3] for f in found]), defaultdict(list)
    for game, pos, key, pair in found:
        if round(scores[pair], 9) >= 0.5:
            out[game].append((pos, key, scores[pair]))
    assert out
    return out


def _answers(folder):
    """(plain, region, request_id, requested_at, lowest amount, shop) of every answer, in order of landing."""
    for r in sorted(_rows(folder, "offer_responses"), key=lambda r: r["request_id"]):
        offers = _lists(r["body"]).get(r["plain"]) if r["status"] == 200 else None
        if offers:
            _, _, i = min((_amount(o) is None, _amount(o) or 0, i) for i, o in enumerate(offers))
            shop = (offers[i].get("shop") or {}).get("name") or "IsThereAnyDeal"
            yield r["plain"], r["region"], r["request_id"], r["requested_at"], _amount(offers[i]), shop


def _versions(records):
    """Plain replay of (game_id, fetched_at, fetch_id, pos, six values) rows."""
    out = []
    for game, rows in groupby(sorted(records, key=lambda r: r[:4]), key=lambda r: r[0]):
        last_of_fetch = {(r[1], r[2]): r for r in rows}
        versions = []
        for (at, _), r in sorted(last_of_fetch.items()):
            values = r[4:]
            if versions and versions[-1][4] == values:
                versions[-1][5] += 1
                continue
            changed = [c for c, a, b in zip(CV.VERSIONED, versions[-1][4], values) if a != b] if versions else []
            if versions:
                versions[-1][3] = at
            versions.append([game, len(versions) + 1, at, None, values, 1, changed])
        out += [(*v[:4], *v[4], *v[5:]) for v in versions]
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_catalog_history_equals_a_replay(spark, data_dir, name):
    pages = spark.read.parquet(str(data_dir / name / "catalog_pages.parquet"))
    want = _versions(_tuples(CV.fetched_records(pages)))
    fetches = {r["fetch_id"] for r in _rows(data_dir / name, "catalog_pages") if r["status"] == 200 and _parses(r["body"])}
    assert {r["fetch_id"] for r in CV.fetched_records(pages).select("fetch_id").distinct().collect()} <= fetches
    assert any(v[1] > 1 for v in want)
    assert_same_rows(_tuples(Q.catalog_history(spark, str(data_dir / name))), want)


def test_versions_of_games_fetched_over_and_over(spark):
    """Made-up records: few values that come and go, several a day and in one fetch."""
    rng, start, records = random.Random(3), datetime(2024, 1, 1), []
    for fetch in range(400):
        at = start + timedelta(hours=rng.randrange(24 * 20))
        for pos in range(rng.randrange(1, 4)):
            records.append((rng.randrange(3), at, fetch, pos, rng.choice(["A", "a"]), None, "", rng.choice(["", None]),
                            rng.choice([None, 1.5]), 7))
    rows = spark.createDataFrame(records, "game_id long, fetched_at timestamp_ntz, fetch_id long, pos int, title string, "
                                          "release_date date, genres string, platforms string, rating double, critic_score int")
    assert_same_rows(_tuples(CV.record_versions(rows)), _versions(records))
    assert CV.record_versions(rows.limit(0)).count() == 0


def test_unbeaten_offers_equal_a_comparison_of_all_pairs(spark):
    """Made-up offers with few different values, so that many are equal in some respect."""
    rng = random.Random(8)
    offers = [(rng.randrange(6), rng.choice(["eu", "us", None]), float(rng.randrange(8)),
               datetime(2024, 1, rng.randrange(1, 9)), rng.choice([0.5, 0.7, 1.0]), i) for i in range(500)]

    def beats(a, b):
        return a[:2] == b[:2] and a[2] <= b[2] and a[3] >= b[3] and a[4] >= b[4] and a[2:5] != b[2:5]

    want = [o for o in offers if not any(beats(other, o) for other in offers)]
    rows = spark.createDataFrame(offers, "game_id long, region string, amount double, requested_at timestamp_ntz, "
                                         "similarity_score double, request_id long")
    got = OF.unbeaten(rows).select(*rows.columns)
    assert_same_rows(_tuples(got), want)


def test_undominated_offers_equal_a_reading_of_all_answers(spark, folder, hits):
    lists = defaultdict(list)
    for r in _rows(folder, "offer_responses"):
        for pos, offer in enumerate((_lists(r["body"]).get(r["plain"]) if r["status"] == 200 else None) or []):
            if _amount(offer) is not None:
                shop = (offer.get("shop") or {}).get("name") or "IsThereAnyDeal"
                lists[r["plain"]].append((r["request_id"], pos, r["region"], r["plain"], _amount(offer), r["requested_at"], shop))
    want = []
    for game, found in hits.items():
        best = {key: max(s for _, k, s in found if k == key) for _, key, _ in found}
        offers = [(*o[:6], best[key], o[6]) for key in best for o in lists[key]]
        for region in {o[2] for o in offers}:
            mine = [o for o in offers if o[2] == region]
            ranks = {(-o[4], o[5], round(o[6], 9)) for o in mine}
            front = {r for r in ranks if not any(s != r and all(x >= y for x, y in zip(s, r)) for s in ranks)}
            want += [(game, *o) for o in mine if (-o[4], o[5], round(o[6], 9)) in front]
    assert_same_rows(_tuples(Q.undominated_offers(spark, str(folder))), want)


def test_genre_prices_equal_a_plain_reading(spark, folder, hits):
    genres, weekly = defaultdict(set), {}
    for r in _rows(folder, "game_rows"):
        genres[r["game_id"]] |= {g.strip() for g in (r["genres"] or "").split(",")} - {""}
    for plain, region, _, at, amount, _ in _answers(folder):
        if region == "eu" and amount is not None:
            week = at.date() - timedelta(days=at.weekday())
            weekly[plain, week] = min(amount, weekly.get((plain, week), amount))
    groups = defaultdict(list)
    for game, found in hits.items():
        for (plain, week), price in weekly.items():
            if (0, plain) in [(pos, key) for pos, key, _ in found]:
                before = weekly.get((plain, week - timedelta(days=7)))
                for genre in genres[game]:
                    groups[genre, week].append((price, None if before is None else price - before))
    want = [(*key, len(rows), median(p for p, _ in rows), min(p for p, _ in rows),
             median([c for _, c in rows if c is not None] or [0]) if any(c is not None for _, c in rows) else None)
            for key, rows in groups.items()]
    assert any(w[5] is not None for w in want)
    assert_same_rows(_tuples(Q.genre_price_trend(spark, str(folder))), want)


def _check_trend(trend, answers, spans):
    """``answers``: (day, game, matched, score) rows."""
    days = [a[0] for a in answers]
    assert {(r["day"], r["span"]) for r in trend} == {
        (min(days) + timedelta(days=i), s) for i in range((max(days) - min(days)).days + 1) for s in spans}
    for r in trend:
        own = [a for a in answers if r["day"] - timedelta(days=r["span"]) < a[0] <= r["day"]]
        assert (r["answers"], r["matched"]) == (len(own), sum(a[2] for a in own))
        games = len({a[1] for a in own})
        assert abs(r["games"] - games) <= 0.05 * games
        for q, value in ((0.1, r["low_score"]), (0.5, r["median_score"])):
            if own:
                assert sum(a[3] < value for a in own) <= (q + 0.01) * len(own)
                assert sum(a[3] <= value for a in own) >= (q - 0.01) * len(own)
            else:
                assert value is None


def test_match_trend_stays_within_its_error(spark, folder):
    asked = {r["request_id"]: r for r in _rows(folder, "search_responses")}
    answers = [(asked[r["request_id"]]["requested_at"].date(), asked[r["request_id"]]["game_id"],
                r["match_pos"] is not None, r["score"]) for r in Q.best_match(spark, str(folder)).collect()]
    _check_trend(Q.match_quality_trend(spark, str(folder)).collect(), answers, (7, 30))


def test_match_trend_over_many_answers_and_empty_days(spark):
    """Made-up days with far more answers than a sketch keeps, and a gap longer than the short span."""
    rng = random.Random(5)
    answers = [(date(2024, 1, 1) + timedelta(days=rng.choice([0, 1, 2, 14])), rng.randrange(9000), True, rng.random() ** 2)
               for _ in range(40000)]
    daily = (spark.createDataFrame(answers, "day date, game_id long, matched boolean, score double").groupBy("day")
             .agg(F.count(F.lit(1)).alias("answers"), F.count_if("matched").alias("matched"),
                  F.hll_sketch_agg("game_id", TR.DISTINCT_BITS).alias("games"),
                  F.kll_sketch_agg_double("score", TR.QUANTILE_ITEMS).alias("scores")))
    _check_trend(TR.match_quality_trend(daily, spans=(3, 20)).collect(), answers, (3, 20))
    assert TR.match_quality_trend(daily.limit(0)).count() == 0


class _Stopped(Exception):
    pass


def _alerts(answers, games):
    """Plain replay in order of landing; ``games`` maps a listing key to its (game_id, title) pairs."""
    seen, out = defaultdict(list), []
    for plain, region, request, at, amount, shop in answers:
        before = seen[plain, region]
        amounts = [a for _, a in before if a is not None]
        if amount is not None and amounts and amount < min(amounts) and at >= max(t for t, _ in before):
            out += [(game, request, title, plain, region, amount, min(amounts), shop, at) for game, title in games[plain]]
        before.append((at, amount))
    return out


@pytest.mark.parametrize("step", ["held", "update"])
def test_alerts_equal_a_replay_whatever_stops_the_stream(spark, folder, tmp_path, monkeypatch, step):
    monkeypatch.setattr(SA, "BLOCK", 50)
    offers = spark.read.parquet(str(folder / "offer_responses.parquet"))
    bounds = offers.agg(F.min("request_id"), F.max("request_id")).first()
    size = (bounds[1] - bounds[0]) // 3 + 1
    landing = tmp_path / "landing"
    matches = SA.matched_games(spark.read.parquet(str(folder / "game_rows.parquet")),
                               spark.read.parquet(str(folder / "search_responses.parquet"))).cache()
    games = defaultdict(list)
    for r in matches.collect():
        games[r["plain"]].append((r["game_id"], r["title"]))
    store, calls, original = Store(spark, str(tmp_path / "out")), [], getattr(SA.KeyedTable, step)

    def stops_once(self, *args):
        calls.append(1)
        if len(calls) == 2:
            if step == "update":
                original(self, *args)
            raise _Stopped
        return original(self, *args)

    monkeypatch.setattr(SA.KeyedTable, step, stops_once)
    for part in range(3):
        rows = offers.filter(F.floor((F.col("request_id") - bounds[0]) / size) == part)
        rows.coalesce(1).write.mode("append").parquet(str(landing))
        try:
            SA.AlertStream(store, matches).run(str(landing), files_per_trigger=1)
        except Exception as error:
            assert "_Stopped" in str(error)
    want = _alerts(_answers(folder), games)
    assert len(want) > 5 and len(calls) >= 4
    assert_same_rows(_tuples(SA.AlertStream(store, matches).run(str(landing))), want)


def test_alerts_without_any_answer(spark, folder, tmp_path):
    spark.read.parquet(str(folder / "offer_responses.parquet")).filter("status <> 200").write.parquet(str(tmp_path / "in"))
    matches = spark.createDataFrame([(1, "A", "a")], "game_id long, title string, plain string")
    assert SA.AlertStream(Store(spark, str(tmp_path / "out")), matches).run(str(tmp_path / "in")).count() == 0
