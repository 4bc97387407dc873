"""Histories, evidence, repair, backfill and comparison prices against plain-Python readings of the tables."""

import json
import math
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ludoprice.functions.text import normalize_title
from ludoprice.operators import reports as R
from ludoprice.operators.evidence import price_evidence
from ludoprice.operators.history import price_history
from ludoprice.operators.outages import source_outages
from ludoprice.operators.repair import newest_rows
from ludoprice.plans import jobs as JOB
from ludoprice.plans import queries as Q
from ludoprice.store import Store
from ludoprice.streaming import catalog as SC
from ludoprice.streaming import prices as SP

from .helpers import assert_same_rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "odd"


def _rows(folder, name):
    return pq.read_table(folder / f"{name}.parquet").to_pylist()


def _json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def _parses(text):
    try:
        json.loads(text)
        return True
    except ValueError:
        return False


def _lists(body):
    """Listing key -> offers of an aggregator price response."""
    body = _json(body)
    data = body.get("data") if isinstance(body, dict) else None
    return {k: v for k, v in data.items() if isinstance(v, list)} if isinstance(data, dict) else {}


def _amount(offer):
    value = offer.get("price_new") if isinstance(offer, dict) else None
    return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None


def _tuples(df):
    return [tuple(r) for r in df.collect()]


def _periods(responses):
    answers = defaultdict(list)
    for r in responses:
        offers = _lists(r["body"]).get(r["plain"]) if r["status"] == 200 else None
        if offers:
            best = min(range(len(offers)), key=lambda i: (_amount(offers[i]) is None, _amount(offers[i]) or 0, i))
            shop = (offers[best].get("shop") or {}).get("name") or "IsThereAnyDeal"
            answers[r["plain"], r["region"]].append((r["requested_at"], r["request_id"], _amount(offers[best]), shop))
    out = []
    for key, times in answers.items():
        periods, low = [], None
        for at, _, amount, shop in sorted(times):
            if periods and periods[-1][3] == amount:
                periods[-1][5] += 1
            else:
                if periods:
                    periods[-1][2] = at
                periods.append([len(periods) + 1, at, None, amount, shop, 1,
                                amount is not None and low is not None and amount < low])
            low = amount if low is None else low if amount is None else min(low, amount)
        out += [(*key, *p) for p in periods]
    return out


def test_price_history_equals_an_ordered_replay(spark, folder):
    assert_same_rows(_tuples(Q.price_history(spark, str(folder))), _periods(_rows(folder, "offer_responses")))


def test_periods_span_days_and_unpriced_answers(spark):
    """Made-up answers of one listing: equal prices over several days, two on one day, none priced."""
    rows = [(i, "a", None, f"2024-01-{day:02d} 0{i % 10}:00:00", 200,
             json.dumps({"data": {"a": [{"price_new": price}], "b": [{"price_new": 0.5}]}}))
            for i, (day, price) in enumerate([(1, 5), (2, 5), (2, 4), (2, 5), (4, 5), (5, None), (6, None), (7, 4), (7, 3)])]
    offers = spark.createDataFrame(rows, "request_id bigint, plain string, region string, at string, status int, "
                                         "body string").withColumn("requested_at", F.col("at").cast("timestamp_ntz"))
    got = price_history(offers).orderBy("period").collect()
    assert [(r["amount"], r["answers"], r["new_low"]) for r in got] == [
        (5, 2, False), (4, 1, True), (5, 2, False), (None, 2, False), (4, 1, False), (3, 1, True)]
    assert [r["valid_to"] for r in got] == [*[r["valid_from"] for r in got[1:]], None]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_outages_equal_a_reading_in_order_of_time(spark, data_dir, name):
    table, expected = data_dir / name, []
    for source, body, key in (("catalog_pages", "body", "page"), ("search_responses", "body", "game_id"),
                              ("offer_responses", "body", "plain"), ("deal_responses", "search_body", "game_id"),
                              ("storefront_responses", "search_body", "game_id")):
        at, number = ("fetched_at", "fetch_id") if source == "catalog_pages" else ("requested_at", "request_id")
        runs, rows = [], sorted(_rows(table, source), key=lambda r: (r[at], r[number]))
        for i, r in enumerate(rows):
            ok = r["status"] == 200 and r[body] is not None and _parses(r[body])
            if ok and source == "catalog_pages":
                ok = isinstance(json.loads(r[body]), dict) and isinstance(json.loads(r[body]).get("results"), list)
            r["ok"] = ok
            if not ok:
                if i and not rows[i - 1]["ok"]:
                    runs[-1].append(i)
                else:
                    runs.append([i])
        for n, run in enumerate(runs, 1):
            after = rows[run[-1] + 1:]
            keys, later = {rows[i][key] for i in run}, {r[key] for r in after if r["ok"]}
            expected.append((source, n, rows[run[0]][at], rows[run[-1]][at], after[0][at] if after else None, len(run),
                             len(keys), len(keys - later)))
    assert len(expected) > 5
    assert_same_rows(_tuples(Q.source_outages(spark, str(table))), expected)


def test_outages_last_over_hours_without_answers(spark):
    """Made-up answers of two sources: one fails from the start and over several hours, one ends in failure."""
    rows = [("a", s == 200, s, "k", f"2024-01-01 {h:02d}:00:00", i) for i, (h, s) in enumerate(
        [(1, 500), (1, 500), (5, 429), (6, 200), (6, 500), (9, 200), (9, 200)])]
    rows += [("b", s == 200, s, "k", f"2024-01-01 {h:02d}:30:00", i) for i, (h, s) in enumerate([(1, 200), (3, 500), (8, 500)])]
    outcomes = spark.createDataFrame(rows, "source_table string, parses boolean, status int, key string, time string, "
                                           "response_id long").withColumn("at", F.col("time").cast("timestamp_ntz"))
    found = source_outages(outcomes).orderBy("source_table", "outage").collect()
    assert [(r.source_table, r.outage, r.started_at.hour, r.last_failed_at.hour, r.recovered_at and r.recovered_at.hour,
             r.failures, r.unanswered) for r in found] == [
        ("a", 1, 1, 5, 6, 3, 0), ("a", 2, 6, 6, 9, 1, 0), ("b", 1, 3, 8, None, 2, 1)]


def test_days_without_landed_data_keep_their_row(spark, folder, tmp_path):
    names = ("catalog_pages", "game_rows", "price_rows", "search_responses", "offer_responses")
    pages, games, prices, search, offers = (spark.read.parquet(str(folder / f"{name}.parquet")) for name in names)
    shared = Store(spark, str(tmp_path / "shared"))
    first = JOB.run_history(pages, games, prices, search, offers, Store(spark, str(tmp_path / "a")), shared)
    days = sorted(r.run_day for r in first.collect())
    late = F.col("day") >= F.lit(days[10])
    JOB.run_history(pages.withColumn("day", F.to_date("fetched_at")).filter(late).drop("day"), games, prices, search,
                    offers.withColumn("day", F.to_date("requested_at")).filter(late).drop("day"),
                    Store(spark, str(tmp_path / "b")), shared)
    assert sorted(r.run_day for r in shared.read("days").collect()) == days


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_price_writes_equal_a_replay_of_all_answers(spark, data_dir, name):
    table = data_dir / name
    answers = defaultdict(list)
    for r in _rows(table, "offer_responses"):
        offers = _lists(r["body"]).get(r["plain"]) if r["status"] == 200 else None
        if offers:
            priced = [o["price_new"] for o in offers if isinstance(o, dict) and o.get("price_new") is not None]
            answers[r["plain"], r["region"]].append((r["requested_at"], r["request_id"], min(priced, default=None)))
    expected = []
    for w in _rows(table, "price_writes"):
        number = re.search(r"\d+(?:[.,]\d+)?", w["price_label"] or "")
        written = round(float(number[0].replace(",", ".")), 2) if number else None
        own = sorted(answers[w["plain"], w["region"]])
        before = [a for a in own if a[0] <= w["written_at"]]
        current, since = before[-1][2] if before else None, None
        verdict = "unanswered" if not before else "right" if current == written else (
            "outdated" if written is not None and written in [a[2] for a in before] else "wrong")
        if verdict == "right":
            since = next((a[0] for a in own[len(before):] if a[2] != current), None)
        expected.append((w["write_id"], w["game_id"], written, current, verdict, since))
    assert {"unanswered", "right", "outdated", "wrong"} >= {r[4] for r in expected} and len({r[4] for r in expected}) > 2
    assert_same_rows(_tuples(Q.price_write_audit(spark, str(table))), expected)


def _price(label):
    found = re.fullmatch(r"([€$]?)(\d+(?:[.,]\d+)?)([€$]?)", label)
    return (found[1] + found[3], Decimal(found[2].replace(",", "."))) if found else label


def test_price_evidence_equals_a_search_through_all_quotes(spark, folder):
    listed = defaultdict(list)
    for r in _rows(folder, "offer_responses"):
        for key, offers in (_lists(r["body"]) if r["status"] == 200 else {}).items():
            for amount in filter(lambda a: a is not None, map(_amount, offers)):
                cents = Decimal(str(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
                listed[key].append((("€", cents), r["requested_at"]))
    hits, quotes = defaultdict(set), defaultdict(list)
    for r in _rows(folder, "search_responses"):
        body = _json(r["body"]) if r["status"] == 200 else None
        for hit in (body.get("data") if isinstance(body, dict) else None) or []:
            hits[r["game_id"]].add(hit.get("id"))
    for game, keys in hits.items():
        quotes[game] += [q for key in keys for q in listed.get(key, [])]
    for r in Q.deal_site_offers(spark, str(folder)).join(
            spark.read.parquet(str(folder / "deal_responses.parquet")).select("request_id", "requested_at"),
            "request_id").filter("amount is not null").collect():
        quotes[r["game_id"]].append((("$", r["amount"]), r["requested_at"]))
    for r in Q.storefront_details(spark, str(folder)).join(
            spark.read.parquet(str(folder / "storefront_responses.parquet")).select("request_id", "requested_at"),
            "request_id").collect():
        if r["final_label"] not in ("", "N/A"):
            quotes[r["game_id"]].append((_price(r["final_label"]), r["requested_at"]))
    # Few stored prices were ever quoted, so some that were are added, written in other ways.
    stored = [(r["game_id"], r["price_label"]) for r in _rows(folder, "price_rows")]
    for game in sorted(quotes)[::3]:
        for price, _ in quotes[game][:2]:
            stored.append((game, price if isinstance(price, str) else f"${price[1].normalize():f}" if price[0] == "$"
                           else f"{price[1]}€".replace(".", ",")))
    want = []
    for (game, label), n in Counter(stored).items():
        times = [at for price, at in quotes[game] if label and price == _price(label)]
        verdict = ("no_price" if label in (None, "", "N/A") else "confirmed" if times
                   else "contradicted" if quotes[game] else "unquoted")
        want.append((game, label, n, verdict, max(times) if verdict == "confirmed" else None))
    assert {w[3] for w in want} == {"no_price", "confirmed", "contradicted", "unquoted"}
    answers = [spark.read.parquet(str(folder / f"{name}_responses.parquet"))
               for name in ("search", "offer", "deal", "storefront")]
    got = price_evidence(spark.createDataFrame(stored, "game_id bigint, price_label string"), *answers)
    assert_same_rows(_tuples(got), want)
    # Every side grows with the catalog, so none may be sent whole through one machine.
    rerun = got.select("*")
    rerun.collect()
    assert "BroadcastExchange" not in rerun._jdf.queryExecution().executedPlan().toString()


def test_repair_keeps_the_newest_row_and_loses_none(spark, folder, tmp_path):
    games = spark.read.parquet(str(folder / "game_rows.parquet"))
    prices = spark.read.parquet(str(folder / "price_rows.parquet"))
    out = JOB.repair_stored_tables(games, prices, Store(spark, str(tmp_path)))

    def last_first(v):
        return (v is None, isinstance(v, float) and math.isnan(v), 0 if v is None or v != v else v)

    best = {}
    for r in map(tuple, games.select("game_id", "last_update", *[c for c in games.columns
                                                                 if c not in ("game_id", "last_update")]).collect()):
        age = (r[1] is None, -(r[1] - r[1].__class__(1970, 1, 1)).total_seconds() if r[1] else 0)
        rank = (age, [last_first(v) for v in r[2:]])
        if r[0] not in best or rank < best[r[0]][0]:
            best[r[0]] = (rank, r)
    got = out["games"].select("game_id", "last_update", *[c for c in games.columns if c not in ("game_id", "last_update")])
    assert_same_rows(_tuples(got), [row for _, row in best.values()])
    for name, table in (("games", games), ("prices", prices)):
        assert_same_rows(_tuples(out[name].unionByName(out[f"{name}_set_aside"])), _tuples(table))
    assert_same_rows(_tuples(newest_rows(out["games"])), _tuples(out["games"]))
    assert R.duplicate_audit(out["games"], out["prices"]).first()["duplicates"] == 0


def test_backfill_recovers_passed_pages_once(spark, tmp_path):
    """Made-up pages: 1 refetched and then failed, 3 beyond the cursor."""
    def page(fetch, number, status, *names):
        return (fetch, number, f"2024-01-0{fetch} 00:00:00", status,
                json.dumps({"results": [{"id": i, "name": n} for i, n in names]}))

    pages = spark.createDataFrame(
        [page(1, 1, 200, (1, "Old")), page(2, 1, 200, (1, "One"), (2, "Stored"), (4, "")), page(3, 1, 500),
         page(4, 2, 200, (1, "One again"), (None, "No id"), (5, None)), page(5, 3, 200, (6, "Later"))],
        "fetch_id bigint, page int, at string, status int, body string").selectExpr(
        "fetch_id", "page", "cast(at as timestamp_ntz) fetched_at", "status", "body")
    games = spark.createDataFrame([(2, "Mine")], "game_id bigint, title string").selectExpr(
        "*", "cast(null as date) release_date", "'' genres", "'' platforms", "0d rating", "1 critic_score",
        "cast(null as timestamp_ntz) last_update")
    cursor = spark.createDataFrame([(1, 2)], "id int, last_page int")
    out = JOB.catalog_backfill(pages, games, cursor, Store(spark, str(tmp_path / "a")))
    assert sorted(r[:3] for r in _tuples(out["recovered"])) == [(1, 4, ""), (2, 1, "One again")]
    assert sorted(r[:2] for r in _tuples(out["games"])) == [(1, "One again"), (2, "Mine"), (4, "")]
    again = JOB.catalog_backfill(pages, out["games"], cursor, Store(spark, str(tmp_path / "b")))
    assert again["recovered"].count() == 0
    nothing = JOB.catalog_backfill(pages, games, cursor.filter("id = 7"), Store(spark, str(tmp_path / "c")))
    assert nothing["recovered"].count() == 0


def test_run_history_agrees_with_both_merges(spark, folder):
    def table(name):
        return spark.read.parquet(str(folder / f"{name}.parquet"))

    history = {r["run_day"]: r for r in Q.run_history(spark, str(folder)).collect()}
    days = sorted(history)
    matches = SP.matched_games(table("game_rows"), table("search_responses"))
    for day in (days[len(days) // 2], days[-1]):
        pages = table("catalog_pages").filter(F.to_date("fetched_at") <= F.lit(day))
        offers = table("offer_responses").filter(F.to_date("requested_at") <= F.lit(day))
        stats = R.catalog_stats(SC.catalog_ingest_batch(pages, table("game_rows")),
                                SP.price_refresh_batch(offers, matches, table("price_rows"))).first()
        got = history[day]
        assert (got["total_games"], got["total_prices"]) == (stats["total_games"], stats["total_prices"])
        assert math.isclose(got["mean_score"], stats["mean_score"], rel_tol=1e-9)
        assert math.isclose(got["coverage"], 100 * got["total_prices"] / got["total_games"])
    assert sum(r["new_games"] for r in history.values()) + table("game_rows").count() == history[days[-1]]["total_games"]
