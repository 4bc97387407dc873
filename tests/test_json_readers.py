"""The JSON readers against direct Python readings of the same landed rows.

Each expected reading here walks the rows one by one with the json module and
states the reading rules plainly; the Spark operators must agree with it on
the regular sample and on the odd tables.
"""

import json
import math

import pyarrow.parquet as pq
import pytest

from ludoprice.plans import queries as Q

from .helpers import assert_same_rows

FOLDERS = ["sf0.01", "odd"]


def _rows(folder, table):
    return pq.read_table(folder / f"{table}.parquet").to_pylist()


def _loads(text):
    if text is None:
        return None, False
    try:
        return json.loads(text), True
    except ValueError:
        return None, False


def _number(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def _latest_fetches(folder):
    best = {}
    for r in _rows(folder, "catalog_pages"):
        k = (r["fetched_at"], r["fetch_id"])
        if r["page"] not in best or k > (best[r["page"]]["fetched_at"], best[r["page"]]["fetch_id"]):
            best[r["page"]] = r
    return best


def _usable(fetch):
    body, ok = _loads(fetch["body"])
    return (fetch["status"] == 200 and ok and isinstance(body, dict) and isinstance(body.get("results"), list)
            and len(body["results"]) > 0), body


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_aggregator_offers(spark, data_dir, folder_name):
    folder = data_dir / folder_name
    want = []
    for r in _rows(folder, "offer_responses"):
        body, ok = _loads(r["body"])
        if r["status"] != 200 or not ok or not isinstance(body, dict) or not isinstance(body.get("data"), dict):
            continue
        for key, offers in body["data"].items():
            if not isinstance(offers, list):
                continue
            for pos, o in enumerate(offers):
                o = o if isinstance(o, dict) else {}
                shop = o.get("shop") if isinstance(o.get("shop"), dict) else {}
                name = shop.get("name")
                want.append((r["request_id"], key, pos, _number(o.get("price_new")),
                             name if name is not None else "IsThereAnyDeal",
                             o.get("url") if o.get("url") is not None else ""))
    got = [tuple(x) for x in Q.aggregator_offers(spark, str(folder)).collect()]
    assert_same_rows(got, want, "aggregator_offers")


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_storefront_details(spark, data_dir, folder_name):
    folder = data_dir / folder_name
    want = []
    for r in _rows(folder, "storefront_responses"):
        details, ok = _loads(r["details_body"])
        if r["status"] != 200 or not ok or not isinstance(details, dict):
            continue
        search, _ = _loads(r["search_body"])
        hit = search[0] if isinstance(search, list) and search and isinstance(search[0], dict) else {}
        app = hit.get("appid")
        app = None if app is None else (app if isinstance(app, str) else json.dumps(app))
        entry = details.get(app) if app is not None else None
        if not isinstance(entry, dict) or entry.get("success") is not True or not isinstance(entry.get("data"), dict):
            continue
        data = entry["data"]
        ov = data.get("price_overview")
        if isinstance(ov, dict):
            final = ov.get("final_formatted") if ov.get("final_formatted") is not None else "N/A"
            initial = ov.get("initial_formatted")
            discount = ov.get("discount_percent") if ov.get("discount_percent") is not None else 0
        else:
            final = "Gratuit" if data.get("is_free") is True else "N/A"
            initial, discount = None, 0
        want.append((r["request_id"], r["game_id"], app, data.get("name"), final, initial, discount))
    got = [tuple(x) for x in Q.storefront_details(spark, str(folder)).collect()]
    assert_same_rows(got, want, "storefront_details")


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_deal_site_offers_and_store_lookup(spark, data_dir, folder_name):
    folder = data_dir / folder_name
    stores = {"1": "Steam", "2": "GamersGate", "3": "GreenManGaming", "7": "GOG", "8": "Origin",
              "11": "Humble Store", "13": "Uplay", "15": "Fanatical", "25": "Epic Games Store"}
    want, want_shops = [], []
    for r in _rows(folder, "deal_responses"):
        deals, ok = _loads(r["deals_body"])
        if r["status"] != 200 or not ok or not isinstance(deals, dict) or not isinstance(deals.get("deals"), list):
            continue
        info = deals.get("info") if isinstance(deals.get("info"), dict) else {}
        title = info.get("title") if info.get("title") is not None else r["query"]
        for pos, d in enumerate(deals["deals"]):
            d = d if isinstance(d, dict) else {}
            text = d.get("price")
            text = None if text is None else (text if isinstance(text, str) else json.dumps(text))
            try:
                amount = round(float(text), 2) if text is not None and text.strip() not in ("",) else None
                if amount is not None and (math.isnan(amount) or math.isinf(amount)):
                    amount = None
            except ValueError:
                amount = None
            sid = d.get("storeID")
            sid = None if sid is None else (sid if isinstance(sid, str) else json.dumps(sid))
            did = d.get("dealID")
            did = None if did is None else (did if isinstance(did, str) else json.dumps(did))
            want.append((r["request_id"], r["game_id"], pos, title, text, amount, sid, did))
            want_shops.append((r["request_id"], pos, sid, stores.get(sid, "Store " + (sid or ""))))
    got = [tuple(x) for x in Q.deal_site_offers(spark, str(folder)).collect()]
    assert_same_rows(got, want, "deal_site_offers")
    got_shops = [tuple(x) for x in Q.store_lookup(spark, str(folder)).collect()]
    assert_same_rows(got_shops, want_shops, "store_lookup")


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_failed_pages_and_page_scan(spark, data_dir, folder_name):
    folder = data_dir / folder_name
    latest = _latest_fetches(folder)
    failed = []
    for page, f in latest.items():
        body, ok = _loads(f["body"])
        if f["status"] != 200:
            failed.append((page, f["fetch_id"], f["status"], "status"))
        elif not ok or not isinstance(body, dict):
            failed.append((page, f["fetch_id"], f["status"], "unparsable"))
        elif not (isinstance(body.get("results"), list) and body["results"]):
            failed.append((page, f["fetch_id"], f["status"], "empty"))
    assert_same_rows([tuple(x) for x in Q.failed_page_fetches(spark, str(folder)).collect()], failed, "failed")
    scan, page = [], 1
    while page in latest:
        usable, body = _usable(latest[page])
        if not usable:
            break
        for pos, e in enumerate(body["results"]):
            if isinstance(e, dict):
                gid = e.get("id")
                gid = gid if isinstance(gid, int) and not isinstance(gid, bool) else (
                    int(gid) if isinstance(gid, float) and gid.is_integer() else None)
                scan.append((page, pos, gid))
        page += 1
    got = [(r["page"], r["pos"], r["game_id"]) for r in Q.catalog_page_scan(spark, str(folder)).collect()]
    assert_same_rows(got, scan[:500], "catalog_page_scan")


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_lenient_parse_rejects_and_names(spark, data_dir, folder_name):
    folder = data_dir / folder_name
    kept, rejects, names = [], [], []

    def joined(items, path):
        out = []
        for it in items or []:
            if not isinstance(it, dict):
                continue
            v = it
            for p in path:
                v = v.get(p) if isinstance(v, dict) else None
            if v is not None and v != "":
                out.append(v if isinstance(v, str) else json.dumps(v))
        return ", ".join(out)

    for page, f in _latest_fetches(folder).items():
        body, ok = _loads(f["body"])
        if f["status"] != 200 or not ok or not isinstance(body, dict) or not isinstance(body.get("results"), list):
            continue
        for pos, e in enumerate(body["results"]):
            if not isinstance(e, dict):
                rejects.append((page, pos, "not_object"))
                continue
            g, p = e.get("genres", []), e.get("platforms", [])
            names.append((page, pos, joined(g if isinstance(g, list) else [], ["name"]),
                          joined(p if isinstance(p, list) else [], ["platform", "name"])))
            if "name" in e and e["name"] is None:
                reason = "null_name"
            elif ("genres" in e and e["genres"] is None) or ("platforms" in e and e["platforms"] is None):
                reason = "null_list"
            elif (isinstance(g, list) and any(x is None for x in g)) or (isinstance(p, list) and any(
                    x is None or (isinstance(x, dict) and "platform" in x and x["platform"] is None) for x in p)):
                reason = "null_item"
            else:
                reason = None
            gid = e.get("id")
            gid = gid if isinstance(gid, int) and not isinstance(gid, bool) else None
            if reason is None:
                title = e.get("name", "")
                title = title if isinstance(title, str) else json.dumps(title)
                kept.append((page, pos, gid, title.strip(" \t\n"), names[-1][2], names[-1][3]))
                if gid is None:
                    rejects.append((page, pos, "null_id"))
            else:
                rejects.append((page, pos, reason))
    got = [(r["page"], r["pos"], r["game_id"], r["title"], r["genres"], r["platforms"])
           for r in Q.catalog_parse_lenient(spark, str(folder)).collect()]
    assert_same_rows(got, kept, "catalog_parse_lenient")
    assert_same_rows([tuple(x) for x in Q.parse_rejects(spark, str(folder)).collect()], rejects, "parse_rejects")
    assert_same_rows([tuple(x) for x in Q.join_names(spark, str(folder)).collect()], names, "join_names")
