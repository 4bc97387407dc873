"""Streams equal their batch jobs across stops and restarts; jobs write their tables."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ludoprice.plans import jobs as JOB
from ludoprice.plans import queries as Q
from ludoprice.store import Store
from ludoprice.streaming import catalog as SC
from ludoprice.streaming import prices as SP
from ludoprice.streaming.keyed import KeyedTable

from .helpers import assert_same_rows


def _land(table, folder, parts, order_col):
    """Split a landed table into ``parts`` files, latest rows first, so later files hold earlier rows."""
    rows = table.sort_by([(order_col, "descending")])
    step = -(-rows.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append((path, rows.slice(i * step, step)))
    return paths


def _write(path_and_rows):
    path, rows = path_and_rows
    pq.write_table(rows, path)
    time.sleep(1.1)


def test_catalog_stream_resumes_and_equals_batch(spark, data_dir, tmp_path):
    folder = data_dir / "odd"
    landing = tmp_path / "landing"
    landing.mkdir()
    files = _land(pq.read_table(folder / "catalog_pages.parquet"), str(landing), 3, "fetched_at")
    games = spark.read.parquet(str(folder / "game_rows.parquet"))
    cursor = spark.read.parquet(str(folder / "ingest_cursor.parquet"))
    store = Store(spark, str(tmp_path / "store"))
    for f in files[:2]:
        _write(f)
    SC.stream_catalog_ingest(spark, str(landing), games, cursor, store, files_per_trigger=1)
    _write(files[2])
    stream = SC.CatalogStream(store, games, cursor)
    got = stream.run(str(landing), files_per_trigger=1)
    pages = spark.read.parquet(str(folder / "catalog_pages.parquet"))
    want = SC.catalog_ingest_batch(pages, games)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], "catalog stream")
    top = pages.filter("status = 200").agg({"page": "max"}).first()[0]
    moved, applied = stream.cursor_row().first(), SC.fetch_records(pages).filter("reject_reason is null")
    assert moved["last_page"] == max(top, cursor.first()["last_page"])
    assert moved["total_games_extracted"] == cursor.first()["total_games_extracted"] + applied.count()
    assert store.read("cursor").collect() == [moved]


def test_price_stream_resumes_and_equals_batch(spark, data_dir, tmp_path):
    folder = data_dir / "odd"
    landing = tmp_path / "landing"
    landing.mkdir()
    files = _land(pq.read_table(folder / "offer_responses.parquet"), str(landing), 2, "requested_at")
    games = spark.read.parquet(str(folder / "game_rows.parquet"))
    search = spark.read.parquet(str(folder / "search_responses.parquet"))
    prices = spark.read.parquet(str(folder / "price_rows.parquet"))
    store = Store(spark, str(tmp_path / "store"))
    _write(files[0])
    SP.stream_price_refresh(spark, str(landing), games, search, prices, store)
    _write(files[1])
    got = SP.stream_price_refresh(spark, str(landing), games, search, prices, store)
    offers = spark.read.parquet(str(folder / "offer_responses.parquet"))
    want = SP.price_refresh_batch(offers, SP.matched_games(games, search), prices)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], "price stream")


def _changed(table, before):
    """Partitions whose files are new since ``before``, a dict of files by partition."""
    now = {}
    for path in Path(table.root).glob("_part=*/*.parquet"):
        now.setdefault(path.parent.name, set()).add(path.name)
    return {part for part in now if now[part] != before.get(part)}, now


def test_a_batch_rewrites_the_partitions_of_its_keys(spark, tmp_path):
    def merge(held, rows):
        return held.join(rows.select("id"), "id", "left_anti").unionByName(rows)

    table = KeyedTable(str(tmp_path / "t"), "id", spark.range(200).selectExpr("id", "0 n"), parts=8)
    _, files = _changed(table, {})
    assert len(files) == 8
    table.update(spark.sql("select 7L id, 1 n"), merge)
    changed, files = _changed(table, files)
    assert len(changed) == 1
    table.update(spark.sql("select 7L id, 2 n where false"), merge)
    assert not _changed(table, files)[0]
    assert sorted(map(tuple, table.read().collect())) == [(i, int(i == 7)) for i in range(200)]


def test_a_table_survives_a_stop_at_every_step(spark, tmp_path, monkeypatch):
    """Made-up failures: before, during and after each of the writes of a batch; then the batch is applied again."""
    def merge(held, rows):
        return held.join(rows.select("id"), "id", "left_anti").unionByName(rows)

    write = KeyedTable._write
    batch = spark.range(0, 40, 3).selectExpr("id", "9 n")
    want = [(i, 9 if i % 3 == 0 else 0) for i in range(40)]
    for step in range(6):
        root, calls = tmp_path / f"t{step}", []
        initial = spark.range(40).selectExpr("id", "0 n")
        table = KeyedTable(str(root), "id", initial, parts=4)

        def stopped(self, rows, path, mode="static"):
            calls.append(path)
            at = 3 * (len(calls) - 1)
            if step == at:
                raise KeyboardInterrupt
            write(self, rows, path, mode)
            if step == at + 1:  # half of what was written is lost, and the write never ended
                if mode == "static":
                    os.remove(f"{path}/_SUCCESS")
                for file in list(Path(path).glob("_part=[01]/*.parquet")):
                    os.remove(file)
                raise KeyboardInterrupt
            if step == at + 2:
                raise KeyboardInterrupt

        with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
            patched.setattr(KeyedTable, "_write", stopped)
            table.update(batch, merge)
        again = KeyedTable(str(root), "id", initial, parts=4)
        again.update(batch, merge)
        assert sorted(map(tuple, again.read().collect())) == want, step


def test_similarity_upgrade_twice_changes_nothing(spark, data_dir, tmp_path):
    folder = data_dir / "sf0.001"
    games = spark.read.parquet(str(folder / "game_rows.parquet"))
    prices = spark.read.parquet(str(folder / "price_rows.parquet")).drop("similarity_score")
    cursor = spark.read.parquet(str(folder / "ingest_cursor.parquet")).limit(0).select("id", "last_page")
    once = JOB.similarity_upgrade(games, prices, cursor, Store(spark, str(tmp_path / "once")))
    twice = JOB.similarity_upgrade(games, once["prices"], once["cursor"], Store(spark, str(tmp_path / "twice")))
    for name in ("prices", "cursor", "score_coverage"):
        assert once[name].schema == twice[name].schema
        assert_same_rows([tuple(r) for r in twice[name].collect()], [tuple(r) for r in once[name].collect()], name)
    assert [tuple(r) for r in once["cursor"].collect()] == [(1, 0, None, 0)]


def test_table_roundtrip_keeps_rows_and_accepts_empty(spark, data_dir, tmp_path):
    games = spark.read.parquet(str(data_dir / "odd" / "game_rows.parquet"))
    back = JOB.table_roundtrip(games, str(tmp_path / "games"))
    assert back.schema == games.schema
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in games.collect()], "roundtrip")
    empty = JOB.table_roundtrip(games.limit(0), str(tmp_path / "empty"))
    assert empty.schema == games.schema and empty.count() == 0


def test_incremental_refresh_writes_cursor_after_data(spark, data_dir, tmp_path):
    folder = data_dir / "sf0.001"
    t = {n: spark.read.parquet(str(folder / f"{n}.parquet")) for n in
         ("catalog_pages", "game_rows", "price_rows", "ingest_cursor", "search_responses", "offer_responses")}
    store = Store(spark, str(tmp_path / "run"))
    out = JOB.incremental_refresh(t["catalog_pages"], t["game_rows"], t["price_rows"], t["ingest_cursor"],
                                  t["search_responses"], t["offer_responses"], store)
    report = out["report"].first()
    assert report["ingested"] <= 120
    assert report["inserted"] + report["updated"] <= report["ingested"]
    games_done = os.path.getmtime(os.path.join(store.path("games"), "_SUCCESS"))
    cursor_done = os.path.getmtime(os.path.join(store.path("cursor"), "_SUCCESS"))
    assert games_done <= cursor_done


@pytest.fixture(scope="module")
def split_tables(spark, tmp_path_factory):
    """Made-up tables of one game and its price lists, each table as a folder of several files."""
    folder = tmp_path_factory.mktemp("split")
    at = "timestamp_ntz'2024-01-0%d 00:00:00'"

    def table(name, *rows):
        spark.sql(" union all ".join(f"select {row}" for row in rows)).repartition(3).write.parquet(
            str(folder / f"{name}.parquet"))

    table("game_rows", f"1L game_id, 'Star Quest' title, date'2020-01-01' release_date, 'RPG' genres, 'PC' platforms, "
                       f"4.5D rating, 90 critic_score, {at % 1} last_update")
    table("price_rows", f"1L game_id, 'Star Quest' title, '20.00€' price_label, 'A' shop, 'u' url, {at % 1} last_update, "
                        "cast(0.9 as decimal(4,3)) similarity_score")
    table("ingest_cursor", f"1 id, 0 last_page, {at % 1} last_extraction, 0 total_games_extracted")
    table("search_responses", f"1L request_id, 1L game_id, 'Star Quest' query, {at % 1} requested_at, 200 status, "
                              """'{"data": [{"id": "starquest", "title": "Star Quest"}]}' body""")
    table("offer_responses", *(
        f"{i}L request_id, 'starquest' plain, 'eu' region, {at % i} requested_at, 200 status, "
        f"""'{{"data": {{"starquest": [{{"price_new": {10 - i}.5, "shop": {{"name": "B"}}, "url": "v"}}]}}}}' body"""
        for i in range(1, 5)))
    table("catalog_pages", *(
        f"{i}L fetch_id, {i} page, {at % i} fetched_at, 200 status, "
        f"""'{{"results": [{{"id": {i}, "name": "Game {i}", "genres": [], "platforms": []}}]}}' body""" for i in range(1, 5)))
    return str(folder)


def test_alert_stream_reads_a_table_of_several_files(spark, split_tables):
    got = Q.low_price_alerts(spark, split_tables).select("game_id", "request_id", "amount", "previous_low")
    assert_same_rows([tuple(r) for r in got.collect()], [(1, i, 10.5 - i, 11.5 - i) for i in (2, 3, 4)], "alerts")


def test_catalog_stream_reads_a_table_of_several_files(spark, split_tables):
    got = Q.stream_catalog_ingest(spark, split_tables).select("game_id", "title")
    assert_same_rows([tuple(r) for r in got.collect()], [(i, f"Game {i}") for i in range(1, 5)], "catalog")


def test_price_stream_reads_a_table_of_several_files(spark, split_tables):
    got = Q.stream_price_refresh(spark, split_tables).select("game_id", "price_label", "shop", "url")
    assert_same_rows([tuple(r) for r in got.collect()], [(1, "6.50€", "B", "u")], "prices")
