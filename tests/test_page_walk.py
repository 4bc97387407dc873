"""Where the walk over catalog pages starts and ends, on made-up pages."""

import json

from ludoprice.sources.catalog import catalog_page_scan

SCHEMA = "fetch_id bigint, page int, fetched_at timestamp_ntz, status int, body string"


def _page(spark, *pages):
    """One fetch per (page, status, number of records)."""
    rows = [(i, page, None, status, json.dumps({"results": [{"id": page * 100 + n} for n in range(size)]}))
            for i, (page, status, size) in enumerate(pages)]
    return spark.createDataFrame(rows, SCHEMA)


def _read(df):
    return [r["game_id"] for r in df.orderBy("page", "pos").collect()]


def test_walk_ends_at_the_first_missing_or_unusable_page(spark):
    pages = _page(spark, (1, 200, 2), (2, 200, 1), (4, 200, 1), (5, 500, 1), (6, 200, 1))
    assert _read(catalog_page_scan(pages, 1)) == [100, 101, 200]
    assert _read(catalog_page_scan(pages, 4)) == [400]
    assert _read(catalog_page_scan(pages, 6)) == [600]
    assert _read(catalog_page_scan(pages, 3)) == _read(catalog_page_scan(pages, 5)) == _read(
        catalog_page_scan(pages, 9)) == []


def test_whole_pages_are_kept_however_many_records_they_hold(spark):
    pages = _page(spark, (1, 200, 45), (2, 200, 3), (3, 200, 1))
    assert len(_read(catalog_page_scan(pages, 1, limit=None, max_pages=2))) == 48
    assert _read(catalog_page_scan(pages, 1, limit=46)) == [*range(100, 145), 200]
