"""Plan shape: Python runs on executors only for the HTML census, and scans read only needed columns."""

import pytest

from ludoprice.plans import queries as Q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
JVM_ONLY = ["catalog_page_scan", "catalog_parse_lenient", "aggregator_offers", "deal_site_offers",
            "storefront_details", "best_match", "group_tfidf", "pair_similarity", "candidate_search",
            "cheapest_offer", "gated_best_price", "source_cascade", "upsert_games_partial", "upsert_prices",
            "unpriced_queue", "status_report", "latest_responses", "response_health"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_on_executors(spark, data_dir, name):
    plan = _plan(getattr(Q, name)(spark, str(data_dir / "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_scans_prune_columns_and_push_filters(spark, data_dir):
    plan = _plan(Q.unpriced_queue(spark, str(data_dir / "sf0.001")))
    assert "ReadSchema: struct<game_id:bigint,title:string,rating:double>" in plan
    assert "ReadSchema: struct<game_id:bigint>" in plan
    stale = _plan(Q.stale_games(spark, str(data_dir / "sf0.001")))
    assert "LessThan(last_update," in stale
    offers = _plan(Q.aggregator_offers(spark, str(data_dir / "sf0.001")))
    assert "EqualTo(status,200)" in offers and "region" not in offers


def test_page_range_reaches_the_scan(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    for name in ("union_page_batches", "pages_after_cursor", "advance_cursor"):
        assert "GreaterThan" in _plan(getattr(Q, name)(spark, folder)).split("PushedFilters:", 1)[1], name
    assert "LessThan(page," in _plan(Q.union_page_batches(spark, folder))
    assert "Window" not in _plan(Q.catalog_page_scan(spark, folder))


def test_only_latest_answers_are_parsed(spark, data_dir):
    """No body is parsed below the semi-join that keeps the latest answers."""
    plan = Q.first_hit_lookup(spark, str(data_dir / "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    depth = None
    for line in plan.splitlines():
        indent = len(line) - len(line.lstrip(" :+-"))
        if "Join LeftSemi" in line:
            depth = indent
        elif depth is not None and indent <= depth:
            depth = None
        assert depth is None or "parse" not in line.lower(), line
    assert "Join LeftSemi" in plan and "parse" in plan.lower()
