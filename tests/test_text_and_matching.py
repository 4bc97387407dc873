"""Title normalisation, terms and the three matchers on small hand-made titles."""

import pytest
from pyspark.sql import functions as F

from ludoprice.functions.text import PROFILES, normalize_title, title_terms
from ludoprice.operators import matching as M

NORMALISED = [
    # (title, full, standard, light)
    ("Star Quest Director's Cut", "star quest", "star quest director s cut", "star quest director s cut"),
    ("Star Quest Collector's Edition", "star quest s", "star quest s", "star quest s"),
    ("Star Saga v1.2 (2016) PC", "star", "star saga v1 2", "star saga v1 2 2016 pc"),
    ("Star Quest Version 2", "star quest 2", "star quest 2", "star quest version 2"),
    ("Star Quest Remastered", "star quest", "star quest", "star quest remastered"),
    ("Café: Quest", "café quest", "café quest", "café quest"),
    ("Deluxe Edition", "", "", ""),
    (None, "", "", ""),
    ("", "", "", ""),
    ("\tGOTY  Pokémon Edition  ", "pokémon", "pokémon", "pokémon"),
]


def test_normalize_title_profiles(spark):
    df = spark.createDataFrame([(t,) for t, *_ in NORMALISED], "title string")
    got = {r["title"]: r for r in df.select("title", *[normalize_title(F.col("title"), p).alias(p)
                                                       for p in PROFILES]).collect()}
    for title, full, standard, light in NORMALISED:
        row = got[title]
        assert (row["full"], row["standard"], row["light"]) == (full, standard, light), title


def test_standard_cut_removes_directors_cut(spark):
    df = spark.createDataFrame([("Star Quest Director's Cut (2019)",)], "title string")
    assert df.select(normalize_title(F.col("title"), "standard_cut")).first()[0] == "star quest"


def test_terms_are_ascii_words_with_bigrams_over_removed_stop_words(spark):
    df = spark.createDataFrame([("the witcher 3 pokémon v wild hunt 2k21",)], "t string")
    terms = df.select(title_terms(F.col("t"))).first()[0]
    assert terms == ["witcher", "v", "wild", "hunt", "witcher v", "v wild", "wild hunt"]


PAIRS = [
    ("Cyberpunk 2077", "Cyberpunk 2077 Ultimate Edition", 1.0),
    ("The Witcher 3", "The Witcher III Wild Hunt", 0.278943),
    ("FIFA 23", "FIFA 24", 1.0),
    ("Call of Duty Modern Warfare", "Call of Duty Black Ops", 0.275196),
    ("Grand Theft Auto V", "GTA 5", 0.0),
]


def _groups(spark, rows):
    """Matching groups from (request_id, query, [candidate titles])."""
    data = [(rid, 1, q, [(i, str(i), t) for i, t in enumerate(cands)]) for rid, q, cands in rows]
    return spark.createDataFrame(
        data, "request_id bigint, game_id bigint, query string, hits array<struct<pos:int, id:string, title:string>>")


def test_pair_similarity_closed_form(spark):
    groups = _groups(spark, [(i, a, [b]) for i, (a, b, _) in enumerate(PAIRS)])
    got = {r["request_id"]: r["score"] for r in M.pair_similarity(groups).collect()}
    for i, (_, _, want) in enumerate(PAIRS):
        assert got[i] == pytest.approx(want, abs=1e-6)


def test_pair_similarity_is_symmetric_and_bounded(spark):
    titles = ["Star Quest Legends", "Portal 2", "Star Racer", "The Quest of Stars", "Legends of Star Quest II"]
    rows = [(i * 10 + j, a, [b]) for i, a in enumerate(titles) for j, b in enumerate(titles)]
    got = {r["request_id"]: r["score"] for r in M.pair_similarity(_groups(spark, rows)).collect()}
    for i in range(len(titles)):
        for j in range(len(titles)):
            assert 0.0 <= got[i * 10 + j] <= 1.0 + 1e-12
            assert got[i * 10 + j] == pytest.approx(got[j * 10 + i], abs=1e-12)


MATCHES = [
    # (query, candidates, tfidf (pos, score), jaccard (pos, score) or None, best (pos, score, method) or None)
    ("Star Quest", ["Star Quest Legends"], (0, 0.656973), (0, 0.666667), None),
    ("Star Quest", ["Star Quest Legends", "Portal"], (0, 0.681581), None, None),
    ("Star Quest", ["Deluxe Edition", "Star Quest", "Star Quest"], (1, 1.0), None, None),
    ("Star Quest", ["Star Racer"], (None, 0.201993), (0, 0.333333), None),
    ("1942", ["1942", "1943"], (None, 0.0), None, (0, 1.0, "jaccard")),
    ("1942", ["1942", "Portal"], None, None, (None, 0.0, "tfidf")),
    ("Star Quest", [], (None, 0.0), (None, 0.0), (None, 0.0, "tfidf")),
]


def test_best_match_variants(spark):
    groups = _groups(spark, [(i, q, c) for i, (q, c, *_) in enumerate(MATCHES)])
    tfidf = {r["request_id"]: (r["match_pos"], r["score"]) for r in M.best_match_tfidf(groups).collect()}
    jac = {r["request_id"]: (r["match_pos"], r["score"]) for r in M.best_match_jaccard(groups).collect()}
    best = {r["request_id"]: (r["match_pos"], r["score"], r["method"]) for r in M.best_match(groups).collect()}
    for i, (_, _, want_t, want_j, want_b) in enumerate(MATCHES):
        if want_t:
            assert tfidf[i][0] == want_t[0] and tfidf[i][1] == pytest.approx(want_t[1], abs=1e-6), i
        if want_j:
            assert jac[i][0] == want_j[0] and jac[i][1] == pytest.approx(want_j[1], abs=1e-6), i
        if want_b:
            assert best[i][0] == want_b[0] and best[i][1] == pytest.approx(want_b[1], abs=1e-6), i
            assert best[i][2] == want_b[2], i


def test_group_tfidf_rows_are_unit_vectors(spark):
    groups = _groups(spark, [(1, "Star Quest", ["Star Quest Legends", "Portal"])])
    rows = M.group_tfidf(groups).collect()
    norms = {}
    for r in rows:
        norms[r["doc_pos"]] = norms.get(r["doc_pos"], 0.0) + r["weight"] ** 2
    assert set(norms) == {-1, 0, 1}
    assert all(v == pytest.approx(1.0) for v in norms.values())


def test_candidate_search_links_shared_words_and_equal_titles(spark):
    games = spark.createDataFrame([(1, "Star Quest"), (1, "Zeta"), (2, "Portal"), (3, "  ")],
                                  "game_id bigint, title string")
    listings = spark.createDataFrame(
        [(10, "STAR QUEST Deluxe Edition"), (11, "Star Racer"), (12, "portal"), (13, None), (14, "Quest")],
        "listing_id bigint, listing_title string")
    got = [tuple(r) for r in M.candidate_search(games, listings, k=2)
           .orderBy("game_id", "rank").collect()]
    assert got == [(1, 1, 10, 2), (1, 2, 11, 1), (2, 1, 12, 1)]
