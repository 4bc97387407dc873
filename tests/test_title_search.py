"""Searches over all titles, against comparisons of every pair on small tables."""

import random
import re

import pytest

from ludoprice.operators import  typed_search
from ludoprice.operators import matching as M
from ludoprice.operators.typed_search import typed_title_search
from ludoprice.store import Store

from .helpers import assert_same_rows

WORDS = [f"word{i}" for i in range(40)]


def random_title(rng):
    """Words of which some are far more common than others, often with one that nearly every title has."""
    words = [WORDS[min(int(rng.expovariate(0.12)), 39)] for _ in range(rng.randrange(1, 6))]
    return " ".join(words + ["the star"] * (rng.random() < 0.7))


@pytest.mark.parametrize("rare, pairs_per_task", [(0, 50), (3, 1000), (20, 10), (1000, 1000)])
def test_candidates_share_most_words_however_common(spark, monkeypatch, rare, pairs_per_task):
    monkeypatch.setattr(M, "PAIRS_PER_TASK", pairs_per_task)
    rng = random.Random(rare)
    games = [(i, random_title(rng)) for i in range(60)] + [(90, None), (91, ""), (92, "unheard of"), (0, "zz")]
    listings = [(i, random_title(rng)) for i in range(300)] + [(900, None), (901, "The STAR"), (902, "")]
    found = M.candidate_search(spark.createDataFrame(games, "game_id long, title string"),
                               spark.createDataFrame(listings, "listing_id long, listing_title string"), k=4, rare=rare)
    expected = []
    for game, title in games[:-1]:
        words = set((title or "").split())
        shared = sorted((-len(words & set((t or "").lower().split())), i) for i, t in listings)
        expected += [(game, rank, i, -n) for rank, (n, i) in enumerate(shared[:4], 1) if n]
    assert_same_rows([tuple(r) for r in found.collect()], expected)


def edited(word):
    """Every word one edit away, over the letters that the test uses, and the word itself."""
    letters = "abcdeé2"
    out = {word} | {word[:i] + word[i + 1:] for i in range(len(word))}
    out |= {word[:i] + c + word[i + 1:] for i in range(len(word)) for c in letters}
    out |= {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    return out | {word[:i] + word[i + 1] + word[i] + word[i + 2:] for i in range(len(word) - 1)}


@pytest.mark.parametrize("depths, most", [
    (typed_search.DEPTHS, typed_search.MOST_COMBINATIONS), (((1, 1), (3, 2)), 20)])
def test_typed_titles_are_found_with_one_error_per_word(spark, monkeypatch, depths, most):
    monkeypatch.setattr(typed_search, "DEPTHS", depths)
    monkeypatch.setattr(typed_search, "MOST_COMBINATIONS", most)
    rng = random.Random(8)

    def text():
        return rng.choice([" ", "  ", ": ", "-"]).join(
            "".join(rng.choice("abcdeé2") for _ in range(rng.randrange(1, 6))) for _ in range(rng.randrange(1, 4)))

    games = [(i, text().title()) for i in range(250)] + [(300, None), (301, " "), (302, "--"), (3, "aa b"), (303, "AA b")]
    typed = [(i, text()) for i in range(120)] + [(900, None), (901, ""), (902, "!?"), (903, "b AA aa"), (904, "zzzzzz")]
    typed += [(1000 + i, t.upper()) for i, t in typed if t]
    found = typed_title_search(spark.createDataFrame(typed, "search_id long, typed string"),
                               spark.createDataFrame(games, "game_id long, title string"), k=3)
    titles = {}
    for game, title in games:
        if title and title.strip():
            titles[game] = min(title, titles.get(game, title))
    words = {game: set(re.findall(r"\w+", title.lower())) for game, title in titles.items()}
    expected = []
    for search, text in typed:
        own = set(re.findall(r"\w+", (text or "").lower()))
        near = {word: edited(word) for word in own}
        hits = sorted((len(own - has), sum(not any(w in n for n in near.values()) for w in has), game)
                      for game, has in words.items() if own and has and all(n & has for n in near.values()))
        expected += [(search, rank, game, titles[game], edits, extra)
                     for rank, (edits, extra, game) in enumerate(hits[:3], 1)]
    assert len(expected) > 100
    assert_same_rows([tuple(r) for r in found.collect()], expected)


def test_typed_texts_meet_few_titles_however_common_their_words(spark, tmp_path):
    """Made-up titles that each have a word of their own and two that very many titles have."""
    first, second = ["a" * 3, "b" * 3, "c" * 3], ["d" * 6, "e" * 6]
    games = [(i, f"{first[i % 3]} {second[i % 2]} {100000 + i}") for i in range(3000)]
    typed = [(i, text) for i, text in enumerate([*first, *second, *(f"{a} {b}x" for a in first for b in second)])]
    store = Store(spark, str(tmp_path))
    found = typed_title_search(spark.createDataFrame(typed, "search_id long, typed string"),
                               spark.createDataFrame(games, "game_id long, title string"), k=4, store=store)
    expected = []
    for search, text in typed:
        words = text.replace("x", "").split()
        hits = [(i, title) for i, title in games if set(words) <= set(title.split())][:4]
        expected += [(search, rank, i, title, int("x" in text), 3 - len(words)) for rank, (i, title) in enumerate(hits, 1)]
    assert_same_rows([tuple(r) for r in found.collect()], expected)
    assert store.read("able").filter("not few").count() == 0
    wanted, listed = store.read("wanted"), typed_search.listed_titles(store.read("titles"))
    assert typed_search.shortest_titles(wanted, listed, 4).count() == 4 * len(typed)


def test_candidate_search_makes_no_more_rows_than_titles_have_word_sets(spark, tmp_path):
    """Made-up titles of few words, each of which very many titles have."""
    titles = [(i, f"a{i % 7} b{i % 11} c{i % 13}") for i in range(3000)]
    store = Store(spark, str(tmp_path))
    found = M.candidate_search(spark.createDataFrame(titles, "game_id long, title string"),
                               spark.createDataFrame(titles, "listing_id long, listing_title string"), store=store)
    same = 7 * 11 * 13
    expected = [(i, rank, i % same + (rank - 1) * same, 3) for i in range(3000) for rank in (1, 2, 3) if i % same + (rank - 1) * same < 3000]
    assert_same_rows([tuple(r)[:4] for r in found.filter("shared = 3 and rank <= 3").collect()], expected)
    written = sum(spark.read.parquet(str(path)).count() for path in tmp_path.iterdir())
    assert written < 60 * same


def scored_titles(spark):
    """Made-up titles of games and listings with the matcher's score of each pair."""
    rng = random.Random(5)
    names = sorted({random_title(rng) for _ in range(60)} | {"2048", "жар 2", "quest quest star", "word1 word1 word2 word1"})
    listed = sorted({random_title(rng) for _ in range(90)} | {"2048", "жар 2 3", "star quest quest", "word2 word1 word1"})
    pairs = spark.createDataFrame([(a, b) for a in names for b in listed], "left string, right string")
    scores = {(r.left, r.right): r.score for r in M.with_pair_score(pairs, "left", "right").collect()}
    plain = [t for t in (*names, *listed) if not re.search("[a-z]", t)]
    scores |= {(a, b): len({*a.split()} & {*b.split()}) / len({*a.split()} | {*b.split()}) for a in plain for b in plain}
    return names, listed, {pair: round(score, 9) for pair, score in scores.items()}
