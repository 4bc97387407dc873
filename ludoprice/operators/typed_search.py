"""Catalog search that forgives one typing error per word.

Two words match if they are equal or one edit apart: a character added, lost or
changed, or two neighbours swapped.  Any two such words become equal when at
most one character is taken from each, so they are found by an equality join on
what is left and compared only then.  Every distinct word is treated once, and
so is every distinct set of words, whether typed or in a title.

How well a title fits a text follows from its words that match typed ones and
from its length.  So of all titles with the same matching words only the
shortest count.  Titles are listed under the combinations of their words, each
combination keeps its ``k`` shortest titles, and a text looks up those that can
match it.  However many titles have a word, it adds a few rows to each text.
Long titles are listed under small combinations only (``DEPTHS``).  A text that
could match more combinations than titles meets these titles instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..store import Store

#: Titles of up to so many words are listed under combinations of up to so many of them; longer ones under single words.
DEPTHS = ((8, 8), (30, 3))
#: A text looks up at most this many combinations.
MOST_COMBINATIONS = 1000

_SEPARATORS = r"[^\p{L}\p{Nd}_]+"


def distinct_words(text: str) -> Column:
    """The distinct words of a text in lower case, sorted; NULL has none."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), _SEPARATORS))
    return F.array_sort(F.filter(words, lambda w: w != ""))


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether two words are equal or one edit apart."""
    places = F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1)))
    swapped = F.exists(places, lambda i: a == F.concat(
        F.substring(b, F.lit(1), i - 1), F.substring(b, i + 1, F.lit(1)), F.substring(b, i, F.lit(1)),
        F.substring(b, i + 2, F.length(b))))
    return (F.levenshtein(a, b) <= 1) | ((F.length(a) == F.length(b)) & (F.length(a) > 1) & swapped)


def matching_words(left: DataFrame, right: DataFrame) -> DataFrame:
    """All matching pairs of distinct words: (left, right), from two tables with a column ``word``."""
    def shortened(words: DataFrame, name: str) -> DataFrame:
        word = F.col("word")
        rest = F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: F.concat(
            F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
        return words.select(word.alias(name), F.explode(F.array_distinct(F.array_append(rest, word))).alias("rest"))

    met = shortened(left, "left").join(shortened(right, "right"), "rest").select("left", "right").distinct()
    return met.filter(one_edit_apart(F.col("left"), F.col("right")))


def _combinations(words: Column, most: Column) -> Column:
    """All combinations of 1 to ``most`` of the words, each in their order."""
    start = F.array(F.array().cast("array<string>"))
    grown = F.aggregate(words, start, lambda made, word: F.concat(made, F.transform(
        F.filter(made, lambda c: F.size(c) < most), lambda c: F.array_append(c, word))))
    return F.filter(grown, lambda c: F.size(c) > 0)


def _spread(df: DataFrame, key: str) -> DataFrame:
    """``df`` dealt to all tasks: a few bytes of titles make much work."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def listed_titles(titles: DataFrame) -> DataFrame:
    """Titles under the combinations of their words: (combo, depth, full, size, title_id).

    ``depth`` is how many words a combination of this title has at most, and
    ``full`` whether this one has as many.
    """
    size, depth = F.size("words"), F.lit(1)
    for longest, most in reversed(DEPTHS):
        depth = F.when(size <= longest, most).otherwise(depth)
    listed = _spread(titles, "title_id").select("title_id", size.alias("size"), depth.alias("depth"), F.explode(
        _combinations(F.col("words"), depth)).alias("combination"))
    return listed.select(F.xxhash64("combination").alias("combo"), "depth",
                         (F.size("combination") == F.col("depth")).alias("full"), "size", "title_id")


def shortest_titles(wanted: DataFrame, listed: DataFrame, k: int) -> DataFrame:
    """The ``k`` shortest titles of each wanted combination: (text_id, title_id, edits, extra)."""
    shortest = Window.partitionBy("combo").orderBy("size", "title_id")
    kept = (listed.join(wanted.select("combo").distinct(), "combo", "left_semi")
            .withColumn("nth", F.row_number().over(shortest)).filter(F.col("nth") <= k))
    return wanted.join(kept, "combo").select("text_id", "title_id", "edits", (F.col("size") - F.col("matching")).alias("extra"))


def _choices(near: DataFrame, titles: DataFrame) -> DataFrame:
    """For each typed word the sets of words matching it that a title may have: (word, choices).

    ``near`` has ``word`` and its matching words as structs (n, right).  Words
    stand in one set only if some title has each two of them.  If there are
    too many sets, more than ``MOST_COMBINATIONS`` of them are given.
    """
    def both(a: Column, b: Column) -> Column:
        return F.concat_ws(" ", F.least(a, b), F.greatest(a, b))

    some = near.filter(F.size("near") <= MOST_COMBINATIONS)
    rivals = some.filter(F.size("near") > 1).select("word", F.explode(F.flatten(F.transform("near", lambda a: F.transform(
        F.filter("near", lambda b: b["right"] > a["right"]), lambda b: both(a["right"], b["right"]))))).alias("two"))
    together = titles.select(F.explode(F.flatten(F.transform("words", lambda a: F.transform(
        F.filter("words", lambda b: b > a), lambda b: both(a, b))))).alias("two")).distinct()
    met = rivals.join(together, "two").groupBy("word").agg(F.collect_set("two").alias("met"))
    known = some.join(met, "word", "left").withColumn("met", F.coalesce("met", F.array().cast("array<string>")))
    start = F.array(F.array().cast("array<struct<n:bigint,right:string>>"))
    sets = F.aggregate("near", start, lambda made, new: F.when(F.size(made) > MOST_COMBINATIONS + 1, made).otherwise(
        F.concat(made, F.transform(F.filter(made, lambda c: F.forall(c, lambda old: F.array_contains(
            F.col("met"), both(old["right"], new["right"])))), lambda c: F.array_append(c, new)))))
    return known.select("word", F.filter(sets, lambda c: F.size(c) > 0).alias("choices"))


def typed_title_search(searches: DataFrame, games: DataFrame, k: int = 5, store: Store | None = None) -> DataFrame:
    """The ``k`` games that each typed text fits best: fewest misspelt words, then fewest other words in the title.

    A game is found if each typed word matches a word of its title.
    """
    store = store or Store.for_run(games.sparkSession, "typed_title_search")
    titled = games.groupBy("game_id").agg(F.min(F.when(F.col("title").rlike(r"(?U)\S"), F.col("title"))).alias("title"))
    titled = titled.withColumn("words", distinct_words("title")).filter(F.size("words") > 0)
    # Games with equal words differ in their ids only, so the k smallest of them suffice.
    same_words = Window.partitionBy("words").orderBy("game_id")
    titles = store.write("titles", titled.withColumn("nth", F.row_number().over(same_words)).filter(F.col("nth") <= k)
                         .groupBy("words").agg(F.min("game_id").alias("title_id"),
                                               F.collect_list(F.struct("game_id", "title")).alias("games")))
    typed = searches.select("search_id", distinct_words("typed").alias("typed_words")).filter(F.size("typed_words") > 0)
    texts = store.write("texts", typed.groupBy("typed_words").agg(F.min("search_id").alias("text_id")))

    index = titles.select("title_id", F.explode("words").alias("word"))
    of_texts = texts.select("text_id", F.explode("typed_words").alias("word"))
    counts = store.write("title_words", index.groupBy(F.col("word").alias("right")).agg(F.count(F.lit(1)).alias("n")))
    pairs = matching_words(of_texts.select("word").distinct(), counts.select(F.col("right").alias("word")))
    near = store.write("near", pairs.join(counts, "right").groupBy(F.col("left").alias("word")).agg(
        F.array_sort(F.collect_list(F.struct("n", "right"))).alias("near"), F.sum("n").alias("n")))
    near = near.join(_choices(near, titles), "word", "left")
    matched = of_texts.join(near, "word").groupBy("text_id").agg(
        F.collect_list("near.right").alias("nears"), F.min_by("near.right", F.struct("n", "word")).alias("rarest"),
        F.min("n").alias("n"), F.collect_list("choices").alias("choices"))
    # A text with a word that no title has finds nothing.
    able = texts.join(matched, "text_id").filter(F.size("nears") == F.size("typed_words"))
    ways = F.aggregate("choices", F.lit(1.0), lambda acc, sets: acc * F.size(sets))
    few = (F.size("choices") == F.size("typed_words")) & (ways <= F.least(F.col("n"), F.lit(MOST_COMBINATIONS)))
    able = store.write("able", able.withColumn("few", few).withColumn("choices", F.when(F.col("few"), F.col("choices"))))

    start = F.array(F.array().cast("array<struct<n:bigint,right:string>>"))
    chosen = F.array_distinct(F.aggregate("choices", start, lambda made, sets: F.flatten(F.transform(
        made, lambda c: F.transform(sets, lambda new: F.array_sort(F.array_union(c, new)))))))
    wanted = _spread(able.filter("few"), "text_id").select("text_id", "typed_words", F.explode(chosen).alias("chosen"))

    def combo(chosen: Column) -> Column:
        return F.xxhash64(F.array_sort(F.transform(chosen, lambda c: c["right"])))

    wanted = store.write("wanted", wanted.select(
        "text_id", combo(F.col("chosen")).alias("combo"), F.size("chosen").alias("matching"),
        F.size(F.array_except("typed_words", F.col("chosen.right"))).alias("edits"),
        # Titles that are listed under fewer words are met on the rarest of these.
        F.filter(F.array(*(F.struct(F.lit(most).alias("depth"), combo(F.slice("chosen", 1, most)).alias("combo"))
                           for most in [most for longest, most in DEPTHS if most < longest] + [1])),
                 lambda part: part["depth"] < F.size("chosen")).alias("parts")))
    listed = listed_titles(titles)
    looked_up = shortest_titles(wanted, listed, k)

    met = (wanted.select("text_id", F.inline("parts")).distinct()
           .join(listed.filter("full").select("combo", "depth", "title_id"), ["combo", "depth"]).select("text_id", "title_id")
           .unionByName(able.filter("not few").select("text_id", F.explode("rarest").alias("word")).join(index, "word")
                        .select("text_id", "title_id")).distinct())
    compared = (met.join(able.select("text_id", "typed_words", "nears"), "text_id").join(titles.select("title_id", "words"), "title_id")
                .filter(F.forall("nears", lambda near: F.arrays_overlap(near, F.col("words"))))
                .select("text_id", "title_id", F.size(F.array_except("typed_words", "words")).alias("edits"),
                        F.size(F.array_except("words", F.flatten("nears"))).alias("extra")))

    # A title is met under several combinations; the one of all its matching words has the fewest edits and extra words.
    fits = looked_up.unionByName(compared).groupBy("text_id", "title_id").agg(F.min(F.struct("edits", "extra")).alias("fit"))
    first = Window.partitionBy("text_id").orderBy("fit", "title_id")
    fits = fits.withColumn("nth", F.row_number().over(first)).filter(F.col("nth") <= k)
    found = fits.join(titles, "title_id").select("text_id", "fit.edits", "fit.extra", F.inline("games"))
    best = Window.partitionBy("text_id").orderBy("edits", "extra", "game_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return (typed.join(texts, "typed_words").select("search_id", "text_id").join(ranked, "text_id")
            .select("search_id", F.col("rank").cast("int").alias("rank"), "game_id", "title", "edits", "extra"))
