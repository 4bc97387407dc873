"""Title matching: per-group TF-IDF cosine, Jaccard word overlap and candidate search.

A matching group is one search query with its candidate titles.  Groups are
small and independent, so the whole TF-IDF fit of a group is computed inside
its own row with higher-order array functions: no shuffle, no Python, and a
hot query cannot skew anything because groups never meet.

TF-IDF follows the usual smooth-idf definition: a corpus of the query plus
its valid candidates (N documents, duplicates kept), the ``max_features``
most frequent terms (ties by term), ``weight = count * (ln((1+N)/(1+df)) + 1)``,
L2-normalised rows and the dot product as score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.text import normalize_title, title_terms, word_set
from ..store import Store

DEFAULT_MAX_FEATURES = 1000
ROUND_PLACES = 9
#: Pairs of titles that one task makes in candidate search.
PAIRS_PER_TASK = 1_000_000


def _count_in(arr: Column, value: Column) -> Column:
    return F.size(F.filter(arr, lambda x: x == value))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def with_tfidf(df: DataFrame, docs: str, max_features: int = DEFAULT_MAX_FEATURES,
               out: str = "fit") -> DataFrame:
    """Fit TF-IDF on the documents of each row and add ``out``.

    ``docs`` names an ``array<struct<pos, terms>>`` column.  ``out`` is
    ``struct<vocab: array<string>, vecs: array<struct<pos, w: array<double>>>>``
    with every ``w`` L2-normalised and aligned with ``vocab``.  Each stage is
    its own column so no sub-expression is evaluated twice.
    """
    d = F.col(docs)
    staged = df.withColumn("_all", F.flatten(F.transform(d, lambda x: x["terms"])))
    staged = staged.withColumn("_vocab", F.transform(F.slice(F.array_sort(F.transform(
        F.array_distinct(F.col("_all")),
        lambda t: F.struct((-_count_in(F.col("_all"), t)).alias("nf"), t.alias("term")))), 1, max_features),
        lambda s: s["term"]))
    staged = staged.withColumn("_idf", F.transform(
        F.col("_vocab"),
        lambda t: F.struct(t.alias("t"), (F.log((F.size(d) + 1).cast("double")
                                                / (F.size(F.filter(d, lambda x: F.array_contains(x["terms"], t))) + 1))
                                          + F.lit(1.0)).alias("idf"))))
    staged = staged.withColumn("_raw", F.transform(
        d, lambda x: F.struct(x["pos"].alias("pos"),
                              F.transform(F.col("_idf"),
                                          lambda ti: _count_in(x["terms"], ti["t"]) * ti["idf"]).alias("w"))))
    staged = staged.withColumn("_vecs", F.transform(
        F.col("_raw"),
        lambda v: F.struct(v["pos"].alias("pos"), F.aggregate(v["w"], F.lit(0.0), lambda a, x: a + x * x)
                           .alias("ss"), v["w"].alias("w"))))
    staged = staged.withColumn(out, F.struct(
        F.col("_vocab").alias("vocab"),
        F.transform(F.col("_vecs"), lambda v: F.struct(
            v["pos"].alias("pos"),
            F.transform(v["w"], lambda x: F.when(v["ss"] > 0, x / F.sqrt(v["ss"])).otherwise(F.lit(0.0)))
            .alias("w"))).alias("vecs")))
    return staged.drop("_all", "_vocab", "_idf", "_raw", "_vecs")


def with_tfidf_scores(df: DataFrame, docs: str, max_features: int = DEFAULT_MAX_FEATURES,
                      out: str = "scores") -> DataFrame:
    """Cosine of the first document (the query, pos -1) with each other document.

    Adds ``out`` as ``array<struct<pos, score>>`` in candidate order.
    """
    fitted = with_tfidf(df, docs, max_features, "_fit")
    fitted = fitted.withColumn("_q", F.try_element_at(F.col("_fit.vecs"), F.lit(1))["w"])
    fitted = fitted.withColumn(out, F.filter(
        F.transform(F.col("_fit.vecs"),
                    lambda v: F.struct(v["pos"].alias("pos"), _dot(F.col("_q"), v["w"]).alias("score"))),
        lambda sc: sc["pos"] >= 0))
    return fitted.drop("_fit", "_q")


def jaccard(a: Column, b: Column) -> Column:
    """|A ∩ B| / |A ∪ B| of two word sets, 0.0 when the union is empty."""
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, F.size(F.array_intersect(a, b)) / union).otherwise(F.lit(0.0))


def with_best(df: DataFrame, scores: str, threshold: float, out: str = "best") -> DataFrame:
    """Add ``out`` = struct(match_pos, score) from an ``array<struct<pos, score>>`` column.

    score is the highest score; match_pos the earliest position whose score,
    rounded to 9 places, equals the rounded maximum, when that reaches the
    threshold.  An empty array gives (NULL, 0.0).
    """
    sc = F.col(scores)
    ranked = df.withColumn("_top", F.try_element_at(F.array_sort(F.transform(
        sc, lambda s: F.struct((-F.round(s["score"], ROUND_PLACES)).alias("neg"), s["pos"].alias("pos")))),
        F.lit(1)))
    best_score = F.coalesce(F.array_max(F.transform(sc, lambda s: s["score"])), F.lit(0.0))
    match_pos = F.when(F.size(sc) > 0, F.when(-F.col("_top.neg") >= F.lit(threshold), F.col("_top.pos")))
    return ranked.withColumn(out, F.struct(match_pos.cast("int").alias("match_pos"),
                                           best_score.cast("double").alias("score"))).drop("_top")


def with_candidates(groups: DataFrame, profile: str, stop_words=None) -> DataFrame:
    """Normalise the query and the hits; drop hits that are blank after normalising.

    Adds ``qnorm``, ``cands`` (``array<struct<pos, norm>>``), ``docs``
    (``array<struct<pos, terms>>``, the query first with pos -1) and
    ``has_term`` (some document of the group has a term).
    """
    cands = F.filter(
        F.transform(F.col("hits"), lambda h: F.struct(h["pos"].alias("pos"),
                                                      normalize_title(h["title"], profile).alias("norm"))),
        lambda c: c["norm"] != F.lit(""))
    g = groups.withColumn("qnorm", normalize_title(F.col("query"), profile)).withColumn("cands", cands)
    g = g.withColumn("docs", F.concat(
        F.array(F.struct(F.lit(-1).alias("pos"), title_terms(F.col("qnorm"), stop_words).alias("terms"))),
        F.transform(F.col("cands"), lambda c: F.struct(c["pos"].alias("pos"),
                                                       title_terms(c["norm"], stop_words).alias("terms")))))
    return g.withColumn("has_term", F.exists(F.col("docs"), lambda x: F.size(x["terms"]) > 0))


def with_tfidf_match(g: DataFrame, threshold: float, max_features: int = DEFAULT_MAX_FEATURES,
                     out: str = "tfidf") -> DataFrame:
    """Add ``out`` = struct(match_pos, score) of the best TF-IDF candidate of each group."""
    scored = with_tfidf_scores(g, "docs", max_features, "_tf_scores")
    return with_best(scored, "_tf_scores", threshold, out).drop("_tf_scores")


def with_jaccard_match(g: DataFrame, threshold: float, out: str = "jaccard") -> DataFrame:
    """Add ``out`` = struct(match_pos, score) of the best word-overlap candidate of each group."""
    j = g.withColumn("_qset", word_set(F.col("qnorm")))
    j = j.withColumn("_jc_scores", F.transform(
        F.col("cands"), lambda c: F.struct(c["pos"].alias("pos"),
                                           jaccard(F.col("_qset"), word_set(c["norm"])).alias("score"))))
    return with_best(j, "_jc_scores", threshold, out).drop("_qset", "_jc_scores")


def best_match_tfidf(groups: DataFrame, threshold: float = 0.6, profile: str = "full",
                     stop_words=None, max_features: int = DEFAULT_MAX_FEATURES) -> DataFrame:
    """Per group the candidate with the highest TF-IDF cosine; the score is kept below the threshold."""
    g = with_tfidf_match(with_candidates(groups, profile, stop_words), threshold, max_features)
    return g.select("request_id", F.col("tfidf.match_pos").alias("match_pos"), F.col("tfidf.score").alias("score"))


def best_match_jaccard(groups: DataFrame, threshold: float = 0.3, profile: str = "standard") -> DataFrame:
    """Per group the candidate whose word set overlaps the query's most."""
    g = with_jaccard_match(with_candidates(groups, profile), threshold)
    return g.select("request_id", F.col("jaccard.match_pos").alias("match_pos"),
                    F.col("jaccard.score").alias("score"))


def with_best_match(g: DataFrame, threshold: float = 0.6, max_features: int = DEFAULT_MAX_FEATURES) -> DataFrame:
    """Add ``match_pos``, ``score`` and ``method`` to groups from :func:`with_candidates`.

    TF-IDF decides unless the group has valid candidates but no document has
    a term; then word overlap decides, with the same threshold.  The result
    leaves through ``inline`` (a generator), so a later filter on the score
    stays above it instead of being pushed down and re-deriving the fit.
    """
    m = with_jaccard_match(with_tfidf_match(g, threshold, max_features, "_tf"), threshold, "_jc")
    use_jaccard = (F.size("cands") > 0) & ~F.col("has_term")
    pick = F.when(use_jaccard, F.struct(F.col("_jc.match_pos").alias("match_pos"), F.col("_jc.score").alias("score"),
                                        F.lit("jaccard").alias("method"))) \
        .otherwise(F.struct(F.col("_tf.match_pos").alias("match_pos"), F.col("_tf.score").alias("score"),
                            F.lit("tfidf").alias("method")))
    return m.select(*[c for c in m.columns if c not in ("_tf", "_jc")], F.inline(F.array(pick)))


def best_match(groups: DataFrame, threshold: float = 0.6, profile: str = "standard",
               stop_words=None, max_features: int = DEFAULT_MAX_FEATURES) -> DataFrame:
    """TF-IDF best match, falling back to word overlap for termless groups."""
    g = with_best_match(with_candidates(groups, profile, stop_words), threshold, max_features)
    return g.select("request_id", "match_pos", "score", "method")


def group_tfidf(groups: DataFrame, profile: str = "full", stop_words=None,
                max_features: int = DEFAULT_MAX_FEATURES) -> DataFrame:
    """Weighted terms per document of every group; doc_pos -1 is the query."""
    g = with_tfidf(with_candidates(groups, profile, stop_words), "docs", max_features, "fit")
    # The fit leaves through one generator, so it is worked out once per group whatever columns are read.
    fitted = g.select("request_id", F.inline(F.array("fit")))
    weighted = F.flatten(F.transform("vecs", lambda v: F.filter(
        F.zip_with("vocab", v["w"], lambda term, w: F.struct(v["pos"].cast("int").alias("doc_pos"), term.alias("term"),
                                                             w.alias("weight"))), lambda x: x["weight"] > 0)))
    return fitted.select("request_id", F.inline(weighted))


def with_pair_score(df: DataFrame, left: str, right: str, stop_words=None,
                    max_features: int = DEFAULT_MAX_FEATURES, out: str = "score") -> DataFrame:
    """Cosine of two normalised title columns in a two-document TF-IDF fit.

    0.0 when either side has no terms.
    """
    docs = df.withColumn("_pair", F.array(
        F.struct(F.lit(-1).alias("pos"), title_terms(F.col(left), stop_words).alias("terms")),
        F.struct(F.lit(0).alias("pos"), title_terms(F.col(right), stop_words).alias("terms"))))
    scored = with_tfidf_scores(docs, "_pair", max_features, "_pair_scores")
    return scored.withColumn(out, F.coalesce(F.try_element_at(F.col("_pair_scores"), F.lit(1))["score"], F.lit(0.0))) \
        .drop("_pair", "_pair_scores")


def pair_similarity(groups: DataFrame, profile: str = "full", stop_words=None) -> DataFrame:
    """Each query against each of its hits, blank hits included (they score 0.0)."""
    pairs = groups.select("request_id", normalize_title(F.col("query"), profile).alias("qnorm"),
                          F.explode("hits").alias("h"))
    pairs = pairs.select("request_id", "qnorm", F.col("h.pos").cast("int").alias("cand_pos"),
                         normalize_title(F.col("h.title"), profile).alias("cnorm"))
    return with_pair_score(pairs, "qnorm", "cnorm", stop_words).select("request_id", "cand_pos", "score")


def is_similar(pairs: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Flag pairs whose score, rounded to 9 places, reaches the threshold."""
    return pairs.withColumn("similar", F.round(F.col("score"), ROUND_PLACES) >= F.lit(threshold))


def _in_common_order(sets: DataFrame, df: DataFrame) -> DataFrame:
    """``set_id``, and ``rest``: the set's words that listings have, from the rarest to the most frequent."""
    words = sets.select("set_id", F.explode("words").alias("word")).join(df, "word")
    ordered = F.array_sort(F.collect_list(F.struct("df", F.xxhash64("word").alias("word"))))
    return words.groupBy("set_id").agg(F.transform(ordered, lambda w: w["word"]).alias("rest"))


def _one_word_more(sets: DataFrame) -> DataFrame:
    """Each set under every combination that one of its remaining words adds to its ``combo``."""
    others = [c for c in sets.columns if c not in ("combo", "rest")]
    return sets.select(*others, "combo", "rest", F.posexplode("rest").alias("at", "word")).select(
        *others, F.xxhash64("combo", "word").alias("combo"),
        F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"))


def _most_shared(games: DataFrame, listings: DataFrame, k: int, rare: int, store: Store) -> DataFrame:
    """For each word set of games the ``k`` listings that share most of it: (game_set, listing_id, shared, rank).

    Words are combined from rare to frequent, one more in each step.  A listing
    whose shared words are exactly some combination can only be among the k
    if its id is among the k smallest of all listings with that combination, so
    a frequent combination hands on k listings, however many have it.  Those
    of up to ``rare`` word sets are compared in full and not extended.  Nor is
    a combination that can't reach the k listings already found for a game.
    """
    left = games.select(F.col("set_id").alias("game_set"), F.lit(0).cast("long").alias("combo"), "rest")
    right = listings.select("listing_ids", F.lit(0).cast("long").alias("combo"), "rest")
    found, size = None, 0
    while True:
        size += 1
        left = _one_word_more(left)
        if found is not None:
            bars = found.groupBy("game_set").agg(F.when(F.count(F.lit(1)) >= k, F.min("shared")).otherwise(0).alias("bar"))
            left = left.join(bars, "game_set", "left").filter(
                size + F.size("rest") >= F.coalesce("bar", F.lit(0))).drop("bar")
        left = store.write(f"games_{size}", left)
        if left.isEmpty():
            return found
        right = store.write(f"listings_{size}", _one_word_more(right).join(
            left.select("combo").distinct(), "combo", "left_semi"))
        counts = store.write(f"combos_{size}", right.groupBy("combo").agg(F.count(F.lit(1)).alias("n"))
                             .join(left.groupBy("combo").agg(F.count(F.lit(1)).alias("games")), "combo")
                             .withColumn("slices", F.ceil(F.col("games") * F.least("n", F.lit(max(rare, 1))) / PAIRS_PER_TASK)))
        few, many = counts.filter(F.col("n") <= rare).select("combo"), counts.filter(F.col("n") > rare).select("combo")
        compared = right.join(few, "combo", "left_semi").select("combo", "listing_ids", F.col("rest").alias("other"))
        right = right.join(many, "combo", "left_semi")
        smallest = Window.partitionBy("combo").orderBy("listing_id")
        handed_on = (right.select("combo", F.explode("listing_ids").alias("listing_id"))
                     .withColumn("nth", F.row_number().over(smallest)).filter(F.col("nth") <= k)
                     .select("combo", F.array("listing_id").alias("listing_ids"), F.array().cast("array<long>").alias("other")))
        # A combination of very many games is split over as many slices as its pairs need.
        slices = counts.select("combo", "slices")
        met = compared.unionByName(handed_on).join(slices, "combo").withColumn(
            "slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))).drop("slices")
        rows = (left.join(slices, "combo").withColumn("slice", F.pmod("game_set", "slices")).join(met, ["combo", "slice"])
                .select("game_set", F.explode("listing_ids").alias("listing_id"),
                        (size + F.size(F.array_intersect("rest", "other"))).alias("shared")))
        left = left.join(many, "combo", "left_semi")
        if found is not None:
            rows = rows.unionByName(found.drop("rank"))
        most = Window.partitionBy("game_set").orderBy(F.desc("shared"), "listing_id")
        found = store.write(f"found_{size}", rows.groupBy("game_set", "listing_id").agg(F.max("shared").alias("shared"))
                            .withColumn("rank", F.row_number().over(most)).filter(F.col("rank") <= k))


def candidate_search(games: DataFrame, listings: DataFrame, k: int = 5, rare: int = 20,
                     profile: str = "light", store: Store | None = None) -> DataFrame:
    """The ``k`` shop listings per game that share most distinct title words with it, smallest listing id first.

    Titles with equal words are treated once, and of the listings among them
    only the k smallest ids count.  ``rare`` changes the cost, never the result.
    """
    store = store or Store.for_run(games.sparkSession, "candidate_search")
    titled = (games.groupBy("game_id").agg(F.min("title").alias("title"))
              .select("game_id", F.array_sort(word_set(normalize_title(F.col("title"), profile))).alias("words"))
              .filter(F.size("words") > 0).withColumn("set_id", F.xxhash64("words")))
    listed = store.write("listing_words", listings.filter(F.col("listing_title").isNotNull()).select(
        "listing_id", F.array_sort(word_set(normalize_title(F.col("listing_title"), profile))).alias("words")))
    df = listed.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    df = store.write("word_counts", df)
    same_words = Window.partitionBy("words").orderBy("listing_id")
    listing_sets = store.write("listing_sets", listed.withColumn("nth", F.row_number().over(same_words)).filter(F.col("nth") <= k)
                               .groupBy("words").agg(F.collect_list("listing_id").alias("listing_ids"))
                               .withColumn("set_id", F.xxhash64("words")))
    of_listings = _in_common_order(listing_sets, df).join(listing_sets.select("set_id", "listing_ids"), "set_id")
    titled = store.write("game_words", titled)
    of_games = _in_common_order(titled.select("set_id", "words").distinct(), df)
    found = _most_shared(of_games, of_listings, k, rare, store)
    if found is None:
        found = games.sparkSession.createDataFrame([], "game_set long, listing_id long, shared int, rank int")
    return titled.join(found, titled["set_id"] == found["game_set"]).select(
        "game_id", F.col("rank").cast("int").alias("rank"), "listing_id", F.col("shared").cast("int").alias("shared"))
