"""Title normalisation and term extraction as native column expressions.

Everything here builds Catalyst expressions (regexp_replace, filter, zip_with,
...) so the work runs inside the JVM on whole tables; no Python runs per row.

Regex dialect notes: Java's ``\\w`` and ``\\b`` are not the Unicode-aware
classes the matching rules are defined with, so word boundaries are written
as explicit look-arounds over Unicode letters, numbers and underscore.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# A "word character": any Unicode letter or number, or underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"
_BEFORE = rf"(?<!{WORD_CHAR})"
_AFTER = rf"(?!{WORD_CHAR})"

# Marker words removed by each normalisation step, in step order.  These word
# lists define what "the same title" means to the matcher:
#   step 1 editions and labels, step 2 versions and remasters, step 3 bundles,
#   step 4 version numbers, step 5 platforms, step 6 a year in parentheses.
EDITION_WORDS = ["goty", "game of the year", "ultimate", "deluxe", "premium",
                 "collector", "special", "limited"]
VERSION_WORDS = ["edition", "version", "remaster", "remastered", "hd", "4k",
                 "enhanced", "definitive"]
BUNDLE_WORDS = ["pack", "bundle", "collection", "anthology", "trilogy"]
PLATFORM_WORDS = ["pc", "ps4", "ps5", "xbox", "nintendo", "switch", "steam"]
DIRECTORS_CUT = "director's cut"
SAGA = "saga"
LIGHT_EDITION_WORDS = ["goty", "ultimate", "deluxe", "premium", "collector"]
LIGHT_VERSION_WORDS = ["edition", "remaster", "hd"]

# Regex fragments for the steps that are patterns rather than words.
VERSION_NUMBER = r"v\p{Nd}+\.\p{Nd}+"
YEAR_IN_PARENS = r"\(\p{Nd}{4}\)"


def _words(words: list[str]) -> str:
    """A whole-word alternation, tried in the given order."""
    alternation = "|".join(words)
    return f"(?U){_BEFORE}(?:{alternation}){_AFTER}"


def _profile_steps(profile: str) -> list[str]:
    standard = [
        _words(EDITION_WORDS),
        _words(VERSION_WORDS),
        _words(BUNDLE_WORDS),
        _words(PLATFORM_WORDS),
        f"(?U){YEAR_IN_PARENS}",
    ]
    if profile == "standard":
        return standard
    if profile == "standard_cut":
        return [_words(EDITION_WORDS + [DIRECTORS_CUT])] + standard[1:]
    if profile == "full":
        return [
            _words(EDITION_WORDS + [DIRECTORS_CUT]),
            _words(VERSION_WORDS),
            _words(BUNDLE_WORDS + [SAGA]),
            f"(?U){_BEFORE}(?:{VERSION_NUMBER}){_AFTER}",
            _words(PLATFORM_WORDS),
            f"(?U){YEAR_IN_PARENS}",
        ]
    if profile == "light":
        return [_words(LIGHT_EDITION_WORDS), _words(LIGHT_VERSION_WORDS)]
    raise ValueError(f"unknown normalisation profile: {profile!r}")


PROFILES = ("full", "standard", "standard_cut", "light")


def normalize_title(col: Column | str, profile: str = "full") -> Column:
    """Lower-case a title and strip edition, bundle, platform and year markers.

    After the marker steps of the profile, every character that is not a
    letter, number, underscore or white space becomes a space, white space
    collapses to one space and the ends are trimmed.  NULL gives ''.
    """
    c = F.lower(F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit("")))
    for pattern in _profile_steps(profile):
        c = F.regexp_replace(c, pattern, "")
    c = F.regexp_replace(c, r"(?U)[^\p{L}\p{N}_\s]", " ")
    c = F.regexp_replace(c, r"(?U)\s+", " ")
    return F.trim(c)


# A matching token: a whole word of ASCII letters and digits starting with a letter.
TOKEN_PATTERN = rf"(?U){_BEFORE}[A-Za-z][A-Za-z0-9]*{_AFTER}"


@lru_cache(maxsize=1)
def default_stop_words() -> tuple[str, ...]:
    """Spark's built-in English stop-word list (181 words)."""
    from pyspark.ml.feature import StopWordsRemover
    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def tokens(normalized: Column) -> Column:
    """Array of matching tokens of an already normalised text, in order."""
    return F.regexp_extract_all(normalized, F.lit(TOKEN_PATTERN), 0)


def title_terms(normalized: Column, stop_words: list[str] | tuple[str, ...] | None = None) -> Column:
    """Unigrams then bigrams of the tokens left after stop-word removal.

    Stop words are dropped first, so bigrams span removed words.  Repeats are
    kept (``filter`` rather than ``array_except``, which would de-duplicate).
    One ``aggregate`` pass builds both lists, so the tokens are extracted once.
    """
    words = list(default_stop_words() if stop_words is None else stop_words)
    stop = F.array(*[F.lit(w) for w in words]) if words else F.array().cast("array<string>")
    toks = F.filter(tokens(normalized), lambda t: ~F.array_contains(stop, t))
    empty = F.array().cast("array<string>")
    start = F.struct(F.lit(None).cast("string").alias("prev"), empty.alias("uni"), empty.alias("bi"))

    def step(acc: Column, t: Column) -> Column:
        bigrams = F.when(acc["prev"].isNull(), acc["bi"]).otherwise(
            F.array_append(acc["bi"], F.concat(acc["prev"], F.lit(" "), t)))
        return F.struct(t.alias("prev"), F.array_append(acc["uni"], t).alias("uni"), bigrams.alias("bi"))

    return F.aggregate(toks, start, step, lambda acc: F.concat(acc["uni"], acc["bi"]))


def word_set(normalized: Column) -> Column:
    """Distinct white-space separated words of a normalised text."""
    return F.array_distinct(F.filter(F.split(normalized, " "), lambda w: w != F.lit("")))
