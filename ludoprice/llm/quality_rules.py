"""Quality rules kept as a ledger of failure bits and measurements.

Each text is measured once and every rule is evaluated once; the outcome is a
bitmask with one bit per failed rule, next to the measurements.  Which rules
reject a document is a matter of a *policy*, a named set of rules, applied to
the stored bits afterwards.  A new policy, or the question what a rule costs,
needs no second look at any text.

Words are runs of characters other than blanks (space, tab to carriage return).

Abuse differs between languages, so besides a short English word list there is
a measure learned from labelled texts: how common the word starts are that
abusive texts use far more than others.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from operator import sub

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import text_udf

SYMBOLS = b"#*$%&|<>"
#: Insults that mark abusive text when they recur.
INSULTS = frozenset(b"clown disgusting idiot loser moron pathetic scum stupid trash worthless".split())
_EDGES = b".,;:!?\"'()"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))

#: About this many labelled texts of each kind teach the abuse measure; longer ones than TRAINING_CHARS don't.
TEXTS_PER_LABEL = 2000
TRAINING_CHARS = 200_000
_WORD_START = re.compile(r"\b\w{4}")
#: Abuse is measured in windows of this many words, one starting every ABUSE_STEP words, so that clean text around an
#: abusive passage doesn't hide it.
ABUSE_WINDOW, ABUSE_STEP = 300, 50
#: The more windows, the higher the worst of them gets without any abuse; what is allowed rises by this share with each
#: factor of e.
CHANCE_RISE = 0.2

MEASURES = ("n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
            "n_repeat_words long, n_upper long, n_letters long, n_exclaimed long, n_insults long, abuse double")


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a window of ``width`` words found twice or more in ``words``."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + width - max(start, end)
            end = start + width
    return covered


def word_starts(text: bytes) -> list[str]:
    """The first four characters of each word that has as many, in lower case."""
    return _WORD_START.findall(text.decode("utf-8", "replace").lower())


def learn_abuse(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                toxic: str = "toxic") -> dict[str, float]:
    """Word starts typical of abusive texts, with the logarithm of how much more common they are there.

    Learned from about ``TEXTS_PER_LABEL`` texts labelled 1 and as many
    labelled 0, drawn by a hash of ``key``.  A start counts if at least 4 and
    1 in 100 of the abusive texts have it.  Without texts of both kinds the
    result is empty, and no text measures as abusive.
    """
    labelled = labels.where(F.col(toxic).isin(0, 1)).select(key, F.col(toxic).alias("_toxic")).distinct()
    counts = {r[0]: r[1] for r in labelled.groupBy("_toxic").count().collect()}
    if len(counts) < 2:
        return {}
    share = F.create_map(*(F.lit(x) for label, n in counts.items() for x in (label, min(1.0, TEXTS_PER_LABEL / n))))
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("abuse")), F.lit(1 << 30)) / float(1 << 30)
    drawn = F.broadcast(labelled.where(draw < share[F.col("_toxic")]))  # small: see above
    texts = docs.where(F.length(text) <= TRAINING_CHARS).select(key, text).join(drawn, key)
    starts = text_udf("starts array<string>", lambda: lambda value: (["", *set(word_starts(value))],))
    tally = (texts.select("_toxic", F.explode(starts(F.col(text))["starts"]).alias("start")).groupBy("start")
             .agg(F.count_if(F.col("_toxic") == 1).alias("abusive"), F.count_if(F.col("_toxic") == 0).alias("other")))
    found = {r["start"]: (r["abusive"], r["other"]) for r in tally.where("abusive > 3 or start = ''").collect()}
    abusive, other = found.pop("", (0, 0))  # every text has the empty start
    if not abusive or not other:
        return {}
    odds = {start: math.log((n + 0.5) / abusive / ((m + 0.5) / other))
            for start, (n, m) in found.items() if 100 * n >= abusive}
    return {start: weight for start, weight in odds.items() if weight > 1}


def abuse_level(words: list[bytes], abuse: dict[str, float]) -> float:
    """How abusive the worst window of a text is by the weights of its word starts, in units of its chance scatter.

    Clean texts have some weighted starts too.  A window that stands out by
    chance is the likelier the longer the text, which the measure makes up for.
    """
    if not words:
        return 0.0
    steps = [sum(abuse.get(start, 0.0) for start in word_starts(b" ".join(words[i:i + ABUSE_STEP])))
             for i in range(0, len(words), ABUSE_STEP)]
    if len(words) <= ABUSE_WINDOW:
        return sum(steps) / math.sqrt(len(words))
    before = [0.0, *accumulate(steps)]
    worst = max(map(sub, before[ABUSE_WINDOW // ABUSE_STEP:], before))
    return worst / math.sqrt(ABUSE_WINDOW) / (1 + CHANCE_RISE * math.log(len(words) / ABUSE_WINDOW))


def measure(text: bytes, abuse: dict[str, float] | None = None) -> tuple:
    """The measurements of one text, in the order of ``MEASURES``; ``abuse`` comes from :func:`learn_abuse`."""
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    letters = len(joined) - len(joined.translate(None, _UPPER + _UPPER.lower()))
    lowered = text.lower()
    insults = 0
    if any(insult in lowered for insult in INSULTS):
        insults = sum(word.strip(_EDGES) in INSULTS for word in lowered.split())
    return (len(words), len(joined.decode("utf-8", "replace")), len(joined) - len(joined.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words),
            len(joined) - len(joined.translate(None, _UPPER)), letters, joined.count(b"!!"), insults,
            abuse_level(words, abuse) if abuse else 0.0)


@dataclass(frozen=True)
class Rule:
    """A rule fails where ``fails`` holds; ``fails`` takes a function from a measure's name to its column."""

    name: str
    fails: Callable[[Callable[[str], Column]], Column]


#: The position of a rule is its bit; add new rules at the end so that stored bits keep their meaning.
RULES = (
    Rule("few_words", lambda m: m("n_words") < 50),
    Rule("repeated_windows", lambda m: 100 * m("n_repeat_words") > 50 * m("n_words")),
    Rule("symbols", lambda m: 10 * m("n_symbols") > m("n_words")),
    Rule("repeated_lines", lambda m: (m("n_dup_lines") > 2) & (10 * m("n_dup_lines") > 3 * m("n_lines"))),
    Rule("word_length", lambda m: (m("word_chars") < 3 * m("n_words")) | (m("word_chars") > 10 * m("n_words"))),
    Rule("capitals", lambda m: 10 * m("n_upper") > 3 * m("n_letters")),
    Rule("exclamations", lambda m: 10 * m("n_exclaimed") > m("n_words")),
    Rule("insults", lambda m: (m("n_insults") > 1) & (1000 * m("n_insults") > m("n_words"))),
    Rule("abuse", lambda m: m("abuse") > 0.5),
)

#: Policies by version: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": tuple(rule.name for rule in RULES),
}


def rule_bits(*names: str) -> int:
    """The bitmask of the named rules."""
    order = [rule.name for rule in RULES]
    return sum(1 << order.index(name) for name in names)


def with_ledger(docs: DataFrame, text: str = "text", into: str = "ledger",
                abuse: dict[str, float] | None = None) -> DataFrame:
    """Add ``into``: the measurements of each text and ``failed``, the bits of the rules it fails.

    ``abuse`` comes from :func:`learn_abuse`; without it no text fails that rule.

    A null or empty text has zero in every measurement and fails ``few_words``.
    A column already named ``into`` is replaced.  Rows are neither dropped nor
    merged, so repeated rows get equal ledgers.
    """
    measured = docs.withColumn(into, text_udf(MEASURES, lambda: partial(measure, abuse=abuse))(F.col(text)))
    failed = F.lit(0).cast("long")
    for bit, rule in enumerate(RULES):
        fails = rule.fails(lambda name: F.col(f"{into}.{name}"))
        failed = failed.bitwiseOR(F.when(fails, F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn(into, F.col(into).withField("failed", failed))


def fails_policy(policy: str, ledger: str = "ledger") -> Column:
    """Whether a stored ledger fails any rule of a policy."""
    return F.col(f"{ledger}.failed").bitwiseAND(F.lit(rule_bits(*POLICIES[policy])).cast("long")) != 0


def ablation(ledgers: DataFrame, policy: str = "v1", ledger: str = "ledger") -> DataFrame:
    """For each rule of a policy: documents that fail it, and documents that only this rule rejects.

    Equal bitmasks are counted first, so what is grouped by rule has at most
    one row per combination of failed rules.  An empty table gives no rows.
    """
    bits = F.col("failed").bitwiseAND(F.lit(rule_bits(*POLICIES[policy])).cast("long"))
    masks = ledgers.select(F.col(f"{ledger}.failed").alias("failed")).select(bits.alias("bits")).groupBy("bits").count()
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(rule_bits(name)).cast("long").alias("bit"))
                      for name in POLICIES[policy]))
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return (masks.select("bits", "count", F.inline(rules)).groupBy("rule")
            .agg(F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only")))
