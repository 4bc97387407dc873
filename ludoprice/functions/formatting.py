"""Display formats of prices, links, quality tiers and times."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Link templates of the three price sources (public URL shapes of the sites).
PRODUCT_URL_TEMPLATE = "https://store.steampowered.com/app/"
REDIRECT_URL_TEMPLATE = "https://www.cheapshark.com/redirect?dealID="
SEARCH_URL_TEMPLATE = "https://www.dlcompare.com/search?q="


def naive_time(value: datetime) -> Column:
    """A naive time as TIMESTAMP_NTZ, the same whatever the time zones of Python and of the session."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def euro_label(amount: Column) -> Column:
    """Amount rounded half-up to two decimals followed by the euro sign.

    The amount is converted to decimal before rounding, so 2.675 gives
    ``2.68€`` rather than the binary-double rounding ``2.67€``.  NULL and amounts
    too large for a price stay NULL.
    """
    rounded = F.round(amount.cast("string").try_cast("decimal(38,10)"), 2).cast("decimal(38,2)")
    return F.concat(rounded.cast("string"), F.lit("€"))


def dollar_label(price_text: Column) -> Column:
    """The deal site's own price text behind a dollar sign; NULL stays NULL."""
    return F.concat(F.lit("$"), price_text)


def listing_url(key: Column, template: str) -> Column:
    """Product page or deal redirect: the template followed by the key."""
    return F.concat(F.lit(template), key)


def search_url(title: Column, template: str = SEARCH_URL_TEMPLATE) -> Column:
    """Search page for a title, with every space replaced by a plus sign."""
    return F.concat(F.lit(template), F.replace(title, F.lit(" "), F.lit("+")))


FOUR_TIERS = [(0.8, "excellent"), (0.6, "good"), (0.4, "fair")]
FOUR_TIERS_FLOOR = "poor"
THREE_TIERS = [(0.8, "high"), (0.6, "medium")]
THREE_TIERS_FLOOR = "low"


def quality_tier(score: Column, cuts: list[tuple[float, str]], floor: str) -> Column:
    """Label a score with the first tier whose inclusive lower bound it reaches."""
    expr = None
    for bound, label in cuts:
        cond = score >= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(score.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(floor))


def format_timestamp(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with fractions dropped; NULL stays NULL."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
