"""Catalog API pages: latest fetch per page, page walk and record parsers.

Landed pages are ``(fetch_id, page, fetched_at, status, body)`` rows; a page
can be fetched several times and only its latest fetch counts.  Records are
parsed through VARIANT so that an absent key and a JSON null stay distinct.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import DEFAULT_NOW
from ..functions import json as J
from ..functions.formatting import naive_time

OUTER_SPACE = " \t\n"


def latest_fetches(pages: DataFrame) -> DataFrame:
    """The latest fetch of every page, by (fetched_at, fetch_id).

    The winner is chosen on the narrow key columns (partial aggregation keeps a
    much-refetched page cheap) and the bodies are kept by a semi-join on the
    winning fetch ids, so the large body column is never shuffled when the key
    side fits Spark's size-checked broadcast.
    """
    winners = (pages.select("page", "fetched_at", "fetch_id")
               .groupBy("page")
               .agg(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id")))
    return pages.join(winners, ["page", "fetch_id"], "left_semi")


def with_page_state(fetches: DataFrame) -> DataFrame:
    """Add the parsed body ``v``, its ``results`` array and a ``reason`` it is unusable.

    reason is 'status' (not HTTP 200), 'unparsable' (not a JSON object) or
    'empty' (no non-empty results array), first that applies; NULL when usable.
    """
    v = J.parse(F.col("body"))
    results = J.as_array(J.field(v, "$.results"))
    return (fetches
            .withColumn("v", v)
            .withColumn("results", results)
            .withColumn("reason",
                        F.when(F.col("status") != 200, "status")
                        .when(~J.is_object(F.col("v")), "unparsable")
                        .when(F.coalesce(F.size("results"), F.lit(0)) < 1, "empty")))


def failed_page_fetches(pages: DataFrame) -> DataFrame:
    """Pages whose latest fetch is unusable, with the reason, to fetch again."""
    state = with_page_state(latest_fetches(pages))
    return (state.filter(F.col("reason").isNotNull())
            .select("page", "fetch_id", "status", "reason"))


def _record_rows(fetches: DataFrame) -> DataFrame:
    """One row per results element: page, pos, its JSON text and its variant.

    The element text is taken from ``from_json`` with string elements, which
    keeps each element exactly as landed (compact, original key order).
    """
    raw = F.from_json(F.col("body"), "struct<results: array<string>>")
    return (fetches
            .select("page", "fetched_at", "fetch_id",
                    F.posexplode(raw["results"]).alias("pos", "record"))
            .withColumn("e", J.parse(F.col("record")))
            .withColumn("is_object", J.is_object(F.col("e"))))


def _game_id(e: Column) -> Column:
    return J.integral(J.field(e, "$.id"))


def walk_end(usable: DataFrame, start_page: int) -> DataFrame:
    """One row ``end_page``: the first page at or after ``start_page`` that is absent or unusable.

    ``usable`` holds the numbers of the usable pages from the start on.  The
    walk can only end at the start or right after a usable page, so each
    usable page also names its successor, and the smallest page that is
    named but not usable is the end.
    """
    start = usable.sparkSession.range(1).select(F.lit(start_page).alias("page"), F.lit(False).alias("usable"))
    named = usable.select(F.inline(F.array(
        F.struct(F.col("page"), F.lit(True).alias("usable")),
        F.struct((F.col("page") + 1).alias("page"), F.lit(False).alias("usable")))))
    return (named.unionByName(start).groupBy("page").agg(F.max("usable").alias("usable"))
            .filter(~F.col("usable")).agg(F.min("page").alias("end_page")))


def catalog_page_scan(pages: DataFrame, start_page: int = 1, limit: int | None = 500,
                      max_pages: int | None = None) -> DataFrame:
    """Records of consecutive usable pages from ``start_page``, in (page, pos) order.

    The walk stops before the first page that is absent, unusable or beyond
    ``max_pages`` pages; earlier pages are kept.  Only JSON-object elements are
    returned, and at most ``limit`` of them (None keeps all).  Pages outside
    the range are never read: both bounds reach the file scan.
    """
    in_range = pages.filter(F.col("page") >= start_page)
    if max_pages is not None:
        in_range = in_range.filter(F.col("page") < start_page + max_pages)
    usable = with_page_state(latest_fetches(in_range)).filter(F.col("reason").isNull())
    walked = (usable.crossJoin(walk_end(usable.select("page"), start_page))
              .filter(F.col("page") < F.col("end_page")))
    rows = (_record_rows(walked)
            .filter("is_object")
            .select("page", "pos", _game_id(F.col("e")).alias("game_id"), "record"))
    if limit is not None:
        rows = rows.orderBy("page", "pos").limit(limit)
    return rows


def parsable_fetches(pages: DataFrame) -> DataFrame:
    """Latest fetches with status 200 whose body parses as a JSON object."""
    state = with_page_state(latest_fetches(pages))
    return state.filter((F.col("status") == 200) & J.is_object(F.col("v")))


def catalog_records(fetches: DataFrame) -> DataFrame:
    """Every results element of the given fetches, objects or not."""
    return _record_rows(fetches)


def _items(e: Column, path: str) -> Column:
    return J.as_array(J.field(e, path))


def _names(items: Column, name_path: str) -> Column:
    return F.transform(items, lambda x: J.get(x, name_path, "string"))


def _common_columns(e: Column, now: datetime | Column) -> list[Column]:
    now_col = now if isinstance(now, Column) else naive_time(now)
    return [
        J.get(e, "$.released", "date").alias("release_date"),
        J.get(e, "$.rating", "double").alias("rating"),
        J.get(e, "$.metacritic", "int").alias("critic_score"),
        now_col.alias("last_update"),
    ]


def lenient_reject_reason(e: Column, is_object: Column) -> Column:
    """Why the lenient parser drops a record, NULL when it is kept.

    'not_object', 'null_name' (name is JSON null), 'null_list' (genres or
    platforms is JSON null) or 'null_item' (a list item or its platform is
    JSON null), first that applies.
    """
    genres = J.field(e, "$.genres")
    platforms = J.field(e, "$.platforms")
    g_items = J.as_array(genres)
    p_items = J.as_array(platforms)
    null_item = (F.coalesce(F.exists(g_items, lambda x: J.is_json_null(x)), F.lit(False))
                 | F.coalesce(F.exists(p_items, lambda x: J.is_json_null(x)
                                       | F.coalesce(J.is_json_null(J.field(x, "$.platform")), F.lit(False))),
                              F.lit(False)))
    return (F.when(~is_object, "not_object")
            .when(F.coalesce(J.is_json_null(J.field(e, "$.name")), F.lit(False)), "null_name")
            .when(F.coalesce(J.is_json_null(genres), F.lit(False))
                  | F.coalesce(J.is_json_null(platforms), F.lit(False)), "null_list")
            .when(null_item, "null_item"))


def joined_names(items: Column, name_path: str) -> Column:
    """Names of list items joined by ', ' in order, skipping absent, null and ''."""
    names = F.filter(_names(F.coalesce(items, F.array().cast("array<variant>")), name_path),
                     lambda n: n.isNotNull() & (n != F.lit("")))
    return F.array_join(names, ", ")


def with_lenient_columns(records: DataFrame, now: datetime | Column = DEFAULT_NOW) -> DataFrame:
    """Add the lenient reason and the games columns to element rows."""
    e = F.col("e")
    return records.select(
        "*",
        lenient_reject_reason(e, F.col("is_object")).alias("reject_reason"),
        _game_id(e).alias("game_id"),
        F.coalesce(F.trim(J.get(e, "$.name", "string"), F.lit(OUTER_SPACE)), F.lit("")).alias("title"),
        joined_names(_items(e, "$.genres"), "$.name").alias("genres"),
        joined_names(_items(e, "$.platforms"), "$.platform.name").alias("platforms"),
        *_common_columns(e, now),
    )


GAME_OUTPUT = ["game_id", "title", "release_date", "genres", "platforms", "rating",
               "critic_score", "last_update"]


def lenient_rows(pages: DataFrame, now: datetime | Column = DEFAULT_NOW) -> DataFrame:
    """Lenient games columns of every record of the latest good fetch of each page.

    Rejected records are kept with their ``reject_reason``, and the fetch
    columns (``fetch_id``, ``fetched_at``) stay, for jobs that order records
    by fetch time or quarantine rejects.
    """
    return with_lenient_columns(catalog_records(parsable_fetches(pages)), now)


def catalog_parse_lenient(pages: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Games rows from every record of the latest good fetch of each page.

    Titles are trimmed, absent names and lists give '', nameless list items
    are skipped, and a record with a JSON-null name, list, item or platform is
    dropped on its own; the rest of its page stays.
    """
    rows = lenient_rows(pages, now)
    return rows.filter(F.col("reject_reason").isNull()).select("page", "pos", *GAME_OUTPUT)


def good_fetches(pages: DataFrame) -> DataFrame:
    """Every fetch (not only the latest) with status 200 and a JSON-object body."""
    return pages.filter((F.col("status") == 200) & J.is_object(J.parse(F.col("body"))))


def parse_rejects(pages: DataFrame) -> DataFrame:
    """Elements the lenient parser rejects, with the reason, for a quarantine.

    Records kept with no usable id are listed as 'null_id'; together with the
    parsed rows that have an id they account for every element.
    """
    rows = with_lenient_columns(catalog_records(parsable_fetches(pages)))
    reason = F.coalesce(F.col("reject_reason"), F.when(F.col("game_id").isNull(), "null_id"))
    return rows.select("page", "pos", reason.alias("reason")).filter(F.col("reason").isNotNull())


def join_names(pages: DataFrame) -> DataFrame:
    """Comma-joined genre and platform names of every catalog record."""
    e = F.col("e")
    recs = catalog_records(parsable_fetches(pages)).filter("is_object")
    return recs.select("page", "pos",
                       joined_names(_items(e, "$.genres"), "$.name").alias("genres"),
                       joined_names(_items(e, "$.platforms"), "$.platform.name").alias("platforms"))


def _nullable_names(items: Column, name_path: str) -> Column:
    """NULL for an absent, null or empty list; otherwise names joined, '' kept."""
    return F.when(F.coalesce(F.size(items), F.lit(0)) > 0,
                  F.array_join(_names(items, name_path), ", "))


def nullable_reject_reason(e: Column, is_object: Column) -> Column:
    """Why the nullable dialect rejects a record: a list item without a name.

    'not_object', 'null_item' (a genres or platforms item, or its platform, is
    JSON null) or 'nameless_item' (an item or platform without a name).
    """
    g_items = _items(e, "$.genres")
    p_items = _items(e, "$.platforms")

    def null_or_absent(x: Column) -> Column:
        return x.isNull() | F.coalesce(J.is_json_null(x), F.lit(False))

    null_item = (F.coalesce(F.exists(g_items, lambda x: J.is_json_null(x)), F.lit(False))
                 | F.coalesce(F.exists(p_items, lambda x: J.is_json_null(x)
                                       | null_or_absent(J.field(x, "$.platform"))), F.lit(False)))
    nameless = (F.coalesce(F.exists(g_items, lambda x: null_or_absent(J.field(x, "$.name"))), F.lit(False))
                | F.coalesce(F.exists(p_items, lambda x: null_or_absent(J.field(x, "$.platform.name"))),
                             F.lit(False)))
    return F.when(~is_object, "not_object").when(null_item, "null_item").when(nameless, "nameless_item")


def with_nullable_columns(records: DataFrame, now: datetime | Column = DEFAULT_NOW) -> DataFrame:
    e = F.col("e")
    return records.select(
        "*",
        nullable_reject_reason(e, F.col("is_object")).alias("reject_reason"),
        _game_id(e).alias("game_id"),
        J.get(e, "$.name", "string").alias("title"),
        _nullable_names(_items(e, "$.genres"), "$.name").alias("genres"),
        _nullable_names(_items(e, "$.platforms"), "$.platform.name").alias("platforms"),
        *_common_columns(e, now),
    )


def catalog_parse_nullable(pages: DataFrame, now: datetime = DEFAULT_NOW) -> tuple[DataFrame, DataFrame]:
    """The second dialect: titles untouched, absent or empty lists as NULL.

    Returns ``(rows, rejects)``: a record whose list items lack names is
    rejected into ``rejects`` (page, pos, reason) and the other records of its
    page stay.
    """
    rows = with_nullable_columns(catalog_records(parsable_fetches(pages)), now)
    return nullable_split(rows)


def nullable_split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    kept = rows.filter(F.col("reject_reason").isNull()).select("page", "pos", *GAME_OUTPUT)
    rejects = rows.filter(F.col("reject_reason").isNotNull()).select(
        "page", "pos", F.col("reject_reason").alias("reason"))
    return kept, rejects


def scanned_records(scan: DataFrame) -> DataFrame:
    """Element rows of a page scan (page, pos, record) ready for the parsers."""
    return (scan.drop("game_id").withColumn("e", J.parse(F.col("record")))
            .withColumn("is_object", F.lit(True)))


def parse_scan_lenient(scan: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Lenient games rows of the records a page scan returned."""
    rows = with_lenient_columns(scanned_records(scan), now)
    return rows.filter(F.col("reject_reason").isNull()).select("page", "pos", *GAME_OUTPUT)


def parse_scan_nullable(scan: DataFrame, now: datetime = DEFAULT_NOW) -> tuple[DataFrame, DataFrame]:
    """Nullable-dialect rows and rejects of the records a page scan returned."""
    return nullable_split(with_nullable_columns(scanned_records(scan), now))
