"""Removal of boilerplate lines by their frequency within a site.

A line is boilerplate on a host when the share of the host's pages that carry
it exceeds ``ratio``.  Copies must not make an article look like boilerplate.
Pages with equal text therefore count as one page.  Pages that consist almost
wholly of lines found on other pages too, such as the versions of an article,
don't count at all; what they share with other pages is judged by those.
Lines are compared without outer blanks, by a 64-bit hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import unused, written

#: Pages written independently share whole lines too, such as "References". Taken that each of these is on 1 page in 100,
#: one exceeds this ratio by chance on 6 % of sites of 39 pages and on fewer than 0.1 % of those of 100.
RATIO = 0.05
#: A line has to recur, or on a site of one page every line would have ratio 1. From there on the ratio decides.
MIN_PAGES = 2
#: A page with this share of its characters in frequent lines is taken for a copy.
COPIED = 0.8


def _lines(text: str) -> Column:
    return F.split(F.col(text), "\n")


def _line_hash(line: Column) -> Column:
    """Hash of a line without outer blanks; null for a blank line."""
    bare = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.when(bare != "", F.xxhash64(bare))


def _frequent_lines(pages: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """One row per host with such lines: ``host`` and ``lines``, the lines on more than ``ratio`` of its pages."""
    totals = pages.groupBy("host").agg(F.count_distinct("page").alias("n_pages"))
    carried = (pages.select("host", "page", F.explode("lines.line").alias("line")).distinct()
               .groupBy("host", "line").agg(F.count("*").alias("n_with")))
    often = carried.where(F.col("n_with") >= min_pages).alias("c").join(
        totals.alias("t"), F.col("c.host").eqNullSafe(F.col("t.host")))
    return (often.where(F.col("n_with") > ratio * F.col("n_pages"))
            .groupBy("c.host").agg(F.collect_list("line").alias("lines")))


def boilerplate_lines(docs: DataFrame, host: str = "source", text: str = "text", ratio: float = RATIO,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """One row per host with boilerplate: ``host`` and ``lines``, the hashes of its boilerplate lines.

    A page adds at most its own lines to the ``1 / ratio`` of all pages that
    every listed line needs, so a host's list is at most ``1 / ratio`` times
    the lines of its average page.  A null host is a host of its own.
    """
    lines = F.transform(_lines(text), lambda line: F.struct(_line_hash(line).alias("line"), F.length(line).alias("size")))
    pages = written(docs.select(F.col(host).alias("host"), F.xxhash64(text).alias("page"), F.array_distinct(
        F.filter(lines, lambda line: line["line"].isNotNull())).alias("lines")), "page_lines")
    frequent = written(_frequent_lines(pages, ratio, min_pages), "frequent_lines").select(
        F.col("host").alias("of"), F.col("lines").alias("frequent"))
    known = pages.join(frequent, F.col("host").eqNullSafe(F.col("of")))
    found = F.filter("lines", lambda line: F.array_contains("frequent", line["line"]))

    def size(of: str) -> Column:
        return F.aggregate(of, F.lit(0).cast("long"), lambda total, line: total + line["size"])

    own = known.withColumn("found", found).where(size("found") < COPIED * size("lines"))
    return _frequent_lines(own.select("host", "page", F.col("found").alias("lines")), ratio, min_pages)


def drop_boilerplate(docs: DataFrame, host: str = "source", text: str = "text", ratio: float = RATIO,
                     min_pages: int = MIN_PAGES, dropped: str = "n_dropped_lines") -> DataFrame:
    """Remove boilerplate lines from each text and add ``dropped``, the number of lines removed.

    Every row stays, in the worst case with an empty text; texts without
    boilerplate, null texts included, are unchanged.  A site whose pages all
    consist of shared lines stays as it is.  No documents give no rows, and a
    long text costs in proportion to its length.  A column already named
    ``dropped`` is replaced.
    """
    found = written(boilerplate_lines(docs, host, text, ratio, min_pages), "boilerplate_lines")
    of, listed, kept = (unused(docs, name) for name in ("of", "listed", "kept"))
    joined = docs.join(found.select(F.col("host").alias(of), F.col("lines").alias(listed)),
                       F.col(host).eqNullSafe(F.col(of)), "left")
    others = F.filter(_lines(text), lambda line: ~F.coalesce(F.array_contains(listed, _line_hash(line)), F.lit(False)))
    joined = joined.withColumn(kept, F.when(F.col(listed).isNotNull(), others))
    n_dropped = F.coalesce(F.size(_lines(text)) - F.size(kept), F.lit(0)).cast("long")
    cleaned = F.when(n_dropped > 0, F.array_join(kept, "\n")).otherwise(F.col(text))
    return (joined.withColumns({dropped: n_dropped, text: cleaned})
            .select(*docs.columns, *([] if dropped in docs.columns else [dropped])))
