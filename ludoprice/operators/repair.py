"""Repair of stored tables whose keys repeat: the newest row of each key stays."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.formatting import naive_time

EPOCH = datetime(1970, 1, 1)


def newest_rows(table: DataFrame, key: str = "game_id", time: str = "last_update") -> DataFrame:
    """One whole row per key: the one with the latest time, a missing time counting as oldest.

    Among equal times the row stays whose other columns, in table order, sort
    first, with NULL last; rows that still tie are equal.  The pick is a
    partial aggregate, so a key that repeats very often shrinks before the
    shuffle.
    """
    age = naive_time(EPOCH) - F.col(time).cast("timestamp_ntz")
    others = [c for c in table.columns if c not in (key, time)]
    order = [age.isNull(), age]
    for name in others:
        order += [F.col(name).isNull(), F.col(name)]
    first = F.min_by(F.struct(*[F.col(c) for c in table.columns if c != key]),
                     F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)]))
    return table.groupBy(key).agg(first.alias("row")).select(key, "row.*").select(*table.columns)


def set_aside(table: DataFrame, kept: DataFrame) -> DataFrame:
    """The stored rows that a repair did not keep; repeats count."""
    return table.exceptAll(kept)
