"""Shared helpers: text columns through Arrow, and tables written to the shared folder."""

from __future__ import annotations

import ctypes
import re
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..store import Store

#: Units a memo keeps before it starts afresh, so that a worker's memory stays bounded.
MEMO_UNITS = 1_000_000

#: Characters with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b))) + "\u2028\u2029\u202f\u205f\u3000"


def release_memory() -> None:
    """Return freed memory to the system; else a reused worker keeps what its largest batch ever took."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


class UnitMemo:
    """Results for the units of texts, each distinct unit worked out once per worker.

    A unit is a run of blanks with the run of other characters behind it, so
    ``"a  b "`` has the units ``"a"``, ``"  b"`` and ``" "``.  It serves
    functions whose result for a text is that for its units in turn.
    ``compute`` takes a list of distinct units.  Where every blank stands
    alone, units are found by splitting at spaces, which is several times
    faster; a unit may then hold other blanks inside.  Beyond ``limit`` units
    the memo starts afresh.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], blanks: str = WHITE_SPACE, limit: int = MEMO_UNITS):
        self.compute, self.limit = compute, limit
        self.runs = re.compile(f"[{blanks}]*[^{blanks}]+|[{blanks}]+")
        self.before_space = [blank + " " for blank in blanks]
        self.whole: dict[str, object] = {}
        self.behind_space: dict[str, object] = {}

    def _found(self, memo: dict[str, object], units: list[str], lead: str) -> list:
        if len(memo) > self.limit:
            memo.clear()
        found = list(map(memo.get, units))
        if None in found:
            new = list({unit for unit, value in zip(units, found) if value is None})
            memo.update(zip(new, self.compute([lead + unit for unit in new])))
            found = list(map(memo.get, units))
        return found

    def values(self, text: str) -> list:
        """The results for the units of ``text``, in order."""
        if any(pair in text for pair in self.before_space):
            return self._found(self.whole, self.runs.findall(text), "")
        first, *rest = text.split(" ")
        return (self._found(self.whole, [first], "") if first else []) + self._found(self.behind_space, rest, " ")


@lru_cache(maxsize=1)
def _share(context: SparkContext) -> None:
    package = Path(__file__).resolve().parents[1]
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='package-')}/{package.name}", "zip", package.parent,
                                  package.name)
    context.addPyFile(archive)


def share_package() -> None:
    """Send this package to the active session's executors, so that they need no installation."""
    _share(SparkSession.active().sparkContext)


def text_udf(ddl: str, make: Callable[[], Callable[[bytes], tuple]]) -> Callable[..., Column]:
    """A column function from text to ``struct<ddl>``, run in Arrow batches.

    ``make`` runs once per task and returns a function from the UTF-8 bytes of
    one text to a tuple in the order of ``ddl``.  A null text arrives as
    ``b""``.  The function is marked non-deterministic so that a filter on its
    result does not make Spark evaluate it twice.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = make()
        for batch in batches:
            rows = [one(value.as_buffer().to_pybytes() if value.is_valid else b"")
                    for value in batch.cast(pa.binary())]
            yield pa.array([dict(zip(names, row)) for row in rows], type=kind)

    share_package()
    kind = arrow_type(ddl)
    names = [field.name for field in kind]
    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, f"struct<{ddl}>").asNondeterministic()


def arrow_type(ddl: str) -> pa.DataType:
    """The Arrow struct type of ``name: type`` fields written as Spark DDL."""
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import _parse_datatype_string

    return to_arrow_type(_parse_datatype_string(f"struct<{ddl}>"))


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and return it as read back.

    Later steps then start from the files: the work before is done once, and a
    lost executor does not bring it back.
    """
    return Store.for_run(df.sparkSession, job).write("rows", df)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, order: list[Column], into: str, parts: int | None = None) -> DataFrame:
    """``df`` written in ``order``, with ``into`` counting its rows from 0; a column already named so is replaced.

    The rows are sorted in ``parts`` ranges side by side.  How many rows lie
    before a range comes from one row per range.
    """
    part, nth, first = (unused(df, name) for name in ("part", "nth", "first"))
    ranged = df.repartitionByRange(*([parts] if parts else []), *order).sortWithinPartitions(*order)
    in_part = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    rows = written(ranged.withColumns({part: F.spark_partition_id(), nth: in_part}), "numbered")
    before = F.sum("n").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))
    firsts = (rows.groupBy(part).agg(F.count("*").alias("n"))
              .select(part, F.coalesce(before, F.lit(0)).cast("long").alias(first)))
    return rows.join(F.broadcast(firsts), part).select(
        *(c for c in df.columns if c != into), (F.col(first) + F.col(nth)).alias(into))
