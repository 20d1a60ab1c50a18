"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

# Items that running_sums adds up before it appends to the outer array.
SUM_CHUNK = 256


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` uses it.

    A plain column expression inside a lambda would be evaluated again for
    every element that the lambda visits.
    """
    return F.transform(F.array(value), body)[0]


def spare_prefix(df: DataFrame) -> str:
    """A prefix that no column name of ``df`` starts with, for columns an operator needs in between."""
    prefix = "_"
    while any(c.startswith(prefix) for c in df.columns):
        prefix += "_"
    return prefix


def columns_without(df: DataFrame, *added: str) -> list[str]:
    """Names of ``df``'s columns, except those that an operator's own result columns replace."""
    taken = {c.lower() for c in added}
    return [c for c in df.columns if c.lower() not in taken]


def whole_text(text: Column) -> Column:
    """``text`` with NULL read as empty."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for NULL."""
    return F.regexp_count(whole_text(text), F.lit(WORD)).cast("bigint")


def running_sums(lengths: Column) -> Column:
    """For each item of an ``array<bigint>``, the sum of the items before it.

    Works through chunks, as appending item by item to one array would copy
    the array once for every item.
    """
    none = F.array().cast("array<bigint>")

    def within(chunk: Column, base: Column) -> Column:
        return F.aggregate(
            chunk,
            F.struct(base.alias("sum"), none.alias("out")),
            lambda s, x: F.struct((s["sum"] + x).alias("sum"), F.array_append(s["out"], s["sum"]).alias("out")),
        )

    def add_chunk(state: Column, chunk: Column) -> Column:
        return bind(
            within(chunk, state["sum"]),
            lambda done: F.struct(done["sum"].alias("sum"), F.array_append(state["parts"], done["out"]).alias("parts")),
        )

    def chunked(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(SUM_CHUNK))
        chunks = F.transform(starts, lambda start: F.slice(items, start, F.lit(SUM_CHUNK)))
        start = F.struct(F.lit(0).cast("bigint").alias("sum"), F.array().cast("array<array<bigint>>").alias("parts"))
        return F.flatten(F.aggregate(chunks, start, add_chunk)["parts"])

    return bind(lengths, chunked)
