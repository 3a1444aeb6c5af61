"""Remove people from any table: rows with their key, and their key in comma lists inside other columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERSON_KEY = "nconst"
#: Columns that list people as text, keys separated by commas.
PERSON_LISTS = ("directors", "writers")


def holds_people(rows: DataFrame) -> bool:
    return any(c in rows.columns for c in (PERSON_KEY, *PERSON_LISTS))


def _items(column: str) -> Column:
    return F.split(column, ",", -1)


def _with_listed(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """``rows`` with ``_listed``: which requested people their lists name, or NULL.

    Rows find their people by a hash of their lists. Should two rows share it, each also gets the other's people,
    who are all to be erased anyway.
    """
    lists = [c for c in PERSON_LISTS if c in rows.columns]
    rows = rows.withColumn("_lists", F.xxhash64(*lists))
    named = reduce(DataFrame.union, [rows.select("_lists", F.explode(_items(c)).alias(PERSON_KEY)) for c in lists])
    listed = named.join(requests, PERSON_KEY, "left_semi").groupBy("_lists").agg(F.collect_set(PERSON_KEY).alias("_listed"))
    return rows.join(listed, "_lists", "left").drop("_lists")


def without_people(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """``rows`` without the people in ``requests`` (column ``nconst``), compared exactly.

    Rows with their key go. Rows that list them stay, and the other items keep their order; a list left without items
    becomes NULL.
    """
    columns = rows.columns
    if PERSON_KEY in columns:
        rows = rows.join(requests, PERSON_KEY, "left_anti")
    lists = [c for c in PERSON_LISTS if c in columns]
    if lists:
        rows = _with_listed(rows, requests)
        for c in lists:
            left = F.filter(_items(c), lambda item: ~F.array_contains("_listed", item))
            rows = rows.withColumn(c, F.when(F.col("_listed").isNull(), F.col(c)).when(F.size(left) > 0, F.array_join(left, ",")))
    return rows.select(*columns)


def count_traces(rows: DataFrame, requests: DataFrame) -> int:
    """Rows that hold one of ``requests`` as their key or in a list."""
    found = 0
    if PERSON_KEY in rows.columns:
        found += rows.join(requests, PERSON_KEY, "left_semi").count()
    lists = [c for c in PERSON_LISTS if c in rows.columns]
    if lists:
        named = [F.coalesce(F.arrays_overlap(_items(c), "_listed"), F.lit(False)) for c in lists]
        found += _with_listed(rows, requests).where(reduce(Column.__or__, named)).count()
    return found
