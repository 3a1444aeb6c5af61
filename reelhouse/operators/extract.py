"""Extraction from a table of web pages: list items and table cells of each page's first table.

Pages are rows of a ``(page_id, html)`` DataFrame, so any number of pages
is parsed in parallel. Parsing runs in ``mapInPandas`` (Arrow batches) with
the standard library's HTML parser, because Spark's ``xpath`` rejects
ordinary HTML such as ``<br>``. Splitting and trimming of the extracted
text happen afterwards with built-in Spark functions.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.columns import ANY_SPACE
from reelhouse.functions import html as html_helpers
from reelhouse.functions.html import first_table_cells, first_table_list_items

# The parsing functions travel to the Python workers by value, so executors
# need only pandas and the standard library, not this package installed.
cloudpickle.register_pickle_by_value(html_helpers)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes U+0020)."""
    return F.regexp_replace(c, f"^{ANY_SPACE}+|{ANY_SPACE}+\\z", "")


def _list_items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        page_ids, positions, texts = [], [], []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            for pos, text in enumerate(first_table_list_items(html), start=1):
                page_ids.append(page_id)
                positions.append(pos)
                texts.append(text)
        yield pd.DataFrame({"page_id": pd.Series(page_ids, dtype="int64"),
                            "pos": pd.Series(positions, dtype="int32"),
                            "text": pd.Series(texts, dtype="object")})


def html_list_items(pages: DataFrame) -> DataFrame:
    """(page_id, pos, text): every ``li`` inside each page's first table, 1-based position."""
    return pages.select(F.col("page_id").cast("bigint"), "html").mapInPandas(
        _list_items, "page_id bigint, pos int, text string")


def split_code_label(df: DataFrame, column: str = "text", code: str = "code",
                     label: str = "country") -> DataFrame:
    """Split text at its first U+0020 space into (code, label), then strip both parts.

    Without a space the label is empty; text starting with white space
    gives an empty code.
    """
    parts = F.split(F.col(column), " ", 2)
    return df.withColumns({
        code: strip_unicode(parts[0]),
        label: strip_unicode(F.coalesce(F.get(parts, 1), F.lit(""))),
    }).drop(column)


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        page_ids, rows, names, values = [], [], [], []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            for row, name, value in first_table_cells(html):
                page_ids.append(page_id)
                rows.append(row)
                names.append(name)
                values.append(value)
        yield pd.DataFrame({"page_id": pd.Series(page_ids, dtype="int64"),
                            "row": pd.Series(rows, dtype="int32"),
                            "column_name": pd.Series(names, dtype="object"),
                            "value": pd.Series(values, dtype="object")})


def html_table_cells(pages: DataFrame) -> DataFrame:
    """(page_id, row, column_name, value): body cells of each page's first table.

    Column names flatten multi-row headers (``Set 2`` over ``T`` gives
    ``Set 2_T``); spanning cells repeat their text.
    """
    return pages.select(F.col("page_id").cast("bigint"), "html").mapInPandas(
        _cells, "page_id bigint, row int, column_name string, value string")


def cells_to_rows(cells: DataFrame, names: list[str]) -> DataFrame:
    """Wide form: one row per (page_id, row), one column per name (a pivot with known names)."""
    return (cells.groupBy("page_id", "row")
            .pivot("column_name", names)
            .agg(F.first("value", ignorenulls=True)))
