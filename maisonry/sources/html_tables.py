"""Extract table rows from HTML pages. Real pages are not well-formed, so Spark's XML functions cannot parse them."""

import html
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maisonry.functions.text import WHITESPACE

# A table is classified as a rate table if its text contains one of these loan terms.
RATE_TABLE_MARKERS = ("15 ans", "20 ans", "25 ans")

# Matches a comment, a script or style element with its content, a tag, or a declaration or truncated tag.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?[a-z][^\s/>]*+)(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+>
           | [a-z!?/][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ROW_END_TAGS = frozenset(
    ("/tr", "thead", "/thead", "tbody", "/tbody", "tfoot", "/tfoot")
)
_ROWS_SCHEMA = "array<struct<table_no: int, row_no: int, cells: array<string>, is_rate_table: boolean>>"
_ARROW_ROW_FIELDS = {
    "table_no": pa.int32(),
    "row_no": pa.int32(),
    "cells": pa.list_(pa.string()),
    "is_rate_table": pa.bool_(),
}


@dataclass
class _HtmlTable:
    """Parser state for one table. A row is a list of cells, and a cell is a list of text fragments."""

    text: list[str] = field(default_factory=list)
    rows: list[list[list[str]]] = field(default_factory=list)
    open_row: list[list[str]] | None = None
    open_cell: list[str] | None = None


def table_rows(pages: DataFrame) -> DataFrame:
    """Explode each page's ``html`` into one row per table and descendant ``tr``, at any nesting depth.

    Rows have ``table_no``, ``row_no``, ``cells`` and ``is_rate_table``. Pages without a table are filtered out
    in the JVM, before the Python UDF.
    """

    @F.arrow_udf(_ROWS_SCHEMA)
    def parse_rows_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_page_rows(text) for text in texts.to_pylist()],
            pa.list_(pa.struct(_ARROW_ROW_FIELDS)),
        )

    passthrough_cols = [name for name in pages.columns if name != "html"]
    return pages.filter(F.col("html").rlike("(?i)<table")).select(
        *passthrough_cols, F.inline(parse_rows_udf("html"))
    )


def html_table_rows(pages: DataFrame) -> DataFrame:
    """Extract table rows from landed pages, deduplicating redelivered pages.

    Deduplication runs after parsing so that only the extracted rows, a small part of each page, are shuffled.
    """
    return table_rows(pages.select("page_id", "html")).distinct()


def _parse_page_rows(page: str) -> list[tuple[int, int, list[str], bool]]:
    rows = []
    for table_no, table in enumerate(_parse_tables(page), 1):
        text = "".join(table.text)
        has_rates = any(marker in text for marker in RATE_TABLE_MARKERS)
        rows += [
            (table_no, row_no, ["".join(cell) for cell in row], has_rates)
            for row_no, row in enumerate(table.rows, 1)
        ]
    return rows


def _parse_tables(page: str) -> list[_HtmlTable]:
    """Parse all tables in a page. A nested table's rows, cells and text are also added to its enclosing tables."""
    tables, table_stack = [], []
    tokens = _MARKUP_PATTERN.split(page)
    for tag, text in zip(tokens[2::3], tokens[3::3]):
        tag = tag and tag.lower()
        if tag == "table":
            tables.append(_HtmlTable())
            table_stack.append(tables[-1])
        elif not table_stack:
            continue
        elif tag == "/table":
            table_stack.pop()
        elif tag in ("td", "th"):
            cell = table_stack[-1].open_cell = []
            for table in table_stack:
                if table.open_row is not None:
                    table.open_row.append(cell)
        elif tag in ("/td", "/th"):
            table_stack[-1].open_cell = None
        elif tag == "tr":
            row = table_stack[-1].open_row = []
            table_stack[-1].open_cell = None
            for table in table_stack:
                table.rows.append(row)
        elif tag in _ROW_END_TAGS and table_stack[-1].open_row is not None:
            table_stack[-1].open_row = table_stack[-1].open_cell = None
        if text:
            text = html.unescape(text)
            for table in table_stack:
                table.text.append(text)
                if table.open_cell is not None:
                    table.open_cell.append(text.strip(WHITESPACE))
    return tables
