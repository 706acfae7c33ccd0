"""Extraction of listing tables from stored HTML pages.

Each page is parsed on the executors with the standard library tokenizer, in
Arrow batches. The parser reports one outcome per page and, for a usable
page, the raw text of the first header cell and first data cell of every row
of the chosen table's first ``tbody``. Whitespace cleanup, slugs and error
policies are applied afterwards as Spark expressions.
"""

from __future__ import annotations

import sys
from functools import partial
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citycast.functions.text import slugify, strip_text
from citycast.operators.copies import each_once
from citycast.schemas import RANKING_TABLE_CLASS

# Executors receive the parser by value, so they need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Page outcomes. Only OK pages give rows.
OK = "ok"
FETCH_FAILED = "fetch_failed"
NO_TABLE = "no_table"
NO_TBODY = "no_tbody"
BAD_ROW = "bad_row"
EMPTY = "empty"


class _TableRows(HTMLParser):
    """Collects (first th text, first td text) per row of the chosen table's first tbody.

    Text is every descendant text node of the cell joined in order, with
    character references decoded; ``<br>`` and other void tags add nothing.
    """

    def __init__(self, table_class: str | None):
        super().__init__(convert_charrefs=True)
        self.table_class = table_class
        self.depth = 0
        self.target = None
        self.finished = False
        self.tbody = 0  # 0: none seen, 1: inside the first tbody, 2: first tbody closed
        self.rows: list[list] = []
        self.row = None
        self.cell = None

    def _matches(self, attrs) -> bool:
        if self.table_class is None:
            return True
        for name, value in attrs:
            if name == "class" and value and self.table_class in value.split():
                return True
        return False

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            kind, parts = self.cell
            slot = 0 if kind == "th" else 1
            if self.row[slot] is None:
                self.row[slot] = "".join(parts)
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None:
            self.rows.append(self.row)
        self.row = None

    def handle_starttag(self, tag, attrs):
        if self.finished:
            return
        if tag == "table":
            self.depth += 1
            if self.target is None and self._matches(attrs):
                self.target = self.depth
            return
        if self.target is None or self.depth != self.target:
            return
        if tag == "tbody":
            if self.tbody == 0:
                self.tbody = 1
        elif self.tbody != 1:
            return
        elif tag == "tr":
            self._close_row()
            self.row = [None, None]
        elif tag in ("th", "td"):
            self._close_cell()
            if self.row is not None:
                self.cell = (tag, [])

    def handle_endtag(self, tag):
        if self.finished:
            return
        if tag == "table":
            if self.target is not None and self.depth == self.target:
                self._close_row()
                self.finished = True
            self.depth = max(self.depth - 1, 0)
            return
        if self.target is None or self.depth != self.target or self.tbody != 1:
            return
        if tag == "tbody":
            self._close_row()
            self.tbody = 2
        elif tag == "tr":
            self._close_row()
        elif tag in ("th", "td"):
            self._close_cell()

    def handle_data(self, data):
        if self.cell is not None and not self.finished:
            self.cell[1].append(data)


def parse_listing(body: str | None, table_class: str | None, need_th: bool, need_td: bool):
    """Outcome and rows of one page: the first table (with the class token, if given)."""
    parser = _TableRows(table_class)
    parser.feed(body or "")
    parser.close()
    if parser.target is None:
        return NO_TABLE, []
    parser._close_row()
    if parser.tbody == 0:
        return NO_TBODY, []
    for th, td in parser.rows:
        if (need_th and th is None) or (need_td and td is None):
            return BAD_ROW, []
    if not parser.rows:
        return EMPTY, []
    return OK, parser.rows


def _parse_batches(batches, keys, table_class, need_th, need_td):
    for pdf in batches:
        out = {k: [] for k in keys}
        out.update(outcome=[], row_pos=[], th=[], td=[])
        key_values = [pdf[k].tolist() for k in keys]
        for i, body in enumerate(pdf["body"].tolist()):
            outcome, rows = parse_listing(body, table_class, need_th, need_td)
            emitted = rows if rows else [None]
            for pos, row in enumerate(emitted):
                for k, values in zip(keys, key_values):
                    out[k].append(values[i])
                out["outcome"].append(outcome)
                out["row_pos"].append(pos if row is not None else None)
                out["th"].append(row[0] if row is not None else None)
                out["td"].append(row[1] if row is not None else None)
        yield pd.DataFrame(out)


def parse_pages(pages: DataFrame, keys: list[str], table_class: str | None,
                need_th: bool, need_td: bool) -> DataFrame:
    """One row per table row of each page, or one row with a null row_pos for a page without rows.

    Columns: the key columns, outcome, row_pos, th and td (raw cell text, null when the
    row has no such cell). Pages whose status is not 200 are reported as fetch_failed
    without being parsed.
    """
    key_fields = [pages.schema[k] for k in keys]
    schema = T.StructType(key_fields + [
        T.StructField("outcome", T.StringType()),
        T.StructField("row_pos", T.IntegerType()),
        T.StructField("th", T.StringType()),
        T.StructField("td", T.StringType()),
    ])
    served = pages.filter(F.col("status") == 200).select(*keys, "body")
    parsed = served.mapInPandas(
        partial(_parse_batches, keys=keys, table_class=table_class,
                need_th=need_th, need_td=need_td),
        schema)
    failed = (pages.filter(F.col("status").isNull() | (F.col("status") != 200))
              .select(*keys, F.lit(FETCH_FAILED).alias("outcome"),
                      F.lit(None).cast("int").alias("row_pos"),
                      F.lit(None).cast("string").alias("th"),
                      F.lit(None).cast("string").alias("td")))
    return parsed.unionByName(failed)


def _enforce(parsed: DataFrame, fatal: tuple[str, ...], what: str, key: str) -> DataFrame:
    """Keep rows of usable pages; fail the job on the first page with a fatal outcome."""
    bad = F.col("outcome").isin(*fatal)
    message = F.concat(F.lit(f"unparseable {what} page {key}="), F.col(key).cast("string"),
                       F.lit(": "), F.col("outcome"))
    return parsed.filter(F.when(bad, F.raise_error(message)).otherwise(F.col("outcome") == OK))


def parse_index_pages(index_pages: DataFrame, table_class: str = RANKING_TABLE_CLASS) -> DataFrame:
    """Outcome and raw rows of each index page's ranking table."""
    return parse_pages(index_pages, ["fetch_id", "run_date"], table_class,
                       need_th=False, need_td=True)


def extract_countries(index_pages: DataFrame, table_class: str = RANKING_TABLE_CLASS) -> DataFrame:
    """Ordered country names and slugs from each successful index page.

    The table is the first whose class has the ranking token; rows are those of
    its first tbody, the name is the first data cell's text. A page without that
    table gives no rows; a table without tbody, or a row without a data cell,
    fails the job.
    """
    parsed = _enforce(parse_index_pages(index_pages, table_class), (NO_TBODY, BAD_ROW), "index",
                      "fetch_id")
    name = strip_text(F.col("td"))
    return parsed.select("fetch_id", "run_date", "row_pos",
                         name.alias("country_name"), slugify(name).alias("slug"))


def parse_city_pages(city_pages: DataFrame) -> DataFrame:
    """Outcome and raw rows of each city page's first table, each page_id once."""
    pages = each_once(city_pages.select("page_id", "slug", "page_no", "run_date", "status", "body"), "page_id")
    return parse_pages(pages, ["page_id", "slug", "page_no", "run_date"], None,
                       need_th=True, need_td=True)


def extract_cities(city_pages: DataFrame, on_error: str = "skip") -> DataFrame:
    """Ordered city names and population text from each successful city page.

    The table is the page's first; per row of its first tbody the city is the
    first header cell and the population the first data cell. A page whose
    table lacks a tbody, or has a row without both cells, gives no rows under
    ``on_error='skip'`` and fails the job under ``'fail'``.
    """
    if on_error not in ("skip", "fail"):
        raise ValueError("on_error must be 'skip' or 'fail'")
    parsed = parse_city_pages(city_pages)
    if on_error == "fail":
        parsed = _enforce(parsed, (NO_TBODY, BAD_ROW), "city", "page_id")
    else:
        parsed = parsed.filter(F.col("outcome") == OK)
    return parsed.select("page_id", "slug", "page_no", "run_date", "row_pos",
                         strip_text(F.col("th")).alias("city"),
                         strip_text(F.col("td")).alias("population"))
