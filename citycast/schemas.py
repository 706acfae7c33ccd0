"""Declared schemas of forecast documents, stage files and sink tables.

Types are declared once here and never inferred from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six continents the full load fetches forecasts for, as routing values.
ROUTED_CONTINENTS = ("Asia", "Europe", "Africa", "North America", "South America", "Oceania")

# Default continent texts: a code with no lookup row, and a missing column.
UNKNOWN_CODE_CONTINENT = "unknown"
MISSING_COLUMN_CONTINENT = "Unknown"

# Forecast service request: endpoint path and unit system.
FORECAST_PATH = "/data/2.5/forecast"
FORECAST_UNITS = "metric"
CITY_PAGE_PREFIX = "/cities/"

# Entry counts asked of the forecast service by the basic and full loads.
CORE_COUNT = 5
FULL_COUNT = 40

# Class token of the country ranking table on the index page.
RANKING_TABLE_CLASS = "wpr-table"

CORE_COLUMNS = [
    ("response_id", T.LongType()),
    ("entry_pos", T.IntegerType()),
    ("city", T.StringType()),
    ("date", T.StringType()),
    ("hour", T.StringType()),
    ("temperature", T.DoubleType()),
    ("windspeed", T.DoubleType()),
    ("winddirection", T.DoubleType()),
    ("weathercode", T.IntegerType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("country", T.StringType()),
]

FULL_COLUMNS = [
    ("city", T.StringType()),
    ("date", T.StringType()),
    ("hour", T.StringType()),
    ("temperature", T.DoubleType()),
    ("feels_like", T.DoubleType()),
    ("temp_min", T.DoubleType()),
    ("temp_max", T.DoubleType()),
    ("pressure", T.IntegerType()),
    ("sea_level", T.IntegerType()),
    ("grnd_level", T.IntegerType()),
    ("humidity", T.IntegerType()),
    ("weathercode", T.IntegerType()),
    ("weather_main", T.StringType()),
    ("weather_description", T.StringType()),
    ("weather_icon", T.StringType()),
    ("clouds_all", T.IntegerType()),
    ("windspeed", T.DoubleType()),
    ("winddirection", T.IntegerType()),
    ("windgust", T.DoubleType()),
    ("visibility", T.IntegerType()),
    ("pop", T.DoubleType()),
    ("sys_pod", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("country", T.StringType()),
    ("sunrise", T.StringType()),
    ("sunset", T.StringType()),
    ("continent", T.StringType()),
]

BASIC_TABLE = [
    ("city", T.StringType()),
    ("date", T.DateType()),
    ("hour", T.StringType()),
    ("temperature", T.DoubleType()),
    ("windspeed", T.DoubleType()),
    ("winddirection", T.DoubleType()),
    ("weathercode", T.IntegerType()),
]

ENRICHED_TABLE = BASIC_TABLE + [
    ("country", T.StringType()),
    ("continent", T.StringType()),
]

FULL_TABLE = FULL_COLUMNS

# Column order and sink types of each stage file layout.
LAYOUTS = {
    "basic": BASIC_TABLE,
    "enriched": ENRICHED_TABLE,
    "full": FULL_TABLE,
}


def struct(columns) -> T.StructType:
    """A StructType of nullable fields from (name, type) pairs."""
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


def names(columns) -> list[str]:
    return [n for n, _ in columns]


def ddl(columns) -> str:
    """Column list for CREATE TABLE."""
    return ", ".join(f"`{n}` {t.simpleString().upper()}" for n, t in columns)


INDEX_PAGES = struct([
    ("fetch_id", T.LongType()), ("run_date", T.DateType()), ("fetched_at", T.TimestampType()),
    ("status", T.IntegerType()), ("body", T.StringType()), ("error", T.StringType()),
])

CITY_PAGES = struct([
    ("page_id", T.LongType()), ("slug", T.StringType()), ("page_no", T.IntegerType()),
    ("run_date", T.DateType()), ("fetched_at", T.TimestampType()), ("status", T.IntegerType()),
    ("body", T.StringType()), ("error", T.StringType()),
])

FORECAST_RESPONSES = struct([
    ("response_id", T.LongType()), ("city", T.StringType()), ("cnt", T.IntegerType()),
    ("run_date", T.DateType()), ("fetched_at", T.TimestampType()), ("landed_at", T.TimestampType()),
    ("status", T.IntegerType()), ("body", T.StringType()), ("error", T.StringType()),
])
