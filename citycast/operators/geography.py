"""Countries, cities and continents: run selection, listing joins and lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citycast.schemas import MISSING_COLUMN_CONTINENT, ROUTED_CONTINENTS, UNKNOWN_CODE_CONTINENT


def run_index_fetch(index_pages: DataFrame) -> DataFrame:
    """Each run date's index fetch: the latest by fetched_at, ties to the larger fetch_id.

    An earlier successful fetch of the same day is never used in its place.
    """
    latest = (index_pages.groupBy("run_date")
              .agg(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id")))
    return index_pages.join(latest, ["run_date", "fetch_id"], "left_semi")


def top_countries(countries: DataFrame, n: int | None = 1) -> DataFrame:
    """The first ``n`` countries of each page in page order (all when ``n`` is None).

    Page order is row_pos; the ranking's population figures are not used.
    """
    if n is not None:
        countries = countries.filter(F.col("row_pos") < n)
    return countries.select("run_date", "row_pos", "country_name", "slug")


def join_country_cities(countries: DataFrame, cities: DataFrame) -> DataFrame:
    """Each run's countries with the city rows of that run's pages of their slug.

    Inner join on run date and exact slug: a country without city rows disappears,
    and a slug listed twice doubles its cities.
    """
    c = countries.select("run_date", "slug", "country_name")
    return (c.join(cities, ["run_date", "slug"], "inner")
            .select("run_date", "country_name", "slug", "page_id", "row_pos", "city", "population"))


def join_city_forecasts(city_rows: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Forecast rows attached to listed cities by the exact name asked for, on the same run.

    A name listed twice, or under two countries, gets its forecast rows twice.
    City rows should come from files, whose size tells the engine whether to send
    them to every task or to shuffle both sides on (run, city).
    """
    return forecasts.join(city_rows, ["run_date", "city"], "inner")


def first_continent_by_code(codes: DataFrame) -> DataFrame:
    """Per code, the continent of its first row in file order (which may be null)."""
    return (codes.filter(F.col("cca2").isNotNull())
            .groupBy("cca2")
            .agg(F.min_by("continent", "row_pos").alias("_first_continent"))
            .withColumn("_matched", F.lit(True)))


def lookup_continent(df: DataFrame, codes: DataFrame, key: str = "country",
                     out: str = "continent") -> DataFrame:
    """Add the first-match continent of ``key``; 'unknown' when no lookup row matches.

    Codes compare exactly ('NA' is text, 'na' differs). Each input row gives one
    output row: the lookup is reduced to one row per code before the join.
    """
    dim = first_continent_by_code(codes)
    joined = df.join(dim, df[key] == dim["cca2"], "left")
    value = F.when(F.col("_matched"), F.col("_first_continent")).otherwise(
        F.lit(UNKNOWN_CODE_CONTINENT))
    return joined.withColumn(out, value).drop("cca2", "_first_continent", "_matched")


def join_continent_by_code(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Left join on country = cca2: duplicate codes multiply rows, no match gives nulls."""
    dim = codes.select(F.col("row_pos").alias("lookup_row_pos"), "cca2",
                       F.col("continent").alias("_continent"))
    return (rows.join(dim, rows["country"] == dim["cca2"], "left")
            .drop("cca2").withColumnRenamed("_continent", "continent"))


def join_continent_by_name(city_rows: DataFrame, names: DataFrame) -> DataFrame:
    """Left join on the exact country name: each city row's routing continent.

    Case and trailing spaces matter; a name listed twice doubles its cities.
    """
    dim = names.select(F.col("row_pos").alias("lookup_row_pos"),
                       F.col("country").alias("_lookup_name"),
                       F.col("continent").alias("route_continent"))
    return (city_rows.join(dim, city_rows["country_name"] == dim["_lookup_name"], "left")
            .drop("_lookup_name"))


def filter_continents(rows: DataFrame, continents=ROUTED_CONTINENTS) -> DataFrame:
    """Rows whose routing continent is exactly one of the fetched continents."""
    return rows.filter(F.col("route_continent").isin(*continents))


def project_basic(core: DataFrame) -> DataFrame:
    return core.select("response_id", "entry_pos", "city", "date", "hour", "temperature",
                       "windspeed", "winddirection", "weathercode")


def project_enriched(rows: DataFrame) -> DataFrame:
    return rows.select("city", "date", "hour", "temperature", "windspeed", "winddirection",
                       "weathercode", "country", "continent")


def project_cities(rows: DataFrame) -> DataFrame:
    return rows.select("country_name", "city", "population", "route_continent")


def ensure_column(df: DataFrame, name: str = "continent",
                  default: str = MISSING_COLUMN_CONTINENT) -> DataFrame:
    """Add ``name`` filled with ``default`` only when the column is absent."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(default))


def union_forecasts(frames: list[DataFrame], schema: T.StructType) -> DataFrame:
    """Bag union aligned by column name, in ``schema``'s order and types.

    Columns missing from an input become null; nothing is deduplicated.
    """
    aligned = []
    for df in frames:
        cols = [(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schema.fields]
        aligned.append(df.select(*cols))
    return reduce(lambda a, b: a.unionByName(b), aligned)
