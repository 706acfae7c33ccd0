"""Quarantines and data-quality reports of the daily load.

Each report names what a load silently drops or multiplies, so that lookup
gaps, failed fetches and repeated loads can be seen and fixed. All are
aggregations or anti-joins with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citycast.operators.geography import ROUTED_CONTINENTS, run_index_fetch
from citycast.sources import html


def failed_runs(index_pages: DataFrame) -> DataFrame:
    """Runs whose index fetch failed (fetch_failed) or lacks the ranking table (no_table)."""
    chosen = run_index_fetch(index_pages)
    outcomes = (html.parse_index_pages(chosen)
                .filter(F.col("outcome").isin(html.FETCH_FAILED, html.NO_TABLE))
                .select("fetch_id", "outcome").distinct())
    return (chosen.join(outcomes, "fetch_id")
            .select("run_date", "fetch_id", "status", F.col("outcome").alias("reason")))


def skipped_city_pages(city_pages: DataFrame) -> DataFrame:
    """City page fetches that give no rows under the skip policy, with the reason."""
    parsed = html.parse_city_pages(city_pages)
    return (parsed.filter(F.col("outcome") != html.OK)
            .select("page_id", "slug", "page_no", "run_date", F.col("outcome").alias("reason")))


def countries_without_cities(countries: DataFrame, cities: DataFrame) -> DataFrame:
    """Listed countries that no city row of the same run and exact slug matches."""
    return (countries.join(cities.select("run_date", "slug"), ["run_date", "slug"], "left_anti")
            .select("run_date", "row_pos", "country_name", "slug"))


def cities_without_forecast(city_rows: DataFrame, forecasts: DataFrame,
                            responses: DataFrame) -> DataFrame:
    """Listed (run, city) pairs with no forecast row, with stored and served response counts."""
    listed = city_rows.select("run_date", "city").distinct()
    missing = listed.join(forecasts.select("run_date", "city"), ["run_date", "city"], "left_anti")
    counts = (responses.groupBy("run_date", "city")
              .agg(F.countDistinct("response_id").alias("n_responses"),
                   F.countDistinct(F.when(F.col("status") == 200, F.col("response_id")))
                   .alias("n_served")))
    return (missing.join(counts, ["run_date", "city"], "left")
            .select("run_date", "city",
                    F.coalesce("n_responses", F.lit(0)).cast("bigint").alias("n_responses"),
                    F.coalesce("n_served", F.lit(0)).cast("bigint").alias("n_served")))


def unrouted_cities(routed: DataFrame, continents=ROUTED_CONTINENTS) -> DataFrame:
    """City rows the continent routing drops, counted by country and raw routing value."""
    dropped = routed.filter(~F.coalesce(F.col("route_continent").isin(*continents), F.lit(False)))
    return (dropped.groupBy("run_date", "country_name", "route_continent")
            .agg(F.count(F.lit(1)).alias("n_city_rows")))


def route_continent_mismatch(rows: DataFrame) -> DataFrame:
    """Loaded rows whose looked-up continent differs from the routing continent."""
    differs = ~F.col("continent").eqNullSafe(F.col("route_continent"))
    return (rows.filter(differs)
            .groupBy("run_date", "country_name", "city", "response_id", "route_continent",
                     "continent")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def _conflicts(df: DataFrame, lookup: str, key: str) -> DataFrame:
    return (df.filter(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("key"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("continent").alias("n_continents"),
                 F.min_by("continent", "row_pos").alias("first_continent"))
            .filter(F.col("n_rows") > 1)
            .select(F.lit(lookup).alias("lookup"), "key", "n_rows", "n_continents",
                    "first_continent"))


def lookup_key_conflicts(codes: DataFrame, names: DataFrame) -> DataFrame:
    """Keys listed more than once in either continent lookup."""
    return _conflicts(codes, "code", "cca2").unionByName(_conflicts(names, "name", "country"))


def unmatched_country_codes(parsed: DataFrame, codes: DataFrame) -> DataFrame:
    """Country codes sent in documents that no lookup row matches; null is one value."""
    known = codes.select(F.col("cca2").alias("country")).filter(F.col("country").isNotNull())
    unmatched = parsed.join(known.distinct(), "country", "left_anti")
    return unmatched.groupBy("country").agg(F.countDistinct("response_id").alias("n_responses"))


def city_name_collisions(city_rows: DataFrame) -> DataFrame:
    """City names listed under more than one country on the same run."""
    return (city_rows.groupBy("run_date", "city")
            .agg(F.countDistinct("country_name").alias("n_countries"),
                 F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_countries") > 1))


def duplicate_forecast_keys(rows: DataFrame) -> DataFrame:
    """Forecast slots (city, country, date, hour) present more than once."""
    return (rows.groupBy("city", "country", "date", "hour")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("response_id").alias("n_responses"),
                 F.countDistinct("run_date").alias("n_runs"))
            .filter(F.col("n_rows") > 1))


def forecast_coverage(countries: DataFrame, city_rows: DataFrame, responses: DataFrame,
                      forecasts: DataFrame) -> DataFrame:
    """Per run: countries listed, city rows and names, names served, names with forecast rows.

    Each measure is aggregated per run before the runs are joined, so no city's
    rows are ever gathered together.
    """
    listed = city_rows.select("run_date", "city").distinct()
    served = (responses.filter(F.col("status") == 200).select("run_date", "city").distinct()
              .join(listed, ["run_date", "city"], "left_semi"))
    flattened = forecasts.select("run_date", "city").distinct()
    per_run = [
        countries.groupBy("run_date").agg(F.count(F.lit(1)).alias("n_countries")),
        city_rows.groupBy("run_date").agg(F.count(F.lit(1)).alias("n_city_rows")),
        listed.groupBy("run_date").agg(F.count(F.lit(1)).alias("n_cities")),
        served.groupBy("run_date").agg(F.count(F.lit(1)).alias("n_served_cities")),
        flattened.join(listed, ["run_date", "city"], "left_semi")
        .groupBy("run_date").agg(F.count(F.lit(1)).alias("n_forecast_cities")),
    ]
    out = per_run[0]
    for part in per_run[1:]:
        out = out.join(part, "run_date", "left")
    counts = ["n_countries", "n_city_rows", "n_cities", "n_served_cities", "n_forecast_cities"]
    return out.select("run_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                    for c in counts])


def continent_routes(routed: DataFrame, rows: DataFrame) -> DataFrame:
    """Per run and routing continent: city rows routed, distinct cities, forecast rows produced."""
    cities = (routed.groupBy("run_date", "route_continent")
              .agg(F.count(F.lit(1)).alias("n_city_rows"),
                   F.countDistinct("city").alias("n_cities")))
    produced = (rows.groupBy("run_date", "route_continent")
                .agg(F.count(F.lit(1)).alias("n_forecast_rows")))
    return (cities.join(produced, ["run_date", "route_continent"], "left")
            .select("run_date", "route_continent", "n_city_rows", "n_cities",
                    F.coalesce("n_forecast_rows", F.lit(0)).cast("bigint").alias("n_forecast_rows")))


def late_landings(responses: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per run: responses stored, those that landed more than ``late_after_hours``
    after they were fetched, and the longest fetch-to-landing delay in hours.

    A late response misses the daily load of its run and reaches the table only
    through the incremental append.
    """
    delay_h = (F.col("landed_at").cast("long") - F.col("fetched_at").cast("long")) / 3600.0
    rows = responses.select("response_id", "run_date", "fetched_at", "landed_at").distinct()
    return (rows.groupBy("run_date")
            .agg(F.count(F.lit(1)).alias("n_responses"),
                 F.count(F.when(delay_h > late_after_hours, 1)).alias("n_late"),
                 F.max(delay_h).alias("max_delay_hours")))
