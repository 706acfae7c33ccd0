"""Reports from forecast rows that overlapping runs repeat: newest forecasts, days, spells, countries, revisions.

Rows that forecast the same hour of a city share (city, country, date, hour), compared
exactly, with a null country as a value of its own. The newest of them is the one from
the latest fetch, then the larger response_id, then the smaller entry_pos.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citycast.functions.text import slugify

SLOT = ["city", "country", "date", "hour"]

#: Seconds that a forecast holds for, which is also the time between two of them.
SLOT_SECONDS = 3 * 3600


def newest_per(rows: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """``values`` of the newest forecast of every ``key``; older ones are dropped before the shuffle."""
    order = F.struct("fetched_at", "response_id", -F.col("entry_pos"))
    return rows.groupBy(*key).agg(F.max_by(F.struct(*values), order).alias("newest")).select(*key, "newest.*")


def newest_forecasts(rows: DataFrame, values: list[str]) -> DataFrame:
    """``values`` of the newest forecast of every slot with a date."""
    return newest_per(rows.filter(F.col("date").isNotNull()), SLOT, values)


def daily_city_weather(rows: DataFrame) -> DataFrame:
    """One row per city, country and date from the newest forecast of each hour.

    The weather named most often wins, the first in code point order of equals. Rows are
    counted by weather first, so no day's values are collected.
    """
    slots = newest_forecasts(rows, ["continent", "temp_min", "temp_max", "temperature", "windgust", "pop", "weather_main"])
    day = ["city", "country", "date"]
    by_weather = slots.groupBy(*day, "weather_main").agg(
        F.max("continent").alias("continent"), F.count(F.lit(1)).alias("n"), F.min("temp_min").alias("temp_min"),
        F.max("temp_max").alias("temp_max"), F.sum("temperature").alias("total"), F.count("temperature").alias("known"),
        F.max("windgust").alias("windgust"), F.max("pop").alias("pop"))
    rank = F.when(F.col("weather_main").isNotNull(), F.struct(-F.col("n"), F.col("weather_main")))
    return by_weather.groupBy(*day).agg(
        F.max("continent").alias("continent"), F.sum("n").alias("n_slots"), F.min("temp_min").alias("temp_min"),
        F.max("temp_max").alias("temp_max"), F.try_divide(F.sum("total"), F.sum("known")).alias("temperature"),
        F.max("windgust").alias("windgust"), F.max("pop").alias("pop"), F.min_by("weather_main", rank).alias("weather_main"))


def _slot_seconds() -> Column:
    """Epoch seconds of a row's date and hour, which are UTC texts."""
    clock = F.split("hour", ":").cast("array<int>")
    day = F.unix_date(F.col("date").cast("date")).cast("bigint")
    return day * 86400 + clock[0] * 3600 + clock[1] * 60 + clock[2]


def weather_spells(rows: DataFrame) -> DataFrame:
    """Unbroken spells of the same weather in each city's newest forecasts.

    A gap of more than three hours, other weather and unknown weather end a spell. A city has
    one row an hour at most, however often it was forecast, so the window over its whole time
    stays small for any city. Times no TIMESTAMP can hold are null.
    """
    slots = newest_forecasts(rows, ["weather_main", "temp_min", "temp_max"]).withColumn("at", _slot_seconds())
    city = ["city", "country"]
    in_time = Window.partitionBy(*city).orderBy("at")
    goes_on = ((F.col("weather_main") == F.lag("weather_main").over(in_time))
               & (F.col("at") - F.lag("at").over(in_time) <= SLOT_SECONDS))
    spells = (slots.withColumn("begins", F.when(goes_on, 0).otherwise(1))
              .withColumn("spell", F.sum("begins").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .filter(F.col("weather_main").isNotNull()))
    moment = lambda seconds: F.timestamp_micros(F.try_multiply(seconds, F.lit(1_000_000)))
    return (spells.groupBy(*city, "spell", "weather_main")
            .agg(moment(F.min("at")).alias("starts_at"), moment(F.max("at") + SLOT_SECONDS).alias("ends_at"),
                 F.count(F.lit(1)).alias("n_slots"), F.min("temp_min").alias("temp_min"), F.max("temp_max").alias("temp_max"))
            .select(*city, "weather_main", "starts_at", "ends_at", "n_slots", "temp_min", "temp_max"))


def forecast_revisions(rows: DataFrame) -> DataFrame:
    """How much earlier forecasts differ from the newest one of the same hour, by country and days ahead.

    The newest forecast comes first in its slot and is carried along to the others, so all
    copies are compared in one shuffle without a join.
    """
    newest_first = Window.partitionBy(*SLOT).orderBy(F.desc("fetched_at"), F.desc("response_id"), "entry_pos")
    so_far = newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    copies = (rows.filter(F.col("date").isNotNull())
              .select(*SLOT, "run_date", "fetched_at", "response_id", "entry_pos", "temperature", "weathercode")
              .select("country", F.datediff(F.col("date").cast("date"), "run_date").alias("lead_days"),
                      F.row_number().over(newest_first).alias("place"),
                      F.abs(F.col("temperature") - F.first("temperature").over(so_far)).alias("change"),
                      (F.col("weathercode") == F.first("weathercode").over(so_far)).alias("same")))
    return (copies.filter("place > 1").groupBy("country", "lead_days")
            .agg(F.count(F.lit(1)).alias("n_forecasts"), F.avg("change").alias("mean_abs_change"),
                 F.max("change").alias("max_abs_change"), F.count_if("same").alias("n_same_condition")))


def country_codes(country_stats: DataFrame) -> DataFrame:
    """The code of each country page's slug; of countries with one slug, that with the smallest place."""
    return (country_stats.groupBy(slugify(F.col("country")).alias("slug"))
            .agg(F.min_by("cca2", "place").alias("country")))


def current_cities(history: DataFrame, country_stats: DataFrame) -> DataFrame:
    """Slug, country code, city and population of every city's open period; slugs without a code are dropped."""
    return (history.filter(F.col("valid_to").isNull()).join(country_codes(country_stats), "slug")
            .select("slug", "country", "city", "population"))


def country_daily_weather(history: DataFrame, days: DataFrame, country_stats: DataFrame) -> DataFrame:
    """Daily weather per country, its cities weighted by their current populations.

    ``history`` is a :func:`~citycast.operators.populations.population_history` and ``days`` a
    :func:`daily_city_weather`. A city counts only with forecasts for its own country's code.
    """
    cities = current_cities(history, country_stats)
    known = days.filter(F.col("temperature").isNotNull()).select("city", "country", "date", "temperature", "temp_min", "temp_max")
    return (known.join(cities, ["city", "country"]).groupBy("slug", "date", "country")
            .agg(F.count(F.lit(1)).alias("n_cities"), F.try_sum("population").alias("population"),
                 (F.sum(F.col("temperature") * F.col("population")) / F.sum(F.col("population").cast("double"))).alias("temperature"),
                 F.min("temp_min").alias("temp_min"), F.max("temp_max").alias("temp_max")))
