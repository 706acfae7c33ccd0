"""Forecast facts and their city dimension, for tools that join over one number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citycast.operators.weather import SLOT, current_cities, newest_per
from citycast.schemas import FULL_COLUMNS
from citycast.session import stored
from citycast.sinks.tables import append_by_name

CITY_DIMENSION = [("city_key", T.LongType()), ("city", T.StringType()), ("country", T.StringType()),
                  ("continent", T.StringType()), ("latitude", T.DoubleType()), ("longitude", T.DoubleType()),
                  ("population", T.LongType()), ("n_facts", T.LongType())]
FORECAST_FACTS = [("city_key", T.LongType()), ("response_id", T.LongType()), ("fetched_at", T.TimestampType()),
                  *[c for c in FULL_COLUMNS if c[0] not in ("city", "country", "continent")]]


class BrokenStar(ValueError):
    """Some facts do not find exactly one city, their own."""


def build_star(rows: DataFrame, history: DataFrame, country_stats: DataFrame, dimension: str, facts: str) -> None:
    """Fill the empty tables ``dimension`` and ``facts`` from all forecast ``rows``.

    The newest forecast of every slot is a fact. Cities of one name in two countries are two
    cities, and those without a country are others again. Population is the newest of
    ``history`` for the city in its own country. Cities are numbered as they are written, and
    facts take the numbers from the written table, so a repeated task cannot change them.
    """
    spark = rows.sparkSession
    values = [c for c, _ in FULL_COLUMNS if c not in SLOT]
    newest = stored(newest_per(rows, SLOT, ["response_id", "fetched_at", *values]))
    people = current_cities(history, country_stats).groupBy("city", "country").agg(F.max("population").alias("population"))
    cities = (newest.groupBy("city", "country")
              .agg(F.max("continent").alias("continent"), F.count(F.lit(1)).alias("n_facts"),
                   F.max_by(F.struct("latitude", "longitude"), F.struct("fetched_at", "response_id")).alias("place"))
              .select("*", "place.*").join(people, ["city", "country"], "left"))
    append_by_name(cities.withColumn("city_key", F.monotonically_increasing_id()), dimension)
    known = spark.table(dimension).select("city_key", F.col("city").alias("_city"), F.col("country").alias("_country"))
    own = F.col("city").eqNullSafe(F.col("_city")) & F.col("country").eqNullSafe(F.col("_country"))
    append_by_name(newest.join(known, own, "left"), facts)
    check_star(spark.table(dimension), spark.table(facts))


def check_star(dimension: DataFrame, facts: DataFrame) -> None:
    """Fail unless every city has a number of its own and exactly as many facts as it counts."""
    found = facts.groupBy("city_key").agg(F.count(F.lit(1)).alias("found"))
    cities = dimension.groupBy("city_key").agg(F.count(F.lit(1)).alias("cities"), F.sum("n_facts").alias("n_facts"))
    wrong = (cities.join(found, "city_key", "full")
             .filter(~(F.col("cities").eqNullSafe(1) & F.col("found").eqNullSafe(F.col("n_facts")))))
    if not wrong.isEmpty():
        raise BrokenStar(f"facts and cities do not match, as in {wrong.first()}")
