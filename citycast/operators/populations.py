"""City populations over time, from listings that every run fetches anew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def readable_population(text: Column) -> Column:
    """A listed population such as '1,204,000' as BIGINT; null unless it is a whole number above 0."""
    number = F.replace(text, F.lit(","), F.lit("")).try_cast("bigint")
    return F.when(text.rlike("^[0-9,]+\\z") & (number > 0), number)


def population_history(cities: DataFrame) -> DataFrame:
    """Periods in which a city's population stayed the same, from its rows (slug, city, run_date, population).

    The largest readable population of a run counts. Runs without one neither begin nor
    end a period. ``valid_to`` is the next period's ``valid_from``, null for the last.
    """
    listed = (cities.select("slug", "city", "run_date", readable_population(F.col("population")).alias("population"))
              .filter(F.col("population").isNotNull())
              .groupBy("slug", "city", "run_date").agg(F.max("population").alias("population")))
    in_order = Window.partitionBy("slug", "city").orderBy("run_date")
    changes = listed.withColumn("before", F.lag("population").over(in_order)).filter(
        F.col("before").isNull() | (F.col("before") != F.col("population")))
    return changes.select("slug", "city", F.col("run_date").alias("valid_from"),
                          F.lead("run_date").over(in_order).alias("valid_to"), "population")
