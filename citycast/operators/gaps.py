"""Holes of the daily runs: listed cities without forecasts, filled from earlier runs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citycast.operators.weather import newest_per
from citycast.schemas import FULL_COLUMNS, names
from citycast.session import stored


class Filled(NamedTuple):
    """Rows that fill holes, and the (run_date, city) pairs that no earlier forecast fills."""

    rows: DataFrame
    still_open: DataFrame


def fill_missing_forecasts(listed: DataFrame, forecasts: DataFrame) -> Filled:
    """Give listed cities without forecasts on a run the newest earlier ones for its day and later.

    ``listed`` has run_date and city, and ``forecasts`` the full columns with response_id,
    entry_pos, run_date and fetched_at. Rows without a date fill nothing. The holes of a city
    are at most one a day and travel as one list, so a city with very many forecasts meets a
    single row, and only forecasts that fill a hole are grouped.
    """
    forecasts = stored(forecasts)
    served = forecasts.select("run_date", "city").distinct()
    holes = stored(listed.select("run_date", "city").distinct().join(served, ["run_date", "city"], "left_anti"))
    per_city = holes.groupBy("city").agg(F.collect_set("run_date").alias("holes"))
    fits = lambda hole: (hole > F.col("source_run_date")) & (hole <= F.col("date").cast("date"))
    candidates = (forecasts.withColumnRenamed("run_date", "source_run_date").join(per_city, "city")
                  .select("*", F.explode(F.filter("holes", fits)).alias("run_date")).drop("holes"))
    key = ["run_date", "city", "date", "hour"]
    columns = names(FULL_COLUMNS)
    filled = stored(newest_per(candidates, key, ["source_run_date", *[c for c in columns if c not in key]])
                    .select("run_date", "source_run_date", *columns))
    return Filled(filled, holes.join(filled.select("run_date", "city").distinct(), ["run_date", "city"], "left_anti"))
