"""Forecast responses: one row per request, error policies and failure quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citycast.operators.copies import each_once


def distinct_responses(responses: DataFrame, columns=None) -> DataFrame:
    """Each response_id once.

    Stored copies of one fetch are identical rows, so a whole-row ``distinct``
    (a hash aggregate on the kept columns, combined map-side) equals keeping
    one row per response_id, without the sort a first-value aggregate needs.
    """
    if columns is not None:
        responses = responses.select(*columns)
    return responses.distinct()


def apply_fetch_policy(fetches: DataFrame, on_error: str, what: str) -> DataFrame:
    """Keep status-200 fetches; others give no rows (``'drop'``) or fail the job (``'fail'``)."""
    ok = F.col("status") == 200
    if on_error == "drop":
        return fetches.filter(ok)
    if on_error == "fail":
        message = F.concat(F.lit(f"{what} fetch failed with status "),
                           F.coalesce(F.col("status").cast("string"), F.lit("none")))
        return fetches.filter(F.when(F.coalesce(ok, F.lit(False)), F.lit(True))
                              .otherwise(F.raise_error(message)))
    raise ValueError("on_error must be 'drop' or 'fail'")


SERVED_COLUMNS = ("response_id", "city", "cnt", "run_date", "fetched_at", "body")


def filter_responses(responses: DataFrame, on_error: str = "drop", columns=SERVED_COLUMNS
                     ) -> DataFrame:
    """Responses that can carry a forecast: status 200, each response_id once.

    Under the forecast policy (``'drop'``) any other status, or a transport
    failure (null status), gives no rows and is never fatal. The body is not
    checked here, nor shuffled to find stored copies. ``columns`` names what the
    caller needs, so that nothing else is read.
    """
    served = apply_fetch_policy(responses, on_error, "forecast").select(*columns)
    return each_once(served, "response_id")


def failure_class(status):
    return (F.when(status.isNull(), F.lit("transport"))
            .when(status.between(400, 499), F.lit("client_error"))
            .when(status.between(500, 599), F.lit("server_error"))
            .otherwise(F.lit("other")))


def failed_requests(responses: DataFrame) -> DataFrame:
    """Requests that returned no usable response, classed, with whether a later retry succeeded.

    A retry counts when the same city (exact) on the same run has a status-200
    response fetched later. Successes are reduced to their latest fetch time per
    (city, run) before the join, so a city with many responses adds one row.
    """
    rows = distinct_responses(
        responses, ["response_id", "city", "run_date", "status", "fetched_at"])
    failed = rows.filter(F.col("status").isNull() | (F.col("status") != 200))
    latest_ok = (rows.filter(F.col("status") == 200)
                 .groupBy("city", "run_date")
                 .agg(F.max("fetched_at").alias("latest_ok_at")))
    return (failed.join(latest_ok, ["city", "run_date"], "left")
            .select("response_id", "city", "run_date", "status",
                    failure_class(F.col("status")).alias("reason"),
                    F.coalesce(F.col("latest_ok_at") > F.col("fetched_at"), F.lit(False))
                    .alias("retried")))
