"""Requests to the listing site and the forecast service, fetched on the executors.

A fetch is the only non-deterministic step of a load: its rows must be stored
once (written to a landing table) before anything reads them, since a retried
task or a second action would fetch again. The API key is added inside the
tasks, so it never becomes a column, a plan literal or a stored error text.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from functools import partial

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citycast.functions.text import city_page_path
from citycast.schemas import FORECAST_PATH, FORECAST_UNITS, FULL_COUNT

# Executors receive the fetch code by value, so they need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pause between country page requests of the listing site, in seconds.
COUNTRY_PAGE_PAUSE_S = 2.0

RESPONSE_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
]


class MissingApiKey(ValueError):
    """Forecast requests need an API key; none was given."""


def forecast_requests(cities: DataFrame, count: int = FULL_COUNT) -> DataFrame:
    """One forecast request per city row: path, and the query by city name, count and units."""
    params = F.create_map(F.lit("q"), F.col("city"), F.lit("cnt"), F.lit(str(count)),
                          F.lit("units"), F.lit(FORECAST_UNITS))
    return cities.select("page_id", "row_pos", "run_date", F.col("city").alias("key"),
                         F.lit(FORECAST_PATH).alias("path"), params.alias("params"))


def city_page_requests(countries: DataFrame) -> DataFrame:
    """One listing page request per country row, keyed by slug."""
    return countries.select("run_date", "row_pos", F.col("slug").alias("key"),
                            city_page_path(F.col("slug")).alias("path"),
                            F.create_map().cast("map<string,string>").alias("params"))


def urllib_get(url: str, timeout_s: float):
    """GET ``url``: (status, body, error). HTTP errors keep their status and body."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as resp:
            return resp.status, resp.read().decode("utf-8", "replace"), None
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", "replace"), None
    except Exception as e:
        return None, None, f"{type(e).__name__}: {e}"


def worth_retrying(status):
    """Whether a later request may be answered: no answer, too many requests, or a server's own failure.

    Takes a column, or a number or None.
    """
    if isinstance(status, Column):
        return status.isNull() | (status == 429) | (status >= 500)
    return status is None or status == 429 or status >= 500


def _fetch_batches(batches, base_url, api_key, pause_s, timeout_s, transport, passthrough, attempts, backoff_s):
    get = transport or urllib_get
    last = None
    for pdf in batches:
        out = {c: pdf[c].tolist() for c in passthrough}
        status, body, error, fetched = [], [], [], []
        for path, params in zip(pdf["path"].tolist(), pdf["params"].tolist()):
            query = dict(params or {})
            if api_key:
                query["appid"] = api_key
            url = base_url.rstrip("/") + path + ("?" + urllib.parse.urlencode(query) if query else "")
            for attempt in range(attempts):
                pause = backoff_s * 2 ** (attempt - 1) if attempt else 0.0
                if last is not None:
                    pause = max(pause, pause_s - (time.monotonic() - last))
                if pause > 0:
                    time.sleep(pause)
                last = time.monotonic()
                try:
                    s, b, e = get(url, timeout_s)
                except Exception as exc:
                    s, b, e = None, None, f"{type(exc).__name__}: {exc}"
                if not worth_retrying(s):
                    break
            if e and api_key:
                e = e.replace(api_key, "***")
            status.append(s)
            body.append(b)
            error.append(e)
            fetched.append(pd.Timestamp.now(tz="UTC"))
        out.update(status=status, body=body, error=error, fetched_at=fetched)
        yield pd.DataFrame(out)


def http_fetch(requests: DataFrame, base_url: str, api_key: str | None = None,
               require_key: bool = False, min_interval_s: float = 0.0, parallelism: int = 8,
               timeout_s: float = 30.0, transport=None, attempts: int = 1, backoff_s: float = 1.0) -> DataFrame:
    """GET every request row on ``parallelism`` tasks, at most one request per ``min_interval_s``.

    Each task spaces its own requests by ``parallelism * min_interval_s``, so the
    tasks together keep the overall pace. A request that may be answered later is sent
    up to ``attempts`` times, after ``backoff_s`` seconds and then twice as long each time. Output: the request's columns other
    than path and params, then status (null on a transport failure), body,
    error and fetched_at. A missing key fails before any request when
    ``require_key`` is set.
    """
    if require_key and not api_key:
        raise MissingApiKey("an API key is required for forecast requests")
    passthrough = [c for c in requests.columns if c not in ("path", "params")]
    schema = T.StructType([requests.schema[c] for c in passthrough] + RESPONSE_FIELDS)
    fetch = partial(_fetch_batches, base_url=base_url, api_key=api_key,
                    pause_s=min_interval_s * parallelism, timeout_s=timeout_s,
                    transport=transport, passthrough=passthrough, attempts=attempts, backoff_s=backoff_s)
    return requests.repartition(parallelism).mapInPandas(fetch, schema)
