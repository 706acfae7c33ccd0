"""Live daily runs: fetch a run's pages and forecasts, store the answers, then load them.

Answers are stored in portions under the run's landing path. A run that is started
again with the same path asks only for what has no final answer there yet.
"""

from __future__ import annotations

import datetime
from dataclasses import replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citycast import schemas as S
from citycast.operators import geography as G
from citycast.plans import loads
from citycast.session import stored
from citycast.sources import html, http

#: Requests whose answers are stored together, and requests of one task.
PORTION = 50_000
TASK_REQUESTS = 500


def fetch_missing(requests: DataFrame, path: str, base_url: str, **options) -> DataFrame:
    """Answers to ``requests`` (run_date, key, path, params), stored under ``path``.

    Requests that have a final answer there are not sent again. The others are sent in
    portions of about ``PORTION``, each stored before the next one starts, so a job that
    breaks loses one portion at most. ``options`` go to :func:`citycast.sources.http.http_fetch`.
    """
    spark, ask = requests.sparkSession, ["run_date", "key"]
    try:
        known = spark.read.parquet(path)
        requests = requests.join(known.filter(~http.worth_retrying(F.col("status"))).select(*ask), ask, "left_anti")
    except AnalysisException:
        pass
    missing = stored(requests)
    n = missing.count()
    portions = -(-n // PORTION)
    for i in range(max(1, portions)):
        some = missing.filter(F.pmod(F.xxhash64(*ask), F.lit(portions)) == i) if portions > 1 else missing
        tasks = 1 + min(n, PORTION) // TASK_REQUESTS
        http.http_fetch(some, base_url, parallelism=tasks, **options).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _numbered(answers: DataFrame, held: DataFrame, id_column: str, *columns) -> DataFrame:
    """Answers as rows of a landing table, with ids above those it holds."""
    top = held.agg(F.max(id_column)).first()[0]
    rows = answers.withColumn(id_column, F.monotonically_increasing_id() + F.lit(0 if top is None else top + 1))
    return stored(rows.select(id_column, *columns, "run_date", "fetched_at", "status", "body", "error"), "landing")


def fetch_run(land: loads.Landing, base_url: str, api_key: str | None, landing_path: str, n: int | None, count: int,
              run_date: datetime.date, by_continent: bool = False, index_path: str = "/", pause_s: float = http.COUNTRY_PAGE_PAUSE_S,
              **options) -> loads.Landing:
    """One run's index page, the city pages of its first ``n`` countries and their cities' forecasts.

    Country pages are fetched with a pause between them. Each city's forecast of ``count`` entries
    needs ``api_key``, which is checked before any is requested. With ``by_continent``, only
    cities of the six routed continents are asked for, one continent after another.
    ``land`` gives the lookups and the ids already used.
    """
    spark = land.index_pages.sparkSession
    first = spark.createDataFrame([(run_date, "index", index_path, {})], "run_date date, key string, path string, params map<string,string>")
    index = _numbered(fetch_missing(first, f"{landing_path}/index", base_url, **options), land.index_pages, "fetch_id")
    countries = G.top_countries(html.extract_countries(G.run_index_fetch(index)), n)
    pages = http.city_page_requests(countries).drop("row_pos").dropDuplicates(["run_date", "key"])
    pages = fetch_missing(pages, f"{landing_path}/city_pages", base_url, min_interval_s=pause_s, **options)
    pages = _numbered(pages, land.city_pages, "page_id", F.col("key").alias("slug"), F.lit(1).alias("page_no"))
    fetched = replace(land, index_pages=index, city_pages=pages, responses=land.responses.limit(0))

    cities = loads.routed_city_rows(fetched) if by_continent else loads.listed_cities(fetched, n)
    # A name that several countries list is asked for once.
    share = F.min("route_continent") if by_continent else F.lit("all")
    cities = stored(cities.groupBy("run_date", "city").agg(share.alias("share"), F.min("page_id").alias("page_id"),
                                                           F.min("row_pos").alias("row_pos")))
    if cities.isEmpty():
        return fetched
    answers = []
    for name in S.ROUTED_CONTINENTS if by_continent else ["all"]:
        requests = http.forecast_requests(cities.filter(F.col("share") == name), count).drop("page_id", "row_pos")
        answers.append(fetch_missing(requests, f"{landing_path}/responses/{name.replace(' ', '_')}", base_url,
                                     api_key=api_key, require_key=True, **options))
    responses = _numbered(reduce(DataFrame.unionByName, answers), land.responses, "response_id", F.col("key").alias("city"),
                          F.lit(count).alias("cnt"), F.col("fetched_at").alias("landed_at"))
    return replace(fetched, responses=responses)


def with_run(land: loads.Landing, run: loads.Landing) -> loads.Landing:
    """The stored landing tables together with those of a fetched run."""
    return replace(land, **{t: getattr(land, t).unionByName(getattr(run, t)) for t in ("index_pages", "city_pages", "responses")})


def today() -> datetime.date:
    """The run date of a load that starts now, in UTC."""
    return datetime.datetime.now(datetime.timezone.utc).date()
