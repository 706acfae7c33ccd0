"""Live runs against a made-up service that answers from memory; nothing is sent anywhere."""

import datetime
import os
import sys
import urllib.parse

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from citycast import jobs
from citycast import schemas as S
from citycast.plans import live, loads
from tests.forecast_docs import day, doc

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUN = datetime.date(2026, 7, 1)
# Countries, cities and the key are invented.
CITIES = {"nova-terra": ["Port Amsel", "Twin"], "old-land": ["Twin", "Silent"], "far-isle": ["Lone"]}
CONTINENTS = {"Nova Terra": "Asia", "Old Land": "Europe", "Far Isle": "Antarctica"}


def page(rows, cells, kind=""):
    return f"<table class='{kind}'><tbody>" + "".join(f"<tr>{cells.format(*r)}</tr>" for r in rows) + "</tbody></table>"


def answer(path, query):
    if path == "/":
        return 200, page([(i, n) for i, n in enumerate(CONTINENTS)], "<th>{}</th><td>{}</td><td>1</td>", "wide wpr-table")
    if path.startswith("/cities/"):
        return 200, page([(c, "1,000") for c in CITIES[path.split("/")[-1]]], "<th>{}</th><td>{}</td>")
    city = query["q"][0]
    return (404, "") if city == "Silent" else (200, doc(day(7), country="NV", name=city))


class Service:
    """Logs every request; the first ``broken`` forecasts of each city fail."""

    def __init__(self, log, broken=0):
        self.log, self.broken = log, broken

    def __call__(self, url, timeout_s):
        parts = urllib.parse.urlsplit(url)
        query = urllib.parse.parse_qs(parts.query)
        name = query.get("q", [parts.path.replace("/", "_")])[0]
        with open(f"{self.log}/{name}", "a+") as f:
            f.write(".")
            f.seek(0)
            times = len(f.read())
        if "q" in query and times <= self.broken:
            return 503, None, None
        return *answer(parts.path, query), None


@pytest.fixture(scope="module")
def empty(spark):
    """Landing tables without rows, and lookups for the invented countries."""
    codes = spark.createDataFrame([(0, "NV", "Asia")], "row_pos long, cca2 string, continent string")
    names = spark.createDataFrame([(i, *x) for i, x in enumerate(CONTINENTS.items())], "row_pos long, country string, continent string")
    return loads.Landing(*(spark.createDataFrame([], s) for s in (S.INDEX_PAGES, S.CITY_PAGES, S.FORECAST_RESPONSES)), codes, names)


def stored_twin(spark, land, count, asked):
    """The same answers as tables that were stored by hand."""
    at = datetime.datetime(2026, 7, 1, 8)
    index = spark.createDataFrame([(1, RUN, at, *answer("/", {}), None)], S.INDEX_PAGES)
    pages = spark.createDataFrame([(i, s, 1, RUN, at, *answer(f"/cities/{s}", {}), None) for i, s in enumerate(CITIES)], S.CITY_PAGES)
    responses = spark.createDataFrame([(i, c, count, RUN, at, at, *answer("", {"q": [c]}), None) for i, c in enumerate(asked)],
                                      S.FORECAST_RESPONSES)
    return loads.replace(land, index_pages=index, city_pages=pages, responses=responses)


def counts(log):
    return {name: os.path.getsize(f"{log}/{name}") for name in os.listdir(log)}


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("full", [True, False])
def test_live_loads_equal_their_stored_twins(spark, empty, scratch, full):
    os.mkdir(f"{scratch}/log")
    fetch = lambda service: live.fetch_run(empty, "http://service.invalid", "made-up-key", f"{scratch}/landing", None, 40 if full else 5,
                                           RUN, by_continent=full, pause_s=0.0, transport=service, attempts=2, backoff_s=0.01)
    fetch(Service(f"{scratch}/log", broken=2))  # every forecast still fails after two attempts
    first = counts(f"{scratch}/log")
    asked = ["Port Amsel", "Silent", "Twin"] + ([] if full else ["Lone"])
    assert first == {"_": 1, **{f"_cities_{s}": 1 for s in CITIES}, **dict.fromkeys(asked, 2)}
    run = fetch(Service(f"{scratch}/log", broken=2))
    assert counts(f"{scratch}/log") == {k: 3 if k in asked else 1 for k in first}
    assert fetch(Service(f"{scratch}/log")).responses.filter("status = 200").count() == len(asked) - 1
    assert counts(f"{scratch}/log") == {k: 3 if k in asked else 1 for k in first}

    twin = stored_twin(spark, empty, 40 if full else 5, asked)
    load = jobs._full_load if full else jobs._enriched_load
    got = bag(load(spark, live.with_run(empty, run)))
    assert got == bag(load(spark, twin)) and len(got) == (3 * 7 if full else 4 * 5)


def test_live_jobs_without_a_service_load_stored_rows(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert bag(jobs.live_daily_run(spark, root)) == bag(jobs.basic_forecast_load(spark, root)) != []
    asked = jobs.forecast_requests(spark, root)
    got = jobs.http_fetch(spark, root)
    assert bag(got.select("run_date", "key")) == bag(asked.select("run_date", "key")) != []
    assert got.filter(F.col("status").isNotNull() | F.col("error").isNull()).isEmpty()


def test_streamed_newest_forecasts_equal_the_merge(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    want = bag(jobs.upsert_latest_forecast(spark, root))
    rows = spark.read.parquet(f"{root}/forecast_responses.parquet")
    name = f"latest_{os.path.basename(scratch).replace('-', '_')}"
    os.mkdir(f"{scratch}/tables")
    os.symlink(f"{root}/continent_codes.parquet", f"{scratch}/tables/continent_codes.parquet")
    for part in ("response_id % 3 = 2", "response_id % 3 < 2", "response_id % 5 = 0"):  # the last part repeats rows
        rows.filter(part).write.mode("append").parquet(f"{scratch}/tables/forecast_responses.parquet")
        for _ in range(2):
            got = bag(jobs.stream_latest_forecast(spark, f"{scratch}/tables", name, f"{scratch}/stream"))
    assert got == want != []
