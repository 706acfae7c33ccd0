import datetime
import sys
import time

import pytest
from pyspark import cloudpickle

from citycast.sources import http

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A made-up key for the test; no service is contacted.
KEY = "test-key-123"


def echo_transport(url, timeout_s):
    if "fail" in url:
        raise OSError(f"connection refused for {url}")
    status = 200 if f"appid={KEY}" in url else 401
    return status, url.split("?")[0], None


def _requests(spark, n):
    rows = [(datetime.date(2026, 6, 1), f"City {i}", "/data/2.5/forecast",
             {"q": f"City {i}" if i else "fail", "cnt": "5", "units": "metric"}) for i in range(n)]
    return spark.createDataFrame(rows, "run_date date, key string, path string, params map<string,string>")


def test_key_is_added_in_tasks_and_kept_out_of_errors(spark):
    out = http.http_fetch(_requests(spark, 4), "http://service.invalid", KEY,
                          require_key=True, transport=echo_transport, parallelism=2).collect()
    by_key = {r.key: r for r in out}
    assert by_key["City 1"].status == 200 and by_key["City 1"].body == "http://service.invalid/data/2.5/forecast"
    assert by_key["City 0"].status is None and KEY not in by_key["City 0"].error
    assert "***" in by_key["City 0"].error
    assert all(KEY not in str(v) for r in out for v in r)


def test_missing_key_fails_before_any_request(spark):
    with pytest.raises(http.MissingApiKey):
        http.http_fetch(_requests(spark, 2), "http://service.invalid", None, require_key=True,
                        transport=echo_transport)


def test_requests_are_paced(spark):
    start = time.monotonic()
    out = http.http_fetch(_requests(spark, 6), "http://service.invalid", KEY,
                          transport=echo_transport, min_interval_s=0.2, parallelism=2).collect()
    assert len(out) == 6
    assert time.monotonic() - start >= 0.8


def test_forecast_requests_have_exact_params(spark):
    cities = spark.createDataFrame([(1, 0, datetime.date(2026, 6, 1), "Port Amsel"),
                                    (1, 1, datetime.date(2026, 6, 1), "Port Amsel")],
                                   "page_id bigint, row_pos int, run_date date, city string")
    got = http.forecast_requests(cities, 40).collect()
    assert len(got) == 2
    assert got[0].params == {"q": "Port Amsel", "cnt": "40", "units": "metric"}
    assert got[0].path == "/data/2.5/forecast" and got[0].key == "Port Amsel"
