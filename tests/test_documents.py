from pyspark.sql import functions as F

from citycast.operators import documents as docs
from citycast.operators.responses import failed_requests, filter_responses
from tests.forecast_docs import responses


def _by_id(df, *cols):
    return {r.response_id: tuple(r[c] for c in cols) for r in df.collect()}


def test_filter_responses_keeps_served_once(spark):
    served = filter_responses(responses(spark))
    ids = sorted(r.response_id for r in served.collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 13, 14, 15]


def test_core_check(spark):
    got = _by_id(docs.drop_invalid_documents(filter_responses(responses(spark)), 5),
                 "accepted", "kept")
    assert got[1] == (True, 5)
    assert got[2] == (False, 0)
    assert got[3] == (True, 0)
    assert got[4] == (True, 3)
    assert got[5] == (True, 2)
    assert got[6] == (False, 0)
    assert got[7] == (False, 0)
    assert got[8] == (True, 2)
    assert got[9] == (False, 0)
    assert got[10] == (True, 5)
    assert got[13] == (False, 0)
    assert got[14] == (True, 2)
    assert got[15] == (True, 1)


def test_full_check_and_reasons(spark):
    served = filter_responses(responses(spark))
    got = _by_id(docs.drop_invalid_documents(served, 40, full=True), "accepted", "kept")
    assert got[4] == (False, 0)
    assert got[5] == (True, 2)
    assert got[10] == (False, 0)
    rejects = _by_id(docs.forecast_rejects(served), "reason")
    assert rejects == {2: ("invalid_json",), 4: ("missing_field",), 6: ("null_time",),
                       7: ("missing_field",), 9: ("no_list",), 10: ("missing_field",),
                       13: ("missing_field",), 15: ("null_time",)}
    accepted = {k for k, v in got.items() if v[0]}
    assert accepted.isdisjoint(rejects) and accepted | set(rejects) == set(got)


def test_flatten_core_values(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = docs.flatten_core(filter_responses(responses(spark)), 5)
        first = rows.filter((F.col("response_id") == 1) & (F.col("entry_pos") == 0)).first()
        assert (first.city, first.date, first.hour) == ("Port Amsel", "2024-03-10", "02:30:00")
        assert (first.temperature, first.windspeed, first.winddirection, first.weathercode) == (
            10.5, 3.5, 180.0, 801)
        assert (first.latitude, first.longitude, first.country) == (1.5, -2.25, "NV")
        text_temp = rows.filter(F.col("response_id") == 8).first()
        assert text_temp.temperature is None and text_temp.winddirection == 21.5
        counts = {r.response_id: r["count"] for r in rows.groupBy("response_id").count().collect()}
        assert counts == {1: 5, 4: 3, 5: 2, 8: 2, 10: 5, 14: 2, 15: 1}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_flatten_full_values(spark):
    codes = spark.createDataFrame([(0, "NV", None), (1, "NV", "Europe"), (2, "NA", "Africa")],
                                  "row_pos bigint, cca2 string, continent string")
    rows = docs.flatten_full(filter_responses(responses(spark)), codes)
    by = {(r.response_id, r.entry_pos): r for r in rows.collect()}
    r = by[(5, 0)]
    assert r.windgust is None and r.winddirection == 180 and r.continent is None
    assert r.sunrise == "2024-03-09 16:00:00" and r.sunset == "2024-03-10 03:06:40"
    assert by[(8, 0)].winddirection is None and by[(8, 0)].temperature is None
    assert by[(14, 0)].continent == "unknown" and by[(14, 0)].weathercode == 801
    assert sorted({k[0] for k in by}) == [1, 5, 8, 14]


def test_primary_condition_and_entry_times(spark):
    served = filter_responses(responses(spark))
    cond = {(r.response_id, r.entry_pos): r for r in docs.primary_condition(served).collect()}
    assert cond[(7, 0)].n_conditions == 0 and cond[(7, 0)].weathercode is None
    assert cond[(14, 0)].n_conditions == 2 and cond[(14, 0)].weather_main == "Clouds"
    assert (10, 5) in cond and cond[(10, 5)].n_conditions is None
    times = {(r.response_id, r.entry_pos): (r.dt, r.date, r.hour)
             for r in docs.entry_times(served).collect()}
    assert times[(6, 0)] == (None, None, None)
    assert times[(10, 5)] == (1, "1970-01-01", "00:00:01")


def test_limit_entries_and_parse(spark):
    served = filter_responses(responses(spark))
    lim = _by_id(docs.limit_entries(served, 5), "n_entries", "kept", "first_dt", "last_dt")
    assert lim[1] == (6, 5, 1710037800, 1710037800 + 4 * 10800)
    assert lim[3] == (0, 0, None, None)
    assert lim[6][2] is None
    assert 2 not in lim and 9 not in lim
    parsed = _by_id(docs.parse_forecast(served), "valid_json", "n_entries", "country", "sunrise")
    assert parsed[2] == (False, None, None, None)
    assert parsed[9] == (True, None, "NV", None)
    assert parsed[10][2] == "NA" and parsed[14][2] is None


def test_failed_requests_retry(spark):
    import datetime
    from tests.forecast_docs import SCHEMA
    t0 = datetime.datetime(2026, 6, 1, 7, 0)
    t1 = datetime.datetime(2026, 6, 1, 7, 5)
    d = datetime.date(2026, 6, 1)
    rows = [(1, "A", 5, d, t0, t0, 429, "slow", None), (2, "A", 5, d, t1, t1, 200, "{}", None),
            (3, "B", 5, d, t1, t1, 502, "bad", None), (4, "B", 5, d, t0, t0, 200, "{}", None),
            (5, "C", 5, d, t0, t0, None, None, "reset"), (6, "D", 5, d, t0, t0, 301, "", None)]
    got = _by_id(failed_requests(spark.createDataFrame(rows, SCHEMA)), "reason", "retried")
    assert got == {1: ("client_error", True), 3: ("server_error", False),
                   5: ("transport", False), 6: ("other", False)}
