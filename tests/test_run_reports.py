"""Holes, spells, the star schema, profiles and field history, recomputed row by row."""

import datetime
import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from citycast import jobs
from citycast.functions.json import parse_object
from citycast.operators import gaps, profiles, weather
from citycast.plans import star
from citycast.schemas import FULL_COLUMNS, names
from citycast.session import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(data_dir, request):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def forecasts(spark, root):
    return jobs.full_rows(spark, root, extra=("run_date", "fetched_at")).collect()


def order(r):
    return r.fetched_at, r.response_id, -r.entry_pos


def newest(rows, key):
    best = {}
    for r in rows:
        k = key(r)
        if k not in best or order(r) > order(best[k]):
            best[k] = r
    return best


def day(text):
    return datetime.date.fromisoformat(text)


def by_key(df, n):
    rows = [tuple(r) for r in df.collect()]
    found = {r[:n]: r[n:] for r in rows}
    assert len(found) == len(rows) > 0
    return found


def test_missing_forecasts_come_from_earlier_runs(spark, root, forecasts):
    listed = {(r.run_date, r.city) for r in jobs.join_country_cities(spark, root).collect()}
    holes = listed - {(r.run_date, r.city) for r in forecasts}
    earlier = defaultdict(list)
    for r in forecasts:
        earlier[r.city].append(r)
    want, filled = {}, set()
    for run, city in holes:
        fitting = [r for r in earlier[city] if r.date and r.run_date < run <= day(r.date)]
        for (date, hour), r in newest(fitting, lambda r: (r.date, r.hour)).items():
            want[run, r.run_date, city, date, hour] = tuple(r[c] for c in names(FULL_COLUMNS)[3:])
            filled.add((run, city))
    assert by_key(jobs.fill_missing_forecasts(spark, root), 5) == want
    result = gaps.fill_missing_forecasts(jobs.listed_cities(spark, root), jobs.full_rows(spark, root, extra=("run_date", "fetched_at")))
    assert sorted(map(tuple, result.still_open.collect())) == sorted(holes - filled)


def spells_of(rows):
    """(weather, first second, last second, rows, ...) of one city's rows, each (second, weather, min, max)."""
    spell = []
    for r in [*sorted(rows), None]:
        if spell and (r is None or r[1] != spell[-1][1] or r[0] - spell[-1][0] > 10800):
            if spell[0][1] is not None:
                known = lambda i: [s[i] for s in spell if s[i] is not None]
                yield (spell[0][1], spell[0][0], spell[-1][0] + 10800, len(spell), min(known(2), default=None), max(known(3), default=None))
            spell = []
        spell.append(r)


def test_weather_spells(spark, root, forecasts):
    cities = defaultdict(list)
    for (city, country, date, hour), r in newest((r for r in forecasts if r.date), lambda r: (r.city, r.country, r.date, r.hour)).items():
        at = datetime.datetime.fromisoformat(f"{date}T{hour}+00:00")
        cities[city, country].append((int(at.timestamp()), r.weather_main, r.temp_min, r.temp_max))
    want = sorted((str(c), s) for c, rows in cities.items() for s in spells_of(rows))
    got = jobs.weather_spells(spark, root).withColumns({c: F.unix_seconds(c) for c in ("starts_at", "ends_at")})
    assert sorted((str((r[0], r[1])), tuple(r[2:])) for r in got.collect()) == want and want


def test_spells_end_at_gaps_and_unknown_weather(spark):
    hours = ["00:Rain", "03:Rain", "06:", "09:Rain", "12:Snow", "15:Snow", "19:Snow"]
    rows = spark.createDataFrame(
        [("Nome", None, "2026-01-31", f"{h[:2]}:00:00", h[3:] or None, None, float(i), 1, 1, 0) for i, h in enumerate(hours)],
        "city string, country string, date string, hour string, weather_main string, temp_min double, temp_max double,"
        " fetched_at int, response_id int, entry_pos int")
    got = weather.weather_spells(rows.union(rows)).withColumn("ends_at", F.unix_seconds("ends_at") % 86400 / 3600).orderBy("starts_at")
    assert [(r.weather_main, r.ends_at, r.n_slots, r.temp_min, r.temp_max) for r in got.collect()] == [
        ("Rain", 6, 2, None, 1.0), ("Rain", 12, 1, None, 3.0), ("Snow", 18, 2, None, 5.0), ("Snow", 22, 1, None, 6.0)]


def test_star_schema(spark, root, forecasts):
    people = defaultdict(int)
    current = weather.current_cities(jobs.city_population_history(spark, root), read_table(spark, root, "country_stats"))
    for r in current.collect():
        people[r.city, r.country] = max(people[r.city, r.country], r.population)
    cities = defaultdict(list)
    for r in newest(forecasts, lambda r: (r.city, r.country, r.date, r.hour)).values():
        cities[r.city, r.country].append(r)
    want = {}
    for key, rows in cities.items():
        last = max(rows, key=order)
        want[key] = (last.continent, last.latitude, last.longitude, people.get(key), len(rows))
    got = jobs.forecast_star_schema(spark, root)
    assert by_key(got.drop("city_key"), 2) == want
    assert got.select("city_key").distinct().count() == len(want)


def test_star_without_a_city_is_refused(spark):
    cities = spark.createDataFrame([(1, 2), (2, 1)], "city_key long, n_facts long")
    facts = lambda *keys: spark.createDataFrame([(k,) for k in keys], "city_key long")
    star.check_star(cities, facts(1, 1, 2))
    for wrong in (facts(1, 1), facts(1, 1, 2, None), facts(1, 2, 2)):
        with pytest.raises(star.BrokenStar):
            star.check_star(cities, wrong)
    with pytest.raises(star.BrokenStar):
        star.check_star(cities.union(cities), facts(1, 1, 2))


def test_profile_by_run(spark, root, forecasts):
    runs = defaultdict(list)
    for r in forecasts:
        runs[r.run_date].append(r)
    got = by_key(jobs.forecast_profile_by_run(spark, root), 2)
    assert set(got) == {(run, c) for run in runs for c in names(FULL_COLUMNS)}
    for (run, column), (n_rows, n_null, n_distinct, low, high, median) in got.items():
        values = [r[column] for r in runs[run] if r[column] is not None]
        assert (n_rows, n_null) == (len(runs[run]), len(runs[run]) - len(values))
        assert abs(n_distinct - len(set(values))) <= 0.05 * len(set(values))
        if not values or isinstance(values[0], str):
            assert (low, high, median) == (None, None, None)
        else:
            assert (low, high) == (min(values), max(values))
            assert max(sum(v < median for v in values), sum(v > median for v in values)) <= 0.51 * len(values)


def test_profile_counts_empty_text(spark):
    day = datetime.date(2026, 6, 1)
    rows = spark.createDataFrame([(day, "", 0.0), (day, "a", -0.0), (day, None, None)], "run_date date, t string, x double")
    got = by_key(profiles.forecast_profile(rows, [(f.name, f.dataType) for f in rows.schema.fields[1:]]), 2)
    assert got == {(day, "t"): (3, 1, 2, None, None, None), (day, "x"): (3, 1, 1, 0.0, 0.0, 0.0)}


def fields_of(value, path=""):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    inner = value.items() if isinstance(value, dict) else [(None, v) for v in value] if isinstance(value, list) else []
    for key, v in inner:
        at = f"{path}[]" if key is None else f"{path}.{key}" if path else key
        yield at, kinds.get(type(v), "number")
        yield from fields_of(v, at)


def test_field_history(spark, root):
    served = jobs.filter_responses(spark, root).join(jobs.parse_forecast(spark, root).filter("valid_json"), "response_id")
    values, responses, runs = Counter(), Counter(), defaultdict(set)
    for r in served.select("run_date", "body").collect():
        found = Counter(fields_of(json.loads(r.body)))
        values.update(found)
        responses.update(set(found))
        for field in found:
            runs[field].add(r.run_date)
    want = {f: (responses[f], values[f], min(runs[f]), max(runs[f])) for f in values}
    assert by_key(jobs.forecast_field_history(spark, root), 2) == want


def test_fields_of_odd_documents(spark):
    day = datetime.date(2026, 6, 1)
    deep = '{"a":' * 300 + "1" + "}" * 300
    bodies = ['{"a":1,"a":"x","b.c":[[],[null,true]]}', '{"b":{"c":[]}, "\\u00e9\\ud800":1e999}', '{}', '{"cut":', None, "[1]",
              '{"n":' + "9" * 5000 + "}", deep]
    rows = spark.createDataFrame([(day, b) for b in bodies], "run_date date, body string")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    got = {k: v[:2] for k, v in by_key(profiles.field_history(rows), 2).items()}
    valid = rows.select(parse_object(F.col("body")).isNotNull()).collect()
    assert [r[0] for r in valid[:6]] == [True, True, True, False, False, False]
    assert got["a", "string"] == (1, 1) and got["a", "object"] == (1, 1) and ("a", "number") not in got
    assert got["b.c", "array"] == (2, 2) and got["b.c[]", "array"] == (1, 2)
    assert got["b.c[][]", "null"] == got["b.c[][]", "boolean"] == (1, 1)
    assert got["é?", "number"] == (1, 1) and got[".".join("a" * 300), "number"] == (1, 1)
