"""Reports over repeated forecasts and listings, recomputed row by row from their verified inputs."""

import datetime
import os
import re
from collections import Counter, defaultdict

import pytest

from citycast import jobs
from citycast.operators import populations
from citycast.session import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(data_dir, request):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def slots(spark, root):
    """All forecasts of each city, country, date and hour, the newest first."""
    found = defaultdict(list)
    for r in jobs.full_rows(spark, root, extra=("run_date", "fetched_at")).collect():
        if r.date is not None:
            found[r.city, r.country, r.date, r.hour].append(r)
    for rows in found.values():
        rows.sort(key=lambda r: (r.fetched_at, r.response_id, -r.entry_pos), reverse=True)
    return found


def extreme(best, values):
    return best((v for v in values if v is not None), default=None)


def mean(values):
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def same(got, want, keys):
    """Equal rows by key, numbers to nine places."""
    rounded = lambda row: tuple(round(v, 9) if isinstance(v, float) else v for v in row)
    got = [rounded(r) for r in got.collect()]
    assert len({r[:keys] for r in got}) == len(got) > 0
    assert {r[:keys]: r for r in got} == {r[:keys]: rounded(r) for r in want}


def days_of(slots):
    days = defaultdict(list)
    for (city, country, date, _), rows in slots.items():
        days[city, country, date].append(rows[0])
    for key, rows in days.items():
        weather = Counter(r.weather_main for r in rows if r.weather_main is not None)
        yield (*key, rows[0].continent, len(rows), extreme(min, [r.temp_min for r in rows]),
               extreme(max, [r.temp_max for r in rows]), mean([r.temperature for r in rows]),
               extreme(max, [r.windgust for r in rows]), extreme(max, [r["pop"] for r in rows]),
               min(weather, key=lambda w: (-weather[w], w), default=None))


def test_daily_city_weather(spark, root, slots):
    same(jobs.daily_city_weather(spark, root), days_of(slots), 3)


def test_forecast_revisions(spark, root, slots):
    found = defaultdict(list)
    for (_, country, date, _), (final, *earlier) in slots.items():
        for r in earlier:
            ahead = (datetime.date.fromisoformat(date) - r.run_date).days
            change = None if None in (r.temperature, final.temperature) else abs(r.temperature - final.temperature)
            found[country, ahead].append((change, r.weathercode is not None and r.weathercode == final.weathercode))
    want = [(*k, len(v), mean([c for c, _ in v]), extreme(max, [c for c, _ in v]), sum(s for _, s in v)) for k, v in found.items()]
    report = jobs.forecast_revisions(spark, root)
    same(report, want, 2)
    repeats = jobs.full_rows(spark, root, extra=("run_date", "fetched_at"))
    assert "Join" not in jobs.weather.forecast_revisions(spark.createDataFrame(repeats.limit(1).collect(), repeats.schema))._jdf.queryExecution().toString()


def history_of(cities):
    """(slug, city): [(from, to, population), ...] from listed rows."""
    known = defaultdict(dict)
    for r in cities:
        digits = (r.population or "").replace(",", "")
        if re.fullmatch("[0-9,]+", r.population or "") and digits and 0 < int(digits) < 2**63:
            day = known[r.slug, r.city]
            day[r.run_date] = max(day.get(r.run_date, 0), int(digits))
    for key, days in known.items():
        changes = []
        for day, n in sorted(days.items()):
            if not changes or changes[-1][1] != n:
                changes.append((day, n))
        ends = [d for d, _ in changes[1:]] + [None]
        yield key, [(start, end, n) for (start, n), end in zip(changes, ends)]


def test_population_history_and_country_weather(spark, root, slots):
    history = dict(history_of(jobs.extract_cities(spark, root).collect()))
    same(jobs.city_population_history(spark, root),
         [(*k, start, end, n) for k, periods in history.items() for start, end, n in periods], 3)

    codes = {}
    for r in sorted(read_table(spark, root, "country_stats").collect(), key=lambda r: r.place):
        codes.setdefault(r.country.lower().replace(" ", "-"), r.cca2)
    days = defaultdict(list)
    for d in days_of(slots):
        days[d[0], d[1]].append(d)
    found = defaultdict(list)
    for (slug, city), periods in history.items():
        for d in days.get((city, codes[slug]), []) if slug in codes else []:
            if d[7] is not None:
                found[slug, d[2]].append((periods[-1][2], d))
    want = [(slug, date, codes[slug], len(v), sum(n for n, _ in v), sum(n * d[7] for n, d in v) / sum(n for n, _ in v),
             extreme(min, [d[5] for _, d in v]), extreme(max, [d[6] for _, d in v])) for (slug, date), v in found.items()]
    same(jobs.country_daily_weather(spark, root), want, 2)


def test_returning_population_begins_a_new_period(spark):
    day = lambda n: datetime.date(2026, 6, n)
    texts = [(1, "1,000"), (2, "n/a"), (3, "1000"), (3, "900"), (4, "1,001"), (5, ""), (6, "1,000"), (7, "0"), (8, "9" * 30), (9, None), (9, "1 0")]
    rows = spark.createDataFrame([("nv", "Port Amsel", day(n), t) for n, t in texts], "slug string, city string, run_date date, population string")
    got = [tuple(r)[2:] for r in populations.population_history(rows).orderBy("valid_from").collect()]
    assert got == [(day(1), day(4), 1000), (day(4), day(6), 1001), (day(6), None, 1000)]


def test_migrated_tables(spark, root):
    moved = jobs.migrate_forecast_tables(spark, root)
    per_file = {r.file_name: r["count"] for r in moved.groupBy("file_name").count().collect()}
    report = jobs.bulk_load_report(spark, root).collect()
    assert {r.file_name: r.loaded_continue for r in report if r.loaded_continue} == per_file
    layouts = {r.file_name: r.layout for r in report}
    content = {r.file_name: re.split(r"\r?\n", r.content) for r in read_table(spark, root, "stage_files").collect()}
    for r in moved.filter("city not like '%\"%'").collect():
        fields = re.findall(r'(?:^|,)(?:"((?:[^"]|"")*)"|([^,]*))', content[r.file_name][r.line_no - 1])
        fields = [(a.replace('""', '"') or b) or None for a, b in fields]
        assert (r.city, r.date, r.hour) == tuple(fields[:3])
        direction = fields[17] if layouts[r.file_name] == "full" else fields[5]
        number = None if direction is None else float(direction)
        assert r.winddirection == (int(number) if number is not None and number == int(number) else None)
        assert (r.pressure is None) or layouts[r.file_name] == "full"
        assert r.country == (fields[24] if layouts[r.file_name] == "full" else fields[7] if layouts[r.file_name] == "enriched" else None)
