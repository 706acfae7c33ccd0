"""Joins, reports and loads recomputed by brute force in pandas from their verified inputs."""

import os
import re

import pandas as pd
import pytest

from citycast import jobs
from citycast.session import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(data_dir, request):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def parts(spark, root):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    index = read_table(spark, root, "index_pages").toPandas()
    latest = (index.sort_values(["fetched_at", "fetch_id"]).groupby("run_date").tail(1))
    countries = jobs.extract_countries(spark, root).toPandas()
    chosen = countries[countries.fetch_id.isin(latest.fetch_id)]
    cities = jobs.extract_cities(spark, root).toPandas()
    core = jobs.flatten_core(spark, root).toPandas()
    responses = read_table(spark, root, "forecast_responses").toPandas()
    run_of = responses[["response_id", "run_date"]].drop_duplicates()
    core = core.merge(run_of, on="response_id")
    return dict(index=index, latest=latest, chosen=chosen, cities=cities, core=core,
                responses=responses)


def bag(df, cols):
    out = df[cols].astype(object).where(df[cols].notna(), None)
    return sorted(map(tuple, out.itertuples(index=False)), key=repr)


@pytest.mark.parametrize("n", [1, 30, None])
def test_top_countries(spark, root, parts, n):
    got = jobs.top_countries(spark, root, n).toPandas()
    want = parts["chosen"] if n is None else parts["chosen"][parts["chosen"].row_pos < n]
    cols = ["run_date", "row_pos", "country_name", "slug"]
    assert bag(got, cols) == bag(want, cols)


def test_failed_runs(spark, root, parts):
    latest = parts["latest"]
    ranked = latest.body.fillna("").map(
        lambda b: re.search(r"<table[^>]*class=\"[^\"]*\bwpr-table\b", b) is not None)
    failed = latest[latest.status.ne(200) | latest.status.isna()].assign(reason="fetch_failed")
    no_table = latest[latest.status.eq(200) & ~ranked].assign(reason="no_table")
    want = pd.concat([failed, no_table])
    got = jobs.failed_runs(spark, root).toPandas()
    cols = ["run_date", "fetch_id", "reason"]
    assert bag(got, cols) == bag(want, cols)


def test_country_city_join_and_reports(spark, root, parts):
    pairs = parts["chosen"].merge(parts["cities"], on=["run_date", "slug"], suffixes=("_c", ""))
    got = jobs.join_country_cities(spark, root).toPandas()
    cols = ["run_date", "country_name", "slug", "page_id", "row_pos", "city", "population"]
    assert bag(got, cols) == bag(pairs, cols)

    have = set(zip(parts["cities"].run_date, parts["cities"].slug))
    lonely = parts["chosen"][[(d, s) not in have for d, s in zip(parts["chosen"].run_date,
                                                                   parts["chosen"].slug)]]
    got = jobs.countries_without_cities(spark, root).toPandas()
    cols = ["run_date", "row_pos", "country_name", "slug"]
    assert bag(got, cols) == bag(lonely, cols)

    g = pairs.groupby(["run_date", "city"]).agg(n_countries=("country_name", "nunique"),
                                                n_rows=("country_name", "size")).reset_index()
    got = jobs.city_name_collisions(spark, root).toPandas()
    cols = ["run_date", "city", "n_countries", "n_rows"]
    assert bag(got, cols) == bag(g[g.n_countries > 1], cols)


def test_city_forecast_join_and_loads(spark, root, parts):
    pairs = parts["chosen"].merge(parts["cities"], on=["run_date", "slug"], suffixes=("_c", ""))
    joined = pairs.merge(parts["core"], on=["run_date", "city"])
    got = jobs.join_city_forecasts(spark, root).toPandas()
    cols = ["run_date", "country_name", "city", "response_id", "entry_pos", "date", "hour",
            "temperature"]
    assert bag(got, cols) == bag(joined, cols)

    first = pairs[pairs.row_pos_c < 1].merge(parts["core"], on=["run_date", "city"])
    first = first.assign(date=pd.to_datetime(first.date).dt.date)
    got = jobs.basic_forecast_load(spark, root).toPandas()
    cols = ["city", "date", "hour", "temperature", "windspeed", "winddirection", "weathercode"]
    assert bag(got, cols) == bag(first, cols)

    listed = pairs[["run_date", "city"]].drop_duplicates()
    served = set(zip(parts["core"].run_date, parts["core"].city))
    missing = listed[[(d, c) not in served for d, c in zip(listed.run_date, listed.city)]]
    r = parts["responses"].drop_duplicates()
    counts = r.groupby(["run_date", "city"]).agg(
        n_responses=("response_id", "nunique"),
        n_served=("response_id", lambda s: s[r.loc[s.index, "status"].eq(200)].nunique())
    ).reset_index()
    want = missing.merge(counts, on=["run_date", "city"], how="left").fillna(
        {"n_responses": 0, "n_served": 0})
    got = jobs.cities_without_forecast(spark, root).toPandas()
    cols = ["run_date", "city", "n_responses", "n_served"]
    assert bag(got.astype({"n_responses": int, "n_served": int}), cols) == bag(
        want.astype({"n_responses": int, "n_served": int}), cols)


def test_routing(spark, root, parts):
    names = read_table(spark, root, "continent_names").toPandas()
    pairs = parts["chosen"].merge(parts["cities"], on=["run_date", "slug"], suffixes=("_c", ""))
    keyed = names[names.country.notna()].rename(
        columns={"row_pos": "lookup_row_pos", "country": "country_name",
                 "continent": "route_continent"})
    routed = pairs.merge(keyed, on="country_name", how="left")
    got = jobs.join_continent_by_name(spark, root).toPandas()
    cols = ["run_date", "country_name", "page_id", "row_pos", "city", "population",
            "lookup_row_pos", "route_continent"]
    assert bag(got, cols) == bag(routed, cols)
    six = ["Asia", "Europe", "Africa", "North America", "South America", "Oceania"]
    kept = routed[routed.route_continent.isin(six)]
    assert bag(jobs.filter_continents(spark, root).toPandas(), cols) == bag(kept, cols)
    dropped = routed[~routed.route_continent.isin(six)].fillna({"route_continent": "\0"})
    g = dropped.groupby(["run_date", "country_name", "route_continent"]).size().reset_index(
        name="n_city_rows").replace({"route_continent": {"\0": None}})
    got = jobs.unrouted_cities(spark, root).toPandas()
    cols = ["run_date", "country_name", "route_continent", "n_city_rows"]
    assert bag(got, cols) == bag(g, cols)


def test_forecast_coverage(spark, root, parts):
    pairs = parts["chosen"].merge(parts["cities"], on=["run_date", "slug"], suffixes=("_c", ""))
    listed = pairs[["run_date", "city"]].drop_duplicates()
    r = parts["responses"]
    served = r[r.status.eq(200)][["run_date", "city"]].drop_duplicates().merge(listed)
    flattened = parts["core"][["run_date", "city"]].drop_duplicates().merge(listed)
    want = (parts["chosen"].groupby("run_date").size().rename("n_countries").to_frame()
            .join(pairs.groupby("run_date").size().rename("n_city_rows"))
            .join(listed.groupby("run_date").size().rename("n_cities"))
            .join(served.groupby("run_date").size().rename("n_served_cities"))
            .join(flattened.groupby("run_date").size().rename("n_forecast_cities"))
            .fillna(0).astype(int).reset_index())
    got = jobs.forecast_coverage_by_run(spark, root).toPandas()
    cols = ["run_date", "n_countries", "n_city_rows", "n_cities", "n_served_cities",
            "n_forecast_cities"]
    assert bag(got, cols) == bag(want, cols)


def test_continent_routes_add_up(spark, root):
    report = jobs.continent_route_report(spark, root).toPandas()
    assert int(report.n_forecast_rows.sum()) == jobs.full_forecast_load(spark, root).count()
    assert int(report.n_city_rows.sum()) == jobs.filter_continents(spark, root).count()


def test_continent_outside_the_six_has_no_share(spark, root):
    assert jobs.forecast_for_continent(spark, root, "Antarctica").count() == 0
    assert jobs.forecast_for_continent(spark, root, "oceania").count() == 0


def test_full_load_quarantine_equals_rejects_of_listed_documents(spark, root):
    from citycast.operators import documents as docs
    from citycast.plans import loads
    from citycast.session import new_table_name, new_work_path

    land = jobs._landing(spark, root)
    run = loads.full_forecast_load(
        land, new_table_name("full"), new_table_name("rejects"), new_table_name("quarantine"),
        new_work_path(spark, "stage/test"), new_work_path(spark, "tables/test_full"),
        new_work_path(spark, "tables/test_rejects"), new_work_path(spark, "tables/test_quarantine"))
    direct = docs.forecast_rejects(loads.listed_responses(land, loads.routed_city_rows(land)))
    assert sorted(map(tuple, run.quarantined.collect())) == sorted(map(tuple, direct.collect()))
    assert run.loaded_count == run.rows.count() and run.rejected_count == 0


def test_full_load_with_nothing_to_load_is_a_no_op(spark, root):
    from citycast.plans import loads
    from citycast.session import new_table_name, new_work_path

    land = jobs._landing(spark, root)
    land.responses = land.responses.limit(0)
    run = loads.full_forecast_load(
        land, new_table_name("full"), new_table_name("rejects"), new_table_name("quarantine"),
        new_work_path(spark, "stage/empty"), new_work_path(spark, "tables/empty_full"),
        new_work_path(spark, "tables/empty_rejects"), new_work_path(spark, "tables/empty_q"))
    assert run.rows.count() == 0 and run.loaded_count == 0 and run.rejected_count == 0
    assert len(run.rows.columns) == 28


def test_enriched_full_loads_and_mismatch(spark, root, parts):
    codes = read_table(spark, root, "continent_codes").toPandas()
    names = read_table(spark, root, "continent_names").toPandas()
    pairs = parts["chosen"].merge(parts["cities"], on=["run_date", "slug"], suffixes=("_c", ""))

    core = parts["core"]
    keyed = codes[codes.cca2.notna()].rename(columns={"cca2": "country"})[["country", "continent"]]
    enriched = pairs[["run_date", "city"]].merge(core, on=["run_date", "city"]).merge(
        keyed, on="country", how="left")
    enriched = enriched.assign(date=pd.to_datetime(enriched.date).dt.date)
    cols = ["city", "date", "hour", "temperature", "windspeed", "winddirection", "weathercode",
            "country", "continent"]
    assert bag(jobs.enriched_forecast_load(spark, root).toPandas(), cols) == bag(enriched, cols)

    full = jobs.flatten_full(spark, root).toPandas().merge(
        parts["responses"][["response_id", "run_date"]].drop_duplicates(), on="response_id")
    routes = names[names.country.notna()].rename(
        columns={"country": "country_name", "continent": "route_continent"})
    six = ["Asia", "Europe", "Africa", "North America", "South America", "Oceania"]
    routed = pairs.merge(routes, on="country_name")
    routed = routed[routed.route_continent.isin(six)]
    loaded = routed[["run_date", "city", "country_name", "route_continent"]].merge(
        full, on=["run_date", "city"])
    full_cols = [c for c in jobs.full_forecast_load(spark, root).columns]
    assert bag(jobs.full_forecast_load(spark, root).toPandas(), full_cols) == bag(loaded, full_cols)

    differs = loaded[loaded.continent.isna() | (loaded.continent != loaded.route_continent)]
    keys = ["run_date", "country_name", "city", "response_id", "route_continent", "continent"]
    g = differs.fillna({"continent": "\0"}).groupby(keys).size().reset_index(name="n_rows")
    g = g.replace({"continent": {"\0": None}})
    got = jobs.route_continent_mismatch(spark, root).toPandas()
    assert bag(got, keys + ["n_rows"]) == bag(g, keys + ["n_rows"])


def test_late_landings(spark, root, parts):
    r = parts["responses"][["response_id", "run_date", "fetched_at", "landed_at"]].drop_duplicates()
    hours = (r.landed_at - r.fetched_at).dt.total_seconds() / 3600.0
    want = (r.assign(h=hours, late=hours > 24).groupby("run_date")
            .agg(n_responses=("response_id", "size"), n_late=("late", "sum"), max_delay_hours=("h", "max"))
            .reset_index())
    want = want.assign(n_late=want.n_late.astype(int), max_delay_hours=want.max_delay_hours.round(6))
    got = jobs.late_landings_by_run(spark, root).toPandas()
    got = got.assign(max_delay_hours=got.max_delay_hours.round(6))
    cols = ["run_date", "n_responses", "n_late", "max_delay_hours"]
    assert bag(got, cols) == bag(want, cols)
    assert int(got.n_late.sum()) > 0
