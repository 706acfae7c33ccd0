"""Named jobs over a folder of landing tables.

Each function takes a session and the folder holding the landing tables
(``<root>/<table>.parquet``) and returns the job's result as a DataFrame.
Jobs that write (stage files, tables, databases) write under the session's
shared folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citycast import schemas as S
from citycast.functions import text as X
from citycast.operators import diagnostics as D
from citycast.operators import documents as docs
from citycast.operators import geography as G
from citycast.operators import gaps
from citycast.operators import loading
from citycast.operators import populations
from citycast.operators import profiles
from citycast.operators import responses as R
from citycast.operators import weather
from citycast.plans import live, loads, star
from citycast.session import accept_repeated_keys, new_table_name, new_work_path, read_table, stored
from citycast.sinks import files, jdbc
from citycast.sinks import tables as sinks
from citycast.sinks.tables import ensure_table
from citycast.sources import html, http, stage_csv, tables
from citycast.streaming import appends


# ----------------------------------------------------------------- inputs

def _index(spark, root):
    return read_table(spark, root, "index_pages")


def _city_pages(spark, root):
    return read_table(spark, root, "city_pages")


def _responses(spark, root):
    accept_repeated_keys(spark)
    return read_table(spark, root, "forecast_responses")


def _served(spark, root, *extra):
    """Served responses with the columns document jobs read, and ``extra`` ones."""
    return R.filter_responses(_responses(spark, root),
                              columns=["response_id", "city", "body", *extra])


def run_countries(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Countries of each run's index fetch, first ``n`` (all when None)."""
    chosen = G.run_index_fetch(_index(spark, root))
    return G.top_countries(html.extract_countries(chosen), n)


def listed_cities(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """City rows of each run joined to that run's first ``n`` countries."""
    cities = html.extract_cities(_city_pages(spark, root), "skip")
    return G.join_country_cities(run_countries(spark, root, n), cities)


def core_rows(spark: SparkSession, root: str, count: int = S.CORE_COUNT,
              extra: tuple[str, ...] = ()) -> DataFrame:
    """Core flatten of the served responses, carrying ``extra`` response columns."""
    return docs.flatten_core(_served(spark, root, *extra), count, extra)


def full_rows(spark: SparkSession, root: str, count: int = S.FULL_COUNT,
              extra: tuple[str, ...] = ()) -> DataFrame:
    """Full flatten of the served responses, carrying ``extra`` response columns."""
    codes = tables.scan_continent_codes(spark, root)
    return docs.flatten_full(_served(spark, root, *extra), codes, count, extra)


def routed_cities(spark: SparkSession, root: str) -> DataFrame:
    """Listed cities with their routing continent (all rows, routed or not)."""
    names = tables.scan_continent_names(spark, root)
    return G.join_continent_by_name(listed_cities(spark, root), names)


# ------------------------------------------------------------ geography

def top_countries(spark: SparkSession, root: str, n: int | None = 1) -> DataFrame:
    """First ``n`` countries of each run's latest index fetch, in page order; a failed run gives none."""
    return run_countries(spark, root, n)


def extract_countries(spark: SparkSession, root: str) -> DataFrame:
    """Country names and slugs of every served index page's ranking table, in page order."""
    return html.extract_countries(_index(spark, root))


def extract_cities(spark: SparkSession, root: str, on_error: str = "skip") -> DataFrame:
    """City names and population text of every served city page's first table, each page once."""
    return html.extract_cities(_city_pages(spark, root), on_error)


def join_country_cities(spark: SparkSession, root: str) -> DataFrame:
    """Each run's countries with the city rows of that run's pages of their slug (inner)."""
    return listed_cities(spark, root)


def join_city_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Listed cities with the forecast entries (first 5) fetched for their exact name on the run."""
    forecasts = core_rows(spark, root, S.CORE_COUNT, extra=("run_date",))
    joined = G.join_city_forecasts(stored(listed_cities(spark, root)), forecasts)
    return joined.select("run_date", "country_name", "city", "response_id", "entry_pos",
                         "date", "hour", "temperature")


def join_continent_by_code(spark: SparkSession, root: str) -> DataFrame:
    """Core forecast rows left-joined to every continent row of their country code."""
    joined = G.join_continent_by_code(core_rows(spark, root), tables.scan_continent_codes(spark, root))
    return joined.select("response_id", "entry_pos", "country", "lookup_row_pos", "continent")


def join_continent_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Listed cities left-joined to the continent rows of their exact country name (routing)."""
    return routed_cities(spark, root).select(
        "run_date", "country_name", "page_id", "row_pos", "city", "population",
        "lookup_row_pos", "route_continent")


def lookup_continent(spark: SparkSession, root: str) -> DataFrame:
    """Each valid document's country code with its first-match continent, else 'unknown'."""
    parsed = docs.parse_forecast(_served(spark, root)).filter("valid_json")
    return G.lookup_continent(parsed.select("response_id", "country"),
                              tables.scan_continent_codes(spark, root))


def filter_continents(spark: SparkSession, root: str) -> DataFrame:
    """Listed cities whose routing continent is one of the six fetched continents."""
    return G.filter_continents(join_continent_by_name(spark, root))


def project_basic(spark: SparkSession, root: str) -> DataFrame:
    """The seven basic forecast columns, with response and entry ids."""
    return G.project_basic(core_rows(spark, root))


def project_enriched(spark: SparkSession, root: str) -> DataFrame:
    """The nine enriched columns: basic ones, country code and continent by code."""
    joined = G.join_continent_by_code(core_rows(spark, root), tables.scan_continent_codes(spark, root))
    return G.project_enriched(joined)


def project_cities(spark: SparkSession, root: str) -> DataFrame:
    """The city list columns: country name, city, population text, routing continent."""
    return G.project_cities(routed_cities(spark, root))


def ensure_column(spark: SparkSession, root: str) -> DataFrame:
    """Continent of core rows (absent, so the default 'Unknown') and of full rows (their own)."""
    core = G.ensure_column(core_rows(spark, root))
    full = G.ensure_column(full_rows(spark, root))
    pick = ["response_id", "entry_pos", "source", "continent"]
    return (core.withColumn("source", F.lit("core")).select(*pick)
            .unionByName(full.withColumn("source", F.lit("full")).select(*pick)))


def union_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Core and full forecast rows stacked by column name, missing columns null."""
    schema = S.struct([("response_id", S.T.LongType()), ("entry_pos", S.T.IntegerType())]
                      + [(n, S.T.DoubleType() if n == "winddirection" else t)
                         for n, t in S.FULL_COLUMNS])
    return G.union_forecasts([core_rows(spark, root), full_rows(spark, root)], schema)


# ------------------------------------------------------------ documents

def filter_responses(spark: SparkSession, root: str) -> DataFrame:
    """Served forecast responses (status 200), each response once."""
    return R.filter_responses(_responses(spark, root))


def parse_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per served response: JSON validity, entry count and the city object's typed fields."""
    return docs.parse_forecast(_served(spark, root))


def limit_entries(spark: SparkSession, root: str, count: int = S.FULL_COUNT) -> DataFrame:
    """Per valid document: entries kept under ``count`` and the first and last kept dt."""
    return docs.limit_entries(_served(spark, root), count)


def drop_invalid_documents(spark: SparkSession, root: str, count: int = S.CORE_COUNT) -> DataFrame:
    """Whole-document accept or reject with the core keys over the first ``count`` entries."""
    return docs.drop_invalid_documents(_served(spark, root), count, full=False)


def drop_invalid_documents_full(spark: SparkSession, root: str,
                                count: int = S.FULL_COUNT) -> DataFrame:
    """Whole-document accept or reject with every full-flatten key over the first ``count`` entries."""
    return docs.drop_invalid_documents(_served(spark, root), count, full=True)


def flatten_core(spark: SparkSession, root: str, count: int = S.CORE_COUNT) -> DataFrame:
    """One ten-column row per kept entry of each document the core check accepts."""
    return core_rows(spark, root, count)


def flatten_full(spark: SparkSession, root: str, count: int = S.FULL_COUNT) -> DataFrame:
    """One 28-column row per kept entry of each document the full check accepts."""
    return full_rows(spark, root, count)


def _quarantine(spark, kind, rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new quarantine table and return the table."""
    columns = [(f.name, f.dataType) for f in rows.schema.fields]
    name = _new_table(spark, kind, columns)
    rows.write.insertInto(name)
    return spark.table(name)


def forecast_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Documents the full check rejects, with a reason, written to a quarantine table."""
    rejects = docs.forecast_rejects(_served(spark, root, "run_date"))
    return _quarantine(spark, "forecast_rejects", rejects)


def primary_condition(spark: SparkSession, root: str) -> DataFrame:
    """First weather condition of every entry, nulls for an empty or absent list."""
    return docs.primary_condition(_served(spark, root))


def epoch_date_hour(spark: SparkSession, root: str) -> DataFrame:
    """Every entry's epoch seconds as UTC date and time-of-day text."""
    return docs.entry_times(_served(spark, root))


def epoch_datetime(spark: SparkSession, root: str) -> DataFrame:
    """Each valid document's sunrise and sunset as UTC date-time text."""
    return docs.sun_times(_served(spark, root))


# ---------------------------------------------------------------- text

def strip_text(spark: SparkSession, root: str) -> DataFrame:
    """Lookup country names with outer Unicode white space removed."""
    names = tables.scan_continent_names(spark, root)
    return names.select("row_pos", F.col("country").alias("raw"),
                        X.strip_text(F.col("country")).alias("stripped"))


def slugify(spark: SparkSession, root: str) -> DataFrame:
    """Each statistics country name as the slug of its city page path."""
    stats = read_table(spark, root, "country_stats")
    return stats.select("place", "country", X.slugify(F.col("country")).alias("slug"))


def city_page_path(spark: SparkSession, root: str) -> DataFrame:
    """The city page path of every country on every served index page."""
    countries = html.extract_countries(_index(spark, root))
    return countries.select("fetch_id", "row_pos", X.city_page_path(F.col("slug")).alias("path"))


# ---------------------------------------------------------------- scans

def scan_continent_codes(spark: SparkSession, root: str) -> DataFrame:
    """The continent-by-code lookup exactly as stored, in file order."""
    return tables.scan_continent_codes(spark, root)


def scan_continent_names(spark: SparkSession, root: str) -> DataFrame:
    """The continent-by-name lookup exactly as stored, in file order."""
    return tables.scan_continent_names(spark, root)


def scan_country_stats(spark: SparkSession, root: str,
                       columns=tables.COUNTRY_STATS_COLUMNS) -> DataFrame:
    """The country statistics keeping only the named columns."""
    return tables.scan_country_stats(spark, root, columns)


# ---------------------------------------------------------- diagnostics

def failed_requests(spark: SparkSession, root: str) -> DataFrame:
    """Forecast requests without a usable response, classed, with retry success, quarantined."""
    return _quarantine(spark, "failed_requests", R.failed_requests(_responses(spark, root)))


def failed_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose latest index fetch failed or lacks the ranking table."""
    return D.failed_runs(_index(spark, root))


def skipped_city_pages(spark: SparkSession, root: str) -> DataFrame:
    """City page fetches that give no rows, with the reason, quarantined."""
    return _quarantine(spark, "skipped_city_pages", D.skipped_city_pages(_city_pages(spark, root)))


def countries_without_cities(spark: SparkSession, root: str) -> DataFrame:
    """Listed countries that no city row of the same run and slug matches."""
    cities = html.extract_cities(_city_pages(spark, root), "skip")
    return D.countries_without_cities(run_countries(spark, root), cities)


def cities_without_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Listed (run, city) pairs without forecast rows, with stored and served counts."""
    forecasts = core_rows(spark, root, S.CORE_COUNT, extra=("run_date",))
    return D.cities_without_forecast(listed_cities(spark, root), forecasts,
                                     R.distinct_responses(_responses(spark, root)))


def unrouted_cities(spark: SparkSession, root: str) -> DataFrame:
    """City rows the continent routing drops, counted by country and raw routing value."""
    return D.unrouted_cities(routed_cities(spark, root))


def lookup_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys listed more than once in either continent lookup."""
    return D.lookup_key_conflicts(tables.scan_continent_codes(spark, root),
                                  tables.scan_continent_names(spark, root))


def unmatched_country_codes(spark: SparkSession, root: str) -> DataFrame:
    """Country codes sent in documents that no continent-by-code row matches."""
    parsed = docs.parse_forecast(_served(spark, root)).filter("valid_json")
    return D.unmatched_country_codes(parsed, tables.scan_continent_codes(spark, root))


def city_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """City names listed under more than one country on the same run."""
    return D.city_name_collisions(listed_cities(spark, root))


def duplicate_forecast_keys(spark: SparkSession, root: str) -> DataFrame:
    """Forecast slots (city, country, date, hour) present in more than one full row."""
    return D.duplicate_forecast_keys(full_rows(spark, root, extra=("run_date",)))


# ------------------------------------------------------------ stage files

def _stage_files(spark, root):
    return read_table(spark, root, "stage_files")


def scan_stage_csv(spark: SparkSession, root: str, layout: str = "basic") -> DataFrame:
    """Rows of every stage file of ``layout`` by position, all text, corrupt lines flagged."""
    return stage_csv.scan_stage_csv(_stage_files(spark, root), layout)


def scan_skip_empty(spark: SparkSession, root: str, layout: str = "full") -> DataFrame:
    """Well-formed rows of the stage files of ``layout``; blank and header-only files add none."""
    return stage_csv.scan_skip_empty(_stage_files(spark, root), layout)


def cast_to_sink(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed basic stage rows coerced to the sink types, with a flag for failed fields."""
    scanned = stage_csv.scan_stage_csv(_stage_files(spark, root), "basic")
    return loading.cast_to_sink(scanned.filter(~F.col("_corrupt")), "basic")


REJECTED_LINES = [("file_name", S.T.StringType()), ("line_no", S.T.IntegerType()), ("line", S.T.StringType())]


def _new_table(spark, kind, columns, partition_by=()):
    name = new_table_name(f"citycast_{kind}")
    ensure_table(spark, name, columns, new_work_path(spark, f"tables/{kind}"), partition_by)
    return name


def bulk_load_skip_file(spark: SparkSession, root: str, layout: str = "basic") -> DataFrame:
    """Load stage files of ``layout`` into a new table; a file with a bad row loads nothing."""
    target = _new_table(spark, f"{layout}_load", S.LAYOUTS[layout])
    return loading.bulk_load_skip_file(_stage_files(spark, root), target, layout).loaded


def bulk_load_continue(spark: SparkSession, root: str, layout: str = "full") -> DataFrame:
    """Load stage files of ``layout`` into a new table, rejecting only bad lines; per-line outcome."""
    target = _new_table(spark, f"{layout}_load", S.LAYOUTS[layout])
    rejects = _new_table(spark, f"{layout}_rejects", REJECTED_LINES)
    return loading.bulk_load_continue(_stage_files(spark, root), target, rejects, layout).loaded


def migrate_forecast_tables(spark: SparkSession, root: str) -> DataFrame:
    """Good lines of the stage files of all three layouts, moved into one 28-column table."""
    return loading.migrate_layouts(_stage_files(spark, root), _new_table(spark, "migrated", S.FULL_TABLE),
                                   _new_table(spark, "migrated_rejects", REJECTED_LINES))


def bulk_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per stage file: data rows, bad rows, and rows each load policy would load."""
    return loading.bulk_load_report(_stage_files(spark, root))


# ------------------------------------------------------------------ sinks

def write_stage_csv(spark: SparkSession, root: str) -> DataFrame:
    """Core forecast rows written as a header CSV stage folder and read back."""
    path = new_work_path(spark, "stage/core")
    files.write_stage_csv(core_rows(spark, root), path)
    return files.read_stage_csv(spark, path, S.struct(S.CORE_COLUMNS))


def write_by_continent(spark: SparkSession, root: str) -> DataFrame:
    """Full-load rows written one folder per routing continent and read back."""
    path = new_work_path(spark, "stage/by_continent")
    rows = loads.full_rows(_landing(spark, root))
    files.write_by_continent(rows, path)
    back = files.read_by_continent(spark, path, S.struct(S.FULL_COLUMNS + [
        ("route_continent", S.T.StringType())]))
    return back.select("route_continent", "city", "date", "hour", "temperature", "country",
                       "continent")


def append_jdbc(spark: SparkSession, root: str) -> DataFrame:
    """Append the basic rows twice to an empty table of a database held by this process."""
    url = f"jdbc:derby:memory:{new_table_name('citycast')};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = G.project_basic(core_rows(spark, root)).select(
        "city", F.col("date").cast("date").alias("date"), "hour", "temperature", "windspeed",
        "winddirection", "weathercode")
    for _ in range(2):
        jdbc.append_jdbc(rows, url, "weather_forecast", props,
                         column_types="city VARCHAR(32672), hour VARCHAR(8)")
    return jdbc.read_jdbc(spark, url, "weather_forecast", props, split_by="date")


def append_atomic(spark: SparkSession, root: str) -> DataFrame:
    """Load the latest run date onto a table already holding every earlier run."""
    columns = S.FULL_COLUMNS + [("run_date", S.T.DateType())]
    target = _new_table(spark, "atomic", columns, partition_by=("run_date",))
    rows = full_rows(spark, root, extra=("run_date",)).select(*S.names(columns))
    last = _responses(spark, root).agg(F.max("run_date")).first()[0]
    earlier = sinks.append_atomic(rows.filter(F.col("run_date") < last), target)
    latest = sinks.append_atomic(rows.filter(F.col("run_date") >= last), target)
    return earlier.unionByName(latest)


def upsert_latest_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Merge every forecast entry into a keyed table, keeping the latest fetch per slot."""
    target = _new_table(spark, "latest", appends.LATEST_TARGET, partition_by=("date",))
    appends.merge_latest_forecasts(full_rows(spark, root, extra=("fetched_at",)), target)
    return appends.latest_forecasts(spark, target)


# ------------------------------------------------------------------ loads

def _landing(spark, root) -> loads.Landing:
    return loads.Landing(_index(spark, root), _city_pages(spark, root), _responses(spark, root),
                         tables.scan_continent_codes(spark, root),
                         tables.scan_continent_names(spark, root))


def _loaded(spark, run: loads.LoadRun) -> DataFrame:
    """Store the report of failed runs and return the loaded rows."""
    run.failed_runs.write.parquet(new_work_path(spark, "reports/failed_runs"))
    return run.rows


def basic_forecast_load(spark: SparkSession, root: str, n: int | None = 1) -> DataFrame:
    """Daily basic load of the first ``n`` countries of each run into a new table."""
    name = new_table_name("citycast_basic")
    return _loaded(spark, loads.basic_forecast_load(_landing(spark, root), name,
                                                    new_work_path(spark, "tables/basic"), n))


def _enriched_load(spark, land):
    name = new_table_name("citycast_enriched")
    run = loads.enriched_forecast_load(land, name,
                                       new_work_path(spark, "stage/enriched"),
                                       new_work_path(spark, "tables/enriched"))
    return _loaded(spark, run)


def enriched_forecast_load(spark: SparkSession, root: str) -> DataFrame:
    """Daily enriched load of every country, staged as CSV and bulk-loaded by file."""
    return _enriched_load(spark, _landing(spark, root))


def _full_load(spark, land):
    run = loads.full_forecast_load(
        land, new_table_name("citycast_full"),
        new_table_name("citycast_full_rejects"), new_table_name("citycast_full_quarantine"),
        new_work_path(spark, "stage/full"), new_work_path(spark, "tables/full"),
        new_work_path(spark, "tables/full_rejects"), new_work_path(spark, "tables/full_quarantine"))
    return _loaded(spark, run)


def full_forecast_load(spark: SparkSession, root: str) -> DataFrame:
    """Daily full load of routed cities, staged per continent and bulk-loaded by row."""
    return _full_load(spark, _landing(spark, root))


def reload_runs(spark: SparkSession, root: str) -> DataFrame:
    """Full load of every run from what landed on its day, then again for runs with late responses."""
    target = _new_table(spark, "reloaded", S.FULL_COLUMNS + [("run_date", S.T.DateType())], ("run_date",))
    loads.reload_late_runs(_landing(spark, root), target)
    return spark.table(target).select("run_date", *S.names(S.FULL_COLUMNS))


# Database types of the basic forecast table.
DATABASE_COLUMNS = {"city": "VARCHAR(255)", "date": "DATE", "hour": "TIME", "temperature": "DOUBLE PRECISION",
                    "windspeed": "DOUBLE PRECISION", "winddirection": "DOUBLE PRECISION", "weathercode": "INTEGER"}


def transactional_database_load(spark: SparkSession, root: str, n: int | None = 30, url: str | None = None,
                                table: str = "weather_forecast", properties: dict | None = None) -> DataFrame:
    """Basic rows of each run loaded into a database table, one transaction per run.

    Without ``url``, the table lives in a database that only this process sees. Runs that
    the table refuses are reported under the work folder.
    """
    if url is None:
        url = f"jdbc:derby:memory:{new_table_name('citycast')};create=true"
        properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = loads.basic_rows(_landing(spark, root), n)
    report = jdbc.append_runs(rows, url, table, DATABASE_COLUMNS, properties=properties)
    report.filter("error is not null").write.parquet(new_work_path(spark, "reports/failed_database_runs"))
    as_text = ", ".join(f'CAST("{c}" AS CHAR(8)) AS "{c}"' if c == "hour" else f'"{c}"' for c in DATABASE_COLUMNS)
    return jdbc.read_jdbc(spark, url, f"(SELECT {as_text} FROM {table}) loaded", properties, split_by="date")


def forecast_for_continent(spark: SparkSession, root: str, continent: str = "Asia") -> DataFrame:
    """One routing continent's share of the full load, as its own stage output."""
    return loads.forecast_for_continent(_landing(spark, root), continent,
                                        new_work_path(spark, "stage/continent"))


def route_continent_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Full-load rows whose continent by code differs from their routing continent."""
    rows = loads.full_rows(_landing(spark, root),
                           extra=("run_date", "country_name", "response_id"))
    return D.route_continent_mismatch(rows).select(
        "run_date", "country_name", "city", "response_id", "route_continent", "continent",
        "n_rows")


# -------------------------------------------------------------- streaming

# Landed files per micro-batch: bounds each batch's size, and so its anti-join and write.
STREAM_FILES_PER_BATCH = 1000


def _stream_job(spark, root, transform, columns, kind, target, folder):
    """Run one stream into ``target`` until its input is used up.

    A caller that names the table and the folder of its data and progress
    resumes there on the next call; otherwise both are new.
    """
    target = target or new_table_name(f"citycast_{kind}")
    folder = folder or new_work_path(spark, f"streams/{kind}")
    location, checkpoint = f"{folder}/table", f"{folder}/progress"
    stream = appends.landed_responses(spark, f"{root}/forecast_responses.parquet",
                                      max_files_per_trigger=STREAM_FILES_PER_BATCH)
    return appends.incremental_append(spark, stream, transform, target, columns, location,
                                      checkpoint)


def incremental_forecast_append(spark: SparkSession, root: str, target: str | None = None,
                                folder: str | None = None) -> DataFrame:
    """Stream landed responses into a full-forecast table, each response once."""
    codes = tables.scan_continent_codes(spark, root)
    out = _stream_job(spark, root, appends.full_forecast_rows(codes), appends.FULL_TARGET,
                      "stream_full", target, folder)
    return out.select("response_id", "entry_pos", *S.names(S.FULL_COLUMNS))


def stream_forecast_rejects(spark: SparkSession, root: str, target: str | None = None,
                            folder: str | None = None) -> DataFrame:
    """Stream landed responses' full-check rejects into a quarantine, each once."""
    out = _stream_job(spark, root, appends.reject_rows, appends.REJECT_TARGET, "stream_rejects",
                      target, folder)
    return out.select("response_id", "city", "run_date", "reason", "landed_at")


def stream_basic_forecast(spark: SparkSession, root: str, target: str | None = None,
                          folder: str | None = None) -> DataFrame:
    """Stream landed responses' basic rows into a table, each response once."""
    out = _stream_job(spark, root, appends.basic_forecast_rows, appends.BASIC_TARGET,
                      "stream_basic", target, folder)
    return out.select("response_id", "entry_pos", "city", "date", "hour", "temperature",
                      "windspeed", "winddirection", "weathercode")


def stream_latest_forecast(spark: SparkSession, root: str, target: str | None = None, folder: str | None = None) -> DataFrame:
    """Stream landed responses into the keyed table of newest forecasts, which can be read meanwhile."""
    target = target or new_table_name("citycast_stream_latest")
    folder = folder or new_work_path(spark, "streams/stream_latest")
    ensure_table(spark, target, appends.LATEST_TARGET, f"{folder}/table", ("date",))
    stream = appends.landed_responses(spark, f"{root}/forecast_responses.parquet", STREAM_FILES_PER_BATCH)
    appends.merge_stream(stream, tables.scan_continent_codes(spark, root), target, f"{folder}/progress")
    return appends.latest_forecasts(spark, target)


# ---------------------------------------------------------------- fetching

# Where fetch jobs send requests unless the session names a service: a closed
# local port, so that without a configured service every request fails in transport.
OFFLINE_BASE_URL = "http://127.0.0.1:9"


def forecast_requests(spark: SparkSession, root: str, count: int = S.FULL_COUNT) -> DataFrame:
    """One forecast request per listed city row: path, city name, entry count and metric units."""
    cities = html.extract_cities(_city_pages(spark, root), "skip")
    return http.forecast_requests(cities, count)


def _fetch_conf(spark):
    base = spark.conf.get("citycast.fetch.baseUrl", OFFLINE_BASE_URL)
    key = spark.conf.get("citycast.forecast.apiKey", None) or None
    return base, key


def http_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Fetch the forecast of every listed city row and store the responses once.

    The service and key come from the session settings ``citycast.fetch.baseUrl``
    and ``citycast.forecast.apiKey``; ``citycast.fetch.pause`` sets the seconds between requests.
    """
    base, key = _fetch_conf(spark)
    requests = stored(forecast_requests(spark, root, S.FULL_COUNT))
    fetched = http.http_fetch(requests, base, key, require_key=False,
                              min_interval_s=float(spark.conf.get("citycast.fetch.pause", "0")), timeout_s=5.0,
                              parallelism=1 + requests.count() // live.TASK_REQUESTS)
    return stored(fetched, "landing/forecast_fetches")


def live_daily_run(spark: SparkSession, root: str) -> DataFrame:
    """Fetch today's index page, its first country's city page and their forecasts, then load.

    The basic load runs over the fetched and the stored landing tables. A run whose
    index fetch fails fetches nothing else; forecast requests need an API key.
    """
    land = _landing(spark, root)
    run = live.fetch_run(land, *_fetch_conf(spark), new_work_path(spark, "landing/live"), 1, S.CORE_COUNT, live.today())
    return loads.basic_forecast_load(live.with_run(land, run), new_table_name("citycast_live_basic"),
                                     new_work_path(spark, "tables/live_basic")).rows


def live_bulk_load(spark: SparkSession, root: str, layout: str = "full", landing_path: str | None = None) -> DataFrame:
    """Fetch all countries' cities of today and their forecasts, then run the full or the enriched load.

    The full load asks for one continent after another. With the ``landing_path`` of a run
    that broke off, only what it lacks is fetched.
    """
    land, full = _landing(spark, root), layout == "full"
    run = live.fetch_run(land, *_fetch_conf(spark), landing_path or new_work_path(spark, "landing/live"), None,
                         S.FULL_COUNT if full else S.CORE_COUNT, live.today(), by_continent=full, attempts=4)
    return _full_load(spark, live.with_run(land, run)) if full else _enriched_load(spark, live.with_run(land, run))


# ---------------------------------------------------------------- reports

def _all_forecasts(spark, root):
    return full_rows(spark, root, extra=("run_date", "fetched_at"))


def city_population_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which each listed city's population stayed the same over the daily runs."""
    return populations.population_history(html.extract_cities(_city_pages(spark, root), "skip"))


def daily_city_weather(spark: SparkSession, root: str) -> DataFrame:
    """Each city's weather per day, from the newest forecast of every hour."""
    return weather.daily_city_weather(_all_forecasts(spark, root))


def country_daily_weather(spark: SparkSession, root: str) -> DataFrame:
    """Each country's weather per day, its cities weighted by population."""
    return weather.country_daily_weather(city_population_history(spark, root), daily_city_weather(spark, root),
                                         read_table(spark, root, "country_stats"))


def forecast_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How far forecasts moved before their day came, by country and days ahead."""
    return weather.forecast_revisions(_all_forecasts(spark, root))


def weather_spells(spark: SparkSession, root: str) -> DataFrame:
    """When each city's rain, snow or clear sky begins and ends."""
    return weather.weather_spells(_all_forecasts(spark, root))


def fill_missing_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Earlier forecasts for listed cities that a run has none for; those still without go to a table."""
    filled = gaps.fill_missing_forecasts(listed_cities(spark, root), _all_forecasts(spark, root))
    _quarantine(spark, "open_holes", filled.still_open)
    return filled.rows


def forecast_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """The city dimension of a new pair of tables: newest forecasts, and the cities they are for."""
    dimension = _new_table(spark, "cities", star.CITY_DIMENSION)
    facts = _new_table(spark, "facts", star.FORECAST_FACTS)
    star.build_star(_all_forecasts(spark, root), city_population_history(spark, root),
                    read_table(spark, root, "country_stats"), dimension, facts)
    return spark.table(dimension)


def forecast_profile_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Range, nulls and variety of every full forecast column per run, to notice changed units or blanks."""
    return profiles.forecast_profile(full_rows(spark, root, extra=("run_date",)))


def forecast_field_history(spark: SparkSession, root: str) -> DataFrame:
    """Which fields forecast documents hold, of which types and since when."""
    return profiles.field_history(_served(spark, root, "run_date"))


def forecast_coverage_by_run(spark: SparkSession, root: str) -> DataFrame:
    """How complete each run's load is, from listed countries to cities with forecast rows."""
    city_rows = stored(listed_cities(spark, root))
    forecasts = core_rows(spark, root, S.CORE_COUNT, extra=("run_date",))
    return D.forecast_coverage(run_countries(spark, root), city_rows, _responses(spark, root),
                               forecasts)


def continent_route_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run and routing continent, city rows routed and full forecast rows produced."""
    land = _landing(spark, root)
    routed = stored(loads.routed_city_rows(land))
    rows = loads.full_rows(land, extra=("run_date",), routed=routed)
    return D.continent_routes(routed, rows)


def late_landings_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per run, how many stored responses landed more than a day after their fetch."""
    return D.late_landings(_responses(spark, root))
