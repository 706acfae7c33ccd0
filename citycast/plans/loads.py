"""Daily forecast loads over stored pages and responses.

Each load is one Catalyst plan from the stored tables to its rows, followed by
its sink steps. Responses are narrowed to the (run, city) pairs a run lists
before any body is parsed, so a load of few countries parses few documents.

- basic: the first N countries of each run, seven columns, appended in one commit.
- enriched: every country, continent joined by code, staged as CSV per run and
  bulk-loaded by position, a file with a bad row rejected whole.
- full: cities routed by continent name to six continents, 28 columns with the
  continent looked up by code, staged per routing continent and bulk-loaded
  keeping good rows; rejected documents are quarantined.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citycast import schemas as S
from citycast.operators import diagnostics as D
from citycast.operators import documents as docs
from citycast.operators import geography as G
from citycast.operators.responses import filter_responses
from citycast.sinks import files
from citycast.session import new_work_path, stored
from citycast.sinks.tables import append_by_position, ensure_table, replace_runs
from citycast.sources import html


@dataclass
class Landing:
    """The stored inputs of a load."""
    index_pages: DataFrame
    city_pages: DataFrame
    responses: DataFrame
    continent_codes: DataFrame | None = None
    continent_names: DataFrame | None = None


@dataclass
class LoadRun:
    """Outcome of one load: the rows it loaded and what it set aside."""
    rows: DataFrame
    failed_runs: DataFrame
    loaded_count: int | None = None
    rejected_count: int | None = None
    rejected: DataFrame | None = None
    quarantined: DataFrame | None = None


def listed_cities(land: Landing, n: int | None) -> DataFrame:
    """City rows of each run's first ``n`` countries (all when None)."""
    chosen = G.run_index_fetch(land.index_pages)
    countries = G.top_countries(html.extract_countries(chosen), n)
    cities = html.extract_cities(land.city_pages, "skip")
    return G.join_country_cities(countries, cities)


def listed_responses(land: Landing, city_rows: DataFrame) -> DataFrame:
    """Served responses whose run and exact city name some city row lists.

    ``city_rows`` are stored, so the engine knows their size and sends the pairs to
    the responses where they fit, instead of shuffling response bodies.
    """
    served = filter_responses(land.responses, columns=("response_id", "city", "run_date", "body"))
    return served.join(city_rows.select("run_date", "city"), ["run_date", "city"], "left_semi")


def basic_rows(land: Landing, n: int | None = 1) -> DataFrame:
    """Seven basic columns and run_date per (city row, response, entry), date typed as DATE."""
    city_rows = stored(listed_cities(land, n))
    core = docs.flatten_core(listed_responses(land, city_rows), S.CORE_COUNT, extra=("run_date",))
    rows = core.join(city_rows.select("run_date", "city"), ["run_date", "city"])
    return rows.select("city", F.col("date").cast("date").alias("date"), "hour", "temperature",
                       "windspeed", "winddirection", "weathercode", "run_date")


def basic_forecast_load(land: Landing, target: str, location: str | None = None,
                        n: int | None = 1) -> LoadRun:
    """Append the basic rows of every run to ``target`` in one commit."""
    spark = land.index_pages.sparkSession
    ensure_table(spark, target, S.BASIC_TABLE, location)
    append_by_position(basic_rows(land, n).drop("run_date"), target)
    return LoadRun(spark.table(target), D.failed_runs(land.index_pages))


def enriched_rows(land: Landing) -> DataFrame:
    """Basic rows of every country with the response's country code and continent by code."""
    city_rows = stored(listed_cities(land, None))
    core = docs.flatten_core(listed_responses(land, city_rows), S.CORE_COUNT, extra=("run_date",))
    joined = G.join_continent_by_code(core, land.continent_codes)
    rows = joined.join(city_rows.select("run_date", "city"), ["run_date", "city"])
    return rows.select("run_date", "city", F.col("date").cast("date").alias("date"), "hour",
                       "temperature", "windspeed", "winddirection", "weathercode",
                       "country", "continent")


def parse_stage_folder(spark: SparkSession, path: str, columns,
                       partition_columns=()) -> DataFrame:
    """Parse a header CSV stage folder by position into typed rows, once.

    Each row carries ``_corrupt_record`` (the raw line when it does not parse)
    and ``_file``. The parsed rows are written to a staging table and read
    back, so that good and bad rows are split from stored rows and the files
    are not parsed again.
    """
    extra = [(c, T.StringType()) for c in partition_columns]
    schema = S.struct(list(columns) + [("_corrupt_record", T.StringType())] + extra)
    parsed = files.restore_empty_text(
        spark.read.schema(schema)
        .options(header="true", quote='"', escape='"', multiLine="true", mode="PERMISSIVE",
                 columnNameOfCorruptRecord="_corrupt_record",
                 emptyValue=files.EMPTY_TEXT_PLACEHOLDER)
        .csv(path)
        .select("*", F.col("_metadata.file_path").alias("_file")))
    staging = new_work_path(spark, "staging")
    parsed.write.parquet(staging)
    return spark.read.parquet(staging)


def load_stage_csv_skip_run(spark: SparkSession, path: str, columns, target: str,
                            run_column: str) -> tuple[int, int, DataFrame]:
    """Bulk-load a CSV stage folder by position; a run with a bad row loads nothing.

    A run's rows may be spread over any number of part files. Returns loaded and
    rejected row counts and the rejected runs.
    """
    rows = parse_stage_folder(spark, path, columns, (run_column,))
    runs = (rows.groupBy(run_column)
            .agg(F.count(F.lit(1)).alias("rows"), F.count("_corrupt_record").alias("bad_rows"))
            .collect())
    kind = rows.schema[run_column].dataType.simpleString()
    rejected = spark.createDataFrame([tuple(r) for r in runs if r["bad_rows"]],
                                     f"{run_column} {kind}, rows bigint, bad_rows bigint")
    good = rows.join(F.broadcast(rejected.select(run_column)), run_column, "left_anti")
    append_by_position(good.select(*S.names(columns)), target)
    loaded = sum(r["rows"] for r in runs if not r["bad_rows"])
    return loaded, sum(r["rows"] for r in runs if r["bad_rows"]), rejected


def enriched_forecast_load(land: Landing, target: str, stage_path: str,
                           location: str | None = None) -> LoadRun:
    """Stage each run's enriched rows as header CSV, then bulk-load them by position."""
    spark = land.index_pages.sparkSession
    ensure_table(spark, target, S.ENRICHED_TABLE, location)
    rows = enriched_rows(land)
    rows.write.mode("errorifexists").partitionBy("run_date").options(**files.CSV_WRITE).csv(stage_path)
    loaded, rejected, bad_runs = load_stage_csv_skip_run(
        spark, stage_path, S.ENRICHED_TABLE, target, "run_date")
    return LoadRun(spark.table(target), D.failed_runs(land.index_pages), loaded, rejected,
                   rejected=bad_runs)


def routed_city_rows(land: Landing, continents=S.ROUTED_CONTINENTS) -> DataFrame:
    """City rows of every country whose routing continent is one of ``continents``."""
    city_rows = listed_cities(land, None)
    routed = G.join_continent_by_name(city_rows, land.continent_names)
    return G.filter_continents(routed, continents)


def checked_documents(land: Landing, routed: DataFrame) -> DataFrame:
    """The full check of every listed response, stored once with its kept entries.

    Rows and rejects of the full load both come from this one parse and check.
    """
    checked = docs.check_documents(listed_responses(land, routed), S.FULL_COUNT, full=True)
    return stored(docs.with_place(checked).select("response_id", "city", "run_date", "place",
                                                  "kept_list", "reason", "accepted"))


def full_rows(land: Landing, continents=S.ROUTED_CONTINENTS,
              extra: tuple[str, ...] = (), routed: DataFrame | None = None,
              checked: DataFrame | None = None) -> DataFrame:
    """The 28 full columns per (routed city row, response, entry), with ``route_continent``.

    ``extra`` city-row or response columns (such as run_date, country_name or
    response_id) are carried along. ``routed`` may pass city rows already routed,
    and ``checked`` their stored document check.
    """
    if routed is None:
        routed = stored(routed_city_rows(land, continents))
    if checked is None:
        full = docs.flatten_full(listed_responses(land, routed), land.continent_codes,
                                 S.FULL_COUNT, extra=("run_date",))
    else:
        full = docs.flatten_checked_full(checked, land.continent_codes, extra=("run_date",))
    cities = routed.select("run_date", "city", "route_continent",
                           *[c for c in extra if c in ("country_name", "page_id", "row_pos")])
    rows = full.join(cities, ["run_date", "city"])
    keep = [c for c in extra if c not in S.names(S.FULL_COLUMNS)]
    return rows.select(*S.names(S.FULL_COLUMNS), "route_continent", *keep)


def _full_stage_schema() -> T.StructType:
    return S.struct(S.FULL_COLUMNS + [("route_continent", T.StringType())])


def forecast_for_continent(land: Landing, continent: str, stage_path: str | None = None
                           ) -> DataFrame:
    """One continent's share of the full load, before loading, as its own stage output.

    A continent outside the six routed ones has no share and gives no rows.
    """
    routed = tuple(c for c in S.ROUTED_CONTINENTS if c == continent)
    rows = full_rows(land, routed).filter(F.col("route_continent") == continent)
    if not routed:
        rows = rows.limit(0)
    if stage_path is None:
        return rows.select(*S.names(S.FULL_COLUMNS))
    files.write_stage_csv(rows.select(*S.names(S.FULL_COLUMNS)), stage_path)
    return files.read_stage_csv(rows.sparkSession, stage_path, S.struct(S.FULL_COLUMNS))


def full_forecast_load(land: Landing, target: str, reject_table: str, quarantine_table: str,
                       stage_path: str, location: str | None = None,
                       reject_location: str | None = None,
                       quarantine_location: str | None = None) -> LoadRun:
    """Stage the routed rows per continent, then bulk-load all continents together, keeping good rows."""
    spark = land.index_pages.sparkSession
    ensure_table(spark, target, S.FULL_TABLE, location)
    ensure_table(spark, reject_table, [("file", T.StringType()), ("record", T.StringType())],
                 reject_location)
    ensure_table(spark, quarantine_table,
                 [("response_id", T.LongType()), ("city", T.StringType()),
                  ("run_date", T.DateType()), ("reason", T.StringType())], quarantine_location)
    routed = stored(routed_city_rows(land))
    checked = checked_documents(land, routed)
    rows = full_rows(land, routed=routed, checked=checked)
    (rows.write.mode("errorifexists").partitionBy("route_continent")
     .options(**files.CSV_WRITE).csv(stage_path))
    stage = parse_stage_folder(spark, stage_path, S.FULL_COLUMNS, ("route_continent",))
    good = stage.filter(F.col("_corrupt_record").isNull())
    append_by_position(good.select(*S.names(S.FULL_COLUMNS)), target)
    staged, rejected_count = stage.agg(F.count(F.lit(1)), F.count("_corrupt_record")).first()
    loaded = staged - rejected_count
    if rejected_count:
        bad = stage.filter(F.col("_corrupt_record").isNotNull()).select(
            F.col("_file").alias("file"), F.col("_corrupt_record").alias("record"))
        append_by_position(bad, reject_table)
    quarantined = docs.rejects_of(checked)
    append_by_position(quarantined.select("response_id", "city", "run_date", "reason"),
                       quarantine_table)
    return LoadRun(spark.table(target), D.failed_runs(land.index_pages), loaded, rejected_count,
                   rejected=spark.table(reject_table), quarantined=spark.table(quarantine_table))



def landed_in_time() -> Column:
    """Whether a response was stored before the end of its run date, in UTC."""
    return F.unix_seconds("landed_at") < (F.unix_date("run_date") + 1) * F.lit(86400).cast("long")


def load_runs(land: Landing, target: str, runs: list) -> None:
    """Load ``runs`` fully from the landing tables; their rows replace those in ``target``.

    ``target`` has the 28 columns and is partitioned by run_date. Only pages and responses of
    these runs are read. If the load fails, every run keeps its earlier rows.
    """
    of_runs = lambda df: df.filter(F.col("run_date").isin(runs))
    some = replace(land, index_pages=of_runs(land.index_pages), city_pages=of_runs(land.city_pages),
                   responses=of_runs(land.responses))
    replace_runs(full_rows(some, extra=("run_date",)), target, runs)


def late_runs(responses: DataFrame) -> list:
    """Run dates with a response that was stored after the end of the day."""
    late = responses.filter(~landed_in_time()).select("run_date").distinct()
    return [r[0] for r in late.orderBy("run_date").collect()]


def reload_late_runs(land: Landing, target: str) -> list:
    """Load each run from what had landed by the end of its day, then reload the runs that got later responses.

    Returns the reloaded run dates. Loading or reloading a run again gives the same rows.
    """
    in_time = replace(land, responses=land.responses.filter(landed_in_time()))
    runs = [r[0] for r in land.index_pages.select("run_date").distinct().orderBy("run_date").collect()]
    load_runs(in_time, target, runs)
    late = late_runs(land.responses)
    load_runs(land, target, late)
    return late
