"""Forecast documents: decoding, entry limits, whole-document checks and flattening.

A document is parsed once into a VARIANT. Checks run over its first ``count``
entries with higher-order functions, before anything is exploded, so that a
rejected document never produces rows. All of it stays in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citycast.functions import json as J
from citycast.functions.time import epoch_date, epoch_datetime, epoch_hour
from citycast.operators.geography import lookup_continent
from citycast.schemas import CORE_COUNT, FULL_COUNT

# Keys every kept entry must hold for the ten-column flatten.
CORE_ENTRY_PATHS = ("$.main.temp", "$.wind.speed", "$.wind.deg", "$.weather[0].id")
# Further keys every kept entry must hold for the 28-column flatten.
FULL_ENTRY_PATHS = (
    "$.main.feels_like", "$.main.temp_min", "$.main.temp_max", "$.main.pressure",
    "$.main.sea_level", "$.main.grnd_level", "$.main.humidity",
    "$.weather[0].main", "$.weather[0].description", "$.weather[0].icon",
    "$.clouds.all", "$.wind.gust", "$.visibility", "$.pop", "$.sys.pod",
)
# Keys the city object must hold once any entry is kept.
CITY_PATHS = ("$.city.country", "$.city.coord.lat", "$.city.coord.lon")


def parse_documents(served: DataFrame) -> DataFrame:
    """Replace ``body`` by ``doc`` (a VARIANT object, or null), ``valid_json`` and ``entries``.

    The body is parsed by a one-element explode: the parsed value is then a
    generated column, so later filters over it cannot be rewritten into
    expressions that parse the body again.
    """
    parsed = served.select("*", F.explode(F.array(J.parse_object(F.col("body")))).alias("doc"))
    return (parsed.drop("body")
            .withColumn("valid_json", F.col("doc").isNotNull())
            .withColumn("entries", J.array(F.col("doc"), "$.list")))


def rows_where(cond: Column, values: Column) -> Column:
    """The array ``values`` where ``cond`` holds, else null.

    Exploding it keeps rows only where ``cond`` holds, without a filter that the
    optimizer could move below the parse.
    """
    return F.when(cond, values)


def _size(c: Column) -> Column:
    return F.when(c.isNotNull(), F.size(c))


def parse_forecast(served: DataFrame) -> DataFrame:
    """One row per served response with the document's typed city fields."""
    d = parse_documents(served)
    doc = F.col("doc")
    return d.select(
        "response_id", "valid_json",
        _size(F.col("entries")).alias("n_entries"),
        J.text(doc, "$.city.name").alias("city_name"),
        J.text(doc, "$.city.country").alias("country"),
        J.number(doc, "$.city.coord.lat").alias("latitude"),
        J.number(doc, "$.city.coord.lon").alias("longitude"),
        J.epoch(doc, "$.city.sunrise").alias("sunrise"),
        J.epoch(doc, "$.city.sunset").alias("sunset"),
    )


def kept_entries(entries: Column, count: int) -> Column:
    """The first ``count`` entries; later ones take no part in any later step."""
    return F.slice(entries, 1, count)


def limit_entries(served: DataFrame, count: int = FULL_COUNT) -> DataFrame:
    """Entries kept per document, and the dt of the first and last kept entry."""
    d = parse_documents(served).filter(F.col("valid_json") & F.col("entries").isNotNull())
    kept = kept_entries(F.col("entries"), count)
    n_kept = F.size(kept)
    return d.select(
        "response_id",
        F.size("entries").alias("n_entries"),
        n_kept.alias("kept"),
        F.when(n_kept > 0, J.epoch(F.get(kept, 0), "$.dt")).alias("first_dt"),
        F.when(n_kept > 0, J.epoch(F.get(kept, n_kept - 1), "$.dt")).alias("last_dt"),
    )


def _all_present(v: Column, paths) -> Column:
    cond = F.lit(True)
    for p in paths:
        cond = cond & J.has(v, p)
    return cond


def check_documents(served: DataFrame, count: int, full: bool) -> DataFrame:
    """Add ``kept_list``, ``accepted``, ``kept`` and ``reason`` to parsed documents.

    Reasons, first that applies: invalid_json, no_list, null_time (a kept entry's
    dt, or for the full check the city's sunrise or sunset, is not a number),
    missing_field. Accepted documents have a null reason.
    """
    d = parse_documents(served)
    kept = kept_entries(F.col("entries"), count)
    entry_paths = CORE_ENTRY_PATHS + (FULL_ENTRY_PATHS if full else ())
    times_ok = F.forall(kept, lambda e: J.is_number(e, "$.dt"))
    fields_ok = F.forall(kept, lambda e: _all_present(e, entry_paths))
    any_kept = F.size(kept) > 0
    doc = F.col("doc")
    city_ok = ~any_kept | _all_present(doc, CITY_PATHS)
    if full:
        times_ok = times_ok & (~any_kept | (J.is_number(doc, "$.city.sunrise")
                                            & J.is_number(doc, "$.city.sunset")))
    reason = (F.when(~F.col("valid_json"), F.lit("invalid_json"))
              .when(F.col("entries").isNull(), F.lit("no_list"))
              .when(~times_ok, F.lit("null_time"))
              .when(~(fields_ok & city_ok), F.lit("missing_field")))
    return (d.withColumn("kept_list", kept)
            .withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull())
            .withColumn("kept", F.when(F.col("accepted"), F.size("kept_list")).otherwise(F.lit(0))))


def drop_invalid_documents(served: DataFrame, count: int = CORE_COUNT,
                           full: bool = False) -> DataFrame:
    """Accept or reject each document whole: one bad kept entry rejects all of them."""
    return check_documents(served, count, full).select("response_id", "accepted", "kept")


def rejects_of(checked: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rejected documents of a :func:`check_documents` result, with their reason."""
    return checked.select("response_id", "city", "run_date", *extra,
                          F.explode(rows_where(~F.col("accepted"), F.array("reason")))
                          .alias("reason"))


def forecast_rejects(served: DataFrame, count: int = FULL_COUNT,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """Documents the full check rejects, with the first reason that applies."""
    return rejects_of(check_documents(served, count, full=True), extra)


def _core_values(e: Column) -> list[Column]:
    dt = J.epoch(e, "$.dt")
    return [
        epoch_date(dt).alias("date"),
        epoch_hour(dt).alias("hour"),
        J.number(e, "$.main.temp").alias("temperature"),
    ]


def flatten_core(served: DataFrame, count: int = CORE_COUNT,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """One ten-column row per kept entry of each accepted document.

    ``city`` is the name asked for, not the document's; the city object's fields
    repeat on every entry. ``extra`` columns of the input are carried along.
    """
    docs = check_documents(served, count, full=False)
    doc = F.col("doc")
    per_doc = docs.select(
        "response_id", "city", *extra,
        J.number(doc, "$.city.coord.lat").alias("latitude"),
        J.number(doc, "$.city.coord.lon").alias("longitude"),
        J.text(doc, "$.city.country").alias("country"),
        F.posexplode(rows_where(F.col("accepted"), F.col("kept_list"))).alias("entry_pos", "e"),
    )
    e = F.col("e")
    return per_doc.select(
        "response_id", "entry_pos", "city", *_core_values(e),
        J.number(e, "$.wind.speed").alias("windspeed"),
        J.number(e, "$.wind.deg").alias("winddirection"),
        J.whole(e, "$.weather[0].id").alias("weathercode"),
        "latitude", "longitude", "country", *extra,
    )


def flatten_full(served: DataFrame, codes: DataFrame, count: int = FULL_COUNT,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """One 28-column row per kept entry of each document the full check accepts.

    The continent is looked up once per document by its country code, before the
    entries are exploded.
    """
    return flatten_checked_full(with_place(check_documents(served, count, full=True)), codes, extra)


def with_place(docs: DataFrame) -> DataFrame:
    """Replace ``doc`` by ``place``, its city object, which is all that rows need beside the kept entries."""
    return docs.withColumn("place", J.node(F.col("doc"), "$.city")).drop("doc")


def flatten_checked_full(docs: DataFrame, codes: DataFrame,
                         extra: tuple[str, ...] = ()) -> DataFrame:
    """The 28-column rows of a full document check made narrower by :func:`with_place`, stored or not."""
    place = F.col("place")
    per_doc = docs.select(
        "response_id", "city", *extra,
        F.explode(rows_where(F.col("accepted"), F.array("kept_list"))).alias("kept_list"),
        J.number(place, "$.coord.lat").alias("latitude"),
        J.number(place, "$.coord.lon").alias("longitude"),
        J.text(place, "$.country").alias("country"),
        epoch_datetime(J.epoch(place, "$.sunrise")).alias("sunrise"),
        epoch_datetime(J.epoch(place, "$.sunset")).alias("sunset"),
    )
    per_doc = lookup_continent(per_doc, codes)
    exploded = per_doc.select(
        "*", F.posexplode("kept_list").alias("entry_pos", "e")).drop("kept_list")
    e = F.col("e")
    return exploded.select(
        "response_id", "entry_pos", "city", *_core_values(e),
        J.number(e, "$.main.feels_like").alias("feels_like"),
        J.number(e, "$.main.temp_min").alias("temp_min"),
        J.number(e, "$.main.temp_max").alias("temp_max"),
        J.whole(e, "$.main.pressure").alias("pressure"),
        J.whole(e, "$.main.sea_level").alias("sea_level"),
        J.whole(e, "$.main.grnd_level").alias("grnd_level"),
        J.whole(e, "$.main.humidity").alias("humidity"),
        J.whole(e, "$.weather[0].id").alias("weathercode"),
        J.text(e, "$.weather[0].main").alias("weather_main"),
        J.text(e, "$.weather[0].description").alias("weather_description"),
        J.text(e, "$.weather[0].icon").alias("weather_icon"),
        J.whole(e, "$.clouds.all").alias("clouds_all"),
        J.number(e, "$.wind.speed").alias("windspeed"),
        J.whole(e, "$.wind.deg").alias("winddirection"),
        J.number(e, "$.wind.gust").alias("windgust"),
        J.whole(e, "$.visibility").alias("visibility"),
        J.number(e, "$.pop").alias("pop"),
        J.text(e, "$.sys.pod").alias("sys_pod"),
        "latitude", "longitude", "country", "sunrise", "sunset", "continent", *extra,
    )


def _all_entries(served: DataFrame) -> DataFrame:
    d = parse_documents(served).filter(F.col("valid_json") & F.col("entries").isNotNull())
    return d.select("response_id", F.posexplode("entries").alias("entry_pos", "e"))


def primary_condition(served: DataFrame) -> DataFrame:
    """First weather condition of every entry; an empty or absent list gives nulls."""
    e = F.col("e")
    return _all_entries(served).select(
        "response_id", "entry_pos",
        _size(J.array(e, "$.weather")).alias("n_conditions"),
        J.whole(e, "$.weather[0].id").alias("weathercode"),
        J.text(e, "$.weather[0].main").alias("weather_main"),
        J.text(e, "$.weather[0].description").alias("weather_description"),
        J.text(e, "$.weather[0].icon").alias("weather_icon"),
    )


def entry_times(served: DataFrame) -> DataFrame:
    """Every entry's epoch seconds with its UTC date and time-of-day text."""
    dt = J.epoch(F.col("e"), "$.dt")
    return _all_entries(served).select(
        "response_id", "entry_pos", dt.alias("dt"),
        epoch_date(dt).alias("date"), epoch_hour(dt).alias("hour"))


def sun_times(served: DataFrame) -> DataFrame:
    """Each valid document's sunrise and sunset as UTC date-time text."""
    d = parse_documents(served).filter("valid_json")
    doc = F.col("doc")
    return d.select(
        "response_id",
        epoch_datetime(J.epoch(doc, "$.city.sunrise")).alias("sunrise"),
        epoch_datetime(J.epoch(doc, "$.city.sunset")).alias("sunset"))
