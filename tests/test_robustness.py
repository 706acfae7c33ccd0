"""Inputs that a large landing area holds sooner or later: split tables, odd documents, long fields."""

import datetime
import os
import uuid

from pyspark.sql import functions as F

from citycast import jobs
from citycast import schemas as S
from citycast.functions import json as J
from citycast.functions import time as when
from citycast.plans import loads
from citycast.session import accept_repeated_keys, read_table
from citycast.sinks.tables import ensure_table
from citycast.sources import http, stage_csv


def test_streams_read_tables_of_many_part_files(spark, data_dir, scratch):
    small = os.path.join(data_dir, "sf0.001")
    for name in ("forecast_responses", "continent_codes"):
        read_table(spark, small, name).repartition(5).write.parquet(f"{scratch}/in/{name}.parquet")
    root = f"{scratch}/in"
    batch = sorted(r.response_id for r in jobs.forecast_rejects(spark, root).collect())
    args = (spark, root, f"rejects_{uuid.uuid4().hex[:8]}", f"{scratch}/stream")
    assert batch and sorted(r.response_id for r in jobs.stream_forecast_rejects(*args).collect()) == batch
    assert jobs.stream_forecast_rejects(*args).count() == len(batch)
    full = jobs.incremental_forecast_append(spark, root)
    assert full.count() == jobs.flatten_full(spark, root).count() > 0


def test_only_one_whole_object_is_a_document(spark):
    # Bodies made up for the test; several are deliberately broken.
    accept_repeated_keys(spark)
    bodies = {'{"a": 1}': 1, ' {"a": 2} ': 2, '{"a": 1, "a": 3}': 3, '{"a": 1} {"a": 2}': None, '{"a": 1} x}': None,
              '{"a": 1},{"a": 2}': None, '{"a": 1': None, "[1]": None, "": None}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = rows.select("body", J.whole(J.parse_object(F.col("body")), "$.a").alias("a")).collect()
    assert {r.body: r.a for r in got} == bodies


def test_seconds_beyond_any_date_are_null(spark):
    row = spark.range(1).select(when.epoch_date(F.lit(1_780_000_000_000_000)).alias("far"),
                                when.epoch_datetime(F.lit(1_780_000_000_000_000)).alias("text"),
                                when.epoch_date(F.lit(86_400)).alias("near")).first()
    assert (row.far, row.text, row.near) == (None, None, "1970-01-02")


def test_stage_fields_of_any_length_and_kind(spark):
    # Text made up for the test: a very long field, a line separator and a lone carriage return.
    cities = ["x" * 100_000, "a b", "a\rb", 'say ""hi""']
    lines = [f'"{c}",2026-06-01,03:00:00,1,2,3,4' for c in cities] + ['A,2026-06-01,03:00:00,1,2,3,"4']
    file = ("f.csv", "basic", "header\n" + "\n".join(lines))
    rows = stage_csv.scan_stage_csv(spark.createDataFrame([file], "file_name string, layout string, content string"))
    got = [(r._corrupt, r.city) for r in rows.orderBy("line_no").collect()]
    assert got == [(False, c.replace('""', '"')) for c in cities] + [(True, None)]


def test_one_bad_row_rejects_its_whole_run(spark, scratch):
    columns = [("city", S.T.StringType()), ("n", S.T.IntegerType())]
    # The text "bad" stands where a number belongs, on purpose.
    rows = [(datetime.date(2026, 6, d), f"c{i}", "bad" if (d, i) == (1, 7) else str(i)) for d in (1, 2) for i in range(20)]
    table = spark.createDataFrame(rows, "run_date date, city string, n string")
    for parts in (1, 6):
        path, target = f"{scratch}/stage{parts}", f"runs_{uuid.uuid4().hex[:8]}"
        table.repartition(parts).write.partitionBy("run_date").option("header", "true").csv(path)
        ensure_table(spark, target, columns, f"{scratch}/{target}")
        loaded, rejected, runs = loads.load_stage_csv_skip_run(spark, path, columns, target, "run_date")
        assert (loaded, rejected, spark.table(target).count()) == (20, 20, 20)
        assert [str(r.run_date) for r in runs.collect()] == ["2026-06-01"]


def _answer(url, timeout):
    return 200, "ok", None


def test_fetch_time_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        requests = spark.createDataFrame([("k", "/p", {})], "key string, path string, params map<string,string>")
        got = http.http_fetch(requests, "http://example.invalid", transport=_answer, parallelism=1)
        seconds = got.select(F.unix_timestamp("fetched_at").alias("s")).first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert abs(seconds - datetime.datetime.now().timestamp()) < 600
