"""Results do not depend on the session time zone or on how the data is partitioned."""

import os

from citycast import jobs
from citycast.operators import documents as docs
from citycast.operators.responses import filter_responses
from citycast.session import read_table


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_full_flatten_independent_of_zone_and_partitions(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        base = _bag(jobs.flatten_full(spark, root))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert _bag(jobs.flatten_full(spark, root)) == base
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        raw = read_table(spark, root, "forecast_responses").repartition(17)
        codes = read_table(spark, root, "continent_codes").repartition(5)
        rows = docs.flatten_full(filter_responses(raw, columns=("response_id", "city", "body")),
                                 codes)
        assert _bag(rows) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)


def test_rejects_and_accepted_partition_the_served_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    served = jobs.filter_responses(spark, root)
    checked = docs.drop_invalid_documents(served, 40, full=True)
    rejected = {r.response_id for r in jobs.forecast_rejects(spark, root).collect()}
    accepted = {r.response_id for r in checked.filter("accepted").collect()}
    assert rejected.isdisjoint(accepted)
    assert rejected | accepted == {r.response_id for r in served.collect()}


def test_lookup_keeps_row_count_and_union_adds_up(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    parsed = jobs.parse_forecast(spark, root).filter("valid_json")
    assert jobs.lookup_continent(spark, root).count() == parsed.count()
    assert jobs.union_forecasts(spark, root).count() == (
        jobs.flatten_core(spark, root).count() + jobs.flatten_full(spark, root).count())
    report = jobs.bulk_load_report(spark, root).collect()
    assert all(r.loaded_continue + r.bad_rows == r.data_rows for r in report)
