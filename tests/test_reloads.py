"""Runs are replaced or loaded whole, or not at all."""

import datetime
import uuid

import pytest
from pyspark.sql import functions as F

from citycast import jobs
from citycast import schemas as S
from citycast.plans import loads
from citycast.sinks import tables as sinks

D1, D2, D3 = (datetime.date(2026, 6, n) for n in (1, 2, 3))
RUNS = [("city", S.T.StringType()), ("run_date", S.T.DateType())]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_reloaded_runs_equal_a_full_load(spark, data_dir):
    root = f"{data_dir}/odd"
    reloaded = jobs.reload_runs(spark, root)
    land = jobs._landing(spark, root)
    want = loads.full_rows(land, extra=("run_date",)).select(*reloaded.columns)
    assert rows_of(reloaded) == rows_of(want) != []
    assert set(loads.late_runs(land.responses)) == {
        r.run_date for r in land.responses.collect() if r.landed_at.date() > r.run_date}


def test_late_responses_complete_their_run_only(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    land = jobs._landing(spark, root)
    target = jobs._new_table(spark, "late", S.FULL_COLUMNS + [("run_date", S.T.DateType())], ("run_date",))
    before = land.responses.filter(loads.landed_in_time())
    assert 0 < before.count() < land.responses.count()
    runs = [r[0] for r in land.index_pages.select("run_date").distinct().collect()]
    loads.load_runs(loads.replace(land, responses=before), target, runs)
    early = rows_of(spark.table(target))
    late = loads.late_runs(land.responses)
    for run in [*reversed(late), *late]:
        loads.load_runs(land, target, [run])
    after = rows_of(spark.table(target))
    assert after == rows_of(loads.full_rows(land, extra=("run_date",)).select(*spark.table(target).columns))
    assert [r for r in early if r[-1] not in late] == [r for r in after if r[-1] not in late]


def test_broken_replacement_keeps_earlier_rows(spark):
    target = jobs._new_table(spark, "replaced", RUNS, ("run_date",))
    make = lambda rows: spark.createDataFrame(rows, S.struct(RUNS))
    first = [("a", D1), ("a", D1), ("b", D2)]
    sinks.replace_runs(make(first), target, [D1, D2])
    failing = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("boom"))).otherwise("x").alias("city"), F.lit(D1).alias("run_date"))
    with pytest.raises(Exception, match="boom"):
        sinks.replace_runs(failing.repartition(4), target, [D1])
    assert rows_of(spark.table(target)) == first
    sinks.replace_runs(make([("c", D1), ("other run", D2), ("d", D3)]), target, [D1, D3])
    assert rows_of(spark.table(target)) == [("b", D2), ("c", D1), ("d", D3)]
    sinks.replace_runs(make([]), target, [D1])
    assert rows_of(spark.table(target)) == [("b", D2), ("d", D3)]


@pytest.fixture()
def database():
    """Settings of an empty database that only this process sees."""
    return f"jdbc:derby:memory:r{uuid.uuid4().hex[:10]};create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_database_load_reads_back_in_parts(spark, data_dir):
    root = f"{data_dir}/odd"
    got = jobs.transactional_database_load(spark, root)
    assert got.rdd.getNumPartitions() > 1
    want = loads.basic_rows(jobs._landing(spark, root), 30).drop("run_date")
    assert rows_of(got) == rows_of(want) != []
