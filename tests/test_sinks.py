import datetime
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citycast import schemas as S
from citycast.sinks import files
from citycast.sinks import tables as sinks


def test_stage_csv_round_trip(spark, scratch):
    # Rows made up for the test, with commas, quotes, newlines and non-ASCII text.
    rows = [(1, 0, 'Port, "Amsel"', "2026-06-01", "03:00:00", 1.25, None, 270.0, 801, 1.0, 2.0, "NV"),
            (2, 1, "  two\nlines ", "2026-06-01", "06:00:00", -0.1, 3.3, None, None, None, None, ""),
            (3, 2, "Zürich", None, None, 1e-7, 2.0, 1.0, 1, 0.5, 0.25, None)]
    schema = S.struct(S.CORE_COLUMNS)
    df = spark.createDataFrame(rows, schema)
    path = f"{scratch}/stage"
    files.write_stage_csv(df.limit(1), path)
    files.write_stage_csv(df, path)
    back = files.read_stage_csv(spark, path, schema)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    files.write_stage_csv(df.limit(0), path)
    assert files.read_stage_csv(spark, path, schema).count() == 0


def _table(spark, scratch, columns, partition_by=()):
    name = f"t_{uuid.uuid4().hex[:10]}"
    sinks.ensure_table(spark, name, columns, f"{scratch}/{name}", partition_by)
    return name


def test_ensure_table_never_alters(spark, scratch):
    name = _table(spark, scratch, S.BASIC_TABLE)
    sinks.ensure_table(spark, name, S.BASIC_TABLE)
    with pytest.raises(sinks.SchemaMismatch):
        sinks.ensure_table(spark, name, S.ENRICHED_TABLE)


def test_append_atomic_all_or_nothing(spark, scratch):
    cols = [("city", T.StringType()), ("value", T.IntegerType()), ("run_date", T.DateType())]
    name = _table(spark, scratch, cols, ("run_date",))
    d1, d2 = datetime.date(2026, 6, 1), datetime.date(2026, 6, 2)
    earlier = spark.createDataFrame([("a", 1, d1), ("b", 2, d1)], S.struct(cols))
    assert [tuple(r) for r in sinks.append_atomic(earlier, name).collect()] == [(d1, 2)]
    batch = spark.range(1000).select(F.lit("c").alias("city"), F.col("id").cast("int").alias("value"),
                                     F.lit(d2).alias("run_date"))
    failing = batch.withColumn("value", F.when(F.col("value") == 999, F.raise_error(F.lit("boom")))
                               .otherwise(F.col("value")))
    with pytest.raises(Exception, match="boom"):
        sinks.append_atomic(failing.repartition(4), name)
    assert spark.table(name).count() == 2
    assert [tuple(r) for r in sinks.append_atomic(batch, name).collect()] == [(d2, 1000)]
    sinks.append_atomic(batch, name)
    assert spark.table(name).count() == 2002


def test_append_atomic_survives_a_broken_publish(spark, scratch, monkeypatch):
    cols = [("city", T.StringType()), ("run_date", T.DateType())]
    name = _table(spark, scratch, cols, ("run_date",))
    d1, d2 = datetime.date(2026, 6, 1), datetime.date(2026, 6, 2)
    sinks.append_atomic(spark.createDataFrame([("a", d1)], S.struct(cols)), name)
    batch = spark.createDataFrame([("b", d1), ("c", d2), ("n", None)], S.struct(cols))

    def broken(*args):
        raise RuntimeError("lost while publishing")

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "_publish_runs", broken)
        with pytest.raises(RuntimeError, match="publishing"):
            sinks.append_atomic(batch, name)
    assert [tuple(r) for r in spark.table(name).collect()] == [("a", d1)]
    sinks.append_atomic(batch, name)
    assert sorted(map(tuple, spark.table(name).collect())) == [("a", d1), ("b", d1), ("c", d2), ("n", None)]


def test_merge_latest_is_order_and_batch_independent(spark, scratch):
    cols = [("city", T.StringType()), ("hour", T.StringType()), ("fetched_at", T.TimestampType()),
            ("response_id", T.LongType()), ("entry_pos", T.IntegerType()),
            ("temperature", T.DoubleType()), ("date", T.StringType())]
    t = lambda m: datetime.datetime(2026, 6, 1, 7, m)
    rows = [("A", "00", t(0), 1, 0, 1.0, "d1"), ("A", "00", t(5), 2, 3, 2.0, "d1"),
            ("A", "00", t(5), 2, 1, 3.0, "d1"), ("A", "00", t(5), 1, 0, 4.0, "d1"),
            ("B", "03", t(1), 3, 0, 5.0, "d2"), (None, "03", t(1), 4, 0, 6.0, "d2")]
    batch = spark.createDataFrame(rows, S.struct(cols))
    key, order = ["city", "hour", "date"], [F.col("fetched_at"), F.col("response_id"), -F.col("entry_pos")]
    one = _table(spark, scratch, cols, ("date",))
    sinks.merge_latest(batch, one, key, order, "date")
    sinks.merge_latest(batch, one, key, order, "date")
    two = _table(spark, scratch, cols, ("date",))
    sinks.merge_latest(batch.filter("temperature > 2"), two, key, order, "date")
    sinks.merge_latest(batch.filter("temperature <= 2"), two, key, order, "date")
    got_one = sorted(map(tuple, spark.table(one).collect()), key=str)
    got_two = sorted(map(tuple, spark.table(two).collect()), key=str)
    assert got_one == got_two
    assert {(r[0], r[5]) for r in got_one} == {("A", 3.0), ("B", 5.0), (None, 6.0)}
