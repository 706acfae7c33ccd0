import glob
import uuid

import pytest
from pyspark.sql import functions as F

from citycast.streaming import appends
from tests.forecast_docs import responses


def _run(spark, folder, target, location, checkpoint, transform, columns):
    stream = appends.landed_responses(spark, folder)
    return appends.incremental_append(spark, stream, transform, target, columns, location, checkpoint)


def test_stream_appends_each_response_once_across_restarts(spark, scratch):
    landed = responses(spark)
    folder = f"{scratch}/landing"
    first = landed.filter(F.col("response_id") <= 6)
    first.write.parquet(f"{folder}/part1")
    target = f"s_{uuid.uuid4().hex[:10]}"
    args = (f"{scratch}/target", f"{scratch}/checkpoint", appends.basic_forecast_rows,
            appends.BASIC_TARGET)
    out = _run(spark, f"{folder}/*", target, *args)
    after_first = out.count()
    assert after_first == 5 + 3 + 2
    assert _run(spark, f"{folder}/*", target, *args).count() == after_first
    landed.write.parquet(f"{folder}/part2")
    out = _run(spark, f"{folder}/*", target, *args)
    keys = [(r.response_id, r.entry_pos) for r in out.collect()]
    assert len(keys) == len(set(keys)) == 5 + 3 + 2 + 2 + 5 + 2 + 1
    assert _run(spark, f"{folder}/*", target, *args).count() == len(keys)


def test_stream_rejects_once_with_landing_time(spark, scratch):
    landed = responses(spark)
    folder = f"{scratch}/landing"
    landed.write.parquet(f"{folder}/part1")
    landed.write.parquet(f"{folder}/part2")
    target = f"r_{uuid.uuid4().hex[:10]}"
    args = (f"{scratch}/target", f"{scratch}/checkpoint", appends.reject_rows,
            appends.REJECT_TARGET)
    _run(spark, f"{folder}/*", target, *args)
    out = _run(spark, f"{folder}/*", target, *args)
    got = sorted(r.response_id for r in out.collect())
    assert got == [2, 4, 6, 7, 9, 10, 13, 15]
    assert out.filter(F.col("landed_at").isNull()).count() == 0


@pytest.mark.parametrize("single_file", [True, False])
def test_stream_reads_a_table_stored_as_file_or_folder(spark, scratch, single_file):
    """The same rows come from both forms of storage, also below a folder with wildcards in its name."""
    landed = responses(spark)
    folder = f"{scratch}/land [a]{{b}}/responses.parquet"
    landed.coalesce(1).write.parquet(folder)
    path = glob.glob(f"{glob.escape(folder)}/part-*.parquet")[0] if single_file else folder
    target = f"f_{uuid.uuid4().hex[:10]}"
    args = (f"{scratch}/target", f"{scratch}/checkpoint", appends.basic_forecast_rows, appends.BASIC_TARGET)
    want = sorted(map(tuple, appends.basic_forecast_rows(landed).collect()))
    assert want
    for _ in range(2):
        assert sorted(map(tuple, _run(spark, path, target, *args).collect())) == want
