"""Shards hold every record once, in random order and equal numbers."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from citycast.llm import sharding
from citycast.session import new_work_path


@pytest.fixture(scope="module")
def records(spark):
    """Made-up records with nulls, one very long text, repeated rows and a column that the shards replace."""
    rows = [(i, f"text {i}", 7) for i in range(3000)] + [(5, "again", 7)] * 500 + [(None, None, 7), (None, "", 7), (1, "x" * 1_000_000, 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, slot int").repartition(6)


def places(df):
    return sorted((r.shard, r.slot, r.doc_id, r.text) for r in df.collect())


def test_shards_hold_every_record(spark, records):
    path = new_work_path(spark, "shards")
    made = sharding.write_shards(records, path, 7, bucket_bytes=20_000)
    rows = places(made)
    assert Counter(r[2:] for r in rows) == Counter((r.doc_id, r.text) for r in records.collect())
    slots = defaultdict(list)
    for shard, slot, *_ in rows:
        slots[shard].append(slot)
    assert sorted(slots) == list(range(7))
    assert all(s == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    in_files = made.groupBy(F.input_file_name().alias("file")).agg(F.first("shard")).collect()
    for file, _ in in_files:
        order = pq.ParquetFile(file.removeprefix("file://")).read(["slot"])["slot"].to_pylist()
        assert order == sorted(order)


def test_order_is_random_and_follows_the_seed(spark, records):
    make = lambda seed: places(sharding.write_shards(records, new_work_path(spark, "shards"), 4, seed, bucket_bytes=20_000))
    one, two = make(1), make(2)
    assert make(1) == one != two
    single = [r for r in one if r[2] is not None and r[3] and r[3].startswith("text")]
    at = {r[2]: r[0] * 1000 + r[1] for r in single}
    follow = sum(at[i] < at[i + 1] for i in range(2999))
    assert 1300 < follow < 1700
    means = [sum(i for i, p in at.items() if p // 1000 == s) / sum(p // 1000 == s for p in at.values()) for s in range(4)]
    assert all(1350 < m < 1650 for m in means)


def test_few_and_no_records(spark, records):
    few = sharding.write_shards(records.limit(3), new_work_path(spark, "shards"), 16)
    assert [r[1] for r in places(few)] == [0, 0, 0] and len({r[0] for r in places(few)}) == 3
    assert sharding.write_shards(records.limit(0), new_work_path(spark, "shards")).collect() == []
