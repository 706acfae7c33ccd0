"""Shards of records in random order, made by an external shuffle in two passes.

The first pass counts the records of many small hash cells. Neighbouring cells make
up a bucket that fits in memory. The second pass scatters all records to their
buckets by a seeded hash and deals each bucket's places out by a Fisher-Yates
shuffle. Buckets lie one after another in the whole order, which is then cut into
shards of equal length, so most buckets are written to one shard only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cells counted on the driver at most, 16 bytes each; a power of two. More data makes fuller cells.
CELLS = 1 << 20
#: Bytes of text in one bucket.
BUCKET_BYTES = 32 << 20


def _bucket_sizes(rows: DataFrame, bucket_bytes: int) -> np.ndarray:
    """Records in each bucket, for as many buckets as the bytes of ``rows(cell, bytes)`` fill."""
    cells = rows.groupBy("cell").agg(F.count(F.lit(1)).alias("rows"), F.sum("bytes").alias("bytes")).toArrow()
    total = int(cells["bytes"].to_numpy().sum())
    buckets = min(CELLS, 1 + total // bucket_bytes)
    return np.bincount(cells["cell"].to_numpy() * buckets // CELLS, cells["rows"].to_numpy(), buckets).astype(np.int64)


def write_shards(records: DataFrame, path: str, shards: int = 16, seed: int = 0, id_col: str = "doc_id",
                 text_col: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write every record of ``records`` to one of ``shards`` folders below ``path`` and read them back.

    The shards' numbers of records differ by one at most. ``slot`` counts from 0 within a
    shard, and files hold their records in that order. One seed gives one order of records
    that differ in id or text. Null ids and texts and repeated rows are records like any
    other; columns named ``shard`` or ``slot`` are replaced. An empty table gives no files.
    """
    number = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    cell = F.shiftrightunsigned(number, 64 - CELLS.bit_length() + 1)
    sizes = _bucket_sizes(records.select(cell.alias("cell"), (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).alias("bytes")),
                          bucket_bytes)
    total, buckets = int(sizes.sum()), len(sizes)
    shared = records.sparkSession.sparkContext.broadcast((sizes, np.cumsum(sizes) - sizes))

    @F.arrow_udf("long")
    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """A place in the whole order for each record; those of one bucket follow each other."""
        count, first = shared.value
        bucket, free = -1, np.zeros(0, np.int64)
        for batch in batches:
            of = batch.to_numpy()
            out = []
            for run in np.split(of, np.flatnonzero(np.diff(of)) + 1) if len(of) else ():
                if run[0] != bucket:
                    bucket = run[0]
                    # numpy permutes by a Fisher-Yates shuffle
                    free = first[bucket] + np.random.default_rng([seed, bucket]).permutation(count[bucket])
                out.append(free[:len(run)])
                free = free[len(run):]
            yield pa.array(np.concatenate(out) if out else free[:0], pa.int64())

    kept = [c for c in records.columns if c not in ("shard", "slot")]
    scattered = (records.select(F.struct(*kept).alias("record"), number.alias("number"),
                                F.floor(cell * buckets / CELLS).cast("int").alias("bucket"))
                 .repartitionById(buckets, F.col("bucket")).sortWithinPartitions("bucket", "number"))
    placed = scattered.select("record", place(F.col("bucket")).alias("place"))
    shard = F.expr(f"place * {shards} div {max(total, 1)}")
    start = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    dealt = (placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("place") - start)
             .select("record.*", "slot", "shard").sortWithinPartitions("shard", "slot"))
    dealt.write.partitionBy("shard").parquet(path)
    return records.sparkSession.read.schema(dealt.schema).parquet(path)
