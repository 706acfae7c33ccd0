"""Intermediate tables in the cluster's shared folder, and samples of large ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citycast.session import new_work_path


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    The written table replaces the lineage, so a lost executor costs a re-read
    and not a recomputation, and several readers share one computation.
    """
    path = new_work_path(df.sparkSession, f"llm/{kind}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drawn(number: Column, share: float) -> Column:
    """Whether a row belongs to a sample of ``share`` of all rows, by a 64-bit hash of its id; exact for any share."""
    return F.shiftrightunsigned(number, 1) <= F.lit(min((1 << 63) - 1, int(share * (1 << 63))))
