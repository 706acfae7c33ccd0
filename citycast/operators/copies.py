"""Removal of stored copies of wide rows without shuffling the rows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Repeated keys sent to every task at most, about 150 bytes each.
REPEATED_KEYS = 200_000


def each_once(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with each ``key`` once, where rows with equal keys are copies of each other.

    The keys alone tell which rows have copies. Of those few, the one that comes first in
    the files stays, so only keys and places in files are shuffled. Rows that come from no
    file, or too many repeated keys, are compared whole instead.
    """
    repeated = rows.groupBy(key).count().filter("count > 1").select(key)
    found = repeated.limit(REPEATED_KEYS + 1).count()
    if not found:
        return rows
    try:
        placed = rows.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_place"))
    except AnalysisException:
        return rows.distinct()
    if found > REPEATED_KEYS:
        return rows.distinct()
    first = (placed.join(F.broadcast(repeated), key, "left_semi")
             .groupBy(key).agg(F.min("_place").alias("_first")))
    return (placed.join(F.broadcast(first), key, "left")
            .filter(F.col("_first").isNull() | (F.col("_first") == F.col("_place")))
            .select(*rows.columns))
