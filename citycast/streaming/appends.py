"""Incremental appends of landed forecast responses, once each across restarts.

Responses are read as a file stream with a declared schema, in any arrival
order and with late and repeated rows. Each micro-batch is deduplicated,
transformed by the batch operators, and appended only for responses the
target does not hold yet. The anti-join reads only the target partitions of
the run dates present in the batch, so no unbounded state is kept and a batch
replayed after a failure appends nothing twice. Progress lives in the
checkpoint; a restart with no new input runs no batch.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citycast import schemas as S
from citycast.operators import documents as docs
from citycast.operators.responses import filter_responses
from citycast.session import accept_repeated_keys
from citycast.sinks.tables import ensure_table, merge_latest


def landed_responses(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    """The forecast responses landing at ``path`` as a stream, schema declared.

    ``path`` is a Parquet file or a folder of part files to which more are added.
    File streams take a single file only as a pattern, so the path is passed as a
    pattern that matches nothing else; a path with ``*`` is a pattern already.
    """
    if "*" not in path:
        path = re.sub(r"([\\?\[\]{}])", r"\\\1", path.rstrip("/"))
        path = f"{path[:-1]}[{path[-1]}]"
    accept_repeated_keys(spark)
    reader = spark.readStream.schema(S.FORECAST_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def append_new(rows: DataFrame, runs: list, target: str, key: str = "response_id",
               run_column: str = "run_date") -> None:
    """Append ``rows`` of responses the target does not hold yet, by column name.

    ``runs`` are the run dates the rows may carry; only those target partitions
    are read for the anti-join.
    """
    if not runs:
        return
    spark = rows.sparkSession
    spark.catalog.refreshTable(target)
    table = spark.table(target)
    held = table.filter(F.col(run_column).isin(runs)).select(run_column, key).distinct()
    new = rows.join(held, [run_column, key], "left_anti")
    new.select(*table.columns).write.insertInto(target)


def run_once_each(stream: DataFrame, transform: Callable[[DataFrame], DataFrame],
                  target: str, checkpoint: str, run_column: str = "run_date") -> None:
    """Run the stream until all landed input is consumed, appending each response once."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        runs = [r[0] for r in batch.select(run_column).distinct().collect()]
        append_new(transform(batch), runs, target, run_column=run_column)

    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def full_forecast_rows(codes: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Batch transform: full flatten (count 40) with response_id, entry_pos and run_date."""
    def transform(batch: DataFrame) -> DataFrame:
        rows = docs.flatten_full(filter_responses(batch), codes, S.FULL_COUNT, extra=("run_date",))
        return rows.select("response_id", "entry_pos", *S.names(S.FULL_COLUMNS), "run_date")
    return transform


def basic_forecast_rows(batch: DataFrame) -> DataFrame:
    """Batch transform: the basic projection of the core flatten (count 5), with run_date."""
    core = docs.flatten_core(filter_responses(batch), S.CORE_COUNT, extra=("run_date",))
    return core.select(*[n for n, _ in BASIC_TARGET])


def reject_rows(batch: DataFrame) -> DataFrame:
    """Batch transform: documents the full check rejects, with reason and landing time."""
    served = filter_responses(batch, columns=("response_id", "city", "run_date", "landed_at",
                                              "body"))
    rejects = docs.forecast_rejects(served, S.FULL_COUNT, extra=("landed_at",))
    return rejects.select("response_id", "city", "reason", "landed_at", "run_date")


FULL_TARGET = ([("response_id", S.T.LongType()), ("entry_pos", S.T.IntegerType())]
               + S.FULL_COLUMNS + [("run_date", S.T.DateType())])
BASIC_TARGET = [("response_id", S.T.LongType()), ("entry_pos", S.T.IntegerType()),
                ("city", S.T.StringType()), ("date", S.T.StringType()),
                ("hour", S.T.StringType()), ("temperature", S.T.DoubleType()),
                ("windspeed", S.T.DoubleType()), ("winddirection", S.T.DoubleType()),
                ("weathercode", S.T.IntegerType()), ("run_date", S.T.DateType())]
REJECT_TARGET = [("response_id", S.T.LongType()), ("city", S.T.StringType()),
                 ("reason", S.T.StringType()), ("landed_at", S.T.TimestampType()),
                 ("run_date", S.T.DateType())]


def incremental_append(spark: SparkSession, stream: DataFrame,
                       transform: Callable[[DataFrame], DataFrame], target: str, columns,
                       location: str, checkpoint: str) -> DataFrame:
    """Create the run-partitioned target if absent, run the stream, return the target."""
    ensure_table(spark, target, columns, location, partition_by=("run_date",))
    run_once_each(stream, transform, target, checkpoint)
    spark.catalog.refreshTable(target)
    return spark.table(target)


LATEST_TARGET = [("city", S.T.StringType()), ("country", S.T.StringType()), ("hour", S.T.StringType()),
                 ("response_id", S.T.LongType()), ("fetched_at", S.T.TimestampType()), ("temperature", S.T.DoubleType()),
                 ("windspeed", S.T.DoubleType()), ("weathercode", S.T.IntegerType()), ("continent", S.T.StringType()),
                 ("entry_pos", S.T.IntegerType()), ("date", S.T.StringType())]


def merge_latest_forecasts(rows: DataFrame, target: str) -> None:
    """Merge full forecast rows with fetched_at into ``target``, one row per city, country, date and hour."""
    merge_latest(rows.select(*S.names(LATEST_TARGET)), target, ["city", "country", "date", "hour"],
                 [F.col("fetched_at"), F.col("response_id"), -F.col("entry_pos")], "date")


def merge_stream(stream: DataFrame, codes: DataFrame, target: str, checkpoint: str) -> None:
    """Merge landed responses into ``target`` until all input is consumed.

    Merging is the same in any order and changes nothing the second time, so late
    and repeated responses and batches replayed after a failure need no state of their own.
    """
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        served = filter_responses(batch)
        merge_latest_forecasts(docs.flatten_full(served, codes, S.FULL_COUNT, extra=("fetched_at",)), target)

    (stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def latest_forecasts(spark: SparkSession, target: str) -> DataFrame:
    """The newest forecasts that ``target`` holds."""
    spark.catalog.refreshTable(target)
    return spark.table(target).select("city", "country", "date", "hour", "response_id", "fetched_at", "temperature",
                                      "windspeed", "weathercode", "continent")
