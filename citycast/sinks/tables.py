"""Catalog tables of the forecast load: creation, appends, atomic runs and keyed merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citycast.schemas import ddl
from citycast.session import new_work_path


class SchemaMismatch(ValueError):
    """The target table exists with other columns or types than the load writes."""


def ensure_table(spark: SparkSession, name: str, columns, location: str | None = None,
                 partition_by: tuple[str, ...] = ()) -> None:
    """Create the table if absent; never alter it, and fail if its schema differs.

    ``columns`` are (name, type) pairs in table order; partition columns, if any,
    must be the last ones.
    """
    if not spark.catalog.tableExists(name):
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl(columns)}) USING parquet{parts}{where}")
    expected = [(n.lower(), t) for n, t in columns]
    actual = [(f.name.lower(), f.dataType) for f in spark.table(name).schema.fields]
    if actual != expected:
        raise SchemaMismatch(
            f"table {name} has columns {[(n, t.simpleString()) for n, t in actual]}, "
            f"the load writes {[(n, t.simpleString()) for n, t in expected]}")


def append_by_position(df: DataFrame, name: str) -> None:
    """Append rows matching the table's columns by position, in one write job."""
    df.write.insertInto(name)


def append_by_name(df: DataFrame, name: str) -> None:
    """Append rows matching the table's columns by name, in one write job."""
    table_columns = [f.name for f in df.sparkSession.table(name).schema.fields]
    df.select(*table_columns).write.insertInto(name)


def _publish_runs(spark: SparkSession, name: str, run_column: str, folders: dict, held: set) -> None:
    """Point the table's partitions at ``folders`` (path by run); ``held`` runs exist already.

    All new runs appear by one catalog change, and each held run changes by one.
    """
    spec = lambda run: f"PARTITION ({run_column} = " + ("null)" if run is None else f"'{run}')")
    new = [f"{spec(run)} LOCATION '{path}'" for run, path in folders.items() if run not in held]
    if new:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(new)}")
    for run in held:
        spark.sql(f"ALTER TABLE {name} {spec(run)} SET LOCATION '{folders[run]}'")
    spark.catalog.refreshTable(name)


def append_atomic(df: DataFrame, name: str, run_column: str = "run_date") -> DataFrame:
    """Append ``df`` to table ``name`` all or nothing per run; return rows loaded per run.

    ``run_column`` is the table's only partition column. Each load writes to a
    folder of its own, which the table does not read until the catalog names it,
    so whatever a broken load leaves behind is never seen. A run that the table
    already holds is written anew with its earlier rows.
    """
    spark = df.sparkSession
    table = spark.table(name)
    folder = new_work_path(spark, "tables/runs")
    write = lambda rows: rows.select(*table.columns).write.mode("append").partitionBy(run_column).parquet(folder)
    write(df)
    staged = spark.read.schema(table.schema).parquet(folder)
    counts = staged.groupBy(run_column).agg(F.count(F.lit(1)).alias("loaded")).collect()
    run_type = table.schema[run_column].dataType.simpleString()
    loaded = spark.createDataFrame([tuple(r) for r in counts], f"{run_column} {run_type}, loaded bigint")
    earlier = table.join(F.broadcast(loaded.select(F.col(run_column).alias("_run"))),
                         F.col(run_column).eqNullSafe(F.col("_run")), "left_semi")
    held = {r[0] for r in earlier.select(run_column).distinct().collect()}
    if held:
        write(earlier)
    folders = {run: f"{folder}/{run_column}={'__HIVE_DEFAULT_PARTITION__' if run is None else run}"
               for run, _ in counts}
    _publish_runs(spark, name, run_column, folders, held)
    return loaded


def replace_runs(df: DataFrame, name: str, runs: list, run_column: str = "run_date") -> None:
    """Give each of ``runs`` the rows that ``df`` has for it in place of those in table ``name``.

    ``run_column`` is the table's only partition column. The new rows are written to a
    folder of their own first, and each run then changes to it by one catalog step.
    Until then the table shows the run's earlier rows, and so it stays if anything
    fails. A run without new rows becomes empty; rows of other runs are not written.
    """
    if not runs:
        return
    spark = df.sparkSession
    table = spark.table(name)
    folder = new_work_path(spark, "tables/runs")
    rows = df.filter(F.col(run_column).isin(runs)).select(*table.columns)
    rows.write.partitionBy(run_column).parquet(folder)
    filled = {r[0] for r in spark.read.schema(table.schema).parquet(folder).select(run_column).distinct().collect()}
    held = {r[0] for r in table.filter(F.col(run_column).isin(runs)).select(run_column).distinct().collect()}
    _publish_runs(spark, name, run_column, {r: f"{folder}/{run_column}={r}" for r in filled}, held & filled)
    for run in held - filled:
        spark.sql(f"ALTER TABLE {name} DROP PARTITION ({run_column} = '{run}')")
    spark.catalog.refreshTable(name)


def merge_latest(batch: DataFrame, name: str, key: list[str], order: list,
                 partition_column: str) -> None:
    """Merge ``batch`` into keyed table ``name``: update when newer, insert when new.

    Per key the row greatest by ``order`` wins, whichever side it comes from, so
    merging in any order, in any number of batches, or twice, gives one table.
    The batch is staged once, since it feeds both the list of touched
    partitions and the merge. Only partitions of ``partition_column`` that the
    batch touches are read and rewritten, through a staging folder.
    """
    spark = batch.sparkSession
    table = spark.table(name)
    columns = table.columns
    staged_batch = new_work_path(spark, "staging")
    batch.select(*columns).write.parquet(staged_batch)
    batch = spark.read.parquet(staged_batch)
    touched = batch.select(partition_column).distinct()
    current = table.join(touched, partition_column, "left_semi")
    rows = batch.select(*columns).unionByName(current)
    winners = (rows.groupBy(*key)
               .agg(F.max_by(F.struct(*[c for c in columns if c not in key]),
                             F.struct(*order)).alias("_w"))
               .select(*key, "_w.*")
               .select(*columns))
    staging = new_work_path(spark, "staging")
    winners.write.parquet(staging)
    mode_key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(mode_key)
    spark.conf.set(mode_key, "dynamic")
    try:
        spark.read.parquet(staging).select(*columns).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(mode_key, previous)
