"""Bulk loads of stage files by position, with per-row and per-file reject policies.

A row is bad when its line is corrupt (wrong field count, unterminated quote)
or a non-empty field does not convert to its sink type. Under the skip-file
policy one bad row rejects its whole file; under the continue policy only the
bad rows are rejected. Bad files are found by an aggregate and removed by an
anti-join, so no file's rows are ever gathered into one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citycast.functions.casting import failed, to_type
from citycast.schemas import LAYOUTS, names
from citycast.session import new_work_path, stored
from citycast.sources.stage_csv import scan_stage_csv, stage_lines


def cast_to_sink(scanned: DataFrame, layout: str = "basic") -> DataFrame:
    """Typed values of scanned rows and ``bad`` when any non-empty field fails to convert.

    Corrupt rows are bad as well, with every value null.
    """
    columns = LAYOUTS[layout]
    both = scanned.select("file_name", "line_no", "_corrupt",
                          *[F.col(n).alias(f"_raw_{n}") for n, _ in columns],
                          *[to_type(F.col(n), t).alias(n) for n, t in columns])
    bad = F.col("_corrupt")
    for n, _ in columns:
        bad = bad | failed(F.col(f"_raw_{n}"), F.col(n))
    return both.select("file_name", "line_no", *[n for n, _ in columns], bad.alias("bad"))


def typed_stage_rows(stage_files: DataFrame, layout: str) -> DataFrame:
    """Every data line of every file of ``layout``, typed, with its ``bad`` flag."""
    return cast_to_sink(scan_stage_csv(stage_files, layout), layout)


def staged_stage_rows(stage_files: DataFrame, layout: str) -> DataFrame:
    """Typed rows parsed once and written to a staging table, then read back.

    A load splits them into loaded and rejected rows and counts both; reading
    stored rows keeps it from parsing the files again for each of those steps.
    """
    spark = stage_files.sparkSession
    staging = new_work_path(spark, "staging")
    typed_stage_rows(stage_files, layout).write.parquet(staging)
    return spark.read.parquet(staging)


@dataclass
class LoadResult:
    """What a bulk load appended and rejected."""
    loaded: DataFrame
    rejected: DataFrame
    loaded_count: int
    rejected_count: int


def skip_file_split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of files without a bad row, per-file counts of rejected files)."""
    bad_files = (rows.groupBy("file_name")
                 .agg(F.count(F.lit(1)).alias("data_rows"),
                      F.sum(F.col("bad").cast("int")).cast("bigint").alias("bad_rows"))
                 .filter(F.col("bad_rows") > 0))
    good = rows.join(bad_files.select("file_name"), "file_name", "left_anti")
    return good, bad_files


def bulk_load_skip_file(stage_files: DataFrame, target: str | None, layout: str = "basic"
                        ) -> LoadResult:
    """Load files of ``layout`` by position; a file with any bad row loads nothing.

    Loaded rows are appended to table ``target`` (when given) in one write.
    """
    rows = staged_stage_rows(stage_files, layout)
    good, bad_files = skip_file_split(rows)
    loaded = good.drop("bad")
    if target is not None:
        loaded.select(*names(LAYOUTS[layout])).write.insertInto(target)
    counts = (rows.join(bad_files.select("file_name", F.lit(True).alias("_rejected")),
                        "file_name", "left")
              .agg(F.count(F.when(F.col("_rejected").isNull(), 1)).alias("loaded"),
                   F.count(F.when(F.col("_rejected"), 1)).alias("rejected"))
              .first())
    return LoadResult(loaded, bad_files, counts["loaded"], counts["rejected"])


def bulk_load_continue(stage_files: DataFrame, target: str | None, reject_table: str | None,
                       layout: str = "full") -> LoadResult:
    """Load files of ``layout`` by position; only bad rows are rejected.

    Good rows are appended to ``target`` and bad lines, with file and line
    number, to ``reject_table`` (each when given).
    """
    rows = staged_stage_rows(stage_files, layout)
    if target is not None:
        rows.filter(~F.col("bad")).select(*names(LAYOUTS[layout])).write.insertInto(target)
    lines = stage_lines(stage_files, layout).select("file_name", "line_no", "line")
    rejected = lines.join(rows.filter("bad").select("file_name", "line_no"),
                          ["file_name", "line_no"], "left_semi")
    if reject_table is not None:
        rejected.write.insertInto(reject_table)
    counts = rows.agg(F.count(F.when(~F.col("bad"), 1)).alias("loaded"),
                      F.count(F.when(F.col("bad"), 1)).alias("rejected")).first()
    loaded = rows.select("file_name", "line_no", (~F.col("bad")).alias("loaded"))
    return LoadResult(loaded, rejected, counts["loaded"], counts["rejected"])


def migrate_layouts(stage_files: DataFrame, target: str, reject_table: str) -> DataFrame:
    """Load the good lines of every layout into the 28-column ``target`` by position.

    Columns that a layout lacks are null. A date stays text, and a wind direction that is
    not a whole number becomes null. Bad lines go to ``reject_table`` with file and line. Each file is parsed once.
    Returns the loaded rows with ``file_name`` and ``line_no``.
    """
    parts = []
    for layout, columns in LAYOUTS.items():
        rows, held = typed_stage_rows(stage_files, layout), dict(columns)
        whole = F.when(F.col("winddirection") == F.floor("winddirection"), F.col("winddirection").try_cast("int"))
        values = [(whole if n == "winddirection" else F.col(n) if n in held else F.lit(None)).cast(t).alias(n)
                  for n, t in LAYOUTS["full"]]
        parts.append(rows.select("file_name", "line_no", *values, "bad"))
    rows = stored(reduce(DataFrame.unionByName, parts))
    loaded = rows.filter(~F.col("bad")).drop("bad")
    loaded.select(*names(LAYOUTS["full"])).write.insertInto(target)
    rejected = stage_lines(stage_files).select("file_name", "line_no", "line").join(
        rows.filter("bad").select("file_name", "line_no"), ["file_name", "line_no"], "left_semi")
    rejected.write.insertInto(reject_table)
    return loaded


def bulk_load_report(stage_files: DataFrame) -> DataFrame:
    """Per file: data rows, bad rows, and rows each load policy would load."""
    per_line = None
    for layout in LAYOUTS:
        part = typed_stage_rows(stage_files, layout).select("file_name", "bad")
        per_line = part if per_line is None else per_line.unionByName(part)
    per_file = (per_line.groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("data_rows"),
                     F.sum(F.col("bad").cast("int")).cast("bigint").alias("bad_rows")))
    report = stage_files.select("file_name", "layout").join(per_file, "file_name", "left")
    data_rows = F.coalesce("data_rows", F.lit(0)).cast("bigint")
    bad_rows = F.coalesce("bad_rows", F.lit(0)).cast("bigint")
    return report.select(
        "file_name", "layout", data_rows.alias("data_rows"), bad_rows.alias("bad_rows"),
        F.when(bad_rows > 0, F.lit(0)).otherwise(data_rows).cast("bigint").alias("loaded_skip_file"),
        (data_rows - bad_rows).alias("loaded_continue"))
