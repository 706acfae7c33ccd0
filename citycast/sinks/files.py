"""Stage outputs written as files: header CSV folders and per-continent folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that round-trip text exactly: '"' quoting with doubled quotes,
# no trimming of outer spaces, and nulls written as empty fields.
CSV_WRITE = {"header": "true", "quote": '"', "escape": '"',
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_CSV_READ = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
             "mode": "FAILFAST", "emptyValue": "\u0000"}
# The writer marks an empty text as '""' and a null as an empty field. The reader
# returns '""' as this placeholder, turned back into empty text after the read.
_EMPTY_TEXT = "\u0000"
EMPTY_TEXT_PLACEHOLDER = _EMPTY_TEXT


def write_stage_csv(df: DataFrame, path: str) -> None:
    """Overwrite the folder ``path`` with header CSV files of ``df``; no index column."""
    df.write.mode("overwrite").options(**CSV_WRITE).csv(path)


def restore_empty_text(df: DataFrame) -> DataFrame:
    """Turn the reader's placeholder for a quoted empty field back into empty text."""
    cols = [F.when(F.col(f.name) == _EMPTY_TEXT, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields]
    return df.select(*cols)


def read_stage_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stage folder written by :func:`write_stage_csv` with a declared schema."""
    return restore_empty_text(spark.read.schema(schema).options(**_CSV_READ).csv(path))


def write_by_continent(df: DataFrame, path: str, column: str = "route_continent") -> None:
    """Write one sub-folder per value of ``column``, all in one job."""
    df.write.mode("errorifexists").partitionBy(column).parquet(path)


def read_by_continent(spark: SparkSession, path: str, schema: T.StructType,
                      continent: str | None = None) -> DataFrame:
    """Read all continent folders, or only the folder of ``continent``.

    The continent column is taken from the folder names and typed by ``schema``.
    """
    reader = spark.read.schema(schema)
    if continent is None:
        return reader.parquet(path)
    column = schema.fields[-1].name
    return reader.option("basePath", path).parquet(f"{path}/{column}={continent}")
