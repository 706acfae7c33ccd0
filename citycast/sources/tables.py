"""Landing tables and lookup files, read with their stored types and file order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citycast.session import read_table

# Columns kept from the country statistics file unless others are asked for.
COUNTRY_STATS_COLUMNS = ("place", "country", "cca2", "cca3", "pop2024", "land_area_km")


def scan_continent_codes(spark: SparkSession, root: str) -> DataFrame:
    """The continent-by-code lookup exactly as stored, with its file position."""
    return read_table(spark, root, "continent_codes").select("row_pos", "cca2", "continent")


def scan_continent_names(spark: SparkSession, root: str) -> DataFrame:
    """The continent-by-name lookup exactly as stored, with its file position."""
    return read_table(spark, root, "continent_names").select("row_pos", "country", "continent")


def scan_country_stats(spark: SparkSession, root: str,
                       columns=COUNTRY_STATS_COLUMNS) -> DataFrame:
    """The country statistics keeping only ``columns``; an unknown name fails the job."""
    return read_table(spark, root, "country_stats").select(*columns)


def scan_lookup_csv(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read a header CSV dimension file, keep ``columns`` by name, and number rows in file order.

    Every field is read as text (nothing is inferred, so 'NA' stays the text NA,
    and only an empty field is null). ``row_pos`` counts from 0 in file order:
    by file path, then by position within the file. Asking for a column the
    header lacks fails the job. Meant for dimension files, which are small: the
    numbering sorts all rows in one task.
    """
    read = (spark.read.options(header="true", quote='"', escape='"', inferSchema="false")
            .csv(path)
            .select(*columns, F.col("_metadata.file_path").alias("_file"),
                    F.col("_metadata.file_block_start").alias("_block"),
                    F.monotonically_increasing_id().alias("_seq")))
    order = Window.orderBy("_file", "_block", "_seq")
    return read.select((F.row_number().over(order) - 1).cast("bigint").alias("row_pos"), *columns)
