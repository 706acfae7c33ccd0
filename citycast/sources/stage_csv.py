"""Stage CSV files held as text, read by position with a declared layout.

A stage file is one header line, then one row per non-empty line; fields are
separated by commas and may be quoted with '"', a quote inside being doubled.
Lines are split first and read by Spark's CSV parser, so a file's rows spread
over tasks as soon as its text is split into lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citycast.schemas import LAYOUTS, names

# Quotes inside a quoted field are doubled; fields may be of any length.
_READ = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_record", "escape": '"',
         "maxCharsPerColumn": "-1"}


def stage_lines(stage_files: DataFrame, layout: str | None = None) -> DataFrame:
    """Data lines of each file: file_name, layout, line_no (1 is the header) and line text.

    Lines end with '\\n' or '\\r\\n'; the header and empty lines are dropped.
    """
    files = stage_files if layout is None else stage_files.filter(F.col("layout") == layout)
    lines = files.select("file_name", "layout",
                         F.posexplode(F.split("content", r"\r?\n")).alias("pos", "line"))
    return (lines.filter((F.col("pos") > 0) & (F.col("line") != ""))
            .select("file_name", "layout", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))


def scan_stage_csv(stage_files: DataFrame, layout: str = "basic") -> DataFrame:
    """Rows of every file of ``layout``, all fields as text, corrupt lines flagged.

    A line is corrupt when it has too few or too many fields or an odd number of
    quotes. Empty fields, quoted or not, are null.
    Columns: file_name, line_no, _corrupt, then the layout's columns in order.
    """
    columns = names(LAYOUTS[layout])
    schema = ", ".join(f"`{c}` string" for c in [*columns, "_record"])
    quotes = F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"'), F.lit("")))
    rows = stage_lines(stage_files, layout).withColumn("_row", F.from_csv("line", schema, _READ))
    flagged = rows.withColumn("_corrupt", F.col("_row._record").isNotNull() | (quotes % 2 == 1))
    fields = [F.when(~F.col("_corrupt") & (F.col(f"_row.{c}") != ""), F.col(f"_row.{c}")).alias(c)
              for c in columns]
    return flagged.select("file_name", "line_no", "_corrupt", *fields)


def scan_skip_empty(stage_files: DataFrame, layout: str = "full") -> DataFrame:
    """Well-formed data rows of many files; blank and header-only files add nothing.

    With every file empty the result has no rows and the same typed columns.
    """
    first = names(LAYOUTS[layout])[:3]
    rows = scan_stage_csv(stage_files, layout)
    return rows.filter(~F.col("_corrupt")).select("file_name", "line_no", *first)
