"""What the forecast service sends over time: value ranges per run, and the fields of its documents."""

from __future__ import annotations

import json
import sys
from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citycast.functions.json import parse_object
from citycast.schemas import FULL_COLUMNS

# Executors receive the field walk by value, so they need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Size of the distinct-value sketches, as a power of two: 0.8 % standard error.
SKETCH_BITS = 14


def _profile(name: str, kind: T.DataType) -> Column:
    value = F.col(name)
    hashed = F.when(value.isNotNull(), F.xxhash64(value))  # sketches of text itself would pass over ''
    number = value.cast("double") if isinstance(kind, T.NumericType) else F.lit(None).cast("double")
    return F.struct(
        F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("n_rows"), F.count_if(value.isNull()).alias("n_null"),
        F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_BITS)).alias("n_distinct"),
        F.min(number).alias("min_value"), F.max(number).alias("max_value"), F.percentile_approx(number, 0.5).alias("median"))


def forecast_profile(rows: DataFrame, columns=FULL_COLUMNS) -> DataFrame:
    """One row per run and column: rows, nulls, different values, and the range and median of numbers.

    One pass over the rows; each task sends one row of sketches per run, so a run of any size
    is no burden to one task. Different values are estimated to about 1 %, medians to 0.01 % of ranks.
    """
    return (rows.groupBy("run_date").agg(F.array(*[_profile(*c) for c in columns]).alias("columns"))
            .select("run_date", F.inline("columns")))


def _kind(value) -> str:
    if value is None:
        return "null"
    return {dict: "object", list: "array", str: "string", bool: "boolean"}.get(type(value), "number")


def _fields(document: dict) -> dict:
    """How many values a document has by (path, type), at any depth."""
    found = defaultdict(int)
    todo = [("", document)]
    while todo:
        path, value = todo.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{key}" if path else key, v) for key, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        for at, v in inner:
            found[at, _kind(v)] += 1
        todo += [(at, v) for at, v in inner if isinstance(v, (dict, list))]
    return found


def _count_fields(batches):
    for batch in batches:
        totals = {}
        for run, body in zip(batch["run_date"].to_pylist(), batch["body"].to_pylist()):
            for field, n in _fields(json.loads(body, strict=False, parse_int=float)).items():
                total = totals.setdefault((*field, run), [0, 0])
                total[0] += 1
                total[1] += n
        rows = [(path.encode("utf-8", "replace").decode(), kind, run, *n) for (path, kind, run), n in totals.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, t) for column, t in zip(list(zip(*rows)) or [()] * 5,
                                                      [pa.string(), pa.string(), pa.date32(), pa.int64(), pa.int64()])],
            ["path", "type", "run_date", "n_responses", "n_values"])


def field_history(served: DataFrame) -> DataFrame:
    """Every path and type of value in the served documents, how often it occurs and on which runs.

    ``served`` has each response once, with run_date and body; bodies that are not one JSON
    object are left out. Documents nest to any depth, which no fixed plan of column
    expressions follows, so each is walked in its task, and counts of whole batches are shuffled.
    """
    documents = served.filter(parse_object(F.col("body")).isNotNull()).select("run_date", "body")
    counts = documents.mapInArrow(_count_fields, "path string, type string, run_date date, n_responses long, n_values long")
    return counts.groupBy("path", "type").agg(
        F.sum("n_responses").alias("n_responses"), F.sum("n_values").alias("n_values"),
        F.min("run_date").alias("first_run"), F.max("run_date").alias("last_run"))
