"""Lines that many documents share, found with two Bloom filters.

Every task puts the line hashes of its documents into a filter of hashes seen
once and moves those it meets again into a filter of hashes seen twice. Merging
two tasks' filters keeps this true: what both have seen once has been seen
twice. Only lines that the merged second filter suspects are shuffled, to count
their documents exactly and to find where they occur first.

The filters' size is a parameter and does not grow with the corpus. A filter
that is too small suspects more lines; results never change.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citycast.llm.filters import FILTER_BITS, may_hold, merged_filters, slices
from citycast.llm.store import stored


def line_keys(text: str | None) -> list[bytes | None]:
    """The 16-byte key of each line of a text, None for blank lines.

    On bytes, ``lower`` and ``strip`` change A-Z and ASCII white space only.
    """
    lines = (text or "").encode("utf-8", "surrogatepass").lower().split(b"\n")
    return [xxhash.xxh3_128_digest(k) if (k := line.strip()) else None for line in lines]


def distinct_keys(text: str | None) -> list[bytes]:
    """The keys of a text's lines, each once, in order."""
    return list(dict.fromkeys(filter(None, line_keys(text))))


def repeated_lines(docs: DataFrame, twice, min_docs: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keys found in at least ``min_docs`` rows: ``key``, ``n_docs``, ``first_id`` (the smallest id with it)."""
    def suspects(batches):
        for batch in slices(batches):
            at, keys = [], []
            for i, t in enumerate(batch.column(1)):
                own = distinct_keys(t.as_py())
                keys += own
                at += [i] * len(own)
            hit = np.flatnonzero(may_hold(twice.value, keys))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([at[k] for k in hit], pa.int64())),
                 pa.array([keys[k] for k in hit], pa.binary())], ["id", "key"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(suspects, f"id {kind}, key binary")
            .groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.min("id").alias("first_id"))
            .filter(F.col("n_docs") >= min_docs))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False, id_col: str = "doc_id",
                        text_col: str = "text", filter_bits: int = FILTER_BITS) -> DataFrame:
    """Every row's text without the lines that at least ``min_docs`` rows hold.

    Lines are compared without ASCII white space at their ends and without
    A-Z case; blank lines always stay. With ``keep_first`` the row with the
    smallest id keeps such a line where it first stands. Null and empty texts
    are one blank line. Rows with equal ids count and are cleaned one by one.

    Texts without a suspected line pass straight through; the others meet the
    lines to drop in a join on their id, so no list of lines is broadcast.

    Returns ``id_col``, ``n_lines`` (before dropping), ``n_dropped``, ``kept_text``.
    """
    spark = docs.sparkSession
    twice = spark.sparkContext.broadcast(merged_filters(
        docs.select(text_col), lambda batch: (set(distinct_keys(t.as_py())) for t in batch.column(0)), filter_bits)[1])
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    common = stored(repeated_lines(rows, twice, min_docs, "id"), "common_lines")

    def with_suspects(batches: Iterator[pa.RecordBatch], wanted: bool):
        for batch in slices(batches):
            found = []
            for t in batch.column(1):
                keys = distinct_keys(t.as_py())
                found.append([keys[i] for i in np.flatnonzero(may_hold(twice.value, keys))])
            take = pa.array([bool(f) == wanted for f in found])
            lists = pa.array(found, pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "text", "keys"]).filter(take)

    schema = f"id {kind}, text string, keys array<binary>"
    clean = rows.mapInArrow(lambda b: with_suspects(b, False), schema).select(
        "id", F.coalesce("text", F.lit("")).alias("kept_text"))
    clean = clean.select("id", F.size(F.split("kept_text", "\n")).cast("long").alias("n_lines"),
                         F.lit(0).cast("long").alias("n_dropped"), "kept_text")
    marked = rows.mapInArrow(lambda b: with_suspects(b, True), schema)
    listed = (marked.select("id", F.explode("keys").alias("key")).distinct().join(common, "key")
              .groupBy(F.col("id").alias("of"))
              .agg(F.collect_list(F.struct("key", F.col("id").eqNullSafe(F.col("first_id")).alias("first"))).alias("drop")))

    def cut(batches):
        for batch in slices(batches):
            out = {"id": batch.column(0), "n_lines": [], "n_dropped": [], "kept_text": []}
            for t, drop in zip(batch.column(1), batch.column(2).to_pylist()):
                text = t.as_py()
                lines, keys = (text or "").split("\n"), line_keys(text)
                gone = {d["key"]: keep_first and d["first"] for d in drop or ()}
                kept = []
                for line, key in zip(lines, keys):
                    if not gone.get(key, True):
                        continue
                    kept.append(line)
                    if key in gone:
                        gone[key] = False
                out["n_lines"].append(len(lines))
                out["n_dropped"].append(len(lines) - len(kept))
                out["kept_text"].append("\n".join(kept))
            yield pa.RecordBatch.from_pydict(out)

    cleaned = (marked.select("id", "text").join(listed, F.col("id").eqNullSafe(F.col("of")), "left")
               .select("id", "text", "drop")
               .mapInArrow(cut, f"id {kind}, n_lines long, n_dropped long, kept_text string"))
    return clean.unionByName(cleaned).withColumnRenamed("id", id_col)
