"""Exact duplicates of whole texts, found by two passes over a Bloom filter.

The first pass sets two bits per text hash and keeps the bits that at least
two rows set. The second pass tests every row against those bits: a row that
fails the test has no copy anywhere and passes straight through; only the
others are shuffled, compared by their full SHA-256 and reduced.

The filter has a fixed number of bits, so its broadcast size is bounded by
``filter_bits / 64`` rows of two longs. With more rows than it was made for it
lets more rows through to the exact comparison; results never change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citycast.llm.store import stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FILTER_BITS = 1 << 26


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def _word_and_bits(fingerprint: Column, filter_bits: int) -> tuple[Column, Column, Column]:
    """The filter word of a fingerprint and its two bit positions in that word."""
    h = F.xxhash64(fingerprint)
    word = F.pmod(F.shiftright(h, 12), F.lit(filter_bits // 64))
    return word, h.bitwiseAND(63).cast("int"), F.shiftright(h, 6).bitwiseAND(63).cast("int")


def repeated_bits(rows: DataFrame, fingerprint: str, filter_bits: int = FILTER_BITS) -> DataFrame:
    """First pass: the filter words (``word``, ``bits``) whose bits at least two rows set."""
    word, a, b = _word_and_bits(F.col(fingerprint), filter_bits)
    return (rows.select(word.alias("word"), F.explode(F.array_distinct(F.array(a, b))).alias("bit"))
            .groupBy("word", "bit").agg(F.count(F.lit(1)).alias("n"))
            .filter("n > 1")
            .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")))


def flag_suspects(rows: DataFrame, fingerprint: str, bits: DataFrame, flag: str,
                  filter_bits: int = FILTER_BITS) -> DataFrame:
    """Second pass: add boolean ``flag``, false only where no other row has the same fingerprint."""
    word, a, b = _word_and_bits(F.col(fingerprint), filter_bits)
    mask = F.expr("shiftleft(1L, _bit_a)").bitwiseOR(F.expr("shiftleft(1L, _bit_b)"))
    words = F.broadcast(bits.select(F.col("word").alias("_word"), F.col("bits").alias("_bits")))
    return (rows.withColumns({"_at": word, "_bit_a": a, "_bit_b": b})
            .join(words, F.col("_at") == F.col("_word"), "left")
            .withColumn(flag, F.coalesce(F.col("_bits").bitwiseAND(mask) == mask, F.lit(False)))
            .drop("_at", "_bit_a", "_bit_b", "_word", "_bits"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     filter_bits: int = FILTER_BITS) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. The row with the largest id stays; a null id is smaller than any
    other, and of repeated rows with that id exactly one stays. Columns of
    ``docs`` other than the two named are not read, so their names cannot
    clash. An empty table gives an empty result.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"), F.sha2(ascii_lower(F.col(text_col)), 256).alias("sha"),
                                F.monotonically_increasing_id().alias("row")), "exact_prints")
    bits = stored(repeated_bits(prints, "sha", filter_bits), "exact_filter")
    flagged = flag_suspects(prints, "sha", bits, "suspect", filter_bits)
    suspects = flagged.filter("suspect").drop("suspect")
    groups = stored(suspects.groupBy("sha")
                    .agg(F.max(F.struct("id", "row")).alias("stays"), F.count(F.lit(1)).alias("size"))
                    .filter("size > 1"), "exact_groups")
    alone = flagged.filter("not suspect").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "sha")
    grouped = suspects.join(groups, "sha", "left").select(
        "id", F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("stays.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (F.col("size").isNull() | (F.col("row") == F.col("stays.row"))).alias("kept"), "sha")
    return alone.unionByName(grouped).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.col("sha").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          filter_bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with one row of each group of equal texts, by the rules of :func:`exact_duplicates`.

    Rows without a suspected copy keep their place; suspected ones are reduced
    to one row per text before and after the shuffle, so a group of any size
    stays small. All columns are returned as they came, whatever their names.
    """
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                        F.col(id_col).alias("id"), F.sha2(ascii_lower(F.col(text_col)), 256).alias("sha"))
    bits = stored(repeated_bits(whole, "sha", filter_bits), "exact_filter")
    flagged = flag_suspects(whole, "sha", bits, "suspect", filter_bits)
    one_each = (flagged.filter("suspect").groupBy("sha")
                .agg(F.max_by("doc", F.struct("id")).alias("doc")))
    return flagged.filter("not suspect").select("doc.*").unionByName(one_each.select("doc.*"))
