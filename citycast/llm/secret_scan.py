"""Secret scans that link the parts of multipart credentials.

Assignments such as ``api_key = ...``, access identifiers and long hexadecimal
strings are reported wherever they stand. Weaker candidates, a bare 40-character
secret or a service endpoint, are common in clean text and are reported only
when a complementary part stands in the same scope: an access identifier within
``SCOPE`` characters. The parts meet in an interval join on scope cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citycast.llm.store import stored

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"(AKIA[A-Z0-9]{12,})"
HEX = r"([0-9a-f]{32,})"
#: A 40-character run of the base64 alphabet on its own or after ``=``, as secret halves of key pairs are written.
PAIRED_SECRET = r"(?<![A-Za-z0-9+/_.-])([A-Za-z0-9+/]{40})(?![A-Za-z0-9+/=_-])"
ENDPOINT = r"(https?://[A-Za-z0-9.-]+(?::[0-9]+)?)"
ORDER = ("assign", "access", "hex", "endpoint", "paired")
SCOPE = 400
#: Matches whose places are listed together.
CHUNK = 100

SPAN = "array<struct<start:int,rank:int,stop:int>>"


def spans(text: Column, pattern: str, rank: int, hint: Column, value_group: int = 0, min_value: int = 0) -> Column:
    """Places of a pattern's matches in code points, in order, as (start, rank, stop).

    Spark returns matches without places, so they are counted up from the pieces
    between matches, in chunks of ``CHUNK``, as each match copies the list of those before it.
    Texts without ``hint`` are not searched. Matches whose
    group ``value_group`` is shorter than ``min_value`` are dropped afterwards:
    they still use up the text that they cover.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else whole
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("hit"), values.alias("value"))
    none = F.expr(f"cast(array() as {SPAN})")
    length = lambda part: F.char_length(part["gap"]) + F.coalesce(F.char_length(part["hit"]), F.lit(0))

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + F.char_length(part["gap"])
        stop = start + F.coalesce(F.char_length(part["hit"]), F.lit(0))
        one = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop")))
        good = part["hit"].isNotNull() & (F.char_length(part["value"]) >= min_value)
        return F.struct(stop.alias("at"), F.when(good, F.concat(acc["found"], one)).otherwise(acc["found"]).alias("found"))

    def located(chunks: Column) -> Column:
        """Spans of all chunks, each counted from where the one before ends."""
        ends = F.aggregate(chunks, F.array(F.lit(0)), lambda acc, chunk: F.concat(acc, F.array(
            F.aggregate(chunk, F.element_at(acc, -1), lambda at, part: at + length(part)))))
        return F.flatten(F.zip_with(chunks, F.slice(ends, F.lit(1), F.size(chunks)), lambda chunk, at: F.aggregate(
            chunk, F.struct(at.alias("at"), none.alias("found")), step)["found"]))

    once = lambda value, use: F.get(F.transform(F.array(value), use), 0)  # evaluates value once for all its uses
    cut = lambda p: F.transform(F.sequence(F.lit(1), F.size(p), F.lit(CHUNK)), lambda k: F.slice(p, k, CHUNK))
    return F.when(hint, once(parts, lambda p: once(cut(p), located))).otherwise(none)


def _listed(found: Column) -> Column:
    """Spans by start, then kind, as ``kind:start:stop`` joined by commas."""
    names = F.array(*[F.lit(k) for k in ORDER])
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row per row of ``docs`` with its secrets; only the two named columns are read.

    ``base`` lists assignments, access identifiers and hexadecimal strings;
    ``spans`` adds the linked weak candidates (``endpoint``, ``paired``). Null
    and empty texts have none. Rows are told apart by their place in the table,
    so repeated or null ids are scanned each for itself.

    Returns ``id_col``, ``n_assign``, ``n_access``, ``n_hex``, ``n_linked``, ``base``, ``spans``.
    """
    text = F.col("text")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    hints = {ASSIGN: text.rlike(ASSIGN), ACCESS: text.contains("AKIA"), HEX: text.rlike(HEX)}
    has_id = text.contains("AKIA")
    found = stored(texts.select(
        "id", F.monotonically_increasing_id().alias("row"),
        spans(text, ASSIGN, 0, hints[ASSIGN], 2, 8).alias("assign"),
        spans(text, ACCESS, 1, hints[ACCESS]).alias("access"), spans(text, HEX, 2, hints[HEX]).alias("hex"),
        F.concat(spans(text, ENDPOINT, 3, has_id & text.contains("http")),
                 spans(text, PAIRED_SECRET, 4, has_id)).alias("weak")), "secret_parts")

    cell = lambda at: F.floor(at / F.lit(scope)).cast("long")
    weak = (found.select("row", F.explode("weak").alias("w"))
            .withColumn("cell", F.explode(F.sequence(cell(F.col("w.start")), cell(F.col("w.stop"))))))
    known = (found.select("row", F.explode("access").alias("a"))
             .withColumn("cell", F.explode(F.sequence(cell(F.col("a.start")) - 1, cell(F.col("a.stop")) + 1)))
             .groupBy("row", "cell").agg(F.collect_list("a").alias("ids")))
    near = F.exists("ids", lambda a: (a["start"] - F.col("w.stop") <= scope) & (F.col("w.start") - a["stop"] <= scope))
    # A candidate can meet an identifier in several cells and counts once.
    linked = (weak.join(known, ["row", "cell"]).filter(near)
              .groupBy("row").agg(F.collect_set("w").alias("linked")))
    base = F.concat("assign", "access", "hex")
    extra = F.coalesce("linked", F.expr(f"cast(array() as {SPAN})"))
    return found.join(linked, "row", "left").select(
        F.col("id").alias(id_col), *[F.size(k).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.size(extra).cast("long").alias("n_linked"), _listed(base).alias("base"),
        _listed(F.concat(base, extra)).alias("spans"))
