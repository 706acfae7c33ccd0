"""Mix the sources of a corpus to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources equal) and 1 (as they are), then normalised. The exponent is found
by bisection: the largest that reaches a wanted entropy, or the smallest that
repeats no source more often than allowed. The weights are then realised as
blocks: each source is read in as many whole passes as its budget allows plus
one partial pass, every pass being its own pseudo-random permutation.

The budget is the smallest at which every source is read at least once, so
mixing repeats small sources and loses no document of a large one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citycast.llm.store import stored

BUCKETS = 4096
_SPAN = 1 << 62


def token_count(text: Column) -> Column:
    """Words of a text, at least 1, as its size in the mix; null counts as empty."""
    words = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return F.greatest(words, F.lit(1)).cast("long")


def _place(id_col: str, block: Column) -> Column:
    """Where a row stands in a pass's permutation, from 0 to 2^62."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col).cast("string"), block), 2)


def _bisect(shares: DataFrame, reached, rounds: int = 8) -> float:
    """Largest exponent in [0, 1] for which ``reached(exponent)``, an aggregate over sources, holds.

    Each round evaluates seven exponents in one job, which halves the range three times.
    ``reached`` must hold at 0 and, once false, stay false.
    """
    low, high = 0.0, 1.0
    if shares.agg(reached(1.0).alias("ok")).first()["ok"] is not False:
        return 1.0
    for _ in range(rounds):
        tries = [low + (high - low) * k / 8 for k in range(1, 8)]
        holds = shares.agg(*[reached(a).alias(f"a{k}") for k, a in enumerate(tries)]).first()
        good = sum(1 for ok in holds if ok)
        low, high = (tries[good - 1] if good else low), (tries[good] if good < 7 else high)
    return low


def temperature_for_entropy(shares: DataFrame, target: float) -> float:
    """Exponent at which the weights' entropy is ``target`` of the largest possible (0 to 1)."""
    def reached(a: float) -> Column:
        w = F.pow("share", F.lit(a))
        total = F.sum(w)
        entropy = F.log(total) - F.sum(w * F.log(w)) / total
        return entropy >= target * F.log(F.count(F.lit(1)))
    return _bisect(shares, reached)


def temperature_for_repeats(shares: DataFrame, max_passes: float) -> float:
    """Smallest exponent at which no source is read more than ``max_passes`` times."""
    def reached(flat: float) -> Column:
        return F.pow(F.max("share") / F.min("share"), F.lit(flat)) <= max_passes
    return 1.0 - _bisect(shares, reached)


def mixing_plan(docs: DataFrame, max_passes: float | None = 4.0, entropy: float | None = None,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """One row per source: its tokens, share, weight, passes, and where its partial pass ends.

    ``passes`` is the source's budget over its tokens. ``cut`` is the place in
    the last permutation before which documents are read once more; it is exact
    to a document. A null source is a source of its own. Token sums are taken
    per source and bucket of the permutation first, so the sorted windows hold
    4096 rows per source, then one bucket's documents per source.
    """
    if (max_passes is None) == (entropy is None):
        raise ValueError("give either max_passes or entropy")
    sized = stored(docs.select(F.col(source_col).alias("source"), F.col(id_col).alias("id"),
                               token_count(F.col(text_col)).alias("tokens")), "mix_sizes")
    totals = stored(sized.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("documents")),
                    "mix_totals")
    everything = totals.agg(F.sum("tokens").alias("all_tokens"))
    shares = totals.crossJoin(F.broadcast(everything)).withColumn("share", F.col("tokens") / F.col("all_tokens"))
    exponent = (temperature_for_repeats(shares, max_passes) if entropy is None
                else temperature_for_entropy(shares, entropy))
    power = F.pow("share", F.lit(exponent))
    sums = shares.agg(F.sum(power).alias("sum_power"), F.max(F.col("share") / power).alias("largest"))
    plan = stored(shares.crossJoin(F.broadcast(sums)).select(
        "source", "documents", "tokens", "share", (power / F.col("sum_power")).alias("weight"),
        F.greatest(power * F.col("largest") / F.col("share"), F.lit(1.0)).alias("passes")), "mix_weights")

    whole = F.floor("passes")
    budget = plan.select(F.col("source").alias("s"), whole.alias("block"),
                         ((F.col("passes") - whole) * F.col("tokens")).alias("wanted"))
    placed = sized.join(budget, F.col("source").eqNullSafe(F.col("s"))).select(
        "s", "tokens", "wanted", _place("id", F.col("block")).alias("place"))
    bucket = F.shiftrightunsigned("place", 62 - 12)
    before = Window.partitionBy("s").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    edge = (placed.groupBy("s", "wanted", bucket.alias("bucket")).agg(F.sum("tokens").alias("n"))
            .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
            .filter("before <= wanted and wanted < before + n")
            .select(F.col("s").alias("es"), F.col("bucket").alias("edge"), "before"))
    upto = Window.partitionBy("s").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    cuts = (placed.join(edge, F.col("s").eqNullSafe(F.col("es")) & (bucket == F.col("edge")))
            .withColumn("read", F.col("before") + F.sum("tokens").over(upto))
            .groupBy("s", "edge").agg(F.min(F.when(F.col("read") > F.col("wanted"), F.col("place"))).alias("cut"))
            .select("s", F.coalesce("cut", F.shiftleft(F.col("edge") + 1, 62 - 12)).alias("cut")))
    # Read back from files, its size shows that it can be sent to all rows instead of dealing them by source.
    return stored(plan.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left").select(
        *plan.columns, F.coalesce("cut", F.lit(0).cast("long")).alias("cut")), "mix_plan")


def mix_sources(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                pass_col: str = "mix_pass", order_col: str = "mix_order") -> DataFrame:
    """``docs`` with each row once per pass in which ``plan`` reads it.

    Adds ``pass_col`` (from 0) and ``order_col`` (0 to 1): sorting by the latter
    interleaves the sources at their weights, pass after pass. Columns of
    ``docs`` that have those names are replaced. Rows with the same id are read
    in the same passes. A table without rows stays empty.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       F.col(source_col).alias("_source"), F.col(id_col).alias("_id"))
    reads = plan.select(F.col("source").alias("_s"), F.col("passes").alias("_passes"), F.col("cut").alias("_cut"))
    whole = F.floor("_passes").cast("long")
    times = whole + F.when(_place("_id", whole) < F.col("_cut"), 1).otherwise(0)
    read = (rows.join(reads, F.col("_source").eqNullSafe(F.col("_s")))
            .withColumn("_pass", F.explode(F.sequence(F.lit(0).cast("long"), times - 1)))
            .withColumn("_order", (F.col("_pass") + _place("_id", F.col("_pass")) / F.lit(float(_SPAN))) / F.ceil("_passes")))
    kept = [F.col("doc").getField(c).alias(c) for c in docs.columns if c not in (pass_col, order_col)]
    return read.select(*kept, F.col("_pass").cast("int").alias(pass_col), F.col("_order").alias(order_col))
