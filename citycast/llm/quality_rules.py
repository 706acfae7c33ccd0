"""Quality rules: a decision list learned from labelled text statistics.

Sequential covering learns one rule at a time for low-quality texts. A rule is
a conjunction of thresholds on text statistics: it grows on two thirds of the
labelled rows by information gain, is pruned on the rest, and the rows that it
covers leave before the next rule is learned. The list becomes one ordered
``CASE WHEN`` expression, so applying it is plain column arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citycast.llm.store import drawn

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: What rules may test, as SQL over the statistics. Shares do not depend on a text's length.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}


def _pairs(hashes: Column, gap: int) -> Column:
    """Hash of each element of an array with the one ``gap`` places later."""
    n = F.greatest(F.size(hashes) - gap, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, F.lit(gap + 1), n), lambda a, b: F.xxhash64(a, b))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over each whole text, one row per row of ``docs``; other columns are not read.

    Words are runs without ASCII white space. A null or empty text counts zero
    everywhere. ``n_repeat_words`` counts the words inside 8-word windows that
    the text holds at least twice: window hashes are built by doubling, and
    only texts with a repeated hash sort theirs to find the covered places.
    """
    text = F.col("text")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    base = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .select("id", "text", F.array_remove(F.split("text", SPACES), "").alias("words"), lines.alias("lines")))
    counts = base.select(
        "id", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.octet_length(text) - F.octet_length(F.replace(text, F.lit("!"), F.lit("")))).cast("long").alias("n_marks"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("h"))
    for gap in (1, 2, 4):
        counts = counts.withColumn("h", _pairs(F.col("h"), gap))
    repeated = F.size(F.array_distinct("h")) < F.size("h")
    placed = counts.withColumn("placed", F.when(repeated, F.array_sort(
        F.transform("h", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))))
    twin = lambda p, k: F.coalesce(F.get("placed", k)["w"] == p["w"], F.lit(False))
    starts = F.sort_array(F.transform(
        F.filter("placed", lambda p, k: twin(p, k - 1) | twin(p, k + 1)), lambda p: p["i"]))
    covered = F.aggregate(
        "starts", F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n")))["n"]
    return (placed.withColumn("starts", starts)
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
            .drop("h", "placed", "starts").withColumnRenamed("id", id_col))


@dataclass(frozen=True)
class Condition:
    """One threshold on a feature: ``feature >= at`` or ``feature <= at``."""

    feature: str
    above: bool
    at: float

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<='} {self.at:.6g}"

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.at if self.above else value <= self.at


Rule = tuple[Condition, ...]


def _candidates(rows: list[dict], steps: int) -> dict[Condition, int]:
    """Threshold conditions at quantiles of each feature, each with the set of rows it holds for as a bit mask."""
    out = {}
    for name in FEATURES:
        values = sorted({r[name] for r in rows})
        cuts = sorted({values[min(len(values) - 1, k * len(values) // steps)] for k in range(steps)})
        for at in cuts:
            for above in (True, False):
                bits = "".join("1" if (r[name] >= at if above else r[name] <= at) else "0" for r in reversed(rows))
                out[Condition(name, above, at)] = int(bits, 2)
    return out


def learn_rules(rows: list[dict], max_rules: int = 12, max_conditions: int = 3, steps: int = 40,
                min_precision: float = 0.9, min_covered: int = 3) -> list[Rule]:
    """Learn a decision list for the rows with ``bad`` true; see the module text.

    ``rows`` hold one number per feature. Rows two of three grow rules, the
    rest prune them. A rule enters the list when at least ``min_precision`` of
    the rows it covers are bad and it covers ``min_covered`` bad ones. Without
    bad rows the list is empty.
    """
    if not rows:
        return []
    masks = _candidates(rows, steps)
    everyone = (1 << len(rows)) - 1
    bad = int("".join("1" if r["bad"] else "0" for r in reversed(rows)), 2)
    prune = int("".join("1" if i % 3 == 2 else "0" for i in reversed(range(len(rows)))), 2)
    left, rules = everyone, []

    def cover(rule: Rule) -> int:
        got = left
        for c in rule:
            got &= masks[c]
        return got

    def worth(rule: Rule, among: int) -> float:
        got = cover(rule) & among
        p, n = (got & bad).bit_count(), (got & ~bad).bit_count()
        return (p - n) / (p + n) if p + n else -1.0

    while len(rules) < max_rules:
        rule: Rule = ()
        got = left & ~prune
        while len(rule) < max_conditions and got & ~bad:
            p0, n0 = (got & bad).bit_count(), (got & ~bad).bit_count()
            if not p0:
                break
            best, best_gain = None, 0.0
            for c, mask in masks.items():
                p, n = (got & mask & bad).bit_count(), (got & mask & ~bad).bit_count()
                gain = p * (log2(p / (p + n)) - log2(p0 / (p0 + n0))) if p else 0.0
                if gain > best_gain:
                    best, best_gain = c, gain
            if best is None:
                break
            rule += (best,)
            got &= masks[best]
        if not rule:
            break
        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=lambda r: worth(r, prune))
        got = cover(rule)
        p, n = (got & bad).bit_count(), got.bit_count()
        if p < min_covered or p < min_precision * n:
            break
        rules.append(rule)
        left &= ~got
    return rules


def labelled_statistics(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, id_col: str = "doc_id",
                        text_col: str = "text", label_col: str = "quality") -> list[dict]:
    """Statistics of labelled texts for :func:`learn_rules`, about ``max_rows`` of them.

    A label of 0 means low quality; rows with a null id or label are left out.
    Beyond ``max_rows`` labels, ids are drawn by hash, evenly over the table.
    """
    known = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("_id"), (F.col(label_col) == 0).alias("bad"))
    share = min(1.0, max_rows / max(known.count(), 1))
    sample = known.filter(drawn(F.xxhash64("_id"), share)).dropDuplicates(["_id"])
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text")).join(
        F.broadcast(sample), F.col("_doc") == F.col("_id"))
    stats = text_statistics(texts.select(F.struct("_id", "bad").alias("key"), "_text"), "key", "_text")
    picked = stats.select("key.*", *[F.expr(sql).alias(name) for name, sql in FEATURES.items()])
    return [r.asDict() for r in picked.orderBy(F.xxhash64("_id"), "_id").collect()]


def verdict(rules: list[Rule]) -> Column:
    """Text of the first rule that a row of statistics meets, null where none does."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        holds = rule[0].column()
        for c in rule[1:]:
            holds = holds & c.column()
        out = F.when(holds, F.lit(" and ".join(map(str, rule)))).otherwise(out)
    return out


def judge_quality(docs: DataFrame, rules: list[Rule], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics of each text with ``base_failed``, ``rule`` and ``kept``.

    ``base_failed`` marks texts of fewer than 20 words or with over 30 % of
    their words in repeated windows. Other texts are kept unless a learned rule
    holds; ``rule`` names it.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (text_statistics(docs, id_col, text_col)
            .withColumn("base_failed", failed).withColumn("rule", verdict(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def keep_good(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(text_col).alias("text"))
    judged = judge_quality(whole, rules, "doc")
    # A filter would be pushed below the statistics and repeat them; a generator stays above.
    kept = F.when(F.col("kept"), F.array("doc"))
    return judged.select(F.explode(kept).alias("doc")).select("doc.*")
