"""How the sources of each language differ in their words.

Every source of a language gives each of its frequent terms a smoothed share, in
billionths. Two sources differ by the sum of their shares' differences, and a term
marks a source by how far its share there exceeds that in the whole language.

The excess grows with the term's count in the source and shrinks with its count in
the language, whatever the totals are. So a term that ``k`` others dominate (no fewer
in the source, no more in the language, earlier in the alphabet) is never among the
first ``k``. Tasks keep only the others, the skyband; skybands of skybands are merged
and ranked exactly at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citycast.llm.store import stored

#: Share of a term seen in no text counts as this many occurrences.
SMOOTHING = 5
ONE = 1_000_000_000
#: Bytes of text counted at once, and terms held before a skyband is thinned.
SLICE_BYTES = 8 << 20
HELD_TERMS = 200_000
#: Term counts compared between sources in one task.
PART_ROWS = 200_000
#: ASCII letters in lower case and all bytes of other characters; 0 separates terms.
_LETTERS = np.array([b if b > 127 or chr(b).isalpha() and b > 96 else b + 32 if 65 <= b <= 90 else 0 for b in range(256)], np.uint8)


def _slices(batch: pa.RecordBatch):
    """Parts of a batch with about ``SLICE_BYTES`` of text, one row at least."""
    ends = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def _terms(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Every term of each text: the text's number and the term."""
    data = [t.as_buffer() for t in texts]
    sizes = np.array([len(d) for d in data])
    letters = _LETTERS[np.frombuffer(b"".join(data), np.uint8)]
    inside = letters != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = np.cumsum(sizes) - sizes
    edges = firsts[sizes > 0]
    begins[edges] = inside[edges]
    at = np.flatnonzero(begins)
    ends = np.r_[(np.cumsum(inside) - inside)[at], inside.sum()].astype(np.int64)
    terms = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(letters[inside])])
    return np.searchsorted(firsts, at, "right") - 1, terms.dictionary_encode()


def _count(batches):
    """Occurrences and texts of each term by language and source; a null term stands for the group itself."""
    for batch in batches:
        for part in _slices(batch):
            groups = pa.StructArray.from_arrays([part.column(0), part.column(1)], ["lang", "source"])
            names = pa.table({"lang": part.column(0), "source": part.column(1)}).group_by(["lang", "source"]).aggregate([])
            number = {(a, b): i for i, (a, b) in enumerate(zip(names["lang"].to_pylist(), names["source"].to_pylist()))}
            of = np.array([number[g["lang"], g["source"]] for g in groups.to_pylist()])
            text, terms = _terms(part.column(2))
            size = max(1, len(terms.dictionary))
            in_text, times = np.unique(text * size + terms.indices.to_numpy(), return_counts=True)
            in_group, where = np.unique(of[in_text // size] * size + in_text % size, return_inverse=True)
            counts = np.bincount(where, times, len(in_group)).astype(np.int64)
            rows = pa.concat_arrays([pa.array(in_group // size, pa.int64()), pa.array(range(len(number)), pa.int64())])
            none = [None] * len(number)
            yield pa.RecordBatch.from_arrays([
                names["lang"].combine_chunks().take(rows), names["source"].combine_chunks().take(rows),
                pa.concat_arrays([terms.dictionary.take(pa.array(in_group % size)).cast(pa.binary()), pa.array(none, pa.binary())]),
                pa.array(np.r_[counts, np.zeros(len(none), np.int64)]),
                pa.array(np.r_[np.bincount(where, minlength=len(in_group)), np.zeros(len(none), np.int64)])],
                ["lang", "source", "term", "n", "docs"])


def term_counts(docs: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """Counts of each language's frequent terms, and the size of every group.

    The first table has ``lang``, ``source``, ``term``, ``n`` (occurrences in the group) and
    ``n_lang`` (in the language), the second ``lang``, ``source``, ``total`` (of ``n``),
    ``lang_total``, ``terms`` and ``lang_rows`` for every group, even without terms.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    counted = (docs.select(text("lang"), text("source"), text("text"))
               .mapInArrow(_count, "lang string, source string, term binary, n long, docs long")
               .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    counted = stored(counted.withColumn("term", F.col("term").cast("string")), "term_counts")
    alike = Window.partitionBy("lang", "term")
    frequent = stored(
        counted.filter("term is not null")
        .withColumns({"in_docs": F.sum("docs").over(alike), "n_lang": F.sum("n").over(alike),
                      "first": F.min("source").over(alike) == F.col("source")})
        .filter(F.col("in_docs") >= min_docs).select("lang", "source", "term", "n", "n_lang", "first"), "frequent_terms")
    langs = frequent.groupBy("lang").agg(F.sum(F.when(F.col("first"), F.col("n_lang"))).alias("lang_total"),
                                         F.count_if("first").alias("terms"), F.count(F.lit(1)).alias("lang_rows"))
    groups = (counted.filter("term is null").select("lang", "source")
              .join(frequent.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").na.fill(0))
    return frequent.drop("first"), stored(groups, "term_groups")


def _share(count: str, total: str) -> Column:
    """Smoothed share of a term, rounded down, plus one; null where a language has no terms."""
    return F.expr(f"1 + cast({ONE} as decimal(10,0)) * cast({count} + {SMOOTHING} as decimal(20,0)) "
                  f"div nullif(cast({total} + {SMOOTHING} * terms as decimal(20,0)), 0)")


def in_skyband(n: np.ndarray, n_lang: np.ndarray, order: np.ndarray, k: int, block: int = 512) -> np.ndarray:
    """Places of the terms that fewer than ``k`` others dominate.

    Whoever dominates a term comes before it in the order used here, and the first ``k`` that
    do are in the skyband themselves, so each term is compared with those kept so far.
    """
    sequence = np.lexsort((order, n_lang, -n))
    kept = sequence[:0]
    for at in range(0, len(sequence), block):
        new = sequence[at:at + block]
        rivals = np.r_[kept, new]
        better = ((n[rivals, None] >= n[new]) & (n_lang[rivals, None] <= n_lang[new]) & (order[rivals, None] < order[new]))
        kept = np.r_[kept, new[better.sum(0) < k]]
    return kept


def _thin(table: pa.Table, k: int) -> pa.Table:
    """The skyband of every group in ``table``."""
    groups = [table[c].combine_chunks().dictionary_encode() for c in ("lang", "source")]
    of = groups[0].indices.to_numpy().astype(np.int64) * len(groups[1].dictionary) + groups[1].indices.to_numpy()
    n, n_lang = table["n"].to_numpy(), table["n_lang"].to_numpy()
    order = pc.rank(table["term"], tiebreaker="dense").to_numpy().astype(np.int64)
    rows = np.argsort(of, kind="stable")
    parts = np.split(rows, np.flatnonzero(np.diff(of[rows])) + 1)
    return table.take(pa.array(np.concatenate([p[in_skyband(n[p], n_lang[p], order[p], k)] for p in parts])))


def thinned(batches, k: int):
    """The skybands of a stream of counts; what is held at once does not grow with the stream."""
    held, size, limit = [], 0, HELD_TERMS
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= limit:
            held = _thin(pa.Table.from_batches(held), k).to_batches()
            size = sum(b.num_rows for b in held)
            limit = size + HELD_TERMS
    if size:
        yield from _thin(pa.Table.from_batches(held), k).to_batches()


def skybands(counts: DataFrame, k: int) -> DataFrame:
    """Rows of ``counts`` that fewer than ``k`` others of their group and partition dominate."""
    return counts.mapInArrow(lambda batches: thinned(batches, k), counts.schema)


def marking_terms(counts: DataFrame, groups: DataFrame, most: int) -> DataFrame:
    """The ``most`` terms of each group whose share most exceeds that in the language."""
    merged = skybands(skybands(counts, most).repartition("lang", "source"), most)
    sized = merged.join(groups, ["lang", "source"])
    excess = _share("n", "total") - _share("n_lang", "lang_total")
    return _ranked(sized.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess.alias("value"))
                   .filter("value > 0")).filter(F.col("rank") <= most)


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _differences(table: pa.Table) -> pa.Table:
    """Sums of differences between all sources of one language over some terms.

    Rows without a term give each source's share of terms that it lacks.
    """
    sources = table["source"].combine_chunks().dictionary_encode()
    of, share = sources.indices.to_numpy(), table["share"].to_numpy()
    lacking = table["term"].is_null().to_numpy()
    usual = np.zeros(len(sources.dictionary), np.int64)
    usual[of[lacking]] = share[lacking]
    term = table["term"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
    rows = np.flatnonzero(~lacking)
    rows = rows[np.argsort(term[rows], kind="stable")]
    sums = np.zeros((len(usual), len(usual)), np.int64)
    step = max(1, (1 << 22) // len(usual))
    for first in range(0, int(term.max()) + 1 if len(rows) else 0, step):
        some = rows[np.searchsorted(term[rows], first):np.searchsorted(term[rows], first + step)]
        shares = np.tile(usual, (min(step, int(term.max()) + 1 - first), 1))
        shares[term[some] - first, of[some]] = share[some]
        for a in range(len(usual)):
            sums[a] += np.abs(shares - shares[:, a:a + 1]).sum(0)
    a, b = np.nonzero(~np.eye(len(usual), dtype=bool))
    return pa.table({"lang": pa.repeat(table["lang"][0], len(a)), "source": sources.dictionary.take(pa.array(a)),
                     "item": sources.dictionary.take(pa.array(b)), "value": sums[a, b]})


def source_differences(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Every other source of each source's language by how much their shares differ over all terms."""
    parts = F.expr(f"1 + lang_rows div {PART_ROWS}")
    sized = counts.join(groups, ["lang", "source"])
    shares = sized.select("lang", F.pmod(F.xxhash64("term"), parts).alias("slice"), "source", "term", _share("n", "total").alias("share"))
    usual = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("slice"), "source",
                          F.lit(None).cast("string").alias("term"), F.coalesce(_share("0", "total"), F.lit(0)).alias("share"))
    sums = (shares.unionByName(usual).groupBy("lang", "slice")
            .applyInArrow(_differences, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    return _ranked(sums.select("lang", "source", F.lit("pair").alias("part"), "item", "value"))


def audit_sources(docs: DataFrame, min_docs: int = 30, most: int = 50) -> DataFrame:
    """Compare the sources of each language in ``docs`` (text, lang, source) by its frequent terms.

    A term is a run of letters, with A-Z in lower case, or of any characters beyond ASCII.
    Frequent terms occur in at least ``min_docs`` texts of the language. Per ``lang`` and ``source``,
    ``part`` is ``pair`` (``item`` is another source, ``value`` the sum of differences) or ``term``
    (``item`` is one of the ``most`` terms that mark the source, ``value`` its excess), ranked by value and then
    by item. Nulls count as empty text, repeated rows as often as they come; an empty table gives no rows.
    """
    counts, groups = term_counts(docs, min_docs)
    return source_differences(counts, groups).unionByName(marking_terms(counts, groups, most))
