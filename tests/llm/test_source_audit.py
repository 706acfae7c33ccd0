"""The source audit against a plain version, and skybands against full comparison."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from citycast.llm import source_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_audit(docs, min_docs, most):
    """The audit of (text, lang, source) rows as its rules say."""
    in_docs, counts = defaultdict(Counter), {}
    for text, lang, source in [[x or "" for x in d] for d in docs]:
        terms = [t.translate(LOWER) for t in TERM.findall(text)]
        in_docs[lang].update(set(terms))
        counts.setdefault((lang, source), Counter()).update(terms)
    out = []
    for lang in in_docs:
        vocabulary = {t for t, n in in_docs[lang].items() if n >= min_docs}
        groups = {s: Counter({t: c[t] for t in vocabulary}) for (x, s), c in counts.items() if x == lang}

        def share(c):
            size = sum(c.values()) + 5 * len(vocabulary)
            return {t: 1 + 1_000_000_000 * (c[t] + 5) // size for t in vocabulary}

        shares = {s: share(c) for s, c in groups.items()}
        whole = share(sum(groups.values(), Counter()))
        for s, mine in shares.items():
            pairs = [(o, sum(abs(mine[t] - p) for t, p in other.items())) for o, other in shares.items() if o != s]
            terms = [(t, mine[t] - whole[t]) for t in vocabulary if groups[s][t] and mine[t] > whole[t]]
            for part, rows, end in (("pair", pairs, None), ("term", terms, most)):
                ranked = sorted(rows, key=lambda x: (-x[1], x[0].encode()))[:end]
                out += [(lang, s, part, item, value, i) for i, (item, value) in enumerate(ranked, 1)]
    return out


def made_up_documents():
    r = random.Random(8)
    words = ["".join(r.choices("abcdeéß中", k=r.randint(1, 3))) for _ in range(150)]
    docs = [(None, None, None), ("", "en", "empty"), ("1 2 3 [`{~\x7f @", "xx", "one"), (None, "xx", None), ("Ab " * 100_000, "en", "a")]
    for _ in range(500):
        text = "".join(r.choice(words).title() + r.choice([" ", "\n", "9", "-", "\x80", "\x00"]) for _ in range(r.randint(0, 40)))
        docs.append((text, r.choice(["en", "en", "de", None]), r.choice("aaabcdÉ")))
    return docs + docs[-20:]


def test_audit_equals_plain_version(spark, monkeypatch):
    docs = made_up_documents()
    frame = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, source string, term int").repartition(4)
    for part_rows in (source_audit.PART_ROWS, 100):
        monkeypatch.setattr(source_audit, "PART_ROWS", part_rows)
        got = source_audit.audit_sources(frame, 5, 10)
        assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
        assert sorted(map(tuple, got.collect())) == sorted(plain_audit(docs, 5, 10))
    assert source_audit.audit_sources(frame.limit(0)).collect() == []


def test_skyband_keeps_what_few_dominate():
    r = np.random.default_rng(1)
    for k in (1, 3, 50):
        n, n_lang, order = r.integers(0, 30, 900), r.integers(0, 30, 900), r.permutation(900)
        better = (n[:, None] >= n) & (n_lang[:, None] <= n_lang) & (order[:, None] < order)
        assert sorted(source_audit.in_skyband(n, n_lang, order, k, 64)) == np.flatnonzero(better.sum(0) < k).tolist()


def test_counts_and_skybands_do_not_depend_on_batches(monkeypatch):
    rows = [{"lang": lang or "", "source": source or "", "text": text or ""} for text, lang, source in made_up_documents()]
    batch = pa.RecordBatch.from_pylist(rows)

    def counts():
        out = Counter()
        for r in pa.Table.from_batches(source_audit._count([batch])).to_pylist():
            out[r["lang"], r["source"], r["term"]] += r["n"] + r["docs"] * 1_000_000
        return out

    whole = counts()
    table = pa.Table.from_pylist([{"lang": lang, "source": source, "term": term, "n": n % 7, "n_lang": n % 11}
                                  for (lang, source, term), n in whole.items() if term])
    band = lambda size: sorted(map(str, pa.Table.from_batches(source_audit.thinned(table.to_batches(size), 3)).to_pylist()))
    at_once = band(None)
    monkeypatch.setattr(source_audit, "SLICE_BYTES", 500)
    monkeypatch.setattr(source_audit, "HELD_TERMS", 40)
    assert counts() == whole
    assert band(25) == at_once and len(at_once) < len(table)
