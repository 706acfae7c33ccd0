"""Every corpus operator against a plain Python version, over small made-up texts with odd rows."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from citycast.llm import (
    bpe, components, exact_dedup, language_id, line_dedup, ngram_join, quality_rules, secret_scan, source_mixing,
    suffix_dedup, warc,
)

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BLANK = " \t\n\x0b\x0c\r"


def sha(x):
    return hashlib.sha256(x if isinstance(x, bytes) else x.encode()).hexdigest()


def make_texts():
    """Made-up texts: random words, copies, near copies, shared lines and odd ones."""
    r = random.Random(5)
    words = ["".join(r.choices("abcdefgäé", k=r.randint(2, 8))) for _ in range(300)]
    text = lambda n: " ".join(r.choices(words, k=n))
    shared = text(14)
    out = [None, "", " \n ", "one", "One", "two words", "ÄÖ\x85x", "a\n\na\nb", text(4000)]
    for _ in range(12):
        base = text(r.randint(8, 120))
        near = base.split()
        near[len(near) // 2] = "changed"
        out += [base, base.upper(), " ".join(near), text(30) + "\n" + shared + "\n" + text(20), base + " " + base]
    return out


TEXTS = list(enumerate(make_texts(), 100))


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with extra columns whose names operators use inside."""
    rows = [(i, t, "x", i, None) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, row long, kept boolean").repartition(3)


def by_id(df):
    rows = df.collect()
    assert len(rows) == len({r[0] for r in rows}) == len(TEXTS)
    return {r[0]: tuple(r)[1:] for r in rows}


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for i, t in TEXTS:
        groups[(t or "").translate(LOWER)].append(i)
    want = {i: (max(g), len(g), i == max(g), sha(t)) for t, g in groups.items() for i in g}
    assert by_id(exact_dedup.exact_duplicates(docs)) == want
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i, w in want.items() if w[2])


def test_repeated_rows_keep_one(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, None)], "doc_id long, text string")
    assert exact_dedup.exact_duplicates(rows).filter("kept").count() == exact_dedup.drop_exact_duplicates(rows).count() == 3


def test_common_lines(docs):
    split = {i: (t or "").split("\n") for i, t in TEXTS}
    key = lambda line: line.strip(BLANK).translate(LOWER)
    seen = Counter(k for lines in split.values() for k in {key(x) for x in lines} if k)
    want = {}
    for i, lines in split.items():
        kept = [x for x in lines if seen[key(x)] < 10]
        want[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert any(w[1] for w in want.values())
    assert by_id(line_dedup.drop_repeated_lines(docs, 10)) == want
    first = by_id(line_dedup.drop_repeated_lines(docs, 10, keep_first=True))
    assert sum(w[1] for w in want.values()) - sum(w[1] for w in first.values()) == 1


def ngrams(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


@pytest.mark.parametrize("group_texts", [ngram_join.GROUP_TEXTS, 2])
def test_similar_texts(docs, monkeypatch, group_texts):
    monkeypatch.setattr(ngram_join, "GROUP_TEXTS", group_texts)
    sets, group = {i: ngrams(t) for i, t in TEXTS}, {i: i for i, _ in TEXTS}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert by_id(ngram_join.similar_texts(docs)) == {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("nullable", [True, False])
def test_similar_texts_with_repeated_ids(spark, nullable):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, a, "x"), (1, a, "x"), (2, a + " more", "x"), (2, b, "x"), (3, c, "x"), (3, c.upper(), "x"), (4, "", "x"), (4, "", "x")]
    rows += [(None, a, "x"), (None, c, "x")] if nullable else []
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` string" if nullable else "doc_id long not null, text string, `a.b` string")
    left = ngram_join.drop_similar_texts(docs)
    assert left.columns == docs.columns
    got = Counter((r.doc_id, (r.text or "").lower()) for r in left.collect())
    assert got == Counter([(1, a), (2, b), (3, c), (4, ""), (4, "")] + [(i, t) for i, t, _ in rows if i is None])


def test_quality_statistics_and_rules(docs):
    got = by_id(quality_rules.text_statistics(docs).select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words"))
    for i, t in TEXTS:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        lines = [x for x in (t or "").split("\n") if x.strip(BLANK)]
        at, covered = defaultdict(list), set()
        for k in range(len(w) - 7):
            at[tuple(w[k:k + 8])].append(k)
        for places in at.values():
            if len(places) > 1:
                covered |= {k + d for k in places for d in range(8)}
        assert got[i] == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered)), i
    r = random.Random(1)
    rows = [dict.fromkeys(quality_rules.FEATURES, 0.5) | {"symbols_per_word": r.random(), "upper_share": r.random()}
            for _ in range(600)]
    rows = [x | {"bad": x["symbols_per_word"] > 0.7 and x["upper_share"] > 0.4} for x in rows]
    rules = quality_rules.learn_rules(rows)
    hit = lambda x: any(all(x[c.feature] >= c.at if c.above else x[c.feature] <= c.at for c in rule) for rule in rules)
    assert sum(hit(x) == x["bad"] for x in rows) > 0.95 * len(rows)
    assert quality_rules.learn_rules([]) == []


def test_mixing_reads_all_and_meets_the_limit(spark):
    rows = [(i, "big" if i % 10 else None if i % 20 else "small", "w " * (1 + i % 7)) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    plan = source_mixing.mixing_plan(docs, max_passes=3.5)
    assert abs(max(r.passes for r in plan.collect()) - 3.5) < 0.01
    mixed = source_mixing.mix_sources(docs, plan)
    assert mixed.select("doc_id").distinct().count() == 2000
    read = {r.source: r.n for r in mixed.groupBy("source").agg(
        F.sum(source_mixing.token_count(F.col("text"))).alias("n")).collect()}
    for p in plan.collect():
        assert abs(read[p.source] / sum(read.values()) - p.weight) < 0.01
    even = source_mixing.mixing_plan(docs, max_passes=None, entropy=1.0)
    assert max(r.weight for r in even.collect()) < 0.34


def test_repeated_passages(docs, monkeypatch):
    first = {}
    for i, t in TEXTS:
        raw = (t or "").encode()
        for k in range(len(raw) - 49):
            first.setdefault(raw[k:k + 50], i)
    want = {}
    for i, t in TEXTS:
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 49):
            if first[raw[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        want[i] = (len(raw), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(raw, gone) if not g))
    assert by_id(suffix_dedup.drop_repeated_passages(docs)) == want
    monkeypatch.setattr(suffix_dedup, "CROWDED", 2)
    assert by_id(suffix_dedup.drop_repeated_passages(docs)) == want


def test_frequent_passages_are_compared_by_sorting(spark, scratch, monkeypatch):
    shared, sort = "".join(random.Random(3).choices("abcdefgh", k=60)), suffix_dedup.earliest
    ends = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def watched(pieces, keys, firsts):
        out = sort(pieces, keys, firsts)
        if any((o != f).any() for o, f in zip(out, firsts)):
            open(f"{scratch}/found", "w").close()
        return out

    monkeypatch.setattr(suffix_dedup, "earliest", watched)
    monkeypatch.setattr(suffix_dedup, "CROWDED", 0)
    rows = spark.createDataFrame([(i, end + shared + end) for i, end in enumerate(ends)], "doc_id long, text string")
    got = {r.doc_id: r.kept.decode() for r in suffix_dedup.drop_repeated_passages(rows).collect()}
    assert got == {i: end + ("" if i else shared) + end for i, end in enumerate(ends)}
    assert os.path.exists(f"{scratch}/found")


def test_encoding_equals_the_library(docs):
    from tokenizers import Tokenizer
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    coder = bpe.load_coder()
    odd = ["It's 2026 DON'T", "ΣΑΣ é\x1cx", "a<|endoftext|>b", "日本語 🙂" * 3, "x" * 3000, "İ ß"]
    for t in odd:
        ids = own.encode(t, add_special_tokens=False).ids
        assert memoryview(coder.encode(t)).cast("i").tolist() == ids
        assert coder.decode(ids) == own.decode(ids, skip_special_tokens=False)
    got = by_id(bpe.decode_ids(bpe.encode_texts(docs, coder), coder))
    for i, t in TEXTS:
        ids = own.encode(t or "", add_special_tokens=False).ids
        assert got[i] == (ids, own.decode(ids, skip_special_tokens=False))


def test_secrets_and_linked_parts(spark):
    # Credentials made up for the test.
    key, weak = "AKIA" + "ABCDEFGH12345678", "q" * 20 + "Z9" * 10
    texts = {1: f"é Password: 'hunter2hunter2' {key} then {weak} at https://s3.example.org/x", 2: f"only {weak}",
             3: "token=abc secret=token:abcdefghij " + "0f" * 16, 4: None, 5: f"{key} " + "far " * 300 + weak}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in secret_scan.scan_secrets(rows).collect()}
    found = {i: [(s.split(":")[0], (texts[i] or "")[int(s.split(":")[1]):int(s.split(":")[2])])
                 for s in r.spans.split(",") if s] for i, r in got.items()}
    assert found[1] == [("assign", "Password: 'hunter2hunter2"), ("access", key), ("paired", weak), ("endpoint", "https://s3.example.org")]
    assert found[2] == found[4] == [] and found[3] == [("hex", "0f" * 16)] and found[5] == [("access", key)]


def test_secret_half_after_an_equals_sign(spark):
    # Credentials made up for the test.
    key, weak = "AKIA" + "ABCDEFGH12345678", "q" * 20 + "Z9" * 10
    text = f"AWS_ACCESS_KEY_ID={key}\nAWS_SECRET_ACCESS_KEY={weak}\nLONGER={weak}x\n"
    row = secret_scan.scan_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    at = text.index(weak)
    assert row.spans == f"access:18:{18 + len(key)},paired:{at}:{at + 40}" and row.n_linked == 1


def test_weak_parts_link_up_to_the_scope_wherever_they_stand(spark):
    # Credentials made up for the test.
    key, weak, far = "AKIA" + "ABCDEFGH12345678", "q" * 20 + "Z9" * 10, secret_scan.SCOPE
    url = "https://" + "long." * 200 + "example"
    cases = [(part, gap, lead, after) for part in (weak, url) for gap in (1, 360, 395, far, far + 1)
             for lead in (0, 100, 365, 399) for after in (False, True)]
    texts = [" " * lead + (" " * gap).join((key, part) if after else (part, key)) for part, gap, lead, after in cases]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n_linked for r in secret_scan.scan_secrets(rows).collect()}
    assert [got[i] for i in range(len(cases))] == [int(gap <= far) for _, gap, _, _ in cases]


def test_archive_round_trip(spark, scratch):
    rows = [(i, f"http://example.org/{i}", ("p" * 1500 if i % 3 == 0 else f"page {i}") if i else None) for i in range(30)]
    pages = spark.createDataFrame([*rows, (None, None, "lost")], "page_id long, url string, html string").repartition(2)
    index = warc.write_archive(pages, f"{scratch}/archive")
    got = {r.record_id: r for r in warc.read_archive(index, f"{scratch}/archive").collect()}
    assert len(got) == 31 and bytes(got[None].payload) == b"lost"
    for i, url, html in rows:
        r, raw = got[i], (html or "").encode()
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(raw), hashlib.sha1(raw).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 27) if i and i % 3 == 0 and i != 27 else ("response", None))
    assert [r.record_id for r in warc.read_archive(index.filter("record_id = 7"), f"{scratch}/archive").collect()] == [7]


def test_archive_index_made_anew_from_its_bundles(spark, scratch):
    rows = [(i, "http://example.org/a b", text) for i, text in enumerate([None, "", "\r\n\r\n", "é" * 700_000, "x", "y" * 1_500_000, "z", "z"])]
    pages = spark.createDataFrame([*rows, (None, None, "lost"), (4, None, "x")], "page_id long, url string, html string")
    folder = f"{scratch}/archive"
    index = warc.write_archive(pages.coalesce(1), folder)
    found = warc.index_archive(spark, folder)
    listed = sorted(map(str, index.collect()))
    assert len(listed) == 10 and sorted(map(str, found.collect())) == listed
    assert found.select("frame").distinct().count() > 1
    assert warc.read_archive(found.filter("record_id = 3"), folder).first().payload.decode() == rows[3][2]


def test_archive_of_no_pages(spark, scratch):
    index = warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/archive")
    assert warc.read_archive(index, f"{scratch}/archive").collect() == []


def test_languages_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language_id.learn_languages(docs.filter("doc_id % 4 <> 2"))
    held = docs.filter("doc_id % 4 = 2")
    right = language_id.predict_languages(held, model).join(held, "doc_id").select((F.col("lang") == F.col("lang_pred")).alias("ok"))
    assert right.filter("ok").count() > 0.97 * right.count()
    assert model.predict(None) == model.predict("12 !") == ("und", 0.0, False)


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    coder = bpe.load_coder()
    for df in (exact_dedup.exact_duplicates(none), line_dedup.drop_repeated_lines(none), ngram_join.similar_texts(none),
               quality_rules.judge_quality(none, []), suffix_dedup.drop_repeated_passages(none), bpe.encode_texts(none, coder),
               secret_scan.scan_secrets(none), source_mixing.mix_sources(none, source_mixing.mixing_plan(none)),
               language_id.predict_languages(none, language_id.learn_languages(none))):
        assert df.count() == 0
