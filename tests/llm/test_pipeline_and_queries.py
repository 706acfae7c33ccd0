"""The corpus pipeline and the query results that summarise operators, on small made-up tables."""

import hashlib

import pytest
from pyspark.sql import functions as F

from citycast.llm import queries, store
from tests.llm.test_corpus_operators import LOWER, TEXTS


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents with a very long one, labels and pages."""
    to = str(tmp_path_factory.mktemp("corpus"))
    rows = TEXTS + [(1, "long text. " * 100_000)]
    docs = spark.createDataFrame([(i, t, "en" if i % 2 else None, f"src{i % 3}", 0) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{to}/documents.parquet")
    labels = [(i, int(len((t or "").split()) > 30), 0) for i, t in rows]
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(f"{to}/labels.parquet")
    return to


def test_pipeline_keeps_and_orders_good_documents(spark, folder):
    pipeline = pytest.importorskip("corpus_pipeline")
    out = pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "n_tokens", "ids", "decoded", "mix_pass", "mix_order"]
    rows = out.collect()
    texts = dict(TEXTS)
    kept = {r.doc_id for r in rows}
    same = lambda t: t.translate(LOWER)
    assert kept and all(texts[i] for i in kept)
    assert len({same(texts[i]) for i in kept}) == len(kept)
    assert all(r.n_tokens == len(r.ids) > 0 and 0 <= r.mix_order <= 1 for r in rows)
    assert len({(r.doc_id, r.mix_pass) for r in rows}) == len(rows)
    nothing = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        nothing = stage(spark, nothing, folder)
        assert nothing.count() == 0


def test_digests_of_queries(spark, folder):
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    texts = dict(TEXTS) | {1: "long text. " * 100_000}
    lines = {r.doc_id: r for r in queries.documents_without_common_lines(spark, folder).collect()}
    assert lines.keys() == texts.keys() and lines[1].kept_sha256 == sha(texts[1])
    assert all(r.n_lines == (texts[i] or "").count("\n") + 1 for i, r in lines.items())
    shards = queries.sharded_documents(spark, folder).collect()
    assert {r.doc_id: r.size for r in shards} == {i: len((t or "").encode()) + 1 for i, t in texts.items()}
    assert len(shards) == len(texts) and {r.law for r in shards} == {"rows"}
    coded = {r.doc_id: r for r in queries.tokenized_documents(spark, folder).collect()}
    assert coded.keys() == texts.keys() and coded[100].ids_sha256 == coded[100].decoded_sha256 == sha("")
    assert queries.audited_sources(spark, folder).columns == ["lang", "source", "part", "item", "value", "rank"]


def test_samples_of_any_share(spark):
    """A billion rows per language leave a sample of a few thousand, and so do shares below one in a million."""
    rows = spark.range(40_000_000).select(F.xxhash64("id").alias("h"))
    for share in (2000 / 1e9, 1e-6, 1e-5):
        found = rows.filter(store.drawn(F.col("h"), share)).count()
        assert abs(found - share * 40_000_000) <= 5 * (share * 40_000_000) ** 0.5 + 1
    assert rows.limit(1000).filter(store.drawn(F.col("h"), 1.0)).count() == 1000
