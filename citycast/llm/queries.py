"""Each operator applied to the stored corpus tables with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citycast.llm import (
    bpe, exact_dedup, language_id, line_dedup, ngram_join, quality_rules, secret_scan, sharding, source_audit,
    source_mixing, suffix_dedup, warc,
)
from citycast.session import new_work_path, read_table


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of its group of equal texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the learned quality rules keep it."""
    docs = read_table(spark, folder, "documents")
    rules = quality_rules.learn_rules(quality_rules.labelled_statistics(docs, read_table(spark, folder, "labels")))
    judged = quality_rules.judge_quality(docs, rules)
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "rule")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading of every document in a mix that repeats no source more than four times."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    plan = source_mixing.mixing_plan(docs, max_passes=4.0)
    return source_mixing.mix_sources(docs.drop("text"), plan)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the plain ones, and all places."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"),
                        "spans", "n_linked")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    Documents whose id's CRC-32 leaves 2 when divided by 4 are held out of the training.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.learn_languages(docs.filter(~held_out))
    return language_id.predict_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents share: counts and a digest of what stays."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the text decoded from them."""
    coder = bpe.load_coder()
    coded = bpe.encode_texts(read_table(spark, folder, "documents"), coder, decoded_col="decoded")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archive bundles and read back from them."""
    to = warc.archive_folder(spark)
    index = warc.write_archive(read_table(spark, folder, "pages"), to)
    return warc.read_archive(index, to).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies, by word 5-grams, that it belongs to."""
    found = ngram_join.similar_texts(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.col("n_ngrams").alias("n_shingles"), F.col("group_id").alias("component_id"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 50 bytes or more from earlier ones: counts and a digest of what stays."""
    kept = suffix_dedup.drop_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards of equal length, read back from the shards' files."""
    records = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    text = F.coalesce("text", F.lit(""))
    return sharding.write_shards(records, new_work_path(spark, "llm/shards"), 16).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def audited_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ, and the terms that mark each of them."""
    return source_audit.audit_sources(read_table(spark, folder, "documents"))
