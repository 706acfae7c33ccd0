"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it kept and returns a table;
:func:`run` writes every result as Parquet in the cluster's shared folder and
reads it back, so a stage never recomputes an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citycast.llm import bpe, exact_dedup, ngram_join, quality_rules, source_mixing
from citycast.llm.store import stored
from citycast.session import read_table

#: Most readings of a small source in the mix.
MAX_PASSES = 2.0
#: Words kept with their ids in each Python worker, which still holds memory of earlier stages.
CACHED_WORDS = 50_000


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the rules learned from ``labels`` keep."""
    rules = quality_rules.learn_rules(quality_rules.labelled_statistics(docs, read_table(spark, folder, "labels")))
    return quality_rules.keep_good(docs, rules)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar texts."""
    return ngram_join.drop_similar_texts(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources reads them, each at least once.

    ``mix_pass`` and ``mix_order`` say in which order training reads them.
    """
    plan = source_mixing.mixing_plan(docs, max_passes=MAX_PASSES)
    return source_mixing.mix_sources(docs, plan)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document and the text that they decode to, with its place in the mix."""
    coded = bpe.encode_texts(docs, bpe.load_coder(cached_words=CACHED_WORDS), decoded_col="decoded", keep=("mix_pass", "mix_order"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded", "mix_pass", "mix_order")


STAGES = [
    ("quality rules", good_quality),
    ("exact deduplication", without_copies),
    ("near-duplicate removal", without_near_copies),
    ("source mixing", mixed),
    ("tokenization", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
