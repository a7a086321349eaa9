"""A training corpus from raw documents: filter, deduplicate, decontaminate and encode.

``run`` applies the stages in order. Each reads what the stage before it kept, from a Parquet
table in the shared checkpoint folder, so a lost executor repeats only its own stage.

Documents with a null text, or without a letter, have no language and go. Repeated rows are near copies of each
other, so one stays. A stage that has nothing to learn from (no toxic or no clean label, no known
language, no benchmark items) keeps every document. Further columns of the documents travel along until
the last stage. No documents give no rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskline.llm import byte_bpe, decontamination, language, simhash, toxicity
from riskline.llm.shared import read
from riskline.session import checkpoint_dir


def without_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with significant toxic passages, learned from the labelled part."""
    return toxicity.keep_clean(docs, toxicity.fit_on_labels(docs, read(spark, data_dir, "labels")))


def in_a_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those without a main language."""
    model = language.fit_on_documents(docs)
    return language.keep_identified(docs, model) if model.languages else docs


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return byte_bpe.encode(docs, byte_bpe.read_ranks())


STAGES = [
    ("toxicity", without_toxic_documents),
    ("language", in_a_known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded corpus: ``doc_id`` and ``ids`` of every document that all stages kept."""
    docs = read(spark, data_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
