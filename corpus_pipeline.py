"""Turns raw documents into packed training sequences, one stage after the other.

Every stage takes the documents that the one before it kept. Its result is written as a
table in the cluster's shared folder and read back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.decontamination import find_leaks
from tallystream.llm.jaccard_join import jaccard_components
from tallystream.llm.packing import pack_documents
from tallystream.llm.quality_rules import score_documents
from tallystream.llm.queries import documents, trusted_documents
from tallystream.llm.saved import saved
from tallystream.llm.secret_scan import mask_secrets
from tallystream.llm.token_counts import count_tokens
from tallystream.operators.joins import broadcast_if_small
from tallystream.plans.common import table_path


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop the documents listed by ``doc_id``; the texts are moved only for a long list."""
    return docs.join(broadcast_if_small(ids), "doc_id", "left_anti").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    scored = score_documents(docs, trusted_documents(spark, tables_dir))
    return scored.where("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones.

    Of rows that share a ``doc_id`` one stays. Documents without an id all stay.
    """
    groups = saved(jaccard_components(docs), "groups")
    kept = _without(docs, groups.where("doc_id != component_id").select("doc_id").distinct())
    again = saved(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1"),
                  "repeated-ids").select("doc_id")
    if again.isEmpty():
        return kept
    repeated = kept.join(broadcast_if_small(again), "doc_id", "left_semi").select(docs.columns)
    return _without(kept, again).union(repeated.dropDuplicates(["doc_id"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a test item. Those without an id stay."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return _without(docs, saved(find_leaks(docs, items).select("doc_id").distinct(), "leaks"))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask secrets in the texts, and bring ``n_chars``, if there is one, up to date."""
    masked = mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deal the documents to training sequences."""
    return pack_documents(count_tokens(docs))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed sequences."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
