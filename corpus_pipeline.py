"""Prepares a document table for language-model training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with their
columns unchanged; the last one returns them packed into training batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickettide.llm import contamination, jaccard, packing, quality, toxicity
from tickettide.llm.tables import stored
from tickettide.sources.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely toxic than not go."""
    return toxicity.harmless(docs, toxicity.train(docs, load_table(spark, data_dir, "labels")))


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely of poor quality than not go."""
    return quality.good(docs, quality.train(docs, load_table(spark, data_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies stays: that with the smallest id.

    Of repeated rows one stays. Documents without id or words belong to no group and all stay.
    Different texts under one id are documents of their own.
    """
    key, known = F.xxhash64("doc_id", "text"), docs.where("doc_id is not null")
    copies = (jaccard.near_duplicates(known.select(key.alias("doc_id"), "text"), n=5, percent=80)
              .where("doc_id <> component_id").select(F.col("doc_id").alias("key"), "component_id"))
    groups = copies.union(copies.select("component_id", "component_id")).distinct()
    members = stored(groups.join(known.select(key.alias("key"), "doc_id").distinct(), "key"), "near-copies")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "key")).alias("first")).select("first.key")
    others = members.select("key").join(first, "key", "left_anti")
    kept = known.join(others, key == others["key"], "left_anti")
    return kept.dropDuplicates(["doc_id", "text"]).union(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items go."""
    return contamination.uncontaminated(docs, load_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of the remaining documents in padded batches of similar length."""
    return packing.pack(packing.token_counts(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("n-gram Jaccard join", drop_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each reads what the one before has written."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
