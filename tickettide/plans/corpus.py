"""Corpus jobs: text columns, the quality audit tables, the grouped split and its checks.

Each job takes a SparkSession and the folder holding the Parquet tables and returns the
result DataFrame.  Parameters keep the defaults the data team runs with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickettide.functions import text as tx
from tickettide.operators import quality as q
from tickettide.operators import split as sp
from tickettide.sources import tables as tb


def _corpus(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tb.load_corpus(spark, data_dir), tb.load_label_set(spark, data_dir)


# ------------------------------------------------------------------------------ text

def compose_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, text (title + space + description, nulls as empty) and the stripped scoring text."""
    c = tb.load_corpus(spark, data_dir)
    return c.select("id", tx.compose().alias("text"), tx.scoring_text().alias("scoring_text"))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    c = tb.load_corpus(spark, data_dir)
    return c.select("id", tx.normalized_text().alias("normalized"))


def dedup_key(spark: SparkSession, data_dir: str) -> DataFrame:
    c = tb.load_corpus(spark, data_dir)
    return c.select("id", tx.dedup_key("title").alias("title_key"),
                    tx.dedup_key("description").alias("description_key"))


def content_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    c = tb.load_corpus(spark, data_dir)
    return c.select("id", tx.content_tokens(tx.compose()).alias("tokens"))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = tb.load_corpus(spark, data_dir)
    return c.select("id", tx.word_count("title").alias("title_words"),
                    tx.word_count("description").alias("description_words"),
                    tx.word_count(tx.compose()).alias("text_words"))


def ngram_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    c = tb.load_corpus(spark, data_dir)
    return tx.with_terms(c.select("id", tx.compose().alias("_text")), F.col("_text")).select("id", "terms")


# ----------------------------------------------------------------------------- audit

def column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.column_audit(tb.load_corpus(spark, data_dir))


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.duplicate_ids(tb.load_corpus(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.exact_duplicates(tb.load_corpus(spark, data_dir))


def field_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.field_duplicates(tb.load_corpus(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.label_distribution(*_corpus(spark, data_dir))


def group_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.group_distribution(tb.load_corpus(spark, data_dir))


def distinct_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.distinct_groups(tb.load_corpus(spark, data_dir))


def unexpected_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.unexpected_labels(*_corpus(spark, data_dir))


def corpus_violations(spark: SparkSession, data_dir: str, per_label: int = q.EXPECTED_PER_LABEL) -> DataFrame:
    return q.corpus_violations(*_corpus(spark, data_dir), per_label=per_label)


# ----------------------------------------------------------------------------- split

def split_counts(spark: SparkSession, data_dir: str, seed: int = sp.SPLIT_SEED) -> DataFrame:
    """Rows and groups per label and split of the grouped split of the corpus."""
    return sp.split_counts(*_corpus(spark, data_dir), seed=seed)


def rank_groups(spark: SparkSession, data_dir: str, seed: int = sp.SPLIT_SEED) -> DataFrame:
    return sp.rank_groups(*_corpus(spark, data_dir), seed=seed)


def grouped_split(spark: SparkSession, data_dir: str, seed: int = sp.SPLIT_SEED) -> DataFrame:
    return sp.grouped_split(*_corpus(spark, data_dir), seed=seed)


def split_preconditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.split_preconditions(*_corpus(spark, data_dir))


def missing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.missing_labels(*_corpus(spark, data_dir))


def id_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.id_overlap(tb.load_corpus(spark, data_dir))


def group_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.group_overlap(tb.load_corpus(spark, data_dir))


def text_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.text_overlap(tb.load_corpus(spark, data_dir))


def split_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus, labels = _corpus(spark, data_dir)
    return sp.split_coverage(corpus, sp.assign_splits(corpus, labels))
