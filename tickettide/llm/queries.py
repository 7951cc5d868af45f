"""The operators over the tables of a data folder, with production settings.

Each job reads whole tables and returns one result row for each of their rows, unless it says
otherwise. Classifiers and the language model learn only from some folds of the documents, so
that the others show how well they do.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickettide.llm import (alignment, archive, contamination, divergence, jaccard, language_model, licenses, main_text,
                            packing, quality, toxicity, url_filter, vector_search)
from tickettide.llm.training import fold
from tickettide.llm.url_examples import LABELLED
from tickettide.session import scratch_dir
from tickettide.sources.tables import load_table

URL_RULES = [
    url_filter.Rule.parse("block", "net/"),
    url_filter.Rule.parse("allow", "example.net/en/"),
    url_filter.Rule.parse("block", "example.com/de/"),
    url_filter.Rule.parse("allow", "org/fr/"),
]


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds, with its offending sentences."""
    documents, labels = load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")
    weights = toxicity.train(documents, labels.where(fold("doc_id", 5) != 0))
    return toxicity.score(documents, weights).select(
        "doc_id", _held_out(5, 0), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two of three folds."""
    documents, labels = load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")
    weights = quality.train(documents, labels.where(fold("doc_id", 3) != 1))
    return quality.score(documents, weights).select(
        "doc_id", _held_out(3, 1), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every page to web archives in a fresh folder and lists the records read back."""
    files = archive.write_archives(load_table(spark, data_dir, "pages"), scratch_dir(spark, "web-archives"))
    return archive.read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs in benchmark items, and in which."""
    found = contamination.contamination(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items_sha256", "contaminated")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others."""
    return vector_search.top_products(vector_search.quantised(load_table(spark, data_dir, "embeddings")), every=50, k=5)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page by its URL."""
    weights = url_filter.train(spark.createDataFrame(LABELLED, "url string, blocked int"))
    return url_filter.judge(load_table(spark, data_dir, "pages"), URL_RULES, weights)


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's sequences in padded batches of similar length."""
    return packing.pack(packing.token_counts(load_table(spark, data_dir, "documents")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract(load_table(spark, data_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to: four-word shingles, 85 percent alike."""
    return jaccard.near_duplicates(load_table(spark, data_dir, "documents"), n=4, percent=85)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of four of five folds."""
    documents = load_table(spark, data_dir, "documents")
    learned = documents.where(F.coalesce(fold("doc_id", 5) != 1, F.lit(False)))
    return language_model.score(documents, learned).select(
        "doc_id", _held_out(5, 1), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document states: by fixed phrases, and by all known notices."""
    found = licenses.find_notices(load_table(spark, data_dir, "documents"))
    first, stated = F.col("phrases.first"), F.col("phrases.label")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(first).alias("first_word"),
        F.array_max(first).alias("last_word"), _names(stated).alias("base_labels"),
        _names(F.concat(stated, "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each source differs from the others of its language, and by which words from the whole."""
    return divergence.divergence(load_table(spark, data_dir, "documents"), least_documents=30, k=50)


def token_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a sentence-piece model align in every document.

    ``tokenizers`` is the folder of their files, by default that named by ``TOKENIZER_DIR``.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    return alignment.align(load_table(spark, data_dir, "documents"), *files)


def _held_out(folds: int, kept: int):
    """Whether no model learned from the document; one without id never takes part in learning."""
    return F.coalesce(fold("doc_id", folds) == kept, F.lit(True)).alias("held_out")


def _names(labels: Column) -> Column:
    return F.concat_ws(",", F.sort_array(F.array_distinct(labels)))
