"""Corpus generation jobs: quotas, rendering, uniqueness, shuffling and the full corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickettide.operators import generate as gn
from tickettide.operators import quality as q
from tickettide.operators.numbering import shuffle_and_number as shuffle_rows
from tickettide.session import scratch_dir
from tickettide.sources import files as fl
from tickettide.sources import tables as tb

GENERATED_SOURCE = "synthetic_generator"
GENERATOR_VERSION = "v0.1"
FIRST_FACTOR = 4


def _catalogue(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (tb.load_table(spark, data_dir, "templates"), tb.load_table(spark, data_dir, "template_slots"),
            tb.load_label_set(spark, data_dir))


def balanced_quotas(spark: SparkSession, data_dir: str, per_label: int = gn.PER_LABEL) -> DataFrame:
    templates, _, _ = _catalogue(spark, data_dir)
    return gn.balanced_quotas(templates, per_label).select("category", "family", "quota")


def render_templates(spark: SparkSession, data_dir: str, per_label: int = gn.PER_LABEL,
                     factor: int = FIRST_FACTOR, seed: int = gn.GENERATION_SEED) -> DataFrame:
    """First-round candidates: ``factor`` x quota rendered tickets per family."""
    templates, slots, _ = _catalogue(spark, data_dir)
    quotas = gn.balanced_quotas(templates, per_label)
    return gn.render_templates(gn.family_slots(templates, slots), gn.candidate_attempts(quotas, factor), seed) \
        .select("category", "family", "attempt", "title", "description")


def _select_unique(spark: SparkSession, data_dir: str, per_label: int, seed: int) -> DataFrame:
    """Rows kept to quota, in rounds of growing attempts; raises on a family shortfall."""
    templates, slots, labels = _catalogue(spark, data_dir)
    quotas = gn.balanced_quotas(templates, per_label)
    slotted = gn.family_slots(templates, slots)
    order = labels.select(F.col("label").alias("category"), F.col("ordinal").alias("_lo"))
    factor = FIRST_FACTOR
    while True:
        cands = gn.render_templates(slotted, gn.candidate_attempts(quotas, factor), seed)
        kept, available = gn.unique_to_quota(cands, quotas, order)
        short = (quotas.join(available, ["category", "family"], "left")
                 .where(F.coalesce("available", F.lit(0)) < F.col("quota"))
                 .select("category", "family", "quota", "available").collect())
        if not short:
            return kept
        if factor >= gn.MAX_FACTOR:
            detail = ", ".join(f"{r['category']}/{r['family']} ({r['available'] or 0} of {r['quota']})" for r in short)
            raise gn.QuotaShortfall(f"families short of quota: {detail}")
        factor = min(gn.MAX_FACTOR, factor * 2)


def unique_to_quota(spark: SparkSession, data_dir: str, per_label: int = gn.PER_LABEL,
                    seed: int = gn.GENERATION_SEED) -> DataFrame:
    return _select_unique(spark, data_dir, per_label, seed)


def shuffle_and_number(spark: SparkSession, data_dir: str, seed: int = gn.GENERATION_SEED) -> DataFrame:
    """The corpus in a seeded order with dense ids S000001..; other columns unchanged."""
    return shuffle_rows(tb.load_corpus(spark, data_dir), seed)


def generate_corpus(spark: SparkSession, data_dir: str, per_label: int = gn.PER_LABEL,
                    seed: int = gn.GENERATION_SEED, out: str | None = None) -> DataFrame:
    """A balanced, unique, shuffled, numbered corpus that passed the strict gate, as CSV."""
    out = out or scratch_dir(spark, "generate_corpus")
    kept = _select_unique(spark, data_dir, per_label, seed)
    kept.write.mode("errorifexists").parquet(f"{out}/kept")
    rows = spark.read.parquet(f"{out}/kept").select(
        F.lit(None).cast("string").alias("id"), "title", "description", "category",
        F.lit(GENERATED_SOURCE).alias("source"), F.lit("true").alias("synthetic"),
        F.col("family").alias("template_family"), F.lit(GENERATOR_VERSION).alias("generator_version"))
    corpus = shuffle_rows(rows, seed)
    corpus.write.mode("errorifexists").parquet(f"{out}/numbered")
    corpus = spark.read.parquet(f"{out}/numbered")
    q.enforce_corpus_gate(corpus, tb.load_label_set(spark, data_dir), per_label)
    columns = ["id", "title", "description", "category", "source", "synthetic", "template_family",
               "generator_version"]
    fl.write_csv(corpus.orderBy("id"), f"{out}/corpus", columns)
    return corpus.select(columns)
