"""Jobs that write report folders: corpus audit, split, split profile, corpus load and
CSV export.  Each returns its headline table and writes the rest below ``out`` (a fresh
folder under the session's checkpoint root when not given)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickettide.functions import text as tx
from tickettide.operators import profile as pf
from tickettide.operators import quality as q
from tickettide.operators import similarity as sm
from tickettide.operators import release as rl
from tickettide.operators import split as sp
from tickettide.session import scratch_dir
from tickettide.sources import files as fl
from tickettide.sources import tables as tb


def audit_corpus(spark: SparkSession, data_dir: str, out: str | None = None,
                 expected_total: int = q.EXPECTED_TOTAL, expected_per_label: int = q.EXPECTED_PER_LABEL,
                 pair_cap: int = sm.TOP_K) -> DataFrame:
    """Eight quality checks and their AND; writes the JSON report and the capped pair CSV.

    Failing checks are reported, never raised.
    """
    corpus = tb.load_corpus(spark, data_dir)
    labels = tb.load_label_set(spark, data_dir)
    out = out or scratch_dir(spark, "audit_corpus")
    checks = q.quality_checks(corpus, labels, expected_total, expected_per_label)
    checks.write.mode("errorifexists").parquet(f"{out}/checks")
    checks = spark.read.parquet(f"{out}/checks")
    sm.top_similar_pairs(corpus, labels, pair_cap, details=True) \
        .write.mode("errorifexists").parquet(f"{out}/top_pairs")
    top = spark.read.parquet(f"{out}/top_pairs")
    fl.write_csv(top.orderBy("rank"), f"{out}/near_duplicate_pairs", sm.PAIR_COLUMNS)
    fields = q.field_duplicates(corpus)
    words = pf.length_stats(corpus.withColumn("split", F.lit("all")), splits=("all",))
    fl.write_report(spark, {
        "checks": checks,
        "label_counts": q.group_distribution(corpus).groupBy("category").agg(F.sum("rows").alias("rows")),
        "family_counts": q.group_distribution(corpus),
        "columns": q.column_audit(corpus),
        "repeated_fields": fields,
        "word_lengths": words,
        "near_duplicates": top.groupBy().agg(F.max("found").alias("found"), F.count(F.lit(1)).alias("reported")),
    }, f"{out}/report", lists={"duplicate_ids": q.duplicate_ids(corpus)})
    return checks


def split_corpus(spark: SparkSession, data_dir: str, out: str | None = None,
                 seed: int = sp.SPLIT_SEED) -> DataFrame:
    """Grouped split written as one folder per split (rows ordered by id) with a manifest.

    Fails before writing anything when a label of the set has no eligible rows or fewer
    than three groups; ineligible rows go to a quarantine folder.
    """
    corpus = tb.load_corpus(spark, data_dir)
    labels = tb.load_label_set(spark, data_dir)
    sp.check_split_preconditions(corpus, labels)
    out = out or scratch_dir(spark, "split_corpus")
    assigned = sp.assign_splits(corpus, labels, seed)
    (assigned.select(tb.CORPUS_COLUMNS)
     .repartitionByRange("split", "id").sortWithinPartitions("split", "id")
     .write.mode("errorifexists").partitionBy("split").parquet(f"{out}/splits"))
    sp.quarantined_rows(corpus, labels).write.mode("errorifexists").parquet(f"{out}/quarantine")
    written = spark.read.parquet(f"{out}/splits").select(tb.CORPUS_COLUMNS)
    _write_manifest(spark, corpus, written, labels, seed, f"{out}/manifest")
    return written


def _write_manifest(spark: SparkSession, corpus: DataFrame, split: DataFrame, labels: DataFrame, seed: int,
                    path: str) -> DataFrame:
    """Counts, group assignments and checks of a split as JSON, overlaps as tables; returns the checks."""
    keyed = sp.with_group_keys(split)
    checks = sp.split_checks(corpus, keyed, labels)
    fl.write_report(spark, {
        "counts": keyed.groupBy("split", F.col("_label").alias("label")).agg(F.count(F.lit(1)).alias("rows")),
        "groups": sp.grouped_split(corpus, labels, seed),
        "checks": checks,
    }, path, scalars={"seed": seed}, lists={"id_overlap": sp.id_overlap(split), "group_overlap": sp.group_overlap(split)})
    return checks


def split_manifest(spark: SparkSession, data_dir: str, out: str | None = None, seed: int = sp.SPLIT_SEED) -> DataFrame:
    """Check a grouped split against its corpus and write the manifest; one row per check."""
    corpus, labels = tb.load_corpus(spark, data_dir), tb.load_label_set(spark, data_dir)
    split = sp.assign_splits(corpus, labels, seed).select(tb.CORPUS_COLUMNS)
    return _write_manifest(spark, corpus, split, labels, seed, f"{out or scratch_dir(spark, 'split_manifest')}/manifest")


def profile_splits(spark: SparkSession, data_dir: str, out: str | None = None, k: int = 15) -> DataFrame:
    """Train / validation profile and four checks; test rows are never read."""
    corpus = tb.load_corpus(spark, data_dir).where(F.col("split").isin(*pf.PROFILE_SPLITS))
    labels = tb.load_label_set(spark, data_dir)
    out = out or scratch_dir(spark, "profile_splits")
    checks = pf.profile_checks(corpus, labels)
    fl.write_csv(pf.top_tokens(corpus, labels, k).orderBy("label", "rank")
                 .select(F.col("label").alias("category"), "token", "count"),
                 f"{out}/top_tokens_train")
    fl.write_report(spark, {
        "checks": checks,
        "counts": pf.profile_counts(corpus),
        "label_counts": corpus.groupBy("split", "category").agg(F.count(F.lit(1)).alias("rows")),
        "word_lengths": pf.length_stats(corpus),
        "text_overlap_examples": sp.text_overlap(corpus),
        "group_overlap_examples": pf.shared_groups(corpus).orderBy("group").limit(10),
    }, f"{out}/report")
    return checks


def length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.length_stats(tb.load_corpus(spark, data_dir))


def length_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.length_stats_approx(tb.load_corpus(spark, data_dir))


def top_tokens(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    return pf.top_tokens(tb.load_corpus(spark, data_dir), tb.load_label_set(spark, data_dir), k)


def load_corpus(spark: SparkSession, data_dir: str, out: str | None = None,
                required: tuple[str, ...] = ("id", "title", "category")) -> DataFrame:
    """The corpus as stored plus ``ok``; rows with ok false are written to a quarantine.

    A missing required column fails the job.
    """
    path = tb.table_path(data_dir, "ticket_corpus")
    if not tb.path_exists(spark, path):
        raise FileNotFoundError(path)
    raw = spark.read.parquet(path)
    missing = [c for c in required if c not in raw.columns]
    if missing:
        raise fl.MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return _checked_corpus(spark, fl.corpus_columns_present(raw), tb.load_label_set(spark, data_dir), required,
                           out or scratch_dir(spark, "load_corpus"))


def _checked_corpus(spark: SparkSession, corpus: DataFrame, label_set: DataFrame, required: tuple[str, ...],
                    out: str) -> DataFrame:
    """Write the corpus with ``ok`` (required values present, label known) and its quarantine."""
    labels = label_set.select(F.col("label").alias("_label"), F.lit(True).alias("_known"))
    ok = F.lit(True)
    for c in required:
        ok = ok & ~tx.is_blank(c)
    checked = (corpus.withColumn("_label", tx.strip(tx.col_or_empty("category")))
               .join(F.broadcast(labels), "_label", "left")
               .withColumn("ok", ok & F.col("_known").isNotNull())
               .select(*tb.CORPUS_COLUMNS, "ok"))
    checked.write.mode("errorifexists").parquet(f"{out}/checked")
    result = spark.read.parquet(f"{out}/checked")
    result.where(~F.col("ok")).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return result


def import_corpus_csv(spark: SparkSession, csv_dir: str, label_set: DataFrame, out: str | None = None,
                      required: tuple[str, ...] = ("id", "title", "category")) -> DataFrame:
    """Load a corpus delivered as headed CSV files: every value as written, empty fields null.

    Returns the corpus columns plus ``ok``, written as a table; rows with ok false also go to a
    quarantine.  A missing folder or a file without a required column fails the job.
    """
    rows = fl.read_csv(spark, csv_dir, required=required)
    rows = rows.select([F.nullif(F.col(c), F.lit("")).alias(c) for c in rows.columns])
    return _checked_corpus(spark, fl.corpus_columns_present(rows), label_set, required,
                           out or scratch_dir(spark, "import_corpus_csv"))


def export_corpus_csv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the corpus as headed CSV in stored column order and return it read back."""
    corpus = tb.load_corpus(spark, data_dir)
    out = out or scratch_dir(spark, "export_corpus_csv")
    fl.write_csv(corpus, f"{out}/corpus", tb.CORPUS_COLUMNS)
    return fl.read_csv(spark, f"{out}/corpus", required=tuple(tb.CORPUS_COLUMNS))


def build_corpus_release(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The next corpus, from the current one and its revisions: clean rows, each text and id once.

    Writes the release to a new folder, and the rows set aside with their reason to its quarantine.
    """
    corpus = tb.load_corpus(spark, data_dir).select(rl.RELEASE_COLUMNS).union(
        tb.load_table(spark, data_dir, "corpus_revisions").select(rl.RELEASE_COLUMNS))
    out = out or scratch_dir(spark, "corpus_release")
    rl.judge_rows(corpus, tb.load_label_set(spark, data_dir)).write.mode("errorifexists").parquet(f"{out}/judged")
    judged = spark.read.parquet(f"{out}/judged")
    judged.where("reason is not null").drop("text").write.mode("errorifexists").parquet(f"{out}/quarantine")
    rl.release(judged).write.mode("errorifexists").parquet(f"{out}/corpus")
    return spark.read.parquet(f"{out}/corpus")
