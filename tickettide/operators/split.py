"""Grouped, leakage-free train / validation / test split and its checks.

A leakage group is (label, template family).  Per label, groups are ordered by the hex
SHA-256 of ``seed|label|family``; the first goes to validation, the second to test and the
rest to train.  It is deliberately not a ratio split: each label holds out exactly one
group per holdout split, so no template family leaks between splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickettide.functions import text as tx

SPLIT_SEED = 20260625
SPLITS = ("train", "validation", "test")
SPLIT_PAIRS = (("train", "validation"), ("train", "test"), ("validation", "test"))


class SplitPreconditionError(ValueError):
    """Raised when the corpus cannot be split (unknown label set coverage, too few groups)."""


def with_group_keys(corpus: DataFrame) -> DataFrame:
    """Add ``_label`` and ``_family``: stripped category and family, null as empty."""
    return corpus.withColumns({
        "_label": tx.strip(tx.col_or_empty("category")),
        "_family": tx.strip(tx.col_or_empty("template_family")),
    })


def eligible_rows(corpus: DataFrame, label_set: DataFrame) -> DataFrame:
    """Rows whose stripped category is in the label set and whose family is not blank."""
    labels = label_set.select(F.col("label").alias("_label"))
    return (with_group_keys(corpus)
            .where(F.col("_family") != "")
            .join(labels, "_label", "left_semi"))


def rank_groups(corpus: DataFrame, label_set: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """One row per eligible group: label, family, sort_key and 1-based rank in its label."""
    groups = eligible_rows(corpus, label_set).select("_label", "_family").distinct()
    key = F.sha2(F.concat_ws("|", F.lit(str(seed)), F.col("_label"), F.col("_family")), 256)
    w = Window.partitionBy("label").orderBy("sort_key", "family")
    return (groups.select(F.col("_label").alias("label"), F.col("_family").alias("family"),
                          key.alias("sort_key"))
            .withColumn("rank", F.row_number().over(w).cast("int")))


def split_for_rank(rank: F.Column) -> F.Column:
    return (F.when(rank == 1, F.lit("validation"))
            .when(rank == 2, F.lit("test"))
            .otherwise(F.lit("train")))


def grouped_split(corpus: DataFrame, label_set: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """One row per group: label, family, assigned split and its number of eligible rows."""
    counts = (eligible_rows(corpus, label_set)
              .groupBy(F.col("_label").alias("label"), F.col("_family").alias("family"))
              .agg(F.count(F.lit(1)).alias("rows")))
    ranks = rank_groups(corpus, label_set, seed)
    return (counts.join(ranks, ["label", "family"])
            .select("label", "family", split_for_rank(F.col("rank")).alias("split"), "rows"))


def assign_splits(corpus: DataFrame, label_set: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Every eligible row with its stored values and ``split`` overwritten by its group's.

    The group table has one row per (label, family); Spark broadcasts it when adaptive
    execution measures it small, and otherwise falls back to a skew-aware sort-merge join.
    """
    ranks = (rank_groups(corpus, label_set, seed)
             .select(F.col("label").alias("_label"), F.col("family").alias("_family"),
                     split_for_rank(F.col("rank")).alias("_split")))
    cols = [c for c in corpus.columns if c != "split"]
    return (eligible_rows(corpus, label_set)
            .join(ranks, ["_label", "_family"])
            .select(*cols, F.col("_split").alias("split"), "_label", "_family"))


def split_counts(corpus: DataFrame, label_set: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Rows and distinct groups per label and assigned split."""
    return (grouped_split(corpus, label_set, seed)
            .groupBy("label", "split")
            .agg(F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("groups")))


def split_preconditions(corpus: DataFrame, label_set: DataFrame, min_groups: int = 3) -> DataFrame:
    """Everything that blocks a grouped split, one row per finding: problem, value, rows."""
    keyed = with_group_keys(corpus).select("_label", "_family")
    labels = label_set.select(F.col("label").alias("_label"))
    per_label = keyed.groupBy("_label").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_family") == "").alias("blank"),
        F.count_distinct(F.when(F.col("_family") != "", F.col("_family"))).alias("families"),
    )
    unknown = (per_label.join(labels, "_label", "left_anti")
               .select(F.lit("unknown_label").alias("problem"), F.col("_label").alias("value"),
                       F.col("n").alias("rows")))
    known = labels.join(per_label, "_label", "left")
    blank = (known.where(F.col("blank") > 0)
             .select(F.lit("blank_family"), F.col("_label"), F.col("blank")))
    missing = (known.where(F.col("n").isNull())
               .select(F.lit("missing_label"), F.col("_label"), F.lit(0).cast("long")))
    too_few = (known.where(F.coalesce(F.col("families"), F.lit(0)) < min_groups)
               .select(F.lit("too_few_groups"), F.col("_label"),
                       F.coalesce(F.col("families"), F.lit(0)).cast("long")))
    return unknown.unionByName(blank.toDF("problem", "value", "rows")) \
        .unionByName(missing.toDF("problem", "value", "rows")) \
        .unionByName(too_few.toDF("problem", "value", "rows"))


def check_split_preconditions(corpus: DataFrame, label_set: DataFrame, min_groups: int = 3) -> None:
    """Raise when a label of the set has no eligible rows or fewer than ``min_groups`` groups.

    Unknown labels and blank families do not block the split: those rows are quarantined.
    """
    blocking = (split_preconditions(corpus, label_set, min_groups)
                .where(F.col("problem").isin("missing_label", "too_few_groups"))
                .limit(20).collect())
    if blocking:
        detail = ", ".join(f"{r['problem']}={r['value']}" for r in blocking)
        raise SplitPreconditionError(f"cannot split: {detail}")


def quarantined_rows(corpus: DataFrame, label_set: DataFrame) -> DataFrame:
    """Rows left out of the split, with the reason: unknown label or blank family."""
    labels = label_set.select(F.col("label").alias("_label"), F.lit(True).alias("_known"))
    keyed = with_group_keys(corpus).join(labels, "_label", "left")
    return (keyed.where(F.col("_known").isNull() | (F.col("_family") == ""))
            .withColumn("reason", F.when(F.col("_known").isNull(), F.lit("unknown_label"))
                        .otherwise(F.lit("blank_family")))
            .drop("_label", "_family", "_known"))


# ---------------------------------------------------------------- overlaps and coverage

def _split_rows(corpus: DataFrame) -> DataFrame:
    return corpus.where(F.col("split").isin(*SPLITS))


def _pair_overlap(keyed: DataFrame, keys: list[str]) -> DataFrame:
    """Keys present in both splits of each split pair: one groupBy, no self-join."""
    per_key = keyed.groupBy(*keys).agg(F.collect_set("split").alias("_splits"))
    pairs = F.array(*[F.struct(F.lit(f"{a}_{b}").alias("pair"), F.lit(a).alias("a"),
                               F.lit(b).alias("b")) for a, b in SPLIT_PAIRS])
    return (per_key.where(F.size("_splits") > 1)
            .select(*keys, "_splits", F.explode(pairs).alias("_p"))
            .where(F.array_contains("_splits", F.col("_p.a")) & F.array_contains("_splits", F.col("_p.b")))
            .select(F.col("_p.pair").alias("pair"), *keys))


def id_overlap(corpus: DataFrame) -> DataFrame:
    """Ids (as stored) present in two splits, one row per split pair and id."""
    return _pair_overlap(_split_rows(corpus).select("id", "split"), ["id"])


def group_overlap(corpus: DataFrame) -> DataFrame:
    """Leakage groups (stripped, null as empty) present in two splits."""
    keyed = _split_rows(corpus).select(
        tx.strip(tx.col_or_empty("category")).alias("category"),
        tx.strip(tx.col_or_empty("template_family")).alias("family"), "split")
    return _pair_overlap(keyed, ["category", "family"])


def missing_labels(corpus: DataFrame, label_set: DataFrame) -> DataFrame:
    """Per split, the labels of the set with no row there (stripped category)."""
    present = (_split_rows(corpus)
               .select("split", tx.strip(tx.col_or_empty("category")).alias("label"))
               .distinct())
    splits = corpus.sparkSession.createDataFrame([(s,) for s in SPLITS], "split string")
    expected = splits.join(label_set.select("label"), how="cross")
    return expected.join(present, ["split", "label"], "left_anti").select("split", "label")


def text_overlap(corpus: DataFrame, examples: int = 10) -> DataFrame:
    """Normalized texts in both train and validation: first ``examples`` in code-point order."""
    texts = (corpus.where(F.col("split").isin("train", "validation"))
             .select(tx.normalized_text().alias("normalized"), "split"))
    shared = (texts.groupBy("normalized")
              .agg(F.count_distinct("split").alias("_n"))
              .where(F.col("_n") == 2).select("normalized"))
    total = shared.agg(F.count(F.lit(1)).alias("total"))
    # Binary collation orders by UTF-8 bytes, which is code-point order.
    first = (shared.orderBy("normalized").limit(examples)
             .withColumn("position", F.row_number().over(Window.orderBy("normalized")).cast("int")))
    return first.crossJoin(total).select("position", "normalized", "total")


def split_coverage(source: DataFrame, split_output: DataFrame) -> DataFrame:
    """Ids only in the source ('unassigned') or only in the split output ('extra')."""
    src = source.select("id").distinct()
    out = split_output.select("id").distinct()
    return (src.join(out, "id", "left_anti").select(F.lit("unassigned").alias("kind"), "id")
            .unionByName(out.join(src, "id", "left_anti").select(F.lit("extra").alias("kind"), "id")))


def split_checks(source: DataFrame, split_output: DataFrame, label_set: DataFrame) -> DataFrame:
    """The split manifest checks: check, passed, observed; then all_checks_passed.

    ``split_output`` is the result of :func:`assign_splits` (it carries the group keys).
    """
    spark = source.sparkSession
    cover = split_coverage(source, split_output).groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
    ids = id_overlap(split_output).select("id").distinct()
    groups = (split_output.select("_label", "_family", "split").distinct()
              .groupBy("_label", "_family").count().where(F.col("count") > 1))
    present = split_output.select("split").distinct()
    splits = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    empty = splits.join(present, "split", "left_anti")
    missing = missing_labels(split_output.withColumn("category", F.col("_label")), label_set)

    def n(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("observed")).select(F.lit(name).alias("check"), "observed")

    def kind(k: str, name: str) -> DataFrame:
        return cover.agg(F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0))
                         .alias("observed")).select(F.lit(name).alias("check"), "observed")

    checks = (kind("unassigned", "all_rows_assigned")
              .unionByName(kind("extra", "no_extra_ids"))
              .unionByName(n(ids, "no_id_overlap"))
              .unionByName(n(groups, "no_group_overlap"))
              .unionByName(n(empty, "no_empty_split"))
              .unionByName(n(missing, "every_label_in_every_split")))
    return finish_checks(checks, [
        "all_rows_assigned", "no_extra_ids", "no_id_overlap", "no_group_overlap",
        "no_empty_split", "every_label_in_every_split"])


def finish_checks(checks: DataFrame, order: list[str]) -> DataFrame:
    """Add ``passed`` (observed == 0) and a final all_checks_passed row, in ``order``.

    ``checks`` holds one (check, observed) row per check; it is a handful of rows.
    """
    spark = checks.sparkSession
    ordering = spark.createDataFrame([(c, i) for i, c in enumerate(order)], "check string, _o int")
    rows = checks.select("check", F.col("observed").cast("long").alias("observed"))
    total = rows.agg(F.count_if(F.col("observed") != 0).alias("observed")) \
        .select(F.lit("all_checks_passed").alias("check"), F.col("observed").cast("long"),
                F.lit(len(order)).alias("_o"))
    return (rows.join(ordering, "check").unionByName(total)
            .orderBy("_o")
            .select("check", (F.col("observed") == 0).alias("passed"), "observed"))
