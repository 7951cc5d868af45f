"""Releases of the corpus: clean rows, each text and each id once, and the rows set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickettide.functions import text as tx
from tickettide.operators.numbering import number_in_order
from tickettide.sources.tables import CORPUS_COLUMNS

RELEASE_COLUMNS = [c for c in CORPUS_COLUMNS if c != "split"]
REQUIRED = ["title", "description", "source", "synthetic", "template_family"]
ID_PREFIX = "S"


def judge_rows(corpus: DataFrame, label_set: DataFrame) -> DataFrame:
    """Every row with ``text`` (its normalized text) and ``reason``, which is null where it may be released.

    Id, category and family are stripped; a blank id is null. A row is set aside for its first
    blank required column, for an unknown category, or because its text occurs under several
    labels among the rows that are otherwise fine.
    """
    known = label_set.select(F.col("label").alias("_label")).distinct()
    rows = corpus.select(RELEASE_COLUMNS).withColumns({
        "text": tx.normalized_text(), "id": F.nullif(tx.strip("id"), F.lit("")),
        "category": tx.strip("category"), "template_family": tx.strip("template_family")})
    blank = F.coalesce(*(F.when(tx.is_blank(c), f"blank_{c}") for c in REQUIRED))
    rows = (rows.join(known, F.col("category") == F.col("_label"), "left")
            .withColumn("reason", F.coalesce(blank, F.when(F.col("_label").isNull(), "unknown_category"))).drop("_label"))
    disputed = (rows.where("reason is null").groupBy(F.col("text").alias("_text"))
                .agg((F.min("category") != F.max("category")).alias("_disputed")).where("_disputed"))
    return (rows.join(disputed, F.col("text") == F.col("_text"), "left")
            .withColumn("reason", F.coalesce("reason", F.when(F.col("_disputed"), "conflicting_labels")))
            .drop("_text", "_disputed"))


def release(judged: DataFrame) -> DataFrame:
    """The releasable rows of :func:`judge_rows`, one per text, with unique ids.

    Of rows with one text the smallest stays, one without id last. Of those that then share an
    id, the smallest keeps it; the others, and rows without id, get numbers above all in use.
    """
    ordered = [F.isnull("id").alias("unnumbered"), *RELEASE_COLUMNS]
    kept = (judged.where("reason is null").groupBy("text").agg(F.min(F.struct(*ordered)).alias("row"))
            .select("text", *(F.col(f"row.{c}").alias(c) for c in RELEASE_COLUMNS)))
    owners = (kept.where("id is not null").groupBy(F.col("id").alias("_id"))
              .agg(F.min(F.struct(*RELEASE_COLUMNS, "text")).alias("_owner")))
    placed = (kept.join(owners, F.col("id") == F.col("_id"), "left")
              .withColumn("_owns", F.coalesce(F.col("_owner.text") == F.col("text"), F.lit(False))).drop("_id", "_owner"))
    last = judged.agg(F.coalesce(F.max(_number("id")), F.lit(0))).first()[0]
    renamed = number_in_order(placed.where(~F.col("_owns")), ["text"], "_n")
    new_id = F.concat(F.lit(ID_PREFIX), F.format_string("%06d", F.col("_n") + last))
    return placed.where("_owns").select(RELEASE_COLUMNS).union(renamed.withColumn("id", new_id).select(RELEASE_COLUMNS))


def _number(column: str) -> Column:
    """The number of an id made of the prefix and up to 18 digits; null for any other id."""
    return F.nullif(F.regexp_extract(column, f"^{ID_PREFIX}([0-9]{{1,18}})$", 1), F.lit("")).cast("long")
