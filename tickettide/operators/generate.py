"""Expand a template catalogue into a balanced, unique, labelled corpus.

Every random choice is derived from a hash of (seed, label, family, attempt, field,
slot), so any task can render any attempt without a shared random stream: the rows do
not depend on partitioning.  Attempts are generated in rounds; a family short of its
quota gets twice as many attempts in the next round, up to ``max_factor`` times its
quota, after which the job fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickettide.functions import text as tx
from tickettide.operators.numbering import expand_counted, number_in_order
from tickettide.session import ensure_checkpoint_dir

GENERATION_SEED = 20260624
PER_LABEL = 150
CONTEXT_SLOT = "contexto"
MAX_FACTOR = 300


class QuotaShortfall(RuntimeError):
    """A template family could not produce enough distinct tickets."""


def balanced_quotas(templates: DataFrame, per_label: int = PER_LABEL) -> DataFrame:
    """category, family, quota: per_label div f each, plus one for the first per_label mod f.

    The window spans one label's families, a small catalogue dimension.
    """
    by_label = Window.partitionBy("category")
    ordered = Window.partitionBy("category").orderBy("ordinal", "family")
    f = F.count(F.lit(1)).over(by_label)
    rank = F.row_number().over(ordered)
    return (templates.select("category", "family", "ordinal")
            .withColumn("quota", (F.floor(F.lit(per_label) / f)
                                  + F.when(rank <= F.lit(per_label) % f, 1).otherwise(0)).cast("int")))


def _pick(values: Column, *parts: Column) -> Column:
    """A value of a non-empty array chosen by the hash of ``parts``."""
    idx = F.pmod(F.xxhash64(*parts), F.size(values)) + 1
    return F.element_at(values, idx.cast("int"))


def family_slots(templates: DataFrame, shared_slots: DataFrame) -> DataFrame:
    """Templates with ``_slots``: the family's slot values over the shared ones.

    The shared slot table is a small, fixed catalogue and becomes a single map row.
    """
    shared = shared_slots.agg(F.map_from_entries(F.collect_list(F.struct("slot", "values"))).alias("_shared"))
    own = F.map_from_entries(F.col("slots"))
    merged = F.map_concat(F.map_filter("_shared", lambda k, v: ~F.array_contains(F.map_keys(own), k)), own)
    return templates.crossJoin(F.broadcast(shared)).withColumn("_slots", merged).drop("_shared")


def _fill(template: Column, slots: Column, seed: int, field: str) -> Column:
    """Replace every {slot} of the template; one value per slot name in this field."""
    keys = F.filter(F.map_keys(slots), lambda k: k != CONTEXT_SLOT)
    return F.aggregate(keys, template, lambda acc, k: F.replace(
        acc, F.concat(F.lit("{"), k, F.lit("}")),
        _pick(F.element_at(slots, k), F.lit(seed), F.col("category"), F.col("family"), F.col("attempt"),
              F.lit(field), k)))


def render_templates(slotted: DataFrame, attempts: DataFrame, seed: int = GENERATION_SEED) -> DataFrame:
    """Render one candidate per (family, attempt).

    ``slotted`` comes from :func:`family_slots`; ``attempts`` has category, family and
    attempt.  The description may end with a closing sentence from the 'contexto' slot;
    the result is stripped, as the empty closing options leave it unchanged.
    """
    rows = attempts.join(slotted, ["category", "family"])
    base = [F.lit(seed), F.col("category"), F.col("family"), F.col("attempt")]
    title_t = _pick(F.col("titles"), *base, F.lit("title"))
    desc_t = _pick(F.col("descriptions"), *base, F.lit("description"))
    context = F.coalesce(_pick(F.element_at("_slots", F.lit(CONTEXT_SLOT)), *base, F.lit(CONTEXT_SLOT)), F.lit(""))
    return rows.select(
        "category", "family", "ordinal", "attempt",
        _fill(title_t, F.col("_slots"), seed, "title").alias("title"),
        tx.strip(F.concat(_fill(desc_t, F.col("_slots"), seed, "description"), context)).alias("description"))


def unique_to_quota(candidates: DataFrame, quotas: DataFrame,
                    label_order: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep ``quota`` candidates per family so that no two kept rows share a uniqueness key.

    Every family claims the first attempts of its first ``quota`` keys.  A key claimed by several
    families goes to the earliest in label and family order; the others drop it and claim
    their next one, until no claim is contested.  So a family only ever takes keys it uses.
    Returns the kept rows and, per family, how many distinct rows were available to it.
    """
    family = ["_lo", "ordinal", "category", "family"]
    keyed = (candidates.join(label_order, "category")
             .withColumn("_key", F.concat(tx.dedup_key("title"), F.lit("|"), tx.dedup_key("description"))))
    own = (keyed.groupBy(*family, "_key").agg(F.min(F.struct("attempt", "title", "description")).alias("w"))
           .select(*family, "_key", "w.*")
           .join(quotas.select("category", "family", "quota"), ["category", "family"]))
    ensure_checkpoint_dir(candidates.sparkSession)
    while True:
        numbered = number_in_order(own, ["_lo", "ordinal", "attempt"], "_g")
        starts = numbered.groupBy("category", "family").agg(F.min("_g").alias("_start"), F.count(F.lit(1)).alias("available"))
        ranked = numbered.join(starts, ["category", "family"]).withColumn(
            "_claims", F.col("_g") - F.col("_start") < F.col("quota"))
        winner = ranked.where("_claims").groupBy("_key").agg(F.min(F.struct("_lo", "ordinal")).alias("_winner"))
        judged = (ranked.join(winner, "_key", "left")
                  .withColumn("_lost", F.col("_claims") & (F.struct("_lo", "ordinal") != F.col("_winner"))).checkpoint())
        if judged.where("_lost").isEmpty():
            return (judged.where("_claims").select("category", "family", "title", "description"),
                    judged.select("category", "family", "available").distinct())
        own = judged.where("not _lost").select(*family, "_key", "attempt", "title", "description", "quota")


def candidate_attempts(quotas: DataFrame, factor: int) -> DataFrame:
    """category, family, attempt for attempts 0 .. factor * quota - 1 of every family."""
    sized = quotas.select("category", "family", (F.col("quota") * factor).cast("long").alias("_n"),
                          F.lit(0).cast("long").alias("_s"))
    return expand_counted(sized.where(F.col("_n") > 0), "_n", "_s", "attempt").select("category", "family", "attempt")
