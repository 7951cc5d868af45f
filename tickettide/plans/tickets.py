"""Ticket-table jobs: scans, filters, search, lookup, validation, classification and the
bulk application of command batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickettide.functions import text as tx
from tickettide.operators import features as ft
from tickettide.operators import labelling
from tickettide.operators import model as md
from tickettide.operators import neighbours
from tickettide.operators import tickets as tk
from tickettide.session import ensure_checkpoint_dir, scratch_dir
from tickettide.sources import tables as tb

DEFAULT_VERSION = "v0.1"
# The moment that reports and backfills take as the present.
REPORT_TIME = "2027-02-01T00:00:00Z"


def read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.read_tickets(spark, tb.table_path(data_dir, "tickets"))


def migrate_ticket_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrade a table of the seven original columns to the current twelve."""
    old = tb.load_tickets(spark, data_dir).select(
        "id", "title", "description", "status", "priority", "created_at", "updated_at")
    return tb.migrate_ticket_table(old)


def filter_tickets(spark: SparkSession, data_dir: str, status: str | None = "en_proceso",
                   priority: str | None = "alta") -> DataFrame:
    return tk.filter_tickets(tb.load_tickets(spark, data_dir), status, priority)


def search_tickets(spark: SparkSession, data_dir: str, search: str | None = "codigo") -> DataFrame:
    return tk.search_tickets(tb.load_tickets(spark, data_dir), search).select("id", "title")


def list_tickets(spark: SparkSession, data_dir: str, status: str | None = "pendiente",
                 priority: str | None = None, search: str | None = "error") -> DataFrame:
    return tk.list_tickets(tb.load_tickets(spark, data_dir), status, priority, search)


def lookup_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.lookup_tickets(tb.load_tickets(spark, data_dir), tb.load_commands(spark, data_dir))


def validate_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.validate_commands(tb.load_commands(spark, data_dir))


def ticket_classifier(spark: SparkSession, data_dir: str, version: str):
    """Classifies tickets with a stored model, which is read only when it is called."""
    def classify(rows: DataFrame) -> DataFrame:
        return tk.classify_or_degrade(rows, tb.load_table(spark, data_dir, "model_weights"),
                                      tb.label_list(tb.load_label_set(spark, data_dir)), version)

    return classify


def classify_or_degrade(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION) -> DataFrame:
    return ticket_classifier(spark, data_dir, version)(tb.load_tickets(spark, data_dir))


def _apply(spark: SparkSession, data_dir: str, ops: tuple[str, ...] | None,
           version: str = DEFAULT_VERSION) -> tuple[DataFrame, DataFrame]:
    tickets = tb.load_tickets(spark, data_dir)
    commands = tb.load_commands(spark, data_dir)
    if ops is not None:
        commands = commands.where(F.col("op").isin(*ops))
    return tk.apply_commands(tickets, commands, ticket_classifier(spark, data_dir, version))


def _write_outcomes(spark: SparkSession, outcomes: DataFrame, name: str, out: str | None) -> None:
    out = out or scratch_dir(spark, name)
    outcomes.write.mode("errorifexists").parquet(f"{out}/outcomes")


def apply_ticket_commands(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION,
                          out: str | None = None) -> DataFrame:
    """The ticket table after every command, written to a new folder with the outcomes."""
    table, outcomes = _apply(spark, data_dir, None, version)
    out = out or scratch_dir(spark, "apply_ticket_commands")
    _write_outcomes(spark, outcomes, "apply_ticket_commands", out)
    table.write.mode("errorifexists").parquet(f"{out}/tickets")
    return spark.read.parquet(f"{out}/tickets")


def command_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each command did: applied, rejected with a reason, not found, no change or replay."""
    return tk.outcomes_of(tk.command_steps(tb.load_tickets(spark, data_dir), tb.load_commands(spark, data_dir)))


def ticket_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change that the commands made to a ticket, field by field, for audits."""
    return tk.ticket_history(tk.command_steps(tb.load_tickets(spark, data_dir), tb.load_commands(spark, data_dir)))


def backfill_predictions(spark: SparkSession, data_dir: str, version: str = "v0.2", now: str = REPORT_TIME,
                         out: str | None = None) -> DataFrame:
    """Classify the tickets stored without a prediction and write the new table to a new folder."""
    table = tk.backfill_predictions(
        tb.load_tickets(spark, data_dir), tb.load_table(spark, data_dir, "model_weights"),
        tb.label_list(tb.load_label_set(spark, data_dir)), version, F.lit(now).cast("timestamp"))
    path = f"{out or scratch_dir(spark, 'backfill_predictions')}/tickets"
    table.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def ticket_backlog(spark: SparkSession, data_dir: str, now: str = REPORT_TIME) -> DataFrame:
    """What support has not resolved yet, per predicted category and priority."""
    return tk.ticket_backlog(tb.load_tickets(spark, data_dir), F.lit(now).cast("timestamp"))


def insert_tickets(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION,
                   out: str | None = None) -> DataFrame:
    table, outcomes = _apply(spark, data_dir, ("create",), version)
    _write_outcomes(spark, outcomes.where(F.col("outcome") != "applied"), "insert_tickets", out)
    return table


def update_tickets(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    table, outcomes = _apply(spark, data_dir, ("update",))
    _write_outcomes(spark, outcomes.where(~F.col("outcome").isin("applied", "no_change")), "update_tickets", out)
    return table


def set_ticket_status(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    table, outcomes = _apply(spark, data_dir, ("set_status",))
    _write_outcomes(spark, outcomes.where(~F.col("outcome").isin("applied", "no_change")), "set_ticket_status", out)
    return table


def delete_tickets(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    table, outcomes = _apply(spark, data_dir, ("delete",))
    _write_outcomes(spark, outcomes.where(F.col("outcome") == "not_found"), "delete_tickets", out)
    return table


def command_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: commands, how many arrived behind an earlier command, and by how much."""
    return tk.command_lateness(tb.load_commands(spark, data_dir))


def command_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per operation and hour of arrival: commands and the share rejected, for sizing stream triggers."""
    return tk.command_throughput(tb.load_commands(spark, data_dir))


def resolution_times(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """How long tickets wait for their resolution, and how often resolved ones are reopened."""
    tickets = tb.load_tickets(spark, data_dir)
    ensure_checkpoint_dir(spark)
    # Of a ticket's earlier state only the status matters here.
    steps = (tk.command_steps(tickets, tb.load_commands(spark, data_dir))
             .withColumn("before", F.struct("before.status")).checkpoint())
    return tk.resolution_times(tickets, steps, ticket_classifier(spark, data_dir, version))


def model_upgrade_impact(spark: SparkSession, data_dir: str, old: str = DEFAULT_VERSION, new: str = "v0.2") -> DataFrame:
    """Which categories tickets would move between if the classifier ``new`` replaced ``old``."""
    weights = tb.load_table(spark, data_dir, "model_weights")
    labels = tb.label_list(tb.load_label_set(spark, data_dir))
    scored, carry = tb.load_tickets(spark, data_dir), ["title", "description", "status"]
    for version, name in ((old, "old"), (new, "new")):
        scored = (md.predict_with_weights(scored, "id", weights, labels, version, carry=carry)
                  .withColumnsRenamed({"predicted_category": f"{name}_category", "confidence": f"{name}_confidence"})
                  .drop("model_version"))
        carry = [*carry, f"{name}_category", f"{name}_confidence"]
    return scored.groupBy("old_category", "new_category").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(F.col("status") != tk.RESOLVED).alias("unresolved"),
        F.avg("old_confidence").alias("old_confidence"), F.avg("new_confidence").alias("new_confidence"))


def similar_resolved_tickets(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION, k: int = 5) -> DataFrame:
    """For every unresolved ticket the ``k`` resolved ones most like it, so that support can reuse what solved them."""
    weights = tb.load_table(spark, data_dir, "model_weights")
    ft.check_version(weights, version)
    tickets = tb.load_tickets(spark, data_dir).withColumn("resolved", F.col("status").eqNullSafe(tk.RESOLVED))
    vectors = ft.tfidf_vectors(tickets, ["id", "resolved"], tx.compose(), ft.model_vocabulary(weights, version))
    return neighbours.similar_resolved(vectors, k)


def tickets_to_label(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION, k: int = 150) -> DataFrame:
    """The tickets to label for the next corpus: texts it lacks, the least certain of each predicted category first."""
    known = tb.load_corpus(spark, data_dir).select("title", "description").union(
        tb.load_table(spark, data_dir, "corpus_revisions").select("title", "description"))
    scored = md.predict_with_weights(
        labelling.new_texts(tb.load_tickets(spark, data_dir), known), "id", tb.load_table(spark, data_dir, "model_weights"),
        tb.label_list(tb.load_label_set(spark, data_dir)), version, carry=["title", "description", "tickets"])
    return labelling.least_certain(scored, k)
