"""Structured Streaming over the ticket command feed.

Three jobs read a folder of command files as a stream (in seq order, micro-batches of
any size):

* :func:`run_command_rejections` counts invalid commands by op and reason with a
  de-duplication and a streaming aggregate kept in the checkpoint;
* :func:`run_classify_creates` validates, numbers and classifies creations;
* :func:`run_apply_commands` keeps the ticket table current.

The last two use ``foreachBatch``.  Every output is written under its batch id (so a
re-delivered micro-batch overwrites its own output with identical rows), and a commit
record with the seq and id high-water marks is written last.  A batch reads the state
left by the latest committed batch before it, never the one it is writing.

The ticket table is kept merge-on-read: a batch writes only the rows it changed plus
tombstones for deleted ids.  The current table is the base table overlaid with the latest
version of every changed id.  Changes are merged as they pile up, two parts of equal age at a
time, so that there are never more parts than the logarithm of the number of batches, each sorted
by id.  The seqs applied so far are kept as ranges.  So a batch costs about the same however many
came before it.

Commands take effect in seq order.  When an update, status change or delete arrives after commands
that follow it, all commands of its ticket are applied again, and only those.  A late creation moves
the ids of all later ones, so that batch applies all commands received so far again and writes the
whole table and all outcomes; they stand in for those of earlier batches.
"""

from __future__ import annotations

import json
import math
import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickettide.operators import tickets as tk
from tickettide.sources.tables import COMMAND_SCHEMA, PREDICTION_COLUMNS, TICKET_COLUMNS, TICKET_SCHEMA, path_exists


def command_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """The command files of ``source`` as a stream: a folder, a single file or a glob pattern."""
    reader = spark.readStream.schema(COMMAND_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------------------- rejections

def run_command_rejections(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Count invalid commands per (op, reason); a restart resumes from the checkpoint.

    Copies of a command share its seq. They are dropped however late they arrive, so the
    state keeps every seq seen; on a long-lived stream it belongs in the RocksDB state store.
    """
    stream = command_stream(spark, source, max_files)
    counts = (stream.dropDuplicates(["seq"])
              .withColumn("reason", tk.command_reason())
              .where(F.col("reason").isNotNull())
              .groupBy("op", "reason").agg(F.count(F.lit(1)).alias("commands")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/counts/batch={batch_id}")

    _run(counts.writeStream.outputMode("complete").foreachBatch(write), f"{out}/checkpoint")
    return latest_counts(spark, out)


def latest_counts(spark: SparkSession, out: str) -> DataFrame:
    batches = _batch_ids(spark, f"{out}/counts")
    if not batches:
        return spark.createDataFrame([], "op string, reason string, commands bigint")
    return spark.read.parquet(f"{out}/counts/batch={max(batches)}").select(
        "op", "reason", F.col("commands").cast("long"))


# ------------------------------------------------------------------------- commit log

def _batch_ids(spark: SparkSession, folder: str) -> list[int]:
    if not path_exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch="):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def _last_commit(spark: SparkSession, out: str, before: int) -> dict | None:
    ids = [b for b in _batch_ids(spark, f"{out}/commits") if b < before]
    if not ids:
        return None
    row = spark.read.json(f"{out}/commits/batch={max(ids)}").first()
    return json.loads(row["state"])


def _commit(spark: SparkSession, out: str, batch_id: int, state: dict) -> None:
    spark.createDataFrame([(json.dumps(state),)], "state string").coalesce(1) \
        .write.mode("overwrite").json(f"{out}/commits/batch={batch_id}")


# ------------------------------------------------------------------- parts of changes

def _part_path(out: str, part: list[int]) -> str:
    first, last, _ = part
    return f"{out}/changes/batch={last}" if first == last else f"{out}/merged/{first}-{last}"


def _latest(changes: DataFrame) -> DataFrame:
    """The last change of each id."""
    return (changes.groupBy("id").agg(F.max_by(F.struct(*TICKET_COLUMNS, "_deleted", "_batch"), "_batch").alias("t"))
            .select("t.*"))


def _read_parts(spark: SparkSession, out: str, parts: list[list[int]]) -> DataFrame:
    return spark.read.parquet(*[_part_path(out, part) for part in parts])


def _merge_parts(spark: SparkSession, out: str, parts: list[list[int]]) -> list[list[int]]:
    """Merge the newest parts while the one before holds no more batches; returns what is left.

    A part is its first and last batch and the number of its batches.
    """
    *older, newest = parts
    merged = [newest]
    while older and older[-1][2] <= newest[2]:
        merged.insert(0, older.pop())
        newest = [merged[0][0], newest[1], merged[0][2] + newest[2]]
    if len(merged) > 1:
        (_latest(_read_parts(spark, out, merged)).repartitionByRange("id").sortWithinPartitions("id")
         .write.mode("overwrite").parquet(_part_path(out, newest)))
    return [*older, newest]


# --------------------------------------------------------------------- applied commands

# A task puts about so many seqs and ranges in order, which bounds its memory.
SEQS_AT_ONCE = 2 * tk.SEQ_BUCKET


def seq_ranges(seqs: DataFrame, known: DataFrame | None = None, bucket: int = tk.SEQ_BUCKET) -> DataFrame:
    """Ranges ``lo`` to ``hi`` without a gap that hold all of ``seqs`` and of the ``known`` ranges.

    No range reaches beyond its ``bucket`` of seqs, so ranges can be joined by it.
    """
    found = seqs.select(F.floor(F.col("seq") / bucket).alias("bucket"), F.col("seq").alias("lo"), F.col("seq").alias("hi"))
    if known is not None:
        found = found.unionByName(known)
    found = found.repartition(max(1, math.ceil(found.count() / SEQS_AT_ONCE)), "bucket")
    order = Window.partitionBy("bucket").orderBy("lo", "hi")
    reached = F.max("hi").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("lo") > reached + 1, F.lit(True)).cast("int")
    return (found.withColumn("_begins", begins).withColumn("_range", F.sum("_begins").over(order))
            .groupBy("bucket", "_range").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("_range"))


def within_ranges(commands: DataFrame, ranges: DataFrame, bucket: int = tk.SEQ_BUCKET) -> DataFrame:
    """The distinct seqs of ``commands`` that are in one of the ``ranges``."""
    seqs = commands.select("seq", F.floor(F.col("seq") / bucket).alias("bucket")).distinct()
    return seqs.join(ranges, "bucket").where(F.col("seq").between(F.col("lo"), F.col("hi"))).select("seq")


# -------------------------------------------------------------------------- the table

def current_tickets(spark: SparkSession, base: DataFrame, out: str, before: int | None = None,
                    ids: DataFrame | None = None) -> DataFrame:
    """The ticket table: ``base`` overlaid with the latest change of each changed id.

    ``before`` limits the overlay to batches below it; ``ids`` restricts the result to
    those ids (a semi-join, so only touched rows are read into the batch).
    """
    rows = base.select(TICKET_COLUMNS).withColumns({"_deleted": F.lit(False), "_batch": F.lit(-1).cast("long")})
    commit = _last_commit(spark, out, sys.maxsize if before is None else before)
    if commit is not None:
        rows = rows.unionByName(_read_parts(spark, out, commit["parts"]))
    if ids is not None:
        least, most = ids.agg(F.min("id"), F.max("id")).first()
        # The range lets the scan skip what lies outside; parts are sorted by id.
        rows = rows.where(F.col("id").between(least, most)).join(ids, "id", "left_semi")
    return _latest(rows).where(~F.col("_deleted")).select(TICKET_COLUMNS)


def latest_outcomes(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """seq, op, id and outcome of every command applied so far, as its last application had it."""
    commit = _last_commit(spark, out, sys.maxsize if before is None else before)
    if commit is None:
        return spark.createDataFrame([], "seq long, op string, id long, outcome string")
    rows = spark.read.parquet(f"{out}/outcomes").where(F.col("batch").between(commit["whole"], commit["batch"]))
    return (rows.where(F.col("outcome") != "replay").groupBy("seq")
            .agg(F.max_by(F.struct("op", "id", "outcome"), "batch").alias("o")).select("seq", "o.*"))


def _redo_tickets(spark: SparkSession, base: DataFrame, out: str, batch_id: int, ids: DataFrame,
                  high_water: int, classify) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply all commands for the tickets ``ids`` again, from their first state on.

    Returns that first state, the tickets as they are now, and the outcome of each command.
    """
    log = spark.read.parquet(f"{out}/commands").where(F.col("batch") <= batch_id).drop("batch").dropDuplicates(["seq"])
    births = (latest_outcomes(spark, out, batch_id).where((F.col("op") == "create") & (F.col("outcome") == "applied"))
              .join(ids, "id", "left_semi").select("id", F.col("seq").alias("_birth")))
    # Predictions never change after creation; a deleted ticket stays deleted and needs none.
    predicted = current_tickets(spark, base, out, before=batch_id, ids=ids).select("id", *PREDICTION_COLUMNS)
    created = (log.drop("id").join(births, F.col("seq") == F.col("_birth"))
               .select("id", *tk.created_fields(), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
               .join(predicted, "id", "left").select(TICKET_COLUMNS))
    first = base.select(TICKET_COLUMNS).join(ids, "id", "left_semi").unionByName(created)
    commands = log.where(F.col("op") != "create").join(ids, "id", "left_semi").join(births, "id", "left")
    early = F.coalesce(F.col("seq") < F.col("_birth"), F.lit(False))
    table, outcomes = tk.apply_commands(first, commands.where(~early).drop("_birth"), classify, high_water=high_water)
    # An unknown operation is refused whether its ticket exists or not.
    missed = commands.where(early).select("seq", "op", "id", F.when(
        F.col("op").isin("update", "set_status", "delete"), F.lit("not_found")).otherwise(tk.command_reason()).alias("outcome"))
    return first, table, outcomes.unionByName(missed)


def _apply_stream(spark: SparkSession, stream: DataFrame, base: DataFrame, high_water: int, classify,
                  out: str) -> DataFrame:
    """Apply a stream of commands to ``base``; returns the final table.

    Outcomes go to ``out/outcomes`` and rejected commands with their reason to ``out/rejected``.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/commands/batch={batch_id}")
        arrived = spark.read.parquet(f"{out}/commands/batch={batch_id}")
        state = _last_commit(spark, out, batch_id) or {
            "batch": None, "whole": batch_id, "seq": None, "id": high_water, "parts": []}
        applied_before = None if state["batch"] is None else spark.read.parquet(f"{out}/seqs/batch={state['batch']}")
        seen, everything, redone = None, False, None
        overdue = arrived.where(F.col("seq") <= state["seq"]) if state["seq"] is not None else None
        if overdue is not None and not overdue.isEmpty():
            seen = within_ranges(overdue, applied_before)
            late = overdue.join(seen, "seq", "left_anti")
            everything = not late.where((F.col("op") == "create") & tk.command_reason().isNull()).isEmpty()
            # Tickets that this batch creates are younger than any late command.
            late = late.where((F.col("op") != "create") & (F.col("id") <= state["id"])).select("id").distinct()
            if not everything and not late.isEmpty():
                redone = _redo_tickets(spark, base, out, batch_id, late, state["id"], classify)
                again = arrived.where(F.col("op") != "create").join(late, "id", "left_semi").join(seen, "seq", "left_anti")
                arrived = arrived.join(again.select("seq").distinct(), "seq", "left_anti")
        if everything:
            log = spark.read.parquet(f"{out}/commands").where(F.col("batch") <= batch_id)
            touched, state = base, {**state, "id": high_water, "whole": batch_id, "parts": []}
            table, outcomes = tk.apply_commands(base, log, classify, high_water=high_water)
        else:
            targets = arrived.where(F.col("id").isNotNull()).select("id").distinct()
            touched = current_tickets(spark, base, out, before=batch_id, ids=targets)
            table, outcomes = tk.apply_commands(touched, arrived, classify, high_water=state["id"], seen=seen)
        if redone is not None:
            outcomes = outcomes.unionByName(redone[2])
        outcomes.write.mode("overwrite").parquet(f"{out}/outcomes/batch={batch_id}")
        done = spark.read.parquet(f"{out}/outcomes/batch={batch_id}")
        (done.where(~F.col("outcome").isin("applied", "no_change", "replay"))
         .write.mode("overwrite").parquet(f"{out}/rejected/batch={batch_id}"))
        applied = done.where(F.col("outcome") == "applied")
        upserts = (table.join(applied.select("id").distinct(), "id", "left_semi")
                   .withColumn("_deleted", F.lit(False)))
        tombstones = (touched.join(applied.where(F.col("op") == "delete").select("id"), "id", "left_semi")
                      .withColumn("_deleted", F.lit(True)))
        if redone is not None:
            first, now, _ = redone
            ids = first.select("id")
            upserts = upserts.join(ids, "id", "left_anti").unionByName(now.withColumn("_deleted", F.lit(False)))
            tombstones = (tombstones.join(ids, "id", "left_anti")
                          .unionByName(first.join(now, "id", "left_anti").withColumn("_deleted", F.lit(True))))
        (upserts.unionByName(tombstones).select(*TICKET_COLUMNS, "_deleted", F.lit(batch_id).cast("long").alias("_batch"))
         .write.mode("overwrite").parquet(f"{out}/changes/batch={batch_id}"))
        marks = done.agg(F.max("seq").alias("seq"),
                         F.max(F.when((F.col("op") == "create") & (F.col("outcome") == "applied"), F.col("id")))
                         .alias("id")).first()
        seqs = [x for x in (marks["seq"], state["seq"]) if x is not None]
        received = spark.read.parquet(f"{out}/commands/batch={batch_id}")
        seq_ranges(received, applied_before).write.mode("overwrite").parquet(f"{out}/seqs/batch={batch_id}")
        _commit(spark, out, batch_id, {"batch": batch_id, "whole": state["whole"], "seq": max(seqs, default=None), "id": max(state["id"], marks["id"] or 0),
                                       "parts": _merge_parts(spark, out, [*state["parts"], [batch_id, batch_id, 1]])})

    _run(stream.writeStream.foreachBatch(process), f"{out}/checkpoint")
    return current_tickets(spark, base, out)


def run_classify_creates(spark: SparkSession, source: str, base_high_water: int, classify, out: str,
                         max_files: int | None = None) -> DataFrame:
    """Append accepted creations with ids above the table's high-water mark.

    The result does not depend on batch boundaries, restarts or the order of arrival.
    """
    creates = command_stream(spark, source, max_files).where(F.col("op") == "create")
    return _apply_stream(spark, creates, spark.createDataFrame([], TICKET_SCHEMA), base_high_water, classify, out)


def run_apply_commands(spark: SparkSession, source: str, base: DataFrame, classify, out: str,
                       max_files: int | None = None) -> DataFrame:
    """Keep the ticket table current from the command stream; returns the final table."""
    high_water = base.agg(F.max("id")).first()[0] or 0
    return _apply_stream(spark, command_stream(spark, source, max_files), base, high_water, classify, out)
