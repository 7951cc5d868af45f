"""The ticket table: filters, search, lookup, command validation, classification and the
bulk application of ordered create / update / set_status / delete commands.

Commands apply one by one in ``seq`` order, yet nothing here walks them sequentially:

* a create's validity does not depend on the table, so accepted creates are numbered in
  seq order with per-bucket counts and offsets (dense ids above the high-water mark);
* whether a target exists at a command depends only on that id's birth (initial table or
  accepted create) and its first delete after birth, both plain per-id aggregates;
* the value of a field just before a command is the last earlier applied change of that
  id, a prefix "last value" scan.  It runs in two levels, per (id, seq bucket) and then
  across the few bucket summaries of an id, so a hot ticket that receives a large share
  of all commands is spread over many tasks instead of one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickettide.functions import text as tx
from tickettide.operators import features as ft
from tickettide.operators import model as md
from tickettide.operators.numbering import number_in_order
from tickettide.session import ensure_checkpoint_dir
from tickettide.sources.tables import (
    DEFAULT_PRIORITY, DEFAULT_STATUS, MAX_TITLE_CHARS, PREDICTION_COLUMNS, TICKET_COLUMNS,
    TICKET_PRIORITIES, TICKET_STATUSES)

RESOLVED = "resuelto"
OPS = ("create", "update", "set_status", "delete")
# Width of a seq bucket for the two-level scans and the create numbering.
SEQ_BUCKET = 1 << 16


# ------------------------------------------------------------------- filters and search

def check_choice(value: str | None, allowed: tuple[str, ...], name: str) -> str | None:
    """Empty means no filter; anything outside ``allowed`` is an error."""
    if value is None or value == "":
        return None
    if value not in allowed:
        raise ValueError(f"invalid {name} {value!r}; allowed: {', '.join(allowed)}")
    return value


def filter_tickets(tickets: DataFrame, status: str | None = None, priority: str | None = None) -> DataFrame:
    """Exact, case-sensitive status and priority filters, ANDed (pushed to the scan)."""
    status = check_choice(status, TICKET_STATUSES, "status")
    priority = check_choice(priority, TICKET_PRIORITIES, "priority")
    out = tickets
    if status is not None:
        out = out.where(F.col("status") == status)
    if priority is not None:
        out = out.where(F.col("priority") == priority)
    return out


# Stand for the wildcards of a search pattern while it is folded; no text holds these code points.
ANY_TEXT, ANY_CHARACTER = "\uFDD0", "\uFDD1"


def like_to_regex(pattern: str) -> str:
    """A SQL LIKE pattern ('%', '_', backslash escapes) as an unanchored Java regex for folded texts."""
    marked = re.sub(r"(?s)\\(.)|(%)|(_)", lambda m: m[1] or (ANY_TEXT if m[2] else ANY_CHARACTER), pattern)
    parts = {ANY_TEXT: ".*", ANY_CHARACTER: "."}
    return "(?s)" + "".join(parts.get(ch) or (ch if ch.isalnum() else "\\x{%X}" % ord(ch)) for ch in tx.fold_text(marked))


def search_tickets(tickets: DataFrame, search: str | None) -> DataFrame:
    """Tickets whose folded title or description contains the folded LIKE pattern."""
    if not search:
        return tickets
    regex = like_to_regex(search)
    title = F.coalesce(tx.fold("title").rlike(regex), F.lit(False))
    desc = F.coalesce(tx.fold("description").rlike(regex), F.lit(False))
    return tickets.where(title | desc)


def list_tickets(tickets: DataFrame, status: str | None = None, priority: str | None = None,
                 search: str | None = None) -> DataFrame:
    """Matching tickets newest first (created_at desc, id desc) with position and total."""
    matched = search_tickets(filter_tickets(tickets, status, priority), search) \
        .select("id", "title", "status", "priority", "created_at")
    # Descending order as an ascending key: negated epoch micros, then negated id.
    keyed = matched.withColumns({
        "_k1": -F.unix_micros("created_at"), "_k2": -F.col("id")})
    numbered = number_in_order(keyed, ["_k1", "_k2"], "position")
    total = matched.agg(F.count(F.lit(1)).alias("total"))
    return numbered.crossJoin(total).select("position", "id", "title", "status", "priority",
                                            "created_at", "total")


def lookup_tickets(tickets: DataFrame, ids: DataFrame) -> DataFrame:
    """Requested ids with found flag and ticket fields (null when not found)."""
    wanted = ids.where(F.col("id").isNotNull()).select("id").distinct()
    t = tickets.select("id", "title", "status", "priority", "created_at", F.lit(True).alias("_f"))
    return (wanted.join(t, "id", "left")
            .select("id", F.coalesce("_f", F.lit(False)).alias("found"), "title", "status", "priority",
                    "created_at"))


# --------------------------------------------------------------------------- validation

def command_reason(op: str = "op", title: str = "title", status: str = "status",
                   priority: str = "priority") -> Column:
    """The first rule a command breaks, or null (target existence is not checked here)."""
    op, title, status, priority = F.col(op), F.col(title), F.col(status), F.col(priority)
    create, update, set_status = op == "create", op == "update", op == "set_status"

    def empty_or_null(c: Column) -> Column:
        return c.isNull() | (c == "")

    bad_status_create = ~empty_or_null(status) & ~status.isin(*TICKET_STATUSES)
    bad_status_other = ~F.coalesce(status.isin(*TICKET_STATUSES), F.lit(False))
    bad_priority_create = ~empty_or_null(priority) & ~priority.isin(*TICKET_PRIORITIES)
    bad_priority_update = ~F.coalesce(priority.isin(*TICKET_PRIORITIES), F.lit(False))
    return (F.when(~F.coalesce(op.isin(*OPS), F.lit(False)), F.lit("unknown_op"))
            .when((create | update) & tx.is_blank(title), F.lit("blank_title"))
            .when(create & bad_status_create, F.lit("invalid_status"))
            .when((update | set_status) & bad_status_other, F.lit("invalid_status"))
            .when(create & bad_priority_create, F.lit("invalid_priority"))
            .when(update & bad_priority_update, F.lit("invalid_priority"))
            .when((create | update) & (F.length(title) > MAX_TITLE_CHARS), F.lit("title_too_long")))


def validate_commands(commands: DataFrame) -> DataFrame:
    return commands.select("seq", "op", command_reason().alias("reason"))


# ------------------------------------------------------------------------ classification

def classify_or_degrade(tickets: DataFrame, weights: DataFrame, labels: list[str], version: str,
                        carry: list[str] | None = None) -> DataFrame:
    """Prediction fields for every ticket: predicted, failed (blank text) or unavailable.

    ``tickets`` needs id, title, description, created_at and the columns to ``carry`` along.
    When the version has no weights every row is 'unavailable'; the four value fields are
    null unless predicted.
    """
    carry = carry or []
    base = tickets.select("id", "title", "description", "created_at", *carry)
    if not md.version_exists(weights, version):
        return base.select("id", *carry, F.lit(None).cast("string").alias("predicted_category"),
                           F.lit(None).cast("decimal(8,6)").alias("prediction_confidence"),
                           F.lit(None).cast("string").alias("model_version"),
                           F.lit("unavailable").alias("prediction_status"),
                           F.lit(None).cast("timestamp").alias("prediction_created_at"))
    scored = md.score_texts(base, "id", weights, labels, version, carry=["created_at", *carry])
    # A blank text has no category; the model did not predict it.
    predicted = F.col("predicted_category").isNotNull()
    return scored.select(
        "id", *carry, "predicted_category", F.col("confidence").cast("decimal(8,6)").alias("prediction_confidence"),
        F.when(predicted, F.col("model_version")).alias("model_version"),
        F.when(predicted, F.lit("predicted")).otherwise(F.lit("failed")).alias("prediction_status"),
        F.when(predicted, F.col("created_at")).alias("prediction_created_at"))


# ------------------------------------------------------------------- applying commands

STATE_FIELDS = ("title", "description", "status", "priority")
STATE_TYPE = "struct<title:string,description:string,status:string,priority:string>"


def created_fields() -> list[Column]:
    """The state fields that a create command gives its ticket; a missing status or priority takes its default."""
    def given(name: str, default: str) -> Column:
        return F.when(F.coalesce(F.col(name), F.lit("")) == "", F.lit(default)).otherwise(F.col(name)).alias(name)

    return [F.col("title"), F.col("description"), given("status", DEFAULT_STATUS), given("priority", DEFAULT_PRIORITY)]


def command_steps(tickets: DataFrame, commands: DataFrame, high_water: int | None = None,
                  seen: DataFrame | None = None, bucket: int = SEQ_BUCKET) -> DataFrame:
    """What each command does to a ticket table, one row per ``seq``.

    ``id`` is the ticket (for an accepted create the new id, for a rejected one null) and
    ``sent_id`` the id the command carried.  ``before`` and ``after`` hold the ticket's title,
    description, status and priority around the command, null where it does not exist; they
    are null when the command is rejected.  ``repeats`` counts further copies of the command.
    ``high_water`` is the highest id ever held (default: the table's largest id); ``seen``
    lists seqs that were applied before, whose rows are all replays.
    """
    if high_water is None:
        high_water = tickets.agg(F.max("id")).first()[0] or 0
    no_state = F.lit(None).cast(STATE_TYPE)

    def step(rows: DataFrame, ticket: Column, outcome: Column, before: Column = no_state,
             after: Column = no_state) -> DataFrame:
        return rows.select("seq", "ts", "op", ticket.cast("long").alias("id"), "sent_id", outcome.alias("outcome"),
                           before.cast(STATE_TYPE).alias("before"), after.cast(STATE_TYPE).alias("after"), "repeats")

    # Every branch below reads the commands, so they are gathered by seq once.
    ensure_checkpoint_dir(tickets.sparkSession)
    cmds = (commands.groupBy("seq")
            .agg(F.first(F.struct("ts", "op", "id", "title", "description", "status", "priority")).alias("c"),
                 (F.count(F.lit(1)) - 1).alias("repeats"))
            .select("seq", "c.*", F.col("c.id").alias("sent_id"), "repeats")
            .withColumns({"reason": command_reason(), "_b": F.floor(F.col("seq") / bucket)}).checkpoint())
    replayed = []
    if seen is not None:
        seen = seen.select("seq").distinct()
        replayed = [step(cmds.join(seen, "seq", "left_semi"), F.col("id"), F.lit("replay"))]
        cmds = cmds.join(seen, "seq", "left_anti")

    # Accepted creates: dense ids in seq order above the high-water mark.
    accepted = number_in_order(cmds.where((F.col("op") == "create") & F.col("reason").isNull()), ["seq"], "_n")

    created = step(accepted, F.lit(high_water) + F.col("_n"), F.lit("applied"), after=F.struct(*created_fields()))
    targets = F.coalesce(F.col("op").isin("update", "set_status", "delete"), F.lit(False))
    refused = step(cmds.where(~targets & F.col("reason").isNotNull()),
                   F.when(F.col("op") == "create", F.lit(None)).otherwise(F.col("id")), F.col("reason"))

    # Births: ids of the initial table exist from the start; new ids from their create.
    births = (tickets.select("id", F.lit(-1).cast("long").alias("_birth"),
                             F.struct(*STATE_FIELDS).cast(STATE_TYPE).alias("_initial"))
              .unionByName(created.select("id", F.col("seq").alias("_birth"), F.col("after").alias("_initial"))))
    # Per-id facts are attached through the (id, bucket) keys, so no join ever has a
    # single hot id as its key on the command side.
    targeted = cmds.where(targets)
    keys = (targeted.where(F.col("id").isNotNull()).select("id", "_b").distinct()
            .join(births.select("id", "_birth"), "id", "left"))
    targeted = targeted.join(keys, ["id", "_b"], "left")
    deaths = (targeted.where((F.col("op") == "delete") & (F.col("seq") > F.col("_birth")))
              .groupBy("id").agg(F.min("seq").alias("_death")))
    targeted = targeted.join(keys.select("id", "_b").join(deaths, "id"), ["id", "_b"], "left")
    exists = F.coalesce((F.col("seq") > F.col("_birth"))
                        & (F.col("_death").isNull() | (F.col("seq") <= F.col("_death"))), F.lit(False))
    failed = step(targeted.where(~exists | F.col("reason").isNotNull()), F.col("id"),
                  F.when(exists, F.col("reason")).otherwise(F.lit("not_found")))

    valid = targeted.where(exists & F.col("reason").isNull()).select(
        "id", "seq", "ts", "op", "_b", "sent_id", "repeats",
        F.when(F.col("op") == "update", F.struct(F.col("seq").alias("s"), "title", "description", "priority"))
        .alias("_u"),
        F.when(F.col("op") != "delete", F.struct(F.col("seq").alias("s"), F.col("status").alias("v"))).alias("_st"))
    # Level 1: last change per (id, bucket); level 2: last change before each bucket.
    per_bucket = valid.groupBy("id", "_b").agg(F.max("_u").alias("_bu"), F.max("_st").alias("_bst"))
    earlier = Window.partitionBy("id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    entering = (per_bucket.select("id", "_b", F.max("_bu").over(earlier).alias("_eu"),
                                  F.max("_bst").over(earlier).alias("_est"))
                .join(births.select("id", "_initial"), "id"))
    inner = Window.partitionBy("id", "_b").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    scanned = (valid.join(entering, ["id", "_b"])
               .withColumn("_pu", F.coalesce(F.max("_u").over(inner), F.col("_eu")))
               .withColumn("_pst", F.coalesce(F.max("_st").over(inner), F.col("_est"))))

    def latest(change: str, value: str, field: str) -> Column:
        return (F.when(F.col(change).isNotNull(), F.col(f"{change}.{value}"))
                .otherwise(F.col(f"_initial.{field}")).alias(field))

    def sent(name: str) -> Column:
        return F.when(F.col("op") == "update", F.col(f"_u.{name}")).otherwise(F.col(f"_before.{name}")).alias(name)

    scanned = (scanned
               .withColumn("_before", F.struct(latest("_pu", "title", "title"), latest("_pu", "description", "description"),
                                               latest("_pst", "v", "status"), latest("_pu", "priority", "priority")))
               .withColumn("_after", F.when(F.col("op") != "delete", F.struct(
                   sent("title"), sent("description"), F.col("_st.v").alias("status"), sent("priority")))))
    changed = step(scanned, F.col("id"),
                   F.when(F.col("_after").eqNullSafe(F.col("_before")), F.lit("no_change")).otherwise(F.lit("applied")),
                   F.col("_before"), F.col("_after"))
    steps = created
    for part in (refused, failed, changed, *replayed):
        steps = steps.unionByName(part)
    return steps


def outcomes_of(steps: DataFrame) -> DataFrame:
    """seq, op, id, outcome: one row per command received, repeated copies as 'replay'."""
    copies = steps.where(F.col("repeats") > 0).select(
        "seq", "op", F.col("sent_id").alias("id"),
        F.explode(F.array_repeat(F.lit("replay"), F.col("repeats").cast("int"))).alias("outcome"))
    return steps.select("seq", "op", "id", "outcome").unionByName(copies)


def apply_commands(tickets: DataFrame, commands: DataFrame, classify, high_water: int | None = None,
                   seen: DataFrame | None = None, bucket: int = SEQ_BUCKET) -> tuple[DataFrame, DataFrame]:
    """Apply ordered commands to a ticket table: (new table, outcomes: seq, op, id, outcome).

    The steps (see :func:`command_steps`) are worked out once and checkpointed; table and
    outcomes both derive from them.  ``classify(rows)`` gives the prediction fields of new
    tickets (id, title, description, created_at in; see :func:`classify_or_degrade`) and is
    called only when there are any.
    """
    ensure_checkpoint_dir(tickets.sparkSession)
    steps = command_steps(tickets, commands, high_water, seen, bucket).drop("before").checkpoint()
    applied = steps.where(F.col("outcome") == "applied")
    current = tickets.select(TICKET_COLUMNS)
    created = applied.where(F.col("op") == "create").select(
        "id", "after.*", F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    if not created.isEmpty():
        predictions = classify(created.select("id", "title", "description", "created_at"))
        current = current.unionByName(created.join(predictions, "id").select(TICKET_COLUMNS))
    last = applied.groupBy("id").agg(F.max_by(F.struct("op", "ts", "after"), "seq").alias("_last"))
    touched = F.col("_last").isNotNull()
    new = {name: F.when(touched, F.col(f"_last.after.{name}")).otherwise(F.col(name)) for name in STATE_FIELDS}
    new["updated_at"] = F.when(touched, F.col("_last.ts")).otherwise(F.col("updated_at"))
    table = (current.join(last, "id", "left").where(~touched | (F.col("_last.op") != "delete"))
             .withColumns(new).select(TICKET_COLUMNS))
    return table, outcomes_of(steps)


def ticket_history(steps: DataFrame, bucket: int = SEQ_BUCKET) -> DataFrame:
    """One row per applied command and field it changed, with the old and the new value.

    ``position`` is the command's place by seq among its ticket's applied commands.  It is
    counted per (id, seq bucket) first, so the commands of a hot ticket are spread over tasks.
    """
    applied = steps.where(F.col("outcome") == "applied").withColumn("_b", F.floor(F.col("seq") / bucket))
    earlier = Window.partitionBy("id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (applied.groupBy("id", "_b").agg(F.count(F.lit(1)).alias("_n"))
               .select("id", "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")))
    place = F.row_number().over(Window.partitionBy("id", "_b").orderBy("seq"))
    fields = F.array(*[F.struct(F.lit(name).alias("field"), F.col(f"before.{name}").alias("old_value"),
                                F.col(f"after.{name}").alias("new_value")) for name in STATE_FIELDS])
    return (applied.join(offsets, ["id", "_b"])
            .withColumn("position", (F.col("_offset") + place).cast("long"))
            .select("id", "position", "seq", "ts", "op", F.inline(fields))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def backfill_predictions(tickets: DataFrame, weights: DataFrame, labels: list[str], version: str,
                         now: Column) -> DataFrame:
    """Classify the tickets that have no prediction; those already predicted stay as they are.

    Newly predicted tickets get ``now`` as prediction time, and every ticket with a changed
    value gets it as update time.  A version without weights is an error.
    """
    ft.check_version(weights, version)
    done = F.coalesce(F.col("prediction_status") == "predicted", F.lit(False))
    waiting = tickets.where(~done).select(F.struct(TICKET_COLUMNS).alias("_row"), "title", "description",
                                          now.alias("created_at"), "id")
    scored = classify_or_degrade(waiting, weights, labels, version, carry=["_row"])
    changed = ~F.struct(*PREDICTION_COLUMNS).eqNullSafe(F.struct(*[F.col(f"_row.{c}") for c in PREDICTION_COLUMNS]))
    filled = scored.select(*[F.col(c) if c in PREDICTION_COLUMNS else F.col(f"_row.{c}")
                             for c in TICKET_COLUMNS if c != "updated_at"],
                           F.when(changed, now).otherwise(F.col("_row.updated_at")).alias("updated_at"))
    return tickets.where(done).select(TICKET_COLUMNS).unionByName(filled)


# --------------------------------------------------------------------------- monitoring

def ticket_backlog(tickets: DataFrame, now: Column) -> DataFrame:
    """Unresolved tickets per predicted category and priority: how many wait, how many of
    them nobody has touched, and how old they are at ``now``.

    Tickets without a predicted category form their own groups.  The median is exact: it
    is taken over counts per distinct age, so its state is bounded by the distinct seconds.
    """
    age = (F.unix_micros(now) - F.unix_micros("created_at")) / F.lit(3_600_000_000.0)
    return (tickets.where(~F.col("status").eqNullSafe(F.lit("resuelto")))
            .groupBy("predicted_category", "priority")
            .agg(F.count(F.lit(1)).alias("unresolved"), F.count_if(F.col("status") == "pendiente").alias("untouched"),
                 F.min("created_at").alias("oldest_created_at"), F.median(age).alias("median_age_hours")))


def command_lateness(commands: DataFrame, bucket: int = SEQ_BUCKET) -> DataFrame:
    """Per arrival day: commands, late arrivals and the largest lateness in seconds.

    Copies of a command (same seq) count once.  A command is late when its ts is earlier
    than the latest ts of any command with a smaller seq; its lateness is the gap in whole
    seconds, rounded down.  The
    running maximum over seq order is a two-level prefix scan (per seq bucket, then across
    the bucket maxima), so no task holds the whole order.
    """
    cmds = (commands.groupBy("seq").agg(F.first("ts").alias("ts"))
            .withColumn("_b", F.floor(F.col("seq") / bucket)))
    per_bucket = cmds.groupBy("_b").agg(F.max("ts").alias("_bmax"))
    # One row per bucket: a small table, so one ordered window over it is bounded.
    entering = per_bucket.select(
        "_b", F.max("_bmax").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_enter"))
    inner = Window.partitionBy("_b").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.greatest(F.max("ts").over(inner), F.col("_enter"))
    scanned = (cmds.join(F.broadcast(entering), "_b")
               .withColumn("_prior", prior)
               .withColumn("_late", F.coalesce(F.col("ts") < F.col("_prior"), F.lit(False)))
               .withColumn("_gap", F.when(F.col("_late"), F.floor(
                   (F.unix_micros("_prior") - F.unix_micros("ts")) / F.lit(1_000_000)))))
    return (scanned.groupBy(F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("commands"), F.count_if("_late").alias("late"),
                 F.coalesce(F.max("_gap"), F.lit(0)).cast("long").alias("max_lateness_seconds")))


def command_throughput(commands: DataFrame) -> DataFrame:
    """Per operation and hour of arrival (UTC): commands, and the share of them that break a rule.

    Copies of a command (same seq) count once.
    """
    once = commands.dropDuplicates(["seq"])
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)
    return (once.groupBy("op", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("commands"), F.avg(command_reason().isNotNull().cast("int")).alias("rejected_share")))


def resolution_times(tickets: DataFrame, steps: DataFrame, classify) -> DataFrame:
    """How long tickets waited for each resolution, per predicted category and priority.

    ``steps`` are those of :func:`command_steps` on ``tickets``.  A ticket is resolved and reopened
    by turns, so a wait begins at the move before, or at the ticket's creation.  Moves and waits are
    numbered in order, which finds the neighbours of a move and the exact medians without taking a
    busy ticket or a large group into one task.
    """
    resolved = F.col("after.status") == RESOLVED
    moves = steps.where((F.col("outcome") == "applied") & (resolved != (F.col("before.status") == RESOLVED))).select(
        "id", "seq", "ts", F.col("after.priority").alias("priority"), resolved.alias("resolves"))
    moves = number_in_order(moves, ["id", "seq"], "_n")
    before = moves.select("id", (F.col("_n") + 1).alias("_n"), F.col("ts").alias("_reopened_at"))
    after = moves.select("id", (F.col("_n") - 1).alias("_n"), F.lit(1).alias("_reopens"))
    ends = moves.where("resolves").join(before, ["id", "_n"], "left").join(after, ["id", "_n"], "left")

    created = (steps.where((F.col("op") == "create") & (F.col("outcome") == "applied"))
               .join(ends.select("id").distinct(), "id", "left_semi")
               .select("id", "after.title", "after.description", F.col("ts").alias("created_at")))
    births = tickets.select("id", "created_at", "predicted_category").unionByName(
        created.select("id", "created_at").join(classify(created).select("id", "predicted_category"), "id"))
    wait = F.unix_micros("ts") - F.unix_micros(F.coalesce("_reopened_at", "created_at"))
    group = ["predicted_category", "priority"]
    waits = number_in_order(ends.join(births, "id").select(*group, "seq", "_reopens", wait.alias("wait")),
                            [*group, "wait", "seq"], "_n")
    # Waits that would end before they begin come first in their group.
    in_order = F.col("wait") >= 0
    totals = waits.groupBy(*group).agg(
        F.count(F.lit(1)).alias("resolutions"), F.count("_reopens").alias("reopened"), F.count_if(~in_order).alias("out_of_order"),
        F.min(F.when(in_order, F.col("_n"))).alias("_first"), F.max(F.when(in_order, F.col("_n"))).alias("_last"))
    sides = F.array(F.expr("(_first + _last) div 2"), F.expr("(_first + _last + 1) div 2"))
    medians = (totals.select(F.col("_first"), F.explode(sides).alias("_n")).join(waits.select("_n", "wait"), "_n")
               .groupBy("_first").agg((F.avg("wait") / 3_600_000_000).alias("median_hours")))
    return totals.join(medians, "_first", "left").select(*group, "resolutions", "reopened", "out_of_order", "median_hours")
