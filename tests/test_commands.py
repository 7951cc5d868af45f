"""The set-based command application against a one-command-at-a-time replay."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickettide.operators import tickets as tk
from tickettide.plans import tickets as plans
from tickettide.sources import tables as tb

STATUSES = {"pendiente", "en_proceso", "resuelto"}
PRIORITIES = {"baja", "media", "alta"}
OPS = {"create", "update", "set_status", "delete"}


def _blank(s):
    return s is None or s.strip() == ""


def _reason(c):
    op, title, status, priority = c["op"], c["title"], c["status"], c["priority"]
    if op not in OPS:
        return "unknown_op"
    if op in ("create", "update") and _blank(title):
        return "blank_title"
    if op == "create" and status not in (None, "") and status not in STATUSES:
        return "invalid_status"
    if op in ("update", "set_status") and status not in STATUSES:
        return "invalid_status"
    if op == "create" and priority not in (None, "") and priority not in PRIORITIES:
        return "invalid_priority"
    if op == "update" and priority not in PRIORITIES:
        return "invalid_priority"
    if op in ("create", "update") and len(title) > 255:
        return "title_too_long"
    return None


def replay(tickets, commands):
    """Apply commands one by one in seq order, exactly as the rules read."""
    table = {t["id"]: dict(t) for t in tickets}
    high = max(table, default=0)
    seen, outcomes = set(), []
    for c in sorted(commands, key=lambda r: r["seq"]):
        seq, op, cid = c["seq"], c["op"], c["id"]
        if seq in seen:
            outcomes.append((seq, op, cid, "replay"))
            continue
        seen.add(seq)
        if op not in OPS:
            outcomes.append((seq, op, cid, "unknown_op"))
            continue
        reason = _reason(c)
        if op == "create":
            if reason:
                outcomes.append((seq, op, None, reason))
                continue
            high += 1
            table[high] = {"id": high, "title": c["title"], "description": c["description"],
                           "status": c["status"] or "pendiente", "priority": c["priority"] or "media",
                           "created_at": c["ts"], "updated_at": c["ts"]}
            outcomes.append((seq, op, high, "applied"))
            continue
        if cid not in table:
            outcomes.append((seq, op, cid, "not_found"))
            continue
        if reason:
            outcomes.append((seq, op, cid, reason))
            continue
        row = table[cid]
        if op == "delete":
            del table[cid]
            outcomes.append((seq, op, cid, "applied"))
            continue
        new = {"status": c["status"]}
        if op == "update":
            new.update(title=c["title"], description=c["description"], priority=c["priority"])
        if all(row[k] == v for k, v in new.items()):
            outcomes.append((seq, op, cid, "no_change"))
            continue
        row.update(new)
        row["updated_at"] = c["ts"]
        outcomes.append((seq, op, cid, "applied"))
    return table, outcomes


def _unavailable(rows):
    return tk.classify_or_degrade(rows, rows.sparkSession.createDataFrame(
        [], "model_version string, label string, term string, idf double, weight double"), [], "none")


KEEP = ["id", "title", "description", "status", "priority", "created_at", "updated_at"]


def _compare(spark, tickets_df, commands_df):
    table, outcomes = tk.apply_commands(tickets_df, commands_df, _unavailable)
    want_table, want_out = replay([r.asDict() for r in tickets_df.select(KEEP).collect()],
                                  [r.asDict() for r in commands_df.collect()])
    got = {r["id"]: r.asDict() for r in table.select(KEEP).collect()}
    assert set(got) == set(want_table)
    for i, row in want_table.items():
        assert got[i] == {k: row[k] for k in KEEP}, i
    got_out = Counter(tuple(r) for r in outcomes.select("seq", "op", "id", "outcome").collect())
    assert got_out == Counter(want_out)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_table_commands_match_replay(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tickets = tb.load_tickets(spark, data_dir)
    commands = tb.load_commands(spark, data_dir)
    if folder == "odd_dir":
        # Keep the replay quick: the commands on tickets up to 400 plus every create.
        commands = commands.where((F.col("id") <= 400) | F.col("id").isNull() | (F.col("op") == "create"))
    _compare(spark, tickets, commands)


def test_hand_built_commands(spark):
    # Tickets and commands made up for the test, one per rule that decides an outcome.
    t0 = dt.datetime(2026, 1, 1)
    ts = [t0 + dt.timedelta(minutes=i) for i in range(20)]
    tickets = spark.createDataFrame(
        [(1, "Login ", None, "pendiente", "media", None, None, None, None, None, t0, t0),
         (2, "Pago", "doble cargo", "resuelto", "alta", None, None, None, None, None, t0, t0)],
        tb.TICKET_SCHEMA)
    cmds = spark.createDataFrame([
        (1, ts[1], "update", 1, "Login ", None, "pendiente", "media"),     # no change at all
        (2, ts[2], "set_status", 1, None, None, "Resuelto", None),         # wrong case
        (3, ts[3], "create", 99, "  Nuevo  ", None, "", None),             # carried id ignored
        (4, ts[4], "update", 3, "Nuevo", "texto", "en_proceso", "baja"),  # target created at seq 3
        (4, ts[4], "update", 3, "Nuevo", "texto", "en_proceso", "baja"),  # replayed copy
        (5, ts[5], "delete", 2, None, None, None, None),
        (6, ts[6], "set_status", 2, None, None, "resuelto", None),         # deleted before
        (7, ts[7], "create", None, "x" * 256, None, None, None),           # too long
        (8, ts[8], "reopen", 1, None, None, None, None),
        (9, ts[0], "set_status", 1, None, None, "en_proceso", None),       # late arrival
        (10, ts[9], "create", None, "Otro", None, "cerrado", None),
        (11, ts[10], "create", None, "Otro", None, None, "urgente"),
        (12, ts[11], "delete", 4, None, None, None, None),                  # created later
        (13, ts[12], "create", None, "Cuarto", None, None, None),
        (14, ts[13], "update", 1, "Login", None, "pendiente", "media"),
    ], tb.COMMAND_SCHEMA)
    _compare(spark, tickets, cmds)
    _, outcomes = tk.apply_commands(tickets, cmds, _unavailable)
    got = {(r["seq"], r["outcome"]) for r in outcomes.collect()}
    assert {(1, "no_change"), (2, "invalid_status"), (3, "applied"), (4, "applied"), (4, "replay"), (5, "applied"),
            (6, "not_found"), (7, "title_too_long"), (8, "unknown_op"), (9, "applied"),
            (10, "invalid_status"), (11, "invalid_priority"), (12, "not_found"), (13, "applied"),
            (14, "applied")} == got


def test_history_chains_values_from_the_table_on(spark, small_dir):
    tickets = tb.load_tickets(spark, small_dir)
    steps = tk.command_steps(tickets, tb.load_commands(spark, small_dir), bucket=50)
    rows = sorted(tk.ticket_history(steps, bucket=50).collect(), key=lambda r: r["seq"])
    state = {(t["id"], f): t[f] for t in tickets.collect() for f in tk.STATE_FIELDS}
    places = {}
    for r in rows:
        assert r["old_value"] == state.get((r["id"], r["field"])) != r["new_value"]
        state[r["id"], r["field"]] = r["new_value"]
        places.setdefault(r["id"], {})[r["seq"]] = r["position"]
    assert all(list(p.values()) == list(range(1, len(p) + 1)) for p in places.values())
    applied = {r["seq"] for r in tk.outcomes_of(steps).where("outcome = 'applied'").collect()}
    assert applied == {r["seq"] for r in rows}


def test_backfill_fills_only_missing_predictions(spark, small_dir):
    tickets = tb.load_tickets(spark, small_dir)
    weights = tb.load_table(spark, small_dir, "model_weights")
    labels = tb.label_list(tb.load_label_set(spark, small_dir))
    now, later = (F.lit(dt.datetime(2027, m, 1, tzinfo=dt.timezone.utc)) for m in (2, 3))
    once = tk.backfill_predictions(tickets, weights, labels, "v0.2", now).cache()
    twice = tk.backfill_predictions(once, weights, labels, "v0.2", later)
    assert once.count() == tickets.count()
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    old = tickets.where("prediction_status = 'predicted'")
    assert old.exceptAll(once).isEmpty()
    assert once.where("prediction_status <> 'predicted' and trim(title) <> ''").isEmpty()


def test_resolution_times_match_replay(spark, small_dir):
    tickets, commands = tb.load_tickets(spark, small_dir), tb.load_commands(spark, small_dir)
    rows = sorted({c["seq"]: c for c in commands.collect()}.values(), key=lambda c: c["seq"])
    first = {t["id"]: t.asDict() for t in tickets.collect()}
    table, outcomes = dict(first), {o[0]: o for o in replay(first.values(), rows)[1]}
    state = {i: [t["status"], t["created_at"], t["predicted_category"], t["priority"], None] for i, t in table.items()}
    found = {}
    for c in rows:
        _, op, i, outcome = outcomes[c["seq"]]
        if outcome != "applied" or op == "delete":
            continue
        if op == "create":
            state[i] = [c["status"] or "pendiente", c["ts"], "new", c["priority"] or "media", None]
            continue
        now = state[i]
        was, now[0] = now[0], c["status"]
        now[3] = c["priority"] if op == "update" else now[3]
        if (was == "resuelto") == (now[0] == "resuelto"):
            continue
        if now[0] == "resuelto":
            now[4] = [(c["ts"] - now[1]).total_seconds() / 3600, 0]
            found.setdefault((now[2], now[3]), []).append(now[4])
        else:
            now[1] = c["ts"]
            if now[4]:
                now[4][1] = 1
    want = {}
    for key, waits in found.items():
        hours = [h for h, _ in waits if h >= 0]
        want[key] = (len(waits), sum(again for _, again in waits), len(waits) - len(hours), statistics.median(hours) if hours else None)

    def classify(created):
        return created.select("id", F.lit("new").alias("predicted_category"))

    got = tk.resolution_times(tickets, tk.command_steps(tickets, commands), classify).collect()
    assert {tuple(r)[:2]: tuple(r)[2:5] for r in got} == {k: v[:3] for k, v in want.items()}
    assert all(r["median_hours"] == pytest.approx(want[tuple(r)[:2]][3]) for r in got)
    assert sum(r["resolutions"] for r in got) > 50


def test_swapped_versions_swap_the_columns(spark, small_dir):
    there = {tuple(r) for r in plans.model_upgrade_impact(spark, small_dir).select("old_category", "new_category", "tickets", "unresolved").collect()}
    back = {tuple(r) for r in plans.model_upgrade_impact(spark, small_dir, "v0.2", "v0.1")
            .select("new_category", "old_category", "tickets", "unresolved").collect()}
    assert there == back
    assert sum(r[2] for r in there) == plans.classify_or_degrade(spark, small_dir).where("prediction_status = 'predicted'").count()


def test_commands_are_gathered_by_seq_once(spark, tmp_path):
    tickets = spark.createDataFrame([], tb.TICKET_SCHEMA)
    rows = [(1, None, "create", None, "a", "b", None, None), (2, None, "set_status", 1, None, None, "resuelto", None)]
    spark.createDataFrame(rows, tb.COMMAND_SCHEMA).write.parquet(str(tmp_path / "commands"))
    steps = tk.command_steps(tickets, spark.read.parquet(str(tmp_path / "commands")))
    # No branch of the steps goes back to the command files.
    assert steps.inputFiles() == []
    assert [(r["seq"], r["outcome"]) for r in steps.orderBy("seq").collect()] == [(1, "applied"), (2, "applied")]
