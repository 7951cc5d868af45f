"""Streaming jobs equal their batch counterparts across batch boundaries and restarts."""

from __future__ import annotations

import itertools
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tickettide.operators import tickets as tk
from tickettide.sources import tables as tb
from tickettide.streaming import commands as sc


def _landing(spark, commands, folder, parts):
    """Write the commands as ``parts`` files by seq range; return their paths in order."""
    bounds = commands.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo + parts - 1) // parts
    paths = []
    for i in range(parts):
        part = commands.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        path = os.path.join(folder, f"part-{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


_ARRIVALS = itertools.count(1_700_000_000, 60)


def _stage(paths, landing):
    """Copy part files into the landing folder, as an upstream writer would drop them.

    The file source takes files in modification-time order, so each copy gets a later
    time than the one before, as files arriving one after another would.
    """
    for path in paths:
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                target = os.path.join(landing, f"{os.path.basename(path)}-{name}")
                shutil.copyfile(os.path.join(path, name), target)
                stamp = next(_ARRIVALS)
                os.utime(target, (stamp, stamp))


def _classifier(spark, data_dir):
    weights = tb.load_table(spark, data_dir, "model_weights")
    labels = tb.label_list(tb.load_label_set(spark, data_dir))
    return lambda rows: tk.classify_or_degrade(rows, weights, labels, "v0.1")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def staged(spark, small_dir, tmp_path):
    commands = tb.load_commands(spark, small_dir)
    parts = _landing(spark, commands, str(tmp_path / "parts"), 4)
    landing = tmp_path / "landing"
    landing.mkdir()
    return commands, parts, str(landing), str(tmp_path / "out")


def test_stream_apply_equals_batch_after_restart(spark, small_dir, staged):
    commands, parts, landing, out = staged
    tickets = tb.load_tickets(spark, small_dir)
    classify = _classifier(spark, small_dir)
    want, _ = tk.apply_commands(tickets, commands, classify)
    _stage(parts[:2], landing)
    sc.run_apply_commands(spark, landing, tickets, classify, out, max_files=1)
    _stage(parts[2:], landing)
    got = sc.run_apply_commands(spark, landing, tickets, classify, out, max_files=1)
    assert _rows(got) == _rows(want.select(tb.TICKET_COLUMNS))


def test_stream_rejections_count_each_seq_once(spark, staged):
    commands, parts, landing, out = staged
    _stage(parts, landing)
    got = sc.run_command_rejections(spark, landing, out, max_files=1)
    want = (commands.dropDuplicates(["seq"]).withColumn("reason", tk.command_reason())
            .where(F.col("reason").isNotNull()).groupBy("op", "reason").agg(F.count(F.lit(1)).alias("commands")))
    assert _rows(got) == _rows(want)


def test_stream_creates_equal_batch_creates(spark, small_dir, staged):
    commands, parts, landing, out = staged
    tickets = tb.load_tickets(spark, small_dir)
    classify = _classifier(spark, small_dir)
    high = tickets.agg(F.max("id")).first()[0]
    empty = spark.createDataFrame([], tb.TICKET_SCHEMA)
    want, _ = tk.apply_commands(empty, commands.where(F.col("op") == "create"), classify, high_water=high)
    _stage(parts[:3], landing)
    sc.run_classify_creates(spark, landing, high, classify, out, max_files=2)
    _stage(parts[3:], landing)
    got = sc.run_classify_creates(spark, landing, high, classify, out, max_files=2)
    assert _rows(got) == _rows(want.select(tb.TICKET_COLUMNS))


def test_late_and_repeated_files_do_not_change_the_result(spark, small_dir, staged):
    commands, parts, landing, out = staged
    tickets = tb.load_tickets(spark, small_dir)
    classify = _classifier(spark, small_dir)
    want, _ = tk.apply_commands(tickets, commands, classify)
    # The second quarter of the commands comes last, and the first file comes twice.
    _stage([parts[0], parts[2]], landing)
    sc.run_apply_commands(spark, landing, tickets, classify, out, max_files=1)
    again = os.path.join(os.path.dirname(parts[0]), "again")
    shutil.copytree(parts[0], again)
    _stage([again, parts[1], parts[3]], landing)
    got = sc.run_apply_commands(spark, landing, tickets, classify, out, max_files=1)
    assert _rows(got) == _rows(want)


def test_changes_and_seqs_stay_few_however_many_batches_came(spark, small_dir, tmp_path):
    commands = tb.load_commands(spark, small_dir)
    tickets = tb.load_tickets(spark, small_dir)
    classify = _classifier(spark, small_dir)
    parts = _landing(spark, commands, str(tmp_path / "parts"), 7)
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    _stage(parts, str(landing))
    got = sc.run_apply_commands(spark, str(landing), tickets, classify, out, max_files=1)
    want, _ = tk.apply_commands(tickets, commands, classify)
    assert _rows(got) == _rows(want.select(tb.TICKET_COLUMNS))
    state = sc._last_commit(spark, out, 100)
    assert [part[2] for part in state["parts"]] == [4, 2, 1]
    ranges = spark.read.parquet(f"{out}/seqs/batch={state['batch']}")
    assert sum(r["hi"] - r["lo"] + 1 for r in ranges.collect()) == commands.select("seq").distinct().count()


def test_seq_ranges(spark):
    first = spark.createDataFrame([(i,) for i in (1, 2, 2, 3, 7, 9, 10, 25)], "seq long")
    ranges = sc.seq_ranges(first, bucket=10)
    assert _rows(ranges.select("lo", "hi")) == [(1, 3), (7, 7), (9, 9), (10, 10), (25, 25)]
    more = spark.createDataFrame([(i,) for i in (4, 5, 6, 8, 11, 26)], "seq long")
    both = sc.seq_ranges(more, ranges, bucket=10)
    assert _rows(both.select("lo", "hi")) == [(1, 9), (10, 11), (25, 26)]
    asked = spark.createDataFrame([(i,) for i in (0, 5, 5, 12, 26)], "seq long")
    assert _rows(sc.within_ranges(asked, both, bucket=10)) == [(5,), (26,)]


def test_seqs_of_a_large_batch_are_spread_over_tasks(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(sc, "SEQS_AT_ONCE", 2, raising=False)
    seqs = [i * tk.SEQ_BUCKET for i in range(12)]
    rows = [(seq, "create", "broken", None) for seq in seqs]
    commands = spark.createDataFrame(rows, "seq long, op string, title string, ts timestamp")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in sc.COMMAND_SCHEMA if f.name not in commands.columns]
    commands.select("*", *missing).select(sc.COMMAND_SCHEMA.fieldNames()).coalesce(1).write.parquet(str(tmp_path / "in"))
    sc.run_classify_creates(spark, str(tmp_path / "in"), 0, _classifier(spark, small_dir), str(tmp_path / "out"))
    folder = tmp_path / "out" / "seqs" / "batch=0"
    assert sorted(r["lo"] for r in spark.read.parquet(str(folder)).collect()) == seqs
    assert len(list(folder.glob("*.parquet"))) > 1


def test_late_changes_redo_only_their_own_tickets(spark, small_dir, tmp_path, monkeypatch):
    commands = tb.load_commands(spark, small_dir)
    tickets = tb.load_tickets(spark, small_dir)
    classify = _classifier(spark, small_dir)
    # Every seventh update, status change and delete comes after all other commands.
    late = (F.col("op") != "create") & (F.col("seq") % 7 == 0)
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    for name, some in (("a", ~late), ("b", late)):
        commands.where(some).coalesce(1).write.parquet(str(tmp_path / name))
        _stage([str(tmp_path / name)], str(landing))
    applied = []
    apply_commands = tk.apply_commands
    monkeypatch.setattr(tk, "apply_commands", lambda table, some, *a, **k: applied.append(some.count()) or apply_commands(table, some, *a, **k))
    got = sc.run_apply_commands(spark, str(landing), tickets, classify, out, max_files=1)
    monkeypatch.undo()
    want, outcomes = tk.apply_commands(tickets, commands, classify)
    assert _rows(got) == _rows(want.select(tb.TICKET_COLUMNS))
    assert len(applied) == 3 and applied[1] < commands.count()
    assert sorted(map(str, sc.latest_outcomes(spark, out).collect())) == sorted(
        map(str, outcomes.where("outcome <> 'replay'").select("seq", "op", "id", "outcome").collect()))
