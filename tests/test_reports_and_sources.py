"""Written reports, folder tables as streams, quotas with shared templates and repeated pairs.

The tickets and templates built here are made up for the tests.
"""

from __future__ import annotations

import glob
import json

import pytest
from pyspark.sql import functions as F

from tickettide.operators import generate
from tickettide.plans import reports, streams, tickets
from tickettide.sources.tables import CORPUS_SCHEMA, load_table


@pytest.fixture(scope="module")
def folder_tables(spark, small_dir, tmp_path_factory) -> str:
    """The smallest tables with the commands as a folder of part files."""
    out = str(tmp_path_factory.mktemp("tables"))
    for name in ("tickets", "ticket_commands", "model_weights", "label_set"):
        table = load_table(spark, small_dir, name)
        (table.repartitionByRange(4, "seq") if name == "ticket_commands" else table).write.parquet(f"{out}/{name}.parquet")
    return out


def test_streams_read_every_part_file(spark, small_dir, folder_tables):
    def rows(df):
        return sorted(map(str, df.collect()))

    from_file = rows(streams.stream_command_rejections(spark, small_dir))
    assert from_file and rows(streams.stream_command_rejections(spark, folder_tables)) == from_file
    applied = rows(tickets.apply_ticket_commands(spark, small_dir))
    assert rows(streams.stream_apply_commands(spark, folder_tables)) == applied
    assert streams.stream_classify_creates(spark, folder_tables).count() > 0


def corpus(spark, rows):
    return spark.createDataFrame([(i, t, d, c, "manual_import", "false", "f", "v0.1", None) for i, t, d, c in rows], CORPUS_SCHEMA)


def test_families_with_the_same_tickets_both_reach_their_quota(spark):
    def select(distinct: int, quota: int):
        attempts = spark.range(300).select(
            F.lit("a").alias("category"), F.explode(F.array(F.lit("f1"), F.lit("f2"))).alias("family"), F.col("id").alias("attempt"))
        number = F.pmod(F.xxhash64("family", "attempt"), F.lit(distinct)).cast("string")
        candidates = attempts.select("*", F.when(F.col("family") == "f1", 1).otherwise(2).alias("ordinal"),
                                     F.concat(F.lit("title "), number).alias("title"), F.lit("text").alias("description"))
        quotas = spark.createDataFrame([("a", "f1", quota), ("a", "f2", quota)], "category string, family string, quota int")
        kept, available = generate.unique_to_quota(candidates, quotas, spark.createDataFrame([("a", 1)], "category string, _lo int"))
        rows = kept.collect()
        assert len({r["title"] for r in rows}) == len(rows)
        return len(rows), min(r["available"] for r in available.collect())

    assert select(distinct=20, quota=10)[0] == 20
    assert select(distinct=15, quota=10)[1] < 10


def test_manifest_holds_counts_groups_and_overlaps(spark, small_dir, tmp_path):
    checks = reports.split_manifest(spark, small_dir, out=str(tmp_path))
    with open(glob.glob(f"{tmp_path}/manifest/part-*.json")[0], encoding="utf-8") as file:
        manifest = json.load(file)
    assert {c["check"]: c["observed"] for c in manifest["checks"]} == {r["check"]: r["observed"] for r in checks.collect()}
    assert manifest["counts"] and manifest["groups"]
    assert spark.read.parquet(f"{tmp_path}/manifest_id_overlap").count() == manifest["id_overlap"]
