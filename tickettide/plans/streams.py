"""Streaming jobs over the command table, run until the available input is processed.

The command table's files are the stream source; on a live system the same jobs read a
landing folder that receives new command files, with the checkpoint carrying progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickettide.plans.tickets import DEFAULT_VERSION, ticket_classifier
from tickettide.session import scratch_dir
from tickettide.sources import tables as tb
from tickettide.streaming import commands as sc


def _commands(data_dir: str) -> str:
    """The command table as a stream source, whether it is one file or a folder of part files.

    A stream only takes a single file from a glob pattern, so the last letter is one.
    """
    path = tb.table_path(data_dir, "ticket_commands")
    return f"{path[:-1]}[{path[-1]}]"


def stream_command_rejections(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = out or scratch_dir(spark, "stream_command_rejections")
    return sc.run_command_rejections(spark, _commands(data_dir), out)


def stream_classify_creates(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION,
                            out: str | None = None) -> DataFrame:
    out = out or scratch_dir(spark, "stream_classify_creates")
    high_water = tb.load_tickets(spark, data_dir).agg(F.max("id")).first()[0] or 0
    return sc.run_classify_creates(spark, _commands(data_dir), high_water, ticket_classifier(spark, data_dir, version), out)


def stream_apply_commands(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION,
                          out: str | None = None) -> DataFrame:
    out = out or scratch_dir(spark, "stream_apply_commands")
    return sc.run_apply_commands(spark, _commands(data_dir), tb.load_tickets(spark, data_dir),
                                 ticket_classifier(spark, data_dir, version), out)
