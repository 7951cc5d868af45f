"""Steps on whole tables: intermediate tables on shared storage, and filters by text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickettide.llm.words import pieces
from tickettide.session import scratch_dir, ship_package

RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, release: bool = False, options: dict[str, int] | None = None) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back, so that lost executors never cause it to be redone.

    With ``release``, Spark drops the shuffle files of ``df`` once it is written. ``options`` go to the
    Parquet writer.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    before = spark.conf.get(RELEASE, "false")
    spark.conf.set(RELEASE, str(release or before == "true").lower())
    try:
        df.write.options(**(options or {})).parquet(path)
    finally:
        spark.conf.set(RELEASE, before)
    return spark.read.schema(df.schema).parquet(path)


def keep_texts(documents: DataFrame, wanted: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows whose text is ``wanted``, with all columns as they are. No row leaves its partition."""
    ship_package(documents.sparkSession)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            yield piece.filter(pa.array(wanted(piece.column("text"))))

    return documents.mapInArrow(task, documents.schema)
