"""Shared steps of the trained text classifiers: a bounded labelled sample, fitted in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_DOCUMENTS = 20_000


def fold(doc_id: Column | str, folds: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``folds``; null without an id."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str,
                    limit: int = MAX_TRAINING_DOCUMENTS) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``limit`` labelled ids, chosen by a hash of the id.

    Labels other than 0 and 1 are left out; an id labelled twice takes the larger label.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.xxhash64("doc_id").alias("at"), F.coalesce("text", F.lit("")).alias("text"), "label"))


def fit(sample: DataFrame, learn: Callable[[list[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """Run ``learn`` over the whole sample in one task, in a fixed order, and fetch its weights."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = learn(list(batches)).astype(np.float32)
        yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()]})

    ordered = sample.repartition(1).sortWithinPartitions("at", "text", "label")
    rows = ordered.mapInArrow(task, "weights binary").collect()
    return np.frombuffer(rows[0]["weights"], np.float32) if rows else learn([]).astype(np.float32)
