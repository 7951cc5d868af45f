"""Batches of similar length for training, with little padding.

Texts of up to ``max_length`` tokens are sequences; longer texts are cut into several. Each
sequence is padded to the upper bound of its length bucket. Dynamic programming over the global
histogram of lengths picks the bounds that need the fewest padding tokens. Inside a bucket,
batches hold as many sequences as the token budget allows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickettide.llm.tables import stored
from tickettide.llm.words import PROSE, pieces, words_of
from tickettide.session import ship_package

MAX_LENGTH = 2048
BUCKETS = 16
BATCH_TOKENS = 65_536
#: Batches form among about this many sequences at a time, so one task never holds a whole bucket.
GROUP_SEQUENCES = 10_000


def token_counts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``n_tokens``: words, runs of punctuation and one end mark.

    A null or empty text has only the end mark.
    """
    ship_package(documents.sparkSession)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            counts = np.diff(words_of(piece.column("text"), PROSE).first) + 1
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(counts)], ["doc_id", "n_tokens"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(task, f"doc_id {doc_id}, n_tokens bigint")


def best_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least padding in total.

    ``lengths`` are distinct and ascending. The last bound is the greatest length.
    """
    if not len(lengths):
        return []
    lengths, total = lengths.astype(float), np.concatenate([[0.0], np.cumsum(counts, dtype=float)])
    # A bucket over lengths i..j-1 takes lengths[j-1] * (total[j] - total[i]) tokens with padding.
    least = np.full(len(lengths) + 1, np.inf)
    least[0], choices = 0.0, []
    for _ in range(min(buckets, len(lengths))):
        grown, choice = np.full_like(least, np.inf), np.zeros(len(least), np.int64)
        for j in range(1, len(least)):
            cost = least[:j] + lengths[j - 1] * (total[j] - total[:j])
            choice[j] = np.argmin(cost)
            grown[j] = cost[choice[j]]
        least = grown
        choices.append(choice)
    bounds, end = [], len(lengths)
    for choice in reversed(choices):
        bounds.append(int(lengths[end - 1]))
        end = choice[end]
    return bounds[::-1]


def pack(lengths: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS,
         max_length: int = MAX_LENGTH) -> DataFrame:
    """Assign every sequence of ``lengths`` (``doc_id``, ``n_tokens``) to a batch.

    Returns ``doc_id``, ``part`` (0 for a text's first sequence, then 1, ...), ``n_tokens`` of
    the sequence, ``padded_length`` (its bucket's bound) and ``batch``. A batch has one padded
    length and at most ``batch_tokens`` tokens with padding, or a single sequence. Repeated
    rows are packed like any others; rows without a positive count are left out.
    """
    last = F.ceil(F.col("n_tokens") / max_length).cast("int") - 1
    rest = F.col("total") - F.col("part").cast("long") * max_length
    sequences = stored(
        lengths.where("n_tokens > 0").select("doc_id", F.col("n_tokens").alias("total"),
                                             F.explode(F.sequence(F.lit(0), last)).alias("part"))
        .select("doc_id", "part", F.least(rest, F.lit(max_length)).alias("n_tokens")), "sequences")
    histogram = np.array(sorted(map(tuple, sequences.groupBy("n_tokens").count().collect())), np.int64).reshape(-1, 2)
    bounds = best_bounds(histogram[:, 0], histogram[:, 1], buckets)
    filled = np.bincount(np.searchsorted(bounds, histogram[:, 0]), histogram[:, 1], minlength=len(bounds))
    groups = [max(1, -(-int(n) // GROUP_SEQUENCES)) for n in filled]

    def by_bound(values: list[int]) -> Column:
        out = F.lit(None).cast("int")
        for bound, value in reversed(list(zip(bounds, values, strict=True))):
            out = F.when(F.col("n_tokens") <= bound, value).otherwise(out)
        return out

    key = F.xxhash64("doc_id", "part")
    grouped = (sequences.withColumn("padded_length", by_bound(bounds))
               .withColumn("group", F.pmod(key, by_bound(groups))))
    order = Window.partitionBy("padded_length", "group").orderBy(key, "doc_id", "part")
    size = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_length")))
    number = F.floor((F.row_number().over(order) - 1) / size)
    return grouped.select("doc_id", "part", "n_tokens", "padded_length",
                          F.concat_ws("-", "padded_length", "group", number).alias("batch"))
