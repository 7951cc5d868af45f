"""Text quality: logistic regression over hashed word n-grams.

Words keep their case and runs of punctuation count as words, so that shouting, stray marks and
table debris show. A word that repeats the word before it is read as one common repeat sign.
The weights come from follow-the-regularised-leader updates, which leave nearly all at zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickettide.llm.ftrl import Leader, sigmoid
from tickettide.llm.tables import keep_texts
from tickettide.llm.training import MAX_TRAINING_DOCUMENTS, fit, labelled_sample
from tickettide.llm.words import PROSE, Runs, pieces, words_of
from tickettide.session import ship_package

FEATURE_BITS = 20
NGRAM_SIZES = (1, 2)
BATCH_DOCUMENTS = 32
REPEAT = 7


def vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows of unit length as (row, feature, value), in row order."""
    words = words_of(texts, PROSE)
    hashes, rows = words.hashes, words.rows()
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])) + 1
    hashes[again] = REPEAT
    runs = Runs(hashes, words.first)
    keys = []
    for n in NGRAM_SIZES:
        at, ngram = runs.of(n)
        keys.append(rows[at].astype(np.uint64) << np.uint64(FEATURE_BITS) | ngram >> np.uint64(64 - FEATURE_BITS))
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    row = (keys >> np.uint64(FEATURE_BITS)).astype(np.int64)
    feature = (keys & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64)
    norm = np.sqrt(np.bincount(row, counts.astype(float) ** 2, minlength=len(texts)))
    return row, feature, counts / norm[row]


def learn(batches: list[pa.RecordBatch]) -> np.ndarray:
    leader = Leader(1 << FEATURE_BITS, alpha=5.0, l1=0.3, l2=0.0)
    for piece in pieces(batches, "text"):
        row, feature, value = vectors(piece.column("text"))
        label = piece.column("label").to_numpy()
        for i in range(0, piece.num_rows, BATCH_DOCUMENTS):
            end = min(i + BATCH_DOCUMENTS, piece.num_rows)
            own = slice(*np.searchsorted(row, [i, end]))
            at, where = np.unique(feature[own], return_inverse=True)
            margin = np.bincount(row[own] - i, leader.weights(at)[where] * value[own], minlength=end - i)
            error = sigmoid(margin) - label[i:end]
            if len(at):
                leader.update(at, np.bincount(where, error[row[own] - i] * value[own]))
    return leader.weights()


def train(documents: DataFrame, labels: DataFrame, label: str = "quality",
          limit: int = MAX_TRAINING_DOCUMENTS) -> np.ndarray:
    """Feature weights learned from at most ``limit`` labelled documents."""
    ship_package(documents.sparkSession)
    return fit(labelled_sample(documents, labels, label, limit), learn)


def probabilities(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    row, feature, value = vectors(texts)
    return sigmoid(np.bincount(row, weights[feature] * value, minlength=len(texts)))


def good(documents: DataFrame, weights: np.ndarray, limit: float = 0.5) -> DataFrame:
    """The rows whose text scores ``limit`` or more, unchanged."""
    model = documents.sparkSession.sparkContext.broadcast(weights)
    return keep_texts(documents, lambda texts: probabilities(texts, model.value) >= limit)


def score(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, of every document.

    Repeated rows stay. A null or empty text shows no sign of either class and scores 0.5.
    """
    spark = documents.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(weights)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            scores = pa.array(probabilities(piece.column("text"), model.value))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), scores], ["doc_id", "score"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(task, f"doc_id {doc_id}, score double")
