"""Toxicity by multiple-instance learning.

Only whole documents carry labels. Every sentence gets its own probability from the words in
it, and a document is toxic if any sentence is: the sentence probabilities are combined by
noisy-or. Training on document labels so finds out which sentences offend. Sentences without
evidence add nothing, so a text's length alone never makes it toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickettide.llm.ftrl import Leader, sigmoid
from tickettide.llm.tables import keep_texts
from tickettide.llm.training import MAX_TRAINING_DOCUMENTS, fit, labelled_sample
from tickettide.llm.words import ALPHANUMERIC, Words, pieces, words_of
from tickettide.session import ship_package

FEATURE_BITS = 18
FEATURES_PER_WORD = 3
#: Log-odds of a text without any evidence.
BASE_LOG_ODDS = -9.0
BATCH_DOCUMENTS = 32
EPOCHS = 2
SENTENCE_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


class Evidence(Leader):
    """Words only ever speak for toxicity, so that a long harmless text can't outweigh an insult."""

    def weights(self, at=slice(None)) -> np.ndarray:
        return np.maximum(super().weights(at), 0.0)


def features(words: Words) -> np.ndarray:
    """Per word: its hash and those of its first four and six bytes, which inflected forms share."""
    hashes = np.stack([words.hashes, words.heads(4), words.heads(6)], axis=1)
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The sentence of each word, and the first word of each sentence."""
    ends = np.concatenate([[0], np.cumsum(SENTENCE_ENDS[words.data])])[words.start]
    rows = words.rows()
    new = np.ones(len(ends), bool)
    new[1:] = (ends[1:] != ends[:-1]) | (rows[1:] != rows[:-1])
    return np.cumsum(new) - 1, np.flatnonzero(new)


def any_of(log_odds: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Noisy-or: the probability that at least one sentence of each row is toxic.

    The base odds count once for each row with sentences; a sentence adds what its evidence puts on top.
    """
    base = np.logaddexp(0, BASE_LOG_ODDS)
    evidence = np.bincount(row, np.logaddexp(0, log_odds) - base, minlength=rows)
    return -np.expm1(-evidence - base * (np.bincount(row, minlength=rows) > 0))


def learn(batches: list[pa.RecordBatch]) -> np.ndarray:
    leader = Evidence(1 << FEATURE_BITS, alpha=2.0, l1=1.0, l2=0.0)
    for _ in range(EPOCHS):
        for piece in pieces(batches, "text"):
            words = words_of(piece.column("text"), ALPHANUMERIC)
            label = piece.column("label").to_numpy()
            used, (sentence, _) = features(words), sentences(words)
            for i in range(0, piece.num_rows, BATCH_DOCUMENTS):
                part = words.first[i:i + BATCH_DOCUMENTS + 1]
                if part[0] < part[-1]:
                    own = slice(part[0], part[-1])
                    _step(leader, used[own], sentence[own], part - part[0], label[i:i + BATCH_DOCUMENTS])
    return leader.weights()


def _step(leader: Leader, used: np.ndarray, sentence: np.ndarray, first: np.ndarray, label: np.ndarray) -> None:
    sentence = sentence - sentence[0]
    row = np.zeros(sentence[-1] + 1, np.int64)
    row[sentence] = np.repeat(np.arange(len(label)), np.diff(first))
    at, where = np.unique(used, return_inverse=True)
    where = where.reshape(used.shape)
    log_odds = BASE_LOG_ODDS + np.bincount(sentence, leader.weights(at)[where].sum(axis=1))
    toxic, likely = any_of(log_odds, row, len(label)), sigmoid(log_odds)
    # What a toxic document still lacks is shared by its sentences, however many there are.
    shares = np.maximum(np.bincount(row, likely, minlength=len(label)), 1e-9)
    blame = np.where(label == 1, (toxic - 1) / shares, 1.0)[row] * likely
    leader.update(at, np.bincount(where.ravel(), np.repeat(blame[sentence], FEATURES_PER_WORD)))


def train(documents: DataFrame, labels: DataFrame, label: str = "toxic",
          limit: int = MAX_TRAINING_DOCUMENTS) -> np.ndarray:
    """Feature weights learned from at most ``limit`` labelled documents."""
    ship_package(documents.sparkSession)
    return fit(labelled_sample(documents, labels, label, limit), learn)


def sentence_log_odds(words: Words, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each sentence, and its first word."""
    sentence, begins = sentences(words)
    evidence = np.bincount(sentence, weights[features(words)].sum(axis=1), minlength=len(begins))
    return BASE_LOG_ODDS + evidence, begins


def harmless(documents: DataFrame, weights: np.ndarray, limit: float = 0.5) -> DataFrame:
    """The rows whose text scores below ``limit``, unchanged."""
    model = documents.sparkSession.sparkContext.broadcast(weights)

    def wanted(texts: pa.Array) -> np.ndarray:
        words = words_of(texts, ALPHANUMERIC)
        log_odds, begins = sentence_log_odds(words, model.value)
        return any_of(log_odds, words.rows()[begins], len(texts)) < limit

    return keep_texts(documents, wanted)


def score(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``score`` and ``offending`` of every document; repeated rows stay.

    ``score`` is the probability that the whole text is toxic. ``offending`` lists the
    sentences that are more likely toxic than not, from first to last word. A null or empty
    text, or one without words, scores 0.
    """
    spark = documents.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(weights)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            words = words_of(piece.column("text"), ALPHANUMERIC)
            log_odds, begins = sentence_log_odds(words, model.value)
            row = words.rows()[begins]
            offending: list[list[str]] = [[] for _ in range(piece.num_rows)]
            last = np.append(begins[1:], len(words.hashes)) - 1
            for s in np.flatnonzero(log_odds > 0):
                span = words.data[words.start[begins[s]]:words.end[last[s]]]
                offending[row[s]].append(span.tobytes().decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(any_of(log_odds, row, piece.num_rows)),
                 pa.array(offending, pa.list_(pa.string()))], ["doc_id", "score", "offending"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        task, f"doc_id {doc_id}, score double, offending array<string>")
