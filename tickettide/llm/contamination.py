"""Benchmark contamination: passages of test items that occur in training text.

A window is ``n`` consecutive words of an item; a shorter item is one window. The windows'
hashes go to every task as one sorted array. Each document's own windows are looked up in it,
and every match is confirmed word by word before it counts. A large benchmark is split by items:
tasks look their texts up in one part after another and merge what they find.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickettide.llm.words import ALPHANUMERIC, Runs, Words, pieces, words_of
from tickettide.session import ship_package

WINDOW_WORDS = 13
#: Words of the test items in one part: under 1 GB in each Python worker even if no two repeat.
MAX_BENCHMARK_WORDS = 5_000_000
#: Pieces of text that a task holds while it goes through several parts.
HELD_PIECES = 128


class Windows(NamedTuple):
    """Distinct windows by length: sorted hashes, the words in them, and the items that hold them."""

    size: int
    hashes: np.ndarray
    words: np.ndarray
    first_item: np.ndarray
    items: np.ndarray


def read_benchmark(benchmark: DataFrame, n: int) -> list[Broadcast]:
    """All windows and the item ids they refer to, in parts. Items without words or id have none."""
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    context, parts = benchmark.sparkSession.sparkContext, 1
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > 2 * MAX_BENCHMARK_WORDS:
        words = items.agg(F.sum(F.size(F.split("text", "[^0-9A-Za-z\\x80-\\x{10FFFF}]+")))).first()[0]
        if words > MAX_BENCHMARK_WORDS:
            parts = -(-2 * words // MAX_BENCHMARK_WORDS)  # half full on average, as items differ in length
    if parts == 1:
        return [context.broadcast(read_windows(items, n))]
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return [context.broadcast(read_windows(items.where(part == k), n)) for k in range(parts)]


def read_windows(items: DataFrame, n: int) -> tuple[list[Windows], list[str]]:
    rows = sorted(items.collect())
    ids = sorted({r["item_id"] for r in rows})
    number = {x: i for i, x in enumerate(ids)}
    item = np.array([number[r["item_id"]] for r in rows], np.int64)
    words = words_of(pa.array([r["text"] for r in rows], pa.string()), ALPHANUMERIC)
    counts, runs, found = np.diff(words.first), Runs(words.hashes, words.first), []
    for size in sorted({min(int(c), n) for c in counts if c}):
        at, hashes = runs.of(size)
        kept = (counts[words.rows()[at]] == size) | (size == n)
        at, hashes, owner = at[kept], hashes[kept], item[words.rows()[at[kept]]]
        order = np.lexsort((owner, hashes))
        at, hashes, owner = at[order], hashes[order], owner[order]
        unique, first = np.unique(hashes, return_index=True)
        spelled = words.hashes[at[first][:, None] + np.arange(size)]
        found.append(Windows(size, unique, spelled, np.append(first, len(hashes)), owner))
    return found, ids


def inspect(texts: pa.Array, windows: list[Windows], ids: list[str]) -> tuple[Words, np.ndarray, list[list[str]]]:
    """The words of some texts, which of them are hit, and the items that each text matches."""
    words = words_of(texts, ALPHANUMERIC)
    rows, runs = words.rows(), Runs(words.hashes, words.first)
    change, matched = np.zeros(len(rows) + 1, np.int64), [np.zeros(0, np.int64)]
    for known in windows:
        at, where = _matches(known, runs, words.hashes)
        np.add.at(change, at, 1)
        np.add.at(change, at + known.size, -1)
        many = known.first_item[where + 1] - known.first_item[where]
        within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        owner = known.items[np.repeat(known.first_item[where], many) + within]
        matched.append(np.repeat(rows[at], many) * len(ids) + owner)
    items: list[list[str]] = [[] for _ in range(len(texts))]
    for key in sorted(set(np.concatenate(matched).tolist())):
        items[key // len(ids)].append(ids[key % len(ids)])
    return words, np.cumsum(change[:-1]) > 0, items


def inspect_all(batches: Iterable[pa.RecordBatch], parts: list[Broadcast]) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray, list[list[str]]]]:
    """Each piece of the rows with what ``inspect`` finds in all parts together."""
    if len(parts) == 1:
        for piece in pieces(batches, "text"):
            yield piece, *inspect(piece.column("text"), *parts[0].value)
        return
    left = pieces(batches, "text")
    while held := list(islice(left, HELD_PIECES)):
        hits: list[np.ndarray | bool] = [False] * len(held)
        items: list[list[set[str]]] = [[set() for _ in range(piece.num_rows)] for piece in held]
        for part in parts:
            known = part.value
            for i, piece in enumerate(held):
                _, hit, found = inspect(piece.column("text"), *known)
                hits[i] = hits[i] | hit
                for own, more in zip(items[i], found, strict=True):
                    own.update(more)
            del known
            vars(part).pop("_value", None)  # a worker would keep every part it has read
        for piece, hit, found in zip(held, hits, items, strict=True):
            yield piece, words_of(piece.column("text"), ALPHANUMERIC), hit, [sorted(x) for x in found]


def is_contaminated(n_words: np.ndarray, n_hit: np.ndarray, percent: int) -> np.ndarray:
    return (n_hit > 0) & (100 * n_hit >= percent * n_words)


def uncontaminated(documents: DataFrame, benchmark: DataFrame, n: int = WINDOW_WORDS, percent: int = 5) -> DataFrame:
    """The rows of which less than ``percent`` percent of the words are in benchmark items, unchanged."""
    ship_package(documents.sparkSession)
    parts = read_benchmark(benchmark, n)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, words, hit, _ in inspect_all(batches, parts):
            n_hit = np.bincount(words.rows()[hit], minlength=piece.num_rows)
            yield piece.filter(pa.array(~is_contaminated(np.diff(words.first), n_hit, percent)))

    return documents.mapInArrow(task, documents.schema)


def contamination(documents: DataFrame, benchmark: DataFrame, n: int = WINDOW_WORDS,
                  percent: int = 5, without_spans: bool = False) -> DataFrame:
    """How much of each document occurs in benchmark items; one row per document row.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any matching window), ``items``
    (ids of the matching items, sorted as strings), ``items_sha256`` (of those ids joined by
    commas) and ``contaminated`` (at least ``percent`` percent of the words are hit). With
    ``without_spans``, ``text`` follows: the document less its hit words. A null or empty text
    has no words and is clean. An empty benchmark leaves every document clean.
    """
    ship_package(documents.sparkSession)
    parts = read_benchmark(benchmark, n)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, words, hit, items in inspect_all(batches, parts):
            n_words, n_hit = np.diff(words.first), np.bincount(words.rows()[hit], minlength=piece.num_rows)
            out = {
                "doc_id": piece.column("doc_id"), "n_words": n_words, "n_hit": n_hit,
                "items": pa.array(items, pa.list_(pa.string())),
                "items_sha256": [hashlib.sha256(",".join(x).encode()).hexdigest() for x in items],
                "contaminated": is_contaminated(n_words, n_hit, percent),
            }
            if without_spans:
                out["text"] = pa.array(_without(piece.column("text"), words, hit), pa.string())
            yield pa.RecordBatch.from_pydict(out)

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {doc_id}, n_words bigint, n_hit bigint, items array<string>, items_sha256 string, "
              "contaminated boolean" + ", text string" * without_spans)
    return documents.select("doc_id", "text").mapInArrow(task, schema)


def _matches(known: Windows, runs: Runs, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each occurrence of a known window, and which window it is."""
    at, found = runs.of(known.size)
    where = np.minimum(np.searchsorted(known.hashes, found), len(known.hashes) - 1)
    same = known.hashes[where] == found
    at, where = at[same], where[same]
    same = (hashes[at[:, None] + np.arange(known.size)] == known.words[where]).all(axis=1)
    return at[same], where[same]


def _without(texts: pa.Array, words: Words, hit: np.ndarray) -> list[str | None]:
    """The texts without their hit words and what stands between two of them."""
    out = texts.to_pylist()
    offsets = np.concatenate([[0], np.cumsum([len((x or "").encode()) for x in out])])
    for row in set(words.rows()[hit].tolist()):
        own = slice(words.first[row], words.first[row + 1])
        flags = np.concatenate([[False], hit[own], [False]])
        begins = np.flatnonzero(flags[1:-1] & ~flags[:-2])
        ends = np.flatnonzero(flags[1:-1] & ~flags[2:])
        parts, at = [], offsets[row]
        for b, e in zip(words.start[own][begins], words.end[own][ends], strict=True):
            parts.append(words.data[at:b].tobytes())
            at = e
        parts.append(words.data[at:offsets[row + 1]].tobytes())
        out[row] = b"".join(parts).decode("utf-8", "replace")
    return out
