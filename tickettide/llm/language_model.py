"""Text scores by a bigram language model kept in a log-frequency Bloom filter.

The filter holds every n-gram with its quantised count: an n-gram of level q was added as (n-gram,
1) to (n-gram, q). Probing those pairs until one is missing gives its level back, and with it
roughly its count. Each token's probability mixes its share after the token before with its share
of the corpus.

The filter grows with the corpus, so no task holds all of it. It is split by ranges of hashes, into
the more parts the more text there is, and each part is as large as its n-grams need. Documents send the n-grams of a chunk of text to the
parts, and the levels found meet the chunk again.

An add-half unigram score over exact counts is given beside it. Those counts don't fit into a
bounded broadcast, so only the most frequent words go to every task; all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickettide.llm.tables import stored
from tickettide.llm.words import BASE, PIECE_ROWS, SPACED, mix, pieces, text_bytes, words_of
from tickettide.session import ship_package

#: The first bits of a hash choose the part of the filter; there are 2^8 parts at least.
PART_BITS = 8
#: Training text for each part, on average.
PART_BYTES = 8 << 20
PROBES = 3
BITS_PER_ENTRY = 10
#: First count of each level: 1, 2, 3, 4, 6, 8, 12, 18, ...
LEVEL_STARTS = np.unique(np.ceil(1.5 ** np.arange(100)).clip(max=2.0**62)).astype(np.int64)
BIGRAM_SHARE = 0.6
#: Words whose exact counts every task holds, with 16 bytes each.
FREQUENT_WORDS = 1 << 20
END = np.uint64(5)
BUFFERED_TOKENS = 1_000_000
#: Text whose n-grams are looked up together.
CHUNK_BYTES = 4 << 20
#: A task that reads or writes chunks holds this many at once.
CHUNKS_AT_ONCE = 4
COUNTS = "size int, part int, keys array<bigint>, counts array<bigint>"


def sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and hash of every token, and its hash together with the token before.

    Each row closes with an end mark, which also stands before its first word.
    """
    words = words_of(texts, SPACED)
    tokens = np.insert(words.hashes, words.first[1:], END)
    rows = np.repeat(np.arange(len(texts)), np.diff(words.first) + 1)
    return rows, tokens, mix(np.roll(tokens, 1) * np.uint64(BASE) + tokens)


def part_bits(training: DataFrame) -> int:
    """So many that a part stays small however much training text there is, and more parts than shuffle partitions."""
    size = training.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(training.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(PART_BITS, partitions.bit_length(), (size // PART_BYTES).bit_length())


def part_ends(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each part begins in ascending hashes, and where the last one ends."""
    starts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.append(np.searchsorted(keys, starts), len(keys))


def _lists(sizes: int, parts: np.ndarray, ends: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    offsets = pa.array(ends.astype(np.int32))
    return pa.RecordBatch.from_pydict({
        "size": np.full(len(parts), sizes, np.int32), "part": parts.astype(np.int32),
        "keys": pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64))),
        "counts": pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int64)))})


def count_ngrams(documents: DataFrame, bits: int) -> DataFrame:
    """The model: ``size``, ``part``, ``keys`` and ``counts`` of words, and the ``filter`` of words and bigrams.

    Tasks send sorted arrays rather than single n-grams. Counts are exact. Those of bigrams go
    into the filter only.
    """
    def packed(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for size, found in enumerate(zip(*held, strict=True), 1):
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            ends = part_ends(keys, bits)
            parts = np.flatnonzero(np.diff(ends))
            yield _lists(size, parts, np.append(ends[parts], ends[-1]), keys, counts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for piece in pieces(batches, "text"):
            held.append(sequences(piece.column("text"))[1:])
            if sum(len(x[0]) for x in held) > BUFFERED_TOKENS:
                yield from packed(held)
                held = []
        yield from packed(held)

    def add(table: pa.Table) -> pa.Table:
        keys, counts = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("keys", "counts"))
        keys, where = np.unique(keys.view(np.uint64), return_inverse=True)
        size, part = table.column("size")[0].as_py(), table.column("part")[0].as_py()
        counts = np.bincount(where, counts).astype(np.int64)
        bits = build_filter(keys, levels(counts))
        if size > 1:
            keys, counts = keys[:0], counts[:0]
        out = pa.Table.from_batches([_lists(size, np.array([part]), np.array([0, len(keys)]), keys, counts)])
        return out.append_column("filter", pa.array([bits.tobytes()], pa.binary()))

    return (documents.select("text").mapInArrow(count, COUNTS).groupBy("size", "part")
            .applyInArrow(add, COUNTS + ", filter binary"))


def levels(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(LEVEL_STARTS, counts, side="right")


def typical_counts(level: np.ndarray) -> np.ndarray:
    """The geometric mean of the least and greatest count of each level; 0 for level 0."""
    middle = np.sqrt(LEVEL_STARTS[:-1].astype(float) * (LEVEL_STARTS[1:] - 1))
    return np.concatenate([[0.0], middle])[level]


def level_sizes(counted: DataFrame) -> dict[int, int]:
    """How many words there are of each level."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in batch.column("counts"):
                level, many = np.unique(levels(counts.values.to_numpy()), return_counts=True)
                yield pa.RecordBatch.from_pydict({"level": level, "n": many})

    rows = counted.where("size = 1").select("counts").mapInArrow(tally, "level bigint, n bigint")
    return {r["level"]: r["n"] for r in rows.groupBy("level").agg(F.sum("n").alias("n")).collect()}


def bit_of(keys: np.ndarray, level: int, probe: int, size: int) -> np.ndarray:
    return mix(keys + np.uint64((level * PROBES + probe + 1) * BASE % 2**64)) % np.uint64(size)


def build_filter(keys: np.ndarray, level: np.ndarray) -> np.ndarray:
    """The filter of some n-grams as bytes, with as many bits as their levels need."""
    bits = np.zeros(8 * -(-int(level.sum()) * BITS_PER_ENTRY // 8), bool)
    for step in range(1, int(level.max()) + 1):
        keys, level = keys[level >= step], level[level >= step]
        for probe in range(PROBES):
            bits[bit_of(keys, step, probe, len(bits))] = True
    return np.packbits(bits, bitorder="little")


def level_of(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Levels by repeated membership probes, each until its first miss; 0 for an unknown n-gram."""
    found, alive = np.zeros(len(keys), np.uint8), np.arange(len(keys))
    for level in range(1, len(LEVEL_STARTS)):
        for probe in range(PROBES):
            at = bit_of(keys[alive], level, probe, 8 * len(bits))
            alive = alive[bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1]
        found[alive] = level
        if not len(alive):
            break
    return found


def chunks_of(documents: DataFrame) -> DataFrame:
    """The rows in chunks of about ``CHUNK_BYTES``: ``chunk`` (number of its first row), ``ids`` and ``texts``."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held, size, count = TaskContext.get().partitionId() << 36, [], 0, 0

        def row() -> pa.RecordBatch:
            lists = (pa.concat_arrays([x.column(c) for x in held]) for c in ("doc_id", "text"))
            return pa.RecordBatch.from_arrays(
                [pa.array([chunk]), *(pa.ListArray.from_arrays(pa.array([0, count], pa.int32()), x) for x in lists)], ["chunk", "ids", "texts"])

        for piece in pieces(batches, "text"):
            held.append(piece)
            offsets = text_bytes(piece.column("text"))[1]
            size, count = size + int(offsets[-1] - offsets[0]), count + piece.num_rows
            if size >= CHUNK_BYTES or count >= PIECE_ROWS:
                yield row()
                chunk, held, size, count = chunk + count, [], 0, 0
        if held:
            yield row()

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(task, f"chunk bigint, ids array<{doc_id}>, texts array<string>")


def chunk_sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``sequences`` of a whole chunk, worked out piece by piece."""
    found, at = [], 0
    for piece in pieces([pa.RecordBatch.from_arrays([texts], ["text"])], "text"):
        rows, tokens, pairs = sequences(piece.column("text"))
        found.append((rows + at, tokens, pairs))
        at += piece.num_rows
    rows, tokens, pairs = (np.concatenate(x) for x in zip(*found, strict=True))
    return rows, tokens, pairs


def find_levels(chunks: DataFrame, model: DataFrame, bits: int) -> DataFrame:
    """For each chunk, size and part the levels of the chunk's distinct n-grams, by ascending hash."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, texts in zip(batch.column("chunk").to_pylist(), batch.column("texts"), strict=True):
                for size, found in enumerate(chunk_sequences(texts.values)[1:], 1):
                    keys = np.unique(found)
                    ends = part_ends(keys, bits)
                    parts = np.flatnonzero(np.diff(ends))
                    offsets = np.append(ends[parts], ends[-1]).astype(np.int32) * np.int32(8)
                    yield pa.RecordBatch.from_pydict({
                        "chunk": np.full(len(parts), chunk), "size": np.full(len(parts), size, np.int32), "part": parts.astype(np.int32),
                        "keys": pa.Array.from_buffers(pa.binary(), len(parts), [None, pa.py_buffer(offsets), pa.py_buffer(keys)])})

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        keys = asked.column("keys").to_pylist()
        ends = np.cumsum([0, *(len(x) // 8 for x in keys)]).astype(np.int32)
        keys, level = np.frombuffer(b"".join(keys), np.uint64), np.zeros(ends[-1], np.uint8)
        if known.num_rows:
            level = level_of(np.frombuffer(known.column("filter")[0].as_py(), np.uint8), keys)
        found = pa.Array.from_buffers(pa.binary(), asked.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(level)])
        return asked.select(["chunk", "size", "part"]).append_column("levels", found)

    asked = chunks.select("chunk", "texts").mapInArrow(ask, "chunk bigint, size int, part int, keys binary")
    return (asked.groupBy("size", "part").cogroup(model.select("size", "part", "filter").groupBy("size", "part"))
            .applyInArrow(answer, "chunk bigint, size int, part int, levels binary"))


def frequent_words(counted: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes (ascending) and exact counts of at most ``FREQUENT_WORDS`` words, and their least count."""
    sizes, level = level_sizes(counted), 1
    while sum(n for at, n in sizes.items() if at >= level) > FREQUENT_WORDS:
        level += 1
    least = int(LEVEL_STARTS[level - 1])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch.column("keys"), batch.column("counts"), strict=True):
                keys, counts = keys.values.to_numpy(), counts.values.to_numpy()
                yield pa.RecordBatch.from_pydict({"keys": [keys[counts >= least].tobytes()], "counts": [counts[counts >= least].tobytes()]})

    rows = counted.where("size = 1").select("keys", "counts").mapInArrow(pack, "keys binary, counts binary").collect()
    keys = np.frombuffer(b"".join(r["keys"] for r in rows), np.uint64)
    counts = np.frombuffer(b"".join(r["counts"] for r in rows), np.int64)
    order = np.argsort(keys)
    return keys[order], counts[order], least


def score(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of every document row, learned from the texts of ``training``.

    Returns ``doc_id``, ``n_tokens`` (words and one end mark), ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` (add-half unigram model over exact counts) and
    ``score`` (bigram model). A null or empty text is one end mark. Without training texts every
    token is unknown, and equally likely. Repeated rows stay.
    """
    spark = documents.sparkSession
    ship_package(spark)
    bits = part_bits(training)
    counted = stored(count_ngrams(training, bits), "ngram-counts", release=True)
    total, distinct = counted.where("size = 1").agg(
        F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)), F.sum(F.size("keys"))).first()
    total, distinct = total or 0, distinct or 0
    keys, counts, least = frequent_words(counted)
    frequent = spark.sparkContext.broadcast((keys, counts))
    whole = total + 0.5 * (distinct + 1)
    chunks = stored(chunks_of(documents), "text-chunks", options={"parquet.block.row.count.limit": CHUNKS_AT_ONCE})
    found = stored(find_levels(chunks, counted, bits), "ngram-levels", release=True)

    def rate(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        keys, counts = frequent.value
        ids, texts = (chunk.column(c).combine_chunks().flatten() for c in ("ids", "texts"))
        size = len(texts)
        rows, tokens, pairs = chunk_sequences(texts)
        token, at = np.unique(tokens, return_inverse=True)
        pair_at = np.unique(pairs, return_inverse=True)[1]
        answers = answers.sort_by([("size", "ascending"), ("part", "ascending")])
        level = np.frombuffer(b"".join(answers.column("levels").to_pylist()), np.uint8)
        count = typical_counts(level[:len(token)])
        before = np.roll(count[at], 1)
        follows = np.minimum(typical_counts(level[len(token):])[pair_at] / np.maximum(before, 1), 1)
        share = np.where(before > 0, BIGRAM_SHARE, 0)
        likely = share * follows + (1 - share) * ((count + 0.5) / whole)[at]

        place = np.minimum(np.searchsorted(keys, token), max(len(keys) - 1, 0))
        exact = np.where(keys[place] == token, counts[place], 0) if len(keys) else np.zeros(len(token), np.int64)
        rare = np.flatnonzero(exact[at] == 0)
        offsets = np.searchsorted(rare, np.searchsorted(rows, np.arange(size + 1))).astype(np.int32)
        return pa.table({
            "row": chunk.column("chunk")[0].as_py() + np.arange(size), "doc_id": ids, "n_tokens": np.bincount(rows, minlength=size),
            "n_known": np.bincount(rows[exact[at] > 0], minlength=size),
            "base_score": np.bincount(rows, np.log10((exact + 0.5) / whole)[at], minlength=size),
            "score": np.bincount(rows, np.log10(likely), minlength=size),
            "rare": pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens[rare].view(np.int64)))})

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    first = stored(chunks.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(
        rate, f"row bigint, doc_id {doc_id}, n_tokens bigint, n_known bigint, base_score double, score double, "
              "rare array<bigint>"), "text-scores", release=True)
    # Words outside the frequent ones counted as unknown so far; those that training has are put right.
    others = (counted.where("size = 1").select(F.explode(F.arrays_zip("keys", "counts")).alias("w"))
              .select(F.col("w.keys").alias("token"), F.col("w.counts").alias("count")).where(F.col("count") < least))
    more = (first.select("row", F.explode("rare").alias("token")).join(others, "token").groupBy("row")
            .agg(F.count("*").alias("more"), F.sum(F.log10((F.col("count") + 0.5) / 0.5)).alias("gain")))
    return first.join(more, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("gain", F.lit(0.0))).alias("base_score"), "score")
