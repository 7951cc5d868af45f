"""Alignment of two tokenizers over the same texts, and how usual each pair of their tokens is.

Both tokenizers cut the bytes of a text into tokens. Tokens that overlap belong together: each
points to the overlapping token that reaches farthest right, and doubling those pointers leads
every token to the last one of its group. Groups end where tokens of both tokenizers end.

Neither tokenizer joins characters across the space before a word, so each distinct word of a
piece of text is encoded and aligned once, however often it occurs. In how many documents a pair
of tokens meets is counted over the whole corpus. The most frequent pairs go to every task, a
bounded table; the rest is joined.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickettide.llm.tables import stored
from tickettide.llm.words import BASE, BASE_INVERSE, mix, pieces, powers, text_bytes
from tickettide.session import ship_package

#: Pairs whose document counts every task holds, with 17 bytes each.
FREQUENT_PAIRS = 1 << 20
#: Token pairs worked out at a time, so that a long group takes no more memory than a short one.
PAIRS_AT_ONCE = 1 << 21
#: Words that are encoded as one text, to save calls.
WORDS_TOGETHER = 512
SPACE = ord(" ")
COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]


class ByteTokens:
    """A byte-level tokenizer file. ``tokens`` are the bytes of each id."""

    def __init__(self, file: bytes):
        from tokenizers import Tokenizer

        text = file.decode()
        self.encoder = Tokenizer.from_str(text)
        self.encoder.encode_special_tokens = True
        # Printable bytes stand for themselves; the others follow from code point 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        entries = {at: entry for entry, at in json.loads(text)["model"]["vocab"].items()}
        self.tokens = [bytes(map(byte_of.get, entries.get(at, ""))) for at in range(max(entries) + 1)]
        self.lengths = np.array([len(token) for token in self.tokens])

    def encode(self, words: list[str]) -> list[list[int]]:
        return [found.ids for found in self.encoder.encode_batch_fast(words, add_special_tokens=False)]


class PieceTokens:
    """A sentence-piece model file. It puts a space before each text by itself."""

    def __init__(self, file: bytes):
        from sentencepiece import SentencePieceProcessor

        self.encoder = SentencePieceProcessor(model_proto=file)
        ids = range(len(self.encoder))
        self.tokens = [bytes([int(piece[1:-1], 16)]) if self.encoder.is_byte(at) else piece.replace("▁", " ").encode()
                       for at, piece in zip(ids, map(self.encoder.id_to_piece, ids), strict=True)]
        self.lengths = np.array([len(token) for token in self.tokens])

    def encode(self, words: list[str]) -> list[list[int]]:
        return self.encoder.encode([word[1:] for word in words], num_threads=1)


def last_overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For each token of A, then of B, the last token of its group, always one of A.

    ``ends_a`` and ``ends_b`` say where the tokens end; both reach the same last byte.
    """
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    here = np.arange(len(ends_a))
    points = np.concatenate([np.where(ends_b[over_a] > ends_a, len(ends_a) + over_a, here), over_b])
    while not np.array_equal(points, farther := points[points]):
        points = farther
    return points


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one run after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key, ascending, and the sum of its times."""
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(times, first) if len(first) else times


class Aligned(NamedTuple):
    """The alignment of some words; ``links`` holds word and token pair in one number."""

    exact: np.ndarray
    counts: np.ndarray
    groups: list[bytes]
    links: np.ndarray
    times: np.ndarray


@lru_cache(maxsize=1)
def decimals(size: int) -> np.ndarray:
    """The digits of each number below ``size``, filled up with zero bytes."""
    width = len(str(size))
    return np.arange(size).astype(f"S{width}").view(np.uint8).reshape(size, width)


def encode_words(side: ByteTokens | PieceTokens, words: list[bytes], together: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all words in order, the word of each, and which words their ids give back.

    The first ``together`` words may be joined without a change of their tokens.
    """
    starts = [*range(0, together, WORDS_TOGETHER), *range(together, len(words))]
    texts = [b"".join(words[i:j]) for i, j in zip(starts, [*starts[1:], len(words)], strict=True)]
    lists = side.encode([text.decode("utf-8", "replace") for text in texts])
    right = [b"".join(map(side.tokens.__getitem__, ids)) == text for ids, text in zip(lists, texts, strict=True)]
    if together and not all(right[:-(-together // WORDS_TOGETHER)]):
        return encode_words(side, words, 0)
    lists = [ids if kept else [] for ids, kept in zip(lists, right, strict=True)]
    ids = np.fromiter(chain.from_iterable(lists), np.int64, sum(map(len, lists)))
    exact = np.repeat(np.array(right, bool), np.diff([*starts, len(words)]))
    of, ends = np.flatnonzero(exact), np.cumsum(np.fromiter(map(len, words), np.int64, len(words))[exact])
    return ids, of[np.searchsorted(ends, np.cumsum(side.lengths[ids]))], exact


def align_words(a: ByteTokens, b: PieceTokens, words: list[bytes], together: int = 0) -> Aligned:
    """Encode and align words that each start with a space."""
    sides = [encode_words(side, words, together) for side in (a, b)]
    exact = sides[0][2] & sides[1][2]
    sides = [(ids[exact[word]], word[exact[word]]) for ids, word, _ in sides]
    sides = [(ids, word, np.cumsum(side.lengths[ids])) for (ids, word), side in zip(sides, (a, b), strict=True)]
    (ids_a, word_a, ends_a), (ids_b, word_b, ends_b) = sides
    last = last_overlaps(ends_a, ends_b)
    terminal, group = np.unique(last, return_inverse=True)
    group_a, group_b = group[:len(ids_a)], group[len(ids_a):]
    in_a, in_b = (np.bincount(x, minlength=len(terminal)) for x in (group_a, group_b))
    size = len(words)
    counts = np.stack([np.bincount(word_a, minlength=size), np.bincount(word_b, minlength=size),
                       np.bincount(word_a[terminal], minlength=size),
                       np.bincount(word_a[terminal], in_a * in_b, minlength=size).astype(np.int64)])

    order = np.argsort(np.concatenate([group_a * 2, group_b * 2 + 1]), kind="stable")
    side = order >= len(ids_a)
    follows = np.append(group[order][1:] == group[order][:-1], False)[:len(order)]
    marks = np.where(~follows, ord(";"), np.where(np.append(side[1:], False)[:len(order)] == side, ord(","), ord("|")))
    digits = decimals(max(len(a.tokens), len(b.tokens)))[np.concatenate([ids_a, ids_b])[order]]
    digits = np.column_stack([digits, marks.astype(np.uint8)])
    written = digits[digits != 0].tobytes()
    lengths = np.bincount(np.concatenate([word_a, word_b])[order], (digits != 0).sum(1), minlength=size).astype(np.int64)
    at = np.concatenate([[0], np.cumsum(lengths)]).tolist()

    before_b, partners = np.cumsum(in_b) - in_b, in_b[group_a]
    parts, steps = [], np.cumsum(partners) // PAIRS_AT_ONCE
    for some in np.split(np.arange(len(ids_a)), np.flatnonzero(np.diff(steps)) + 1):
        others = ids_b[runs(before_b[group_a[some]], partners[some])]
        pair = np.repeat(word_a[some] * (len(a.tokens) * len(b.tokens)) + ids_a[some] * len(b.tokens), partners[some]) + others
        parts.append(summed(pair, np.ones(len(pair), np.int64)))
    links, times = summed(*(np.concatenate(x) for x in zip(*parts, strict=True)))
    return Aligned(exact, counts, [written[i:j] for i, j in zip(at[:-1], at[1:], strict=True)], links, times)


def distinct_words(column: pa.Array) -> tuple[list[bytes], int, np.ndarray, np.ndarray]:
    """Each distinct word with the space before it, and the row and word of every occurrence.

    The second result says how many of the words, from the first on, may stand in any order
    without a change of their tokens.

    A text is read with a space in front. It is cut before a space that ends one word and begins
    the next; wherever that is unsure, as between other white space, the parts stay one word.
    """
    data, offsets = text_bytes(column)
    data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    data = np.insert(data, offsets[:-1], SPACE)
    first = offsets[:-1] + np.arange(len(column))
    before, after = np.append(np.uint8(SPACE), data[:-1]), np.append(data[1:], np.uint8(SPACE))
    plain_before, plain_after = ((x > SPACE) & (x < 127) for x in (before, after))
    cut = (data == SPACE) & (before != SPACE) & (plain_after | (after > 127) & plain_before)
    cut[first] = True
    start = np.flatnonzero(cut)
    end = np.append(start[1:], len(data))
    bits = max(20, int(len(data) + 1).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data.astype(np.uint64) * powers(BASE, bits)[:len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * powers(BASE_INVERSE, bits)[start] + (end - start).astype(np.uint64))
    _, chosen, where = np.unique(hashes, return_index=True, return_inverse=True)
    alone = ~plain_after[start[chosen]] | (data[end[chosen] - 1] == SPACE)
    order = np.argsort(alone, kind="stable")
    chosen, where = chosen[order], np.argsort(order)[where]
    whole = data.tobytes()
    words = [whole[i:j] for i, j in zip(start[chosen].tolist(), end[chosen].tolist(), strict=True)]
    return words, int(np.sum(~alone)), np.searchsorted(first, start, side="right") - 1, where


def align_texts(a: ByteTokens, b: PieceTokens, column: pa.Array, with_groups: bool = False) -> dict:
    """The result columns of each text, with its distinct token pairs and how often each is linked."""
    size, width = len(column), len(a.tokens) * len(b.tokens)
    words, together, rows, where = distinct_words(column)
    found = align_words(a, b, words, together)
    empty = np.diff(text_bytes(column)[1]) == 0
    kept = ~empty
    kept[rows[~found.exact[where]]] = False
    rows, where = rows[kept[rows]], where[kept[rows]]
    counts = [np.bincount(rows, x[where], minlength=size).astype(np.int64) for x in found.counts]
    ends = np.searchsorted(rows, np.arange(1, size + 1)).tolist()
    order = where.tolist()
    groups = [b"".join([found.groups[k] for k in order[i:j]])[:-1] for i, j in zip([0, *ends[:-1]], ends, strict=True)]

    used, repeats = summed(rows * len(words) + where, np.ones(len(rows), np.int64))
    row, word = np.divmod(used, max(len(words), 1))
    first = np.searchsorted(found.links, np.arange(len(words) + 1) * width)
    sizes = np.diff(first)[word]
    at = runs(first[word], sizes)
    pairs, times = summed(np.repeat(row * width, sizes) + found.links[at] % width, np.repeat(repeats, sizes) * found.times[at])
    offsets = pa.array(np.searchsorted(pairs, np.arange(size + 1) * width).astype(np.int32))
    return dict(zip(COLUMNS, counts, strict=True)) | {
        "groups_sha256": [hashlib.sha256(x).hexdigest() if x else "" for x in groups],
        "groups": [x.decode() if with_groups else None for x in groups],
        "pairs": pa.ListArray.from_arrays(offsets, pa.array(pairs % width)),
        "times": pa.ListArray.from_arrays(offsets, pa.array(times))}


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of these documents each pair is linked."""
    def counted() -> pa.RecordBatch:
        keys, times = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_pydict({"pair": keys, "documents": times})

    held: list[np.ndarray] = []
    for batch in batches:
        held.append(batch.column("pairs").flatten().to_numpy())
        if sum(map(len, held)) > PAIRS_AT_ONCE:
            yield counted()
            held = []
    if held:
        yield counted()


def frequent_pairs(counted: DataFrame) -> tuple[int, list[np.ndarray]]:
    """The least count of a frequent pair, and the pairs, counts and best marks of at most ``FREQUENT_PAIRS``."""
    sizes = (counted.groupBy(F.floor(F.log2("documents") * 8).cast("int").alias("level"))
             .agg(F.count("*").alias("pairs"), F.min("documents").alias("least")).orderBy(F.desc("level")).collect())
    held, least = 0, 2**63 - 1
    for level in sizes:
        held += level["pairs"]
        if held > FREQUENT_PAIRS:
            break
        least = level["least"]
    table = counted.where(F.col("documents") >= least).select("pair", "documents", "best").toArrow().sort_by("pair")
    return least, [table.column(c).to_numpy() for c in table.column_names]


def align(documents: DataFrame, first: bytes, second: bytes, with_groups: bool = False) -> DataFrame:
    """Align the tokens of two tokenizers over every text.

    ``first`` is the content of a byte-level tokenizer file (A), ``second`` that of a
    sentence-piece model (B). Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of
    groups ``n_groups``, and of linked pairs of an A and a B token of one group ``n_links``.
    ``count_sum`` adds up over these links in how many documents their two ids are linked;
    ``n_best`` counts the links whose ids are linked in more documents than that A id with any
    other, ties included. ``groups_sha256`` is the SHA-256 of ``a1,a2|b1;a3|b2,b3``: the ids of each group, A
    before B. With ``with_groups`` that text is a column of its own, ``groups``.

    Null and empty texts, and those that a tokenizer can't give back byte for byte, have no
    tokens: zeros and an empty text. Repeated rows are documents of their own.
    """
    spark = documents.sparkSession
    ship_package(spark)
    files = spark.sparkContext.broadcast((first, second))
    width = len(PieceTokens(second).tokens)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The encoder's own threads would compete with Spark's tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        a, b = ByteTokens(files.value[0]), PieceTokens(files.value[1])
        for piece in pieces(batches, "text"):
            found = align_texts(a, b, piece.column("text"), with_groups)
            yield pa.RecordBatch.from_pydict({"doc_id": piece.column("doc_id")} | found, pa.schema([
                ("doc_id", piece.schema.field("doc_id").type), *((c, pa.int64()) for c in COLUMNS), ("groups_sha256", pa.string()),
                ("groups", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))]))

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {doc_id}, {', '.join(f'{c} bigint' for c in COLUMNS)}, groups_sha256 string, groups string"
    encoded = stored(documents.select("doc_id", "text")
                     .mapInArrow(encode, result + ", pairs array<bigint>, times array<bigint>")
                     .withColumn("row", F.monotonically_increasing_id()), "token-alignments")
    counted = encoded.select("pairs").mapInArrow(count_pairs, "pair bigint, documents bigint").groupBy("pair").agg(
        F.sum("documents").alias("documents"))
    counted = stored(counted, "token-pairs")
    token = F.expr(f"pair div {width}").alias("a")
    most = counted.groupBy(token).agg(F.max("documents").alias("most"))
    # One row for each id of the first tokenizer at most.
    counted = (counted.withColumn("a", token).join(F.broadcast(most), "a")
               .select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")))
    return _judge(spark, encoded, counted, result, with_groups)


def _judge(spark: SparkSession, encoded: DataFrame, counted: DataFrame, result: str, with_groups: bool) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to the alignments."""
    least, table = frequent_pairs(counted)
    frequent = spark.sparkContext.broadcast(table)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, documents, best = frequent.value
        for batch in batches:
            pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            first = np.concatenate([[0], np.cumsum(batch.column("pairs").value_lengths().to_numpy())])
            at = np.minimum(np.searchsorted(keys, pairs), max(len(keys) - 1, 0))
            known = keys[at] == pairs if len(keys) else np.zeros(len(pairs), bool)
            out = {c: batch.column(c) for c in batch.schema.names if c not in ("pairs", "times")}
            for name, value in (("n_best", best), ("count_sum", documents)):
                gain = np.zeros(len(pairs) + 1, np.int64)
                gain[1:][known] = times[known] * value[at[known]]
                out[name] = np.diff(np.cumsum(gain)[first])
            others = np.flatnonzero(~known)
            offsets = pa.array(np.searchsorted(others, first).astype(np.int32))
            for name, value in (("pairs", pairs), ("times", times)):
                out[name] = pa.ListArray.from_arrays(offsets, pa.array(value[others]))
            yield pa.RecordBatch.from_pydict(out)

    rated = stored(encoded.select(*_names(result), "row", "pairs", "times").mapInArrow(
        rate, result + ", row bigint, n_best bigint, count_sum bigint, pairs array<bigint>, times array<bigint>"), "rated-alignments")
    more = (rated.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
            .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
            .join(counted.where(F.col("documents") < least), "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                 F.sum(F.col("times") * F.col("documents")).alias("more_sum")))
    return rated.join(more, "row", "left").select(
        "doc_id", *COLUMNS, (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups_sha256",
        *["groups"] * with_groups)


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]
