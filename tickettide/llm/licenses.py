"""Licence statements in documents, by an exact set-similarity join with known notices.

A text's words form overlapping blocks, each long enough to hold a notice whole. A notice is found
where a block contains a given share of its distinct words. Words have one global order, rare
before frequent, so a block can only hold a notice if it has one of the few rarest words of it
(prefix), enough known words at all (length), and enough of them behind the first one that both
share (position). Only what passes these filters is compared.

Phrases are notices of which every word has to be there; where they are, the words must also stand
one after another.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickettide.llm.words import ALPHANUMERIC, pieces, words_of
from tickettide.session import ship_package

#: Steps between blocks are powers of two from here on; a block is two steps long.
LEAST_STEP = 8


class Notice(NamedTuple):
    """``percent`` of the distinct words have to be in a block; a ``phrase`` must stand there word by word."""

    label: str
    text: str
    percent: int = 100
    phrase: bool = False


PHRASES = [
    Notice("mit", "under the mit license", phrase=True),
    Notice("apache-2", "apache license version 2", phrase=True),
    Notice("cc-by-nc", "cc by nc", phrase=True),
]

#: Statements that name a licence, and grants that go without its name.
NOTICES = [
    Notice("mit", "under mit license"),
    Notice("apache-2", "under apache license 2"),
    Notice("gpl", "under gnu general public license"),
    Notice("lgpl", "under gnu lesser general public license"),
    Notice("agpl", "under gnu affero general public license"),
    Notice("mpl-2", "under mozilla public license 2"),
    Notice("bsd", "under bsd license"),
    Notice("cc-by", "licensed under cc by"),
    Notice("cc-by-sa", "licensed under cc by sa"),
    Notice("cc-by-nd", "licensed under cc by nd"),
    Notice("cc-by-nc", "licensed under cc by nc"),
    Notice("cc-by-nc-sa", "licensed under cc by nc sa"),
    Notice("cc-by-nc-nd", "licensed under cc by nc nd"),
    Notice("cc-by", "under creative commons attribution license"),
    Notice("cc-by-sa", "under creative commons attribution sharealike license"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files, to deal in the Software without restriction, including without limitation "
           "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software", 80),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies", 80),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met: Redistributions of source code must retain the above copyright notice, "
           "this list of conditions and the following disclaimer", 80),
]


class Known(NamedTuple):
    """Notices of one block length; words go by their place in the global order."""

    step: int
    notices: list[int]
    #: Whether a notice (row) has a word (column), and how many words it has.
    has: np.ndarray
    sizes: np.ndarray
    #: Words that must be shared, and how many of the rarest include a shared one.
    least: np.ndarray
    prefix: np.ndarray
    #: Other notices with all the words of a notice and more.
    wider: np.ndarray


def word_hashes(notices: Sequence[Notice]) -> list[np.ndarray]:
    words = words_of(pa.array([x.text for x in notices], pa.string()), ALPHANUMERIC)
    return np.split(words.hashes, words.first[1:-1])


def known_notices(notices: Sequence[Notice], order: np.ndarray) -> list[Known]:
    """The notices by block length. ``order`` holds the hashes of all their words, rare before frequent."""
    place = {int(word): at for at, word in enumerate(order)}
    words = word_hashes(notices)
    steps = [max(LEAST_STEP, 1 << (len(x) - 1).bit_length()) for x in words]
    out = []
    for step in sorted(set(steps)):
        mine = [k for k, x in enumerate(steps) if x == step]
        has = np.zeros((len(mine), len(order)), bool)
        for row, k in enumerate(mine):
            has[row, [place[int(w)] for w in words[k]]] = True
        sizes = has.sum(1)
        least = -(-np.array([notices[k].percent for k in mine]) * sizes // 100)
        named = np.array([not notices[k].phrase for k in mine])
        within = (has[:, None] <= has[None]).all(2) & (sizes[:, None] < sizes) & named[:, None] & named
        out.append(Known(step, mine, has, sizes, least, sizes - least + 1, within))
    return out


def find_blocks(known: Known, rows: np.ndarray, offsets: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, block, notice and share of every notice that a block contains.

    ``places`` are the known words of some texts in the global order, ``offsets`` their positions
    in their row. Block b of a row holds the words from b to b + 2 steps.
    """
    at, width = offsets // known.step, known.has.shape[1]
    size = int(at.max(initial=0)) + 2
    keys = np.concatenate([rows * size + at, (rows * size + at - 1)[at > 0]]) * width + np.concatenate([places, places[at > 0]])
    block, word = np.divmod(np.unique(keys), width)
    first = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]])[:len(block)])
    ends = np.append(first[1:], len(block))
    of = np.repeat(np.arange(len(first)), ends - first)
    left = ends[of] - np.arange(len(block))
    found = []
    for k, has in enumerate(known.has):
        rank = np.cumsum(has) - 1
        shared = np.flatnonzero(has[word] & (rank[word] < known.prefix[k]) & (ends - first >= known.least[k])[of])
        # The first shared word of a block decides; after it, both sides must still hold enough.
        shared = shared[np.unique(of[shared], return_index=True)[1]]
        shared = shared[np.minimum(left[shared], known.sizes[k] - rank[word[shared]]) >= known.least[k]]
        if not len(shared):
            continue
        blocks = of[shared]
        common = np.concatenate([[0], np.cumsum(has[word])])
        common = common[ends[blocks]] - common[first[blocks]]
        kept = common >= known.least[k]
        found.append((blocks[kept], np.full(kept.sum(), k), common[kept] / known.sizes[k]))
    if not found:
        return (np.zeros(0, np.int64),) * 4
    blocks, notice, share = (np.concatenate(x) for x in zip(*found, strict=True))
    held = np.zeros((len(first), len(known.has)), bool)
    held[blocks, notice] = True
    only = ~(held[blocks] & known.wider[notice]).any(1)
    row, number = np.divmod(block[first[blocks[only]]], size)
    return row, number, notice[only], share[only]


def rarest_first(documents: DataFrame, notices: Sequence[Notice]) -> np.ndarray:
    """Hashes of all words of ``notices``, by how often they occur in all ``documents``."""
    words = np.unique(np.concatenate(word_hashes(notices)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for piece in pieces(batches, "text"):
            hashes = words_of(piece.column("text"), ALPHANUMERIC).hashes
            at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
            total += np.bincount(at[words[at] == hashes], minlength=len(words))
        yield pa.RecordBatch.from_pydict({"word": np.arange(len(words)), "n": total})

    # One row for each word of the notices, however many documents there are.
    rows = documents.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(len(words), np.int64)
    for row in rows:
        total[row["word"]] = row["n"]
    return words[np.argsort(total, kind="stable")]


FOUND = ("n_words bigint, phrases array<struct<label:string,first:bigint>>, "
         "notices array<struct<label:string,first:bigint,last:bigint,share:double>>")


def find_notices(documents: DataFrame, notices: Sequence[Notice] = (*PHRASES, *NOTICES)) -> DataFrame:
    """``doc_id``, ``n_words`` and the licence notices of every document row.

    ``phrases`` lists every place of every phrase, by the position of its first word (from 0).
    ``notices`` lists the blocks that contain another notice: its label, the block's first and last
    word, and the share of the notice's words in it. Of notices that one block contains, those
    whose words are all part of a longer one don't count.

    Words are runs of ASCII letters, digits and everything beyond ASCII, with A-Z lower-cased. A
    null or empty text has none. Repeated rows stay.
    """
    ship_package(documents.sparkSession)
    order = rarest_first(documents, notices)
    groups, hashes = known_notices(notices, order), word_hashes(notices)
    by_hash = np.argsort(order)
    ascending = order[by_hash]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            words = words_of(piece.column("text"), ALPHANUMERIC)
            at = np.minimum(np.searchsorted(ascending, words.hashes), len(order) - 1)
            known = np.flatnonzero(ascending[at] == words.hashes)
            rows = np.searchsorted(words.first, known, side="right") - 1
            offsets, count = known - words.first[rows], np.diff(words.first)
            phrases: list[set] = [set() for _ in range(piece.num_rows)]
            blocks: list[list] = [[] for _ in range(piece.num_rows)]
            for group in groups:
                for row, block, k, share in zip(*(x.tolist() for x in find_blocks(group, rows, offsets, by_hash[at[known]])), strict=True):
                    notice, size = notices[group.notices[k]], len(hashes[group.notices[k]])
                    first, last = block * group.step, min((block + 2) * group.step, int(count[row])) - 1
                    if notice.phrase:
                        starts = words.first[row] + np.arange(first, last + 2 - size)
                        stand = (words.hashes[starts[:, None] + np.arange(size)] == hashes[group.notices[k]]).all(1)
                        phrases[row].update((int(x - words.first[row]), notice.label) for x in starts[stand])
                    else:
                        blocks[row].append({"label": notice.label, "first": first, "last": last, "share": share})
            found = {"doc_id": piece.column("doc_id"), "n_words": count,
                     "phrases": [[{"label": label, "first": at} for at, label in sorted(x)] for x in phrases], "notices": blocks}
            yield pa.RecordBatch.from_pydict(found, pa.schema([
                ("doc_id", piece.schema.field("doc_id").type), ("n_words", pa.int64()),
                ("phrases", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64())]))),
                ("notices", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()),
                                                ("share", pa.float64())])))]))

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(task, f"doc_id {doc_id}, {FOUND}")
