"""Near-duplicate texts by the Jaccard similarity of their word shingles.

All shingles have one global order, rare before frequent. Two similar texts then share one of
the first few shingles of their sets, so texts meet in groups by those shingles. A rough
signature drops texts without a likely partner, and each remaining group is joined exactly by a
prefix tree over the ordered sets. Equal sets are one class from the start, and texts that are
already linked are never compared again: copies cost no pairs, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickettide.llm.components import connected_components
from tickettide.llm.tables import stored
from tickettide.llm.trie import linked_groups
from tickettide.llm.words import SPACED, mix, pieces, shingles, words_of
from tickettide.session import ship_package

#: Shingle frequencies are kept for this many hash buckets, 1 MB however large the corpus is.
ORDER_BITS = 20
ORDER_SLICES = 16
#: A signature has one byte for each of this many parts of the hash range.
SIGNATURE_BYTES = 16
#: Similar sets agree in most bytes; fewer than two happens to one pair in 10^11 at 80 percent.
LEAST_EQUAL_BYTES = 2
#: Sets in one tree. A larger group is dealt to several trees around its hub.
BLOCK_SETS = 256
#: Texts still apart from their hub meet the others of their group in pairs of blocks of this size.
PAIRED_SETS = 2048
#: Texts travel only if their id falls into one of these buckets with that of a group member.
ID_BUCKETS = 1 << 20


def row_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct shingle of each row, by row and hash."""
    rows, hashes = shingles(words_of(texts, SPACED), n)
    order = np.argsort(by_row(rows, hashes))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def by_row(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """One sortable number for row and value; a piece has at most 2^16 rows, so 48 bits of the value remain."""
    return rows.astype(np.uint64) << np.uint64(48) | values >> np.uint64(16)


def bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - ORDER_BITS)).astype(np.int64)


def frequencies(documents: DataFrame, n: int) -> np.ndarray:
    """How frequent the shingles of each hash bucket are over all documents, in eighths of powers of two."""
    size = (1 << ORDER_BITS) // ORDER_SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << ORDER_BITS, np.int64)
        for piece in pieces(batches, "text"):
            total += np.bincount(bucket(row_sets(piece.column("text"), n)[1]), minlength=len(total))
        if total.any():
            parts = [x.tobytes() for x in np.minimum(total, 2**31 - 1).astype(np.int32).reshape(-1, size)]
            yield pa.RecordBatch.from_pydict({"slice": pa.array(range(ORDER_SLICES), pa.int32()), "counts": parts})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column("slice").to_pylist(), batch.column("counts"), strict=True):
                totals.setdefault(k, np.zeros(size, np.int64))
                totals[k] += np.frombuffer(counts.as_buffer(), np.int32)
        for k, total in totals.items():
            yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "counts": [total.tobytes()]})

    schema = "slice int, counts binary"
    parts = (documents.select("text").mapInArrow(count, schema)
             .repartition(ORDER_SLICES, "slice").mapInArrow(add, schema).collect())
    total = np.zeros((ORDER_SLICES, size), np.int64)
    for part in parts:
        total[part["slice"]] = np.frombuffer(part["counts"], np.int64)
    return np.minimum(8 * np.log2(total.ravel() + 1.0), 255).astype(np.uint8)


def _summarise(order, n: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document: set size, fingerprint, signature and the shingles it must share with a similar text."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            count = piece.num_rows
            rows, hashes = row_sets(piece.column("text"), n)
            sizes = np.bincount(rows, minlength=count)
            begins = np.cumsum(sizes) - sizes
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (mix(hashes), mix(~hashes))]
            prints = [(x[begins + sizes] - x[begins]).view(np.int64) for x in sums]
            signature = np.zeros(count * SIGNATURE_BYTES, np.uint8)
            part = rows * SIGNATURE_BYTES + (hashes >> np.uint64(60)).astype(np.int64)
            first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])[:len(part)])
            signature[part[first]] = (mix(hashes[first]) >> np.uint64(56)).astype(np.uint8)
            frequency = order.value[bucket(hashes)].astype(np.uint64)
            by_order = np.argsort(by_row(rows, frequency << np.uint64(56) | hashes >> np.uint64(8)))
            place = np.arange(len(rows)) - begins[rows]
            # An equal set is found by its fingerprint; a different similar one needs a missing shingle.
            spare = np.where((100 - percent) * sizes >= percent, sizes - -(-percent * sizes // 100) + 1, 0)
            chosen = place < spare[rows]
            offsets = np.concatenate([[0], np.cumsum(np.bincount(rows[chosen], minlength=count))]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": piece.column("doc_id").cast(pa.int64()), "n_shingles": sizes, "print1": prints[0], "print2": prints[1],
                "signature": pa.array([x.tobytes() for x in signature.reshape(count, -1)], pa.binary()),
                "prefix": pa.ListArray.from_arrays(offsets, pa.array(hashes[by_order][chosen].view(np.int64))),
            })
    return task


SUMMARY = "doc_id bigint, n_shingles bigint, print1 bigint, print2 bigint, signature binary, prefix array<bigint>"


def _likely_partners(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Among texts that share a shingle: groups with alike sizes and signatures, named by their smallest id."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [x for x in batches if x.num_rows]
        if not found:
            return
        table = pa.Table.from_batches(found)
        token, ids, sizes = (table.column(c).to_numpy() for c in ("token", "id", "n_shingles"))
        signs = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, SIGNATURE_BYTES)
        order = np.lexsort((ids, token))
        token = token[order]
        begins = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
        counts = np.diff(np.append(begins, len(token)))

        def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            small, large = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
            return (100 * small >= percent * large) & ((signs[a] == signs[b]).sum(axis=-1) >= LEAST_EQUAL_BYTES)

        two = begins[counts == 2]
        a, b = order[two], order[two + 1]
        kept = alike(a, b)
        hubs, members = [ids[a[kept]]], [ids[b[kept]]]
        for begin, count in zip(begins[counts > 2], counts[counts > 2], strict=True):
            rest = order[begin:begin + count]
            while len(rest) > 1:
                root, rest, group = rest[0], rest[1:], []
                queue = [root]
                while queue and len(rest):
                    near = alike(np.full(len(rest), queue.pop()), rest)
                    queue.extend(rest[near])
                    group.append(rest[near])
                    rest = rest[~near]
                found = ids[np.concatenate(group)] if group else ids[:0]
                hubs.append(np.full(len(found), ids[root]))
                members.append(found)
        pairs = np.unique(np.stack([np.concatenate(hubs), np.concatenate(members)]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["hub", "id"])
    return task


def _join_groups(order, n: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Exact links inside each group of texts; the rows of a group follow each other."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for piece in pieces(batches, "text"):
            rows, hashes = row_sets(piece.column("text"), n)
            parts = np.split(hashes, np.searchsorted(rows, np.arange(1, piece.num_rows)))
            keys = zip(*(piece.column(c).to_pylist() for c in ("hub", "block", "id")), strict=True)
            yield from zip(keys, parts, strict=True)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(sets(batches), key=lambda x: x[0][:2]):
            keys, hashes = zip(*group, strict=True)
            ids = np.array([k[2] for k in keys])
            tokens, where = np.unique(np.concatenate(hashes), return_inverse=True)
            rank = np.empty(len(tokens), np.int64)
            rank[np.lexsort((tokens, order.value[bucket(tokens)]))] = np.arange(len(tokens))
            ordered = [np.sort(x) for x in np.split(rank[where], np.cumsum([len(x) for x in hashes])[:-1])]
            for linked in linked_groups(ordered, percent):
                least = ids[linked].min()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[linked]), pa.array(np.full(len(linked), least))], ["a", "b"])
    return task


def near_duplicates(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document row.

    A text's set holds its distinct runs of ``n`` words (lower-cased, between white space); a
    shorter text is one run. Texts are linked if their sets overlap by ``percent`` percent of
    their union or more, and ``component_id`` is the smallest id that links lead to. A null or
    blank text has no shingles and no links. Rows that share an id count as one document in
    links. A row without id has no component of its own.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select("doc_id", "text")
    order = spark.sparkContext.broadcast(frequencies(texts, n))
    summary = stored(texts.mapInArrow(_summarise(order, n, percent), SUMMARY), "shingle-sets")

    same = ["print1", "print2"]
    classes = stored(
        summary.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"),
             F.first("signature").alias("signature"), F.first("prefix").alias("prefix")), "shingle-classes")
    shared = classes.select("id", "n_shingles", "signature", F.explode("prefix").alias("token"))
    partners = stored(shared.repartition("token").mapInArrow(_likely_partners(percent), "hub bigint, id bigint")
                      .distinct(), "likely-partners")
    components = _linked_texts(texts, partners, order, n, percent)

    named = (classes.join(components, classes["id"] == components["node"], "left")
             .select(*same, "copies", "id", F.coalesce("component", "id").alias("component_id"))
             .where("copies > 1 or component_id <> id").drop("copies", "id"))
    return (summary.select("doc_id", "n_shingles", *same).join(named, same, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))


def _linked_texts(texts: DataFrame, partners: DataFrame, order, n: int, percent: int) -> DataFrame:
    """``node`` and ``component`` of every linked text, from groups of likely partners.

    A group of up to ``BLOCK_SETS`` texts is compared as a whole. A larger one is dealt to blocks
    that all hold its hub, so near copies of one text are compared about once each. Only texts
    that this leaves apart from the hub then meet the rest of their group.
    """
    members = partners.union(partners.select("hub", "hub").distinct())
    large = _sizes(members, BLOCK_SETS, blocks=F.lit(True)).where("blocks > 1")
    count = F.coalesce("blocks", F.lit(1))
    blocks = F.when(F.col("hub") == F.col("id"), _numbers(count)).otherwise(F.array(_block(count)))
    dealt = members.join(large, "hub", "left").select("hub", "id", F.explode(blocks).alias("block"))
    components = connected_components(_links(texts, dealt, order, n, percent))

    reached = (members.join(large, "hub").join(components, F.col("id") == F.col("node"), "left")
               .select("hub", "id", F.coalesce("component", "id").alias("component")))
    hubs = reached.where("hub = id").select("hub", F.col("component").alias("main"))
    reached = stored(reached.join(hubs, "hub").select("hub", "id", (F.col("component") != F.col("main")).alias("apart")),
                     "large-groups")
    sizes = stored(_sizes(reached, PAIRED_SETS, others=F.col("apart"), main=~F.col("apart")).where("others > 0"),
                   "unlinked-texts")
    if sizes.isEmpty():
        return components
    own, other = _block(F.when(F.col("apart"), F.col("others")).otherwise(F.col("main"))), _numbers(F.col("others"))
    with_main = F.transform(_numbers(F.col("main")), lambda k: F.concat_ws("-", own, F.lit("main"), k))
    with_others = F.transform(other, lambda k: F.concat_ws("-", F.least(k, own), F.greatest(k, own)))
    from_main = F.transform(other, lambda k: F.concat_ws("-", k, F.lit("main"), own))
    paired = reached.join(sizes, "hub").select(
        "hub", "id", F.explode(F.when(F.col("apart"), F.concat(with_others, with_main)).otherwise(from_main)).alias("block"))
    known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(known.union(_links(texts, paired, order, n, percent)))


def _sizes(members: DataFrame, block: int, **kinds: Column) -> DataFrame:
    """For each hub, how many blocks of ``block`` texts its members of each kind fill."""
    return members.groupBy("hub").agg(*(F.ceil(F.count_if(kind) / block).cast("int").alias(name) for name, kind in kinds.items()))


def _numbers(count: Column) -> Column:
    """The numbers of ``count`` blocks, from 0."""
    return F.filter(F.sequence(F.lit(0), count), lambda k: k < count)


def _block(count: Column) -> Column:
    """The block of a text, out of ``count``."""
    return F.pmod(F.xxhash64("id"), count).cast("int")


def _links(texts: DataFrame, members: DataFrame, order, n: int, percent: int) -> DataFrame:
    """Links between the texts of each ``hub`` and ``block``."""
    id_bucket = F.pmod(F.xxhash64("id"), F.lit(ID_BUCKETS)).alias("bucket")
    texts = (texts.select(F.col("doc_id").cast("long").alias("id"), "text").withColumn("bucket", id_bucket)
             .join(F.broadcast(members.select(id_bucket).distinct()), "bucket", "left_semi").drop("bucket"))
    groups = (members.join(texts, "id")
              .repartition("hub", "block").sortWithinPartitions("hub", "block", "id"))
    return groups.mapInArrow(_join_groups(order, n, percent), "a bigint, b bigint")
