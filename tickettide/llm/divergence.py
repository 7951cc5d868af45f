"""How the sources of each language differ in their words.

Every source of a language gives each of the language's common terms a smoothed share of its
words. Two reports compare these shares: between every two sources, summed over all terms, and
between a source and its whole language, by the terms that the source overuses most.

The most overused terms come from a skyband. A term with a higher count in the source, a lower one
in the language and an earlier spelling always ranks before another; so each part of the terms
keeps only those with fewer than k such others, the parts are merged in the same way, and only
what is left is ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickettide.llm.tables import stored
from tickettide.llm.words import SIGNS, Words, alphabet, pieces, words_of
from tickettide.session import ship_package

#: Lower-cased runs of ASCII letters and everything beyond ASCII.
LETTERS = alphabet(SIGNS + "0123456789")
#: Counts of terms that one task compares.
PART_COUNTS = 200_000
#: Shares held at a time while sources are compared.
SHARES_AT_ONCE = 1 << 21
SMOOTHING = 5


def spellings(words: Words, chosen: np.ndarray) -> pa.Array:
    """The chosen words as strings, in lower case."""
    start, size = words.start[chosen], words.end[chosen] - words.start[chosen]
    ends = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)
    return pa.Array.from_buffers(pa.large_string(), len(chosen), [
        None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(LETTERS.value[words.data[at]])]).cast(pa.string())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term of each language and source, piece by piece."""
    for piece in pieces(batches, "text"):
        words = words_of(piece.column("text"), LETTERS)
        _, chosen, term = np.unique(words.hashes, return_index=True, return_inverse=True)
        lang, source = (pc.dictionary_encode(piece.column(c)) for c in ("lang", "source"))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        size = max(len(chosen), 1)
        in_row, times = np.unique(words.rows() * size + term, return_counts=True)
        keys, at = np.unique(group[in_row // size] * size + in_row % size, return_inverse=True)
        group, term = np.divmod(keys, size)
        yield pa.RecordBatch.from_pydict({
            "lang": lang.dictionary.take(pa.array(group // len(source.dictionary))),
            "source": source.dictionary.take(pa.array(group % len(source.dictionary))),
            "term": spellings(words, chosen).take(pa.array(term)),
            "n": np.bincount(at, times, minlength=len(keys)).astype(np.int64), "documents": np.bincount(at, minlength=len(keys))})


def skyband(n: np.ndarray, common: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """Positions of the items with fewer than ``k`` others that dominate them.

    An item dominates others with no higher ``n``, no lower ``common`` and a later ``place``.
    """
    order = np.lexsort((place, common, -n))
    kept = order[:0]
    # Whoever dominates an item comes before it. Its dominators in the band already decide.
    for some in np.split(order, np.arange(512, len(order), 512)):
        def before(others: np.ndarray) -> np.ndarray:
            return (common[others][:, None] <= common[some]) & (place[others][:, None] < place[some])
        beaten = before(kept).sum(0) + np.triu(before(some), 1).sum(0)
        kept = np.concatenate([kept, some[beaten < k]])
    return kept


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + the billionths of a source's words that a term has, smoothed, in exact arithmetic."""
    wide = "decimal(19,0)"
    above = F.lit(1_000_000_000).cast("decimal(10,0)") * (count + SMOOTHING).cast(wide)
    return F.call_function("div", above, F.nullif((total + SMOOTHING * terms).cast(wide), F.lit(0).cast(wide))) + 1


def _compare(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """For every two sources of one language, the differences of their shares summed over ``terms``."""
    sources = sources.sort_by("source")
    names, unused = sources.column("source").combine_chunks(), sources.column("unused").to_numpy()
    size = len(names)
    total = np.zeros((size, size), np.int64)
    if terms.num_rows:
        of = pc.index_in(terms.column("source"), names).to_numpy()
        term, shares = terms.column("term").combine_chunks().dictionary_encode(), terms.column("share").to_numpy()
        at = term.indices.to_numpy()
        order = np.argsort(at, kind="stable")
        step = max(1, SHARES_AT_ONCE // size)
        for start in range(0, len(term.dictionary), step):
            rows = order[np.searchsorted(at[order], start):np.searchsorted(at[order], start + step)]
            table = np.tile(unused, (min(step, len(term.dictionary) - start), 1))
            table[at[rows] - start, of[rows]] = shares[rows]
            for k in range(size):
                total[k] += np.abs(table - table[:, k:k + 1]).sum(0)
    a, b = np.nonzero(~np.eye(size, dtype=bool))
    lang = pa.array([sources.column("lang")[0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": total[a, b]})


def divergence(documents: DataFrame, least_documents: int = 30, k: int = 50) -> DataFrame:
    """Rank, for each ``lang`` and ``source``, the other sources and the source's own terms by difference.

    Terms are runs of letters, with A-Z lower-cased; a language keeps those in at least
    ``least_documents`` of its documents. A term's share in a source, or in the language, is
    ``1 + floor(10^9 (count + 5) / (N + 5 V))`` for N occurrences of V kept terms.

    Rows with ``part`` "pair" name every other source of the language as ``item``; ``value`` is the
    difference of shares summed over all kept terms. Rows with ``part`` "term" name the ``k`` terms
    whose share in the source exceeds that in the language most. ``rank`` counts from 1; equal
    values rank by the bytes of ``item``.

    Nulls read as empty. A source without terms counts zero of each; a language without kept terms
    has no difference anywhere. Repeated rows are documents of their own.
    """
    ship_package(documents.sparkSession)
    empty = F.lit("")
    texts = documents.select(*(F.coalesce(c, empty).alias(c) for c in ("lang", "source")), "text")
    term = ["lang", "source", "term"]
    counted = (texts.mapInArrow(_count, "lang string, source string, term string, n bigint, documents bigint")
               .groupBy(*term).agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    of_term = Window.partitionBy("lang", "term")
    kept = stored(counted.withColumns({"common": F.sum("n").over(of_term), "documents": F.sum("documents").over(of_term),
                                       "first": F.row_number().over(of_term.orderBy("source")) == 1})
                  .where(F.col("documents") >= least_documents).drop("documents"), "term-counts")
    parts = max(1, -(-kept.count() // PART_COUNTS))

    by_source = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("first").alias("terms"))
    groups = texts.select("lang", "source").distinct().join(by_source, ["lang", "source"], "left").na.fill(0)
    of_lang = Window.partitionBy("lang")
    groups = stored(groups.withColumns({"terms": F.sum("terms").over(of_lang), "lang_total": F.sum("total").over(of_lang)}),
                    "source-totals")
    pairs = _pairs(kept, groups, parts)
    terms = _terms(kept, groups, parts, k)
    return pairs.union(terms).select("lang", "source", "part", "item", "value", "rank")


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int").alias("part")


def _ranked(values: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return values.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _pairs(kept: DataFrame, groups: DataFrame, parts: int) -> DataFrame:
    total, terms = F.col("total"), F.col("terms")
    shares = (kept.select("lang", "source", "term", "n").join(groups, ["lang", "source"])
              .select("lang", _part(parts), "source", "term", _share(F.col("n"), total, terms).alias("share")))
    unused = groups.select("lang", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "source",
                           F.coalesce(_share(F.lit(0).cast("long"), total, terms), F.lit(0)).alias("unused"))
    compared = (shares.groupBy("lang", "part").cogroup(unused.groupBy("lang", "part"))
                .applyInArrow(_compare, "lang string, source string, item string, value bigint"))
    return _ranked(compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "pair")


def _terms(kept: DataFrame, groups: DataFrame, parts: int, k: int) -> DataFrame:
    def best(terms: pa.Table) -> pa.Table:
        place = pc.rank(terms.column("term").cast(pa.binary()), tiebreaker="first").to_numpy()
        n, common = (terms.column(c).to_numpy() for c in ("n", "common"))
        return terms.take(pa.array(skyband(n, common, place, k)))

    columns = kept.select("lang", "source", "term", "n", "common", _part(parts))
    schema = "lang string, source string, term string, n bigint, common bigint, part int"
    band = columns.groupBy("lang", "source", "part").applyInArrow(best, schema)
    if parts > 1:
        band = band.groupBy("lang", "source").applyInArrow(best, schema)
    terms = F.col("terms")
    more = _share(F.col("n"), F.col("total"), terms) - _share(F.col("common"), F.col("lang_total"), terms)
    values = band.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), more.alias("value"))
    return _ranked(values.where("value > 0"), "term").where(F.col("rank") <= k)
