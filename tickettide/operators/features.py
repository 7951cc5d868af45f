"""TF-IDF features: vocabulary fitting, long-form weights and linear scoring.

Terms are accent-free lowercase words of two or more characters plus adjacent word
pairs.  idf = ln((1 + n) / (1 + df)) + 1 and rows are L2-normalized.  Weighing and scoring
a document needs nothing but its own terms and the model, so both run where the rows are:
the model's terms are broadcast and each Arrow batch is weighed at once, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickettide.functions import text as tx
from tickettide.session import ship_package

MIN_DF = 2
MAX_FEATURES = 5000
# Models with more terms than this are refused: their terms are sent to every worker.
MAX_MODEL_TERMS = 1_000_000


class ModelVersionMissing(LookupError):
    """The requested model version has no weights."""


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each term of a batch of term lists, in how many of them it is and how often in all."""
    for batch in batches:
        terms = batch.column("_terms")
        found = terms.flatten().dictionary_encode()
        size, code = max(len(found.dictionary), 1), found.indices.to_numpy(zero_copy_only=False)
        doc = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy(zero_copy_only=False))
        once = np.unique(doc * size + code) % size
        yield pa.RecordBatch.from_pydict({"term": found.dictionary, "df": np.bincount(once, minlength=len(found.dictionary)),
                                          "count": np.bincount(code, minlength=len(found.dictionary))})


def fit_vocabulary(docs: DataFrame, text: Column, min_df: int = MIN_DF,
                   max_features: int = MAX_FEATURES) -> DataFrame:
    """term, index, df, count, idf over the documents (every row is a document).

    Terms are counted where the documents are; only their counts are shuffled.
    """
    ship_package(docs.sparkSession)
    n_docs = docs.agg(F.count(F.lit(1)).alias("n"))
    termed = tx.with_terms(tx.spread(docs.select(text.alias("_text"))), F.col("_text"), "_terms").select("_terms")
    stats = (termed.mapInArrow(_count_terms, "term string, df bigint, count bigint").groupBy("term")
             .agg(F.sum("df").alias("df"), F.sum("count").alias("count"))
             .where(F.col("df") >= min_df))
    kept = stats.orderBy(F.desc("count"), F.asc("term")).limit(max_features)
    # The kept table has at most max_features rows, so a single ordered window is bounded.
    return (kept.crossJoin(n_docs)
            .withColumn("index", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))
            .withColumn("idf", F.log((1 + F.col("n")) / (1 + F.col("df"))) + 1)
            .select("term", "index", "df", "count", "idf"))


def _model_terms(table: DataFrame, max_terms: int = MAX_MODEL_TERMS) -> list:
    """The rows of a model's term table, after checking that there are at most ``max_terms``."""
    rows = table.limit(max_terms + 1).collect()
    if len(rows) > max_terms:
        raise ValueError(f"the model has more than {max_terms} terms")
    return rows


def _term_weigher() -> Callable:
    """A function for Python workers: L2-normalized TF-IDF of a column of term lists.

    It gives three aligned arrays with one entry per document and known term: the document's
    place in the column, the term's place in the vocabulary and the weight.
    """
    def weigh(column: pd.Series, vocabulary: pd.Index, idf: np.ndarray) -> tuple:
        terms = np.concatenate([np.empty(0, dtype=object), *column])
        doc = np.repeat(np.arange(len(column)), [len(x) for x in column])
        code = vocabulary.get_indexer(terms)
        width = max(len(vocabulary), 1)
        cells, count = np.unique((doc * width + code)[code >= 0], return_counts=True)
        doc, code = np.divmod(cells, width)
        raw = count * idf[code]
        norm = np.sqrt(np.bincount(doc, raw * raw, minlength=len(column)))[doc]
        return doc, code, np.divide(raw, norm, out=np.zeros(len(raw)), where=norm > 0)

    return weigh


def tfidf_long(docs: DataFrame, key: str, text: Column, vocabulary: DataFrame,
               carry: list[str] | None = None) -> DataFrame:
    """(key, carried columns, term, weight): L2-normalized TF-IDF over a (term, idf) vocabulary."""
    columns = [key, *(carry or [])]
    rows = _model_terms(vocabulary.select("term", "idf"))
    model = docs.sparkSession.sparkContext.broadcast(
        (pd.Index([r["term"] for r in rows], dtype=object), np.array([r["idf"] or 0.0 for r in rows])))
    weigh = _term_weigher()

    def weights(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, idf = model.value
        for batch in batches:
            doc, code, weight = weigh(batch["_terms"], vocabulary, idf)
            out = batch[columns].iloc[doc].reset_index(drop=True)
            yield out.assign(term=vocabulary.to_numpy()[code], weight=weight)

    termed = tx.with_terms(docs.select(*columns, text.alias("_text")), F.col("_text"), "_terms").drop("_text")
    schema = termed.drop("_terms").schema.add("term", "string").add("weight", "double")
    return termed.mapInPandas(weights, schema)


def tfidf_vectors(docs: DataFrame, columns: list[str], text: Column, vocabulary: DataFrame) -> DataFrame:
    """``columns`` of every document with its vector: ``at``, ascending places of its terms in the
    (term, idf) vocabulary, and their L2-normalized TF-IDF ``weight``."""
    rows = _model_terms(vocabulary.select("term", "idf"))
    model = docs.sparkSession.sparkContext.broadcast(
        (pd.Index([r["term"] for r in rows], dtype=object), np.array([r["idf"] or 0.0 for r in rows])))
    weigh = _term_weigher()

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, code, weight = weigh(batch.column("_terms").to_pandas(), *model.value)
            ends = pa.array(np.searchsorted(doc, np.arange(batch.num_rows + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (code.astype(np.int32), weight)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *lists], [*columns, "at", "weight"])

    termed = tx.with_terms(docs.select(*columns, text.alias("_text")), F.col("_text"), "_terms").drop("_text")
    schema = termed.drop("_terms").schema.add("at", T.ArrayType(T.IntegerType())).add("weight", T.ArrayType(T.DoubleType()))
    return termed.mapInArrow(vectors, schema)


def sparse_rows(docs: DataFrame, terms: list[str], idf: list[float], names: list[str]) -> DataFrame:
    """Training rows of ``docs`` (``_terms``, ``label_text``): ``label`` (its place in ``names``), and
    the places (``at``) and L2-normalized TF-IDF weights (``value``) of the known terms."""
    model = docs.sparkSession.sparkContext.broadcast((pd.Index(terms, dtype=object), np.array(idf)))
    weigh = _term_weigher()

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, weights = model.value
        for batch in batches:
            doc, code, value = weigh(batch["_terms"], vocabulary, weights)
            cuts = np.searchsorted(doc, np.arange(1, len(batch)))
            yield pd.DataFrame({"label": pd.Index(names).get_indexer(batch["label_text"]),
                                "at": np.split(code.astype(np.int32), cuts), "value": np.split(value, cuts)})

    return docs.select("label_text", "_terms").mapInPandas(rows, "label int, at array<int>, value array<double>")


# ------------------------------------------------------------------ linear model weights

def version_weights(weights: DataFrame, version: str) -> DataFrame:
    """The version's weight rows, each (label, term) once: repeated rows are copies."""
    return weights.where(F.col("model_version") == version).dropDuplicates(["label", "term"])


def check_version(weights: DataFrame, version: str) -> None:
    if version_weights(weights, version).limit(1).count() == 0:
        raise ModelVersionMissing(f"model version {version!r} has no weights")


def model_vocabulary(weights: DataFrame, version: str) -> DataFrame:
    """Distinct (term, idf) of one model version (intercept rows excluded).

    A term's idf is the same in every label; a row missing it takes it from the others,
    and max() makes the choice independent of row order."""
    return (version_weights(weights, version).where(F.col("term").isNotNull())
            .groupBy("term").agg(F.max("idf").alias("idf")))


def wide_weights(weights: DataFrame, version: str, labels: list[str]) -> tuple[DataFrame, list[float]]:
    """(term, idf, w_0..w_k) for the version's terms, and the intercepts b_0..b_k.

    ``labels`` fixes the column order; missing entries count as 0.  The intercepts are one
    number per label and are returned to the driver.
    """
    v = version_weights(weights, version)
    terms = (v.where(F.col("term").isNotNull()).groupBy("term").agg(
        F.max("idf").alias("idf"),
        *[F.coalesce(F.sum(F.when(F.col("label") == lab, F.col("weight"))), F.lit(0.0)).alias(f"w_{i}")
          for i, lab in enumerate(labels)]))
    intercepts = v.where(F.col("term").isNull()).agg(
        *[F.coalesce(F.sum(F.when(F.col("label") == lab, F.col("weight"))), F.lit(0.0)).alias(f"b_{i}")
          for i, lab in enumerate(labels)]).first()
    return terms, [float(intercepts[f"b_{i}"]) for i in range(len(labels))]


def linear_scores(docs: DataFrame, key: str, text: Column, terms: DataFrame, intercepts: list[float],
                  carry: list[str] | None = None) -> DataFrame:
    """Per document: ``scores`` array (intercept + weights . L2-normalized TF-IDF).

    Every document yields a row where it is, also one with no known term (intercepts only).
    """
    labels = range(len(intercepts))
    rows = _model_terms(terms)
    model = docs.sparkSession.sparkContext.broadcast(
        (pd.Index([r["term"] for r in rows], dtype=object), np.array([r["idf"] or 0.0 for r in rows]),
         np.array([[r[f"w_{i}"] for r in rows] for i in labels])))
    weigh = _term_weigher()

    @F.pandas_udf("array<double>")
    def score(column: pd.Series) -> pd.Series:
        vocabulary, idf, weights = model.value
        doc, code, x = weigh(column, vocabulary, idf)
        sums = [intercepts[i] + np.bincount(doc, x * weights[i][code], minlength=len(column)) for i in labels]
        return pd.Series(list(np.stack(sums, axis=1)))

    termed = tx.with_terms(docs.select(key, *(carry or []), text.alias("_text")), F.col("_text"), "_terms")
    return termed.select(key, *(carry or []), score("_terms").alias("scores"))


def softmax_top(scores: Column, labels: list[str]) -> tuple[Column, Column]:
    """Most probable label (ties to the alphabetically first) and its probability."""
    order = sorted(range(len(labels)), key=lambda i: labels[i])
    s = F.array(*[scores[i] for i in order])
    names = F.array(*[F.lit(labels[i]) for i in order])
    m = F.array_max(s)
    exps = F.transform(s, lambda x: F.exp(x - m))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    best = F.array_position(s, m)
    return F.element_at(names, best.cast("int")), F.lit(1.0) / total
