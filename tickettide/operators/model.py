"""Linear text classifier: scoring from a weights table, training with Spark ML, persistence.

A model is a version string plus, per label, one weight per term and an intercept, with
each term's idf.  Training fits a multinomial L2 logistic regression on the TF-IDF rows:
minimize sum(NLL) + 1/2 ||W||^2 (C = 1, intercepts unpenalized, no class weights).
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, StringIndexer
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickettide.functions import text as tx
from tickettide.operators import features as ft
from tickettide.operators import newton

FEATURE_TERMS = "_terms"


# ------------------------------------------------------------------------------ scoring

def score_texts(docs: DataFrame, key: str, weights: DataFrame, labels: list[str], version: str,
                title: str = "title", description: str = "description",
                carry: list[str] | None = None) -> DataFrame:
    """Score documents with a stored weights table, each where it is.

    Text is title + space + description, trimmed.  Returns key, carried columns,
    predicted_category, confidence (6 dp) and model_version; a blank text has no category
    and no confidence.
    """
    ft.check_version(weights, version)
    terms, intercepts = ft.wide_weights(weights, version, labels)
    carry = carry or []
    text = tx.scoring_text(title, description)
    ready = docs.select(key, *carry, text.alias("_scored"), (text != "").alias("_filled"))
    scored = ft.linear_scores(ready, key, F.col("_scored"), terms, intercepts, [*carry, "_filled"])
    best, prob = ft.softmax_top(F.col("scores"), labels)
    filled = F.col("_filled")
    return scored.select(key, *carry, F.when(filled, best).alias("predicted_category"),
                         F.when(filled, F.bround(prob, 6)).alias("confidence"),
                         F.lit(version).alias("model_version"))


def predict_with_weights(docs: DataFrame, key: str, weights: DataFrame, labels: list[str], version: str,
                         title: str = "title", description: str = "description",
                         carry: list[str] | None = None) -> DataFrame:
    """:func:`score_texts` without the blank texts."""
    return (score_texts(docs, key, weights, labels, version, title, description, carry)
            .where(F.col("predicted_category").isNotNull()))


def version_exists(weights: DataFrame, version: str) -> bool:
    return ft.version_weights(weights, version).limit(1).count() > 0


# ----------------------------------------------------------------------------- training

def fit_classifier(train: DataFrame, vocabulary: DataFrame, label: str = "category",
                   text: Column | None = None, C: float = 1.0, report: dict | None = None) -> PipelineModel:
    """Fit TF-IDF (fixed vocabulary) + L2 logistic regression on the training rows.

    Rows with a null label cannot be fitted and are skipped.  The vocabulary is at most a
    few thousand terms and is passed to the JVM stages as model parameters.  At the solution the
    gradient of sum(NLL) + 1/2 ||W||^2 / C is below ``newton.GRADIENT`` per document in every
    component; a fit that doesn't get there raises an error.  ``report``, if given, receives the
    numbers of Newton steps and of passes over the data, and the largest gradient component.
    """
    text = text if text is not None else tx.compose()
    vocab = vocabulary.orderBy("index").select("term", "idf").collect()
    terms, idf = [r["term"] for r in vocab], [r["idf"] for r in vocab]
    docs = tx.with_terms(tx.spread(train.where(F.col(label).isNotNull())
                                   .select(F.col(label).alias("label_text"), text.alias("_text"))),
                         F.col("_text"), FEATURE_TERMS).drop("_text")
    names = sorted(r["label_text"] for r in docs.select("label_text").distinct().collect())
    fit = newton.fit_softmax(ft.sparse_rows(docs, terms, idf, names), len(names), len(terms), C)
    if report is not None:
        report.update(steps=fit.steps, passes=fit.passes, gradient=fit.gradient)

    counts = CountVectorizerModel.from_vocabulary(terms, inputCol=FEATURE_TERMS, outputCol="_tf")
    scale = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="_tf", outputCol="_tfidf")
    norm = Normalizer(p=2.0, inputCol="_tfidf", outputCol="features")
    index = StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc")
    # Bounds that leave no room make the fitted weights a Spark ML model, whatever the rows. A row per
    # label will do, with every term in one of them: Spark drops weights of terms that never vary.
    kinds = docs.sparkSession.createDataFrame(
        [(names[0], terms), *((name, []) for name in [*names[1:], names[0]])], f"label_text string, {FEATURE_TERMS} array<string>")
    weights = Matrices.dense(len(fit.weights), len(terms), fit.weights[:, :-1].ravel(order="F").tolist())
    intercepts = Vectors.dense(fit.weights[:, -1])
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=1, standardization=False,
                            family="binomial" if len(names) == 2 else "multinomial",
                            lowerBoundsOnCoefficients=weights, upperBoundsOnCoefficients=weights,
                            lowerBoundsOnIntercepts=intercepts, upperBoundsOnIntercepts=intercepts)
    return Pipeline(stages=[counts, scale, norm, index, lr]).fit(kinds)


def model_parts(model: PipelineModel) -> tuple[list[str], list[str], list[float], object, list[float]]:
    """(terms, labels, idf, coefficient matrix, intercepts) of a fitted pipeline."""
    counts, scale, _, index, lr = model.stages
    labels = list(index.labels)
    coef = lr.coefficientMatrix.toArray()
    inter = list(lr.interceptVector.toArray())
    if coef.shape[0] == 1 and len(labels) == 2:
        # Binary form: one weight vector for the second (positive) class.
        labels = labels[1:]
    return list(counts.vocabulary), labels, list(scale.getScalingVec().toArray()), coef, inter


def coefficients_table(model: PipelineModel, version: str) -> DataFrame:
    """model_version, label, term, idf, weight rows (term null on intercept rows).

    The matrix is labels x vocabulary (bounded by the vocabulary cap), built on the driver.
    """
    terms, labels, idf, coef, inter = model_parts(model)
    from pyspark.sql import SparkSession
    rows = []
    for li, lab in enumerate(labels):
        for ti, term in enumerate(terms):
            rows.append((version, lab, term, float(idf[ti]), float(coef[li, ti])))
        rows.append((version, lab, None, None, float(inter[li])))
    return SparkSession.getActiveSession().createDataFrame(
        rows, "model_version string, label string, term string, idf double, weight double")


def score_with_model(model: PipelineModel, docs: DataFrame, text: Column | None = None) -> DataFrame:
    """Add predicted_category and confidence (6 dp) with a fitted pipeline."""
    text = text if text is not None else tx.compose()
    counts, scale, norm, index, lr = model.stages
    labels = list(index.labels)
    feats = norm.transform(scale.transform(counts.transform(
        tx.with_terms(docs, text, FEATURE_TERMS))))
    out = lr.transform(feats)
    from pyspark.ml.functions import vector_to_array
    probs = vector_to_array(F.col("probability"))
    name_arr = F.array(*[F.lit(x) for x in labels])
    return (out.withColumn("_p", probs)
            .withColumn("predicted_category",
                        F.element_at(name_arr, (F.col("prediction") + 1).cast("int")))
            .withColumn("confidence", F.bround(F.array_max("_p"), 6))
            .drop("_p", FEATURE_TERMS, "_tf", "_tfidf", "features", "rawPrediction", "probability", "prediction"))


# --------------------------------------------------------------------------- persistence

def save_model(model: PipelineModel, path: str, version: str) -> None:
    """Write the fitted pipeline and its version; refuses to overwrite an existing model."""
    model.write().save(f"{path}/pipeline")
    from pyspark.sql import SparkSession
    active = SparkSession.getActiveSession()
    active.createDataFrame([(version, json.dumps({"type": "tfidf_logistic_regression"}))],
                           "model_version string, meta string").coalesce(1).write.json(f"{path}/version")


def load_model(spark, path: str) -> tuple[PipelineModel, str]:
    """Load a saved pipeline and its version; a missing model raises FileNotFoundError."""
    from tickettide.sources.tables import path_exists
    if not path_exists(spark, f"{path}/pipeline"):
        raise FileNotFoundError(f"no saved model at {path}")
    model = PipelineModel.load(f"{path}/pipeline")
    version = spark.read.json(f"{path}/version").first()["model_version"]
    return model, version
