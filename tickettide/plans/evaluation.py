"""Classifier jobs: stored-prediction metrics, vocabulary, TF-IDF, training, scoring,
validation and hold-out evaluation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickettide.functions import text as tx
from tickettide.operators import features as ft
from tickettide.operators import metrics as mt
from tickettide.operators import model as md
from tickettide.session import ensure_checkpoint_dir, scratch_dir
from tickettide.sources import files as fl
from tickettide.sources import tables as tb

DEFAULT_VERSION = "v0.1"
TRAINED_VERSION = "v0.1"


def _stored(spark: SparkSession, data_dir: str, version: str | None = DEFAULT_VERSION) -> DataFrame:
    preds = tb.load_table(spark, data_dir, "model_predictions")
    return mt.scored_predictions(preds, tb.load_corpus(spark, data_dir), version)


# -------------------------------------------------------------- stored-prediction metrics

def annotate_predictions(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION) -> DataFrame:
    return mt.annotate_predictions(_stored(spark, data_dir, version))


def misclassified(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION) -> DataFrame:
    return mt.misclassified(mt.annotate_predictions(_stored(spark, data_dir, version)))


def confusion_matrix(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION) -> DataFrame:
    return mt.confusion_matrix(mt.pair_counts(_stored(spark, data_dir, version)), tb.load_label_set(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION) -> DataFrame:
    return mt.classification_report(mt.pair_counts(_stored(spark, data_dir, version)),
                                    tb.load_label_set(spark, data_dir))


def summary_metrics(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION) -> DataFrame:
    s = mt.summary_metrics(mt.pair_counts(_stored(spark, data_dir, version)), tb.load_label_set(spark, data_dir))
    return s.select("rows", "accuracy", "macro_precision", "macro_recall", "macro_f1", "errors")


def metrics_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = mt.pair_counts(_stored(spark, data_dir, None), by=("model_version",))
    s = mt.summary_metrics(counts, tb.load_label_set(spark, data_dir), by=("model_version",))
    return s.select("model_version", "rows", "errors", "accuracy", "macro_f1")


# ------------------------------------------------------------------ features and models

def _split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return tb.load_corpus(spark, data_dir).where(F.col("split") == split)


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of the training split: df >= 2, top 5,000 by count, with idf."""
    return ft.fit_vocabulary(_split(spark, data_dir, "train"), tx.compose())


def tfidf_weights(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Long-form TF-IDF of every ticket over a stored model version's vocabulary."""
    weights = tb.load_table(spark, data_dir, "model_weights")
    ft.check_version(weights, version)
    tickets = tb.load_tickets(spark, data_dir)
    return ft.tfidf_long(tickets, "id", tx.compose(), ft.model_vocabulary(weights, version))


def predict_categories(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION) -> DataFrame:
    labels = tb.label_list(tb.load_label_set(spark, data_dir))
    weights = tb.load_table(spark, data_dir, "model_weights")
    return md.predict_with_weights(tb.load_tickets(spark, data_dir), "id", weights, labels, version)


def train_classifier(spark: SparkSession, data_dir: str, out: str | None = None,
                     version: str = TRAINED_VERSION) -> DataFrame:
    """Fit on the training split, save the model, return its (label, term, weight) rows."""
    train = _split(spark, data_dir, "train")
    vocab = ft.fit_vocabulary(train, tx.compose())
    model = md.fit_classifier(train, vocab)
    out = out or scratch_dir(spark, "train_classifier")
    md.save_model(model, f"{out}/model", version)
    return md.coefficients_table(model, version).select("label", "term", "weight")


def persist_model(spark: SparkSession, data_dir: str, out: str | None = None,
                  version: str = TRAINED_VERSION) -> DataFrame:
    """Fit, save, load back and score the validation split with both models.

    Returns id, predicted_category and confidence from the reloaded model plus
    ``same_as_saved``, which must be true on every row.
    """
    train = _split(spark, data_dir, "train")
    model = md.fit_classifier(train, ft.fit_vocabulary(train, tx.compose()))
    out = out or scratch_dir(spark, "persist_model")
    md.save_model(model, f"{out}/model", version)
    loaded, loaded_version = md.load_model(spark, f"{out}/model")
    before = (md.score_with_model(model, _split(spark, data_dir, "validation").select("id", "title", "description"))
              .withColumnsRenamed({"predicted_category": "_category", "confidence": "_confidence"}))
    same = (F.col("predicted_category") == F.col("_category")) & (F.col("confidence") == F.col("_confidence"))
    return md.score_with_model(loaded, before).select(
        "id", "predicted_category", "confidence", F.lit(loaded_version).alias("model_version"), same.alias("same_as_saved"))


def _write_evaluation(spark: SparkSession, scored: DataFrame, labels: DataFrame, out: str, split: str,
                      sections: dict[str, DataFrame], scalars: dict[str, object] | None = None
                      ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Save predictions and all that follows from them; returns (predictions, report, summary).

    ``scored`` needs category, predicted_category and confidence.  The predictions are kept as
    a table, from which errors, confusion matrix, metrics and CSV files are made.
    """
    correct = F.coalesce(F.col("predicted_category") == F.col("category"), F.lit(False))
    scored.withColumn("is_correct", correct).write.mode("errorifexists").parquet(f"{out}/{split}_scored")
    scored = spark.read.parquet(f"{out}/{split}_scored")
    fl.write_csv(scored, f"{out}/{split}_predictions")
    fl.write_csv(scored.where(~F.col("is_correct")), f"{out}/{split}_errors")
    counts = mt.pair_counts(scored)
    report, summary = mt.classification_report(counts, labels), mt.summary_metrics(counts, labels)
    fl.write_csv(mt.confusion_matrix(counts, labels), f"{out}/{split}_confusion_matrix")
    fl.write_report(spark, {**sections, "summary": summary, "report": report}, f"{out}/{split}_metrics",
                    scalars=scalars)
    return scored, report, summary


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat(timespec="seconds")


def train_and_validate(spark: SparkSession, data_dir: str, out: str | None = None,
                       version: str = TRAINED_VERSION) -> DataFrame:
    """Fit on train, score validation, save model, parameters, metrics and predictions.

    Returns the per-label validation report (label, precision, recall, f1, support).
    """
    labels_df = tb.load_label_set(spark, data_dir)
    train = _split(spark, data_dir, "train")
    fit: dict = {}
    model = md.fit_classifier(train, ft.fit_vocabulary(train, tx.compose()), report=fit)
    out = out or scratch_dir(spark, "train_and_validate")
    md.save_model(model, f"{out}/model", version)
    scored = md.score_with_model(model, _split(spark, data_dir, "validation").withColumn("text", tx.compose()))
    params = spark.createDataFrame(
        [(version, 1, 2, ft.MIN_DF, ft.MAX_FEATURES, 1.0, "multinomial", "l2", fit["steps"], fit["passes"], fit["gradient"])],
        "model_version string, ngram_min int, ngram_max int, min_df int, max_features int, "
        "C double, family string, penalty string, steps int, passes int, largest_gradient double")
    _, report, _ = _write_evaluation(spark, scored.withColumn("model_version", F.lit(version)), labels_df, out,
                                     "validation", {"parameters": params})
    return (report.join(labels_df.select("label"), "label", "left_semi")
            .select("label", "precision", "recall", "f1", "support"))


def evaluate_holdout(spark: SparkSession, data_dir: str, out: str | None = None,
                     version: str = DEFAULT_VERSION) -> DataFrame:
    """Score the test split with a stored model version (never fitting) and report metrics.

    Writes predictions, errors, the confusion matrix and a report with the UTC time and
    the SHA-256 of every input file.  A missing version fails the job.
    """
    labels_df = tb.load_label_set(spark, data_dir)
    scored = md.score_texts(_split(spark, data_dir, "test"), "id", tb.load_table(spark, data_dir, "model_weights"),
                            tb.label_list(labels_df), version, carry=tb.CORPUS_COLUMNS[1:])
    prints = fl.fingerprint_files(spark, [tb.table_path(data_dir, "ticket_corpus"),
                                          tb.table_path(data_dir, "model_weights")])
    _, _, summary = _write_evaluation(spark, scored, labels_df, out or scratch_dir(spark, "evaluate_holdout"),
                                      "test", {"inputs": prints}, {"evaluated_at_utc": _now(), "model_version": version})
    return summary.select("rows", "errors", "accuracy", "macro_precision", "macro_recall", "macro_f1",
                          "weighted_f1")


def evaluate_saved_model(spark: SparkSession, data_dir: str, model_path: str, out: str) -> DataFrame:
    """Score the test split with a saved model folder, never fitting; returns the predictions.

    Writes what :func:`evaluate_holdout` writes, with the fingerprints of test data and model.
    """
    model, version = md.load_model(spark, model_path)
    scored = md.score_with_model(model, _split(spark, data_dir, "test")).withColumn("model_version", F.lit(version))
    prints = fl.fingerprint_files(spark, [tb.table_path(data_dir, "ticket_corpus"), model_path])
    predictions, _, _ = _write_evaluation(spark, scored, tb.load_label_set(spark, data_dir), out, "test",
                                          {"inputs": prints}, {"evaluated_at_utc": _now(), "model_version": version})
    return predictions.select("id", "category", "predicted_category", "confidence", "is_correct", "model_version")


def evaluate_trained_model(spark: SparkSession, data_dir: str, out: str | None = None,
                           version: str = "tfidf_logreg_v0.1") -> DataFrame:
    """Fit on train, save the model and measure the saved model once on the test split."""
    train = _split(spark, data_dir, "train")
    model = md.fit_classifier(train, ft.fit_vocabulary(train, tx.compose()))
    out = out or scratch_dir(spark, "evaluate_trained_model")
    md.save_model(model, f"{out}/model", version)
    return evaluate_saved_model(spark, data_dir, f"{out}/model", out)


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """From which stored confidence on predictions are right often enough to skip review."""
    return mt.confidence_calibration(_stored(spark, data_dir, None))


def error_terms(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION, k: int = 10) -> DataFrame:
    """The terms behind a stored model's errors on the validation split, per pair of labels."""
    weights = tb.load_table(spark, data_dir, "model_weights")
    label_set = tb.load_label_set(spark, data_dir)
    scored = md.predict_with_weights(_split(spark, data_dir, "validation"), "category", weights,
                                     tb.label_list(label_set), version, carry=["title", "description"])
    ensure_checkpoint_dir(spark)
    errors = (scored.where(F.col("category") != F.col("predicted_category"))
              .join(F.broadcast(label_set), F.col("category") == F.col("label"), "left_semi")
              .select(F.col("category").alias("true_label"), F.col("predicted_category").alias("predicted_label"),
                      "title", "description").checkpoint())
    values = ft.tfidf_long(errors, "true_label", tx.compose(), ft.model_vocabulary(weights, version),
                           carry=["predicted_label"])
    return mt.error_terms(errors, values, ft.version_weights(weights, version), k)


def fingerprint_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHA-256 of every file of the corpus and model tables an evaluation reads."""
    return fl.fingerprint_files(spark, [tb.absolute(tb.table_path(data_dir, "ticket_corpus")),
                                        tb.absolute(tb.table_path(data_dir, "model_weights"))])


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly category mix and confidence of every stored classifier version."""
    return mt.prediction_drift(tb.load_table(spark, data_dir, "model_predictions"))
