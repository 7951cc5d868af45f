"""The classifier: optimality of the fit, scoring with stored weights, persistence."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickettide.functions import text as tx
from tickettide.operators import features as ft
from tickettide.operators import model as md
from tickettide.plans import evaluation
from tickettide.sources import tables as tb


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    train = tb.load_corpus(spark, small_dir).where(F.col("split") == "train")
    vocab = ft.fit_vocabulary(train, tx.compose()).cache()
    return train, vocab, md.fit_classifier(train, vocab)


def test_fit_reaches_the_minimum(fitted):
    train, _, model = fitted
    docs = tx.with_terms(train.where(F.col("category").isNotNull())
                         .select(F.col("category").alias("label_text"), tx.compose().alias("_text")),
                         F.col("_text"), md.FEATURE_TERMS)
    rows = model.transform(docs).select("features", "label").collect()
    x = np.array([r["features"].toArray() for r in rows])
    y = np.array([int(r["label"]) for r in rows])
    lr = model.stages[-1]
    w, b = lr.coefficientMatrix.toArray(), lr.interceptVector.toArray()
    z = x @ w.T + b
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    onehot = np.zeros_like(p)
    onehot[np.arange(len(y)), y] = 1
    # Gradient of sum(NLL) + 1/2 ||W||^2 with an unpenalized intercept.
    grad = max(np.abs((p - onehot).T @ x + w).max(), np.abs((p - onehot).sum(axis=0)).max())
    assert grad <= 1e-4 * len(y)


def test_vocabulary_rules(fitted):
    train, vocab, _ = fitted
    rows = vocab.orderBy("index").collect()
    assert len(rows) <= 5000
    assert [r["term"] for r in rows] == sorted(r["term"] for r in rows)
    assert all(r["df"] >= 2 for r in rows)
    n = train.count()
    assert all(math.isclose(r["idf"], math.log((1 + n) / (1 + r["df"])) + 1) for r in rows)


def test_saved_model_scores_the_same(spark, fitted, tmp_path_factory):
    train, _, model = fitted
    path = os.path.join(str(tmp_path_factory.mktemp("model")), "m")
    md.save_model(model, path, "test")
    loaded, version = md.load_model(spark, path)
    assert version == "test"
    rows = train.select("id", "title", "description").withColumn("_r", F.monotonically_increasing_id())
    a = md.score_with_model(model, rows).select("_r", "predicted_category", "confidence")
    b = md.score_with_model(loaded, rows).select("_r", "predicted_category", "confidence")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_missing_model_is_an_error(spark, tmp_path_factory):
    with pytest.raises(FileNotFoundError):
        md.load_model(spark, os.path.join(str(tmp_path_factory.mktemp("none")), "absent"))


def test_stored_weights_scoring_is_a_softmax(spark, small_dir):
    weights = tb.load_table(spark, small_dir, "model_weights")
    labels = tb.label_list(tb.load_label_set(spark, small_dir))
    tickets = tb.load_tickets(spark, small_dir).limit(40)
    got = {r["id"]: r for r in md.predict_with_weights(tickets, "id", weights, labels, "v0.1").collect()}
    w = weights.where(F.col("model_version") == "v0.1").collect()
    inter = {r["label"]: r["weight"] for r in w if r["term"] is None}
    coef = {(r["label"], r["term"]): r["weight"] for r in w if r["term"] is not None}
    idf = {r["term"]: r["idf"] for r in w if r["term"] is not None}
    terms = tx.with_terms(tickets.select("id", tx.compose().alias("t")), F.col("t"), "terms").collect()
    for r in terms:
        if r["id"] not in got:
            continue
        raw = {}
        for term in r["terms"]:
            if term in idf:
                raw[term] = raw.get(term, 0.0) + idf[term]
        norm = math.sqrt(sum(v * v for v in raw.values())) or 1.0
        scores = {lab: inter[lab] + sum(coef.get((lab, t), 0.0) * v / norm for t, v in raw.items())
                  for lab in labels}
        top = max(scores.values())
        total = sum(math.exp(s - top) for s in scores.values())
        best = min(lab for lab in labels if scores[lab] == top)
        assert got[r["id"]]["predicted_category"] == best
        assert abs(got[r["id"]]["confidence"] - 1 / total) <= 1e-6


def test_model_is_built_without_reading_the_training_rows_again(spark, fitted, monkeypatch):
    train, vocab, model = fitted
    seen = []
    fit = md.Pipeline.fit
    monkeypatch.setattr(md.Pipeline, "fit", lambda self, rows: seen.append(rows.count()) or fit(self, rows))
    again = md.fit_classifier(train, vocab)
    assert seen == [len(model.stages[3].labels) + 1]
    # Every term keeps its weight.
    assert np.abs(again.stages[-1].coefficientMatrix.toArray()).max(axis=0).min() > 0


def test_reports_follow_from_the_saved_predictions(spark, small_dir, tmp_path):
    out = str(tmp_path / "trained")
    report = {r["label"]: r for r in evaluation.train_and_validate(spark, small_dir, out).collect()}
    rows = spark.read.parquet(f"{out}/validation_scored").collect()
    assert rows
    for label, row in report.items():
        right = sum(r["category"] == label == r["predicted_category"] for r in rows)
        support, named = (sum(r[c] == label for r in rows) for c in ("category", "predicted_category"))
        assert row["support"] == support
        assert math.isclose(row["precision"], right / named if named else 0.0, abs_tol=1e-6)
        assert math.isclose(row["recall"], right / support if support else 0.0, abs_tol=1e-6)
    tested = evaluation.evaluate_saved_model(spark, small_dir, f"{out}/model", str(tmp_path / "tested")).collect()
    assert len(tested) == tb.load_corpus(spark, small_dir).where("split = 'test'").count()
    assert all(r["is_correct"] == (r["category"] is not None and r["category"] == r["predicted_category"]) for r in tested)
