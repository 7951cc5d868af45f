"""Corpus jobs without a SQL statement: CSV round trip, loading, numbering, generation,
fingerprints, vocabulary and TF-IDF, each against a direct computation."""

from __future__ import annotations

import hashlib
import math
import os
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickettide.operators.numbering import number_in_order
from tickettide.plans import corpus as cp
from tickettide.plans import evaluation as ev
from tickettide.plans import generation as gen
from tickettide.plans import reports as rp
from tickettide.sources import tables as tb


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_export_job_returns_the_stored_rows(spark, odd_dir):
    got = rp.export_corpus_csv(spark, odd_dir)
    want = tb.load_corpus(spark, odd_dir)
    blankless = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in tb.CORPUS_COLUMNS]
    assert _bag(got.select(blankless)) == _bag(want.select(blankless))


def test_shuffle_and_number_is_dense_and_partition_free(spark, odd_dir):
    a = gen.shuffle_and_number(spark, odd_dir)
    n = tb.load_corpus(spark, odd_dir).count()
    ids = sorted(int(r["id"][1:]) for r in a.select("id").collect())
    assert ids == list(range(1, n + 1))
    assert all(len(r["id"]) >= 7 for r in a.select("id").collect())
    b_src = tb.load_corpus(spark, odd_dir).repartition(7)
    from tickettide.operators.numbering import shuffle_and_number
    b = shuffle_and_number(b_src, 20260624)
    assert _bag(a) == _bag(b)
    rest = [c for c in tb.CORPUS_COLUMNS if c != "id"]
    assert _bag(a.select(rest)) == _bag(tb.load_corpus(spark, odd_dir).select(rest))


def _dedup_key(s):
    s = re.sub(r"\s+", " ", (s or "").lower().strip())
    return re.sub(r"[^a-záéíóúüñ0-9 ]", "", s)


def test_generated_corpus_keeps_its_guarantees(spark, small_dir):
    rows = gen.generate_corpus(spark, small_dir).collect()
    assert len(rows) == 900
    assert sorted(r["id"] for r in rows) == [f"S{i:06d}" for i in range(1, 901)]
    per_label = Counter(r["category"] for r in rows)
    assert set(per_label.values()) == {150} and len(per_label) == 6
    keys = Counter((_dedup_key(r["title"]), _dedup_key(r["description"])) for r in rows)
    assert max(keys.values()) == 1
    assert all(r["source"] == "synthetic_generator" and r["synthetic"] == "true"
               and r["generator_version"] == "v0.1" for r in rows)
    quotas = {(r["category"], r["family"]): r["quota"] for r in gen.balanced_quotas(spark, small_dir).collect()}
    assert Counter((r["category"], r["template_family"]) for r in rows) == Counter(quotas)
    assert not any("{" in r["title"] or "{" in (r["description"] or "") for r in rows)


def test_a_family_short_of_quota_fails(spark, small_dir, tmp_path):
    # A made-up catalogue: one label, three families, one of which renders a single text.
    folder = str(tmp_path)
    tb.load_table(spark, small_dir, "label_set").where(F.col("ordinal") == 1) \
        .write.parquet(tb.table_path(folder, "label_set"))
    label = tb.load_table(spark, small_dir, "label_set").where(F.col("ordinal") == 1).first()["label"]
    slots = "array<struct<slot:string,values:array<string>>>"
    spark.createDataFrame([
        (label, "fija", 1, ["Titulo fijo"], ["Descripcion fija"], []),
        (label, "otra", 2, ["Error {detalle}"], ["Falla en {detalle}"], [("detalle", ["a", "b", "c", "d"])]),
        (label, "mas", 3, ["Fallo {detalle}"], ["Aviso {detalle}"], [("detalle", ["e", "f", "g", "h"])]),
    ], f"category string, family string, ordinal int, titles array<string>, descriptions array<string>, "
       f"slots {slots}").write.parquet(tb.table_path(folder, "templates"))
    tb.load_table(spark, small_dir, "template_slots").write.parquet(tb.table_path(folder, "template_slots"))
    with pytest.raises(Exception, match="short of quota"):
        gen.generate_corpus(spark, folder, per_label=90)


def test_fingerprints_match_hashlib(spark, small_dir):
    got = {r["path"]: (r["bytes"], r["sha256"]) for r in ev.fingerprint_inputs(spark, small_dir).collect()}
    for name in ("ticket_corpus", "model_weights"):
        path = os.path.abspath(tb.table_path(small_dir, name))
        files = [path] if os.path.isfile(path) else [os.path.join(path, f) for f in os.listdir(path)
                                                      if not f.startswith(("_", "."))]
        for f in files:
            with open(f, "rb") as fh:
                data = fh.read()
            match = [v for k, v in got.items() if k.endswith(f)]
            assert match == [(len(data), hashlib.sha256(data).hexdigest())]


def _terms(title, description):
    text = unicodedata.normalize("NFKD", f"{title or ''} {description or ''}".lower())
    text = "".join(ch for ch in text if not unicodedata.combining(ch))
    words = re.findall(r"(?u)\b\w\w+\b", text)
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def test_vocabulary_matches_direct_count(spark, small_dir):
    train = tb.load_corpus(spark, small_dir).where(F.col("split") == "train").collect()
    df, count = Counter(), Counter()
    for r in train:
        t = _terms(r["title"], r["description"])
        count.update(t)
        df.update(set(t))
    kept = sorted((t for t in df if df[t] >= 2), key=lambda t: (-count[t], t))[:5000]
    n = len(train)
    want = {t: (df[t], count[t], math.log((1 + n) / (1 + df[t])) + 1) for t in kept}
    got = {r["term"]: (r["df"], r["count"], r["idf"]) for r in ev.fit_vocabulary(spark, small_dir).collect()}
    assert set(got) == set(want)
    for t, (d, c, idf) in want.items():
        assert got[t][:2] == (d, c) and math.isclose(got[t][2], idf)


def test_tfidf_rows_are_unit_length(spark, small_dir):
    got = ev.tfidf_weights(spark, small_dir)
    norms = got.groupBy("id").agg(F.sum(F.col("weight") * F.col("weight")).alias("s")).collect()
    assert norms and all(abs(r["s"] - 1) < 1e-9 for r in norms)


def test_split_corpus_writes_disjoint_complete_splits(spark, odd_dir):
    written = rp.split_corpus(spark, odd_dir)
    groups = written.select(F.trim("category").alias("c"), F.trim("template_family").alias("f"), "split").distinct()
    assert groups.groupBy("c", "f").count().where("count > 1").count() == 0
    counts = {(r["label"], r["split"]): r["rows"] for r in cp.split_counts(spark, odd_dir).collect()}
    assert written.count() == sum(counts.values())


def test_numbering_spreads_rows_that_share_a_key(spark):
    # Small partitions would be merged; kept apart, they show how a large table is spread.
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")
    try:
        rows = spark.range(5000).select(F.lit("same").alias("k"), (F.col("id") * 7 % 5000).alias("v"))
        out = number_in_order(rows, ["k", "v"], "n").withColumn("part", F.spark_partition_id()).cache()
        assert out.count() == 5000 and out.where("n <> v + 1").isEmpty()
        assert max(r["count"] for r in out.groupBy("part").count().collect()) < 2500
    finally:
        spark.conf.unset(merge)
