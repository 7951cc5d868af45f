"""Jobs that prepare the next corpus and reuse resolved tickets, against brute force and their guarantees."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tickettide.functions import text as tx
from tickettide.operators import labelling
from tickettide.operators import release as rl
from tickettide.plans import tickets

CORPUS = ", ".join(f"{c} string" for c in rl.RELEASE_COLUMNS)


def test_equal_texts_are_fully_similar(spark, small_dir):
    found = tickets.similar_resolved_tickets(spark, small_dir)
    assert found.where("similarity > 1 or similarity <= 0 or rank > 5").isEmpty()
    text = tickets.read_tickets(spark, small_dir).select("id", "status", tx.normalized_text().alias("text"))
    resolved = text.where("status = 'resuelto'").select("text").distinct()
    copies = text.where("status <> 'resuelto'").join(resolved, "text").join(found.where("rank = 1"), "id")
    assert copies.where(F.col("similarity") != 1).isEmpty()


def test_only_new_texts_are_offered_for_labels(spark):
    columns = "id bigint, title string, description string"
    rows = [(4, "Error  de", "pago"), (2, "error de", "PAGO"), (3, "known", None), (1, None, " "), (None, "error de", "pago")]
    found = labelling.new_texts(spark.createDataFrame(rows, columns),
                                spark.createDataFrame([("Known ", None)], "title string, description string"))
    assert [tuple(r) for r in found.collect()] == [(2, "error de", "PAGO", 3)]


def test_release_has_each_text_and_id_once(spark):
    def row(i, title, label="a", family="f"):
        return i, title, "text", label, "s", "true", family, None

    rows = [row("S000009", "one"), row(" S000009 ", "two"), row(None, "three"), row("S000001", "three"), row(" ", "four"),
            row("S000002", "five"), row("S000003", "FIVE", "b"), row("S000004", " "), row("S000005", "six", "c"),
            row("S000006", "seven", " a "), row("S000006", "seven", " a ")]
    labels = spark.createDataFrame([("a", 0), ("b", 1)], "label string, ordinal int")
    judged = rl.judge_rows(spark.createDataFrame(rows, CORPUS), labels)
    reasons = {(r["title"], r["reason"]) for r in judged.where("reason is not null").collect()}
    assert reasons == {("five", "conflicting_labels"), ("FIVE", "conflicting_labels"), (" ", "blank_title"), ("six", "unknown_category")}
    released = rl.release(judged)
    got = sorted(tuple(r) for r in released.select("id", "title", "category").collect())
    assert got == [("S000001", "three", "a"), ("S000006", "seven", "a"), ("S000009", "one", "a"),
                   ("S000010", "four", "a"), ("S000011", "two", "a")]
    again = rl.release(rl.judge_rows(released, labels))
    assert sorted(map(str, again.collect())) == sorted(map(str, released.collect()))
