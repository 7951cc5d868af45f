"""Accent folding and search against Python's Unicode data. All texts are made up for the tests."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import functions as F

from tickettide.functions import text as tx
from tickettide.operators import tickets as tk


def test_folding_equals_full_decomposition_of_every_character(spark):
    characters = [chr(cp) for cp in range(1, sys.maxunicode + 1)
                  if not 0xD800 <= cp <= 0xDFFF and unicodedata.category(chr(cp)) not in ("Cn", "Co")]
    rows = spark.createDataFrame([(i, "".join(characters[i:i + 64])) for i in range(0, len(characters), 64)], "i int, t string")
    for row in rows.repartition(8).select("t", tx.fold_accents(F.col("t")).alias("folded")).collect():
        want = "".join(ch for ch in unicodedata.normalize("NFKD", row["t"]) if not unicodedata.combining(ch))
        assert row["folded"] == want


def test_terms_of_decomposed_scripts(spark):
    rows = spark.createDataFrame([("한국어 Año 𝐚𝐛𝐜 ﬁn ㎏",)], "t string")
    got = rows.select(tx.classifier_words(F.col("t"))).first()[0]
    assert got == [unicodedata.normalize("NFKD", "한국어"), "ano", "abc", "fin", "kg"]


def test_search_ignores_composition_and_width(spark):
    texts = ["오류 한국어", unicodedata.normalize("NFD", "오류 한국어"), "CÓDIGO 50% x", "codigo 50 x", "a_b", "axb", "line\nbreak", "ΟΔΟΣ"]
    tickets = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "id int, title string, description string")

    def found(search):
        return sorted(r["id"] for r in tk.search_tickets(tickets, search).collect())

    assert found("한국") == found(unicodedata.normalize("NFD", "한국")) == [0, 1]
    assert found("código") == found("ＣＯＤＩＧＯ") == [2, 3]
    assert found("50％") == found("50\\%") == [2]
    assert found("50%x") == [2, 3]
    assert found("a_b") == [4, 5] and found("a\\_b") == [4]
    assert found("line_break") == [6] and found("οδός") == [7]
