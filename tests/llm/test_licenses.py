"""Licence notices against a plain search. All texts in here are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from tickettide.llm import licenses, queries

WORDS = ("under the mit license apache version 2 cc by nc licensed gnu general lesser public hereby granted free copy and "
         "café 日本 plain words of some other kind that fill a text").split()
SCHEMA = "doc_id bigint, text string, label string, notices int"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    pick = random.Random(8)
    grant = licenses.NOTICES[-3].text
    texts = [" ".join(pick.choice(WORDS) for _ in range(pick.randint(0, 80))) for _ in range(150)]
    texts += [None, "", "...", "Released under the MIT License.", "under the mit license " * 40, "CC-BY-NC 4.0",
              f"Some words first. {grant.upper()} and some after.", "* ".join(grant.replace("merge, ", "").split(" ")),
              "Licensed under the GNU Lesser General Public License", " ".join(pick.choice(WORDS[20:]) for _ in range(90_000)) +
              " Apache License, Version 2.0", texts[0]]
    return [(i, text, "clash", 1) for i, text in enumerate(texts)] + [(0, texts[0], None, None), (None, "cc by nc", None, None)]


def test_notices_equal_a_comparison_of_all_blocks(spark, rows):
    got = {str(r["doc_id"]): r for r in licenses.find_notices(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text, *_ in rows:
        found, row = words(text), got[str(i)]
        assert row["n_words"] == len(found)
        places, blocks = [], []
        for notice in (*licenses.PHRASES, *licenses.NOTICES):
            wanted = words(notice.text)
            if notice.phrase:
                places += [(k, notice.label) for k in range(len(found)) if found[k:k + len(wanted)] == wanted]
                continue
            step = 8
            while step < len(wanted):
                step *= 2
            for first in range(0, max(len(found), 1), step):
                block = set(found[first:first + 2 * step])
                if 100 * len(block & set(wanted)) >= notice.percent * len(set(wanted)):
                    blocks.append((step, first, min(first + 2 * step, len(found)) - 1, notice.label, set(wanted), len(block & set(wanted))))
        blocks = [b for b in blocks if not any(b[:3] == c[:3] and b[4] < c[4] for c in blocks)]
        assert [tuple(x)[::-1] for x in row["phrases"]] == sorted(places)
        assert sorted((x["first"], x["last"], x["label"], x["share"]) for x in row["notices"]) == sorted(
            (first, last, label, shared / len(wanted)) for _, first, last, label, wanted, shared in blocks)


def test_statements_of_documents(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = {rows[r["doc_id"]][1]: r.asDict() for r in queries.license_statements(spark, str(tmp_path)).where("doc_id > 149").collect()}
    row = got["Released under the MIT License."]
    assert (row["n_base"], row["first_word"], row["last_word"], row["base_labels"], row["labels"], row["score"]) == (1, 1, 1, "mit", "mit", 1.0)
    row = got["under the mit license " * 40]
    assert (row["n_base"], row["first_word"], row["last_word"]) == (40, 0, 156)
    row = got["Licensed under the GNU Lesser General Public License"]
    assert (row["n_base"], row["first_word"], row["base_labels"], row["labels"], row["score"]) == (0, None, "", "lgpl", 1.0)
    assert (got[None]["labels"], got[None]["score"], got[""]["n_words"]) == ("", 0.0, 0)
    assert [got[text]["labels"] for text in got if text and "merge" in text.lower()] == ["mit"]


def test_no_documents(spark):
    assert licenses.find_notices(spark.createDataFrame([], SCHEMA)).collect() == []
