"""Divergence of sources against a plain count. All texts in here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tickettide.llm import divergence

WORDS = [a + b for a in "ba dé fi go lu ñi pa 日".split() for b in "ran lin dor mek sol".split()]
SCHEMA = "doc_id bigint, text string, lang string, source string, term string, n int"


def expected(rows: list[tuple], least: int, k: int) -> list[tuple]:
    texts = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+",
              re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))) for _, text, lang, source, *_ in rows]
    out = []
    for lang in {x[0] for x in texts}:
        mine = [x for x in texts if x[0] == lang]
        seen = Counter(t for _, _, found in mine for t in set(found))
        kept = {t for t, n in seen.items() if n >= least}
        counts = {s: Counter(t for _, of, found in mine if of == s for t in found if t in kept) for s in {x[1] for x in mine}}
        whole = sum(counts.values(), Counter())

        def share(count: Counter, t: str, size: int = len(kept)) -> int:
            return 1 + 10**9 * (count[t] + 5) // (count.total() + 5 * size)

        for source, count in counts.items():
            pairs = [(-sum(abs(share(count, t) - share(other, t)) for t in kept), name.encode())
                     for name, other in counts.items() if name != source]
            terms = [(share(whole, t) - share(count, t), t.encode()) for t in kept if count[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(x for x in terms if x[0] < 0)[:k])):
                out += [(lang, source, part, item.decode(), -value, at) for at, (value, item) in enumerate(values, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    pick = random.Random(11)
    rows = []
    for i in range(300):
        lang, source = pick.choice(["en", "en", "fr", None]), pick.choice(["hot", "hot", "hot", "a", "b", "é", None])
        liked = WORDS[len(source or "") * 3:][:15]
        text = " ".join(pick.choice(liked if pick.random() < 0.4 else WORDS) for _ in range(pick.randint(0, 60)))
        rows.append((i, text.title() if i % 3 else text, lang, source, "clash", 1))
    long = " 7".join(pick.choice(WORDS) for _ in range(100_000))
    return [*rows, rows[0], rows[0], (400, None, "fr", "silent", None, None), (401, "", "de", "only", None, None),
            (402, "new words", "de", "other", None, None), (403, long, "en", "a", None, None)]


@pytest.mark.parametrize(("least", "k", "counts_per_part"), [(30, 50, 200_000), (5, 3, 40), (1, 1, 10)])
def test_divergence_equals_a_plain_count(spark, rows, least, k, counts_per_part, monkeypatch):
    monkeypatch.setattr(divergence, "PART_COUNTS", counts_per_part)
    monkeypatch.setattr(divergence, "SHARES_AT_ONCE", 50)
    got = divergence.divergence(spark.createDataFrame(rows, SCHEMA), least, k).collect()
    assert sorted(map(tuple, got)) == expected(rows, least, k)


def test_no_documents(spark):
    assert divergence.divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_skyband_equals_all_comparisons():
    pick = np.random.default_rng(4)
    n, common, place = pick.integers(0, 40, 1500), pick.integers(0, 40, 1500), pick.permutation(1500)
    beaten = ((n[:, None] >= n) & (common[:, None] <= common) & (place[:, None] < place)).sum(0)
    for k in (1, 7, 50):
        assert sorted(divergence.skyband(n, common, place, k)) == np.flatnonzero(beaten < k).tolist()
