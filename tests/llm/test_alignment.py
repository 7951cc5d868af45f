"""Token alignment against a plain walk over each text. All texts in here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from tickettide.llm import alignment

WORDS = "the red signal café naïve 日本語 tokens’ end, don't stop: 12345 x_y <|endoftext|> <s> ends.\nNew\tline 🙂🙂".split(" ")


@pytest.fixture(scope="module")
def files() -> tuple[bytes, bytes]:
    folder = os.environ["TOKENIZER_DIR"]
    return tuple(open(os.path.join(folder, name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    pick = random.Random(3)
    rows = [(i, " ".join(pick.choice(WORDS) for _ in range(pick.randint(1, 40)))) for i in range(50)]
    odd = [None, "", " ", "  two  spaces ", " first", "last ", "a   b", "\n \n x", "▁", "a▁b", "é à ü", "　 字 字  z",
           "aaaa" * 3000, "日本" * 2000, "\x1c \x85 q", "''s 's 'll  're", "word\r\n  word \t tab "]
    return [*rows, rows[0], (None, "no id"), *((100 + i, text) for i, text in enumerate(odd)),
            (900, " ".join(pick.choice(WORDS) for _ in range(60_000)))]


def expected(files, texts) -> list[tuple]:
    """Each text encoded whole, cut wherever tokens of both tokenizers end."""
    a, b = alignment.ByteTokens(files[0]), alignment.PieceTokens(files[1])
    documents, found = Counter(), []
    for i, text in texts:
        groups, links = [], Counter()
        ids = (a.encode([" " + text])[0], b.encode([" " + text])[0]) if text else ([], [])
        joined = [b"".join(side.tokens[k] for k in x) for side, x in zip((a, b), ids, strict=True)]
        if text and joined == [(" " + text).encode()] * 2:
            ends = []
            for side, x in zip((a, b), ids, strict=True):
                at, held = 0, []
                for k in x:
                    at += len(side.tokens[k])
                    held.append((at, k))
                ends.append(held)
            shared = sorted({at for at, _ in ends[0]} & {at for at, _ in ends[1]})
            by_cut = [defaultdict(list), defaultdict(list)]
            for side in (0, 1):
                k = 0
                for at, token in ends[side]:
                    k += at > shared[k]
                    by_cut[side][k].append(token)
            groups = [(by_cut[0][k], by_cut[1][k]) for k in range(len(shared))]
            for x, y in groups:
                links.update((p, q) for p in x for q in y)
        else:
            ids = ([], [])
        documents.update(links.keys())
        found.append((i, ids, groups, links))
    most = Counter()
    for (p, _), n in documents.items():
        most[p] = max(most[p], n)
    rows = []
    for i, ids, groups, links in found:
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows.append((i, len(ids[0]), len(ids[1]), len(groups), links.total(),
                     sum(n for pair, n in links.items() if documents[pair] == most[pair[0]]),
                     sum(n * documents[pair] for pair, n in links.items()),
                     hashlib.sha256(written.encode()).hexdigest() if written else "", written))
    return rows


@pytest.mark.parametrize("frequent", [alignment.FREQUENT_PAIRS, 40])
def test_alignment_equals_a_plain_walk(spark, files, texts, frequent, monkeypatch):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    documents = spark.createDataFrame([(i, text, "clash", 1) for i, text in texts], "doc_id bigint, text string, pairs string, row int")
    got = alignment.align(documents, *files, with_groups=True).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected(files, texts)))


def test_no_documents(spark, files):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.align(empty, *files).collect() == []


def test_long_groups_are_linked_in_steps(files, monkeypatch):
    a, b = alignment.ByteTokens(files[0]), alignment.PieceTokens(files[1])
    words = [(" " + x).encode() for x in ("日本" * 300, "🙂" * 50, "naïveté", "12345678901234567890")]
    whole = alignment.align_words(a, b, words)
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", 7)
    steps = alignment.align_words(a, b, words)
    assert (whole.links == steps.links).all() and (whole.times == steps.times).all()


def test_every_token_leads_to_the_last_of_its_group():
    import numpy as np

    # Bytes 0-3 hold A: [0,2) [2,4) and B: [0,3) [3,4); bytes 4-5 one token each.
    assert alignment.last_overlaps(np.array([2, 4, 6]), np.array([3, 4, 6])).tolist() == [1, 1, 2, 1, 1, 2]
