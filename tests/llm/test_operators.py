"""The training-data operators against brute force, exact round trips and held-out accuracy.

All texts, pages and vectors in here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tickettide.llm import (archive, contamination, jaccard, language_model, main_text, packing, quality, toxicity,
                            url_filter, vector_search)
from tickettide.llm.url_examples import LABELLED

DOCUMENTS = "doc_id bigint, text string, score string, row int"
WORDS = [a + b for a in "ba de fi go lu mi no pa re su ta vo".split() for b in "ran lin dor mek sol tip".split()]


def words(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Prose with near copies, repeated rows and empty, blank and long texts."""
    pick = random.Random(5)
    rows: list[tuple[int | None, str | None]] = []
    for i in range(60):
        prose = [pick.choice(WORDS) for _ in range(pick.randint(1, 120))]
        rows.append((i, " ".join(prose)))
        for copy in range(i % 4):
            changed = list(prose)
            changed[pick.randrange(len(changed))] = "changed"
            rows.append((100 + 4 * i + copy, " ".join(changed).capitalize()))
    long = " ".join(pick.choice(WORDS) for _ in range(120_000))
    return [*rows, rows[0], rows[7], (900, None), (901, ""), (902, " \n\t "), (903, "¡Éa!"), (904, long), (905, long)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, text, "clash", 1) for i, text in texts], DOCUMENTS)


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80), (1, 60)])
def test_near_duplicates_equal_all_pairs(documents, texts, n, percent):
    sets = {}
    for i, text in texts:
        found = words(text, r"[^\x20\x09-\x0D]+")
        sets[i] = {tuple(found[k:k + n]) for k in range(max(1, len(found) - n + 1))} if found else set()
    group = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    got = sorted(tuple(r) for r in jaccard.near_duplicates(documents, n, percent).collect())
    assert got == sorted((i, len(sets[i]), group[i]) for i, _ in texts)


def test_large_groups_are_joined_in_blocks(documents, monkeypatch):
    whole = sorted(jaccard.near_duplicates(documents, 4, 85).collect())
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 2)
    monkeypatch.setattr(jaccard, "PAIRED_SETS", 2)
    assert sorted(jaccard.near_duplicates(documents, 4, 85).collect()) == whole


def test_texts_apart_from_their_hub_still_find_each_other(spark, monkeypatch):
    # Two families share a long passage, so they land in one group, but are too different for a link.
    passage = " ".join(f"p{k}" for k in range(60))
    rows = [(i, f"{passage} " + " ".join(f"{'ab'[i % 2]}{k}" for k in range(40)) + f" end{i}") for i in range(40)]
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 4)
    monkeypatch.setattr(jaccard, "PAIRED_SETS", 3)
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 4, 85)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: i % 2 for i, _ in rows}


def test_contamination_equals_a_plain_search(spark, documents, texts):
    passage = texts[20][1].split()
    items = [(1, " ".join(passage[:30])), (2, "¡éa!"), (10, " ".join(passage[5:25]).upper()), (3, None), (4, ""), (5, "absent words")]
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    expected = []
    for i, text in texts:
        found, hit, ids = words(text, pattern), set(), []
        for item, wanted in items:
            item_words = words(wanted, pattern)
            size = min(13, len(item_words))
            windows = {tuple(item_words[k:k + size]) for k in range(len(item_words) - size + 1)} if size else set()
            at = [k for k in range(len(found)) if tuple(found[k:k + size]) in windows]
            hit.update(k + j for k in at for j in range(size))
            ids += [str(item)] * bool(at)
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        expected.append((i, len(found), len(hit), sorted(ids), digest, bool(hit) and 20 * len(hit) >= len(found)))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = contamination.contamination(documents, benchmark, without_spans=True)
    assert sorted(tuple(r)[:-1] for r in got.collect()) == sorted(expected)
    cleaned = contamination.contamination(got.select("doc_id", "text"), benchmark).agg(F.sum("n_hit")).first()[0]
    assert cleaned == 0
    kept = contamination.uncontaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(x[0] for x in expected if not x[-1])


def test_large_benchmarks_are_looked_up_in_parts(spark, documents, texts, monkeypatch):
    items = [(str(k), " ".join(texts[k][1].split()[:40])) for k in range(0, 60, 3)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")

    def found():
        rows = contamination.contamination(documents, benchmark, without_spans=True).collect()
        return sorted(map(str, rows)), sorted(map(str, contamination.uncontaminated(documents, benchmark).collect()))

    whole = found()
    monkeypatch.setattr(contamination, "MAX_BENCHMARK_WORDS", 200)
    monkeypatch.setattr(contamination, "HELD_PIECES", 2)
    assert len(contamination.read_benchmark(benchmark, 13)) > 2
    assert found() == whole


def test_archives_round_trip(spark, tmp_path):
    page = "<p>" + "made-up text " * 100
    rows = [(1, "http://a.example/ b\r\nX: y", page), (2, None, page), (3, "http://c.example/é", page), (4, "u", "short"),
            (5, "v", "short"), (6, "w", None), (7, "x", "é" * 3000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r["page_id"]: r for r in archive.read_archives(archive.write_archives(pages, str(tmp_path / "warc"))).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        payload, found = (html or "").encode(), got[page_id]
        assert (found["payload_bytes"], found["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert found["refers_to"] == (3 if page_id in (1, 2) else None)
        assert found["html"] == (None if page_id in (1, 2) else html or "")
    assert archive.read_archives(archive.write_archives(pages.limit(0), str(tmp_path / "none"))).count() == 0


def test_vector_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 60)
    monkeypatch.setattr(vector_search, "LEAF_VECTORS", 8)
    pick = random.Random(3)
    rows = [(i, [pick.choice([-0.5, 0.0, 0.25, 0.75]) for _ in range(6)]) for i in range(300)]
    odd = [(1000, None), (1001, [None] * 6), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6), (1050, [0.5]), (None, [0.5] * 6)]
    # Copies of rows, and an id on several vectors, as queries and as candidates.
    rows += [rows[3], rows[50], rows[50], (100, [0.75] * 6), (100, [-0.5] * 6)]
    vectors = spark.createDataFrame([(i, v, "clash", 1) for i, v in rows + odd],
                                    "vec_id bigint, embedding array<float>, row string, size int")
    expected = []
    for at, (query, q) in enumerate(rows):
        if query % 50:
            continue
        scores = sorted((-sum(int(256 * a) * int(256 * b) for a, b in zip(q, v, strict=True)), i)
                        for other, (i, v) in enumerate(rows) if other != at)
        expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, vector_search.top_products(vector_search.quantised(vectors)).collect())) == sorted(expected)


def test_vector_search_without_vectors(spark):
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert vector_search.top_products(vector_search.quantised(empty)).collect() == []


def test_url_rules_and_scores(spark):
    rules = [url_filter.Rule.parse(*x) for x in (("block", "net/"), ("allow", "example.net/en/"))]
    urls = ["http://A.Example.NET/en/1?q=/x", "https://b.example.net/de/#/en/", "http://notnet/en/", None, "no scheme", "http://x.net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    weights = url_filter.train(spark.createDataFrame(LABELLED, "url string, blocked int"))
    got = [tuple(r)[1:4] for r in url_filter.judge(pages, rules, weights).orderBy("page_id").collect()]
    assert got == [("a.example.net", "/en/1", "example.net/en/"), ("b.example.net", "/de/", "net/"), ("notnet", "/en/", None),
                   ("", "", None), ("", "", None), ("x.net", "", None)]
    unseen = spark.createDataFrame([(1, "http://my-casino.example.org/en/1"), (0, "http://bakery.example.org/en/1")], "page_id int, url string")
    assert {r["page_id"]: r["verdict"] for r in url_filter.judge(unseen, rules, weights).collect()} == {1: "block", 0: "allow"}


def test_batches_hold_every_token_once(documents, texts):
    counts = packing.token_counts(documents)
    packed = packing.pack(counts, buckets=4, batch_tokens=3000, max_length=1000)
    assert packed.agg(F.sum("n_tokens")).first()[0] == counts.agg(F.sum("n_tokens")).first()[0]
    batches = packed.groupBy("batch").agg(F.count("*").alias("n"), F.min("padded_length").alias("a"),
                                         F.max("padded_length").alias("b"), F.max("n_tokens").alias("most")).collect()
    assert all(r["a"] == r["b"] >= r["most"] and r["n"] * r["b"] <= 3000 for r in batches)
    assert packing.pack(counts.limit(0)).count() == 0


def test_bucket_bounds_are_the_best(spark):
    import itertools

    import numpy as np

    pick = np.random.default_rng(2)
    for _ in range(20):
        lengths = np.unique(pick.integers(1, 40, 9))
        counts = pick.integers(1, 20, len(lengths))

        def padded(bounds, lengths=lengths, counts=counts):
            return sum(min(b for b in bounds if b >= x) * c for x, c in zip(lengths, counts, strict=True))

        best = min(padded((*some, lengths[-1])) for some in itertools.combinations(lengths[:-1], 2))
        assert padded(packing.best_bounds(lengths, counts, 3)) == best


def test_main_text_keeps_only_the_article():
    page = """<html><head><title>t</title></head><body><header>Site</header><nav><a href="/">Home</a></nav>
      <div class="ad-box">Buy</div><article><h1>Title &amp; more</h1><p>First<br>line <b>bo</b>ld.<p>Yes.
      <script>var x="</p>";</script><div id="comments"><p>I disagree</p></div></article><footer>&copy;</footer>"""
    assert main_text.main_text(page) == "Title & more\n\nFirst line bold.\n\nYes."
    plain = "<div>Menu</div><hr><hr><div>" + "Long text. " * 20 + "</div><div>End.</div>"
    assert "Long text." in main_text.main_text(plain)
    assert [main_text.main_text(x) for x in (None, "", "<p>", "<", "short")] == ["", "", "", "<", "short"]


def test_no_text_is_lost_after_empty_elements():
    for empty in ('<svg class="i"/>', "<math/>", "<!-->", "<!--->", "<svg><path d='x'/></svg>", "<!-- a > b -->", "<br/>"):
        assert main_text.main_text(f"<article><p>One</p>{empty}<p>Two</p></article>") == "One\n\nTwo"


@pytest.mark.parametrize("element", ["article", "div", "section"])
def test_the_element_around_the_densest_text_is_the_article(element):
    text = ("Long text. " * 20).strip()
    short = "".join(f"<p>Point {k}.</p>" for k in range(8))
    page = (f"<body><div>Menu</div><div>Search</div><{element}><h1>Title</h1><div><p>{text}</p></div>{short}"
            f"<p>{text}</p>{short}</{element}><div>One</div><div>Two</div><div>Three</div></body>")
    points = [f"Point {k}." for k in range(8)]
    assert main_text.main_text(page).split("\n\n") == ["Title", text, *points, text, *points]


def test_pages_keep_their_rows(spark):
    long = "<article>" + "<p>Some text of a long page.</p>" * 20_000 + "</article>"
    rows = [(1, "u", "<p>One</p>"), (1, "u", "<p>One</p>"), (2, None, None), (None, "v", ""), (3, "w", long)]
    pages = spark.createDataFrame([(*x, "clash", 7) for x in rows], "page_id bigint, url string, html string, text string, n_chars int")
    got = sorted(main_text.extract(pages).collect(), key=str)
    assert [tuple(r)[:2] for r in got] == sorted((x[:2] for x in rows), key=lambda x: f"Row(page_id={x[0]}")
    assert {r["page_id"]: (r["text"], r["n_chars"]) for r in got if r["page_id"] != 3} == {1: ("One", 3), 2: ("", 0), None: ("", 0)}
    assert [r["n_chars"] for r in got if r["page_id"] == 3] == [20_000 * 25 + 19_999 * 2]
    assert main_text.extract(pages.limit(0)).collect() == []


def test_names_that_only_mention_a_part_keep_their_text():
    body = "<p>" + "Long text. " * 20 + "</p>"
    text = ("Long text. " * 20).strip()
    comments = ('<div id="comments" class="comments-area"><p>I disagree</p>'
                '<article class="comment-body"><p>So do I, and at length, as always in here.</p></article></div>')
    for name in ("post comment-status-open", "header", "related"):
        assert main_text.main_text(f'<article class="{name}">{body}</article>{comments}') == text
    assert main_text.main_text(f'<main class="has-sidebar">{body}</main><div class="sidebar">Latest</div>') == text
    for name in ("no-sidebar", "left-sidebar", "page search"):
        assert main_text.main_text(f'<div class="{name}">{body}</div><div class="site-footer">Imprint</div>') == text
    section = f'<article><h2 id="social">Social</h2><div id="social-impact">{body}</div><div class="share">Tell all</div></article>'
    assert main_text.main_text(section) == f"Social\n\n{text}"
    assert main_text.main_text(f'<article><div class="header"><h1>Title</h1></div>{body}</article>') == f"Title\n\n{text}"


def test_classifiers_learn_from_document_labels(spark):
    pick = random.Random(8)
    rows, labels = [], []
    for i in range(3000):
        prose = [pick.choice(WORDS) + pick.choice([".", "", "", ""]) for _ in range(40)]
        toxic, poor = i % 5 == 0, i % 3 == 0
        if toxic:
            prose[pick.randrange(40)] = "grumpf" + pick.choice(["", "en", "ig"])
        rows.append((i, " ".join(x + "***" * poor for x in prose)))
        labels.append((i, int(not poor), int(toxic)))
    documents = spark.createDataFrame([*rows, (None, None), (5000, "")], "doc_id bigint, text string")
    known = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    for model, label in ((toxicity, "toxic"), (quality, "quality")):
        weights = model.train(documents, known.where("doc_id < 2500"))
        tested = model.score(documents, weights).join(known.where("doc_id >= 2500"), "doc_id")
        right = tested.where((F.col("score") >= 0.5).cast("int") == F.col(label)).count()
        assert right >= 490
        assert model.score(documents, weights).where("score between 0 and 1").count() == 3002
        assert not model.train(documents.limit(0), known).any()
    found = toxicity.score(documents, toxicity.train(documents, known)).where("size(offending) > 0").first()
    assert all("grumpf" in sentence for sentence in found["offending"])


def test_long_clean_texts_are_not_toxic(spark):
    pick = random.Random(4)
    rows = [(i, " ".join(pick.choice(WORDS) + "." * (k % 4 == 3) for k in range(40)) + " grumpf" * (i % 5 == 0)) for i in range(1000)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows], "doc_id bigint, toxic int")
    weights = toxicity.train(spark.createDataFrame(rows, "doc_id bigint, text string"), labels)
    clean = " ".join(pick.choice(WORDS) + "." for _ in range(20_000))
    long = spark.createDataFrame([(1, clean), (2, clean + " grumpf")], "doc_id bigint, text string")
    assert [r["doc_id"] for r in toxicity.harmless(long, weights).collect()] == [1]
    assert {r["doc_id"]: r["score"] >= 0.5 for r in toxicity.score(long, weights).collect()} == {1: False, 2: True}


def test_language_model_counts_and_prefers_known_text(spark, documents, texts, monkeypatch):
    import math
    from collections import Counter

    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 20)
    training = documents.where("doc_id % 2 = 0")
    tokens = [(i, [*words(text, r"[^\x20\x09-\x0D]+"), None]) for i, text in texts]
    counts = Counter(t for i, found in tokens if i % 2 == 0 for t in found)
    total, distinct = sum(counts.values()), len(counts)
    got = sorted(tuple(r) for r in language_model.score(documents, training).collect())
    for (i, found), row in zip(sorted(tokens, key=lambda x: (x[0], len(x[1]))), got, strict=True):
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in found)
        assert row[:4] == (i, len(found), sum(counts[t] > 0 for t in found), total)
        assert row[4] == pytest.approx(base) and row[5] <= 0
    assert language_model.score(documents, training.limit(0)).where("n_known > 0").count() == 0


def test_language_model_parts_stay_small_as_text_grows(spark, documents, monkeypatch):
    monkeypatch.setattr(language_model, "PART_BYTES", 1 << 10)
    few, many = (language_model.part_bits(x) for x in (documents, documents.union(documents).union(documents).union(documents)))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0]
    assert many == few + 2 and size / 2**few < 1 << 10
    sizes = language_model.count_ngrams(documents, few).select(F.octet_length("filter").alias("n")).agg(F.max("n"), F.sum("n")).first()
    assert sizes[0] < sizes[1] / 100
    assert language_model.part_bits(documents.limit(0)) == language_model.PART_BITS


def test_language_model_keeps_every_ngram(spark, documents, texts, monkeypatch):
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(language_model, "CHUNK_BYTES", 1 << 16)
    model = language_model.count_ngrams(documents, 8).collect()
    _, *found = language_model.sequences(pa.array([text for _, text in texts]))
    for size, keys in enumerate(found, 1):
        keys, counts = np.unique(keys, return_counts=True)
        part = keys >> np.uint64(56)
        for row in (r for r in model if r["size"] == size):
            bits, own = np.frombuffer(row["filter"], np.uint8), part == row["part"]
            assert (language_model.level_of(bits, keys[own]) >= language_model.levels(counts[own])).all()
            assert np.unpackbits(bits).mean() < 0.5
    # A bigram seen once makes its text likelier than the same words in another order.
    learned = spark.createDataFrame([(1, " ".join(WORDS))], "doc_id bigint, text string")
    both = spark.createDataFrame([(1, " ".join(WORDS)), (2, " ".join(WORDS[::-1]))], "doc_id bigint, text string")
    scores = {r["doc_id"]: r["score"] for r in language_model.score(both, learned).collect()}
    assert scores[1] > scores[2] + 10


def test_a_shared_id_costs_no_unique_text(spark):
    import corpus_pipeline

    copied, own = " ".join(WORDS), " ".join(WORDS[::-1])
    rows = [(1, copied), (2, copied + " more"), (2, own), (3, copied), (3, copied), (4, "alone"), (4, "alone"), (5, ""), (None, copied)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, copied), (2, own), (4, "alone"), (5, ""), (None, copied)], key=str)
