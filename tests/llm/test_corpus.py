"""Joins, searches, filters and extraction on small made-up tables, against brute force."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedqa.llm import hamming_search, main_text, near_duplicates, toxicity


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def copies(spark):
    # Made-up documents: groups of exact copies and of copies with some words changed, and odd rows.
    rng, rows = random.Random(3), [(1000, None), (1001, ""), (1002, "too short"), (1003, "too short"), (None, "no key at all here")]
    for group in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(120)]
        for copy in range(6):
            changed = [w if rng.random() > 0.004 * copy else "changed" for w in words]
            rows.append((10 * group + copy, " ".join(changed)))
    return spark.createDataFrame([(*r, "x", b"y") for r in rows], "doc_id long, text string, node string, tokens binary")


def test_near_duplicates_equal_brute_force(copies):
    sets = {r.doc_id: shingles(r.text) for r in copies.where("doc_id is not null").collect()}
    links = {key: set() for key in sets}
    for a, b in combinations(sets, 2):
        if (both := len(sets[a] & sets[b])) and both >= 0.8 * len(sets[a] | sets[b]):
            links[a].add(b)
            links[b].add(a)
    found = {r.doc_id: r for r in near_duplicates.document_classes(copies).collect()}
    assert {key: found[key].n_links for key in sets} == {key: len(x) for key, x in links.items()}
    assert all(found[a].class_id == found[b].class_id for a in links for b in links[a])
    kept = near_duplicates.drop_near_duplicates(copies)
    assert kept.columns == copies.columns
    least = {r.class_id for r in found.values() if r.doc_id is not None}
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(least)


def test_join_in_several_blocks(copies, monkeypatch):
    whole = sorted(map(repr, near_duplicates.document_classes(copies).collect()))
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    assert sorted(map(repr, near_duplicates.document_classes(copies).collect())) == whole


def test_paths_too_large_for_a_task(copies, monkeypatch):
    whole = sorted(map(repr, near_duplicates.document_classes(copies).collect()))
    monkeypatch.setattr(near_duplicates, "HELD", 3)
    assert sorted(map(repr, near_duplicates.document_classes(copies).collect())) == whole


@pytest.mark.parametrize("seed", range(3))
def test_large_buckets_keep_their_pairs(seed):
    # Made-up sets: 300 pairs at the threshold among 3,000 that all share a passage.
    rng = np.random.default_rng(seed)
    rows = rng.integers(0, 256, (3000, near_duplicates.TOKENS)).astype(np.uint8)
    rows[:, :24] = rows[0, :24]
    for i in range(0, 600, 2):
        rows[i + 1] = rows[i]
        rows[i + 1, rng.choice(near_duplicates.TOKENS, 13, False)] = rng.integers(0, 256, 13)
    links = {frozenset(link) for link in near_duplicates.linked_rows(rows, 77 * seed + 5)}
    assert sum(frozenset((i, i + 1)) in links for i in range(0, 600, 2)) >= 0.99 * 300


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 32))
    vectors[100:180] = vectors[100]  # a large group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [])]
    codes = hamming_search.sign_codes(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
    found = hamming_search.search(codes, F.col("key") % 50 == 0, k=7).collect()
    bits = vectors > 0
    expected = {(q, rank + 1, key, d) for q in range(0, 400, 50) for rank, (d, key) in enumerate(
        sorted((int((bits[q] ^ bits[o]).sum()), o) for o in range(400) if o != q)[:7])}
    assert {(r["query"], r["rank"], r["key"], r["distance"]) for r in found} == expected


def test_toxic_words_are_found_in_altered_forms(spark):
    # Made-up sentences; "grumblefoot" and "snotwaffle" stand for insults.
    rng = random.Random(7)
    clean = ["".join(rng.choice(["ta", "mi", "ron", "sel", "ku", "pa"]) for _ in range(rng.randint(1, 4))) for _ in range(400)]
    docs, labels = [], []
    for i in range(300):
        words = [rng.choice(clean) for _ in range(30)]
        if i % 3 == 0:
            words[rng.randrange(30)] = rng.choice(["grumblefoot", "snotwaffle"])
        docs.append((i, " ".join(words) + "."))
        labels.append((i, int(i % 3 == 0)))
    texts = spark.createDataFrame(docs, "doc_id long, text string")
    learned = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train(texts.where("doc_id < 200"), learned.where("doc_id < 200"))
    scored = toxicity.score(texts.where("doc_id >= 200"), model).join(learned, "doc_id").collect()
    assert np.mean([(r.toxicity >= toxicity.THRESHOLD) == r.toxic for r in scored]) > 0.97
    odd = model.score_texts(["g r u m b l e f o o t", "grumble-foot!", "grummblefoot", "tamiron", "", None])
    assert min(odd[:3]) >= toxicity.THRESHOLD > max(odd[3:]) and odd[4:] == [0, 0]


def test_without_two_classes_all_texts_score_zero(spark):
    texts = spark.createDataFrame([(1, "some words here"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    for labels in (none, spark.createDataFrame([(1, 1)], none.schema), spark.createDataFrame([(1, 0)], none.schema)):
        scored = toxicity.score(texts, toxicity.train(texts, labels)).collect()
        assert [r.toxicity for r in scored] == [0, 0]
    assert toxicity.score(texts.limit(0), toxicity.train(texts.limit(0), none)).count() == 0


def test_kernel_counts_subsequences():
    def weights(word):
        found, marked = {}, f"\0{word}\0"
        for i, j, k in combinations(range(len(marked)), 3):
            if k - i <= toxicity.SPAN:
                triple = marked[i] + marked[j] + marked[k]
                gap = (j - i, k - i)
                found[gap, triple] = found.get((gap, triple), 0) + toxicity.DECAY ** (k - i - 2)
        return found

    def product(a, b):
        return sum(x * y for (_, s), x in weights(a).items() for (_, t), y in weights(b).items() if s == t)

    def norm(word):
        return sum(toxicity.DECAY ** (2 * (gap[1] - 2)) * n for gap, n in Counter(
            (j - i, k - i) for i, j, k in combinations(range(len(word) + 2), 3) if k - i <= toxicity.SPAN).items()) ** 0.5

    words, landmarks = ["stupid", "s2tupid", "weather", "a"], ["stupid", "stoopid"]
    plain = [[product(a, b) / norm(a) / norm(b) for b in landmarks] for a in words]
    assert np.allclose(toxicity.kernel(words, landmarks), plain, atol=1e-6)


def test_main_text(spark):
    menu = "Home News Sport Weather Contact us about our company today"
    end = "copyright by the company all rights are reserved in these years"
    rows = [(i, f"http://a.com/{i}", f"<div>{menu}</div><div><p>text{i} that{i} only{i} page {i} has</div><div>{end}</div>") for i in range(4)]
    rows += [(5, None, None), (6, "http://b.com", "<p>the only page of its host has nothing to compare with"),
             (7, "http://c.com", "<nav>m</nav><article><h1>T &amp; U</h1>x<br>y\n  z<script>var a='</p>'</script>"
                                 "<div class='comments'>c</div><form>f</form></article>w")]
    found = {r.page_id: r.text for r in main_text.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"text{i} that{i} only{i} page {i} has" for i in range(4)}, 5: "",
                     6: "the only page of its host has nothing to compare with", 7: "T & U\nx y z"}


def test_repeats_decide_inside_and_outside_of_articles(spark):
    # Made-up pages: each article holds the same notice without a telling class name.
    notice = "<p>please read our new terms before you go on with this text</p>"
    own = [" ".join(f"{w}{i}" for w in "ab cd ef gh ij kl mn op qr st uv wx yz".split()) for i in range(6)]
    rows = [(i, f"http://a.com/{i}", f"<article><p>{own[i]}</p>{notice}</article><div>more {own[i][::-1]}</div>") for i in range(3)]
    # A copy of an article with one more word is no boilerplate.
    rows += [(3, "http://b.com/3", f"<article><p>{own[3]}</p></article>"), (4, "http://b.com/4", f"<article><p>{own[3]} end</p></article>")]
    found = {r.page_id: r.text for r in main_text.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"{own[i]}\nmore {own[i][::-1]}" for i in range(3)}, 3: own[3], 4: f"{own[3]} end"}


def test_one_page_at_two_addresses_keeps_its_text(spark):
    # Made-up pages without an article element; the second pair differs in an advert only.
    text = "this page stands under two addresses of its host and once more in the table"
    rows = [(1, "http://a.com/1", f"<p>{text}</p>"), (1, "http://a.com/1", f"<p>{text}</p>"), (2, "http://a.com/2", f"<p>{text}</p>"),
            (3, "http://b.com/3", f"<p>{text}</p><div class='ad'>buy</div>"), (4, "http://b.com/4", f"<p>{text}</p>")]
    found = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in found] == [text] * 5


def test_pipeline_keeps_columns(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality_rules", "toxicity", "near_duplicates", "packing"]
    for _, stage in (corpus_pipeline.STAGES[0], corpus_pipeline.STAGES[2]):
        assert stage(spark, docs, sf001).columns == docs.columns


def test_search_holds_only_the_nearest_codes():
    rng = np.random.default_rng(5)
    codes = np.unique(rng.integers(0, 256, (20_000, 8), np.uint8), axis=0)
    rng.shuffle(codes)
    tracemalloc.start()
    found = {}
    for query, place, distance in hamming_search.nearest_codes(codes, codes[:1_500], 5):
        for q, p, d in zip(query.tolist(), place.tolist(), distance.tolist()):
            found.setdefault(q, {})[p] = d
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6
    for q in range(0, 1_500, 50):
        distance = np.bitwise_count(codes ^ codes[q]).sum(1)
        near = np.flatnonzero(distance <= np.sort(distance)[4])
        assert found[q] == dict(zip(near.tolist(), distance[near].tolist()))


def test_shingling_many_words_takes_little_memory():
    # Made-up texts of 500,000 different words.
    shingler, texts = near_duplicates.Shingler(), (" ".join(f"w{i}" for i in range(k, k + 1000)) for k in range(0, 500_000, 1000))
    tracemalloc.start()
    try:
        assert all(len(shingler.shingles(text)) == 996 for text in texts)
        assert tracemalloc.get_traced_memory()[1] < 30e6
    finally:
        tracemalloc.stop()


def test_texts_go_to_workers_once(copies, monkeypatch):
    import corpus_pipeline

    sent = []
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: None)
    monkeypatch.setattr(toxicity, "train", lambda *_: None)
    monkeypatch.setattr(toxicity, "score", lambda docs, _, name: sent.append(docs.columns) or docs.withColumn(name, F.lit(0.0)))
    docs = copies.withColumn("Toxicity", F.lit(1.0))
    assert corpus_pipeline.drop_toxic(copies.sparkSession, docs, "").columns == docs.columns
    assert sent == [docs.columns]


def test_texts_of_white_space_all_stay(spark):
    rows = [(1, "\u00a0\x1f\n"), (2, "\u3000"), (3, None), (4, "\u200b"), (5, "\u200b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()) == [1, 2, 3, 4]


def test_comparing_many_words_takes_little_memory():
    words = [f"word{i * 7919 % 10_007}" for i in range(10_000)]
    landmarks = words[:100]
    tracemalloc.start()
    try:
        found = toxicity.kernel(words, landmarks)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 4 * found.nbytes
    assert np.array_equal(found[-7:], toxicity.kernel(words[-7:], landmarks))
