"""Near-duplicates by sketches against whole comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from feedqa.llm import graphs, sketches

SCHEMA = "doc_id long, text string, id long, value string, class int"


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def expected(rows):
    sets = [shingle_set(text) for _, text in rows]
    root = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            root = [root[i] if r == root[j] else r for r in root]
    least = {r: min((k for (k, _), own in zip(rows, root) if own == r and k is not None), default=None) for r in root}
    return sorted(map(repr, ((k, len(s), least[r], k == least[r]) for (k, _), s, r in zip(rows, sets, root))))


@pytest.fixture(scope="module")
def rows():
    # Groups of copies with more and more changed words, texts that share a passage, and odd rows.
    rng, rows = random.Random(5), []
    for group in range(8):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([30, 150, 400]))]
        for copy in range(12):
            changed = [w if rng.random() > 0.003 * copy else "changed" for w in words]
            rows.append((100 * group + copy, " ".join(changed)))
    passage = [f"p{i}" for i in range(90)]
    rows += [(1000 + i, " ".join(passage + [f"own{i}x{k}" for k in range(i)])) for i in range(40)]
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "Too Short"), (2004, "too\tshort"), (2004, "too short"), (None, "no key"),
             (None, "No key"), (None, "alone"), (2005, "ÄB c d e f"), (2006, "äb c d e f"), (2007, "x" * 100_000), (2008, "x" * 100_000 + "\n")]
    return rows


def found(spark, rows):
    docs = spark.createDataFrame([(*row, 1, "v", 2) for row in rows], SCHEMA).repartition(5)
    return sorted(repr(tuple(r)) for r in sketches.near_duplicates(docs).collect())


def test_equals_comparison_of_all_pairs(spark, rows):
    assert found(spark, rows) == expected(rows)
    assert found(spark, []) == []


def test_lists_and_classes_dealt_over_several_tasks(spark, rows, monkeypatch):
    monkeypatch.setattr(sketches, "LIST_ROWS", 4)
    monkeypatch.setattr(sketches, "BLOCK", 4000)
    monkeypatch.setattr(sketches, "HUBS", 1)
    assert found(spark, rows) == expected(rows)


def test_estimate_is_exact_for_small_sets_and_close_for_large_ones():
    rng = np.random.default_rng(1)

    def sketch(values):
        kept = np.full(sketches.RETAINED, 2 ** 31 - 1, np.int32)
        least = np.sort(values)[:sketches.RETAINED]
        kept[:len(least)] = least
        return kept

    pool = rng.choice(2 ** 31 - 2, 4000, False).astype(np.int32)
    small = sketches.estimated_similarity(sketch(pool[:40])[None], sketch(pool[10:50])[None])
    assert small[0] == 30 / 50
    large = [sketches.estimated_similarity(sketch(own[:900])[None], sketch(own[100:1000])[None])[0]
             for own in (rng.permutation(pool) for _ in range(200))]
    assert abs(np.mean(large) - 0.8) < 0.01


def test_components_of_a_star_a_chain_and_loops(spark):
    edges = [(0, i) for i in range(1, 3000)] + [(i, i + 1) for i in range(5000, 5100)] + [(7, 7), (9000, 9001), (9001, 9000), (8000, 8000)]
    got = {r.node: r.root for r in graphs.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(3000)}, **{i: 5000 for i in range(5000, 5101)}, 9000: 9000, 9001: 9000}


def test_few_texts_without_a_partner_are_joined(spark):
    rows = spark.range(20_000).selectExpr("if(id = 7, null, xxhash64(id)) as row", "id")
    keys = rows.where("id % 100 = 7").unionByName(rows.where("id = 107"))
    kept = [r.id for r in graphs.maybe_among(rows, keys, "row").collect()]
    wanted = set(range(107, 20_000, 100))
    assert wanted <= set(kept) and len(kept) == len(set(kept)) < 2 * len(wanted)


def test_only_documents_with_candidates_are_compared(spark, rows, monkeypatch):
    joined, filtered = [], graphs.maybe_among
    monkeypatch.setattr(sketches, "maybe_among", lambda *given: joined.append(filtered(*given)) or joined[-1])
    alone = [(5000 + i, " ".join(f"only{i}x{k}" for k in range(20))) for i in range(300)]
    found = sketches.near_duplicates(spark.createDataFrame([*rows, *alone], "doc_id long, text string"))
    assert sorted(map(repr, map(tuple, found.collect()))) == expected([*rows, *alone])
    assert joined[0].where("text like 'only%'").count() < 30
