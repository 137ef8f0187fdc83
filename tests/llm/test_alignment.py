"""Alignment of two tokenizers against whole texts tokenised by the libraries themselves."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedqa.llm import alignment
from feedqa.llm.texts import read_definition, tokenizer_path
from feedqa.session import shared_root

# Made-up texts: line ends of all kinds, special tokens as text, marks, and texts without spaces.
TEXTS = ["a\r\nb c", "x;\r\r\n y\r", "\r", "\n", " ", "  ", " \n x", "<|endoftext|> <s> <0x41>", "a▁b", "　a b", "é ́x",
         "don't we'll  say\t\tit\r\n", "a" * 3000, "日本語の文章です" * 50, " lead", "\x00\x01", "🙂🙃 ok", "A;\r\nB", "", None,
         "the same words", "the same words", "the other words"]


@pytest.fixture(scope="module")
def files():
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        return read_definition(tokenizer_path("byte_bpe_50k.json")), file.read()


def aligned(text, files):
    """The groups and links of one text, from all its tokens."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    if not text:
        return [], []
    a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
    alphabet = alignment.byte_alphabet()
    parts = ([bytes(alphabet[c] for c in first.id_to_token(i)) for i in a],
             [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b
              for p in [second.id_to_piece(i)]])
    if any(b"".join(p) != f" {text}".encode() for p in parts):
        return [], []
    ends = [running(p) for p in parts]
    groups, i, j = [], 0, 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        i1, j1 = ends[0].index(cut) + 1, ends[1].index(cut) + 1
        groups.append((a[i:i1], b[j:j1]))
        i, j = i1, j1
    starts = [[0, *e[:-1]] for e in ends]
    links = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b))
             if starts[0][i] < ends[1][j] and starts[1][j] < ends[0][i]]
    return groups, links


def running(parts):
    total, found = 0, []
    for part in parts:
        total += len(part)
        found.append(total)
    return found


def test_equals_whole_texts(spark, files):
    docs = spark.createDataFrame([(k % 20, t, "x", 1) for k, t in enumerate(TEXTS)], "id long, text string, pair string, n int")
    alone = [aligned(text, files) for text in TEXTS]
    written = [";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups) for groups, _ in alone]
    counts = Counter(link for _, links in alone for link in set(links))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(most.get(a, 0), n)
    expected = sorted(
        (k % 20, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
         sum(counts[link] == most[link[0]] for link in links), sum(counts[link] for link in links),
         sha256(text.encode()).hexdigest() if groups else "")
        for k, ((groups, links), text) in enumerate(zip(alone, written)))
    assert sorted(map(tuple, alignment.link_counts(docs.repartition(3), *files, key="id").collect())) == expected
    assert sorted(map(tuple, alignment.align(docs, *files, key="id").collect())) == sorted(
        (k % 20, text) for k, text in enumerate(written))
    assert alignment.link_counts(docs.where("id < 0"), *files, key="id").count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60))), min_size=1, max_size=4))
def test_common_ends_are_all_found(intervals):
    a, b, ends = [], [], [0]
    for k, (one, other) in enumerate(intervals):
        a += [100 * k + x for x in sorted({*one, 61})]
        b += [100 * k + x for x in sorted({*other, 61})]
        ends.append(len(a))
    found = alignment.common_ends(np.array(a), np.array(b), np.array(ends[:-1]), np.array(ends[1:]))
    assert found.tolist() == [x in b for x in a]


def test_few_summaries_are_held_at_once(spark, files):
    folder = Path(shared_root(spark).removeprefix("file:"), "feedqa")
    before = set(folder.glob("alignment-*"))
    texts = spark.range(6).selectExpr("id AS doc_id", "repeat('some words ', 200000) AS text").coalesce(1)
    found = alignment.link_counts(texts, *files).collect()
    assert len(found) == 6 and len({tuple(row)[1:] for row in found}) == 1
    groups = [pq.ParquetFile(part).metadata for new in set(folder.glob("alignment-*")) - before for part in new.glob("*.parquet")]
    assert sum(g.num_rows for g in groups) == 6
    assert max(g.row_group(i).num_rows for g in groups for i in range(g.num_row_groups)) <= 4
