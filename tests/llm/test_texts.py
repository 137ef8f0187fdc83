"""Tokenising, packing, counting and scoring texts against libraries and plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers

from feedqa.llm import bpe, language_model, packing, quality, texts, token_counts, token_files

# Made-up texts: white space of all kinds, special tokens, repeated and very long words, several scripts.
ODD = [None, "", " \n\t ", "  a\x1cb    x\n\n y <|endoftext|> z  <|startoftext|>q ", "Σas ΟΣ İx é é  漢字 12'S it's",
       "a" * 3000 + " " + "ab" * 999, "\x85 x y 🎉👩‍👩‍👧 ǅ ½", "same text here", "same text here", "a b c d e a b c d e",
       "#x\n#x\n%y $z <p>", "word " * 4000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash") for i, text in enumerate(ODD)] + [(7, "same text here", "clash"), (None, "no key", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string")


def library(name: str) -> tuple[str, Tokenizer]:
    definition = texts.read_definition(texts.tokenizer_path(name))
    return definition, Tokenizer.from_str(definition)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_both_encoders_equal_the_library(name):
    definition, known = library(name)
    expected = [known.encode(t or "", add_special_tokens=False).ids for t in ODD]
    for encoder in (texts.library_tokenizer(definition), bpe.encoder(definition).chunks):
        assert [np.frombuffer(ids, np.uint32).tolist() for ids in encoder.encode(ODD)] == expected


def test_decoding_equals_the_library(docs):
    definition, known = library("word_bpe_49k.json")
    rows = bpe.decode(bpe.encode(docs, definition), definition).collect()
    assert len(rows) == docs.count()
    assert all(r.decoded == known.decode(r.ids, skip_special_tokens=False) for r in rows)


def test_token_file_gives_every_id_and_range():
    ids = np.random.default_rng(1).integers(0, 1 << 20, 3000).astype(np.uint32)
    ids[::3] %= 256
    file = token_files.TokenFile(token_files.file_bytes([5, None], [1000, 2000], ids))
    assert [file[i] for i in range(3000)] == ids.tolist()
    assert all((file.read(a, b) == ids[a:b]).all() for a, b in [(0, 3000), (7, 7), (511, 1030), (2999, 3000)])
    empty = token_files.TokenFile(token_files.file_bytes([1], [0], ids[:0]))
    assert empty.read(0, 0).tolist() == []


def test_token_files_follow_each_other_by_key(spark, docs, scratch):
    definition, known = library("word_bpe_49k.json")
    rows = token_files.read_token_files(token_files.write_token_files(docs, f"file://{scratch}/t", definition, 1)).collect()
    rows.sort(key=lambda r: r.start)
    assert [r.key for r in rows] == [None, *sorted([*range(len(ODD)), 7])]
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert all(r.n_tokens == 1 + len(known.encode(ODD[r.key] or "", add_special_tokens=False).ids) for r in rows if r.key)


def test_packing_places_every_id_once(docs):
    definition, known = library("byte_bpe_50k.json")
    rows = packing.pack(docs, definition, end_id=0, size=64).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.ids))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)]).tolist()
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1].bit_count() == 1
    for i, text in enumerate(ODD):
        if i != 7:  # this key is there twice
            ids = np.frombuffer(b"".join(p for _, p in sorted(pieces[i])), np.uint32).tolist()
            assert ids == known.encode(text or "", add_special_tokens=False).ids + [0]


def test_token_counts_equal_a_unigram_tokenizer(docs):
    pieces = token_counts.read_pieces(texts.tokenizer_path("piece_bpe_32k.model"))
    known = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    known.normalizer = normalizers.Sequence([normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")])
    for r in token_counts.count_tokens(docs.where("doc_id is not null"), pieces).collect():
        assert r.n_tokens == len(known.encode(ODD[r.doc_id] or "", add_special_tokens=False).ids)


def test_quality_counts_equal_plain_python(spark, docs, scratch):
    docs.where("doc_id is not null").distinct().write.parquet(f"{scratch}/documents.parquet")
    for r in quality.quality_report(spark, scratch).collect():
        text = ODD[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in quality.SYMBOLS),
            len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_verdicts_do_not_depend_on_the_order_of_rules(docs):
    found = quality.measures(F.coalesce("text", F.lit("")), quality.words_of(F.coalesce("text", F.lit(""))))
    rules = [*quality.BASE_RULES, *quality.RULES]
    rows = docs.select(quality.passes(rules, found).alias("a"), quality.passes(rules[::-1], found).alias("b")).collect()
    assert all(r.a == r.b for r in rows)
    kept = quality.filter_documents(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.a for r in rows)


def test_scores_equal_counts_by_hand(docs):
    words = [(i, re.findall(r"[^ \t\n\x0b\f\r]+", t or "")) for i, t in enumerate(ODD)]
    words += [(7, ODD[7].split()), (None, ["no", "key"])]
    single = Counter(w for _, ws in words for w in ws)
    pairs = Counter(p for _, ws in words for p in zip([None, *ws], ws))
    total = sum(single.values())

    def log_score(pair):
        if pairs[pair]:
            return math.log(pairs[pair] / (single[pair[0]] if pair[0] is not None else total))
        return math.log(language_model.BACKOFF * max(1, single[pair[1]]) / total)

    found = {r.doc_id: r.score for r in language_model.score_documents(docs, order=2).collect()}
    assert len(found) == len(ODD) + 1 and found[0] is None and found[1] is None
    for key, ws in words:
        if key in (9, 10):
            assert found[key] == pytest.approx(sum(map(log_score, zip([None, *ws], ws))) / len(ws), rel=1e-9)
    # Words in another order, and one that the corpus lacks, back off.
    ws = [*words[9][1][::-1], "unheard-of"]
    other = docs.sparkSession.createDataFrame([(1, " ".join(ws))], "doc_id long, text string")
    score = language_model.score_documents(other, corpus=docs, order=2).first().score
    assert score == pytest.approx(sum(map(log_score, zip([None, *ws], ws))) / len(ws), rel=1e-9)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_both_ways_to_score_agree(docs, order, monkeypatch):
    def scores(**options):
        found = language_model.score_documents(docs, order=order, **options).collect()
        return {r.doc_id: (r.n_words, r.score and round(r.score, 9)) for r in found}

    apart = scores(corpus=docs)
    assert scores() == apart and len(apart) == len(ODD) + 1
    # Small parts of the table, and frequent runs counted before.
    monkeypatch.setattr(language_model, "BUCKET_RUNS", 12)
    assert scores() == apart


def test_longer_runs_back_off_step_by_step(spark):
    corpus = spark.createDataFrame([(1, "a b c"), (2, "x b c b")], "doc_id long, text string")
    text = spark.createDataFrame([(1, "a b c z"), (2, "c b a")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in language_model.score_documents(text, corpus=corpus).collect()}
    back = language_model.BACKOFF
    # a starts 1 text of 7 words; "a b" 1 of 1 starts with a; "a b c" 1 of 1 "a b"; z is unknown.
    assert found[1] == pytest.approx((math.log(1 / 7) + math.log(back * back / 7)) / 4)
    # No text starts with c, which is 2 of 7 words; "c b" follows 1 of 2 c; nothing has "b a" and 1 of 7 words is a.
    assert found[2] == pytest.approx((math.log(back * 2 / 7) + math.log(back / 2) + math.log(back * back / 7)) / 3)


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string")
    definition, _ = library("word_bpe_49k.json")
    assert bpe.encode(none, definition).count() == packing.pack(none, definition, 0).count() == 0
    assert quality.filter_documents(none).count() == language_model.score_documents(none).count() == 0
    assert token_files.read_token_files(
        token_files.write_token_files(none, f"file://{scratch}/t", definition, 1)).count() == 0


def test_digest_of_ids(spark, docs, scratch):
    docs.where("doc_id = 9").write.parquet(f"{scratch}/documents.parquet")
    _, known = library("word_bpe_49k.json")
    ids = known.encode(ODD[9], add_special_tokens=False).ids
    row = bpe.encoded_digests(spark, scratch).first()
    assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


def test_counting_runs_takes_little_memory():
    names = np.random.default_rng(1).integers(0, 1 << 18, 1_000_000, np.uint64)
    packed = names.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
    rows = pa.chunked_array([pa.array([packed[:7].tobytes(), b"", packed[7:].tobytes()], pa.binary())])
    tracemalloc.start()
    found = language_model._log_counts(rows)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    _, place, times = np.unique(names, return_inverse=True, return_counts=True)
    assert np.array_equal(found, np.log(times)[place]) and most < 16 * len(names)
