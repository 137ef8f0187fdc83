"""Which tokens of two tokenizers cover the same text, and how often they do so in a corpus.

Both tokenizers cut the same bytes. Where tokens of both end together, a document falls apart into groups
that can be matched one by one. The cuts are found by dividing: a common end near the middle of an
interval, by bisection, parts it in two, and an interval without one is a group. All intervals of a slice
of documents are divided at the same time.

Words repeat, so each is aligned once for a slice. A slice also asks once for each pair of ids that it
links, and gets back in how many documents of the corpus the pair is linked. No table of all pairs is
held anywhere.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedqa.llm.texts import SPACE, read_definition, slices, tokenizer_path
from feedqa.session import new_work_dir, ship_self
from feedqa.tables import read_table

_TOGETHER = 20_000  # chunks that a tokenizer gets at once
_GROUPED = 4  # summaries, of several megabytes each, that a file's writer and readers hold at once
_MARK = "▁"


def common_ends(a: np.ndarray, b: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which values of ``a`` are in ``b`` too, both ascending, as booleans.

    ``starts`` and ``ends`` part ``a`` into intervals whose last values are known to be in ``b``.
    """
    cut = np.zeros(len(a), bool)
    cut[ends - 1] = True
    low, high = starts, ends - 1
    while len(low := low[some := low < high]):
        high = high[some]
        middle, found = (low + high - 1) // 2, np.full(len(low), -1)
        left, near, far = np.arange(len(low)), 0, 1
        while len(left):  # twice as far from the middle each time
            away = np.repeat(np.arange(near, far), 2) * np.tile([-1, 1], far - near)
            at = middle[left, None] + away
            inside = (at >= low[left, None]) & (at < high[left, None])
            value = a[np.where(inside, at, low[left, None])]
            shared = inside & (b[np.searchsorted(b, value)] == value)
            hit = shared.any(1)
            found[left[hit]] = at[hit, shared[hit].argmax(1)]
            left = left[~hit]
            left = left[far <= high[left] - middle[left]]
            near, far = far, 2 * far
        split = found >= 0
        cut[found[split]] = True
        low, high = np.concatenate([low[split], found[split] + 1]), np.concatenate([found[split], high[split]])
    return cut


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves,
    the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (byte for byte in range(256) if byte not in plain)
    return {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(others)}


class Tokens(NamedTuple):
    """Token ids of many chunks, where each chunk's ids end, and the byte where each token ends."""
    ids: np.ndarray
    chunk_ends: np.ndarray
    ends: np.ndarray


class Aligned(NamedTuple):
    """Documents as chunks: ``used`` holds the chunks of all, up to ``doc_ends``. Per chunk, ``numbers`` counts tokens of both
    kinds, groups and links, and ``groups`` writes the groups; links are ``a << 32 | b``, up to ``link_ends``."""
    used: np.ndarray
    doc_ends: np.ndarray
    numbers: np.ndarray
    groups: pa.Array
    links: np.ndarray
    link_ends: np.ndarray

    def doc_groups(self) -> pa.Array:
        """The groups of each document as text, each followed by a semicolon."""
        return _joined(self.groups.take(pa.array(self.used)), self.doc_ends)


def _distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order; sorting beats NumPy's hashing here."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _joined(texts: pa.Array, ends: np.ndarray) -> pa.Array:
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends), texts), pa.scalar("", pa.large_string()))


class Aligner:
    """Aligns a byte-level ``tokenizers`` definition with a ``sentencepiece`` model that adds a space.

    Texts are cut into chunks that both tokenise alone: before white space that follows another
    character, but not where a piece of the model joins the two.
    """

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_str(definition)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        alphabet, names = byte_alphabet(), {i: token for token, i in self._a.get_vocab(False).items()}
        a_bytes = [bytes(alphabet[c] for c in names.get(i, "")) for i in range(max(names) + 1)]
        self._b = SentencePieceProcessor(model_proto=model)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace(_MARK, " ").encode()
                   for i, p in enumerate(pieces)]
        self._bytes = a_bytes, b_bytes
        self._lengths = tuple(np.fromiter(map(len, some), np.int64, len(some)) for some in self._bytes)
        self._lone_mark = self._b.piece_to_id(_MARK)
        # An id within its part of a group, and one at the end of it.
        self._written = tuple(pa.array([f"{i}{mark}" for mark in marks for i in range(len(some))], pa.large_string())
                              for some, marks in zip(self._bytes, (",|", ",;")))
        glue = "".join({c for p in pieces for c in re.findall(f"[{SPACE}]", p[1:])})
        if any(_MARK in p.lstrip(_MARK) for p in pieces):
            self._chunks = re.compile(r"(?s).+")
        else:
            more = f"(?:[{glue}][{SPACE}]*[^{SPACE}]+)*(?:[{glue}][{SPACE}]*\\Z)?" if glue else ""
            self._chunks = re.compile(f"[{SPACE}]*[^{SPACE}]+{more}|[{SPACE}]+")

    def _encode(self, chunks: list[str]) -> tuple[Tokens, Tokens, np.ndarray]:
        """The tokens of both kinds, none for chunks that either kind doesn't give back, and where that is so."""
        ids: tuple[list, list] = [], []
        for k in range(0, len(chunks), _TOGETHER):
            some = chunks[k:k + _TOGETHER]
            ids[0].extend(one.ids for one in self._a.encode_batch_fast(some, add_special_tokens=False))
            # The model puts a space before whatever it gets: the chunk's own, or one more to drop.
            pieces = self._b.encode([c[1:] if c[0] == " " else c for c in some], num_threads=1)
            ids[1].extend([self._lone_mark] if c == " " else p if c[0] == " " else p[1:] for c, p in zip(some, pieces))
        texts = [chunk.encode() for chunk in chunks]
        bad = np.zeros(len(chunks), bool)
        for own, table in zip(ids, self._bytes):
            bad |= np.fromiter((b"".join([table[i] for i in one]) != text for one, text in zip(own, texts)), bool, len(texts))
        found = []
        for own, lengths in zip(ids, self._lengths):
            own = [[] if wrong else one for one, wrong in zip(own, bad.tolist())] if bad.any() else own
            flat = np.fromiter(chain.from_iterable(own), np.int64)
            found.append(Tokens(flat, np.cumsum([0, *map(len, own)]), np.cumsum(lengths[flat])))
        return *found, bad

    def align(self, texts: list[str | None]) -> Aligned:
        """Align texts, each with a space before it. A text that can't be aligned has no chunks."""
        cut = [self._chunks.findall(f" {text}") if text else [] for text in texts]
        place = {chunk: k for k, chunk in enumerate(set().union(*cut))}
        a, b, bad = self._encode(list(place))
        if bad.any():
            wrong = {chunk for chunk, one in zip(place, bad.tolist()) if one}
            cut = [chunks if wrong.isdisjoint(chunks) else [] for chunks in cut]
        doc_ends = np.cumsum([0, *map(len, cut)])
        used = np.fromiter((place[chunk] for chunks in cut for chunk in chunks), np.int64, doc_ends[-1])
        some = np.diff(a.chunk_ends) > 0
        ends = common_ends(a.ends, b.ends, a.chunk_ends[:-1][some], a.chunk_ends[1:][some])
        b_last = np.searchsorted(b.ends, a.ends[ends])
        b_end = np.zeros(len(b.ids), bool)
        b_end[b_last] = True
        # Tokens in the order of writing: those of both kinds up to a common end, the first kind's before.
        order = np.argsort(np.concatenate([2 * (np.cumsum(ends) - ends), 2 * (np.cumsum(b_end) - b_end) + 1]), kind="stable")
        both = pa.concat_arrays([table.take(pa.array(ids + last * (len(table) // 2))) for table, ids, last in
                                 zip(self._written, (a.ids, b.ids), (ends, b_end))]).take(pa.array(order))
        # Between two ends of either kind, one token of each covers the text: that is a link.
        parts = _distinct(np.concatenate([a.ends, b.ends]))
        links = a.ids[np.searchsorted(a.ends, parts)] << 32 | b.ids[np.searchsorted(b.ends, parts)]
        bytes_before = np.concatenate([[0], a.ends])[a.chunk_ends]
        link_ends, groups = np.searchsorted(parts, bytes_before, "right"), np.concatenate([[0], np.cumsum(ends)])
        numbers = [np.diff(e) for e in (a.chunk_ends, b.chunk_ends, groups[a.chunk_ends], link_ends)]
        return Aligned(used, doc_ends, np.stack(numbers, 1), _joined(both, a.chunk_ends + b.chunk_ends), links, link_ends)


_LOADED: dict[tuple[int, int], Aligner] = {}


def aligner(definition: str, model: bytes) -> Aligner:
    """The aligner of two tokenizers; it lives as long as the Python worker."""
    key = hash(definition), hash(model)
    if key not in _LOADED:
        _LOADED[key] = Aligner(definition, model)
    return _LOADED[key]


def align(docs: DataFrame, definition: str, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``groups`` of every text with a space before it: the ids of each group, as in
    ``a1,a2|b1;a3|b2,b3``. Groups are empty for NULL and empty texts and for those that either tokenizer
    doesn't give back byte for byte."""
    ship_self(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            groups = aligner(definition, model).align(batch.column("text").to_pylist()).doc_groups()
            yield pa.RecordBatch.from_arrays([batch.column("key"), pc.utf8_rtrim(groups, ";").cast(pa.string())], ["key", "groups"])

    kind = docs.schema[key].dataType.simpleString()
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return named.mapInArrow(run, f"key {kind}, groups string").withColumnRenamed("key", key)


def _ragged(offsets: np.ndarray, taken: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all elements of the ``taken`` lists, and for each the position of its list in ``taken``."""
    sizes = np.diff(offsets)[taken]
    owner = np.repeat(np.arange(len(taken)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + offsets[taken][owner], owner


def _summary(tool: Aligner, batch: pa.RecordBatch, number: int) -> dict:
    """One row for a slice of documents: what is final of each, and what its counts will be summed by."""
    found = tool.align(batch.column("text").to_pylist())
    used, doc_ends, n_docs, n_chunks = found.used, found.doc_ends, batch.num_rows, max(len(found.numbers), 1)
    pairs, link_pair = np.unique(found.links, return_inverse=True)
    sums = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(found.numbers[used], 0)])
    sums = sums[doc_ends[1:]] - sums[doc_ends[:-1]]
    once = _distinct(np.repeat(np.arange(n_docs), np.diff(doc_ends)) * n_chunks + used)  # a chunk once for each document
    at, entry = _ragged(found.link_ends, once % n_chunks)
    held = _distinct(once[entry] // n_chunks * len(pairs) + link_pair[at]) % max(len(pairs), 1)
    digests = [hashlib.sha256(text.as_buffer()[:-1]).hexdigest() if size else ""
               for text, size in zip(found.doc_groups(), np.diff(doc_ends).tolist())]
    return {"slice": number, "numbers": sums.tobytes(), "digests": digests, "doc_ends": doc_ends.tobytes(),
            "used": used.astype(np.int32).tobytes(), "links": link_pair.astype(np.int32).tobytes(),
            "link_ends": found.link_ends.tobytes(), "pairs": pairs, "docs": np.bincount(held, minlength=len(pairs))}


def link_counts(docs: DataFrame, definition: str, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its key, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens that overlap),
    ``n_best``, ``count_sum`` and ``groups_sha256``.

    A pair of ids counts by the documents that hold it linked. ``count_sum`` adds the counts of a
    document's links, and ``n_best`` says how many of them are the most frequent of their first id. Texts that
    ``align`` finds no groups for have zeros and an empty digest. Rows with repeated or NULL keys stay apart.
    """
    spark = docs.sparkSession
    ship_self(spark)
    kind = docs.schema[key].dataType.simpleString()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text"):
            row = _summary(aligner(definition, model), batch, number)
            number += 1
            keys = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("key"))
            yield pa.RecordBatch.from_arrays([keys, *(pa.array([value]) for value in row.values())], ["keys", *row])

    folder = new_work_dir(spark, "alignment")
    docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        summarise, f"keys array<{kind}>, slice long, numbers binary, digests array<string>, doc_ends binary, used binary, "
                   "links binary, link_ends binary, pairs array<long>, docs array<long>"
    ).write.option("parquet.block.row.count.limit", _GROUPED).parquet(folder)
    rows, summaries = spark.read.parquet(folder), spark.read.parquet(folder)
    folder = new_work_dir(spark, "pair-counts")
    (rows.select(F.inline(F.arrays_zip("pairs", "docs")).alias("pair", "docs"))
     .groupBy("pair").agg(F.sum("docs").alias("n")).write.parquet(folder))
    counts = spark.read.parquet(folder).withColumn("a", F.shiftright("pair", 32))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    judged = counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    answers = rows.select("slice", F.explode("pairs").alias("pair")).join(judged, "pair")

    def finish(group: pa.Table, answers: pa.Table) -> pa.Table:
        row = {name: group.column(name)[0].as_buffer() for name in ("numbers", "doc_ends", "used", "links", "link_ends")}
        doc_ends, link_ends = (np.frombuffer(row[name], np.int64) for name in ("doc_ends", "link_ends"))
        order = np.argsort(answers.column("pair").to_numpy())
        sums = []
        for name in ("best", "n"):
            value = answers.column(name).to_numpy().astype(np.int64)[order]
            linked = np.cumsum([0, *value[np.frombuffer(row["links"], np.int32)].tolist()])
            chunk = linked[link_ends[1:]] - linked[link_ends[:-1]]
            total = np.concatenate([[0], np.cumsum(chunk[np.frombuffer(row["used"], np.int32)])])
            sums.append(total[doc_ends[1:]] - total[doc_ends[:-1]])
        numbers = np.frombuffer(row["numbers"], np.int64).reshape(-1, 4)
        return pa.Table.from_arrays([
            group.column("keys").combine_chunks().flatten(), *(pa.array(c) for c in (*numbers.T.copy(), *sums)),
            group.column("digests").combine_chunks().flatten()],
            ["key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    found = summaries.drop("pairs", "docs").groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
        finish, f"key {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
    return found.withColumnRenamed("key", key)


def alignment_report(spark: SparkSession, tables: str, definition: str | None = None, model: str | None = None) -> DataFrame:
    """How the tokens of every document line up under a byte-level and a piece vocabulary."""
    with open(model or tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    return link_counts(read_table(spark, tables, "documents"), read_definition(definition or tokenizer_path("byte_bpe_50k.json")),
                       pieces)
