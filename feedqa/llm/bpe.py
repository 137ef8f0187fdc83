"""Byte-pair encoding and decoding of whole texts.

A word's merges are driven by a segment tree over the ranks of its adjacent pairs. The root
names the leftmost pair of the lowest rank; a merge changes three leaves at most, each
in logarithmic time, so that very long words cost n log n and not n squared.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedqa.llm.texts import ChunkTokenizer, read_definition, slices, tokenizer_path
from feedqa.session import ship_self
from feedqa.tables import read_table

_NONE = 1 << 62
_LOW = (1 << 32) - 1
_TOGETHER = 1 << 16  # symbols merged at once
_DECODED_ROWS = 256


class BytePairEncoder:
    """The encoder that a ``tokenizers`` JSON definition with a BPE model describes.

    The definition's own normaliser and pre-tokeniser cut the words; the merges are done here.
    The strings of special tokens in a text become those tokens, as in the library.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("dropout"):
            raise ValueError("the definition must hold a BPE model without dropout or subword prefix")
        library = Tokenizer.from_str(definition)
        self._normalizer, self._pre_tokenizer = library.normalizer, library.pre_tokenizer
        self._vocab: dict[str, int] = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        halves = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([self._vocab[a] << 32 | self._vocab[b] for a, b in halves], np.int64)
        order = np.argsort(keys)
        self._pairs = np.stack([keys[order], order])
        self._merged = np.array([self._vocab[a + b] for a, b in halves], np.int64)
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._specials = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None
        names = {i: t for t, i in (self._vocab | self._special).items()}
        self.tokens = pa.array([names.get(i) for i in range(max(names) + 1)], pa.large_string())
        self.chunks = ChunkTokenizer(self.encode_chunks)

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk as unsigned 32-bit integers."""
        cut = [self._words(chunk) for chunk in chunks]
        ids = self.encode_words(list(set().union(*cut)))
        return [b"".join([ids[word] for word in words]) for words in cut]

    def _words(self, text: str) -> list[str | int]:
        """The pre-tokens of a text, and the ids of special tokens in it."""
        words: list[str | int] = []
        for part in self._specials.split(text) if self._specials else [text]:
            if part in self._special:
                words.append(self._special[part])
            elif part:
                plain = self._normalizer.normalize_str(part) if self._normalizer else part
                words += [word for word, _ in self._pre_tokenizer.pre_tokenize_str(plain)]
        return words

    def encode_words(self, words: list[str | int]) -> dict[str | int, bytes]:
        """The ids of pre-tokens in the byte alphabet of the vocabulary; words of like length are
        merged together."""
        done = {w: array("I", [w]).tobytes() for w in words if isinstance(w, int)}
        alike: dict[int, list[str]] = {}
        for word in words:
            if word not in done:
                alike.setdefault(1 << (len(word) - 1).bit_length(), []).append(word)
        vocab, suffix = self._vocab, self._suffix
        for size, group in alike.items():
            step = max(1, _TOGETHER // size)
            for some in (group[k:k + step] for k in range(0, len(group), step)):
                ids = np.full((len(some), size + 1), -1, np.int64)
                lengths = np.fromiter(map(len, some), np.int64, len(some))
                inside = np.arange(size + 1) < lengths[:, None]
                ids[inside] = [vocab[c] for word in some for c in word]
                if suffix:
                    ids[np.arange(len(some)), lengths - 1] = [vocab[word[-1] + suffix] for word in some]
                ids = merge_words(ids, self._pairs, self._merged)
                left = ids >= 0
                held, ends = ids[left].astype(np.uint32).tobytes(), 4 * np.cumsum(left.sum(1))
                done.update((w, held[a:b]) for w, a, b in zip(some, [0, *ends.tolist()], ends.tolist()))
        return done


def merge_words(words: np.ndarray, pairs: np.ndarray, merged: np.ndarray) -> np.ndarray:
    """Merge the symbols of many words at once until no adjacent pair of them has a rank.

    ``words`` holds the ids of one word in each row, padded with -1 to a power of two and one
    more. ``pairs`` holds the mergeable pairs as ``left << 32 | right`` in ascending order and the
    rank of each in its second row; ``merged[rank]`` is the id that a pair becomes. Symbols that
    a merge took away are -1 in the result.

    Each row has its own segment tree. Leaf ``i`` belongs to the pair that starts at symbol ``i``
    and holds ``rank << 32 | i``, so that the root is the lowest rank and, among equal ranks, the
    leftmost pair.
    """
    rows, size = words.shape[0], words.shape[1] - 1
    ids = words.astype(np.int64)

    def leaf(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        found = np.minimum(np.searchsorted(pairs[0], key), pairs.shape[1] - 1)
        return np.where((pairs[0][found] == key) & (right >= 0), pairs[1][found] << 32 | at, _NONE)

    tree = np.empty((rows, 2 * size), np.int64)
    tree[:, size:] = leaf(ids[:, :-1], ids[:, 1:], np.arange(size))
    half = size
    while half > 1:
        half //= 2
        np.minimum(tree[:, 2 * half:4 * half:2], tree[:, 2 * half + 1:4 * half:2], out=tree[:, half:2 * half])
    # Column ``size`` stands for the places before the first and after the last symbol.
    after = np.tile(np.minimum(np.arange(1, size + 2), size), (rows, 1))
    before = np.tile(np.arange(-1, size) % (size + 1), (rows, 1))
    row = np.arange(rows)
    while len(row := row[tree[row, 1] != _NONE]):
        best = tree[row, 1]
        i = best & _LOW
        joined = after[row, i]
        follows, leads = after[row, joined], before[row, i]
        new = merged[best >> 32]
        ids[row, i], ids[row, joined], ids[row, size] = new, -1, -1
        after[row, i], before[row, follows] = follows, i
        tree[row, size + joined] = _NONE
        tree[row, size + i] = leaf(new, ids[row, follows], i)
        first = leads == size
        leads = np.where(first, i, leads)
        tree[row, size + leads] = np.where(first, tree[row, size + i], leaf(ids[row, leads], new, leads))
        nodes, at = size + np.stack([joined, i, leads]), row[None, :]
        while nodes[0, 0] > 1:
            nodes >>= 1
            tree[at, nodes] = np.minimum(tree[at, 2 * nodes], tree[at, 2 * nodes + 1])
    return ids[:, :-1]


_LOADED: dict[int, BytePairEncoder] = {}


def encoder(definition: str) -> BytePairEncoder:
    """The encoder of a definition; it lives as long as the Python worker."""
    key = hash(definition)
    if key not in _LOADED:
        _LOADED[key] = BytePairEncoder(definition)
    return _LOADED[key]


def encode(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of every whole text, as columns ``key`` and ``ids`` (array of integers).

    A NULL or empty text has no ids. Rows are neither merged nor dropped, also where keys
    repeat or are NULL; other columns are left out.
    """
    ship_self(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = encoder(definition).chunks
        for batch in slices(batches, "text"):
            found = chunks.encode(batch.column("text").to_pylist())
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.array(np.frombuffer(b"".join(found), np.int32))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)
            yield pa.RecordBatch.from_arrays([batch.column("key"), lists], ["key", "ids"])

    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return named.mapInArrow(run, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode(encoded: DataFrame, definition: str, ids: str = "ids") -> DataFrame:
    """Add the column ``decoded``: the tokens of ``ids``, special ones too, joined as a
    tokenizer without a decoder joins them, by one space. NULL ids give an empty text."""
    if json.loads(definition)["decoder"] is not None:
        raise ValueError("only definitions without a decoder are supported")
    ship_self(encoded.sparkSession)
    if "decoded" in encoded.columns:
        raise ValueError("the input already has a column named decoded")
    at = encoded.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(definition).tokens
        for batch in batches:
            for start in range(0, batch.num_rows, _DECODED_ROWS):
                part = batch.slice(start, _DECODED_ROWS)
                lists = pc.fill_null(part.column(at), pa.scalar([], part.column(at).type))
                words = pa.LargeListArray.from_arrays(
                    pa.array(np.cumsum([0, *pc.list_value_length(lists).to_pylist()]), pa.int64()),
                    tokens.take(lists.flatten()))
                joined = pc.binary_join(words, pa.scalar(" ", pa.large_string())).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, joined], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())]))


def encoded_digests(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document and decode the ids again: per document the number of tokens, the
    SHA-256 of its decimal ids joined by one space, and that of the decoded text."""
    definition = read_definition(tokenizer or tokenizer_path("word_bpe_49k.json"))
    both = decode(encode(read_table(spark, tables, "documents"), definition), definition)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
