"""Token files whose ids are directly addressable codes.

An id is split into chunks of eight bits. The first level holds the lowest chunk of every id and
one bit that says whether the id goes on; the next level holds the next chunk of just those ids,
and so on. A rank directory counts the set bits before every 512th one, so the place of an id's
next chunk follows from its place here, and any id is read without decoding those around it.

File layout, little-endian: the magic ``TOKDAC01``; unsigned 64-bit numbers of documents, of ids
and of levels; for each document its key (signed 64-bit, the lowest value for NULL); for each
document and the end, the position of its first id in the file (unsigned 64-bit); then for each
level its number of chunks (unsigned 64-bit), the chunks, the bits (eight a byte, lowest first,
padded to whole groups of 512) and the directory (unsigned 64-bit for each group and the end).
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedqa.llm.texts import library_tokenizer, read_definition, slices, tokenizer_path
from feedqa.session import new_work_dir, ship_self
from feedqa.sinks import storage
from feedqa.tables import read_table

MAGIC = b"TOKDAC01"
NULL_KEY = -(1 << 63)
FILE_TOKENS = 1 << 23
"""A task starts a new file after this many ids, which bounds its memory."""
_GROUP = 512


def encode_levels(ids: np.ndarray) -> list[bytes]:
    """The levels of directly addressable codes for unsigned 32-bit ids."""
    parts = []
    while True:
        more = ids > 0xFF
        bits = np.zeros(-(-max(len(ids), 1) // _GROUP) * _GROUP, bool)
        bits[:len(ids)] = more
        ranks = np.concatenate([[0], np.cumsum(bits.reshape(-1, _GROUP).sum(1))])
        parts += [struct.pack("<Q", len(ids)), (ids & 0xFF).astype(np.uint8).tobytes(),
                  np.packbits(bits, bitorder="little").tobytes(), ranks.astype("<u8").tobytes()]
        if not more.any():
            return parts
        ids = ids[more] >> 8


def file_bytes(keys: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """A whole token file."""
    levels = encode_levels(ids)
    head = struct.pack("<QQQ", len(keys), len(ids), len(levels) // 4)
    named = np.array([NULL_KEY if k is None else k for k in keys], "<i8")
    starts = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]).astype("<u8")
    return b"".join([MAGIC, head, named.tobytes(), starts.tobytes(), *levels])


class TokenFile:
    """Random access to the ids of one token file held in ``data`` (bytes or a memory map)."""

    def __init__(self, data):
        if bytes(data[:8]) != MAGIC:
            raise ValueError("not a token file")
        docs, self.n_tokens, levels = struct.unpack_from("<QQQ", data, 8)
        self.keys = np.frombuffer(data, "<i8", docs, 32)
        self.starts = np.frombuffer(data, "<u8", docs + 1, 32 + 8 * docs).astype(np.int64)
        at = 40 + 16 * docs
        self._levels = []
        for _ in range(levels):
            (n,) = struct.unpack_from("<Q", data, at)
            groups = -(-max(n, 1) // _GROUP)
            chunks = np.frombuffer(data, np.uint8, n, at + 8)
            bits = np.frombuffer(data, np.uint8, groups * _GROUP // 8, at + 8 + n)
            at += 8 + n + groups * _GROUP // 8
            self._levels.append((chunks, bits, np.frombuffer(data, "<u8", groups + 1, at)))
            at += 8 * (groups + 1)

    @staticmethod
    def _rank(bits: np.ndarray, ranks: np.ndarray, place: int) -> int:
        """The number of set bits before ``place``."""
        group, byte = place // _GROUP, place // 8
        inside = int.from_bytes(bits[group * _GROUP // 8:byte].tobytes(), "little").bit_count()
        rest = (int(bits[byte]) & ((1 << place % 8) - 1)).bit_count() if place % 8 else 0
        return int(ranks[group]) + inside + rest

    def __getitem__(self, place: int) -> int:
        """The id at one position."""
        if not 0 <= place < self.n_tokens:
            raise IndexError(place)
        value = shift = 0
        for chunks, bits, ranks in self._levels:
            value |= int(chunks[place]) << shift
            if not bits[place // 8] >> place % 8 & 1:
                return value
            place, shift = self._rank(bits, ranks, place), shift + 8
        raise ValueError("the last level goes on")

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``, as unsigned 32-bit integers."""
        ids = np.zeros(max(end - start, 0), np.uint32)
        places = np.arange(len(ids))
        for level, (chunks, bits, ranks) in enumerate(self._levels):
            if start >= end:
                break
            ids[places] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * level)
            more = np.unpackbits(bits[start // 8:-(-end // 8)], bitorder="little")
            more = more[start % 8:start % 8 + end - start].astype(bool)
            places = places[more]
            start = self._rank(bits, ranks, start)
            end = start + len(places)
        return ids


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int | None = None,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise every whole text and write the ids to token files in ``folder``, by ascending key.

    Returns the manifest, one row for each file: ``path``, ``first`` (position of its first id
    among those of all files), ``n_docs`` and ``n_tokens``. It is kept in ``folder/manifest``. Only
    files that it names belong to the result; a task that was run again leaves others behind.
    A NULL text counts as empty; ``end_id`` is appended to each document. NULL keys come first, and
    documents with equal keys are ordered by text.
    """
    spark = docs.sparkSession
    ship_self(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = library_tokenizer(definition), TaskContext.get().partitionId()
        end = b"" if end_id is None else np.array([end_id], np.uint32).tobytes()
        keys: list[int | None] = []
        found: list[bytes] = []
        held = files = 0

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(found), np.uint32)
            target = f"{folder}/{part:06d}-{files:06d}-{uuid.uuid4().hex}.tokens"
            fs, path = storage.filesystem(target)
            with fs.open_output_stream(path, compression=None) as out:
                out.write(file_bytes(keys, [len(f) // 4 for f in found], ids))
            row = {"part": part, "file": files, "path": target, "n_docs": len(keys), "n_tokens": len(ids)}
            return pa.RecordBatch.from_pylist([row])

        for batch in slices(batches, "text"):
            for one, ids in zip(batch.column("key").to_pylist(),
                                tokenizer.encode(batch.column("text").to_pylist())):
                keys.append(one)
                found.append(ids + end)
                held += len(found[-1]) // 4
            if held >= FILE_TOKENS:
                yield flush()
                keys, found, held, files = [], [], 0, files + 1
        if keys:
            yield flush()

    storage.make_dirs(folder)
    named = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    # The start of a text splits equal keys in the same order, and samples of it stay small.
    ordered = named.repartitionByRange("key", F.substring("text", 1, 16)).sortWithinPartitions("key", "text")
    kind = "part long, file long, path string, n_docs long, n_tokens long"
    ordered.mapInArrow(run, kind).write.parquet(f"{folder}/manifest")
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.schema(kind).parquet(f"{folder}/manifest")
    first = F.coalesce(F.sum("n_tokens").over(before), F.lit(0))
    return files.select("path", first.alias("first"), "n_docs", "n_tokens")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Per document of the files that a manifest names: ``key``, ``start`` (ids before it in all
    files), ``n_tokens`` and ``ids_crc32`` (unsigned CRC-32 of its little-endian 32-bit ids)."""
    ship_self(manifest.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                fs, path = storage.filesystem(row["path"])
                with fs.open_input_stream(path, compression=None) as source:
                    file = TokenFile(source.read())
                sums = [zlib.crc32(file.read(a, b).astype("<u4").tobytes())
                        for a, b in zip(file.starts[:-1].tolist(), file.starts[1:].tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(file.keys, mask=file.keys == NULL_KEY),
                    pa.array(file.starts[:-1] + row["first"]), pa.array(np.diff(file.starts)),
                    pa.array(sums, pa.int64())], ["key", "start", "n_tokens", "ids_crc32"])

    files = manifest.select("path", "first").repartition(max(1, manifest.count()))
    return files.mapInArrow(run, "key long, start long, n_tokens long, ids_crc32 long")


def token_file_digests(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents to token files, each ended by id 1, and report what the files hold."""
    definition = read_definition(tokenizer or tokenizer_path("word_bpe_49k.json"))
    manifest = write_token_files(read_table(spark, tables, "documents"),
                                 new_work_dir(spark, "tokens"), definition, end_id=1)
    return read_token_files(manifest).withColumnRenamed("key", "doc_id")
