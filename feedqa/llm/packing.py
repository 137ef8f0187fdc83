"""Packing documents into training sequences of one length with little padding.

Sum-of-squares packing works online: a piece goes to the fill level where the sum of squared
numbers of partly filled windows ends up smallest, which keeps no level crowded and so keeps a
fitting window open for most lengths. One array counts the open windows of each level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedqa.llm.texts import library_tokenizer, read_definition, slices, tokenizer_path
from feedqa.session import ship_self
from feedqa.tables import read_table

Piece = tuple[object, int, np.ndarray, int]
"""A document's key, the number of its ids before the piece, the piece's ids, all ids it has."""


class SumOfSquaresPacker:
    """Packs pieces into windows of ``size`` ids. Full windows are handed out at once."""

    def __init__(self, size: int):
        self._size = size
        self._open = np.zeros(size + 1, np.int64)  # windows by fill level
        self._windows: list[list[list[Piece]]] = [[] for _ in range(size + 1)]

    def add(self, piece: Piece) -> list[Piece] | None:
        """Place a piece of 1 to ``size`` ids; returns the window that it fills, if any."""
        size, length, levels = self._size, len(piece[2]), self._open
        if length == size:
            return [piece]
        # Going from level h to h + length changes the sum of squares by
        # 2 (open[h + length] - open[h]) + 2, less where a window is opened or filled.
        rises = 2 * levels[length:] + 1
        rises[-1] = 0
        falls = 1 - 2 * levels[:size + 1 - length]
        falls[0] = 0
        change = np.where(levels[:size + 1 - length] > 0, rises + falls, np.iinfo(np.int64).max)
        change[0] = rises[0]
        # Ties go to the fullest window.
        level = len(change) - 1 - int(np.argmin(change[::-1]))
        window = self._windows[level].pop() if level else []
        levels[level] -= level > 0
        window.append(piece)
        if level + length == size:
            return window
        levels[level + length] += 1
        self._windows[level + length].append(window)
        return None

    def finish(self) -> Iterator[list[Piece]]:
        """Empty the windows left open: their pieces fill new ones in turn, cut where one is full.
        The last window, if not full, is cut into windows whose lengths are powers of two."""
        rest = [piece for level in reversed(self._windows) for window in level for piece in window]
        left = sum(len(piece[2]) for piece in rest)
        window, room = [], self._room(left)
        for key, start, ids, total in rest:
            while len(ids):
                window.append((key, start, ids[:room], total))
                taken = len(window[-1][2])
                ids, start, room, left = ids[taken:], start + taken, room - taken, left - taken
                if not room:
                    yield window
                    window, room = [], self._room(left)

    def _room(self, left: int) -> int:
        return self._size if left >= self._size else 1 << left.bit_length() - 1 if left else 0


def pack(docs: DataFrame, definition: str, end_id: int, size: int = 1024,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise every whole text, append ``end_id`` and pack all ids into sequences.

    Returns one row for each piece: ``key``, ``start`` (ids of its document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (place in the sequence). Every id lies in one piece. Sequences are ``size`` long, but
    for at most a few at the end of each task, whose lengths are smaller powers of two, so none
    needs padding. A NULL or empty text is a document of one id; repeated and NULL keys are
    documents of their own. Each task packs its own documents; nothing is shuffled.
    """
    ship_self(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = library_tokenizer(definition), SumOfSquaresPacker(size)
        end = np.array([end_id], np.uint32).tobytes()
        sequence = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []

        def put(window: list[Piece]) -> None:
            nonlocal sequence
            offset = 0
            for one, start, ids, total in window:
                rows.append((one, start, len(ids), ids.astype("<u4").tobytes(), total, sequence, offset))
                offset += len(ids)
            sequence += 1

        def take() -> pa.RecordBatch:
            columns = list(zip(*rows))
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        names = ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        types = [None, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        for batch in slices(batches, "text"):
            types[0] = batch.column("key").type
            for one, found in zip(batch.column("key").to_pylist(),
                                  tokenizer.encode(batch.column("text").to_pylist())):
                ids = np.frombuffer(found + end, np.uint32)
                for start in range(0, len(ids), size):
                    if window := packer.add((one, start, ids[start:start + size].copy(), len(ids))):
                        put(window)
            if rows:
                yield take()
        for window in packer.finish():
            put(window)
        if rows:
            yield take()

    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return named.mapInArrow(run, f"key {kind}, start long, length long, ids binary, doc_tokens long, "
                                 "sequence_id long, offset long").withColumnRenamed("key", key)


def packed_pieces(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1024 ids and name each piece by its checksum."""
    definition = read_definition(tokenizer or tokenizer_path("byte_bpe_50k.json"))
    pieces = pack(read_table(spark, tables, "documents"), definition, end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
