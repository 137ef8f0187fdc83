"""Helpers shared by the text operators: slices of bounded size from Arrow batches, chunks of
a text that tokenise independently, and tokenising with a memory of chunks seen before."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
"""Texts are worked on in slices of about this many bytes, however many rows a batch has."""

# Unicode white space; str.split() would also cut at the separators U+001C to U+001F.
SPACE = "\x09-\x0d\x20\x85\xa0  -     　"
CHUNKS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
"""A run of white space with the run of other characters that follows it. Tokenisers that
split before white space never build a token across the start of such a chunk."""

CACHED_LENGTH = 48
CACHED_CHUNKS = 700_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(batches: Iterable[pa.RecordBatch], column: str | int,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the values of ``column`` in one slice hold about ``max_bytes``;
    a single longer value is a slice of its own."""
    for batch in batches:
        start = held = 0
        for row, length in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
            if held and held + (length or 0) > max_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += length or 0
        if start < batch.num_rows:
            yield batch.slice(start)


class ChunkTokenizer:
    """Token ids of texts. ``encode_new`` gives the ids of chunks not seen before; ids of short
    chunks are kept, up to ``CACHED_CHUNKS`` of them, because most words of a corpus repeat."""

    def __init__(self, encode_new):
        self._encode_new = encode_new
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers in native byte order."""
        known = self._known
        if len(known) > CACHED_CHUNKS:
            known.clear()
        cut = [CHUNKS.findall(text or "") for text in texts]
        new = list(set().union(*cut).difference(known))
        known.update(zip(new, self._encode_new(new)))
        ids = [b"".join(map(known.__getitem__, chunks)) for chunks in cut]
        for chunk in new:
            if len(chunk) > CACHED_LENGTH:
                del known[chunk]
        return ids


_LOADED: dict[tuple[str, int], ChunkTokenizer] = {}


def library_tokenizer(definition: str) -> ChunkTokenizer:
    """Tokenise with the ``tokenizers`` library, from the JSON text that defines a tokenizer.
    One instance for each definition lives as long as the Python worker."""
    key = ("library", hash(definition))
    if key not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_new(chunks: list[str]) -> list[bytes]:
            found = tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
            return [array("I", one.ids).tobytes() for one in found]

        _LOADED[key] = ChunkTokenizer(encode_new)
    return _LOADED[key]


def read_definition(path: str) -> str:
    """The text of a tokenizer file, read where the job is started and sent with its tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
