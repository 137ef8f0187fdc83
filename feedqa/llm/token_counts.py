"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word, and a Viterbi pass over the ends of
these matches carries the best score and its number of pieces. Of equal scores the piece that
starts first wins, as in the ``tokenizers`` library; a character that no piece covers costs ten
below the worst score and counts as its UTF-8 bytes.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedqa.llm.texts import CACHED_CHUNKS, CACHED_LENGTH, slices, tokenizer_path
from feedqa.session import ship_self
from feedqa.tables import read_table

SPACE = "▁"  # stands for a space in the vocabulary
GRID = 1 << 20
"""Scores are multiples of 1 / GRID, so that their sums are exact and a text's best split is made of
its words' best splits."""


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece model with scores for a unigram model.

    The pieces are ordered by frequency, so Zipf's law gives each its log-probability.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    total = math.log(sum(1 / (rank + 1) for rank in range(model.get_piece_size())))
    return [(model.id_to_piece(rank), round((-math.log(rank + 1) - total) * GRID) / GRID)
            for rank in range(model.get_piece_size())]


class TokenCounter:
    """Counts tokens of texts under ``(piece, score)`` pairs, with byte tokens as fallback."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self._pieces = ahocorasick.Automaton()
        for piece, score in pieces:
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._unknown = min(score for _, score in pieces) - 10
        # No piece has a space mark after another character, so texts fall apart before the marks.
        if any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces):
            raise ValueError("pieces that span words are not supported")
        self._words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self._known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """The number of tokens of the best split of one word."""
        n = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, match in self._pieces.iter(word):
            ending[end].append(match)
        scores, counts = [0.0] * (n + 1), [0] * (n + 1)
        for end in range(n):
            best, count, single = -math.inf, 0, False
            # Longest first: a piece that starts later has to score more to win.
            for length, score in sorted(ending[end], reverse=True):
                start = end + 1 - length
                single |= length == 1
                if scores[start] + score > best:
                    best, count = scores[start] + score, counts[start] + 1
            if not single and scores[end] + self._unknown > best:
                best, count = scores[end] + self._unknown, counts[end] + len(word[end].encode())
            scores[end + 1], counts[end + 1] = best, count
        return counts[n]

    def count(self, text: str | None) -> int:
        """The number of tokens of a text; none for NULL and empty ones."""
        if not text:
            return 0
        known, words = self._known, self._words.findall(SPACE + text.replace(" ", SPACE))
        if len(known) > CACHED_CHUNKS:
            known.clear()
        total = 0
        for word in set(words).difference(known):
            known[word] = self.count_word(word)
        total = sum(map(known.__getitem__, words))
        for word in words if max(map(len, words)) > CACHED_LENGTH else ():
            if len(word) > CACHED_LENGTH:
                known.pop(word, None)
        return total


_COUNTERS: dict[int, TokenCounter] = {}


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``key`` and ``n_tokens`` of every whole text. Rows with repeated or NULL keys all stay."""
    spark = docs.sparkSession
    ship_self(spark)
    kind = docs.schema[key].dataType.simpleString()
    sent, name = spark.sparkContext.broadcast(pieces), hash(tuple(pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _COUNTERS:
            _COUNTERS[name] = TokenCounter(sent.value)
        counter = _COUNTERS[name]
        for batch in slices(batches, "text"):
            counts = pa.array(map(counter.count, batch.column("text").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("key"), counts], ["key", "n_tokens"])

    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return named.mapInArrow(run, f"key {kind}, n_tokens long").withColumnRenamed("key", key)


def document_token_counts(spark: SparkSession, tables: str, model_file: str | None = None) -> DataFrame:
    """The number of tokens of every document."""
    return count_tokens(read_table(spark, tables, "documents"),
                        read_pieces(model_file or tokenizer_path("piece_bpe_32k.model")))
