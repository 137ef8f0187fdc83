"""Toxicity scores from a support vector machine on a string kernel.

The kernel compares two words by the letter triples they share as subsequences, each weighted less
the further its letters lie apart, so that an insult with gaps, doubled or inserted characters
stays close to its plain form. Landmark words (Nyström's method) span the space in which the
machine is trained. A triple's weight in the decision function is then one number, so a word costs
a few table look-ups, however many landmarks there are.

Training sentences carry the label of their document. A sentence of a toxic document counts as
toxic through its witnesses, the words that clean documents hardly use; all other words are clean.
A text scores as its worst word. Letters written apart ("a b c") are also read as one word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedqa.llm.texts import CACHED_CHUNKS, slices
from feedqa.session import new_work_dir, ship_self
from feedqa.tables import read_table

SPAN = 5
"""Letters of a triple lie at most this far apart."""
DECAY = 0.7
LANDMARKS = 160
TRAINING_DOCS = 12_000
"""The most labelled documents of each class that a model is trained on."""
TRAINING_WORDS = 15_000
"""The most toxic words, the most used clean ones and the clean ones most like toxic ones that a model is trained on."""
WITNESS_CONTEXTS, WITNESS_SHARE = 6, 0.03
"""A witness follows at least so many different words, and this share of those that the most used
one follows."""
THRESHOLD = 0.3
LONGEST = 64
"""Longer words are read in overlapping parts of this length."""
COMPARED = 500
"""Words compared with all landmarks at once."""

_LETTERS = 64
_PAD = _LETTERS - 1
_LOOKALIKE = str.maketrans("013457$@", "oieastsa")
_APART = re.compile(r"(?<!\w)\w(?:[\W_]{1,3}\w(?!\w)){2,}")
_OTHER = re.compile(r"[\W_]+")
_GAPS = [(a, b) for b in range(2, SPAN + 1) for a in range(1, b)]


def plain_word(chunk: str) -> str:
    """Lower-case letters and digits of a chunk of text, with look-alike characters replaced."""
    return _OTHER.sub("", chunk.lower().translate(_LOOKALIKE))


def text_words(text: str) -> set[str]:
    """The chunks between white space, and runs of letters written apart."""
    return {*text.split(), *_APART.findall(text)}


def _triples(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For every gap pattern: the codes of the triples in all words, the word each belongs to, and
    the pattern's weight. Marks before and after a word take part like letters."""
    spans = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    raw = np.array([ord(c) for w in words for c in f"\0{w}\0"], np.int64)
    letters = np.where((raw >= 97) & (raw <= 122), raw - 96, np.where(raw == 0, 0, 27 + raw % 36))
    owner = np.repeat(np.arange(len(words)), spans)
    letters = np.concatenate([letters, np.full(SPAN, _PAD)])
    owners = np.concatenate([owner, np.full(SPAN, -1)])
    n = len(owner)
    for a, b in _GAPS:
        inside = owners[b:n + b] == owner
        codes = (letters[:n] * _LETTERS + letters[a:n + a]) * _LETTERS + letters[b:n + b]
        yield codes[inside], owner[inside], DECAY ** (b - 2)


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """The normalised kernel between each word and each landmark."""
    def norms(some: list[str]) -> np.ndarray:
        total = np.full(len(some), 1e-9)
        for codes, owner, weight in _triples(some):
            total += weight ** 2 * np.bincount(owner, minlength=len(some))
        return np.sqrt(total)

    place = np.full(_LETTERS ** 3, -1, np.int64)
    parts = list(_triples(landmarks))
    known = np.unique(np.concatenate([codes for codes, _, _ in parts]))
    place[known] = np.arange(len(known))
    table = np.zeros((len(known), len(landmarks)))
    for codes, owner, weight in parts:
        np.add.at(table, (place[codes], owner), weight)
    result, lengths = np.zeros((len(words), len(landmarks))), norms(landmarks)
    for start in range(0, len(words), COMPARED):
        some, own = words[start:start + COMPARED], result[start:start + COMPARED]
        for codes, owner, weight in _triples(some):
            hit = place[codes] >= 0
            np.add.at(own, owner[hit], weight * table[place[codes[hit]]])
        own /= norms(some)[:, None]
        own /= lengths
    return result


def train_svm(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 1e-5) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton steps; the last weight is the offset."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w = np.zeros(x.shape[1])
    keep = ridge * weights.sum() * np.diag([1.0] * features.shape[1] + [1e-3])
    for _ in range(30):
        short = labels * (x @ w) < 1
        own = x[short]
        inside = own * weights[short, None]
        new = np.linalg.solve(inside.T @ own + keep, inside.T @ labels[short])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


class WordScorer:
    """The decision function as one weight for each triple, and an offset."""

    def __init__(self, table: np.ndarray, offset: float):
        self.table, self.offset = table.astype(np.float32), offset
        self._known: dict[str, float] = {}

    @classmethod
    def fit(cls, toxic: list[str], clean: list[str], near: list[str] = ()) -> WordScorer:
        """Train on words. The landmarks are the first of the toxic ones and of ``near``, clean words that
        resemble them: without these the machine could not part a clean stem from a toxic word made of it."""
        landmarks = [*toxic[:LANDMARKS], *near[:LANDMARKS]]
        values, vectors = np.linalg.eigh(kernel(landmarks, landmarks))
        sound = values > 1e-6 * values[-1]
        root = vectors[:, sound] / np.sqrt(values[sound])
        labels = np.array([1.0] * len(toxic) + [-1.0] * len(clean))
        weights = np.where(labels > 0, 1 / len(toxic), 3 / len(clean))
        w = train_svm(kernel(toxic + clean, landmarks) @ root, labels, weights)
        alphas, table = root @ w[:-1], np.zeros(_LETTERS ** 3)
        lengths = np.full(len(landmarks), 1e-9)
        parts = list(_triples(landmarks))
        for codes, owner, weight in parts:
            lengths += weight ** 2 * np.bincount(owner, minlength=len(landmarks))
        for codes, owner, weight in parts:
            np.add.at(table, codes, weight * (alphas / np.sqrt(lengths))[owner])
        return cls(table, float(w[-1]))

    def score_words(self, words: list[str]) -> np.ndarray:
        total, norm = np.zeros(len(words)), np.full(len(words), 1e-9)
        for codes, owner, weight in _triples(words):
            total += weight * np.bincount(owner, self.table[codes], len(words))
            norm += weight ** 2 * np.bincount(owner, minlength=len(words))
        return total / np.sqrt(norm) + self.offset

    def score_texts(self, texts: list[str | None]) -> list[float]:
        """A score from 0 to 1 for each text; 0 for a text without words."""
        known = self._known
        if len(known) > CACHED_CHUNKS:
            known.clear()
        cut = [text_words(text or "") for text in texts]
        new = list(set().union(*cut).difference(known))
        parts = [(i, w[k:k + LONGEST]) for i, w in enumerate(map(plain_word, new))
                 for k in range(0, max(1, len(w) - LONGEST // 2), LONGEST // 2)]
        worst = np.full(len(new), -np.inf)
        for k in range(0, len(parts), 50_000):
            some = parts[k:k + 50_000]
            np.maximum.at(worst, [i for i, _ in some], self.score_words([w for _, w in some]))
        known.update(zip(new, worst.tolist()))
        best = np.array([max(map(known.__getitem__, words), default=-np.inf) for words in cut])
        return np.where(np.isfinite(best), 1 / (1 + np.exp(np.minimum(2.05 - 4 * best, 700.0))), 0.0).tolist()


def _in_context(toxic: int, sentence: str) -> Iterator[tuple[int, str, str]]:
    """The words of a sentence, each with the one before it. Copies of a document repeat its
    contexts, so that a word counts by different contexts and not by how often it was copied."""
    before = ""
    for chunk in [*sentence.split(), *_APART.findall(sentence)]:
        word = plain_word(chunk)[:LONGEST]
        if len(word) > 2:
            yield toxic, before, word
        before = word


def train(docs: DataFrame, labels: DataFrame, text: str = "text") -> WordScorer:
    """Train on documents with ``doc_id`` whose ``labels.toxic`` is 0 or 1.

    At most ``TRAINING_DOCS`` documents of each class are used, drawn by a hash of their key. If no word
    tells the classes apart, or one has no documents, every text will score 0.
    """
    spark = docs.sparkSession
    ship_self(spark)
    drawn = [labels.where(F.col("toxic") == label).select("doc_id", "toxic").distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS) for label in (0, 1)]
    texts = docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text"))
    sentences = texts.join(drawn[0].unionByName(drawn[1]), "doc_id").select(
        F.col("toxic").cast("int"), F.explode(F.split("text", r"[.!?]+\s|\n")).alias("sentence"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "sentence"):
            seen = {row for toxic, sentence in zip(*(batch.column(c).to_pylist() for c in range(2)))
                    for row in _in_context(toxic, sentence)}
            columns = list(zip(*seen)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.string()),
                                              pa.array(columns[2], pa.string())], ["toxic", "before", "word"])

    folder = new_work_dir(spark, "toxic-words")
    (sentences.mapInArrow(cut, "toxic int, before string, word string").distinct()
     .groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean"))
     .write.parquet(folder))
    words = spark.read.parquet(folder)
    apart = F.col("toxic") > 20 * F.col("clean")
    most = words.where(apart).agg(F.max("toxic")).first()[0] or 0
    witness = apart & (F.col("toxic") >= max(WITNESS_CONTEXTS, WITNESS_SHARE * most))
    toxic = [r.word for r in words.where(witness).orderBy(F.desc("toxic"), "word").limit(TRAINING_WORDS).collect()]
    common = words.where("clean > 0").where(~witness)
    clean = [r.word for r in common.orderBy(F.desc("clean"), "word").limit(TRAINING_WORDS).collect()]
    if not toxic or not clean:
        return WordScorer(np.zeros(_LETTERS ** 3), -np.inf)
    first = WordScorer.fit(toxic, clean)

    def closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(first.score_words(batch.column("word").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("word"), found], ["word", "score"])

    # The clean words that a first machine finds most toxic show the second one where to part them.
    hard = (common.select("word").mapInArrow(closest, "word string, score double")
            .orderBy(F.desc("score"), "word").limit(TRAINING_WORDS).collect())
    near = [r.word for r in hard]
    return WordScorer.fit(toxic, sorted({*clean, *near}), near)


def score(docs: DataFrame, scorer: WordScorer, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add the score of every whole text as column ``name``, which must be new. NULL and empty
    texts score 0; repeated rows score alike."""
    if name in docs.columns:
        raise ValueError(f"the input already has a column named {name}")
    ship_self(docs.sparkSession)
    at, table, offset = docs.columns.index(text), scorer.table, scorer.offset

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = WordScorer(table, offset)
        for batch in slices(batches, at):
            found = pa.array(own.score_texts(batch.column(at).to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, name])

    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(run, f"{kind}, `{name}` double")


def held_out(key: str = "doc_id"):
    """A quarter of all documents, which the report's model never learns from."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def toxicity_report(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document with a model trained on the labels of those not held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scorer = train(docs, read_table(spark, tables, "labels").where(~held_out()))
    found = score(docs, scorer)
    return found.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
