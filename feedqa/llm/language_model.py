"""Stupid-backoff scores of documents under the word runs (n-grams) of a whole corpus.

A word scores c(run) / c(context), where the run is the word with those before it and the context is
the run without it. If the corpus lacks the run, a run shorter by one word decides, times 0.4. A score's
logarithm is a difference of logarithms of counts, so each count is looked up where its part of the
count table lies, and what a document gets from there is summed.

Runs at the start of a text begin with a mark of their own. The context of a first word is that mark,
which counts as often as the corpus has words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedqa.llm.texts import slices
from feedqa.session import ship_self
from feedqa.tables import read_table

BACKOFF = 0.4
ORDER = 3
"""Words in the longest run."""
BUCKET_RUNS = 8_000_000
"""Runs and contexts that one part of the count table gets, on average."""
MOST_FREQUENT = 2_000_000
"""The most runs that are counted apart because one part of the table could not hold them."""

_PIECES = re.compile(rb"(?s).{1,4194304}\S*")
_RUN, _CONTEXT, _LAST = range(3)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BINS = 1 << 16


def _hashed_runs(texts: list[bytes | None], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit names of the runs and contexts of some texts, with the text's number and the kind of each.

    The run that ends a text is a context that no word follows; it is counted, but no score has it.
    """
    from xxhash import xxh3_64_intdigest

    found, sizes = [], []
    for text in texts:
        pieces = [piece.split() for piece in _PIECES.findall(text or b"")]
        found += [np.zeros(1, np.uint64), *(np.fromiter(map(xxh3_64_intdigest, p), np.uint64, len(p)) for p in pieces)]
        sizes.append(1 + sum(map(len, pieces)))
    words = np.concatenate(found)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(words)) - (np.cumsum(sizes) - sizes)[owner]

    def names(length: int, seed: int) -> np.ndarray:
        name = np.full(len(words), seed, np.uint64)
        for back in range(length):
            name[back:] = np.where(place[back:] >= back, (name[back:] ^ words[:len(words) - back]) * _MIX, name[back:])
            name ^= name >> np.uint64(29)
        return name * _MIX

    real = place > 0
    last = np.append(place[1:] == 0, True)
    kinds = np.where(last, _LAST, _CONTEXT)[real]
    return (np.concatenate([names(order, 1)[real], names(order - 1, 2)[real]]), np.tile(owner[real], 2),
            np.concatenate([np.full(len(kinds), _RUN), kinds]))


def _frequent_runs(texts: DataFrame, order: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of words, and the names and counts of all runs too frequent for one part of the table.

    Runs are first counted by the end of their names. Only those that share a frequent end are counted singly.
    """
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(_BINS, np.int64)
        for batch in slices(batches, "text"):
            names = _hashed_runs(batch.column("text").to_pylist(), order)[0]
            held += np.bincount((names % np.uint64(_BINS)).astype(np.int64), minlength=_BINS)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["name", "n"])

    by_end = texts.mapInArrow(ends, "name long, n long").groupBy("name").agg(F.sum("n").alias("n")).toArrow()
    n = by_end["n"].to_numpy()
    least = max(BUCKET_RUNS // 4, int(n.sum()) // MOST_FREQUENT)
    frequent = np.zeros(_BINS, bool)
    frequent[by_end["name"].to_numpy()[n >= least]] = True
    if not frequent.any():
        return int(n.sum()) // 2, np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def singly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            names = _hashed_runs(batch.column("text").to_pylist(), order)[0]
            some, times = np.unique(names[frequent[names % np.uint64(_BINS)]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(some.view(np.int64)), pa.array(times)], ["name", "n"])

    counted = texts.mapInArrow(singly, "name long, n long").groupBy("name").agg(F.sum("n").alias("n"))
    found = counted.where(F.col("n") >= least).orderBy("name").toArrow()
    names = found["name"].to_numpy().view(np.uint64)
    by_name = np.argsort(names)
    return int(n.sum()) // 2, names[by_name], found["n"].to_numpy()[by_name]


def _log_counts(packed: pa.ChunkedArray) -> np.ndarray:
    """For each run in rows of six-byte names, the logarithm of how often its name is among them all.

    Names are sorted in sixteen shares, and the logarithms then take their place, so that little more than eight bytes
    are held for each run.
    """
    wide, at = np.zeros(((pc.sum(pc.binary_length(packed)).as_py() or 0) // 6, 8), np.uint8), 0
    for row in packed:
        some = np.frombuffer(row.as_buffer(), np.uint8).reshape(-1, 6)
        wide[at:at + len(some), :6] = some
        at += len(some)
    share, runs = wide[:, 0] % 16, wide.view("<u8").ravel()
    logs = runs.view(np.float64)
    for k in range(16):
        places = np.flatnonzero(share == k)
        places = places[np.argsort(runs[places])]
        some = runs[places]
        first = np.flatnonzero(np.append(True, some[1:] != some[:-1])[:len(some)])
        times = np.diff(np.append(first, len(some)))
        logs[places] = np.log(times).repeat(times)
    return logs


def _score_corpus(docs: DataFrame, key: str, text: str, order: int) -> DataFrame:
    """Scores of texts that are the corpus themselves, so that it has all their runs.

    Each run and context crosses the network once, as six bytes beside its document, and is counted
    where it arrives. Very frequent ones are counted before and looked up where the text is read.
    """
    ship_self(docs.sparkSession)
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    total, names, counts = _frequent_runs(texts.select("text"), order)
    buckets = max(1, -(-2 * total // BUCKET_RUNS))
    logs = np.log(counts)
    sign = np.array([1.0, -1.0, 0.0])
    columns = ["bucket", "slice", "keys", "sizes", "n_words", "known", "runs"]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, "text")):
            runs, owner, kind = _hashed_runs(batch.column("text").to_pylist(), order)
            rows, keys = batch.num_rows, batch.column("key")
            n_words = np.bincount(owner[kind == _RUN], minlength=rows)
            known = np.where(n_words > 0, -math.log(max(total, 1)), 0.0)
            if len(names):
                at = np.minimum(np.searchsorted(names, runs), len(names) - 1)
                hit = names[at] == runs
                known += np.bincount(owner[hit], logs[at[hit]] * sign[kind[hit]], rows)
                runs, owner, kind = runs[~hit], owner[~hit], kind[~hit]
            # What is known already goes to any bucket, so that no task gets it from all texts.
            whole = pa.array([0, rows], pa.int32())
            yield pa.RecordBatch.from_arrays([
                pa.array([number % buckets]), pa.array([task + number]), pa.ListArray.from_arrays(whole, keys),
                pa.array([None], pa.list_(pa.int32())), pa.ListArray.from_arrays(whole, pa.array(n_words, pa.int32())),
                pa.ListArray.from_arrays(whole, pa.array(known)), pa.array([b""])], columns)
            if not len(runs):
                continue
            # One row for each bucket, with an entry for each of its documents: how many runs of each kind it has there.
            bucket = (runs % np.uint64(buckets)).astype(np.int64)
            entry = (bucket * rows + owner) * 3 + kind
            by_entry = np.argsort(entry, kind="stable")
            entry, packed = entry[by_entry], runs[by_entry].astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()
            document, place = np.unique(entry // 3, return_inverse=True)
            sizes = np.bincount(3 * place + entry % 3, minlength=3 * len(document))
            to = document // rows
            cuts = np.append(np.flatnonzero(np.diff(to, prepend=-1)), len(to))
            bytes_at = (6 * np.append(0, np.cumsum(sizes))[3 * cuts]).tolist()
            missing = len(cuts) - 1
            yield pa.RecordBatch.from_arrays([
                pa.array(to[cuts[:-1]]), pa.array(np.full(missing, task + number)),
                pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), keys.take(pa.array(document % rows))),
                pa.ListArray.from_arrays(pa.array(3 * cuts, pa.int32()), pa.array(sizes, pa.int32())),
                pa.nulls(missing, pa.list_(pa.int32())), pa.nulls(missing, pa.list_(pa.float64())),
                pa.array([packed[a:b] for a, b in zip(bytes_at[:-1], bytes_at[1:])])], columns)

    def count(table: pa.Table) -> pa.Table:
        """One row for each that came, with what its documents get from here."""
        logs, at, found = _log_counts(table["runs"]), 0, []
        for one, keys, sizes, n_words, known in zip(*(table[name] for name in columns[1:6])):
            if known.is_valid:
                found.append((one, keys.values, n_words.values, known.values))
                continue
            size = sizes.values.to_numpy()
            end = at + int(size.sum())
            owner = np.repeat(np.arange(len(size)), size)
            sums = np.bincount(owner // 3, logs[at:end] * sign[owner % 3], len(size) // 3)
            at, some = end, np.flatnonzero(sums)  # runs found once add nothing
            found.append((one, keys.values.take(pa.array(some)), pa.array(np.zeros(len(some), np.int32)), pa.array(sums[some])))
        ends = pa.array(np.cumsum([0, *(len(keys) for _, keys, _, _ in found)]), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.concat_arrays([row[k] for row in found])) for k in (1, 2, 3)]
        return pa.table([pa.array([row[0].as_py() for row in found], pa.int64()), *lists], ["slice", "keys", "n_words", "total"])

    def add(table: pa.Table) -> pa.Table:
        """One row for each key of a slice."""
        flat = pa.table([pc.list_flatten(table[name]) for name in ("keys", "n_words", "total")], ["key", "n_words", "total"])
        summed = flat.group_by("key", use_threads=False).aggregate([("n_words", "sum"), ("total", "sum")])
        return summed.select(["key", "n_words_sum", "total_sum"]).rename_columns(["key", "n_words", "total"])

    kind = docs.schema[key].dataType.simpleString()
    sent = texts.mapInArrow(send, f"bucket long, slice long, keys array<{kind}>, sizes array<int>, n_words array<int>, "
                                  "known array<double>, runs binary")
    counted = sent.groupBy("bucket").applyInArrow(count, f"slice long, keys array<{kind}>, n_words array<int>, total array<double>")
    return counted.groupBy("slice").applyInArrow(add, f"key {kind}, n_words long, total double")


def _runs(docs: DataFrame, key: str, text: str, order: int) -> DataFrame:
    """One row for each word: the names of its runs, longest first, each with that of its context."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")
    marked = docs.select(F.col(key).alias("key"), F.concat(F.array(F.lit(0).cast("long")), F.transform(
        words, lambda w: F.xxhash64(w))).alias("words"))

    def run(end, length):
        return F.xxhash64(F.slice("words", end - length + 1, length))

    places = F.when(F.size("words") > 1, F.sequence(F.lit(2), F.size("words")))
    return marked.select("key", "words", F.explode(places).alias("at")).select("key", F.transform(
        F.sequence(F.least("at", F.lit(order)), F.lit(1), F.lit(-1)),
        lambda n: F.struct(run(F.col("at"), n).alias("run"), run(F.col("at") - 1, n - 1).alias("context"))).alias("runs"))


def _score_under(docs: DataFrame, corpus: DataFrame, key: str, text: str, order: int) -> DataFrame:
    """Scores of texts under another corpus, by one join with its count table for each length of a run."""
    counts = _runs(corpus, key, text, order).select(F.inline("runs")).groupBy("run", "context").agg(F.count("*").alias("n"))
    total = _runs(corpus, key, text, 1).count() or 1
    contexts = counts.select(F.col("run").alias("context"), F.col("n").alias("of"))
    table = counts.join(contexts, "context", "left").select(
        "run", (F.log("n") - F.log(F.coalesce("of", F.lit(total)))).alias("log"))
    words = _runs(docs, key, text, order).select("key", *(F.get("runs", F.lit(k)).getField("run").alias(f"run_{k}") for k in range(order)))
    for k in range(order):
        words = words.join(table.select(F.col("run").alias(f"run_{k}"), (F.col("log") + k * math.log(BACKOFF)).alias(f"log_{k}")),
                           f"run_{k}", "left")
    # A word that the corpus lacks counts as found once, after as many steps back as it has longer runs.
    steps = sum((F.col(f"run_{k}").isNotNull().cast("int") for k in range(1, order)), F.lit(0))
    unknown = steps * math.log(BACKOFF) - math.log(total)
    found = words.select("key", F.lit(1).alias("n_words"), F.coalesce(*(f"log_{k}" for k in range(order)), unknown).alias("total"))
    return found.unionByName(docs.select(F.col(key).alias("key"), F.lit(0).alias("n_words"), F.lit(0.0).alias("total")))


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", corpus: DataFrame | None = None,
                    order: int = ORDER) -> DataFrame:
    """``key``, ``n_words`` and ``score``, the mean logarithm of the word scores of all texts with
    that key. A document without words scores NULL.

    Every run of up to ``order`` words (two or more) of ``corpus`` counts, however rare. By default the corpus
    is ``docs``, which has all their runs, so only texts scored under another corpus back off; a word that it
    lacks counts as found once.
    """
    if order < 2:
        raise ValueError("a run needs two words or more")
    parts = _score_corpus(docs, key, text, order) if corpus is None else _score_under(docs, corpus, key, text, order)
    summed = parts.groupBy("key").agg(F.sum("n_words").cast("long").alias("n_words"), F.sum("total").alias("total"))
    return summed.select(F.col("key").alias(key), "n_words", F.try_divide("total", "n_words").alias("score"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The score of every document under the counts of all documents."""
    return score_documents(read_table(spark, tables, "documents"))
