"""Similarity join of documents on their sets of five-word shingles, and the classes it links.

Texts with equal sets are one node. A set is embedded in 64 tokens, its MinHash values, which two
sets share as often as their Jaccard similarity says. Chosen-path runs split the nodes on tokens
sampled at each step of a path, so that similar sets stay together for much longer than others;
buckets still large are split further, small ones compared outright. Runs repeat until a pair
at the threshold is missed less often than ``1 - RECALL``. What they link is then checked with
whole sets, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedqa.llm.texts import SPACE, slices
from feedqa.session import new_work_dir, ship_self
from feedqa.tables import read_table

WORDS = 5
KNOWN_WORDS = 100_000
"""Word hashes that a worker keeps. They are quick to compute again, and more of them only take memory."""
SIMILARITY = 0.8
RECALL = 0.99
TOKENS = 64
DEPTH = 3
"""Steps of a path before buckets are formed; larger buckets take more."""
BUCKET = 400
DEEPEST = 10
HELD = 40_000
"""Rows of one path that a task holds; of paths with more, two parts at a time are compared."""
NEAR = 0.62
"""Share of equal tokens from which two sets are compared whole: 3.5 deviations below 0.8."""
BLOCK = 800
"""Sets in one block of a class; two blocks are compared in one task."""

_WORD = f"[^{SPACE}\x1c-\x1f]"
"""Finds a text with a word, as ``str.split`` cuts them."""
_A = np.array([xxhash.xxh64_intdigest(f"a{i}") | 1 for i in range(TOKENS)], np.uint64)
_COORDINATES = np.array([xxhash.xxh64_intdigest(f"c{i}") for i in range(TOKENS)], np.uint64)


def runs_needed(steps: int = DEPTH, recall: float = RECALL) -> int:
    """Runs of so many steps after which a pair at the threshold shares a path with probability ``recall``."""
    if not steps:
        return 1
    alive = 1.0
    for _ in range(steps):  # each step keeps a Poisson number of common paths, one on average
        alive = 1 - math.exp(-alive)
    return math.ceil(math.log(1 - recall) / math.log(1 - alive))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class Shingler:
    """Sets of hashed shingles of five words between white space; a shorter text is one shingle."""

    def __init__(self):
        self._known: dict[str, int] = {}

    def shingles(self, text: str | None) -> np.ndarray:
        known, words = self._known, (text or "").split()
        if len(known) > KNOWN_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh64_intdigest(word)
        ids = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        size = min(WORDS, len(words))
        if not size:
            return np.zeros(0, np.uint32)
        total = np.zeros(len(words) - size + 1, np.uint64)
        for k in range(size):
            total = _mix(total + ids[k:len(words) - size + 1 + k])
        return np.unique((total >> np.uint64(32)).astype(np.uint32))


def node_name(shingles: np.ndarray) -> bytes | None:
    """A hash of a whole set, None without words."""
    return xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def embed(shingles: np.ndarray) -> bytes:
    """One byte for each MinHash value of a set."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 4096):
        mixed = _mix(shingles[k:k + 4096].astype(np.uint64))
        np.minimum(least, (mixed[:, None] * _A[None, :]).min(0), out=least)
    return (_mix(least) >> np.uint64(56)).astype(np.uint8).tobytes()


def step(paths: np.ndarray, rows: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Extend paths by one sampled token each, 1 / SIMILARITY of them on average. Which
    coordinates a path samples depends on the path alone, so equal sets go the same ways."""
    chance = np.uint64(int(2 ** 64 / (SIMILARITY * TOKENS)))
    at, coordinate = np.nonzero(_mix(paths[:, None] ^ _COORDINATES[None, :]) < chance)
    rows = rows[at]
    taken = _COORDINATES[coordinate] + tokens[rows, coordinate].astype(np.uint64) + np.uint64(1)
    return _mix(paths[at] + _mix(taken)), rows


def linked_rows(tokens: np.ndarray, path: int) -> Iterator[tuple[int, int]]:
    """Links that join all rows of a bucket that have enough equal tokens, directly or by others.

    Each further step loses some pairs, so a large bucket is split again and again, on other
    tokens each time, as often as the steps really taken ask for. Rows joined before are not split again.
    """
    joined = list(range(len(tokens)))

    def first(row: int) -> int:
        while joined[row] != row:
            joined[row] = row = joined[joined[row]]
        return row

    run = steps = 0
    while run < runs_needed(steps):
        group = np.array([first(row) for row in range(len(tokens))])
        start = np.array([path], np.uint64)
        start = _mix(start + np.uint64(run)) if run else start
        waiting = [(np.repeat(start, len(tokens)), np.arange(len(tokens)), 0)]
        run += 1
        while waiting:
            paths, rows, depth = waiting.pop()
            if (group[rows] == group[rows[0]]).all():
                continue
            steps = max(steps, depth)
            if len(rows) > BUCKET and depth < DEEPEST - DEPTH and (tokens[rows] != tokens[rows[0]]).any():
                longer, owners = step(paths, rows, tokens)
                order = np.argsort(longer, kind="stable")
                longer, owners = longer[order], owners[order]
                cuts = np.flatnonzero(np.diff(longer)) + 1
                for some, own in zip(np.split(longer, cuts), np.split(owners, cuts)):
                    if len(own) > 1:
                        waiting.append((some, own, depth + 1))
                continue
            # A row found similar leaves the rest, so a group of copies takes one comparison each.
            rest = rows
            while len(rest) > 1:
                found, rest = [rest[0]], rest[1:]
                while found and len(rest):
                    one = found.pop()
                    near = (tokens[rest] == tokens[one]).mean(1) >= NEAR
                    for other in rest[near].tolist():
                        if (a := first(int(one))) != (b := first(other)):
                            joined[b] = a
                            yield int(one), other
                        found.append(other)
                    rest = rest[~near]


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node linked to it, for every node of ``a``-``b`` edges.

    Each round links a node's neighbours to the least of them; chains halve at least.
    """
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    now = now.distinct().checkpoint()
    while True:
        inner = now.join(now.select(F.col("a").alias("b")).distinct(), "b", "left_semi").select("b")
        several = now.groupBy("a").count().where("count > 1").select("a")
        if inner.unionByName(several.withColumnRenamed("a", "b")).isEmpty():
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = both.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("m").alias("b"))).where("a != b")
        now = moved.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The sizes of all pairwise intersections."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    values, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    keep = count[place] > 1
    number = np.cumsum(count > 1) - 1
    owner, place = owner[keep], number[place[keep]]
    total = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    for start in range(0, int((count > 1).sum()), 4096):
        a, b = np.searchsorted(place, [start, start + 4096])
        table = np.zeros((len(sets), 4096), np.float32)
        table[owner[a:b], place[a:b] - start] = 1
        total += table @ table.T
    return total


def _compare(meeting: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
    """Exact links within one block, or between two blocks, of a class."""
    nodes, blocks = group.column("node").to_pylist(), np.array(group.column("block").to_pylist())
    copies = np.array(group.column("copies").to_pylist(), np.int64)
    sets = [np.frombuffer(s, np.uint32) for s in group.column("shingles").to_pylist()]
    sizes = np.fromiter(map(len, sets), np.float64, len(sets))
    shared = shared_counts(sets)
    similar = shared >= SIMILARITY * (sizes[:, None] + sizes[None, :] - shared) - 1e-6
    np.fill_diagonal(similar, False)
    if meeting[1] != meeting[2]:
        similar &= blocks[:, None] != blocks[None, :]
    root = np.arange(len(nodes))
    left = np.ones(len(nodes), bool)
    for first in range(len(nodes)):
        waiting = [first] if left[first] else []
        left[first] = False
        while waiting:
            near = np.flatnonzero(similar[waiting.pop()] & left)
            left[near], root[near] = False, first
            waiting += near.tolist()
    links = similar.astype(np.float64) @ copies
    return pa.table({"node": pa.array(nodes, pa.binary()), "links": pa.array(links.astype(np.int64)),
                     "root": pa.array([nodes[r] for r in root.tolist()], pa.binary())})


def signatures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``node`` (a hash of the whole shingle set, NULL without words), ``tokens`` and
    ``shingles`` to documents, which must not have such columns."""
    ship_self(docs.sparkSession)
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in slices(batches, at):
            sets = [shingler.shingles(one) for one in batch.column(at).to_pylist()]
            added = [[node_name(s) for s in sets], [embed(s) if len(s) else None for s in sets], [s.tobytes() for s in sets]]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(a, pa.binary()) for a in added)],
                                             [*batch.schema.names, "node", "tokens", "shingles"])

    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(run, f"{kind}, node binary, tokens binary, shingles binary")


def _with_nodes(rows: DataFrame, text: int) -> DataFrame:
    """Add ``node`` to documents that are held in one column ``row``, whose field number ``text`` is their text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        opened = (pa.RecordBatch.from_arrays([b.column("row"), b.column("row").field(text)], ["row", "text"]) for b in batches)
        for batch in slices(opened, "text"):
            nodes = [node_name(shingler.shingles(one)) for one in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(nodes, pa.binary())], ["row", "node"])

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, node binary")


def similar_sets(signed: DataFrame) -> DataFrame:
    """Per node that is similar to another: ``node``, ``root`` (the least node of its class) and
    ``links`` (documents with a similar but different set)."""
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.min("tokens").alias("tokens"), F.count("*").alias("copies"))
    starts = np.array([xxhash.xxh64_intdigest(f"run{i}") for i in range(runs_needed())], np.uint64)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                tokens = np.frombuffer(b"".join(part.column("tokens").to_pylist()), np.uint8).reshape(-1, TOKENS)
                paths, rows = np.tile(starts, len(tokens)), np.repeat(np.arange(len(tokens)), len(starts))
                for _ in range(DEPTH):
                    paths, rows = step(paths, rows, tokens)
                taken = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array(paths.view(np.int64)), taken.column("node"),
                                                  taken.column("tokens")], ["path", "node", "tokens"])

    def link(batches: Iterator[pa.RecordBatch], most: float) -> Iterator[pa.RecordBatch]:
        """Links within each path, without ``path``; rows of paths with over ``most`` come back as they are."""
        names = ["path", "a", "b"]

        def flush(path: int, held: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            nodes = table.column("node").to_pylist()
            tokens = np.frombuffer(b"".join(table.column("tokens").to_pylist()), np.uint8).reshape(-1, TOKENS)
            pairs = list(linked_rows(tokens, path & (1 << 64) - 1))
            return pa.RecordBatch.from_arrays([pa.nulls(len(pairs), pa.int64()), *(
                pa.array([nodes[p[side]] for p in pairs], pa.binary()) for side in (0, 1))], names)

        last, held, size = None, [], 0
        for batch in batches:
            paths = batch.column("path").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(paths)) + 1).tolist(), len(paths)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if last != paths[a]:
                    if held and size > 1:
                        yield flush(last, held)
                    last, held, size = int(paths[a]), [], 0
                held.append(batch.select(["path", "node", "tokens"]).slice(a, b - a))
                size += b - a
                if size > most:
                    yield from (pa.RecordBatch.from_arrays(h.columns, names) for h in held)
                    held = []
        if held and size > 1:
            yield flush(last, held)

    walked = nodes.select("node", "tokens").mapInArrow(walk, "path long, node binary, tokens binary")
    folder = new_work_dir(signed.sparkSession, "paths")
    kind = "path long, a binary, b binary"
    held = HELD
    walked.repartition("path").sortWithinPartitions("path").mapInArrow(lambda rows: link(rows, held), kind).write.parquet(folder)
    linked = signed.sparkSession.read.parquet(folder)
    edges, large = linked.where("path is null").select("a", "b"), linked.where("path is not null")
    if not large.isEmpty():
        # Parts are half as large as what a task holds, and each meets every other one.
        parts = large.groupBy("path").agg(F.ceil(2 * F.count("*") / HELD).cast("int").alias("parts"))
        placed = large.join(F.broadcast(parts), "path").withColumn("part", F.pmod(F.xxhash64("a"), "parts"))
        met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
            F.xxhash64("path", F.least("part", "other"), F.greatest("part", "other")).alias("path"),
            F.col("a").alias("node"), F.col("b").alias("tokens"))
        edges = edges.unionByName(met.repartition("path").sortWithinPartitions("path").mapInArrow(
            lambda rows: link(rows, math.inf), kind).select("a", "b"))
    near = components(edges)
    sizes = near.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = near.join(sizes, "root").select(
        "node", F.col("root").alias("class"), "blocks", F.pmod(F.hash("node"), "blocks").alias("block"))
    one_each = (signed.join(members, "node").select("node", "class", "blocks", "block", "shingles")
                .withColumn("n", F.row_number().over(Window.partitionBy("node").orderBy("class")))
                .where("n = 1").join(nodes.select("node", "copies"), "node"))
    # A block meets every other block of its class once, and itself.
    meetings = one_each.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "class", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "node", "block", "copies", "shingles")
    folder = new_work_dir(signed.sparkSession, "links")
    meetings.groupBy("class", "low", "high").applyInArrow(
        _compare, "node binary, links long, root binary").write.parquet(folder)
    links = signed.sparkSession.read.parquet(folder)
    classes = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    return links.groupBy("node").agg(F.sum("links").alias("links")).join(classes, "node")


def document_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its key, ``class_id`` and ``n_links``.

    Documents are linked if the Jaccard similarity of their shingle sets is 0.8 or more;
    ``n_links`` counts a document's links, copies included, and ``class_id`` is the least key among
    all documents that links connect. Texts without words are linked to none. Repeated keys
    are documents of their own.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "shingles")
    signatures(docs.select(F.col(key).alias("key"), F.col(text).alias("text"))).drop("text").write.parquet(folder)
    signed = spark.read.parquet(folder)
    own = signed.where("node is not null").groupBy("node").agg(
        F.min("key").alias("least"), F.count("*").alias("copies"))
    found = own.join(similar_sets(signed), "node", "left").select(
        "node", "least", "copies", F.coalesce("root", "node").alias("root"), F.coalesce("links", F.lit(0)).alias("links"))
    classes = found.groupBy("root").agg(F.min("least").alias("class_id"))
    known = found.join(classes, "root").select(
        "node", "class_id", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    return signed.select("key", "node").join(known, "node", "left").select(
        F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """The class and the number of links of every document."""
    return document_classes(read_table(spark, tables, "documents"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class, the one with the least key, with all its columns. Texts without
    words all stay. Of rows with equal keys in one class, the one with the least text stays."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "shingles")
    signatures(docs.select(F.col(text).alias("text"), F.col(key).alias("key"))).drop("text").write.parquet(folder)
    signed = spark.read.parquet(folder)
    roots = similar_sets(signed).select("node", "root")
    firsts = (signed.where("node is not null").groupBy("node").agg(F.min("key").alias("key"))
              .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    kept = firsts.groupBy("root").agg(F.min(F.struct(F.col("key").isNull(), "key", "node")).alias("first")).select(
        F.col("first.node").alias("node"))
    has_words = F.coalesce(text, F.lit("")).rlike(_WORD)
    again = _with_nodes(docs.where(has_words).select(F.struct(*docs.columns).alias("row")), docs.columns.index(text))
    order = Window.partitionBy("node").orderBy(F.asc_nulls_last(f"row.`{key}`"), f"row.`{text}`")
    best = again.withColumn("place", F.row_number().over(order)).where("place = 1").join(kept, "node", "left_semi")
    return best.select("row.*").unionByName(docs.where(~has_words))
