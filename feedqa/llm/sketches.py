"""Near-duplicates by bottom-k sketches from one hash function.

A document's sketch holds the 64 least hashes of its five-word shingles. Inverted lists say which
documents retain a value. Two similar documents retain so many values together that they meet in one of
their rarest shared lists; so lists of common passages are read only for documents that hold little else.
In a list, the sketch of two documents' union estimates how similar they are. What that links falls
into small classes, in which whole sets of shingles decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedqa.llm.graphs import components, join_counted, maybe_among
from feedqa.llm.texts import CACHED_CHUNKS, CACHED_LENGTH, slices
from feedqa.session import new_work_dir, ship_self
from feedqa.tables import read_table

WORDS = 5
PERCENT = 85
"""Documents are linked from this similarity on."""
RETAINED = 64
MISSED = 1e-9
"""How likely a pair at the threshold may share fewer values than lists are chosen for."""
CLOSE, NEAR, NEAR_LEADERS = 0.9, 0.6, 0.5
"""Estimates from which a document stands for another in its list, from which two documents of a list get into one
class, and from which two that stand for others do."""
LIST_ROWS = 2000
"""Rows of a list that one task reads; longer lists are dealt over several."""
BLOCK = 800_000
"""Shingles in one block of a class, a thousand more being counted for each document."""
HUBS = 40
"""Documents of a large class that stand in each of its blocks."""

_PAD = np.int32(2 ** 31 - 1)


def shared_at_least(size: int) -> int:
    """How many retained values a sketch of ``size`` shares with that of any similar document."""
    if 100 * size <= PERCENT * RETAINED:  # both sketches are whole sets
        return -(-PERCENT * size // 100)
    p, total, shared = PERCENT / 100, 0.0, 0
    while (total := total + math.comb(RETAINED, shared) * p ** shared * (1 - p) ** (RETAINED - shared)) < MISSED:
        shared += 1
    return shared


class Shingler:
    """Sets of hashed shingles: five words each, with A to Z in lower case, between ASCII white space.
    Fewer words are one shingle."""

    def __init__(self):
        self._known: dict[bytes, int] = {}

    def shingles(self, text: str | None) -> np.ndarray:
        """The hashes of a text's shingles, from 0 to 2 ** 63 - 1, in ascending order."""
        known, words = self._known, (text or "").encode().lower().split()
        if not words:
            return np.zeros(0, np.int64)
        if len(known) > CACHED_CHUNKS:
            known.clear()
        new = set(words).difference(known)
        known.update((word, xxhash.xxh3_64_intdigest(word)) for word in new)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        for word in new:
            if len(word) > CACHED_LENGTH:
                del known[word]
        size = min(WORDS, len(words))
        total = np.full(len(words) - size + 1, size, np.uint64)
        for k in range(size):
            total = (total ^ hashes[k:len(words) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(32)
        total = (total * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(1)
        return np.unique(total).astype(np.int64)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The similarity of the documents in each row of two arrays of sketches, padded to ``RETAINED`` values.

    The least values of both together are a sketch of the union, as far as both sketches reach.
    """
    reach = np.where(b[:, -1] == _PAD, _PAD - 1, b[:, -1])
    reach = np.minimum(np.where(a[:, -1] == _PAD, _PAD - 1, a[:, -1]), reach)[:, None]
    both = np.sort(np.concatenate([a, b], 1), 1)
    shared = ((both[:, 1:] == both[:, :-1]) & (both[:, 1:] <= reach)).sum(1)
    return shared / np.maximum((both <= reach).sum(1) - shared, 1)


def linked_in_lists(lists: np.ndarray, sketches: np.ndarray, near: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, the rows of the same list that they are linked to, and the rows that stand for their list.

    ``lists`` numbers the rows' lists in ascending order. The first row left in a list meets those not yet connected
    with it, and those very close to it leave. A list is done once all its rows are connected, so that a
    group of copies takes one comparison each, and no more links than rows come of it.
    """
    rest, group, links, leaders = np.arange(len(lists)), np.arange(len(lists)), [], []
    while len(rest):
        start = np.flatnonzero(np.diff(lists[rest], prepend=-1))
        sizes = np.diff([*start, len(rest)])
        leaders.append(rest[start])
        leader = np.repeat(rest[start], sizes)
        apart = group[rest] != group[leader]
        similar = np.zeros(len(rest))
        similar[apart] = estimated_similarity(sketches[rest[apart]], sketches[leader[apart]])
        found = similar >= near
        _, first = np.unique(group[rest[found]], return_index=True)  # one link connects a whole group
        a, b = rest[found][first], leader[found][first]
        links.append((a, b))
        joined = np.arange(len(lists))
        joined[group[a]] = group[b]
        group = joined[group]
        several = np.add.reduceat(group[rest] != group[leader], start) > 0
        rest = rest[(similar < CLOSE) & (rest != leader) & np.repeat(several, sizes)]
    return *(np.concatenate([link[side] for link in links]) for side in (0, 1)), np.sort(np.concatenate(leaders))


def _link_lists(batches: Iterator[pa.RecordBatch], near: float) -> Iterator[pa.RecordBatch]:
    """Links within lists that come one after the other; ``value`` is NULL there. Rows that stand for a list dealt over
    several tasks are returned with their ``value`` and sketch."""
    names = ["value", "a", "b", "sketch"]

    def link(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = rows.combine_chunks()
        keys = np.stack([rows.column(name).to_numpy() for name in ("value", "part")])
        lists = np.cumsum((np.diff(keys, prepend=keys[:, :1]) != 0).any(0))
        sketches = np.full((rows.num_rows, RETAINED), _PAD, np.int32)
        column, ids = rows.column("sketch").chunk(0), rows.column("id").to_numpy()
        sketches[np.arange(RETAINED) < np.diff(column.offsets.to_numpy())[:, None]] = column.flatten().to_numpy()
        a, b, leaders = linked_in_lists(lists, sketches, near)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(a), pa.int64()), pa.array(ids[a]), pa.array(ids[b]),
                                          pa.nulls(len(a), column.type)], names)
        told = leaders[rows.column("parts").to_numpy()[leaders] > 1]
        for part in rows.take(pa.array(told)).to_batches():
            yield pa.RecordBatch.from_arrays([part.column("value"), part.column("id"), part.column("id"), part.column("sketch")], names)

    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = np.stack([batch.column(name).to_numpy() for name in ("value", "part")])
        starts = [0, *(np.flatnonzero((np.diff(keys) != 0).any(0)) + 1).tolist()] if batch.num_rows else []
        if starts and held and tuple(keys[:, 0]) != last:
            yield from link(pa.Table.from_batches(held))
            held = []
        if len(starts) > 1:  # the last list may go on in the next batch
            yield from link(pa.Table.from_batches([*held, batch.slice(0, starts[-1])]))
            held = []
        if starts:
            held.append(batch.slice(starts[-1]))
            last = tuple(keys[:, -1])
    if held:
        yield from link(pa.Table.from_batches(held))


def _candidates(nodes: DataFrame) -> DataFrame:
    """Links ``a``-``b`` that put all similar ``nodes``, which have an ``id`` and a ``sketch``, into one class."""
    spark = nodes.sparkSession
    entries = nodes.select("id", F.explode("sketch").alias("value"))
    folder = new_work_dir(spark, "inverted-lists")
    entries.groupBy("value").agg(F.count("*").alias("n")).where("n > 1").write.parquet(folder)
    # Values that no other document retains are the rarest; they come first without a list.
    shared = join_counted(entries, spark.read.parquet(folder).hint("merge"), "value").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("n", "value"))).alias("lists"))
    size, needed = F.size("sketch"), F.array(*(F.lit(k - shared_at_least(k) + 1) for k in range(1, RETAINED + 1)))
    chosen = nodes.join(shared, "id").withColumn("left", F.element_at(needed, size) - size + F.size("lists")).where("left > 0")
    short = F.transform("sketch", lambda value: F.shiftright(value, 32).cast("int"))
    parts = F.ceil(F.col("list.n") / LIST_ROWS).cast("int")
    rows = chosen.select("id", short.alias("sketch"), F.explode(F.slice("lists", 1, F.col("left"))).alias("list")).select(
        F.col("list.value").alias("value"), F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"),
        parts.alias("parts"), "id", "sketch")
    kind = "value long, a long, b long, sketch array<int>"
    folder = new_work_dir(spark, "list-links")
    (rows.repartition("value", "part").sortWithinPartitions("value", "part", "id")
     .mapInArrow(lambda batches: _link_lists(batches, NEAR), kind).write.parquet(folder))
    found = spark.read.parquet(folder)
    leaders = found.where("value is not null").select("value", F.lit(0).alias("part"), F.lit(1).alias("parts"),
                                                      F.col("a").alias("id"), "sketch")
    between = leaders.repartition("value").sortWithinPartitions("value", "id").mapInArrow(
        lambda batches: _link_lists(batches, NEAR_LEADERS), kind)
    return found.where("value is null").unionByName(between).select("a", "b")


def linked_sets(sets: list[np.ndarray]) -> list[int]:
    """For each set the first one that links at the threshold lead to, by whole sets."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(place, kind="stable")
    holders, starts = owner[order], np.searchsorted(place[order], np.arange(len(values) + 1))
    root, left = np.full(len(sets), -1), np.ones(len(sets), bool)
    ends = np.cumsum(sizes)
    for first in range(len(sets)):
        waiting = [first] if left[first] else []
        left[first] = False
        while waiting:
            one = waiting.pop()
            root[one] = first
            if not left.any():
                continue
            own = place[ends[one] - sizes[one]:ends[one]]
            counts = starts[own + 1] - starts[own]
            at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts[own], counts)
            shared = np.bincount(holders[at], minlength=len(sets))
            near = np.flatnonzero(left & (100 * shared >= PERCENT * (sizes + sizes[one] - shared)))
            left[near] = False
            waiting += near.tolist()
    return root.tolist()


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links by whole sets within each block; the rows of a block come one after the other."""
    shingler, last, ids, sets = Shingler(), None, [], []

    def flush() -> pa.RecordBatch:
        roots = linked_sets(sets) if sets else []
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([ids[r] for r in roots], pa.int64())], ["a", "b"])

    for batch in slices(batches, "text"):
        for row in zip(*(batch.column(name).to_pylist() for name in ("class", "block", "meets", "id", "text"))):
            if row[:3] != last:
                yield flush()
                last, ids, sets = row[:3], [], []
            if row[3] not in ids[-1:]:  # a table may hold the same row twice
                ids.append(row[3])
                sets.append(shingler.shingles(row[4]))
    yield flush()


def _confirmed(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Components by whole sets, from candidates with ``id``, ``class`` and ``n_shingles`` and the texts of their rows.

    A class of one block is compared at once. In larger ones, some documents stand in all blocks and so connect
    them. Only what is not connected to most of its class then has to meet the other blocks.
    """
    spark = members.sparkSession
    texts = maybe_among(texts, members, "row")

    def compared(rows: DataFrame, label: str) -> DataFrame:
        folder = new_work_dir(spark, label)
        (rows.select("class", "block", "meets", "id", "row", "check").join(texts, ["row", "check"]).drop("row", "check").repartition("class", "block", "meets")
         .sortWithinPartitions("class", "block", "meets", "id").mapInArrow(_compare, "a long, b long").write.parquet(folder))
        return spark.read.parquet(folder)

    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    hub = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("id", F.lit("hub")), F.col("size")) < HUBS)
    blocks = F.explode(F.when(hub, every).otherwise(F.array("own"))).alias("block")
    links = compared(members.select("*", blocks).withColumn("meets", F.lit(-1)), "block-links")
    found = components(links)
    large = members.where("blocks > 1").select("id", "class", "own", "blocks", "n_shingles")
    if large.isEmpty():
        return found
    placed = large.join(found, large.id == found.node, "left").withColumn("root", F.coalesce("root", "id")).drop("node")
    sizes = placed.groupBy("class", "root").agg(F.count("*").alias("n"), F.sum(F.col("n_shingles") + 1000).alias("cost"))
    main = sizes.groupBy("class").agg(F.max(F.struct("n", "root")).alias("most"), F.sum("cost").alias("cost"),
                                      F.max_by("cost", F.struct("n", "root")).alias("main_cost"))
    main = main.select("class", F.col("most.root").alias("main"),
                       F.ceil((F.col("cost") - F.col("main_cost")) / BLOCK).cast("int").alias("loose")).where("loose > 0")
    if main.isEmpty():
        return found
    rows = members.join(main, "class").join(placed.select("id", "root"), "id").withColumn("apart", F.col("root") != F.col("main"))
    dealt = F.sequence(F.lit(0), F.col("loose") - 1)
    loose = rows.where("apart").withColumn("meets", F.pmod(F.xxhash64("id"), "loose").cast("int")).select(
        "class", F.explode(every).alias("block"), "meets", "id", "row", "check")
    others = rows.select("class", F.col("own").alias("block"), F.explode(dealt).alias("meets"), "id", "row", "check")
    return components(links.unionByName(compared(loose.unionByName(others), "loose-links")))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its key, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of shingles have a Jaccard similarity of 0.85 or more, and
    ``component_id`` is the least key that links lead to; ``kept`` marks the document that has it. Texts that are NULL or
    have no words are linked with nothing. Rows with equal keys are documents of their own, all kept if
    theirs is the least key; NULL keys count as no key, and a document with none is kept if it stands alone.
    """
    spark = docs.sparkSession
    ship_self(spark)
    kind = docs.schema[key].dataType.simpleString()
    # Two hashes find a row's text again.
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(key, text).alias("row"),
                        F.hash(text, key).alias("check"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in slices(batches, "text"):
            sets = [shingler.shingles(one) for one in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *(min(len(s), RETAINED) for s in sets)])
            values = np.concatenate([s[:RETAINED] for s in sets])
            yield pa.RecordBatch.from_arrays([
                *(batch.column(name) for name in ("key", "row", "check")), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))],
                ["key", "row", "check", "n_shingles", "set", "sketch"])

    folder = new_work_dir(spark, "sketches")
    named.mapInArrow(sign, f"key {kind}, row long, check int, n_shingles long, set binary, sketch array<long>").write.parquet(folder)
    signed = spark.read.parquet(folder)
    folder = new_work_dir(spark, "sets")
    # Documents with equal sets are one node from here on.
    (signed.where("set is not null").groupBy("set").agg(
        F.min("key").alias("least"), F.min(F.struct("row", "check", "n_shingles", "sketch")).alias("first"), F.count("*").alias("n"))
     .select("set", "least", "first.*", "n", F.monotonically_increasing_id().alias("id")).write.parquet(folder))
    nodes = spark.read.parquet(folder)

    folder = new_work_dir(spark, "classes")
    components(_candidates(nodes.select("id", "sketch"))).write.parquet(folder)
    classes = spark.read.parquet(folder).select(F.col("node").alias("id"), F.col("root").alias("class"))
    members = nodes.join(classes, "id").select("id", "class", "row", "check", "n_shingles")
    sizes = members.groupBy("class").agg(F.count("*").alias("n"), F.sum(F.col("n_shingles") + 1000).alias("cost"))
    sizes = sizes.select("class", "n", F.col("n").alias("size"), F.ceil(F.col("cost") / BLOCK).cast("int").alias("blocks"))
    members = join_counted(members, sizes, "class").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int")).drop("n")
    folder = new_work_dir(spark, "members")
    members.write.parquet(folder)
    found = _confirmed(spark.read.parquet(folder), named.select("row", "check", "text"))

    folder = new_work_dir(spark, "components")
    placed = nodes.select("id", "set", "least", "n").join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "set", "least", "n", F.coalesce("root", "id").alias("root"))
    first = placed.groupBy("root").agg(F.min("least").alias("component_id"), F.count("*").alias("n"))
    join_counted(placed.drop("n"), first, "root").select("set", "component_id").join(nodes.select("set", "n"), "set").write.parquet(folder)
    known = join_counted(signed.select("key", "n_shingles", "set"), spark.read.parquet(folder), "set")
    alone = signed.where("set is null").select("key", "n_shingles", F.col("key").alias("component_id"))
    every = known.select("key", "n_shingles", "component_id").unionByName(alone)
    return every.select(F.col("key").alias(key), "n_shingles", "component_id", F.expr("key <=> component_id").alias("kept"))


def near_duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are near-duplicates of each other, and which one of them to keep."""
    return near_duplicates(read_table(spark, tables, "documents"))
