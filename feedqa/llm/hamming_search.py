"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into segments, and each segment has an index of its own. A search looks up all segment
values within a radius that grows by one bit at a time. If no segment of a code lies within radius
r, its distance is at least (r + 1) times the number of segments; so a query is done once its kth
verified neighbour is nearer than that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedqa.session import ship_self
from feedqa.tables import read_table

CODES = 200_000
"""Different codes in one block of the index; a block answers a block of queries in one task."""
QUERIES = 4_000
GROUP = 256
"""Queries that are answered at the same time."""
PAIRS = 1 << 20
"""Pairs of a query and a code that are compared at once."""


def _segment(codes: np.ndarray, start: int, stop: int) -> np.ndarray:
    """The bits from ``start`` to ``stop`` of each code as a number."""
    bits = np.unpackbits(codes[:, start // 8:-(-stop // 8)], axis=1)
    value = np.zeros(len(codes), np.int32)
    for bit in range(start % 8, start % 8 + stop - start):
        value = value << 1 | bits[:, bit]
    return value


def _nearest(query: np.ndarray, place: np.ndarray, distance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each query the different places as near as its kth nearest or nearer; and where each query's hits begin."""
    order = np.lexsort((place, distance, query))
    query, place, distance = query[order], place[order], distance[order]
    new = np.ones(len(query), bool)
    new[1:] = (query[1:] != query[:-1]) | (place[1:] != place[:-1])
    query, place, distance = query[new], place[new], distance[new]
    first = np.flatnonzero(np.diff(query, prepend=-1))
    sizes = np.diff(first, append=len(query))
    kept = distance <= np.repeat(distance[first + np.minimum(k, sizes) - 1], sizes)
    query = query[kept]
    return query, place[kept], distance[kept], np.flatnonzero(np.diff(query, prepend=-1))


def nearest_codes(codes: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places of queries, the places of all codes as near as their kth nearest or nearer, and the
    distances. Codes and queries are rows of bytes; codes differ from each other.

    Queries are answered in groups, and of what the index finds only the nearest are held.
    """
    n, bits = len(codes), 8 * codes.shape[1]
    k = min(k, n)
    width = max(1, min(20, round(math.log2(max(n, 2)))))
    sides = []
    for cut in range(0, bits, width):
        length = min(width, bits - cut)
        value = _segment(codes, cut, cut + length)
        order = np.argsort(value, kind="stable").astype(np.int32)
        begins = np.searchsorted(value[order], np.arange((1 << length) + 1, dtype=np.int32))
        sides.append((begins, order, _segment(queries, cut, cut + length), length))
    for start in range(0, len(queries), GROUP):
        waiting = np.arange(start, min(start + GROUP, len(queries)))
        best = (np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64))
        limit = np.full(len(queries), bits)
        for radius in range(width + 1):
            for begins, order, wanted, length in sides:
                flips = combinations((1 << bit for bit in range(length)), radius)
                while some := [sum(flipped) for flipped in islice(flips, PAIRS // GROUP)]:
                    target = (wanted[waiting, None] ^ np.array(some, np.int32)).ravel()
                    low, ends = begins[target], np.cumsum(begins[target + 1] - begins[target])
                    for done in range(0, int(ends[-1]), PAIRS):
                        hit = np.arange(done, min(done + PAIRS, int(ends[-1])))
                        cell = np.searchsorted(ends, hit, "right")
                        before = np.where(cell > 0, ends[cell - 1], 0)
                        query, place = waiting[cell // len(some)], order[low[cell] + hit - before]
                        distance = np.bitwise_count(codes[place] ^ queries[query]).sum(1, dtype=np.int64)
                        near = distance <= limit[query]
                        found = (query[near], place[near], distance[near])
                        *best, first = _nearest(*map(np.concatenate, zip(best, found)), k)
                        full = np.diff(first, append=len(best[0])) >= k
                        last = np.append(first[1:], len(best[0])) - 1
                        limit[best[0][first[full]]] = best[2][last[full]]
            # What is not found yet is further away than this in every segment.
            sure = np.zeros(len(queries), bool)
            held = np.bincount(best[0], minlength=len(queries))
            sure[waiting] = (held[waiting] >= k) & (limit[waiting] < (radius + 1) * len(sides)) | (radius == width)
            ready = sure[best[0]]
            yield tuple(part[ready] for part in best)
            best, waiting = tuple(part[~ready] for part in best), waiting[~sure[waiting]]
            if not len(waiting):
                break


def sign_codes(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``key`` and ``code``, one bit for the sign of each component, padded to whole bytes; NULL for
    NULL and empty vectors. NULL components count as not positive."""
    ship_self(vectors.sparkSession)
    kind = vectors.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [np.packbits(np.array(v, np.float64) > 0).tobytes() if v else None
                     for v in batch.column("vector").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(codes, pa.binary())], ["key", "code"])

    named = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    return named.mapInArrow(run, f"key {kind}, code binary")


def search(codes: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of each query among all others: ``query``, ``rank`` from 1, ``key``
    and ``distance``, ties in ascending order of key.

    ``codes`` has unique keys ``key`` and binary ``code``; rows without a code take no part, and only
    codes of one length are compared. Equal codes are searched once, with the keys that can
    be among the nearest.
    """
    ship_self(codes.sparkSession)
    codes = codes.where("code is not null")
    first = Window.partitionBy("code").orderBy("key")
    held = codes.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1).drop("n").checkpoint()
    asked = codes.where(is_query).select(F.col("key").alias("query"), "code")
    different, wanted = held.select("code").distinct(), asked.select("code").distinct()
    parts, asks = max(1, -(-different.count() // CODES)), max(1, -(-wanted.count() // QUERIES))

    def placed(some: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return some.select("code", F.length("code").alias("size"), F.pmod(F.xxhash64("code"), F.lit(blocks)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    def compare(indexed: pa.Table, queries: pa.Table) -> pa.Table:
        if not indexed.num_rows or not queries.num_rows:
            return pa.table({"asked": pa.array([], pa.binary()), "code": pa.array([], pa.binary()), "distance": pa.array([], pa.int32())})
        names = [t.column("code").combine_chunks() for t in (indexed, queries)]
        both = [np.frombuffer(b"".join(n.to_pylist()), np.uint8).reshape(len(n), -1) for n in names]
        # One more than asked for, as a query's own row may be among them.
        query, place, distance = map(np.concatenate, zip(*nearest_codes(*both, k + 1)))
        return pa.table({"asked": names[1].take(pa.array(query)), "code": names[0].take(pa.array(place)),
                         "distance": pa.array(distance, pa.int32())})

    keys = ["size", "part", "ask"]
    near = (placed(different, "part", parts, "ask", asks).groupBy(*keys)
            .cogroup(placed(wanted, "ask", asks, "part", parts).groupBy(*keys))
            .applyInArrow(compare, "asked binary, code binary, distance int"))
    # Rows of equal codes share their neighbours, so these are ranked once for each code.
    best = Window.partitionBy("asked").orderBy("distance", "key")
    ranked = near.join(held, "code").withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    lists = ranked.groupBy("asked").agg(F.sort_array(F.collect_list(F.struct("distance", "key"))).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["key"] != F.col("query")), 1, k)
    return (asked.join(lists, asked.code == lists.asked).select("query", F.posexplode(others).alias("place", "hit"))
            .select("query", (F.col("place") + 1).alias("rank"), F.col("hit.key").alias("key"), F.col("hit.distance").alias("distance")))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest sign codes, among all embeddings, of each one whose id is divisible by 100."""
    codes = sign_codes(read_table(spark, tables, "embeddings"), "vec_id", "embedding")
    return search(codes, F.col("key") % 100 == 0).withColumnRenamed("query", "query_id").withColumnRenamed("key", "vec_id")
