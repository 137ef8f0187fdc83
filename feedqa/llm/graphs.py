"""Joins and connected components that keep their speed when one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedqa.session import new_work_dir

SHARES = 1000
BIT_ROWS = 1 << 18
"""The most rows of a table of bits; each has 64 of them."""


def join_counted(rows: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Inner join with a table of one row for each key, whose ``n`` says how many ``rows`` have it.

    A key of more than one in ``SHARES`` rows is not gathered in one task: there are fewer than
    ``SHARES`` such keys at any size of the input, so their rows of ``counts`` are broadcast.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    often = F.col("n") * SHARES > total
    heavy = counts.where(often)
    light = rows.join(F.broadcast(heavy.select(key)), key, "left_anti").join(counts.where(~often), key)
    return rows.join(F.broadcast(heavy), key).unionByName(light)


def maybe_among(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """All ``rows`` whose ``column``, a hash of 64 bits, occurs in ``keys``, and a few others.

    Before a join with few keys this keeps long rows that have no partner from crossing the network. A table of bits
    that says which hashes occur is broadcast. Its size is bounded; with more keys than bits, more others stay.
    """
    place = F.pmod(column, F.lit(BIT_ROWS)).cast("int").alias("__place")
    bit = F.expr(f"shiftleft(1L, int(shiftrightunsigned(`{column}`, 32) & 63))")
    bits = keys.select(place, bit.alias("__bit")).groupBy("__place").agg(F.bit_or("__bit").alias("__bits"))
    return rows.select("*", place).join(F.broadcast(bits), "__place").where(
        F.col("__bits").bitwiseAND(bit) != 0).select(rows.columns)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node linked to it, for every node of ``a``-``b`` edges that has
    another one linked to it. NULL is no node.

    Each round links a node's neighbours to the least of them, until every node but the roots has
    one neighbour, its root.
    """
    spark = edges.sparkSession

    def ordered(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        return pairs.distinct().checkpoint()

    now = ordered(edges)
    while True:
        both = now.withColumn("up", F.lit(True)).unionByName(
            now.select(F.col("b").alias("a"), F.col("a").alias("b"), F.lit(False).alias("up")))
        folder = new_work_dir(spark, "neighbours")
        (both.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"), F.count_if("up").alias("ups"))
         .write.parquet(folder))
        nodes = spark.read.parquet(folder)
        if nodes.where("ups > 1 or (ups = 1 and n > 1)").isEmpty():
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                nodes.where("ups = 0").select(F.col("a").alias("node"), F.col("a").alias("root")))
        least = nodes.select("a", F.least("a", "m").alias("m"), "n")
        moved = join_counted(both, least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = ordered(moved.unionByName(least.select("a", F.col("m").alias("b"))))
