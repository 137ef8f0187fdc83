"""Manifest of a dataset as a hash tree, with a proof for every row.

Each row is a leaf. The leaves of one group, in key order, form a tree, and the roots of these trees
form another, whose root names the whole dataset. A row's proof holds its siblings on the way up: with
them and the row alone, anyone can compute the root again and see whether the row is unchanged.

A level is built by joins of its nodes with themselves. Where a node's siblings stand follows from its
own place, so they are found by equality of places, and the first node of each run makes the parent.
Proofs go down the same levels: a node's proof is its own siblings, then the proof of its parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedqa.session import new_work_dir

ARITY = 3
PROOF_TYPE = "array<struct<before: string, after: string>>"


def leaf_hash(*columns: Column) -> Column:
    """SHA-256 of some values, each as its number of UTF-8 bytes, a colon and the value; NULL is ``-``.
    The lengths keep neighbouring values apart."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``place``, the number of a row within its group from 0, and ``size``, the group's rows.

    The rows are sorted over all tasks, and only the counts of each group in each task are brought
    together, so that a group may hold any share of them.
    """
    spark = rows.sparkSession
    folder = new_work_dir(spark, "numbered")
    (rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
     .withColumn("part", F.spark_partition_id()).withColumn("line", F.monotonically_increasing_id()).write.parquet(folder))
    lines = spark.read.parquet(folder)
    runs = lines.groupBy(group, "part").agg(F.min("line").alias("start"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(group, "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("start")).alias("shift"),
                       F.sum("n").over(whole).alias("size"))
    return lines.join(runs, [group, "part"]).withColumn("place", F.col("line") + F.col("shift")).drop("part", "line", "shift")


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add ``step``, the joined hashes of a node's siblings before it and of those after it."""
    slot = F.col("place") % arity
    found, before, after = nodes, [], []
    for k in range(arity - 1):
        # A node's own slot is left out when its siblings are counted.
        sibling = nodes.select("tree", F.col("place").alias("wanted"), F.col("hash").alias(f"sibling_{k}"))
        found = (found.withColumn("wanted", F.col("place") - slot + k + (slot <= k).cast("long"))
                 .join(sibling, ["tree", "wanted"], "left"))
        before.append(F.when(slot > k, F.col(f"sibling_{k}")))
        after.append(F.when(slot <= k, F.col(f"sibling_{k}")))
    step = F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))
    return found.select(*nodes.columns, step.alias("step"))


def _levels(leaves: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """From leaves with ``tree``, ``place``, ``size`` and ``hash``: the levels below the roots, with each
    node's ``step``, and the ``tree`` and ``hash`` of every root."""
    spark = leaves.sparkSession
    levels, roots, nodes = [], [leaves.where("size = 1").select("tree", "hash")], leaves.where("size > 1")
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        folder = new_work_dir(spark, "level")
        _with_siblings(nodes, arity).write.parquet(folder)
        levels.append(spark.read.parquet(folder))
        parents = levels[-1].where(F.col("place") % arity == 0).select(
            "tree", F.expr(f"place div {arity}").alias("place"), F.ceil(F.col("size") / arity).alias("size"),
            F.sha2(F.concat("hash", "step.after"), 256).alias("hash"))
        roots.append(parents.where("size = 1").select("tree", "hash"))
        nodes, most = parents.where("size > 1"), -(-most // arity)
    return levels, reduce(DataFrame.unionByName, roots)


def _with_proofs(leaves: DataFrame, levels: list[DataFrame], above: DataFrame, arity: int) -> DataFrame:
    """Leaves with all that ``above`` says of their root; its ``proof`` follows their own."""
    lone = leaves.where("size = 1").join(above, "tree")
    if not levels:
        return lone
    said = [name for name in above.columns if name not in ("tree", "proof")]
    proof = F.concat(F.array("step"), "proof").alias("proof")
    parent = F.expr(f"place div {arity}")
    top = above.withColumn("parent", F.lit(0).cast("long"))
    spark, up = leaves.sparkSession, top
    for below, level in reversed(list(zip(levels, levels[1:]))):
        down = level.withColumn("parent", parent).join(up, ["tree", "parent"]).select(
            "tree", F.col("place").alias("parent"), *said, proof)
        # The roots of trees that have no nodes on this level stand here.
        ended = below.where(f"place = 0 and size <= {arity}").select("tree")
        folder = new_work_dir(spark, "proofs")
        down.unionByName(top.join(ended, "tree", "left_semi")).write.parquet(folder)
        up = spark.read.parquet(folder)
    several = levels[0].withColumn("parent", parent).join(up, ["tree", "parent"])
    return several.select(*leaves.columns, *said, proof).unionByName(lone)


def manifest(docs: DataFrame, key: str, group: str, leaf: Column, keep: tuple[str, ...] = (), arity: int = ARITY) -> DataFrame:
    """Per row its key, the columns to ``keep``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``leaf`` is the hash of a row. The leaves of each value of ``group`` ascend by key, then hash, NULL first;
    every ``arity`` neighbours become the hash of their joined hashes until one is left, the subroot. Subroots
    ascend by group, NULL first, and give the root in the same way. ``proof`` lists the siblings from the leaf
    to the root. NULL, empty and repeated keys or groups are values like others, and equal rows are
    leaves of their own. An empty table gives no rows. Other columns may have any names.
    """
    spark = docs.sparkSession
    # NULL and "" are different groups, and NULL comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = F.struct(*keep) if keep else F.lit(0)
    folder = new_work_dir(spark, "leaves")
    docs.select(tree.alias("tree"), F.col(key).alias("key"), leaf.alias("hash"), kept.alias("kept")).write.parquet(folder)
    leaves = numbered(spark.read.parquet(folder), "tree", "key", "hash")
    levels, roots = _levels(leaves, arity)

    tops = numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("own"), "hash"), "tree", "own")
    top_levels, top_roots = _levels(tops, arity)
    root = top_roots.first()
    end = top_roots.select("tree", F.array().cast(PROOF_TYPE).alias("proof"))
    folder = new_work_dir(spark, "subroots")
    _with_proofs(tops, top_levels, end, arity).select(
        F.col("own").alias("tree"), F.col("hash").alias("subroot"), "proof").write.parquet(folder)
    found = _with_proofs(leaves, levels, spark.read.parquet(folder), arity)
    return found.select(F.col("key").alias(key), *(F.col(f"kept.`{name}`") for name in keep), F.col("hash").alias("leaf"),
                        "subroot", F.lit(root.hash if root else None).cast("string").alias("root"), "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and a proof; it equals the manifest's if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda found, step: F.sha2(F.concat(step["before"], found, step["after"]), 256))


def proof_hash(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, in its order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)
