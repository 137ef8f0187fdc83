"""Hash trees and proofs against a plain recomputation, on small made-up tables."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from feedqa.llm import merkle

SCHEMA = "id long, part string, text string, tree int, hash string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(hashes, arity):
    """The root of some leaves, and for each leaf the siblings before and after it on every level."""
    if len(hashes) == 1:
        return hashes[0], [[]]
    runs = [hashes[k:k + arity] for k in range(0, len(hashes), arity)]
    root, above = tree([digest(*run) for run in runs], arity)
    return root, [[("".join(run[:k]), "".join(run[k + 1:]))] + above[n] for n, run in enumerate(runs) for k in range(len(run))]


def expected(rows, arity):
    parts = sorted({r[1] for r in rows}, key=lambda p: (p is not None, (p or "").encode()))
    found = []
    for part in parts:
        own = sorted((r for r in rows if r[1] == part), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:3])))
        found.append((own, *tree([leaf(*r[:3]) for r in own], arity)))
    root, above = tree([subroot for _, subroot, _ in found], arity)
    return sorted((str(r[0]), leaf(*r[:3]), subroot, root, proof + top) for (own, subroot, proofs), top in zip(found, above)
                  for r, proof in zip(own, proofs))


# Made-up rows: repeated and NULL keys, equal rows, and groups that are NULL, empty or of one row.
ODD = [(3, "a", "x", 1, "h"), (3, "a", "x", 1, "h"), (None, "a", "y", 2, None), (None, "a", None, 2, None), (1, None, "é\n", 3, ""),
       (2, "", "", 4, ""), (7, "é", "12:ab", 5, "")] + [(i, "large", "w" * (i % 7), 0, "") for i in range(40)]


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_equals_plain_recomputation(spark, arity):
    docs = spark.createDataFrame(ODD, SCHEMA).repartition(4)
    hashed = merkle.leaf_hash(F.col("id"), F.col("part"), F.col("text"))
    found = merkle.manifest(docs, "id", "part", hashed, keep=("tree", "hash"), arity=arity).collect()
    assert sorted((str(r.id), r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found) == expected(ODD, arity)
    assert sorted((r.tree, str(r.hash)) for r in found) == sorted((r[3], str(r[4])) for r in ODD)


def test_changed_rows_do_not_verify(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    changed = F.when(F.col("id") % 2 == 0, F.concat("text", F.lit("."))).otherwise(F.col("text"))
    docs = docs.withColumn("found", merkle.leaf_hash(F.col("id"), changed))
    rows = merkle.manifest(docs, "id", "part", merkle.leaf_hash(F.col("id"), F.col("text")), keep=("found",))
    rows = rows.select("id", (merkle.folded(F.col("found"), F.col("proof")) == F.col("root")).alias("verified"),
                       merkle.proof_hash(F.col("proof")).alias("siblings"), "proof").collect()
    assert all(r.verified == (r.id is None or r.id % 2 == 1) for r in rows)
    assert all(r.siblings == digest(*(s.before + s.after for s in r.proof)) for r in rows)


def test_tables_without_rows_and_with_one(spark):
    docs = spark.createDataFrame([(1, "a", "x", 1, "")], SCHEMA)
    hashed = merkle.leaf_hash(F.col("text"))
    assert merkle.manifest(docs.where("id > 1"), "id", "part", hashed).count() == 0
    (row,) = merkle.manifest(docs, "id", "part", hashed).collect()
    assert (row.leaf, row.subroot, row.root, row.proof) == (leaf("x"),) * 3 + ([],)
