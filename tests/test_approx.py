"""The sampled violation rate against the exact fraction on a table built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedqa.functions import rules
from feedqa.operators import counts, row_rules


def test_estimate_within_error(spark):
    # Group "big" holds most rows (one hot key); groups "s*" are small and read whole.
    big = spark.range(400_000).select(F.lit("big").alias("g"),
                                      F.when(F.col("id") % 10 < 3, F.lit("x")).otherwise(F.lit("1")).alias("v"))
    small = spark.range(3_000).select(F.concat(F.lit("s"), (F.col("id") % 3).cast("string")).alias("g"),
                                      F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.lit("2")).alias("v"))
    df = big.unionByName(small)
    check = row_rules.make_check(df, rules.NUMERIC_CAST, "v")
    est = {r["g"]: r["est_fraction"] for r in counts.approx_failure_fraction(df, check, "g").collect()}
    exact = {r["g"]: r["f"] for r in df.groupBy("g").agg(
        (F.count_if(rules.numeric_cast_fails(F.col("v"))) / F.count("*")).alias("f")).collect()}
    assert set(est) == set(exact)
    for g in exact:
        assert abs(est[g] - exact[g]) <= 0.02, (g, est[g], exact[g])
        if g.startswith("s"):
            assert est[g] == exact[g]


def test_sample_size_grows_with_groups():
    assert counts.hoeffding_sample_size(10) < counts.hoeffding_sample_size(1000)
