"""Counting and sampling rule failures in one pass.

All checks of a suite become conditional counts of one aggregate, so the table is
scanned once and shuffled once, whatever the number of rules. The aggregate is grouped
(per dataset, per file, ...) with partial aggregation before the shuffle, so a group
holding a large share of the rows costs no more than any other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedqa.functions import rules
from feedqa.operators.row_rules import Check, col, make_check

# The rules of the example dataset config: Name must be filled in and Age must be numeric.
EXAMPLE_CHECK_SPECS = ((rules.MANDATORY, "Name"), (rules.NUMERIC_CAST, "Age"))


def checks_for(df: DataFrame, specs: Sequence[tuple[str, str]]) -> list[Check]:
    """Checks from ``(rule, column)`` pairs, with columns resolved against ``df``."""
    return [make_check(df, rule, column) for rule, column in specs]


def all_checks(df: DataFrame, rule_names: Sequence[str], columns: Sequence[str]) -> list[Check]:
    """Every rule on every column, rule-major."""
    return checks_for(df, [(r, c) for r in rule_names for c in columns])


def failure_count_columns(df: DataFrame, checks: Sequence[Check],
                          prefix: str = "__fails_") -> list[Column]:
    return [F.count_if(ch.fails(df)).alias(f"{prefix}{i}") for i, ch in enumerate(checks)]


def count_failures_wide(df: DataFrame, checks: Sequence[Check], by: Sequence[str] = (),
                        rows_alias: str | None = "rows") -> DataFrame:
    """One aggregate with a row count and one failure count per check."""
    aggs = failure_count_columns(df, checks)
    if rows_alias:
        aggs = [F.count(F.lit(1)).alias(rows_alias), *aggs]
    grouped = df.groupBy(*[col(b) for b in by]) if by else df.groupBy()
    return grouped.agg(*aggs)


def count_failures(df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()) -> DataFrame:
    """Long form: ``by..., rule, column_name, failing`` with one row per group and check.

    Groups are those present in ``df``; a check nobody fails counts 0.
    """
    wide = count_failures_wide(df, checks, by, rows_alias=None)
    entries = F.array(*[
        F.struct(F.lit(ch.rule).alias("rule"), F.lit(ch.label).alias("column_name"),
                 F.col(f"__fails_{i}").alias("failing"))
        for i, ch in enumerate(checks)])
    return wide.select(*[col(b) for b in by], F.inline(entries))


def sample_failures(df: DataFrame, checks: Sequence[Check], keep: Sequence[str],
                    order_by: Sequence[str], k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Up to ``k`` failing rows per group and check, the first ones by ``order_by``.

    Each row is paired only with the checks it fails, then ranked within its check. The
    ``row_number() <= k`` filter becomes a group limit that Spark applies before and after
    the shuffle, so at most ``k`` rows per group and check leave each task.
    """
    # A plain array and a null filter stay in generated code (a lambda would not).
    tagged = F.array(*[F.when(ch.fails(df), F.lit(ch.check_id)) for ch in checks])
    exploded = (df.select(*[col(c) for c in dict.fromkeys((*by, *keep, *order_by))],
                          F.explode(tagged).alias("check_id"))
                .filter(F.col("check_id").isNotNull()))
    groups = [*by, "check_id"]
    w = Window.partitionBy(*[col(g) for g in groups]).orderBy(
        *[col(o).asc_nulls_first() for o in order_by])
    return (exploded.withColumn("__rank", F.row_number().over(w))
            .filter(F.col("__rank") <= k)
            .select(*[col(b) for b in by], "check_id", *[col(c) for c in keep]))


def sample_size_for(groups: Column, error: float, confidence: float) -> Column:
    """Rows to sample per group so that every group's estimated fraction is within
    ``error`` of the truth with probability ``confidence`` (Hoeffding, union bound over
    the groups)."""
    delta = 1.0 - confidence
    # A Bernoulli sample's size varies; 10% headroom keeps it above the bound's size.
    return F.ceil(F.lit(1.1) * F.log(F.lit(2.0) * groups / F.lit(delta))
                  / F.lit(2.0 * error * error)) + F.lit(1)


def approx_failure_fraction(df: DataFrame, check: Check, by: str, error: float = 0.02,
                            confidence: float = 0.99, seed: int = 17) -> DataFrame:
    """Estimated fraction of rows failing ``check`` per group, from a stratified sample.

    A first pass counts rows per group reading only the group column. Each group is then
    sampled with probability ``m / rows`` for the sample size ``m`` that the error bound
    needs; groups smaller than ``m`` are read whole and their fraction is exact. The rule
    itself is evaluated only on sampled rows.
    """
    sizes = df.groupBy(col(by)).agg(F.count(F.lit(1)).alias("__rows"))
    groups = F.count(F.lit(1)).over(Window.partitionBy())
    rates = sizes.select(
        col(by),
        F.least(F.lit(1.0), sample_size_for(groups, error, confidence) / F.col("__rows"))
        .alias("__rate"))
    sampled = (df.select(col(by), col(check.column))
               .join(rates, on=by)
               .filter((F.col("__rate") >= F.lit(1.0)) | (F.rand(seed) < F.col("__rate"))))
    fails = rules.rule_fails(check.rule, col(check.column), df.schema[check.column].dataType)
    est = sampled.groupBy(col(by)).agg(
        (F.count_if(fails) / F.count(F.lit(1))).alias("est_fraction"))
    return est.select(col(by), F.col("est_fraction").cast("double"))


def hoeffding_sample_size(groups: int, error: float = 0.02, confidence: float = 0.99) -> int:
    """The sample size ``sample_size_for`` computes, for use outside a query."""
    return math.ceil(1.1 * math.log(2.0 * groups / (1.0 - confidence))
                     / (2.0 * error * error)) + 1
