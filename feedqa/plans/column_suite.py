"""Column-form validation: ``not_null`` and ``is_numeric`` listed under columns,
``column_count`` and ``min_row_count`` evaluated once per suite.

Every suite is answered from one aggregate over the records (rows and failures of both
row rules on every column, per dataset), so running all suites costs one scan. Failed
row rules get a sample of up to ten failing rows, taken with a per-check group limit and
written in one job, one folder per check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedqa.functions import rules
from feedqa.operators import counts
from feedqa.operators.joins import keep_keys, written
from feedqa.operators.row_rules import Check, col
from feedqa.plans import config as cfg
from feedqa.plans.dataset_suite import resolve_name, resolve_name_sql, sql_name, sql_text
from feedqa.plans.report import ERROR, PASS, as_report
from feedqa.sinks import storage
from feedqa.sinks.files import csv_writer
from feedqa.sources.csv import LOSSLESS_READ, text_schema, unquote_null_marker

ROW_RULES = (rules.NOT_NULL, rules.NUMERIC_PATTERN)


def _count_name(rule: str, column: str) -> str:
    return f"__{rule}__{column}"


def all_pairs(columns: Sequence[str]) -> list[tuple[str, str]]:
    return [(rule, c) for rule in ROW_RULES for c in columns]


def used_pairs(column_rules: DataFrame, columns: Sequence[str]) -> list[tuple[str, str]]:
    """The (row rule, table column) pairs some suite lists (read from the small config)."""
    listed = (cfg.expand_column_rules(column_rules).filter(F.col("rule").isin(*ROW_RULES))
              .select("rule", F.expr(resolve_name_sql("column_name", columns)).alias("target"))
              .distinct().collect())
    return sorted({(r["rule"], r["target"]) for r in listed if r["target"] is not None})


def column_counts(records: DataFrame, columns: Sequence[str], dataset_col: str,
                  pairs: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Rows and failures of the column-form row rules per dataset: one aggregate over
    the (rule, column) ``pairs`` (by default both rules on every column)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for rule, c in (all_pairs(columns) if pairs is None else pairs):
        fails = rules.rule_fails(rule, col(c), records.schema[c].dataType)
        aggs.append(F.count_if(fails).alias(_count_name(rule, c)))
    return records.groupBy(col(dataset_col).alias("dataset")).agg(*aggs)


def _row_failures_sql(pairs: Sequence[tuple[str, str]]) -> str:
    whens = " ".join(
        f"WHEN rule = {sql_text(rule)} AND target = {sql_text(c)} "
        f"THEN coalesce({sql_name(_count_name(rule, c))}, 0)"
        for rule, c in pairs)
    return f"(CASE {whens} END)" if whens else "CAST(NULL AS BIGINT)"


def suite_report(column_rules: DataFrame, counts_df: DataFrame, columns: Sequence[str],
                 pairs: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Report rows per suite (``suite_name`` plus the report columns).

    A suite listing a rule name that is not known gives a single ``ERROR`` row naming
    the smallest such rule and the smallest column listing it. The outcome logic is a
    few SQL expressions over the small table of rules joined with per-dataset counts.
    """
    expanded = cfg.expand_column_rules(column_rules)
    params = cfg.suite_parameters(column_rules)
    unknown = (expanded.filter(~F.col("known"))
               .groupBy("suite_name").agg(F.min(F.struct("rule", "column_name")).alias("__u"))
               .join(params.select("suite_name", "dataset_name"), "suite_name")
               .selectExpr("suite_name", "dataset_name AS dataset", "__u.rule AS rule",
                           "__u.column_name AS column_name", f"{sql_text(ERROR)} AS status",
                           "CAST(NULL AS BIGINT) AS observed", "CAST(NULL AS BIGINT) AS expected",
                           "'unknown rule name' AS message"))
    width = len(columns)
    row_rule = f"rule IN ({', '.join(sql_text(r) for r in ROW_RULES)})"
    missing = f"({row_rule} AND target IS NULL)"
    fails = _row_failures_sql(all_pairs(columns) if pairs is None else pairs)
    rows = "coalesce(__rows, 0)"
    ok = (f"(CASE WHEN rule = 'column_count' THEN parameter = {width} "
          f"WHEN rule = 'min_row_count' THEN {rows} > parameter ELSE {fails} = 0 END)")
    known = (expanded.join(unknown.select("suite_name"), "suite_name", "left_anti")
             .join(params.selectExpr("suite_name", "dataset_name AS dataset"), "suite_name")
             .select("*", F.expr(resolve_name_sql("column_name", columns)).alias("target"))
             .join(counts_df, "dataset", "left"))
    evaluated = known.selectExpr(
        "suite_name", "dataset", "rule", "column_name",
        f"CASE WHEN {missing} THEN {sql_text(ERROR)} WHEN {ok} THEN {sql_text(PASS)} "
        "ELSE 'FAIL' END AS status",
        f"CAST(CASE WHEN {missing} THEN NULL WHEN rule = 'column_count' THEN {width} "
        f"WHEN rule = 'min_row_count' THEN least({rows}, parameter + 1) ELSE {fails} END "
        "AS BIGINT) AS observed",
        f"CAST(CASE WHEN {row_rule} THEN 0 ELSE parameter END AS BIGINT) AS expected",
        f"CASE WHEN {missing} THEN format_string('column %s not found', column_name) "
        f"WHEN {ok} THEN CAST(NULL AS STRING) "
        f"WHEN rule = 'column_count' THEN format_string('Expected %d columns but found %d', "
        f"parameter, {width}) "
        "WHEN rule = 'min_row_count' THEN format_string('Expected more than %d rows', parameter) "
        f"WHEN rule = {sql_text(rules.NOT_NULL)} THEN 'Null values.' "
        "ELSE 'Non-numeric values.' END AS message")
    return as_report(evaluated.unionByName(unknown), "suite_name")


def failure_samples(records: DataFrame, report: DataFrame, columns: Sequence[str],
                    dataset_col: str, order_by: Sequence[str], k: int = 10,
                    pairs: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Up to ``k`` failing rows for every failed row rule of every suite.

    Samples are drawn once per dataset and check (a group limit before the shuffle),
    then attached to the suites whose rule failed, labelled ``<column>_<rule>`` with the
    column as the suite wrote it.
    """
    checks = [Check(rule, c, c) for rule, c in (all_pairs(columns) if pairs is None else pairs)]
    sampled = counts.sample_failures(records, checks, keep=list(dict.fromkeys([*columns, *order_by])),
                                     order_by=order_by, k=k, by=[dataset_col])
    failed = (report.filter((F.col("status") == "FAIL") & F.col("rule").isin(*ROW_RULES))
              .select("suite_name", "dataset", "rule", "column_name",
                      resolve_name(F.col("column_name"), columns).alias("__target")))
    sampled = sampled.select(col(dataset_col).alias("__sdataset"), F.col("check_id").alias("__scheck"),
                             *[col(c) for c in columns])
    joined = failed.join(
        sampled, on=[F.col("dataset") == F.col("__sdataset"),
                     F.concat(F.col("__target"), F.lit("_"), F.col("rule")) == F.col("__scheck")])
    return joined.select(
        "suite_name", F.concat(F.col("column_name"), F.lit("_"), F.col("rule")).alias("check_id"),
        *[col(c) for c in columns])


def write_samples(samples: DataFrame, out: str, partition_by: Sequence[str],
                  columns: Sequence[str], key_names: bool = False) -> None:
    """Write samples as headerless CSV, one folder for each value of ``partition_by`` and
    named by it, replacing everything earlier under ``out``. With ``key_names`` the folders are
    named ``<column>=<value>``."""
    (csv_writer(samples.select(*partition_by, *[col(c) for c in columns]).repartition(*partition_by),
                sep=",", header=False)
     .partitionBy(*partition_by).option("partitionOverwriteMode", "static").mode("overwrite").csv(out))
    if not key_names:
        storage.drop_key_names(out)


def read_samples(spark: SparkSession, out: str, partition_by: Sequence[str],
                 columns: Sequence[str]) -> DataFrame:
    """Saved samples with the values their folders are named by; no rows if none were saved."""
    rows = (spark.read.options(**LOSSLESS_READ).option("sep", ",").option("recursiveFileLookup", "true")
            .schema(text_schema(columns)).csv(out))
    parts = F.split(F.col("_metadata.file_path"), "/")

    def value(place: int) -> Column:
        # Spark quotes a folder's name, and the path that it reports quotes it again.
        quoted = F.replace(F.element_at(parts, place - len(partition_by) - 1), F.lit("+"), F.lit("%2B"))
        named = F.url_decode(F.replace(F.url_decode(quoted), F.lit("+"), F.lit("%2B")))
        key = f"{partition_by[place]}="
        return F.when(named.startswith(key), F.substr(named, F.lit(len(key) + 1))).otherwise(named)

    return unquote_null_marker(rows.select(
        *[value(i).alias(name) for i, name in enumerate(partition_by)], *[col(c) for c in columns]))


def run_suites(spark: SparkSession, records: DataFrame, column_rules: DataFrame,
               columns: Sequence[str], sample_out: str | None, dataset_col: str = "dataset_name",
               order_by: Sequence[str] = ()) -> DataFrame:
    """Report for every suite of ``column_rules``; samples of failed row rules are
    written under ``sample_out/<suite>/<column>_<rule>``."""
    records = keep_keys(records, dataset_col, column_rules.select("dataset_name"))
    pairs = used_pairs(column_rules, columns)
    counts_df = column_counts(records, columns, dataset_col, pairs)
    report = suite_report(column_rules, counts_df, columns, pairs)
    if sample_out:
        report = written(report, "suite-report")
        samples = failure_samples(records, report, columns, dataset_col,
                                  list(order_by) or list(columns), pairs=pairs)
        write_samples(samples, sample_out, ["suite_name", "check_id"], columns)
    return report


