"""Properties of the one-pass operators: counts equal per-rule filters, samples are the
first failures, and results do not depend on how the input is partitioned."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedqa.functions import rules
from feedqa.operators import counts, records as rec, row_rules

VALUES = st.sampled_from([None, "", " ", "42", "abc", "1e3", "+5", "007", "NaN", "1,000", "12\n"])
ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), VALUES, VALUES, VALUES), min_size=1, max_size=60)
SCHEMA = "dataset_name string, Name string, Age string, Address string"
RULES = (rules.NOT_NULL, rules.MANDATORY, rules.NUMERIC_CAST, rules.NUMERIC_PATTERN)


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_counts_equal_filters(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    checks = counts.all_checks(df, RULES, ["Name", "Age", "Address"])
    got = {(r["dataset_name"], r["rule"], r["column_name"]): r["failing"]
           for r in counts.count_failures(df, checks, by=["dataset_name"]).collect()}
    for ch in checks:
        for ds in {r[0] for r in rows}:
            expected = row_rules.failing_rows(df.filter(F.col("dataset_name") == ds), ch.rule, ch.column).count()
            assert got[(ds, ch.rule, ch.label)] == expected


@settings(max_examples=10, deadline=None)
@given(ROWS, st.integers(min_value=1, max_value=4))
def test_samples_are_first_failures(spark, rows, k):
    data = [(i, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, " + SCHEMA).repartition(3)
    checks = counts.all_checks(df, RULES, ["Name", "Age"])
    sample = counts.sample_failures(df, checks, keep=["id"], order_by=["id"], k=k, by=["dataset_name"])
    got = {}
    for r in sample.collect():
        got.setdefault((r["dataset_name"], r["check_id"]), []).append(r["id"])
    want = {}
    for ch in checks:
        for ds in {r[1] for r in data}:
            ids = sorted(r["id"] for r in row_rules.failing_rows(
                df.filter(F.col("dataset_name") == ds), ch.rule, ch.column).collect())[:k]
            if ids:
                want[(ds, ch.check_id)] = ids
    assert {key: sorted(v) for key, v in got.items()} == want


def test_split_is_a_partition_of_the_input(spark):
    rows = [("a", v, w, "z") for v in (None, "", "x") for w in (None, "1", "q", " 2")]
    df = spark.createDataFrame(rows, SCHEMA)
    bad = rec.failing_rows_with_rules(df)
    good = rec.clean_rows(df)
    assert bad.count() + good.count() == df.count()
    assert bad.select(*df.columns).intersect(good).count() == 0
    labels = {(r["Name"], r["Age"]): r["failed_rules"] for r in bad.collect()}
    assert labels[(None, None)] == ["mandatory_values:Name", "numeric_values:Age"]
    assert labels[("x", "q")] == ["numeric_values:Age"]
    assert labels[("", "1")] == ["mandatory_values:Name"]


def test_early_exit_probe(spark):
    df = spark.createDataFrame([("a", None, "1", "x")] + [("a", "n", "1", "x")] * 50, SCHEMA)
    assert row_rules.has_failure(df, rules.NOT_NULL, "Name")
    assert not row_rules.has_failure(df, rules.NUMERIC_CAST, "Age")


def test_upsert_keeps_latest_version(spark, scratch):
    import datetime as dt
    t = [dt.datetime(2023, 1, d) for d in (1, 2, 3)]
    first = spark.createDataFrame([(1, 10, 2, "a", t[0]), (2, 10, 3, "b", None)],
                                  "record_id long, file_id long, line_no int, v string, updated_at timestamp")
    second = spark.createDataFrame([(1, 11, 2, "a2", t[1]), (2, 11, 5, "b2", None), (3, 11, 6, "c", t[2])],
                                   first.schema)
    rec.upsert_current(spark, first, f"{scratch}/current")
    merged = rec.upsert_current(spark, second, f"{scratch}/current")
    got = {r["record_id"]: r["v"] for r in merged.collect()}
    assert got == {1: "a2", 2: "b2", 3: "c"}
    assert sorted(os.listdir(f"{scratch}/current")) == ["version=1", "version=2"]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 30), VALUES), min_size=1, max_size=80),
       st.integers(min_value=1, max_value=6))
def test_samples_are_the_first_failures(spark, rows, k):
    # File ids, line numbers and values made up for the test; repeated lines included.
    df = spark.createDataFrame([("a", f, ln, v) for f, ln, v in rows],
                               "dataset_name string, file_id long, line_no int, Age string")
    checks = counts.all_checks(df, (rules.NOT_NULL, rules.NUMERIC_CAST), ["Age"])
    args = dict(keep=["file_id", "line_no", "Age"], order_by=["file_id", "line_no"], k=k, by=["dataset_name"])
    full = sorted(map(tuple, counts.sample_failures(df, checks, **args).collect()), key=repr)
    ranked = sorted((ln for ln in ((f, n, v) for f, n, v in rows) if ln[2] is None), key=lambda r: r[:2])[:k]
    # Ties on (file_id, line_no) may pick different copies; compare the ranked keys.
    assert sorted(r[2:4] for r in full if r[1] == "Age_not_null") == [r[:2] for r in ranked]
