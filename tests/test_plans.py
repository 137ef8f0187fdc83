"""Physical plans: one scan for all counts, filters pushed into the scan, group limits
for samples, checked broadcasts, and no Python in the rule expressions."""

from __future__ import annotations

import re

from feedqa.jobs import landing, record_checks


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def scans(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M))


def test_violation_counts_scan_records_once(spark, sf001):
    text = formatted(record_checks.violation_counts(spark, sf001))
    assert scans(text) == 1
    assert "Python" not in text
    assert "HashAggregate" in text and "partial_count" in text


def test_dataset_filter_is_pushed_down(spark, sf001):
    text = formatted(record_checks.check_mandatory(spark, sf001))
    pushed = re.search(r"PushedFilters: \[(.*)\]", text).group(1)
    assert "EqualTo(dataset_name,retail_contacts)" in pushed
    assert "Or(IsNull(Name),EqualTo(Name,))" in pushed


def test_samples_use_group_limit(spark, sf001):
    text = formatted(record_checks.failure_sample(spark, sf001))
    assert "WindowGroupLimit" in text


def test_latest_version_is_a_partial_aggregate(spark, sf001):
    from feedqa import tables
    from feedqa.operators import records
    text = formatted(records.latest_versions(tables.feed_records(spark, sf001)))
    assert "partial_max" in text and "Window" not in text


def test_top_values_limit_before_shuffle(spark, sf001):
    text = formatted(record_checks.top_bad_values(spark, sf001))
    assert "WindowGroupLimit" in text


def test_file_join_broadcasts_checked_side(spark, sf001):
    text = formatted(landing.ragged_lines(spark, sf001))
    assert "BroadcastHashJoin" in text


def test_any_violation_both_ways_agree(spark, sf001):
    a = sorted(map(tuple, record_checks.any_violation(spark, sf001, early_stop=True).collect()))
    b = sorted(map(tuple, record_checks.any_violation(spark, sf001, early_stop=False).collect()))
    assert a == b
