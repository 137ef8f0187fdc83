"""Outcome history and record versions: laws that hold beside the stated SQL."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from feedqa import tables
from feedqa.jobs import history, record_checks
from feedqa.operators.landing import utc_date
from tests.conftest import data_root


def test_dates_one_by_one_or_at_once(spark, sf001, scratch):
    landed = tables.feed_files(spark, sf001).select(utc_date(F.col("landed_at"))).distinct().collect()
    days = sorted(r[0] for r in landed)[:4]
    at_once = sorted(map(repr, history.rule_outcome_history(spark, sf001, f"{scratch}/once", days).collect()))
    for day in (*days, days[1]):
        found = history.rule_outcome_history(spark, sf001, f"{scratch}/single", [day])
    assert at_once and sorted(map(repr, found.collect())) == at_once


def test_cases_hold_every_failing_line(spark):
    root = os.path.join(data_root(), "odd")
    failing = record_checks.failing_rows_with_rules(spark, root).select("record_id", "file_id", "line_no").distinct().count()
    assert record_checks.quarantine_follow_up(spark, root).agg(F.sum("faulty_versions")).first()[0] == failing


def test_latest_version_ends_the_log(spark):
    root = os.path.join(data_root(), "odd")
    log = record_checks.record_change_log(spark, root)
    last = log.groupBy("record_id").agg(F.max_by(F.struct("file_id", "line_no"), "version").alias("last"))
    latest = record_checks.latest_record_version(spark, root).select("record_id", F.struct("file_id", "line_no").alias("last"))
    assert last.exceptAll(latest).isEmpty() and last.count() == latest.count()
