"""Jobs that run again in one session, after data changed or an earlier run was cut off."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from feedqa import tables
from feedqa.jobs import landing, record_checks
from feedqa.operators import records as rec

TABLES = ("feed_records", "feed_files", "rule_configs", "column_rules")


@pytest.fixture()
def growing(spark, sf001, scratch):
    """A folder of tables that can take further files."""
    for name in TABLES:
        os.makedirs(f"{scratch}/{name}.parquet")
        shutil.copy(tables.table_path(sf001, name), f"{scratch}/{name}.parquet/part-0.parquet")
    return scratch


@pytest.mark.parametrize("job", [
                                 record_checks.failure_sample, record_checks.approx_violation_rate, landing.ragged_lines])
def test_second_run_sees_new_files(spark, growing, sf001, job):
    job(spark, growing).collect()
    # Made-up records of a new dataset, each without name and age, written from outside the session's plans.
    more = (tables.feed_records(spark, sf001).limit(40).withColumn("dataset_name", F.lit("late_dataset"))
            .withColumn("Name", F.lit(None).cast("string")).withColumn("Age", F.lit("abc")))
    more.coalesce(1).write.parquet(f"{growing}/more")
    part = next(n for n in os.listdir(f"{growing}/more") if n.endswith(".parquet"))
    shutil.copy(f"{growing}/more/{part}", f"{growing}/feed_records.parquet/part-1.parquet")
    again = sorted(map(repr, job(spark, growing).collect()))
    assert again == sorted(map(repr, job(spark.newSession(), growing).collect()))
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_merge_ignores_a_version_that_was_cut_off(spark, scratch):
    row = "record_id long, updated_at timestamp, file_id long, line_no int, v string"
    when = dt.datetime(2024, 1, 1)
    first = spark.createDataFrame([(1, when, 1, 2, "a"), (2, when, 1, 3, "b")], row)
    rec.upsert_current(spark, first, f"{scratch}/current")
    first.limit(1).write.parquet(f"{scratch}/current/version=2")
    os.remove(f"{scratch}/current/version=2/_SUCCESS")
    second = spark.createDataFrame([(3, when, 1, 4, "c")], row)
    assert {r.record_id for r in rec.upsert_current(spark, second, f"{scratch}/current").collect()} == {1, 2, 3}
