"""The command-line runner writes a job's result where asked."""

from __future__ import annotations

import json
import os

import pytest

from feedqa.__main__ import find_job, main


def test_cli_writes_result(spark, sf001, scratch):
    assert main(["violation_counts", sf001, "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() == 12 * spark.read.parquet(
        f"{sf001}/feed_records.parquet").select("dataset_name").distinct().count()


def test_unknown_job():
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_cli_validates_a_named_dataset(spark, scratch):
    # Made-up feed and config.
    os.makedirs(f"{scratch}/store/people")
    with open(f"{scratch}/store/people/a.csv", "w", encoding="utf-8") as file:
        file.write("Name,Age\nAnn,42\n,x\n")
    with open(f"{scratch}/configs.json", "w", encoding="utf-8") as file:
        json.dump([{"dataset_name": "people", "s3_path": "s3://b/people", "min_rows": 3,
                    "expected_columns": ["Name"], "mandatory_values": ["Name"], "numeric_values": ["Age"]}], file, indent=1)
    assert main(["validate_dataset", "people", "--configs", f"{scratch}/configs.json", "--path-prefix", "s3://b",
                 f"{scratch}/store", "--out", f"{scratch}/out"]) == 0
    got = {r["rule"]: (r["status"], r["observed"]) for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {"min_rows": ("FAIL", 2), "expected_columns": ("PASS", 0), "mandatory_values": ("FAIL", 1),
                   "numeric_values": ("FAIL", 1)}


@pytest.mark.parametrize("options", [[], ["--infer-schema"]])
def test_cli_checks_columns(spark, scratch, options):
    # A made-up feed.
    with open(f"{scratch}/a.csv", "w", encoding="utf-8") as file:
        file.write("Name,Age\nAnn,042\n,7\n")
    assert main(["check_columns", f"{scratch}/a.csv", "--rules", '{"Name": ["not_null"], "Age": ["is_numeric"]}',
                 "--samples", f"{scratch}/samples", "--expected-count", "2", "--out", f"{scratch}/out", *options]) == 0
    got = {r["column_name"]: r["status"] for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {"Name": "FAIL", "Age": "PASS"}
    assert os.listdir(f"{scratch}/samples/Name_not_null")
