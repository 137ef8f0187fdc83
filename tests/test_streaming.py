"""Streaming jobs stopped and restarted: results equal the batch answer."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from feedqa.operators import records as rec
from feedqa.streaming import feeds as streams
from feedqa.tables import RECORDS_SCHEMA

# Feed records made up for the test: every fifth Name is NULL, Ages cycle through
# valid, invalid, empty, NULL and padded values.
ROWS = [(i, "a" if i % 3 else "b", i // 4, i, None if i % 5 == 0 else f"n{i}",
         ["42", "abc", "", None, " 7 "][i % 5], "addr", 3, None) for i in range(40)]


def land(spark, rows, folder, name):
    tmp = f"{folder}/../staging-{name}"
    spark.createDataFrame(rows, RECORDS_SCHEMA).coalesce(1).write.parquet(tmp)
    for f in os.listdir(tmp):
        if f.endswith(".parquet"):
            shutil.move(f"{tmp}/{f}", f"{folder}/{name}-{f}")


def test_quarantine_and_counts_survive_restart(spark, scratch):
    source = f"{scratch}/source"
    os.makedirs(source)
    batch = spark.createDataFrame(ROWS, RECORDS_SCHEMA)
    for i, part in enumerate((ROWS[:13], ROWS[13:25])):
        land(spark, part, source, f"a{i}")
    streams.quarantine_stream(spark, source, f"{scratch}/routed", f"{scratch}/ck1").awaitTermination()
    streams.landing_counts_stream(spark, source, f"{scratch}/counts", f"{scratch}/ck2").awaitTermination()
    land(spark, ROWS[25:], source, "a2")
    streams.quarantine_stream(spark, source, f"{scratch}/routed", f"{scratch}/ck1").awaitTermination()
    streams.landing_counts_stream(spark, source, f"{scratch}/counts", f"{scratch}/ck2").awaitTermination()
    quarantined = streams.read_routed(spark, f"{scratch}/routed", streams.QUARANTINE)
    clean = streams.read_routed(spark, f"{scratch}/routed", streams.CLEAN)
    expected_q = sorted(map(tuple, rec.failing_rows_with_rules(batch).collect()), key=repr)
    assert sorted(map(tuple, quarantined.select(*batch.columns, "failed_rules").collect()), key=repr) == expected_q
    assert sorted(map(tuple, clean.select(*batch.columns).collect()), key=repr) == sorted(
        map(tuple, rec.clean_rows(batch).collect()), key=repr)
    counts = {r["dataset_name"]: (r["rows"], r["name_missing"], r["age_not_numeric"])
              for r in streams.read_latest_counts(spark, f"{scratch}/counts").collect()}
    want = {r["dataset_name"]: (r["rows"], r["n"], r["a"]) for r in batch.groupBy("dataset_name").agg(
        F.count("*").alias("rows"), F.count_if(F.col("Name").isNull() | (F.col("Name") == "")).alias("n"),
        F.count_if(~F.col("Age").rlike(r"^\s*[0-9]+\s*$") | F.col("Age").isNull()).alias("a")).collect()}
    assert counts == want


def test_counts_do_not_depend_on_batching(spark, scratch):
    source = f"{scratch}/source"
    os.makedirs(source)
    for i in range(4):
        land(spark, ROWS[i * 10:(i + 1) * 10], source, f"b{i}")
    results = []
    for per_trigger in (1, None):
        out = f"{scratch}/counts-{per_trigger}"
        streams.landing_counts_stream(spark, source, out, f"{scratch}/ck-{per_trigger}",
                                      max_files_per_trigger=per_trigger).awaitTermination()
        results.append(sorted(map(tuple, streams.read_latest_counts(spark, out).collect())))
    assert results[0] == results[1]
    assert sum(r[1] for r in results[0]) == len(ROWS)
