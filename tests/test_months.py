"""Monthly reports: laws that hold beside the stated SQL, and cases built by hand."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from feedqa.jobs import months as jobs
from feedqa.operators import months
from tests.conftest import data_root


def test_drift_by_hand(spark):
    rows = [("a", "2024-01", x) for x in (1, 2, 3, 4)] + [("a", "2024-03", x) for x in (3, 4, 5, 6)]
    rows += [("a", "2024-04", 99), ("b", "2024-01", 1)]
    values = spark.createDataFrame([(f, m, float(x)) for f, m, x in rows], "feed string, month string, n double")
    expected = [("a", "2024-03", "2024-01", 4, 0.5), ("a", "2024-04", "2024-03", 1, 1.0)]
    found = months.distribution_drift(values, "feed", "month", "n")
    assert sorted(map(tuple, found.collect())) == expected
    thrice = months.distribution_drift(values.union(values).union(values), "feed", "month", "n")
    assert sorted((*r[:3], r[3] // 3, r[4]) for r in thrice.collect()) == expected
    assert months.distribution_drift(values.limit(0), "feed", "month", "n").count() == 0


def test_records_are_never_lost(spark):
    root = os.path.join(data_root(), "odd")
    sums = jobs.month_end_status(spark, root).groupBy("status_date").agg(F.sum("records")).orderBy("status_date").collect()
    held = [r[1] for r in sums]
    assert held and held == sorted(held)
