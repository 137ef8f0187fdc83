"""Calendar functions against a day-by-day Python calendar, and file-name stamping."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedqa.functions import calendar


def last_workday(d: dt.date) -> dt.date:
    nxt = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    day = nxt - dt.timedelta(days=1)
    while day.weekday() >= 5:
        day -= dt.timedelta(days=1)
    return day


def next_weekend(d: dt.date) -> dt.date:
    while d.weekday() < 5:
        d += dt.timedelta(days=1)
    return d


def workdays_between(a: dt.date, b: dt.date) -> int:
    """Workdays in (a, b]."""
    n, d = 0, a
    while d < b:
        d += dt.timedelta(days=1)
        n += d.weekday() < 5
    return n


def in_window(d: dt.date, before: int = 5, after: int = 2) -> bool:
    if d.weekday() >= 5:
        return False
    prev_month_end = last_workday(d.replace(day=1) - dt.timedelta(days=1))
    return workdays_between(d, last_workday(d)) <= before or workdays_between(prev_month_end, d) <= after


@pytest.fixture(scope="module")
def dates(spark):
    start, end = dt.date(1995, 1, 1), dt.date(2030, 12, 31)
    return spark.range((end - start).days + 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))


def test_calendar_matches_day_by_day(dates):
    got = dates.select("d", calendar.last_workday_of_month(F.col("d")).alias("lw"),
                       calendar.next_weekend_day(F.col("d")).alias("nw"),
                       calendar.in_month_end_window(F.col("d")).alias("w")).collect()
    assert len(got) == 13149
    for r in got:
        assert r["lw"] == last_workday(r["d"]), r
        assert r["nw"] == next_weekend(r["d"]), r
        assert r["w"] == in_window(r["d"]), r


@pytest.mark.parametrize("d,lw,nw,w", [
    ("2023-08-23", "2023-08-31", "2023-08-26", False),
    ("2023-08-24", "2023-08-31", "2023-08-26", True),
    ("2023-08-26", "2023-08-31", "2023-08-26", False),
    ("2023-08-31", "2023-08-31", "2023-09-02", True),
    ("2023-09-02", "2023-09-29", "2023-09-02", False),
    ("2023-09-03", "2023-09-29", "2023-09-03", False),
    ("2023-09-04", "2023-09-29", "2023-09-09", True),
    ("2023-09-05", "2023-09-29", "2023-09-09", False),
    ("2023-12-31", "2023-12-29", "2023-12-31", False),
    ("2024-02-29", "2024-02-29", "2024-03-02", True),
])
def test_calendar_examples(spark, d, lw, nw, w):
    row = spark.range(1).select(F.lit(d).cast("date").alias("d")).select(
        calendar.last_workday_of_month(F.col("d")).cast("string"),
        calendar.next_weekend_day(F.col("d")).cast("string"),
        calendar.in_month_end_window(F.col("d"))).first()
    assert tuple(row) == (lw, nw, w)


def test_weekend_after_last_workday_is_outside_window(spark):
    # The first weekend day after August 2023's last workday is not in the window.
    row = spark.range(1).select(calendar.in_window_of(F.lit(2023), F.lit(9), F.lit(2))).first()
    assert row[0] is False
    assert spark.range(1).select(calendar.last_workday_of(F.lit(2023), F.lit(8)).cast("string")).first()[0] == "2023-08-31"


NAMES = [
    ("a.csv", "a_20230831.csv", "a_20230831.csv"),
    ("a.tar.gz", "a.tar_20230831.gz", "a.tar.gz"),
    ("a.csv.gz", "a.csv_20230831.gz", "a_20230831.csv.gz"),
    ("a.csv.csv", "a.csv_20230831.csv", "a_20230831.csv_20230831.csv"),
    ("a.CSV", "a_20230831.CSV", "a.CSV"),
    ("README", "README_20230831", "README"),
    (".env", "_20230831.env", ".env"),
    ("", "_20230831", ""),
]
