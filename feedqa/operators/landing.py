"""Landing analytics over the file manifest (``feed_files``) and its records.

Every join between records and files first reduces the records to one row per file
(partial aggregation before the shuffle), so a file or dataset holding a large share of
the rows never lands in one task, and the manifest side stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedqa.functions import calendar, rules
from feedqa.plans import config as cfg
from feedqa.tables import PEOPLE_COLUMNS

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def is_folder_marker(path: Column) -> Column:
    return path.endswith("/")


def late_files(files: DataFrame, max_days: int = 3) -> DataFrame:
    """Files that landed more than ``max_days`` calendar days after their business date."""
    days = F.datediff(utc_date(F.col("landed_at")), F.col("business_date"))
    return (files.filter(F.col("business_date").isNotNull())
            .select("file_id", "dataset_name", "business_date", "landed_at",
                    days.cast("int").alias("days_late"))
            .filter(F.col("days_late") > F.lit(max_days)))


def relanded_files(files: DataFrame) -> DataFrame:
    """Paths landed more than once, with their first and last landing."""
    landing = F.struct("landed_at", "file_id")
    return (files.groupBy("path").agg(
        F.count(F.lit(1)).alias("landings"),
        F.min(landing).getField("file_id").alias("first_file_id"),
        F.max(landing).getField("file_id").alias("last_file_id"))
        .filter(F.col("landings") >= 2))


def duplicate_lines(records: DataFrame) -> DataFrame:
    """File lines present in two or more record rows."""
    return (records.groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def files_with_records(records: DataFrame) -> DataFrame:
    return records.select("file_id").distinct()


def header_only_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Files (not folder markers) without any record."""
    return (files.filter(~is_folder_marker(F.col("path")))
            .join(files_with_records(records), "file_id", "left_anti")
            .select("file_id", "dataset_name", "path"))


def header_drift(files: DataFrame, expected: tuple[str, ...] = PEOPLE_COLUMNS) -> DataFrame:
    """Files whose header is not exactly ``expected``: missing, extra and reordered."""
    exp = F.array(*[F.lit(c) for c in expected])
    missing = F.filter(exp, lambda x: ~F.array_contains(F.col("header"), x))
    extra = F.filter("header", lambda x: ~F.array_contains(exp, x))
    return (files.filter(~(F.col("header") == exp))
            .select("file_id", missing.alias("missing"), extra.alias("extra"))
            .withColumn("reordered", (F.size("missing") == 0) & (F.size("extra") == 0)))


def column_count_check(files: DataFrame, expected: int = 3) -> DataFrame:
    """Each file's header width against the expected column count."""
    observed = F.size("header")
    return files.select(
        "file_id", observed.cast("int").alias("observed"),
        F.lit(expected).cast("int").alias("expected"),
        F.when(observed == F.lit(expected), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"))


def ragged_lines(files: DataFrame, records: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their file's header width."""
    widths = files.select("file_id", F.size("header").cast("int").alias("width"))
    return (records.select("file_id", "line_no", "n_fields")
            .join(widths, "file_id")
            .filter(F.col("n_fields") != F.col("width"))
            .dropDuplicates(["file_id", "line_no"])
            .select("file_id", "line_no", "n_fields", "width"))


def short_files(files: DataFrame, records: DataFrame, configs: DataFrame) -> DataFrame:
    """Files with fewer distinct data lines than their dataset's configured minimum."""
    mins = (cfg.first_wins(configs).filter(F.col("min_rows").isNotNull())
            .select("dataset_name", "min_rows"))
    lines = records.groupBy("file_id").agg(F.count_distinct("line_no").alias("data_lines"))
    return (files.select("file_id", "dataset_name")
            .join(mins, "dataset_name")
            .join(lines, "file_id", "left")
            .select("file_id", "dataset_name",
                    F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
                    F.col("min_rows").cast("bigint"))
            .filter(F.col("data_lines") < F.col("min_rows")))


def example_rule_counts(records: DataFrame, by: list[str]) -> DataFrame:
    """Rows, NULL-or-empty Names and non-numeric Ages per group."""
    return records.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(rules.mandatory_fails(F.col("Name"))).alias("name_missing"),
        F.count_if(rules.numeric_cast_fails(F.col("Age"))).alias("age_not_numeric"))


def violations_by_file(files: DataFrame, records: DataFrame) -> DataFrame:
    """Rows and example-rule failures per landed file (0 for files without rows)."""
    per_file = example_rule_counts(records, ["file_id"])
    return (files.select("file_id", "dataset_name").join(per_file, "file_id", "left")
            .select("file_id", "dataset_name",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("rows", "name_missing", "age_not_numeric")]))


def daily_violation_trend(files: DataFrame, records: DataFrame) -> DataFrame:
    """Files, rows and example-rule failures per dataset and business date."""
    per_file = example_rule_counts(records, ["file_id"])
    joined = files.select("file_id", "dataset_name", "business_date").join(
        per_file, "file_id", "left")
    return joined.groupBy("dataset_name", "business_date").agg(
        F.count(F.lit(1)).alias("files"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("rows", "name_missing", "age_not_numeric")])


def business_dates(files: DataFrame) -> DataFrame:
    return files.filter(F.col("business_date").isNotNull()).select("business_date").distinct()


def month_end_calendar(files: DataFrame, before: int = 5, after: int = 2) -> DataFrame:
    d = F.col("business_date")
    return business_dates(files).select(
        "business_date",
        calendar.last_workday_of_month(d).alias("last_workday"),
        calendar.next_weekend_day(d).alias("next_weekend_day"),
        calendar.in_month_end_window(d, before, after).alias("in_window"))


def weekend_after_month_end_in_window(dates: DataFrame, before: int = 5, after: int = 2
                                      ) -> DataFrame:
    """Months whose first weekend day after the last workday falls inside the window.

    The window never contains a weekend day, so this is empty; jobs use it as a guard.
    """
    lw = calendar.last_workday_of_month(F.col("business_date"))
    return (dates.select(lw.alias("last_workday")).distinct()
            .select("last_workday",
                    calendar.next_weekend_day(F.date_add("last_workday", 1)).alias("weekend_day"))
            .filter(calendar.in_month_end_window(F.col("weekend_day"), before, after)))


def month_end_deliveries(files: DataFrame, before: int = 5, after: int = 2) -> DataFrame:
    """Files per dataset and month, and those for business dates in the month-end window."""
    d = F.col("business_date")
    return (files.filter(d.isNotNull())
            .groupBy("dataset_name", F.date_format(d, "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count_if(calendar.in_month_end_window(d, before, after)).alias("files_in_window")))


def dataset_freshness(files: DataFrame) -> DataFrame:
    """Per dataset: files, latest business date and landing, and how many days its
    latest business date lags the newest business date of any feed."""
    per_dataset = files.groupBy("dataset_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.max("business_date").alias("latest_business_date"),
        F.max("landed_at").alias("latest_landed_at"))
    lag = F.datediff(F.max("latest_business_date").over(Window.partitionBy()),
                     F.col("latest_business_date"))
    return per_dataset.select("*", lag.alias("days_behind"))


def missing_business_days(files: DataFrame) -> DataFrame:
    """Workdays between a dataset's first and last business date with no landed file.

    Each dataset's date range is generated from its own first and last date, so the
    work grows with the calendar span and the number of datasets, not with rows.
    """
    dated = files.filter(F.col("business_date").isNotNull())
    spans = dated.groupBy("dataset_name").agg(F.min("business_date").alias("first"),
                                             F.max("business_date").alias("last"))
    days = spans.select("dataset_name", F.explode(F.sequence("first", "last")).alias("business_date"))
    delivered = dated.select("dataset_name", "business_date").distinct()
    return (days.filter(calendar.is_workday(F.col("business_date")))
            .join(delivered, ["dataset_name", "business_date"], "left_anti"))
