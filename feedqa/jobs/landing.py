"""Jobs over the landing manifest: late, repeated, empty, drifting and ragged files,
per-file and per-day failure counts, file names and the month-end calendar.

Each job takes a Spark session and the folder holding the feed tables. The ``*_SQL``
constants state the same results in SQL over the tables registered as views.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedqa import tables
from feedqa.functions import calendar, names, rules
from feedqa.operators import landing

# The run date of the example runs of the naming jobs.
EXAMPLE_RUN_DATE = dt.date(2023, 8, 31)


def late_files(spark: SparkSession, root: str, max_days: int = 3) -> DataFrame:
    """Files that landed more than ``max_days`` days after their business date."""
    return landing.late_files(tables.feed_files(spark, root), max_days)


LATE_FILES_SQL = (
    "SELECT file_id, dataset_name, business_date, landed_at, days_late FROM ("
    "SELECT *, CAST(CAST(timezone('UTC', landed_at) AS DATE) - business_date AS INTEGER) "
    "AS days_late FROM feed_files WHERE business_date IS NOT NULL) WHERE days_late > 3")


def relanded_files(spark: SparkSession, root: str) -> DataFrame:
    """Paths landed more than once, with first and last landing."""
    return landing.relanded_files(tables.feed_files(spark, root))


RELANDED_FILES_SQL = (
    "SELECT path, count(*) AS landings, "
    "list(file_id ORDER BY landed_at, file_id)[1] AS first_file_id, "
    "list(file_id ORDER BY landed_at, file_id)[-1] AS last_file_id "
    "FROM feed_files GROUP BY path HAVING count(*) >= 2")


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """File lines landed more than once as identical rows."""
    return landing.duplicate_lines(tables.feed_records(spark, root))


DUPLICATE_LINES_SQL = ("SELECT file_id, line_no, count(*) AS copies FROM feed_records "
                       "GROUP BY file_id, line_no HAVING count(*) >= 2")


def header_only_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files with a header but no data rows."""
    return landing.header_only_files(tables.feed_files(spark, root),
                                     tables.feed_records(spark, root))


HEADER_ONLY_FILES_SQL = (
    "SELECT file_id, dataset_name, path FROM feed_files f WHERE NOT ends_with(path, '/') "
    "AND NOT EXISTS (SELECT 1 FROM feed_records r WHERE r.file_id = f.file_id)")


def header_drift_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Files whose header differs from Name, Age, Address."""
    return landing.header_drift(tables.feed_files(spark, root))


_PEOPLE_LIST_SQL = "['Name', 'Age', 'Address']"
HEADER_DRIFT_BY_FILE_SQL = (
    f"SELECT file_id, list_filter({_PEOPLE_LIST_SQL}, lambda x: NOT list_contains(header, x)) AS missing, "
    f"list_filter(header, lambda x: NOT list_contains({_PEOPLE_LIST_SQL}, x)) AS extra, "
    "len(missing) = 0 AND len(extra) = 0 AS reordered "
    f"FROM feed_files WHERE header <> {_PEOPLE_LIST_SQL}")


def check_column_count(spark: SparkSession, root: str, expected: int = 3) -> DataFrame:
    """Each landed file's header width against the expected count (rule column_count)."""
    return landing.column_count_check(tables.feed_files(spark, root), expected)


CHECK_COLUMN_COUNT_SQL = (
    "SELECT file_id, CAST(len(header) AS INTEGER) AS observed, 3 AS expected, "
    "CASE WHEN len(header) = 3 THEN 'PASS' ELSE 'FAIL' END AS status FROM feed_files")


def ragged_lines(spark: SparkSession, root: str) -> DataFrame:
    """Data lines whose field count differs from their file's header width."""
    return landing.ragged_lines(tables.feed_files(spark, root), tables.feed_records(spark, root))


RAGGED_LINES_SQL = (
    "SELECT DISTINCT r.file_id, r.line_no, r.n_fields, CAST(len(f.header) AS INTEGER) AS width "
    "FROM feed_records r JOIN feed_files f ON r.file_id = f.file_id "
    "WHERE r.n_fields <> len(f.header)")


def short_files(spark: SparkSession, root: str) -> DataFrame:
    """Files with fewer distinct data lines than their dataset's configured minimum."""
    return landing.short_files(tables.feed_files(spark, root), tables.feed_records(spark, root),
                               tables.rule_configs(spark, root))


SHORT_FILES_SQL = (
    "WITH first AS (SELECT * FROM rule_configs QUALIFY row_number() OVER "
    "(PARTITION BY dataset_name ORDER BY config_pos) = 1), "
    "lines AS (SELECT file_id, count(DISTINCT line_no) AS n FROM feed_records GROUP BY file_id) "
    "SELECT f.file_id, f.dataset_name, coalesce(l.n, 0) AS data_lines, c.min_rows "
    "FROM feed_files f JOIN first c ON f.dataset_name = c.dataset_name "
    "LEFT JOIN lines l ON l.file_id = f.file_id "
    "WHERE c.min_rows IS NOT NULL AND coalesce(l.n, 0) < c.min_rows")

_FILE_COUNTS_SQL = (
    "SELECT file_id, count(*) AS rows, "
    f"count(*) FILTER (WHERE {rules.rule_fails_sql(rules.MANDATORY, 'Name')}) AS name_missing, "
    f"count(*) FILTER (WHERE {rules.rule_fails_sql(rules.NUMERIC_CAST, 'Age')}) AS age_not_numeric "
    "FROM feed_records GROUP BY file_id")


def violations_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Rows and example-rule failures per landed file."""
    return landing.violations_by_file(tables.feed_files(spark, root),
                                      tables.feed_records(spark, root))


VIOLATIONS_BY_FILE_SQL = (
    f"WITH c AS ({_FILE_COUNTS_SQL}) SELECT f.file_id, f.dataset_name, "
    "coalesce(c.rows, 0) AS rows, coalesce(c.name_missing, 0) AS name_missing, "
    "coalesce(c.age_not_numeric, 0) AS age_not_numeric "
    "FROM feed_files f LEFT JOIN c ON c.file_id = f.file_id")


def daily_violation_trend(spark: SparkSession, root: str) -> DataFrame:
    """Files, rows and example-rule failures per dataset and business date."""
    return landing.daily_violation_trend(tables.feed_files(spark, root),
                                         tables.feed_records(spark, root))


DAILY_VIOLATION_TREND_SQL = (
    f"WITH c AS ({_FILE_COUNTS_SQL}) SELECT f.dataset_name, f.business_date, "
    "count(*) AS files, CAST(coalesce(sum(c.rows), 0) AS BIGINT) AS rows, "
    "CAST(coalesce(sum(c.name_missing), 0) AS BIGINT) AS name_missing, "
    "CAST(coalesce(sum(c.age_not_numeric), 0) AS BIGINT) AS age_not_numeric "
    "FROM feed_files f LEFT JOIN c ON c.file_id = f.file_id "
    "GROUP BY f.dataset_name, f.business_date")


def dated_name_last_extension(spark: SparkSession, root: str,
                              run_date: dt.date = EXAMPLE_RUN_DATE) -> DataFrame:
    """Each landed object's name stamped with the run date before its last extension."""
    paths = tables.feed_files(spark, root).select("path").distinct()
    return paths.select("path", names.stamp_before_last_extension(
        names.last_segment(F.col("path")), run_date).alias("dated_name"))


_NAME_SQL = "regexp_extract(path, '[^/]*$')"
# The last path segment stamped with the example run date before its last extension.
STAMPED_NAME_SQL = (
    f"(CASE WHEN contains({_NAME_SQL}, '.') THEN "
    f"regexp_replace({_NAME_SQL}, '(?s)^(.*)[.]([^.]*)$', '\\1_20230831.\\2') "
    f"ELSE {_NAME_SQL} || '_20230831' END)")
DATED_NAME_LAST_EXTENSION_SQL = (
    f"SELECT DISTINCT path, {STAMPED_NAME_SQL} AS dated_name FROM feed_files")


def dated_name_every_csv(spark: SparkSession, root: str,
                         run_date: dt.date = EXAMPLE_RUN_DATE) -> DataFrame:
    """File names stamped with the run date before every lower-case ``.csv``."""
    paths = tables.feed_files(spark, root).select("path").distinct()
    return paths.select("path", names.stamp_every_csv(
        names.last_segment(F.col("path")), run_date).alias("dated_name"))


DATED_NAME_EVERY_CSV_SQL = (
    f"SELECT DISTINCT path, replace({_NAME_SQL}, '.csv', '_20230831.csv') AS dated_name "
    "FROM feed_files")


def _business_dates(spark: SparkSession, root: str) -> DataFrame:
    return landing.business_dates(tables.feed_files(spark, root))


def last_workday_of_month(spark: SparkSession, root: str) -> DataFrame:
    """The last Monday-to-Friday date of each business date's month."""
    return _business_dates(spark, root).select(
        "business_date",
        calendar.last_workday_of_month(F.col("business_date")).alias("last_workday"))


def next_weekend_day(spark: SparkSession, root: str) -> DataFrame:
    """The first Saturday or Sunday on or after each business date."""
    return _business_dates(spark, root).select(
        "business_date", calendar.next_weekend_day(F.col("business_date")).alias("next_weekend_day"))


def month_end_window(spark: SparkSession, root: str, before: int = 5, after: int = 2
                     ) -> DataFrame:
    """Whether each business date lies in the month-end window."""
    return _business_dates(spark, root).select(
        "business_date",
        calendar.in_month_end_window(F.col("business_date"), before, after).alias("in_window"))


class CalendarCheckError(AssertionError):
    """The first weekend day after a month's last workday fell inside the window."""


def month_end_calendar(spark: SparkSession, root: str, before: int = 5, after: int = 2
                       ) -> DataFrame:
    """Last workday, next weekend day and month-end window flag of each business date.

    Before returning, checks that the first weekend day after each month's last workday
    is outside the window.
    """
    files = tables.feed_files(spark, root)
    bad = landing.weekend_after_month_end_in_window(landing.business_dates(files), before,
                                                   after).limit(1).collect()
    if bad:
        raise CalendarCheckError(f"weekend day {bad[0]['weekend_day']} is inside the window")
    return landing.month_end_calendar(files, before, after)


def month_end_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Files per dataset and month, and those for business dates in the month-end window."""
    return landing.month_end_deliveries(tables.feed_files(spark, root))


# Calendar arithmetic in SQL: isodow counts Monday as 1; 1900-01-01 was a Monday.
_LAST_WORKDAY_SQL = ("(last_day({d}) - CAST(greatest(isodow(last_day({d})) - 5, 0) AS INTEGER))")
_WORKDAY_NUMBER_SQL = "(5 * (({d} - DATE '1900-01-01') // 7) + isodow({d}) - 1)"


def _sub(template: str, d: str) -> str:
    return template.replace("{d}", d)


_IN_WINDOW_SQL = (
    "(isodow({d}) <= 5 AND ("
    + _sub(_WORKDAY_NUMBER_SQL, _sub(_LAST_WORKDAY_SQL, "{d}")) + " - "
    + _WORKDAY_NUMBER_SQL + " <= 5 OR "
    + _WORKDAY_NUMBER_SQL + " - "
    + _sub(_WORKDAY_NUMBER_SQL, _sub(_LAST_WORKDAY_SQL, "CAST({d} - INTERVAL 1 MONTH AS DATE)"))
    + " <= 2))")
_NEXT_WEEKEND_SQL = "CAST({d} + CAST(greatest(6 - isodow({d}), 0) AS INTEGER) AS DATE)"
_DATES_SQL = "(SELECT DISTINCT business_date FROM feed_files WHERE business_date IS NOT NULL)"

LAST_WORKDAY_OF_MONTH_SQL = (
    f"SELECT business_date, CAST({_sub(_LAST_WORKDAY_SQL, 'business_date')} AS DATE) "
    f"AS last_workday FROM {_DATES_SQL}")
NEXT_WEEKEND_DAY_SQL = (
    f"SELECT business_date, {_sub(_NEXT_WEEKEND_SQL, 'business_date')} AS next_weekend_day "
    f"FROM {_DATES_SQL}")
MONTH_END_WINDOW_SQL = (
    f"SELECT business_date, {_sub(_IN_WINDOW_SQL, 'business_date')} AS in_window FROM {_DATES_SQL}")
MONTH_END_CALENDAR_SQL = (
    f"SELECT business_date, CAST({_sub(_LAST_WORKDAY_SQL, 'business_date')} AS DATE) AS last_workday, "
    f"{_sub(_NEXT_WEEKEND_SQL, 'business_date')} AS next_weekend_day, "
    f"{_sub(_IN_WINDOW_SQL, 'business_date')} AS in_window FROM {_DATES_SQL}")
MONTH_END_DELIVERIES_SQL = (
    "SELECT dataset_name, strftime(business_date, '%Y-%m') AS month, count(*) AS files, "
    f"count(*) FILTER (WHERE {_sub(_IN_WINDOW_SQL, 'business_date')}) AS files_in_window "
    "FROM feed_files WHERE business_date IS NOT NULL GROUP BY ALL")


def dataset_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset: files, latest business date and landing, and days behind the newest
    business date of any feed (one row per dataset, so the global maximum is taken over
    a table with one row per dataset)."""
    return landing.dataset_freshness(tables.feed_files(spark, root))


DATASET_FRESHNESS_SQL = (
    "SELECT dataset_name, count(*) AS files, max(business_date) AS latest_business_date, "
    "max(landed_at) AS latest_landed_at, "
    "CAST(max(max(business_date)) OVER () - max(business_date) AS INTEGER) AS days_behind "
    "FROM feed_files GROUP BY dataset_name")


def missing_business_days(spark: SparkSession, root: str) -> DataFrame:
    """Workdays inside each dataset's delivery span that have no landed file."""
    return landing.missing_business_days(tables.feed_files(spark, root))


MISSING_BUSINESS_DAYS_SQL = """
WITH d AS (SELECT dataset_name, business_date FROM feed_files WHERE business_date IS NOT NULL),
s AS (SELECT dataset_name, min(business_date) AS f, max(business_date) AS l FROM d GROUP BY dataset_name),
days AS (SELECT dataset_name, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS business_date FROM s)
SELECT dataset_name, business_date FROM days
WHERE isodow(business_date) <= 5
  AND NOT EXISTS (SELECT 1 FROM d WHERE d.dataset_name = days.dataset_name AND d.business_date = days.business_date)
"""
