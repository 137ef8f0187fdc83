"""Jobs that apply row rules to the landed feed records.

Each job takes a Spark session and the folder holding the feed tables, and returns a lazy
DataFrame. Dataset and column parameters default to the example run over the
``retail_contacts`` feed, the largest people feed.

The ``*_SQL`` constants state the same results in SQL over the tables registered as
views under their names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedqa import session as sess
from feedqa import tables
from feedqa.functions import rules
from feedqa.operators import counts, profile, records as rec, row_rules
from feedqa.tables import PEOPLE_COLUMNS

EXAMPLE_DATASET = "retail_contacts"
_ROW_RULES = (rules.NOT_NULL, rules.MANDATORY, rules.NUMERIC_CAST, rules.NUMERIC_PATTERN)


def _sql_fails(rule: str, column: str) -> str:
    return rules.rule_fails_sql(rule, column)


def _dataset_rows(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    return tables.feed_records(spark, root).filter(F.col("dataset_name") == F.lit(dataset))


def check_not_null(spark: SparkSession, root: str, dataset: str = EXAMPLE_DATASET,
                   column: str = "Name") -> DataFrame:
    """Rows of ``dataset`` whose ``column`` is NULL (rule ``not_null``)."""
    return row_rules.check_not_null(_dataset_rows(spark, root, dataset), column)


def check_mandatory(spark: SparkSession, root: str, dataset: str = EXAMPLE_DATASET,
                    column: str = "Name") -> DataFrame:
    """Rows of ``dataset`` whose ``column`` is NULL or empty (rule ``mandatory_values``)."""
    return row_rules.check_mandatory(_dataset_rows(spark, root, dataset), column)


def check_numeric_cast(spark: SparkSession, root: str, dataset: str = EXAMPLE_DATASET,
                       column: str = "Age") -> DataFrame:
    """Rows of ``dataset`` whose ``column`` does not read as a number (``numeric_values``)."""
    return row_rules.check_numeric_cast(_dataset_rows(spark, root, dataset), column)


def check_numeric_pattern(spark: SparkSession, root: str, dataset: str = EXAMPLE_DATASET,
                          column: str = "Age") -> DataFrame:
    """Rows of ``dataset`` whose ``column`` is not plain signed decimal (``is_numeric``)."""
    return row_rules.check_numeric_pattern(_dataset_rows(spark, root, dataset), column)


_WHERE_EXAMPLE = f"dataset_name = '{EXAMPLE_DATASET}'"
CHECK_NOT_NULL_SQL = (f"SELECT * FROM feed_records WHERE {_WHERE_EXAMPLE} AND "
                      f"{_sql_fails(rules.NOT_NULL, 'Name')}")
CHECK_MANDATORY_SQL = (f"SELECT * FROM feed_records WHERE {_WHERE_EXAMPLE} AND "
                       f"{_sql_fails(rules.MANDATORY, 'Name')}")
CHECK_NUMERIC_CAST_SQL = (f"SELECT * FROM feed_records WHERE {_WHERE_EXAMPLE} AND "
                          f"{_sql_fails(rules.NUMERIC_CAST, 'Age')}")
CHECK_NUMERIC_PATTERN_SQL = (f"SELECT * FROM feed_records WHERE {_WHERE_EXAMPLE} AND "
                             f"{_sql_fails(rules.NUMERIC_PATTERN, 'Age')}")


def violation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows failing each of the four row rules on each people column, per dataset.

    Twelve conditional counts in one aggregate: one scan for all counts.
    """
    records = tables.feed_records(spark, root)
    checks = counts.all_checks(records, _ROW_RULES, PEOPLE_COLUMNS)
    return (counts.count_failures(records, checks, by=["dataset_name"])
            .select("dataset_name", "rule", "column_name", F.col("failing").cast("bigint")))


VIOLATION_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT dataset_name, '{r}' AS rule, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {_sql_fails(r, c)}) AS failing FROM feed_records GROUP BY dataset_name"
    for r in _ROW_RULES for c in PEOPLE_COLUMNS)


def any_violation(spark: SparkSession, root: str, early_stop: bool = False) -> DataFrame:
    """Whether any row of each dataset breaks an example rule.

    With ``early_stop`` the dataset names are listed from their column alone, then each
    dataset is probed for one failing row with ``take(1)`` (dataset filter pushed into
    the scan, partitions read incrementally), a few probes at a time: a dataset with
    failures is answered after reading a small part of it. Without it, one pass over
    the rows answers every dataset; one clean dataset makes that the cheaper way.
    """
    records = tables.feed_records(spark, root)
    if not early_stop:
        return records.groupBy("dataset_name").agg(
            F.bool_or(rec.breaks_example_rules()).alias("has_violation"))
    names = [r[0] for r in records.select("dataset_name").distinct().collect()]
    failing = records.filter(rec.breaks_example_rules())

    def probe(name: str) -> tuple[str, bool]:
        hit = failing.filter(F.col("dataset_name") == F.lit(name)).select(F.lit(1)).take(1)
        return name, bool(hit)

    answers = row_rules.probe_each(names, probe)
    return spark.createDataFrame(answers, "dataset_name string, has_violation boolean")


_EXAMPLE_FAILS_SQL = (f"({_sql_fails(rules.MANDATORY, 'Name')} OR "
                      f"{_sql_fails(rules.NUMERIC_CAST, 'Age')})")
ANY_VIOLATION_SQL = (f"SELECT dataset_name, bool_or({_EXAMPLE_FAILS_SQL}) AS has_violation "
                     "FROM feed_records GROUP BY dataset_name")


def failure_sample(spark: SparkSession, root: str, dataset: str = EXAMPLE_DATASET,
                   k: int = 10) -> DataFrame:
    """Up to ``k`` failing rows of ``dataset`` per row rule and people column, the first
    by file and line, all samples in one pass."""
    records = _dataset_rows(spark, root, dataset)
    checks = counts.all_checks(records, _ROW_RULES, PEOPLE_COLUMNS)
    return counts.sample_failures(records, checks, keep=["file_id", "line_no", *PEOPLE_COLUMNS],
                                  order_by=["file_id", "line_no"], k=k)


FAILURE_SAMPLE_SQL = (
    "WITH failing AS (\n" + "\nUNION ALL\n".join(
        f"SELECT '{c}_{r}' AS check_id, file_id, line_no, Name, Age, Address FROM feed_records "
        f"WHERE {_WHERE_EXAMPLE} AND {_sql_fails(r, c)}"
        for r in _ROW_RULES for c in PEOPLE_COLUMNS)
    + "\n)\nSELECT * FROM failing QUALIFY row_number() OVER "
      "(PARTITION BY check_id ORDER BY file_id, line_no) <= 10")


def failing_rows_with_rules(spark: SparkSession, root: str, table: str | None = None
                            ) -> DataFrame:
    """Every row breaking an example rule, tagged with the rules it breaks, written as
    the quarantine table (Parquet under ``table``) and returned from it."""
    table = table or sess.new_work_dir(spark, "quarantine")
    rec.failing_rows_with_rules(tables.feed_records(spark, root)).write.mode(
        "errorifexists").parquet(table)
    return spark.read.parquet(table)


FAILING_ROWS_WITH_RULES_SQL = (
    "SELECT *, list_filter([CASE WHEN " + _sql_fails(rules.MANDATORY, "Name")
    + " THEN 'mandatory_values:Name' END, CASE WHEN " + _sql_fails(rules.NUMERIC_CAST, "Age")
    + " THEN 'numeric_values:Age' END], lambda x: x IS NOT NULL) AS failed_rules "
    "FROM feed_records WHERE " + _EXAMPLE_FAILS_SQL)


def clean_rows(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Every row passing both example rules, written as the delivery-ready table
    (Parquet under ``table``) and returned from it."""
    table = table or sess.new_work_dir(spark, "clean-rows")
    rec.clean_rows(tables.feed_records(spark, root)).write.mode("errorifexists").parquet(table)
    return spark.read.parquet(table)


CLEAN_ROWS_SQL = f"SELECT * FROM feed_records WHERE NOT {_EXAMPLE_FAILS_SQL}"


def latest_record_version(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Upsert all feeds into the current record table (one row per record id, the latest
    delivered version) and return the new current table.

    Without ``table`` the current table starts empty under a new folder in the shared
    checkpoint location.
    """
    table = table or sess.new_work_dir(spark, "current-records")
    return rec.upsert_current(spark, tables.feed_records(spark, root), table)


LATEST_RECORD_VERSION_SQL = (
    "SELECT * FROM feed_records QUALIFY row_number() OVER (PARTITION BY record_id "
    "ORDER BY updated_at DESC NULLS LAST, file_id DESC, line_no DESC) = 1")


def approx_violation_rate(spark: SparkSession, root: str, error: float = 0.02,
                          confidence: float = 0.99) -> DataFrame:
    """Estimated share of rows per dataset whose Age fails the numeric rule.

    Datasets are sampled to the size an error of ``error`` at ``confidence`` needs;
    smaller datasets are read whole.
    """
    records = tables.feed_records(spark, root).select("dataset_name", "Age")
    check = row_rules.make_check(records, rules.NUMERIC_CAST, "Age")
    return counts.approx_failure_fraction(records, check, "dataset_name", error, confidence)


def numeric_rule_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose Age passes exactly one of the cast and pattern numeric rules."""
    return profile.numeric_rule_disagreement(tables.feed_records(spark, root))


NUMERIC_RULE_DISAGREEMENT_SQL = (
    "SELECT DISTINCT ON (file_id, line_no) file_id, line_no, Age, cast_pass, pattern_pass FROM ("
    f"SELECT file_id, line_no, Age, NOT {_sql_fails(rules.NUMERIC_CAST, 'Age')} AS cast_pass, "
    f"NOT {_sql_fails(rules.NUMERIC_PATTERN, 'Age')} AS pattern_pass FROM feed_records) "
    "WHERE cast_pass <> pattern_pass")


def column_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, empties, blanks, non-numeric and distinct values per dataset and column."""
    return profile.column_value_profile(tables.feed_records(spark, root))


COLUMN_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT dataset_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE \"{c}\" = '') AS empties, "
    f"count(*) FILTER (WHERE {rules.fill_sql(rules.BLANK_TEXT_SQL, chr(34) + c + chr(34))}) AS blanks, "
    f"count(*) FILTER (WHERE \"{c}\" IS NOT NULL AND {_sql_fails(rules.NUMERIC_CAST, c)}) "
    f"AS non_numeric, count(DISTINCT \"{c}\") AS distinct_values "
    "FROM feed_records GROUP BY dataset_name"
    for c in PEOPLE_COLUMNS)


def top_bad_values(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The five most frequent Age values failing the numeric rule, per dataset."""
    return profile.top_bad_values(tables.feed_records(spark, root), "Age", k)


TOP_BAD_VALUES_SQL = (
    "SELECT dataset_name, CAST(row_number() OVER (PARTITION BY dataset_name "
    "ORDER BY occurrences DESC, value) AS INTEGER) AS rank, value, occurrences FROM ("
    "SELECT dataset_name, Age AS value, count(*) AS occurrences FROM feed_records "
    f"WHERE Age IS NOT NULL AND {_sql_fails(rules.NUMERIC_CAST, 'Age')} GROUP BY ALL) "
    "QUALIFY rank <= 5")


def record_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered version of each record in order, with the people fields that changed from the one before."""
    log = rec.change_log(tables.feed_records(spark, root), PEOPLE_COLUMNS)
    return log.select("record_id", "version", "dataset_name", "file_id", "line_no", "updated_at", *PEOPLE_COLUMNS, "changed_fields")


_VERSIONS_SQL = """
SELECT *, CAST(row_number() OVER w AS INTEGER) AS version,
       lag(Name) OVER w AS name_before, lag(Age) OVER w AS age_before, lag(Address) OVER w AS address_before
FROM (SELECT DISTINCT ON (record_id, file_id, line_no) * FROM feed_records)
WINDOW w AS (PARTITION BY record_id ORDER BY updated_at NULLS FIRST, file_id, line_no)
"""
RECORD_CHANGE_LOG_SQL = f"""
SELECT record_id, version, dataset_name, file_id, line_no, updated_at, Name, Age, Address,
       list_filter([CASE WHEN version > 1 AND Name IS DISTINCT FROM name_before THEN 'Name' END,
                    CASE WHEN version > 1 AND Age IS DISTINCT FROM age_before THEN 'Age' END,
                    CASE WHEN version > 1 AND Address IS DISTINCT FROM address_before THEN 'Address' END],
                   lambda c: c IS NOT NULL) AS changed_fields
FROM ({_VERSIONS_SQL})
"""


def quarantine_follow_up(spark: SparkSession, root: str) -> DataFrame:
    """Each case of a record that broke the example rules, and the delivery that mended it, if any did yet."""
    log = rec.change_log(tables.feed_records(spark, root), ())
    runs = rec.faulty_runs(log, rec.breaks_example_rules())
    return runs.select("record_id", "version", "dataset_name", "file_id", "line_no", "faulty_versions", "fixed_file_id", "fixed_line_no")


QUARANTINE_FOLLOW_UP_SQL = f"""
WITH v AS (SELECT *, {_sql_fails(rules.MANDATORY, "Name")} OR {_sql_fails(rules.NUMERIC_CAST, "Age")} AS faulty FROM ({_VERSIONS_SQL})),
r AS (SELECT *, version - row_number() OVER (PARTITION BY record_id, faulty ORDER BY version) AS run FROM v),
g AS (SELECT record_id, min(version) AS first, count(*) AS faulty_versions FROM r WHERE faulty GROUP BY record_id, run)
SELECT g.record_id, g.first AS version, a.dataset_name, a.file_id, a.line_no, g.faulty_versions,
       b.file_id AS fixed_file_id, b.line_no AS fixed_line_no
FROM g JOIN v a ON a.record_id = g.record_id AND a.version = g.first
LEFT JOIN v b ON b.record_id = g.record_id AND b.version = g.first + g.faulty_versions
"""
