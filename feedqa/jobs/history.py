"""The validation report of every run date, stored side by side so that outcomes can be compared."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedqa import session as sess
from feedqa import tables
from feedqa.jobs.validation import VALIDATE_ALL_DATASETS_SQL
from feedqa.operators.landing import utc_date
from feedqa.plans.dataset_suite import validate_datasets
from feedqa.tables import PEOPLE_COLUMNS

STORED = "dataset string, rule string, column_name string, status string, observed bigint, expected bigint, run_date date"


def run_reports(spark: SparkSession, root: str, dates: Sequence[dt.date] | None = None) -> DataFrame:
    """The report of each run date: of every configured dataset with files landed that day, over these files' records.

    All dates (by default, all with landings) share one scan, because a dataset on a date is validated
    like a dataset of its own.
    """
    files = tables.feed_files(spark, root).select("file_id", "dataset_name", utc_date(F.col("landed_at")).alias("run_date"))
    if dates is not None:
        files = files.where(F.col("run_date").isin(list(dates)))
    # A date has ten characters, so both parts can be told apart again.
    run = F.concat(F.date_format("run_date", "yyyy-MM-dd"), "dataset_name")
    days = files.select("dataset_name", run.alias("run")).distinct()
    configs = tables.rule_configs(spark, root).join(days, "dataset_name").withColumn("dataset_name", F.col("run")).drop("run")
    records = tables.feed_records(spark, root).select("file_id", *PEOPLE_COLUMNS).join(
        files.select("file_id", run.alias("dataset_name")), "file_id").select("dataset_name", *PEOPLE_COLUMNS)
    report = validate_datasets(records, configs)
    return report.select(F.expr("substr(dataset, 11)").alias("dataset"), "rule", "column_name", "status", "observed", "expected",
                         F.left("dataset", F.lit(10)).cast("date").alias("run_date"))


def store_reports(reports: DataFrame, store: str) -> None:
    """Add reports to the store; those of a run date replace what it had, other dates stay."""
    (reports.repartition("run_date").write.partitionBy("run_date").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(store))


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """All stored outcomes, each beside that of the same rule in the dataset's run before, however long ago that was."""
    stored = spark.read.schema(STORED).parquet(store)
    day = F.datediff("run_date", F.lit("1970-01-01"))
    before = F.max("run_date").over(Window.partitionBy("dataset").orderBy(day).rangeBetween(Window.unboundedPreceding, -1))
    rule = Window.partitionBy("dataset", "rule", "column_name").orderBy("run_date")
    earlier = F.lag(F.struct("run_date", "status", "observed")).over(rule)
    found = stored.withColumn("before", before).withColumn("earlier", earlier)
    same_run = F.col("earlier.run_date") == F.col("before")
    return found.select(
        "run_date", "dataset", "rule", "column_name", "status", "observed", "expected",
        F.when(same_run, F.col("earlier.status")).alias("previous_status"),
        F.when(same_run, F.col("earlier.observed")).alias("previous_observed"))


def rule_outcome_history(spark: SparkSession, root: str, store: str | None = None,
                         dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Run the validation for some dates, or for all with landings, store the reports and return the whole history."""
    store = store or sess.new_work_dir(spark, "outcome-history")
    store_reports(run_reports(spark, root, dates), store)
    return read_history(spark, store)


RULE_OUTCOME_HISTORY_SQL = f"""
WITH days AS (SELECT file_id, dataset_name, CAST(CAST(timezone('UTC', landed_at) AS DATE) AS VARCHAR) || dataset_name AS run FROM feed_files),
reports AS (
  WITH rule_configs AS (
    SELECT c.* REPLACE (d.run AS dataset_name) FROM main.rule_configs c
    JOIN (SELECT DISTINCT dataset_name, run FROM days) d ON d.dataset_name = c.dataset_name),
  feed_records AS (SELECT r.* REPLACE (d.run AS dataset_name) FROM main.feed_records r JOIN days d ON d.file_id = r.file_id)
  SELECT * FROM ({VALIDATE_ALL_DATASETS_SQL}))
SELECT CAST(dataset[:10] AS DATE) AS run_date, dataset[11:] AS dataset, rule, column_name, status, observed, expected,
       lag(status) OVER w AS previous_status, lag(observed) OVER w AS previous_observed
FROM reports
WINDOW w AS (PARTITION BY dataset[11:], rule, column_name ORDER BY dataset[:10])
"""
