"""Monthly reports over the landed feeds: drifting values and the state at each month's end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedqa import tables
from feedqa.functions import rules
from feedqa.operators import months
from feedqa.operators.landing import utc_date
from feedqa.operators.records import breaks_example_rules


def age_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each feed's ages moved from those of its month before, by business month.

    Ages that are all plain numbers can still be wrong, for instance when a feed starts to deliver years of
    birth. Months without such ages are passed over.
    """
    files = tables.feed_files(spark, root).where("business_date IS NOT NULL").select(
        "file_id", "dataset_name", F.date_format("business_date", "yyyy-MM").alias("month"))
    age = F.col("Age")
    ages = tables.feed_records(spark, root).where(age.isNotNull() & ~rules.numeric_pattern_fails(age)).select(
        "file_id", age.cast("double").alias("age"))
    drift = months.distribution_drift(ages.join(files, "file_id"), "dataset_name", "month", "age")
    return drift.select("dataset_name", F.col("period").alias("month"), F.col("before").alias("previous_month"),
                        F.col("rows").alias("ages"), "drift")


AGE_DRIFT_SQL = f"""
WITH ages AS (
  SELECT f.dataset_name, strftime(f.business_date, '%Y-%m') AS month, CAST(r."Age" AS DOUBLE) AS age
  FROM feed_records r JOIN feed_files f ON f.file_id = r.file_id
  WHERE f.business_date IS NOT NULL AND r."Age" IS NOT NULL AND NOT {rules.rule_fails_sql(rules.NUMERIC_PATTERN, 'Age')}),
months AS (
  SELECT dataset_name, month, count(*) AS ages, lag(month) OVER (PARTITION BY dataset_name ORDER BY month) AS previous_month
  FROM ages GROUP BY dataset_name, month),
points AS (SELECT DISTINCT dataset_name, age AS x FROM ages),
shares AS (
  SELECT a.dataset_name, a.month, p.x, count(*) FILTER (WHERE a.age <= p.x) / count(*) AS share
  FROM ages a JOIN points p ON p.dataset_name = a.dataset_name GROUP BY ALL)
SELECT m.dataset_name, m.month, m.previous_month, m.ages, max(abs(new.share - old.share)) AS drift
FROM months m
JOIN shares new ON new.dataset_name = m.dataset_name AND new.month = m.month
JOIN shares old ON old.dataset_name = m.dataset_name AND old.month = m.previous_month AND old.x = new.x
GROUP BY ALL
"""


def month_end_status(spark: SparkSession, root: str) -> DataFrame:
    """Each feed as it was known on every month's last workday: current records, faulty ones, and those changed.

    Only what had landed by then counts, so that a past report can be reproduced after later corrections.
    """
    files = tables.feed_files(spark, root).select("file_id", utc_date(F.col("landed_at")).alias("landed"))
    versions = tables.feed_records(spark, root).select(
        "record_id", "dataset_name", "updated_at", "file_id", "line_no", "Name", "Age").join(files, "file_id")
    latest = files.agg(F.max("landed")).scalar()
    return months.month_end_versions(versions, "landed", latest, "record_id", "dataset_name", breaks_example_rules())


MONTH_END_STATUS_SQL = f"""
WITH files AS (SELECT file_id, CAST(timezone('UTC', landed_at) AS DATE) AS landed FROM feed_files),
ends AS (
  SELECT last_day(CAST(month AS DATE)) AS day
  FROM (SELECT unnest(generate_series(date_trunc('month', min(landed)), max(landed), INTERVAL 1 MONTH)) AS month FROM files)),
dates AS (SELECT CAST(day - CAST(greatest(isodow(day) - 5, 0) AS INTEGER) AS DATE) AS status_date FROM ends),
numbered AS (SELECT status_date, row_number() OVER (ORDER BY status_date) AS number FROM dates),
known AS (
  SELECT d.number, d.status_date, r.* FROM numbered d JOIN files f ON f.landed <= d.status_date JOIN feed_records r ON r.file_id = f.file_id
  QUALIFY row_number() OVER (PARTITION BY d.number, r.record_id ORDER BY r.updated_at DESC NULLS LAST, r.file_id DESC, r.line_no DESC) = 1)
SELECT k.status_date, k.dataset_name, count(*) AS records,
       count(*) FILTER (WHERE {rules.rule_fails_sql(rules.MANDATORY, 'Name').replace('"Name"', 'k."Name"')}
                        OR {rules.rule_fails_sql(rules.NUMERIC_CAST, 'Age').replace('"Age"', 'k."Age"')}) AS faulty,
       count(*) FILTER (WHERE b.record_id IS NULL) AS changed
FROM known k LEFT JOIN known b
  ON b.number = k.number - 1 AND b.record_id = k.record_id AND b.file_id = k.file_id AND b.line_no = k.line_no
GROUP BY ALL
"""
