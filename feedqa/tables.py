"""Names and schemas of the feed tables, and a reader for a folder of them.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``:

* ``feed_records`` -- one row per data line of a landed feed file.
* ``feed_files``   -- one row per landed file (the landing manifest).
* ``rule_configs`` -- dataset-form rules, one row per config list entry.
* ``column_rules`` -- column-form rules, one row per column of a rule suite.
* ``crm_accounts`` -- the source database table delivered as a feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The people feed schema every dataset is delivered in.
PEOPLE_COLUMNS = ("Name", "Age", "Address")

RECORDS_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("dataset_name", T.StringType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Age", T.StringType()),
    T.StructField("Address", T.StringType()),
    T.StructField("n_fields", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
])

RECORD_COLUMNS = tuple(f.name for f in RECORDS_SCHEMA.fields)

ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("balance", T.DecimalType(18, 2)),
    T.StructField("credit_limit", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("notes", T.StringType()),
])

FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("dataset_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("business_date", T.DateType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("delimiter", T.StringType()),
    T.StructField("byte_size", T.LongType()),
    T.StructField("checksum", T.StringType()),
])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def feed_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_records")


def feed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_files")


def rule_configs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rule_configs")


def column_rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "column_rules")


def crm_accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crm_accounts")
